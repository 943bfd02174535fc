"""Runnable jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet``),
runs one plan and returns its result lazily where it can.  Jobs that write
(publishing, staging, reports) work below a fresh folder inside the shared
folder named by ``spark.checkpoint.dir``.

Run-date parameters that a scheduler would pass default to three days after the
last delivered day, so a job run by hand checks the whole delivered history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import HISTORY_START, run_dates
from .functions.keys import physical_name
from .operators import aggregates as A
from .operators import filters as FL
from .operators import sinks as S
from .operators.joins import calendar_anti_join, calendar_spine
from .operators.sets import tier_union
from .plans import analytics as AN
from .plans import cleanse as C
from .plans import export as E
from .plans import history as H
from .plans import ingest as I
from .plans import landing as L
from .plans import quality as Q
from .plans import refresh as R
from .plans import restatement as RS
from .plans import tracing as TR
from .plans import withdrawal as W
from .plans.published import version_history
from .plans.suggestions import suggest_schemas
from .sources import tables as T
from .workspace import new_work_dir

# Day a hand-run check treats as today: three days after the last delivered day.
DEFAULT_EXECUTION_DATE = dt.date(2025, 1, 3)
DEFAULT_AS_OF = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
DEFAULT_SINCE = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
VIEW_COLUMNS = RS.VIEW_COLUMNS


def _landing(spark: SparkSession, d: str) -> R.LandingSource:
    return R.LandingSource(T.read_table(spark, d, "landing_objects"), T.read_table(spark, d, "landed_lines"),
                           T.read_table(spark, d, "allow_list"), T.read_table(spark, d, "column_dictionary"))


# -- checkout ---------------------------------------------------------------

def checkout_cleanse(spark: SparkSession, d: str) -> DataFrame:
    """Confirmed checkouts per day and cell, published as the cleansed table."""
    store = S.TableStore(spark, new_work_dir(spark, "cleanse") + "/published")
    return S.replace_table(C.checkout_cleanse(T.checkouts(spark, d)), store, "checkout_visits_clean")


def checkout_cleanse_view(spark: SparkSession, d: str) -> DataFrame:
    return C.checkout_cleanse(T.checkouts(spark, d))


def url_rule_filter(spark, d):
    return FL.url_rule_filter(T.checkouts(spark, d))


def constant_projection(spark, d):
    return C.fit_layout(T.checkouts(spark, d))


def dimension_sum(spark, d):
    return A.dimension_sum(T.checkouts(spark, d), C.CLEAN_KEYS, "uniqueguids")


def pattern_match(spark, d):
    return C.pattern_matches(T.checkouts(spark, d))


def checkout_rule_hits(spark, d):
    return C.rule_hits(T.checkouts(spark, d))


def checkout_conversion_rate(spark, d):
    return C.conversion_rate(T.checkouts(spark, d))


def checkout_confirmed_variation(spark, d):
    return C.confirmed_variation(T.checkouts(spark, d))


def checkout_cleanse_incremental(spark, d, since=DEFAULT_SINCE):
    """Refresh only the days touched by rows delivered since ``since``; ends equal to a full recompute."""
    from .plans.incremental import refresh_touched_days

    store = S.TableStore(spark, new_work_dir(spark, "cleanse-incremental") + "/published")
    return refresh_touched_days(spark, T.checkouts(spark, d), store, "checkout_visits_clean", since)


def multi_target_write(spark, d, targets=None):
    base = new_work_dir(spark, "targets")
    targets = targets or [f"{base}/target_a", f"{base}/target_b"]
    return S.multi_target_write(spark, C.checkout_cleanse(T.checkouts(spark, d)), "checkout_visits_clean", targets)


# -- viewing checks ---------------------------------------------------------

def qa_missing_dates(spark, d, execution_date=DEFAULT_EXECUTION_DATE, lag_days=3, start=HISTORY_START):
    rd = run_dates(execution_date, lag_days)
    return Q.missing_dates(spark, T.viewing(spark, d), start, rd.cutoff)


def qa_duplicate_dates(spark, d):
    return Q.duplicate_dates(T.viewing(spark, d), T.VIEWING.key_columns, "udate")


def qa_daily_variation(spark, d, execution_date=DEFAULT_EXECUTION_DATE, lag_days=3, lookback_days=1, threshold=10.0):
    rd = run_dates(execution_date, lag_days, lookback_days)
    return Q.daily_variation(T.viewing(spark, d), rd.from_date, threshold)


def qa_report(spark, d, execution_date=DEFAULT_EXECUTION_DATE, lag_days=3, lookback_days=1, threshold=10.0,
              start=HISTORY_START):
    """Pass or fail per check and table, written as the report table."""
    rd = run_dates(execution_date, lag_days, lookback_days)
    view, loans = T.viewing(spark, d), T.loans(spark, d)
    findings = None
    checks = []
    for t, df in ((T.VIEWING, view), (T.LOANS, loans)):
        f = Q.viewing_findings(spark, df, execution_date, lag_days, lookback_days, start, threshold,
                               t.time_column, t.measure, with_variation=(t is T.VIEWING))
        f = f.withColumn("table_name", F.lit(t.name))
        findings = f if findings is None else findings.unionByName(f)
        checks += [(Q.MISSING, t.name), (Q.DUPLICATE, t.name)] + ([(Q.VARIATION, t.name)] if t is T.VIEWING else [])
    report = Q.report(findings, spark.createDataFrame(checks, "check string, table_name string"))
    store = S.TableStore(spark, new_work_dir(spark, "qa") + "/reports")
    return S.replace_table(report, store, "check_report")


def ordered_findings(spark, d, execution_date=DEFAULT_EXECUTION_DATE):
    return Q.ordered_findings(Q.viewing_findings(spark, T.viewing(spark, d), execution_date))


def qa_missing_dates_all(spark, d, execution_date=DEFAULT_EXECUTION_DATE, lag_days=3, start=HISTORY_START):
    named = [(t, T.read_table(spark, d, t.name)) for t in T.FACT_TABLES]
    return Q.fact_checks(spark, named, execution_date, lag_days, start)[0]


def qa_duplicates_all(spark, d):
    named = [(t, T.read_table(spark, d, t.name)) for t in T.FACT_TABLES]
    return Q.fact_checks(spark, named, DEFAULT_EXECUTION_DATE)[1]


def qa_variation_by_segment(spark, d, from_date="2024-01-01", threshold=10.0):
    return Q.variation_by_segment(T.viewing(spark, d), from_date, threshold)


def daily_total(spark, d):
    return A.daily_total(T.viewing(spark, d), "udate", "uniquevisitors")


def previous_value(spark, d):
    from .operators.windows import previous_value as prev

    return prev(A.daily_total(T.viewing(spark, d), "udate", "uniquevisitors"), "udate", "visitors")


def percent_change(spark, d):
    return Q.percent_changes(T.viewing(spark, d))


def threshold_filter(spark, d, threshold=10.0):
    return FL.threshold_filter(Q.percent_changes(T.viewing(spark, d)), "pct_diff", threshold)


def duplicate_groups(spark, d):
    return A.duplicate_groups(T.viewing(spark, d), T.VIEWING.key_columns, ("uniquevisitors", "pageviews"))


def distinct_values(spark, d):
    return A.distinct_values(T.viewing(spark, d), ("tier", "udate"))


def tier_union_job(spark, d):
    v = T.viewing(spark, d)
    return tier_union(v.filter(F.col("tier") == "batch").select(*VIEW_COLUMNS),
                      v.filter(F.col("tier") == "auto_upload").select(*VIEW_COLUMNS))


def calendar_anti_join_job(spark, d, start=HISTORY_START, end="2024-12-31"):
    return calendar_anti_join(calendar_spine(spark, start, end), T.loans(spark, d), "date")


def date_range_filter(spark, d, start="2024-10-01", end="2024-11-30"):
    return FL.date_range_filter(T.loans(spark, d), "date", start, end)


def tier_overlap_days(spark, d):
    out = None
    for t in T.FACT_TABLES:
        part = Q.tier_overlap_days(T.read_table(spark, d, t.name), t.name, t.measure, t.time_column)
        out = part if out is None else out.unionByName(part)
    return out


def overlap_restatements(spark, d):
    return Q.overlap_restatements(T.viewing(spark, d), T.VIEWING.key_columns)


def late_arrivals(spark, d, lag_days=3):
    out = None
    for t in T.FACT_TABLES:
        part = Q.late_arrivals(T.read_table(spark, d, t.name), t.name, lag_days, t.time_column)
        out = part if out is None else out.unionByName(part)
    return out


def delivery_lag_quantiles(spark, d):
    out = None
    for t in T.FACT_TABLES:
        part = Q.delivery_lag_quantiles(T.read_table(spark, d, t.name), t.name, t.time_column)
        out = part if out is None else out.unionByName(part)
    return out


def column_roles(spark, d):
    return Q.column_roles(spark, [(t.name, T.read_table(spark, d, t.name)) for t in T.FACT_TABLES])


# -- reporting --------------------------------------------------------------

def top_episodes_monthly(spark, d):
    return AN.top_episodes_monthly(T.viewing(spark, d))


def viewing_rollup(spark, d):
    return AN.viewing_rollup(T.viewing(spark, d))


def monthly_visitors_by_country(spark, d):
    return AN.monthly_visitors_by_country(T.viewing(spark, d))


def approx_distinct_episodes(spark, d):
    return AN.approx_distinct_episodes(T.viewing(spark, d))


def visitor_quantiles_approx(spark, d):
    return AN.visitor_quantiles_approx(T.viewing(spark, d))


def hot_key_report(spark, d):
    return AN.hot_key_report(T.viewing(spark, d))


def season_retention(spark, d):
    """Where viewers leave a season: each episode against the season's first and the one before."""
    return AN.season_retention(T.viewing(spark, d))


def variation_drivers(spark, d, threshold=10.0):
    """The countries, platforms, episodes and audience groups behind each large daily swing."""
    return AN.variation_drivers(T.viewing(spark, d), threshold)


def loan_approval_rates(spark, d):
    return AN.loan_approval_rates(T.loans(spark, d))


def loan_amount_histogram(spark, d):
    return AN.loan_amount_histogram(T.loans(spark, d))


def episode_lifetime(spark, d):
    return AN.episode_lifetime(T.viewing(spark, d))


def visitor_series_sigma_clip(spark, d, start="2024-01-01", k=3.0):
    return AN.sigma_clip(spark, T.viewing(spark, d), start, k)


def visitor_forecast_anomaly(spark, d):
    return AN.forecast_anomaly(T.viewing(spark, d))


# -- tier merges ------------------------------------------------------------

def dedup_consolidate(spark, d):
    store = S.TableStore(spark, new_work_dir(spark, "dedup") + "/published")
    return S.replace_table(RS.dedup_union(T.viewing(spark, d)), store, "viewing_dedup")


def upsert_increment_by_day(spark, d):
    from .plans.incremental import upsert_days

    store = S.TableStore(spark, new_work_dir(spark, "upsert") + "/published")
    return upsert_days(spark, T.viewing(spark, d), store, "viewing_published")


def latest_restatement_by_key(spark, d):
    return RS.latest_by_key(T.viewing(spark, d))


def merge_new_deliveries(spark, d, since=DEFAULT_SINCE):
    from .plans.incremental import merge_latest

    store = S.TableStore(spark, new_work_dir(spark, "merge") + "/published")
    return merge_latest(spark, T.viewing(spark, d), store, "viewing_latest", since)


def replace_table(spark, d):
    store = S.TableStore(spark, new_work_dir(spark, "replace") + "/published")
    rows = T.viewing(spark, d).select(*VIEW_COLUMNS)
    S.replace_table(rows, store, "viewing_published")
    return S.replace_table(rows, store, "viewing_published")


def append_table(spark, d):
    store = S.TableStore(spark, new_work_dir(spark, "append") + "/published")
    v = T.viewing(spark, d)
    store.replace(v.filter(F.col("tier") == "batch").select(*VIEW_COLUMNS), "viewing_history")
    return S.append_table(v.filter(F.col("tier") == "auto_upload").select(*VIEW_COLUMNS), store, "viewing_history")


# -- landing ----------------------------------------------------------------

def landing_listing(spark, d):
    return L.landing_listing(T.read_table(spark, d, "landing_objects"))


def table_discovery(spark, d):
    return L.table_discovery(T.read_table(spark, d, "landing_objects"))


def load_manifest(spark, d):
    return L.load_manifest(T.read_table(spark, d, "landing_objects"))


def name_strings(spark, d):
    return L.name_strings(T.read_table(spark, d, "landing_objects"))


def sidecar_match(spark, d):
    s = _landing(spark, d)
    return L.sidecar_match(s.objects, s.lines)


def schema_from_header(spark, d):
    s = _landing(spark, d)
    return L.schema_from_header(L.sidecar_match(s.objects, s.lines), s.dictionary)


def unknown_columns(spark, d):
    s = _landing(spark, d)
    return L.unknown_columns(L.sidecar_match(s.objects, s.lines), s.dictionary)


def schema_resolution(spark, d):
    s = _landing(spark, d)
    return L.schema_resolution(s.objects, s.lines)


def table_selection(spark, d):
    s = _landing(spark, d)
    return L.table_selection(s.objects, s.allow_list)


def common_tables(spark, d):
    s = _landing(spark, d)
    return L.common_tables(s.objects, s.allow_list)


def sidecar_history(spark, d):
    s = _landing(spark, d)
    return L.sidecar_history(s.objects, s.lines)


def landing_freshness(spark, d, as_of=DEFAULT_AS_OF, stale_days=3):
    return L.landing_freshness(T.read_table(spark, d, "landing_objects"), as_of, stale_days)


def delivery_volume_daily(spark, d):
    return L.delivery_volume_daily(T.read_table(spark, d, "landing_objects"))


def bulk_load(spark, d, tier="batch", table_id="streamco$stream", columns=None, max_bad_lines=0):
    columns = columns or [("udate", "date"), ("countrycode", "varchar(5)"), ("platform", "varchar(20)"),
                          ("episodeid", "varchar(3000)"), ("gender", "varchar(20)"), ("age", "varchar(20)"),
                          ("uniquevisitors", "int"), ("pageviews", "int")]
    s = _landing(spark, d)
    files = L.load_manifest(s.objects).filter((F.col("tier") == tier) & (F.col("table_id") == table_id))
    lines = I.table_lines(s.lines).filter((F.col("tier") == tier) & (F.col("table_id") == table_id))
    lines = lines.join(files.select("object_key"), "object_key", "left_semi")
    return I.load_typed(lines, columns, max_bad_lines)


def calendar_spine_job(spark, d):
    """Every day from the first to the last day of the viewing table, gaps included."""
    bounds = T.viewing(spark, d).agg(F.min("udate").alias("lo"), F.max("udate").alias("hi")).first()
    if bounds["lo"] is None:
        return calendar_spine(spark, "2000-01-02", "2000-01-01")
    return calendar_spine(spark, bounds["lo"], bounds["hi"])


def run_dates_job(spark, d, lag_days=3, lookback_days=1):
    """Dates of each daily run the landing history implies: one run per UTC landing day,
    checking up to ``lag_days`` before it and looking back ``lookback_days`` more."""
    from .functions.dates import utc_date

    days = T.read_table(spark, d, "landing_objects").select(utc_date(F.col("landed_at")).alias("execution_date"))
    cutoff = F.date_sub("execution_date", lag_days)
    return days.distinct().select(
        "execution_date", cutoff.alias("cutoff"), F.date_sub(cutoff, lookback_days).alias("from_date"),
        F.date_format(cutoff, "yyyy-MM-dd").alias("cutoff_text"))


def staging_reset(spark, d):
    """Create a run's staging tables, then drop both staging namespaces; lists what remains."""
    run = _refresh(spark, d)
    run.prepare()
    created = run.staging.catalog().select("tier", "table_id").distinct().count()
    run.staging.drop()
    rows = [("staging", created)] if run.staging.exists() else []
    return spark.createDataFrame(rows, "namespace string, tables bigint")


def _refresh(spark, d, execution_date=DEFAULT_EXECUTION_DATE, **cfg) -> R.DailyRefresh:
    wh = R.Warehouse(spark, [new_work_dir(spark, "warehouse")])
    return R.DailyRefresh(spark, _landing(spark, d), wh, R.RefreshConfig(execution_date, **cfg))


def prepare_tables(spark, d):
    run = _refresh(spark, d)
    return run.prepare().select("tier", "table_id", "origin", "ordinal", "column_name", "sql_type")


def create_table(spark, d):
    """Create this run's empty staging tables; report their column and row counts."""
    run = _refresh(spark, d)
    run.prepare()
    cat = run.staging.catalog()
    created = cat.groupBy("tier", "table_id").agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    return created.join(run.staging.row_counts(), ["tier", "table_id"]).select("tier", "table_id", "n_columns", "rows")


def type_enforcement(spark, d):
    run = _refresh(spark, d)
    run.prepare()
    run.staging.load(run.src.lines, run.cfg.max_bad_lines)
    return run.staging.quarantine()


def bad_line_summary(spark, d):
    return I.bad_line_summary(type_enforcement(spark, d))


def ingest_tables(spark, d):
    run = _refresh(spark, d)
    run.prepare()
    out = run.ingest()
    run.finish()
    return out


def consolidate_tiers(spark, d):
    run = _refresh(spark, d)
    run.prepare()
    run.ingest()
    return run.consolidate()


def run_status(spark, d):
    run = _refresh(spark, d)
    run.run()
    return run.wh.reports().read("run_status")


def daily_refresh(spark, d, execution_date=DEFAULT_EXECUTION_DATE):
    return _refresh(spark, d, execution_date).run()


def catalog_tables(spark, d, watch=("streamco$stream", "vidhub$streaming_qp")):
    run = _refresh(spark, d)
    run.prepare()
    run.ingest()
    rows = run.consolidate().filter(F.col("status") == "published").select("table_id")
    return rows.filter(F.col("table_id").isin(*watch))


def consolidation_reconciliation(spark, d):
    run = _refresh(spark, d)
    run.prepare()
    run.ingest()
    run.consolidate()
    return R.reconciliation(spark, run.src, run.publish_rows, run.wh.published())


def _published(spark, d) -> R.DailyRefresh:
    run = _refresh(spark, d)
    run.prepare()
    run.ingest()
    run.consolidate()
    return run


def reconciliation_by_day(spark, d):
    """Landed lines against published rows for each published table and day."""
    run = _published(spark, d)
    return TR.reconciliation_by_day(spark, run.src.lines, run.wh.published(), sorted(run.main_tables))


def duplicate_source_files(spark, d, watch=("streamco$stream", "vidhub$streaming_qp")):
    """The landed files that brought the repeated keys of the watched published tables."""
    run = _published(spark, d)
    return TR.duplicate_source_files(spark, run.wh.published(), [t for t in watch if t in run.main_tables])


def published_export(spark, d):
    """Publish, then export all published tables as text files with schema sidecars."""
    run = _published(spark, d)
    return E.export_tables(spark, run.wh.published(), sorted(run.main_tables), f"{run.wh.main}/export")


def schema_suggestions(spark, d):
    """For every table that fails to load: the known column layout that fits most of its lines."""
    run = _refresh(spark, d)
    run.prepare()
    run.ingest()
    return suggest_schemas(spark, run.src.objects, run.src.lines, run.src.dictionary, run.failed_layouts(), run.src.sidecar_lines)


def check_history(spark, d, first_run=dt.date(2014, 1, 5), last_run=DEFAULT_EXECUTION_DATE):
    """Findings of the three viewing checks for every past run, on the data as it stood then."""
    return H.check_history(spark, T.viewing(spark, d), first_run, last_run)


def retailer_checkout_share(spark, d):
    """Each published checkout table's share of all checkout visitors, by month."""
    run = _published(spark, d)
    share = AN.checkout_share({i: run.wh.published().read(physical_name(i)) for i in sorted(run.main_tables)})
    return share if share is not None else spark.createDataFrame([], "table_id string, month date, visitors bigint, share double").select(
        "month", "table_id", "visitors", "share")


def source_months(spark, d):
    """All published tables in one monthly table by source, country and platform."""
    run = _published(spark, d)
    months = AN.source_months({i: run.wh.published().read(physical_name(i)) for i in sorted(run.main_tables)})
    if months is None:
        months = spark.createDataFrame([], "table_id string, month date, country string, platform string, visitors bigint, pageviews bigint, n_rows bigint")
    run.wh.reports().replace(months, "source_months")
    return run.wh.reports().read("source_months")


def withdraw_delivery(spark, d, folders=None):
    """Publish, then take deliveries back out; by default the newest ones of two tables."""
    run = _published(spark, d)
    if folders is None:
        newest = (W.newest_delivery(run.src, i) for i in ("streamco$stream", "trendbay$checkouts"))
        folders = [f for f in newest if f]
    return W.withdraw(spark, run.src, run.wh, folders, run.cfg)


RUN_TIMES = tuple(dt.datetime(*day, 5, tzinfo=dt.timezone.utc)
                  for day in ((2024, 11, 15), (2024, 12, 1), (2024, 12, 15), (2025, 1, 1), (2025, 1, 15)))


def publish_at(spark, d, run_times=RUN_TIMES) -> R.Warehouse:
    """Publish at each time in turn what had landed before it, all into one warehouse."""
    root = new_work_dir(spark, "warehouse")
    for when in run_times:
        run = R.DailyRefresh(spark, _landing(spark, d).landed_before(when), R.Warehouse(spark, [root]), R.RefreshConfig(when.date(), run_time=when))
        run.prepare()
        run.ingest()
        run.consolidate()
    return run.wh


def published_version_history(spark, d, run_times=RUN_TIMES):
    """Every complete version of each published table after several runs, with its rows and when readers saw it."""
    return version_history(publish_at(spark, d, run_times).published())


def load_log(spark, d):
    run = _refresh(spark, d)
    run.run()
    return R.load_log(spark, run.wh)


def rerun_after_stop(spark, d, stop_after="consolidate"):
    """Stop a refresh after a step, run it again in the same warehouse; return published row counts."""
    first = _refresh(spark, d, stop_after=stop_after)
    try:
        first.run()
    except R.RunStopped:
        pass
    second = R.DailyRefresh(spark, first.src, R.Warehouse(spark, first.wh.roots),
                            R.RefreshConfig(DEFAULT_EXECUTION_DATE))
    second.run()
    rows = [(t, n) for t, st, n, _ in second.publish_rows if st == "published"]
    return spark.createDataFrame(rows, "table_id string, rows bigint")
