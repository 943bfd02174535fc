"""Data checks on the daily fact tables: missing days, duplicate keys, day-over-day swings.

Every check first shrinks its table to one row per day (or per key cell for
the duplicate check) with a partially aggregated ``groupBy``; joins, windows
and sorts then only see that small result.  Findings are data, never errors:
a check with findings still returns normally and never blocks publishing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.change import exceeds, percent_change
from ..functions.dates import HISTORY_START, date_lit, day_midnight_seconds, epoch_seconds, month_start, run_dates
from ..operators.aggregates import daily_total, duplicate_days, null_safe_sum
from ..operators.joins import broadcast_if_small, calendar_anti_join, calendar_spine
from ..operators.windows import previous_value
from ..sources.tables import FactTable, key_columns, time_column

MISSING, DUPLICATE, VARIATION = "missing_dates", "duplicate_dates", "daily_variation"
CHECK_ORDER = (MISSING, DUPLICATE, VARIATION)


def missing_dates(spark: SparkSession, df: DataFrame, start: dt.date | str, end: dt.date | str,
                  date_col: str | None = None) -> DataFrame:
    """Days ``start..end`` (inclusive) with no row; column ``day``."""
    date_col = date_col or time_column(df.columns)
    return calendar_anti_join(calendar_spine(spark, start, end), df, date_col)


def duplicate_dates(df: DataFrame, keys: Sequence[str] | None = None, date_col: str | None = None) -> DataFrame:
    """Days of any key cell held by more than one row, whatever its measures; all history."""
    date_col = date_col or time_column(df.columns)
    keys = list(keys or key_columns(df.columns))
    return duplicate_days(df, keys, date_col)


def daily_variation(df: DataFrame, from_date: dt.date | str, threshold: float = 10.0, date_col: str = "udate",
                    measure: str = "uniquevisitors") -> DataFrame:
    """Days after ``from_date`` whose total moved more than ``threshold`` percent from the
    previous present day (no upper bound).  The first kept day has no predecessor."""
    kept = df.filter(F.col(date_col) > date_lit(from_date))
    totals = daily_total(kept, date_col, measure)
    with_prev = previous_value(totals, date_col, "visitors")
    pct = with_prev.withColumn("pct_diff", percent_change(F.col("visitors"), F.col("prev_visitors")))
    return (
        pct.filter(exceeds(F.col("pct_diff"), threshold))
        .select(date_col, "visitors", "prev_visitors", "pct_diff")
        .orderBy(F.col(date_col).desc())
    )


def percent_changes(df: DataFrame, date_col: str = "udate", measure: str = "uniquevisitors") -> DataFrame:
    totals = previous_value(daily_total(df, date_col, measure), date_col, "visitors")
    return totals.withColumn("pct_diff", percent_change(F.col("visitors"), F.col("prev_visitors")))


def variation_by_segment(df: DataFrame, from_date: dt.date | str, threshold: float = 10.0,
                         series: Sequence[str] = ("countrycode", "platform"), date_col: str = "udate",
                         measure: str = "uniquevisitors") -> DataFrame:
    """The variation check run separately for every series (exact values, NULL its own series)."""
    kept = df.filter(F.col(date_col) > date_lit(from_date))
    totals = kept.groupBy(*series, date_col).agg(null_safe_sum(measure).alias("visitors"))
    with_prev = previous_value(totals, date_col, "visitors", partition_cols=series)
    pct = with_prev.withColumn("pct_diff", percent_change(F.col("visitors"), F.col("prev_visitors")))
    return pct.filter(exceeds(F.col("pct_diff"), threshold)).select(*series, date_col, "visitors", "prev_visitors", "pct_diff")


def viewing_findings(spark: SparkSession, df: DataFrame, execution_date, lag_days: int = 3, lookback_days: int = 1,
                     start=HISTORY_START, threshold: float = 10.0, date_col: str | None = None,
                     measure: str = "uniquevisitors", with_variation: bool = True) -> DataFrame:
    """Finding days of the three checks as ``(check, day)``."""
    rd = run_dates(execution_date, lag_days, lookback_days)
    date_col = date_col or time_column(df.columns)
    parts = [
        missing_dates(spark, df, start, rd.cutoff, date_col).select(F.lit(MISSING).alias("check"), "day"),
        duplicate_dates(df, date_col=date_col).select(F.lit(DUPLICATE).alias("check"), F.col(date_col).alias("day")),
    ]
    if with_variation:
        parts.append(daily_variation(df, rd.from_date, threshold, date_col, measure)
                     .select(F.lit(VARIATION).alias("check"), F.col(date_col).alias("day")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_findings(findings: DataFrame) -> DataFrame:
    """Number findings in reporting order: missing days ascending, duplicate days
    ascending, variation days descending.

    Rows are numbered within each (check, year); the count of every earlier
    (check, year) group - a table with one row per check and year, bounded by
    the calendar - is added to give the global position, so no single task
    numbers all findings.
    """
    order = F.when(F.col("check") == MISSING, 0).when(F.col("check") == DUPLICATE, 1).otherwise(2)
    descending = F.col("check") == VARIATION
    signed_day = F.when(descending, -F.unix_date("day")).otherwise(F.unix_date("day"))
    signed_year = F.when(descending, -F.year("day")).otherwise(F.year("day"))
    keyed = findings.select("check", "day", order.alias("_o"), signed_year.alias("_y"), signed_day.alias("_d"))
    local = keyed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_o", "_y").orderBy(F.col("_d").asc_nulls_last())))
    groups = keyed.groupBy("_o", "_y").agg(F.count(F.lit(1)).alias("_c"))
    before = F.coalesce(F.sum("_c").over(Window.orderBy("_o", F.col("_y").asc_nulls_last())
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = groups.select("_o", "_y", before.alias("_before"))
    # One row per (check, year): a date has at most 9,999 years, so the size is bounded.
    out = local.join(F.broadcast(offsets), ["_o", "_y"])
    return out.select("check", "day", (F.col("_before") + F.col("_n")).cast("int").alias("seq"))


def report(findings: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per ``(check, table_name)`` of ``checks``: passed, n_findings and the
    finding days as ``yyyy-MM-dd`` ascending, comma-joined ('' when none)."""
    per = findings.groupBy("check", "table_name").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.array_join(F.sort_array(F.collect_list(F.date_format("day", "yyyy-MM-dd"))), ",").alias("detail"),
    )
    out = checks.join(per, on=["check", "table_name"], how="left")
    n = F.coalesce(F.col("n_findings"), F.lit(0).cast("bigint"))
    return out.select("check", "table_name", (n == 0).alias("passed"), n.alias("n_findings"),
                      F.coalesce(F.col("detail"), F.lit("")).alias("detail"))


def tier_overlap_days(df: DataFrame, table_name: str, measure: str, date_col: str | None = None) -> DataFrame:
    date_col = date_col or time_column(df.columns)
    b, u = F.col("tier") == "batch", F.col("tier") == "auto_upload"
    out = df.filter(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("day")).agg(
        F.count_if(b).alias("batch_rows"), F.count_if(u).alias("upload_rows"),
        null_safe_sum(F.when(b, F.col(measure))).alias("batch_total"),
        null_safe_sum(F.when(u, F.col(measure))).alias("upload_total"),
    )
    return out.filter((F.col("batch_rows") > 0) & (F.col("upload_rows") > 0)).select(
        F.lit(table_name).alias("table_name"), "day", "batch_rows", "upload_rows", "batch_total", "upload_total")


def overlap_restatements(df: DataFrame, keys: Sequence[str], date_col: str = "udate") -> DataFrame:
    """Key cells delivered in both tiers whose summed measures differ between the tiers.

    Only days carried by both tiers can hold such cells, so the table is first
    cut down to those days (a handful, found with a per-day aggregate and
    broadcast back), and only their rows are shuffled by the full key.
    """
    days = (df.groupBy(date_col).agg(F.count_if(F.col("tier") == "batch").alias("b"),
                                      F.count_if(F.col("tier") == "auto_upload").alias("u"))
            .filter((F.col("b") > 0) & (F.col("u") > 0)).select(date_col))
    rows = df.join(broadcast_if_small(days), on=date_col, how="left_semi")
    b, u = F.col("tier") == "batch", F.col("tier") == "auto_upload"
    cells = rows.groupBy(*keys).agg(
        F.count_if(b).alias("nb"), F.count_if(u).alias("nu"),
        null_safe_sum(F.when(b, F.col("uniquevisitors"))).alias("batch_uv"),
        null_safe_sum(F.when(u, F.col("uniquevisitors"))).alias("upload_uv"),
        null_safe_sum(F.when(b, F.col("pageviews"))).alias("batch_pv"),
        null_safe_sum(F.when(u, F.col("pageviews"))).alias("upload_pv"),
    )
    differs = (~F.col("batch_uv").eqNullSafe(F.col("upload_uv"))) | (~F.col("batch_pv").eqNullSafe(F.col("upload_pv")))
    return cells.filter((F.col("nb") > 0) & (F.col("nu") > 0) & differs).select(
        *keys, "batch_uv", "upload_uv", "batch_pv", "upload_pv")


def late_arrivals(df: DataFrame, table_name: str, lag_days: int = 3, date_col: str | None = None) -> DataFrame:
    """Rows per (tier, month) and how many landed at or after the run that first checks their day."""
    date_col = date_col or time_column(df.columns)
    lag = epoch_seconds(F.col("delivered_at")) - day_midnight_seconds(F.col(date_col))
    late = lag >= F.lit((lag_days + 1) * 86400)
    return df.groupBy("tier", month_start(F.col(date_col)).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(F.floor(lag / 86400)).cast("int").alias("max_lag_days"),
    ).select(F.lit(table_name).alias("table_name"), "tier", "month", "rows", "late_rows", "max_lag_days")


def delivery_lag_quantiles(df: DataFrame, table_name: str, date_col: str | None = None,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery lag in hours per tier.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), with rank error at most ``1/accuracy`` of the group size.
    """
    date_col = date_col or time_column(df.columns)
    hours = (epoch_seconds(F.col("delivered_at")) - day_midnight_seconds(F.col(date_col))) / 3600.0
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("tier").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        F.lit(table_name).alias("table_name"), "tier", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def column_roles(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Role of every column of each table, from its schema: date, key, measure or load."""
    from ..sources.tables import LOAD_COLUMNS, MEASURES

    rows = []
    for name, df in tables:
        tcol = time_column(df.columns)
        for c in df.columns:
            role = ("date" if c == tcol else "measure" if c in MEASURES else "load" if c in LOAD_COLUMNS else "key")
            rows.append((name, c, role))
    return spark.createDataFrame(rows, "table_name string, column_name string, role string")


def fact_checks(spark: SparkSession, named: Sequence[tuple[FactTable, DataFrame]], execution_date, lag_days=3,
                start=HISTORY_START) -> tuple[DataFrame, DataFrame]:
    """Missing and duplicate days of several tables as ``(table_name, day)`` frames."""
    rd = run_dates(execution_date, lag_days)
    missing, dups = None, None
    for t, df in named:
        m = missing_dates(spark, df, start, rd.cutoff, t.time_column).select(F.lit(t.name).alias("table_name"), "day")
        d = duplicate_dates(df, t.key_columns, t.time_column).select(
            F.lit(t.name).alias("table_name"), F.col(t.time_column).alias("day"))
        missing = m if missing is None else missing.unionByName(m)
        dups = d if dups is None else dups.unionByName(d)
    return missing, dups


# Expected-result SQL (DuckDB).  The percent change uses exact integer rounding.
def _pct_sql(v: str, p: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR {p} IS NULL THEN NULL WHEN {p} = {v} THEN 0.0 "
            f"WHEN {p} = 0 THEN 999999.99 ELSE sign({v} - {p}) * sign({p}) * "
            f"((abs({v} - {p}) * 20000 + abs({p})) // (2 * abs({p}))) / 100.0 END")


DAILY_TOTAL_SQL = "SELECT udate, CAST(SUM(uniquevisitors) AS BIGINT) AS visitors FROM viewing_daily GROUP BY udate"

PREVIOUS_VALUE_SQL = f"""
SELECT udate, visitors, LAG(visitors) OVER (ORDER BY udate) AS prev_visitors FROM ({DAILY_TOTAL_SQL})
"""

PERCENT_CHANGE_SQL = f"""
SELECT udate, visitors, prev_visitors, CAST({_pct_sql('visitors', 'prev_visitors')} AS DOUBLE) AS pct_diff
FROM ({PREVIOUS_VALUE_SQL})
"""

THRESHOLD_FILTER_SQL = f"SELECT * FROM ({PERCENT_CHANGE_SQL}) WHERE pct_diff > 10 OR pct_diff < -10"

QA_VARIATION_BY_SEGMENT_SQL = f"""
WITH d AS (
  SELECT countrycode, platform, udate, CAST(SUM(uniquevisitors) AS BIGINT) AS visitors
  FROM viewing_daily WHERE udate > DATE '2024-01-01' GROUP BY countrycode, platform, udate),
p AS (SELECT *, LAG(visitors) OVER (PARTITION BY countrycode, platform ORDER BY udate) AS prev_visitors FROM d),
c AS (SELECT *, CAST({_pct_sql('visitors', 'prev_visitors')} AS DOUBLE) AS pct_diff FROM p)
SELECT countrycode, platform, udate, visitors, prev_visitors, pct_diff FROM c WHERE pct_diff > 10 OR pct_diff < -10
"""

DUPLICATE_GROUPS_SQL = """
SELECT udate, countrycode, platform, episodeid, gender, age, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(DISTINCT (uniquevisitors, pageviews)) AS BIGINT) AS n_distinct_measures
FROM viewing_daily GROUP BY udate, countrycode, platform, episodeid, gender, age HAVING COUNT(*) > 1
"""

QA_DUPLICATE_DATES_SQL = """
SELECT DISTINCT udate FROM viewing_daily
GROUP BY udate, countrycode, platform, episodeid, gender, age HAVING COUNT(*) > 1
"""

QA_DUPLICATES_ALL_SQL = """
SELECT DISTINCT 'viewing_daily' AS table_name, udate AS day FROM viewing_daily
  GROUP BY udate, countrycode, platform, episodeid, gender, age HAVING COUNT(*) > 1
UNION ALL
SELECT DISTINCT 'checkout_visits', udate FROM checkout_visits
  GROUP BY udate, domain, countrycode, platform, browsertype, gender, age, episodeid, path, params HAVING COUNT(*) > 1
UNION ALL
SELECT DISTINCT 'loan_applications', date FROM loan_applications
  GROUP BY date, loanamount, loanpurpose, creditscore, approved HAVING COUNT(*) > 1
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT tier, udate FROM viewing_daily"

TIER_UNION_SQL = """
SELECT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews FROM viewing_daily WHERE tier = 'batch'
UNION ALL
SELECT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews FROM viewing_daily WHERE tier = 'auto_upload'
"""

CALENDAR_ANTI_JOIN_SQL = """
SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-01-02', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM loan_applications WHERE date IS NOT NULL)
"""

# Missing days from the start of history to the default cutoff (execution 2025-01-03, lag 3).
_DAYS_SQL = """SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2014-01-02', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

QA_MISSING_DATES_SQL = f"""
SELECT day FROM ({_DAYS_SQL}) WHERE day NOT IN (SELECT udate FROM viewing_daily WHERE udate IS NOT NULL)
"""

QA_MISSING_DATES_ALL_SQL = f"""
SELECT 'viewing_daily' AS table_name, day FROM ({_DAYS_SQL})
  WHERE day NOT IN (SELECT udate FROM viewing_daily WHERE udate IS NOT NULL)
UNION ALL
SELECT 'checkout_visits', day FROM ({_DAYS_SQL})
  WHERE day NOT IN (SELECT udate FROM checkout_visits WHERE udate IS NOT NULL)
UNION ALL
SELECT 'loan_applications', day FROM ({_DAYS_SQL})
  WHERE day NOT IN (SELECT date FROM loan_applications WHERE date IS NOT NULL)
"""

DATE_RANGE_FILTER_SQL = "SELECT * FROM loan_applications WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'"

_OVERLAP_ONE = """
SELECT '{name}' AS table_name, {t} AS day,
  CAST(COUNT(*) FILTER (WHERE tier = 'batch') AS BIGINT) AS batch_rows,
  CAST(COUNT(*) FILTER (WHERE tier = 'auto_upload') AS BIGINT) AS upload_rows,
  CAST(SUM({m}) FILTER (WHERE tier = 'batch') AS BIGINT) AS batch_total,
  CAST(SUM({m}) FILTER (WHERE tier = 'auto_upload') AS BIGINT) AS upload_total
FROM {name} WHERE {t} IS NOT NULL GROUP BY {t}
HAVING COUNT(*) FILTER (WHERE tier = 'batch') > 0 AND COUNT(*) FILTER (WHERE tier = 'auto_upload') > 0
"""
TIER_OVERLAP_DAYS_SQL = " UNION ALL ".join([
    _OVERLAP_ONE.format(name="viewing_daily", t="udate", m="uniquevisitors"),
    _OVERLAP_ONE.format(name="checkout_visits", t="udate", m="uniqueguids"),
    _OVERLAP_ONE.format(name="loan_applications", t="date", m="uniquevisitors"),
])

OVERLAP_RESTATEMENTS_SQL = """
SELECT udate, countrycode, platform, episodeid, gender, age, batch_uv, upload_uv, batch_pv, upload_pv FROM (
  SELECT udate, countrycode, platform, episodeid, gender, age,
    CAST(SUM(uniquevisitors) FILTER (WHERE tier = 'batch') AS BIGINT) AS batch_uv,
    CAST(SUM(uniquevisitors) FILTER (WHERE tier = 'auto_upload') AS BIGINT) AS upload_uv,
    CAST(SUM(pageviews) FILTER (WHERE tier = 'batch') AS BIGINT) AS batch_pv,
    CAST(SUM(pageviews) FILTER (WHERE tier = 'auto_upload') AS BIGINT) AS upload_pv,
    COUNT(*) FILTER (WHERE tier = 'batch') AS nb, COUNT(*) FILTER (WHERE tier = 'auto_upload') AS nu
  FROM viewing_daily GROUP BY udate, countrycode, platform, episodeid, gender, age)
WHERE nb > 0 AND nu > 0 AND (batch_uv IS DISTINCT FROM upload_uv OR batch_pv IS DISTINCT FROM upload_pv)
"""

_LATE_ONE = """
SELECT '{name}' AS table_name, tier, CAST(date_trunc('month', {t}) AS DATE) AS month,
  CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE epoch(delivered_at) - epoch(CAST({t} AS TIMESTAMP)) >= {s}) AS BIGINT) AS late_rows,
  CAST(MAX(floor((epoch(delivered_at) - epoch(CAST({t} AS TIMESTAMP))) / 86400)) AS INTEGER) AS max_lag_days
FROM {name} GROUP BY tier, month
"""
LATE_ARRIVALS_SQL = " UNION ALL ".join(
    _LATE_ONE.format(name=n, t=t, s=4 * 86400)
    for n, t in (("viewing_daily", "udate"), ("checkout_visits", "udate"), ("loan_applications", "date")))
