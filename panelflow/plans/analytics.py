"""Reporting jobs over the daily fact tables: rankings, rollups, sketches, distributions.

Design notes for large inputs:

* every ranking aggregates first and ranks the (much smaller) aggregate; a
  ``row_number() <= k`` filter lets Spark insert a per-partition group limit
  before the window's shuffle;
* approximate distinct counts and quantiles use mergeable sketches
  (HyperLogLog++ and Greenwald-Khanna) that aggregate map-side;
* a hot key (one episode holding a large share of rows) only ever meets
  partially aggregated data, never a per-row shuffle or a per-key collection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.change import exceeds
from ..functions.dates import date_lit, month_start
from ..operators.aggregates import daily_total, null_safe_sum, zero_sum
from ..operators.joins import broadcast_if_small
from ..operators.windows import previous_value
from ..sources.tables import time_column
from ..workspace import ensure_checkpoint_dir
from .quality import PERCENT_CHANGE_SQL, percent_changes


def strip_ws(c):
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def top_episodes_monthly(df: DataFrame, k: int = 10) -> DataFrame:
    totals = (df.filter(F.col("episodeid").isNotNull())
              .groupBy(month_start(F.col("udate")).alias("month"), "episodeid")
              .agg(null_safe_sum("pageviews").alias("pageviews_total")))
    w = Window.partitionBy("month").orderBy(F.col("pageviews_total").desc_nulls_last(), F.col("episodeid").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "episodeid", "pageviews_total")


def viewing_rollup(df: DataFrame) -> DataFrame:
    """Monthly visitors per (country, platform), per country, and per month."""
    g = (df.groupBy(month_start(F.col("udate")).alias("month"), "countrycode", "platform")
         .agg(null_safe_sum("uniquevisitors").alias("visitors")))
    # Roll up the already aggregated cells: the rollup's row expansion only
    # multiplies the small monthly cell table, not the input rows.
    r = g.rollup("month", "countrycode", "platform").agg(
        F.sum("visitors").alias("visitors"), F.grouping_id("month", "countrycode", "platform").alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 0)
    return r.filter(F.col("gid").isin(0, 1, 3)).select("month", level.cast("int").alias("level"), "countrycode",
                                                       "platform", F.col("visitors").cast("bigint").alias("visitors"))


def monthly_visitors_by_country(df: DataFrame) -> DataFrame:
    country = F.upper(strip_ws(F.col("countrycode")))
    return df.groupBy(month_start(F.col("udate")).alias("month"), country.alias("country")).agg(
        null_safe_sum("uniquevisitors").alias("visitors"), null_safe_sum("pageviews").alias("pageviews"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_distinct_episodes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(month_start(F.col("udate")).alias("month")).agg(
        F.approx_count_distinct("episodeid", rsd).cast("double").alias("episodes"),
        F.count(F.lit(1)).alias("n_rows"))


def visitor_quantiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("uniquevisitors", [0.5, 0.99], accuracy)
    return (df.filter(F.col("uniquevisitors").isNotNull()).groupBy("platform")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("platform", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p99")))


def hot_key_report(df: DataFrame, columns=("countrycode", "platform", "episodeid", "gender", "age"), k: int = 5) -> DataFrame:
    """Most frequent values of each key column and their share of all rows.

    The columns are unpivoted into ``(column_name, value)`` pairs and counted
    with a partially aggregated ``groupBy``; the per-column top ``k`` is a
    ``row_number() <= k`` window, which Spark limits per partition before its
    shuffle.  The share's denominator is the table's row count (one scalar).
    """
    total = df.count()
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("p")
    counts = (df.select(*columns).select(pairs).select("p.column_name", "p.value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int"), "value", "n_rows",
        (F.col("n_rows") / F.lit(float(total) if total else None)).alias("share"))


def loan_approval_rates(df: DataFrame) -> DataFrame:
    purpose = F.replace(F.lower(strip_ws(F.col("loanpurpose"))), F.lit(" "), F.lit("_"))
    decision = F.lower(strip_ws(F.col("approved")))
    yes, no = decision.isin("y", "yes"), decision.isin("n", "no")
    out = df.groupBy(purpose.alias("purpose"), "creditscore").agg(
        zero_sum("uniquevisitors").alias("applicants"),
        zero_sum(F.when(yes, F.col("uniquevisitors"))).alias("approved_applicants"),
        zero_sum(F.when(yes | no, F.col("uniquevisitors"))).alias("decided"))
    rate = F.when(F.col("decided") == 0, F.lit(None).cast("double")).otherwise(
        F.col("approved_applicants") / F.col("decided"))
    return out.withColumn("rate", rate)


def loan_amount_histogram(df: DataFrame, width: int = 5000) -> DataFrame:
    bin_start = (F.floor(F.col("loanamount") / F.lit(width)) * width).cast("int")
    return df.groupBy(F.year("date").cast("int").alias("year"), bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), zero_sum("uniquevisitors").alias("applicants"))


def episode_lifetime(df: DataFrame) -> DataFrame:
    return df.filter(F.col("episodeid").isNotNull()).groupBy("episodeid").agg(
        F.min("udate").alias("first_day"), F.max("udate").alias("last_day"),
        F.count_distinct("udate").alias("days_present"), null_safe_sum("pageviews").alias("pageviews_total"))


def sigma_clip(spark: SparkSession, df: DataFrame, start: dt.date | str = "2024-01-01", k: float = 3.0) -> DataFrame:
    """Outlier days of the daily visitor totals by iterated k-sigma clipping.

    Each round computes the mean and population standard deviation of the days
    still kept (one distributed aggregate), marks every kept day farther than
    ``k`` deviations as removed in that round, and stops when a round removes
    nothing or the deviation is 0.  Every round that continues removes at least
    one day, so there are at most as many rounds as days.  The per-day series
    is checkpointed to the shared checkpoint folder after each round so the
    plan does not grow with the number of rounds.
    """
    ensure_checkpoint_dir(spark)
    series = (daily_total(df.filter(F.col("udate") >= date_lit(start)), "udate", "uniquevisitors")
              .filter(F.col("visitors").isNotNull())
              .select("udate", "visitors", F.lit(None).cast("int").alias("round"),
                      F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("stddev")))
    state = series.checkpoint(eager=True)
    rnd = 0
    while True:
        rnd += 1
        kept = state.filter(F.col("round").isNull())
        stats = kept.agg(F.avg(F.col("visitors").cast("double")).alias("m"),
                         F.stddev_pop(F.col("visitors").cast("double")).alias("s")).first()
        m, s = stats["m"], stats["s"]
        if m is None or s is None or s == 0:
            break
        far = F.col("round").isNull() & (F.abs(F.col("visitors").cast("double") - F.lit(m)) > F.lit(k * s))
        state = state.select(
            "udate", "visitors",
            F.when(far, F.lit(rnd)).otherwise(F.col("round")).alias("round"),
            F.when(far, F.lit(m)).otherwise(F.col("mean")).alias("mean"),
            F.when(far, F.lit(s)).otherwise(F.col("stddev")).alias("stddev"),
        ).checkpoint(eager=True)
        if state.filter(F.col("round") == rnd).limit(1).count() == 0:
            break
    return state.filter(F.col("round").isNotNull())


def forecast_anomaly(df: DataFrame, weeks: int = 8, k: float = 3.0, min_history: int = 4) -> DataFrame:
    """Expected daily visitor total from the same weekday of the previous ``weeks`` weeks.

    For each present day, the expectation is the mean of the totals on the same
    weekday within the ``weeks`` preceding weeks, and the spread their
    population standard deviation (floored at 1% of the expectation and at 1
    visitor).  A day is flagged when it lies more than ``k`` spreads from the
    expectation; days with fewer than ``min_history`` earlier same-weekday
    totals get no expectation.  All windows run over the per-day series, one
    partition per weekday.
    """
    daily = daily_total(df, "udate", "uniquevisitors").filter(F.col("visitors").isNotNull())
    dnum = F.unix_date("udate")
    w = (Window.partitionBy(F.dayofweek("udate")).orderBy(dnum).rangeBetween(-7 * weeks, -1))
    v = F.col("visitors").cast("double")
    out = daily.select(
        "udate", "visitors",
        F.avg(v).over(w).alias("expected"),
        F.stddev_pop(v).over(w).alias("spread"),
        F.count(v).over(w).alias("history"),
    )
    spread = F.greatest(F.col("spread"), F.abs(F.col("expected")) * 0.01, F.lit(1.0))
    score = (F.col("visitors") - F.col("expected")) / spread
    return out.select(
        "udate", "visitors", F.col("expected"), spread.alias("spread"),
        F.when(F.col("history") >= min_history, score).alias("score"),
        F.coalesce((F.col("history") >= min_history) & (F.abs(score) > k), F.lit(False)).alias("flagged"),
    )


CHECKOUT_SUFFIXES = ("$checkouts", "$checkouts_qp")


def checkout_share(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Each checkout table's monthly share of the visitors of all of them; ``tables`` by table id.

    Tables of another kind, or without a time column or ``uniqueguids``, count in no total.
    None if no table is left.
    """
    monthly = [
        rows.select(F.lit(table_id).alias("table_id"), F.trunc(F.col(time_column(rows.columns)), "month").alias("month"), "uniqueguids")
        for table_id, rows in tables.items()
        if table_id.endswith(CHECKOUT_SUFFIXES) and "uniqueguids" in rows.columns and {"date", "udate"} & set(rows.columns)]
    if not monthly:
        return None
    visitors = (reduce(DataFrame.unionByName, monthly).filter(F.col("month").isNotNull())
                .groupBy("month", "table_id").agg(zero_sum("uniqueguids").alias("visitors")))
    total = F.sum("visitors").over(Window.partitionBy("month"))  # one row per table
    return visitors.withColumn("share", F.when(total != 0, F.col("visitors") / total))


def source_months(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Visitors, page views and rows of every table by month, country and platform; ``tables`` by table id.

    Tables may have any columns: one that a table lacks, and an empty country or platform, is NULL.
    Visitors are ``uniquevisitors``, or ``uniqueguids`` in tables without it.  None without tables.
    """
    def column(rows: DataFrame, kind: str, *names: str):
        found = [F.col(f"`{n}`") for n in names if n in rows.columns]
        return (found[0] if found else F.lit(None)).try_cast(kind)

    parts = [rows.select(
        F.lit(table_id).alias("table_id"), month_start(column(rows, "date", "date", "udate")).alias("month"),
        F.nullif(F.upper(strip_ws(column(rows, "string", "countrycode"))), F.lit("")).alias("country"),
        F.nullif(column(rows, "string", "platform"), F.lit("")).alias("platform"),
        column(rows, "bigint", "uniquevisitors", "uniqueguids").alias("visitors"), column(rows, "bigint", "pageviews").alias("pageviews"))
        for table_id, rows in tables.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("table_id", "month", "country", "platform").agg(
        null_safe_sum("visitors").alias("visitors"), null_safe_sum("pageviews").alias("pageviews"), F.count(F.lit(1)).alias("n_rows")) if parts else None


# A season's episode: a show, a colon or space, and the numbers of season and episode.
EPISODE_PATTERN = r"(?s)^(.+)[: ][sS]([0-9]{1,4})[eE]([0-9]{1,4})\z"


def season_retention(df: DataFrame) -> DataFrame:
    """Each episode's visitors against the season's first episode and the one before.

    Ids that don't name a season and an episode are left out.  Rows are summed by id first, so
    each id is taken apart once.
    """
    ids = df.groupBy(F.rtrim("episodeid").alias("id")).agg(null_safe_sum("uniquevisitors").alias("visitors"))
    part = lambda n: F.regexp_extract("id", EPISODE_PATTERN, n)
    episodes = (ids.filter(F.col("id").rlike(EPISODE_PATTERN))
                .groupBy(part(1).alias("show"), part(2).cast("int").alias("season"), part(3).cast("int").alias("episode"))
                .agg(null_safe_sum("visitors").alias("visitors")))
    season = Window.partitionBy("show", "season").orderBy("episode")  # at most 10,000 episodes
    share = lambda of: F.when(of != 0, F.col("visitors") / of)
    return episodes.withColumn("of_first", share(F.first("visitors").over(season))).withColumn(
        "of_previous", share(F.lag("visitors").over(season)))


def variation_drivers(df: DataFrame, threshold: float = 10.0, columns=("countrycode", "platform", "episodeid", "gender", "age"), k: int = 5) -> DataFrame:
    """The ``k`` values of each column that moved most on every day whose total changed by over ``threshold`` percent.

    Only rows of such a day or of the present day before it are counted.  A day can be both, so that each
    value's daily sum counts at most twice.
    """
    days = previous_value(percent_changes(df), "udate", "udate", "before")
    swings = days.filter(exceeds(F.col("pct_diff"), threshold)).select("udate", "before")
    role = lambda day, now: F.struct(F.col(day).alias("day"), F.lit(now).alias("now"))
    roles = swings.select(F.col("udate").alias("swing"), F.inline(F.array(role("udate", True), role("before", False))))
    roles = broadcast_if_small(roles)  # two for each day of the calendar at most

    values = F.inline(F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in columns)))
    daily = (df.join(roles.select("day").distinct(), df["udate"] == F.col("day"), "left_semi")
             .select("udate", "uniquevisitors", values).groupBy("udate", "dimension", "value").agg(zero_sum("uniquevisitors").alias("sum")))
    moved = daily.join(roles, daily["udate"] == F.col("day")).groupBy(F.col("swing").alias("udate"), "dimension", "value").agg(
        zero_sum(F.when(F.col("now"), F.col("sum"))).alias("visitors"), zero_sum(F.when(~F.col("now"), F.col("sum"))).alias("prev_visitors"))
    moved = moved.withColumn("change", F.col("visitors") - F.col("prev_visitors")).filter("change <> 0")
    largest = Window.partitionBy("udate", "dimension").orderBy(F.abs("change").desc(), F.col("value").asc_nulls_last())
    return moved.withColumn("rank", F.row_number().over(largest)).filter(F.col("rank") <= k).select(
        "udate", "dimension", F.col("rank").cast("int").alias("rank"), "value", "visitors", "prev_visitors", "change")


SEASON_RETENTION_SQL = r"""
WITH ids AS (SELECT rtrim(episodeid, ' ') AS id, uniquevisitors FROM viewing_daily),
parts AS (SELECT regexp_extract(id, '(?s)^(.+)[: ][sS]([0-9]{1,4})[eE]([0-9]{1,4})\z', ['show', 'season', 'episode']) AS p, uniquevisitors
          FROM ids WHERE regexp_matches(id, '(?s)^(.+)[: ][sS]([0-9]{1,4})[eE]([0-9]{1,4})\z')),
e AS (SELECT p.show AS "show", CAST(p.season AS INTEGER) AS season, CAST(p.episode AS INTEGER) AS episode,
             CAST(SUM(uniquevisitors) AS BIGINT) AS visitors FROM parts GROUP BY 1, 2, 3)
SELECT *, visitors / NULLIF(FIRST_VALUE(visitors) OVER w, 0) AS of_first, visitors / NULLIF(LAG(visitors) OVER w, 0) AS of_previous
FROM e WINDOW w AS (PARTITION BY "show", season ORDER BY episode)
"""

VARIATION_DRIVERS_SQL = f"""
WITH days AS (SELECT udate, pct_diff, LAG(udate) OVER (ORDER BY udate) AS before FROM ({PERCENT_CHANGE_SQL})),
swings AS (SELECT udate, before FROM days WHERE pct_diff > 10 OR pct_diff < -10),
v AS (
  SELECT udate, 'countrycode' AS dimension, countrycode AS value, uniquevisitors AS n FROM viewing_daily
  UNION ALL SELECT udate, 'platform', platform, uniquevisitors FROM viewing_daily
  UNION ALL SELECT udate, 'episodeid', episodeid, uniquevisitors FROM viewing_daily
  UNION ALL SELECT udate, 'gender', gender, uniquevisitors FROM viewing_daily
  UNION ALL SELECT udate, 'age', age, uniquevisitors FROM viewing_daily),
both_days AS (
  SELECT s.udate, dimension, value, n AS now, 0 AS earlier FROM swings s JOIN v ON v.udate = s.udate
  UNION ALL SELECT s.udate, dimension, value, 0, n FROM swings s JOIN v ON v.udate = s.before),
c AS (SELECT udate, dimension, value, CAST(COALESCE(SUM(now), 0) AS BIGINT) AS visitors,
             CAST(COALESCE(SUM(earlier), 0) AS BIGINT) AS prev_visitors FROM both_days GROUP BY 1, 2, 3),
r AS (SELECT *, visitors - prev_visitors AS change,
             ROW_NUMBER() OVER (PARTITION BY udate, dimension ORDER BY ABS(visitors - prev_visitors) DESC, value ASC NULLS LAST) AS rank
      FROM c WHERE visitors <> prev_visitors)
SELECT udate, dimension, CAST(rank AS INTEGER) AS rank, value, visitors, prev_visitors, change FROM r WHERE rank <= 5
"""

TOP_EPISODES_MONTHLY_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, episodeid, pageviews_total FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY pageviews_total DESC NULLS LAST, episodeid) AS rank
  FROM (SELECT CAST(date_trunc('month', udate) AS DATE) AS month, episodeid,
               CAST(SUM(pageviews) AS BIGINT) AS pageviews_total
        FROM viewing_daily WHERE episodeid IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

VIEWING_ROLLUP_SQL = """
SELECT month, CAST(CASE GROUPING(countrycode, platform) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       countrycode, platform, CAST(SUM(uniquevisitors) AS BIGINT) AS visitors
FROM (SELECT CAST(date_trunc('month', udate) AS DATE) AS month, * EXCLUDE (udate) FROM viewing_daily)
GROUP BY GROUPING SETS ((month, countrycode, platform), (month, countrycode), (month))
"""

MONTHLY_VISITORS_BY_COUNTRY_SQL = """
SELECT CAST(date_trunc('month', udate) AS DATE) AS month,
       upper(regexp_replace(countrycode, '^\\s+|\\s+$', '', 'g')) AS country,
       CAST(SUM(uniquevisitors) AS BIGINT) AS visitors, CAST(SUM(pageviews) AS BIGINT) AS pageviews,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM viewing_daily GROUP BY 1, 2
"""

LOAN_APPROVAL_RATES_SQL = """
SELECT purpose, creditscore, applicants, approved_applicants, decided,
       CASE WHEN decided = 0 THEN NULL ELSE approved_applicants / decided END AS rate
FROM (
  SELECT replace(lower(regexp_replace(loanpurpose, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS purpose, creditscore,
    CAST(COALESCE(SUM(uniquevisitors), 0) AS BIGINT) AS applicants,
    CAST(COALESCE(SUM(uniquevisitors) FILTER (WHERE lower(regexp_replace(approved, '^\\s+|\\s+$', '', 'g')) IN ('y', 'yes')), 0) AS BIGINT) AS approved_applicants,
    CAST(COALESCE(SUM(uniquevisitors) FILTER (WHERE lower(regexp_replace(approved, '^\\s+|\\s+$', '', 'g')) IN ('y', 'yes', 'n', 'no')), 0) AS BIGINT) AS decided
  FROM loan_applications GROUP BY 1, 2)
"""

LOAN_AMOUNT_HISTOGRAM_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(floor(loanamount / 5000) * 5000 AS INTEGER) AS bin_start,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COALESCE(SUM(uniquevisitors), 0) AS BIGINT) AS applicants
FROM loan_applications GROUP BY 1, 2
"""

EPISODE_LIFETIME_SQL = """
SELECT episodeid, MIN(udate) AS first_day, MAX(udate) AS last_day, CAST(COUNT(DISTINCT udate) AS BIGINT) AS days_present,
       CAST(SUM(pageviews) AS BIGINT) AS pageviews_total
FROM viewing_daily WHERE episodeid IS NOT NULL GROUP BY episodeid
"""

HOT_KEY_REPORT_SQL = """
WITH p AS (
  SELECT 'countrycode' AS column_name, countrycode AS value FROM viewing_daily
  UNION ALL SELECT 'platform', platform FROM viewing_daily
  UNION ALL SELECT 'episodeid', episodeid FROM viewing_daily
  UNION ALL SELECT 'gender', gender FROM viewing_daily
  UNION ALL SELECT 'age', age FROM viewing_daily),
c AS (SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS n_rows FROM p GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value ASC NULLS LAST) AS rank,
             SUM(n_rows) OVER (PARTITION BY column_name) AS total FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n_rows, n_rows / total AS share FROM r WHERE rank <= 5
"""
