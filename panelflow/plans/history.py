"""What the data checks would have reported on every past run, on the data as it stood then.

Rows land late, so a check sees less than there is now.  Running each check again for each day of
history would read the table thousands of times.  Instead, one pass notes for each day which run
first saw its rows, and every finding is then valid for a known span of runs.  After that pass,
work is bounded by days times runs, whatever the size of the table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.change import exceeds, percent_change
from ..functions.dates import HISTORY_START, as_date, utc_date
from ..operators.aggregates import null_safe_sum
from ..operators.joins import calendar_spine
from ..operators.windows import previous_value
from ..sources.tables import key_columns, time_column
from ..workspace import ensure_checkpoint_dir
from .quality import CHECK_ORDER, DUPLICATE, MISSING, VARIATION


def _during(df: DataFrame, first: Column, last: Column, *columns: str | Column) -> DataFrame:
    """Each row once for every run from ``first`` to ``last`` (numbers of days), as ``run``; none if they cross."""
    return df.filter(first <= last).select(F.explode(F.sequence(first, last)).alias("run"), *columns)


def second_sightings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(day, run)``: the first run that saw some key of that day twice.

    A first pass counts hashes of the keys, so only rows whose hash repeats are grouped by their own values.
    """
    hashed = rows.withColumn("hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    per_run = hashed.join(repeated, "hash", "left_semi").groupBy(*keys, "day", "run").agg(F.count("*").alias("n"))
    # A key has one entry for each run at most.
    runs = per_run.groupBy(*keys, "day").agg(F.sort_array(F.collect_list(F.struct("run", "n"))).alias("runs"))
    first, second = F.get("runs", F.lit(0)), F.get("runs", F.lit(1))
    twice = F.when(first["n"] > 1, first["run"]).otherwise(second["run"])
    return runs.select("day", twice.alias("run")).filter("run is not null").groupBy("day").agg(F.min("run").alias("run"))


def check_history(spark: SparkSession, df: DataFrame, first_run: dt.date | str, last_run: dt.date | str, lag_days: int = 3,
                  lookback_days: int = 1, start: dt.date | str = HISTORY_START, threshold: float = 10.0,
                  measure: str = "uniquevisitors", run_hour: int = 5) -> DataFrame:
    """``(execution_date, check, n_findings, needless)`` for every run and check, also without findings.

    The run of a date starts at ``run_hour`` UTC on the next day and sees the rows delivered before.
    A finding is needless if the same check of the same date doesn't give it on the whole table:
    late rows have since filled the day or levelled the swing.
    """
    ensure_checkpoint_dir(spark)
    lo, hi = (F.lit((as_date(d) - dt.date(1970, 1, 1)).days) for d in (first_run, last_run))
    keys = [f"key_{i}" for i, _ in enumerate(key_columns(df.columns))]
    run = F.unix_date(utc_date(F.col("delivered_at") - F.expr(f"INTERVAL {int(run_hour)} HOURS")))
    rows = df.select(F.unix_date(time_column(df.columns)).alias("day"), F.greatest(run, lo).alias("run"), F.col(measure).alias("visitors"),
                     *(F.col(c).alias(k) for k, c in zip(keys, key_columns(df.columns))))
    # A few numbers for each day and run, read several times.
    daily = rows.groupBy("day", "run").agg(null_safe_sum("visitors").alias("visitors")).checkpoint()

    calendar = calendar_spine(spark, start, as_date(last_run) - dt.timedelta(days=lag_days)).select(F.unix_date("day").alias("day"))
    seen = calendar.join(daily.groupBy("day").agg(F.min("run").alias("seen")), "day", "left")
    missing = _during(seen, F.greatest(F.col("day") + lag_days, lo), F.least(F.col("seen") - 1, hi), F.col("seen").isNotNull().alias("needless"))

    repeated = _during(second_sightings(rows, keys), F.col("run"), hi, F.lit(False).alias("needless"))

    reach = lag_days + lookback_days  # a run compares the days after its own date minus this
    then = _during(daily, F.col("run"), F.least(F.col("day") + reach - 1, hi), "day", "visitors")
    then = then.groupBy("run", "day").agg(null_safe_sum("visitors").alias("visitors"))
    swing = exceeds(percent_change(F.col("visitors"), F.col("before")), threshold)
    swings = previous_value(then, "day", "visitors", "before", ["run"]).filter(swing).select("run", "day")
    now = daily.filter("day is not null").groupBy("day").agg(null_safe_sum("visitors").alias("visitors"))
    now = now.withColumn("date", F.date_from_unix_date("day"))
    now = previous_value(previous_value(now, "date", "visitors", "before"), "date", "day", "day_before").filter(swing).select("day", "day_before")
    lasting = F.coalesce(F.col("day_before") > F.col("run") - reach, F.lit(False))
    varied = swings.join(now, "day", "left").select("run", (~lasting).alias("needless"))

    found = reduce(DataFrame.unionByName, (
        part.groupBy("run").agg(F.count("*").alias("n_findings"), F.count_if("needless").alias("needless")).withColumn("check", F.lit(check))
        for check, part in ((MISSING, missing), (DUPLICATE, repeated), (VARIATION, varied))))
    runs = calendar_spine(spark, first_run, last_run, "execution_date").select(
        "execution_date", F.unix_date("execution_date").alias("run"), F.explode(F.array(*map(F.lit, CHECK_ORDER))).alias("check"))
    return runs.join(found, ["run", "check"], "left").select(
        "execution_date", "check", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_findings", "needless")))
