"""Window operators over daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def previous_value(daily: DataFrame, date_col: str, value_col: str, out_col: str = "prev_visitors",
                   partition_cols: Sequence[str] = ()) -> DataFrame:
    """Attach the value of the nearest earlier present day of the same series.

    Gaps in the calendar are skipped, not filled; the first day of a series gets
    NULL, and a day with a NULL value passes its NULL on to the next day.  Call
    it on a series already reduced to one row per day (and per series).

    With ``partition_cols`` the window is partitioned by series.  A single
    series is still split: the lag is taken within each calendar year, and the
    first day of each year takes the last value of the previous present year
    from a per-year aggregate (one row per year), so no task holds the whole
    series.
    """
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(F.col(date_col).asc())
        return daily.withColumn(out_col, F.lag(F.col(value_col), 1).over(w))
    by_year = Window.partitionBy("_year").orderBy(F.col(date_col).asc())
    d = daily.withColumn("_year", F.year(date_col))
    d = d.withColumn("_lag", F.lag(F.col(value_col), 1).over(by_year)).withColumn(
        "_first", F.row_number().over(by_year) == 1)
    year_end = d.groupBy("_year").agg(F.max_by(F.col(value_col), F.col(date_col)).alias("_last"))
    # One row per present year, and a date has at most 9,999 distinct years: the
    # window over years is tiny and the broadcast size is bounded by the type.
    carry = year_end.select("_year", F.lag("_last", 1).over(Window.orderBy("_year")).alias("_carry"))
    out = d.join(F.broadcast(carry), "_year", "left")
    return out.select(*daily.columns,
                      F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")).alias(out_col))
