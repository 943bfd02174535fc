"""Grouped aggregations over the daily fact tables.

All aggregations are declarative ``groupBy().agg()`` with built-in functions,
so Spark plans a partial (map-side) aggregation before the shuffle: a hot key
that holds a large share of the rows is combined inside each task and crosses
the network once per task, not once per row.

Where nearly every row is a group of its own, combining first saves nothing and
takes memory for all rows of an input split.  Such groupings bring equal rows
:func:`together` first, in partitions of a fixed size, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task groups at a time where nearly every row is a group of its own, and the most it may group.
PARTITION_ROWS = 500_000
MOST_PARTITION_ROWS = 4 * PARTITION_ROWS


def null_safe_sum(col: str | Column) -> Column:
    """Sum as bigint with NULLs ignored, NULL when every value is NULL (SQL ``SUM``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("bigint"))


def zero_sum(col: str | Column) -> Column:
    """Sum as bigint with NULLs ignored, 0 when nothing is summed."""
    return F.coalesce(null_safe_sum(col), F.lit(0).cast("bigint"))


def dimension_sum(df: DataFrame, keys: Sequence[str], measure: str, count_rows: bool = True) -> DataFrame:
    """Sum ``measure`` per exact key combination; NULL keys group together."""
    aggs = [null_safe_sum(measure).alias(measure)]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return df.groupBy(*keys).agg(*aggs)


def daily_total(df: DataFrame, date_col: str, measure: str, out_col: str = "visitors") -> DataFrame:
    """Per-day sum of a per-row count.  It adds per-cell unique counts; it is not a distinct count."""
    return df.groupBy(date_col).agg(null_safe_sum(measure).alias(out_col))


def together(df: DataFrame, keys: Sequence[str], partition_rows: int = PARTITION_ROWS, most_rows: int = MOST_PARTITION_ROWS) -> DataFrame:
    """The same rows, those with equal keys in one partition of about ``partition_rows``.

    A ``groupBy`` on the keys then shuffles nothing.  The rows are counted first, which
    reads no columns of a stored table.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task writes rows out as it
    reads them; beyond, it first holds and sorts those of a whole input split.  So partitions
    grow up to ``most_rows`` before there are more of them than that.
    """
    rows = df.count()
    unsorted = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(min(rows // partition_rows + 1, max(rows // most_rows + 1, unsorted)), *keys)


def duplicate_groups(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
    """Every exact key combination held by more than one row, with its multiplicity ``n``.

    NULL equals NULL within a column.  With ``measures``, also counts the
    distinct measure tuples among the group's rows (NULLs counted as values).
    """
    df = together(df.select(*keys, *measures), [*keys, *measures])
    if not measures:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    tuples = df.groupBy(*keys, *measures).agg(F.count(F.lit(1)).alias("_n"))
    return (tuples.groupBy(*keys).agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_distinct_measures"))
            .filter(F.col("n") > 1))


def duplicate_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Distinct days of the key groups that hold more than one row, the NULL day included."""
    return duplicate_groups(df, keys).select(date_col).distinct()


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()
