"""Row numbers and running sums within groups of any size, without one task per group.

A plain window takes a whole group into one task, so a source with a third of all documents
would be one task's work.  Here each group is dealt over `parts` buckets by a hash of the
order columns; running sums start anew in each bucket and are raised by the total of the
group's earlier buckets, taken from a table of one row per group and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def running_sum(rows: DataFrame, groups: list[str], value: Column, order: list[str], to: str,
                parts: int = PARTS) -> DataFrame:
    """`rows` with column `to`: the sum of `value` over the earlier rows of the same group.

    The order within a group is a fixed shuffle: by a hash of the `order` columns, then by
    these columns.  Together with the group they should name a row; equal rows come in any order.
    """
    dealt = rows.withColumns({"_hash": F.xxhash64(*order), "_value": value}).withColumn("_part", F.expr(f"pmod(_hash, {parts})"))
    totals = dealt.groupBy(*groups, "_part").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)), F.col("_part").alias("_p"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    within = Window.partitionBy(*groups, "_part").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(totals, same).withColumn(to, F.col("_within") + F.col("_before"))
            .drop("_hash", "_value", "_part", "_total", "_p", "_before", "_within", *(f"_g{i}" for i in range(len(groups)))))


def row_slots(rows: DataFrame, groups: list[str], order: list[str], to: str, parts: int = PARTS) -> DataFrame:
    """`rows` numbered from 0 without gaps within each group."""
    return running_sum(rows, groups, F.lit(1).cast("long"), order, to, parts)


def join_in_parts(rows: DataFrame, table: DataFrame, key: str, name: str, parts: int = 8) -> DataFrame:
    """`rows` joined to `table`, which has one row for each `key`, where few keys may hold most of `rows`.

    Rows of a key are dealt to `parts` tasks by a hash of `name`, and `table` is copied to each.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(name), F.lit(parts)).cast("int"))
    table = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.join(table, [key, "_part"]).drop("_part")
