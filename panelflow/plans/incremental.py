"""Day-partitioned tables refreshed one day at a time.

Incremental jobs keep their published table partitioned by day
(``udate=<day>/``) and rewrite only the days an increment touches, with
Spark's dynamic partition overwrite: the new files of a day are committed
first and then replace that day's folder, so other days are never rewritten
and re-applying the same increment gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import timestamp_lit
from ..operators.joins import broadcast_if_small
from ..operators.sinks import TableStore
from . import cleanse as C
from . import restatement as RS
from ..workspace import ensure_checkpoint_dir


class DayPartitionedTable:
    """A table stored as one folder per day value of ``day_col``."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str], day_col: str = "udate"):
        self.spark, self.path, self.columns, self.day_col = spark, path.rstrip("/"), columns, day_col

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalance on the day: a day's rows go to few tasks (few files per
        # folder), and adaptive execution splits a day that is too large.
        return df.select(*self.columns).hint("rebalance", self.day_col)

    def write_all(self, df: DataFrame) -> None:
        self.schema = df.select(*self.columns).schema
        self._by_day(df).write.mode("overwrite").partitionBy(self.day_col).parquet(self.path)

    def rewrite_days(self, df: DataFrame) -> None:
        """Replace exactly the day folders present in ``df``; other days stay as they are."""
        (self._by_day(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.day_col).parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def read_days(self, days: DataFrame) -> DataFrame:
        return self.read().join(broadcast_if_small(days), self.day_col, "left_semi")


def _touched(df: DataFrame, since) -> DataFrame:
    return df.filter(F.col("delivered_at") >= timestamp_lit(since)).select("udate").distinct()


def refresh_touched_days(spark: SparkSession, checkouts: DataFrame, store: TableStore, name: str,
                         since: dt.datetime | str) -> DataFrame:
    """Cleanse rows delivered before ``since``, then recompute only the days that
    rows delivered since then touch, from all rows of those days."""
    table = DayPartitionedTable(spark, store.table_dir(name) + "/by_day", [c for c, _ in C.CLEAN_LAYOUT])
    before, _ = RS.split_by_delivery(checkouts, since)
    table.write_all(C.checkout_cleanse(before))
    days = _touched(checkouts, since)
    table.rewrite_days(C.checkout_cleanse(checkouts.join(broadcast_if_small(days), "udate", "left_semi")))
    return table.read()


def upsert_days(spark: SparkSession, viewing: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Publish the history tier, then let the increment replace every day it carries."""
    cols = list(RS.VIEW_COLUMNS)
    table = DayPartitionedTable(spark, store.table_dir(name) + "/by_day", cols)
    table.write_all(viewing.filter(F.col("tier") == "batch"))
    table.rewrite_days(viewing.filter(F.col("tier") == "auto_upload"))
    return table.read()


def merge_latest(spark: SparkSession, viewing: DataFrame, store: TableStore, name: str,
                 since: dt.datetime | str) -> DataFrame:
    """Latest-per-key table of rows delivered before ``since``, then merge the later rows
    day by day: only the days they touch are read, merged and rewritten."""
    cols = list(RS.VIEW_KEYS) + ["uniquevisitors", "pageviews", "delivered_at"]
    table = DayPartitionedTable(spark, store.table_dir(name) + "/by_day", cols)
    before, after = RS.split_by_delivery(viewing, since)
    table.write_all(RS.latest_by_key(before))
    days = after.select("udate").distinct()
    # The touched days are read back and materialised before their folders are
    # replaced, so the write never reads the files it overwrites.
    ensure_checkpoint_dir(spark)
    current = table.read_days(days).checkpoint(eager=True)
    table.rewrite_days(RS.merge_deliveries(current, after))
    return table.read()
