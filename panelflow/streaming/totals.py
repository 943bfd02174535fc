"""Streaming daily totals of the viewing table and the cleansed checkout table.

Rows arrive in delivery order, possibly weeks after their day.  Each stream
is a native streaming aggregation keyed by day (or by cleanse cell): its state
lives in the query's checkpoint, and each micro-batch's updated keys go to an
exactly-once :class:`~panelflow.streaming.sinks.BatchUpsertSink`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.patterns import CHECKOUT_RULES, any_rule
from ..operators.projection import constant_projection
from ..plans.cleanse import CLEAN_CONSTANTS, CLEAN_KEYS, CLEAN_LAYOUT, CLEAN_MEASURE
from .sinks import BatchUpsertSink


def _start(agg: DataFrame, sink: BatchUpsertSink, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_daily_totals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Per-day sum of ``uniquevisitors``; every row counts, however late.

    The state is one small record per day (bounded by the calendar), so no
    watermark is needed to bound it.
    """
    agg = stream.groupBy("udate").agg(
        F.sum(F.col("uniquevisitors").cast("bigint")).alias("visitors"))
    return _start(agg, BatchUpsertSink(out_path), checkpoint, available_now, name)


def daily_totals(spark: SparkSession, out_path: str) -> DataFrame:
    return BatchUpsertSink(out_path).read_latest(spark, ["udate"], "udate date, visitors bigint")


def start_checkout_cleanse(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                           name: str | None = None) -> StreamingQuery:
    """Confirmed checkout rows summed per cleanse cell as they arrive."""
    confirmed = stream.filter(any_rule(CHECKOUT_RULES))
    agg = confirmed.groupBy(*CLEAN_KEYS).agg(F.sum(F.col(CLEAN_MEASURE).cast("bigint")).alias(CLEAN_MEASURE))
    return _start(agg, BatchUpsertSink(out_path), checkpoint, available_now, name)


def cleansed_checkouts(spark: SparkSession, out_path: str) -> DataFrame:
    cells = BatchUpsertSink(out_path).read_latest(
        spark, list(CLEAN_KEYS),
        "udate date, countrycode string, platform string, age string, gender string, uniqueguids bigint")
    return constant_projection(cells, CLEAN_LAYOUT, CLEAN_CONSTANTS)
