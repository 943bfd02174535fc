"""Per-day visitor totals that close each day after the run lag.

A day closes at midnight UTC of ``udate + lag_days + 1``.  Rows delivered before that count
towards the day; rows delivered at or after it come too late and are only counted.

Whether a row is on time depends on the row alone, so the totals are plain streaming sums and
rows may arrive in any order.  The state is one small record per day, bounded by the
calendar.  :class:`ClosingSink` writes the current figures of every day with each
micro-batch, from those of the batch before, so its work doesn't grow with their number.
It writes each day's total once more, as its closing record, when a delivery later than
its closing time has been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import SECONDS_PER_DAY
from ..workspace import FileSystem, made_here
from .sinks import BatchUpsertSink, batch_folder, last_batch

FIGURES_SCHEMA = "udate date, visitors bigint, on_time_rows bigint, dropped_rows bigint, closes bigint, newest bigint"
CLOSED_SCHEMA = "udate date, visitors bigint"


class ClosingSink:
    """Figures of every day below ``figures/``, closing records below ``closed/``; a replayed batch replaces its own."""

    def __init__(self, path: str):
        self.path = f"{path.rstrip('/')}/figures"
        self.closed = BatchUpsertSink(f"{path.rstrip('/')}/closed")

    def figures(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """One row per day, as the last batch (before another one) left it."""
        last = last_batch(spark, self.path, before)
        return spark.createDataFrame([], FIGURES_SCHEMA) if last is None else spark.read.schema(FIGURES_SCHEMA).parquet(batch_folder(self.path, last))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self.figures(spark, before=batch_id)
        latest_figures(earlier, batch).write.mode("overwrite").parquet(made_here(batch_folder(self.path, batch_id)))

        # Figures only grow, so a day that had closed by the earlier ones has its record.
        now = _closed(self.figures(spark))
        self.closed.write(now.join(_closed(earlier).select("udate"), "udate", "left_anti").select("udate", "visitors"), batch_id)
        files, unread = FileSystem(spark), last_batch(spark, self.path, before=batch_id - 1)
        if unread is not None and files.is_own(batch_folder(self.path, unread)):
            files.delete_own(batch_folder(self.path, unread))


def latest_figures(earlier: DataFrame, batch: DataFrame) -> DataFrame:
    """The figures of every day after a batch, in one partition.

    The few rows are brought together before they are sorted by day.  Sorting each shuffle partition
    and reading them all in one task would take that task a sort buffer for each of them.
    """
    values = F.struct(*(c for c in earlier.columns if c != "udate"))
    rows = earlier.withColumn("updated", F.lit(False)).unionByName(batch.withColumn("updated", F.lit(True)))
    return rows.repartition(1).groupBy("udate").agg(F.max_by(values, "updated").alias("latest")).select("udate", "latest.*")


def _closed(figures: DataFrame) -> DataFrame:
    """Days with rows on time whose closing time has passed: a later delivery was seen."""
    newest = figures.agg(F.max("newest")).first()[0]
    return figures.filter((F.col("on_time_rows") > 0) & (F.col("closes") <= F.lit(newest)))


def start_closing_totals(stream: DataFrame, out_path: str, checkpoint: str, lag_days: int = 3,
                         available_now: bool = True) -> StreamingQuery:
    closes = (F.unix_date("udate").cast("long") + (lag_days + 1)) * SECONDS_PER_DAY * 1_000_000
    delivered = F.unix_micros("delivered_at")
    on_time = delivered < closes
    figures = stream.groupBy("udate").agg(
        F.sum(F.when(on_time, F.col("uniquevisitors").cast("bigint"))).alias("visitors"),
        F.count_if(on_time).alias("on_time_rows"), F.count_if(~on_time).alias("dropped_rows"),
        F.max(closes).alias("closes"), F.max(delivered).alias("newest"))
    w = figures.writeStream.outputMode("update").foreachBatch(ClosingSink(out_path)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def closing_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Figures so far: one row per day with at least one on-time row."""
    figures = ClosingSink(out_path).figures(spark)
    return figures.filter(F.col("on_time_rows") > 0).select("udate", "visitors", "dropped_rows")


def closed_days(spark: SparkSession, out_path: str) -> DataFrame:
    """The closing record of every closed day, with its total at that moment."""
    return ClosingSink(out_path).closed.read_all(spark, CLOSED_SCHEMA).select("udate", "visitors")
