"""Exactly-once micro-batch sinks for streaming aggregations.

:class:`BatchUpsertSink` receives the rows an aggregation updated in a
micro-batch (output mode ``update``) and writes them to
``<path>/batch_id=<n>/``, replacing that folder if the batch is replayed after
a restart.  Together with the query's checkpoint (which records committed
batches and the aggregation state) this gives exactly-once results: the
current value of a key is its row from the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import FileSystem


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id:012d}"


def last_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest micro-batch (before another one) that was written to ``path`` in full."""
    files = FileSystem(spark)
    ids = (int(name.partition("=")[2]) for name in reversed(files.list_dirs(path)))
    return next((i for i in ids if (before is None or i < before) and files.exists(f"{batch_folder(path, i)}/_SUCCESS")), None)


class BatchUpsertSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row written so far, with its batch id."""
        schema += ", batch_id bigint"
        return spark.read.schema(schema).parquet(self.path) if FileSystem(spark).exists(self.path) else spark.createDataFrame([], schema)

    def read_latest(self, spark: SparkSession, keys: Sequence[str], schema: str) -> DataFrame:
        """Current value of every key: its row from the latest batch that updated it."""
        rows = self.read_all(spark, schema)
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
        return latest.select(*keys, "_latest.*")
