"""Taking faulty deliveries back out of the published tables.

A withdrawal is recorded in the warehouse first, as the delivery folders whose data files no refresh
loads any more.  Then the tables that these folders reached are published again from what remains.
Other tables aren't written, landed files aren't touched, and readers keep a table's earlier version
until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from . import landing as L
from .published import version_history
from .refresh import DailyRefresh, LandingSource, RefreshConfig, Warehouse, record_withdrawal

WITHDRAWAL_SCHEMA = "table_id string, rows_before bigint, rows_after bigint, rewritten boolean"


def newest_delivery(source: LandingSource, table_id: str, tier: str = "auto_upload") -> str | None:
    """The folder of the table's greatest data file key, in byte order."""
    files = L.load_manifest(source.objects, (tier,)).filter(F.col("table_id") == table_id)
    return files.agg(F.max(K.folder(F.col("object_key")))).first()[0]


def _published_rows(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    return {r["table_id"]: r["rows"] for r in version_history(warehouse.published()).filter("visible_until is null").collect()}


def withdraw(spark: SparkSession, source: LandingSource, warehouse: Warehouse, folders: Collection[str], config: RefreshConfig) -> DataFrame:
    """Withdraw the data files directly in ``folders`` (``tier/topic/table/delivery``).

    One row per table published before or after, with its rows at both times; ``rewritten`` marks
    those with a data file in one of the folders.
    """
    before = _published_rows(spark, warehouse)
    key = F.col("object_key")
    files = source.objects.filter(K.is_data_file(key) & K.folder(key).isin(*folders))
    touched = [r[0] for r in files.select(K.table_id(key)).distinct().collect()]  # at most one for each folder
    if touched:
        record_withdrawal(spark, warehouse, folders)
        run = DailyRefresh(spark, source, Warehouse(spark, warehouse.roots), replace(config, only=touched))
        run.prepare()
        run.ingest()
        run.consolidate()
    after = _published_rows(spark, warehouse)
    return spark.createDataFrame([(i, before.get(i), after.get(i), i in touched) for i in sorted(before.keys() | after.keys())], WITHDRAWAL_SCHEMA)
