"""Trace published rows back to what landed: line counts by day, and the files behind duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.fields import parse_date_text, split_fields
from ..operators.sinks import SOURCE_COLUMN, TableStore
from ..sources.tables import MEASURES, time_column
from .ingest import table_lines

BY_DAY_SCHEMA = "table_id string, day date, batch_lines bigint, upload_lines bigint, published_rows bigint, balanced boolean"
FILES_SCHEMA = "table_id string, day date, object_key string, repeated_rows bigint, shared_rows bigint"


def _time_column(columns: Sequence[str]) -> str | None:
    return time_column(columns) if {"date", "udate"} & set(columns) else None


def _day(columns: Sequence[str]):
    """The day of a published row, NULL in tables without a time column."""
    name = _time_column(columns)
    return (F.col(name).cast("date") if name else F.lit(None).cast("date")).alias("day")


def reconciliation_by_day(spark: SparkSession, lines: DataFrame, published: TableStore, table_ids: Sequence[str]) -> DataFrame:
    """Landed lines of each tier against published rows, for each published table and day.

    Days are taken from the landed text itself, so a fault of the load shows as an imbalance.
    """
    if not table_ids:
        return spark.createDataFrame([], BY_DAY_SCHEMA)
    tables = {i: published.read(K.physical_name(i)) for i in table_ids}
    places = [(i, t.columns.index(_time_column(t.columns)) if _time_column(t.columns) else None) for i, t in tables.items()]
    places = spark.createDataFrame(places, "table_id string, place int")  # one row per published table
    day = parse_date_text(F.get(split_fields(F.col("line")), F.col("place")))
    landed = (table_lines(lines).join(F.broadcast(places), "table_id").groupBy("table_id", day.alias("day"))
              .agg(F.count_if(F.col("tier") == "batch").alias("batch_lines"), F.count_if(F.col("tier") == "auto_upload").alias("upload_lines")))
    counted = [t.groupBy(_day(t.columns)).agg(F.count("*").alias("published_rows")).select(F.lit(i).alias("table_id"), "day", "published_rows")
               for i, t in tables.items()]
    sides = landed.withColumn("published_rows", F.lit(0)).unionByName(
        reduce(DataFrame.unionByName, counted).withColumns({"batch_lines": F.lit(0), "upload_lines": F.lit(0)}))
    counts = ("batch_lines", "upload_lines", "published_rows")
    return (sides.groupBy("table_id", "day").agg(*(F.sum(c).cast("bigint").alias(c) for c in counts))
            .withColumn("balanced", F.col("published_rows") == F.col("batch_lines") + F.col("upload_lines")))


def duplicate_files(rows: DataFrame) -> DataFrame:
    """``(day, object_key, repeated_rows, shared_rows)``: the landed files behind the repeated keys of one table.

    ``rows`` carry their landed file in ``SOURCE_COLUMN``.  Keys are all columns but the measures and
    compare exactly, NULL equal to NULL.  A first pass counts hashes of the keys alone, so only rows
    whose hash repeats are grouped by their own, possibly long, values.
    """
    keys = [c for c in rows.columns if c not in MEASURES and c != SOURCE_COLUMN]
    # Columns are renamed, as a table may use any name.
    rows = rows.select(_day(rows.columns), F.col(SOURCE_COLUMN).alias("object_key"), *(F.col(f"`{c}`").alias(f"key_{i}") for i, c in enumerate(keys)))
    keys = [f"key_{i}" for i in range(len(keys))]
    hashed = rows.withColumn("hash", F.xxhash64(*keys) if keys else F.lit(0))
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    per_file = hashed.join(repeated, "hash", "left_semi").groupBy(*keys, "day", "object_key").agg(F.count("*").alias("n"))
    per_key = per_file.groupBy(*keys).agg(F.sum("n").alias("total"), F.count("*").alias("files")).filter("total > 1")
    same = reduce(lambda a, b: a & b, (per_file[k].eqNullSafe(per_key[k]) for k in keys), F.lit(True))
    shared = F.when(F.col("files") > 1, F.col("n")).otherwise(0)
    return per_file.join(per_key, same).groupBy("day", "object_key").agg(
        F.sum("n").cast("bigint").alias("repeated_rows"), F.sum(shared).cast("bigint").alias("shared_rows"))


def duplicate_source_files(spark: SparkSession, published: TableStore, table_ids: Sequence[str]) -> DataFrame:
    """:func:`duplicate_files` of each published table named."""
    found = [duplicate_files(published.read(K.physical_name(i), with_source=True)).select(F.lit(i).alias("table_id"), "*") for i in table_ids]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], FILES_SCHEMA)
