"""What the published folders hold: versions over time, targets that missed a table, and clean-up.

A version folder is named by the time of its run, has the same name in every target, and is complete
once Spark has marked it so.  The folders are therefore the only record needed: to tell which version
readers saw when, which target lacks the newest one, and which versions nobody needs any more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import keys as K
from ..operators.sinks import VERSION_PREFIX, TableStore
from ..workspace import FileSystem
from .ingest import Staging

HISTORY_SCHEMA = "table_id string, published_at timestamp, rows bigint, visible_until timestamp"
REPAIR_SCHEMA = "table_id string, target string, repaired boolean, error string"


def _row_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(name, version, rows)`` of each version folder, from the footers of its files."""
    folder = r"/([^/]+)/(version-\d+)/[^/]+$"
    file = F.col("_metadata.file_path")
    rows = spark.read.schema("no_column int").parquet(*paths)  # tables differ in their columns, and none is needed
    files = rows.groupBy(file.alias("file")).count()  # names are taken apart once a file, not once a row
    return files.groupBy(F.regexp_extract("file", folder, 1).alias("name"), F.regexp_extract("file", folder, 2).alias("version")).agg(
        F.sum("count").alias("count"))


def version_rows(store: TableStore) -> DataFrame:
    """``(name, version, table_id, published_at, rows)`` of every complete version, repeats counted."""
    spark = store.spark
    versions = [(name, v, K.logical_name(name), int(v.removeprefix(VERSION_PREFIX)) // 1000)
                for name in store.tables() for v in store.versions(name)]  # folders, not rows
    listed = spark.createDataFrame(versions, "name string, version string, table_id string, micros bigint")
    if versions:
        counted = _row_counts(spark, [f"{store.table_dir(name)}/{v}" for name, v, *_ in versions])
    else:
        counted = spark.createDataFrame([], "name string, version string, count bigint")
    return listed.join(counted, ["name", "version"], "left").select(
        "name", "version", "table_id", F.timestamp_micros("micros").alias("published_at"), F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))


def version_history(store: TableStore) -> DataFrame:
    """Every complete version of each table, with the time until which readers saw it (NULL for the newest)."""
    following = F.lead("published_at").over(Window.partitionBy("name").orderBy("version"))
    return version_rows(store).withColumn("visible_until", following).select("table_id", "published_at", "rows", "visible_until")


def repair_targets(spark: SparkSession, targets: Sequence[str], expected: Mapping[str, str] | None = None,
                   staged: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Give each target the newest version of every table that it lacks; one row for each one that was lacking.

    The rows come from a target that has the version.  A run that has just published can also name the
    version ``expected`` of each table, and give the rows of those that reached no target (``staged``).
    Another repair finds nothing to do.
    """
    stores = {root: TableStore(spark, f"{root.rstrip('/')}/published") for root in targets}
    files, results, expected = FileSystem(spark), [], expected or {}
    for name in sorted({name for store in stores.values() for name in files.list_dirs(store.root)} | set(expected)):
        held = {root: store.all_versions(name) for root, store in stores.items()}
        newest = max([v for versions in held.values() for v, complete in versions.items() if complete] + [expected.get(name, "")])
        holders = [root for root, versions in held.items() if versions.get(newest)]
        if not newest or len(holders) == len(targets):
            continue
        rows = spark.read.parquet(f"{stores[holders[0]].table_dir(name)}/{newest}") if holders else staged(name)
        for root in (r for r in targets if r not in holders):
            error = None
            try:
                if newest in held[root]:  # what a failed write left
                    files.delete_own(f"{stores[root].table_dir(name)}/{newest}")
                stores[root].replace(rows, name, newest)
            except Exception as exc:  # the other tables and targets go on
                error = f"{type(exc).__name__}: {exc}"
            results.append((K.logical_name(name), root, error is None, error))
    return spark.createDataFrame(results, REPAIR_SCHEMA)


def clean_up(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Remove all but the newest ``keep`` complete versions of each table, incomplete ones, and leftover staging.

    To be run between refreshes.  Only what this process made is deleted; files of other processes
    stay.  Returns ``(table_id, published_at, kept, rows)`` for every complete version that there was,
    with the rows read back afterwards, NULL if removed.
    """
    if keep < 1:
        raise ValueError("readers need at least one version")
    root = root.rstrip("/")
    store, files = TableStore(spark, f"{root}/published"), FileSystem(spark)
    before = version_rows(store).select("name", "version", "table_id", "published_at").collect()  # one row per folder
    for name in files.list_dirs(store.root):
        versions = store.all_versions(name)
        kept = {v for v, complete in versions.items() if complete}
        kept = set(sorted(kept)[-keep:])
        for path in (f"{store.table_dir(name)}/{v}" for v in versions if v not in kept):
            if files.is_own(path):
                files.delete_own(path)
    for run in files.list_dirs(f"{root}/runs"):
        if files.is_own(f"{root}/runs/{run}"):
            Staging(spark, f"{root}/runs/{run}").drop()
    listed = spark.createDataFrame(before, "name string, version string, table_id string, published_at timestamp")
    left = version_rows(store).select("name", "version", "rows", F.lit(True).alias("kept"))
    return listed.join(left, ["name", "version"], "left").select(
        "table_id", "published_at", F.coalesce("kept", F.lit(False)).alias("kept"), "rows")
