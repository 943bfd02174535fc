"""Table sinks: full replacement with safe visibility, positional append, multi-target writes.

A published table is a folder of complete versions::

    <root>/<table>/version-<20-digit stamp>/part-*.parquet, _SUCCESS

A replacement writes a new version folder; Spark's output committer creates
``_SUCCESS`` only after every task has committed, and readers always pick the
newest version that has it.  A write that fails or is stopped midway therefore
leaves the previous complete version visible, and re-running a replacement
yields the same content, never doubled.  The stamp is the time of the run in
nanoseconds, so the folders themselves record what readers saw when, and which
targets hold a version.  Old versions are left in place for readers that are
still using them, until :func:`panelflow.plans.published.clean_up` is asked to
remove them.

A table may carry the landed file of each row in ``SOURCE_COLUMN``; readers get
it only if they ask.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..workspace import FileSystem, ensure_checkpoint_dir, made_here

VERSION_PREFIX = "version-"
SUCCESS_MARKER = "_SUCCESS"


SOURCE_COLUMN = "_landed_file"


def version_name(nanoseconds: int) -> str:
    return f"{VERSION_PREFIX}{nanoseconds:020d}"


class TableNotFound(LookupError):
    pass


@dataclass
class TableStore:
    """Versioned tables below one root folder (a namespace)."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self._fs = FileSystem(self.spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def all_versions(self, name: str) -> dict[str, bool]:
        """Every version folder of a table, oldest first, and whether it is complete."""
        return {v: self._fs.exists(f"{self.table_dir(name)}/{v}/{SUCCESS_MARKER}")
                for v in self._fs.list_dirs(self.table_dir(name)) if v.startswith(VERSION_PREFIX)}

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        return [v for v, complete in self.all_versions(name).items() if complete]

    def current(self, name: str) -> str | None:
        vs = self.versions(name)
        return f"{self.table_dir(name)}/{vs[-1]}" if vs else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def tables(self) -> list[str]:
        return [t for t in self._fs.list_dirs(self.root) if self.exists(t)]

    def read(self, name: str, with_source: bool = False) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise TableNotFound(f"{self.root}/{name}")
        rows = self.spark.read.parquet(path)
        return rows if with_source else rows.drop(SOURCE_COLUMN)

    def replace(self, df: DataFrame, name: str, version: str | None = None) -> str:
        """Write ``df`` as the new complete version of ``name``; returns its folder."""
        path = f"{self.table_dir(name)}/{version or version_name(time.time_ns())}"
        if self._fs.exists(path):
            raise FileExistsError(path)
        df.write.mode("errorifexists").parquet(made_here(path))
        return path

    def next_version(self, name: str, nanoseconds: int) -> str:
        """The version name for that time, or the next one free if it is taken."""
        taken = self.all_versions(name)
        while version_name(nanoseconds) in taken:
            nanoseconds += 1
        return version_name(nanoseconds)

    def create_empty(self, name: str, schema: StructType) -> str:
        return self.replace(self.spark.createDataFrame([], schema), name)

    def append(self, df: DataFrame, name: str) -> None:
        """Positional ``INSERT ... SELECT``: columns matched by position and cast to the
        table's types, added as new files to the current version without rewriting it."""
        path = self.current(name)
        if path is None:
            raise TableNotFound(f"{self.root}/{name}")
        target = self.spark.read.parquet(path).schema
        if len(target.fields) != len(df.columns):
            raise ValueError(f"column count differs: table has {len(target.fields)}, input {len(df.columns)}")
        cols = [F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
        df.select(*cols).write.mode("append").parquet(path)


def replace_table(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Full refresh of ``name`` with ``df``; returns the table as read back."""
    store.replace(df, name)
    return store.read(name)


def append_table(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    store.append(df, name)
    return store.read(name)


def multi_target_write(spark: SparkSession, df: DataFrame, name: str, targets: Sequence[str]) -> DataFrame:
    """Compute ``df`` once, then replace ``name`` in every target in turn.

    The result is materialised with a reliable checkpoint (in the shared
    checkpoint folder, so it survives the loss of an executor) and every target
    receives a copy of the same rows.  One row per target: ``written`` with its
    row count, or ``failed`` with the error; a failure does not stop the others.
    """
    ensure_checkpoint_dir(spark)
    snapshot = df.checkpoint(eager=True)
    n_rows = snapshot.count()
    rows = []
    for target in targets:
        try:
            TableStore(spark, target).replace(snapshot, name)
            rows.append((target, "written", n_rows, None))
        except Exception as exc:  # reported per target, the others go on
            rows.append((target, "failed", None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, "target string, status string, rows bigint, error string")


LOAD_LOG_SCHEMA = "udate date, action_source string, action_type string, tablename string"


def append_load_log(spark: SparkSession, log_root: str, tier: str, actions: DataFrame) -> None:
    """Append a run's actions (``LOAD_LOG_SCHEMA``) to the tier's audit table; rows are never replaced."""
    actions.write.mode("append").parquet(f"{log_root.rstrip('/')}/load_log/tier={tier}")


def read_load_log(spark: SparkSession, log_root: str) -> DataFrame:
    path = f"{log_root.rstrip('/')}/load_log"
    if not FileSystem(spark).exists(path):
        return spark.createDataFrame([], LOAD_LOG_SCHEMA + ", tier string")
    return spark.read.parquet(path)
