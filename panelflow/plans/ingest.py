"""Typed load of landed text files into staging tables, with per-line quarantine.

Every selected table has a resolved schema (see :func:`panelflow.plans.landing.schema_catalog`).
Loading is done for all tables at once, not one table per job:

1. each landed line finds its table from its own key (a pure column
   expression, no join against the listing) and meets its table's schema
   through a broadcast of the per-table schema map (one row per table, of
   known size);
2. the line is split and every field typed once.  Tables differ in their
   column names, but few kinds of value stand at each position, so staging has
   a column for each position and kind that occurs: a short list that
   whole-stage code generation compiles, however many names there are;
3. every line is written once, typed (good lines) or with its reason and raw
   text (bad lines), in one partitioned write ``tier=/table=/line_status=``.
   No shuffle precedes the write: a landed file belongs to one table, so an
   input split writes into one or two partitions, and a large (hot) table is
   written by as many tasks as it has splits;
4. per-table line counts, read back from the written data, decide which
   tables load: a table with more bad lines than allowed loads nothing, so
   the good part this run wrote for it gives way to an empty table.

A source that reads files reports one it could not read as a row with an
``error`` instead of text.  Such a file fails its own table, whatever number
of bad lines is allowed.

The staging reader restores the table's own names and order from the catalog.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.fields import (ColumnType, kinds_by_position, line_problem, split_fields, typed_by_position, typed_field,
                                typed_line_problem)
from ..workspace import FileSystem, made_here

QUARANTINE_COLUMNS = ("tier", "table_id", "object_key", "line_no", "reason", "column_name", "line")
UNREADABLE = "unreadable"


def position_column(i: int, kind: str) -> str:
    """Storage name of the values of one kind at one position."""
    return f"c{i}_{kind}"


def table_lines(lines: DataFrame, tiers: Sequence[str] = K.TIERS) -> DataFrame:
    """Lines of data files, each with its tier and table id taken from its key."""
    key = F.col("object_key")
    tier = K.segment(key, 1)
    return lines.filter(tier.isin(*tiers) & K.is_data_file(key)).select(
        tier.alias("tier"), K.table_id(key).alias("table_id"), "object_key", "line_no", "line",
        *[c for c in ("error",) if c in lines.columns])


def typed_lines(lines: DataFrame, schemas: DataFrame, kinds: list[tuple[int, str]]) -> DataFrame:
    """Lines of every table in ``schemas`` with their typed fields and first problem (NULL if good).

    ``schemas`` holds one row per table and is broadcast, so the line table is never shuffled.
    """
    joined = table_lines(lines).join(F.broadcast(schemas), ["tier", "table_id"])
    split = joined.withColumn("fields", split_fields(F.col("line")))
    typed = split.select("*", *(typed_by_position(F.col("fields"), F.col("kinds"), i, kind).alias(position_column(i, kind))
                                for i, kind in kinds))
    problem = typed_line_problem(F.col("fields"), F.col("names"), F.col("kinds"), F.col("max_lens"),
                                 {(i, kind): F.col(position_column(i, kind)) for i, kind in kinds})
    if "error" in lines.columns:
        unreadable = F.struct(F.lit(UNREADABLE).alias("reason"), F.lit(None).cast("string").alias("column_name"))
        problem = F.when(F.col("error").isNotNull(), unreadable).otherwise(problem)
        typed = typed.withColumn("line", F.coalesce("error", "line"))
    return typed.withColumn("problem", problem)


def staged_rows(spark: SparkSession, lines: DataFrame, columns: Mapping[tuple[str, str], list[tuple[str, str]]]) -> DataFrame:
    """Each line of the given tables as staging stores it: typed if good, with its reason and text if bad.

    ``columns`` names the columns of each ``(tier, table_id)`` with their declared types.
    """
    # The schema map has one row per table and is known here.
    kinds = {table: [ColumnType(t).kind for _, t in cols] for table, cols in columns.items()}
    schemas = spark.createDataFrame(
        [(*table, K.physical_name(table[1]), [n for n, _ in cols], kinds[table], [ColumnType(t).max_len for _, t in cols])
         for table, cols in sorted(columns.items())],
        "tier string, table_id string, table string, names array<string>, kinds array<string>, max_lens array<int>")
    positions = kinds_by_position(kinds.values())
    ok = F.col("problem").isNull()
    return typed_lines(lines, schemas, positions).select(
        "tier", "table", "table_id", "object_key", "line_no", *(position_column(*p) for p in positions),
        F.col("problem.reason").alias("reason"), F.col("problem.column_name").alias("column_name"),
        F.when(~ok, F.col("line")).alias("line"), F.when(ok, F.lit("good")).otherwise(F.lit("bad")).alias("line_status"))


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Have the typing of lines run as compiled code, for the actions inside.

    The JVM never compiles a method of over 8,000 bytes.  The typing of all positions in one stage makes
    such a method, which then takes more than twice the time; below the limit, Spark splits it up.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def line_counts(staged: DataFrame) -> DataFrame:
    """Good and bad lines of each staged table; files that couldn't be read don't count."""
    lost = F.coalesce(F.col("reason") == UNREADABLE, F.lit(False))
    return staged.groupBy("tier", "table_id").agg(F.count_if(F.col("line_status") == "good").alias("good"),
                                                  F.count_if((F.col("line_status") == "bad") & ~lost).alias("bad"))


def bad_line_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("tier", "table_id", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("object_key").alias("n_files"),
        F.min("object_key").alias("first_key"))


def load_typed(lines: DataFrame, columns: Sequence[tuple[str, str]], max_bad_lines: int = 0) -> DataFrame:
    """Typed rows of one table's lines under ``columns`` ((name, declared type), in order).

    Keeps ``object_key`` and ``line_no``.  Returns no rows when more than
    ``max_bad_lines`` lines are bad (one scalar count decides that).
    """
    names = F.array(*[F.lit(n) for n, _ in columns])
    kinds = F.array(*[F.lit(ColumnType(t).kind) for _, t in columns])
    lens = F.array(*[F.lit(ColumnType(t).max_len).cast("int") for _, t in columns])
    fields = split_fields(F.col("line"))
    checked = lines.select("object_key", "line_no", fields.alias("fields"),
                           line_problem(fields, names, kinds, lens, len(columns)).alias("problem"))
    n_bad = checked.filter(F.col("problem").isNotNull()).count()
    good = checked.filter(F.col("problem").isNull())
    if n_bad > max_bad_lines:
        good = good.limit(0)
    vals = []
    for i, (n, t) in enumerate(columns):
        ct = ColumnType(t)
        vals.append(typed_field(F.get(F.col("fields"), i), ct.kind).cast(ct.spark_type).alias(n))
    return good.select("object_key", "line_no", *vals)


class Staging:
    """The staging namespaces of one run: a schema catalog and one partitioned dataset.

    Creating writes an empty, typed table for every cataloged one, so a table
    without landed lines exists as well.
    Loading writes every checked line once, partitioned by
    ``tier=/table=/line_status=``: good lines carry their typed values, bad
    lines their reason and raw text.  A staging table is the
    ``line_status=good`` part of its partition, the quarantine is every
    ``line_status=bad`` part.  No filter on the
    check result is needed before the write, so each line is split and
    checked exactly once.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.catalog_path = f"{self.run_dir}/staging_catalog"
        self.data_path = f"{self.run_dir}/staging"
        self._fs = FileSystem(spark)
        self._loaded_schema = None  # of the whole dataset; files of empty tables hold their own columns only

    # -- create ---------------------------------------------------------
    def create(self, catalog: DataFrame) -> None:
        """Write the catalog and an empty staging table for every cataloged table."""
        made_here(self.run_dir)
        catalog.write.mode("errorifexists").parquet(self.catalog_path)
        self._create_empty(self.all_columns().items())

    def _create_empty(self, tables: Iterable[tuple[tuple[str, str], list[tuple[str, str]]]]) -> None:
        """An empty file with the table's types for each table: too little for a Spark job each."""
        types = {"date": pa.date32(), "int": pa.int32(), "varchar": pa.string()}
        for (tier, table_id), columns in tables:
            kinds = [ColumnType(t).kind for _, t in columns]
            schema = pa.schema([("table_id", pa.string()), *((position_column(i, k), types[k]) for i, k in enumerate(kinds))])
            data = io.BytesIO()
            pq.write_table(schema.empty_table(), data)
            self._fs.write_bytes(f"{self._part(tier, table_id, True)}/empty.parquet", data.getvalue())

    def _rows(self, path: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(self._loaded_schema) if self._loaded_schema else reader).parquet(path)

    def catalog(self) -> DataFrame:
        return self.spark.read.parquet(self.catalog_path)

    def columns(self, tier: str, table_id: str) -> list[tuple[str, str]]:
        rows = (self.catalog().filter((F.col("tier") == tier) & (F.col("table_id") == table_id))
                .orderBy("ordinal").select("column_name", "sql_type").collect())
        return [(r[0], r[1]) for r in rows]

    def all_columns(self) -> dict[tuple[str, str], list[tuple[str, str]]]:
        """Columns of every cataloged table (one row per column, bounded by the catalog)."""
        out: dict[tuple[str, str], list[tuple[str, str, int]]] = {}
        for r in self.catalog().select("tier", "table_id", "ordinal", "column_name", "sql_type").collect():
            out.setdefault((r[0], r[1]), []).append((r[3], r[4], r[2]))
        return {k: [(n, t) for n, t, _ in sorted(v, key=lambda x: x[2])] for k, v in out.items()}

    def _part(self, tier: str, table_id: str, good: bool) -> str:
        status = "good" if good else "bad"
        return f"{self.data_path}/tier={tier}/table={K.physical_name(table_id)}/line_status={status}"

    # -- load -----------------------------------------------------------
    def load(self, lines: DataFrame, max_bad_lines: int = 0) -> DataFrame:
        """Validate and load every cataloged table in one pass; returns per-table counts and decisions."""
        columns = self.all_columns()
        out = staged_rows(self.spark, lines, columns)
        # No shuffle before the write: every landed file belongs to one table,
        # so each input split writes into one or two table partitions.
        with small_methods(self.spark):
            out.write.mode("append").partitionBy("tier", "table", "line_status").parquet(self.data_path)
        self._loaded_schema = out.schema
        staged = self._rows(self.data_path)
        unread = {}
        if "error" in lines.columns:  # the first file of each table that couldn't be read
            files = staged.filter((F.col("line_status") == "bad") & (F.col("reason") == UNREADABLE))
            first = files.groupBy("tier", "table_id").agg(F.min(F.struct("object_key", "line")).alias("lost"))
            unread = {(r["tier"], r["table_id"]): r["lost"] for r in first.collect()}
        counts = {table: (0, 0, None) for table in columns}
        for r in line_counts(staged).collect():
            table = r["tier"], r["table_id"]
            counts[table] = r["good"], r["bad"], unread.get(table)
        decided, failed = [], []
        for (tier, table_id), (good, bad, lost) in sorted(counts.items(), key=lambda x: x[0]):
            error = None
            if lost:
                error = f"unreadable file {lost['object_key']}: {lost['line']}"
            elif bad > max_bad_lines:
                error = f"{bad} bad lines, at most {max_bad_lines} allowed"
            if error:
                # A failed table keeps no rows: remove the good part this load wrote.
                self._fs.delete_own(self._part(tier, table_id, True))
                failed.append(((tier, table_id), columns[tier, table_id]))
            decided.append((tier, table_id, good, bad, error is None, error))
        self._create_empty(failed)
        return self.spark.createDataFrame(
            decided, "tier string, table_id string, good_lines bigint, bad_lines bigint, loaded boolean, error string")

    # -- read -----------------------------------------------------------
    def read(self, tier: str, table_id: str, columns: list[tuple[str, str]] | None = None,
             with_source: bool = False) -> DataFrame:
        """A staging table under its own column names, order and types."""
        columns = columns if columns is not None else self.columns(tier, table_id)
        path = self._part(tier, table_id, True)
        if self._fs.exists(path) and (self._loaded_schema or not with_source):
            src = [F.col("object_key"), F.col("line_no")] if with_source else []
            stored = (F.col(position_column(i, ColumnType(t).kind)).alias(n) for i, (n, t) in enumerate(columns))
            return self._rows(path).select(*src, *stored)
        schema = ", ".join(f"`{n}` {ColumnType(t).spark_type}" for n, t in columns)
        if with_source:
            schema = "object_key string, line_no int, " + schema
        return self.spark.createDataFrame([], schema)

    def row_counts(self) -> DataFrame:
        """Rows per cataloged staging table, from one read of the staging data."""
        tables = self.catalog().select("tier", "table_id").distinct()
        if not self._fs.exists(self.data_path):
            return tables.withColumn("rows", F.lit(0).cast("bigint"))
        loaded = (self._rows(self.data_path).filter(F.col("line_status") == "good")
                  .groupBy("tier", "table_id").agg(F.count(F.lit(1)).alias("n")))
        return tables.join(loaded, ["tier", "table_id"], "left").select(
            "tier", "table_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))

    def quarantine(self) -> DataFrame:
        if not self._loaded_schema or not self._fs.exists(self.data_path):
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in QUARANTINE_COLUMNS)).select(
                "tier", "table_id", "object_key", F.col("line_no").cast("int"), "reason", "column_name", "line")
        return (self._rows(self.data_path).filter(F.col("line_status") == "bad")
                .select(*QUARANTINE_COLUMNS))

    def exists(self) -> bool:
        """Whether any of this run's staging data is still present."""
        return self._fs.exists(self.catalog_path) or self._fs.exists(self.data_path)

    def drop_tables(self) -> None:
        """Remove the staged tables of this run and keep its quarantine and catalog for inquiries."""
        for tier, table_id in self.all_columns():
            self._fs.delete_own(self._part(tier, table_id, True))

    def drop(self) -> None:
        """Remove this run's staging data, quarantine included."""
        self._fs.delete_own(self.data_path)
        self._fs.delete_own(self.catalog_path)
