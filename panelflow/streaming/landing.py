"""Streams over the landing listing: table announcements and continuous ingest.

Discovery is a native streaming aggregation keyed by ``(tier, table_id)``:
the first landing time and key are a ``min`` over ``(landed_at, object_key)``
and the object count a ``count``, so the result is independent of arrival
order and micro-batch boundaries.

Continuous ingest (:class:`ContinuousIngest`) types and stages the lines of each
micro-batch when they land.  A schema sidecar may land after the data files of
its table; only then is that table staged again, from the copy of its landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import keys as K
from ..functions.fields import ColumnType
from ..plans import landing as L
from ..plans.ingest import position_column, small_methods, staged_rows
from .sinks import BatchUpsertSink, batch_folder, last_batch


def start_discovery(objects_stream: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    tier = K.segment(F.col("object_key"), 1)
    ids = objects_stream.select(tier.alias("tier"), K.table_id(F.col("object_key")).alias("table_id"),
                                "object_key", "landed_at")
    agg = ids.filter(F.col("tier").isin(*K.TIERS) & F.col("table_id").isNotNull()).groupBy("tier", "table_id").agg(
        F.min(F.struct("landed_at", "object_key")).alias("first"), F.count(F.lit(1)).alias("n_objects"))
    w = agg.writeStream.outputMode("update").foreachBatch(BatchUpsertSink(out_path)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def discovered_tables(spark: SparkSession, out_path: str) -> DataFrame:
    latest = BatchUpsertSink(out_path).read_latest(
        spark, ["tier", "table_id"],
        "tier string, table_id string, first struct<landed_at: timestamp, object_key: string>, n_objects bigint")
    return latest.select("tier", "table_id", F.col("first.landed_at").alias("first_landed"),
                         F.col("first.object_key").alias("first_key"), "n_objects")


class ContinuousIngest:
    """Staging tables that grow with each micro-batch of landed objects.

    The stream's rows are ``(object_key, line_no, line)``: one row per line of an object, and
    one with NULL line fields for an object without lines (markers, empty files).  Below ``root``,
    each micro-batch writes a folder of its own in each of three places, and a replayed batch only its own again:

    * ``landed``: the text as it came, by table;
    * ``staged``: typed and bad lines, by table.  Those of earlier batches stay as they are.  If a table's
      columns change, the batch stages all its lines, and the table begins anew with this batch;
    * ``tables``: every table found so far, with its sidecar, columns and first valid batch.  It is
      written last, so that readers see a batch in full or not at all.

    Once all objects have arrived, the staging tables equal those of one batch load, whatever the order.
    """

    LANDED = "object_key string, line_no int, line string, batch_id bigint, tier string, table_id string, role string"
    TABLES = ("tier string, table_id string, sidecar_key string, header string, status string, "
              "columns array<struct<name: string, type: string>>, since bigint")

    def __init__(self, spark: SparkSession, root: str, allow_list: DataFrame, dictionary: DataFrame, max_bad_lines: int = 0):
        self.spark, self.root, self.max_bad_lines = spark, root.rstrip("/"), max_bad_lines
        self.allow_list, self.dictionary = allow_list, dictionary
        self._current = False  # whether the stored tables follow the present allow-list and dictionary

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        self._current = False
        w = stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def _folder(self, part: str, batch_id: int) -> str:
        return batch_folder(f"{self.root}/{part}", batch_id)

    def _last_batch(self, before: int | None = None) -> int | None:
        return last_batch(self.spark, f"{self.root}/tables", before)

    def _tables(self, batch_id: int | None) -> dict[tuple[str, str], Row]:
        """What is known of each table after a batch: one row per table."""
        if batch_id is None:
            return {}
        return {(r["tier"], r["table_id"]): r for r in self.spark.read.schema(self.TABLES).parquet(self._folder("tables", batch_id)).collect()}

    def _landed(self, batch_id: int | None = None) -> DataFrame:
        folder = f"{self.root}/landed"
        return self.spark.read.schema(self.LANDED).option("basePath", folder).parquet(folder if batch_id is None else self._folder("landed", batch_id))

    # -- one micro-batch ------------------------------------------------
    def _batch(self, rows: DataFrame, batch_id: int) -> None:
        key = F.col("object_key")
        role = F.when(K.is_sidecar(key), "sidecar").when(K.is_data_file(key), "data").otherwise("other")
        named = rows.select("object_key", "line_no", "line", K.segment(key, 1).alias("tier"), K.table_id(key).alias("table_id"), role.alias("role"))
        named = named.filter(F.col("tier").isin(*K.TIERS) & F.col("table_id").isNotNull())
        named.write.mode("overwrite").partitionBy("tier", "table_id", "role").parquet(self._folder("landed", batch_id))

        known = self._tables(self._last_batch(before=batch_id))
        arrived = {tuple(r) for r in self._landed(batch_id).select("tier", "table_id", "role").distinct().collect()}
        described = {i for tier, i, role in arrived if tier == "batch" and role == "sidecar"}
        found = {(tier, i) for tier, i, _ in arrived} | set(known)
        tables = known
        if described or found != set(known) or not self._current:
            tables = self._resolve(found, known, described, batch_id)
        self._stage(tables, batch_id)
        self.spark.createDataFrame(list(tables.values()), self.TABLES).coalesce(1).write.mode("overwrite").parquet(self._folder("tables", batch_id))
        self._current = True

    def _headers(self, known: dict, described: set[str], batch_id: int) -> DataFrame:
        """The winning sidecar of each table; only those of tables that got one now are read."""
        kept = [(i, r["sidecar_key"], r["header"]) for (_, i), r in known.items() if r["sidecar_key"] and i not in described]
        headers = self.spark.createDataFrame(kept, "table_id string, object_key string, header string")
        if not described:
            return headers
        rows = self._landed().filter((F.col("batch_id") <= batch_id) & (F.col("tier") == "batch") & (F.col("role") == "sidecar")
                                     & F.col("table_id").isin(*described))
        return headers.unionByName(L.sidecar_match(rows.select("object_key").distinct(), rows.filter("line_no is not null")))

    def _resolve(self, found: set[tuple[str, str]], known: dict, described: set[str], batch_id: int) -> dict[tuple[str, str], Row]:
        """Every table with its columns by the sidecars so far; those with other columns than before begin anew."""
        headers = self._headers(known, described, batch_id).cache()
        listed = self.spark.createDataFrame(sorted(found), "tier string, table_id string")
        resolution = L.selected_resolution(None, None, self.allow_list, headers=headers, found=listed).cache()
        catalog = L.schema_catalog(self.spark, None, None, self.allow_list, self.dictionary, headers=headers, found=listed, resolution=resolution)
        columns: dict[tuple[str, str], list] = {}
        for r in catalog.orderBy("ordinal").select("tier", "table_id", "column_name", "sql_type").collect():
            columns.setdefault((r[0], r[1]), []).append(Row(name=r[2], type=r[3]))
        status = {(r["tier"], r["table_id"]): r["status"] for r in resolution.collect()}
        sidecars = {r["table_id"]: (r["object_key"], r["header"]) for r in headers.collect()}
        for cached in (headers, resolution):
            cached.unpersist()
        tables = {}
        for table in sorted(found):
            before, now = known.get(table), columns.get(table)
            since = before["since"] if before and before["columns"] == now else batch_id
            side = sidecars.get(table[1], (None, None)) if table[0] == "batch" else (None, None)
            tables[table] = Row(tier=table[0], table_id=table[1], sidecar_key=side[0], header=side[1], status=status.get(table), columns=now, since=since)
        return tables

    def _stage(self, tables: dict[tuple[str, str], Row], batch_id: int) -> None:
        """Type the batch's lines, and all lines of the tables that begin anew."""
        columns = {table: [(c["name"], c["type"]) for c in r["columns"]] for table, r in tables.items() if r["columns"]}
        anew = [f"{tier}/{i}" for (tier, i), r in tables.items() if r["since"] == batch_id and (tier, i) in columns]
        lines = self._landed(None if anew else batch_id)
        wanted = (F.col("batch_id") == batch_id) | F.concat_ws("/", "tier", "table_id").isin(*anew)  # of folders: others aren't read
        lines = lines.filter((F.col("role") == "data") & (F.col("batch_id") <= batch_id) & wanted & F.col("line_no").isNotNull())
        staged = staged_rows(self.spark, lines.select("object_key", "line_no", "line"), columns).drop("table")
        with small_methods(self.spark):
            staged.write.mode("overwrite").partitionBy("tier", "table_id", "line_status").parquet(self._folder("staged", batch_id))

    # -- read -----------------------------------------------------------
    def _staged(self, batch_id: int, tables: dict[tuple[str, str], Row], fields: str) -> DataFrame:
        """Staged lines of the tables, without those that a later batch has staged again."""
        since = self.spark.createDataFrame([(*table, r["since"]) for table, r in tables.items()], "tier string, table_id string, since bigint")
        rows = self.spark.read.schema(f"{fields}, batch_id bigint, tier string, table_id string, line_status string").parquet(f"{self.root}/staged")
        return rows.filter(F.col("batch_id") <= batch_id).join(F.broadcast(since), ["tier", "table_id"]).filter("batch_id >= since")

    def status(self) -> DataFrame:
        """One row per selected table: whether it loads, its rows, and its bad lines (NULL if its schema is invalid)."""
        last = self._last_batch()
        tables = {table: r for table, r in self._tables(last).items() if r["status"]}
        listed = self.spark.createDataFrame([(*table, r["status"] == "ok") for table, r in tables.items()], "tier string, table_id string, valid boolean")
        if not tables:
            counts = listed.select("tier", "table_id", F.lit(0).alias("good"), F.lit(0).alias("bad"))
        else:
            counts = self._staged(last, tables, "object_key string").groupBy("tier", "table_id").agg(
                F.count_if(F.col("line_status") == "good").alias("good"), F.count_if(F.col("line_status") == "bad").alias("bad"))
        bad = F.when(F.col("valid"), F.coalesce("bad", F.lit(0)))
        loaded = F.coalesce(bad <= self.max_bad_lines, F.lit(False))
        return listed.join(counts, ["tier", "table_id"], "left").select(
            "tier", "table_id", F.when(loaded, "loaded").otherwise("failed").alias("status"),
            F.when(loaded, F.coalesce("good", F.lit(0))).otherwise(0).cast("bigint").alias("rows_loaded"), bad.cast("bigint").alias("bad_lines"))

    def read(self, tier: str, table_id: str) -> DataFrame:
        """A staging table under its own column names; empty if the table has too many bad lines."""
        last = self._last_batch()
        table = self._tables(last)[tier, table_id]
        if not table["columns"]:
            raise ValueError(f"{tier}/{table_id} has no valid schema or isn't selected")
        typed = [(position_column(n, ColumnType(c["type"]).kind), ColumnType(c["type"]).spark_type, c["name"]) for n, c in enumerate(table["columns"])]
        rows = self._staged(last, {(tier, table_id): table}, ", ".join(f"{stored} {kind}" for stored, kind, _ in typed))
        n_bad = rows.filter("line_status = 'bad'").count()
        return rows.filter((F.col("line_status") == "good") & F.lit(n_bad <= self.max_bad_lines)).select(
            *(F.col(stored).alias(name) for stored, _, name in typed))
