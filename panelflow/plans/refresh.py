"""The daily refresh: prepare, ingest, consolidate, cleanse, check and report.

Storage layout below a warehouse root (one root per target)::

    <root>/published/<table>/version-*/     published tables (complete versions only)
    <root>/reports/<name>/version-*/        run status and check report (replaced per run)
    <root>/load_log/tier=<tier>/            audit rows, appended by every run
    <root>/withdrawn/                       delivery folders that no run loads any more
    <root>/runs/<run id>/                   this run's staging namespaces and quarantine

Every run works in a fresh run folder, so stopping a run at any point and
starting it again needs no cleanup: the new run clears the staging that earlier
runs of this process left, rebuilds it from the landed files, publishes complete
new versions (or nothing), and replaces the status and report tables.  Only the
load log keeps the rows of both runs.

Failures stay where they arise.  A file that can't be read fails its own table; a
target that can't be written misses the table, and `published.repair_targets`
catches up on it; a check that fails is named in `problems`, and the other
checks are reported.  Cleanse and checks use what the main target holds.

The per-table publish jobs are independent Spark jobs submitted from a small
thread pool; each reads only its own staging partitions.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.dates import HISTORY_START, as_date, run_dates, timestamp_lit
from ..operators.sets import SchemaMismatch, tier_union
from ..operators.joins import broadcast_if_small
from ..operators.sinks import LOAD_LOG_SCHEMA, SOURCE_COLUMN, TableStore, append_load_log, read_load_log
from ..sources.landing import list_objects, read_lines
from ..sources.tables import key_columns, time_column
from ..workspace import FileSystem, ensure_checkpoint_dir
from . import cleanse as C
from . import landing as L
from . import quality as Q
from .ingest import Staging
from .published import repair_targets, version_history

STATUS_SCHEMA = "stage string, tier string, table_id string, status string, error string"
PUBLISH_SCHEMA = "table_id string, status string, rows bigint, error string"
TARGET_SCHEMA = "table_id string, target string, status string, rows bigint, error string"
PROBLEM_SCHEMA = "step string, table_id string, error string"
INGEST_SCHEMA = "tier string, table_id string, status string, rows_loaded bigint, bad_lines bigint, error string"


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a named step."""


@dataclass(frozen=True)
class LandingSource:
    """The landed objects, their lines, and the two configuration tables.

    ``sidecar_lines`` are those of the schema sidecars alone, where they can be had
    without reading the data files; if unset, they are taken from ``lines``.
    """

    objects: DataFrame
    lines: DataFrame
    allow_list: DataFrame
    dictionary: DataFrame
    sidecar_lines: DataFrame | None = None

    def landed_before(self, when: dt.datetime) -> LandingSource:
        """The store as it was at that time."""
        objects = self.objects.filter(F.col("landed_at") < timestamp_lit(when))
        keys = broadcast_if_small(objects.select("object_key"))
        sides = None if self.sidecar_lines is None else self.sidecar_lines.join(keys, "object_key", "left_semi")
        return replace(self, objects=objects, lines=self.lines.join(keys, "object_key", "left_semi"), sidecar_lines=sides)


def record_withdrawal(spark: SparkSession, warehouse: Warehouse, folders: Collection[str]) -> None:
    """Have all later runs leave out the data files directly in these delivery folders."""
    spark.createDataFrame([(f,) for f in folders], "folder string").write.mode("append").parquet(f"{warehouse.main}/withdrawn")


def _remaining_lines(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Landed lines without those of withdrawn data files; sidecars stay."""
    record = f"{warehouse.main}/withdrawn"
    if not FileSystem(spark).exists(record):
        return lines
    key = F.col("object_key")
    withdrawn = broadcast_if_small(spark.read.parquet(record).distinct())
    return lines.join(withdrawn, K.is_data_file(key) & (K.folder(key) == F.col("folder")), "left_anti")


def landing_store(spark: SparkSession, root: str, allow_list: DataFrame, dictionary: DataFrame) -> LandingSource:
    """The source for a landing folder or object store, listed once.

    Schemas are found by reading the sidecars alone, and loading reads the data files alone.
    """
    ensure_checkpoint_dir(spark)
    objects = list_objects(spark, root).checkpoint()
    key = F.col("object_key")
    return LandingSource(objects, read_lines(spark, root, objects.filter(K.is_data_file(key))), allow_list, dictionary,
                         read_lines(spark, root, L.sidecars(objects).join(objects, "object_key").select(objects.columns)))


@dataclass
class RefreshConfig:
    execution_date: dt.date | str
    cleanse_table: str = "shopmarket$checkouts_qp"
    watch: Sequence[str] = ("streamco$stream", "vidhub$streaming_qp")
    lag_days: int = 3
    lookback_days: int = 1
    start: dt.date | str = HISTORY_START
    threshold: float = 10.0
    max_bad_lines: int = 0
    only: Sequence[str] = ()
    skip_tiers: Sequence[str] = ()
    publish_threads: int = 4
    stop_after: str | None = None  # a step name; stops the run there (controlled restarts)
    run_time: dt.datetime | None = None  # when readers see what the run publishes; now, if unset


@dataclass
class Warehouse:
    """One or more warehouse roots receiving the same writes; the first is the main one."""

    spark: SparkSession
    roots: Sequence[str]
    run_id: str = field(default_factory=lambda: f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")

    @property
    def main(self) -> str:
        return self.roots[0].rstrip("/")

    def published(self, root: str | None = None) -> TableStore:
        return TableStore(self.spark, f"{(root or self.main).rstrip('/')}/published")

    def reports(self, root: str | None = None) -> TableStore:
        return TableStore(self.spark, f"{(root or self.main).rstrip('/')}/reports")

    def staging(self) -> Staging:
        return Staging(self.spark, f"{self.main}/runs/{self.run_id}")


def _rows_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


class DailyRefresh:
    """Runs the steps of one daily refresh and keeps their results."""

    def __init__(self, spark: SparkSession, source: LandingSource, warehouse: Warehouse, config: RefreshConfig):
        self.spark, self.src, self.wh, self.cfg = spark, source, warehouse, config
        if source.sidecar_lines is None:
            self.src = replace(source, sidecar_lines=source.lines)
        self.src = replace(self.src, lines=_remaining_lines(spark, source.lines, warehouse))
        self.staging = warehouse.staging()
        self.status_rows: list[tuple] = []
        self.catalog: DataFrame | None = None
        self.ingest_rows: list[tuple] = []
        self.publish_rows: list[tuple] = []
        self.target_rows: list[tuple] = []
        self.problem_rows: list[tuple] = []
        self.report: DataFrame | None = None
        self.log_rows: dict[str, list[tuple]] = {}
        self.versions: dict[str, str] = {}  # storage name of each table written, and its version
        self.main_tables: set[str] = set()  # tables that the main target received from this run
        when = config.run_time
        self.run_nanoseconds = time.time_ns() if when is None else (when - EPOCH) // dt.timedelta(microseconds=1) * 1000

    # ------------------------------------------------------------------
    def _step_done(self, name: str) -> None:
        if self.cfg.stop_after == name:
            raise RunStopped(name)

    def _log(self, tier: str, source: str, action: str, table_id: str) -> None:
        self.log_rows.setdefault(tier, []).append((as_date(self.cfg.execution_date), source, action, table_id))

    # -- prepare --------------------------------------------------------
    def _reset_staging(self) -> None:
        """Clear what earlier runs left in staging; another process's files are left to it and named."""
        files = FileSystem(self.spark)
        for run_id in files.list_dirs(f"{self.wh.main}/runs"):
            left = Staging(self.spark, f"{self.wh.main}/runs/{run_id}")
            if run_id != self.wh.run_id and left.exists():
                try:
                    left.drop()
                except PermissionError as exc:
                    self._problem("prepare", None, exc)

    def prepare(self) -> DataFrame:
        """Resolve schemas of the selected tables and create this run's staging tables."""
        s, cfg = self.src, self.cfg
        self._reset_staging()
        sides = s.lines if s.sidecar_lines is None else s.sidecar_lines
        # Discovery results are one row per table or sidecar: computed once and
        # kept in memory for the steps of this run.  Materialising them gives
        # the optimizer their measured size, so later joins against them are
        # planned as broadcasts without a shuffle when they are small.
        found = L.table_discovery(s.objects).cache()
        headers = L.sidecar_match(s.objects, sides).cache()
        found.count()
        headers.count()
        resolution = L.selected_resolution(s.objects, sides, s.allow_list, cfg.only, cfg.skip_tiers,
                                           headers=headers, found=found).cache()
        decisions = resolution.collect()  # one row per table
        catalog = L.schema_catalog(self.spark, s.objects, sides, s.allow_list, s.dictionary, cfg.only,
                                   cfg.skip_tiers, headers=headers, found=found, resolution=resolution)
        self.staging.create(catalog)
        self.catalog = self.staging.catalog()
        for r in decisions:
            if r["status"] == "ok":
                self.status_rows.append(("create", r["tier"], r["table_id"], "created", None))
                self._log(r["tier"], "create", "created", r["table_id"])
            else:
                err = f"invalid schema sidecar {r['sidecar_key']}: empty or repeated column name"
                if "error" in r and r["error"]:
                    err = f"unreadable schema sidecar {r['sidecar_key']}: {r['error']}"
                self.status_rows.append(("create", r["tier"], r["table_id"], "failed", err))
                self._log(r["tier"], "create", "failed", r["table_id"])
        for cached in (found, headers, resolution):
            cached.unpersist()
        self._step_done("prepare")
        return self.catalog

    # -- ingest ---------------------------------------------------------
    def ingest(self) -> DataFrame:
        decided = {(r["tier"], r["table_id"]): r for r in
                   self.staging.load(self.src.lines, self.cfg.max_bad_lines).collect()}
        rows = []
        for stage, tier, table_id, status, err in [r for r in self.status_rows if r[0] == "create"]:
            if status == "failed":
                rows.append((tier, table_id, "failed", 0, None, f"create failed: {err}"))
                continue
            d = decided[tier, table_id]
            rows.append((tier, table_id, "loaded" if d["loaded"] else "failed", d["good_lines"] if d["loaded"] else 0, d["bad_lines"], d["error"]))
        for tier, table_id, status, _, _, error in rows:
            self.status_rows.append(("load", tier, table_id, status, error))
            self._log(tier, "load", status, table_id)
        self.ingest_rows = rows
        self._step_done("ingest")
        return _rows_df(self.spark, rows, INGEST_SCHEMA)

    def failed_layouts(self) -> dict[tuple[str, str], list[str] | None]:
        """Column names of each tier's table, for tables that failed to load in some tier; None if the sidecar is invalid."""
        failed = {i for _, i, status, *_ in self.ingest_rows if status == "failed"}
        columns = self.staging.all_columns()
        return {(tier, i): [n for n, _ in columns[tier, i]] if (tier, i) in columns else None
                for tier, i, *_ in self.ingest_rows if i in failed}

    # -- consolidate ----------------------------------------------------
    def staged_union(self, table_id: str) -> DataFrame:
        """Both tiers of a loaded table under the batch tier's columns, with the landed file of each row."""
        tiers = (self.staging.read(tier, table_id, with_source=True).drop("line_no") for tier in K.TIERS)
        return tier_union(*(rows.withColumnRenamed("object_key", SOURCE_COLUMN) for rows in tiers))

    def _publish_one(self, table_id: str) -> tuple:
        try:
            union = self.staged_union(table_id)
        except SchemaMismatch as exc:
            return (table_id, "failed", None, f"SchemaMismatch: {exc}")
        loaded = sum(n for _, i, status, n, *_ in self.ingest_rows if i == table_id and status == "loaded")
        staged = union.count()
        if staged != loaded:
            return (table_id, "failed", None, f"{staged} rows are staged, {loaded} were loaded")
        errors = self._write_targets(union, table_id, K.physical_name(table_id), staged)
        return (table_id, "failed", None, "; ".join(errors)) if errors else (table_id, "published", staged, None)

    def _write_targets(self, df: DataFrame, table_id: str, name: str, rows: int | None) -> list[str]:
        """Replace a table in each target on its own; a failed target keeps its earlier version.

        All targets get the same version name, which tells later which of them miss it.
        """
        errors = []
        version = self.versions[name] = self.wh.published().next_version(name, self.run_nanoseconds)
        for root in self.wh.roots:
            try:
                self.wh.published(root).replace(df, name, version)
                self.target_rows.append((table_id, root, "published", rows, None))
                if root == self.wh.roots[0]:
                    self.main_tables.add(table_id)
            except Exception as exc:
                errors.append(f"{root}: {type(exc).__name__}: {exc}")
                self.target_rows.append((table_id, root, "failed", None, errors[-1]))
        return errors

    def _problem(self, step: str, table_id: str | None, exc: Exception) -> None:
        self.problem_rows.append((step, table_id, f"{type(exc).__name__}: {exc}"))

    def consolidate(self, drop_staging: bool = True) -> DataFrame:
        loaded = {(t, i) for t, i, st, *_ in self.ingest_rows if st == "loaded"}
        ids = sorted({i for _, i, *_ in self.ingest_rows})
        to_publish = [i for i in ids if ("batch", i) in loaded and ("auto_upload", i) in loaded]
        with ThreadPoolExecutor(max_workers=max(1, self.cfg.publish_threads)) as pool:
            published = dict(zip(to_publish, pool.map(self._publish_one, to_publish)))
        rows = []
        for i in ids:
            rows.append(published.get(i, (i, "skipped", None, None)))
        self.publish_rows = rows
        for table_id, status, _, err in rows:
            self.status_rows.append(("publish", None, table_id, status, err))
        if drop_staging:
            self.staging.drop_tables()
        self._step_done("consolidate")
        return _rows_df(self.spark, rows, PUBLISH_SCHEMA)

    def repair_targets(self) -> DataFrame:
        """Write the tables again to the targets that missed them; to be called while staging is there.

        One row per table and target: the first outcome, whether the repair wrote it, and the rows now there.
        """
        reports = self.wh.reports()
        reports.replace(_rows_df(self.spark, self.target_rows, TARGET_SCHEMA), "targets")  # lasts if the repair doesn't
        repaired = repair_targets(self.spark, self.wh.roots, self.versions, lambda name: self.staged_union(K.logical_name(name)))
        repaired = {(r["table_id"], r["target"]) for r in repaired.collect() if r["repaired"]}
        counts = {(r["table_id"], root): r["rows"] for root in self.wh.roots
                  for r in version_history(self.wh.published(root)).filter("visible_until is null").collect()}  # one row per table
        rows = [(i, root, "written" if status == "published" else "failed", error, (i, root) in repaired, counts.get((i, root)))
                for i, root, status, _, error in self.target_rows]
        return _rows_df(self.spark, rows, "table_id string, target string, first_status string, error string, repaired boolean, rows bigint")

    # -- cleanse --------------------------------------------------------
    def cleanse(self) -> None:
        name = K.physical_name(self.cfg.cleanse_table)
        if self.cfg.cleanse_table not in self.main_tables:
            self._step_done("cleanse")
            return
        try:
            clean = C.checkout_cleanse(self.wh.published().read(name))
            self._write_targets(clean, self.cfg.cleanse_table + " (cleansed)", name + "_clean", None)
        except Exception as exc:  # such as a table without the checkout columns
            self._problem("cleanse", self.cfg.cleanse_table, exc)
        self._step_done("cleanse")

    # -- checks ---------------------------------------------------------
    def _check(self, check: str, table_id: str) -> DataFrame:
        """The report row of one check on one published table."""
        cfg = self.cfg
        rd = run_dates(cfg.execution_date, cfg.lag_days, cfg.lookback_days)
        rows = self.wh.published().read(K.physical_name(table_id))
        day = time_column(rows.columns)
        if check == Q.MISSING:
            found = Q.missing_dates(self.spark, rows, cfg.start, rd.cutoff, day).select("day")
        elif check == Q.DUPLICATE:
            found = Q.duplicate_dates(rows, key_columns(rows.columns), day).select(F.col(day).alias("day"))
        else:
            found = Q.daily_variation(rows, rd.from_date, cfg.threshold, day, "uniquevisitors").select(F.col(day).alias("day"))
        name = F.lit(check).alias("check"), F.lit(table_id).alias("table_name")
        return Q.report(found.select("day", *name), self.spark.range(1).select(*name))

    def checks(self) -> DataFrame:
        """Run each check and store its result on its own, at the same time; then the report of all that ended."""
        watched = [t for t in self.cfg.watch if t in self.main_tables]
        planned = [(check, t) for t in watched for check in Q.CHECK_ORDER if check != Q.VARIATION or t == self.cfg.watch[0]]
        folder = f"{self.staging.run_dir}/checks"

        def store(numbered):
            n, (check, table_id) = numbered
            try:
                self._check(check, table_id).write.parquet(f"{folder}/{n}")
                return f"{folder}/{n}"
            except Exception as exc:  # such as a table without the measure, or a value that isn't a date
                self._problem(check, table_id, exc)

        with ThreadPoolExecutor(max_workers=len(Q.CHECK_ORDER)) as pool:
            stored = [path for path in pool.map(store, enumerate(planned)) if path]
        self.report = (self.spark.read.parquet(*stored) if stored else
                       _rows_df(self.spark, [], "check string, table_name string, passed boolean, n_findings bigint, detail string"))
        self.wh.reports().replace(self.report, "check_report")
        self._step_done("checks")
        return self.wh.reports().read("check_report")

    # -- status and log -------------------------------------------------
    def status_table(self) -> DataFrame:
        return ordered_status(self.spark, self.status_rows)

    def status_with_rows(self) -> DataFrame:
        """One row per stage, tier and table, with the rows that the stage gave the table; NULL if it failed or was skipped."""
        rows = {("load", tier, i): n for tier, i, status, n, *_ in self.ingest_rows if status == "loaded"}
        rows |= {("publish", None, i): n for i, status, n, _ in self.publish_rows if status == "published"}
        rows |= {(stage, tier, i): 0 for stage, tier, i, status, _ in self.status_rows if status == "created"}
        return _rows_df(self.spark, [(*r[:4], rows.get(r[:3]), r[4]) for r in self.status_rows],
                        "stage string, tier string, table_id string, status string, rows bigint, error string")

    def finish(self) -> None:
        self.wh.reports().replace(self.status_table(), "run_status")
        for tier, rows in sorted(self.log_rows.items()):
            append_load_log(self.spark, self.wh.main, tier, _rows_df(self.spark, rows, LOAD_LOG_SCHEMA))

    def run(self) -> DataFrame:
        """All steps in order; returns the check report."""
        try:
            self.prepare()
            self.ingest()
            self.consolidate()
            self.cleanse()
            report = self.checks()
        finally:
            if self.log_rows:
                # Record what was done even if the run stops midway.
                for tier, rows in sorted(self.log_rows.items()):
                    append_load_log(self.spark, self.wh.main, tier, _rows_df(self.spark, rows, LOAD_LOG_SCHEMA))
                self.log_rows = {}
            reports = self.wh.reports()
            reports.replace(self.status_table(), "run_status")
            reports.replace(_rows_df(self.spark, self.target_rows, TARGET_SCHEMA), "targets")
            reports.replace(_rows_df(self.spark, self.problem_rows, PROBLEM_SCHEMA), "problems")
        return report


def ordered_status(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Status rows numbered in report order: stages create, load, publish; within a
    stage failures first, then the rest, each by table id then tier."""
    stage_order = {"create": 0, "load": 1, "publish": 2}
    ordered = sorted(rows, key=lambda r: (stage_order[r[0]], 0 if r[3] == "failed" else 1, r[2], r[1] or ""))
    numbered = [(*r, i + 1) for i, r in enumerate(ordered)]
    return spark.createDataFrame(numbered, STATUS_SCHEMA + ", seq int")


def reconciliation(spark: SparkSession, source: LandingSource, publish_rows: list[tuple],
                   published: TableStore) -> DataFrame:
    """Per published table: landed lines of each tier against the published row count."""
    ids = [r[0] for r in publish_rows if r[1] == "published"]
    rows_by_id = {r[0]: r[2] for r in publish_rows if r[1] == "published"}
    if not ids:
        return spark.createDataFrame([], "table_id string, batch_lines bigint, upload_lines bigint, "
                                         "published_rows bigint, balanced boolean")
    from .ingest import table_lines

    ids_df = spark.createDataFrame([(i, rows_by_id[i]) for i in ids], "table_id string, published_rows bigint")
    counts = (table_lines(source.lines).select("tier", "table_id").join(F.broadcast(ids_df.select("table_id")),
                                                                         "table_id", "left_semi")
              .groupBy("table_id").agg(F.count_if(F.col("tier") == "batch").alias("batch_lines"),
                                       F.count_if(F.col("tier") == "auto_upload").alias("upload_lines")))
    j = ids_df.join(counts, "table_id", "left")
    b = F.coalesce("batch_lines", F.lit(0)).cast("bigint")
    u = F.coalesce("upload_lines", F.lit(0)).cast("bigint")
    return j.select("table_id", b.alias("batch_lines"), u.alias("upload_lines"), "published_rows",
                    (F.col("published_rows") == b + u).alias("balanced"))


def load_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_load_log(spark, warehouse.main)
