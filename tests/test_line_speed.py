"""Work for each landed line or published row: compiled code, and nothing a row that is needed once a file."""

from pyspark.sql.readwriter import DataFrameWriter

from panelflow.plans.ingest import Staging, line_counts
from panelflow.plans.published import _row_counts
from panelflow.streaming.landing import ContinuousIngest

LIMIT = "spark.sql.codegen.hugeMethodLimit"
KEY = "batch/shop/traffic/d1/part-0.txt"


def _limits_at_writes(spark, monkeypatch):
    """The limit of a compiled method at each write, by path."""
    seen, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        seen[path] = int(spark.conf.get(LIMIT))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def test_lines_are_typed_by_code_that_gets_compiled(spark, scratch, monkeypatch):
    before, seen = spark.conf.get(LIMIT), _limits_at_writes(spark, monkeypatch)
    staging = Staging(spark, f"{scratch}/run")
    staging.create(spark.createDataFrame([("batch", "shop$traffic", 1, "udate", "date"), ("batch", "shop$traffic", 2, "pageviews", "int")],
                                         "tier string, table_id string, ordinal int, column_name string, sql_type string"))
    loaded = staging.load(spark.createDataFrame([(KEY, 1, "2024-01-01|5"), (KEY, 2, "2024-01-02|")], "object_key string, line_no int, line string"))
    assert [(r.good_lines, r.bad_lines) for r in loaded.collect()] == [(2, 0)]
    assert seen[staging.data_path] == 8000 and spark.conf.get(LIMIT) == before


def test_streamed_lines_are_typed_by_code_that_gets_compiled(spark, scratch, monkeypatch):
    seen = _limits_at_writes(spark, monkeypatch)
    ingest = ContinuousIngest(spark, scratch, spark.createDataFrame([("shop$traffic",)], "table_id string"),
                              spark.createDataFrame([("udate", "date"), ("pageviews", "int")], "column_name string, sql_type string"))
    ingest._batch(spark.createDataFrame([("batch/shop/traffic/d1/.schema", 1, "udate|pageviews"), (KEY, 1, "2024-01-01|5")],
                                        "object_key string, line_no int, line string"), 0)
    assert [(r.status, r.rows_loaded) for r in ingest.status().collect()] == [("loaded", 1)]
    assert [limit for path, limit in seen.items() if "/staged/" in path] == [8000]


def test_staged_lines_are_counted_without_a_sort(spark):
    rows = [("batch", "a", "good", None)] * 2 + [("batch", "a", "bad", "bad_int"), ("batch", "b", "bad", "unreadable")]
    counts = line_counts(spark.createDataFrame(rows, "tier string, table_id string, line_status string, reason string"))
    assert {tuple(r) for r in counts.collect()} == {("batch", "a", 2, 1), ("batch", "b", 0, 0)}
    assert "Sort" not in counts._jdf.queryExecution().executedPlan().toString()


def test_version_names_are_taken_apart_once_a_file(spark, scratch):
    paths = [f"{scratch}/{name}/version-{n:020d}" for name, n in (("a", 1), ("a", 2), ("b", 1))]
    for n, path in enumerate(paths):
        spark.range(n + 3).repartition(2).write.parquet(path)
    counts = _row_counts(spark, paths)
    assert {(r[0], int(r[1][-1]), r[2]) for r in counts.collect()} == {("a", 1, 3), ("a", 2, 4), ("b", 1, 5)}
    assert "regexp_extract" not in counts._jdf.queryExecution().executedPlan().toString()  # as a step before rows are grouped
