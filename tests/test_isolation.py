"""One unusual table, target or arrival order affects nothing else."""

import datetime as dt

import pytest

from panelflow.functions.dates import as_date
from panelflow.functions.keys import physical_name
from panelflow.operators.aggregates import duplicate_days
from panelflow.operators.sinks import multi_target_write
from panelflow.plans import refresh as R
from panelflow.sources.landing import store_uri
from panelflow.streaming import watermark as SW
from panelflow.workspace import new_work_dir

DAY = "2024-01-0{}|v.com|US|web|CHROME|F|18-34||/p|q|3|4"
# Table names made up to clash in a careless storage layout, with the rows of each tier.
TABLES = {"a=b": (1, 1), "a__b": (1, 2), "a": (2, 2)}


def _source(spark):
    files = {f"{tier}/shop/{name}/d1/part-0.txt": [DAY.format(k + 1) for k in range(n[i])]
             for name, n in TABLES.items() for i, tier in enumerate(("batch", "auto_upload"))}
    files |= {f"{tier}/shop/a/b/d1/part-0.txt": [DAY.format(1)] * 4 for tier in ("batch", "auto_upload")}
    now = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    objects = spark.createDataFrame([(k, 1, now) for k in files], "object_key string, size_bytes bigint, landed_at timestamp")
    lines = spark.createDataFrame([(k, i + 1, x) for k, v in files.items() for i, x in enumerate(v)],
                                  "object_key string, line_no int, line string")
    allow = spark.createDataFrame([(f"shop${n}",) for n in (*TABLES, "a$b")], "table_id string")
    return R.LandingSource(objects, lines, allow, spark.createDataFrame([], "column_name string, sql_type string"))


def test_names_targets_and_checks_are_isolated(spark, scratch):
    blocked = f"{scratch}/blocked"
    with open(blocked, "w") as f:
        f.write("a file where a folder is needed")
    roots = [new_work_dir(spark, "wh"), f"{blocked}/wh", new_work_dir(spark, "wh")]
    wh = R.Warehouse(spark, roots)
    run = R.DailyRefresh(spark, _source(spark), wh, R.RefreshConfig("2024-01-08", cleanse_table="none", watch=("shop$a",)))
    report = {r["check"] for r in run.run().collect()}
    expected = {f"shop${n}": sum(v) for n, v in TABLES.items()} | {"shop$a$b": 8}
    for root in (roots[0], roots[2]):
        assert {t: wh.published(root).read(physical_name(t)).count() for t in expected} == expected
    targets = {(r.table_id, r.target): r.status for r in wh.reports().read("targets").collect()}
    assert targets == {(t, root): "failed" if root == roots[1] else "published" for t in expected for root in roots}
    assert {r.status for r in wh.reports().read("run_status").where("stage = 'publish'").collect()} == {"failed"}
    assert report == {"missing_dates", "duplicate_dates"}  # the main target holds the table


def test_a_table_without_the_measure_keeps_its_other_checks(spark):
    wh = R.Warehouse(spark, [new_work_dir(spark, "wh")])
    run = R.DailyRefresh(spark, _source(spark), wh, R.RefreshConfig("2024-01-08", cleanse_table="none", watch=("shop$a",)))
    assert {r["check"] for r in run.run().collect()} == {"missing_dates", "duplicate_dates"}
    assert [(r.step, r.table_id) for r in wh.reports().read("problems").collect()] == [("daily_variation", "shop$a")]
    assert wh.reports().read("run_status").count() > 0


def test_staging_tables_exist_before_loading_and_stay_empty_after_a_failure(spark):
    source = _source(spark)
    bad = spark.createDataFrame([("batch/shop/a/d1/part-0.txt", 9, "too|few")], source.lines.schema)
    source = R.LandingSource(source.objects, source.lines.unionByName(bad), source.allow_list, source.dictionary)
    run = R.DailyRefresh(spark, source, R.Warehouse(spark, [new_work_dir(spark, "wh")]), R.RefreshConfig("2024-01-08"))
    run.prepare()
    tables = {(tier, f"shop${n}") for tier in ("batch", "auto_upload") for n in (*TABLES, "a$b")}
    for tier, table_id in tables:
        stored = spark.read.parquet(run.staging._part(tier, table_id, True))
        assert stored.count() == 0 and len(stored.columns) == 1 + len(run.staging.columns(tier, table_id))
    assert {tuple(r) for r in run.staging.row_counts().collect()} == {(*t, 0) for t in tables}
    run.ingest()
    rows = {(r.tier, r.table_id): r.rows for r in run.staging.row_counts().collect()}
    assert rows["batch", "shop$a"] == 0 and rows["auto_upload", "shop$a"] == 2 and rows["batch", "shop$a$b"] == 4
    assert spark.read.parquet(run.staging._part("batch", "shop$a", True)).count() == 0
    assert [r.line for r in run.staging.quarantine().collect()] == ["too|few"]


def test_multi_target_write_goes_on_after_a_failure(spark, scratch):
    with open(f"{scratch}/file", "w") as f:
        f.write("x")
    out = {r.target: r.status for r in multi_target_write(
        spark, spark.range(2), "t", [f"{scratch}/a", f"{scratch}/file/b", f"{scratch}/c"]).collect()}
    assert out == {f"{scratch}/a": "written", f"{scratch}/file/b": "failed", f"{scratch}/c": "written"}


def test_rows_out_of_order_count_and_days_close_once(spark, scratch):
    d, t, schema = dt.date, dt.datetime, "udate date, uniquevisitors int, delivered_at timestamp"
    arrivals = [[(d(2024, 1, 1), 5, t(2024, 1, 2, 5))], [(d(2024, 1, 1), 7, t(2024, 1, 2, 4))],
                [(d(2024, 1, 1), 9, t(2024, 1, 2, 6)), (d(2024, 1, 8), 1, t(2024, 1, 9))], [(d(2024, 1, 1), 2, t(2024, 1, 7))]]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/land/c{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/land")
        SW.start_closing_totals(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert {tuple(r) for r in SW.closing_totals(spark, f"{scratch}/out").collect()} == {(d(2024, 1, 1), 21, 1), (d(2024, 1, 8), 1, 0)}
    assert [tuple(r) for r in SW.closed_days(spark, f"{scratch}/out").collect()] == [(d(2024, 1, 1), 21)]


def test_duplicates_on_a_null_day(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (dt.date(2024, 1, 1), "a")], "day date, k string")
    assert [r.day for r in duplicate_days(rows, ["day", "k"], "day").collect()] == [None]


def test_addresses_and_dates_are_read_whole():
    assert store_uri("s3a://bucket/x") == "s3://bucket/x" and store_uri("/x") == "file:///x"
    with pytest.raises(ValueError):
        as_date("2024-01-05junk")
