"""Published tables over several runs, targets and lost files, on a small landing store made up for the tests."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelflow.functions.keys import logical_name, physical_name
from panelflow.operators.aggregates import duplicate_days
from panelflow.operators.sinks import TableStore
from panelflow.plans import analytics as AN
from panelflow.plans import export as E
from panelflow.plans import landing as L
from panelflow.plans import published as P
from panelflow.plans import refresh as R
from panelflow.plans import tracing as TR
from panelflow.plans import withdrawal as W
from panelflow.sources.tables import key_columns
from panelflow.workspace import FileSystem, new_work_dir

UTC = dt.timezone.utc
HEADER = "udate|countrycode|uniquevisitors"
FILES = {
    "batch/shop/views/d1/part-0.txt": "2024-01-01|US|5\n2024-01-01|US|6\n|GB|1\n",
    "batch/shop/views/d1/x.schema": HEADER,
    "auto_upload/shop/views/d2/part-0.txt": "2024-01-01|US|7\n2024-01-02|GB|7\n2024-01-02|GB|7\n",
    "auto_upload/shop/views/d2/part-1.txt": "2024-01-03|GB|7\n",
    "batch/shop/sales/d1/part-0.txt": "2024-01-01|1\n",
    "batch/shop/sales/d1/x.schema": "udate|uniquevisitors",
    "auto_upload/shop/sales/d3/part-0.txt": "2024-01-02|2\n",
    # The time column is text here, as its type isn't in the dictionary under this name.
    "batch/shop/notes/d1/part-0.txt": "junk|2\n",
    "batch/shop/notes/d1/x.schema": "day_text|uniquevisitors",
    "auto_upload/shop/notes/d2/part-0.txt": "2024-01-02|2\n",
}
LANDED = {"d1": dt.datetime(2024, 1, 5, tzinfo=UTC), "d2": dt.datetime(2024, 1, 6, 9, tzinfo=UTC), "d3": dt.datetime(2024, 1, 9, tzinfo=UTC)}


@pytest.fixture(scope="module")
def tables(spark):
    allow = spark.createDataFrame([("shop$views",), ("shop$sales",), ("shop$notes",)], "table_id string")
    types = [("udate", "date"), ("countrycode", "varchar(5)"), ("uniquevisitors", "int")]
    return allow, spark.createDataFrame(types, "column_name string, sql_type string")


@pytest.fixture
def source(spark, tables):
    objects = [(k, len(t), LANDED[k.split("/")[3]]) for k, t in FILES.items()]
    lines = [(k, i + 1, x) for k, t in FILES.items() for i, x in enumerate(t.removesuffix("\n").split("\n"))]
    return R.LandingSource(spark.createDataFrame(objects, "object_key string, size_bytes bigint, landed_at timestamp"),
                           spark.createDataFrame(lines, "object_key string, line_no int, line string"), *tables)


def _publish(spark, source, roots, **config):
    run = R.DailyRefresh(spark, source, R.Warehouse(spark, roots), R.RefreshConfig("2024-01-08", **config))
    run.prepare()
    run.ingest()
    run.consolidate(drop_staging=False)
    return run


def _write(folder):
    for key, text in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{key}"), exist_ok=True)
        with open(f"{folder}/{key}", "w", newline="") as f:
            f.write(text)


def test_names_can_be_read_back():
    for name in ("shop$views", "a_$b", "a$_u", "x=é$__y", "$$_", "plain"):
        assert logical_name(physical_name(name)) == name


def test_lost_files_fail_their_own_tables_only(spark, scratch, tables):
    _write(scratch)
    store = R.landing_store(spark, scratch, *tables)
    lost, side = "auto_upload/shop/views/d2/part-1.txt", "batch/shop/sales/d1/x.schema"
    os.remove(f"{scratch}/{lost}")
    os.remove(f"{scratch}/{side}")
    run = _publish(spark, store, [new_work_dir(spark, "wh")], max_bad_lines=5)
    got = {(r.stage, r.tier, r.table_id): (r.status, r.rows, r.error) for r in run.status_with_rows().collect()}
    assert got["load", "auto_upload", "shop$views"][0] == "failed" and lost in got["load", "auto_upload", "shop$views"][2]
    assert got["load", "batch", "shop$views"] == ("loaded", 3, None)
    for tier in ("batch", "auto_upload"):
        for stage in ("create", "load"):
            assert got[stage, tier, "shop$sales"][0] == "failed" and side in got[stage, tier, "shop$sales"][2]
    assert [got["publish", None, f"shop${t}"][:2] for t in ("notes", "sales", "views")] == [("published", 2), ("skipped", None), ("skipped", None)]


def test_finding_schemas_opens_no_data_file(spark, scratch, tables):
    _write(scratch)
    store = R.landing_store(spark, scratch, *tables)
    for key in FILES:
        if key.endswith(".txt"):
            os.remove(f"{scratch}/{key}")
    found = L.sidecar_match(store.objects, store.sidecar_lines).collect()
    assert {(r.table_id, r.header, r.error) for r in found} == {
        ("shop$views", HEADER, None), ("shop$sales", "udate|uniquevisitors", None), ("shop$notes", "day_text|uniquevisitors", None)}


def test_a_value_that_is_no_date_fails_its_own_checks_only(spark, source):
    # The table's text column takes the place of its date column.
    lines = source.lines.withColumn("line", F.when(F.col("line") == "day_text|uniquevisitors", "date|uniquevisitors").otherwise(F.col("line")))
    source = R.LandingSource(source.objects, lines, source.allow_list, source.dictionary)
    wh = R.Warehouse(spark, [new_work_dir(spark, "wh")])
    report = R.DailyRefresh(spark, source, wh, R.RefreshConfig("2024-01-08", cleanse_table="none", watch=("shop$notes", "shop$views"))).run()
    assert {(r.check, r.table_name, r.detail) for r in report.collect() if r.check == "duplicate_dates" and r.table_name == "shop$views"} == {
        ("duplicate_dates", "shop$views", "2024-01-01,2024-01-02")}
    assert {(r.check, r.table_name) for r in report.collect()} >= {("missing_dates", "shop$views"), ("duplicate_dates", "shop$views")}
    problems = wh.reports().read("problems").where("table_id = 'shop$notes'").collect()
    assert any("CAST_INVALID_INPUT" in r.error for r in problems)


def test_history_tells_what_readers_saw_and_clean_up_keeps_the_newest(spark, source):
    root, times = new_work_dir(spark, "wh"), [dt.datetime(2024, 1, d, 5, tzinfo=UTC) for d in (6, 7, 10)]
    for when in times:
        run = _publish(spark, source.landed_before(when), [root], run_time=when)
    store = run.wh.published()
    seconds = lambda t: t and int(t.timestamp())
    expected = {("shop$views", 7, 10), ("shop$views", 10, None), ("shop$notes", 7, 10), ("shop$notes", 10, None), ("shop$sales", 10, None)}
    rows = {"shop$views": 7, "shop$notes": 2, "shop$sales": 2}
    at = {None: None} | {t.day: seconds(t) for t in times}
    utc = F.unix_timestamp
    history = lambda: {tuple(r) for r in P.version_history(store).select("table_id", utc("published_at"), utc("visible_until"), "rows").collect()}
    assert history() == {(i, at[a], at[b], rows[i]) for i, a, b in expected}

    # A write that stopped midway leaves a version without its mark.
    path = store.replace(spark.range(3), physical_name("shop$views"))
    FileSystem(spark).delete_own(f"{path}/_SUCCESS")
    assert len(history()) == 5 and run.staging.exists()
    with pytest.raises(ValueError):
        P.clean_up(spark, root, keep=0)
    cleaned = {(r.table_id, r.at, r.kept, r.rows) for r in P.clean_up(spark, root, keep=1).withColumn("at", utc("published_at")).collect()}
    assert cleaned == {(i, at[a], b is None, rows[i] if b is None else None) for i, a, b in expected}
    assert [len(store.all_versions(physical_name(i))) for i in rows] == [1, 1, 1] and not run.staging.exists()
    assert store.read(physical_name("shop$views")).columns == HEADER.split("|")
    assert {(r.table_id, r.kept) for r in P.clean_up(spark, root, keep=1).collect()} == {(i, True) for i in rows}


def test_files_of_other_processes_are_never_deleted(spark, scratch):
    for version in ("version-00000000000000000001", "version-00000000000000000002"):
        spark.range(2).write.parquet(f"{scratch}/published/shop__old/{version}")
    with pytest.raises(PermissionError):
        FileSystem(spark).delete_own(f"{scratch}/published")
    assert {(r.table_id, r.kept, r.rows) for r in P.clean_up(spark, scratch, keep=1).collect()} == {("shop$old", True, 2)}
    assert len(os.listdir(f"{scratch}/published/shop__old")) == 2


def test_repair_writes_only_what_targets_missed(spark, source):
    when = dt.datetime(2024, 1, 10, tzinfo=UTC)
    base = new_work_dir(spark, "targets")
    roots = [f"{base}/a", f"{base}/b"]
    earlier = _publish(spark, source.landed_before(LANDED["d3"]), roots, run_time=when - dt.timedelta(1))
    assert earlier.wh.published(roots[1]).read("shop__views").count() == 7
    run = R.DailyRefresh(spark, source, R.Warehouse(spark, roots), R.RefreshConfig("2024-01-10", run_time=when))
    # Files stand where the new versions' folders have to go: one target misses a table, both miss another.
    blocked = [(roots[1], "shop$views"), (roots[0], "shop$notes"), (roots[1], "shop$notes")]
    paths = [f"{root}/published/{physical_name(i)}/version-{run.run_nanoseconds:020d}" for root, i in blocked]
    for path in paths:
        FileSystem(spark).write_text(path, "")
    run.prepare()
    assert not earlier.staging.exists()  # a new run clears what an earlier one left
    run.ingest()
    run.consolidate(drop_staging=False)
    assert run.wh.published(roots[1]).read("shop__views").count() == 7
    for path in paths:
        FileSystem(spark).delete_own(path)
    report = {(r.target, r.table_id): r for r in run.repair_targets().collect()}
    assert {k for k, r in report.items() if r.first_status == "failed" and r.error} == set(blocked)
    assert {k for k, r in report.items() if r.repaired} == set(blocked) and len(report) == 6
    for i in ("shop$views", "shop$notes", "shop$sales"):
        a, b = (Counter(map(tuple, run.wh.published(root).read(physical_name(i)).collect())) for root in roots)
        assert a == b and report[roots[0], i].rows == report[roots[1], i].rows == sum(a.values())
    assert P.repair_targets(spark, roots).count() == 0


def test_lines_by_day_balance_and_show_a_missing_row(spark, source):
    run = _publish(spark, source, [new_work_dir(spark, "wh")])
    store, ids = run.wh.published(), ["shop$notes", "shop$sales", "shop$views"]
    got = TR.reconciliation_by_day(spark, source.lines, store, ids).collect()
    d = lambda n: n and dt.date(2024, 1, n)
    assert {tuple(r) for r in got if r.table_id != "shop$sales"} == {
        ("shop$views", d(1), 2, 1, 3, True), ("shop$views", d(2), 0, 2, 2, True), ("shop$views", d(3), 0, 1, 1, True),
        ("shop$views", None, 1, 0, 1, True), ("shop$notes", None, 1, 1, 2, True)}
    totals = {r.table_id: (r.batch_lines, r.upload_lines, r.published_rows) for r in R.reconciliation(spark, source, run.publish_rows, store).collect()}
    assert totals == {i: tuple(sum(r[c] for r in got if r.table_id == i) for c in (2, 3, 4)) for i in ids}
    rows = store.read("shop__views", with_source=True)
    store.replace(rows.where("udate is null or udate <> '2024-01-03'").checkpoint(), "shop__views")
    bad = [tuple(r) for r in TR.reconciliation_by_day(spark, source.lines, store, ids).where("not balanced").collect()]
    assert bad == [("shop$views", d(3), 0, 1, 0, False)]
    assert TR.reconciliation_by_day(spark, source.lines, store, []).count() == 0


def test_duplicates_are_traced_to_their_files(spark, source):
    run = _publish(spark, source, [new_work_dir(spark, "wh")])
    found = TR.duplicate_source_files(spark, run.wh.published(), ["shop$views", "shop$notes"]).collect()
    assert {tuple(r) for r in found} == {
        ("shop$views", dt.date(2024, 1, 1), "batch/shop/views/d1/part-0.txt", 2, 2),
        ("shop$views", dt.date(2024, 1, 1), "auto_upload/shop/views/d2/part-0.txt", 1, 1),
        ("shop$views", dt.date(2024, 1, 2), "auto_upload/shop/views/d2/part-0.txt", 2, 0)}
    rows = run.wh.published().read("shop__views")
    assert {r.udate for r in duplicate_days(rows, key_columns(rows.columns), "udate").collect()} == {r.day for r in found}
    assert TR.duplicate_source_files(spark, run.wh.published(), []).count() == 0


def test_checkout_shares_of_a_month_add_up(spark):
    d = dt.date
    make = lambda rows, schema="udate date, uniqueguids int": spark.createDataFrame(rows, schema)
    tables = {"a$checkouts": make([(d(2024, 1, 3), 3), (d(2024, 1, 9), None), (None, 50), (d(2024, 2, 1), 0)]),
              "b$checkouts_qp": make([(d(2024, 1, 3), 1), (d(2024, 1, 3), 1)], "date date, uniqueguids int"),
              "b$checkouts_QP": make([(d(2024, 1, 3), 9)]), "c$checkouts": make([(d(2024, 1, 3), 9)], "udate date, uniquevisitors int")}
    assert {tuple(r) for r in AN.checkout_share(tables).collect()} == {
        (d(2024, 1, 1), "a$checkouts", 3, 0.6), (d(2024, 1, 1), "b$checkouts_qp", 2, 0.4), (d(2024, 2, 1), "a$checkouts", 0, None)}
    assert AN.checkout_share({}) is None


def test_a_table_is_never_written_over(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(1), "t", "version-00000000000000000005")
    with pytest.raises(FileExistsError):
        store.replace(spark.range(2), "t", "version-00000000000000000005")
    assert store.next_version("t", 5) == "version-00000000000000000006"


def _contents(spark, root):
    store = R.Warehouse(spark, [root]).published()
    return {i: Counter(map(tuple, store.read(i).collect())) for i in store.tables()}


def test_withdrawn_delivery_stays_out(spark, source, scratch):
    root, other = f"{scratch}/a", f"{scratch}/b"
    # Its only faulty line kept this table from being published.
    faulty = spark.createDataFrame([("auto_upload/shop/sales/d4/part-0.txt", 1, "too|many|fields")], source.lines.schema)
    listed = spark.createDataFrame([("auto_upload/shop/sales/d4/part-0.txt", 9, LANDED["d3"])], source.objects.schema)
    given = replace(source, lines=source.lines.union(faulty), objects=source.objects.union(listed))
    run = _publish(spark, given, [root])
    versions = run.wh.published().versions(physical_name("shop$notes"))
    assert W.newest_delivery(given, "shop$views") == "auto_upload/shop/views/d2"
    folders = ["auto_upload/shop/views/d2", "auto_upload/shop/sales/d4", "batch/shop/views/none"]
    out = {tuple(r) for r in W.withdraw(spark, given, run.wh, folders, run.cfg).collect()}
    assert out == {("shop$views", 7, 3, True), ("shop$sales", None, 2, True), ("shop$notes", 2, 2, False)}
    assert run.wh.published().versions(physical_name("shop$notes")) == versions

    left = ~F.concat_ws("/", F.slice(F.split("object_key", "/"), 1, 4)).isin(*folders)
    _publish(spark, replace(given, lines=given.lines.filter(left)), [other])
    assert _contents(spark, root) == _contents(spark, other)
    _publish(spark, given, [root])  # a later refresh leaves them out, too
    assert _contents(spark, root) == _contents(spark, other)
    assert {r[0]: r[3] for r in W.withdraw(spark, given, run.wh, folders, run.cfg).collect()} == {"shop$views": True, "shop$sales": True, "shop$notes": False}
    assert _contents(spark, root) == _contents(spark, other)
    assert {r[3] for r in W.withdraw(spark, given, run.wh, [], run.cfg).collect()} == {False}


def test_months_of_tables_with_any_columns(spark):
    day = dt.date(2024, 1, 5)
    views = spark.createDataFrame([(day, " us ", "", 5, 1), (day, "US", None, None, 2), (None, " ", "tv", None, None)],
                                  "udate date, countrycode string, platform string, uniquevisitors int, pageviews int")
    sales = spark.createDataFrame([(day, day, 3)], "udate date, date date, uniqueguids int")
    month = dt.date(2024, 1, 1)
    assert {tuple(r) for r in AN.source_months({"v": views, "s": sales}).collect()} == {
        ("v", month, "US", None, 5, 3, 2), ("v", None, None, "tv", None, None, 1), ("s", month, None, None, 3, None, 1)}
    assert AN.source_months({}) is None


def test_an_export_can_be_loaded_again(spark, source, tables, scratch):
    run = _publish(spark, source, [new_work_dir(spark, "warehouse")])
    published, ids = run.wh.published(), sorted(run.main_tables)
    first = E.export_tables(spark, published, ids, scratch)
    left = E.current_export(spark, scratch)
    again = E.export_tables(spark, published, ids, scratch)
    target = E.current_export(spark, scratch)
    assert target != left and not os.path.exists(left)  # the new export takes the place of the earlier one
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))

    assert ("shop$views", None, 1, len("|GB|1\n")) in {tuple(r) for r in again.collect()}
    for table_id, month, lines, size in again.collect():
        folder = f"{target}/batch/{table_id.replace('$', '/')}/{month.strftime('%Y%m') if month else 'undated'}"
        data = b"".join(open(f"{folder}/{f}", "rb").read() for f in os.listdir(folder) if f.startswith("part-"))
        assert (data.count(b"\n"), len(data)) == (lines, size)

    receiver = R.DailyRefresh(spark, R.landing_store(spark, target, *tables), R.Warehouse(spark, [new_work_dir(spark, "warehouse")]), R.RefreshConfig("2024-01-08"))
    receiver.prepare()
    assert {r["status"] for r in receiver.ingest().collect()} == {"loaded"}
    for table_id in ids:
        sent, got = published.read(physical_name(table_id)), receiver.staging.read("batch", table_id)
        assert sent.dtypes == got.dtypes
        assert Counter(sent.collect()) == Counter(got.collect())
    assert E.export_tables(spark, published, [], scratch).collect() == []


def test_exported_lines_keep_text_as_it_is(spark):
    rows = spark.createDataFrame([(dt.date(2024, 2, 3), "a \r", None), (None, "", 5), (dt.date(999, 1, 2), None, -1)], "date date, `odd.name` string, n int")
    assert [tuple(r) for r in E.export_lines(rows).collect()] == [
        ("202402", "2024-02-03|a \r|"), ("undated", "||5"), ("099901", "0999-01-02||-1")]
