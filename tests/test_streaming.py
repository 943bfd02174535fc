"""Streams against the batch results they must end equal to, with a restart in the middle."""

import datetime as dt
import os

from panelflow.operators.aggregates import daily_total
from panelflow.plans import refresh as R
from panelflow.streaming import landing as SL
from panelflow.streaming import totals as ST
from panelflow.streaming import watermark as SW

SCHEMA = "udate date, uniquevisitors int, delivered_at timestamp"


def _land(spark, folder, rows, part):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/c{part}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def _rows():
    d, t = dt.date, dt.datetime
    return [
        [(d(2024, 1, 1), 10, t(2024, 1, 2)), (d(2024, 1, 1), None, t(2024, 1, 2)), (d(2024, 1, 2), 5, t(2024, 1, 3))],
        [(d(2024, 1, 1), 7, t(2024, 1, 9)),   # late: the 1st closed at the 5th
         (d(2024, 1, 2), 1, t(2024, 1, 5)), (d(2024, 1, 3), None, t(2024, 1, 6)), (d(2024, 1, 9), 4, t(2024, 1, 10))],
    ]


def test_daily_totals_with_restart(spark, scratch):
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    for i, rows in enumerate(_rows()):
        _land(spark, land, rows, i)
        ST.start_daily_totals(_stream(spark, land), out, ck).awaitTermination()
    ST.start_daily_totals(_stream(spark, land), out, ck).awaitTermination()  # nothing new: no double count
    got = {(r.udate, r.visitors) for r in ST.daily_totals(spark, out).collect()}
    landed = spark.read.option("recursiveFileLookup", "true").parquet(land)
    exp = {(r.udate, r.visitors) for r in daily_total(landed, "udate", "uniquevisitors").collect()}
    assert got == exp


def test_closing_totals_drop_late_rows(spark, scratch):
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    for i, rows in enumerate(_rows()):
        _land(spark, land, rows, i)
        SW.start_closing_totals(_stream(spark, land), out, ck, lag_days=3).awaitTermination()
    got = {(r.udate.day, r.visitors, r.dropped_rows) for r in SW.closing_totals(spark, out).collect()}
    assert got == {(1, 10, 1), (2, 6, 0), (3, None, 0), (9, 4, 0)}


CHECKOUT = ("udate date, domain string, countrycode string, platform string, browsertype string, gender string, "
            "age string, episodeid string, path string, params string, uniqueguids int, pageviews int, "
            "tier string, delivered_at timestamp")


def test_checkout_stream_cleanse_equals_batch(spark, scratch):
    from panelflow.plans.cleanse import checkout_cleanse

    d, t = dt.date, dt.datetime
    # Made-up checkout page views: confirmed and unconfirmed, NULL keys and measures, a repeat.
    first = [
        (d(2024, 1, 1), "www.ebay.com", "US", "web", "C", "F", "18", "", "/xo/view", "success", 3, 1, "batch",
         t(2024, 1, 2)),
        (d(2024, 1, 1), "www.ebay.com", "US", "web", "C", "F", "18", "", "/xo/view", "success", 3, 1, "batch",
         t(2024, 1, 2)),
        (d(2024, 1, 1), "mbuy.x", None, "web", "C", None, "18", "", "/a", "success", None, 1, "batch", t(2024, 1, 2)),
        (d(2024, 1, 2), "www.ebay.com", "GB", "app", "C", "M", "35", "", "/home", "success", 8, 1, "batch",
         t(2024, 1, 3)),
    ]
    second = [
        (d(2024, 1, 1), "PAY.EBAY.de", "US", "web", "C", "F", "18", "", "/b", "success", 4, 1, "auto_upload",
         t(2024, 2, 1)),                                                         # late row for an existing cell
        (d(2024, 1, 3), "order2.ebay.in", "IN", "web", "C", "F", "18", "", "/xsparkrop/orderconfirm", "", 2, 1,
         "auto_upload", t(2024, 2, 1)),
    ]
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, CHECKOUT).write.parquet(f"{land}/c{i}")
        stream = spark.readStream.schema(CHECKOUT).option("recursiveFileLookup", "true").parquet(land)
        ST.start_checkout_cleanse(stream, out, ck).awaitTermination()
    got = sorted((tuple(r) for r in ST.cleansed_checkouts(spark, out).collect()), key=repr)
    exp = sorted((tuple(r) for r in checkout_cleanse(spark.createDataFrame(first + second, CHECKOUT)).collect()),
                 key=repr)
    assert got == exp
    assert len(got) == 3


# Made-up deliveries in order of arrival: (key, lines).
ARRIVALS = [
    [("batch/shop/a/d1/f1", ["2024-01-01|5", "2024-01-02|"]), ("batch/shop/b/d1/f1", ["x|1", "y|2"]), ("batch/shop/b/d1/a.schema", ["k|visits"]),
     ("batch/shop/bad/d1/a.schema", ["k|k"]), ("batch/shop/bad/d1/f1", ["1|2"]), ("auto_upload/shop/b/d1/f1", ["z|3"])],
    [("batch/shop/a/d1/a.schema", ["udate|visits"]), ("batch/shop/a/d2/f1", ["2024-01-03|7"]), ("auto_upload/shop/other/d1/f1", ["1"])],
    [("batch/shop/a/d3/f1", ["2024-01-04|8"]), ("batch/shop/b/d2/f1", ["only one field"]), ("batch/shop/empty/d1/_SUCCESS", [])],
]


def _files(folder):
    return {os.path.join(where, name): os.path.getmtime(os.path.join(where, name))
            for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_landing_ingest_stages_only_what_is_new(spark, scratch):
    allow = spark.createDataFrame([("shop$b",)], "table_id string")
    types = spark.createDataFrame([("udate", "date"), ("visits", "int")], "column_name string, sql_type string")
    schema, land, staged = "object_key string, line_no int, line string", f"{scratch}/land", f"{scratch}/out/staged"
    seen = {}
    for n, objects in enumerate(ARRIVALS):
        rows = [(key, i, line) for key, lines in objects for i, line in enumerate(lines or [None], 1)]
        rows = [(key, i if line is not None else None, line) for key, i, line in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{land}/c{n}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(land)
        ingest = SL.ContinuousIngest(spark, f"{scratch}/out", allow, types)  # as after a restart
        ingest.start(stream, f"{scratch}/ck").awaitTermination()
        now = _files(staged)
        assert seen.items() <= now.items()  # files of earlier batches are left alone
        new = {part for path in now.keys() - seen.keys() for part in path.split("/") if part.startswith("table_id=")}
        if n == 1:  # the sidecar of `a` stages it anew, `b` got nothing
            assert new == {"table_id=shop$a"}
        seen = now

    landed = [(key, i, line) for objects in ARRIVALS for key, lines in objects for i, line in enumerate(lines, 1)]
    listed = [(key, 1, dt.datetime(2024, 1, 1)) for objects in ARRIVALS for key, _ in objects]
    source = R.LandingSource(spark.createDataFrame(listed, "object_key string, size_bytes bigint, landed_at timestamp"),
                             spark.createDataFrame(landed, schema), allow, types)
    run = R.DailyRefresh(spark, source, R.Warehouse(spark, [f"{scratch}/wh"]), R.RefreshConfig("2024-01-05"))
    run.prepare()
    expected = {tuple(r) for r in run.ingest().drop("error").collect()}
    assert {tuple(r) for r in ingest.status().collect()} == expected
    assert ("batch", "shop$a", "loaded", 4, 0) in expected and ("batch", "shop$b", "failed", 0, 1) in expected
    for tier, table_id in (("batch", "shop$a"), ("batch", "shop$b"), ("auto_upload", "shop$b"), ("batch", "shop$empty")):
        ours, theirs = ingest.read(tier, table_id), run.staging.read(tier, table_id)
        assert ours.dtypes == theirs.dtypes and sorted(ours.collect(), key=repr) == sorted(theirs.collect(), key=repr)
