"""Landing discovery, typed ingest and the daily refresh.

Checked against a plain-Python reading of the same rules, and on small landing
listings built here (made-up keys and lines, not real deliveries).
"""

import collections
import datetime as dt
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from panelflow import jobs
from panelflow.plans import landing as L
from panelflow.plans import refresh as R
from panelflow.workspace import new_work_dir

DEFAULT = [("udate", "date"), ("domain", "varchar(255)"), ("countrycode", "varchar(5)"), ("platform", "varchar(20)"),
           ("browsertype", "varchar(20)"), ("gender", "varchar(20)"), ("age", "varchar(20)"),
           ("episodeid", "varchar(3000)"), ("path", "varchar(3000)"), ("params", "varchar(3000)"),
           ("uniqueguids", "int"), ("pageviews", "int")]


def _table_id(key):
    s = key.split("/")
    if len(s) == 5 and s[2] != "":
        return s[1] + "$" + s[2]
    if len(s) == 6 and s[1] and s[2] and s[3]:
        return "$".join(s[1:4])
    return None


def _bad(fields, schema):
    if len(fields) != len(schema):
        return ("field_count", None)
    for f, (name, ty) in zip(fields, schema):
        if f == "":
            continue
        if ty == "date":
            ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f) is not None
            if ok:
                try:
                    dt.date.fromisoformat(f)
                except ValueError:
                    ok = False
            if not ok:
                return ("bad_date", name)
        elif ty == "int":
            if not (re.fullmatch(r"-?[0-9]+", f) and -2**31 <= int(f) <= 2**31 - 1):
                return ("bad_int", name)
        elif len(f.encode("utf-8")) > int(ty[8:-1]):
            return ("too_long", name)
    return None


def brute_force_ingest(folder):
    """Quarantine rows and per-table good/bad counts, read straight from the rules."""
    con = duckdb.connect()
    objs = [r[0] for r in con.execute(f"SELECT object_key FROM '{folder}/landing_objects.parquet'").fetchall()]
    lines = con.execute(f"SELECT object_key, line_no, line FROM '{folder}/landed_lines.parquet'").fetchall()
    allow = {r[0] for r in con.execute(f"SELECT table_id FROM '{folder}/allow_list.parquet'").fetchall()}
    dic = dict(con.execute(f"SELECT column_name, sql_type FROM '{folder}/column_dictionary.parquet'").fetchall())
    found = {(k.split("/")[0], _table_id(k)) for k in objs
             if k.split("/")[0] in ("batch", "auto_upload") and _table_id(k)}
    by_key = collections.defaultdict(list)
    for k, n, line in lines:
        by_key[k].append((n, line))
    winners = {}
    for k in objs:
        s = k.split("/")
        if s[0] == "batch" and _table_id(k) and ".schema" in s[-1]:
            t = _table_id(k)
            winners[t] = max(winners.get(t, k), k)
    schemas = {}
    for t, k in winners.items():
        names = [re.sub(r"\s", "", x) for x in "\n".join(x for _, x in sorted(by_key.get(k, []))).split("|")]
        ok = "" not in names and len(set(names)) == len(names)
        schemas[t] = [(x, dic.get(x, "varchar(3000)")) for x in names] if ok else None
    selected = {(tier, t) for tier, t in found if tier == "batch" or t in allow}
    bad_rows, counts = set(), collections.Counter()
    for k, n, line in lines:
        s = k.split("/")
        t = _table_id(k)
        if s[0] not in ("batch", "auto_upload") or t is None or (s[0], t) not in selected:
            continue
        if ".schema" in s[-1] or s[-1][:1] in (".", "_"):
            continue
        schema = schemas.get(t, DEFAULT)
        if schema is None:
            continue
        problem = _bad(line.split("|"), schema)
        if problem:
            bad_rows.add((k, n) + problem)
        counts[(s[0], t, problem is None)] += 1
    return bad_rows, counts, selected, schemas


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bad_rows, counts, selected, schemas = brute_force_ingest(d)
    got = {(r.object_key, r.line_no, r.reason, r.column_name) for r in jobs.type_enforcement(spark, d).collect()}
    assert got == bad_rows
    statuses = {(r.tier, r.table_id): r for r in jobs.ingest_tables(spark, d).collect()}
    assert set(statuses) == selected
    for (tier, t), r in statuses.items():
        if t in schemas and schemas[t] is None:
            assert r.status == "failed" and r.bad_lines is None
            continue
        good, bad = counts[(tier, t, True)], counts[(tier, t, False)]
        assert r.bad_lines == bad
        assert (r.status, r.rows_loaded) == (("loaded", good) if bad == 0 else ("failed", 0))


# A made-up landing listing with one case per discovery rule.
LISTING = [
    ("batch/shop/traffic/d1/part-0.txt", "2024-01-01|US|5\n2024-01-02|US|6"),
    ("batch/shop/traffic/d1/a.schema", "udate|countrycode|uniquevisitors|pageviews"),
    ("batch/shop/traffic/d2/b.schema", "udate | countrycode|uniquevisitors\r"),
    ("batch/shop/traffic/mobile/d1/part-0.txt", "x|y"),
    ("batch/shop/traffic/mobile/d1/.schema", "a|b"),
    ("batch/video/stream/d1/part-0.txt", "2024-01-01|v.com|US|web|CHROME|F|18-34||/p|q|3|4"),
    ("batch/loans/borrowers/d1/part-0.txt", "2024-01-01|v.com|US|web|CHROME|F|18-34||/p|q|3"),
    ("batch/shop//d1/part-0.txt", "ignored"),
    ("batch/shop/readme.txt", "ignored"),
    ("auto_upload/shop/traffic/d3/part-0.txt", "2024-01-03|GB|7\n2024-01-03|GB|7"),
    ("auto_upload/shop/traffic/d3/c.schema", "whatever|else"),
    ("auto_upload/video/stream/d3/part-0.txt", "2024-01-03|v.com|US|web|CHROME|F|18-34||/p|q|3|4"),
    ("auto_upload/loans/borrowers/d3/part-0.txt", "2024-01-03|x"),
    ("batch/bad/header/d1/h.schema", "udate|pageviews|"),
    ("batch/bad/header/d1/part-0.txt", "2024-01-01|1|"),
]


def _source(spark):
    t0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    objects = spark.createDataFrame([(k, len(text), t0) for k, text in LISTING],
                                    "object_key string, size_bytes bigint, landed_at timestamp")
    lines = spark.createDataFrame([(k, i + 1, x) for k, text in LISTING for i, x in enumerate(text.split("\n"))],
                                  "object_key string, line_no int, line string")
    allow = spark.createDataFrame([("shop$traffic",), ("video$stream",)], "table_id string")
    dictionary = spark.createDataFrame(DEFAULT[:1] + [(n, t) for n, t in DEFAULT[1:]] +
                                       [("uniquevisitors", "int")], "column_name string, sql_type string")
    return R.LandingSource(objects, lines, allow, dictionary)


def test_discovery_on_listing(spark):
    s = _source(spark)
    found = {(r.tier, r.table_id) for r in L.table_discovery(s.objects).collect()}
    assert found == {("batch", "shop$traffic"), ("batch", "shop$traffic$mobile"), ("batch", "video$stream"),
                     ("batch", "loans$borrowers"), ("batch", "bad$header"), ("auto_upload", "shop$traffic"),
                     ("auto_upload", "video$stream"), ("auto_upload", "loans$borrowers")}
    selected = {(r.tier, r.table_id) for r in L.table_selection(s.objects, s.allow_list).collect()}
    assert selected == found - {("auto_upload", "loans$borrowers")}
    side = {r.table_id: (r.object_key, r.header) for r in L.sidecar_match(s.objects, s.lines).collect()}
    assert side["shop$traffic"][0] == "batch/shop/traffic/d2/b.schema"
    assert side["shop$traffic$mobile"][0].endswith("/.schema")
    res = {(r.tier, r.table_id): (r.origin, r.status, r.n_columns) for r in L.schema_resolution(s.objects, s.lines).collect()}
    assert res[("auto_upload", "shop$traffic")] == ("sidecar", "ok", 3)
    assert res[("batch", "video$stream")] == ("default", "ok", 12)
    assert res[("batch", "bad$header")] == ("sidecar", "invalid", None)
    manifest = {r.object_key: r.table_id for r in L.load_manifest(s.objects).collect()}
    assert manifest["batch/shop/traffic/mobile/d1/part-0.txt"] == "shop$traffic$mobile"
    assert "batch/shop/traffic/d1/a.schema" not in manifest


def test_refresh_publishes_and_reruns(spark):
    s = _source(spark)
    wh = R.Warehouse(spark, [new_work_dir(spark, "test-wh")])
    first = R.DailyRefresh(spark, s, wh, R.RefreshConfig("2024-01-08", watch=("shop$traffic",),
                                                         stop_after="consolidate"))
    with pytest.raises(R.RunStopped):
        first.run()
    pub = {r[0]: r[1:] for r in first.publish_rows}
    assert pub["shop$traffic"][0] == "published" and pub["shop$traffic"][1] == 4
    assert pub["loans$borrowers"][0] == "skipped"
    second = R.DailyRefresh(spark, s, R.Warehouse(spark, wh.roots), R.RefreshConfig("2024-01-08",
                                                                                   watch=("shop$traffic",)))
    report = {(r.check, r.table_name): (r.passed, r.detail) for r in second.run().collect()}
    table = wh.published().read("shop__traffic")
    assert table.columns == ["udate", "countrycode", "uniquevisitors"]
    assert table.count() == 4                       # not doubled by the rerun
    assert report[("duplicate_dates", "shop$traffic")] == (False, "2024-01-03")
    assert report[("missing_dates", "shop$traffic")][0] is False
    status = {(r.stage, r.tier, r.table_id): r.status for r in wh.reports().read("run_status").collect()}
    assert status[("create", "batch", "bad$header")] == "failed"
    assert status[("load", "batch", "bad$header")] == "failed"
    log = R.load_log(spark, wh)
    assert log.filter(F.col("action_source") == "create").count() == 2 * 7  # both runs kept


def test_landing_folder_round_trip(spark, scratch):
    """Landed files written to a folder tree read back as the same listing and lines."""
    import os

    from panelflow.sources.landing import list_objects, read_lines

    # A key with an empty segment cannot exist in a folder tree; it stays an in-memory case.
    files = {k: v for k, v in LISTING if "//" not in k}
    files["batch/shop/traffic/d1/_SUCCESS"] = ""
    files["batch/video/stream/d1/part-1.txt"] = "2024-01-02|v|US|web|C|F|18|x|/p|q|1|2\r\n"
    for key, text in files.items():
        path = os.path.join(scratch, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    objects = list_objects(spark, scratch)
    got = {r.object_key: r.size_bytes for r in objects.collect()}
    on_disk = {k: len(v.encode()) for k, v in files.items() if k.split("/")[0] in ("batch", "auto_upload")}
    assert got == on_disk
    lines = {(r.object_key, r.line_no): r.line for r in read_lines(spark, scratch, objects).collect()}
    # Tiny byte ranges: lines cross range boundaries and ranges hold no line start at all.
    split = {(r.object_key, r.line_no): r.line for r in read_lines(spark, scratch, objects, chunk_bytes=3).collect()}
    assert split == lines
    expected = {}
    for key, text in files.items():
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        for i, line in enumerate(parts if text else []):
            expected[(key, i + 1)] = line
    assert lines == expected
    assert lines[("batch/video/stream/d1/part-1.txt", 1)].endswith("\r")
