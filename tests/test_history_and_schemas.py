"""Past runs of the checks against the checks themselves, and schema suggestions against plain Python; all rows are made up."""

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelflow.functions.dates import timestamp_lit
from panelflow.plans import landing as L
from panelflow.plans import quality as Q
from panelflow.plans import refresh as R
from panelflow.plans.history import check_history
from panelflow.plans.suggestions import suggest_schemas
from panelflow.workspace import new_work_dir

VIEW_SCHEMA = "udate date, countrycode string, uniquevisitors int, tier string, delivered_at timestamp"
START = dt.date(2024, 3, 1)


def _views():
    """Rows on time, late, early and restated, some without a country or a count."""
    def landed(day, after, hour=6):
        return dt.datetime.combine(day, dt.time(hour, tzinfo=dt.timezone.utc)) + dt.timedelta(days=after)

    days = [START + dt.timedelta(days=n) for n in range(12)]
    # Nothing for the fifth day until it is late, and half of the seventh day's visitors come late.
    rows = [(days[4], "US", 100, "batch", landed(days[4], 6)), (days[5], "US", 100, "batch", landed(days[5], 1)),
            (days[6], "US", 50, "batch", landed(days[6], 1)), (days[6], "GB", 52, "batch", landed(days[6], 9))]
    pick = random.Random(1)
    for _ in range(40):
        day = pick.choice(days[:4] + days[7:])
        row = (day, pick.choice(["US", "GB", "", None]), pick.choice([0, 100, 104, 120, None]), "batch", landed(day, pick.choice([-3, 1, 1, 2, 3, 4, 9]), pick.choice([4, 5])))
        rows += [row] * pick.choice([1, 1, 1, 2])
    return rows


def test_past_runs_equal_the_checks_on_the_data_of_their_time(spark):
    rows = spark.createDataFrame(_views(), VIEW_SCHEMA).coalesce(1).cache()
    first, last = START + dt.timedelta(days=2), START + dt.timedelta(days=9)
    found = {(r[0], r[1]): (r[2], r[3]) for r in check_history(spark, rows, first, last, start=START).collect()}
    assert len(found) == 8 * 3
    needless = Counter()
    for n in (0, 3, 5, 6):
        run = first + dt.timedelta(days=n)
        seen = rows.filter(F.col("delivered_at") < timestamp_lit(f"{run + dt.timedelta(days=1)}T05:00:00Z"))
        then, now = ({tuple(r) for r in Q.viewing_findings(spark, x, run, start=START).collect()} for x in (seen, rows))
        for check in Q.CHECK_ORDER:
            count = lambda findings: sum(c == check for c, _ in findings)
            assert found[run, check] == (count(then), count(then - now)), (run, check)
            needless[check] += count(then - now)
    assert needless["missing_dates"] and needless["daily_variation"]


def test_past_runs_without_rows(spark):
    found = check_history(spark, spark.createDataFrame([], VIEW_SCHEMA), "2024-03-04", "2024-03-05", start=START).collect()
    assert {tuple(r)[1:]: r[0].day for r in found} == {
        ("missing_dates", 1, 0): 4, ("missing_dates", 2, 0): 5, ("duplicate_dates", 0, 0): 5, ("daily_variation", 0, 0): 5}


TYPES = {"udate": "date", "countrycode": "varchar(5)", "uniquevisitors": "int", "city": "varchar(20)"}
FILES = {
    "batch/shop/swapped/d1/x.schema": ["uniquevisitors|udate"],
    "batch/shop/swapped/d1/part-0": ["2024-01-01|5", "2024-01-02|", "|", "2024-13-01|7", "2024-01-01|2147483648", "a|b|c"],
    "auto_upload/shop/swapped/d1/part-0": ["2024-01-03|8", "2024-01-03|8"],
    "auto_upload/shop/unlisted/d1/part-0": ["1"],
    "batch/shop/visits/d0/x.schema": ["udate | uniquevisitors"],  # once right, replaced by a wrong one
    "batch/shop/visits/d1/x.schema": ["udate|countrycode|uniquevisitors"],
    "batch/shop/visits/d1/part-0": ["2024-01-01|5", "2024-01-02|München-Süd"],
    "batch/shop/twice/d1/x.schema": ["udate|udate"],
    "batch/shop/twice/d1/part-0": ["2024-01-01|éééé|5", "2024-01-01|ab|5\r"],
    "batch/shop/empty/d1/x.schema": ["|"],
    "batch/shop/hopeless/d1/part-0": ["a|b|c|d|e", ""],
    "batch/shop/towns/d1/x.schema": ["city|udate"],
    "batch/shop/towns/d1/part-0": ["a town with a long name|x", "Bath|2024-01-01"],
    "batch/shop/fine/d1/x.schema": ["udate|city"],
    "batch/shop/fine/d1/part-0": ["2024-01-01|Bath"],
}


def _fits(line, names):
    def ok(field, sql_type):
        if sql_type == "date":
            try:
                return field == "" or (re.fullmatch(r"\d{4}-\d\d-\d\d", field) and bool(dt.date.fromisoformat(field)))
            except ValueError:
                return False
        if sql_type == "int":
            return field == "" or (re.fullmatch(r"-?[0-9]+", field) and -2**31 <= int(field) < 2**31)
        return len(field.encode()) <= int(sql_type[8:-1])

    fields = line.split("|")
    known = TYPES | dict(L.DEFAULT_COLUMNS)
    return len(fields) == len(names) and all(ok(f, known.get(n, L.FALLBACK_TYPE)) for f, n in zip(fields, names))


def test_suggested_schemas_equal_a_trial_of_every_layout_on_every_line(spark):
    objects = spark.createDataFrame([(k, 1, dt.datetime(2024, 1, 5)) for k in FILES], "object_key string, size_bytes bigint, landed_at timestamp")
    lines = spark.createDataFrame([(k, i + 1, x) for k, texts in FILES.items() for i, x in enumerate(texts)], "object_key string, line_no int, line string")
    allowed = spark.createDataFrame([("shop$swapped",)], "table_id string")
    types = spark.createDataFrame(list(({**dict(L.DEFAULT_COLUMNS), **TYPES}).items()), "column_name string, sql_type string")
    run = R.DailyRefresh(spark, R.LandingSource(objects, lines, allowed, types), R.Warehouse(spark, [new_work_dir(spark, "t")]), R.RefreshConfig("2024-01-08"))
    run.prepare()
    run.ingest()
    failed = run.failed_layouts()
    found = {r[0]: tuple(r)[1:] for r in suggest_schemas(spark, objects, lines, types, failed).collect()}

    default = "|".join(n for n, _ in L.DEFAULT_COLUMNS)
    headers = {re.sub(r"\s", "", texts[0]) for k, texts in FILES.items() if k.endswith(".schema")}
    layouts = {default} | {h for h in headers if "" not in h.split("|") and len(set(h.split("|"))) == len(h.split("|"))}
    present = {"swapped": "uniquevisitors|udate", "visits": "udate|countrycode|uniquevisitors", "twice": None, "empty": None,
               "hopeless": default, "towns": "city|udate"}
    expected = {}
    for table, now in present.items():
        texts = [x for k, t in FILES.items() if k.split("/")[2] == table and not k.endswith(".schema") for x in t]
        good = Counter({h: sum(bool(_fits(x, h.split("|"))) for x in texts) for h in layouts})
        best = min((-n, h != now, h) for h, n in good.items())
        expected[f"shop${table}"] = (len(texts), None if now is None else len(texts) - good[now],
                                     best[2] if best[0] else None, len(texts) + best[0] if best[0] else None)
    assert found == expected


def test_no_suggestions_where_nothing_failed(spark):
    objects = spark.createDataFrame([], "object_key string, size_bytes bigint, landed_at timestamp")
    lines = spark.createDataFrame([], "object_key string, line_no int, line string")
    types = spark.createDataFrame([("udate", "date")], "column_name string, sql_type string")
    assert suggest_schemas(spark, objects, lines, types, {}).collect() == []
