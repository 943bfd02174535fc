"""Scalar building blocks: percent change, URL rules, key parsing, field typing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.functions import keys as K
from panelflow.functions.change import exceeds, percent_change
from panelflow.functions.fields import line_problem, split_fields
from panelflow.functions.patterns import CHECKOUT_RULES, any_rule, rule_columns


@pytest.mark.parametrize("prev,cur,expected", [
    (100, 110, 10.0), (100, 90, -10.0), (100000, 110004, 10.0), (10000, 11001, 10.01),
    (0, 0, 0.0), (0, 5, 999999.99), (5, 0, -100.0), (20000, 20201, 1.01), (None, 5, None), (5, None, None),
    (3, 4, 33.33), (3, 2, -33.33), (8, 9, 12.5), (-4, -5, 25.0), (200, 201, 0.5), (2000, 2001, 0.05),
])
def test_percent_change(spark, prev, cur, expected):
    df = spark.createDataFrame([(cur, prev)], "cur bigint, prev bigint")
    got = df.select(percent_change(F.col("cur"), F.col("prev")).alias("p")).first()["p"]
    assert got == expected


def test_rounding_halves_away_from_zero(spark):
    # 1/8 = 0.125 %: exactly half way, rounds up; -0.125 % rounds down.
    df = spark.createDataFrame([(80001, 80000), (79999, 80000)], "cur bigint, prev bigint")
    got = [r["p"] for r in df.select(percent_change(F.col("cur"), F.col("prev")).alias("p")).collect()]
    assert got == [0.0, -0.0] or got == [0.0, 0.0]
    df = spark.createDataFrame([(8001, 8000), (7999, 8000)], "cur bigint, prev bigint")
    got = [r["p"] for r in df.select(percent_change(F.col("cur"), F.col("prev")).alias("p")).collect()]
    assert got == [0.01, -0.01]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(10.0,), (-10.0,), (10.01,), (-10.01,), (None,)], "p double")
    got = [r["x"] for r in df.select(exceeds(F.col("p"), 10).alias("x")).collect()]
    assert got == [False, False, True, True, False]


# Made-up page rows for the rule tests: (domain, path, params).
RULE_ROWS = [
    ("www.ebay.com", "/xo/view", "success", {1}),
    ("www.ebay.com", "/xo/view ", "success", set()),          # trailing blank fails rule 1
    ("www.ebay.com", "/XO/VIEW", "success", set()),           # '=' is case-sensitive
    ("checkout.payments.ebay.com", "/WS/EBAYISAPI.DLL", "success", {2}),
    ("checkout.payments.ebay.com", "/ws/eBayISAPI.dll", "SUCCESS", set()),
    ("mbuy.example.com", None, "success", {3}),
    ("PAY.EBAY.de", "/home", "success", {4}),
    ("PAYXEBAY.de", "/home", "success", set()),               # dot is literal
    ("www.ebay.vn", "/frontend/payment/success", None, {5}),
    ("order2.ebay.in", "/Xsparkrop/orderconfirm", "", {6}),   # '_' matches one character
    ("ORDER2.EBAY.IN", "/_sparkrop/OrderConfirm", "", set()),
    (None, "/xo/view", "success", {1}),
    (None, None, None, set()),
    ("mbuy.pay.ebay.vn", "/frontend/payment/success", "success", {3, 5}),
]


def test_rules(spark):
    df = spark.createDataFrame([r[:3] for r in RULE_ROWS], "domain string, path string, params string")
    out = df.select(any_rule().alias("any"), *rule_columns()).collect()
    for row, (_, _, _, expected) in zip(out, RULE_ROWS):
        hits = {r.number for r in CHECKOUT_RULES if row[f"rule_{r.number}"]}
        assert hits == expected
        assert row["any"] == bool(expected)


@pytest.mark.parametrize("key,table_id,data", [
    ("batch/shop/traffic/d1/part-0.txt", "shop$traffic", True),
    ("batch/shop/traffic/d1/a.schema", "shop$traffic", False),
    ("batch/shop/traffic/mobile/d1/part-0.txt", "shop$traffic$mobile", True),
    ("batch/shop/traffic/mobile/d1/.schema", "shop$traffic$mobile", False),
    ("batch/shop//d1/part-0.txt", None, False),
    ("batch/shop/readme.txt", None, False),
    ("batch//traffic/d1/part-0.txt", "$traffic", True),
    ("batch//traffic/sub/d1/part-0.txt", None, False),
    ("batch/shop/traffic/d1/_SUCCESS", "shop$traffic", False),
    ("batch/shop/traffic/d1/x.schema.txt", "shop$traffic", False),
    ("batch/a/b/c/d/e/f", None, False),
])
def test_key_parsing(spark, key, table_id, data):
    df = spark.createDataFrame([(key,)], "object_key string")
    r = df.select(K.table_id(F.col("object_key")).alias("t"), K.is_data_file(F.col("object_key")).alias("d")).first()
    assert r["t"] == table_id
    assert bool(r["d"]) == data


SCHEMA = [("udate", "date"), ("countrycode", "varchar(5)"), ("uniquevisitors", "int")]


@pytest.mark.parametrize("line,problem", [
    ("2024-01-05|US|12", None),
    ("2024-01-05||", None),                         # empty fields are valid
    ("|US|-2147483648", None),
    ("2024-13-01|US|1", ("bad_date", "udate")),
    ("20240105|US|1", ("bad_date", "udate")),
    ("2024-02-30|US|1", ("bad_date", "udate")),
    ("2024-01-05|US|2147483648", ("bad_int", "uniquevisitors")),
    ("2024-01-05|US| 5", ("bad_int", "uniquevisitors")),
    ("2024-01-05|US|+5", ("bad_int", "uniquevisitors")),
    ("2024-01-05|USAUSA|1", ("too_long", "countrycode")),
    ("2024-01-05|ÜSÜS|1", ("too_long", "countrycode")),  # 4 characters, 6 UTF-8 bytes
    ("2024-01-05|US", ("field_count", None)),
    ("2024-01-05|US|1|", ("field_count", None)),
    ("2024-13-01|USAUSA|x", ("bad_date", "udate")),   # first failing column wins
    ("2024-01-05|US|1\r", ("bad_int", "uniquevisitors")),
])
def test_line_problems(spark, line, problem):
    names = F.array(*[F.lit(n) for n, _ in SCHEMA])
    kinds = F.array(F.lit("date"), F.lit("varchar"), F.lit("int"))
    lens = F.array(F.lit(None).cast("int"), F.lit(5), F.lit(None).cast("int"))
    df = spark.createDataFrame([(line,)], "line string")
    r = df.select(line_problem(split_fields(F.col("line")), names, kinds, lens, 3).alias("p")).first()["p"]
    assert (None if r is None else (r["reason"], r["column_name"])) == problem


def test_run_dates():
    from panelflow.functions.dates import run_dates

    rd = run_dates("2024-02-03", 3, 30)
    assert rd.cutoff == dt.date(2024, 1, 31) and rd.from_date == dt.date(2024, 1, 1)
