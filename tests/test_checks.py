"""Data checks on small hand-built tables, including NULL keys and repeated rows."""

import datetime as dt


from panelflow.operators.aggregates import duplicate_groups
from panelflow.plans import quality as Q
from panelflow.sources.tables import key_columns

D = dt.date
VIEW = "udate date, countrycode string, platform string, uniquevisitors int, pageviews int, tier string"


def test_missing_dates_edges(spark):
    empty = spark.createDataFrame([], VIEW)
    days = [r["day"] for r in Q.missing_dates(spark, empty, "2024-01-01", "2024-01-05").orderBy("day").collect()]
    assert days == [D(2024, 1, i) for i in range(1, 6)]
    assert Q.missing_dates(spark, empty, "2024-01-05", "2024-01-01").count() == 0
    df = spark.createDataFrame([(D(2024, 1, 2), "US", "a", 1, 1, "batch"), (None, "US", "a", 1, 1, "batch")], VIEW)
    days = [r["day"] for r in Q.missing_dates(spark, df, "2024-01-01", "2024-01-03").orderBy("day").collect()]
    assert days == [D(2024, 1, 1), D(2024, 1, 3)]


def test_duplicates_ignore_measures_and_match_null(spark):
    rows = [
        (D(2024, 1, 1), "US", "a", 1, 1, "batch"), (D(2024, 1, 1), "US", "a", 2, 9, "auto_upload"),  # same key
        (D(2024, 1, 2), None, "a", 1, 1, "batch"), (D(2024, 1, 2), None, "a", 1, 1, "batch"),          # NULL key
        (D(2024, 1, 3), "US", "a", 1, 1, "batch"), (D(2024, 1, 3), "us", "a", 1, 1, "batch"),          # case differs
        (D(2024, 1, 4), "US", "a ", 1, 1, "batch"), (D(2024, 1, 4), "US", "a", 1, 1, "batch"),         # blank differs
    ]
    df = spark.createDataFrame(rows, VIEW)
    keys = key_columns(df.columns)
    assert keys == ("udate", "countrycode", "platform")
    days = sorted(r[0] for r in Q.duplicate_dates(df, keys, "udate").collect())
    assert days == [D(2024, 1, 1), D(2024, 1, 2)]
    g = {(r["udate"], r["n"], r["n_distinct_measures"]) for r in
         duplicate_groups(df, keys, ("uniquevisitors", "pageviews")).collect()}
    assert g == {(D(2024, 1, 1), 2, 2), (D(2024, 1, 2), 2, 1)}


def test_loanamount_is_a_key(spark):
    schema = "date date, loanamount int, loanpurpose string, uniquevisitors int, tier string, delivered_at timestamp"
    ts = dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(D(2024, 1, 1), 100, "car", 1, "batch", ts), (D(2024, 1, 1), 200, "car", 1, "batch", ts)],
                               schema)
    assert Q.duplicate_dates(df).count() == 0


def test_daily_variation_semantics(spark):
    # Totals per day: 1st 100 (before from_date), 2nd 100, 3rd 110 (10.00, kept out),
    # 5th 121 (10.00), 6th NULL, 7th 200 (previous is NULL), 8th 0, 9th 5, 10th 0.
    rows = [(D(2024, 1, 1), 100), (D(2024, 1, 2), 100), (D(2024, 1, 3), 110), (D(2024, 1, 5), 121),
            (D(2024, 1, 6), None), (D(2024, 1, 7), 200), (D(2024, 1, 8), 0), (D(2024, 1, 9), 5), (D(2024, 1, 10), 0),
            (D(2024, 1, 11), 10000), (D(2024, 1, 12), 11001)]
    df = spark.createDataFrame([(d, "US", "a", v, 1, "batch") for d, v in rows], VIEW)
    out = [(r["udate"].day, r["pct_diff"]) for r in Q.daily_variation(df, "2024-01-01").collect()]
    assert out == [(12, 10.01), (11, 999999.99), (10, -100.0), (9, 999999.99), (8, -100.0)]


def test_ordered_findings(spark):
    f = spark.createDataFrame([("daily_variation", D(2024, 1, 3)), ("missing_dates", D(2024, 1, 9)),
                               ("duplicate_dates", D(2024, 1, 1)), ("daily_variation", D(2024, 1, 7)),
                               ("missing_dates", D(2024, 1, 2))], "check string, day date")
    got = [(r["check"][0], r["day"].day, r["seq"]) for r in Q.ordered_findings(f).orderBy("seq").collect()]
    assert got == [("m", 2, 1), ("m", 9, 2), ("d", 1, 3), ("d", 7, 4), ("d", 3, 5)]


def test_report_rows_for_clean_checks(spark):
    findings = spark.createDataFrame([("missing_dates", D(2024, 1, 9), "t"), ("missing_dates", D(2024, 1, 2), "t")],
                                     "check string, day date, table_name string")
    checks = spark.createDataFrame([("missing_dates", "t"), ("duplicate_dates", "t")], "check string, table_name string")
    got = {r["check"]: (r["passed"], r["n_findings"], r["detail"]) for r in Q.report(findings, checks).collect()}
    assert got == {"missing_dates": (False, 2, "2024-01-02,2024-01-09"), "duplicate_dates": (True, 0, "")}


def test_variation_by_segment_keeps_series_apart(spark):
    rows = [(D(2024, 1, 2), "US", "a", 100, 1, "batch"), (D(2024, 1, 3), "US", "a", 200, 1, "batch"),
            (D(2024, 1, 2), None, "a", 100, 1, "batch"), (D(2024, 1, 3), None, "a", 100, 1, "batch"),
            (D(2024, 1, 4), "us", "a", 100, 1, "batch")]
    df = spark.createDataFrame(rows, VIEW)
    out = [(r["countrycode"], r["udate"].day, r["pct_diff"]) for r in Q.variation_by_segment(df, "2024-01-01").collect()]
    assert out == [("US", 3, 100.0)]


def test_previous_value_across_years_and_nulls(spark):
    from panelflow.operators.windows import previous_value

    rows = [(D(2022, 12, 30), 5), (D(2022, 12, 31), None), (D(2024, 1, 2), 7), (D(2024, 1, 3), 8),
            (D(2025, 6, 1), 9)]
    df = spark.createDataFrame(rows, "udate date, visitors bigint")
    got = [(r.udate, r.prev_visitors) for r in previous_value(df, "udate", "visitors").orderBy("udate").collect()]
    assert got == [(D(2022, 12, 30), None), (D(2022, 12, 31), 5), (D(2024, 1, 2), None), (D(2024, 1, 3), 7),
                   (D(2025, 6, 1), 8)]
