"""Memory of single tasks: it must not follow the size of a table or the number of shuffle partitions."""

import datetime as dt
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from panelflow.operators import aggregates
from panelflow.plans import quality as Q
from panelflow.plans import restatement as RS
from panelflow.sources import tables as T
from panelflow.streaming import watermark as SW


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_figures_of_a_batch_are_sorted_once(spark):
    day = dt.date(2024, 1, 1)
    earlier = spark.createDataFrame([(day, 5, 1, 0, 9, 3), (None, 2, 1, 0, None, 3)], SW.FIGURES_SCHEMA)
    batch = spark.createDataFrame([(day, 7, 2, 0, 9, 4), (dt.date(2024, 1, 2), 1, 1, 0, 10, 4)], SW.FIGURES_SCHEMA)
    latest = SW.latest_figures(earlier, batch)
    assert {(r.udate and r.udate.day, r.visitors, r.on_time_rows) for r in latest.collect()} == {(1, 7, 2), (None, 2, 1), (2, 1, 1)}
    assert latest.rdd.getNumPartitions() == 1
    assert "Coalesce" not in _plan(latest)  # it would hold a sort buffer for each shuffle partition


VIEW = "udate date, countrycode string, platform string, episodeid string, gender string, age string, uniquevisitors int, pageviews int"


def _views(spark):
    row = (dt.date(2024, 1, 1), "US", None, "e", "F", "18", 1, 2)
    return spark.createDataFrame([row, row, (*row[:6], 1, 3), (dt.date(2024, 1, 2), *row[1:])], VIEW)


def _equal_rows_meet_first(df):
    """Whether rows are dealt into partitions of a fixed size before they are grouped."""
    return "REPARTITION_BY_NUM" in _plan(df)


def test_repeated_rows_meet_before_they_are_collapsed(spark):
    union = RS.dedup_union(_views(spark))
    assert union.count() == 3 and _equal_rows_meet_first(union)


def test_key_cells_meet_before_they_are_counted(spark):
    days = Q.duplicate_dates(_views(spark))
    assert [r.udate.day for r in days.collect()] == [1] and _equal_rows_meet_first(days)


def test_key_cells_of_every_fact_table_meet_first(spark):
    loans = spark.createDataFrame([(dt.date(2024, 1, 3), 5, "p", "s", "Y", 1)] * 2, "date date, loanamount int, loanpurpose string, creditscore string, approved string, uniquevisitors int")
    found = Q.fact_checks(spark, [(T.VIEWING, _views(spark)), (T.LOANS, loans)], "2024-01-10")[1]
    assert {(r.table_name, r.day.day) for r in found.collect()} == {("viewing_daily", 1), ("loan_applications", 3)}
    assert _plan(found).count("REPARTITION_BY_NUM") == 2


def test_key_cells_in_the_report_meet_first(spark):
    found = Q.viewing_findings(spark, _views(spark), "2024-01-10", start="2024-01-01").withColumn("table_name", F.lit("viewing_daily"))
    checks = spark.createDataFrame([(Q.DUPLICATE, "viewing_daily")], "check string, table_name string")
    report = Q.report(found, checks)
    assert [tuple(r) for r in report.collect()] == [(Q.DUPLICATE, "viewing_daily", False, 1, "2024-01-01")] and _equal_rows_meet_first(report)


def test_key_cells_of_ordered_findings_meet_first(spark):
    ordered = Q.ordered_findings(Q.viewing_findings(spark, _views(spark), "2024-01-05", start="2024-01-01"))
    assert [(r.check, r.seq) for r in ordered.orderBy("seq").collect()] == [(Q.DUPLICATE, 1)] and _equal_rows_meet_first(ordered)


def test_rows_are_dealt_without_sorting_an_input_split(spark):
    """That takes 200 partitions at most.  Only where these would get too large there are more."""
    rows = spark.range(1_000)
    assert [aggregates.together(rows, ["id"], n, m).rdd.getNumPartitions() for n, m in ((10, 40), (2, 8), (2, 4))] == [101, 200, 251]


@pytest.fixture
def large_views(spark, monkeypatch):
    """400 key cells, one of them twice, dealt as if two rows filled a partition."""
    monkeypatch.setattr(aggregates, "together", partial(aggregates.together, partition_rows=2))
    cell = F.concat(F.lit("e"), F.greatest("id", F.lit(1)).cast("string")).alias("episodeid")
    names = [x.split()[0] for x in VIEW.split(", ")]
    return spark.range(401).select(F.lit(dt.date(2024, 1, 1)).alias("udate"), cell, *(F.lit("x").alias(c) for c in ("countrycode", "platform", "gender", "age")),
                                   *(F.lit(1).alias(c) for c in ("uniquevisitors", "pageviews"))).select(*names)


def _partitions_dealt(df):
    return {int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", _plan(df))}


def test_large_fact_tables_are_dealt_without_sorting_them(spark, large_views):
    found = Q.fact_checks(spark, [(T.VIEWING, large_views)], "2024-01-10")[1]
    assert [(r.table_name, r.day.day) for r in found.collect()] == [("viewing_daily", 1)] and _partitions_dealt(found) == {200}


def test_report_deals_large_tables_without_sorting_them(spark, large_views):
    found = Q.viewing_findings(spark, large_views, "2024-01-04", start="2024-01-01").withColumn("table_name", F.lit("viewing_daily"))
    report = Q.report(found, spark.createDataFrame([(Q.DUPLICATE, "viewing_daily")], "check string, table_name string"))
    assert [tuple(r) for r in report.collect()] == [(Q.DUPLICATE, "viewing_daily", False, 1, "2024-01-01")] and _partitions_dealt(report) == {200}


def test_ordered_findings_deal_large_tables_without_sorting_them(spark, large_views):
    ordered = Q.ordered_findings(Q.viewing_findings(spark, large_views, "2024-01-04", start="2024-01-01"))
    assert [(r.check, r.seq) for r in ordered.collect()] == [(Q.DUPLICATE, 1)] and _partitions_dealt(ordered) == {200}
