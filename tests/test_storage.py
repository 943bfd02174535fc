"""Table sinks: safe replacement, positional append, multi-target writes, day rewrites."""

import pytest
from pyspark.sql import functions as F

from panelflow.operators.sets import SchemaMismatch, tier_union
from panelflow.operators.sinks import TableStore, multi_target_write
from panelflow.plans.incremental import DayPartitionedTable


def test_replace_keeps_previous_version_when_write_fails(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    boom = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped midway"))).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.replace(boom, "t")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.replace(spark.createDataFrame([(3,)], "x int"), "t")
    store.replace(spark.createDataFrame([(3,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [3]


def test_append_is_positional_with_casts(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1, "a")], "n int, s string"), "t")
    store.append(spark.createDataFrame([("2", "b")], "other string, names string"), "t")
    assert sorted((r.n, r.s) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        store.append(spark.createDataFrame([(1,)], "n int"), "t")


def test_union_requires_same_column_count(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    with pytest.raises(SchemaMismatch):
        tier_union(a, spark.createDataFrame([(1,)], "n int"))
    assert tier_union(a, a).count() == 2


def test_multi_target_write_reports_each_target(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    bad_target = f"{scratch}/file_in_the_way"
    spark.createDataFrame([(0,)], "x int").write.parquet(bad_target + "/t")  # an existing non-versioned folder
    out = {r.target: (r.status, r.rows) for r in
           multi_target_write(spark, df, "t", [f"{scratch}/a", f"{scratch}/b"]).collect()}
    assert out == {f"{scratch}/a": ("written", 2), f"{scratch}/b": ("written", 2)}
    assert TableStore(spark, f"{scratch}/b").read("t").count() == 2


def test_day_rewrite_touches_only_given_days(spark, scratch):
    t = DayPartitionedTable(spark, f"{scratch}/days", ["udate", "v"])
    t.write_all(spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "udate string, v int")
                .select(F.to_date("udate").alias("udate"), "v"))
    t.rewrite_days(spark.createDataFrame([("2024-01-02", 20), ("2024-01-03", 30)], "udate string, v int")
                   .select(F.to_date("udate").alias("udate"), "v"))
    assert sorted((str(r.udate), r.v) for r in t.read().collect()) == [
        ("2024-01-01", 1), ("2024-01-02", 20), ("2024-01-03", 30)]
