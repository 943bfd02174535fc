"""Latest delivery per key: ordering edges of the packed reduction."""

import datetime as dt

from panelflow.plans.restatement import latest_by_key

SCHEMA = ("udate date, countrycode string, platform string, episodeid string, gender string, age string, "
          "uniquevisitors int, pageviews int, tier string, delivered_at timestamp")
D = dt.date(2024, 1, 1)
T1, T2 = dt.datetime(2024, 1, 2, 3, 4, 5, 678901), dt.datetime(2024, 1, 3)
EARLY = dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
LO, HI = -(2**31), 2**31 - 1


def _latest(spark, rows):
    df = spark.createDataFrame([(D, k, "p", "e", None, "a", uv, pv, tier, ts) for k, uv, pv, tier, ts in rows], SCHEMA)
    return {r.countrycode: (r.uniquevisitors, r.pageviews, r.delivered_at) for r in latest_by_key(df).collect()}


def test_latest_ordering(spark):
    got = _latest(spark, [
        ("a", 5, 5, "batch", T2), ("a", 9, 9, "batch", T1),               # later delivery wins
        ("b", 9, 9, "batch", T1), ("b", 1, 1, "auto_upload", T1),         # tie: increment tier wins
        ("c", None, 7, "batch", T1), ("c", LO, 1, "batch", T1),           # NULL is lowest, below -2^31
        ("d", HI, None, "batch", T1), ("d", HI, LO, "batch", T1),
        ("e", 3, 4, "batch", EARLY),                                       # before 1970
        ("f", None, None, "auto_upload", T1),
    ])
    assert got == {
        "a": (5, 5, T2), "b": (1, 1, T1), "c": (LO, 1, T1), "d": (HI, LO, T1), "e": (3, 4, EARLY),
        "f": (None, None, T1),
    }
