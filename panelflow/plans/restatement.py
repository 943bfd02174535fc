"""Tier merges: deduplicated unions, day-level upserts and latest-delivery-wins by key.

The history tier (``batch``) and the increment tier (``auto_upload``) overlap
on a few days, and single cells can be restated later.  These jobs decide
which copy of a cell survives:

* :func:`dedup_union` collapses exact repeats only;
* :func:`upsert_by_day` lets the increment replace whole days of history;
* :func:`latest_by_key` keeps each key cell's most recent delivery;
* :func:`merge_deliveries` applies newer deliveries to a latest-per-key table.

Latest-per-key is an aggregate (``max`` over a packed ordering number), not a
window: it combines map-side in a hash aggregate, so a hot key is reduced
inside each task before the shuffle and the input is never sorted.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import timestamp_lit
from ..operators.aggregates import together
from ..operators.joins import broadcast_if_small

VIEW_KEYS = ("udate", "countrycode", "platform", "episodeid", "gender", "age")
VIEW_COLUMNS = VIEW_KEYS + ("uniquevisitors", "pageviews")


def dedup_union(df: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """Both tiers' rows, exact repeats (NULL equal to NULL) collapsed to one."""
    return together(df.select(*columns), columns).distinct()


def upsert_by_day(df: DataFrame, date_col: str = "udate", columns=VIEW_COLUMNS) -> DataFrame:
    """All increment rows plus the history rows of days the increment does not carry.

    The set of increment days is one row per day (bounded by the calendar);
    it is broadcast after a size check, so the history is never shuffled.
    Rows with a NULL day in history are kept (NULL matches no day).
    """
    inc = df.filter(F.col("tier") == "auto_upload")
    hist = df.filter(F.col("tier") == "batch")
    inc_days = inc.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
    kept = hist.join(broadcast_if_small(inc_days), on=date_col, how="left_anti")
    return inc.select(*columns).unionByName(kept.select(*columns))


# Packing of the "latest delivery" ordering into one decimal(38,0) number:
# delivered_at micros (offset to be non-negative, 53 bits), tier rank (1 bit),
# uniquevisitors and pageviews (33 bits each, 0 for NULL so NULL is lowest).
_MICROS_OFFSET = 2**52
_MEASURE_SPAN = 2**33
_INT_OFFSET = 2**31 + 1


def _measure_code(c):
    return F.coalesce(c.cast("decimal(38,0)") + _INT_OFFSET, F.lit(0).cast("decimal(38,0)"))


def _measure_value(code):
    return F.when(code == 0, F.lit(None)).otherwise(code - _INT_OFFSET).cast("int")


def _latest_code():
    """One number whose order is (delivered_at, increment tier first, uniquevisitors, pageviews)."""
    d = F.unix_micros("delivered_at").cast("decimal(38,0)") + _MICROS_OFFSET
    t = F.when(F.col("tier") == "auto_upload", 1).otherwise(0).cast("decimal(38,0)")
    return ((d * 2 + t) * _MEASURE_SPAN + _measure_code(F.col("uniquevisitors"))) * _MEASURE_SPAN \
        + _measure_code(F.col("pageviews"))


def latest_by_key(df: DataFrame, keys=VIEW_KEYS) -> DataFrame:
    """One row per key with the measures of its latest delivery.

    Ties on ``delivered_at`` go to the increment tier, then to the larger
    ``uniquevisitors``, then the larger ``pageviews`` (NULL lowest).  The
    ordering is packed into one decimal so the reduction is a ``max`` that
    runs as a hash aggregate with a map-side partial step (no sort of the
    input), and the winning values are unpacked from it.
    """
    best = df.groupBy(*keys).agg(F.max(_latest_code()).alias("code"))
    code = F.col("code")
    # Unpack with exact decimal remainders and exact integer quotients
    # (``div`` would return a 64-bit long, too small for the packed number).
    span2 = F.lit(Decimal(_MEASURE_SPAN) ** 2)
    span = F.lit(Decimal(_MEASURE_SPAN))
    measures = F.pmod(code, span2)
    head = ((code - measures) / span2).cast("bigint")            # delivered_at * 2 + tier rank
    pv = F.pmod(measures, span)
    uv = ((measures - pv) / span).cast("decimal(38,0)")
    micros = F.shiftright(head, 1) - F.lit(_MICROS_OFFSET)
    return best.select(*keys, _measure_value(uv).alias("uniquevisitors"), _measure_value(pv).alias("pageviews"),
                       F.timestamp_micros(micros.cast("bigint")).alias("delivered_at"))


def merge_deliveries(target: DataFrame, updates: DataFrame, keys=VIEW_KEYS) -> DataFrame:
    """Upsert ``updates`` (raw rows) into a latest-per-key ``target``.

    Newer deliveries update a cell's measures and ``delivered_at``, unseen keys
    are inserted and nothing is deleted.  Target rows carry no tier; a target
    row ties with an update only when both have the same ``delivered_at``, and
    then the update's ordering decides, so merging the same rows again
    changes nothing.
    """
    t = target.select(*keys, "uniquevisitors", "pageviews", "delivered_at",
                      F.lit("batch").alias("tier"))
    u = updates.select(*keys, "uniquevisitors", "pageviews", "delivered_at", "tier")
    return latest_by_key(t.unionByName(u), keys)


def split_by_delivery(df: DataFrame, since: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Rows delivered before ``since`` and rows delivered at or after it."""
    cut = timestamp_lit(since)
    return df.filter(F.col("delivered_at") < cut), df.filter(F.col("delivered_at") >= cut)


DEDUP_CONSOLIDATE_SQL = """
SELECT DISTINCT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews FROM viewing_daily
"""

UPSERT_INCREMENT_BY_DAY_SQL = """
SELECT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews
FROM viewing_daily WHERE tier = 'auto_upload'
UNION ALL
SELECT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews
FROM viewing_daily b WHERE tier = 'batch'
  AND (udate IS NULL OR udate NOT IN (SELECT udate FROM viewing_daily WHERE tier = 'auto_upload' AND udate IS NOT NULL))
"""

LATEST_RESTATEMENT_BY_KEY_SQL = """
SELECT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews, delivered_at FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY udate, countrycode, platform, episodeid, gender, age
    ORDER BY delivered_at DESC, CASE WHEN tier = 'auto_upload' THEN 1 ELSE 0 END DESC,
             uniquevisitors DESC NULLS LAST, pageviews DESC NULLS LAST) AS rn
  FROM viewing_daily)
WHERE rn = 1
"""

REPLACE_TABLE_SQL = """
SELECT udate, countrycode, platform, episodeid, gender, age, uniquevisitors, pageviews FROM viewing_daily
"""
