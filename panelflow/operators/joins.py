"""Calendar spine, anti joins and size-checked broadcasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date

# Largest row count a side may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged, so the join falls back to a shuffle join (or to adaptive
    execution's own run-time choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def calendar_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, col: str = "day") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; no rows when ``start > end``.

    Generated with ``spark.range`` so the days are spread over tasks.
    """
    s, e = as_date(start), as_date(end)
    n = (e - s).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(col)).limit(0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(col))


def calendar_anti_join(calendar: DataFrame, df: DataFrame, date_col: str, day_col: str = "day") -> DataFrame:
    """Calendar days with no row of ``df``; NULL dates in ``df`` match no day.

    ``df`` is reduced to its distinct days first, so the join sees one row per
    present day whatever the table size.
    """
    present = df.select(F.col(date_col).alias(day_col)).filter(F.col(day_col).isNotNull()).distinct()
    return calendar.join(present, on=day_col, how="left_anti")
