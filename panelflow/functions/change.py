"""Day-over-day percent change with exact two-decimal rounding.

The change of a total ``cur`` against its predecessor ``prev`` is, in order:

* ``0`` when both are equal,
* ``999999.99`` (a sentinel for "from nothing") when ``prev`` is 0,
* otherwise ``(cur - prev) * 100 / prev`` rounded to 2 decimals, halves away
  from zero.

The rounding is done in integer arithmetic so that it is exact for any pair of
64-bit totals: ``round(|d| * 100 / |p|, 2) * 100 == (|d| * 20000 + |p|) div
(2 * |p|)``, and the sign is restored afterwards.  Dividing in floating point
(or in a decimal with a fixed scale) can round a value such as 10.004999999 up
to 10.01 and flip a threshold test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported when the previous total is zero and the current one is not.
FROM_ZERO_SENTINEL = 999999.99


def percent_change(cur: Column, prev: Column) -> Column:
    """Rounded percent change of ``cur`` against ``prev`` as a double; NULL if either is NULL."""
    cur = cur.cast("decimal(38,0)")
    prev = prev.cast("decimal(38,0)")
    diff = cur - prev
    numerator = (F.abs(diff) * 20000 + F.abs(prev)).cast("decimal(38,0)")
    denominator = (F.abs(prev) * 2).cast("decimal(38,0)")
    hundredths = F.call_function("div", numerator, denominator)  # exact integral division
    signed = F.signum(diff) * F.signum(prev) * hundredths
    return (
        F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
        .when(cur == prev, F.lit(0.0))
        .when(prev == 0, F.lit(FROM_ZERO_SENTINEL))
        .otherwise(signed.cast("double") / F.lit(100.0))
    )


def exceeds(pct: Column, threshold: float) -> Column:
    """Strictly outside +/- ``threshold``; NULL never exceeds (returns False)."""
    return F.coalesce((pct > F.lit(float(threshold))) | (pct < F.lit(-float(threshold))), F.lit(False))
