"""Row filters: URL rules, date ranges and thresholds.

Each filter is a single native predicate, so Catalyst pushes what it can into
the Parquet scan (range predicates on dates become ``PushedFilters``) and keeps
the rest inside the generated code of the scan stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.change import exceeds
from ..functions.dates import date_lit
from ..functions.patterns import CHECKOUT_RULES, Rule, any_rule


def url_rule_filter(df: DataFrame, rules: tuple[Rule, ...] = CHECKOUT_RULES) -> DataFrame:
    """Rows meeting at least one rule, each kept once, all columns unchanged."""
    return df.filter(any_rule(rules))


def date_range_filter(df: DataFrame, date_col: str, start: dt.date | str | None,
                      end: dt.date | str | None = None, inclusive: bool = True) -> DataFrame:
    """Inclusive ``start <= d <= end``; with ``inclusive=False`` a strict lower bound
    ``d > start`` and an optional inclusive upper bound.  NULL dates are dropped."""
    c = F.col(date_col)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & ((c >= date_lit(start)) if inclusive else (c > date_lit(start)))
    if end is not None:
        cond = cond & (c <= date_lit(end))
    return df.filter(cond)


def threshold_filter(df: DataFrame, col: str, threshold: float = 10.0) -> DataFrame:
    """Rows whose value lies strictly outside +/- threshold; NULL is dropped."""
    return df.filter(exceeds(F.col(col), threshold))
