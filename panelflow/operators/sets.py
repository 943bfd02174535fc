"""Set operations between tiers of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """The tiers of a table cannot be combined by position."""


def tier_union(first: DataFrame, second: DataFrame, strict_types: bool = True) -> DataFrame:
    """Positional ``UNION ALL`` under the first input's names and types; duplicates kept.

    The second input's columns are matched by position and cast to the first
    input's types (``try_cast`` when ``strict_types`` is False).  Different
    column counts raise :class:`SchemaMismatch`.  A plain union is a narrow
    operation: no shuffle, the output has the partitions of both inputs.
    """
    a, b = first.schema.fields, second.schema.fields
    if len(a) != len(b):
        raise SchemaMismatch(f"column count differs: {len(a)} vs {len(b)}")
    cols = []
    for fa, fb in zip(a, b):
        src = F.col(f"`{fb.name}`")
        if fa.dataType != fb.dataType:
            src = src.cast(fa.dataType) if strict_types else src.try_cast(fa.dataType)
        cols.append(src.alias(fa.name))
    return first.union(second.select(*cols))


def common_values(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` present in both inputs (an inner join of distinct lists)."""
    return left.select(col).distinct().join(right.select(col).distinct(), on=col, how="inner")
