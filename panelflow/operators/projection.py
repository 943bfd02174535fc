"""Fitting rows to a target layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constant_projection(df: DataFrame, layout: Sequence[tuple[str, str]], constants: Mapping[str, object]) -> DataFrame:
    """Select ``layout`` (name, Spark type) in order; columns named in ``constants``
    are replaced by that constant, the others are copied unchanged."""
    cols = []
    for name, spark_type in layout:
        if name in constants:
            cols.append(F.lit(constants[name]).cast(spark_type).alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return df.select(*cols)
