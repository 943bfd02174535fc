"""Find the column layout that fits the lines of a table which fails to load.

Layouts are the default columns and every valid header that any schema sidecar ever had.  Trying
each layout on each line would multiply the landed text.  Instead each line is reduced once to its
shape: for each field, whether it is a date or an integer and which length limits it keeps.  A table
has few shapes, and only these meet the layouts with as many columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import ColumnType, max_len_of, split_fields, valid_date_text, valid_int_text
from . import landing as L
from .ingest import table_lines

IS_DATE, IS_INT, LENGTH = 1, 2, 4  # a field's shape: the first two as flags, plus LENGTH times the limits it exceeds
NEEDS_DATE, NEEDS_INT = -1, -2


def line_shape(line: Column, limits: Sequence[int]) -> Column:
    """Shape of each field of a line.  An empty field passes as anything."""
    def shape(field: Column) -> Column:
        flag = lambda test, value: F.when((field == "") | test, value).otherwise(0)
        exceeded = sum(((F.octet_length(field) > n).cast("int") for n in limits), F.lit(0))
        return flag(valid_date_text(field), IS_DATE) + flag(valid_int_text(field), IS_INT) + exceeded * LENGTH

    return F.transform(split_fields(line), shape)


def known_layouts(spark: SparkSession, objects: DataFrame, lines: DataFrame, dictionary: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``(layout, needs)`` for each distinct layout: its names joined by ``|`` and what each column needs."""
    side = L.sidecars(objects)
    headers = side.join(L.object_text(side, lines), "object_key").withColumn("header", F.coalesce("text", F.lit("")))
    names = L.parsed_headers(headers).filter("valid").select(F.array_join("names", "|").alias("header")).distinct()
    typed = L.schema_from_header(names.select(F.col("header").alias("table_id"), F.lit("").alias("object_key"), "header"), dictionary)
    default = L.default_schema(spark).select(F.lit("|".join(n for n, _ in L.DEFAULT_COLUMNS)).alias("table_id"), "ordinal", "sql_type")
    exceeded = sum(((F.col("max_len") > n).cast("int") for n in limits), F.lit(0))
    need = F.when(F.col("sql_type") == "date", NEEDS_DATE).when(F.col("sql_type") == "int", NEEDS_INT).otherwise(exceeded)
    columns = typed.select("table_id", "ordinal", "sql_type").unionByName(default).withColumn("max_len", max_len_of(F.col("sql_type")))
    # A header may equal the default columns; both give the same entries then.
    entries = F.sort_array(F.collect_set(F.struct("ordinal", need.alias("need"))))
    return columns.groupBy(F.col("table_id").alias("layout")).agg(F.transform(entries, lambda x: x["need"]).alias("needs"))


def fits(shape: Column, needs: Column) -> Column:
    """Whether a line of this shape loads under a layout with as many columns."""
    def field_fits(field: Column, need: Column) -> Column:
        return (F.when(need == NEEDS_DATE, field.bitwiseAND(IS_DATE) > 0).when(need == NEEDS_INT, field.bitwiseAND(IS_INT) > 0)
                .otherwise(F.floor(field / LENGTH) <= need))

    return F.forall(F.zip_with(shape, needs, field_fits), lambda ok: ok)


def suggest_schemas(spark: SparkSession, objects: DataFrame, lines: DataFrame, dictionary: DataFrame,
                    failed: Mapping[tuple[str, str], Sequence[str] | None], sidecar_lines: DataFrame | None = None) -> DataFrame:
    """``(table_id, lines, bad_lines, suggested, suggested_bad_lines)`` for each failed table.

    ``failed`` maps each loaded ``(tier, table_id)`` of these tables to its present column names, None if
    its sidecar is invalid; lines of all its tiers count.  ``suggested`` is the layout that most lines fit;
    ties go to the present one, then to the smaller text.  It is NULL if no line fits any layout, and
    ``bad_lines`` is NULL without a present layout.  Files that can't be read have no lines.
    """
    types = [t for _, t in L.DEFAULT_COLUMNS] + [L.FALLBACK_TYPE] + [r[0] for r in dictionary.select("sql_type").distinct().collect()]
    limits = sorted({ColumnType(t).max_len for t in types} - {None})  # the dictionary is a small configuration table
    present = spark.createDataFrame([(*table, None if names is None else "|".join(names)) for table, names in sorted(failed.items())],
                                    "tier string, table_id string, present string")
    tables = present.groupBy("table_id").agg(F.max("present").alias("present"))
    landed = table_lines(lines).join(F.broadcast(present.select("tier", "table_id")), ["tier", "table_id"])
    if "error" in lines.columns:
        landed = landed.filter("error is null")
    shapes = landed.groupBy("table_id", line_shape(F.col("line"), limits).alias("shape")).agg(F.count("*").alias("n"))
    layouts = known_layouts(spark, objects, lines if sidecar_lines is None else sidecar_lines, dictionary, limits)
    fitting = (shapes.join(layouts, F.size("shape") == F.size("needs")).filter(fits(F.col("shape"), F.col("needs")))
               .groupBy("table_id", "layout").agg(F.sum("n").alias("n")).join(F.broadcast(tables), "table_id"))
    is_present = F.col("layout").eqNullSafe(F.col("present"))
    best = fitting.groupBy("table_id").agg(
        F.min(F.struct((-F.col("n")).alias("n"), (~is_present).alias("other"), "layout")).alias("best"),
        F.max(F.when(is_present, F.col("n"))).alias("good"))
    totals = shapes.groupBy("table_id").agg(F.sum("n").alias("lines"))
    n = F.coalesce("lines", F.lit(0))
    return tables.join(totals, "table_id", "left").join(best, "table_id", "left").select(
        "table_id", n.cast("bigint").alias("lines"),
        F.when(F.col("present").isNotNull(), n - F.coalesce("good", F.lit(0))).cast("bigint").alias("bad_lines"),
        F.col("best.layout").alias("suggested"), (n + F.col("best.n")).cast("bigint").alias("suggested_bad_lines"))
