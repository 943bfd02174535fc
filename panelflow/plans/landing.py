"""Landing-zone discovery: listing, logical tables, files to load and schemas.

Inputs are two DataFrames describing the landing store:

* ``objects(object_key, size_bytes, landed_at)`` - the listing;
* ``lines(object_key, line_no, line)`` - the text lines of the landed objects.

(:mod:`panelflow.sources.landing` builds both from a real folder tree, and adds
``error`` to the lines for objects that could not be read.)  All
discovery is done with column expressions on the listing; the only data that
is ever joined to the (large) line table is the handful of schema sidecars,
which are filtered first by their key shape.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.dates import timestamp_lit, utc_date

# Columns of a table delivered without a schema sidecar: (name, declared type).
DEFAULT_COLUMNS = (
    ("udate", "date"), ("domain", "varchar(255)"), ("countrycode", "varchar(5)"), ("platform", "varchar(20)"),
    ("browsertype", "varchar(20)"), ("gender", "varchar(20)"), ("age", "varchar(20)"),
    ("episodeid", "varchar(3000)"), ("path", "varchar(3000)"), ("params", "varchar(3000)"),
    ("uniqueguids", "int"), ("pageviews", "int"),
)
# Type of a column name the dictionary does not know.
FALLBACK_TYPE = "varchar(3000)"


def landing_listing(objects: DataFrame, tiers: Sequence[str] = K.TIERS) -> DataFrame:
    """Every object whose first key segment is one of ``tiers`` (exact), with that tier."""
    tier = K.segment(F.col("object_key"), 1)
    return objects.filter(tier.isin(*tiers)).select(tier.alias("tier"), "object_key")


def listing_with_ids(objects: DataFrame, tiers: Sequence[str] = K.TIERS) -> DataFrame:
    tier = K.segment(F.col("object_key"), 1)
    return objects.filter(tier.isin(*tiers)).select(
        tier.alias("tier"), "object_key", K.table_id(F.col("object_key")).alias("table_id"),
        *[c for c in ("size_bytes", "landed_at") if c in objects.columns])


def table_discovery(objects: DataFrame, tiers: Sequence[str] = K.TIERS) -> DataFrame:
    """Distinct ``(tier, table_id)`` over every landed file, sidecars and markers included."""
    return listing_with_ids(objects, tiers).filter(F.col("table_id").isNotNull()).select("tier", "table_id").distinct()


def load_manifest(objects: DataFrame, tiers: Sequence[str] = K.TIERS) -> DataFrame:
    """Data files per table: no sidecars, no hidden files; a parent never takes a sub-table's files."""
    key = F.col("object_key")
    return listing_with_ids(objects, tiers).filter(K.is_data_file(key)).select(
        "tier", "table_id", K.table_prefix(key).alias("prefix"), "object_key")


def sidecars(objects: DataFrame) -> DataFrame:
    """Schema sidecars of the batch tier with their owning (nearest enclosing) table."""
    key = F.col("object_key")
    return listing_with_ids(objects, ("batch",)).filter(F.col("table_id").isNotNull() & K.is_sidecar(key)).select(
        "table_id", "object_key")


def object_text(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """Text of the objects in ``keys``: their lines in ``line_no`` order joined by line feeds.

    ``keys`` is small (sidecars only); the line table is filtered to sidecar
    keys by key shape before the join, and the key list is broadcast after a
    size check.
    """
    error = _errors(lines)
    sidecar_lines = lines.filter(K.is_sidecar(F.col("object_key"))).select("object_key", "line_no", "line", *error)
    joined = keys.select("object_key").distinct().join(sidecar_lines, "object_key", "left")
    text = F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    return joined.groupBy("object_key").agg(text.alias("text"), *(F.max(c).alias(c) for c in error))


def _errors(df: DataFrame) -> list[str]:
    """The column that says what kept an object from being read, if the source has one."""
    return [c for c in ("error",) if c in df.columns]


def sidecar_match(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """The winning sidecar (greatest key in byte order) of each batch table and its header text."""
    winners = sidecars(objects).groupBy("table_id").agg(F.max("object_key").alias("object_key"))
    return winners.join(object_text(winners, lines), "object_key", "left").select(
        "table_id", "object_key", F.coalesce(F.col("text"), F.lit("")).alias("header"), *_errors(lines))


def clean_names(header) -> object:
    """Header split on ``|`` with all white space removed from every name."""
    return F.transform(F.split(header, r"\|", -1), lambda x: F.regexp_replace(x, r"\s", ""))


def header_valid(names) -> object:
    """No empty name and no name twice."""
    return (~F.exists(names, lambda x: x == "")) & (F.size(F.array_distinct(names)) == F.size(names))


def parsed_headers(headers: DataFrame) -> DataFrame:
    """``(table_id, object_key, names, valid)`` per header."""
    names, error = clean_names(F.col("header")), _errors(headers)
    readable = [F.col(c).isNull() for c in error] or [F.lit(True)]
    return headers.select("table_id", "object_key", names.alias("names"), (header_valid(names) & readable[0]).alias("valid"), *error)


def dictionary_types(dictionary: DataFrame) -> DataFrame:
    """The column dictionary as ``(column_name, sql_type)``.

    A small configuration table: the optimizer broadcasts it from its file size.
    """
    return dictionary.select("column_name", "sql_type")


def schema_from_header(headers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Ordered, typed columns of every valid header."""
    parsed = parsed_headers(headers).filter("valid")
    cols = parsed.select("table_id", F.posexplode("names").alias("pos", "column_name"))
    typed = cols.join(dictionary_types(dictionary), "column_name", "left")
    sql_type = F.coalesce(F.col("sql_type"), F.lit(FALLBACK_TYPE))
    from ..functions.fields import max_len_of

    return typed.select("table_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "column_name",
                        sql_type.alias("sql_type"), max_len_of(sql_type).alias("max_len"))


def unknown_columns(headers: DataFrame, dictionary: DataFrame) -> DataFrame:
    parsed = parsed_headers(headers).filter("valid")
    names = parsed.select("table_id", F.explode("names").alias("column_name"))
    known = dictionary_types(dictionary).select("column_name")
    return names.join(known, "column_name", "left_anti").select("table_id", "column_name").distinct()


def schema_resolution(objects: DataFrame, lines: DataFrame, tiers: Sequence[str] = K.TIERS,
                      headers: DataFrame | None = None, found: DataFrame | None = None) -> DataFrame:
    """Where each discovered table's schema comes from: the batch sidecar or the default columns.

    ``auto_upload`` inherits the batch tier's winning sidecar and ignores its own.
    ``headers`` (from :func:`sidecar_match`) and ``found`` (from
    :func:`table_discovery`) can be passed in when a caller already has them.
    """
    found = found if found is not None else table_discovery(objects, tiers)
    headers = headers if headers is not None else sidecar_match(objects, lines)
    side = parsed_headers(headers).withColumnRenamed("object_key", "sidecar_key")
    j = found.join(side, "table_id", "left")
    has = F.col("sidecar_key").isNotNull()
    return j.select(
        "tier", "table_id",
        F.when(has, F.lit("sidecar")).otherwise(F.lit("default")).alias("origin"),
        "sidecar_key",
        F.when(has & ~F.col("valid"), F.lit("invalid")).otherwise(F.lit("ok")).alias("status"),
        F.when(~has, F.lit(len(DEFAULT_COLUMNS))).when(F.col("valid"), F.size("names"))
        .cast("int").alias("n_columns"),
        *_errors(headers),
    )


def table_selection(objects: DataFrame, allow_list: DataFrame, only: Sequence[str] = (),
                    skip_tiers: Sequence[str] = (), tiers: Sequence[str] = K.TIERS,
                    found: DataFrame | None = None) -> DataFrame:
    """Tables to create and load: every batch table, and increment tables on the allow-list."""
    found = found if found is not None else table_discovery(objects, tiers)
    # The allow-list is a small configuration table: the optimizer broadcasts it by its file size.
    allowed = allow_list.select("table_id").distinct().withColumn("_allowed", F.lit(True))
    j = found.join(allowed, "table_id", "left")
    keep = (F.col("tier") == "batch") | F.coalesce(F.col("_allowed"), F.lit(False))
    if only:
        keep = keep & F.col("table_id").isin(*only)
    if skip_tiers:
        keep = keep & ~F.col("tier").isin(*skip_tiers)
    return j.filter(keep).select("tier", "table_id")


def common_tables(objects: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Tables selected in both tiers: the ones that can be published."""
    from ..operators.sets import common_values

    sel = table_selection(objects, allow_list)
    return common_values(sel.filter(F.col("tier") == "batch"), sel.filter(F.col("tier") == "auto_upload"),
                         "table_id")


def default_schema(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i + 1, n, t) for i, (n, t) in enumerate(DEFAULT_COLUMNS)],
                                 "ordinal int, column_name string, sql_type string")


def selected_resolution(objects: DataFrame, lines: DataFrame, allow_list: DataFrame, only: Sequence[str] = (),
                        skip_tiers: Sequence[str] = (), headers: DataFrame | None = None,
                        found: DataFrame | None = None) -> DataFrame:
    """:func:`schema_resolution` restricted to the tables :func:`table_selection` keeps."""
    found = found if found is not None else table_discovery(objects)
    selected = table_selection(objects, allow_list, only, skip_tiers, found=found)
    return schema_resolution(objects, lines, headers=headers, found=found).join(selected, ["tier", "table_id"],
                                                                                "left_semi")


def schema_catalog(spark: SparkSession, objects: DataFrame, lines: DataFrame, allow_list: DataFrame,
                   dictionary: DataFrame, only: Sequence[str] = (), skip_tiers: Sequence[str] = (),
                   headers: DataFrame | None = None, found: DataFrame | None = None,
                   resolution: DataFrame | None = None) -> DataFrame:
    """Resolved schema of every selected table: one row per column of a valid schema.

    Columns: tier, table_id, origin, ordinal, column_name, sql_type, max_len.
    ``resolution`` (from :func:`selected_resolution`) can be passed in when a
    caller already has it.
    """
    from ..functions.fields import max_len_of

    headers = headers if headers is not None else sidecar_match(objects, lines)
    res = resolution if resolution is not None else selected_resolution(
        objects, lines, allow_list, only, skip_tiers, headers=headers, found=found)
    side_cols = schema_from_header(headers, dictionary).withColumnRenamed("table_id", "_tid")
    from_side = res.filter((F.col("origin") == "sidecar") & (F.col("status") == "ok")).join(
        side_cols, F.col("table_id") == F.col("_tid")).select("tier", "table_id", "origin", "ordinal", "column_name",
                                                             "sql_type")
    # The default columns are a fixed literal list: explode it per table.
    default_cols = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(n).alias("column_name"), F.lit(t).alias("sql_type"))
        for i, (n, t) in enumerate(DEFAULT_COLUMNS)])).alias("c")
    from_default = res.filter(F.col("origin") == "default").select("tier", "table_id", "origin", default_cols).select(
        "tier", "table_id", "origin", "c.ordinal", "c.column_name", "c.sql_type")
    out = from_side.unionByName(from_default)
    return out.withColumn("max_len", max_len_of(F.col("sql_type")))


def sidecar_history(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """How each batch table's sidecar header changed over deliveries (white space removed)."""
    side = sidecars(objects)
    texts = object_text(side, lines)
    cleaned = side.join(texts, "object_key", "left").select(
        "table_id", "object_key", F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"\s", "").alias("header"))
    winners = side.groupBy("table_id").agg(F.max("object_key").alias("_winner"))
    grouped = cleaned.groupBy("table_id", "header").agg(
        F.count(F.lit(1)).alias("n_sidecars"), F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"))
    return grouped.join(winners, "table_id").select(
        "table_id", "header", "n_sidecars", "first_key", "last_key", (F.col("last_key") == F.col("_winner")).alias("is_winner"))


def landing_freshness(objects: DataFrame, as_of: dt.datetime | str, stale_days: int = 3,
                      tiers: Sequence[str] = K.TIERS) -> DataFrame:
    key = F.col("object_key")
    files = listing_with_ids(objects, tiers).filter(K.is_data_file(key))
    out = files.groupBy("tier", "table_id").agg(
        F.max("landed_at").alias("last_landed"), F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"))
    limit = timestamp_lit(as_of) - F.expr(f"INTERVAL {int(stale_days)} DAYS")
    return out.withColumn("stale", F.col("last_landed") < limit)


def delivery_volume_daily(objects: DataFrame, tiers: Sequence[str] = K.TIERS) -> DataFrame:
    key = F.col("object_key")
    listed = listing_with_ids(objects, tiers)
    return listed.groupBy(utc_date(F.col("landed_at")).alias("landing_day"), "tier").agg(
        F.count(F.lit(1)).alias("n_objects"), F.count_if(K.is_data_file(key)).alias("n_data_files"),
        F.count_if(K.is_sidecar(key)).alias("n_sidecars"), F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"))


def name_strings(objects: DataFrame) -> DataFrame:
    """Every key split into tier, topic, table, sub-table, folder and file parts."""
    key = F.col("object_key")
    d = K.depth(key)
    five, six = d == 5, d == 6

    def seg(i):
        return K.segment(key, i)

    return objects.select(
        "object_key", d.cast("int").alias("depth"), seg(1).alias("tier"),
        F.when(five | six, seg(2)).alias("topic"),
        F.when(five | six, seg(3)).alias("table_name"),
        F.when(six, seg(4)).alias("sub"),
        F.when(five, seg(4)).when(six, seg(5)).alias("folder"),
        K.file_name(key).alias("file_name"),
        K.table_id(key).alias("table_id"),
        K.is_sidecar(key).alias("is_sidecar"),
    )


NAME_STRINGS_SQL = r"""
SELECT object_key, CAST(len(s) AS INTEGER) AS depth, s[1] AS tier,
  CASE WHEN len(s) IN (5, 6) THEN s[2] END AS topic,
  CASE WHEN len(s) IN (5, 6) THEN s[3] END AS table_name,
  CASE WHEN len(s) = 6 THEN s[4] END AS sub,
  CASE WHEN len(s) = 5 THEN s[4] WHEN len(s) = 6 THEN s[5] END AS folder,
  s[len(s)] AS file_name,
  CASE WHEN len(s) = 5 AND s[3] <> '' THEN s[2] || '$' || s[3]
       WHEN len(s) = 6 AND s[2] <> '' AND s[3] <> '' AND s[4] <> '' THEN s[2] || '$' || s[3] || '$' || s[4] END AS table_id,
  contains(s[len(s)], '.schema') AS is_sidecar
FROM (SELECT object_key, string_split(object_key, '/') AS s FROM landing_objects)
"""

_IDS_SQL = r"""
(SELECT object_key, s[1] AS tier, s[len(s)] AS file_name, size_bytes, landed_at,
  CASE WHEN len(s) = 5 AND s[3] <> '' THEN s[2] || '$' || s[3]
       WHEN len(s) = 6 AND s[2] <> '' AND s[3] <> '' AND s[4] <> '' THEN s[2] || '$' || s[3] || '$' || s[4] END AS table_id,
  CASE WHEN len(s) = 5 THEN array_to_string(s[1:3], '/') || '/' ELSE array_to_string(s[1:4], '/') || '/' END AS prefix
 FROM (SELECT *, string_split(object_key, '/') AS s FROM landing_objects)
 WHERE s[1] IN ('batch', 'auto_upload'))
"""

LANDING_LISTING_SQL = f"SELECT tier, object_key FROM {_IDS_SQL}"

TABLE_DISCOVERY_SQL = f"SELECT DISTINCT tier, table_id FROM {_IDS_SQL} WHERE table_id IS NOT NULL"

LOAD_MANIFEST_SQL = f"""
SELECT tier, table_id, prefix, object_key FROM {_IDS_SQL}
WHERE table_id IS NOT NULL AND NOT contains(file_name, '.schema') AND NOT starts_with(file_name, '.')
  AND NOT starts_with(file_name, '_')
"""

TABLE_SELECTION_SQL = f"""
SELECT DISTINCT tier, table_id FROM {_IDS_SQL}
WHERE table_id IS NOT NULL AND (tier = 'batch' OR table_id IN (SELECT table_id FROM allow_list))
"""

COMMON_TABLES_SQL = f"""
SELECT DISTINCT table_id FROM {_IDS_SQL}
WHERE table_id IS NOT NULL AND tier = 'batch'
INTERSECT
SELECT DISTINCT table_id FROM {_IDS_SQL}
WHERE table_id IS NOT NULL AND tier = 'auto_upload' AND table_id IN (SELECT table_id FROM allow_list)
"""

DELIVERY_VOLUME_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, tier, CAST(COUNT(*) AS BIGINT) AS n_objects,
  CAST(COUNT(*) FILTER (WHERE table_id IS NOT NULL AND NOT contains(file_name, '.schema')
       AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')) AS BIGINT) AS n_data_files,
  CAST(COUNT(*) FILTER (WHERE contains(file_name, '.schema')) AS BIGINT) AS n_sidecars,
  CAST(COUNT(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS n_empty,
  CAST(SUM(size_bytes) AS BIGINT) AS total_bytes
FROM {_IDS_SQL} GROUP BY 1, 2
"""

SIDECAR_MATCH_SQL = f"""
WITH w AS (
  SELECT table_id, MAX(object_key) AS object_key FROM {_IDS_SQL}
  WHERE tier = 'batch' AND table_id IS NOT NULL AND contains(file_name, '.schema') GROUP BY table_id)
SELECT w.table_id, w.object_key,
  COALESCE((SELECT string_agg(line, chr(10) ORDER BY line_no) FROM landed_lines l WHERE l.object_key = w.object_key), '') AS header
FROM w
"""
