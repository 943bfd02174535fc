"""Parsing of landing-store object keys.

A landed object key is ``tier/topic/table/folder/file`` (a table) or
``tier/topic/table/sub/folder/file`` (a sub-table inside its parent's folder).
The logical table id joins the naming segments with ``$``: ``topic$table`` or
``topic$table$sub``.  The folder is a delivery folder and carries no meaning.

All functions return native column expressions (``split``/``get``/``size``),
so key parsing runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TIERS = ("batch", "auto_upload")
SIDECAR_MARK = ".schema"


def segments(key: Column) -> Column:
    # limit -1 keeps empty segments, including trailing ones
    return F.split(key, "/", -1)


def segment(key: Column, i: int) -> Column:
    """1-based segment, NULL when absent (never throws under ANSI mode)."""
    return F.get(segments(key), i - 1)


def depth(key: Column) -> Column:
    return F.size(segments(key))


def file_name(key: Column) -> Column:
    return F.element_at(segments(key), -1)


def table_id(key: Column) -> Column:
    """Logical table id of a key, or NULL when the key has no table shape.

    Five segments with a non-empty table segment give ``topic$table``; six
    segments with non-empty topic, table and sub give ``topic$table$sub``.
    """
    d = depth(key)
    topic, table, sub = segment(key, 2), segment(key, 3), segment(key, 4)
    return (
        F.when((d == 5) & (table != ""), F.concat_ws("$", topic, table))
        .when((d == 6) & (topic != "") & (table != "") & (sub != ""), F.concat_ws("$", topic, table, sub))
    )


def table_prefix(key: Column) -> Column:
    """``tier/topic/table/`` or ``tier/topic/table/sub/`` of a key with a table id."""
    d = depth(key)
    segs = segments(key)
    return (
        F.when(table_id(key).isNull(), F.lit(None))
        .when(d == 5, F.concat(F.array_join(F.slice(segs, 1, 3), "/"), F.lit("/")))
        .otherwise(F.concat(F.array_join(F.slice(segs, 1, 4), "/"), F.lit("/")))
    )


def folder(key: Column) -> Column:
    """The key up to its last ``/``."""
    return F.regexp_extract(key, r"(?s)^(.*)/", 1)


def is_sidecar(key: Column) -> Column:
    return file_name(key).contains(SIDECAR_MARK)


def is_hidden(key: Column) -> Column:
    name = file_name(key)
    return name.startswith(".") | name.startswith("_")


def is_data_file(key: Column) -> Column:
    """A file the table loads: it belongs to a table, is no sidecar and is not hidden."""
    return table_id(key).isNotNull() & ~is_sidecar(key) & ~is_hidden(key)


def physical_name(table_id_value: str) -> str:
    """Storage name of a table: letters, digits and ``_`` only, different for every table id.

    ``$`` becomes ``__``, ``_`` becomes ``_u`` and any other character ``_x``, the hex of its
    UTF-8 bytes and ``_``.
    """
    def safe(c: str) -> str:
        if c.isascii() and c.isalnum():
            return c
        return {"$": "__", "_": "_u"}.get(c) or f"_x{c.encode().hex()}_"

    return "".join(map(safe, table_id_value))


def logical_name(physical: str) -> str:
    """The table id that :func:`physical_name` stores under this name."""
    def original(found: re.Match) -> str:
        code = found[0]
        return {"__": "$", "_u": "_"}.get(code) or bytes.fromhex(code[2:-1]).decode()

    return re.sub(r"__|_u|_x[0-9a-f]+_", original, physical)
