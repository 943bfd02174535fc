"""Typing and validation of delimited text fields against declared column types.

Declared types come from the column dictionary: ``date``, ``int`` and
``varchar(n)``.  A field is valid when it is empty (loaded as NULL for date
and int, as ``''`` for strings) or when it is

* a ``yyyy-MM-dd`` calendar date, for ``date``;
* digits with an optional leading ``-`` within the signed 32-bit range, for ``int``;
* at most ``n`` UTF-8 bytes long, for ``varchar(n)``.

Nothing is trimmed: ``' 5'`` is not an int and a trailing carriage return stays
in the last field.  Validation works on whole arrays of fields with Spark's
higher-order functions, so one native expression checks every field of a line
against its table's schema, whatever the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DELIMITER_REGEX = r"\|"

_VARCHAR = re.compile(r"^varchar\((\d+)\)$")


@dataclass(frozen=True)
class ColumnType:
    sql_type: str

    @property
    def kind(self) -> str:
        if self.sql_type == "date":
            return "date"
        if self.sql_type == "int":
            return "int"
        if _VARCHAR.match(self.sql_type):
            return "varchar"
        raise ValueError(f"unsupported column type {self.sql_type!r}")

    @property
    def max_len(self) -> int | None:
        m = _VARCHAR.match(self.sql_type)
        return int(m.group(1)) if m else None

    @property
    def spark_type(self) -> str:
        return {"date": "date", "int": "int", "varchar": "string"}[self.kind]


def kind_of(sql_type: Column) -> Column:
    return (
        F.when(sql_type == "date", F.lit("date"))
        .when(sql_type == "int", F.lit("int"))
        .when(sql_type.startswith("varchar("), F.lit("varchar"))
    )


def max_len_of(sql_type: Column) -> Column:
    return F.when(
        sql_type.startswith("varchar("),
        F.regexp_extract(sql_type, r"^varchar\((\d+)\)$", 1).try_cast("int"),
    )


def split_fields(line: Column) -> Column:
    """All ``|``-separated fields of a line, empty and trailing ones included."""
    return F.split(line, DELIMITER_REGEX, -1)


# \A and \z anchor the whole value: a trailing line break must not pass
# (Java's "$" also matches just before a final line terminator).
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_SHAPE = r"\A-?[0-9]+\z"


def parse_date_text(f: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` field, NULL if it is not one.

    The parse only runs on text of the right shape: a failed parse is costly,
    and most non-dates are rejected by the shape test alone.
    """
    return F.when(f.rlike(DATE_SHAPE), F.try_to_date(f, "yyyy-MM-dd"))


def parse_int_text(f: Column) -> Column:
    """The value of a signed 32-bit integer field (digits, optional leading '-'), NULL otherwise.

    ``try_cast`` to int gives NULL outside the 32-bit range; the shape test
    first rejects signs, blanks and other text that a cast would accept or
    that would make it fail slowly.
    """
    return F.when(f.rlike(INT_SHAPE), f.try_cast("int"))


def valid_date_text(f: Column) -> Column:
    return parse_date_text(f).isNotNull()


def valid_int_text(f: Column) -> Column:
    return parse_int_text(f).isNotNull()


def field_problem(f: Column, kind: Column, max_len: Column) -> Column:
    """``bad_date``, ``bad_int``, ``too_long`` or NULL for a valid field (or a missing one).

    Kept small on purpose: it is repeated for every column position of the
    widest schema inside one generated method.
    """
    date_ok = (f == "") | (f.rlike(DATE_SHAPE) & F.try_to_date(f, "yyyy-MM-dd").isNotNull())
    int_ok = (f == "") | (f.rlike(INT_SHAPE) & f.try_cast("int").isNotNull())
    return (
        F.when(kind == "varchar", F.when(F.octet_length(f) > max_len, F.lit("too_long")))
        .when(kind == "date", F.when(~date_ok, F.lit("bad_date")))
        .when(kind == "int", F.when(~int_ok, F.lit("bad_int")))
    )


def line_problem(fields: Column, names: Column, kinds: Column, max_lens: Column, max_columns: int) -> Column:
    """First problem of a split line as ``struct(reason, column_name)``; NULL when the line is good.

    ``field_count`` (with a NULL column name) when the field count differs from
    the schema; otherwise the first failing column in schema order.  The check
    is unrolled over positions ``0 .. max_columns - 1`` (the widest schema) into
    plain expressions that Spark compiles; positions past a line's own schema
    read NULL and never fail.  Each position's check is evaluated once: its
    result is tagged with the position (``reason:i``) and the first tagged
    result wins.
    """
    tagged = [F.concat(field_problem(F.get(fields, i), F.get(kinds, i), F.get(max_lens, i)), F.lit(f":{i}"))
              for i in range(max_columns)]
    first = F.coalesce(*tagged, F.lit(None).cast("string"))
    position = F.substring_index(first, ":", -1).cast("int")
    found = F.struct(F.substring_index(first, ":", 1).alias("reason"), F.get(names, position).alias("column_name"))
    count_bad = F.struct(F.lit("field_count").alias("reason"), F.lit(None).cast("string").alias("column_name"))
    return (F.when(F.size(fields) != F.size(names), count_bad)
            .when(first.isNotNull(), found))


def typed_field(f: Column, kind: str) -> Column:
    """Value of a field already known to be valid under its column kind."""
    if kind == "date":
        return F.when(f != "", F.try_to_date(f, "yyyy-MM-dd"))
    if kind == "int":
        return F.when(f != "", f.try_cast("int"))
    if kind == "varchar":
        return f
    raise ValueError(kind)


def kinds_by_position(schemas: Iterable[Sequence[str]]) -> list[tuple[int, str]]:
    """Each ``(position, kind)`` that occurs in any of the schemas, given as lists of kinds."""
    return sorted({(i, kind) for kinds in schemas for i, kind in enumerate(kinds)})


def typed_by_position(fields: Column, kinds: Column, i: int, kind: str) -> Column:
    """Value of field ``i`` if the line's own schema has ``kind`` there; NULL otherwise, or if it doesn't parse."""
    f = F.get(fields, i)
    value = {"date": parse_date_text, "int": parse_int_text, "varchar": lambda x: x}[kind](f)
    return F.when(F.get(kinds, i) == kind, value)


def typed_line_problem(fields: Column, names: Column, kinds: Column, max_lens: Column, typed: dict[tuple[int, str], Column]) -> Column:
    """:func:`line_problem` for a line whose fields are typed already (see :func:`typed_by_position`).

    A field that isn't empty and has no value under its own kind didn't parse, so nothing is parsed twice.
    """
    tagged = []
    for (i, kind), value in typed.items():
        f = F.get(fields, i)
        wrong = F.octet_length(value) > F.get(max_lens, i) if kind == "varchar" else (F.get(kinds, i) == kind) & value.isNull() & (f != "")
        tagged.append(F.when(wrong, F.struct(F.lit({"varchar": "too_long"}.get(kind, f"bad_{kind}")).alias("reason"),
                                             F.get(names, i).alias("column_name"))))
    count_bad = F.struct(F.lit("field_count").alias("reason"), F.lit(None).cast("string").alias("column_name"))
    return F.when(F.size(fields) != F.size(names), count_bad).otherwise(F.coalesce(*tagged) if tagged else F.lit(None))
