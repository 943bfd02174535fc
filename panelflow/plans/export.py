"""Hand published tables over as text files, in the layout of a landing store.

An export is a complete landing folder below ``<root>/export-<stamp>/``::

    batch/<topic>/<table>/<yyyyMM or undated>/part-*.txt     one line for each row
    batch/<topic>/<table>/<yyyyMM or undated>/columns.schema the column names

A receiver can load it unchanged.  Each export goes to a new folder, which gets its ``_SUCCESS`` last:
:func:`current_export` names the newest complete one, so an export that stops midway never replaces
the one before.  Earlier exports made by the same process are removed then; those of other processes
stay, and are for the operator to remove.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..operators.sinks import SUCCESS_MARKER, TableStore
from ..sources.tables import time_column
from ..workspace import FileSystem, made_here

EXPORT_PREFIX = "export-"
UNDATED = "undated"
EXPORT_SCHEMA = "table_id string, month date, lines bigint, bytes bigint"


def export_lines(rows: DataFrame) -> DataFrame:
    """``(folder, value)``: each row as a line of text, and the month folder that it belongs to."""
    dated = {"date", "udate"} & set(rows.columns)
    month = F.date_format(F.col(time_column(rows.columns)).try_cast("date"), "yyyyMM") if dated else F.lit(None)
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in rows.columns]
    return rows.select(F.coalesce(month, F.lit(UNDATED)).alias("folder"), F.concat_ws("|", *fields).alias("value"))


def current_export(spark: SparkSession, root: str) -> str | None:
    """The newest complete export below ``root``."""
    files = FileSystem(spark)
    complete = [e for e in files.list_dirs(root) if e.startswith(EXPORT_PREFIX) and files.exists(f"{root}/{e}/{SUCCESS_MARKER}")]
    return f"{root}/{complete[-1]}" if complete else None


def export_tables(spark: SparkSession, published: TableStore, table_ids: Sequence[str], root: str) -> DataFrame:
    """Export the tables named; one row per folder with its lines and the bytes of its data files.

    All tables are written by one job.  Rows are dealt by table and month, and adaptive execution
    splits large months over several files and joins small ones in a task.
    """
    files, root = FileSystem(spark), root.rstrip("/")
    earlier = [e for e in files.list_dirs(root) if e.startswith(EXPORT_PREFIX)]
    target = made_here(f"{root}/{EXPORT_PREFIX}{time.time_ns():020d}")
    written = []
    if table_ids:
        tables = [published.read(K.physical_name(i)) for i in table_ids]
        lines = reduce(DataFrame.unionByName, (export_lines(t).withColumn("number", F.lit(n)) for n, t in enumerate(tables)))
        work = f"{target}/_written"
        (lines.hint("rebalance", "number", "folder").write.partitionBy("number", "folder")
         .option("lineSep", "\n").option("compression", "none").text(work))
        # Counted from what was written: one row for each table and month.
        stored = spark.read.schema("value string, number int, folder string").option("lineSep", "\n").text(work)
        counts = stored.groupBy("number", "folder").agg(F.count("*").alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"))
        for number, folder, n, size in counts.collect():
            place = f"{target}/batch/{table_ids[number].replace('$', '/')}/{folder}"
            files.move_own(f"{work}/number={number}/folder={folder}", place)
            files.write_text(f"{place}/columns.schema", "|".join(tables[number].columns))
            month = None if folder == UNDATED else dt.date(int(folder[:-2]), int(folder[-2:]), 1)
            written.append((table_ids[number], month, n, size))
        files.delete_own(work)
    files.write_text(f"{target}/{SUCCESS_MARKER}", "")
    for e in earlier:
        if files.is_own(f"{root}/{e}"):
            files.delete_own(f"{root}/{e}")
    return spark.createDataFrame(written, EXPORT_SCHEMA)
