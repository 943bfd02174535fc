"""Read a landing store folder tree into the two landing DataFrames.

``list_objects`` returns ``(object_key, size_bytes, landed_at)`` for every
file under the tier folders, hidden files (``.schema``, ``_SUCCESS``, ``.crc``)
and empty files included, with keys relative to the store root.  Spark's own
file sources skip hidden files, so listing is done with ``pyarrow.fs`` inside
tasks: folders are expanded level by level in parallel, and nothing but the
tier names passes through the driver.

``read_lines`` returns ``(object_key, line_no, line)`` with 1-based line
numbers, split on line feeds only: a carriage return stays in its line, and a
final line feed does not add an empty line.  Files are cut into byte ranges
(64 MiB by default) so a very large file is read by many tasks: a line belongs
to the range that holds its first byte.  A first, cheap pass counts the line
starts of every range; a window over the ranges of each file (one row per
range) turns the counts into each range's first line number; the second pass
reads the ranges and numbers their lines.

A file that can't be read, such as one deleted since the listing, doesn't end
the job: it gives a row without text whose ``error`` says what happened, for the
caller to fail the file's own table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import TIERS

OBJECTS_SCHEMA = "object_key string, size_bytes bigint, landed_at timestamp"
LINES_SCHEMA = "object_key string, line_no int, line string, error string"


def store_uri(root: str) -> str:
    """The address that ``pyarrow`` knows a store by: ``s3a`` and ``s3n`` are Hadoop's names for ``s3``."""
    scheme, mark, rest = root.partition("://")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}" if mark else f"file://{root}"


def _fs(root: str):
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(store_uri(root))
    return filesystem, base.rstrip("/")


def _entries(root: str, folder: str, recursive: bool):
    from pyarrow import fs as pafs

    filesystem, base = _fs(root)
    infos = filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive,
                                                       allow_not_found=True))
    for info in infos:
        key = info.path[len(base) + 1:]
        yield info, key


ENTRY_SCHEMA = "object_key string, size_bytes bigint, landed_at timestamp, is_dir boolean"


def list_objects(spark: SparkSession, root: str, tiers: Sequence[str] = TIERS, spread_levels: int = 3) -> DataFrame:
    """Every file under the tier folders as ``(object_key, size_bytes, landed_at)``.

    Folders are expanded one level at a time for ``spread_levels`` levels
    (topic, table, delivery or sub-table folder), each level listed by
    parallel tasks; below that, each folder is listed recursively by one task.
    A table holding most of the files therefore spreads over as many tasks as
    it has delivery folders.
    """
    from pyarrow import fs as pafs

    def lister(recursive: bool):
        def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for folder in batch["object_key"]:
                    for info, key in _entries(root, folder, recursive=recursive):
                        if info.type == pafs.FileType.File:
                            out.append((key, info.size, info.mtime, False))
                        elif info.type == pafs.FileType.Directory and not recursive:
                            out.append((key, None, None, True))
                yield pd.DataFrame(out, columns=["object_key", "size_bytes", "landed_at", "is_dir"])
        return list_folders

    level = spark.createDataFrame([(t, None, None, True) for t in tiers], ENTRY_SCHEMA)
    files = []
    for _ in range(spread_levels):
        dirs = level.filter("is_dir").select("object_key")
        level = dirs.repartition("object_key").mapInPandas(lister(False), ENTRY_SCHEMA)
        files.append(level.filter(~F.col("is_dir")))
    deep = level.filter("is_dir").select("object_key").repartition("object_key").mapInPandas(
        lister(True), ENTRY_SCHEMA)
    files.append(deep)
    out = files[0]
    for f in files[1:]:
        out = out.unionByName(f)
    return out.select("object_key", "size_bytes", "landed_at")


CHUNK_BYTES = 64 << 20


def _ranges(objects: DataFrame, chunk_bytes: int) -> DataFrame:
    """``(object_key, size_bytes, start, end)`` byte ranges covering every object; an empty one has an empty range."""
    size = F.col("size_bytes")
    starts = F.sequence(F.lit(0).cast("bigint"), (F.greatest(size - 1, F.lit(0)) / chunk_bytes).cast("bigint") * chunk_bytes,
                        F.lit(chunk_bytes).cast("bigint"))
    return (objects.select("object_key", "size_bytes", F.explode(starts).alias("start"))
            .withColumn("end", F.least(F.col("start") + chunk_bytes, size)))


def _line_starts(data: bytes, base: int, start: int, end: int) -> list[int]:
    """Positions p in [start, end) where a line starts (p == 0 or the byte before is a line feed).

    ``data`` holds the file bytes from position ``base`` (``base <= max(start - 1, 0)``).
    """
    out = [0] if start == 0 < end else []
    i = data.find(b"\n", max(start - 1, 0) - base)
    while i != -1 and base + i + 1 < end:
        out.append(base + i + 1)
        i = data.find(b"\n", i + 1)
    return out


def _read_range(filesystem, path: str, size: int, start: int, end: int, chunk_bytes: int, whole_lines: bool) -> tuple[bytes, int, list[int]]:
    """Bytes of a file from just before ``start``, their position, and the line starts in the range.

    With ``whole_lines`` the bytes go on to the end of the range's last line.
    """
    lo = max(start - 1, 0)
    with filesystem.open_input_file(path) as fh:
        fh.seek(lo)
        data = fh.read(end - lo)
        starts = _line_starts(data, lo, start, end)
        while whole_lines and starts and data.find(b"\n", starts[-1] - lo) == -1 and lo + len(data) < size:
            more = fh.read(min(chunk_bytes, size - lo - len(data)))
            if not more:
                break
            data += more
    return data, lo, starts


def read_lines(spark: SparkSession, root: str, objects: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(object_key, line_no, line, error)``: the lines of the listed objects, or what kept an object from being read."""
    ranges = _ranges(objects, chunk_bytes)

    def count_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for batch in batches:
            counts = []
            for key, size, start, end in batch[["object_key", "size_bytes", "start", "end"]].itertuples(index=False):
                try:
                    counts.append(len(_read_range(filesystem, f"{base}/{key}", size, start, end, chunk_bytes, False)[2]))
                except OSError:  # reported when the lines are read
                    counts.append(0)
            yield batch.assign(n_lines=counts)[["object_key", "start", "n_lines"]]

    counted = ranges.repartition("object_key", "start").mapInPandas(
        count_starts, "object_key string, start bigint, n_lines bigint")
    # Lines before each range: a running sum over the ranges of its file (one row per range).
    before = F.coalesce(F.sum("n_lines").over(
        Window.partitionBy("object_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = ranges.join(counted.select("object_key", "start", before.alias("first_line")), ["object_key", "start"])

    def read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs(root)
        for batch in batches:
            for key, size, start, end, first in batch[
                    ["object_key", "size_bytes", "start", "end", "first_line"]].itertuples(index=False):
                try:
                    data, lo, starts = _read_range(filesystem, f"{base}/{key}", size, start, end, chunk_bytes, True)
                except OSError as exc:
                    yield pd.DataFrame({"object_key": [key], "line_no": [None], "line": [None], "error": [f"{type(exc).__name__}: {exc}"]})
                    continue
                texts = []
                for p in starts:
                    stop = data.find(b"\n", p - lo)
                    raw = data[p - lo:] if stop == -1 else data[p - lo:stop]
                    texts.append(raw.decode("utf-8", errors="replace"))
                if texts:
                    yield pd.DataFrame({"object_key": key, "line_no": range(first + 1, first + 1 + len(texts)),
                                        "line": texts, "error": None})

    return numbered.repartition("object_key", "start").mapInPandas(read_ranges, LINES_SCHEMA)
