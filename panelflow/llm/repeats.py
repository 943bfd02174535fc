"""Passages that repeat anywhere in a corpus, byte for byte, and texts without them.

Every string of `length` bytes that starts at two places or more, in one text or in several, is
a repeat.  The search uses a suffix array cut down to the suffixes that can matter:

1. Anchors.  Of all 32-byte strings in each window of `length` bytes, the one with the smallest
   hash is an anchor.  Where a window repeats, so does its anchor, at the same place in it.
   Only anchors that occur twice go on: a few rows for each repeated passage.
2. Suffix array.  The suffixes that start at one anchor's occurrences are sorted, as far as
   `length` bytes go, with the number of bytes that neighbours have in common.
3. Intervals.  A scan with a stack finds the tree of common prefixes: each interval of the array
   is a group of occurrences that agree for r bytes and no further.
4. Left extension.  In each interval, occurrences are sorted by the bytes before them.  Where
   these differ the repeat ends to the left; an occurrence that shares l bytes there with
   another has a maximal repeat of l + r bytes.  All with at least `length` are reported.

Equal texts count as one in these steps: they repeat as a whole.  So do occurrences of an anchor with
equal bytes on both sides as far as a window reaches: the repeat is known, and only one of them
is compared with the others.  An anchor with very many
occurrences is compared block by block (`graph.spread_groups`).

Null counts as the empty text.  Matches never cross texts.  Ids must be distinct, non-null longs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

from .graph import spread_groups, whole_runs
from .hashing import BYTE, CHUNK, mix, powers
from .ordering import join_in_parts

GRAM = 32
RUN_ROWS = 8_000
ROWS_OUT = 5_000  # surroundings take up to 800 bytes each
RUN = "run long, id long, place long, before binary, after binary"
ANCHORS = "id long, places array<long>, hashes array<long>, around array<long>, starts array<long>, ends array<long>"
UNNAMED = -(1 << 63) + (1 << 60)  # ids below stand for rows without one


def _sliding(best, x: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each `width` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """A text's anchors, none if it is shorter than `length`, as five rows of numbers.

    They are the place, the hash of the anchor, the hash of all bytes around it that a window with
    it can reach, and where these start and end.
    """
    found = [np.zeros((5, 0), np.int64)]
    for start in range(0, len(data) if len(data) >= length else 0, CHUNK):
        low = max(0, start - length)  # margins, so that all windows around a place are seen
        part = data[low: start + CHUNK + length]
        if len(part) < length:
            continue
        up, down = powers(2 * CHUNK)
        total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[part] * up[: len(part)], dtype=np.uint64)])
        grams = mix((total[GRAM:] - total[:-GRAM]) * down[: len(part) - GRAM + 1])
        width = length - GRAM + 1
        least = _sliding(np.minimum, grams, width)
        edge = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
        chosen = chosen[(chosen + low >= start) & (chosen + low < start + CHUNK)]
        a, b = np.maximum(chosen - length + GRAM, 0), np.minimum(chosen + length, len(part))
        around = mix((total[b] - total[a]) * down[a] + ((chosen - a) * length + b - chosen).astype(np.uint64))
        found.append(np.stack([chosen + low, grams[chosen].view(np.int64), around.view(np.int64), a + low, b + low]))
    return np.concatenate(found, axis=1)


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(x.as_py(), np.uint8), length) for x in batch.column("data")]
            ends = pa.array(np.concatenate([[0], np.cumsum([x.shape[1] for x in found])]).astype(np.int32))
            rows = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
            lists = [pa.ListArray.from_arrays(ends, pa.array(row)) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], [x.split()[0] for x in ANCHORS.split(", ")])
    return run


def _surroundings(length: int):
    """For each anchor, the bytes before it (nearest first) and from it on, as far as a window reaches."""
    names, kinds = zip(*(x.split() for x in RUN.split(", ")))

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = {"long": pa.int64(), "binary": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], list(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for i, data, spots in zip(batch.column("id"), batch.column("data"), batch.column("spots")):
                i, data = i.as_py(), data.as_py()
                for spot in spots.as_py():
                    at = spot["place"]
                    rows.append((spot["run"], i, at, data[max(0, at - length + GRAM): at][::-1], data[at: at + length]))
                    if len(rows) == ROWS_OUT:
                        yield packed(rows)
                        rows = []
        yield packed(rows)
    return run


def _matrix(column: list[bytes], width: int) -> np.ndarray:
    """Rows of bytes as numbers from 1; 0 behind the end, where nothing matches."""
    sizes = np.array([len(x) for x in column])
    out = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in column), np.uint8).reshape(-1, width).astype(np.int16) + 1
    out[np.arange(width) >= sizes[:, None]] = 0
    return out


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes each row of `a` has in common with that of `b` from the start on."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first, last, r) of each common-prefix interval with two suffixes or more, by a stack scan."""
    stack = [(0, 0)]  # (bytes in common, first suffix)
    for i, r in enumerate([*common.tolist(), -1], start=1):
        first = i - 1
        while stack and stack[-1][0] > r:
            depth, first = stack.pop()
            yield first, i - 1, depth
        if r >= 0 and (not stack or stack[-1][0] < r):
            stack.append((r, first))


def maximal_repeats(before: np.ndarray, after: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Groups of occurrences, with the bytes that each repeats to the left and all to the right.

    `before` and `after` hold one row per occurrence, sorted by `after`.
    """
    order = np.lexsort(before.T[::-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    for first, last, r in intervals(_common(after[:-1], after[1:])):
        if r < GRAM or last == first:
            continue
        members = first + np.argsort(rank[first: last + 1])
        shared = _common(before[members[:-1]], before[members[1:]])
        left = np.maximum(np.concatenate([[0], shared]), np.concatenate([shared, [0]]))
        enough = left + r >= length
        if enough.any():
            yield members[enough], left[enough], r


def _compare(length: int):
    """The span (id, start, end) that the maximal repeats of each occurrence cover, run by run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_runs(batches):
            ids, places = table.column("id").to_numpy(), table.column("place").to_numpy()
            out, sizes = [], np.diff(at)
            pairs = at[:-1][sizes == 2]
            for a in range(0, len(pairs), 4096):  # most anchors occur twice: all those at once
                one = pairs[a: a + 4096]
                b, c = ([_matrix(table.column(name).take(pa.array(one + k)).to_pylist(), width) for k in (0, 1)]
                        for name, width in (("before", length - GRAM), ("after", length)))
                left, right = _common(*b), _common(*c)
                for i, l, r in zip(one.tolist(), left.tolist(), right.tolist()):
                    if l + r >= length:
                        out += [(int(ids[j]), int(places[j]) - l, int(places[j]) + r) for j in (i, i + 1)]
            for a, n in zip(at[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                rows = np.arange(a, a + n)
                before, after = (_matrix(table.column(name).take(pa.array(rows)).to_pylist(), width)
                                 for name, width in (("before", length - GRAM), ("after", length)))
                # All repeats of an occurrence hold its anchor, so together they are one span.
                left, right = np.full(n, -1), np.zeros(n, np.int64)
                for members, l, r in maximal_repeats(before, after, length):
                    left[members], right[members] = np.maximum(left[members], l), np.maximum(right[members], r)
                hit = np.flatnonzero(left >= 0)
                where = places[rows[hit]]
                out += zip(ids[rows[hit]].tolist(), (where - left[hit]).tolist(), (where + right[hit]).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 3)], ["id", "start", "end"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data, copied, spans in zip(batch.column("data"), batch.column("copied").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, end, n = data.as_py(), [], 0, 0
            for span in [(0, len(data))] if copied else sorted((s["start"], s["end"]) for s in spans or ()):
                if span[0] > end or not n:
                    kept.append(data[end: span[0]])
                    n += 1
                end = max(end, span[1])
            kept.append(data[end:])
            rows.append((len(data), b"".join(kept), n))
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.int64())))],
                                         ["id", "n_bytes", "kept", "n_spans"])


def repeated_spans(texts: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Maximal repeats (id, start, end) among those texts (id, data) that `firsts` (id) names."""
    found = texts.mapInArrow(_find_anchors(length), ANCHORS).join(firsts, "id", "left_semi").checkpoint()
    spots = found.select("id", F.inline(F.arrays_zip("places", "hashes", "around", "starts", "ends")))
    classes = spots.groupBy("around").agg(F.min(F.struct("id", "places", "hashes")).alias("x"), F.count("*").alias("n"))
    known = join_in_parts(spots, classes.where("n > 1").select("around"), "around", "id").select("id", F.col("starts").alias("start"), F.col("ends").alias("end"))
    firsts = classes.select("x.id", F.col("x.places").alias("place"), F.col("x.hashes").alias("anchor"), F.lit(1).alias("one"))
    runs = spread_groups(firsts.withColumn("name", F.xxhash64("id", "place")), "anchor", "name", "one", RUN_ROWS)
    around = (texts.join(runs.groupBy("id").agg(F.collect_list(F.struct("place", "run")).alias("spots")), "id")
              .mapInArrow(_surroundings(length), RUN))
    spans = around.repartition("run").sortWithinPartitions("run", "after").mapInArrow(_compare(length), "id long, start long, end long")
    return spans.unionByName(known)


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, kept, n_spans): each text's length and its bytes that no repeated string covers.

    `n_spans` counts the runs of bytes taken out.  Ids are distinct longs from `UNNAMED` up, or null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows without an id go by a hash of their text.  With ids that are never null, Spark shuffles the texts by id once and
    # uses them for both joins below.
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    own = F.shiftrightunsigned(F.xxhash64(data), 4) + F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col(key).cast("long"), own).alias("id"), data.alias("data"))
    names = docs.where(F.octet_length("data") >= length).select("id", F.sha2("data", 256).alias("digest"))
    firsts = names.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    spans = repeated_spans(docs, firsts.select(F.col("first").alias("id")), length).select("id", F.struct("start", "end").alias("span"), F.lit(False).alias("copied"))
    # Nothing of a text that occurs twice stays, so its copies need no spans.
    copies = join_in_parts(names, firsts.where("copies > 1").select("digest"), "digest", "id")
    copies = copies.select("id", F.lit(None).cast("struct<start:long,end:long>").alias("span"), F.lit(True).alias("copied"))
    marks = spans.unionByName(copies).groupBy("id").agg(F.collect_set("span").alias("spans"), F.max("copied").alias("copied"))
    cut = docs.join(marks, "id", "left").mapInArrow(_cut, "id long, n_bytes long, kept binary, n_spans long")
    return cut.withColumn("id", F.when(F.col("id") >= UNNAMED, F.col("id")))
