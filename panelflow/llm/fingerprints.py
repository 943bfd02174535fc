"""Context-triggered piecewise hashing: fingerprints that stay alike when a text is edited.

A hash of the last seven bytes rolls over the text; where it meets a trigger value, a chunk
ends.  Each chunk gives one character of the signature, so an edit changes the characters of
the chunks it touches and no others.  The trigger is rarer the longer the text, which keeps
signatures at 64 characters or so; a fingerprint holds the signature at its own chunk size
and at twice that size, as `size:signature:signature`.

Two fingerprints can be compared if they share a chunk size.  Their likeness is 1 minus the
edit distance (insertions and deletions) over the characters of both signatures; signatures
without four characters in a row in common count as unlike.  Equal texts have equal fingerprints.

Null counts as the empty text, whose fingerprint has empty signatures and is like itself only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BYTE, mix, run_hashes

WINDOW = 7
LENGTH = 64  # characters of a signature; the last one stands for all that is left
LEAST = 3
COMMON = 4
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), BYTE[data]])
    total = np.zeros(len(data), np.uint64)
    for k in range(WINDOW):
        total = total * np.uint64(3) + padded[k: k + len(data)]
    return mix(total) >> np.uint64(32)


def _signature(data: np.ndarray, rolling: np.ndarray, size: int, length: int) -> str:
    ends = np.flatnonzero(rolling % np.uint64(size) == size - 1)[: length - 1] + 1
    starts = np.concatenate([[0], ends[ends < len(data)]]).astype(np.int64)
    return LETTERS[run_hashes(data, starts) & np.uint64(63)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    if not text:
        return f"{LEAST}::"
    data = np.frombuffer(text, np.uint8)
    rolling, size = _rolling(data), LEAST
    while size * LENGTH < len(data):
        size *= 2
    while True:
        one = _signature(data, rolling, size, LENGTH)
        if len(one) >= LENGTH // 2 or size == LEAST:
            return f"{size}:{one}:{_signature(data, rolling, 2 * size, LENGTH // 2)}"
        size //= 2


def _codes(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in signatures], np.int64)
    rows = b"".join(s.encode().ljust(LENGTH, b"\0") for s in signatures)
    return np.frombuffer(rows, np.uint8).reshape(-1, LENGTH), lengths


def _alike(a: list[str], b: list[str]) -> np.ndarray:
    """Likeness of each pair of signatures, by a bit-parallel longest common subsequence.

    The edit distance is len(a) + len(b) - 2 * LCS.  Each pair is one lane; a lane's 64 bits are
    the characters of its first signature.
    """
    (x, n), (y, m) = _codes(a), _codes(b)
    lane, one, last = np.arange(len(a)), np.uint64(1), np.uint64(2**64 - 1)
    at = np.zeros((len(a), 128), np.uint64)
    for i in range(LENGTH):
        at[lane, x[:, i]] |= one << np.uint64(i)
    at[:, 0] = 0
    rest, run, shared = np.full(len(a), last), np.zeros((COMMON, len(a)), np.uint64), np.zeros(len(a), bool)
    for j in range(LENGTH):
        match = at[lane, y[:, j]]
        hit = rest & match
        rest = (rest + hit) | (rest - hit)
        run[1:] = (run[:-1] << one) & match  # ends of common runs of 2, 3, ... characters
        run[0] = match
        shared |= run[-1] != 0
    common = np.bitwise_count(~rest).astype(float)
    return np.where(shared | (np.minimum(n, m) < COMMON), 2 * common / np.maximum(n + m, 1), 0.0)


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Likeness from 0 to 1 of each pair of fingerprints; 0 if no chunk size is common to both."""
    pairs, best = ([], [], []), np.array([float(x == y) for x, y in zip(a, b)])
    for i, (x, y) in enumerate(zip(a, b)):
        if x == y:
            continue
        (p, p1, p2), (q, q1, q2) = x.split(":"), y.split(":")
        p, q = int(p), int(q)
        for u, v in [(p1, q1), (p2, q2)] * (p == q) + [(p1, q2)] * (p == 2 * q) + [(p2, q1)] * (2 * p == q):
            for kept, value in zip(pairs, (i, u, v)):
                kept.append(value)
    if pairs[0]:
        np.maximum.at(best, pairs[0], _alike(pairs[1], pairs[2]))
    return best


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the next one."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


_PACKED = "part int, ahead boolean, place long, doc_id long, fingerprint string, packed binary"
_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _pack(bounds: np.ndarray):
    """Fingerprint each text and send it, compressed, to the part of the id order it belongs to.

    The first document of a part also goes to the part before, which needs it as the next one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = []
            for place, doc_id, text in zip(*(batch.column(c) for c in ("place", "doc_id", "text"))):
                place, doc_id, text = place.as_py(), doc_id.as_py(), (text.as_py() or "").encode()
                part = max(0, int(np.searchsorted(bounds, place, "right")) - 1)
                row = (place, doc_id, fingerprint(text), compress(text))
                rows.append((part, False, *row))
                if place == bounds[part]:
                    rows.append(((part - 1) % len(bounds), True, *row))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 6, (pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["part", "ahead", "place", "doc_id", "fingerprint", "packed"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by part, own rows before the one ahead, then by id."""
    unpack = zstandard.ZstdDecompressor().decompress
    names, kinds = zip(*(x.split() for x in _RESULT.split(", ")))
    last = None  # the document that waits for the next one

    def out(pairs):
        rows = []
        for (doc_id, text, own), (_, after, next_own) in pairs:
            new = edited(text, after).encode("utf-8")
            rows.append((doc_id, len(text), hashlib.sha256(new).hexdigest(), own, fingerprint(new), next_own))
        ids, n, sha, own, changed, following = zip(*rows) if rows else [()] * 6
        columns = (ids, n, sha, own, changed, likeness(own, changed), likeness(own, following))
        types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], list(names))

    for batch in batches:
        pairs = []
        for part, ahead, doc_id, own, packed in zip(*(batch.column(c) for c in ("part", "ahead", "doc_id", "fingerprint", "packed"))):
            row = (doc_id.as_py(), unpack(packed.as_py()).decode(), own.as_py())
            if last and last[0] == part.as_py():
                pairs.append((last[1], row))
            last = None if ahead.as_py() else (part.as_py(), row)
            if len(pairs) == 500:
                yield out(pairs)
                pairs = []
        yield out(pairs)


def edit_trial(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    Each document is edited with the beginning of the next one by ascending doc_id (the last with
    that of the first) and compared with the edited text and with that next document.  The
    documents are dealt over `parts` ranges of ids, where neighbours meet; their texts travel
    once, compressed.  A null id comes first; of rows with equal ids the order is open.
    """
    least = -(2**63)
    docs = docs.select(F.coalesce("doc_id", F.lit(least)).alias("place"), "doc_id", "text")
    shares = [i / parts for i in range(parts)]
    bounds = docs.agg(F.min("place"), F.percentile_approx("place", shares, 10_000)).first()
    if bounds[0] is None:
        return docs.sparkSession.createDataFrame([], _RESULT)
    bounds = np.unique(np.array([bounds[0], *bounds[1]], np.int64))
    packed = docs.mapInArrow(_pack(bounds), _PACKED)
    return packed.repartition(parts, "part").sortWithinPartitions("part", "ahead", "place").mapInArrow(_compare, _RESULT)
