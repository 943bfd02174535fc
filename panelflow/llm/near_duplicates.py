"""Near duplicates among texts: a Hamming join of MinHash signatures, confirmed on full sets.

A text's set holds its distinct shingles of five words (A-Z as a-z); a text of fewer words has
one shingle, all of them.  Texts are linked if the shingles they share are at least 75 % of those
that either has.

1. A signature holds 32 symbols of 16 bits, each taken from the smallest of the set's hashes
   under another function.  Two sets agree in a symbol with a probability equal to their
   similarity.
2. The symbols are split into 8 chunks of 4.  If two signatures differ in 15 places or fewer, some
   chunk differs in one place at most (8 chunks with two errors each would make 16).  So every
   chunk is entered four times, each time without one symbol: all pairs within the distance meet.
   Sets at the threshold differ in 8 places on average and meet with a probability of 0.99998.
3. Texts that meet are compared by signature and size; those that pass form groups.
4. In each group the full sets are compared, and `graph.components` follows the links.

Texts with equal sets count as one in steps 2 to 4, so thousands of copies cost no more than two.
Groups aren't listed in pairs: a text that is connected already isn't compared again with
others of its component.  Groups too large for a task are compared block by block.

Null, empty and blank texts have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

from .graph import components, spanning_links, spread_groups, whole_runs
from .hashing import mix, text_bytes, word_hashes

WORDS = 5
SHARE = 75  # percent
SYMBOLS, CHUNK = 32, 4
FARTHEST = 18  # symbols in which candidates may differ; above this, 1 in 100,000 pairs is similar enough
BUCKET_ROWS = 20_000
GROUP_SHINGLES = 1_000_000
_rng = np.random.Generator(np.random.PCG64(6))
FLIP = _rng.integers(0, 2**64, SYMBOLS, dtype=np.uint64)[:, None]
FACTOR = _rng.integers(0, 2**63, SYMBOLS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, at = word_hashes(*text_bytes(texts))
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(min(WORDS, len(hashes))):
        rolled[: len(hashes) - k] += hashes[k:] * np.uint64(2 * k + 3)
    rolled = mix(rolled)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(rolled[a: b - WORDS + 1])
        else:
            yield mix((hashes[a:b] * (2 * np.arange(b - a, dtype=np.uint64) + np.uint64(3))).sum(keepdims=True) + np.uint64(b - a))[: b - a]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i: i + 4096] ^ FLIP) * FACTOR).min(axis=1), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _keys(signature: np.ndarray) -> np.ndarray:
    """One key for each chunk and each place in it that is left out."""
    chunks = signature.astype(np.int64).reshape(-1, CHUNK)
    keys = []
    for gap in range(CHUNK):
        key = np.arange(len(chunks)) * CHUNK + gap
        for place in range(CHUNK):
            if place != gap:
                key = (key << 16) | chunks[:, place]
        keys.append(key)
    return np.concatenate(keys)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, digests, signatures, keys = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            n.append(len(shingles))
            signature = _signature(shingles)
            # Two sums over the whole set and its size name the set.
            digests.append(f"{len(shingles)}-{int(shingles.sum()):x}-{int(mix(shingles + np.uint64(1)).sum()):x}" if n[-1] else None)
            signatures.append(signature.tobytes())
            keys.append(_keys(signature))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(signatures, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "signature", "keys"])


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*pairs) if pairs else [[], []])], ["a", "b"])


def _compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, at in whole_runs(batches):
        ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        pairs = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            s, n = signatures[a:b], sizes[a:b]

            def near(i, others):
                ratio = 100 * np.minimum(n[others], n[i]) >= SHARE * np.maximum(n[others], n[i])
                return ratio & ((s[others] != s[i]).sum(axis=1) <= FARTHEST)

            pairs += [(int(ids[a + i]), int(ids[a + j])) for i, j in spanning_links(b - a, near)]
        yield _links(pairs)


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("run"), batch.column("id"), sets], ["run", "id", "shingles"])


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, at in whole_runs(batches):
        ids, column, pairs = table.column("id").to_numpy(), table.column("shingles"), []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in column[a:b]]
            sizes = np.array([len(x) for x in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            names, places = np.unique(np.concatenate(sets), return_inverse=True)
            mark = np.zeros(len(names), np.int32)

            def similar(i, others):
                own = places[starts[i]: starts[i + 1]]
                mark[own] = 1
                shared = np.add.reduceat(mark[places], starts[:-1])[others]
                mark[own] = 0
                return 100 * shared >= SHARE * (sizes[i] + sizes[others] - shared)

            pairs += [(int(ids[a + i]), int(ids[a + j])) for i, j in spanning_links(b - a, similar)]
        yield _links(pairs)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component) for each document: the smallest id that its links reach.

    `key` must be a distinct, non-null long.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = docs.mapInArrow(_sign, "id long, n_shingles long, digest string, signature binary, keys array<long>").checkpoint()
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"))
    unique = signed.join(classes.select("id"), "id", "left_semi")

    entries = unique.select("id", F.explode("keys").alias("key"), F.lit(1).alias("one"))
    met = spread_groups(entries, "key", "id", "one", BUCKET_ROWS).select("run", "id")
    met = met.join(unique.select("id", "n_shingles", "signature"), "id")
    shuffled = lambda rows: rows.repartition("run").sortWithinPartitions("run", "id")
    groups = components(shuffled(met).mapInArrow(_compare_signatures, "a long, b long"))

    groups = groups.join(unique.select("id", "n_shingles"), "id")
    runs = spread_groups(groups, "component", "id", "n_shingles", GROUP_SHINGLES).select("run", "id")
    sets = docs.join(runs, "id").select("run", "id", "text").mapInArrow(_shingle, "run long, id long, shingles binary")
    found = components(shuffled(sets).mapInArrow(_compare_sets, "a long, b long"))

    classes = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))
