"""Near duplicates among texts: groups of SimHash fingerprints that differ in a few bits.

A text's fingerprint has 64 bits.  Its words (A-Z as a-z) give shingles of four words, repeats
included, and each shingle an XXH64 hash; a bit is 1 if it is set in over half of the hashes.
A text of fewer words has one shingle, all of them.

Fingerprints that differ in four bits or fewer are found by multi-index hashing.

1. The bits are split into three segments of 22, 22 and 20 bits.  If two fingerprints differ in
   at most four bits, they differ in one bit at most in the first segment, or in one at most in
   the second, or in none in the third: otherwise there would be 2 + 2 + 1 differences.
2. Each segment has a table of buckets.  A fingerprint enters the bucket that its segment names.
   In the first two it also visits the buckets around it, those with one more bit set:
   of two segments that differ in one bit, one finds the other this way.
3. Fingerprints that meet in a bucket are compared in all 64 bits.

A bucket of 22 bits holds three in a million of all distinct fingerprints.  `WIDE_SEGMENTS` holds far fewer, for
about eight times as many visits; it pays from some hundred million distinct fingerprints on.

Equal fingerprints count as one from step 1 on.  Buckets aren't listed in pairs: a fingerprint that is
connected already isn't compared again, and buckets too large for a task are compared block by block.

Null, empty and blank texts have the fingerprint zero, which is linked like any other.  Ids may be
null or repeated: a row without an id links others, and its group is named by the ids that there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelflow.workspace import ensure_checkpoint_dir

from .graph import components, spanning_links, spread_large_groups, whole_runs
from .ordering import join_in_parts
from .words import BLANKS, folding, word_pieces

WORDS, SEED = 4, 42
FARTHEST = 4  # bits
# First bit, length and radius of each segment: only 5 different bits or more can pass all radii.
SEGMENTS = ((0, 22, 1), (22, 22, 1), (44, 20, 0))
WIDE_SEGMENTS = ((0, 27, 1), (27, 37, 2))
BUCKET_ROWS = 20_000
FOLDED = folding(BLANKS)


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of one text, as an unsigned number."""
    ones, n, last = np.zeros(64, np.int64), 0, []
    for words in word_pieces(text or b"", FOLDED):
        words = last + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(WORDS))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n, last = n + len(hashes), words[1 - WORDS:]
    if not n:
        return xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])


def _buckets(fingerprint: Column, segments: tuple[tuple[int, int, int], ...]) -> Column:
    """Names of the buckets that a fingerprint enters or visits, each with its table's number on top.

    Two segments within the radius meet where the bits of both are set.
    """
    found = []
    for number, (first, length, radius) in enumerate(segments):
        segment = F.shiftrightunsigned(fingerprint, first).bitwiseAND((1 << length) - 1)
        more = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(length), n)]
        masks = F.lit(np.array(more, np.int64))
        found.append(F.transform(masks, lambda mask: segment.bitwiseOR(mask) + (number << 40)))
    return F.array_distinct(F.concat(*found))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, at in whole_runs(batches):
        prints, pairs = table.column("fingerprint").to_numpy(), []
        shared = np.flatnonzero(np.diff(at) > 1)
        for a, b in zip(at[shared].tolist(), at[shared + 1].tolist()):
            bucket = prints[a:b]
            links = spanning_links(b - a, lambda i, others: np.bitwise_count((bucket[others] ^ bucket[i]).view(np.uint64)) <= FARTHEST)
            pairs += [(int(bucket[i]), int(bucket[j])) for i, j in links]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*pairs) if pairs else [[], []])], ["a", "b"])


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", segments: tuple[tuple[int, int, int], ...] = SEGMENTS) -> DataFrame:
    """(id, fingerprint, component) for each document: the smallest id that its links reach.

    The fingerprint is a signed long with the same 64 bits.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    prints = docs.mapInArrow(_fingerprints, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()

    entries = classes.select("fingerprint", F.explode(_buckets(F.col("fingerprint"), segments)).alias("bucket"))
    met = spread_large_groups(entries, "bucket", "fingerprint", BUCKET_ROWS).select("run", "fingerprint")
    groups = components(met.repartition("run").sortWithinPartitions("run").mapInArrow(_compare, "a long, b long"))

    named = classes.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("group", F.coalesce("component", "fingerprint"))
    least = named.groupBy("group").agg(F.min("least").alias("component"))
    named = join_in_parts(named.select("fingerprint", "group"), least, "group", "fingerprint").select("fingerprint", "component")
    return join_in_parts(prints, named, "fingerprint", "id").select("id", "fingerprint", "component")
