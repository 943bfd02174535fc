"""Draw the documents that resemble a target collection most, by importance resampling.

Features are runs of one to three words (A-Z as a-z; words hold ASCII digits and letters and all
other characters), repeats included, each hashed to one of 10,000 buckets.

1. All documents and all target texts are counted by bucket.  A bucket's gain is the logarithm of
   how much more often the target uses it, in thousandths, rounded down.
2. A document's weight is the sum of its features' gains, looked up in an array.  Its score adds
   Gumbel noise from a hash of its id, so the highest scores are a sample without
   replacement in proportion to the weights, and a rerun draws the same one.
3. The cutoff is found without sorting all scores: a quantile sketch brackets it, exact counts of
   the rows above and within the bracket prove it right or widen it, and only the rows
   within are sorted.

Documents of fewer than 20 words are scored, but not drawn.  Null texts have no words.  A null id
scores like the empty text in the hash.  Equal scores go to the smaller id, null ids last; of rows equal in
both, which come in any order, as many are drawn as the sample has room for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

from .words import folding, word_pieces

BUCKETS, LONGEST, FEWEST_WORDS = 10_000, 3, 20
SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
FOLDED = folding(SEPARATORS)
SKETCH_ACCURACY = 1_000


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of a text's features, with the number of words that they add, a piece of text at a time."""
    last = []
    for words in word_pieces(text or b"", FOLDED):
        new, words = len(words), last + words
        joined, hashes, found = [b" " + word for word in words], list(map(crc32, words)), []
        for length in range(1, LONGEST + 1):
            found += hashes[max(len(last) - length + 1, 0):]  # the others belong to the piece before
            hashes = list(map(crc32, joined[length:], hashes))
        yield new, np.array(found, np.int64) % BUCKETS
        last = words[1 - LONGEST:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            for _, buckets in feature_buckets(text.as_py()):
                total += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all `texts` fall into each bucket."""
    counted = texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():  # at most one row for each bucket
        total[bucket] = n
    return total


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths from the counts of the documents and of the target."""
    s, t = own.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigher(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches):
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column("text")):
                for words, buckets in feature_buckets(text.as_py()):
                    row += words, len(buckets), gain[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows.T.copy())], ["id", "n_words", "n_features", "weight"])
    return weigh


def _ranked(rows: DataFrame) -> DataFrame:
    """`rows` with their `rank` from 1, by falling score: sorted by ranges, each numbered on from those before it."""
    order = [F.desc("score"), F.asc_nulls_last("id")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return rows.withColumn("rank", place).join(sizes, "_part").withColumn("rank", F.col("rank") + F.col("_before")).drop("_part", "_before")


def _above_cutoff(rows: DataFrame, n: int) -> Column:
    """Which of `rows` have the `n` highest scores; more than `n` have, if rows equal in score and id straddle the end."""
    total, slack = rows.count(), 2 / SKETCH_ACCURACY
    if not 0 < n < total:
        return F.lit(n > 0)
    while True:
        around = [max(1 - n / total - slack, 0.0), min(1 - n / total + slack, 1.0)]
        low, high = rows.agg(F.percentile_approx("score", around, SKETCH_ACCURACY)).first()[0]
        within = F.col("score").between(low, high)
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(within)).first()
        if above < n <= above + inside:
            break
        slack *= 4
    last = _ranked(rows.where(within).select("score", "id")).where(F.col("rank") == n - above).first()
    up_to_id = F.lit(True) if last["id"] is None else F.coalesce(F.col("id") <= F.lit(last["id"]), F.lit(False))
    return (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & up_to_id)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) for each document.

    `percent` of the documents with enough words are drawn and have a rank; `target` has a column `text`.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    gain = gains(bucket_counts(docs.select("text")), bucket_counts(target.select(F.col("text").cast("binary"))))
    kind = docs.schema["id"].dataType.simpleString()
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(share)))
    scored = (docs.mapInArrow(_weigher(gain), f"id {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise).checkpoint())

    enough = F.col("n_words") >= FEWEST_WORDS
    able = scored.where(enough)
    n = percent * able.count() // 100
    drawn = enough & _above_cutoff(able, n)
    ranked = _ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
