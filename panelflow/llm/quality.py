"""Text quality by compression: which of two dictionaries compresses a text better.

Two Zstandard dictionaries are trained, one on texts labelled good and one on texts labelled
bad.  A text that shares its word forms and habits with the good examples gets smaller with
the good dictionary, and the other way round.  The difference of the two compressed sizes,
divided by their sum, and the share of the text that remains after compression (endless
repetition compresses to nothing with either dictionary) go through a logistic curve
fitted on labelled texts, so that the score is a probability of being good.

The model is small and fixed in size: it learns from at most `max_texts` distinct labelled texts
and `max_bytes` of each class, chosen by a hash of their text.  Half of them make the
dictionaries, the others the curve.  Scoring compresses each whole text where it lies; nothing is shuffled.

Null and empty texts score the share of good texts among the labelled ones.  Labels other
than 0 and 1 and null texts aren't learned from.  A handful of examples serve as dictionaries
themselves.  With fewer than two distinct examples of either class there is no model (`weights` is
empty): every text gets that share, or 0.5 if there are no examples at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A text is compressed in blocks of this size: in a long text compressed as one, its own
# earlier words would take over from the dictionary.
BLOCK_BYTES = 2048


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights of (1, size difference, share left, its logarithm)."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float
    level: int = 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def _sizes(text: bytes, good: bytes, bad: bytes, level: int) -> tuple[int, int, int]:
    """Bytes of the text, and after compression of all its blocks with either dictionary."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return len(text), *(sum(len(c.compress(b)) for b in blocks) for c in (_compressor(good, level), _compressor(bad, level)))


def _features(n, good, bad) -> np.ndarray:
    left = (good + bad) / (2.0 * n)
    return np.stack([np.ones_like(left), (bad - good) / (good + bad), left, np.log(left)], axis=-1)


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Newton's method for a logistic regression with a small ridge; row i counts `counts[i]` times."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (counts * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _measured(docs: DataFrame, labels: DataFrame | None, key: str) -> DataFrame:
    """(label, hash, size) of each labelled text: only these meet the labels, the texts stay where they lie."""
    sizes = F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")
    if labels is None:
        return docs.select("label", *sizes)
    return docs.select(key, *sizes).join(labels.select(key, "label"), key).drop(key)


def labelled_sample(docs: DataFrame, max_texts: int, max_bytes: int, labels: DataFrame | None = None, key: str = "doc_id") -> DataFrame:
    """(text, label) of at most that many distinct texts and bytes of each class, in order of a hash.

    The labels (1 good, 0 bad) are a column of `docs` or, by `key`, of `labels`.  Copies of a text count
    once in a class.  A text that would take more than half of the bytes left is passed over, and those
    after it still count.  Only hashes and sizes are sorted; the texts chosen are then fetched by them.
    """
    order = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    sizes = (_measured(docs, labels, key).withColumn("label", F.col("label").cast("int"))
             .where(F.col("label").isin(0, 1) & F.col("size").between(1, max_bytes // 2))
             .groupBy("label", "hash").agg(F.min("size").alias("size")).withColumn("place", order).where(F.col("place") <= max_texts))
    chosen, left = [], [max_bytes, max_bytes]
    for row in sorted(sizes.collect(), key=lambda r: r["place"]):  # 2 * max_texts rows at most
        if row["size"] <= left[row["label"]] // 2:
            left[row["label"]] -= row["size"]
            chosen.append((row["label"], row["hash"]))
    chosen = docs.sparkSession.createDataFrame(chosen, "class int, hash long")
    texts = docs.where("length(text) > 0").select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash")
    return texts.groupBy("class", "hash").agg(F.min("text").alias("text")).select("text", F.col("class").alias("label"))


def _plain_dictionary(examples: list[bytes], size: int) -> bytes:
    """The beginnings of all examples, in equal parts if they don't fit as a whole."""
    return b"\n".join(x[: max(1, size // len(examples))] for x in examples)[:size]


def train(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", max_texts: int = 3000, max_bytes: int = 16_000_000,
          dictionary_bytes: int = 65_536, level: int = 3) -> CompressionModel:
    """Fit on a bounded sample of `docs` that `labels`, or a column of their own, label.

    The sample's even rows make the dictionaries, its odd rows the curve.
    """
    shares = {r["label"]: r["count"] for r in _measured(docs, labels, key).where("label in (0, 1)").groupBy("label").count().collect()}
    prior = (shares.get(1, 0) + 1) / (sum(shares.values()) + 2)
    texts = {k: [] for k in (0, 1)}
    for row in labelled_sample(docs, max_texts, max_bytes, labels, key).toLocalIterator():
        texts[row["label"]].append(row["text"].encode())
    if min(map(len, texts.values())) < 2:  # one for the dictionary and one for the curve
        return CompressionModel(b"", b"", (), prior, level)
    few, examples = False, [sorted(texts[k])[::2] for k in (0, 1)]
    try:
        bad, good = (zstandard.train_dictionary(dictionary_bytes, x, level=level).as_bytes() for x in examples)
    except zstandard.ZstdError:  # too few examples to choose from: they are the dictionary themselves
        few, (bad, good) = True, (_plain_dictionary(x, dictionary_bytes) for x in examples)
    rows = [(*_sizes(x, good, bad, level), k) for k in (0, 1) for x in sorted(texts[k])[1::2]]
    n, a, b, y = np.array(rows, float).T
    # Of a handful of examples the number says little: both classes weigh the same then.
    counts = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) if few else np.ones(len(y))
    return CompressionModel(good, bad, tuple(_logistic(_features(n, a, b), y, counts).tolist()), prior, level)


def score(text: Column, model: CompressionModel, spark) -> Column:
    """Probability that a text is good, from 0 to 1."""
    if not model.weights:
        return F.lit(model.prior)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        m = shared.value
        rows = [_sizes(x.as_py().encode(), m.good, m.bad, m.level) if x.is_valid else (0, 1, 1) for x in texts]
        n, good, bad = np.array(rows, float).reshape(-1, 3).T
        logit = _features(np.maximum(n, 1), good, bad) @ np.array(m.weights)
        return pa.array(np.where(n > 0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), m.prior))

    return probability(text)


def with_quality(docs: DataFrame, model: CompressionModel, text: str = "text", to: str = "score") -> DataFrame:
    """The documents with their quality score in column `to`."""
    return docs.withColumn(to, score(F.col(text), model, docs.sparkSession))
