"""Score texts with an n-gram language model counted on the corpus itself.

Tokens are words (A-Z as a-z) and an end for each text.  The probability of a token mixes how
often it follows the token before it and how often it occurs at all:

    p(word | context) = (1 - g) * count(context, word) / count(context) + g * base(word)
    base(word) = (count(word) + 0.1) / (N + 0.1 * (V + 1))

The weight g depends on how frequent the context is.  It is learned from all training pairs by
leaving each one out in turn, so it is near 1 where contexts tell nothing.  It is 1 for contexts seen
once or never, whose pairs therefore needn't be looked up.

Neither the model nor the corpus fits one machine, so they meet in shards:

1. Texts become blocks of about three million tokens, written once as word numbers.
2. Each block sends its distinct words, with their counts, to shards by hash; each shard
   adds them up and returns the totals to every block that asked.
3. Each block sends its distinct pairs in the same way.  A shard builds a trie (see `trie`) of the
   pairs it got, with their quantised probabilities, looks up every block's pairs in it
   and returns their codes.
4. Each block adds up its texts' scores.

A block sends a word or pair once, however often it holds it, and the successors of a frequent context
are spread over 64 slices, so no shard depends on one frequent word.  Words are known by 64-bit hashes.

Null and empty texts consist of the end alone.  Ids are longs; each row gets its own scores, also
those with equal ids or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

from .graph import whole_runs
from .hashing import mix, text_bytes, word_hashes
from .trie import UNSEEN, Trie, restore

BLOCK_TOKENS = 3_000_000
FREQUENT = 10_000
END = np.uint64(0x452821E638D01377)
WEIGHTS = np.array([1, 0.999, 0.99, 0.97, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05, 0.02])
CLASSES = 48  # contexts are classed by the length of their count in bits
MESSAGE = "run long, block string, part int, names binary, counts binary, contexts binary, totals binary, sizes binary, base binary"
SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _squeeze(x: np.ndarray) -> bytes:
    """Numbers, compressed with all their first bytes together, then all second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes(), 1)


def _expand(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(),
             "array<double>": pa.list_(pa.float64())}
    names, types = zip(*(x.split() for x in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], list(names))


BLOCK = "ids binary, nameless binary, learned binary, ends binary, words binary, tokens binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, at = word_hashes(*text_bytes(batch.column("text")))
        nameless, ids, learned = (x.to_numpy(zero_copy_only=False) for x in (
            batch.column("id").is_null(), batch.column("id").fill_null(0), batch.column("learned")))
        a = 0
        while a < len(ids):
            b = max(a + 1, int(np.searchsorted(at, at[a] + BLOCK_TOKENS, "right")) - 1)
            ends = at[a + 1: b + 1] - at[a] + np.arange(b - a)  # where each text's end stands
            tokens = np.insert(hashes[at[a]: at[b]], at[a + 1: b + 1] - at[a], END)
            words, numbers, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # small numbers for frequent words compress best
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            words, numbers = words[order], place[numbers]
            yield _batch(BLOCK, [(_squeeze(ids[a:b].astype(np.int64)), _squeeze(nameless[a:b].astype(np.uint8)), _squeeze(learned[a:b].astype(np.uint8)),
                                  _squeeze(ends.astype(np.int64)), _squeeze(words), _squeeze(numbers))])
            a = b


class _Block:
    """One block's arrays, and its distinct pairs of a token and the one before it."""

    def __init__(self, row: dict):
        nameless, self.ends = _expand(row["nameless"], np.uint8), _expand(row["ends"], np.int64)
        self.ids = [None if x else i for i, x in zip(_expand(row["ids"], np.int64).tolist(), nameless.tolist())]
        self.words, self.tokens = _expand(row["words"], np.uint64), _expand(row["tokens"], np.uint32).astype(np.int64)
        self.learned = np.repeat(_expand(row["learned"], np.uint8), np.diff(self.ends, prepend=-1))

    def pairs(self):
        """Numbers of the context and the word of each distinct pair, and each token's pair."""
        end = np.flatnonzero(self.words == END)
        keys = np.concatenate([end, self.tokens[:-1]]) * len(self.words) + self.tokens
        keys, at = np.unique(keys, return_inverse=True)
        return *np.divmod(keys, len(self.words)), at


def _parts(owner: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(shards + 1))
    return ((i, order[a:b]) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a)


def _word_owner(words: np.ndarray, shards: int) -> np.ndarray:
    return (words % np.uint64(shards)).astype(np.int64)


def _pair_owner(contexts: np.ndarray, words: np.ndarray, totals: np.ndarray, shards: int) -> np.ndarray:
    """A context's successors share a shard; those of a frequent one are spread by their hash."""
    return (mix(contexts + (words >> np.uint64(58)) * (totals > FREQUENT)) % np.uint64(shards)).astype(np.int64)


def _send_words(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                counts = np.bincount(block.tokens, block.learned, len(block.words)).astype(np.uint32)
                yield _batch(MESSAGE, [(i, row["block"], i, _squeeze(block.words[at]), _squeeze(counts[at]), *[None] * 4)
                                       for i, at in _parts(_word_owner(block.words, shards), shards)])
    return run


REPLY = "block string, part int, reply binary, sums array<double>"


def _add_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, at in whole_runs(batches):
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            rows = table.slice(a, b - a).select(["block", "part", "names", "counts"]).to_pylist()
            names = [_expand(r["names"], np.uint64) for r in rows]
            words, place = np.unique(np.concatenate(names), return_inverse=True)
            totals = np.bincount(place, np.concatenate([_expand(r["counts"], np.uint32) for r in rows])).astype(np.int64)
            ends = np.cumsum([len(n) for n in names])[:-1]
            yield _batch(REPLY, [(r["block"], r["part"], _squeeze(totals[p]), None) for r, p in zip(rows, np.split(place, ends))]
                         + [(None, None, None, [float(totals.sum()), float((totals > 0).sum())])])


def _gather(group: pa.Table, column: str, owner: np.ndarray, shards: int, kind) -> np.ndarray:
    """Values from all shards' replies, back in the order of what the block had asked."""
    replies = {r["part"]: r[column] for r in group.select(["part", column]).to_pylist() if r[column] is not None}
    out = np.zeros(len(owner), kind)
    for i, at in _parts(owner, shards):
        out[at] = _expand(replies[i], kind)
    return out


def _with_replies(blocks: DataFrame, words: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Each block's row followed by the replies to it, the rows of a block next to each other."""
    rows = blocks.unionByName(words.where("block is not null").select("block", "part", F.col("reply").alias("word_counts")), allowMissingColumns=True)
    if pairs is not None:
        rows = rows.unionByName(pairs.where("block is not null").select("block", "part", F.col("reply").alias("codes")), allowMissingColumns=True)
    return rows.withColumn("run", F.xxhash64("block")).repartition("run").sortWithinPartitions("run", F.col("part").asc_nulls_first())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Table]]:
    for table, at in whole_runs(batches):
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            group = table.slice(a, b - a)
            yield group.slice(0, 1).to_pylist()[0], group.slice(1)


def _base(counts: np.ndarray, n: float, v: float) -> np.ndarray:
    return (counts + 0.1) / (n + 0.1 * (v + 1))


def _send_pairs(shards: int, n: float, v: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, replies in _groups(batches):
            block = _Block(row)
            totals = _gather(replies, "word_counts", _word_owner(block.words, shards), shards, np.int64)
            base = np.minimum(-4 * np.log10(_base(totals, n, v)), 255).astype(np.uint8)
            context, word, at = block.pairs()
            counts = np.bincount(at, block.learned, len(word)).astype(np.uint32)
            told = totals[context] > 1
            context, word, counts, messages = context[told], word[told], counts[told], []
            for i, own in _parts(_pair_owner(block.words[context], block.words[word], totals[context], shards), shards):
                contexts, sizes = np.unique(context[own], return_counts=True)
                messages.append((i, row["block"], i, _squeeze((block.words[word[own]] >> np.uint64(32)).astype(np.uint32)), _squeeze(counts[own]),
                                 _squeeze(block.words[contexts]), _squeeze(totals[contexts]), _squeeze(sizes.astype(np.uint32)), _squeeze(base[word[own]])))
            yield _batch(MESSAGE, messages)
    return run


def _class(totals: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(totals + 1.0)).astype(np.int64)


def _answer_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, at in whole_runs(batches):
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            group = table.slice(a, b - a)
            columns = [("names", np.uint32), ("counts", np.uint32), ("contexts", np.uint64), ("totals", np.int64), ("sizes", np.uint32), ("base", np.uint8)]
            parts = {name: [_expand(x.as_py(), kind) for x in group.column(name)] for name, kind in columns}
            ends = np.cumsum([len(x) for x in parts["names"]])[:-1]
            names, counts, contexts, totals, sizes, base = (np.concatenate(parts[name]) for name, _ in columns)
            contexts, totals, words = np.repeat(contexts, sizes), np.repeat(totals, sizes), names.astype(np.uint64) << np.uint64(32)

            order = np.lexsort((words, contexts))
            c, w = contexts[order], words[order]
            first = np.flatnonzero(np.concatenate([[True], (c[1:] != c[:-1]) | (w[1:] != w[:-1])]))
            count = np.add.reduceat(counts[order].astype(np.int64), first)
            first, count = first[count > 0], count[count > 0]
            total = totals[order][first]
            trie = Trie(Trie.build(c[first], w[first], count / total))

            # How well each weight would have foretold the training pairs, each left out in turn.
            rate, chance = (count - 1) / np.maximum(total - 1, 1), 10.0 ** (base[order][first] / -4)
            sums = [np.bincount(_class(total), count * np.log(np.maximum((1 - g) * rate + g * chance, 1e-300)), CLASSES) for g in WEIGHTS]
            yield _batch(REPLY, [(block, part, _squeeze(trie.lookup(x, y)), None) for block, part, x, y in zip(
                group.column("block").to_pylist(), group.column("part").to_pylist(), np.split(contexts, ends), np.split(words, ends))]
                + [(None, None, None, np.concatenate(sums).tolist())])


def _score(shards: int, n: float, v: float, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, replies in _groups(batches):
            block = _Block(row)
            totals = _gather(replies, "word_counts", _word_owner(block.words, shards), shards, np.int64)
            context, word, at = block.pairs()
            told, codes = totals[context] > 1, np.full(len(word), UNSEEN, np.uint16)
            codes[told] = _gather(replies, "codes", _pair_owner(block.words[context[told]], block.words[word[told]], totals[context[told]], shards), shards, np.uint16)
            base, weight = _base(totals, n, v), weights[_class(totals)]
            chance = np.log10((1 - weight[context]) * restore(codes) + weight[context] * base[word])
            starts = np.concatenate([[0], block.ends[:-1] + 1])
            add = lambda x: np.add.reduceat(x, starts)
            found = (add(np.ones(len(at), np.int64)), add((totals > 0).astype(np.int64)[block.tokens]), add(np.log10(base)[block.tokens]), add(chance[at]))
            yield _batch(SCORES, list(zip(block.ids, *(x.tolist() for x in found))))
    return run


def _sums(replies: DataFrame) -> np.ndarray:
    """The shards' sums added up, place by place."""
    rows = replies.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows, key=lambda r: r["pos"])])


def score_texts(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", learned: str = "learned") -> tuple[DataFrame, int]:
    """(id, n_tokens, n_known, base_score, score) for each text, and N, the number of training tokens.

    Scores are log10 probabilities of the whole text, `base_score` by word frequency alone.  The
    model learns from the rows where the boolean column `learned` is true.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(F.col(learned), F.lit(False)).alias("learned"))
    blocks = docs.mapInArrow(_encode, BLOCK).withColumn("block", F.monotonically_increasing_id().cast("string")).checkpoint()
    grouped = lambda rows: rows.repartition("run").sortWithinPartitions("run")
    words = grouped(blocks.mapInArrow(_send_words(shards), MESSAGE)).mapInArrow(_add_words, REPLY).checkpoint()
    found = _sums(words)
    n, v = found if len(found) else (0.0, 0.0)
    pairs = grouped(_with_replies(blocks, words).mapInArrow(_send_pairs(shards, n, v), MESSAGE)).mapInArrow(_answer_pairs, REPLY).checkpoint()
    fit = _sums(pairs)
    weights = WEIGHTS[fit.reshape(len(WEIGHTS), CLASSES).argmax(axis=0)] if len(fit) else np.ones(CLASSES)
    weights[:2] = 1.0  # contexts seen once or never
    return _with_replies(blocks, words, pairs).mapInArrow(_score(shards, n, v, weights), SCORES), int(n)
