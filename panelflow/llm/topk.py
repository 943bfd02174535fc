"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are dealt to shards by a hash of their id.  Each shard builds a ball tree: nodes are
halved along the direction in which they spread most, and keep their centre c and radius r.  For
a query q no vector of a node scores above q.c + |q| r.  Queries come in blocks; a shard takes
its leaves in the order of that bound, highest first, and leaves out a leaf for every query whose
k-th best score so far is above it.  The k-th best score is shared between shards in rounds: every
query is first answered by its home shard, then by the next 7, the next 56 and so on, and takes
the k-th best score of all earlier rounds along.  So a round returns few hits that don't last.

A task holds one shard's vectors and one block of queries at a time, however many queries there are.

Arithmetic is exact: components are whole numbers held as doubles as long as every inner product is
below 2^53, else as Python integers.  Ties go to the smaller id, so a leaf whose bound equals
the k-th score is still searched.

Vectors that are null or hold null or non-finite components take no part.  Shorter vectors
count as followed by zeros.  Rows with equal ids are vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

LEAF = 256
BLOCK = 512
SHARD_ROWS = 16_384
GROWTH = 8  # shards asked after a round, as a multiple of those asked before
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """(id, v): components times `scale`, rounded down, of the vectors that take part."""
    x = F.col(vector).cast("array<double>")
    sound = F.col(vector).isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # floor() of a double gives a long; whole numbers beyond it stay doubles.
    whole = lambda c: F.when(F.abs(c * scale) < 2.0**62, F.floor(c * scale).cast("double")).otherwise(c * scale)
    return vectors.where(sound).select(F.col(key).alias("id"), F.transform(x, whole).alias("v"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows padded with zeros to one width."""
    at = np.asarray(lists.offsets)
    out, n = np.zeros((len(lists), width)), np.diff(at)
    out[np.arange(width) < n[:, None]] = lists.values.to_numpy(zero_copy_only=False)[at[0]: at[-1]]
    return out


class BallTree:
    """The leaves of a ball tree over the rows of a matrix."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x, self.leaves = ids, x, []
        todo = [np.arange(len(ids))] if len(ids) else []
        while todo:
            rows = todo.pop()
            spread = np.ptp(x[rows], axis=0) if x.shape[1] else np.zeros(1)
            if len(rows) <= LEAF or not spread.max():
                self.leaves += [rows[i: i + LEAF] for i in range(0, len(rows), LEAF)]
                continue
            order = rows[np.argsort(x[rows, spread.argmax()], kind="stable")]
            todo += [order[: len(order) // 2], order[len(order) // 2:]]
        self.centres = np.array([x[r].mean(axis=0) for r in self.leaves]).reshape(len(self.leaves), x.shape[1])
        self.radii = np.array([np.sqrt(((x[r] - c) ** 2).sum(axis=1).max()) for r, c in zip(self.leaves, self.centres)])

    def search(self, qids: np.ndarray, q: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple]:
        """The k best (query id, vector id, score) of each query that reach its floor.

        The queries' own rows (equal id) aren't candidates.
        """
        exact = q.shape[1] * max(1.0, np.abs(q).max(initial=0)) * max(1.0, np.abs(self.x).max(initial=0)) < EXACT
        if not exact:
            yield from self._search_large(qids, q, k)
            return
        size = np.sqrt((q**2).sum(axis=1))
        bound = q @ self.centres.T + size[:, None] * self.radii
        bound += 1e-9 * (1 + np.abs(bound) + size[:, None] * (1 + np.abs(self.centres).max(initial=0)) * math.sqrt(q.shape[1] + 1))
        score = np.full((len(q), k), -np.inf)
        found = np.full((len(q), k), np.iinfo(np.int64).max)
        floor = floor.copy()
        for leaf in np.argsort(-bound.max(axis=0)):
            open_ = np.flatnonzero(bound[:, leaf] >= floor)
            if not len(open_):
                continue
            ids = self.ids[self.leaves[leaf]]
            new = q[open_] @ self.x[self.leaves[leaf]].T
            new[(qids[open_][:, None] == ids) | (new < floor[open_][:, None])] = -np.inf
            hit = np.isfinite(new).any(axis=1)
            open_, new = open_[hit], new[hit]
            scores = np.concatenate([score[open_], new], axis=1)
            names = np.concatenate([found[open_], np.broadcast_to(ids, new.shape)], axis=1)
            best = np.lexsort((names, -scores), axis=1)[:, :k]
            score[open_], found[open_] = np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)
            floor[open_] = np.maximum(floor[open_], score[open_, -1])
        rows, places = np.nonzero(np.isfinite(score))
        yield from zip(qids[rows].tolist(), found[rows, places].tolist(), score[rows, places].astype(np.int64).tolist())

    def _search_large(self, qids: np.ndarray, q: np.ndarray, k: int) -> Iterator[tuple]:
        """All scores in Python integers, for components whose products pass 2^53."""
        whole = [[int(c) for c in row] for row in self.x]
        for qid, query in zip(qids.tolist(), ([int(c) for c in row] for row in q)):
            scores = [(-sum(a * b for a, b in zip(query, row)), i) for i, row in zip(self.ids.tolist(), whole) if i != qid]
            yield from ((qid, i, max(-(2**63), min(2**63 - 1, -s))) for s, i in sorted(scores)[:k])


def _hits(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Hits for each block of queries, from rows (id, v, floor, shard, asks) sorted by shard, its vectors before its queries."""
    shard, stored, tree = None, [], None
    for batch in batches:
        shards, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
        cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shards)]):
            if a == b:
                continue
            if shards[a] != shard:
                shard, stored, tree = shards[a], [], None
            if not asks[a]:
                stored.append(batch.slice(a, b - a))
                continue
            if stored:
                ids, v = (pa.concat_arrays([x.column(c) for x in stored]) for c in ("id", "v"))
                tree, stored = BallTree(ids.to_numpy(), _matrix(v, int(np.diff(np.asarray(v.offsets)).max()))), []
            for i in range(a, b if tree else a, BLOCK):
                block = batch.slice(i, min(BLOCK, b - i))
                v, width = block.column("v"), tree.x.shape[1]
                # Components beyond those of all stored vectors meet zeros only.
                q = _matrix(v, max(width, int(np.diff(np.asarray(v.offsets)).max())))[:, :width]
                rows = list(tree.search(block.column("id").to_numpy(), q, k, block.column("floor").to_numpy()))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each shard's vectors (id, v, shard) for the queries (id, v, floor, shard) sent to it."""
    stored = vectors.select("id", "v", F.lit(0.0).alias("floor"), "shard", F.lit(0).alias("asks"))
    rows = stored.unionByName(queries.select("id", "v", "floor", "shard", F.lit(1).alias("asks")))
    return rows.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(lambda batches: _hits(batches, k), FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: float = 64.0, key: str = "vec_id",
          vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors for each row that meets `is_query`.

    `is_query` is a condition on the column `id`.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable(vectors, key, vector, scale)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = rows.withColumn("shard", home)
    asked, none = dealt.where(is_query), F.lit(float("-inf"))
    best, done, end = None, 0, 1
    while done < shards:
        queries = asked.withColumn("floor", none)
        if best is not None:
            kth = best.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth"))
            queries = asked.join(kth, asked["id"] == kth["query_id"], "left").withColumn("floor", F.coalesce("kth", none))
        step = F.explode(F.sequence(F.lit(done), F.lit(min(end, shards) - 1)))
        queries = queries.select("id", "v", "floor", "shard", step.alias("step"))
        found = _search(dealt, queries.withColumn("shard", F.pmod(F.col("shard") + F.col("step"), F.lit(shards))), k)
        best = _best(found if best is None else best.drop("rank").unionByName(found), k)
        done, end = end, end * GROWTH
        if done < shards:
            best = best.checkpoint()  # read twice in the next round
    return best
