"""Connected components of links, and links found among the rows of one group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.operators.joins import broadcast_if_small
from panelflow.workspace import ensure_checkpoint_dir

from .ordering import join_in_parts


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches, from links (a, b).

    Large-star and small-star rounds: in turn, larger and smaller neighbours are tied to the
    smallest one known, until each id has a single link, to the smallest of its component.
    Neighbours are never gathered: each round takes a minimum by id and joins it back,
    in several tasks for an id with many links.
    Links are checkpointed after each round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = join_in_parts(both, least, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        star = join_in_parts(links, least, "a", "b")
        links = star.select("b", "least").union(star.select("a", "least")).toDF("a", "b").where("a <> b").distinct().checkpoint()
    ids = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _settled(links: DataFrame) -> bool:
    """Whether no id has two links to smaller ids, or links to both smaller and larger ones."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("down")).unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("down")))
    chained = ends.groupBy("id").agg(F.sum("down").alias("down"), F.count("*").alias("all")).where("down > 0 and all > 1")
    return chained.count() == 0


def spread_groups(rows: DataFrame, group: str, name: str, weight: str, limit: int) -> DataFrame:
    """`rows` with a column `run`, so that any two rows of a group share a run of bounded weight.

    Groups up to `limit` in total weight are one run.  A larger one is cut into blocks by a hash of
    `name`, and every pair of blocks is a run, to which the rows of both are copied.
    Groups of one row are left out.
    """
    totals = rows.groupBy(group).agg(F.count("*").alias("_n"), F.sum(weight).alias("_sum")).where("_n > 1")
    return _in_runs(rows.join(totals.select(group, _blocks(limit)), group), group, name)


def spread_large_groups(rows: DataFrame, group: str, name: str, limit: int) -> DataFrame:
    """Like `spread_groups`, with a weight of one for each row, but groups of one row stay.

    Only groups above `limit` are looked up, and they are few, so rows aren't shuffled to meet their totals.
    """
    large = rows.groupBy(group).agg(F.count("*").alias("_sum")).where(F.col("_sum") > limit).select(group, _blocks(limit))
    return _in_runs(rows.join(broadcast_if_small(large.checkpoint()), group, "left"), group, name)


def _blocks(limit: int) -> Column:
    return F.ceil(F.col("_sum") * 2 / limit).cast("int").alias("_blocks")


def _in_runs(rows: DataFrame, group: str, name: str) -> DataFrame:
    blocks = F.when(F.col("_blocks") > 2, F.col("_blocks")).otherwise(1)
    own = F.pmod(F.xxhash64(name), blocks).cast("int")
    rows = rows.withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    # Blocks meet in pairs; with three blocks or more, the run of a block with itself is within the others.
    alone = (F.col("_blocks") > 2) & (F.col("_own") == F.col("_other"))
    alone = F.coalesce(alone, F.lit(False))
    return rows.where(~alone).withColumn("run", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_blocks", "_own", "_other")


def whole_runs(batches: Iterator[pa.RecordBatch], key: str = "run") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of equal keys, and where each run begins, from batches sorted by key."""
    held, last = [], None

    def table(parts):
        t = pa.Table.from_batches(parts).combine_chunks()
        k = t.column(key).to_numpy()
        return t, np.concatenate([[0], np.flatnonzero(k[1:] != k[:-1]) + 1, [len(k)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        k = batch.column(key).to_numpy(zero_copy_only=False)
        if held and k[0] != last:
            yield table(held)
            held = []
        changes = np.flatnonzero(k[1:] != k[:-1])
        if len(changes):
            cut = int(changes[-1]) + 1
            yield table([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
        last = k[-1]
    if held:
        yield table(held)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """What is connected among n items: (first, i) for each item i, with the first item that it reaches.

    `linked(i, others)` tells which of the others item i is linked with.  An item that
    has been reached isn't compared with those reached before it.
    """
    left, first, reached, found = np.arange(1, n), 0, [0], []
    while len(left):
        if not reached:
            first, left = int(left[0]), left[1:]
            reached = [first]
            continue
        hit = linked(reached.pop(), left)
        new = left[hit].tolist()
        found += [(first, i) for i in new]
        reached += new
        left = left[~hit]
    return found
