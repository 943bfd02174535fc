"""Deal documents to shards of even size that keep linked documents together.

Balanced label propagation.  Links are rows (doc_id, hub): documents with a hub in common are
linked (equal texts, a site, a thread).  Every document starts on the shard that a hash of its
own id names, so linked documents are scattered.  Then, round by round:

1. each hub adds up its documents' bytes by shard, and prefers the fullest one;
2. each document adds up its hubs' votes and wishes for the shard with most;
3. of those who wish for a shard as many move as it has room for, whole hubs first: a hub's
   documents draw one common number, which is compared to the room over the demand.

Rounds end when nobody wishes to move; in the last one all who still do move, room or not.
Hubs with more bytes than a shard's share have no vote and stay scattered.  Last, shards over their
even share hand documents to those under it: unlinked documents first, then those of such large hubs.
Other linked documents are parted only if a shard is still more than `TOLERANCE` over its share.

Hubs are never gathered: votes are sums, so a hub may hold any share of the documents.  Only sums
per shard reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

from .ordering import join_in_parts, row_slots, running_sum

SLACK = 1.05
TOLERANCE = 0.01


def _sizes(labels: DataFrame, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in labels.groupBy("shard").agg(F.sum("size")).collect()}
    return [found.get(i, 0) for i in range(shards)]


def _lookup(index: Column, values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def _wishes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, hub, wish): the shard with most of the linked bytes, for each linked document."""
    best = F.max(F.struct("votes", F.xxhash64("hub", "shard").alias("order"), "shard"))  # the hash settles ties
    votes = links.join(labels.drop("hub"), "doc_id").groupBy("hub", "shard").agg(F.sum("size").alias("votes"))
    hubs = votes.groupBy("hub").agg(best["shard"].alias("shard"), F.max("votes").alias("votes"))
    return (join_in_parts(links, hubs, "hub", "doc_id").groupBy("doc_id", "shard").agg(F.sum("votes").alias("votes"), F.min("hub").alias("hub"))
            .groupBy("doc_id").agg(best["shard"].alias("wish"), F.min("hub").alias("hub")))


def propagate(docs: DataFrame, links: DataFrame, shards: int, rounds: int = 5) -> DataFrame:
    """(doc_id, size, hub, shard) after label propagation; hub is null for unlinked documents."""
    first = links.groupBy("doc_id").agg(F.min("hub").alias("hub"))
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    labels = docs.join(first, "doc_id", "left").withColumn("shard", start).checkpoint()
    share = sum(_sizes(labels, shards)) / shards
    voters = links.join(docs, "doc_id").groupBy("hub").agg(F.sum("size").alias("size")).where(F.col("size") <= share)
    links = join_in_parts(links, voters.select("hub"), "hub", "doc_id").checkpoint()
    for number in range(rounds):
        moves = (_wishes(labels, links).withColumnRenamed("hub", "_hub").join(labels, "doc_id")
                 .where(F.col("wish") != F.col("shard")).select("doc_id", "wish", "_hub", "size").checkpoint())
        demand = {r[0]: r[1] for r in moves.groupBy("wish").agg(F.sum("size")).collect()}
        if not demand:
            break
        chance = [min(1.0, max(0.0, share * SLACK - now) / demand[i]) if demand.get(i) else 0.0
                  for i, now in enumerate(_sizes(labels, shards))]
        draw = F.pmod(F.xxhash64("_hub", F.lit(number)), F.lit(1 << 20)) / float(1 << 20)
        moving = moves if number == rounds - 1 else moves.where(draw < _lookup(F.col("wish"), chance))
        labels = labels.join(moving.select("doc_id", "wish"), "doc_id", "left").withColumn("shard", F.coalesce("wish", "shard")).drop("wish").checkpoint()
    return labels


def even_out(labels: DataFrame, shards: int, passes: int = 3) -> DataFrame:
    """Move documents from shards above the even share to those below it."""
    linked = labels.where("hub is not null")
    hubs = linked.groupBy("hub").agg(F.sum("size").alias("hub_size"))
    share = sum(_sizes(labels, shards)) / shards
    linked = join_in_parts(linked, hubs, "hub", "doc_id").withColumn("turn", F.when(F.col("hub_size") > share, 1).otherwise(2)).drop("hub_size")
    labels = linked.unionByName(labels.where("hub is null").withColumn("turn", F.lit(0))).checkpoint()
    for _ in range(passes):
        sizes = _sizes(labels, shards)
        over, under = [max(0.0, s - share) for s in sizes], [max(0.0, share - s) for s in sizes]
        if max(over) < 1:
            break
        # Only documents that fit into what is left to move take part, in turn and then in hash order.
        far_over = _lookup(F.col("shard"), [x > TOLERANCE * share for x in over])
        fits = labels.where((F.col("size") <= _lookup(F.col("shard"), over)) & ((F.col("turn") < 2) | far_over))
        turns = {(r[0], r[1]): r[2] for r in fits.groupBy("shard", "turn").agg(F.sum("size")).collect()}
        earlier = [turns.get((i, t - 1), 0) + (turns.get((i, 0), 0) if t == 2 else 0) if t else 0 for i in range(shards) for t in range(3)]
        at = F.col("_at") + _lookup(F.col("shard") * 3 + F.col("turn"), earlier)
        placed = running_sum(fits, ["shard", "turn"], F.col("size"), ["doc_id"], "_at").withColumn("_at", at)
        leaving = placed.where(F.col("_at") + F.col("size") <= _lookup(F.col("shard"), over))
        # Surplus and room are laid end to end; a document goes to the room that lies at its place.
        line = F.col("_at") + F.col("size") / 2 + _lookup(F.col("shard"), [0.0, *accumulate(over)][:-1])
        ends = list(accumulate(under))
        open_shards = [i for i in range(shards) if under[i] > 0]
        to = F.lit(open_shards[-1])
        for i in reversed(open_shards[:-1]):
            to = F.when(line < ends[i], i).otherwise(to)
        moved = leaving.select("doc_id", to.alias("_to"))
        labels = labels.join(moved, "doc_id", "left").withColumn("shard", F.coalesce("_to", "shard")).drop("_to").checkpoint()
    return labels.drop("turn")


def assign(docs: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """(doc_id, size, shard, slot) for each document; slots number a shard's documents from 0.

    `docs` has (doc_id, size) with distinct, non-null ids, `links` has (doc_id, hub).  Links of
    unknown documents and null hubs don't count; repeated links count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    links = links.dropna().distinct()
    labels = even_out(propagate(docs.select("doc_id", "size"), links, shards, rounds), shards)
    return row_slots(labels.select("doc_id", "size", "shard"), ["shard"], ["doc_id"], "slot")


def equal_text_links(digests: DataFrame) -> DataFrame:
    """(doc_id, hub) for documents whose digest isn't theirs alone, from rows (doc_id, digest)."""
    shared = digests.groupBy("digest").count().where("count > 1").select("digest")
    return join_in_parts(digests, shared, "digest", "doc_id").select("doc_id", F.col("digest").alias("hub"))
