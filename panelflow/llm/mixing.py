"""Mix sources to target weights along a curriculum that changes over training.

Every source has a weight and a schedule: its density over training time falls or rises in a
straight line from `1 + lean` at the start to `1 - lean` at the end.  The steps:

1. `source_targets` divides the words to train on by weight.  No source gets more than
   `max_repeats` times its size; what it can't take goes to the others by weight.
2. `mix` lays each source's documents end to end in a fixed shuffled order, again and again
   until the target is reached.  The document on which it ends is taken in part.
3. The integral of the schedule tells how many of a source's words are due at each moment.
   Its inverse, a square root, gives the moment of the word at which a copy starts: that
   is the copy's training position, from 0 to 1.
4. `training_order` sorts the copies of all sources by position, by range partitioning.

Everything is DataFrame functions.  A source may hold any share of the rows (see `ordering`).

Sources are ordered by code point, null last, and weigh 1, 2, 3, 1, 2, 3 and so on unless
weights are given.  A null text has no words; a document without words is taken 0 times.
Documents must have distinct ids; rows with equal ids are dealt in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import running_sum

WORD = r"[^\x20\x09-\x0D]+"
LEAN = 0.5  # schedules lean by this much, by turns towards the start, the end and neither


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources fill up in the order of size by weight: with W the weight of the sources not yet
    full and R the words left for them, a source is full if its limit is below its share
    weight * R / W; from the first that isn't full on, all get their share.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = (place - 1) % 3
    w = sizes.withColumns({"weight": (turn + 1).cast("double"), "lean": (turn - 1) * LEAN,
                           "_limit": F.col("source_size") * F.lit(max_repeats)})
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    w = w.withColumn("_level", left / F.sum("weight").over(rest))
    open_level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("weight"), F.col("_level").alias("level")))).over(every)["level"]
    return w.withColumn("_open", open_level).select(
        "source", "source_size", "weight", "lean",
        F.least(F.col("_limit").cast("double"), F.coalesce(F.col("_open") * F.col("weight"), F.col("_limit").cast("double"))).alias("target"))


def position(due: Column, lean: Column) -> Column:
    """The training time t at which the share `due` of a source's words is reached.

    The density is 1 + lean - 2 * lean * t, its integral (1 + lean) * t - lean * t^2.
    """
    root = F.sqrt(F.greatest(F.lit(0.0), (1 + lean) * (1 + lean) - 4 * lean * due))
    return F.least(F.lit(1.0), 2 * due / (1 + lean + root))


def mix(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, positions) for each document.

    `docs` has the columns doc_id, source and size.  `taken` counts the words that the mix takes,
    repeats included; `positions` has one training position per copy, the last of which may
    be a part of the document.
    """
    docs = docs.select("doc_id", "source", "size")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, max_repeats).withColumnRenamed("source", "_source")
    placed = running_sum(docs, ["source"], F.col("size"), ["doc_id"], "_start")
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    words = F.floor("target")
    full = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - full * F.col("source_size")
    rows = rows.withColumns({"_full": full, "_rest": F.least(F.col("size"), F.greatest(F.lit(0), rest - F.col("_start")))})
    copies = F.when(F.col("size") > 0, F.col("_full") + (F.col("_rest") > 0).cast("long")).otherwise(0).cast("int")
    starts = F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>"))
    due = lambda k: (k * F.col("source_size") + F.col("_start")) / F.col("target")
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("_full") * F.col("size") + F.col("_rest")).cast("long").alias("taken"),
                       F.transform(starts, lambda k: position(due(k), F.col("lean"))).alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row (doc_id, size, copy, position, words) per copy that the mix takes, sorted by position."""
    copies = mixed.select("doc_id", "size", "taken", F.posexplode("positions").alias("copy", "position"))
    return copies.select("doc_id", "size", "copy", "position", F.least("size", F.col("taken") - F.col("copy") * F.col("size")).alias("words")
                         ).orderBy("position", "doc_id", "copy")

