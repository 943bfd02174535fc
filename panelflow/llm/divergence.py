"""How far sources differ in their words: each pair of a language's sources, and each source's own terms.

Terms are runs of ASCII letters and non-ASCII characters (A-Z as a-z).  A language keeps the terms that
stand in at least `min_documents` of its documents.  A source's share of a term is its smoothed
frequency in billionths, 1 + floor(10^9 * (count + 2) / (all + 2 * kept terms)), and two shares
p and q differ by floor((p - q)^2 / (p + q)).  All numbers are whole, so results are exact.

Two sources' difference is a sum over all kept terms, most of which neither of them uses.  It is
the sum of

* the difference between unused terms, times the number of kept terms,
* for each term of one source, what its share changes against the other's unused share,
* for each term of both, what remains.  This is found on a frequent-pattern tree.

The tree holds a row for each term: the sources that use it, in order, with their shares.  Terms
with equal beginnings share a path, and each node is compared with its ancestors once, times the
number of terms below it.  Rows are sorted by path, so tasks walk the tree with one path in
memory; where a path is split between tasks, each part counts its own terms.

Null texts, languages and sources are read as empty.  Rows need no id, and repeated rows count each time.
Memory for a term grows with the number of its language's sources, as the result does.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.workspace import ensure_checkpoint_dir

from .ordering import join_in_parts
from .words import folding, word_pieces

FOLDED = folding(bytes(b for b in range(0x80) if not chr(b).isalpha()))
COUNTED = "lang string, source string, term string, n long, documents long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and term, summed over each batch."""
    for batch in batches:
        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for group, text in zip(zip(*(batch.column(c).to_pylist() for c in ("lang", "source"))), batch.column("text")):
            seen = set()
            for terms in word_pieces(text.as_py(), FOLDED):
                counts[group].update(terms)
                seen.update(terms)
            documents[group].update(seen)
        for (lang, source), found in documents.items():
            own, size = counts[lang, source], len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array([own[t] for t in found], pa.int64()), pa.array(list(found.values()), pa.int64())],
                ["lang", "source", "term", "n", "documents"])


def share(n: Column | str, total: str, kept: str) -> Column:
    """The smoothed share of a term that occurs `n` times; decimals, as counts of billions would overflow a long."""
    n = F.col(n) if isinstance(n, str) else n
    top, bottom = (n + 2).cast("decimal(28,0)") * 1_000_000_000, F.col(total) + 2 * F.col(kept)
    return F.call_function("div", top, bottom.cast("decimal(28,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _difference(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains for each pair of sources that share terms, from the tree's paths in order."""
    sums, path, below, lang = Counter(), [], [], None

    def leave(depth):
        """Take the nodes beyond `depth` off the path, comparing each with its ancestors."""
        while len(path) > depth:
            source, p, unused = path.pop()
            n = below.pop()
            for other, q, other_unused in path:
                sums[lang, other, source] += n * (_difference(p, q) - _difference(p, other_unused)
                                                  - _difference(unused, q) + _difference(unused, other_unused))
            if below:
                below[-1] += n

    for batch in batches:
        for next_lang, nodes, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "n"))):
            nodes = [tuple(node.values()) for node in nodes]
            depth = 0
            while next_lang == lang and depth < min(len(path), len(nodes)) and path[depth] == nodes[depth]:
                depth += 1
            leave(depth)
            lang = next_lang
            path += nodes[depth:]
            below += [0] * (len(nodes) - depth)
            below[-1] += n
    leave(0)
    rows = [(*key, value) for key, value in sums.items()]
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, [pa.string()] * 3 + [pa.int64()])],
                                     ["lang", "source", "item", "value"])


def audit(docs: DataFrame, min_documents: int = 10, best: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for each language and source of `docs` (text, lang, source).

    Part `pair` has the difference from each other source of the language, part `term` the `best`
    terms by difference from the whole language, of those that the source uses more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # One shuffle by term serves both the sums by source and those over all sources, so rare terms go no further.
    counted = docs.mapInArrow(_count_terms, COUNTED).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")  # a row for each source
    used = (counted.withColumns({"documents": F.sum("documents").over(term), "everywhere": F.sum("n").over(term)})
            .where(F.col("documents") >= min_documents).drop("documents").checkpoint())

    # One row for each language and source, with its size and the share of a term that it doesn't use.
    terms = used.groupBy("lang", "term").agg(F.first("everywhere").alias("everywhere"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("everywhere").alias("lang_size"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["size", "kept", "lang_size"]).withColumn("group", F.struct("lang", "source")))
    groups = groups.withColumn("unused", F.when(F.col("kept") > 0, share(F.lit(0), "size", "kept"))).checkpoint()

    used = join_in_parts(used.withColumn("group", F.struct("lang", "source")), groups.drop("lang", "source"), "group", "term")
    used = used.select("lang", "source", "term", share("n", "size", "kept").alias("p"), share("everywhere", "lang_size", "kept").alias("q"), "unused").checkpoint()

    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other"))
    apart = F.col("source") != F.col("item")
    base = difference(F.col("unused"), F.col("other"))
    neither = groups.join(others, "lang").where(apart).select("lang", "source", "item", F.coalesce(F.col("kept") * base, F.lit(0)).alias("value"))
    one = used.groupBy("lang", "source", "p", "unused").agg(F.count("*").alias("n"))
    one = join_in_parts(one, others, "lang", "p").where(apart).select(
        "lang", "source", "item", (F.col("n") * (difference(F.col("p"), F.col("other")) - base)).alias("value"))
    paths = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "unused"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("n")).repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    both = paths.mapInArrow(_walk, "lang string, source string, item string, value long")
    ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    used_terms = one.unionByName(both).select("lang", ways.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")
    pairs = neither.unionByName(used_terms).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = used.where("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
            .unionByName(own.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank")).where(F.col("rank") <= best)))
