"""Remove lines that are spread over many sites: menus, notices and other boilerplate.

A line is judged by the number of distinct sites on which it stands, not by how often it
stands there.  Distinct sites are first estimated: a HyperLogLog sketch of sites per line hash
grows by partial aggregation, so a line found on a third of all pages reaches each
reduce task as one small sketch per map task.  The estimate settles clear cases; lines whose
estimate is within `margin` of the threshold get an exact distinct count.

The document with the smallest id keeps such a line.  So a text that was copied to many sites stays
whole once, and only its copies lose their lines.

A line here is the text between line feeds without the blanks around it.  Lines without a letter
or digit (blank lines, brackets, rules) never count as boilerplate; others do however short they
are, as menus consist of single words.  A null site is a site of its own.  Null texts stay null;
a text of which no line is left becomes empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import join_in_parts

BLANKS = " \t\x0b\x0c\r"
WORDED = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class SpreadRule:
    """Boilerplate stands on `min_sites` distinct sites or more."""

    min_sites: int = 5
    margin: float = 0.25  # the sketch's error at 2^12 registers is below 2 %, so this is ample
    log_registers: int = 12


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(BLANKS)))


def site_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """(line_hash, key, site) of every line that may be boilerplate."""
    lines = docs.select(F.col(key).alias("key"), F.coalesce(F.concat(F.lit("s"), F.col(site).cast("string")), F.lit("-")).alias("site"),
                        F.explode(F.split(F.col(text), "\n")).alias("line"))
    return lines.where(F.col("line").rlike(WORDED)).select(_line_hash(F.col("line")).alias("line_hash"), "key", "site")


def spread_lines(docs: DataFrame, rule: SpreadRule = SpreadRule(), key: str = "doc_id", text: str = "text",
                 site: str = "source") -> DataFrame:
    """(line_hash, first, sites) of the lines found on `min_sites` sites or more.

    `first` is the smallest id of a document with the line.  `sites` is exact for lines near the
    threshold and an estimate for the others.
    """
    lines = site_lines(docs, key, text, site)
    sketches = lines.groupBy("line_hash").agg(F.hll_sketch_agg("site", F.lit(rule.log_registers)).alias("sketch"), F.min("key").alias("first"))
    estimates = sketches.select("line_hash", "first", F.hll_sketch_estimate("sketch").alias("sites"))
    low, high = rule.min_sites * (1 - rule.margin), rule.min_sites * (1 + rule.margin)
    near = estimates.where(F.col("sites").between(low, high))
    exact = (join_in_parts(lines, near.select("line_hash"), "line_hash", "key").select("line_hash", "site").distinct()
             .groupBy("line_hash").agg(F.count("*").alias("sites")).where(F.col("sites") >= rule.min_sites))
    exact = near.select("line_hash", "first").join(exact, "line_hash")
    return estimates.where(F.col("sites") > high).unionByName(exact)


def remove_spread_lines(docs: DataFrame, key: str = "doc_id", rule: SpreadRule = SpreadRule(), text: str = "text",
                        site: str = "source", count: str = "lines_removed") -> DataFrame:
    """`docs` without its boilerplate lines, and with column `count`, the number of lines removed.

    Documents are cut by the hashes of their boilerplate lines, which are joined to them; a line that many
    documents share is dealt to several tasks for that.  `key` names a
    document; rows with equal keys lose the lines of all of them, those without a key none.
    """
    spread = spread_lines(docs, rule, key, text, site).select("line_hash", "first")
    lines = docs.select(F.col(key).alias("key"), F.explode(F.array_distinct(F.transform(F.split(F.col(text), "\n"), _line_hash))).alias("line_hash"))
    found = join_in_parts(lines, spread, "line_hash", "key").where("key <> first").groupBy("key").agg(F.collect_set("line_hash").alias("hashes"))
    found = found.select(F.struct("key", "hashes").alias("__spread"))  # one column, whatever `docs` has
    hashes, parts = F.col("__spread.hashes"), F.split(F.col(text), "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains(hashes, _line_hash(x)))
    affected = hashes.isNotNull() & F.col(text).isNotNull()
    removed = F.when(affected, F.size(parts) - F.size(kept)).otherwise(0).cast("long")
    joined = docs.join(found, F.col(key) == F.col("__spread.key"), "left")
    return joined.withColumns({count: removed, text: F.when(affected, F.array_join(kept, "\n")).otherwise(F.col(text))}).drop("__spread")
