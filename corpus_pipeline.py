"""Prepare a text corpus for training: filter, remove duplicates, mix and encode.

`STAGES` lists the steps in order.  Each is a function of (spark, docs, folder) and returns all
columns of `docs` for the documents that it keeps, the last one adds the token ids and each row's
place in training.  Sort by `training_place` to train in the order of the mix: files are read in
any order, so that of the rows alone doesn't tell.  `run`
applies them to the table `documents` in a folder; each result is written to the shared folder
of the session (`spark.checkpoint.dir`) and read again, so a lost executor costs one stage's
work at most.

Null and empty texts pass as texts without words: the mix, which counts words, takes none of them.
Rows with the same id, and those without one, stay or go together.  Further columns of any name
pass through.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import boilerplate, mixing, near_duplicates, quality, tokens
from panelflow.workspace import new_work_dir

LEAST_QUALITY = 0.5


def _unused(docs: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `docs` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier, trained on the table `labels`, finds good.

    All documents stay, with a warning, if there are too few labelled texts to train it.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    if not model.weights:
        warnings.warn("too few labelled texts of either class to judge quality: all documents are kept", stacklevel=2)
        return docs
    score = _unused(docs, "score")
    return quality.with_quality(docs, model, to=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_spread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; those that consisted of nothing else go."""
    n = _unused(docs, "lines_removed")
    cut = boilerplate.remove_spread_lines(docs, count=n)
    return cut.where((F.col(n) == 0) | (F.length(F.trim("text")) > 0)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicates.near_duplicates(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order.

    A source's last copy, which the mix takes in part, stays if half of its words are taken.
    """
    # Rows with one id count as the longest of them, whichever is read first.
    longest = F.max(F.struct(mixing.word_count(F.col("text")).alias("size"), "source")).alias("longest")
    sizes = docs.groupBy("doc_id").agg(longest).select("doc_id", "longest.*")
    copies = mixing.training_order(mixing.mix(sizes)).where(F.col("words") * 2 >= F.col("size"))
    key, position, copy = (_unused(docs, x) for x in ("key", "position", "copy"))
    copies = copies.select(F.col("doc_id").alias(key), F.col("position").alias(position), F.col("copy").alias(copy))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col(key))).orderBy(position, "doc_id", copy).select(docs.columns)


def _place(docs: DataFrame) -> Column:
    """Where a row stands in sorted files: the numbers of its file and, within that, of the row.

    Spark names the files of a sorted table part-<task>-<id>-c<number>.  Rows that don't come from
    files are numbered as they come.
    """
    try:
        file = docs.metadataColumn("_metadata")
        name, row = file["file_name"], file["row_index"]
        docs.select(name, row)
    except AnalysisException:
        name, row = F.lit(""), F.monotonically_increasing_id()
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("int")
    return F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)[^-]*$").alias("file"), row.alias("row"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with `token_ids`, their byte-level BPE tokens, and `training_place`, which sorts them as the mix did."""
    place = _unused(docs, "training_place")
    placed = docs.select("*", _place(docs).alias(place))
    return tokens.encode(placed, tokens.ByteBPE(spark)).select(*docs.columns, "token_ids", place)


STAGES = [
    ("quality", keep_good),
    ("spread_lines", drop_spread_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The table `documents`, taken through all stages."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
