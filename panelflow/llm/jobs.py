"""Runnable jobs on the text tables: `job(spark, tables_dir) -> DataFrame`.

Each reads the tables it needs (`documents.parquet`, `labels.parquet`, `embeddings.parquet`, `benchmark.parquet`)
from the folder given, applies one operator of this package to every row, and returns one
row per document or per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (boilerplate, divergence, fingerprints, importance, language_model, mixing, near_duplicates, quality, repeats, sharding,
               simhash, tokens, topk)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _id_remainder(n: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo n."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents isn't learned from."""
    docs = _read(spark, folder, "documents")
    held_out = _id_remainder(3) == 1
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.where(~held_out), labels)
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    both = tokens.ByteBPE(spark).round_trip(F.col("text")).alias("both")
    decoded = _read(spark, folder, "documents").select("doc_id", both).select("doc_id", "both.*")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document, in the order in which training first meets it."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    first = F.array_min("positions")
    return (mixing.mix(docs).withColumn("first_position", first).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source", "first_position", "positions"))


def spread_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_spread_lines(docs)


def fingerprint_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and their likeness."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.edit_trial(_read(spark, folder, "documents"), parts)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products with other vectors, for every twentieth vector."""
    return topk.top_k(_read(spark, folder, "embeddings"), "id % 20 = 0", k=20, scale=64.0)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it: eight shards of even bytes, equal texts together."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.md5(data).alias("digest"))
    sharding.ensure_checkpoint_dir(spark)
    # Documents without an id are told apart by a number of their own.
    number = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    docs = docs.withColumn("doc_id", F.struct("doc_id", number.alias("number")))
    docs = docs.checkpoint()  # a few numbers for each text, read many times
    placed = sharding.assign(docs, sharding.equal_text_links(docs), shards=8)
    return (placed.join(docs.select("doc_id", "text_crc32"), "doc_id")
            .select("doc_id.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id, which is kept."""
    found = near_duplicates.near_duplicates(_read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of strings of 400 bytes that occur elsewhere too.

    In `text`, what is left of a character that was cut in two is shown as U+FFFD.
    """
    found = repeats.without_repeats(_read(spark, folder, "documents"), length=400)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents isn't learned from."""
    held_out = _id_remainder(10) == 0
    docs = _read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    scores, n = language_model.score_texts(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group, which is named by its smallest id."""
    found = simhash.similar_texts(_read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source differs from the others of its language, and by which terms."""
    return divergence.audit(_read(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark, and the rank of the 5 % drawn."""
    found = importance.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), percent=5)
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", F.col("rank").cast("long"))
