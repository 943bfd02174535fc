"""Each text operator against a plain computation on small made-up texts, odd rows included."""

import mmap
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelflow.llm import (boilerplate, fingerprints, jobs, language_model, mixing, near_duplicates, quality, repeats,
                           sharding, tokens, topk, trie)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(n=60, seed=1):
    """Made-up texts: random words, copies, edited copies, a shared passage, null, empty, blank and repetitive ones."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(300)]
    passage = " ".join(r.choices(words, k=120))
    texts = [" ".join(r.choices(words, k=r.choice([1, 3, 30, 200]))) for _ in range(n)]
    for i in range(0, n - 12, 6):
        texts[i + 1] = texts[i]
        texts[i + 2] = texts[i].replace(words[i], "changed", 1)
        texts[i + 3] += "\n" + passage + "\n" + words[i]
    return texts + [None, "", " \n ", "Ab " * 500, "x" * 30_000, "日本語 👩‍👩‍👧 it's\x00"]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", 0) for i, t in enumerate(texts)], DOCS).checkpoint()


def test_tokens_round_trip_and_equal_those_of_tiktoken(spark, docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    bpe = tokens.ByteBPE(spark)
    plain = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.read_ranks(tokens.rank_file()), special_tokens={})
    rows = tokens.decode(tokens.encode(docs, bpe), bpe).withColumn("offsets", bpe.offsets(F.col("text"))).collect()
    for row in rows:
        text = row.text or ""
        assert row.token_ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert len(row.offsets) == len(row.token_ids)


def test_token_digests_encode_each_text_once(spark, sf001):
    plan = jobs.token_digests(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and set(re.findall(r"pythonUDF\d+", plan)) == {"pythonUDF0"}


def test_labels_meet_hashes_and_sizes_but_no_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    measured = quality._measured(docs, labels, "doc_id")
    assert measured.columns == ["hash", "size", "label"]
    together = docs.join(labels, "doc_id").select("text", "label")
    chosen = [sorted(map(tuple, x.collect())) for x in (quality.labelled_sample(docs, 50, 10**6, labels), quality.labelled_sample(together, 50, 10**6))]
    assert chosen[0] == chosen[1] and len(chosen[0]) == 100


def test_repeated_bytes_are_exactly_those_of_repeated_strings(docs, texts):
    length, data = 400, [(t or "").encode() for t in texts]
    seen = {}
    for d, b in enumerate(data):
        for i in range(len(b) - length + 1):
            seen.setdefault(b[i: i + length], []).append((d, i))
    cover = [np.zeros(len(b), bool) for b in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            cover[d][i: i + length] = True
    for row in repeats.without_repeats(docs, length).collect():
        kept = bytes(row.kept) if row.kept is not None else data[row.id]
        assert kept == np.frombuffer(data[row.id], np.uint8)[~cover[row.id]].tobytes()
        assert row.n_spans == (np.diff(np.concatenate([[0], cover[row.id].astype(int)])) == 1).sum()


def test_near_duplicates_are_the_components_of_similar_sets(docs, texts):
    def shingles(t):
        w = WORD.findall((t or "").lower())
        return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == {
        (i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_trie_reads_from_a_memory_mapped_file():
    r = np.random.default_rng(0)
    contexts, words = np.sort(r.integers(0, 2**64, 50, dtype=np.uint64).repeat(20)), r.integers(0, 2**64, 1000, dtype=np.uint64)
    order = np.lexsort((words, contexts))
    contexts, words, chance = contexts[order], words[order], r.uniform(0.001, 1, 1000)
    with tempfile.TemporaryFile() as f:
        f.write(trie.Trie.build(contexts, words, chance))
        f.flush()
        found = trie.Trie(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))
        assert np.allclose(trie.restore(found.lookup(contexts, words)), chance, rtol=1e-3)
        assert (found.lookup(words, contexts) == trie.UNSEEN).all()


def test_language_model_prefers_what_it_has_seen(docs, texts):
    scores, n = language_model.score_texts(docs.withColumn("learned", F.lit(True)), shards=3)
    rows = scores.collect()
    words = [WORD.findall((t or "").lower()) for t in texts]
    assert n == sum(len(w) + 1 for w in words) and {r.id: r.n_tokens for r in rows} == {i: len(w) + 1 for i, w in enumerate(words)}
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("shard_rows", [300, 50])
def test_top_k_equals_all_scores(spark, shard_rows):
    r = np.random.default_rng(2)
    x = np.round(r.normal(size=(700, 8)), 2)
    x[100:400] = x[100]  # many equal vectors: ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [1.0, None]), (702, [float("nan")] * 8), (703, [])]
    got = {}
    for row in topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 50 = 0", k=20, shard_rows=shard_rows).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    whole = np.vstack([np.floor(64 * x), np.zeros((1, 8))]).astype(int)
    ids = np.array([*range(700), 703])
    for q in range(0, 700, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:20]
        assert sorted(got[q]) == [(k + 1, ids[i], score[i]) for k, i in enumerate(best)]


def test_top_k_answers_queries_block_by_block():
    x, taken = np.random.default_rng(5).integers(-50, 50, (1000, 4)).astype(float), []

    def batches():
        for asks in (0, 1, 1, 1):
            taken.append(asks)
            yield pa.RecordBatch.from_pydict({"id": np.arange(1000), "v": x.tolist(), "floor": np.full(1000, -np.inf),
                                              "shard": np.zeros(1000, int), "asks": np.full(1000, asks)})

    hits = topk._hits(batches(), k=3)
    assert next(hits).num_rows == 3 * topk.BLOCK and taken == [0, 1]
    assert sum(b.num_rows for b in hits) == 3 * 3000 - 3 * topk.BLOCK


@pytest.mark.parametrize("texts", [["two words"], ["one", None, "more"], ["word"], ["a b c", ""], ["a b c d"], [None]])
def test_shingles_of_a_batch_with_few_words(texts):
    sets = list(near_duplicates.shingle_sets(pa.array(texts, pa.string())))
    assert [len(x) for x in sets] == [int(bool(t)) for t in texts]


def test_mix_reaches_its_targets(docs, texts):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.mix(sized).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1 and own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in rows)
    order = [r.position for r in mixing.training_order(mixing.mix(sized)).collect()]
    assert order == sorted(order) and sorted(rows) == sorted(mixing.mix(sized).collect())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i // 3}" for i in range(600)] + ["hot"] * 400  # one group of 40 % of the rows
    docs = spark.createDataFrame([(i, 10, t) for i, t in enumerate(texts)], "doc_id long, size long, digest string")
    rows = sharding.assign(docs, sharding.equal_text_links(docs), shards=4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == 1000 and max(sizes) - min(sizes) <= 20
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s] // 10))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert {k for k, v in homes.items() if len(v) > 1} == {"hot"}  # only the group larger than a shard is parted


def test_label_propagation_gathers_scattered_groups(spark):
    r = random.Random(8)
    docs = spark.createDataFrame([(i, r.randint(1, 400), f"text {i // 4 if i < 400 else i}") for i in range(3000)],
                                 "doc_id long, size long, digest string")
    links = sharding.equal_text_links(docs)
    moved = sharding.propagate(docs.select("doc_id", "size"), links, 8)
    start = F.pmod(F.xxhash64("doc_id"), F.lit(8))
    assert moved.where(start != F.col("shard")).count() > 200
    rows = sharding.assign(docs, links).collect()
    assert len({(row.doc_id // 4, row.shard) for row in rows if row.doc_id < 400}) == 100
    sizes = [sum(row["size"] for row in rows if row.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * sharding.TOLERANCE * sum(sizes) / 8


def test_spread_lines_stay_in_the_first_document(spark):
    notice = "  This notice stands on every site.  "
    rows = [(i, f"own line number {i} of this text\n{notice}\nLog in\n\n* * *", f"s{i}") for i in range(6)] + [(6, None, "s1"), (7, notice, None)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.remove_spread_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == (rows[0][1], 0) and got[6] == (None, 0) and got[7] == ("", 1)
    assert all(got[i] == (f"own line number {i} of this text\n\n* * *", 2) for i in range(1, 6))


def test_fingerprints_of_edited_and_other_texts(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.edit_trial(docs, parts=5).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        new = fingerprints.edited(text or "", texts[(i + 1) % len(texts)] or "")
        assert rows[i].edited_fingerprint == fingerprints.fingerprint(new.encode()) and 0 <= rows[i].near_edited <= 1
    long = [r for i, r in rows.items() if i < 60 and len(texts[i]) > 600]
    assert sum(r.near_edited for r in long) / len(long) > 0.6


def test_quality_tells_held_out_texts_apart(spark):
    r = random.Random(3)
    good, bad = (lambda: " ".join(r.choices("the of river stone walked home under".split(), k=60))), (lambda: " ".join(r.choices("WIN!! FREE!! CLICK!! $$$ NOW!!".split(), k=60)))
    rows = [((good if i % 2 else bad)(), i % 2) for i in range(400)]
    model = quality.train(spark.createDataFrame(rows[:300] + [(None, 1), ("", 0), ("x", None)], "text string, label int"))
    scored = quality.with_quality(spark.createDataFrame([*rows[300:], (None, 1), ("", 1)], "text string, label int"), model).collect()
    assert sum((s.score >= 0.5) == (s.label == 1) for s in scored[:100]) >= 98
    assert all(0 <= s.score <= 1 for s in scored)
    empty = quality.train(spark.createDataFrame([], "text string, label int"))
    assert quality.with_quality(spark.createDataFrame([("a",)], "text string"), empty).first().score == 0.5


def test_quality_learns_from_distinct_texts_and_passes_over_huge_ones(spark):
    texts = [f"made-up text {i}" for i in range(40)]
    rows = [(t, i % 2) for i, t in enumerate(texts)] + [(texts[1], 1)] * 500 + [("x" * 5000 + str(i), i % 2) for i in range(10)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    assert sorted(map(tuple, quality.labelled_sample(labelled, 30, 4000).collect())) == sorted((t, i % 2) for i, t in enumerate(texts))


@pytest.mark.parametrize("n_good, n_bad", [(6, 300), (300, 6), (0, 40)])
def test_documents_are_kept_by_quality_with_few_labels(spark, scratch, n_good, n_bad):
    # Made-up texts: plain words are good, shouting is bad.
    r = random.Random(4)
    good, bad = "the of river stone walked home under".split(), "WIN!! FREE!! CLICK!! $$$ NOW!!".split()
    rows = [(i, " ".join(r.choices(words, k=60)), "en", "s", 0) for i, words in enumerate([good] * (n_good + 50) + [bad] * (n_bad + 50))]
    labels = [(i, 1) for i in range(n_good)] + [(i, 0) for i in range(n_good + 50, n_good + 50 + n_bad)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows, DOCS)
    if n_good:
        kept = {x.doc_id for x in corpus_pipeline.keep_good(spark, docs, scratch).collect()}
        assert len(kept & set(range(n_good + 50))) >= 0.9 * (n_good + 50)
        assert len(kept - set(range(n_good + 50))) <= 0.1 * (n_bad + 50)
    else:
        with pytest.warns(UserWarning, match="too few labelled texts"):
            assert corpus_pipeline.keep_good(spark, docs, scratch).count() == len(rows)


@pytest.fixture
def folder(spark, scratch):
    def write(documents):
        spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
        documents.write.parquet(f"{scratch}/documents.parquet")
        return scratch
    return write


@pytest.mark.parametrize("name", ["quality_scores", "token_digests", "mixed_sources", "spread_line_removal", "fingerprint_trial", "nearest_vectors",
                                  "balanced_shards", "near_duplicate_groups", "repeated_passage_removal", "language_model_scores"])
def test_jobs_on_an_empty_table(spark, docs, folder, name):
    assert getattr(jobs, name)(spark, folder(docs.limit(0))).collect() == []


def test_stages_keep_columns_with_clashing_names_and_odd_rows(spark, docs, folder):
    extra = docs.withColumns({c: F.lit(1) for c in ("score", "lines_removed", "key", "position", "copy", "id", "component", "size")})
    odd = extra.unionByName(extra.where("doc_id < 5")).unionByName(extra.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))
    where = folder(docs)
    for given in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, given, where)
            assert result.columns == given.columns + ["token_ids", "training_place"] * (name == "encode")
            assert result.count() > 0 or not given.count()


def test_mix_of_repeated_ids_ignores_the_order_of_rows(spark, scratch):
    # Made up: each id stands on texts of different length and of two sources.
    rows = [(i, "word " * n, source) for i in range(6) for n, source in ((3, "b"), (40, "a"), (40, "c"))]
    mixed = []
    for given in (rows, rows[::-1]):
        docs = spark.createDataFrame(given, "doc_id long, text string, source string").coalesce(1)
        mixed.append(sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, scratch).collect())))
    assert mixed[0] == mixed[1] and mixed[0]


def test_encoded_rows_keep_the_order_of_sorted_files(spark, scratch):
    # Files of rising size, which Spark reads largest first.
    rows = [(i, f"text {i} " * (1 + i * i // 20), "en", "s", 0) for i in range(120)]
    spark.createDataFrame(rows, DOCS).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 15).parquet(f"{scratch}/mix")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mix"), scratch)
    encoded.write.parquet(f"{scratch}/encoded")
    found = spark.read.parquet(f"{scratch}/encoded")
    assert [r.doc_id for r in found.select("doc_id").collect()] != list(range(120))
    assert [r.doc_id for r in found.orderBy("training_place").collect()] == list(range(120))


def test_rows_with_equal_ids_or_none_are_scored_and_placed(spark, folder):
    rows = [(None if i < 3 else i, f"text {i} of these", "en", "s", 0) for i in range(30)]
    placed = jobs.balanced_shards(spark, folder(spark.createDataFrame(rows, DOCS))).collect()
    assert sorted(r.doc_id or 0 for r in placed) == [0, 0, 0, *range(3, 30)]
    # Two blocks that begin with the same row and have the same length.
    repeated = spark.createDataFrame([(2**60 + 1, "a b", True), (None, "a c", True)] * 2, "doc_id long, text string, learned boolean").repartition(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        scored = language_model.score_texts(repeated.sortWithinPartitions("text"), shards=2)[0].collect()
        pairs = language_model.score_texts(repeated.where("doc_id is not null").union(repeated.where("doc_id is not null")), shards=2)[0].collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(r.id or 0 for r in scored) == [0, 0, 2**60 + 1, 2**60 + 1] and len(pairs) == 4
