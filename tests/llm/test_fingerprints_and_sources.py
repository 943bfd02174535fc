"""SimHash groups, the source audit and importance resampling against plain computations.

The texts are made up for the tests: random words, copies, small edits, null, empty and very long ones.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from panelflow.llm import divergence, graph, importance, jobs, simhash, words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank string, path string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeéßXY7'", k=r.randint(1, 4))) for _ in range(150)]
    texts = [" ".join(r.choices(vocabulary, k=r.choice([1, 3, 4, 25, 300]))) for _ in range(150)]
    for i in range(0, 140, 5):
        texts[i + 1] = texts[i]
        texts[i + 2] = texts[i].replace(" ", "\n", 3) + " end"
        texts[i + 3] = " ".join(texts[i].split()[2:] * 2)
    texts += [None, None, "", " \t\n", "Ab " * 500, "x" * 30_000, "日本語 👩‍👩‍👧 it's\x00 ok", " ".join(r.choices(vocabulary, k=400_000))]
    made = [(i, t, None if i % 11 == 0 else "en" if i % 3 else "de", None if i % 7 == 0 else f"s{i % 4}", 0, "r", None)
            for i, t in enumerate(texts)]
    made.append((999, None, "fr", "only", 0, None, None))
    return made + [made[3], made[3], (None, texts[0], None, None, None, None, None), (None, texts[2], "en", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).checkpoint()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(found[i: i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_words_come_in_pieces_without_being_cut():
    text = "Ab cd\tEFG hi " * 50
    table = words.folding(words.BLANKS)
    pieces = list(words.word_pieces(text.encode(), table, 7))
    assert len(pieces) > 50 and sum(pieces, []) == text.lower().encode().split()


def test_simhash_groups_are_the_components_of_close_fingerprints(docs, rows):
    prints = [_simhash(row[1]) for row in rows]
    distinct = sorted(set(prints))
    group = {p: p for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    least = defaultdict(lambda: 1 << 60)
    for p, row in zip(prints, rows):
        if row[0] is not None:
            least[root(p)] = min(least[root(p)], row[0])
    expected = Counter((row[0], p, least[root(p)]) for p, row in zip(prints, rows))
    got = Counter((r.id, r.fingerprint % 2**64, r.component) for r in simhash.similar_texts(docs).collect())
    assert got == expected
    assert len(set(least)) < len(distinct)  # some fingerprints differ and are linked


@pytest.mark.parametrize("segments", [simhash.SEGMENTS, simhash.WIDE_SEGMENTS])
def test_every_pair_of_close_fingerprints_meets_in_a_bucket(spark, segments):
    r = random.Random(3)
    pairs = []
    for _ in range(3000):
        a, b = r.getrandbits(64), 0
        for bit in r.sample(range(64), r.randint(0, 4)):
            b |= 1 << bit
        pairs.append([x - (1 << 64) if x >> 63 else x for x in (a, a ^ b)])
    met = spark.createDataFrame(pairs, "a long, b long").select(
        F.arrays_overlap(simhash._buckets(F.col("a"), segments), simhash._buckets(F.col("b"), segments)).alias("met"))
    assert met.where("not met").count() == 0


def test_large_groups_are_cut_into_runs_where_all_their_pairs_meet(spark):
    rows = spark.range(60).selectExpr("id", "if(id < 50, 1, id) as bucket")
    runs = graph.spread_large_groups(rows, "bucket", "id", 10)
    members = defaultdict(set)
    for row in runs.collect():
        members[row.run].add(row.id)
    pairs = {(a, b) for run in members.values() for a in run for b in run}
    assert {(a, b) for a in range(50) for b in range(50)} <= pairs and {(i, i) for i in range(60)} <= pairs
    assert max(map(len, members.values())) < 30


def _audit(rows, least, best):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [_lower(t) for t in terms]
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(counters):
            total = sum(c[t] for c in counters for t in kept)
            return {t: 1 + 10**9 * (sum(c[t] for c in counters) + 2) // (total + 2 * len(kept)) for t in kept}

        own, every = shares([counts[lang, source]]), shares([counts[lang, s] for s in sources])
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = []
        for other in sources:
            if other != source:
                theirs = shares([counts[lang, other]])
                pairs.append((-sum(differ(own[t], theirs[t]) for t in kept), other.encode(), other))
        terms = sorted((-differ(own[t], every[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > every[t])
        for part, found in (("pair", sorted(pairs)), ("term", terms[:best])):
            result += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(result)


@pytest.mark.parametrize("least", [2, 10])
def test_source_audit_equals_the_plain_sums(docs, rows, least):
    got = divergence.audit(docs, min_documents=least).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(tuple(r) for r in got.collect()) == _audit(rows, least, 10)


def test_resampling_draws_the_highest_scores(spark, docs, rows):
    target = [t for _, t, *_ in rows[20:40]] + [None, ""]
    buckets = lambda text: [crc32(" ".join(w[i: i + k]).encode()) % 10_000 for w in [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))]
                            for k in (1, 2, 3) for i in range(len(w) - k + 1)]
    own, wanted = Counter(b for row in rows for b in buckets(row[1])), Counter(b for t in target for b in buckets(t))
    s, t = sum(own.values()), sum(wanted.values())
    expected = []
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        n_words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text)))
        expected.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    for percent in (0, 5, 37, 100):
        result = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent).collect()
        assert Counter(tuple(r)[:5] for r in result) == Counter(expected)
        able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], math.inf if e[0] is None else e[0]))
        drawn = sorted((r.rank, r.id) for r in result if r.rank)
        assert drawn == [(i + 1, e[0]) for i, e in enumerate(able[: percent * len(able) // 100])]


def test_new_operators_take_empty_tables(spark, docs):
    none, target = docs.limit(0), spark.createDataFrame([], "text string")
    assert simhash.similar_texts(none).count() == 0
    assert divergence.audit(none).count() == 0
    assert importance.resample(none, target).count() == 0
    assert importance.resample(docs, target).where("rank is not null").count() > 0


def test_jobs_return_one_row_for_each_document(spark, sf001):
    ids = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id")
    for job in (jobs.similar_fingerprint_groups, jobs.benchmark_like_sample):
        found = job(spark, sf001).checkpoint()
        assert found.count() == ids.count() and found.select("doc_id").exceptAll(ids).count() == 0
