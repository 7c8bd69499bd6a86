"""Searches and phrases on small made-up tables, against brute force."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import collocations, lexical_search, vector_search

# Made up for the tests: nulls, blanks, equal texts, signs inside words, and one text of several megabytes.
ODD_TEXTS = [
    None, "", " \n", "?!", "one", "One two", "one two", "one-two three", "é 漢字 ½ two", "three\x0bthree\tTHREE", "the cat sat. the cat ran; the end",
    "filler_word " * 150_000 + "cat one" + "x" * 1_100_000 + " two", "two!" * 400_000,
]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(10 * k, text) for k, text in enumerate(ODD_TEXTS)] + [(50, "One two"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit("x").alias(c) for c in ("word", "words", "n", "score", "query", "rank", "item_id", "a.b")))


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked_by_scan(docs, items, k):
    counted = [(i, Counter(words_of(text))) for i, text in docs if i is not None and words_of(text)]
    n_docs, all_words = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words_of(text))
    found = set()
    for item, words in asked.items():
        scored = []
        for doc, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // all_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1) if score < 0}
    return found


def test_search_ranks_like_a_full_scan(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = ranked_by_scan([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    for at_once in (10_000, 7):
        got = lexical_search.search(docs, items, queries_at_once=at_once)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_search_of_odd_texts(spark, odd_texts):
    items = [(1, "one"), (1, "two"), (2, None), (3, "?"), (None, "THREE cat"), (4, "unknown"), (5, "two two 漢字"), (5, "two two 漢字")]
    queries = spark.createDataFrame(items, "item_id int, text string").withColumn("word", F.lit("x"))
    expected = ranked_by_scan([(r.doc_id, r.text) for r in odd_texts.collect()], items, 3)
    assert {tuple(r) for r in lexical_search.search(odd_texts, queries, 3).collect()} == expected
    assert lexical_search.search(odd_texts.limit(0), queries).count() == 0
    assert lexical_search.search(odd_texts, queries.limit(0)).count() == 0


def test_reading_stops_before_the_end_of_long_lists():
    import numpy as np

    rng = np.random.default_rng(2)
    ids, impacts = np.arange(50_000), rng.integers(1, 1000, (2, 50_000))
    lists = lexical_search.ImpactLists(np.tile(ids, 2), np.repeat([0, 1], len(ids)), impacts.reshape(-1))
    looked_up = []
    look_up = lists.look_up
    lists.look_up = lambda words, rows: looked_up.append(len(rows)) or look_up(words, rows)
    none = np.zeros(0, np.int64)
    score, doc = lexical_search.best_positions(lists, np.array([0, 1]), np.array([3, 2]), ids, (none, none), 5)
    total = np.array([3, 2]) @ impacts
    best = np.lexsort((ids, -total))[:5]
    assert (doc == best).all() and (score == total[best]).all()
    assert sum(looked_up) < len(ids) / 4


def nearest_by_scan(rows, asked, k):
    import numpy as np

    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    found = []
    for query, a in ((i, v) for i, v in good if asked(i)):
        near = sorted((-float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)), i) for i, b in good if i != query and len(a) == len(b))
        found += [(query, rank, -c) for rank, (c, _) in enumerate(near[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [16_384, 3])
def test_nearest_vectors_match_all_pairs(spark, small_dir, odd_dir, at_once):
    for folder in (small_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/embeddings.parquet")
        got = sorted(tuple(r) for r in vector_search.search(table, F.col("vec_id") % 50 == 0, 5, at_once).collect())
        expected = nearest_by_scan([(r.vec_id, r.embedding) for r in table.collect()], lambda i: i % 50 == 0, 5)
        assert [r[:2] for r in got] == [r[:2] for r in expected]
        assert [r[3] for r in got] == pytest.approx([r[2] for r in expected], abs=1e-12)
        assert len({(q, v) for q, _, v, _ in got}) == len(got)


def test_nearest_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Made up: copies far beyond the length of a list, vectors that cannot be compared, two lengths, and extreme sizes.
    rows = [(i, [1.0, 2.0, 0.0]) for i in range(40)] + [(40, None), (41, []), (42, [0.0, 0.0, 0.0]), (43, [1.0, None, 1.0]), (44, [nan, 1.0, 1.0]), (45, [inf, 1.0, 1.0])]
    rows += [(50, [1.0, 0.0]), (51, [1.0, 1.0]), (60, [1e-200, 0.0, 1e-200]), (61, [3e200, 0.0, 1e200]), (62, [-1.0, 0.0, 0.0]), (None, [1.0, 2.0, 0.0]), (1, [1.0, 2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("*", *(F.lit("x").alias(c) for c in ("score", "rank", "query_id", "a.b", "_copy")))
    got = {}
    for query, rank, vec_id, score in vector_search.search(table, F.col("vec_id") % 10 == 0, 3).collect():
        got.setdefault(query, {})[rank] = vec_id, round(score, 9)
    assert set(got) == {0, 10, 20, 30, 50, 60}
    assert got[0] == {1: (1, 1.0), 2: (2, 1.0), 3: (3, 1.0)} and got[30] == {1: (0, 1.0), 2: (1, 1.0), 3: (2, 1.0)}
    assert got[50] == {1: (51, round(0.5**0.5, 9))} and got[60][1] == (61, round(4 / 20**0.5, 9))
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0
    assert vector_search.search(table, F.lit(False)).count() == 0


def test_rounding_leaves_few_pairs_to_compute_again():
    import numpy as np

    rng = np.random.default_rng(6)
    everything = vector_search.Vectors.of(np.arange(20_000), rng.normal(size=(20_000, 1500)))
    some = vector_search.Vectors.of(np.arange(50), everything.original[:50])
    nearest, again = vector_search.Nearest(some, 5), []
    add = nearest._add_pairs
    nearest._add_pairs = lambda query, found, other: again.append(len(query)) or add(query, found, other)
    nearest.add(everything)
    unit = everything.original / np.linalg.norm(everything.original, axis=1, keepdims=True)
    cosine = unit[:50] @ unit.T
    np.fill_diagonal(cosine, -2)
    for query, heap in enumerate(nearest.heaps):
        assert [-i for _, i in sorted(heap, reverse=True)] == np.argsort(-cosine[query])[:5].tolist()
    assert sum(again) < 0.05 * cosine.size


def phrases_by_scan(docs, limit, least, longest=4):
    counts = {}
    for text, lang in docs:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for length in range(1, longest + 1):
                of.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    found = set()
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        absorbed = {q for p, a in phrases.items() if len(p) > 2 for q in (p[1:], p[:-1]) if 100 * a >= 80 * of[q]}
        scored = []
        for p, a in phrases.items():
            if p not in absorbed:
                score, _, left, right = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in of.items() if len(p) == 1)
        found |= {(lang, i, p.decode(), -a, le, ri, n, -s) for i, (s, a, p, le, ri) in enumerate(sorted(scored)[:limit], 1)}
    return found


# Few pairs per round make the frontier widen several times.
@pytest.mark.parametrize("limit, least, frontier", [(2000, 30, 16_000), (25, 5, 20), (100, 3, 30)])
def test_phrases_match_counting_all(spark, small_dir, odd_dir, limit, least, frontier):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        got = [tuple(r) for r in collocations.mine(docs, limit, least, frontier=frontier).collect()]
        expected = phrases_by_scan([(r.text, r.lang) for r in docs.collect()], limit, least)
        assert len(got) == len(expected) > 0 and set(got) == expected


def test_phrases_of_odd_texts(spark, odd_texts):
    docs = odd_texts.withColumn("lang", F.when(F.col("doc_id") % 20 == 0, "a")).unionByName(spark.createDataFrame([("und", "One two")], "lang string, text string"), allowMissingColumns=True)
    got = collocations.mine(docs, 50, 2)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == phrases_by_scan([(r.text, r.lang) for r in docs.collect()], 50, 2)
    assert collocations.mine(docs.limit(0)).count() == 0
    assert collocations.mine(docs, least=10**7).count() == 0
