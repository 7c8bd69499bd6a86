"""Document operators on small made-up texts, against brute force, an exact round trip or held-out rows."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import benchmark_leaks, curriculum, idcoder, importance, language, simhash, textbatch, tokenfiles
from shelfwise.llm.components import components
from shelfwise.llm.removal import without

# Made up for the tests: odd rows with nulls, blanks, equal texts, signs only, and columns whose names operators use themselves.
ODD = [
    (1, None, None), (2, "", "b"), (3, " \n\t ", "b"), (4, "one", "a"), (5, "Same text here, twice over.", "a"), (6, "Same text here, twice over.", None),
    (7, "?!", "c"), (8, "é 漢字  double  space\u00a0\r\n", "a"), (9, "word " * 3000, "b"),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, SCHEMA)
    return rows.select("*", *(F.lit("x").alias(c) for c in ("size", "code", "kept", "shingle", "start", "log_weight", "place"))).cache()


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_components_match_label_spreading(spark):
    rng = np.random.default_rng(4)
    links = rng.integers(0, 300, (220, 2)).tolist() + [[k, k + 1] for k in range(400, 460)]
    label = {n: n for pair in links for n in pair}
    for _ in range(100):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {n: label[n] for n in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_pairs_match_all_pairs():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12).astype(np.uint64)
    code = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 12).astype(np.uint64)) for _ in range(12)]))
    group = np.zeros(len(code), np.int64)
    got = {tuple(sorted(p)) for a, b in simhash.near_pairs(code, group, 2) for p in zip(a.tolist(), b.tolist(), strict=True)}
    i, j = np.nonzero(np.triu(np.bitwise_count(code[:, None] ^ code) <= 2, 1))
    assert got == set(zip(i.tolist(), j.tolist(), strict=True))


def test_simhash_groups_match_all_pairs(documents, odd):
    for docs in (documents, odd):
        rows = simhash.near_duplicates(docs).toPandas().sort_values("doc_id")
        assert len(rows) == docs.count()
        code, label = np.array([int(f, 16) for f in rows.fingerprint], np.uint64), rows.doc_id.to_numpy().copy()
        near = np.bitwise_count(code[:, None] ^ code) <= 2
        for _ in range(30):
            label = np.where(near, label, 1 << 62).min(axis=1)
        assert (label == rows.component_id).all()
    assert rows.fingerprint.tolist()[:3] == ["0" * 16] * 3


def test_quality_selection_finds_junk(spark):
    rng, words = np.random.default_rng(1), [f"w{k}" for k in range(200)]

    def text(bad):
        return " ".join(w + ("!!" if bad else "") for w in rng.choice(words, 60))

    rows = [(k, text(k % 5 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(0, 600, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in importance.resample(docs, labels).where("kept").collect()}
    good = {k for k in range(600) if k % 5}
    assert len(kept & good) > 0.98 * len(good) and len(kept - good) < 6
    assert {r.doc_id for r in importance.keep_good(docs, labels).collect()} == kept
    assert importance.resample(docs, labels, k=37).where("kept").count() == 37


def test_quality_selection_of_odd_rows(odd, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = importance.resample(odd, labels).collect()
    assert len(rows) == len(ODD) and all(r.kept and r.log_weight == 0 for r in rows)
    assert importance.keep_good(odd, labels).columns == odd.columns
    assert importance.resample(odd.limit(0), labels).count() == 0


def test_id_coder_round_trip_and_damage():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0, int), np.array([65535]), rng.integers(0, 65536, 3000), np.minimum(rng.geometric(0.01, 30_000), 60_000), np.full(20_000, 7)):
        order0 = idcoder.Frequencies.from_bytes(idcoder.Frequencies.of(ids).to_bytes())
        blocks = idcoder.encode_blocks(ids, order0, block_ids=4096)
        assert np.array_equal(np.concatenate([*idcoder.decode_blocks(blocks, order0), np.zeros(0, int)]), ids)
    size, checksum, code = blocks[0]
    with pytest.raises(ValueError, match="damaged"):
        idcoder.decode_blocks([(size, checksum, b"x" + code[1:])], order0)


def test_word_by_word_encoding_equals_the_tokenizer():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(vocabulary), np.random.default_rng(3)
    signs = list("ab Zé×ªß字\u0301😀1२.,'s-&\n \t\u00a0")
    texts = ["tab at the end\t", "two  spaces ", "don't I'M l'été", "", *("".join(rng.choice(signs, n)) for n in rng.integers(0, 12, 5000))]
    for text, ids in zip(texts, tokenfiles.TextEncoder(vocabulary)(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_hold_what_the_tokenizer_says(spark, documents, odd, scratch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    for name, docs in (("docs", documents), ("odd", odd), ("none", odd.limit(0))):
        tokenfiles.write_token_files(docs, f"{scratch}/{name}", vocabulary)
        read = tokenfiles.add_starts(tokenfiles.read_token_files(spark, f"{scratch}/{name}"), f"{scratch}/{name}")
        got, start, expected = sorted((r.doc_id, r.start, zlib.crc32(r.ids)) for r in read.collect()), 0, []
        for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()):
            ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
            expected.append((doc_id, start, zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert got == expected


def test_mix_meets_its_targets(spark, documents, odd):
    for docs in (documents, odd):
        rows = curriculum.plan_mix(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
        assert len(rows) == docs.count()
        assert (rows["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in docs.toPandas().set_index("doc_id").text.loc[rows.doc_id]]).all()
        assert rows.positions.map(len).max() <= 3
        rows["taken"] = rows["size"] * rows.positions.map(len)
        for _, source in rows.groupby("source", dropna=False):
            assert abs(source.taken.sum() - source.target.iloc[0]) <= max(source["size"].max() / 2, 1)
    mixed = curriculum.mix(documents)
    assert mixed.columns == documents.columns


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in curriculum.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 600 - 30 - 270, None: 270})


def test_leaks_match_exact_containment(spark, odd):
    words = [f"w{k}" for k in range(60)]
    items = [(1, " ".join(words[:30])), (2, " ".join(words[30:38])), (3, "short item"), (4, None), (5, " ".join(words[:30]))]
    docs = [
        (1, "before " * 4000 + ", ".join(words[:30]).upper() + " after" * 900), (2, " ".join(words[:25])), (3, " ".join(words[:29])),
        (4, "x " + " ".join(words[30:38]) + "."), (5, "Short item!"), (6, "a short item"), (7, None),
    ]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 5), (2, 1), (2, 5), (3, 1), (3, 5), (4, 2), (5, 3), (6, 3)}
    assert benchmark_leaks.find_leaks(odd, odd.select(F.col("doc_id").alias("item_id"), "text").limit(0)).count() == 0


def test_leaks_of_random_texts_match_brute_force(spark):
    rng = np.random.default_rng(8)
    signs = np.array([*"abcdefgh", *"漢字仮名"])

    def text(size):
        return "".join(s if s > "z" else f" {s} " for s in rng.choice(signs, size))

    def runs(text, n):
        found = re.findall(r"[漢字仮名]|[a-z]+", text)
        return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)}

    items = {k: text(1 + k % 9) for k in range(60)}
    docs = {k: text(k) + "".join(items[i] for i in rng.choice(60, 3)) + text(5000 if k == 7 else 5) for k in range(80)}
    expected = set()
    for i, item in items.items():
        n = min(5, 1 + i % 9)
        expected |= {(d, i) for d, t in docs.items() if len(runs(item, n) & runs(t, n)) >= 0.8 * len(runs(item, n))}
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    rows = [(r.doc_id, r.item_id) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_language_without_letters_or_examples(spark, documents):
    # Made up: numbers and signs that are no letters.
    odd = spark.createDataFrame([(1, "½ ²"), (2, "①"), (3, "12 _ !"), (4, "ß")], "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "_id": F.lit(1)})
    assert [r.lang_pred == "und" for r in language.identify(odd, language.train(documents)).orderBy("doc_id").collect()] == [True, True, True, False]
    for nothing in (odd, odd.limit(0)):
        rows = language.identify(odd, language.train(nothing)).collect()
        assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}


def test_long_texts_lose_nothing_between_pieces():
    text, short = pa.array(["ab! cd ef " * 40]), 64
    whole = importance._ngrams(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "text_pieces", lambda column: textbatch.text_pieces(column, short))
        parts = [np.bincount(np.concatenate([b for b, _ in blocks]), minlength=importance.BUCKETS) for blocks in (whole, importance._ngrams(text))]
        patch.setattr(language, "text_pieces", lambda column, overlap: textbatch.text_pieces(column, short, overlap))
        pieced = next(language.presence(text))[1]
    assert (parts[0] == parts[1]).all() and (pieced == next(language.presence(text))[1]).all()


@pytest.fixture()
def clashing(documents):
    names = ("_id", "_log_weight", "log_weight", "_mix_at", "mix_at", "_mix_id", "_removed_id", "a.b")
    return documents.select("*", *(F.lit("x").alias(c) for c in names))


def test_columns_named_like_those_inside_stay(spark, small_dir, clashing):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    for kept in (importance.keep_good(clashing, labels), curriculum.mix(clashing), without(clashing, spark.createDataFrame([(1,)], "doc_id long"))):
        assert kept.columns == clashing.columns and {r["a.b"] for r in kept.select("`a.b`").distinct().collect()} == {"x"}
    assert language.identify(clashing, language.train(clashing)).count() == clashing.count()


def test_language_of_held_out_documents(documents, odd):
    held_out = F.col("doc_id") % 4 == 0
    model = language.train(documents.where(~held_out))
    rows = language.identify(documents.where(held_out), model).join(documents, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id: r.lang_pred for r in language.identify(odd, model).where("lang_pred = 'und'").collect()}.keys() == {1, 2, 3, 7}


def test_removal_keeps_everything_else(odd, spark):
    left = without(odd, spark.createDataFrame([(4,), (4,), (99,)], "code long"))
    assert left.columns == odd.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 5, 6, 7, 8, 9]
