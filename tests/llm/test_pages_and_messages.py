"""Vector, message, URL and page operators on small made-up rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import main_text, quotes, url_filter, vectors


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = np.concatenate([base, base[:20] + rng.normal(scale=0.03, size=(20, 16)), base[:5], base[:5] * 3])
    data = [(k, row.astype(np.float32).tolist(), k % 2 if k < 40 else (k - 40) % 20 % 2) for k, row in enumerate(rows)]
    data = [*data, (100, None, 1), (101, [], 1), (102, [0.0] * 16, 1), (103, [float("nan")] * 16, 1), (104, [None] * 16, 1), (105, data[0][1], None), (106, data[0][1], None)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(data)
    unit = np.array([d[1] for d in data[:70]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([d[2] for d in data[:70]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[k].n_links for k in range(70)] == (near.sum(axis=1) - 1).tolist()
    component = np.arange(70)
    for _ in range(10):
        component = np.where(near, component, 999).min(axis=1)
    assert [got[k].component_id for k in range(70)] == component.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(100, 107))


def test_no_link_is_missed_in_a_dense_label(spark):
    rng = np.random.default_rng(5)
    crowd = rng.normal(size=64) + rng.normal(scale=0.23, size=(3000, 64))  # cosines of about 0.95
    rows = np.concatenate([crowd, crowd[:200] + rng.normal(scale=0.12, size=(200, 64))]).astype(np.float32)
    unit = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    data = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    component = np.arange(len(rows))
    while (lower := np.where(near, component, len(rows)).min(axis=1)).tolist() != component.tolist():
        component = lower
    for block in (700, 8192):
        got = vectors.near_duplicates(data, exact=True, block=block).orderBy("vec_id").toPandas()
        assert got["n_links"].tolist() == (near.sum(axis=1) - 1).tolist()
        assert got["component_id"].tolist() == component.tolist()


@pytest.mark.parametrize("crowded", [False, True])
def test_sorted_passes_find_nearly_all_links(spark, crowded):
    rng = np.random.default_rng(7)
    base = rng.normal(size=64) + rng.normal(scale=0.23, size=(6000, 64)) if crowded else rng.normal(size=(6000, 64))
    spread = 0.2 * np.linalg.norm(base[:400], axis=1, keepdims=True) / 8 * rng.uniform(0.3, 1, size=(400, 1))
    rows = np.concatenate([base, base[:400] + spread * rng.normal(size=(400, 64))]).astype(np.float32)
    unit = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    data = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = vectors.near_duplicates(data, window=300).orderBy("vec_id").toPandas()
    links, component = got["n_links"].to_numpy(), got["component_id"].to_numpy()
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum() > 300
    a, b = np.nonzero(near)
    assert (component[a] == component[b]).mean() >= 0.95


def test_threads_from_quotes(spark):
    # Mail made up for the test.
    mail = [
        (10, 1, "Shall we meet?\n\nBring the map."), (11, 2, "Yes, at noon.\n\nBob wrote:\n> Shall we meet?\n>\n> Bring the map."),
        (12, 3, "> Yes, at  NOON.\n>> Shall we meet?\nToo late for me."), (13, 4, "> Bring the map.\nWhich one?"), (14, 5, "> Unknown words\nHm."), (15, None, None), (16, 6, ""),
    ]
    rows = quotes.build_conversations(spark.createDataFrame(mail, "message_id long, sent_at long, text string")).collect()
    assert {r.message_id: (r.parent_id, r.thread_id, r.depth, r.position) for r in rows} == {
        10: (None, 10, 0, 1), 11: (10, 10, 1, 2), 12: (11, 10, 2, 3), 13: (10, 10, 1, 4), 14: (None, 14, 0, 1), 15: (None, 15, 0, 1), 16: (None, 16, 0, 1),
    }
    assert {r.message_id: r.text for r in rows}[11] == "Yes, at noon."


def test_conversations_with_the_same_opening_stay_apart(spark):
    # Made-up mail: a thousand conversations that begin alike, each with three replies.
    mail = []
    for k in range(1000):
        turns = ["Hello, can you help me?", "Of course. What is it?", f"My order {k} is late.", "Sorry about that."]
        for n, turn in enumerate(turns):
            quotes_ = f"\n> {turns[n - 1]}" if n else ""
            mail.append((10 * k + n, 4 * k + n, turn + quotes_))
    rows = quotes.build_conversations(spark.createDataFrame(mail, "message_id long, sent_at long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {10 * k + n: 10 * k + n - 1 if n else None for k in range(1000) for n in range(4)}
    assert len({r.thread_id for r in rows}) == 1000


def test_url_rules(spark):
    urls = [
        "https://A.Example.ORG/es/1?x=/en/", "http://example.org/en/12", "http://example.org/en/2#a", "http://notexample.com/de/", "http://com.net/de/1",
        "http://x.org", "no url /de/", None, "a://b.com/fr/?u=http://c.org/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got[:4] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.com", "/de/", "com/de/", "block"),
    ]
    assert [g[:3] for g in got[4:]] == [("com.net", "/de/1", None), ("x.org", "", None), ("", "", None), ("", "", None), ("b.com", "/fr/", "com/fr/")]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_trees_tell_labelled_urls_apart(spark):
    urls = spark.range(400).select(F.concat(F.lit("http://a.net/"), F.when(F.col("id") % 2 == 0, F.repeat(F.col("id").cast("string"), 9)).otherwise("read/me")).alias("url"), F.col("id").alias("page_id"))
    truth = F.when(F.col("page_id") % 2 == 0, "block").otherwise("allow")
    judged = url_filter.judge_urls(urls, rules=(), labelled=urls.where("page_id < 200").withColumn("verdict", truth))
    assert judged.where("page_id >= 200").where(F.col("verdict") != truth).count() == 0


PAGE = (
    '<html><head><title>T</title><script>var a = "</p><article>";</script></head><body><nav><a href="/">Home</a><a href="/b">More</a></nav>'
    "<{open}><h1>Caf&eacute; {k}</h1><p>One, two <i>three</i>four.<p>Five  six\nseven, {words}<br>eight.</{close}>"
    '<div class="comments"><p>I like this, thanks.</p></div><footer>&copy; nobody</footer></body></html>'
)


def test_main_text_of_marked_and_unmarked_pages(spark):
    def page(k, tag):
        return PAGE.format(open=tag, close=tag.split()[0], k=k, words="word, " * (5 + k % 7))

    rows = [(k, "u", page(k, "article" if k % 3 else 'div class="post-content"')) for k in range(60)] + [(90, None, None), (91, "u", ""), (92, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(pages, main_text.train(pages)).collect()}
    assert len(got) == 63 and got[90] == got[91] == ""
    for k in range(60):
        assert got[k] == f"Café {k} One, two threefour. Five six seven, {'word, ' * (5 + k % 7)}eight."


def test_copies_of_a_labelled_url_do_not_crowd_out_others(spark):
    urls = [(f"http://site{k}.net/{'ads/' * (k % 2)}{k}", "block" if k % 2 else "allow") for k in range(8)]
    labelled = spark.createDataFrame(urls * 20, "url string, verdict string")
    pages = spark.createDataFrame([(k, url) for k, (url, _) in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(pages, rules=url_filter.RULES[:1], labelled=labelled, labelled_rows=20).orderBy("page_id").collect()
    assert [r.verdict for r in got] == [verdict for _, verdict in urls]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div>", "", "<noscript><img src=x></noscript><body>", "</head><body>"])
def test_a_head_ends_without_its_end_tag(start):
    page = main_text.Page(f"<html><head><meta charset=utf-8><title>Title</title><style>p {{}}</style>\n{start}Some text.")
    assert "".join(part for _, parts in page.pieces for part in parts).strip() == "Some text."


def test_main_text_without_examples(spark):
    pages = spark.createDataFrame([(1, "u", "<nav>x</nav><p>Some text.")], "page_id long, url string, html string")
    assert main_text.train(pages) is None
    assert main_text.extract(pages, None).first().text == "Some text."


@pytest.mark.parametrize("text, levels", [("a\n> b\n>> c", [0, 1, 2]), (None, []), ("> > x", [2])])
def test_quote_levels(text, levels):
    assert [level for level, _ in quotes.quote_levels(text)] == levels


# Made-up pages with declarations and comments that are malformed or never end.
@pytest.mark.parametrize("mess", ["<![ endif]>", "<![foo>", "<!>", "<!-->", "<!--->", "<!-- a --!>", "<?php x ?>", "<![CDATA[ x ]]", "<!DOCTYPE", "<!-- <p>never closed", "<? open", "</ x", "<![if"])
def test_malformed_declarations_are_no_text(mess):
    page = main_text.Page(f"<p>Before.</p>{mess}")
    assert "".join(part for _, parts in page.pieces for part in parts).split()[:1] == ["Before."]
    assert "never" not in str(page.pieces)
    after = main_text.Page(f"<p>Before.</p>{mess}<p>After.</p>")
    if mess.endswith(">"):
        assert "".join(part for _, parts in after.pieces for part in parts) == "Before.After."


@pytest.mark.parametrize("unit", ["<b>", "<div>", "<p><td>", "<li><div>"])
def test_unclosed_and_stray_tags_take_time_in_proportion(unit):
    start = time.monotonic()
    main_text.Page(unit * 50_000 + "</i>" * 50_000 + "<hr>" * 50_000 + "text")
    assert time.monotonic() - start < 20


def test_one_malformed_page_does_not_stop_the_others(spark):
    rows = [(k, "u", f"<nav>x</nav><article><p>Text {k}.</article>" + ("<![ endif]>" if k == 3 else "")) for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("_id", F.lit(1))
    got = main_text.extract(pages, main_text.train(pages)).orderBy("page_id").collect()
    assert [r.text for r in got] == [f"Text {k}." for k in range(6)]
