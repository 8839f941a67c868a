"""Corpus operators on small made-up texts, compared with brute force, exact round trips or known answers."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from ferrule.llm import chat, fingerprints, language, mixing, near, packing, pages, quality, repeats, search

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int, `key` int"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words; different seeds share no long passage."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, near_copy, passage = prose(1, 200), prose(1, 200), prose(2, 40)
    near_copy[100] = "changed"
    texts = [" ".join(base), " ".join(base), " ".join(near_copy), " ".join(prose(3, 50) + passage + prose(4, 50)),
             " ".join(passage + prose(5, 30)), "la " * 60, None, "", " \n ", "one two", " ".join(prose(6, 3000))]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_a_count_of_all_windows(docs):
    rows = docs.select("doc_id", "text").collect()
    windows = collections.Counter(tuple(words(r.text)[i:i + 35]) for r in rows for i in range(len(words(r.text)) - 34))
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    for doc_id, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[doc_id]["__n_words"], got[doc_id]["__n_removed"]) == (len(w), len(gone))
        assert words(got[doc_id]["text"]) == [x for i, x in enumerate(w) if i not in gone]


def test_near_duplicates(docs):
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert got == {i: 0 if i < 3 else i for i in range(11)}
    kept = near.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, *range(3, 11)]


def test_a_chain_of_small_edits_is_one_class(spark):
    chains = []
    for seed in range(20, 26):
        words = prose(seed, 200)
        for step in range(8):
            chains.append((len(chains), " ".join(words)))
            words = [f"new{step}" if i % 60 == 7 * step + 1 else w for i, w in enumerate(words)]
    got = {r.doc_id: r.class_id for r in near.near_duplicates(spark.createDataFrame(chains, "doc_id long, text string")).collect()}
    assert got == {i: i // 8 * 8 for i in range(len(chains))}


def test_no_pair_hides_behind_texts_of_the_same_template(spark, monkeypatch):
    rng, template = random.Random(5), prose(30, 300)

    def edited(text, n):
        for i in rng.sample(range(len(text)), n):
            text = [*text[:i], f"w{rng.random()}", *text[i + 1:]]
        return text

    texts = [edited(template, 4) for _ in range(60)]
    for _ in range(30):
        pair = edited(template, 2)
        texts += [edited(pair, 3), edited(pair, 3)]
    runs = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    classes = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                classes = [min(classes[i], classes[j]) if c in (classes[i], classes[j]) else c for c in classes]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for part in (near.PART, 20):
        monkeypatch.setattr(near, "PART", part)
        assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == dict(enumerate(classes))


def test_signature_agreement_estimates_similarity():
    import pyarrow as pa
    a = prose(7, 400)
    texts = pa.array([" ".join(a), " ".join(a[:300] + prose(8, 100))])
    raw = near.text_bytes(texts)
    s = near.dart_signatures(*near.weighted_runs(*raw))
    exact = near.similarities(texts[:1], texts[1:])[0]
    assert 0.55 < exact < 0.62 and abs((s[0] == s[1]).mean() - exact) < 0.15


def test_packing_fills_sequences_without_gaps(docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    got = packing.pack_documents(docs, capacity=64).toPandas()
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == [0, *np.cumsum(g.length)[:-1]] and g.length.sum() <= 64
    assert got.sequence_id.nunique() <= math.ceil(got.length.sum() / 64) + 1
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    cache = packing.TokenBytes(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("It's  12 o'clock\n\n é½ _x_ <|endoftext|> ", "<|endoftext|> <|endoftext|><|endoftext", "we'll\t\tsee...", ""):
        assert np.frombuffer(cache.of(text), "<u4").tolist() == encoder.encode(text, add_special_tokens=False).ids


def test_mixture_nears_targets_and_splits_exactly(docs):
    got = mixing.mixture_report(docs, shards=4)
    again = mixing.mixture_report(docs.repartition(3), shards=4)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
    assert got.where("taken > 3 * size").count() == 0 and got.count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.source_targets([10, 10, 100], [1, 2, 3]) == pytest.approx([22.5, 30, 67.5])
    parts = mixing.split_quotas(np.array([5, 0, 17]), 3, np.random.default_rng(1))
    assert np.sum(parts, axis=0).tolist() == [5, 0, 17] and [p.sum() for p in parts] == [7, 7, 8]


def test_mixture_of_many_sources(spark):
    docs = spark.range(600_000).selectExpr("id doc_id", "concat('host', id % 400) source", "'two words' text")
    got = mixing.mixture_report(docs).groupBy("target").agg({"taken": "sum", "doc_id": "count"}).collect()
    assert sum(r["count(doc_id)"] for r in got) == 600_000 and len(got) == 3
    for r in got:
        assert r["sum(taken)"] == pytest.approx(r.target * r["count(doc_id)"] / 1500, rel=0.01)


def test_chat_round_trip(spark):
    # turns made up to collide with the template
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> and <s>"), ("", "[INST"), ("odd\n\\role", "x</s>")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, None, None, None)]
    out = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert [t[:2] for t in chat.parse(out[1].formatted)] == turns
    assert [chat.unescape(out[1].formatted[a:b]) for a, b in out[1].loss_spans] == ["<\\s> and <s>"]
    assert [t[:2] for t in chat.parse(out[2].formatted)] == [("", "")]


def test_fingerprints(docs):
    got = {r.doc_id: r for r in fingerprints.with_fingerprints(docs.select("doc_id", "text"), {"text": "print"}).collect()}
    assert got[0]["print"] == got[1]["print"] and got[6]["print"] == got[7]["print"] == ""
    pairs = docs.sparkSession.createDataFrame([(got[0]["print"], got[2]["print"], got[3]["print"])], "a string, b string, c string")
    close, far = pairs.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c")).first()
    assert close > 0.85 and far < 0.1


def test_page_text(spark):
    page = ("<body><nav>menu</nav><div class='x'>Same</div><article><h1>A &amp; B</h1><p>one  <b>t</b>wo<br>three<p>four"
            "<div class='comments'>hi</div></article><script>if (a<b) {}</script><footer>end</footer>")
    rows = [(i, "http://h.example/a", page.replace("four", f"four{i}")) for i in range(5)] + [(9, None, None)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {**{i: f"A & B one two three four{i}" for i in range(5)}, 9: ""}


def test_notices_repeated_in_articles_are_removed(spark):
    rows = [(i, "http://h.example/a", f"<main><p>{' '.join(prose(i, 20))}</p><p>All rights reserved</p></main>") for i in range(9)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: " ".join(prose(i, 20)) for i in range(9)}


def test_copies_of_a_page_do_not_outweigh_its_site(spark):
    texts = [" ".join(prose(max(i - 400, 0), 20)) for i in range(410)]
    rows = [(i, "http://h.example/a", f"<body><p>Our shop</p><p>{text}</p>") for i, text in enumerate(texts)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(texts))


@pytest.mark.parametrize("attributes", [
    'class="overflow-hidden"', 'style="overflow:hidden"', 'aria-hidden="false"', 'class="content has-sidebar"',
    'class="article-header"', 'data-note="display:none"', "title='hidden'"])
def test_ordinary_markup_hides_no_text(attributes):
    for page in (f"<body {attributes}><p>text</p>", f"<body><div {attributes}><p>text</p></div>",
                 f"<main {attributes}><p>text</p></main>", f"<main><div {attributes}>text</div></main>"):
        assert [text for *_, text in pages.text_blocks(page)] == ["text"]


@pytest.mark.parametrize("attributes", [
    "hidden", 'hidden=""', 'style="color:red; display: none"', "aria-hidden=true", 'class="wide sidebar"', "id=comments"])
def test_hidden_and_declared_furniture_is_left_out(attributes):
    assert [text for *_, text in pages.text_blocks(f"<main><div {attributes}>gone</div><p>text</p></main>")] == ["text"]
    assert [text for *_, text in pages.text_blocks('<main><div class="header">text</div></main>')] == ["text"]


def test_notices_go_from_the_main_part_and_numbered_names_leave_the_path():
    assert [t for *_, t in pages.text_blocks("<main><div class=notice>gone</div><p>text</p></main>")] == ["text"]
    paths = {pages.text_blocks(f"<body class=postid-{i}><p>text</p></body>")[0] for i in range(2)}
    assert len(paths) == 1


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<p class=\"x", "<!", "<b \"'", "</x>", "<div></i>"])
def test_a_megabyte_of_broken_markup_is_read_in_seconds(piece):
    start = time.perf_counter()
    pages.text_blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 20


def test_search_matches_scoring_every_document(docs):
    got = search.top_documents(docs, docs.where("doc_id in (0, 5, 6)").selectExpr("doc_id query_id", "text"), k=2).collect()
    assert [(r.query_id, r["rank"], r.doc_id) for r in sorted(got)] == [(0, 1, 0), (0, 2, 1), (5, 1, 5)]


def test_search_over_shards_and_blocks_matches_full_scoring(spark, monkeypatch):
    rng, vocabulary = random.Random(8), prose(40, 300)
    texts = [" ".join(rng.choices(vocabulary[:rng.choice((20, 300))], k=rng.randint(1, 60))) for _ in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(search, "SHARD_BYTES", sum(map(len, texts)) // 3)
    counts = [collections.Counter(words(t)) for t in texts]
    found, mean = collections.Counter(w for c in counts for w in c), sum(c.total() for c in counts) / 900
    expected = set()
    for q in range(0, 900, 100):
        scores = [sum(math.log(1 + (900 - found[w] + 0.5) / (found[w] + 0.5)) * 2.2 * c[w] / (
            c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in counts[q] if w in c) for c in counts]
        best = sorted((-round(x, 9), i) for i, x in enumerate(scores) if x)[:10]
        expected |= {(q, rank + 1, i, -x) for rank, (x, i) in enumerate(best)}
    got = search.top_documents(docs, docs.where("doc_id % 100 = 0").selectExpr("doc_id query_id", "text")).collect()
    assert {(r.query_id, r["rank"], r.doc_id, round(r.score, 9)) for r in got} == expected


def test_search_scores_few_documents_in_full(monkeypatch):
    rng, common, rare = random.Random(9), prose(41, 60), prose(42, 3000)
    texts = pa.array([" ".join(rng.choices(common, k=60) + rng.choices(rare, k=20)) for _ in range(3000)])
    counted = search.term_counts(texts)
    index, scored = search.ShardIndex([counted], 80.0), []
    exact = search.ShardIndex.exact
    monkeypatch.setattr(search.ShardIndex, "exact", lambda self, docs, *rest: scored.append(len(docs)) or exact(self, docs, *rest))
    terms = counted[1][counted[0] == 7]
    weights = np.log(3000 / np.array([np.count_nonzero(counted[1] == t) for t in terms])) + 0.1
    rows, scores = index.top(terms, weights, 10)
    everything = exact(index, np.arange(3000), np.searchsorted(index.terms, terms), weights)
    assert sorted(scores)[-10:] == sorted(everything[1])[-10:] and rows[np.argmax(scores)] == 7
    assert sum(scored) < 60


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b = " ".join(prose(50, 80)), " ".join(prose(51, 80))
    docs = spark.createDataFrame([(1, a), (1, b), (2, a), (3, b), (1, a), (4, None), (4, "")], "doc_id long, text string")
    got = near.without_near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, a), (1, b), (4, None), (4, "")]))


def test_quality_and_language_learn_and_score(spark):
    good, bad = [(i, " ".join(prose(i, 60)), "aa") for i in range(200)], [(i, "WIN!! $$$ " * 20, "bb") for i in range(200, 400)]
    docs = spark.createDataFrame([*good, *bad, (400, None, None), (401, "12", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, quality int")
    scores = quality.quality_scores(docs, quality.fit_quality(docs, labels)).where("doc_id < 400 and held_out").collect()
    assert all(r.predicted == (r.doc_id < 200) for r in scores) and scores
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, language.fit_languages(docs)).collect()}
    assert found[400] == found[401] == "und"
    assert np.mean([found[i] == ("aa" if i < 200 else "bb") for i in range(400)]) > 0.98


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (repeats.without_repeats(none), near.near_duplicates(none), mixing.mixture_report(none),
                   search.top_documents(none, none.selectExpr("doc_id query_id", "text")),
                   language.predict_languages(none, language.fit_languages(none))):
        assert result.count() == 0
