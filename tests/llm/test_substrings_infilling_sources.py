"""Byte-exact repeats, infilling and source comparison on small made-up texts, against brute force and exact round trips."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from ferrule.llm import infill, sources, substrings

SCHEMA = "doc_id long, text string, lang string, source string, `row` string, listed int, term string, `rank` int"


def prose(seed: int, n: int) -> str:
    """Made-up words, some of them beyond ASCII."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéßЖ語A", k=rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 300), prose(2, 120)
    texts = [base, base, base[:700] + "x" + base[701:], prose(3, 40) + passage + prose(4, 50), passage[3:] + "\n" + prose(5, 9),
             "ab" * 900, "a" * 399, "a" * 401, "b" * 400, None, "", " \n ", "one <S> two", "語" * 700, prose(6, 4000), " x  y\t", "3 4"]
    rows = [(i, t, None if i == 3 else "en" if i % 3 else "fr", f"s{i % 4}" if i % 5 else None, "r", 1, "t", 2)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], rows[15], (None, "a text without an id", None, None, None, None, None, None)], SCHEMA)


def test_repeated_bytes_match_a_count_of_all_strings(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc_id, t in texts:
        gone = {j for i in range(len(t) - 399) if seen[t[i:i + 400]] > 1 for j in range(i, i + 400)}
        expected.append((doc_id, len(t), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(t) if j not in gone)))
    got = substrings.without_repeated_bytes(docs)
    assert got.columns == [*docs.columns, substrings.CUT]
    assert collections.Counter((r.doc_id, *r[substrings.CUT][:3], bytes(r[substrings.CUT].kept)) for r in got.collect()) == collections.Counter(
        expected)


def test_infilling_follows_its_draws_and_is_undone(docs):
    mixed = infill.with_infilling(docs, share=90)
    forms = collections.Counter()
    for r in mixed.collect():
        source = next(x.text or "" for x in docs.collect() if x.doc_id == r.doc_id)
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", source)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
        plan = r[infill.PLAN]
        form = "plain" if not source or "<S>" in source or draws[2] % 100 >= 90 else "spm" if draws[3] % 100 < 80 else "psm"
        forms[form] += 1
        assert (plan.n, plan.form) == (len(units), form)
        assert r.text == {"plain": source, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (plan.prefix_chars, plan.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
    assert len(forms) == 3
    key = lambda r: (r.doc_id is None, r.doc_id or 0)
    back = sorted(infill.without_infilling(mixed).drop(infill.PLAN).collect(), key=key)
    assert back == sorted(docs.fillna("", "text").collect(), key=key)


def test_source_divergence_matches_exact_sums(docs):
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    lower = {i: i + 32 for i in range(65, 91)}
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(lower))
        counts[r.lang or "", r.source or ""].update(terms)
        documents[r.lang or ""].update(set(terms))
    expected = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 3]

        def shares(uses):
            total = sum(uses[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (uses[t] + 1) // total for t in kept}

        uses = {source: c for (of, source), c in counts.items() if of == lang}
        p, q = {s: shares(c) for s, c in uses.items()}, shares(sum(uses.values(), collections.Counter()))
        for s in uses:
            lists = {"pair": [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o.encode()) for o in uses if o != s],
                     "term": [(-((p[s][t] - q[t])**2 // q[t]), t.encode()) for t in kept if uses[s][t] and p[s][t] > q[t]]}
            expected |= {(lang, s, part, item.decode(), -value, i + 1)
                         for part, rows in lists.items() for i, (value, item) in enumerate(sorted(rows)) if part == "pair" or i < 200}
    got = [tuple(r) for r in sources.source_divergence(docs).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_equal_pointers_share_a_run_whatever_their_length():
    words = [b"ab", b"abcdefgh", b"abcdefghi", b"ab", b"z" * 90, b"z" * 90 + b"a", b"z" * 90, b"abcdefgh"]
    lengths = np.array([len(w) for w in words])
    order, new = sources.sorted_runs(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert [words[i] for i in order] == sorted(words)
    assert new.tolist() == [i == 0 or w != sorted(words)[i - 1] for i, w in enumerate(sorted(words))]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (substrings.without_repeated_bytes(none), infill.without_infilling(infill.with_infilling(none)),
                   sources.source_divergence(none)):
        assert result.isEmpty()
