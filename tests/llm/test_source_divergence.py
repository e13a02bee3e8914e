"""Distances between sources against sums over every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bankpulse.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs: int) -> set:
    words, found_in = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    result = set()
    for lang in found_in:
        kept = [t for t, n in found_in[lang].items() if n >= min_docs]
        groups = {s: {t: c[t] for t in kept} for (l, s), c in words.items() if l == lang}
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, whole = {s: share(c) for s, c in groups.items()}, share({t: sum(c[t] for c in groups.values()) for t in kept})
        price = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = sorted((-sum(price(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            terms = sorted((-price(p[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t])[:10]
            for part, items in (("pair", pairs), ("term", terms)):
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.fixture
def documents():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "abÄé" for b in ["x", "y", "中", ""] for c in "stuvw"]
    rows = []
    for at in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "ä", "Z", None, "c"])
        words = rng.choices(vocabulary, weights=[1 + (i * 7 + len(source or "")) % 13 for i in range(len(vocabulary))], k=rng.randrange(40))
        rows.append((at, " ".join(w.upper() if rng.random() < 0.1 else w for w in words) + rng.choice([".", "1x", ""]), lang, source))
    return rows + [(1000, None, "fr", "a"), (1001, "one", "fr", "b"), (1002, "", "en", "silent"), (1003, "alone", "it", "a")]


@pytest.mark.parametrize("chunk_terms, block_groups", [(4096, 64), (16, 2)])
def test_equals_plain_sums(table, documents, monkeypatch, chunk_terms, block_groups):
    monkeypatch.setattr(sd, "CHUNK_TERMS", chunk_terms)
    monkeypatch.setattr(sd, "BLOCK_GROUPS", block_groups)
    docs = table(documents, "doc_id long, text string, lang string, source string")
    assert {tuple(r) for r in sd.source_divergence(docs.repartition(3)).collect()} == plain_divergence(documents, 10)


def test_odd_documents(odd_documents):
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in odd_documents.collect()]
    assert {tuple(r) for r in sd.source_divergence(odd_documents, min_docs=1).collect()} == plain_divergence(rows, 1)
    assert sd.source_divergence(odd_documents.limit(0)).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.tile([1, 2, 3, 4], (3, 64))
    counts[2, 0] = 9
    trees = sd.SharedTrees(counts)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert all(len(left) <= 3 for left, _ in trees.levels)
    pair, a, b, times = trees.meetings(0, np.array([1, 2]))
    assert sorted(zip(pair.tolist(), trees.values[a].tolist(), trees.values[b].tolist(), times.tolist())) == [
        (0, 1, 1, 64), (0, 2, 2, 64), (0, 3, 3, 64), (0, 4, 4, 64), (1, 1, 1, 63), (1, 1, 9, 1), (1, 2, 2, 64), (1, 3, 3, 64), (1, 4, 4, 64)]


def test_shares_of_huge_counts():
    assert sd.shares(np.array([10 ** 15]), 3 * 10 ** 15, 1000).tolist() == [1 + 10 ** 9 * (10 ** 15 + 2) // (3 * 10 ** 15 + 2000)]
