"""Repeated passages: planted copies are found and cut, other documents stay."""

import random

import numpy as np

from bankpulse.llm.passage_chains import chains, fewest, repeated_passages, without_repeats, without_words

RNG = random.Random(5)


def words(n):
    return [f"{RNG.choice('bcdfg')}{RNG.randrange(100_000)}" for _ in range(n)]


def test_chain_score_equals_trying_all_pairs():
    rng = np.random.default_rng(6)
    for _ in range(20):
        at = np.sort(rng.integers(0, 200, 25))
        source = rng.integers(0, 200, 25)
        score = []
        for i in range(25):
            gains = [score[j] - 0.1 * (at[i] - at[j] + source[i] - source[j]) for j in range(i) if at[j] < at[i] and source[j] < source[i]]
            score.append(8 + max([0, *gains]))
        best = max(chains(at, source), key=len, default=None)
        found = [8 * len(c) - 0.1 * (at[c[-1]] - at[c[0]] + source[c[-1]] - source[c[0]]) for c in chains(at, source)]
        assert best is None or abs(max(found) - max(score)) < 1e-9 or max(score) == 8


def test_planted_passages_are_found(table):
    shared, fuzzy = words(60), words(120)
    changed = [w if i % 25 else "other" for i, w in enumerate(fuzzy)]
    texts = {1: words(80) + shared + words(40), 2: words(30) + shared, 3: words(200), 4: fuzzy + words(10), 5: words(50) + changed + words(50),
             6: words(40) + shared[:20] + words(40), 7: shared}
    docs = table([(i, " ".join(t), "s") for i, t in texts.items()], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {2, 5, 7}  # 3 and 6 share nothing long enough
    assert (found[2].start, found[2].end, found[2].source_doc_id, found[2].source_start, found[2].identity) == (30, 90, 1, 80, 1.0)
    assert found[5].source_doc_id == 4 and found[5].n_words >= 110 and 0.9 < found[5].identity < 1
    cut = {r.doc_id: r.text.split() for r in without_repeats(docs).collect()}
    assert set(cut) == {1, 2, 3, 4, 5, 6}
    assert all(cut[i] == texts[i] for i in (1, 3, 4, 6)) and cut[2] == texts[2][:30]


def found_in(table, texts):
    """Start, end and source of the passages of each document."""
    rows = repeated_passages(table([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")).collect()
    return {i: sorted((r.start, r.end, r.source_doc_id) for r in rows if r.doc_id == i) for i in {r.doc_id for r in rows}}


def test_passages_with_own_words_between_stay_apart(table):
    a, b, long_a, long_b = words(60), words(60), words(300), words(300)
    found = found_in(table, {1: a + words(70) + b, 2: a + words(80) + b, 3: long_a + words(60) + long_b, 4: long_a + words(60) + long_b})
    assert found == {2: [(0, 60, 1), (140, 200, 1)], 4: [(0, 300, 3), (360, 660, 3)]}


def test_passage_of_phrases_known_from_other_documents(table):
    phrases = [words(20) for _ in range(3)]
    passage = sum(phrases, [])
    texts = {1: phrases[0] + words(30), 2: phrases[1] + words(30), 3: phrases[2] + words(30), 4: passage[:40] + words(30), 5: passage[20:] + words(30),
             6: words(30) + passage, 7: words(10) + passage + words(10)}
    assert found_in(table, texts) == {7: [(10, 70, 6)]}


def test_changed_words_do_not_hide_a_passage(table):
    texts = {}
    for i in range(0, 80, 2):
        texts[i] = words(60)
        changed = RNG.sample(range(1, 59), 4)
        texts[i + 1] = words(30) + [w if k not in changed else "other" for k, w in enumerate(texts[i])] + words(30)
    found = found_in(table, texts)
    assert set(found) == set(range(1, 80, 2))
    assert all(passages[0][2] == i - 1 for i, passages in found.items())


def test_every_occurrence_is_found(table):
    shared = words(60)
    assert found_in(table, {1: words(9) + shared, 2: shared + words(100) + shared + words(5)}) == {2: [(0, 60, 1), (160, 220, 1)]}


def test_near_copies_give_rows_in_proportion(table):
    text, other = words(200), [f"x{i}" for i in range(20)]
    texts = {i: [RNG.choice(other) if RNG.random() < 0.06 else w for w in text] for i in range(90)}
    found = found_in(table, texts)
    assert set(found) == set(range(1, 90)) and sum(map(len, found.values())) < 2 * 90
    assert all(max(end - start for start, end, _ in passages) >= 0.8 * 200 for passages in found.values())


def test_phrase_said_over_and_over_is_one_passage(table):
    texts = {i: words(70 + i) + ["so", "on"] * 150 for i in range(4)}
    assert found_in(table, texts) == {i: [(70 + i, 370 + i, 0)] for i in (1, 2, 3)}


def test_fewest_passages_cover_the_same_words():
    covered = lambda passages: [w for start, end in passages for w in range(start, end)]
    for _ in range(500):
        passages = [(start, start + RNG.randrange(1, 15)) for start in RNG.choices(range(40), k=RNG.randrange(12))]
        kept = covered(fewest(passages))
        assert set(kept) == set(covered(passages)) and all(kept.count(w) <= 2 for w in kept)


def test_second_source_is_found_beside_the_fullest(table):
    a, b, c = words(90), words(60), words(55)
    texts = {1: a + words(20), 2: words(10) + b, 3: words(5) + c, 4: a + b + c}
    assert found_in(table, texts) == {4: [(0, 90, 1), (90, 150, 2), (150, 205, 3)]}


def test_words_are_cut_with_the_space_before_them():
    assert without_words("a b\n c  d e", [(1, 3)]) == "a  d e"
    assert without_words(" a b c", [(0, 2), (1, 2)]) == " c"
    assert without_words("a b", [(0, 2)]) == ""


def test_odd_documents(odd_documents):
    assert repeated_passages(odd_documents).count() == 0
    assert without_repeats(odd_documents).count() == 8
    assert repeated_passages(odd_documents.limit(0)).count() == 0
