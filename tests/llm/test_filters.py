"""Line-frequency rules, the quality classifier and licence scans on small rows."""

import collections
import random

import pytest

from bankpulse.llm.license_scan import NOTICES, scan_licenses
from bankpulse.llm.line_frequency import line_frequency_verdicts
from bankpulse.llm.quality_classifier import good_documents, quality_scores

from .conftest import WORD


def counts(text):
    text = text or ""
    words, seen, repeats, covered = WORD.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeats, len(covered)


def test_counts_equal_a_plain_count(table):
    rng = random.Random(3)
    texts = [None, "", " \x0b\n", "a # b * c\na # b * c\n\n \n\nd", "x " * 50, "é𝄞 ü\t\tß"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(5, 60))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["one two", "three", " "]) for _ in range(9)) for _ in range(10)]
    rows = line_frequency_verdicts(table([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_documents_made_of_frequent_lines_are_rejected(table):
    letters = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    own = lambda i, n: " ".join(letters(i) + letters(j) for j in range(n))
    menu = " ".join(f"menu{j}" for j in range(30))
    rows = [(i, f"{menu}\n{own(i, 200)}", "a") for i in range(30)]       # keep most of their text
    rows += [(100 + i, f"{menu.upper()}\n{own(i, 3)}", "a") for i in range(3)]  # little else than the menu
    rows += [(200, f"{menu}\n{own(5, 3)}", "b")]                          # another host, where it is rare
    rows += [(300 + i, own(77, 60), "a") for i in range(40)]              # copies alone make no line frequent
    found = {r.doc_id: r.kept for r in line_frequency_verdicts(table(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, kept in found.items() if not kept} == {100, 101, 102}


def test_odd_documents_have_verdicts(odd_documents):
    assert line_frequency_verdicts(odd_documents).count() == 8
    assert line_frequency_verdicts(odd_documents.limit(0)).count() == 0


@pytest.fixture
def marked(table):
    """Made-up texts: good ones are plain words, poor ones carry marks or repeat words."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        words = [f"{rng.choice('bdfgkl')}{rng.choice('aeiou')}{rng.choice('nrst')}" for _ in range(rng.randint(20, 60))]
        poor = i % 4 == 0
        if poor:
            words = [w + "%%%" for w in words] if i % 8 else [w for w in words for _ in range(6)]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(not poor)))
    return table(rows, "doc_id long, text string, score string"), table(labels + [(7, None), (None, 1)], "doc_id long, quality int")


def test_held_out_documents_are_classified(marked):
    docs, labels = marked
    rows = quality_scores(docs, labels).collect()
    held_out = [r for r in rows if r.held_out]
    assert 80 < len(held_out) < 160
    assert sum(r.predicted == (r.doc_id % 4 != 0) for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and 440 <= kept.count() <= 460


def test_scores_without_labels_or_texts(odd_documents, table):
    none = table([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(odd_documents, none).collect()} == {0.5}
    assert quality_scores(odd_documents, table([(1, 1), (6, 1)], "doc_id long, quality int")).count() == 8
    assert quality_scores(odd_documents.limit(0), none).count() == 0


def test_licence_places_and_labels(table):
    bsd = NOTICES["bsd"].replace("source and", "source, text and")  # a word more than published
    rows = [(1, "Released UNDER the MIT-License! Also under the mit license."), (2, "under the mit licence"), (3, "x CC-BY-NC 4.0"),
            (4, f"start {bsd} end"), (5, None), (6, ""), (7, "apache license, version 2.0 and cc by nc"), (8, "redistribution and use in source")]
    found = {r.doc_id: r for r in scan_licenses(table(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (10, 2, 1, 6, "mit")
    assert (found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert (found[3].first_word, found[3].base_labels) == (1, "cc-by-nc")
    assert (found[4].base_labels, found[4].labels) == ("", "bsd") and 0.7 <= found[4].score < 1
    assert found[5].n_words == found[6].n_words == 0
    assert found[7].base_labels == "apache-2,cc-by-nc" and found[7].n_base == 2
    assert found[8].labels == ""


def test_licence_scan_of_odd_documents(odd_documents):
    assert scan_licenses(odd_documents).count() == 8
    assert scan_licenses(odd_documents.limit(0)).count() == 0
