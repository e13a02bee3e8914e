"""The corpus pipeline from end to end, and its removal steps on rows with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline
from bankpulse.llm.passage_chains import without_repeats
from bankpulse.llm.simhash_index import without_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(n: int, words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def test_one_of_equal_rows_stays_whatever_their_ids(table):
    a, b, c = _texts(3, 80, 1)
    rows = [(i, t, "en", "s", len(t)) for i, t in [(1, a), (1, a), (None, a), (None, a), (2, a), (1, b), (None, c)]]
    kept = without_near_duplicates(table(rows, SCHEMA))
    assert kept.columns == table(rows, SCHEMA).columns
    assert sorted(r.text for r in kept.collect()) == sorted([a, b, c])


def test_passages_are_cut_from_the_row_that_repeats_them(table):
    shared, *own = _texts(4, 70, 2)
    rows = [(1, f"{own[0]} {shared} x", "en", "s", 0), (7, "short", "en", "s", 0), (7, f"{own[1]} {shared} y", "en", "s", 0), (None, f"{shared} {own[2]}", "en", "s", 0),
            (8, None, "en", "s", None), (8, "", "en", "s", 0)]
    left = [r.text for r in without_repeats(table(rows, SCHEMA).coalesce(1)).collect()]
    assert sorted(left, key=str) == sorted([f"{own[0]} {shared} x", "short", f"{own[1]} y", f" {own[2]}", None, ""], key=str)


def test_whole_pipeline(spark, table, tmp_path):
    good, poor = _texts(60, 60, 3), [" ".join(["buy", "now", "###"] * 20) + f" {i}" for i in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(good + poor)] + [(500 + i, good[0], "en", "s1", 0) for i in range(5)]
    table(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in pieces.collect()}
    assert kept and not kept & set(range(60, 120))  # poor texts are gone
    assert len(kept & {0, *range(500, 505)}) <= 1   # one of the copies at most
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
