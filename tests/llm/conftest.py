"""Shared helpers of the tests of the training-data operators."""

from __future__ import annotations

import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def table(spark):
    """Makes a DataFrame of tuples with a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture
def odd_documents(table):
    """Nulls, an empty text, ties, a repeated row, and columns whose names clash with the operators' own."""
    rows = [(1, "alpha beta gamma delta " * 8, "en", "web", 1, "x", 5), (2, None, None, None, None, None, None), (3, "", "en", "web", 0, "y", 1),
            (4, " \n\t ", "en", None, 4, "y", 1), (1, "alpha beta gamma delta " * 8, "en", "web", 1, "x", 5), (None, "one two three", "en", "a", 13, "z", 2),
            (5, "word " * 6000, "en", "a", 30000, "z", 2), (6, "one two three", "fr", "a", 13, "z", 2)]
    return table(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, size int")


def root(parents: dict, x):
    while parents[x] != x:
        x = parents[x]
    return x


def groups(ids, pairs) -> dict:
    """Smallest id that each id reaches over the pairs."""
    parents = {i: i for i in ids}
    for a, b in pairs:
        a, b = root(parents, a), root(parents, b)
        parents[max(a, b)] = min(a, b)
    return {i: root(parents, i) for i in ids}
