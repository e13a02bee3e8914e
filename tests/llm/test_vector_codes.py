"""Vector codes against comparing every part with every entry."""

import numpy as np
import pytest

from bankpulse.llm.vector_codes import NearestEntry, vector_codes


@pytest.mark.parametrize("size, spread, dims", [(1, 9, 3), (5, 2, 1), (256, 3, 2), (256, 1000, 16), (300, 1 << 26, 4)])
def test_tree_finds_the_lowest_nearest_entry(size, spread, dims):
    rng = np.random.default_rng(size)
    entries, points = rng.integers(-spread, spread, (size, dims)), rng.integers(-spread, spread, (3000, dims))
    points[:size] = entries
    number, squared = NearestEntry(entries).find(points)
    apart = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
    assert (number == apart.argmin(axis=1)).all() and (squared == apart.min(axis=1)).all()


def plain_codes(rows: dict, parts: int, entries: int, rounds: int):
    ids = sorted(rows)
    whole = np.array([[int(np.floor(1024 * float(x))) for x in rows[i]] for i in ids]).reshape(len(ids), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for at in range(rounds + 1):
        apart = ((whole.transpose(1, 0, 2)[:, :, None, :] - books[:, None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part in range(parts if at < rounds else 0):
            for entry in set(nearest[part].tolist()):
                books[part, entry] = whole[nearest[part] == entry, part].sum(axis=0) // (nearest[part] == entry).sum()
    return {i: ("".join(f"{x:02x}" for x in nearest[:, at]), int(apart[:, at].min(axis=1).sum())) for at, i in enumerate(ids)}, books


def test_codes_equal_those_of_plain_rounds(table):
    rng = np.random.default_rng(4)
    rows = {int(i): rng.normal(0, 0.2, 8).astype("float32").tolist() for i in rng.permutation(400)}
    rows |= {1000 + i: rows[i] for i in range(20)}
    data = table([(i, v, i % 3) for i, v in rows.items()], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes(data.repartition(3), entries=20)
    expected, plain_books = plain_codes(rows, 4, 20, 4)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert (books == plain_books).all()


def test_odd_vectors(table):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0, 4.0], "a", 0), (1, [1.0, 2.0, 3.0, 4.0], "a", 0), (2, None, "a", 0), (3, [], None, 0), (4, [1.0, None, 0.0, 0.0], None, 0),
            (5, [1.0, nan, 0.0, 0.0], None, 0), (6, [inf, 0.0, 0.0, 0.0], None, 0), (7, [0.0] * 4, None, 0), (8, [0.0] * 8, None, 0),
            (None, [1.0, 2.0, 3.0, 5.0], "b", 0), (9, [1e300, 0.0, 0.0, 0.0], None, 0), (10, [1.0, 2.0, 3.0], None, 0), (11, [-0.0001, 0.0, 0.0, 0.0], None, 0)]
    data = table(rows, "vec_id long, embedding array<double>, label string, code int")
    codes, books = vector_codes(data, rounds=0)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [
        (0, "00000000", 1024 ** 2), (1, "00000000", 0), (1, "00000000", 0), (7, "01010101", 0), (11, "02010101", 0)]
    assert books.shape == (4, 3, 1)
    codes, books = vector_codes(data.limit(0))
    assert codes.count() == 0 and books.size == 0
