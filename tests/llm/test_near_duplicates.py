"""SimHash groups, near vectors and components against brute force over all pairs."""

import numpy as np
import xxhash

from bankpulse.llm.components import connected_components
from bankpulse.llm.simhash_index import fingerprint_links, fingerprint_of, near_duplicate_groups, without_near_duplicates
from bankpulse.llm.subspace_join import near_vectors

from .conftest import WORD, groups


def test_components_of_a_long_chain(table):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(table(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
    assert connected_components(table([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick\tBrown fox\n jumps over É the lazy dog"
    words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in WORD.findall(text)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text) % 2 ** 64 == expected
    assert fingerprint_of(None) == fingerprint_of(" \n") == 0
    assert fingerprint_of("Two words") % 2 ** 64 == xxhash.xxh64_intdigest(b"two words", 42)


def test_index_links_what_all_pairs_link(table):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    codes = {int(c) for c in centres} | {0, 2 ** 64 - 1}
    for c in centres:
        for _ in range(30):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            codes.add(int(c) ^ sum(1 << int(b) for b in flips))
    codes = sorted(codes)
    pairs = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    expected = groups(range(len(codes)), pairs)
    signed = [(i, c - 2 ** 64 if c >> 63 else c) for i, c in enumerate(codes)]
    for node_limit in (20_000, 3):  # the second factors every shared pattern again
        links = fingerprint_links(table(signed, "id long, fingerprint long"), 2, node_limit)
        assert groups(range(len(codes)), [(r.a, r.b) for r in links.collect()]) == expected


def test_odd_documents_have_groups(odd_documents):
    found = near_duplicate_groups(odd_documents)
    rows = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in found.collect())
    assert len(rows) == 8
    assert {r[0]: r[2] for r in rows} == {0: 6, 1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6}
    assert all(r[1] == "0" * 16 for r in rows if r[0] in (2, 3, 4))
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 2, 5}  # row 6 has the same text as the one without an id


def test_near_vectors_equal_all_pairs(table):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 40))
    vectors = [centres[i % 12] + rng.standard_normal(40) * rng.choice([0.05, 0.3, 0.5]) for i in range(300)]
    vectors[17] = vectors[5].copy()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    # vectors without a direction, and one of another length
    rows += [(900, None, 1), (901, [0.0] * 40, 1), (902, [float("nan")] * 40, 1), (903, [None] + [1.0] * 39, 1), (904, [1.0, 2.0], 1), (905, [], 1)]
    found = {r.vec_id: r for r in near_vectors(table(rows, "vec_id long, embedding array<double>, links int")).collect()}
    assert len(found) == 306
    expected = groups(range(300), np.argwhere(near).tolist())
    for i in range(300):
        assert found[i].n_links == near[i].sum()
        assert found[i].component_id == expected[i]
        assert found[i].kept == (expected[i] == i)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 906))
    assert near_vectors(table([], "vec_id long, embedding array<float>")).count() == 0
