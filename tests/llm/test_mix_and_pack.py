"""Source mixing against a plain water level, packing against the tokenizer itself."""

import collections
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bankpulse.llm.slack_packing import fullest_bins, pack_documents
from bankpulse.llm.source_mix import mix_amounts, mixed_documents


@pytest.fixture
def sources(table):
    rows = [(1000 * s + i, "w " * (1 + (7 * i + s) % 50), f"s{s}" if s else None) for s in range(6) for i in range(3 + 25 * s)]
    return table(rows, "doc_id long, text string, source string")


def test_targets_and_amounts(sources):
    rows = mix_amounts(sources).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    names = {r.doc_id: r.source for r in sources.collect()}
    for r in rows:
        source = names[r.doc_id]
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(weights[s] * level, 2 * size[s]) for s in order) < 1.5 * sum(size.values()) else (low, level)
    for s in order:
        assert target[s] == pytest.approx(min(weights[s] * low, 2 * size[s]))
        assert abs(taken[s] - target[s]) <= 1
    assert sorted(rows) == sorted(mix_amounts(sources.repartition(5)).collect())


def test_mixed_texts_have_the_amounts(sources):
    amounts = {r.doc_id: r.taken for r in mix_amounts(sources).collect()}
    words = collections.Counter()
    mixed = mixed_documents(sources)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert mixed.columns == sources.columns
    assert words == {i: n for i, n in amounts.items() if n}


def test_mix_of_odd_documents(odd_documents):
    rows = mix_amounts(odd_documents).collect()
    assert len(rows) == 8 and all(r.taken == 0 for r in rows if r.doc_id in (2, 3, 4))
    assert mixed_documents(odd_documents).columns == odd_documents.columns
    assert mix_amounts(odd_documents.limit(0)).count() == 0


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(7)
    counts = dict(collections.Counter(rng.integers(1, 101, 5000).tolist()))
    left, bins = collections.Counter(counts), 0
    for times, used in fullest_bins(counts, 100):
        assert sum(length * n for length, n in used.items()) <= 100
        bins += times
        for length, n in used.items():
            left[length] -= times * n
    assert not any(left.values())
    assert bins <= sum(length * n for length, n in counts.items()) / 100 * 1.01 + 1
    assert fullest_bins({}, 100) == []


def test_pieces_hold_the_tokens_and_fill_sequences(table, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["Hello, World! it's me_, 3.14%", None, "", "ΑΣ. İx é́ 中文,ok", "a\x1cb c d", "Long text, " * 300, "don't (stop) a|b||c ½, x².",
             "one<|endoftext|>two <|startoftext|> three", "<|ENDOFTEXT|> <|endoftext|"]
    rows = pack_documents(table(list(enumerate(texts)), "doc_id long, text string"), path, capacity=256).collect()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.start == 256 * r.piece for r in pieces)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert {r.doc_id for r in pack_documents(odd_documents, path).collect()} == {None, 1, 2, 3, 4, 5, 6}
    assert pack_documents(odd_documents.limit(0), path).count() == 0
