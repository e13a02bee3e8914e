"""Wavelet files against plain arrays and the tokenizer itself."""

import io
import os
import random
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer

from bankpulse.llm import wavelet_shards
from bankpulse.llm.wavelet_shards import ByteLevelIds, WaveletShard, read_shards, write_shard, write_shards


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("length, top", [(0, 1), (1, 2), (5, 7), (70_000, 50_000), (65_536, 3), (131_072, 100_000)])
def test_answers_equal_those_of_an_array(length, top):
    rng = np.random.default_rng(length)
    ids = np.minimum(rng.zipf(1.3, length), top).astype("<u4")
    file = io.BytesIO()
    write_shard(file, ids, np.array([length]), [None], 17)
    file.seek(0)
    shard = WaveletShard(file)
    assert (shard.ids() == ids).all() and shard.doc_ids.isna()[0] and shard.ends.tolist() == [length]
    some = rng.integers(0, length, 50) if length else np.array([], int)
    assert (shard.access(some) == ids[some]).all()
    start, end = length // 3, length - length // 5
    for token in {0, 1, 2, top, top + 1, 1 << 20}:
        assert shard.count(token) == (ids == token).sum()
        assert shard.count(token, start, end) == (ids[start:end] == token).sum()
        assert shard.locate(token, start, end).tolist() == (start + np.flatnonzero(ids[start:end] == token)).tolist()


def test_common_ids_take_little_room():
    file = io.BytesIO()
    write_shard(file, np.tile(np.array([5, 5, 5, 9], "<u4"), 100_000), np.array([400_000]), [1], 16)
    assert len(file.getvalue()) < 400_000 / 8


def test_words_give_the_tokenizers_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(wavelet_shards, "LETTERS_KEPT", 2000)
    rng = random.Random(3)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\n\n", " ", "\x1c", "it's", "'s", "don't", "3.14", "word", "Wort,", "été", "中文",
             "<|endoftext|>", "<|endof", "text|>", "\U0001f600", "a", "_", "(b)", "Ġx"]
    texts = ["", " ", "  ", "a  ", " a", "a\n \nb"] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for text, ids in zip(texts, ByteLevelIds(tokenizer_file).texts(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_repeated_words_are_encoded_once(tokenizer_file, monkeypatch):
    tokenizer = Mock(wraps=Tokenizer.from_file(tokenizer_file))
    monkeypatch.setattr(wavelet_shards, "Tokenizer", Mock(from_file=Mock(return_value=tokenizer)))
    encoder = ByteLevelIds(tokenizer_file)
    tokenizer.reset_mock()
    assert len(list(encoder.texts(["Word, another word.\nWord don't"] * 300 + [""]))) == 301
    encoded = [str(call.args[0]) for call in tokenizer.method_calls]
    assert encoded and len(encoded) == len(set(encoded))


@pytest.mark.parametrize("limits", [{}, {"task_bytes": 5000, "shard_ids": 40}])
def test_documents_come_back_in_order(odd_documents, tokenizer_file, tmp_path, limits):
    shards = write_shards(odd_documents, str(tmp_path), tokenizer_file, 2, **limits)
    rows = sorted(read_shards(shards).collect(), key=lambda r: r.start)
    tokenizer, expected = Tokenizer.from_file(tokenizer_file), {}
    for r in odd_documents.collect():
        expected.setdefault(r.doc_id, []).append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2])
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6]
    at = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids in expected[r.doc_id]
        at += len(ids)


def test_no_documents(odd_documents, tokenizer_file, tmp_path):
    assert read_shards(write_shards(odd_documents.limit(0), str(tmp_path), tokenizer_file, 2)).count() == 0
