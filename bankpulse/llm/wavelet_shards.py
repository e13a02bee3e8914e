"""Token ids of documents in files of compressed wavelet matrices, which can be searched without being decoded."""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage, shared_dir
from .web_archive import open_file

HEAD = struct.Struct("<8sQQII")  # mark, ids, documents, bit planes, bits per block
MARK = b"WAVELET1"
BLOCK = 1 << 16       # bits of a plane that are compressed together
MOST_TASKS = 50_000   # more tasks than this would burden Spark's driver; each then writes several files
SPACE_BETWEEN = re.compile(r" (?!\S)(?<=\s )")
# letters, digits, marks but apostrophes, and single line ends: the split pattern never joins or cuts these
COVERED = r"A-Za-zÀ-ÖØ-öø-ſ0-9!-&(-/:-@\[-`{-~\n"
WHOLE_PART = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ſ]++|[0-9]++|[!-&(-/:-@\[-`{-~]++)|\n")
# words have a zero character between them; one with other characters is a single piece from the part before these on
PIECES = re.compile(rf"\0|(?:{WHOLE_PART.pattern})(?![^\0{COVERED}])(?<!\n(?=\n))|[^\0]+")
LETTERS_KEPT = 6_000_000  # about 90 MB of a worker's memory
LETTERS_AT_ONCE = 4_000_000  # of texts whose words are told apart together


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of values, one after another."""
    shifts = starts - np.cumsum(lengths) + lengths
    return values[np.repeat(shifts, lengths) + np.arange(lengths.sum())]


class ByteLevelIds:
    """Token ids of texts, put together from those of their words.

    For byte-level BPE tokenizers whose split pattern joins a space to the word after it. Such a text can be cut
    before any space that has no white space on one of its sides, and the parts' ids stay the same. Arrow
    finds the different words of many texts, and only these are cut into pieces. Ids of pieces seen before are
    looked up; the table is emptied when full. Other texts, and those that contain an added token such as an
    end-of-text mark, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.whole = ["\0", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]
        self.bits = max(self.tokenizer.get_vocab().values()).bit_length()
        # the character that stands for each byte in the vocabulary, but zero stays to part the pieces
        hidden = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
        self.characters = np.arange(256, dtype="<u4")
        self.characters[hidden[1:]] = range(257, 256 + len(hidden))
        self.forget()

    def forget(self) -> None:
        self.known = {"\0": 0}  # pieces of words, with their space, by number
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, "int64")  # all pieces' ids, and where each piece's end
        self.letters = 0

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, pieces: list[str]) -> None:
        """Add new pieces to the table. Parts that the split pattern leaves whole go straight to the model."""
        ids, lengths = [], []
        shown = self.characters[np.frombuffer("\0".join(pieces).encode(), "u1")].tobytes().decode("utf-32-le").split("\0")
        for piece, characters, is_whole in zip(pieces, shown, map(WHOLE_PART.fullmatch, pieces)):
            if is_whole:
                found = [token.id for token in self.model.tokenize(characters)]
            else:
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids += found
            lengths.append(len(found))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.append(self.ends, len(self.ids) + np.cumsum(lengths, dtype="int64"))
        self.ids = np.append(self.ids, np.array(ids, "<u4"))
        self.letters += sum(map(len, pieces))

    def _join(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts that can be cut before each space."""
        cut = pc.split_pattern(pa.array([text.replace(" ", "\0 ") for text in texts], pa.large_string()), "\0")
        words = cut.flatten().dictionary_encode()
        different = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        pieces = PIECES.findall(pc.binary_join(different, pa.scalar("\0", pa.large_string()))[0].as_py())
        if self.letters > LETTERS_KEPT:
            self.forget()
        self._learn(list(set(pieces).difference(self.known)))
        numbers = np.fromiter(map(self.known.__getitem__, pieces), "int64", len(pieces))
        starts = np.append(0, self.ends)[numbers]
        lengths = self.ends[numbers] - starts
        word_ids = runs(self.ids, starts, lengths)
        ends = np.append(np.cumsum(lengths)[numbers == 0], len(word_ids))
        starts, numbers = np.append(0, ends[:-1]), words.indices.to_numpy()
        lengths = (ends - starts)[numbers]
        text_ends = np.append(0, np.cumsum(lengths))[cut.offsets.to_numpy()[1:-1]]
        return np.split(runs(word_ids, starts[numbers], lengths), text_ends)

    def texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        sizes = np.cumsum([len(text) for text in texts]) // LETTERS_AT_ONCE
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
            whole = {at for at in some.tolist() if SPACE_BETWEEN.search(texts[at]) or any(token in texts[at] for token in self.whole)}
            for at, ids in zip(some.tolist(), self._join(["" if at in whole else texts[at] for at in some.tolist()])):
                yield np.array(self._encode(texts[at]), "<u4") if at in whole else ids


def write_shard(file: BinaryIO, ids: np.ndarray, ends: np.ndarray, doc_ids: list[int | None], bits: int) -> None:
    """Write ids as a wavelet matrix, with the documents' ends and ids.

    Plane by plane, from the highest bit down, the ids' bits are stored and the ids sorted stably by that bit.
    Each plane is cut into blocks that are compressed by themselves; a directory holds the set bits
    before each block and the blocks' places.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    zeros, before, data = [], [], []
    ids = ids.astype("<u2" if bits <= 16 else "<u4")
    for shift in reversed(range(bits)):
        low, high, seen = [], [], 0
        for start in range(0, len(ids) + 1, BLOCK):
            part = ids[start:start + BLOCK]
            ones = (part >> shift & 1).astype(bool)
            data.append(compress(np.packbits(ones).tobytes()))
            before.append(seen)
            low.append(part[np.flatnonzero(~ones)])
            high.append(part[np.flatnonzero(ones)])
            seen += len(high[-1])
        zeros.append(len(ids) - seen)
        ids = np.concatenate(low + high)
    known = np.array([i is not None for i in doc_ids], "u1")
    file.write(HEAD.pack(MARK, len(ids), len(ends), bits, BLOCK))
    for part in (np.array(zeros, "<u8"), np.array(before, "<u8"), np.cumsum([len(x) for x in data]).astype("<u8"), ends.astype("<u8"),
                 np.array([i or 0 for i in doc_ids], "<i8"), known):
        file.write(part.tobytes())
    for part in data:
        file.write(part)


class WaveletShard:
    """One file of token ids: access by position, counts and places of an id, and all ids in order.

    Only the directory is read at first, then the blocks that an answer needs.
    """

    def __init__(self, file: BinaryIO):
        self.file = file
        mark, self.length, documents, self.bits, self.block = HEAD.unpack(file.read(HEAD.size))
        if mark != MARK:
            raise ValueError("not a file of token ids")
        read = lambda kind, n: np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind)
        blocks = self.length // self.block + 1
        self.zeros = read("<u8", self.bits).astype("int64")
        self.before = read("<u8", self.bits * blocks).reshape(self.bits, blocks).astype("int64")
        self.data_ends = np.append(0, read("<u8", self.bits * blocks).astype("int64"))
        self.ends = read("<u8", documents).astype("int64")
        doc_ids, known = read("<i8", documents), read("u1", documents)
        self.doc_ids = pd.array(doc_ids, "Int64")
        self.doc_ids[known == 0] = pd.NA
        self.data_start = file.tell()
        self._ones_in = functools.lru_cache(maxsize=256)(self._read_ones)

    def _blocks(self, plane: int) -> Iterator[np.ndarray]:
        """All bits of a plane, block by block."""
        blocks, unpack = self.before.shape[1], zstandard.ZstdDecompressor().decompress
        places = self.data_ends[plane * blocks:(plane + 1) * blocks + 1].tolist()
        self.file.seek(self.data_start + places[0])
        for number, (start, end) in enumerate(zip(places, places[1:])):
            packed = np.frombuffer(unpack(self.file.read(end - start)), "u1")
            yield np.unpackbits(packed, count=min(self.block, self.length - number * self.block)).astype(bool)

    def _read_ones(self, plane: int, block: int) -> np.ndarray:
        """Set bits of a block before each of its positions."""
        start, end = self.data_ends[plane * self.before.shape[1] + block:][:2].tolist()
        self.file.seek(self.data_start + start)
        bits = np.unpackbits(np.frombuffer(zstandard.decompress(self.file.read(end - start)), "u1"))
        return np.append(0, np.cumsum(bits, dtype="uint32")).astype("uint32")

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each position (rank)."""
        found, blocks = np.empty(len(at), "int64"), at // self.block
        for block in np.unique(blocks).tolist():
            here = blocks == block
            found[here] = self.before[plane, block] + self._ones_in(plane, block)[at[here] % self.block]
        return found

    def _place(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Position of the nth bit of a kind in a plane (select)."""
        before = self.before[plane] if bit else np.arange(self.before.shape[1]) * self.block - self.before[plane]
        found, blocks = np.empty(len(nth), "int64"), np.searchsorted(before, nth, "right") - 1
        for block in np.unique(blocks).tolist():
            here = blocks == block
            places = np.flatnonzero(np.diff(self._ones_in(plane, block)) == bit)
            found[here] = block * self.block + places[nth[here] - before[block]]
        return found

    def _down(self, plane: int, bit: int | np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = self._ones(plane, at)
        return np.where(bit, self.zeros[plane] + ones, at - ones)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Ids at the given positions."""
        at, ids = np.asarray(positions, "int64"), np.zeros(len(positions), "int64")
        for plane in range(self.bits):
            bit = self._ones(plane, at + 1) - self._ones(plane, at)
            at, ids = self._down(plane, bit, at), 2 * ids + bit
        return ids

    def _range(self, token: int, start: int, end: int | None) -> np.ndarray:
        """Where the occurrences of an id between two positions stand after the last sort."""
        at = np.array([start, self.length if end is None else end])
        if token >> self.bits:
            return at * 0
        for plane in range(self.bits):
            at = self._down(plane, token >> (self.bits - 1 - plane) & 1, at)
        return at

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id between two positions."""
        first, last = self._range(token, start, end).tolist()
        return last - first

    def locate(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Positions of an id between two positions, in order."""
        at = np.arange(*self._range(token, start, end).tolist())
        for plane in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - plane) & 1
            at = self._place(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order: the sorts are undone from the lowest bit up."""
        ids = np.zeros(self.length, "<u4")
        for plane in reversed(range(self.bits)):
            parts, low, high = [], 0, self.zeros[plane]
            for ones in self._blocks(plane):
                part, set_bits = np.empty(len(ones), "<u4"), np.flatnonzero(ones)
                part[np.flatnonzero(~ones)] = ids[low:(low := low + len(ones) - len(set_bits))]
                part[set_bits] = ids[high:(high := high + len(set_bits))] | 1 << (self.bits - 1 - plane)
                parts.append(part)
            ids = np.concatenate(parts)
        return ids


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, task_bytes: int = 32 << 20,
                 shard_ids: int = 1 << 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and write the ids in order of ``doc_id`` under ``folder``.

    Returns the files as ``task, part, path, n_ids``; ordered by task and part they hold all documents in order.
    A NULL or empty text is one end id. NULL doc_ids come first; repeated ids stand side by side, and a
    doc_id that many rows share is dealt to several tasks. Files of failed attempts aren't listed. Other
    columns are not read; an empty table gives no file.

    A task encodes about ``task_bytes`` of text and closes a file at ``shard_ids`` ids, so its memory holds that
    many ids and one document, however much text it gets.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(min(1 + size // task_bytes, MOST_TASKS))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = ByteLevelIds(tokenizer_file), np.array([end_id], "<u4")
        bits = max(encoder.bits, int(end_id).bit_length())
        ids, doc_ids, held, part, task = [], [], 0, 0, None

        def close() -> pd.DataFrame:
            path = f"{folder}/{task:05}-{part:05}-{uuid.uuid4().hex[:8]}.wavelet"
            with open_file(path, write=True) as file:
                write_shard(file, np.concatenate(ids), np.cumsum([len(x) for x in ids]), doc_ids, bits)
            return pd.DataFrame({"task": [task], "part": [part], "path": [path], "n_ids": [held]})

        for batch in batches:
            for task, doc_id, found in zip(batch["task"].tolist(), batch["doc_id"], encoder.texts(batch["text"].tolist())):
                ids.append(np.append(found, end))
                doc_ids.append(None if doc_id is None else int(doc_id))
                held += len(found) + 1
                if held >= shard_ids:
                    yield close()
                    ids, doc_ids, held, part = [], [], 0, part + 1
        if ids:
            yield close()

    ordered = (texts.withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange(tasks, "doc_id", F.xxhash64("text"), "row").sortWithinPartitions("doc_id", F.xxhash64("text"), "row")
               .select(F.spark_partition_id().alias("task"), F.col("doc_id").cast("string"), "text"))
    return cut_lineage(ordered.mapInPandas(write, "task int, part int, path string, n_ids long"))


def read_shards(shards: DataFrame) -> DataFrame:
    """Read the documents back: ``doc_id, start, ids``, the ids as little-endian unsigned 32-bit integers.

    ``start`` is the number of ids before the document over all files.
    """
    tasks = shards.groupBy("task").agg(F.sum("n_ids").alias("n"))  # at most MOST_TASKS rows
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier().orderBy("task")), F.lit(0)).alias("task_start"))
    within = F.coalesce(F.sum("n_ids").over(earlier("task").orderBy("part")), F.lit(0))
    places = cut_lineage(shards.withColumn("within", within).join(broadcast_if_small(tasks), "task")
                         .select("path", (F.col("task_start") + F.col("within")).alias("start")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for batch in batches for row in batch.itertuples(index=False)):
            with open_file(path) as file:
                shard = WaveletShard(file)
                ids, ends = shard.ids(), shard.ends.tolist()
            starts = [0, *ends[:-1]]
            for at in range(0, len(ends), 1000):
                some = slice(at, at + 1000)
                yield pd.DataFrame({"doc_id": shard.doc_ids[some], "start": [start + a for a in starts[some]],
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])]})

    files = int(min(max(places.count(), 1), MOST_TASKS))
    return places.repartition(files).mapInPandas(read, "doc_id long, start long, ids binary")


def wavelet_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids, by the tokenizer in the folder TOKENIZER_DIR, and sum up what the files hold."""
    shards = write_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), shared_dir(spark, "token-ids"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_shards(shards).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                      F.crc32("ids").alias("ids_crc32"))
