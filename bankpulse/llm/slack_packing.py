"""Pack tokenised documents into sequences of a fixed length, filling each as full as it can be."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage
from .worker_memory import give_back

MARK_AFTER_LETTER = re.compile(r"[.,!?%*#$&;:|](?<=[^\W_].)")
CASES = re.compile(r"[\u0130\u03a3\x1c-\x1f]")  # characters for which Python's lower() and split() differ from the tokenizer's
LETTERS_KEPT = 4_000_000  # about 400,000 words, or 80 MB of a worker's memory
TEXTS_AT_ONCE = 200

_encoders: dict[str, "WordIds"] = {}


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers, put together from those of their words.

    The tokenizer lower-cases, and joins no characters across white space or between a letter and a mark.
    So a text's ids are those of its words in turn. A task keeps the words it has met; the table
    is emptied when full. Texts that contain an added token, such as an end-of-text mark, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.letters = 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _is_whole(self, text: str) -> bool:
        """Whether a text can't be put together from its words."""
        lower = text.lower()
        return CASES.search(text) is not None or any(token in lower for token in self.added)

    def _learn(self, words: set[str]) -> None:
        """Encode new words. ASCII letters go straight to the model, as nothing else would change them.

        Other words of letters end in one end-of-word token each, so they are encoded together.
        """
        model, letters = self.tokenizer.model, [w for w in words if w.isalpha()]
        for word in filter(str.isascii, letters):
            ids = [token.id for token in model.tokenize(word)]
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        plain = [w for w in letters if not w.isascii()]
        ids = self._encode(" ".join(plain))
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(plain):
            packed, start = ids.tobytes(), 0
            for word, end in zip(plain, (4 * ends).tolist()):
                self.known[word] = packed[start:end]
                start = end
        for word in (w for w in words if w not in self.known):
            self.known[word] = self._encode(word).tobytes()

    def forget(self) -> None:
        self.known, self.letters = {}, 0

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text or "" for text in texts[start:start + TEXTS_AT_ONCE]]
            words = [None if self._is_whole(t) else MARK_AFTER_LETTER.sub(r" \g<0>", t).lower().split() for t in some]
            if self.letters >= LETTERS_KEPT:
                self.forget()
            new = {w for w in set().union(*filter(None, words)) if w not in self.known}
            self.letters += sum(map(len, new))
            self._learn(new)
            for text, found in zip(some, words):
                yield self._encode(text).tobytes() if found is None else b"".join(map(self.known.__getitem__, found))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns per piece ``doc_id, piece, start, length, ids_crc32``.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordIds(tokenizer_file))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for at, ids in enumerate(words.texts(batch["text"].tolist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", batch["doc_id"].values[out.pop("at").values.astype(int)])
            yield out
        words.forget()
        give_back()

    kind = docs.select(F.col(id_col)).schema[0].dataType
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return (texts.mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def fullest_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Plan bins by minimum slack: ``(number of equal bins, pieces of each length in one)``.

    A bin starts with the longest piece left. A subset-sum table over the lengths still available,
    one bit per sum, finds the combination that leaves the least room. The same combination is
    repeated as often as the counts allow, which uses up a length nearly every time, so the plan's
    size depends on the number of lengths and not on the number of pieces.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n > 0}
    plan = []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        sums, added = 1, []
        for length, n in left.items():
            for _ in range(min(n - (length == longest), room // length)):
                more = sums | (sums << length) & ((2 << room) - 1)
                if more == sums:
                    break
                added.append((length, sums))
                sums = more
            if sums >> room:
                break
        best = sums.bit_length() - 1
        used = {longest: 1}
        for length, before in reversed(added):
            if not before >> best & 1:
                used[length] = used.get(length, 0) + 1
                best -= length
        times = min(left[length] // n for length, n in used.items())
        plan.append((times, used))
        for length, n in used.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as minimum bin slack finds.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. NULL and
    empty texts are one end token; repeated rows are packed as often as they occur; NULL ids are
    kept; other columns are not read; an empty table gives an empty result.

    Only the number of pieces of each length, at most ``capacity`` numbers, reaches the driver. Pieces of
    a length are interchangeable: each gets a number among its equals, and the plan says
    where that number goes.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col))
    shares = 1 + pieces.count() // 20_000
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = cut_lineage(pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    first_rank, places = dict.fromkeys(counts, 0), []
    sequences = 0
    for times, used in fullest_bins(counts, capacity):
        offset = 0
        for length, n in used.items():
            places.append((length, first_rank[length], n, sequences, offset))
            first_rank[length] += times * n
            offset += n * length
        sequences += times
    plan = np.array(sorted(places), dtype="int64").reshape(-1, 5)
    keys = (plan[:, 0] << 44) + plan[:, 1]

    @pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.values, ranks.values
        found = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
        nth = rank - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 2],
                             "offset": found[:, 4] + nth % found[:, 2] * length})

    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    equals = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("nth", F.row_number().over(equals) - 1)
            .join(broadcast_if_small(starts), ["length", "share"])
            .withColumn("place", place("length", (F.col("before") + F.col("nth")).cast("long")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
