"""Passages that repeat across documents, found by chaining shared k-mer seeds and aligning the chains."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage
from .worker_memory import give_back

SEED_WORDS = 8
WINDOW = 5       # of so many neighbouring seeds, the one with the least hash looks for other documents
GAP_COST = 0.1   # per word between two seeds of a chain, in either document
MARGIN = 64      # words beside a chain into which it may be extended
UNLIKE = 16      # a longer stretch of words without a counterpart, in either document, ends a passage
BLOCK = 128      # words of a stretch whose shared keys are summed up together
GAP_WORDS = 256  # of a longer gap between two seeds, so many words at either end are aligned
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE_SCHEMA = ("doc_id long, start int, end int, source_doc_id long, source_start int, source_end int, "
                  "n_words int, identity double")


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of each word, with A-Z lower-cased."""
    return np.array(list(map(crc32, (text or "").encode("utf-8", "surrogatepass").lower().split())), dtype="<u4")


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` words."""
    if len(words) < n:
        return np.zeros(0, "uint64")
    wide = (words.astype("uint64") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    wide ^= wide >> np.uint64(29)
    base = 0x100000001B3
    powers = np.full(len(words), base, "uint64").cumprod()
    inverse = np.full(len(words), pow(base, -1, 1 << 64), "uint64").cumprod()
    sums = np.concatenate([np.zeros(1, "uint64"), (wide * inverse).cumsum()])
    hashes = (sums[n:] - sums[:-n]) * powers[:len(words) - n + 1] + np.uint64(n)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds kept from a text, in text order.

    Any run of ``SEED_WORDS + WINDOW - 1`` words that two texts share gives them a common seed.
    """
    hashes = run_hashes(words, SEED_WORDS)
    if not len(hashes):
        return np.zeros(0, "int64"), np.zeros(0, "int64")
    window = min(WINDOW, len(hashes))
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
    around = np.concatenate([np.zeros(window - 1, "uint64"), least, np.zeros(window - 1, "uint64")])
    places = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(around, window).max(axis=1) == hashes)
    return places, hashes[places].view("int64")


def chains(at: np.ndarray, source: np.ndarray) -> list[list[int]]:
    """Chains of two or more matches that ascend in both documents.

    The score of a chain is ``SEED_WORDS`` for each match less ``GAP_COST`` for each word passed in
    either document. With both places added to the scores, the best match to continue from is a
    maximum over all lower places in the source, which a Fenwick tree over those places keeps.
    ``at`` ascends. A match belongs to one chain, the best that reaches it.
    """
    order = np.argsort(source, kind="stable")
    rank = np.empty(len(source), int)
    rank[order] = np.unique(source[order], return_inverse=True)[1] + 1
    n = int(rank.max())
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (n + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    places, sources, ranks, waiting = at.tolist(), source.tolist(), rank.tolist(), []
    for i, (p, q, r) in enumerate(zip(places, sources, ranks)):
        while waiting and places[waiting[0]] < p:
            j = waiting.pop(0)
            value, k = (score[j] + GAP_COST * (places[j] + sources[j]), j), ranks[j]
            while k <= n:
                if value > tree[k]:
                    tree[k] = value
                k += k & -k
        best, k = (-1e18, -1), r - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k -= k & -k
        gain = best[0] - GAP_COST * (p + q)
        score[i] = SEED_WORDS + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        waiting.append(i)
    found, used = [], [False] * len(places)
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            found.append(chain[::-1])
    return found


def _reach(equal: np.ndarray) -> int:
    """How far to extend: where matches, less twice the words that differ, are most."""
    total = np.cumsum(np.where(equal, 1, -2))
    return int(total.argmax()) + 1 if len(total) and total.max() > 0 else 0


def counterparts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each word of ``a`` its place in ``b``, or -1, in an alignment with the most equal words."""
    to = np.full(len(a), -1)
    room = min(len(a), len(b))
    differ = np.flatnonzero(a[:room] != b[:room])
    lead = int(differ[0]) if len(differ) else room
    to[:lead] = np.arange(lead)
    room -= lead
    differ = np.flatnonzero(a[len(a) - room:][::-1] != b[len(b) - room:][::-1])
    tail = int(differ[0]) if len(differ) else room
    to[len(a) - tail:] = np.arange(len(b) - tail, len(b))
    a, b = a[lead:len(a) - tail], b[lead:len(b) - tail]
    equal = a[:, None] == b
    if not equal.any():
        return to
    most = np.zeros((len(a) + 1, len(b) + 1), "int32")
    for i, same in enumerate(equal):
        most[i + 1, 1:] = np.maximum.accumulate(np.maximum(most[i, 1:], most[i, :-1] + same))
    i, j = len(a), len(b)
    while i and j:
        if equal[i - 1, j - 1] and most[i, j] == most[i - 1, j - 1] + 1:
            i, j = i - 1, j - 1
            to[lead + i] = lead + j
        elif most[i - 1, j] == most[i, j]:
            i -= 1
        else:
            j -= 1
    return to


def align(words: np.ndarray, source: np.ndarray, at: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Align two texts along a chain: places of the words that match, in both.

    Seeds match by themselves, the words between two seeds are aligned, and beyond the ends the
    alignment goes on while most words match.
    """
    start, source_start = int(at[0]), int(other[0])
    back = counterparts(words[max(0, start - MARGIN):start][::-1], source[max(0, source_start - MARGIN):source_start][::-1])
    back = back[:_reach(back >= 0)]
    near = np.flatnonzero(back >= 0)[::-1]
    places, sources = [start - 1 - near], [source_start - 1 - back[near]]
    end, source_end = start, source_start
    for p, q in zip(at.tolist(), other.tolist()):
        if p > end and q > source_end:
            a, b = words[end:p], source[source_end:q]
            if max(len(a), len(b)) <= 2 * GAP_WORDS:
                parts = [(end, source_end, counterparts(a, b))]
            else:
                a, b = min(GAP_WORDS, len(a) // 2), min(GAP_WORDS, len(b) // 2)
                parts = [(end, source_end, counterparts(words[end:end + a], source[source_end:source_end + b])),
                         (p - a, q - b, counterparts(words[p - a:p], source[q - b:q]))]
            for x, y, to in parts:
                found = np.flatnonzero(to >= 0)
                places.append(x + found)
                sources.append(y + to[found])
        skip = max(0, end - p, source_end - q)
        if skip < SEED_WORDS:
            places.append(np.arange(p + skip, p + SEED_WORDS))
            sources.append(np.arange(q + skip, q + SEED_WORDS))
            end, source_end = p + SEED_WORDS, q + SEED_WORDS
    more = counterparts(words[end:end + MARGIN], source[source_end:source_end + MARGIN])
    more = more[:_reach(more >= 0)]
    found = np.flatnonzero(more >= 0)
    return np.concatenate([*places, end + found]), np.concatenate([*sources, source_end + more[found]])


def like_parts(places: np.ndarray, sources: np.ndarray, min_words: int, min_identity: float) -> Iterator[tuple[int, int]]:
    """Ranges of aligned words that make up passages: long enough, alike enough, without a long unlike stretch."""
    breaks = np.flatnonzero((np.diff(places) > UNLIKE + 1) | (np.diff(sources) > UNLIKE + 1)) + 1
    waiting = list(zip([0, *breaks.tolist()], [*breaks.tolist(), len(places)]))
    while waiting:
        a, b = waiting.pop()
        if b <= a or places[b - 1] + 1 - places[a] < min_words:
            continue
        if b - a >= min_identity * (places[b - 1] + 1 - places[a]):
            yield a, b
            continue
        # The longest range that is alike enough: first[i] is the least balance before or at i, so it descends.
        before = np.arange(a, b) - min_identity * places[a:b]
        after = before + 1 - min_identity
        first = np.minimum.accumulate(before)
        begin = np.searchsorted(-first, -after - 1e-9)
        length = np.where(begin <= np.arange(b - a), places[a:b] + 1 - places[a + np.minimum(begin, b - a - 1)], 0)
        last = int(length.argmax())
        if length[last] >= min_words:
            low, high = a + int(begin[last]), a + last + 1
            yield low, high
            waiting += [(a, low), (high, b)]


def _equal_runs(words: np.ndarray, source: np.ndarray, n: int) -> np.ndarray:
    """Rows ``start, source start, length`` of runs of ``n`` words or more that the source has too.

    A run begins at the first place in the source and goes on there as long as the words are equal, also where
    they stand earlier in the source too, as in a phrase said over and over.
    """
    known, hashes = run_hashes(source, n), run_hashes(words, n)
    kept, first = np.unique(known, return_index=True)
    if not len(kept) or not len(hashes):
        return np.zeros((0, 3), int)
    found = np.minimum(np.searchsorted(kept, hashes), len(kept) - 1)
    at = np.flatnonzero(kept[found] == hashes)
    other = first[found[at]]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(other) != 1)])) if len(at) else np.zeros(0, int)
    runs, end = [], 0
    for p, q, length in zip(at[starts].tolist(), other[starts].tolist(), np.diff(np.append(starts, len(at))).tolist()):
        skip = max(0, end - p)
        if skip >= length:
            continue
        p, q, end = p + skip, q + skip, p + length
        more = q + end - p
        if end < len(hashes) and more < len(known) and hashes[end] == known[more]:
            room = min(len(hashes) - end, len(known) - more)
            differ = hashes[end:end + room] != known[more:more + room]
            end += int(differ.argmax()) if differ.any() else room
        runs.append((p, q, end - p + n - 1))
    return np.array(runs, int).reshape(-1, 3)


def fewest(passages: list[tuple]) -> list[tuple]:
    """Passages, given by their start and end first, without those whose words others cover: no word is in more than two."""
    kept, end, best = [], -1, None
    for passage in sorted(passages, key=lambda x: x[:2]):
        if best and passage[0] > end:  # no later passage covers the word at ``end``
            kept.append(best)
            end, best = best[1], None
        if passage[1] > max(end, best[1] if best else -1):
            if passage[0] > end:
                end = passage[0]
            best = passage
    return kept + [best] if best else kept


def shared_passages(words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of one text that another has too: ``start, end, source start, source end, identity``.

    Each place is matched by the longest of three lengths of equal runs around it, which tells repeated
    phrases of the source apart. Chains of the matches are aligned and split where they are unlike. Equal runs of
    ``min_words`` that no aligned passage covers are passages by themselves.
    """
    if np.isin(words, source).sum() < min_identity * min_words:
        return []
    to = np.full(max(0, len(words) - SEED_WORDS + 1), -1)
    exact = _equal_runs(words, source, max(min_words, SEED_WORDS))
    for runs in (exact, _equal_runs(words, source, 3 * SEED_WORDS), _equal_runs(words, source, SEED_WORDS)):
        for p, q, n in runs.tolist():
            part = to[p:p + n - SEED_WORDS + 1]
            np.copyto(part, np.arange(q, q + len(part)), where=part < 0)
    at = np.flatnonzero(to >= 0)
    if not len(at):
        return []
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(to[at]) != 1)])
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    at = at[(since % SEED_WORDS == 0) | np.append(new[1:], True)]
    linked = chains(at, to[at])
    alone = np.setdiff1d(np.arange(len(at)), np.concatenate([*linked, []]).astype(int))
    found, covered = [], np.zeros(len(words), bool)
    for chain in [*linked, *alone[:, None].tolist()]:
        if len(chain) == 1 and covered[at[chain[0]]]:
            continue
        near, far = (x[max(0, int(y[0]) - MARGIN):int(y[-1]) + SEED_WORDS + MARGIN] for x, y in ((words, at[chain]), (source, to[at[chain]])))
        if np.isin(near, far).sum() < min_identity * min_words:
            continue  # too few equal words in reach for any passage
        places, sources = align(words, source, at[chain], to[at[chain]])
        for a, b in like_parts(places, sources, min_words, min_identity):
            start, end = int(places[a]), int(places[b - 1]) + 1
            if not covered[start:end].all():
                covered[start:end] = True
                found.append((start, end, int(sources[a]), int(sources[b - 1]) + 1, (b - a) / (end - start)))
    rows, i = exact.tolist(), 0
    while i < len(rows):
        p, q, n = rows[i]
        open_words = np.flatnonzero(~covered[p:p + n])
        if len(open_words):
            while i + 1 < len(rows) and rows[i + 1][0] <= p + open_words[0]:  # a later run that covers the same word reaches further
                i += 1
            p, q, n = rows[i]
            covered[p:p + n] = True
            found.append((p, p + n, q, q + n, 1.0))
        i += 1
    return fewest(found)


def _suspects(texts: DataFrame, min_words: int) -> DataFrame:
    """``part, doc, place, digest, words, common``: the stretches of each text around seeds that another document has too.

    ``common`` has a bit for each word, set where such a seed starts.
    """
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(seeds_of(word_hashes(text))[1]) for text in batch["text"]]
            yield pd.DataFrame({"seed": np.concatenate([np.zeros(0, "int64"), *found]),
                                "doc": np.repeat(batch["doc"].values, [len(x) for x in found])})
        give_back()

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, common in zip(batch["doc"], batch["text"], batch["seeds"]):
                words = word_hashes(text)
                places, hashes = seeds_of(words)
                at = places[np.isin(hashes, common)]
                for some in np.split(at, np.flatnonzero(np.diff(at) > 2 * MARGIN + SEED_WORDS) + 1):
                    if len(some):
                        low, high = max(0, int(some[0]) - MARGIN), min(len(words), int(some[-1]) + SEED_WORDS + MARGIN)
                        if high - low >= min_words:
                            part = words[low:high].tobytes()
                            bits = np.packbits(np.bincount(some - low, minlength=high - low).astype(bool)).tobytes()
                            rows.append((doc, low, blake2b(part, digest_size=16).digest(), part, bits))
            yield pd.DataFrame(rows, columns=["doc", "place", "digest", "words", "common"])
        give_back()

    everyone = Window.partitionBy("seed")
    common = (texts.mapInPandas(seeds, "seed long, doc long")
              .select("seed", "doc", F.min("doc").over(everyone).alias("first"), F.max("doc").over(everyone).alias("last"))
              .where("first < last").groupBy("doc").agg(F.collect_list("seed").alias("seeds")))
    return cut_lineage(texts.join(common, "doc").select("doc", "text", "seeds")
                       .mapInPandas(stretches, "doc long, place int, digest binary, words binary, common binary")
                       .withColumn("part", F.monotonically_increasing_id()))


def partner_keys(words: np.ndarray, common: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes by which a stretch looks for its partners, each once, with the first and the end of its words.

    They are its common seeds, two of them in a row, and all runs of ``min_words`` words that
    another document may have.
    """
    places, hashes = seeds_of(words)
    is_common = common[places]
    seeds = hashes[is_common].view("uint64")
    pairs = seeds[:-1] * np.uint64(0x9E3779B97F4A7C15) + seeds[1:]
    runs = run_hashes(words, min_words)
    # A run that another document has too holds only common seeds, but for those that words beside it decide.
    single = np.concatenate([[0], np.cumsum(np.bincount(places[~is_common], minlength=len(words) + WINDOW))])
    at = np.arange(len(runs))
    at = at[single[at + max(0, min_words - SEED_WORDS - WINDOW + 2)] <= single[at + WINDOW - 1]]
    places = places[is_common]
    keys, first = np.unique(np.concatenate([seeds, pairs, runs[at]]), return_index=True)
    ends = np.concatenate([places + SEED_WORDS, places[1:] + SEED_WORDS, at + min_words])
    return keys.view("int64"), np.concatenate([places, places[:-1], at])[first], ends[first]


def _partners(suspects: DataFrame, min_words: int) -> DataFrame:
    """``part, source_part, low, high, n``: stretches, the first ones that share keys with them, and where.

    A row stands for the ``n`` keys that start in one block of words; they lie between ``low`` and ``high``.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [partner_keys(np.frombuffer(words, "<u4"), np.unpackbits(np.frombuffer(common, "u1")).astype(bool), min_words)
                     for words, common in zip(batch["words"], batch["common"])]
            counts = [len(x[0]) for x in found]
            columns = {name: np.concatenate([np.zeros(0, "int64"), *[x[i] for x in found]]) for i, name in enumerate(["key", "low", "high"])}
            yield pd.DataFrame(columns | {"doc": np.repeat(batch["doc"].values, counts), "part": np.repeat(batch["part"].values, counts)})
        give_back()

    first = F.min(F.struct("doc", "part")).over(Window.partitionBy("key"))
    return (suspects.select("doc", "part", "words", "common").mapInPandas(keys, "key long, low int, high int, doc long, part long")
            .withColumn("first", first).where("first.doc < doc")
            .groupBy("part", F.col("first.part").alias("source_part"), F.floor(F.col("low") / BLOCK).alias("block"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("n")).drop("block"))


def repeated_passages(docs: DataFrame, min_words: int = 50, min_identity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has too, word for word or nearly.

    Returns a row per passage: ``doc_id, start, end`` (words from 0, the end excluded), ``source_doc_id,
    source_start, source_end`` (the same in a document with a smaller id), ``n_words`` and ``identity``, the
    share of matching words, at least ``min_identity``. A document without such a passage has no row.
    Seeds, rows of seeds and runs of ``min_words`` words each lead to the first document that has them. A text is
    compared with the one to which most of them lead, and with others only where they share words outside the
    passages found by then, so rows grow with the documents and not with pairs of copies. NULL and empty texts have no passages, nor have rows without an id; rows that share an
    id are not compared with each other; other columns are not read; an empty table gives an empty result.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    suspects = _suspects(texts, min_words)
    first = F.min(F.struct("doc", "place")).over(Window.partitionBy("digest"))
    copies = cut_lineage(suspects.select("part", "doc", "place", (F.length("words") / 4).cast("int").alias("n"), first.alias("first"))
                         .where("first.doc < doc"))  # stretches that an earlier document has whole need no other partner
    whole = copies.select("doc", F.col("place").alias("start"), (F.col("place") + F.col("n")).alias("end"), F.col("first.doc").alias("source_doc_id"),
                          F.col("first.place").alias("source_start"), (F.col("first.place") + F.col("n")).alias("source_end"),
                          F.col("n").alias("n_words"), F.lit(1.0).alias("identity")).withColumnRenamed("doc", "doc_id")
    partners = cut_lineage(_partners(suspects.join(broadcast_if_small(copies.select("part")), "part", "left_anti"), min_words))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, doc, place, words, source, source_place, source_words in batch.itertuples(index=False):
                for start, end, source_start, source_end, identity in shared_passages(
                        np.frombuffer(words, "<u4"), np.frombuffer(source_words, "<u4"), min_words, min_identity):
                    rows.append((part, place, doc, start + place, end + place, source, source_start + source_place,
                                 source_end + source_place, end - start, identity))
            yield pd.DataFrame(rows, columns=["part", "place", *[x.split()[0] for x in PASSAGE_SCHEMA.split(", ")]])
        give_back()

    stretches = suspects.select("part", "doc", "place", "words")
    sources = suspects.select(F.col("part").alias("source_part"), F.col("doc").alias("source"),
                              F.col("place").alias("source_place"), F.col("words").alias("source_words"))

    def compare(pairs: DataFrame) -> DataFrame:
        return (pairs.join(stretches, "part").join(sources, "source_part")
                .select("part", "doc", "place", "words", "source", "source_place", "source_words")
                .mapInPandas(compared, f"part long, place int, {PASSAGE_SCHEMA}"))

    fullest = (partners.groupBy("part", "source_part").agg(F.sum("n").alias("n"))
               .groupBy("part").agg(F.max(F.struct("n", (-F.col("source_part")).alias("first"))).alias("most"))
               .select("part", (-F.col("most.first")).alias("source_part")))
    found = cut_lineage(compare(fullest))
    in_order = Window.partitionBy("part").orderBy("begin", "until")
    inside = (found.select("part", (F.col("start") - F.col("place")).alias("begin"), (F.col("end") - F.col("place")).alias("until"))
              .withColumn("apart", F.col("begin") > F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("number", F.count_if("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("part", "number").agg(F.min("begin").alias("begin"), F.max("until").alias("until")))  # without gaps
    others = (partners.join(fullest, ["part", "source_part"], "left_anti").alias("p")
              .join(inside.alias("f"), F.expr("p.part = f.part AND begin <= low AND until >= high"), "left_anti")
              .select("part", "source_part").distinct())
    return found.union(compare(others)).drop("part", "place").union(whole).distinct()


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and the white space before them."""
    ends = [m.end() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        begin = ends[start - 1] if start else 0
        if begin > at:
            kept.append(text[at:begin])
        at = max(at, ends[min(end, len(ends)) - 1])
    return "".join(kept) + text[at:]


def without_repeats(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each repeated passage left only in the first row that has it.

    Documents of which nothing is left go. The columns stay those of ``docs``; ``n_chars`` follows the text.
    Rows are told apart by their place, so repeated and NULL ids are no matter; ``docs`` must come in the same
    order whenever it is read, as a stored table does. NULL and empty texts stay as they are.
    """
    columns, docs = docs.columns, docs.withColumn("_row", F.monotonically_increasing_id())
    passages = cut_lineage(repeated_passages(docs, id_col="_row", **options))
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    @pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else without_words(t, [(x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc")).join(
        broadcast_if_small(spans), F.col("_doc._row") == F.col("_id"), "left")
    changed = rows.withColumn("_text", F.when(F.col("_id").isNull(), F.col("_doc.text")).otherwise(cut("_doc.text", "_spans")))
    new = {"text": F.col("_text"), "n_chars": F.when(F.col("_id").isNull(), F.col("_doc.n_chars")).otherwise(F.length("_text"))
           if "n_chars" in docs.columns else None}
    return changed.where(F.col("_id").isNull() | (F.btrim("_text", F.lit(" \t\n\x0b\f\r")) != "")).select(
        *[(new[c].cast(docs.schema[c].dataType) if c in new else F.col("_doc")[c]).alias(c) for c in columns])


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
