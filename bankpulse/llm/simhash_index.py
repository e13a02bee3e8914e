"""Near-duplicate groups by SimHash fingerprints, found with a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage
from .components import connected_components, join_roots
from .worker_memory import give_back

BITS = 64
FAN_OUT = 8            # rows or nodes under one node of the index
PAIRS_AT_ONCE = 16_384  # node pairs expanded together, which bounds a task's memory


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit is 1 if it is set
    in more than half of the shingles' hashes. A text with fewer words than a shingle is one shingle;
    a text without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, 65_536):
        hashes = np.array([digest(b" ".join(words[i:i + shingle]), 42)
                           for i in range(start, min(last, start + 65_536))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id, fingerprint`` (longs) per row of ``docs``."""

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = pd.Series([fingerprint_of(x, shingle) for x in texts], dtype="int64")
        give_back()
        return found

    return docs.select(F.col(id_col).cast("long").alias("id"),
                       fingerprint(F.col(text_col).cast("string")).alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_roots(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Link codes of the same group that differ in at most ``max_bits`` bits.

    ``groups`` ascends and ``codes`` ascend by Gray rank inside a group, so neighbours share most
    bits. Each node of the index keeps the bits that all rows below it share. Two nodes are compared
    on the bits fixed in both: more than ``max_bits`` differences there rule out every pair of rows
    below them at once. Returns for each row the lowest row it is linked with, directly or not.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), groups, groups)]
    while len(levels[-1][0]) > 1:
        bits, fixed, low, high = levels[-1]
        at = np.arange(0, len(bits), FAN_OUT)
        every = np.bitwise_and.reduceat(bits & fixed, at)
        some = np.bitwise_or.reduceat(bits & fixed, at)
        same = np.bitwise_and.reduceat(fixed, at) & ~(every ^ some)
        levels.append((every & same, same, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))
    roots = np.arange(len(codes))
    step = np.arange(FAN_OUT)
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(codes) else []
    while waiting:
        level, left, right = waiting.pop()
        if level == 0:
            roots = join_roots(roots, left, right)
            continue
        if len(left) > PAIRS_AT_ONCE:
            waiting += [(level, left[i:i + PAIRS_AT_ONCE], right[i:i + PAIRS_AT_ONCE])
                        for i in range(0, len(left), PAIRS_AT_ONCE)]
            continue
        bits, fixed, low, high = levels[level - 1]
        a = np.broadcast_to((left[:, None] * FAN_OUT + step)[:, :, None], (len(left), FAN_OUT, FAN_OUT)).ravel()
        b = np.broadcast_to((right[:, None] * FAN_OUT + step)[:, None, :], (len(left), FAN_OUT, FAN_OUT)).ravel()
        keep = (a <= b) & (b < len(bits)) if level > 1 else (a < b) & (b < len(bits))
        a, b = a[keep], b[keep]
        keep = low[b] <= high[a]
        a, b = a[keep], b[keep]
        keep = np.bitwise_count((bits[a] ^ bits[b]) & fixed[a] & fixed[b]) <= max_bits
        waiting.append((level - 1, a[keep], b[keep]))
    return roots


def _blocks(free: int, parts: int) -> list[int]:
    """The set bits of ``free`` dealt into ``parts`` masks of neighbouring bits."""
    places = [i for i in range(BITS) if free >> i & 1]
    cuts = [len(places) * i // parts for i in range(parts + 1)]
    return [sum(1 << p for p in places[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _upper_nodes(codes: DataFrame, max_bits: int, node_limit: int) -> DataFrame:
    """Copies of ``id, fingerprint`` under the masked bit patterns (``mask, pattern``) they share.

    Codes that differ in at most k bits agree on one of k + 1 blocks of bits, so they meet under
    one of k + 1 patterns. A pattern that holds more than ``node_limit`` codes is factored again on
    its free bits, until few enough bits are free to bound the number of distinct codes.
    """
    def under(frame: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        more = F.lit(None)
        for mask, below in masks.items():
            more = F.when(F.col("mask") == F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)) for m in below])).otherwise(more)
        return (frame.withColumn("mask", F.explode(more.cast("array<long>")))
                .withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    parts, masks, level, leaves = max_bits + 1, [0], codes.withColumn("mask", F.lit(0).cast("long")), []
    while True:
        below = {m: [m | block for block in _blocks(~m & (1 << BITS) - 1, parts)] for m in masks}
        level = under(level, below)
        masks = sorted({m for some in below.values() for m in some})
        free = BITS - min(m.bit_count() for m in masks)
        if 2 ** free <= max(node_limit, 4096):
            leaves.append(level)
            break
        full = level.groupBy("mask", "pattern").count().where(F.col("count") > node_limit).drop("count")
        full = cut_lineage(full)
        if full.isEmpty():
            leaves.append(level)
            break
        leaves.append(level.join(full, ["mask", "pattern"], "left_anti").select(*level.columns))
        level = level.join(full, ["mask", "pattern"], "left_semi").select(*level.columns)
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def fingerprint_links(codes: DataFrame, max_bits: int = 2, node_limit: int = 20_000) -> DataFrame:
    """Links ``a, b`` between ids that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    ``codes(id, fingerprint)`` holds each fingerprint once. The links span each group of codes
    instead of listing its pairs: following them reaches exactly what all pairs would reach.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) < 50_000:
                continue
            changed = np.flatnonzero((held["pattern"].values != held["pattern"].values[-1])
                                     | (held["mask"].values != held["mask"].values[-1]))
            if len(changed):
                yield links(held.iloc[:changed[-1] + 1])
                held = held.iloc[changed[-1] + 1:]
        if held is not None and len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        mask, pattern = rows["mask"].values, rows["pattern"].values
        group = np.concatenate([[0], np.cumsum((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1]))])
        code = rows["fingerprint"].values.astype("int64").view("uint64")
        order = np.lexsort((gray_rank(code), group))
        ids = rows["id"].values[order]
        roots = linked_roots(group[order], code[order], max_bits)
        found = np.flatnonzero(roots != np.arange(len(roots)))
        return pd.DataFrame({"a": ids[found], "b": ids[roots[found]]})

    nodes = _upper_nodes(codes, max_bits, node_limit).select("mask", "pattern", "id", "fingerprint")
    return (nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .mapInPandas(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text", node_limit: int = 20_000) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links, the document itself included. NULL and empty texts have
    fingerprint 0 and are linked like any other; rows with equal text always share a component;
    repeated ids keep their rows; a NULL id stays in the result and takes the component of its
    fingerprint. Other input columns are not read. An empty table gives an empty result.

    Equal fingerprints are merged before the search, so a large group of copies costs one code.
    """
    marked = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    codes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    links = fingerprint_links(codes.where("id is not null"), max_bits, node_limit)
    groups = connected_components(links).withColumnRenamed("node", "id")
    owners = codes.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(owners, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the first one.

    Rows are told apart by their place and not by an id, so repeated and NULL ids are no matter: of equal rows one
    stays, and unlike texts with the same id both do. NULL texts count as empty ones, which are copies of each
    other. ``docs`` must come in the same order whenever it is read, as a stored table does. An empty table stays empty.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicate_groups(rows, id_col="_row", **options)
    copies = cut_lineage(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")))
    return rows.join(broadcast_if_small(copies), "_row", "left_anti").select(*docs.columns)
