"""How far the sources of a language differ in their words, priced over segment trees that share equal parts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage

UNIT = 1_000_000_000   # what the shares of a group's terms add up to, nearly
CHUNK_TERMS = 4096     # terms under one tree
BLOCK_GROUPS = 64      # groups whose trees a task holds, twice
COUNTS_HELD = 400_000  # counts that a task adds up before it sends them, about 80 MB
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Occurrences and documents of each term: ``lang, source, term, n, docs``, possibly in several rows.

    Terms are runs of letters a-z and of characters beyond ASCII, with A-Z lower-cased. NULLs are empty strings.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = defaultdict(lambda: (Counter(), Counter()))

        def send() -> Iterator[pd.DataFrame]:
            for (lang, source), (words, documents) in held.items():
                yield pd.DataFrame({"lang": lang, "source": source, "term": list(words), "n": list(words.values()),
                                    "docs": list(map(documents.__getitem__, words))})
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                words, documents = held[lang, source]
                found = text.translate(WORDS).split()
                words.update(found)
                documents.update(set(found))
            if sum(len(words) for words, _ in held.values()) > COUNTS_HELD:
                yield from send()
        yield from send()

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    return (docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).cast("binary").alias("text"))
            .mapInPandas(count, "lang string, source string, term binary, n long, docs long"))


def kept_counts(docs: DataFrame, min_docs: int, **columns: str) -> DataFrame:
    """``lang, source, term, n, lang_n`` of the terms in at least ``min_docs`` documents of their language.

    Rows are dealt by language and term once; both the groups' and the language's sums are taken there.
    """
    of_term = Window.partitionBy("lang", "term")
    return (term_counts(docs, **columns).repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumns({"lang_docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term)})
            .where(F.col("lang_docs") >= min_docs)
            .select("lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n"))


class SharedTrees:
    """Segment trees over the terms' counts of several groups; equal subtrees are one node, within and between groups."""

    def __init__(self, counts: np.ndarray):
        self.values, nodes = np.unique(counts, return_inverse=True)
        nodes, self.levels = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            width = int(nodes.max()) + 1
            pairs, found = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // width, pairs % width))
            nodes = found.reshape(nodes.shape[0], -1)
        self.roots = nodes[:, 0]

    def meetings(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How often each two counts stand at the same term of group ``one`` and of another group.

        Both trees are walked at once, level by level; a pair of nodes met in several places is followed once.
        Returns the other group's place in ``others``, the two counts' places in ``values``, and the number.
        """
        pair, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), "int64")
        for left, right in reversed(self.levels):
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            width = int(max(a.max(), b.max())) + 1
            keys = (np.tile(pair, 2) * width + a) * width + b
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            times = np.add.reduceat(np.tile(times, 2)[order], starts)
            keys = keys[order[starts]]
            pair, a, b = keys // width // width, keys // width % width, keys % width
        return pair, a, b, times


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of counts in a group, in units of 1 / ``UNIT``, exact for counts of any size."""
    return (1 + UNIT * (counts.astype(object) + 2) // max(total + 2 * terms, 1)).astype("int64")


def _distances(groups: pd.DataFrame) -> pd.DataFrame:
    """Distances over one chunk of terms between all groups of a block, or of two blocks."""
    groups = groups.reset_index(drop=True)
    sources = groups["source"].to_numpy(object)
    first, terms = groups.iloc[0], int(groups["chunk_terms"].iloc[0])
    counts = np.zeros((len(groups), 1 << max(terms - 1, 0).bit_length()), "int64")
    counts[:, terms:] = -1  # no term stands here
    for row, (places, numbers) in enumerate(zip(groups["places"], groups["numbers"])):
        if places is not None:
            counts[row, places] = numbers
    trees, found = SharedTrees(counts), []
    p = [shares(trees.values, n, v) for n, v in zip(groups["total"], groups["terms"])]
    p = np.array(p) * (trees.values >= 0)
    for one in range(len(groups)):
        later = sources > sources[one] if first["low"] == first["high"] else groups["block"] > groups["block"].iloc[one]
        if (others := np.flatnonzero(later)).size:
            pair, a, b, times = trees.meetings(one, others)
            pa, pb = p[one, a], p[others[pair], b]
            value = np.zeros(len(others), "int64")
            np.add.at(value, pair, (pa - pb) ** 2 // np.maximum(pa + pb, 1) * times)
            found += zip([sources[one]] * len(others), sources[others], value.tolist())
    return pd.DataFrame(found, columns=["source", "item", "value"]).assign(lang=first["lang"])


def _source_pairs(kept: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang, source, item, value``: distance of each source to each other one of its language.

    Terms are dealt into chunks and groups into blocks. A task holds the trees of two blocks over one
    chunk, and its distances are added up over the chunks.
    """
    chunks = F.ceil(F.greatest("terms", F.lit(1)) / CHUNK_TERMS).cast("int")
    terms = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).join(langs, "lang")
             .withColumn("chunk", F.pmod(F.xxhash64("term"), chunks).cast("int")))
    # common terms come first, so that terms which most groups lack share their nodes
    order = Window.partitionBy("lang", "chunk").orderBy(F.desc("lang_n"), "term")
    terms = cut_lineage(terms.select("lang", "term", "chunk", (F.row_number().over(order) - 1).alias("place")))
    widths = broadcast_if_small(terms.groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("chunk_terms")))
    counts = (kept.join(terms, ["lang", "term"]).groupBy("lang", "source", "chunk")
              .agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("numbers")))
    blocks = F.ceil(F.col("sources") / BLOCK_GROUPS).cast("int")
    block = F.pmod(F.xxhash64("source"), blocks).cast("int")
    met = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(block, j).alias("low"), F.greatest(block, j).alias("high")))
    every = (groups.withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .join(widths, ["lang", "chunk"], "left").join(counts, ["lang", "source", "chunk"], "left")
             .select("lang", "source", "chunk", "total", "terms", F.coalesce("chunk_terms", F.lit(0)).alias("chunk_terms"), "places", "numbers",
                     block.alias("block"), F.explode(met).alias("met")).select("*", "met.low", "met.high").drop("met"))
    once = (every.groupBy("lang", "chunk", "low", "high").applyInPandas(_distances, "source string, item string, value long, lang string")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return once.select("lang", ways.alias("way"), "value").select("lang", "way.source", "way.item", "value")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, **columns: str) -> DataFrame:
    """Compare the sources of each language by the shares of their terms, smoothed and in whole numbers.

    With p and q the shares of a term in two groups, the term adds (p - q)^2 / (p + q), rounded down, to their
    distance. Only terms in at least ``min_docs`` documents of the language count. Returns ``lang,
    source, part, item, value, rank``: part ``pair`` ranks all other sources of the language by distance; part
    ``term`` holds the ``top_terms`` terms that set a source apart from its language by being more frequent.

    NULL texts, languages and sources are empty strings. A source without any counted term is compared
    all the same; distances are 0 in a language without counted terms. Repeated rows count each. Other
    columns are not read (``lang_col``, ``source_col`` and ``text_col`` name those that are); an
    empty table gives an empty result.
    """
    kept = cut_lineage(kept_counts(docs, min_docs, **columns))
    name = lambda key: F.coalesce(F.col(columns.get(f"{key}_col", key)).cast("string"), F.lit("")).alias(key)
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(name("lang"), name("source")).distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    terms = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    langs = cut_lineage(groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources"))
                        .join(terms, "lang", "left").fillna(0, ["terms"]))
    groups = cut_lineage(groups.join(broadcast_if_small(langs), "lang"))

    share = lambda n, total: F.expr(f"1 + ((cast({n} as decimal(19, 0)) + 2) * {UNIT}) div ({total} + 2 * terms)")
    apart = (kept.join(broadcast_if_small(groups), ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")})
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                    F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    pairs = _source_pairs(kept, groups, broadcast_if_small(langs)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between all sources of each language, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
