"""Text quality classifier: a linear hinge-loss model over n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage
from .worker_memory import give_back

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")


def grams(text: str | None) -> set:
    """Distinct words, runs of marks, pairs of neighbours, and how often neighbours are equal.

    The last is one of six steps of the share of words that repeat the word before them.
    """
    text = text or ""
    tokens, words = TOKEN.findall(text), text.split()
    found = set(tokens)
    found.update(map(" ".join, zip(tokens, tokens[1:])))
    twice = sum(map(operator.eq, words, words[1:]))
    found.add(f"repeats {min(5, int(math.log2(1 + 32 * twice / max(1, len(words)))))}")
    return found


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: float = 1.0, rounds: int = 20,
              seed: int = 5) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; the last one is the bias.

    A row has the features ``rows[i]`` with values ``scale``, brought to length 1, and a constant 1.
    Each step solves the dual problem exactly for one row and moves the weights with it.
    """
    weights, dual, order = np.zeros(len(scale) + 1), np.zeros(len(rows)), np.random.default_rng(seed)
    values = [scale[r] / (np.linalg.norm(scale[r]) or 1.0) for r in rows]
    norms = [1.0 + v @ v for v in values]
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = good[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(cost, max(0.0, dual[i] - slope / norms[i]))
            if new != dual[i]:
                step = (new - dual[i]) * good[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_quality(texts: DataFrame, max_features: int = 30_000, min_documents: int = 5) -> dict[str, tuple[float, float]]:
    """Fit the model on ``texts(text, good)``: for each n-gram its naive Bayes ratio and its weight.

    The bias stands under the empty string. Without rows, or with one class only, the model is the bias alone.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                yield pd.DataFrame({"gram": list(grams(text)), "good": good})

    sums = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good")).first()
    n_good, n_bad = sums["good"] or 0, sums["n"] - (sums["good"] or 0)
    if not n_good or not n_bad:
        return {"": (0.0, 1.0 if n_good else -1.0 if n_bad else 0.0)}
    counts = (texts.mapInPandas(each, "gram string, good boolean").groupBy("gram")
              .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_documents).orderBy(F.desc("n"), "gram").limit(max_features).toPandas())
    if counts.empty:
        return {"": (0.0, 1.0 if n_good >= n_bad else -1.0)}
    good, bad = counts["good"].values + 1.0, counts["n"].values - counts["good"].values + 1.0
    ratio = np.log(good / good.sum() / (bad / bad.sum()))
    place = {g: i for i, g in enumerate(counts["gram"])}

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels = [], []
        for batch in batches:
            rows += [np.array(x, "int64") for x in batch["row"]]
            labels += [1.0 if x else -1.0 for x in batch["good"]]
        yield pd.DataFrame({"weight": [fit_hinge(rows, ratio, np.array(labels)).tolist()]})

    @pandas_udf("array<int>")
    def indices(column: pd.Series) -> pd.Series:
        return pd.Series([sorted(place[g] for g in grams(text) if g in place) for text in column])

    rows = texts.select("good", indices("text").alias("row"))
    weights = rows.repartition(1).sortWithinPartitions("row", "good").mapInPandas(fit, "weight array<double>").first()["weight"]
    return {"": (0.0, weights[-1])} | {g: (float(ratio[i]), weights[i]) for g, i in place.items()}


def score_quality(docs: DataFrame, model: dict[str, tuple[float, float]], text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; a text without known n-grams gets the bias's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known, out = shared.value, []
        bias = known[""][1]
        for text in texts:
            found = [known[g] for g in known.keys() & grams(text)]
            length = math.sqrt(sum(r * r for r, _ in found)) or 1.0
            margin = bias + sum(r * w for r, w in found) / length
            out.append(1 / (1 + math.exp(-2 * max(-50.0, min(50.0, margin)))))
        give_back()
        return pd.Series(out, dtype="float64")

    return docs.withColumn("score", score(F.col(text_col).cast("string")))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> DataFrame:
    """``text, good`` of about ``max_documents`` labelled documents, picked by a hash of their ids.

    Rows of which the id's CRC-32 leaves no rest modulo 5 are held out and never in the sample.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                         & (F.crc32(F.col("doc_id").cast("string")) % 5 != 0)).select("doc_id", (F.col("quality") == 1).alias("good"))
    share = max_documents / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(broadcast_if_small(picked), "doc_id").select("text", "good")


def quality_scores(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, least_score: float = 0.3) -> DataFrame:
    """Score the whole text of every document by a model learnt from ``labels(doc_id, quality)``.

    Returns one row per input row: ``doc_id, held_out, score, predicted``. At most about ``max_documents``
    labelled texts fit the model. NULL and empty texts are scored by the bias and the absence of
    n-grams; NULL labels are ignored; repeated rows get equal scores; a NULL id is not held out; an empty
    table gives an empty result. Only the text enters a score.
    """
    model = fit_quality(cut_lineage(labelled_sample(docs, labels, max_documents)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted")))


def quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))


def good_documents(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least_score`` or more, with their columns."""
    model = fit_quality(cut_lineage(labelled_sample(docs, labels, max_documents)))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"])
    return score_quality(rows, model).where(F.col("score") >= least_score).select(*[F.col("doc")[c].alias(c) for c in docs.columns])
