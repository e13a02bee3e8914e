"""Mix documents of several sources to target weights, measured in words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage

BLANKS = r"\x20\x09-\x0D"


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def _sized(docs: DataFrame, source_col: str, id_col: str, text_col: str, seed: int) -> dict[str, Column]:
    """Columns of the mix: source, number of words and the hash-random key that orders a source."""
    return {"_source": F.col(source_col).cast("string"),
            "_size": F.regexp_count(_text(text_col), F.lit(f"[^{BLANKS}]+")).cast("long"),
            "_key": F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col(text_col).cast("string"))}


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: int) -> DataFrame:
    """Words to take from each source, from ``sizes(_source, source_size)``.

    Sources in order of their names (NULL last) take the weights in turn and share ``share`` times
    all words by weight. No source gives more than ``most_epochs`` times its size; what it can't give
    goes to the others by weight. Sources are filled up in order of size per weight: one is full
    if its limit is no more than its part of what the sources before it leave. One row per source.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    fullest = Window.orderBy("per_weight", F.col("_source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    rest_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (sizes.withColumn("weight", turn)
            .withColumn("most", (most_epochs * F.col("source_size")).cast("double"))
            .withColumn("per_weight", F.col("most") / F.col("weight"))
            .withColumn("total", share * F.sum("source_size").over(everything))
            .withColumn("weights", F.sum("weight").over(everything))
            .withColumn("full", F.col("most") * weight_left <= F.col("weight") * left)
            .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * rest / rest_weight))
            .select("_source", "source_size", "target"))


def source_cuts(sized: DataFrame, weights: list[float], share: float, most_epochs: int) -> DataFrame:
    """Where each source's last, partial epoch ends in the order of its random keys.

    ``sized`` has ``_source, _size, _key``. Keys are dealt into ranges, about the square root of the
    number of rows; sums of the ranges give the range in which a source reaches its budget, and only
    rows of that range are summed one by one. So a source that holds most rows is spread over
    many small sorts. Returns per source ``source_size, target, epochs, cut_key, cut_share``: keys below
    the cut are taken once more in the last epoch, ``cut_share`` of those at the cut.
    """
    bits = min(20, max(1, math.ceil(math.log2(sized.count() + 2) / 2)))
    keyed = sized.withColumn("_range", F.shiftright("_key", 64 - bits))
    ranges = cut_lineage(keyed.groupBy("_source", "_range").agg(F.sum("_size").alias("words")))
    targets = (source_targets(ranges.groupBy("_source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))
    targets = cut_lineage(targets)
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("r")
                .join(targets.alias("t"), F.expr("r._source <=> t._source AND before < budget AND before + words >= budget"))
                .select("r._source", "r._range", "before", "budget"))
    sums = (keyed.alias("k").join(broadcast_if_small(crossing).alias("c"), F.expr("k._source <=> c._source AND k._range = c._range"))
            .groupBy("c._source", "before", "budget", "_key").agg(F.sum("_size").alias("words")))
    lower = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (sums.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(lower), F.lit(0)))
            .where("before < budget AND before + words >= budget")
            .select("_source", F.col("_key").alias("cut_key"), ((F.col("budget") - F.col("before")) / F.col("words")).alias("cut_share")))
    return (targets.alias("t").join(cuts.alias("c"), F.expr("t._source <=> c._source"), "left")
            .select("t._source", "source_size", "target", "epochs", "cut_key", "cut_share"))


def _last_epoch() -> Column:
    """Words of a row taken in the last, partial epoch."""
    return (F.when(F.col("_key") < F.col("cut_key"), F.col("_size"))
            .when(F.col("_key") == F.col("cut_key"), F.round(F.col("_size") * F.col("cut_share")).cast("long"))
            .otherwise(F.lit(0).cast("long")))


def mix_amounts(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_epochs: int = 2,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 17) -> DataFrame:
    """Words that the mix takes from every document, repeats counted.

    Returns one row per input row: ``doc_id, size, source_size`` (longs), ``target`` (double, its
    source's) and ``taken`` (long). A document has the size 0 if its text is NULL or empty; a NULL source is a
    source of its own, the last one; rows that are equal in id and text share what is taken at a cut.
    The order inside a source is a hash of seed, id and text, so reruns agree. Other columns are not
    read; an empty table gives an empty result.
    """
    sized = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), *[
        c.alias(name) for name, c in _sized(docs, source_col, id_col, text_col, seed).items()]))
    cuts = cut_lineage(source_cuts(sized, list(weights), share, most_epochs))
    return (sized.alias("d").join(broadcast_if_small(cuts).alias("c"), F.expr("d._source <=> c._source"))
            .select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                    (F.col("epochs") * F.col("_size") + _last_epoch()).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_epochs: int = 2,
                    source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    A document at its source's cut comes once more with as many of its first words as the budget
    still allows. Texts stay where they are read: only one row per source is sent to them.
    """
    added = _sized(docs, source_col, id_col, text_col, seed)
    sized = cut_lineage(docs.select(*[c.alias(name) for name, c in added.items()]))
    cuts = cut_lineage(source_cuts(sized, list(weights), share, most_epochs))
    text = F.col("_doc")[text_col]
    first_words = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"[{BLANKS}]*[^{BLANKS}]+"), F.lit(0)),
                                       F.lit(1), F.greatest(F.lit(1), F.col("_part").cast("int"))), "")
    whole = F.array_repeat(text, F.col("epochs").cast("int") + F.when(F.col("_part") == F.col("_size"), 1).otherwise(0))
    taken = F.when((F.col("_part") > 0) & (F.col("_part") < F.col("_size")),
                   F.concat(whole, F.array(first_words))).otherwise(whole)
    changed = {text_col: F.col("_taken"), "n_chars": F.length("_taken").cast("long")}
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"), *[c.alias(name) for name, c in added.items()])
            .where("_size > 0").join(broadcast_if_small(cuts.withColumnRenamed("_source", "_from")), F.expr("_source <=> _from"))
            .withColumn("_part", _last_epoch()).withColumn("_taken", F.explode(taken))
            .select(*[changed.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns]))


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mix_amounts(spark.read.parquet(f"{source_dir}/documents.parquet"))
