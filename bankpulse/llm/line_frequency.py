"""Quality rules from counts in each text and from how often its lines recur across a host's documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside nested lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.when(F.btrim(text, F.lit(BLANKS)) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.btrim(text, F.lit(BLANKS)), BETWEEN_WORDS))


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(marked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        steps = _let(starts, lambda p: F.transform(
            p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(at - F.get(p, k - 1), F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(counted).cast("long")


def _normal_line(line: Column) -> Column:
    return F.regexp_replace(F.lower(F.btrim(line, F.lit(BLANKS))), r"[0-9]+|[\x20\x09-\x0D]{2,}", " ")


def line_frequency_verdicts(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                            min_documents: int = 20, min_share: float = 0.005, least_left: float = 0.3) -> DataFrame:
    """Judge documents by their own counts and by what is left without the lines their host repeats.

    A line (lower-cased, digits and runs of white space blanked) is removed where it occurs in more
    than ``min_documents`` documents of a host and in more than ``min_share`` of them. Equal texts
    count as one document, so copies alone make no line frequent. A document of which less than
    ``least_left`` of the characters in lines stay is rejected.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` (longs), ``left_share`` (double), ``base_failed`` and ``kept``. A NULL text
    has no words and fails; a NULL host is a host of its own; repeated ids keep their rows; other
    columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = _let(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                   _repeated_words(w).alias("n_repeat_words")))
    lines = _let(filled, lambda some: F.struct(
        (F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
        F.transform(some, lambda x: F.struct(F.xxhash64(_normal_line(x)).alias("line"), F.length(x).alias("chars"))).alias("all")))
    measured = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.col(host_col).cast("string").alias("host"), F.xxhash64(text).alias("copy"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        counts.alias("counts"), lines.alias("lines")))

    hosts = measured.groupBy("host").agg(F.count_distinct("copy").alias("documents"))
    each = measured.select("row", "host", "copy", F.explode("lines.all").alias("x")).select(
        "row", "host", "copy", "x.line", "x.chars")
    frequent = (each.select("host", "line", "copy").distinct().groupBy("host", "line").count()
                .where(F.col("count") > min_documents).alias("l")
                .join(hosts.alias("h"), F.expr("l.host <=> h.host"))
                .where(F.col("count") > min_share * F.col("documents")).select("l.host", "line"))
    removed = (each.alias("e").join(frequent.alias("f"), F.expr("e.line = f.line AND e.host <=> f.host"), "left_semi")
               .groupBy("row").agg(F.sum("chars").alias("removed")))
    total = F.aggregate("lines.all", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(removed, "row", "left")
            .select("doc_id", "counts.n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "counts.n_repeat_words",
                    F.when(total > 0, 1 - F.coalesce("removed", F.lit(0)) / total).otherwise(F.lit(0.0)).alias("left_share"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= least_left)))


def line_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, each source being a host."""
    return line_frequency_verdicts(spark.read.parquet(f"{source_dir}/documents.parquet"))
