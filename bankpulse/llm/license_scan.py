"""Find licence notices in texts: shared word k-grams vote for the diagonal on which a notice lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence; each place where one stands counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Opening or defining passages of licences as they are published.
NOTICES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2-text": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                     "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
                     "distributed under the License is distributed on an \"AS IS\" BASIS",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "gpl": "This work is licensed under the GNU General Public License",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "all rights reserved",
}


def license_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.filter(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), upper, lower), BETWEEN_WORDS), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    rolled = F.get(F.transform(F.array(hashes), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (GRAM - 1)), lambda i: F.xxhash64(F.slice(h, i, GRAM)))), F.lit(0))
    return F.when(F.size(words) >= GRAM, rolled).otherwise(F.array().cast("array<bigint>"))


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``gram, template, label, exact, length, at``: every k-gram position of the phrases and notices."""
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases.items(), *notices.items()])]
    words = license_words(F.col("text"))
    return (spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
            .select("template", "label", "exact", F.size(words).alias("length"), F.posexplode(_grams(words)).alias("at", "gram")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  max_shift: int = 3, least_share: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label documents by the licence phrases and notices in them.

    All k-grams of the texts are joined with those of the templates. Equal k-grams vote for a diagonal, the
    place where the template would start. A phrase stands where all its k-grams vote for one
    diagonal. For longer notices, diagonals up to ``max_shift`` words apart are merged, so a word more or
    less does no harm; a merged span counts if it holds at least ``least_share`` of the notice's k-grams and
    is no more than half as long again as the notice.

    Returns one row per input row: ``doc_id, n_words, n_base`` (places of phrases), ``first_word, last_word``
    (their smallest and largest start), ``base_labels, labels`` (comma-joined) and ``score`` (the largest
    share found, 1 for a phrase, else 0). NULL and empty texts have no words and labels; repeated rows get
    equal results; NULL ids are kept; other columns are not read; an empty table gives an empty result.
    """
    templates = template_grams(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))
    hits = (rows.select("row", F.posexplode(_grams(license_words(F.col("text")))).alias("place", "gram"))
            .join(F.broadcast(templates), "gram")
            .select("row", "template", "label", "exact", "length", "at", "place", (F.col("place") - F.col("at")).alias("diagonal")).distinct())

    whole = (F.col("length") - (GRAM - 1))
    base = (hits.where("exact").groupBy("row", "label", "length", "diagonal").agg(F.count(F.lit(1)).alias("votes"))
            .where(F.col("votes") == whole)
            .select("row", "label", F.col("diagonal").alias("start"), F.lit(True).alias("base"), F.lit(1.0).alias("share")))

    along = Window.partitionBy("row", "template").orderBy("diagonal", "place")
    merged = (hits.where("not exact")
              .withColumn("new", (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along), F.lit(0)) > max_shift).cast("int"))
              .withColumn("group", F.sum("new").over(along))
              .groupBy("row", "template", "label", "length", "group")
              .agg(F.count_distinct("at").alias("votes"), F.min("place").alias("start"), F.max("place").alias("end")))
    spans = (merged.where((F.col("votes") >= least_share * whole) & (F.col("end") - F.col("start") + GRAM <= 1.5 * F.col("length")))
             .select("row", "label", "start", F.lit(False).alias("base"), (F.col("votes") / whole).alias("share")))

    found = base.union(spans).groupBy("row").agg(
        F.count(F.when(F.col("base"), 1)).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    return (rows.select("doc_id", "row", F.size(license_words(F.col("text"))).cast("long").alias("n_words")).join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
