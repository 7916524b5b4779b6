"""License detection by diagonal voting.

All windows of GRAM words of a document are joined with the windows of license templates.
Hits of one template on one diagonal, the offset between the two places, vote together.  A
phrase stands where its diagonal has all votes.  For longer notices neighbouring diagonals are
merged, since a word put in or left out moves what follows to the next one, and a merged span
counts if it covers enough of the template without being much longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlift.llm.word_grams import n_words, small_side, window_places

GRAM = 3

# Phrases that name a license wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Characteristic sentences of common license texts and notices.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license version 3": "agpl-3",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-2",
}


def license_spans(docs: DataFrame, gap: int = 3, min_cover: float = 0.8, whole_below: int = 10) -> DataFrame:
    """License spans in ``docs`` (doc_id, text): doc_id, __text (hash of the text), phrase (null for
    notices), label, first_word, last_word and cover.

    Phrases are found as they stand.  Notices may differ: diagonals up to ``gap`` apart are merged,
    and ``min_cover`` of the template's windows must be found, or all if it has fewer than
    ``whole_below`` of them.  Repeated rows are returned once.
    """
    rows = [(t, label, t in PHRASES, len(t.split()) - GRAM + 1) for t, label in (PHRASES | NOTICES).items()]
    templates = docs.sparkSession.createDataFrame(rows, "text string, label string, is_phrase boolean, windows int")
    votes = window_places(templates, ["text", "label", "is_phrase", "windows"], ["1" * GRAM]).withColumnsRenamed({"text": "template", "place": "at"})
    windows = window_places(docs.select("doc_id", "text", F.xxhash64("text").alias("__text")), ["doc_id", "__text"], ["1" * GRAM])
    key = ["doc_id", "__text", "template", "label", "is_phrase", "windows"]
    hits = windows.join(small_side(votes, templates), ["hash", "mask"]).select(*key, (F.col("place") - F.col("at")).alias("diagonal"), "at").distinct()
    diagonals = hits.groupBy(*key, "diagonal").agg(F.sort_array(F.collect_list("at")).alias("at"))
    along = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.col("is_phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > gap, F.lit(False))
    spans = (
        diagonals.withColumn("__apart", apart.cast("int"))
        .withColumn("span", F.sum("__apart").over(along))
        .groupBy(*key, "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("votes"),
            F.min(F.col("diagonal") + F.element_at("at", 1)).alias("first_word"),
            (F.max(F.col("diagonal") + F.element_at("at", -1)) + GRAM - 1).alias("last_word"),
        )
    )
    enough = F.when(F.col("is_phrase") | (F.col("windows") < whole_below), F.col("windows")).otherwise(min_cover * F.col("windows"))
    return spans.where((F.col("votes") >= enough) & (F.col("last_word") - F.col("first_word") <= 1.5 * (F.col("windows") + GRAM))).select(
        "doc_id", "__text", F.when(F.col("is_phrase"), F.col("template")).alias("phrase"), "label", "first_word", "last_word", (F.col("votes") / F.col("windows")).alias("cover")
    )


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (the first and last such place, else null), base_labels, labels (with those of notices; sorted
    and comma-joined, empty if none) and score (the best cover, 0 if nothing was found).

    A null text has no words.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    base = F.col("phrase").isNotNull()
    found = license_spans(docs).groupBy(F.col("doc_id").alias("__id"), "__text").agg(
        F.count("phrase").alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("cover").alias("score"),
    )
    counted = docs.select("doc_id", n_words(F.col("text")).alias("n_words"), F.xxhash64("text").alias("__hash"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__text")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``scan_documents`` of every row of ``<sf_dir>/documents.parquet``."""
    return scan_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
