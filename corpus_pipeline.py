"""From raw documents to training tokens, in stages.

Each stage takes all that the one before kept, and its result is written as Parquet before the
next reads it, so that no stage is computed again for a later one or after an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import checkpoint_root
from cohortlift.llm.byte_bpe import encode_documents
from cohortlift.llm.byte_language import with_known_language
from cohortlift.llm.decontamination import without_benchmark
from cohortlift.llm.near_duplicates import one_of_each


def in_small_batches(spark: SparkSession) -> None:
    """Hand documents to Python workers a thousand at a time for the rest of the session: they can be
    long, and a batch is held several times over on its way."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language: empty ones and those without a letter."""
    in_small_batches(spark)
    return with_known_language(docs)


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    in_small_batches(spark)
    return one_of_each(docs)


def unseen_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark in ``<sf_dir>/benchmark.parquet``."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts: doc_id, lang, source, n_tokens, token_ids."""
    in_small_batches(spark)
    encoded = encode_documents(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("known language", known_language),
    ("unique texts", unique_texts),
    ("unseen texts", unseen_texts),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``.  Stage results are written below
    ``spark.checkpoint.dir``, in a new folder for each run."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/cohortlift/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
