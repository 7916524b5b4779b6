"""Document fingerprints by a homomorphic multiset hash of paragraphs.

A fingerprint is the sum of one wide vector per paragraph, so the order of paragraphs does
not matter, and a paragraph is put in or taken out by adding or subtracting its vector.
Two kinds of lanes make up a vector:

* identity lanes, a 512-bit hash of the paragraph, summed modulo 2**64: fingerprints are
  equal when, and practically only when, the paragraphs are;
* likeness lanes, in which each stretch of a few bytes, one from every byte of the paragraph,
  adds 1 or subtracts 1 at a hashed place, summed modulo 2**32: the squared length of the
  difference of two such sums estimates how many stretches differ.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

IDENTITY_LANES = 8
LIKENESS_LANES = 256
STRETCH_BYTES = 8
# Bytes looked at together, so that long texts take no more memory.
PORTION = 1 << 16


class Fingerprint:
    """A sum of paragraph vectors; ``+`` and ``-`` put paragraphs in and take them out."""

    def __init__(self, identity: np.ndarray, likeness: np.ndarray):
        self.identity, self.likeness = identity, likeness

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """The fingerprint of a text whose paragraphs are its lines; an empty text has none."""
        data = text.encode()
        if not data:
            return cls(np.zeros(IDENTITY_LANES, "<u8"), np.zeros(LIKENESS_LANES, "<i4"))
        hashes = b"".join(hashlib.blake2b(line, digest_size=8 * IDENTITY_LANES).digest() for line in data.split(b"\n"))
        return cls(np.frombuffer(hashes, "<u8").reshape(-1, IDENTITY_LANES).sum(axis=0, dtype="<u8"), _stretches(data))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity + other.identity, self.likeness + other.likeness)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity - other.identity, self.likeness - other.likeness)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and bool((self.identity == other.identity).all())

    def __str__(self) -> str:
        return base64.b64encode(self.identity.tobytes() + self.likeness.tobytes()).decode()

    def near(self, other: Fingerprint) -> float:
        """From 0 to 1: the estimated share of stretches, with repeats, that both have."""
        if self == other:
            return 1.0
        length = lambda lanes: float(np.square(lanes.astype("f8")).sum())
        both = length(self.likeness) + length(other.likeness)
        return max(0.0, 1.0 - length(self.likeness - other.likeness) / both) if both else 0.0


def _stretches(data: bytes) -> np.ndarray:
    """Likeness lanes.  A stretch is the STRETCH_BYTES bytes from any byte of a line on, or fewer
    where the line ends."""
    raw = np.frombuffer(data + b"\n" * STRETCH_BYTES, np.uint8)
    lanes = np.zeros(2 * LIKENESS_LANES, np.int64)
    for at in range(0, len(data), PORTION):
        part = raw[at : min(at + PORTION, len(data)) + STRETCH_BYTES - 1]
        seen = np.lib.stride_tricks.sliding_window_view(part, STRETCH_BYTES).copy().view("<u8").ravel()
        ends = np.flatnonzero(part == 10)
        for left in range(STRETCH_BYTES):
            short = ends - left
            seen[short[(short >= 0) & (short < len(seen))]] &= np.uint64((1 << 8 * left) - 1)
        seen = seen[part[: len(seen)] != 10]
        mixed = seen * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        lanes += np.bincount((mixed >> np.uint64(55)).astype(np.intp), minlength=len(lanes))
    return (lanes[1::2] - lanes[::2]).astype("<i4")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter of characters replaced by the first as many of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def next_to_each_other(docs: DataFrame, rows_per_range: int = 20_000) -> DataFrame:
    """Deal ``docs`` (doc_id, text) out so that each task sees a run of ascending ids, followed by
    the first document of the next run; the last run is followed by the very first document.

    Adds ``run`` and ``after``, true for the extra copies.  Texts are shuffled once.  Rows with
    equal ids are ordered by text, null ids come first.
    """
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((ends.n or 0) / rows_per_range))
    low, span = ends.low or 0, (ends.high or 0) - (ends.low or 0) + 1
    run = F.coalesce(F.floor((F.col("doc_id") - low).cast("double") * (tasks / span)).cast("int"), F.lit(-1))
    order = Window.orderBy("run")
    firsts = docs.groupBy(run.alias("run")).agg(F.min("doc_id").alias("first"))
    firsts = firsts.select("run", "first", F.coalesce(F.lag("run").over(order), F.max("run").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("to"))
    # One row per task, so it is small enough to broadcast however many documents there are.
    placed = docs.withColumn("run", run).join(F.broadcast(firsts.withColumnRenamed("run", "__run")), (F.col("run") == F.col("__run")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    places = F.filter(F.array(F.struct("run", F.lit(False).alias("after")), F.struct(F.col("to").alias("run"), F.lit(True).alias("after"))), lambda p: p["run"].isNotNull())
    return placed.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*").repartition(tasks, "run").sortWithinPartitions("run", "after", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare with both it and the next document.

    ``docs`` has doc_id and text; a null text is empty.  The edited text takes over a quarter of
    the next document's, by ascending id; the first follows the last.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the document before: id, text, run, fingerprint
        for batch in batches:
            rows = []
            for doc_id, text, run, after in zip(batch["doc_id"].tolist(), batch["text"], batch["run"], batch["after"], strict=True):
                text = text or ""
                own = Fingerprint.of(text)
                if held is not None and held[2] == run:
                    changed = edited(held[1], text)
                    other = Fingerprint.of(changed)
                    rows.append((held[0], len(held[1]), hashlib.sha256(changed.encode()).hexdigest(), str(held[3]), str(other), held[3].near(other), held[3].near(own)))
                held = None if after else (doc_id, text, run, own)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    # Ids travel as text: pandas would turn longs with nulls into doubles.
    dealt = next_to_each_other(docs.select("doc_id", "text")).withColumn("doc_id", F.col("doc_id").cast("string"))
    found = dealt.mapInPandas(compare, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``compare_with_edits`` of every row of ``<sf_dir>/documents.parquet``."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
