"""Near-duplicate documents by MinHash with tensored banding.

Candidates share a table key, which is a pair of bands: one from each of two small
collections of minhashes.  ``m`` bands in each give ``m * m`` tables for ``2 * m`` bands'
worth of hashing.  Groups of documents joined by candidate keys are then compared on their
full shingle sets, in blocks, so that only links that hold connect documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage
from cohortlift.llm.components import connected_components

BAND_HASHES = 3
# Chance that the tables miss a pair that is just similar enough.
MISSED = 1e-4
# Shingles in a block; a comparison holds two blocks.
BLOCK_SHINGLES = 200_000

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_DRAW = np.random.default_rng(20)
_PLACES = _DRAW.integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands(percent: int) -> int:
    """Bands in each collection, so that pairs at ``percent`` similarity are missed with a chance
    of at most MISSED."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - (percent / 100) ** BAND_HASHES))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words, A-Z in lower case.  A
    text with fewer words is one shingle; without a word there is none."""
    found = _WORDS.findall((text or "").translate(_LOWER))
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed += hashed[i : len(found) - size + 1 + i] * _PLACES[i]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * _PLACES[-1])


def _minhashes(own: np.ndarray, n: int) -> np.ndarray:
    draw = np.random.default_rng(6)
    factors = draw.integers(1 << 31, size=(n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(1 << 32, size=(n, 1), dtype=np.uint32)
    folded = ((own ^ (own >> np.uint64(29))) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    least = np.full(n, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), 4096):
        np.minimum(least, (folded[start : start + 4096] * factors + shifts).min(axis=1), out=least)
    return least


def row_key() -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64("doc_id", "text")


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each of ``docs`` (doc_id, text): row_key, n_shingles, shingle_set (a hash of the set; null if it is
    empty), and the band hashes ``left`` and ``right``."""
    m = bands(percent)

    @F.pandas_udf("n_shingles long, shingle_set long, left array<long>, right array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingles(text, words)
            if not len(own):
                rows.append((0, None, None, None))
                continue
            least = _minhashes(own, 2 * m * BAND_HASHES).reshape(2 * m, -1)
            band = [xxhash.xxh64_intdigest(x.tobytes()) >> 1 for x in least]
            rows.append((len(own), xxhash.xxh3_64_intdigest(own.tobytes()) >> 1, band[:m], band[m:]))
        found = pd.DataFrame(rows, columns=["n_shingles", "shingle_set", "left", "right"])
        return found.astype({"shingle_set": "Int64"})

    return docs.select("doc_id", row_key().alias("row_key"), sketch("text").alias("s")).select("doc_id", "row_key", "s.*")


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that join all of ``sets`` (shingle_set, left, right) with a table key in common.

    Bands that no other set has are dropped before they are paired.  Each key's sets are tied to
    the smallest one, so a key shared by n sets makes n edges.
    """
    side = lambda name: F.transform(name, lambda band, i: F.struct(F.lit(name).alias("side"), i.alias("slot"), band.alias("band")))
    single = sets.select("shingle_set", F.explode(F.concat(side("left"), side("right"))).alias("x")).select("shingle_set", "x.*")
    shared = single.groupBy("side", "slot", "band").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    of = lambda name: F.collect_list(F.when(F.col("side") == name, F.xxhash64("slot", "band"))).alias(name)
    live = single.join(shared, ["side", "slot", "band"]).groupBy("shingle_set").agg(of("left"), of("right"))
    pairs = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    keys = live.select("shingle_set", F.explode(pairs).alias("key"))
    first = keys.groupBy("key").agg(F.min("shingle_set").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(first, "key").select(F.col("shingle_set").alias("a"), "b").where("a != b").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component numbers of ``sets``, joined where 100 * intersection >= ``percent`` * union.

    Goes from set to set and compares each with all that no link has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    component, marked = np.full(len(sets), -1), np.zeros(ids.max() + 1, np.int32)
    rest, rest_ids = np.arange(len(sets)), ids
    queue: list[int] = []
    while len(rest) or queue:
        if not queue:
            component[rest[0]] = rest[0]
            queue.append(rest[0])
            rest, rest_ids = rest[1:], rest_ids[sizes[rest[0]] :]
        at = queue.pop()
        if not len(rest):
            continue
        own = ids[starts[at] : starts[at + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[rest_ids], np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]))
        marked[own] = 0
        near = 100 * common >= percent * (sizes[rest] + sizes[at] - common)
        if near.any():
            component[rest[near]] = component[at]
            queue.extend(rest[near])
            rest_ids, rest = rest_ids[np.repeat(~near, sizes[rest])], rest[~near]
    return component


def verified_edges(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between shingle sets that are linked on their full sets.

    ``groups`` has row_key, shingle_set, n_shingles and component, the group of candidates
    that a set is in.  A group is dealt out over blocks of BLOCK_SHINGLES, and each pair of blocks
    is compared in a task of its own.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("shingle_set"), "blocks"))
    dealt = dealt.select(
        "row_key", "shingle_set", "component",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "block").alias("low"), F.greatest(b, "block").alias("high")))).alias("pair"),
    )
    texts = docs.select("text", row_key().alias("row_key")).join(dealt, "row_key")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("shingle_set")
        nodes = group["shingle_set"].to_numpy()
        component = linked([shingles(t, words) for t in group["text"]], percent)
        joined = component != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[joined], "b": nodes[component[joined]]})

    return texts.select("text", "shingle_set", "component", "pair.low", "pair.high").groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles are at least ``percent`` similar.

    Returns doc_id, row_key, n_shingles, component (any number that linked rows share; null without
    a word), component_id (the smallest doc_id that links reach, the document's own included) and
    kept (whether that is the document itself).  Texts without a
    word, null ones among them, are linked with nothing.  Rows with equal ids and texts are linked
    with each other; a null id counts as larger than all others.
    """
    sketched = cut_lineage(sketches(docs, words, percent))
    first = F.min(F.struct("row_key", "n_shingles", "left", "right")).alias("x")
    sets = sketched.where("shingle_set is not null").groupBy("shingle_set").agg(first).select("shingle_set", "x.*")
    groups = connected_components(candidate_edges(sets)).withColumnRenamed("node", "shingle_set")
    candidates = cut_lineage(sets.drop("left", "right").join(groups, "shingle_set"))
    found = connected_components(verified_edges(docs, candidates, words, percent)).withColumnRenamed("node", "shingle_set")
    labelled = sketched.drop("left", "right").join(found, "shingle_set", "left").withColumn("component", F.coalesce("component", "shingle_set"))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "row_key", "n_shingles", "component", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest doc_id.

    Texts without a word stay, but of rows with equal ids and texts only one does.
    """
    found = near_duplicate_components(docs, words, percent)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    chosen = found.groupBy(F.coalesce("component", "row_key").alias("component"), F.col("component").isNull()).agg(F.min(rank).alias("x"))
    chosen = chosen.select(F.col("x.row_key").alias("__row")).distinct()
    return docs.withColumn("__row", row_key()).join(chosen, "__row").dropDuplicates(["__row"]).select(*docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of ``<sf_dir>/documents.parquet`` on three-word shingles at 85 %."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_components(docs, words=3, percent=85).drop("row_key", "component")
