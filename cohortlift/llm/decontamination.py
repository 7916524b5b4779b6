"""Benchmark decontamination by spaced seeds and a check of the words around them.

A seed is a pair of three-word windows at a set distance; the words between them do not count,
so it matches although some were replaced.  Documents and benchmark items that share a seed are
laid over each other there and compared word by word, and an overlap counts if it is long enough
and most of its words are equal.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage
from cohortlift.llm.word_grams import small_side, word_hashes

# Words from one window of a seed to the other.  Any 13 or more words of which four in five are
# equal hold such a pair; shorter items, which count as a whole, need the close pairs too.
DISTANCES = (3, 6, 9, 12, 15)
CLOSE_DISTANCES = (1, 4, 7)
SHORT_ITEM = 13

# Items with fewer words say too little to tell a leak from common speech.
LEAST_ITEM_WORDS = 8

# Hits up to which they are broadcast to the documents.
BROADCAST_HITS = 200_000


def seed_places(texts: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    """All three-word windows of ``__words``: ``keys``, place, hash, and as ``ahead_<n>`` the hash
    of the window ``n`` words on, null past the end.  ``prefix`` goes before the new names."""
    word, size, grams = F.col("__words"), F.size("__words"), F.col("__grams")
    hashes = F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(word[i], word[i + 1], word[i + 2])))
    # Shifted copies are zipped in compiled code; a lambda would be interpreted for every word.
    ahead = (F.slice(grams, n + 1, F.size(grams)).alias(f"{prefix}ahead_{n}") for n in DISTANCES + CLOSE_DISTANCES)
    seeds = F.arrays_zip(grams.alias(f"{prefix}hash"), *ahead)
    # Nothing but the keys may stand beside the generator, or each row would carry all words.
    return texts.select(*keys, hashes.alias("__grams")).select(*keys, F.posexplode(seeds).alias(f"{prefix}place", "__seed")).select(*keys, f"{prefix}place", "__seed.*")


def longest_stretch(n: Column, unequal: Column, min_share: float) -> Column:
    """The longest stretch of ``n`` compared words with ``min_share`` of them equal, as a struct of
    start and length; ``unequal`` has the places of the others, ascending.

    Each place has a balance that rises with equal words and falls with others, so that a stretch
    has enough equal words if it ends no lower than it starts.  By ascending balance, the first
    start so far is the best for each end.
    """
    share = Fraction(str(min_share))
    balance = lambda place, others: ((share.denominator - share.numerator) * place - share.denominator * others).cast("long").alias("balance")
    mark = lambda place, others, end: F.struct(balance(place, others), F.lit(end).alias("end"), place.cast("int").alias("place"))
    marks = F.array_sort(F.concat(
        F.array(mark(F.lit(0), F.lit(0), False), mark(n, F.size(unequal), True)),
        F.transform(unequal, lambda at, i: mark(at + 1, i + 1, False)),
        F.transform(unequal, lambda at, i: mark(at, i, True)),
    ))
    state = lambda first, start, length: F.struct(first.alias("first"), start.alias("start"), length.alias("length"))
    step = lambda s, m: (
        F.when(~m["end"], state(F.least(s["first"], m["place"]), s["start"], s["length"]))
        .when(m["place"] - s["first"] > s["length"], state(s["first"], s["first"], m["place"] - s["first"]))
        .otherwise(s)
    )
    return F.aggregate(marks, state(n.cast("int"), F.lit(0), F.lit(0)), step)


def overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """Documents that hold passages of benchmark items: doc_id, __text (hash of the text),
    item_id, first_word, n_words and share.

    A passage has at least ``min_words`` words, or the whole item if that is shorter, and
    ``min_share`` of them are equal in place; with lower limits than the given ones some may be
    missed.  Letter case and punctuation do not matter.  Null and empty texts, and items with
    fewer than LEAST_ITEM_WORDS words, match nothing.  Of several overlaps with an item the longest
    is returned, without unequal words at its ends as far as it stays long enough; repeated rows
    are returned once.
    """
    texts = benchmark.select("item_id", "text").dropDuplicates()
    items = texts.select("item_id", F.xxhash64("text").alias("__item"), word_hashes(F.col("text")).alias("__words"))
    items = items.withColumn("item_words", F.size("__words")).where(F.col("item_words") >= LEAST_ITEM_WORDS)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("__text"), "text")
    windows = seed_places(keyed.select("doc_id", "__text", word_hashes(F.col("text")).alias("__words")), ["doc_id", "__text"])
    tests = seed_places(items, ["item_id", "__item", "item_words"], "item_")
    meets = lambda distances: F.greatest(*(F.coalesce(F.col(f"ahead_{n}") == F.col(f"item_ahead_{n}"), F.lit(False)) for n in distances))
    hits = windows.join(small_side(tests, texts), (F.col("hash") == F.col("item_hash")) & (meets(DISTANCES) | (F.col("item_words") < SHORT_ITEM) & meets(CLOSE_DISTANCES)))
    hits = hits.select("doc_id", "__text", "item_id", "__item", "item_words", (F.col("place") - F.col("item_place")).alias("offset")).distinct()
    # One row per document, so that its words are taken apart once for all its hits.
    hits = cut_lineage(hits.groupBy(F.col("doc_id").alias("__id"), F.col("__text").alias("__hash")).agg(F.collect_list(F.struct("item_id", "__item", "item_words", "offset")).alias("__hits")))
    n_hits = hits.agg(F.sum(F.size("__hits"))).first()[0] or 0
    hit_docs = keyed.join(F.broadcast(hits) if n_hits <= BROADCAST_HITS else hits, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")))
    hit_docs = hit_docs.select("doc_id", "__text", "__hits", word_hashes(F.col("text")).alias("__words"))

    def laid_over(hit: Column) -> Column:
        first = F.greatest(hit["offset"], F.lit(0))
        end = F.least(F.size("__words"), hit["offset"] + hit["item_words"])
        return F.struct(hit["item_id"].alias("item_id"), hit["__item"].alias("__item"), first.alias("first"), (first - hit["offset"]).alias("item_first"), F.slice("__words", first + 1, end - first).alias("piece"))

    pieces = hit_docs.select("doc_id", "__text", F.explode(F.transform("__hits", laid_over)).alias("hit")).select("doc_id", "__text", "hit.*")
    theirs = items.select(F.col("item_id").alias("__item_id"), F.col("__item").alias("__item_hash"), F.col("__words").alias("item"), "item_words")
    pairs = pieces.join(small_side(theirs, texts), F.col("item_id").eqNullSafe(F.col("__item_id")) & (F.col("__item") == F.col("__item_hash")))
    kept = ["doc_id", "__text", "item_id", "first", "least"]
    unequal = F.filter(F.sequence(F.lit(0), F.size("piece") - 1), lambda i: F.col("piece")[i] != F.col("item")[F.col("item_first") + i])
    compared = pairs.withColumn("least", F.least(F.lit(min_words), "item_words")).select(*kept, F.size("piece").alias("n"), unequal.alias("unequal"))
    found = compared.select(*kept, "unequal", longest_stretch(F.col("n"), F.col("unequal"), min_share).alias("best")).where("best.length >= least")
    start, end = F.col("best.start"), F.col("best.start") + F.col("best.length")
    equal = F.array_except(F.sequence(start, end - 1), "unequal")
    found = found.select(*kept, end.alias("end"), equal.alias("equal"))
    length = F.greatest(F.col("least"), F.array_max("equal") - F.array_min("equal") + 1)
    found = found.select(*kept, "end", F.array_min("equal").alias("start"), length.alias("n_words"), F.size("equal").alias("n_equal"))
    first = F.col("first") + F.least(F.col("start"), F.col("end") - F.col("n_words"))
    best = F.max(F.struct("n_words", "n_equal", (-first).alias("first"))).alias("best")
    return found.groupBy("doc_id", "__text", "item_id").agg(best).select(
        "doc_id", "__text", "item_id", (-F.col("best.first")).alias("first_word"), "best.n_words", (F.col("best.n_equal") / F.col("best.n_words")).alias("share")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``overlaps`` finds."""
    found = overlaps(docs, benchmark).select(F.col("doc_id").alias("__id"), "__text").distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text")), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlaps of ``<sf_dir>/documents.parquet`` with ``<sf_dir>/benchmark.parquet``: one row per
    document and item, with the passage's first word in the document, its length and the share of
    equal words."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return overlaps(docs, benchmark).drop("__text")
