"""Hashes of word windows, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What lies between words, which are runs of digits, a-z and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Bytes of text up to which a table of templates or test items is broadcast.
BROADCAST_BYTES = 8 << 20


def lowered(text: Column) -> Column:
    """A-Z in lower case; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def words(text: Column) -> Column:
    """Words of the text, and empty strings where it begins or ends otherwise."""
    return F.split(lowered(text), BETWEEN)


def n_words(text: Column) -> Column:
    return F.size(F.array_remove(words(text), "")).cast("long")


def word_hashes(text: Column) -> Column:
    """One hash for each word of the text."""
    return F.array_remove(F.transform(words(text), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def window_places(texts: DataFrame, keys: list[str], masks: list[str]) -> DataFrame:
    """All word windows of ``text``: ``keys``, mask (its number), place (of the first word) and hash.

    A mask is a string of 1s and 0s; words under a 0 do not count.  All masks are equally long,
    and a text with fewer words than that has no window.
    """
    span = len(masks[0])
    hashed = texts.select(*keys, word_hashes(F.col("text")).alias("__words"))
    word, size = F.col("__words"), F.size("__words")

    def window(first: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(m), *(word[first + at] for at, used in enumerate(mask) if used == "1")) for m, mask in enumerate(masks)))

    # Nothing but the keys may stand beside the generator, or each row would carry all words.
    windows = F.when(size >= span, F.transform(F.sequence(F.lit(0), size - span), window))
    return hashed.select(*keys, F.posexplode(windows).alias("place", "__hashes")).select(*keys, "place", F.posexplode("__hashes").alias("mask", "hash"))


def small_side(table: DataFrame, source: DataFrame, text: str = "text") -> DataFrame:
    """``table``, marked for broadcasting if the texts in ``source`` that it comes from are small
    enough; otherwise the join shuffles both sides."""
    size = source.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
