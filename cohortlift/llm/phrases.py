"""Phrases whose words stand together far more often than chance would have it.

Texts are read in blocks of a few megabytes, twice:

1. Words are counted.  The frequent ones of each language are numbered and sent to all tasks; a
   phrase with any other word can't be frequent.
2. Each block counts its runs of two to five frequent words, by their numbers.  Runs go to one of
   many ranges by their first three words, so longer runs are stored as one more word below a
   shorter one.  A range adds up the counts of all blocks and writes out its frequent phrases, each
   of them once.

Numbers stand for words exactly, so no count depends on hashes.

Scores need the counts of all parts of a phrase.  Parts are at least as frequent as the whole, so
the frequent phrases hold them all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage

LONGEST = 5  # words of a phrase
BLOCK_BYTES = 8 << 20  # text that is counted at once
HELD = 300_000  # words that a task counts before it hands them on
RANGE_BYTES = 6 << 20  # text for each range of runs in the shuffle
SPREAD = 64  # parts in which a language's phrases are ranked first

WORD, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = END
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Odd numbers have an inverse modulo 2^64, so a window's start can be divided out of its hash.
BYTE_BASE = 0x9E3779B97F4A7C15
STRIDE = 1 << 16

NONE = (1 << 32) - 1  # in place of a pair's third word


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


def _series(factor: int, length: int) -> np.ndarray:
    """1, factor, factor^2, ... modulo 2^64."""
    return np.cumprod(np.array([1] + [factor] * (length - 1), np.uint64))


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """base^exponent modulo 2^64."""
    strides = int(exponents.max(initial=0)) // STRIDE + 1
    return _series(base, STRIDE)[exponents % STRIDE] * _series(pow(base, STRIDE, 1 << 64), strides)[exponents // STRIDE]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words ``data[start:end]``, from the prefix polynomial of all bytes.

    ``starts`` and ``ends`` must ascend; only the prefixes at those places are held.
    """
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    before, powers = np.uint64(0), _series(BYTE_BASE, STRIDE)
    for begin in range(0, len(data), STRIDE):
        part = data[begin : begin + STRIDE]
        terms = BYTE_VALUES[part] * powers[: len(part)]
        prefix = np.concatenate([[before], before + np.cumsum(terms * np.uint64(pow(BYTE_BASE, begin, 1 << 64)))])
        for places, found in ((starts, at_start), (ends, at_end)):
            a, b = np.searchsorted(places, begin, "left"), np.searchsorted(places, begin + len(part), "right")
            found[a:b] = prefix[places[a:b] - begin]
        before = prefix[-1]
    return _mixed((at_end - at_start) * _powers(pow(BYTE_BASE, -1, 1 << 64), starts))


class Block:
    """The words of some texts."""

    def __init__(self, texts: pa.Array, langs: pa.Array, hash_bits: int = 64):
        self.data = b"\n".join(texts.cast(pa.large_binary()).to_pylist()).translate(LOWER)
        data = np.frombuffer(self.data, np.uint8)
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds == WORD, [False]]).view(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        sizes = pc.binary_length(texts.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        text_ends = np.cumsum(sizes + 1)
        coded = langs.dictionary_encode()
        self.langs = coded.dictionary.to_pylist()
        self.lang = coded.indices.to_numpy()[np.searchsorted(text_ends, self.starts, "right")]
        # Words with the same number stand in one piece of text.
        self.piece = np.searchsorted(np.flatnonzero(kinds == END), self.starts)
        self.words = word_hashes(data, self.starts, self.ends) & np.uint64((1 << 64) - (1 << (64 - hash_bits)))

    def word_numbers(self) -> np.ndarray:
        """One number for each word, equal for equal words only: words are compared with the first
        one of their hash."""
        _, first, number = np.unique(self.words, return_index=True, return_inverse=True)
        sizes, model = self.ends - self.starts, first[number]
        same = sizes == sizes[model]
        data = np.frombuffer(self.data, np.uint8)
        for a in range(0, len(sizes), STRIDE):
            part = np.flatnonzero(same[a : a + STRIDE]) + a
            within = np.arange(sizes[part].sum()) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
            differs = data[np.repeat(self.starts[part], sizes[part]) + within] != data[np.repeat(self.starts[model[part]], sizes[part]) + within]
            same[np.repeat(part, sizes[part])[differs]] = False
        others: dict[bytes, int] = {}
        for at in np.flatnonzero(~same):
            number[at] = len(first) + others.setdefault(self.data[self.starts[at] : self.ends[at]], len(others))
        return number

    def vocabulary(self) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """The different words of each language: languages, words, and how often they occur; and
        for every word of the texts its place in these lists."""
        keys = self.word_numbers() * len(self.langs) + self.lang
        _, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        words = [self.data[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first].tolist())]
        return self.lang[first], words, times, place

    def numbered(self, known: pa.Array) -> np.ndarray:
        """The texts as places of their words in ``known``, -1 for other words and between pieces."""
        lang, words, _, place = self.vocabulary()
        number = pc.index_in(_keys(pa.array(self.langs, pa.string()).take(pa.array(lang)), _strings(words)), value_set=known)
        at = np.arange(len(place)) + np.cumsum(np.diff(self.piece, prepend=self.piece[:1]) > 0)
        numbers = np.full(at.max(initial=0) + 1 + LONGEST, -1)
        numbers[at] = number.fill_null(-1).to_numpy(zero_copy_only=False)[place]
        return numbers


def _strings(words: list[bytes | None]) -> pa.Array:
    return pa.array(words, pa.binary()).view(pa.string())


def _keys(langs: pa.Array, words: pa.Array) -> pa.Array:
    """Languages and words in one string.  No word has a space, so the last one parts them."""
    return pc.binary_join_element_wise(langs, words, " ")


def _blocks(batches: Iterator[pa.RecordBatch], hash_bits: int) -> Iterator[Block]:
    """All texts in blocks of about BLOCK_BYTES; a longer text is a block of its own."""
    held, size = [], 0
    for batch in batches:
        start = 0
        for row, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            size += length
            if size >= BLOCK_BYTES:
                yield _block([*held, batch.slice(start, row + 1 - start)], hash_bits)
                held, size, start = [], 0, row + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield _block(held, hash_bits)


def _block(batches: list[pa.RecordBatch], hash_bits: int) -> Block:
    table = pa.Table.from_batches(batches)
    column = lambda name: pa.concat_arrays([c.cast(pa.large_string()) for c in table.column(name).chunks])
    return Block(column("text"), column("lang"), hash_bits)


def _word_counts(texts: DataFrame, least: int, hash_bits: int) -> DataFrame:
    """Words that occur ``least`` times in their language, and a row without a word for all words
    of a language: lang, phrase, times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, bytes | None]] = Counter()
        for block in _blocks(batches, hash_bits):
            lang, words, times = block.vocabulary()[:3]
            held.update({(x, None): t for x, t in zip(block.langs, np.bincount(block.lang, minlength=len(block.langs)).tolist())})
            held.update(dict(zip(zip([block.langs[i] for i in lang.tolist()], words), times.tolist())))
            if len(held) > HELD:
                yield _counted(held)
                held.clear()
        if held:
            yield _counted(held)

    counts = texts.mapInArrow(count, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return counts.where((F.col("times") >= least) | F.col("phrase").isNull())


def _counted(held: Counter) -> pa.RecordBatch:
    langs, words = zip(*held)
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), _strings(words), pa.array(held.values(), pa.int64())], ["lang", "phrase", "times"])


def _longer_counts(texts: DataFrame, frequent: pa.Table, least: int, hash_bits: int) -> DataFrame:
    """Runs of two to five words that occur ``least`` times in their language, one row for each:
    lang, phrase, words, times.  ``frequent`` holds lang and phrase of all words that do."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    shared = texts.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _keys(*(shared.value.column(name).combine_chunks() for name in ("lang", "phrase")))
        # A block's texts are let go before its runs are counted.
        for numbers in map(lambda block: block.numbered(known), _blocks(batches, hash_bits)):
            rows = [(r, parts) for r, parts in enumerate(_by_range(_runs(numbers), ranges)) if parts[0]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.list_(pa.binary())])], ["range", "parts"])

    def add_up(rows: pa.Table) -> pa.Table:
        return _phrases(rows.column("parts"), shared.value, least)

    counted = texts.mapInArrow(count, "range long, parts array<binary>")
    return counted.groupBy("range").applyInArrow(add_up, "lang string, phrase string, words int, times long")


def _runs(numbers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All different runs of two words, of three, and so on: the place of the run without its last
    word (for pairs: the first word), the last word, and how often the run occurs."""
    first = np.flatnonzero(numbers >= 0)
    place, found = numbers[first], []
    for n in range(1, LONGEST):
        goes_on = numbers[first + n] >= 0
        first, place = first[goes_on], place[goes_on]
        keys, place, times = np.unique(place << 32 | numbers[first + n], return_inverse=True, return_counts=True)
        found.append(((keys >> 32).astype(np.uint32), keys.astype(np.uint32), times.astype(np.uint32)))
    return found


def _by_range(runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ranges: int) -> Iterator[list[bytes]]:
    """The runs of each range.  Pairs and triples come first: their three words and times.  Then for
    four and five words: how many runs go on from each shorter one, their last words, and times."""
    (one, two, pair_times), (pair, three, triple_times), *longer = runs
    words = [np.concatenate(x) for x in ((one, one[pair]), (two, two[pair]), (np.full(len(one), NONE, np.uint32), three))]
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = _mixed(mixed + word + np.uint64(1))
    in_range = (mixed % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(in_range, kind="stable")
    cuts = np.searchsorted(in_range[order], np.arange(ranges + 1))
    columns = [(x[order], cuts) for x in (*words, np.concatenate([pair_times, triple_times]))]
    moved = _inverse(order)[len(one) :]
    for shorter, last, times in longer:
        below = moved[shorter]
        goes_on = np.bincount(below, minlength=len(order)).astype(np.uint32)
        order = np.argsort(below, kind="stable")
        columns.append((goes_on, cuts))
        cuts = np.concatenate([[0], np.cumsum(goes_on, dtype=np.int64)])[cuts]
        columns += [(last[order], cuts), (times[order], cuts)]
        moved = _inverse(order)
    for r in range(ranges):
        yield [_packed(x[cuts[r] : cuts[r + 1]]) for x, cuts in columns]


def _packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on, compressed: most high bytes are 0."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) if len(numbers) else b""


def _unpacked(parts: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(zlib.decompress(x), np.uint8).reshape(4, -1) for x in parts if x]
    return np.ascontiguousarray(np.concatenate([np.empty((4, 0), np.uint8), *planes], axis=1).T).view(np.uint32).ravel()


def _inverse(order: np.ndarray) -> np.ndarray:
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return places


def _phrases(parts: pa.ChunkedArray, frequent: pa.Table, least: int) -> pa.Table:
    """The frequent phrases of one range, from what ``_by_range`` gives for every block."""
    column = lambda i: _unpacked(pc.list_element(parts, i).to_pylist())
    langs, words = frequent.column("lang"), frequent.column("phrase")
    pairs, place = np.unique(column(0).astype(np.int64) << 32 | column(1), return_inverse=True)
    pair, third, times, place = _added(place, column(2), column(3), least)
    first, second = pairs[pair] >> 32, pairs[pair] & NONE
    lang = langs.take(pa.array(first))
    # A pair's third word is null, and left out.
    phrase = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), words.take(pa.array(third, mask=third == NONE)), " ", null_handling="skip")
    tables = [(lang, phrase, np.where(third == NONE, 2, 3), times)]
    for n in range(4, LONGEST + 1):
        at = 4 + 3 * (n - 4)
        shorter, last, times, place = _added(np.repeat(place, column(at)), column(at + 1), column(at + 2), least)
        lang = lang.take(pa.array(shorter))
        phrase = pc.binary_join_element_wise(phrase.take(pa.array(shorter)), words.take(pa.array(last)), " ")
        tables.append((lang, phrase, np.full(len(times), n), times))
    return pa.concat_tables(pa.table({"lang": x, "phrase": p, "words": pa.array(n, pa.int32()), "times": t}) for x, p, n, t in tables)


def _added(shorter: np.ndarray, last: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Frequent runs with their counts added up: shorter run, last word, times; and for every row
    given its place among these, or -1.  Runs that go on from a rare one (-1) are rare too."""
    place = np.full(len(shorter), -1)
    held = np.flatnonzero(shorter >= 0)
    keys, run = np.unique(shorter[held] << 32 | last[held], return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, run, times[held].astype(np.int64))
    chosen = total >= least
    place[held] = np.where(chosen, np.cumsum(chosen) - 1, -1)[run]
    return keys[chosen] >> 32, keys[chosen] & NONE, total[chosen], place


def frequent_phrases(docs: DataFrame, least: int = 100, hash_bits: int = 64) -> DataFrame:
    """All runs of one to five words that occur ``least`` times in their language, in lower case
    (A-Z only): lang, phrase (joined by spaces), words, times; and for each language one row
    without a phrase, whose ``times`` counts all its words.

    Words are what spaces and tabs separate; runs don't go beyond ``. , ; : ! ?`` or a line.  A null
    lang is ``und``, a null text is empty, and every row counts, also repeated ones.  Only the
    columns text and lang are read.  Every task holds the list of frequent words.  Hashes of words
    keep ``hash_bits`` bits; fewer make more work, never other results.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = cut_lineage(_word_counts(texts, least, hash_bits))
    # The most frequent words get the smallest numbers, which compress best.
    frequent = counts.where(F.col("phrase").isNotNull()).orderBy(F.desc("times")).select("lang", "phrase").toArrow()
    single = counts.select("lang", "phrase", F.col("phrase").isNotNull().cast("int").alias("words"), "times")
    return single.union(_longer_counts(texts, frequent, least, hash_bits))


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two to five words: lang, rank, phrase, a, l, r, n, score.

    Of n words of the language, the phrase occurs a times, and its two parts l and r times, cut
    where the score floor(1000 * a * n / (l * r)) is lowest (of equals: the shortest first part).
    A phrase that occurs only within a longer frequent one is left out.  Order: score and a
    descending, then the phrase's bytes.  Input as for ``frequent_phrases``; languages without
    frequent phrases have no rows.
    """
    counts = cut_lineage(frequent_phrases(docs, least))
    frequent = counts.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    joined = lambda part: F.array_join(part, " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = frequent.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"), cut).select(
        "*", joined(F.slice(words, F.lit(1), F.col("k"))).alias("left"), joined(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k"))).alias("right")
    )
    part = lambda side, count: frequent.select("lang", F.col("phrase").alias(side), F.col("times").alias(count))
    cuts = cut_lineage(cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    # A phrase inside any longer one that is as frequent is inside one that is one word longer.
    longer = lambda side, count, k: cuts.where((F.col("a") == F.col(count)) & k & (F.col("words") > 2)).select("lang", F.col(side).alias("phrase"))
    covered = longer("left", "l", F.col("k") == F.col("words") - 1).union(longer("right", "r", F.col("k") == 1)).distinct()
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("times").alias("n"))  # one row a language
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    # 1000 * a stays a decimal of 38 digits times n, and l * r too.
    scored = cuts.join(totals, "lang").withColumn("above", (F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)")) * F.col("n").cast("decimal(17,0)"))
    scored = scored.withColumn("below", wide("l") * wide("r")).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).join(covered, ["lang", "phrase"], "left_anti")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranking parts of a language first leaves few rows for the task that ranks all of it.
    salted = ranked.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))
    for keys in (["lang", "part"], ["lang"]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return salted.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``collocations`` of ``<sf_dir>/documents.parquet``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
