"""Phrases against counts over all runs of words, on small invented texts."""

import random
import re
from collections import Counter

from cohortlift.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def invented(rows=400):
    """Texts in which some words keep company, with odd separators, letters and rows."""
    draw = random.Random(7)
    words = ["New York", "new", "york", "city", "Über uns", "über", "a", "b", "a b a b", "the end of the day", "naïve x", "İ"]
    between = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", ";"]
    texts = ["".join(draw.choice(words) + draw.choice(between) for _ in range(draw.randrange(40))) for _ in range(rows)]
    langs = [draw.choice(["en", "de", None, "und"]) for _ in texts]
    return [*zip(texts, langs), (None, "en"), ("", None), (" .", "xx"), *[("one two three", "en")] * 30]


def counted(rows):
    times, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    return times, total


def best_phrases(rows, least, best):
    times, total = counted(rows)
    candidates = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    inner = {
        (lang, words[i:j])
        for (lang, words), a in candidates.items()
        for i in range(len(words))
        for j in range(i + 1, len(words) + 1)
        if j - i < len(words) and a >= times[lang, words[i:j]]
    }
    found = {}
    for (lang, words), a in candidates.items():
        if (lang, words) not in inner:
            part = lambda *cut: times[lang, words[slice(*cut)]]
            score, k = min((1000 * a * total[lang] // (part(k) * part(k, None)), k) for k in range(1, len(words)))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), part(k), part(k, None)))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1)
    }


def table(spark, rows):
    return spark.createDataFrame([(t, x, 1, "clash") for t, x in rows], "text string, lang string, words int, phrase string").repartition(5)


def test_best_phrases_equal_those_of_all_counts(spark):
    rows = invented()
    for best in (2000, 7):
        assert {tuple(r) for r in phrases.collocations(table(spark, rows), least=25, best=best).collect()} == best_phrases(rows, 25, best)


def test_runs_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    rows = invented(150)
    times, total = counted(rows)
    want = {(lang, " ".join(words), len(words), n) for (lang, words), n in times.items() if n >= 10} | {(x, None, 0, n) for x, n in total.items() if n}
    for bits in (64, 3):
        got = {tuple(r) for r in phrases.frequent_phrases(table(spark, rows), 10, hash_bits=bits).collect() if r.times}
        assert got == want
    monkeypatch.setattr(phrases, "BYTE_VALUES", phrases.BYTE_VALUES * 0)  # all words have one hash
    block = phrases.Block(phrases.pa.array(["one two one", "two"]), phrases.pa.array(["en", "en"]))
    number = block.word_numbers()
    assert len(set(block.words)) == 1 and number[0] == number[2] != number[1] == number[3]


def test_small_blocks_and_many_ranges_change_nothing(spark, monkeypatch):
    rows = invented(100)
    want = {tuple(r) for r in phrases.frequent_phrases(table(spark, rows), 10).collect() if r.times}
    monkeypatch.setattr(phrases, "RANGE_BYTES", 1000)
    assert {tuple(r) for r in phrases.frequent_phrases(table(spark, rows), 10).collect() if r.times} == want
    batch = phrases.pa.record_batch({"text": [t or "" for t, _ in rows], "lang": [x or "und" for _, x in rows]})
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    blocks = list(phrases._blocks(iter([batch, batch.slice(3, 4)]), 64))
    assert len(blocks) > 10 and sum(len(b.starts) for b in blocks) == sum(counted(rows + rows[3:7])[1].values())


def test_phrases_in_all_parts_of_the_texts_are_handed_on_once(spark, monkeypatch):
    handed_on, frames = [], type(spark.range(1))
    plain = frames.mapInArrow

    def noted(self, *args, **kwargs):
        handed_on.append(plain(self, *args, **kwargs))
        return handed_on[-1]

    monkeypatch.setattr(frames, "mapInArrow", noted)
    words = [f"w{i}" for i in range(30)]
    docs = spark.range(0, 160, 1, 16).selectExpr(f"'{' '.join(words)}' AS text", "'en' AS lang")
    found = phrases.frequent_phrases(docs, 100).where("words > 0").collect()
    assert len(found) == 30 + 29 + 28 + 27 + 26 and {r.times for r in found} == {160}
    # Each of the 16 parts hands on its words, the number of all words, and one row of packed counts.
    assert sum(rows.count() for rows in handed_on) <= 16 * (len(words) + 2)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(table(spark, []).limit(0)).count() == 0
    assert phrases.collocations(table(spark, [(None, None), ("", "en")])).count() == 0
