"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into windows of WINDOW bytes that cover them whole.  Two gated recurrent
units read each window, one from either end; at every position a softmax over both
states labels the byte with a language, and a document's score for a language is the mean
over all of its positions.  The network is trained in numpy by backpropagation through
time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 64
HIDDEN = 8
BATCH_WINDOWS = 1024
PORTION_CHARS = 1 << 19
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


@dataclass
class Network:
    """Weights for both directions: ``inputs`` (2, 3H, 256) by byte, ``states`` (2, 3H, H),
    ``bias`` (2, H) of the candidate's state part; ``out`` (languages, 2H), ``out_bias``.
    The 3H rows are reset gate, update gate and candidate."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> Network:
        draw = np.random.default_rng(seed)
        n = len(languages)
        small = lambda *shape: draw.normal(0, 0.3, shape).astype("f4")
        inputs = small(2, 3 * HIDDEN, 256)
        inputs[:, : 2 * HIDDEN] += 0.5  # gates start half open
        return cls(languages, inputs, small(2, 3 * HIDDEN, HIDDEN), np.zeros((2, HIDDEN), "f4"), small(n, 2 * HIDDEN), np.zeros(n, "f4"))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.bias, self.out, self.out_bias]


def _step(net: Network, way: int, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The next state (H, windows), gates over the candidate, and the candidate's state part,
    from bytes ``x``."""
    values = np.take(net.inputs[way], x, axis=1, mode="clip")
    moved = net.states[way] @ h
    gates, new = values[: 2 * HIDDEN], values[2 * HIDDEN :]
    gates += moved[: 2 * HIDDEN]
    gates.clip(0, 1, out=gates)
    part = moved[2 * HIDDEN :]
    part += net.bias[way][:, None]
    new += gates[:HIDDEN] * part
    new.clip(-1, 1, out=new)
    state = h - new
    state *= gates[HIDDEN:]
    state += new
    return state, values, part


def label_positions(net: Network, windows: np.ndarray) -> np.ndarray:
    """Probabilities (WINDOW, languages, windows) for bytes (WINDOW, windows)."""
    both = np.empty((WINDOW, 2 * HIDDEN, windows.shape[1]), "f4")
    windows = windows.astype(np.intp)
    for way, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
        h = np.zeros((HIDDEN, windows.shape[1]), "f4")
        for t in order:
            h = both[t, way * HIDDEN : (way + 1) * HIDDEN] = _step(net, way, windows[t], h)[0]
    return _softmax(net.out @ both + net.out_bias[:, None])


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the second of three axes."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    n = windows.shape[1]
    orders = (range(WINDOW), range(WINDOW - 1, -1, -1))
    states, kept = np.zeros((2, WINDOW + 1, HIDDEN, n), "f4"), ([], [])
    for way, order in enumerate(orders):
        for i, t in enumerate(order):
            states[way, i + 1], gates, part = _step(net, way, windows[t], states[way, i])
            kept[way].append((gates, part))
    both = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=1)
    wrong = _softmax(net.out @ both + net.out_bias[:, None])
    wrong[:, labels, np.arange(n)] -= 1
    wrong /= n * WINDOW
    d_inputs, d_states, d_bias = (np.zeros_like(w) for w in (net.inputs, net.states, net.bias))
    d_out = np.einsum("tln,thn->lh", wrong, both, optimize=True)
    d_both = net.out.T @ wrong
    for way, order in enumerate(orders):
        later = np.zeros((HIDDEN, n), "f4")
        d_own = np.empty((WINDOW, 3 * HIDDEN, n), "f4")
        for i in range(WINDOW - 1, -1, -1):
            t = order[i]
            before, (gates, part) = states[way, i], kept[way][i]
            reset, update, new = gates[:HIDDEN], gates[HIDDEN : 2 * HIDDEN], gates[2 * HIDDEN :]
            d_h = later + d_both[t, way * HIDDEN : (way + 1) * HIDDEN]
            d_new = d_h * (1 - update) * (abs(new) < 1)
            d_update = d_h * (before - new) * ((update > 0) & (update < 1))
            d_reset = d_new * part * ((reset > 0) & (reset < 1))
            d_part = d_new * reset
            d_moved = np.concatenate([d_reset, d_update, d_part])
            d_own[t] = np.concatenate([d_reset, d_update, d_new])
            d_states[way] += d_moved @ before.T
            d_bias[way] += d_part.sum(axis=1)
            later = d_h * update + net.states[way].T @ d_moved
        by_byte = d_own.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
        for row, values in enumerate(by_byte):
            d_inputs[way, row] = np.bincount(windows.ravel(), weights=values, minlength=256)
    return [d_inputs, d_states, d_bias, d_out, wrong.sum(axis=(0, 2))]


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, A-Z in lower case, as (WINDOW, windows), which of them belong to a
    text, and each window's text.  The last window of a text is filled up with spaces."""
    data = [t.encode().lower() for t in texts]
    counts = np.array([-(-len(d) // WINDOW) for d in data], dtype=np.int64)
    joined = np.frombuffer(b"".join(d.ljust(c * WINDOW) for d, c in zip(data, counts, strict=True)), np.uint8)
    own = np.full((len(joined) // WINDOW, WINDOW), True)
    ends = np.cumsum(counts) - 1
    for d, end in zip(data, ends, strict=True):
        if len(d) % WINDOW:
            own[end, len(d) % WINDOW :] = False
    return np.ascontiguousarray(joined.reshape(-1, WINDOW).T), np.ascontiguousarray(own.T), np.repeat(np.arange(len(data)), counts)


def train(texts: list[str], labels: list[str], steps: int = 250, batch: int = 256, rate: float = 0.02, seed: int = 0) -> Network:
    """Fit a network to labelled texts with Adam.  Every language is drawn equally often."""
    net = Network.new(sorted(set(labels)), seed)
    if len(net.languages) < 2:
        return net
    windows, own, owner = _windows(texts)
    full = own.all(axis=0) if own.all(axis=0).any() else np.full(len(owner), True)
    number = np.array([net.languages.index(x) for x in labels])[owner]
    pools = [np.flatnonzero((number == i) & full) for i in range(len(net.languages))]
    pools = [p if len(p) else np.flatnonzero(number == i) for i, p in enumerate(pools)]
    draw, moments = np.random.default_rng(seed), [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1):
        picked = np.concatenate([draw.choice(p, max(1, batch // len(pools))) for p in pools if len(p)])
        pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for w, (mean, spread), g in zip(net.weights(), moments, _gradients(net, windows[:, picked], number[picked]), strict=True):
            mean += 0.1 * (g - mean)
            spread += 0.01 * (g * g - spread)
            w -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return net


def identify(net: Network, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score (the mean probability over all bytes) of each text; UNDETERMINED
    and 0 for a null text, for one without a letter, and for all if there are no languages."""
    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    read = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if net.languages else []
    if not read:
        return languages, scores
    windows, own, owner = _windows([texts[i] for i in read])
    totals = np.zeros((len(net.languages), len(read)))
    for start in range(0, len(owner), BATCH_WINDOWS):
        part = slice(start, start + BATCH_WINDOWS)
        by_window = np.einsum("tln,tn->ln", label_positions(net, windows[:, part]), own[:, part], dtype="f4")
        for row, values in zip(totals, by_window, strict=True):
            row += np.bincount(owner[part], weights=values, minlength=len(read))
    means = totals / np.bincount(owner, weights=own.sum(axis=0), minlength=len(read))
    for i, best, score in zip(read, means.argmax(axis=0), means.max(axis=0), strict=True):
        languages[i], scores[i] = net.languages[best], min(1.0, float(score))
    return languages, scores


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in lists of about PORTION_CHARS characters, so that few windows are held at once."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= PORTION_CHARS or end == len(texts):
            yield texts[start:end]
            start, held = end, 0


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their id; never for null ids."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def labelled_sample(docs: DataFrame, per_language: int = 300) -> list[tuple[str, str]]:
    """At most ``per_language`` texts of each language that are neither held out nor without
    an id, as (text, language): in each of so many hash buckets the lowest hash wins."""
    order = F.xxhash64("doc_id")
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.groupBy("lang", F.pmod(order, F.lit(per_language)).alias("bucket")).agg(F.min(order).alias("pick"))
    texts = known.join(F.broadcast(picked.select("lang", "pick")), (order == F.col("pick")) & known["lang"].eqNullSafe(picked["lang"]), "left_semi")
    # Long texts are cut for training only; every byte counts in predictions.
    rows = texts.select(F.substring("text", 1, 4000).alias("text"), "lang").where("text != ''").collect()
    return sorted((r.text, r.lang) for r in rows if _LETTER.search(r.text))


def _found(docs: DataFrame, per_language: int) -> DataFrame:
    """``docs`` with the struct ``__found`` (lang_pred, score)."""
    sample = labelled_sample(docs, per_language)
    net = train([t for t, _ in sample], [x for _, x in sample])

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            languages, scores = [], []
            for portion in _portions(texts.tolist()):
                found = identify(net, portion)
                languages += found[0]
                scores += found[1].tolist()
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.withColumn("__found", predict("text"))


def with_language(docs: DataFrame, per_language: int = 300) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (doc_id, text, lang), from the text alone.
    They take the place of columns of these names."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return _found(docs, per_language).select(*kept, "__found.lang_pred", "__found.score")


def with_known_language(docs: DataFrame, per_language: int = 300) -> DataFrame:
    """``docs`` without null texts and those without a letter, with all their columns.  A null
    ``lang`` is filled in; it stays null if no document has a language to learn from."""
    told = F.col("__found.lang_pred") != UNDETERMINED
    found = _found(docs, per_language).where(told | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(told, F.col("__found.lang_pred")))).select(*docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every row of ``<sf_dir>/documents.parquet``: doc_id, held_out (not
    learned from), lang_pred and score (0 to 1)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
