"""Byte-pair encoding as a streaming transducer, and decoding back to text.

Text is cut into words by the tokenizer's pattern and each word's bytes run through the
transducer.  For every prefix it keeps the last token of that prefix's encoding: the one
vocabulary entry that ends there and that merging leaves apart from the token before it.
No token is longer than ``lookahead`` bytes, so the encoding of whatever follows has a
token boundary among the last ``lookahead`` positions; tokens that the encodings up to all
of those positions share can never change and are given out.  A word that ends within
``lookahead`` bytes has no stable token before its end, where what is held is merged at once.
Memory does not grow with the length of a word or text.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# The pattern by which byte-level BPE vocabularies of this family cut text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space and what follows it up to the next white space.  Words never cross from other
# text into white space, so these stretches are encoded apart and the common ones remembered.
STRETCHES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
PIECE_CHARS = 1 << 18
NO_MERGE = 1 << 60
# Stretches and words, and pairs of tokens, of which a process remembers the result.
REMEMBERED = 400_000
# Documents encoded before their tokens are handed on.
OUTPUT_ROWS = 256


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where it prints, else
    the next unused one from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A tokenizer from the text of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, letters = spec["model"], _byte_letters()
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("not a byte-level BPE tokenizer without normalizer and prefix space")
        raw = lambda token: bytes(map(letters.__getitem__, token))
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        pairs = [(raw(a), raw(b)) for a, b in pairs]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [self.ids[a + b] for a, b in pairs]  # by rank
        self.of_byte = [self.ids.get(bytes([b])) for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = token
        self.lookahead = max(map(len, self.ids))
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(WORDS)
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, data: bytes) -> list[int]:
        """Merge ``data`` pair by pair: lowest rank first, leftmost of equals."""
        tokens, rank = [self.of_byte[b] for b in data], self.ranks.get
        ranks = list(map(rank, zip(tokens, tokens[1:]), repeat(NO_MERGE)))
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            new = self.joined[best]
            tokens[at : at + 2] = [new]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], new), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((new, tokens[at + 1]), NO_MERGE)
        return tokens

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the two tokens' bytes gives these two tokens again; a left one of -1 is none."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        left, right = pair
        whole = self.bytes[right] if left < 0 else self.bytes[left] + self.bytes[right]
        found = self.apart[pair] = self._merged(whole) == [x for x in pair if x >= 0]
        return found

    def transduce(self, data: bytes) -> Iterator[int]:
        """Token ids of one word's bytes, each given out once no later byte can change it."""
        if len(data) <= self.lookahead:
            yield from self._merged(data)
            return
        # For each prefix of what is not given out yet: its last token, and that token's bytes.
        last, back = [-1], [0]
        find, longest, apart = self.ids.get, self.lookahead, self.apart
        for end in range(1, len(data) + 1):
            for size in range(1, min(longest, len(last)) + 1):
                if (token := find(data[end - size : end])) is None or (before := last[-size]) is None:
                    continue
                pair = before, token
                if apart[pair] if pair in apart else self._stay_apart(pair):
                    last.append(token)
                    back.append(size)
                    break
            else:
                last.append(None)
                back.append(0)
            if len(last) > 4 * longest and (stable := self._shared(last, back)):
                yield from self._path(last, back, stable)
                del last[:stable], back[:stable]
        yield from self._path(last, back, len(last) - 1)

    def _shared(self, last: list, back: list[int]) -> int:
        """The last boundary that the encodings of all recent prefixes have in common."""
        open_ends = {end for end in range(len(last) - self.lookahead, len(last)) if last[end] is not None}
        while len(open_ends) > 1:
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(furthest - back[furthest])
        return open_ends.pop()

    @staticmethod
    def _path(last: list, back: list[int], end: int) -> list[int]:
        tokens = []
        while end:
            tokens.append(last[end])
            end -= back[end]
        return tokens[::-1]

    def _remember(self, text: str, packed: bytes) -> bytes:
        if len(text) <= 32:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[text] = packed
        return packed

    def _word(self, word: str) -> bytes:
        ids = list(self.transduce(word.encode()))
        return self._remember(word, struct.pack(f"<{len(ids)}I", *ids))

    def _stretch(self, text: str) -> bytes:
        words = self.words.findall(text)
        if len(words) == 1:
            return self._word(text)
        return self._remember(text, b"".join([self.known.get(word) or self._word(word) for word in words]))

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's token ids as little-endian unsigned 32-bit integers, piece by piece.

        Strings of special tokens become those tokens.
        """
        known = self.known
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            for piece in _pieces(part):
                yield b"".join([known.get(x) or self._stretch(x) for x in STRETCHES.findall(piece)])

    def decode(self, ids: Iterator[bytes]) -> Iterator[str]:
        """Text from packed ids, piece by piece; a character may span tokens and pieces."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for packed in ids:
            yield state.decode(b"".join(map(self.bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())))
        yield state.decode(b"", final=True)


_WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about PIECE_CHARS, cut only where white space follows other text,
    which is always a boundary between words."""
    start = 0
    while len(text) - start > PIECE_CHARS and (end := _WORD_END.search(text, start + PIECE_CHARS)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:] if start else text


@functools.lru_cache(maxsize=2)
def tokenizer(spec: str) -> ByteBpe:
    """One tokenizer per Python process and specification."""
    return ByteBpe(spec)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``; a null text has no tokens.

    The file is read where this is called and its content goes along with the tasks.
    """
    spec = Path(tokenizer_file or default_tokenizer_file()).read_text()
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                packed = [b"".join(bpe.encode(text or "")) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and digest both: doc_id, n_tokens, ids_sha256
    (ids as little-endian unsigned 32-bit integers) and decoded_sha256 (UTF-8).

    A null text is empty.  Neither ids nor decoded text are ever held whole.
    """
    spec = Path(tokenizer_file or default_tokenizer_file()).read_text()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = tokenizer(spec), []
        for text in texts:
            ids_hash, text_hash, size = hashlib.sha256(), hashlib.sha256(), 0

            def seen() -> Iterator[bytes]:
                nonlocal size
                for packed in bpe.encode(text or ""):
                    ids_hash.update(packed)
                    size += len(packed)
                    yield packed

            for decoded in bpe.decode(seen()):
                text_hash.update(decoded.encode())
            rows.append((size // 4, ids_hash.hexdigest(), text_hash.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``round_trip`` of every row of ``<sf_dir>/documents.parquet``."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"))
