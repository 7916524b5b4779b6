"""Encoding and decoding with merge-type vocabularies of sentencepiece models.

Symbols of a text, at first its characters, are merged in the order of an agenda: all pairs of
neighbours that form a piece, best score first and leftmost of equals.  A merge makes new
neighbours, whose pairs join the agenda.  Symbols that are no piece in the end become the pieces
of their bytes.

Where two characters stand side by side in no piece, nothing is ever merged across, so texts are
encoded in stretches cut there and the common stretches remembered.  After every Arrow batch the
sentencepiece library encodes all stretches that were merged in it; a difference is an error.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

SPACE = "▁"  # stands for a space in pieces
# Words with the spaces before them, and what follows a word up to the next space.
STRETCHES = re.compile(rf"{SPACE}*[^\W\d_]+|{SPACE}*[^{SPACE}]+|{SPACE}+")
PIECE_CHARS = 1 << 18
PLACES = (1 << 40) - 1
# A process remembers the tokens of stretches of up to SHORT characters: the last REMEMBERED to
# twice as many that it met.
REMEMBERED, SHORT = 250_000, 24
CHECKED_AT_ONCE = 1 << 14
# Documents encoded before their tokens are handed on.
OUTPUT_ROWS = 256

codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceMismatch(RuntimeError):
    """Raised when the library encodes a stretch of text differently."""


class PieceBpe:
    """A tokenizer from the content of a sentencepiece model file of type BPE with byte pieces."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        of_byte = {int(name[3:5], 16): i for i, name in enumerate(names) if library.is_byte(i)}
        if len(of_byte) < 256:
            raise ValueError("the model has no byte pieces")
        self.of_byte = [of_byte[b] for b in range(256)]
        apart = {*of_byte.values(), *(i for i in range(size) if library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.control = np.array([library.is_control(i) for i in range(size)])
        self.ids = {name: i for i, name in enumerate(names) if i not in apart}
        scores = sorted({library.get_score(i) for i in self.ids.values()}, reverse=True)
        rank = {score: number * (PLACES + 1) for number, score in enumerate(scores)}
        self.ranks = {name: rank[library.get_score(i)] for name, i in self.ids.items()}
        self.neighbours = {name[at : at + 2] for name in self.ids for at in range(len(name) - 1)}
        if any(pair[0] != SPACE and (pair[1] == SPACE or pair[0].isalpha() and not pair[1].isalpha()) for pair in self.neighbours):
            raise ValueError("pieces of the model reach beyond a word")
        if any("\n" in pair for pair in self.neighbours):
            raise ValueError("pieces of the model reach beyond a line")
        self.bytes = [name.replace(SPACE, " ").encode() for name in names]
        for b, i in of_byte.items():
            self.bytes[i] = bytes([b])
        for i in range(size):
            if library.is_control(i) or library.is_unknown(i):
                self.bytes[i] = b"" if library.is_control(i) else " ⁇ ".encode()
        self.spaced = {i for name, i in self.ids.items() if name[0] == SPACE}
        self.decimal = [b"%d," % i for i in range(size)]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.unchecked: list[tuple[str, bytes]] = []

    def merge(self, symbols: str) -> list[int]:
        """Piece ids of a stretch, by an agenda of neighbouring symbols."""
        score_rank, size = self.ranks.get, len(symbols)
        text, after, before = list(symbols), list(range(1, size + 1)), list(range(-1, size - 1))
        # The rank of each symbol's pair with the next one; agenda entries add the place to it.
        pairs = list(map(score_rank, map(add, text, text[1:])))
        agenda = [rank + at for at, rank in enumerate(pairs) if rank is not None]
        pairs.append(None)
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            at = entry & PLACES
            if pairs[at] != entry - at:  # one of the two was merged since this was entered
                continue
            right = after[at]
            text[at] = merged = text[at] + text[right]
            text[right], pairs[right] = "", None
            after[at] = following = after[right]
            pairs[at] = None
            if following < size:
                before[following] = at
                pairs[at] = rank = score_rank(merged + text[following])
                if rank is not None:
                    heappush(agenda, rank + at)
            if at:
                previous = before[at]
                pairs[previous] = rank = score_rank(text[previous] + merged)
                if rank is not None:
                    heappush(agenda, rank + previous)
        ids: list[int] = []
        for symbol in filter(None, text):
            if (piece := self.ids.get(symbol)) is not None:
                ids.append(piece)
            else:
                ids += map(self.of_byte.__getitem__, symbol.encode())
        return ids

    def _merged(self, text: str) -> bytes:
        ids = self.merge(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self.unchecked.append((text, packed))
        if len(self.unchecked) > CHECKED_AT_ONCE or len(text) > PIECE_CHARS:
            self.check()
        return packed

    def _stretch(self, text: str) -> bytes:
        """Packed ids of a stretch that is not in ``known``."""
        if (packed := self.older.get(text)) is None:
            if len(text) <= SHORT:
                packed = self._merged(text)
            else:  # cut where two characters are neighbours in no piece
                cuts = [at for at in range(1, len(text)) if text[at - 1 : at + 1] not in self.neighbours]
                return b"".join(self._merged(text[start:end]) for start, end in zip([0, *cuts], [*cuts, len(text)]))
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        self.known[text] = packed
        return packed

    def check(self) -> None:
        """Have the library encode what was merged since the last check, as lines of one text."""
        if self.unchecked:
            texts, packed = zip(*self.unchecked)
            self.unchecked.clear()
            line = self.of_byte[ord("\n")].to_bytes(4, "little")
            ids = np.array(self.library.encode("\n" + "\n".join(texts), num_threads=1), "<u4").tobytes()
            if ids[4:] != line + line.join(packed):
                raise PieceMismatch("the sentencepiece library encodes these texts differently")

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids as little-endian unsigned 32-bit integers, piece by piece."""
        text, known, start = self.library.normalize(text), self.known, 0
        while start < len(text):
            end = text.find(SPACE, start + PIECE_CHARS)
            while 0 < end and text[end - 1] == SPACE:  # runs of spaces may form pieces
                end = text.find(SPACE, end + 1)
            end = len(text) if end < 0 else end
            yield b"".join([known.get(x) or self._stretch(x) for x in STRETCHES.findall(text, start, end)])
            start = end

    def decode(self, ids: Iterator[bytes]) -> Iterator[str]:
        """Text from packed ids, piece by piece; a character may span tokens and pieces."""
        state, begun = codecs.getincrementaldecoder("utf-8")("each-byte"), False
        for packed in ids:
            numbers = np.frombuffer(packed, "<u4")
            for i, said in enumerate(np.split(numbers, np.flatnonzero(self.control[numbers]))):
                if i:  # begins with a control piece, which has no text and ends a character
                    yield state.decode(b"", final=True)
                    said = said[1:]
                data = b"".join(map(self.bytes.__getitem__, said.tolist()))
                # The space that was put before the text goes, unless it came as a byte.
                if not begun and len(said) and said[0] in self.spaced:
                    data = data[1:]
                begun = begun or len(said) > 0
                yield state.decode(data)
        yield state.decode(b"", final=True)


@functools.lru_cache(maxsize=1)
def tokenizer(model: bytes) -> PieceBpe:
    """One tokenizer per Python process and model."""
    return PieceBpe(model)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``piece_ids`` (array of int) to ``docs``, in place of a column of that name.

    A null or empty text has no pieces; repeated rows stay; texts of any length are encoded whole.
    The file is read where this is called and its content goes along with the tasks.
    """
    model = Path(model_file or default_model_file()).read_bytes()
    docs = docs.drop("piece_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                packed = [b"".join(bpe.encode(text or "")) for text in part.column("text").to_pylist()]
                bpe.check()
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "piece_ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded`` (string), the text of ``piece_ids``, to ``docs``; null ids have an empty text."""
    model = Path(model_file or default_model_file()).read_bytes()

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        bpe = tokenizer(model)
        return ids.map(lambda x: "".join(bpe.decode(iter([np.asarray([] if x is None else x, "<u4").tobytes()]))))

    return docs.withColumn("decoded", decode("piece_ids"))


def piece_round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and digest both: doc_id, n_tokens, ids_sha256 (decimal
    ids joined by commas) and decoded_sha256 (UTF-8).

    A null text is empty; every row has a result, also repeated ones.  Neither ids nor decoded
    text are ever held whole.
    """
    model = Path(model_file or default_model_file()).read_bytes()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = tokenizer(model), []
        for text in texts:
            ids_hash, text_hash, size = hashlib.sha256(), hashlib.sha256(), 0

            def seen() -> Iterator[bytes]:
                nonlocal size
                for packed in bpe.encode(text or ""):
                    listed = b"".join(map(bpe.decimal.__getitem__, np.frombuffer(packed, "<u4").tolist()))
                    ids_hash.update(b"," * (size > 0) + listed[:-1])
                    size += len(packed)
                    yield packed

            for decoded in bpe.decode(seen()):
                text_hash.update(decoded.encode())
            rows.append((size // 4, ids_hash.hexdigest(), text_hash.hexdigest()))
        bpe.check()
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``piece_round_trip`` of every row of ``<sf_dir>/documents.parquet``."""
    return piece_round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"))
