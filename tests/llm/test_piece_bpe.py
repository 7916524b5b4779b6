"""Encoding and decoding against the sentencepiece library, on small invented texts."""

import hashlib
import random

import pytest

from cohortlift.llm import piece_bpe

PARTS = [" ", "  ", "▁", "a", "the", "ing", "é", "中文", "😀", "\x00", "\n", "\t", "<s>", "́", "½", "�", "0", "12", ".", ",", "क्", "____"]


@pytest.fixture(scope="module")
def bpe():
    with open(piece_bpe.default_model_file(), "rb") as file:
        return piece_bpe.PieceBpe(file.read())


def ids_of(packed):
    return piece_bpe.np.frombuffer(b"".join(packed), "<u4").tolist()


def test_texts_encode_and_decode_as_by_the_library(bpe):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(3000)]
    for text in [*texts, "", " ", "word" * 500, "中" * 3000, " " * 700]:
        ids = ids_of(bpe.encode(text))
        assert ids == bpe.library.encode(text)
        assert "".join(bpe.decode(bpe.encode(text))) == bpe.library.decode(ids)
    bpe.check()


def test_long_texts_are_cut_without_a_trace(bpe, monkeypatch):
    monkeypatch.setattr(piece_bpe, "PIECE_CHARS", 50)
    text = " ".join(random.Random(4).choices(["alpha", "beta,", "", "gamma.", "\n"], k=2000))
    assert ids_of(bpe.encode(text)) == bpe.library.encode(text)


def test_any_ids_decode_as_by_the_library(bpe):
    draw = random.Random(5)
    for _ in range(3000):
        ids = [draw.choice([0, 1, 2, 259, 28705, draw.randrange(3, 259), draw.randrange(32000)]) for _ in range(draw.randrange(9))]
        packed = piece_bpe.np.array(ids, "<u4").tobytes()
        assert "".join(bpe.decode(iter([packed]))) == bpe.library.decode(ids)


def test_a_difference_from_the_library_is_an_error(bpe):
    bpe.unchecked.append(("alpha", b"\0\0\0\0"))
    with pytest.raises(piece_bpe.PieceMismatch):
        bpe.check()


def test_rows_keep_their_columns_and_odd_texts_have_a_result(spark, bpe):
    rows = [(1, None, 7), (2, "", 7), (3, "Two words", 7), (3, "Two words", 7), (None, "x", 7), (5, "word " * 30_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    encoded = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs)).collect()
    assert [(r.text or "") == r.decoded for r in encoded] == [True] * 6
    digests = piece_bpe.piece_round_trip(docs).collect()
    assert len(digests) == 6
    for row, digest in zip(rows, digests):
        ids = bpe.library.encode(row[1] or "")
        assert digest.n_tokens == len(ids)
        assert digest.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256((row[1] or "").encode()).hexdigest()
    assert piece_bpe.piece_round_trip(docs.limit(0)).count() == 0
