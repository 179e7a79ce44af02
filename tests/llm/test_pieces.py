"""SentencePiece encoding and greedy piece counts against the library and a plain version."""

import hashlib
import os
import random
import sys

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import frames, piece_counts, pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = ["", " ", "  a   b ", "the inner  thing\n\n\tend", "▁a ▁", "é½ﬁ ①中\x00", "<s> </s> <0x41>", "word" * 3000, "a" * 500]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())


@pytest.fixture(scope="module")
def coder():
    return pieces.PieceCoder(pieces.read_model())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "the", "in", "ing", "tion", "\n", "é", "①", "▁", "x1", "er"]), max_size=12).map("".join))
def test_ids_and_text_equal_the_library(library, coder, text):
    assert coder.encode(text) == library.encode(text)
    assert coder.decode(coder.encode(text)) == library.decode(library.encode(text))


def test_documents_with_odd_rows(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, None, TEXTS[3]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = pieces.encode_and_decode(df, pieces.read_model(), "text", ["doc_id"], with_ids=True).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row.doc_id][1] or "")
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert pieces.encode_and_decode(df.limit(0), pieces.read_model(), "text", ["doc_id"]).count() == 0


def greedy(word, starts, continues):
    n, at = 0, 0
    while at < len(word):
        vocabulary = continues if at else starts
        size = max((k for k in range(1, len(word) - at + 1) if word[at : at + k] in vocabulary), default=0)
        if not size:
            return 0
        n, at = n + 1, at + size
    return n


@given(
    st.sets(st.text("abc", min_size=1, max_size=4), max_size=8),
    st.sets(st.text("abc", min_size=1, max_size=4), max_size=8),
    st.text("abcd", min_size=1, max_size=12),
)
def test_counts_equal_splitting_greedily(starts, continues, word):
    assert piece_counts.PieceCounter(starts, continues).count(word) == greedy(word, starts, continues)


def test_counts_of_documents_with_odd_rows(spark):
    texts = ["", None, "the cat\tsat", "①① the", "x" * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in piece_counts.count_pieces(df, pieces.read_model(), "text", ["doc_id"]).collect()}
    assert found[0] == found[1] == (0, 0, 0)
    assert found[2][0] == 3 and found[2][2] == 0
    assert found[3][0] == 2 and found[3][2] == 1
    assert found[4][0] == 1 and found[4][1] > 1000
    assert piece_counts.count_pieces(df.limit(0), pieces.read_model(), "text", ["doc_id"]).count() == 0


def test_what_is_remembered_of_texts_without_blanks_stays_below_its_size(coder, monkeypatch):
    monkeypatch.setattr(frames, "CACHED_BYTES", 1 << 20)
    known, rng = frames.Remembered(), random.Random(3)
    most = 0
    for _ in range(150):
        text = "".join(rng.choices([chr(c) for c in range(0x4E00, 0x5A00)], k=2000))
        words = pieces.words_of(text)
        assert [ids for ids, _ in pieces.encoded_words(coder, known, words)] == [",".join(map(str, coder.encode(text)))]
        held = sys.getsizeof(known) + sum(sys.getsizeof(w) + sum(map(sys.getsizeof, r)) + sys.getsizeof(r) for w, r in known.items())
        most = max(most, held)
    assert (1 << 20) < most < (1 << 20) + 50_000
