"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

Merging pairs by rank, as the reference encoder does, never yields two neighbouring pieces that
would have merged differently. So an encoding can be found left to right: take the longest piece
that the text continues with (Aho-Corasick), check that it and the piece before it come out of
merging their joint text again, and otherwise try the next shorter piece. A bitfield remembers
positions from which no piece leads on, so each is left at most once.

No piece of such a vocabulary holds a blank after another character. Texts therefore fall apart
into words with the blanks before them, and each distinct word is encoded once per task.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.frames import Remembered, map_texts, values
from tillroll.sources import table_path

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_PAIRS = 500_000


class PieceCoder:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if vocabulary.is_byte(i)}
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        self.silent = {i for i in range(size) if vocabulary.is_control(i)}
        self.unknown = vocabulary.unk_id()
        self.ids = {
            p: i
            for i, p in enumerate(self.pieces)
            if i not in self.bytes_of and i not in self.silent and i != self.unknown
        }
        self.rank = {p: -vocabulary.get_score(i) for p, i in self.ids.items()}
        if any(b == BLANK != a for p in self.ids for a, b in zip(p, p[1:], strict=False)):
            raise ValueError("a piece holds a blank after another character: words can't be encoded alone")
        # A piece that merging would never build can't be in an encoding.
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self._merge(piece) == [piece]:
                self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self._fits: dict[tuple[str, str], bool] = {}

    def _merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair again and again, leftmost first."""
        parts: list[str | None] = list(text)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j >= 0 and (pair := parts[i] + parts[j]) in self.rank:
                heapq.heappush(heap, (self.rank[pair], i, pair))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) < 0 or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            if before[i] >= 0:
                offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces yields these two again."""
        fits = self._fits.get((left, right))
        if fits is None:
            if len(self._fits) >= CACHED_PAIRS:
                self._fits.clear()
            fits = self._fits[left, right] = self._merge(left + right) == [left, right]
        return fits

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose blanks are already marked.

        A character outside the vocabulary counts as a piece.
        """
        untried = [[c] for c in text]
        for last, (before, piece) in self.matches.iter(text):
            untried[last - before].append(piece)
        dead = bytearray(len(text) + 1)
        found: list[str] = []
        at = 0
        while at < len(text):
            if not untried[at]:
                dead[at] = 1
                if not found:
                    raise ValueError("no encoding leads through the text")
                at -= len(found.pop())
                continue
            piece = untried[at].pop()
            end = at + len(piece)
            if not dead[end] and (not found or self._compatible(found[-1], piece)):
                found.append(piece)
                at = end
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with its marked blanks; characters outside the vocabulary become bytes."""
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for an empty text or null."""
        return [i for word in words_of(text) for i in self.encode_word(word)]

    def decode_bytes(self, ids: list[int]) -> bytes:
        """What the ids spell, blanks as spaces, with the one put before the text."""
        return b"".join(
            bytes([self.bytes_of[i]])
            if i in self.bytes_of
            else b""
            if i in self.silent
            else self.pieces[i].replace(BLANK, " ").encode()
            for i in ids
        )

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank that encoding puts before a text."""
        return self.decode_bytes(ids).decode("utf-8", "replace").removeprefix(" ")


_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def words_of(text: str | None) -> list[str]:
    """A text's words, each with the blanks before it, after one blank is put first."""
    return _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []


_coders: dict[bytes, tuple[PieceCoder, Remembered]] = {}


def _coder(model: bytes) -> tuple[PieceCoder, Remembered]:
    """The coder of a model and its encoded words, kept while the Python worker lives."""
    key = hashlib.sha1(model).digest()
    if key not in _coders:
        _coders[key] = (PieceCoder(model), Remembered())
    return _coders[key]


def encoded_words(coder: PieceCoder, known: Remembered, words: list[str]) -> list[tuple[str, bytes]]:
    """The ids of each word, joined by commas, and what they spell; those of earlier words are remembered."""
    known.make_room()
    for word in [w for w in set(words) if w not in known]:
        ids = coder.encode_word(word)
        result = (",".join(map(str, ids)), coder.decode_bytes(ids))
        known.keep(word, result, *result)
    return [known[word] for word in words]


def encode_and_decode(docs: DataFrame, model: bytes, text: str, keep: Sequence[str], with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return both as digests.

    The result has the columns ``keep``, then ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text). ``with_ids`` adds the ids
    themselves as ``token_ids``. A null text has no ids.
    """
    results = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    if with_ids:
        results = results.append(pa.field("token_ids", pa.list_(pa.int32())))

    def coded(texts: pa.Array) -> list[pa.Array]:
        coder, known = _coder(model)
        out: list[list] = [[] for _ in results]
        for value in values(texts):
            words = words_of(value)
            pairs = encoded_words(coder, known, words)
            joined = ",".join([ids for ids, _ in pairs])
            decoded = b"".join([spelled for _, spelled in pairs])
            out[0].append(joined.count(",") + 1 if words else 0)
            out[1].append(hashlib.sha256(joined.encode()).hexdigest())
            out[2].append(hashlib.sha256(decoded.removeprefix(b" ")).hexdigest())
            if with_ids:
                out[3].append(np.fromstring(joined, np.int32, sep=","))
        return [pa.array(x, kind) for x, kind in zip(out, results.types, strict=True)]

    return map_texts(docs, text, keep, results, coded)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_and_decode(docs, read_model(), "text", ["doc_id"])
