"""Greedy word-piece lengths of texts, counted by an automaton without building any piece.

A word is split into the longest piece it starts with, then the longest piece that continues it,
and so on. The vocabulary is a trie whose nodes carry a failure link and the number of pieces that
are complete when the walk has to follow it. Both are computed in advance, so a word costs one
step per character: no position is read twice, and only the count is kept.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Sequence

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.frames import Remembered, map_texts, values
from tillroll.llm.pieces import BLANK, read_model
from tillroll.sources import table_path

COUNTS = ["n_words", "n_tokens", "n_unknown"]


class PieceCounter:
    """Counts the greedy pieces of words.

    ``starts`` are the pieces that may begin a word, ``continues`` those that may follow.
    """

    FIRST, NEXT = 0, 1

    def __init__(self, starts: Iterable[str], continues: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        complete = {
            self._add(root, piece)
            for root, pieces in ((self.FIRST, starts), (self.NEXT, continues))
            for piece in pieces
            if piece
        }
        self.fail = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([self.FIRST, self.NEXT])
        while queue:
            node = queue.popleft()
            for char, child in self.children[node].items():
                if child in complete:
                    self.fail[child], self.popped[child] = self.NEXT, 1
                else:
                    to, popped = self.fail[node], self.popped[node]
                    while to >= 0 and char not in self.children[to]:
                        to, popped = self.fail[to], popped + self.popped[to]
                    if to >= 0:
                        self.fail[child], self.popped[child] = self.children[to][char], popped
                queue.append(child)

    def _add(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.children[node]:
                self.children[node][char] = len(self.children)
                self.children.append({})
            node = self.children[node][char]
        return node

    def count(self, word: str) -> int:
        """Number of pieces of a word; 0 if it can't be split into pieces."""
        children, fail, popped = self.children, self.fail, self.popped
        node = total = 0
        for char in word:
            while char not in children[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 0
            node = children[node][char]
        while node > self.NEXT:
            total += popped[node]
            node = fail[node]
        return total if node == self.NEXT else 0


def counter_of(model: bytes) -> PieceCounter:
    """The counter for a SentencePiece vocabulary: pieces with a leading blank begin a word."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        vocabulary.id_to_piece(i)
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))
    ]
    return PieceCounter(
        [p for p in pieces if p[0] == BLANK], [p for p in pieces if p[0] != BLANK]
    )


_counters: dict[bytes, tuple[PieceCounter, Remembered]] = {}


def count_pieces(docs: DataFrame, model: bytes, text: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` with the words of each whole text and its greedy pieces.

    ``n_tokens`` counts a word that can't be split as one unknown token; ``n_unknown`` says how
    many there are. A null text has no words.
    """

    def counted(texts: pa.Array) -> list[pa.Array]:
        key = hashlib.sha1(model).digest()
        if key not in _counters:
            _counters[key] = (counter_of(model), Remembered())
        counter, known = _counters[key]
        out: list[list[int]] = [[], [], []]
        for value in values(texts):
            words = value.encode().split() if value else []  # exactly the blanks U+0020, U+0009 to U+000D
            known.make_room()
            for word in [w for w in set(words) if w not in known]:
                known.keep(word, counter.count(BLANK + word.decode()))
            sizes = [known[word] for word in words]
            unknown = sizes.count(0)
            out[0].append(len(words))
            out[1].append(sum(sizes) + unknown)
            out[2].append(unknown)
        return [pa.array(x, pa.int64()) for x in out]

    return map_texts(docs, text, keep, pa.schema([(c, pa.int64()) for c in COUNTS]), counted)


def piece_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return count_pieces(docs, read_model(), "text", ["doc_id"])
