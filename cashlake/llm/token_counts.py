"""Token counts under a unigram vocabulary, without making the tokens.

A text is split at its spaces, and each word is segmented so that the scores of its pieces add
up to the most. An Aho-Corasick automaton finds all vocabulary pieces of a word in one pass; a
dynamic programme over their ends carries only the best score and its number of pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashlake.llm.words import Memo, hash_spans, rows_of, text_windows

#: Stands for a space at the start of a word.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 1_500_000


def stored_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Best score and number of pieces of words.

    Of equally good segmentations, the one whose last piece is longest counts, at each end of a
    piece. A character that no piece covers alone may be taken as unknown; it counts as many
    pieces as it has bytes, as byte pieces stand for it.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]], limit: int = MEMO_WORDS):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.memo = Memo(limit, self._learn, self._forget)

    def _forget(self) -> None:
        self.scores = np.zeros(1 << 16)
        self.counts = np.zeros(1 << 16, np.int32)

    def best(self, word: str) -> tuple[float, int]:
        """Score and number of pieces of ``word``, whose first character is ``SPACE``."""
        size = len(word)
        scores, counts, alone = [0.0] + [-math.inf] * size, [0] * (size + 1), [False] * (size + 1)

        def close(end: int) -> None:
            if not alone[end] and scores[end - 1] + self.unknown > scores[end]:
                scores[end] = scores[end - 1] + self.unknown
                counts[end] = counts[end - 1] + len(word[end - 1].encode())

        closed = 0
        for last, (length, score) in self.automaton.iter(word):
            while closed < last:
                closed += 1
                close(closed)
            start = last + 1 - length
            if scores[start] + score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = scores[start] + score, counts[start] + 1
            if length == 1:
                alone[last + 1] = True
        for end in range(closed + 1, size + 1):
            close(end)
        return scores[size], counts[size]

    def _learn(self, positions: np.ndarray) -> None:
        data, starts, ends = self.spans
        first = self.memo.size + 1
        while first + len(positions) > len(self.scores):
            self.scores, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.scores, self.counts))
        for k, (a, b) in enumerate(zip(starts[positions].tolist(), ends[positions].tolist()), first):
            self.scores[k], self.counts[k] = self.best(SPACE + data[a:b].decode("utf-8").removeprefix(" "))

    def count(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For windows of ``texts``: the first row, and counts and scores of the rows from there."""
        for window in text_windows(pc.replace_substring(texts, SPACE, " ")):
            data, bounds = window.data, window.bounds
            begins = np.zeros(len(data) + 1, bool)
            begins[:-1] = data == 0x20
            begins[bounds] = True
            starts = np.flatnonzero(begins[:-1])
            ends = np.append(starts[1:], len(data))[:len(starts)]
            rows = rows_of(window, starts)
            self.spans = (data.tobytes(), starts, ends)
            slots = self.memo.slots(hash_spans(data, starts, ends))
            sums = [np.bincount(rows, weights=x[slots], minlength=window.rows) for x in (self.counts, self.scores)]
            yield window.first, sums[0].astype(np.int64), sums[1]


@lru_cache(maxsize=1)
def piece_counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter for each process; later tasks find its words known."""
    return PieceCounter(pieces)


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``n_tokens`` and ``score``, the sum of the pieces'
    scores. ``pieces`` is a vocabulary of bounded size. Null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(shared.value)
        for batch in batches:
            for first, counts, scores in counter.count(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts), pa.array(scores)],
                    [id_col, "n_tokens", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(counted, f"`{id_col}` {kind}, n_tokens long, score double")
