"""Packing of tokenized documents into training sequences of one length.

Documents are cut into pieces of at most one sequence. Only the histogram of piece lengths is
packed: lengths are placed from the longest to the shortest, each into the packing pattern that
is shortest so far, with a count of how often each pattern is used. Pieces then find their place
by their rank among the pieces of their length, so the plan is as small as the histogram however
many documents there are.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashlake.llm.tokens import piece_encoder, word_ids
from cashlake.llm.words import text_windows
from cashlake.session import checkpoint

#: Pieces that one task ranks at most, about.
RANK_ROWS = 500_000
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"
PLACES = "sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each document: every ``max_tokens`` ids and the rest, with a checksum of
    the ids (little-endian, 32 bits each). ``end_id`` follows the text's ids, so an empty or
    null text is a piece of one id. The tokenizer must drop white space."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            for window in text_windows(batch.column(1)):
                ids, bounds = word_ids(encoder, window)
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for start in range(0, len(own), max_tokens):
                        piece = own[start:start + max_tokens]
                        rows.append(window.first + row)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                    [id_col, "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(pieces, f"`{id_col}` {kind}, {PIECES}")


def pack_histogram(histogram: Mapping[int, int], max_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fill at most ``max_tokens``, with how many sequences use each.

    Lengths go from the longest to the shortest. Each goes into the shortest pattern; if that
    has no room, none has, and the remaining pieces fill new sequences one after the other.
    """
    by_size: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            size = min((s for s in by_size if s), default=max_tokens)
            if size + length > max_tokens:
                # A new sequence takes as many pieces of this length as it would get in turn.
                most = max_tokens // length
                full, rest = divmod(left, most)
                for pieces, count in ((most, full), (rest, 1)):
                    if pieces and count:
                        by_size[pieces * length][(length,) * pieces] += count
                break
            pattern, count = next(iter(by_size[size].items()))
            used = min(count, left)
            by_size[size][pattern] -= used
            if not by_size[size][pattern]:
                del by_size[size][pattern]
            if not by_size[size]:
                del by_size[size]
            by_size[size + length][(*pattern, length)] += used
            left -= used
    return [(count, pattern) for size in sorted(by_size, reverse=True) for pattern, count in by_size[size].items()]


def pattern_slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Where pieces go: for each length, ascending ranges of ranks. Rows of length, first rank,
    first sequence and offset; the k-th piece of a range goes into the k-th sequence on."""
    taken: Counter = Counter()
    slots, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def rank_by_length(pieces: DataFrame, order: list[str], rank_rows: int = RANK_ROWS) -> DataFrame:
    """``pieces`` with ``rank``, from 0, among those of the same length. A common length is
    ranked in several shares, whose sizes then give each share its first rank."""
    most = pieces.groupBy("length").count().agg(F.max("count")).first()[0] or 0
    shares = 1 + most // rank_rows
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    sizes = shared.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_share", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_share").orderBy(*order)
    return (shared.withColumn("_rank", F.row_number().over(within) - 1)
            .join(firsts, ["length", "_share"])
            .withColumn("rank", F.col("_rank") + F.col("_first")).drop("_share", "_rank", "_first"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, max_tokens: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document with its sequence and its offset there.

    Every id of every document, ``end_id`` after each included, lies in exactly one piece, and
    a sequence's pieces follow each other without gaps from 0. Null and empty texts are pieces
    of one id; repeated rows are packed as often as they come; no documents, no pieces.
    """
    pieces = checkpoint(cut_pieces(docs, tokenizer_path, end_id, max_tokens, id_col, text_col))
    # At most max_tokens rows, whatever the number of documents.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pattern_slots(pack_histogram(histogram, max_tokens))
    # One sorted key for (length, rank): there are fewer than 2**40 pieces of a length.
    keys = (slots[:, 0] << 40) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(keys, (batch.column("length").to_numpy() << 40) + ranks, side="right") - 1]
            sequence = slot[:, 2] + ranks - slot[:, 1]
            rest = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sequence), pa.array(slot[:, 3])],
                                             [*rest.schema.names, "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    ranked = rank_by_length(pieces, [id_col, "start", "ids_crc32"])
    return (ranked.select(id_col, "start", "length", "ids_crc32", "doc_tokens", "rank")
            .mapInArrow(place, f"`{id_col}` {kind}, {PIECES}, {PLACES}"))
