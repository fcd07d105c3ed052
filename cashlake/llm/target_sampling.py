"""Drawing the documents that look most like a target set, by importance resampling.

Words and word pairs are counted in hashed buckets, over all documents and over all target texts.
A bucket's gain is the logarithm of how much more common it is in the targets; a document's weight
is the mean gain of its features. Random noise of the Gumbel distribution on top turns "the highest
scores" into a weighted draw without replacement.

Exact ranks come from parallel sorting by regular sampling. Every task sorts its scores into runs;
rows at regular places of the runs give splitters; rows between two splitters meet in one task,
which merges them; and how many rows lie before each splitter completes the ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.llm.words import LOWER, TextWindow, split_words, text_windows
from cashlake.operators.keys import default_ranges
from cashlake.session import checkpoint

BUCKETS = 10_000
#: All ASCII characters but digits and lower-case letters.
SEPARATORS = (*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))
#: Words with more bytes get their checksum one by one.
LONG_WORD = 64
#: Scored rows that a task sorts at once, and those between two splitters, about.
RUN_ROWS = 500_000
RANGE_ROWS = 1_000_000
#: Sampled rows for each splitter.
SAMPLES = 32
ORDER = np.dtype([("falling", "i8"), ("id", "i8")])


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte does to a CRC-32, and what ``n`` zero bytes do to each byte of one."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    zeros = np.empty((LONG_WORD + 1, 4, 256), np.uint32)
    zeros[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for n in range(LONG_WORD):
        zeros[n + 1] = step[zeros[n] & 255] ^ zeros[n] >> 8
    return step, zeros


_STEP, _ZEROS = _checksum_tables()
_ONES = np.uint32(0xFFFFFFFF)


def _word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span."""
    sizes, sums = ends - starts, np.full(len(starts), _ONES)
    open_ = np.flatnonzero(sizes <= LONG_WORD)
    for k in range(LONG_WORD):
        open_ = open_[sizes[open_] > k]
        if not open_.size:
            break
        old = sums[open_]
        sums[open_] = _STEP[(old ^ data[starts[open_] + k]) & 255] ^ old >> 8
    sums ^= _ONES
    for k in np.flatnonzero(sizes > LONG_WORD).tolist():
        sums[k] = zlib.crc32(data[starts[k]:ends[k]])
    return sums


def _pair_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """CRC-32 of each span but the last, a space, and the span after it."""
    before = sums[:-1] ^ _ONES
    before = _STEP[(before ^ 0x20) & 255] ^ before >> 8 ^ _ONES
    sizes = (ends - starts)[1:]
    rows = np.minimum(sizes, LONG_WORD)
    moved = _ZEROS[rows, 0, before & 255]
    for k in range(1, 4):
        moved ^= _ZEROS[rows, k, before >> (8 * k) & 255]
    moved ^= sums[1:]
    for k in np.flatnonzero(sizes > LONG_WORD).tolist():
        moved[k] = zlib.crc32(data[starts[k + 1]:ends[k + 1]], int(before[k]))
    return moved


def text_features(window: TextWindow) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every word and word pair, repeats included, and the number of words of
    each row."""
    data = LOWER[window.data]
    starts, ends, rows = split_words(TextWindow(window.first, data, window.bounds), SEPARATORS)
    sums = _word_checksums(data, starts, ends)
    counts = np.bincount(rows, minlength=window.rows)
    if len(starts) < 2:
        return sums % BUCKETS, rows, counts
    together = rows[1:] == rows[:-1]
    pairs = _pair_checksums(data, starts, ends, sums)[together]
    return np.concatenate([sums, pairs]) % BUCKETS, np.concatenate([rows, rows[:-1][together]]), counts


def count_buckets(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for window in text_windows(batch.column(0)):
                totals += np.bincount(text_features(window)[0], minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["bucket", "features"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.select(F.col(text_col)).mapInArrow(count, "bucket long, features long")
    for row in parts.groupBy("bucket").agg(F.sum("features")).collect():  # one row for each bucket at most
        counts[row[0]] = row[1]
    return counts


def bucket_gains(docs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the targets."""
    every_doc, every_target = float(docs.sum()) + BUCKETS, float(targets.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * every_doc / ((s + 1.0) * every_target)))
                     for s, t in zip(docs.tolist(), targets.tolist())], np.int64)


def _noise(ids: list[int | None], seed: int) -> np.ndarray:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    out = np.empty(len(ids), np.int64)
    for k, own in enumerate(ids):
        digest = hashlib.sha256(f"{seed}:{'' if own is None else own}".encode()).hexdigest()
        out[k] = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
    return out


def _order_keys(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    keys = np.empty(batch.num_rows, ORDER)
    keys["falling"] = -batch.column("score").to_numpy()
    keys["id"] = batch.column("id").fill_null(0).to_numpy()
    return keys


def _scored_runs(docs: DataFrame, gains: np.ndarray, least_words: int, seed: int) -> DataFrame:
    """Weight and score of every document, in sorted runs; ``eligible`` rows may be drawn."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for window in text_windows(batch.column(1)):
                buckets, owners, words = text_features(window)
                features = np.bincount(owners, minlength=window.rows)
                sums = np.bincount(owners, gains[buckets], window.rows).astype(np.int64)  # exact below 2**53
                weights = sums // np.maximum(features, 1)
                ids = batch.column(0).slice(window.first, window.rows)
                held.append(pa.table({
                    "id": ids, "n_features": features, "weight": weights, "score": weights + _noise(ids.to_pylist(), seed),
                    "eligible": (words >= least_words) & ids.is_valid().to_numpy(zero_copy_only=False)}))
                rows += window.rows
            if rows >= RUN_ROWS:
                yield from in_order(held)
                held, rows = [], 0
        if rows:
            yield from in_order(held)

    def in_order(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        run = pa.concat_tables(tables).combine_chunks()
        return run.take(pa.array(np.argsort(_order_keys(run), kind="stable"))).to_batches()

    return docs.mapInArrow(runs, "id long, n_features long, weight long, score long, eligible boolean")


def _splitters(scored: DataFrame, rows: int, ranges: int) -> np.ndarray:
    """Keys that cut the eligible rows into about equal ranges, from regular places of the runs."""
    # An odd stride meets the runs of different tasks at different places.
    stride = max(1, rows // (SAMPLES * ranges)) | 1
    sample = (scored.withColumn("_place", F.monotonically_increasing_id())
              .where(F.col("eligible") & (F.col("_place") % stride == 0)).select("id", "score").toArrow())
    keys = np.sort(_order_keys(sample))
    return keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys


def draw_like(docs: DataFrame, targets: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
              id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its number of features, weight, score, and ``rank``, from 1
    for the highest score, if it is among the ``percent`` per cent that are drawn.

    Documents with fewer than ``least_words`` words are never drawn and don't count towards the
    share, nor do rows without an id. Null and empty texts have no features and weight 0. Ids are
    whole numbers; equal scores rank by id, and repeated rows take ranks of their own. The same seed
    draws the same documents however the rows are spread.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(count_buckets(texts), count_buckets(targets, target_col))
    scored = checkpoint(_scored_runs(texts, gains, least_words, seed))
    rows = scored.where("eligible").count()
    ranges = max(default_ranges(docs.sparkSession), 1 + rows // RANGE_ROWS)
    splitters = _splitters(scored, rows, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.searchsorted(splitters, _order_keys(batch), side="right")
            place = np.where(batch.column("eligible").to_numpy(zero_copy_only=False), place, ranges)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(place)],
                                             ["id", "n_features", "weight", "score", "range"])

    columns = "id long, n_features long, weight long, score long"
    dealt = scored.mapInArrow(cut, f"{columns}, range long")
    sizes = np.zeros(ranges + 1, np.int64)
    for row in dealt.groupBy("range").count().collect():  # one row for each range
        sizes[row[0]] = row[1]
    before, drawn = np.cumsum(sizes) - sizes, rows * percent // 100
    open_ranges = int(np.searchsorted(before[:ranges], drawn))  # the others lie beyond the last rank

    def merge(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        part = part.drop_columns("range").combine_chunks()
        part = part.take(pa.array(np.argsort(_order_keys(part), kind="stable")))
        ranks = before[key[0].as_py()] + np.arange(1, part.num_rows + 1)
        return part.append_column("rank", pa.array(ranks, mask=ranks > drawn))

    ranked = dealt.where(F.col("range") < open_ranges).groupBy("range").applyInArrow(merge, f"{columns}, rank long")
    rest = dealt.where(F.col("range") >= open_ranges).drop("range").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).withColumnRenamed("id", id_col)
