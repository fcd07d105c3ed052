"""Exact deduplication by an exchange of compressed fingerprints.

Tasks that scan the texts send only sorted 64-bit fingerprints, Golomb-coded, to the owner of
each range of fingerprints. Owners answer with one bit for each fingerprint: whether another task
has sent it as well. Only the texts behind such bits, the suspects, are then compared byte by
byte, so most texts never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashlake.session import checkpoint

#: Documents whose fingerprints one owner compares, about, and those that one message covers.
OWNER_ROWS = 500_000
MESSAGE_ROWS = 200_000
#: Suspects up to this many (ids of 8 bytes) are shipped to every task; more are joined by shuffle.
SHIPPED_ROWS = 1_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit ``values`` as Golomb codes of their differences, with a power
    of two as divisor: quotients in unary, then the remainders' bits."""
    steps = np.diff(values, prepend=np.uint64(0))
    bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
    quotients = (steps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(bits, dtype=np.uint64)
    rests = (steps[:, None] >> places & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), bits, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` got."""
    count, bits, length = np.frombuffer(code, "<i8", 3).tolist()
    body = np.frombuffer(code, np.uint8, offset=24)
    unary = np.unpackbits(body[:(length + 7) // 8], count=length)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1).astype(np.uint64) - np.uint64(1)
    rests = np.unpackbits(body[(length + 7) // 8:], count=count * bits).reshape(count, bits).astype(np.uint64)
    steps = (quotients << np.uint64(bits)) + (rests << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(steps, dtype=np.uint64)


def _messages(prints: DataFrame, id_col: str, owners: int) -> DataFrame:
    """One row for each message: its owner, the Golomb codes of its distinct fingerprints less
    the start of the owner's range, the ids in their order, and how many ids each has."""
    kind = prints.schema[id_col].dataType.simpleString()

    def send(ids: list[pa.Array], values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, values = pa.concat_arrays(ids), np.concatenate(values)
        order = np.argsort(values, kind="stable")
        ids, values = ids.take(pa.array(order)), values[order]
        # Equal ranges of the upper 32 bits.
        owner = ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners)).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            distinct, counts = np.unique(values[a:b], return_counts=True)
            start = -(-(int(owner[a]) << 32) // owners) << 32
            code = golomb_encode(distinct - np.uint64(start))
            yield pa.RecordBatch.from_arrays(
                [pa.array([owner[a]]), pa.array([code], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), ids[a:b]),
                 pa.array([counts.tolist()], pa.list_(pa.int32()))], ["owner", "code", "ids", "counts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, rows = [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids.append(batch.column(0))
            values.append(batch.column(1).to_numpy().view(np.uint64))
            rows += batch.num_rows
            if rows >= MESSAGE_ROWS:
                yield from send(ids, values)
                ids, values, rows = [], [], 0
        if rows:
            yield from send(ids, values)

    return prints.mapInArrow(pack, f"owner long, code binary, ids array<{kind}>, counts array<int>")


def _answers(messages: DataFrame) -> DataFrame:
    """For each message the bits of its distinct fingerprints that other messages hold too."""
    def compare(table: pa.Table) -> pa.Table:
        values = [golomb_decode(code) for code in table.column("code").to_pylist()]
        distinct, counts = np.unique(np.concatenate(values), return_counts=True)
        common = distinct[counts > 1]
        bits = [np.packbits(np.isin(v, common, assume_unique=True)).tobytes() for v in values]
        return pa.table({"message": table.column("message"), "bits": pa.array(bits, pa.binary())})

    return messages.select("owner", "message", "code").groupBy("owner").applyInArrow(
        compare, "message long, bits binary")


def suspects(docs: DataFrame, text: Column, id_col: str) -> DataFrame:
    """Ids of all rows whose fingerprint another row has as well."""
    prints = docs.select(F.col(id_col), F.xxhash64(text).alias("print"))
    owners = 1 + docs.count() // OWNER_ROWS
    kind = docs.schema[id_col].dataType.simpleString()
    messages = checkpoint(_messages(prints, id_col, owners).withColumn("message", F.monotonically_increasing_id()))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                counts = np.array(batch.column("counts")[k].as_py())
                bits = np.unpackbits(np.frombuffer(batch.column("bits")[k].as_py(), np.uint8), count=len(counts))
                chosen = np.repeat((bits == 1) | (counts > 1), counts)
                yield pa.RecordBatch.from_arrays([batch.column("ids")[k].values.filter(pa.array(chosen))], [id_col])

    return (messages.select("message", "ids", "counts").join(_answers(messages), "message")
            .select("ids", "counts", "bits").mapInArrow(pick, f"`{id_col}` {kind}"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``keep_id``, the largest id among rows with the same
    text; ``group_size``, how many rows have it; ``kept``, whether this row is the one that
    stays; and ``text_sha256``. Texts are equal when their bytes are; null counts as empty.
    Rows that repeat the id that stays are all kept, as nothing tells them apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = checkpoint(suspects(docs, text, id_col).distinct())
    size = found.count()
    found = F.broadcast(found) if size <= SHIPPED_ROWS else found
    # Grouping by the text itself compares bytes; copies in one task are merged before the shuffle.
    groups = (docs.select(id_col, text.alias("_text")).join(found, id_col)
              .groupBy("_text").agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # There are at most half as many groups as suspects.
    groups = F.broadcast(groups) if size <= SHIPPED_ROWS // 4 else groups
    return (docs.select(id_col, F.sha2(text, 256).alias("text_sha256")).join(groups, "text_sha256", "left")
            .select(id_col, F.coalesce("keep_id", id_col).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col(id_col), F.lit(True)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    marks = mark_copies(docs, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(marks, id_col, "left_anti")
