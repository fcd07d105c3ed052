"""Which sets share signatures, found by an exchange of compressed messages.

Most sets are like no other, so most signatures occur once and needn't be shuffled as rows. Each
task sends the signatures of some thousand sets to their owners in a Golomb code, which takes
about a third of the room. Owners give back the pairs of sets that meet under a signature; where
many do, they give back the rows of that signature instead, as pairs would grow with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Sets under one signature up to which their pairs are given.
CROWD = 32
#: Signatures that one task sends at once, and those that one owner compares, about.
MESSAGE_ROWS = 1 << 20
OWNER_ROWS = 2_000_000

Signer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def signature_bits(rows: int) -> int:
    """Bits that tell ``rows`` signatures apart: unlike ones agree once in 100,000 times, which
    only costs a comparison of two sets."""
    return min(max(rows, 1).bit_length() + 17, 55)


def encode_ascending(values: np.ndarray) -> bytes:
    """Ascending unsigned ``values`` as Golomb codes of their differences. The divisor is a power
    of 256, so that remainders are whole bytes: longer than need be, but fast."""
    steps = np.diff(values, prepend=np.uint64(0))
    width = max(int(values[-1]) // len(values), 1).bit_length() + 6 >> 3
    quotients = (steps >> np.uint64(8 * width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rests = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return np.array([len(values), width, len(unary)], "<i8").tobytes() + np.packbits(unary).tobytes() + rests.tobytes()


def decode_ascending(code: bytes) -> np.ndarray:
    """The values that ``encode_ascending`` got."""
    count, width, length = np.frombuffer(code, "<i8", 3).tolist()
    body = np.frombuffer(code, np.uint8, offset=24)
    unary = np.unpackbits(body[:(length + 7) // 8], count=length)
    steps = np.zeros((count, 8), np.uint8)
    steps[:, :width] = body[(length + 7) // 8:].reshape(count, width)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1).astype(np.uint64) - np.uint64(1)
    return np.cumsum(steps.view("<u8").ravel() + (quotients << np.uint64(8 * width)), dtype=np.uint64)


def _message(owner: int, values: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """Ascending ``values`` and the set that each is of, named once however many it has."""
    distinct, places = np.unique(nodes, return_inverse=True)
    kind = np.uint16 if len(distinct) <= 1 << 16 else np.uint32
    return pa.RecordBatch.from_arrays(
        [pa.array([owner]), pa.array([encode_ascending(values)], pa.binary()), pa.array([places.astype(kind).tobytes()], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), pa.array(distinct))],
        ["owner", "code", "places", "nodes"])


def _run_sizes(values: np.ndarray) -> np.ndarray:
    """For each of the ascending ``values``, how many are equal to it."""
    cuts = np.flatnonzero(np.append(np.append(True, values[1:] != values[:-1]), True))
    return np.repeat(np.diff(cuts), np.diff(cuts))


def _pairs(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Distinct pairs of nodes with the same one of the ascending ``values``."""
    found, rows = [np.zeros((0, 2), np.int64)], np.arange(len(values))
    for step in range(1, CROWD):
        rows = rows[rows + step < len(values)]
        rows = rows[values[rows] == values[rows + step]]
        found.append(np.stack([nodes[rows], nodes[rows + step]], axis=1))
    pairs = np.sort(np.concatenate(found), axis=1)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    return pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[:len(pairs)] & (pairs[:, 0] != pairs[:, 1])]


def sets_that_meet(signed: DataFrame, rows: int, bits: int, sign: Signer | None = None) -> DataFrame:
    """Sets that share one of their signatures of ``bits`` bits; ``signed`` has about ``rows`` rows
    of ``signature`` and ``node``, or batches from which ``sign`` makes them in the process that
    sends them. Rows of the result are pairs ``a``, ``b`` with a null
    ``signature``, perhaps repeated, or, for a crowded ``signature``, one of its sets as ``a``.

    The rows of a signature that is crowded within one task's messages already go past its owner,
    which only gets a witness. So no owner holds all sets of a very common signature.
    """
    owners = 1 + rows // OWNER_ROWS
    starts = np.array([-(-(k << bits) // owners) for k in range(owners + 1)], np.uint64)

    def send(values: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(values, kind="stable")
        values, nodes = values[order], nodes[order]
        crowded = _run_sizes(values) > CROWD
        if crowded.any():
            # Any owner below zero will do for these.
            yield _message(-1 - int(nodes[0] & 0xFFFF), values[crowded], nodes[crowded])
            # The witness is repeated until the signature is crowded for its owner too.
            first = crowded & np.append(True, values[1:] != values[:-1])
            copies = np.where(first, CROWD + 1, ~crowded)
            values, nodes = np.repeat(values, copies), np.repeat(nodes, copies)
        cuts = np.searchsorted(values, starts).tolist()
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                yield _message(k, values[a:b] - starts[k], nodes[a:b])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in sign(batches) if sign else batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            size += batch.num_rows
            if size >= MESSAGE_ROWS:
                values, nodes = np.hstack(held)
                yield from send(values.view(np.uint64), nodes)
                held, size = [], 0
        if size:
            values, nodes = np.hstack(held)
            yield from send(values.view(np.uint64), nodes)

    def meet(messages: pa.Table) -> pa.Table:
        owner, values, nodes = messages.column("owner")[0].as_py(), [], []
        for code, places, names in zip(*(messages.column(c) for c in ("code", "places", "nodes"))):
            values.append(decode_ascending(code.as_py()))
            places = places.as_py()
            kind = np.uint16 if len(places) == 2 * len(values[-1]) else np.uint32
            nodes.append(names.values.to_numpy()[np.frombuffer(places, kind)])
        values, nodes = np.concatenate(values), np.concatenate(nodes)
        if owner < 0:
            many, pairs = np.ones(len(values), bool), np.zeros((0, 2), np.int64)
        else:
            order = np.argsort(values, kind="stable")
            values, nodes = values[order] + starts[owner], nodes[order]
            sizes = _run_sizes(values)
            many, few = sizes > CROWD, (sizes > 1) & (sizes <= CROWD)
            pairs = _pairs(values[few], nodes[few])
        crowd = np.unique(np.stack([values[many].view(np.int64), nodes[many]], axis=1), axis=0)
        none = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(crowd), pa.int64())
        return pa.table({"signature": pa.chunked_array([none[0], pa.array(crowd[:, 0])]),
                         "a": np.concatenate([pairs[:, 0], crowd[:, 1]]),
                         "b": pa.chunked_array([pa.array(pairs[:, 1]), none[1]])})

    return (signed.mapInArrow(pack, "owner long, code binary, places binary, nodes array<long>")
            .groupBy("owner").applyInArrow(meet, "signature long, a long, b long"))
