"""Sets of word shingles, and signatures that similar sets share.

Two sets with a Jaccard similarity of at least ``t`` differ in at most ``(a + b)(1 - t)/(1 + t)``
elements, for sizes ``a`` and ``b``. The elements' domain is cut into more partitions than that, so
some partitions hold the same elements of both sets. A signature is a hash of a partition with
the elements that a set has there.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from cashlake.llm.words import LOWER, TextWindow, hash_spans, mix64, split_words

#: Sizes in one band differ by less than this factor.
BAND_RATIO = 1.5
#: Partitions for each one that may differ: the spare ones leave a set a choice.
SPARE = 1.5
#: Bits of a parity sketch for each element, at least; powers of two are used.
LEAST_BITS = 64


def shingle_sets(window: TextWindow, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (64-bit hashes) of all texts, ascending within each, and where each
    text's begin and the last end. A shorter text is one shingle; one without words has none."""
    data = LOWER[window.data]
    starts, ends, rows = split_words(window)
    hashes = hash_spans(data, starts, ends)
    bounds = np.searchsorted(rows, np.arange(window.rows + 1))
    counts = np.diff(bounds)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        rolled[:len(hashes) - k] = mix64(rolled[:len(hashes) - k] + hashes[k:] + np.uint64(k + 1))
    place = np.arange(len(hashes)) - bounds[rows]
    whole = place + words <= counts[rows]
    short = np.flatnonzero((counts > 0) & (counts < words))
    for row in short.tolist():
        value = np.zeros(1, np.uint64)
        for k in range(bounds[row], bounds[row + 1]):
            value = mix64(value + hashes[k] + np.uint64(k - bounds[row] + 1))
        rolled[bounds[row]] = mix64(value + np.uint64(counts[row]))
        whole[bounds[row]] = True
    rows, rolled = rows[whole], rolled[whole]
    order = np.lexsort((rolled, rows))
    rows, rolled = rows[order], rolled[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (rolled[1:] != rolled[:-1])
    return rolled[new], np.searchsorted(rows[new], np.arange(window.rows + 1))


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64(shingles + np.uint64(99)), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix64(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0))


def band_edges(largest: int) -> list[int]:
    """Sizes at which bands begin, up to one beyond ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return edges


@lru_cache(maxsize=64)
def partition_limits(partitions: int) -> np.ndarray:
    """Where all partitions of the 64-bit domain but the first begin."""
    return (np.arange(1, partitions, dtype=np.uint64) << np.uint64(32)) // np.uint64(partitions) << np.uint64(32)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Whether each cell of a table holds an odd number of the set's elements. The sketches of
    two sets can't differ in more bits than the sets differ in elements."""
    bits = max(LEAST_BITS, 1 << (2 * len(shingles) - 1).bit_length() if len(shingles) else 0)
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def may_be_similar(a: bytes, size_a: int, b: bytes, size_b: int, percent: int) -> bool:
    """False only if two sets with these sketches and sizes can't be ``percent`` similar."""
    differ = (size_a + size_b) * (100 - percent) // (100 + percent)
    if abs(size_a - size_b) > differ:
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):  # halves of the longer sketch fold onto each other
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum()) <= differ


def likely_pairs(sketches: list[bytes], sizes: np.ndarray, groups: np.ndarray, sides: np.ndarray | None, percent: int,
                 most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows from different ``groups`` (and ``sides``, if given) that may be ``percent``
    similar by their sketches: for each row the ``most`` closest of those that it comes first in,
    and whether it has more."""
    lengths, pairs, more = np.array([len(s) for s in sketches]), [np.zeros((0, 2), np.int64)], [np.zeros(0, bool)]
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        table = np.frombuffer(b"".join(sketches[r] for r in rows), "<u8").reshape(len(rows), -1)
        # Sizes of similar sets differ by less than two, so that a sketch is at most twice as long.
        longer = np.flatnonzero(lengths == 2 * length)
        others = np.concatenate([rows, longer])
        if len(longer):
            halves = np.frombuffer(b"".join(sketches[r] for r in longer), "<u8").reshape(len(longer), 2, -1)
            table = np.concatenate([table, halves[:, 0] ^ halves[:, 1]])
        step = max(1, (1 << 20) // table.size)
        for first in range(0, len(rows), step):
            mine = rows[first:first + step, None]
            differ = (sizes[mine] + sizes[others]) * (100 - percent) // (100 + percent)
            good = (groups[mine] != groups[others]) & (np.arange(first, first + len(mine))[:, None] < np.arange(len(others)))
            good &= abs(sizes[mine] - sizes[others]) <= differ
            if sides is not None:
                good &= sides[mine] != sides[others]
            x, y = np.nonzero(good)
            apart = np.bitwise_count(table[first + x] ^ table[y]).sum(axis=1, dtype=np.int64)
            near = apart <= differ[x, y]
            x, y, apart = x[near], y[near], apart[near]
            order = np.lexsort((apart, x))
            x, y = x[order], y[order]
            place = np.arange(len(x)) - np.searchsorted(x, x)
            kept = place < most
            pairs.append(np.stack([mine[x[kept], 0], others[y[kept]]], axis=1))
            more.append((np.bincount(x, minlength=len(mine)) > most)[x[kept]])
    return np.concatenate(pairs), np.concatenate(more)


def set_signatures(shingles: np.ndarray, percent: int, bits: int) -> np.ndarray:
    """Signatures of one set (ascending shingles), of at most 55 ``bits``: any other set that is
    at least ``percent`` similar has one of them too.

    A set is signed for its own band of sizes and, if a similar set can be in the next one, for
    that too. Of the partitions it signs as many as can differ and one more, those with the most
    elements first. Partitions that two sets have in common rank alike in both, so both sign one
    of them.
    """
    size, out = len(shingles), []
    if not size:
        return np.zeros(0, np.uint64)
    largest = size * 100 // percent
    edges = band_edges(largest)
    own = next(k for k in range(len(edges)) if edges[k + 1] > size)
    elements = mix64(shingles + np.uint64(7))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(elements, dtype=np.uint64)])
    for band in range(own, len(edges) - 1):
        if edges[band] > largest:
            break
        top = edges[band + 1] - 1
        most = 2 * top * (100 - percent) // (100 + percent)  # that any pair of the band differs in
        differ = (size + min(top, largest)) * (100 - percent) // (100 + percent)
        partitions = int(most * SPARE) + 1
        cuts = np.concatenate([[0], np.searchsorted(shingles, partition_limits(partitions)), [size]])
        counts = np.diff(cuts)
        content = mix64(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(partitions, dtype=np.uint64))
        signatures = mix64(content + np.uint64(top)) >> np.uint64(64 - bits)
        if differ + 1 >= partitions:
            out.append(signatures)
            continue
        # One number to rank by: few elements, then the signature.
        rank = (255 - np.minimum(counts, 255)).astype(np.uint64) << np.uint64(55) | signatures
        out.append(signatures[np.argpartition(rank, differ)[:differ + 1]])
    return np.concatenate(out)
