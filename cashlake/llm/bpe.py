"""Byte-pair encoding and decoding of whole texts that reuses chunks.

Texts are cut into content-defined chunks: a rolling hash of the last few bytes decides where
one ends, so a passage that stands in several documents gives the same chunks in each. Equal
chunks of a window are encoded once. A cut may fall where the tokenizer would not start anew, so
the ids around each join are repaired: the text between the last safe place before the join and
the first one after it is encoded again, and both sides keep only ids that agree with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashlake.llm.tokens import PieceEncoder
from cashlake.llm.words import Memo, TextWindow, WHITE_SPACE, hash_spans, text_windows

#: The rolling hash covers this many bytes, and a chunk has about 2**CHUNK_BITS of them.
ROLLING_BYTES = 16
CHUNK_BITS = 9
MEMO_PIECES = 700_000
#: Chunks are reused among texts of about so many bytes.
REUSE_BYTES = 1 << 20
ENCODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def merged(size: int, *positions: np.ndarray) -> np.ndarray:
    """All ``positions``, each from 0 to ``size``, once and ascending."""
    found = np.zeros(size + 1, bool)
    for some in positions:
        found[some] = True
    return np.flatnonzero(found)


def chunk_cuts(window: TextWindow, bits: int = CHUNK_BITS) -> np.ndarray:
    """Ascending positions at which chunks end: where the top ``bits`` bits of the rolling hash
    are 0, between characters, and at the end of each document."""
    data = window.data
    rolling = np.zeros(len(data), np.uint32)
    factor, values = 1, (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    for back in range(min(ROLLING_BYTES, len(data))):
        rolling[back:] += values[:len(data) - back] * np.uint32(factor)
        factor = factor * 0x01000193 % (1 << 32)
    cuts = np.flatnonzero(rolling >> np.uint32(32 - bits) == 0) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[data[cuts] & 0xC0 != 0x80]
    return merged(len(data), cuts, window.bounds[1:])


def safe_places(window: TextWindow) -> np.ndarray:
    """Positions where the tokenizer starts anew whatever stands around them: before white
    space that follows another character. It never joins such a character to white space.
    White space outside ASCII counts as neither."""
    data = window.data
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    at = np.flatnonzero(space[data[1:]] & ~space[data[:-1]]) + 1
    last, second = data[at - 1], np.where(at > 1, data[at - 2], 0)
    # U+0085 and U+00A0; U+1680, U+2000-205F and U+3000 with their neighbours; control characters.
    odd = (second == 0xC2) | np.isin(second, (0x80, 0x81, 0x9A)) | (last < 0x20)
    return at[~odd]


def token_bytes(pieces: PieceEncoder) -> list[bytes]:
    """What each id of a byte-level vocabulary decodes to."""
    values = {ord(letter): byte for byte, letter in pieces.letters.items()}
    size = pieces.tokenizer.get_vocab_size(with_added_tokens=True)
    return [token.encode() if token in pieces.specials else bytes(values[ord(c)] for c in token)
            for token in map(pieces.tokenizer.id_to_token, range(size))]


class ChunkEncoder:
    """Encodes windows of texts to ids and back, each distinct chunk once.

    Between safe places stand pieces of about a word. What a piece becomes is kept for later
    chunks too, up to ``limit`` pieces.
    """

    def __init__(self, path: str, limit: int = MEMO_PIECES):
        self.pieces = PieceEncoder(path, 1)
        self.bytes = token_bytes(self.pieces)
        self.numbers = [f"{i},".encode() for i in range(len(self.bytes))]
        self.memo = Memo(limit, self._learn, self._forget)

    def _forget(self) -> None:
        self.counts: list[int] = [0]
        self.written: list[bytes] = [b""]
        self.decoded: list[bytes] = [b""]

    def _learn(self, positions: np.ndarray) -> None:
        data, starts, ends = self.spans
        for a, b in zip(starts[positions].tolist(), ends[positions].tolist()):
            ids = self.pieces.encode(data[a:b].decode("utf-8"))
            self.counts.append(len(ids))
            self.written.append(b"".join(map(self.numbers.__getitem__, ids)))
            self.decoded.append(b"".join(map(self.bytes.__getitem__, ids)))

    def _encode(self, window: TextWindow, safe: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> list[tuple[int, bytes, bytes]]:
        """Number of ids, ids as text and decoded bytes of each span, which starts and ends at
        ``safe`` places or at the ends of a document."""
        places = merged(len(window.data), safe, starts, ends)
        firsts, lasts = np.searchsorted(places, starts), np.searchsorted(places, ends)
        counts = lasts - firsts
        index = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        a, b = places[index], places[index + 1]
        self.spans = (window.data.tobytes(), a, b)
        slots = self.memo.slots(hash_spans(window.data, a, b)).tolist()
        out, at = [], 0
        for count in counts.tolist():
            own = slots[at:at + count]
            out.append((sum(map(self.counts.__getitem__, own)), b"".join(map(self.written.__getitem__, own)),
                        b"".join(map(self.decoded.__getitem__, own))))
            at += count
        return out

    def encode(self, window: TextWindow) -> Iterator[tuple[int, str, str]]:
        """For each document: how many ids, the digest of the ids, that of the decoded text."""
        ends = chunk_cuts(window)
        starts = np.concatenate([window.bounds[:1], ends[:-1]])
        safe = merged(len(window.data), safe_places(window), window.bounds)
        # A chunk keeps the ids between its outermost safe places; a join covers the rest.
        firsts = safe[np.searchsorted(safe, starts)]
        lasts = safe[np.searchsorted(safe, ends, side="right") - 1]
        whole = firsts < lasts
        firsts, lasts = firsts[whole], lasts[whole]
        _, first, same = np.unique(hash_spans(window.data, firsts, lasts), return_index=True, return_inverse=True)
        order = np.argsort(first)  # spans are encoded as they come in the text
        chunks = self._encode(window, safe, firsts[first[order]], lasts[first[order]])
        place = np.argsort(order)[same]
        # Joins fill the gaps between kept chunks, cut where documents end.
        edges = merged(len(window.data), firsts, lasts, window.bounds)
        a, b = edges[:-1], edges[1:]
        kept = np.zeros(len(window.data) + 1, bool)
        kept[firsts] = True
        kept = kept[a]
        joins = iter(self._encode(window, safe, a[~kept], b[~kept]))
        parts = iter([chunks[k] for k in place.tolist()])
        pieces = [next(parts) if k else next(joins) for k in kept.tolist()]
        cuts = np.searchsorted(a, window.bounds).tolist()
        for row in range(window.rows):
            own = pieces[cuts[row]:cuts[row + 1]]
            ids, text = hashlib.sha256(), hashlib.sha256()
            for k, (_, written, decoded) in enumerate(own):
                ids.update(written[:-1] if k == len(own) - 1 else written)
                text.update(decoded)
            yield sum(n for n, _, _ in own), ids.hexdigest(), text.hexdigest()


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for each process; later tasks find its pieces known."""
    return ChunkEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``n_tokens``, the SHA-256 of the decimal ids joined by
    commas, and that of the text decoded from the ids. Null and empty texts have no ids."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        for batch in batches:
            for window in text_windows(batch.column(1), REUSE_BYTES):
                counts, ids, texts = zip(*encoder.encode(window))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(window.first, window.rows), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                    [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encoded, f"`{id_col}` {kind}, {ENCODED}")
