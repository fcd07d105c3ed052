"""Token ids of whole texts, with every distinct piece of text encoded once for each task's
Python process."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, reduce
from itertools import chain

import numpy as np

from cashlake.llm.words import Memo, TextWindow, hash_spans, split_words

#: Words that one process knows. An executor may run several processes, each with its own.
MEMO_WORDS = 600_000
#: Characters that every Unicode version classes alike and that no normal form changes: ASCII
#: and the letters of Latin alphabets.
PLAIN = re.compile(r"[\t\n\r\x20-\x7E\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]*")
#: How byte-level tokenizers split text when their file states no pattern of its own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def open_tokenizer(path: str):
    """The tokenizer stored in ``path``, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """For ``str.translate``: how byte-level vocabularies write each byte (as a code point up
    to 255). Printable bytes stand for themselves, the others for letters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceEncoder:
    """Ids of spans of text that the tokenizer treats independently of each other.

    A new span of plain characters is split by the tokenizer's own pattern and its parts go
    straight to the tokenizer's merge model, which takes a third of the time of a full call.
    All other spans take the full call.
    """

    def __init__(self, path: str, limit: int = MEMO_WORDS):
        self.tokenizer = open_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        steps = (stored["pre_tokenizer"] or {}).get("pretokenizers", [stored["pre_tokenizer"]])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        # On plain characters these classes of re are those of the pattern.
        self.split = re.compile(reduce(lambda text, pair: text.replace(*pair), [
            (r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)"), (r"[\p{L}]", r"[^\W\d_]"), (r"\p{L}", r"[^\W\d_]"),
            (r"[\p{N}]", r"\d"), (r"\p{N}", r"\d")], own[0] if own else BYTE_LEVEL_SPLIT)).findall
        self.lower = '"Lowercase"' in json.dumps(stored["normalizer"])
        self.specials = [t["content"] for t in stored["added_tokens"]]
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.memo = Memo(limit, self._learn, self._forget)

    def _forget(self) -> None:
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 16, np.int32)
        self.counts = np.zeros(1 << 16, np.int32)
        self.marks: dict[str, list[int]] = {}

    def encode(self, span: str) -> list[int]:
        """The ids of one span."""
        plain = span.isascii() and span.isprintable()
        if not plain and not PLAIN.fullmatch(span) or any(x in span for x in self.specials):
            return self.tokenizer.encode(span, add_special_tokens=False).ids
        ids: list[int] = []
        for part in self.split(span.lower() if self.lower else span):
            known = self.marks.get(part)
            if known is None:
                letters = part if plain and part.isalnum() else part.encode().decode("latin-1").translate(self.letters)
                known = [t.id for t in self.tokenize(letters)]
                if len(part) < 3:  # punctuation and short words come again and again
                    self.marks[part] = known
            ids += known
        return ids

    def _learn(self, positions: np.ndarray) -> None:
        data, starts, ends = self.spans
        first = self.memo.size + 1
        while first + len(positions) > len(self.starts):
            self.starts, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.counts))
        raw = data.tobytes()
        found = [self.encode(raw[a:b].decode("utf-8"))
                 for a, b in zip(starts[positions].tolist(), ends[positions].tolist())]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        total = int(counts.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.int32, total)
        self.starts[first:first + len(found)] = self.used + np.cumsum(counts) - counts
        self.counts[first:first + len(found)] = counts
        self.used += total

    def slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each span the number under which ``starts`` and ``counts`` point to its ids."""
        self.spans = (data, starts, ends)
        return self.memo.slots(hash_spans(data, starts, ends))

    def gather(self, slots: np.ndarray) -> np.ndarray:
        """The ids of the spans in ``slots``, one after the other."""
        counts = self.counts[slots].astype(np.int64)
        shift = self.starts[slots] - (np.cumsum(counts) - counts)
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each process and tokenizer file; later tasks find its memo filled."""
    return PieceEncoder(path)


def word_ids(encoder: PieceEncoder, window: TextWindow) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a window, and where each text's ids begin (and the last end), for
    a tokenizer that drops white space and never looks past it."""
    starts, ends, rows = split_words(window)
    slots = encoder.slots(window.data, starts, ends)
    per_row = np.bincount(rows, weights=encoder.counts[slots], minlength=window.rows).astype(np.int64)
    return encoder.gather(slots), np.concatenate([[0], np.cumsum(per_row)])
