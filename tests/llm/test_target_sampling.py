"""Weights, scores and ranks against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cashlake.llm import target_sampling
from cashlake.llm.target_sampling import draw_like

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
COLUMNS = "doc_id long, text string, score int, `range` string"
RANDOM = random.Random(4)


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(rows: list[tuple], targets: list[str | None]) -> list[tuple]:
    found = [(r[0], *features(r[1])) for r in rows]
    docs, wanted = Counter(f for r in found for f in r[2]), Counter(f for t in targets for f in features(t)[1])
    ratio = (docs.total() + 10_000) / (wanted.total() + 10_000)
    scored = []
    for own, words, buckets in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) / (docs[b] + 1) * ratio)) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        noise = (int(hashlib.sha256(f"7:{'' if own is None else own}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((own, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), words))
    order = sorted((-r[3], r[0], k) for k, r in enumerate(scored) if r[4] >= 20 and r[0] is not None)
    ranks = {k: n for n, (_, _, k) in enumerate(order[:len(order) * 25 // 100], 1)}
    return sorted(((*r[:4], ranks.get(k)) for k, r in enumerate(scored)), key=repr)


@pytest.mark.parametrize("run_rows", [target_sampling.RUN_ROWS, 7])
def test_scores_and_ranks_match_a_plain_version(spark, monkeypatch, run_rows):
    monkeypatch.setattr(target_sampling, "RUN_ROWS", run_rows)
    words = ["the", "The", "é", "größe", "x1", "don't", "漢字" * 30, "y" * 64, "z" * 65, "low,", "new"]
    texts = [None, "", " .", "one", *[" ".join(RANDOM.choices(words, k=RANDOM.choice([5, 19, 20, 60]))) for _ in range(120)], "a b " * 90_000]
    rows = [(k, t, 1, "clash") for k, t in enumerate(texts)] + [(None, "the " * 30, 1, "clash")] + [(200, "the new " * 15, 1, "clash")] * 9
    targets = [None, "", "The new größe", "x1 low " * 40]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = draw_like(docs, spark.createDataFrame([(t,) for t in targets], "text string"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows, targets)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert draw_like(none, none).collect() == []
    one = draw_like(spark.createDataFrame([(1, "a " * 20, 0, "")] * 4, COLUMNS), none).collect()
    assert [r["rank"] for r in one if r["rank"]] == [1]
