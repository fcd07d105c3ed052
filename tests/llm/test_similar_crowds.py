"""Similar texts under signatures that very many texts share, against comparing all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from cashlake.llm import near_duplicates
from cashlake.llm.shared_signatures import CROWD, decode_ascending, encode_ascending, sets_that_meet

RANDOM = random.Random(9)


def words(prefix: str, size: int) -> list[str]:
    return [f"{prefix}{RANDOM.randrange(10**6)}" for _ in range(size)]


@pytest.mark.parametrize("size, top", [(1, 0), (1, 1 << 50), (3, 2), (1000, 1 << 43), (70_000, 1 << 20)])
def test_ascending_values_round_trip(size, top):
    values = np.sort(np.random.default_rng(size).integers(0, top, size, np.uint64, endpoint=True))
    assert (decode_ascending(encode_ascending(values)) == values).all()


def test_sets_meet_under_shared_signatures(spark):
    hot, rows = 77, [(100 + k // 3, k) for k in range(90)] + [(5000 + k, k) for k in range(50)]
    rows += [(hot, k) for k in range(3 * CROWD)] + [(hot, 1000)]
    signed = spark.createDataFrame(rows, "signature long, node long").repartition(2)
    got = sets_that_meet(signed, len(rows), 20).collect()
    assert {r.a for r in got if r.signature == hot} == {*range(3 * CROWD), 1000}
    assert {r.signature for r in got} == {None, hot}
    assert {(r.a, r.b) for r in got if r.signature is None} == {
        p for k in range(0, 90, 3) for p in combinations(range(k, k + 3), 2)}


def test_groups_in_crowds_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 40)
    base, passage = words("w", 150), words("p", 120)
    texts = []
    for k in range(150):  # copies about as far from each other as a link may be
        own = list(base)
        for _ in range(k % 6):
            own[RANDOM.randrange(len(own))] = f"v{k}"
        texts.append(own)
    texts += [passage + words("u", RANDOM.choice((30, 45, 60))) for _ in range(100)]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(k, " ".join(t), k) for k, t in enumerate(texts)], "doc_id long, text string, node long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_similar(docs).collect()}
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_tables_of_a_few_words(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A  b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted(map(tuple, near_duplicates.group_similar(docs).collect()))
    assert got == [(1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 3)]
