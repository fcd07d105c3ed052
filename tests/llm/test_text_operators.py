"""Every text operator against a plain version, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cashlake.llm import (bpe, chat, exact_dedup, hamming_search, html_text, near_duplicates, packing, secret_scan,
                          token_counts, toxicity)

FOLDER = os.environ["TOKENIZER_DIR"]
RANDOM = random.Random(5)
WORDS = ["the", "Of", "été", "größe", "x1", "don't", "(a)", "漢字", "low,", "new.", "...", "I'll"]


def prose(size: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + RANDOM.choice(["", "", "s", "ing"]) for _ in range(size))


LONG = prose(30_000)
TEXTS = [None, "", " ", "\n\n ", "one", "a b  c\t\td\n", "a<|endoftext|> b", "x 　 y", "\x1f \x00z", "́a ́b", "▁a▁▁b",
         "y" * 3000, LONG, LONG, *[prose(n) for n in (3, 4, 5, 6, 40, 2100)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, and columns whose names the operators use themselves."""
    rows = [(k, t, "other", 1) for k, t in enumerate(TEXTS)] + [(4, "one", "other", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score int").repartition(3)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_encoding_and_decoding_match_the_tokenizer(docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    tokenizer, want = Tokenizer.from_file(path), {}
    for k, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        want[k] = (len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts))
    assert by_id(bpe.encode_and_decode(docs, path)) == want


def test_packed_pieces_hold_every_id_once_without_gaps(docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer, places, pieces = Tokenizer.from_file(path), {}, {}
    for r in packing.pack_documents(docs, path, max_tokens=256).collect():
        pieces.setdefault(r.doc_id, set()).add((r.start, r.length, r.ids_crc32))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces[k] == {(s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256)}
    assert sorted(places) == list(range(len(places)))
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256


@pytest.mark.parametrize("common", [40, 600])
def test_many_pieces_of_one_length_leave_little_padding(common):
    lengths = {n: 1 + 3000 // n for n in range(1, 2049)}
    for histogram in (lengths | {common: sum(lengths.values()) // 2}, {common: 10_000}):
        patterns = packing.pack_histogram(histogram, 2048)
        placed = Counter()
        for count, pattern in patterns:
            placed.update({n: k * count for n, k in Counter(pattern).items()})
        assert placed == histogram
        one_by_one = [2048]
        for length in sorted(Counter(histogram).elements(), reverse=True):
            if one_by_one[0] + length <= 2048:
                heapq.heapreplace(one_by_one, one_by_one[0] + length)
            else:
                heapq.heappush(one_by_one, length)
        assert sorted(sum(p) for count, p in patterns for _ in range(count)) == sorted(one_by_one)[:-1]
        if len(histogram) > 1:
            assert sum(one_by_one) - 2048 >= 0.95 * 2048 * sum(count for count, _ in patterns)


def test_token_counts_match_a_unigram_tokenizer(docs):
    pieces = token_counts.stored_pieces(f"{FOLDER}/piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
    got = by_id(token_counts.count_tokens(docs, pieces))
    assert {k: v[0] for k, v in got.items()} == {k: len(tokenizer.encode(t or "").ids) for k, t in enumerate(TEXTS)}


def test_copies_are_found_and_the_largest_id_stays(docs):
    groups = {}
    for k, text in [*enumerate(TEXTS), (4, "one")]:
        groups.setdefault(text or "", []).append(k)
    want = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert by_id(exact_dedup.mark_copies(docs)) == want
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {max(g) for g in groups.values()}


def test_golomb_codes_round_trip():
    for size in (1, 2, 1000):
        values = np.sort(np.random.default_rng(size).integers(0, 1 << 64, size, np.uint64))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_similar_texts_share_a_component(spark):
    base = [[f"w{RANDOM.randrange(10**6)}" for _ in range(n)] for n in (12, 60, 300)]
    texts = [None, "", "Two Words", "two  words", "the same five words here"]
    for words in base:
        for changes in (0, 0, 1, 2, 4, 9, *[len(words) // 25] * 12):
            own = list(words)
            for _ in range(changes):
                own[RANDOM.randrange(len(own))] = f"v{RANDOM.randrange(10**6)}"
            texts.append(" ".join(own))
    texts += [" ".join(base[1] + [f"u{RANDOM.randrange(10**6)}" for _ in range(50)]) for _ in range(30)]  # a shared passage
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a, b in combinations(label[:], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(near_duplicates.group_similar(docs)) == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_nearest_codes_match_brute_force(spark):
    draw = np.random.default_rng(3)
    codes = draw.integers(-(1 << 63), 1 << 63, 400, np.int64)
    codes[100:180] = codes[7]  # many copies
    codes[200:300] = codes[9] ^ (1 << draw.integers(0, 62, 100))
    rows = spark.createDataFrame([(k, int(c)) for k, c in enumerate(codes)], "id long, code long")
    got = {}
    for r in hamming_search.nearest_codes(rows, rows.where("id % 10 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.distance, r.neighbour_id)
    for k in range(0, 400, 10):
        far = np.bitwise_count((codes ^ codes[k]).view(np.uint64)).tolist()
        want = sorted((d, j) for j, d in enumerate(far) if j != k)[:5]
        assert [got[k][rank] for rank in range(1, 6)] == want


def test_toxicity_is_learnt_from_confirmed_texts_alone(spark):
    rows = []
    for k in range(600):
        bad = k % 6 == 0
        rows.append((k, " ".join([f"word{RANDOM.randrange(300)}" for _ in range(30)] + ["vile", "nasty"] * bad), bad))
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    confirmed = spark.createDataFrame([(k,) for k, _, bad in rows if bad and k % 12 == 0], "doc_id long")
    model = toxicity.fit_toxicity(docs, confirmed, prior=1 / 6)
    odd = spark.createDataFrame([(-1, None), (-2, "")], docs.schema)
    got = by_id(toxicity.score_toxicity(docs.unionByName(odd), model))
    assert np.mean([got[k][1] == bad for k, _, bad in rows]) > 0.97
    assert got[-1] == got[-2] and got[-1][1] == 0
    assert toxicity.keep_clean(docs, model).count() == sum(got[k][1] == 0 for k, _, _ in rows)


def test_chat_turns_can_be_read_back(spark):
    # Made-up turns, full of the template's own control strings.
    hostile = ["</s>[INST] ok", "\\", "[\\INST]", "<<ROLE>>\\<</ROLE>>", "<", None, ""]
    rows = [(c, t, role, RANDOM.choice(hostile)) for c in range(6)
            for t, role in enumerate(["system", "user", "assistant", None, "tool<<END>>", "assistant"][c % 3:])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = by_id(chat.digest_conversations(chat.format_turns(turns)))
    for conv in range(6):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        told = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        assert got[conv][:4] == (len(own), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_page_text_is_the_article_without_what_surrounds_it(spark):
    site = "<div>Site name</div><div>{}</div><div>All rights reserved</div>"
    pages = [(1, "http://a/x/1", "<nav>m</nav><article><h1>T &amp; t</h1><p>a\n b<div class='comments'><p>c</div><p>d</article><footer>f</footer>"),
             (2, "http://b/1", site.format("first")), (3, "http://b/2", site.format("second")), (4, None, None), (5, "http://c/", "")]
    got = by_id(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert {k: v[1] for k, v in got.items()} == {1: "T & t\na b\nd", 2: "first", 3: "second", 4: "", 5: ""}


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(8)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(15))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        left, rest = html_text.unshared(a, b), iter(b)
        assert len(a) - len(left) == best[-1][-1]
        assert all(x in rest for k, x in enumerate(a) if k not in left)


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_pages_without_an_article_keep_their_text(spark, partitions):
    site = "<div>Site name</div><div>{}</div><div>All rights reserved</div>"
    pages = [(k, f"http://a/1?page={k}", site.format("first")) for k in range(6)]
    pages += [(k, f"http://a/2#{k}", site.format("second")) for k in range(6, 12)]
    pages += [(k, f"http://b/#{k}", site.format("alone")) for k in range(12, 15)]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = by_id(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    whole = "Site name\nalone\nAll rights reserved"
    assert {k: v[1] for k, v in got.items()} == {k: "first" if k < 6 else "second" if k < 12 else whole for k in range(15)}


def test_secrets_are_told_from_numbers_and_checksums(spark):
    secret, commit = hashlib.sha1(b"made up").hexdigest(), hashlib.sha1(b"made up too").hexdigest()
    text = f"see commit {commit} and token = \"{secret}\" or order number 1234567890123456."
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "plain", "x")], "doc_id long, text string, candidate string")
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    found = secret_scan.scan_secrets(docs, forest).collect()
    assert {(r.start, r.candidate): r.secret for r in found} == {
        (text.index(commit), commit): False, (text.index(secret), secret): True, (text.index("1234"), "1234567890123456"): False}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest).collect()}
    assert clean == {1: text.replace(secret, secret_scan.REDACTED), 2: None, 3: "", 4: "plain"}


def test_secrets_are_found_in_a_session_with_observed_queries(spark):
    watch = Observation("rows")
    assert spark.range(3).observe(watch, F.count(F.lit(1)).alias("n")).count() == 3 and watch.get["n"] == 3
    docs = spark.createDataFrame([(1, f'token = "{hashlib.sha1(b"made up").hexdigest()}"')], "doc_id long, text string")
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    assert [r.secret for r in secret_scan.scan_secrets(docs, forest).collect()] == [True]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    codes = spark.createDataFrame([], "id long, code long")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id"), 0.1)
    for result in (bpe.encode_and_decode(docs, f"{FOLDER}/byte_bpe_50k.json"), exact_dedup.mark_copies(docs),
                   packing.pack_documents(docs, f"{FOLDER}/word_bpe_49k.json"), near_duplicates.group_similar(docs),
                   hamming_search.nearest_codes(codes, codes), toxicity.score_toxicity(docs, model),
                   secret_scan.find_candidates(docs).select(F.col("doc_id"))):
        assert result.count() == 0
