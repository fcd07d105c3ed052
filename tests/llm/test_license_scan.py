"""License places against a plain search, and notices that are changed a little."""

from __future__ import annotations

import random
import re

from cashlake.llm.license_scan import NAMES, NOTICES, find_licenses

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
COLUMNS = "doc_id long, text string, template string, words int"
RANDOM = random.Random(3)


def brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places, labels = [], set()
    for name, label in NAMES.items():
        name = name.split()
        own = [k for k in range(len(words)) if words[k:k + len(name)] == name]
        places += own
        labels |= {label} if own else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_names_are_found_at_every_place(spark):
    words = ["MIT", "mit", "License", "license", "apache", "General", "public", "x", "é", "İ", "licensK", "\x00"]
    texts = [None, "", " ;\n", "MIT", "license MIT", "MIT License", "mit license MIT-license", "GNU General (Public) License!",
             "mit licenseé", "x " * 50_000 + "Apache License", *[" ".join(RANDOM.choices(words, k=200)) for _ in range(30)]]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "MIT License", "clash", 1)]  # one row three times, and one without an id
    got = sorted((tuple(r)[:6] for r in find_licenses(spark.createDataFrame(rows, COLUMNS)).collect()), key=repr)
    assert got == sorted(((r[0], *brute_force(r[1])) for r in rows), key=repr)


def test_changed_notices_are_recognised_and_other_text_is_not(spark):
    texts = []
    for notice in NOTICES.values():
        words = notice.split()
        texts += [notice, " ".join(words[:9] + ["really"] + words[9:])]
    texts += ["Permission to use the software, and any person may obtain a copy of it", " ".join(RANDOM.sample(notice.split(), 9))]
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    for k, label in enumerate(label for label in NOTICES for _ in range(2)):
        assert label in got[k][0].split(",") and got[k][1] >= 0.7
    assert got[len(texts) - 2] == got[len(texts) - 1] == ("", 0.0)


def test_an_empty_table_gives_no_rows(spark):
    assert find_licenses(spark.createDataFrame([], COLUMNS)).collect() == []
