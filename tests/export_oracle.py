"""A plain-Python reading of landed exports, used as the brute-force oracle of the
Spark parser: Python's csv module on text decoded by the same rules."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq

from cashlake.sources.exports import EXPORT_HEADERS

BOM = b"\xef\xbb\xbf"


def decode(content: bytes) -> tuple[str, bool, str]:
    bom = content.startswith(BOM)
    body = content[3:] if bom else content
    try:
        return "utf-8", bom, body.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", bom, body.decode("latin-1")


def records(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"') if r]


def contents(tables_dir: str) -> list[tuple[int, bytes]]:
    table = pq.read_table(f"{tables_dir}/export_contents.parquet").to_pylist()
    return [(r["object_id"], r["content"]) for r in table]


def ledger_lines(tables_dir: str) -> list[tuple]:
    """(object_id, linha, 15 ledger columns) for every kept line of every export."""
    out = []
    for object_id, content in contents(tables_dir):
        _, _, text = decode(content)
        recs = records(text)
        if not recs:
            continue
        header, data = recs[0], recs[1:]
        for linha, fields in enumerate(data, start=1):
            if len(fields) > len(header):
                continue
            row = []
            for name in EXPORT_HEADERS:
                value = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
                row.append(value if value != "" else None)
            out.append((object_id, linha, *row))
    return out


def exports_by_folder(tables_dir: str) -> dict[str, list[tuple]]:
    """Per folder: (time, path, object) of its valid exports, newest first."""
    import collections

    listing = pq.read_table(f"{tables_dir}/landed_objects.parquet").to_pylist()
    per = collections.defaultdict(list)
    for o in listing:
        parts = o["path"].split("/")
        if len(parts) == 3 and parts[0] == "bronze" and parts[2].endswith(".csv") and o["size_bytes"] > 0:
            per[parts[1]].append((o["created_at"] or o["updated_at"], o["path"], o["object_id"]))
    for files in per.values():
        files.sort(key=lambda f: (-f[0].timestamp(), f[1]))
    return per


def snapshot_pairs(tables_dir: str):
    """Per folder with two or more valid exports: (newest object, previous object, previous time)."""
    return {folder: (files[0][2], files[1][2], files[1][0])
            for folder, files in exports_by_folder(tables_dir).items() if len(files) >= 2}


def snapshot_diff(tables_dir: str) -> list[tuple]:
    import collections

    lines = collections.defaultdict(list)
    for row in ledger_lines(tables_dir):
        lines[row[0]].append(tuple(row[2:15]))
    out = []
    for folder, (new, old, _) in snapshot_pairs(tables_dir).items():
        a, b = collections.Counter(lines[new]), collections.Counter(lines[old])
        for line in set(a) | set(b):
            d = a[line] - b[line]
            if d:
                out.append((folder, "novo" if d > 0 else "removido", abs(d), line[0], line[10], line[9], line[11], line[12], line[4]))
    return out


def item_label_history(tables_dir: str) -> list[tuple]:
    """Type 2 label versions per folder and item code across exports in time order."""
    import collections

    listing = pq.read_table(f"{tables_dir}/landed_objects.parquet").to_pylist()
    per = collections.defaultdict(list)
    for o in listing:
        parts = o["path"].split("/")
        if len(parts) == 3 and parts[0] == "bronze" and parts[2].endswith(".csv") and o["size_bytes"] > 0:
            per[parts[1]].append((o["created_at"] or o["updated_at"], o["path"], o["object_id"]))
    lines = collections.defaultdict(list)
    for row in ledger_lines(tables_dir):
        lines[row[0]].append(row)
    out = []
    for folder, files in per.items():
        files.sort(key=lambda f: (f[0], f[1]))
        versions = collections.defaultdict(list)
        for t, _, object_id in files:
            seen = {}
            for row in sorted(lines[object_id], key=lambda r: r[1]):
                code, label = row[6], row[7]
                if code is not None and code not in seen:
                    seen[code] = label
            for code, label in seen.items():
                history = versions[code]
                if not history or history[-1][1] != label:
                    history.append((t, label))
        for code, history in versions.items():
            for i, (t, label) in enumerate(history):
                until = history[i + 1][0] if i + 1 < len(history) else None
                out.append((folder, code, label, t, until, until is None))
    return out


def parse_date(text):
    """d/M/yyyy or yyyy-MM-dd with optional HH:mm:ss, else None (plain Python)."""
    import datetime as dt
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?", text)
    if m:
        d, mo, y = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?", text)
        if not m:
            return None
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.datetime(y, mo, d, int(m[4] or 0), int(m[5] or 0), int(m[6] or 0))
    except ValueError:
        return None


def parse_amount(text):
    import re
    from decimal import Decimal

    if text is None:
        return None
    digits = text.replace(".", "")
    if not re.fullmatch(r"-?\d+(,\d{1,2})?", digits):
        return None
    return Decimal(digits.replace(",", "."))


def selected_institutions(tables_dir: str) -> set[str]:
    """Institutions whose folder holds at least one valid export."""
    listing = pq.read_table(f"{tables_dir}/landed_objects.parquet").to_pylist()
    sources = pq.read_table(f"{tables_dir}/portal_sources.parquet").to_pylist()
    folders = set()
    for o in listing:
        parts = o["path"].split("/")
        if len(parts) == 3 and parts[0] == "bronze" and parts[2].endswith(".csv") and o["size_bytes"] > 0:
            folders.add(parts[1])
    out = set()
    for s in sources:
        folder = s["folder"] or s["institution"].lower().replace(" ", "_").replace("ã", "a").replace("á", "a").replace("é", "e")
        if folder in folders:
            out.add(s["institution"])
    return out
