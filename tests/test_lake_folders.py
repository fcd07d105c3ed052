"""Reading a folder of export files, and tables that replace their earlier versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cashlake.plans import bronze
from cashlake.sources.exports import REQUIRED_HEADERS
from cashlake.sources.layers import MissingLayer, current_version, new_version, read_layer, replace_table, write_table

AS_OF = dt.datetime(2025, 3, 1)


def write_export(folder, source, name, suppliers, changed_at):
    """A made-up export with one line for each supplier."""
    (folder / source).mkdir(parents=True, exist_ok=True)
    values = {"Data": "05/01/2025", "Tipo": "Entrada", "Valor": "1,50"}
    lines = [";".join(REQUIRED_HEADERS)]
    lines += [";".join((values | {"Fornecedor": s}).get(h, "x") for h in REQUIRED_HEADERS) for s in suppliers]
    path = folder / source / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    os.utime(path, (changed_at, changed_at))


@pytest.fixture
def sources(spark):
    return spark.createDataFrame([(1, "Casa Um", "casa_um", 1), (2, "Casa Dois", "casa_dois", 2)],
                                 "source_id bigint, institution string, folder string, source_rank int")


def test_files_that_cannot_land_leave_the_others_alone(spark, tmp_path):
    tags = "struct<instituicao:string>"
    listing = spark.createDataFrame([(1, "bronze/007/a.csv", None), (2, "a.csv", None), (3, "bronze/007/b.csv", ("Casa",)),
                                     (4, "bronze/007/c.csv", None)], f"object_id bigint, path string, tags {tags}")
    contents = spark.createDataFrame([(1, b"\xffx\r\n"), (2, b"y"), (3, b""), (4, None), (5, b"z")], "object_id bigint, content binary")
    report = {r.object_id: r for r in bronze.land_raw_files(spark, listing, contents, str(tmp_path), AS_OF).collect()}
    assert {k: r.status for k, r in report.items()} == {1: "landed", 2: "failed", 3: "landed", 4: "failed", 5: "failed"}
    assert (report[1].source, report[1].size_bytes, report[3].instituicao) == ("007", 4, "Casa")
    stored = {r.object_id: r.content for r in bronze.raw_contents(spark, str(tmp_path)).collect()}
    assert (stored[1], stored[3]) == (b"\xffx\r\n", b"") and not {2, 5} & set(stored)


def test_a_file_whose_write_fails_is_reported_and_the_others_land(spark, tmp_path):
    ids = list(range(1, 30))
    listing = spark.createDataFrame([(k, f"bronze/f{k % 3}/{k}.csv", None) for k in ids],
                                    "object_id bigint, path string, tags struct<instituicao:string>")
    # Two files can't be read: their content is a number that isn't one.
    content = F.when(F.col("object_id").isin(7, 20), F.concat("object_id", F.lit("x")).cast("int").cast("string").cast("binary"))
    contents = spark.createDataFrame([(k,) for k in ids], "object_id bigint").withColumn(
        "content", content.otherwise(F.col("object_id").cast("string").cast("binary")))
    report = bronze.land_raw_files(spark, listing, contents, str(tmp_path), AS_OF).collect()
    assert sorted(r.object_id for r in report) == ids
    assert {r.object_id: r.source for r in report if r.status == "failed"} == {7: "f1", 20: "f2"}
    assert {r.object_id: r.content for r in bronze.raw_contents(spark, str(tmp_path)).collect()} == {
        k: str(k).encode() for k in ids if k not in (7, 20)}


def test_replacing_a_table_keeps_the_old_one_until_the_new_one_is_complete(spark, tmp_path):
    folder = str(tmp_path / "table")
    with pytest.raises(MissingLayer):
        current_version(spark, folder)
    first = replace_table(spark.range(3), folder)
    write_table(spark.range(9), new_version(folder))  # a run that stopped before it was done
    assert read_layer(spark, current_version(spark, folder)).count() == 3
    assert replace_table(first.unionByName(first), folder).count() == 6
    assert read_layer(spark, current_version(spark, folder)).count() == 6
