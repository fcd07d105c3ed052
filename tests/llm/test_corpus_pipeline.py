"""The stages from documents to packed pieces, over small made-up documents."""

import random

import corpus_pipeline
from cashlake.llm import hamming_search

SCHEMA = "doc_id long, text string, lang string, source string, id long, _id long, node string, length int"


def write_tables(spark, folder, texts, toxic):
    """``documents`` with columns whose names the stages use themselves, and ``labels``."""
    rows = [(k, text, "en", None, 1, 2, "n", 3) for k, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k in toxic)) for k, _ in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    draw = random.Random(5)
    plain = [" ".join(f"word{draw.randrange(400)}" for _ in range(40)) for _ in range(300)]
    toxic = set(range(0, 300, 6))
    texts = [(k, text + " vile nasty" * (k in toxic)) for k, text in enumerate(plain)]
    # Copies of documents 1, 2 and 3: exact, with one more word, and with a made-up password.
    texts += [(1000, plain[1]), (1001, plain[1]), (1002, plain[2] + " more"), (1003, 'password = "P@ssw0rd!2024"')]
    texts += [(1004, None), (1005, ""), (1006, "repeated row"), (1006, "repeated row"), (1007, "long " + "word " * 9000)]
    write_tables(spark, tmp_path, texts, toxic)
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert name == "packing" or docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    clean = sorted(k for k, _ in texts if k not in toxic)
    assert kept["toxicity"] == clean
    once = [k for k in clean if k not in (1, 1000, 1004)]
    assert kept["exact dedup"] == once
    apart = [k for k in once if k != 1002]
    assert kept["near dedup"] == kept["secret scan"] == apart
    redacted = spark.read.parquet(f"{tmp_path}/3")
    assert redacted.where("doc_id = 1003").first().text == 'password = "[SECRET]"'
    assert redacted.where("doc_id <> 1003").exceptAll(spark.read.parquet(f"{tmp_path}/2")).isEmpty()
    assert sorted(set(kept["packing"])) == sorted(set(apart)) and kept["packing"].count(1007) == 5


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [], set())
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "sequence_id" in result.columns


def test_rows_without_a_whole_vector_have_no_code(spark):
    rows = [(1, [1.0] * 64), (2, None), (3, [1.0] * 63), (4, []), (5, [-1.0] * 64), (None, [1.0] * 64), (6, [1.0] * 65)]
    found = hamming_search.binary_codes(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v")
    assert {r.id: r.code for r in found.collect()} == {1: -1, 5: 0}
