"""Similarity join of texts on word shingles, exact and without comparing all pairs.

Sets of shingles get PartEnum signatures (see ``shingles``): every two sets that are similar
enough share one. Sets that share a signature with a few others are compared with these. Where
many share one, as with a passage that stands in many texts or a large group of near copies,
tasks compare short sketches of the sets that aren't connected yet, in blocks, and only the
closest of the likely pairs are verified, more of them in each round until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.llm.shared_signatures import Signer, sets_that_meet, signature_bits
from cashlake.llm.shingles import likely_pairs, may_be_similar, parity_sketch, set_hashes, set_signatures, shingle_sets
from cashlake.llm.words import text_windows
from cashlake.operators.components import connected_components
from cashlake.session import checkpoint

WORDS = 5
PERCENT = 75
#: Sets in one block of a crowded signature, and rows that one task compares at a time, about.
BLOCK_ROWS = 2048
TASK_ROWS = 50_000
#: Ids or signatures (8 bytes each) up to which a list of them is shipped to every task.
SHIPPED_ROWS = 1_000_000


def _shipped(values: DataFrame) -> DataFrame:
    """A stored column of 8-byte values, for a join: sent to every task unless it is long."""
    return F.broadcast(values) if values.count() <= SHIPPED_ROWS else values


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """For each text its number of shingles, the hash of their set, and a sketch of it."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in text_windows(batch.column(1)):
                shingles, bounds = shingle_sets(window, words)
                sketches = [parity_sketch(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(window.first, window.rows), pa.array(np.diff(bounds)),
                     pa.array(set_hashes(shingles, bounds).view(np.int64)), pa.array(sketches, pa.binary())],
                    ["id", "n_shingles", "node", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, n_shingles long, node long, sketch binary")


def _signer(words: int, percent: int, bits: int) -> Signer:
    """What turns batches of ids and texts into ``signature`` and ``node`` of every set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in text_windows(batch.column(1)):
                shingles, bounds = shingle_sets(window, words)
                nodes = set_hashes(shingles, bounds).view(np.int64)
                found = [set_signatures(shingles[a:b], percent, bits) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(nodes, [len(x) for x in found]))],
                    ["signature", "node"])

    return sign


class _Sets:
    """The texts behind set hashes: ``nodes`` has one id for each set, ``docs`` the text."""

    def __init__(self, docs: DataFrame, described: DataFrame, words: int, percent: int):
        self.words, self.percent = words, percent
        self.nodes = checkpoint(described.where("n_shingles > 0").groupBy("node").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("_texts")))
        # One text stands for each set, so that equal sets are signed once.
        copies = (described.join(self.nodes.where("_texts > 1").select("node", F.col("id").alias("_kept")), "node")
                  .where(F.col("id") != F.col("_kept")).select("id").distinct())
        self.docs = docs.join(_shipped(checkpoint(copies)), "id", "left_anti")

    def texts(self, nodes: DataFrame) -> DataFrame:
        """``id``, ``text`` and further columns of ``nodes``, for the sets in its column ``node``."""
        found = checkpoint(nodes.join(self.nodes.select("node", "id"), "node").drop("node"))
        texts = self.docs.join(_shipped(found.select("id")), "id")
        return texts if len(found.columns) == 1 else texts.join(found, "id")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Those of the ``pairs`` (``a``, ``b``) that are similar enough. Sketches rule out most
        of the others; the rest are compared element by element."""
        percent = self.percent

        def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("sketch_a", "size_a", "sketch_b", "size_b")]
                good = pa.array([may_be_similar(*row, percent) for row in zip(*columns)], pa.bool_())
                yield batch.select(["a", "b"]).filter(good)

        for side in ("a", "b"):
            pairs = pairs.join(self.nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                                 F.col("sketch").alias(f"sketch_{side}")), side)
        allowed = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
        likely = checkpoint(pairs.where(allowed).select("a", "b", "sketch_a", "size_a", "sketch_b", "size_b")
                            .mapInArrow(sift, "a long, b long"))
        wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        words = self.words

        def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for window in text_windows(batch.column(1)):
                    shingles, bounds = shingle_sets(window, words)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(set_hashes(shingles, bounds).view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                        ["node", "elements"])

        sets = self.texts(wanted).select("id", "text").mapInArrow(take, "node long, elements array<long>")
        both = likely
        for side in ("a", "b"):
            both = both.join(sets.select(F.col("node").alias(side), F.col("elements").alias(f"elements_{side}")), side)
        common = F.size(F.array_intersect("elements_a", "elements_b"))
        return checkpoint(both.where(common * 100 >= (F.size("elements_a") + F.size("elements_b") - common) * percent)
                          .select("a", "b"))


def _blocks(crowds: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of each crowded signature that hold more than one group, with their sketches. Large
    crowds are cut into blocks, and each two blocks meet in one ``part``."""
    labelled = (crowds.join(_shipped(groups), "node", "left").withColumn("component", F.coalesce("component", "node")))
    open_ = (labelled.groupBy("signature").agg(F.count(F.lit(1)).alias("_rows"), F.min("component").alias("_low"), F.max("component").alias("_high"))
             .where("_low < _high").select("signature", F.ceil(F.col("_rows") / BLOCK_ROWS).cast("int").alias("_blocks")))
    own, other = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"), F.col("_other")
    return (labelled.join(_shipped(checkpoint(open_)), "signature").join(nodes.select("node", "size", "sketch"), "node")
            .withColumn("block", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select(F.xxhash64("signature", F.least("block", other), F.greatest("block", other)).alias("part"),
                    (F.col("block") != other).alias("mixed"), "block", "node", "component", "size", "sketch"))


def _closest(blocks: DataFrame, tasks: int, percent: int, most: int) -> DataFrame:
    """Likely pairs of sets from different groups: for each set and part the ``most`` closest, and
    whether there are ``more``."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("part").combine_chunks()
        part, mixed, block, node, component, size = (
            table.column(c).to_numpy() for c in ("part", "mixed", "block", "node", "component", "size"))
        sketches = table.column("sketch").to_pylist()
        cuts, found = np.flatnonzero(np.append(np.append(True, part[1:] != part[:-1]), True)).tolist(), []
        for a, b in zip(cuts[:-1], cuts[1:]):
            # In a part of two blocks, sets of the same block are left to that block's own part. A
            # block's row says whether it is mixed; both blocks of a mixed part say so.
            sides = block[a:b] if mixed[a] else None
            rows, more = likely_pairs(sketches[a:b], size[a:b], component[a:b], sides, percent, most)
            found.append(np.column_stack([np.sort(node[a:b][rows], axis=1), more]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "more": pairs[:, 2].astype(bool)})

    return (blocks.groupBy(F.pmod("part", F.lit(tasks)).alias("_task")).applyInArrow(
        lambda key, table: compare(table), "a long, b long, more boolean"))


def similar_groups(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are similar enough to another, directly or over
    others; sets are given by their hashes."""
    sets = _Sets(docs, described, words, percent)
    elements = sets.nodes.agg(F.sum("size")).first()[0] or 0  # sets have about as many signatures
    bits = signature_bits(elements)
    met = checkpoint(sets_that_meet(sets.docs, elements, bits, _signer(words, percent, bits)))
    groups = checkpoint(connected_components(sets.similar(met.where("signature is null").select("a", "b").distinct())))
    crowds, most = met.where("signature is not null").select("signature", F.col("a").alias("node")), 8
    tasks = 1 + crowds.count() // TASK_ROWS
    while True:
        likely = checkpoint(_closest(_blocks(crowds, sets.nodes, groups), tasks, percent, most))
        if likely.isEmpty():
            return groups
        # What is connected already goes on as one link for each set.
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
            sets.similar(likely.select("a", "b").distinct()))
        groups = checkpoint(connected_components(links))
        if likely.where("more").isEmpty():
            return groups
        most *= 16


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                  percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: ``n_shingles``, the size of its set of shingles of
    ``words`` words in lower case, and ``component_id``, the smallest id among the texts that it is
    connected with by links between sets of at least ``percent`` per cent Jaccard similarity.

    The groups are exact, but the links within them aren't counted: of a large group of near copies,
    sets that are connected already are not compared again, as all pairs grow with its square.
    A text with fewer words is one shingle. Null texts and texts without words have none and are
    connected with nothing. Repeated rows have the same set and so the same component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = checkpoint(_describe(texts, words))
    groups = similar_groups(texts, described, words, percent)
    labelled = (described.select("id", "n_shingles", "node").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("_smallest"))
    return (labelled.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("_smallest")).otherwise(F.col("id")).alias("component_id")))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that a document with a smaller id stands for: one of each group of
    near copies stays."""
    groups = group_similar(docs, id_col, text_col)
    dropped = checkpoint(groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct())
    return docs.join(_shipped(dropped), id_col, "left_anti")
