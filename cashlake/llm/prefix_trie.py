"""The prefix trie of conversations: which ones begin alike, how far, and what that saves.

Conversations are first grouped by digests of whole blocks of turns, each of which covers all turns
before it as well. Equal blocks become one row with a count. Only where different blocks follow the
same beginning are their turns told apart one by one; elsewhere all nodes of a block have the same
members. Sums over subtrees use the blocks again: within a block over its few turns, and from block
to block by doubling the distance, so that a trie of depth ``d`` takes about ``log(d)`` steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.session import checkpoint

BLOCK_TURNS = 4
ROOT = b""
#: Ids in one piece of the text that a node's digest is made from.
PIECE_IDS = 50_000

_BLOCK = pa.schema([("conv_id", pa.int64()), ("top", pa.binary()), ("level", pa.int64()), ("path", pa.list_(pa.binary())),
                    ("sizes", pa.list_(pa.int64())), ("ends", pa.bool_())])


def _turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """One row for each block of each conversation: the digest of all turns before it (``top``), its
    number, the digests up to each of its turns (``path``), the turns' bytes, and whether the
    conversation ends in it."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, top, level, path, sizes = None, ROOT, 0, [], []
        for batch in batches:
            rows = []
            for own, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
                if own != conversation:
                    if path:
                        rows.append((conversation, top, level, path, sizes, True))
                    conversation, top, level, path, sizes = own, ROOT, 0, [], []
                elif len(path) == block_turns:  # only now is it known that more follows
                    rows.append((conversation, top, level, path, sizes, False))
                    top, level, path, sizes = path[-1], level + 1, [], []
                path.append(hashlib.sha256((path[-1] if path else top) + turn).digest())
                sizes.append(size)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOCK)], schema=_BLOCK)
        if path:
            last = [[conversation], [top], [level], [path], [sizes], [True]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(last, _BLOCK)], schema=_BLOCK)

    # The texts themselves aren't shuffled. A role's length keeps it apart from the text.
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    ordered = (turns.where("conv_id is not null")
               .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn.alias("digest"),
                       F.octet_length(text).cast("long").alias("size"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest"))
    return ordered.mapInArrow(chain, "conv_id long, top binary, level long, path array<binary>, sizes array<long>, ends boolean")


def _nodes(blocks: DataFrame, block_turns: int) -> DataFrame:
    """Every node but the root: its digest and its parent's, the digests from its block's first turn
    on (``path``), members, their smallest id, depth, and bytes of its last turn."""
    distinct = checkpoint(blocks.groupBy(F.element_at("path", -1).alias("node")).agg(
        F.first("top").alias("top"), F.first("level").alias("level"), F.first("path").alias("path"),
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")))
    distinct = distinct.drop("node")
    branching = distinct.groupBy("top").count().where("count > 1").select("top")

    def spread(rows: DataFrame) -> DataFrame:
        at = F.col("at")
        return rows.select("*", F.posexplode("path").alias("at", "node")).select(
            "node", F.when(at > 0, F.get("path", at - 1)).otherwise(F.col("top")).alias("parent"), "top",
            F.slice("path", F.lit(1), at + 1).alias("path"), (F.col("level") * block_turns + at + 1).alias("depth"),
            F.get("sizes", at).alias("size"), "n_convs", "conv_id")

    alike = spread(distinct.join(branching, "top", "left_anti"))
    apart = spread(distinct.join(branching, "top", "left_semi")).groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "top", "path", "depth", "size")],
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return alike.unionByName(apart)


def _sums_below(nodes: DataFrame) -> DataFrame:
    """For each node that blocks begin at, the sums over all nodes below it."""
    own = nodes.groupBy("top").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    above = nodes.select(F.col("node").alias("top"), F.col("top").alias("up"))
    sums = checkpoint(own.join(above, "top", "left"))
    while not sums.where("up is not null").isEmpty():
        given = sums.where("up is not null").groupBy(F.col("up").alias("top")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = sums.select(F.col("top").alias("up"), F.col("up").alias("next"))
        sums = checkpoint(sums.join(given, "top", "left").join(further, "up", "left").select(
            "top", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), F.col("next").alias("up")))
    return sums.select(F.col("top").alias("node"), F.col("leaves").alias("leaves_below"), F.col("saved").alias("saved_below"))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ids in ``ends``, ascending and joined by commas. Tasks join
    ranges of ids to pieces of text first, so that few rows meet where many conversations end."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            done = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (own != node or len(ids) == PIECE_IDS):
                    done.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = own
                ids.append(conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "first", "piece"])
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])],
                                             ["node", "first", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
                if own == node and state:
                    state.update(b"," + piece.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(join, "node binary, first long, piece string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one (depth 0) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names all
    ``conv_id``, if some have no turns. A node is given by ``conv_id``, its smallest member, and
    ``depth``. ``n_convs`` counts its members, ``n_children`` its children and ``n_leaves`` the
    childless nodes in its subtree. ``saved_tokens`` is what storing the subtree's turns once saves,
    in bytes of text: for each node its members less one, times its last turn. ``ends_sha256`` is a
    digest of the ids of the conversations that end there, ascending and joined by commas.

    Turns are ordered by ``turn``, null first; equal ones by a digest of role and text. Null roles
    and texts count as empty, repeated rows as repeated turns. Rows without ``conv_id`` are left out.
    An empty table gives the root alone, without members.
    """
    blocks = checkpoint(_turn_blocks(turns, block_turns))
    named = blocks.where("level = 0").select("conv_id")
    everyone = named if conversations is None else conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id")).unionByName(named).distinct()
    everyone = checkpoint(everyone)
    nodes = _nodes(blocks, block_turns)
    root = everyone.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(None).cast("binary").alias("top"),
        F.array().cast("array<binary>").alias("path"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
        "n_convs", "conv_id")
    nodes = checkpoint(nodes.unionByName(root))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpoint(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaf": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved": F.greatest(F.col("n_convs") - 1, F.lit(0)) * F.col("size")}))
    below = _sums_below(nodes.where("parent is not null"))
    # A node adds to itself and to those before it in its block, together with all that lies below its block.
    whole = nodes.join(below, "node", "left").select(
        "node", "path", (F.col("leaf") + F.coalesce("leaves_below", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved"))
    sums = (whole.select(F.explode(F.when(F.size("path") == 0, F.array("node")).otherwise(F.col("path"))).alias("node"), "leaves", "saved")
            .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    last = blocks.where("ends").select(F.element_at("path", -1).alias("node"), "conv_id")
    turnless = everyone.join(named, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.select("node", "parent", "conv_id", "depth", "n_convs", "n_children")
            .join(sums, "node").join(_ends_digests(last.unionByName(turnless)), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
