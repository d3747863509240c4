"""The prefix trie of a set of conversations, and what sharing first turns saves.

A node is a distinct sequence of first turns; the conversations that start with
it are its members. The trie is found by truncation, from the ends of the
conversations up: what has ended is merged with what survives at the place
where it parts, stripped of the turns below, and grouped again, with leaves and
savings added up on the way.

Turns are stripped one by one only where something happens. Between two places
where a conversation ends or parts from others, nodes have the same members,
so such a stretch is known by its smallest member and its number of members,
and goes in one step. The number of steps is therefore the number of partings
on a path, not the length of the longest conversation.

No conversation and no node's members are gathered in one place: turns are
placed by running totals over ranges of rows, and members are counted before
they are shuffled. Only the digest of a node's ended conversations reads their
ids in one task, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import prepare
from meterline.operators import prefix
from meterline.session import materialize

_NO_ID = -(2**63)
_ROOT = "0:0:0"
_IDS_A_PIECE = 50_000
_STRETCH = ["conv", "n_convs"]


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv``, ``depth``, ``node``, ``parent``, and where its text lies in the conversation's.

    Sequences are told apart by their length and two sums of 64-bit hashes of
    each turn with its number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.length(text).cast("long").alias("size"),
        F.lit(1).alias("one"),
    )
    placed = prefix.before(said, ["turn", "h1", "h2"], {"n": (F.sum, "one")}, keys=["conv"], name="trie_turns")
    number = (F.col("n") + 1).alias("depth")
    marks = [F.xxhash64("h1", number).cast("decimal(20,0)").alias("a"), F.xxhash64("h2", number).cast("decimal(20,0)").alias("b")]
    summed = prefix.before(
        placed.select("conv", number, "size", *marks), ["depth"],
        {"a0": (F.sum, "a"), "b0": (F.sum, "b"), "begin": (F.sum, "size")}, keys=["conv"], name="trie_sums",
    )
    key = lambda depth, a, b: F.concat_ws(":", depth, a.cast("decimal(38,0)").cast("string"), b.cast("decimal(38,0)").cast("string"))
    return summed.select(
        "conv", "depth", "begin", (F.col("begin") + F.col("size")).alias("end"),
        key(F.col("depth"), F.col("a0") + F.col("a"), F.col("b0") + F.col("b")).alias("node"),
        key(F.col("depth") - 1, F.col("a0"), F.col("b0")).alias("parent"),
    )


def _ended_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: ``node``, ``ends_sha256``.

    Ids are joined to pieces where they lie, and a node's pieces then run
    through one task as a stream, since such a digest can't be split.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist())
            found = [(node, ",".join("null" if c == _NO_ID else str(c) for _, c in some)) for node, some in groupby(rows, lambda r: r[0])]
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([n for n, _ in found], pa.string()),
                "part": pa.array([part] * len(found), pa.int32()),
                "piece": pa.array(range(count, count + len(found)), pa.int64()),
                "ids": pa.array([ids for _, ids in found], pa.string()),
            })
            count += len(found)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    ordered = ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    joined = ordered.mapInArrow(pieces, "node string, part int, piece long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "part", "piece").mapInArrow(digests, "node string, ends_sha256 string")


def _peeled(stretches: DataFrame) -> DataFrame:
    """Leaves and savings below each stretch, by taking off what has ended until nothing is left."""
    live, done = stretches, None
    while True:
        live = materialize(live, "trie_live")
        ended, rest = live.where("waiting = 0"), live.where("waiting > 0")
        totals = ended.select(*_STRETCH, "top", "leaves", "saved")
        done = totals if done is None else done.unionByName(totals)
        if rest.isEmpty():
            return done
        merged = ended.groupBy(F.col("above_conv").alias("conv"), F.col("above_convs").alias("n_convs")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved")
        )
        more = lambda column, by: (F.col(column) + F.coalesce(by, F.lit(0))).alias(column)
        live = rest.join(merged, _STRETCH, "left").select(
            *_STRETCH, "above_conv", "above_convs", "top",
            (F.col("waiting") - F.coalesce("_n", F.lit(0))).alias("waiting"), more("leaves", "_leaves"), more("saved", "_saved"),
        )


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), the empty sequence included.

    Returns ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children
    in the subtree), ``saved_tokens`` (characters that need not be repeated
    since members share them, over the subtree) and ``ends_sha256`` (of the
    ascending ids of members that end here, joined by commas).

    Turns run by ``turn``, nulls first; turns that share a number are ordered by
    their hashes, so that equal conversations stay equal, and repeated rows are
    turns of their own. Null roles and texts count as empty. Rows without a
    ``conv_id`` form one conversation, whose id stays null, comes first and is
    written ``null`` in the digest. ``conversations`` (conv_id) may name
    conversations without turns, which end at the root. Other columns are left
    out. Without any conversation there are no nodes.
    """
    prepare(turns.sparkSession)
    steps = materialize(_steps(turns), "trie_steps")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    starts = ids.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv")).distinct().select(
        "conv", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("begin"), F.lit(0).cast("long").alias("end"),
        F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
    )
    steps = steps.unionByName(starts)
    found = materialize(
        steps.groupBy("node").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv"),
            *[F.min(c).alias(c) for c in ("depth", "begin", "end", "parent")],
        ),
        "trie_nodes",
    )
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = found.select(F.col("node").alias("parent"), F.col("conv").alias("above_conv"), F.col("n_convs").alias("above_convs"))
    nodes = materialize(
        found.join(children, "node", "left").join(above, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
        "trie_nodes",
    )
    stretches = nodes.groupBy(*_STRETCH).agg(
        F.min_by(F.struct("above_conv", "above_convs"), "depth").alias("above"),
        F.max_by("n_children", "depth").alias("waiting"),
        F.min("begin").alias("top"), F.max("end").alias("bottom"),
    )
    peeled = _peeled(stretches.select(
        *_STRETCH, "above.*", "top", "waiting", (F.col("waiting") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * (F.col("bottom") - F.col("top"))).alias("saved"),
    ))
    ends = _ended_digests(steps.groupBy("conv").agg(F.max_by("node", "depth").alias("node")))
    own_id = lambda c: F.nullif(F.col(c), F.lit(_NO_ID))
    return nodes.join(peeled, _STRETCH).join(ends, "node", "left").select(
        own_id("conv").alias("conv_id"), "depth", own_id("above_conv").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"),
        # Turns of the stretch above this node are no part of its subtree.
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("begin") - F.col("top"))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
