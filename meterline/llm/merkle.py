"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of a group are put in order, and every run of
``fanout`` neighbours becomes one parent, level by level, until one node is
left. The groups' roots are the leaves of a last tree, whose root stands for
the dataset. Whoever holds that root can check a single row with the digests of
its siblings on the way up, without reading anything else.

A level is built by a join of the level with itself: the first node of each run
computes its siblings' places from its own (place + 1, + 2, ...) and looks them
up. It then emits the parent. Places are join keys, so a group that holds a
third of all rows is spread like any other, and each level has a sixteenth of
the rows of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators import prefix
from meterline.session import materialize

FANOUT = 16


def _field(value: Column) -> Column:
    """A value with its length in bytes, so that neighbours can't be shifted into each other; a dash if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values in hexadecimal digits; nulls differ from empty texts."""
    return F.sha2(F.concat(*[_field(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One level up: ``tree``, ``place``, ``size`` (nodes of the tree on that level), ``children`` and ``digest``."""
    first = nodes.where(F.col("place") % fanout == 0).select(
        "tree", "place", "size", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot")
    )
    siblings = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "digest")
    same = (F.col("tree") == F.col("_tree")) & (F.col("place") + F.col("slot") == F.col("_place"))
    runs = first.join(siblings, same).groupBy("tree", "place", "size").agg(
        F.array_sort(F.collect_list(F.struct("slot", "digest")))["digest"].alias("children")
    )
    return runs.select(
        "tree",
        F.floor(F.col("place") / fanout).alias("place"),
        F.ceil(F.col("size") / fanout).alias("size"),
        "children",
        F.sha2(_joined(F.col("children")), 256).alias("digest"),
    )


_PATH = "array<struct<before:string,after:string>>"


def _with_paths(nodes: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """Add ``path``, each node's siblings on every level up to the root, from the parents' paths."""
    above = parents.select(
        F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("children").alias("_run"), F.col("path").alias("_above")
    )
    slot = (F.col("place") % fanout).cast("int")
    step = F.struct(
        _joined(F.slice("_run", F.lit(1), slot)).alias("before"),
        _joined(F.slice("_run", slot + 2, F.lit(fanout))).alias("after"),
    )
    under = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / fanout) == F.col("_place"))
    path = F.when(F.col("_run").isNotNull(), F.concat(F.array(step), F.col("_above"))).otherwise(F.array().cast(_PATH))
    return nodes.join(above, under, "left").withColumn("path", path).drop("_tree", "_place", "_run", "_above")


def _grown(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Trees over stored ``nodes`` (tree, place, size, digest, others): the nodes with their paths, and the roots."""
    biggest = nodes.agg(F.max("size")).first()[0] or 0
    level, levels = nodes, []
    roots = nodes.where("size = 1").select("tree", "digest")
    while biggest > 1:
        level = materialize(_parents(level.where("size > 1"), fanout), "merkle_levels")
        levels.append(level)
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest"))
        biggest = -(-biggest // fanout)
    if not levels:
        return nodes.withColumn("path", F.array().cast(_PATH)), roots
    parents = levels.pop().withColumn("path", F.array().cast(_PATH))
    while levels:
        parents = _with_paths(levels.pop(), parents, fanout)
    return _with_paths(nodes, parents, fanout), roots


def manifest(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The trees over ``leaves`` (doc_id, source, leaf, others): adds ``subroot``, ``root`` and ``path``.

    Each source has a tree, its leaves ascending by ``doc_id``; the sources'
    roots, ordered by source, null first, have the last. A lone leaf is its
    tree's root. ``path`` holds for every level what stands before and after
    the node among its siblings. Null ids come first; rows that share an id are
    ordered by digest, so equal rows can be exchanged without a trace. An empty
    table has no root. Other columns stay; those named like the added ones are
    replaced.
    """
    if fanout < 2:
        raise ValueError("fanout must be 2 or more")
    kept = leaves.drop("subroot", "root", "path")
    # The empty text stands for the null source and sorts first.
    named = kept.select(
        F.struct(*kept.columns).alias("row"), "doc_id", F.col("leaf").alias("digest"), F.lit(1).alias("one"),
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("tree"),
    )
    named = materialize(named, "merkle_leaves")  # the order takes two passes, the digests only one
    placed = prefix.before(named, ["doc_id", "digest"], {"place": (F.sum, "one")}, keys=["tree"], name="merkle_order")
    placed = materialize(placed.drop("one", "doc_id"), "merkle_leaves")
    sizes = materialize(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "merkle_sizes")
    rows, subroots = _grown(placed.join(sizes, "tree"), fanout)

    named = subroots.select(F.col("tree").alias("source_tree"), "digest", F.lit("").alias("tree"), F.lit(1).alias("one"))
    placed = prefix.before(named, ["source_tree"], {"place": (F.sum, "one")}, name="merkle_order").drop("one")
    tops, roots = _grown(materialize(placed.withColumn("size", F.lit(sizes.count())), "merkle_subroots"), fanout)
    root = roots.first()  # the last tree is the only one
    tops = materialize(
        tops.select(
            F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"),
            F.lit(root and root["digest"]).cast("string").alias("root"), F.col("path").alias("_top"),
        ),
        "merkle_tops",
    )
    return rows.join(tops, "tree").select("row.*", "subroot", "root", F.concat("path", "_top").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with its siblings."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, from the leaf up and from left to right."""
    return F.sha2(_joined(F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def audited(manifest: DataFrame, offered: str) -> DataFrame:
    """Check the digests in column ``offered`` against the manifest.

    Adds ``proof_sha256``, ``folded_root`` and ``verified``, which is true where
    the offered digest leads to the dataset's root. A null digest leads nowhere
    and is not verified.
    """
    found = manifest.withColumn("folded_root", folded(F.col(offered), F.col("path")))
    return found.withColumns({
        "proof_sha256": proof_digest(F.col("path")),
        "verified": F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)),
    })
