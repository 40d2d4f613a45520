"""Merkle manifest of a table: a digest of every row, trees over the digests, and a proof for each row.

Rows form one tree per group, in key order, and the groups' roots form a tree of
their own.  Two neighbouring nodes make the node above them; a last one left
alone makes one by itself.  A proof lists what stands beside a row's node on
every level up to the root, so any copy of the row can be checked against the
root alone.

Proofs come from pointer jumping.  Every node first holds what stands beside it
and points to its parent; joined with the nodes it points to, a node gains their
list and their target, so the distance doubles with each join.  Thirty-two
levels, four thousand million rows, take five joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import save_shared

# Levels of a tree that one pass makes from a block of neighbouring nodes.
PASS = 8
# Of the nodes below one ancestor, at most two to this power meet it in one join key.
SHARED = 4


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, concatenated."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    written = [v.cast("string") for v in values]
    return digest(*(F.when(w.isNull(), "-").otherwise(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w)) for w in written))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.reduce(path, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, counted from 0 within each ``tree`` in the given order, and ``leaves``, the tree's size.

    Rows are sorted by ranges of all trees together, so no tree needs to fit
    into one task; only counts per range and tree go through a window.
    """
    ranged = rows.withColumn("_any", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "_any")
    placed = ranged.sortWithinPartitions("tree", *order, "_any").drop("_any").withColumn("_at", F.monotonically_increasing_id())
    placed = save_shared(placed.withColumn("_range", F.spark_partition_id()), "sorted-leaves")
    ranges = placed.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    by_tree = Window.partitionBy("tree")
    before = F.sum("_n").over(by_tree.orderBy("_range")) - F.col("_n")
    ranges = ranges.select(F.col("tree").alias("_tree"), F.col("_range").alias("_of"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(by_tree).alias("leaves"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_of"))
    return placed.join(ranges, same).withColumn("index", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_tree", "_of", "_shift")


def _levels(nodes: Column, height: Column) -> Column:
    """The given digests and ``height`` levels above them, an array each."""

    def above(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit(""))))

    steps = F.slice(F.sequence(F.lit(0), height), 2, PASS)
    return F.reduce(steps, F.array(nodes), lambda made, _: F.concat(made, F.array(above(F.element_at(made, -1)))))


def grow_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes below the roots, each with what stands beside it, and the root of every tree.

    ``leaves`` comes from ``number_leaves``; its ``node`` is the digest, and
    ``row`` stays with the leaf.  Each pass makes several levels within blocks
    of neighbouring nodes, so no group holds more than a block.
    """
    depth = _depth(leaves)
    nodes, current = None, leaves.select("tree", "index", "leaves", "node", "row")
    for base in range(0, max(depth, 1), PASS):
        members = F.sort_array(F.collect_list(F.struct("index", "node", *(["row"] if base == 0 else []))))
        blocks = current.groupBy("tree", "leaves", F.shiftright("index", PASS).alias("block")).agg(members.alias("members"))
        height = F.greatest(F.lit(0), F.least(F.lit(PASS), _height(F.col("leaves")) - base))
        made = blocks.withColumn("height", height).withColumn("levels", _levels(F.col("members.node"), F.col("height")))
        made = save_shared(made, "tree-blocks")
        spread = made.select("tree", "block", "members", "height", F.posexplode("levels").alias("up", "digests"))
        spread = spread.where((F.col("up") < F.col("height")) | F.lit(base == 0) & (F.col("up") == 0)).select("*", F.posexplode("digests").alias("i", "node"))
        odd, beside = F.col("i") % 2 == 1, lambda step: F.coalesce(F.get("digests", F.col("i") + step), F.lit(""))
        around = F.struct(F.when(odd, beside(-1)).otherwise("").alias("before"), F.when(odd, "").otherwise(beside(1)).alias("after"))
        found = spread.select(
            "tree",
            (F.col("up") + base).alias("level"),
            F.expr(f"shiftleft(block, {PASS} - up) + i").alias("index"),
            F.slice(F.array(around), F.lit(1), F.least(F.col("height"), F.lit(1))).alias("path"),  # a lone leaf is its own root
            *([F.when(F.col("up") == 0, F.get("members", F.col("i"))["row"]).alias("row")] if base == 0 else []),
        )
        nodes = found if nodes is None else nodes.unionByName(found, allowMissingColumns=True)
        current = made.select("tree", F.col("block").alias("index"), "leaves", F.get(F.element_at("levels", -1), F.lit(0)).alias("node"))
    return nodes, current.select("tree", "node")


def _height(leaves: Column) -> Column:
    """Levels between the leaves of a tree and its root, the leaves' own level included."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _depth(leaves: DataFrame) -> int:
    return leaves.agg(F.max(_height(F.col("leaves")))).first()[0] or 0


def jump(nodes: DataFrame, depth: int) -> DataFrame:
    """The leaves with their whole path: each join doubles how far a node's path reaches.

    After a join only every second of the levels is needed: the lower ones to go
    on from, the others to be joined with next.
    """
    reach = 1
    while reach < depth:
        nodes = save_shared(nodes, "tree-paths")
        lower = nodes.where(F.col("level") % (2 * reach) == 0)
        # many nodes lie below one ancestor, so ancestors are copied and few nodes share a key
        near = min(reach, SHARED)
        copies = F.explode(F.sequence(F.shiftleft("index", reach - near), F.shiftleft(F.col("index") + 1, reach - near) - 1))
        upper = nodes.where(F.col("level") % (2 * reach) == reach)
        upper = upper.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), copies.alias("_key"), F.col("path").alias("_path"))
        below = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") + reach == F.col("_level")) & (F.shiftright("index", near) == F.col("_key"))
        longer = F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path"))
        nodes = lower.join(upper, below, "left").select("tree", "level", "index", longer.alias("path"), "row")
        reach *= 2
    return nodes.where("level = 0").select("tree", "row", "path")


def _proofs(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    numbered = number_leaves(leaves, order)
    nodes, roots = grow_trees(numbered)
    return jump(nodes, _depth(numbered)), roots


def prove(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Every row with ``subroot``, its group's root, ``root``, that of all groups, and ``path``, its proof.

    Groups form a tree each, ordered by ``key``; the groups' roots form a tree
    ordered by ``group``.  Nulls come first in both and form a group like any
    other.  Equal keys may stand in any order, equal rows are leaves each, and an
    empty table gives an empty result.  ``path`` lists the digests before and
    after the row's node on every level, empty where there is none.
    """
    rows = save_shared(rows, "leaf-digests")
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    paths, subroots = _proofs(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), row), ["key"])
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "node").alias("row"))
    tops = _proofs(groups, ["key"])[0].select(F.col("row.tree").alias("_group"), F.col("row.node").alias("subroot"), F.col("path").alias("_top"))
    # written once more, so that its size is known when the join is planned
    tops = save_shared(tops.withColumn("root", fold(F.col("subroot"), F.col("_top"))), "group-roots")
    joined = paths.join(tops, F.col("tree").eqNullSafe(F.col("_group")))
    return joined.select("row.*", "subroot", "root", F.concat("path", "_top").alias("path"))
