"""Merkle manifest of a dataset: one hash that vouches for every row.

The rows of each partition have a hash tree of their own, and the roots of these
trees form one more. Every two consecutive nodes are hashed to one, a last single
node by itself, until one is left.

Nodes are taken in aligned blocks of ``BLOCK``. A block keeps each of its levels
as one string of fixed-width hashes: substrings of it are hashed to the next
level, and those beside a node are its siblings. The blocks' roots are the nodes
of the next round. So no task holds more than a block, however large a tree is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.operators.relational import with_position
from usagelens.session import fresh_dir
from usagelens.sinks.tables import keep

LEVELS = 8
BLOCK = 2 ** LEVELS
WIDTH = 64  # characters of a hash
# Parts in which the rows of one partition meet its size.
SPREAD = 64


def row_hash(columns: Sequence[str | Column]) -> Column:
    """The hash of a row: each value as its UTF-8 length, ``:`` and itself, null as ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _nodes(level: Column, at: Column, n: int = 1) -> Column:
    """``n`` nodes of a level from node ``at``; fewer or none beyond its end."""
    return F.substring(level, (at * WIDTH + 1).cast("int"), n * WIDTH)


def _next_level(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (2 * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(_nodes(level, i * 2, 2), 256)), "").cast("binary")


def _beside(level: Column, at: Column) -> Column:
    """The other node of a node's pair, on its left or right; empty where there is none."""
    none, odd = F.lit("").cast("binary"), at % 2 == 1
    return F.struct(F.when(odd, _nodes(level, at - 1)).otherwise(none).alias("left"),
                    F.when(odd, none).otherwise(_nodes(level, at + 1)).alias("right"))


def _steps(depth: Column) -> Column:
    """0 .. depth - 1; none for depth 0."""
    return F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), F.lit(1), depth)


def add_siblings(nodes: DataFrame, n_largest: int, above: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Adds each node's ``siblings`` on its way up, bottom first, and the columns of ``above``.

    ``nodes`` has ``tree``, ``position`` (from 0 without gaps in each tree), ``size``
    (nodes of the tree, at most ``n_largest``), ``node`` (a hash as text) and any
    other columns. ``above`` gets the trees' roots, as ``tree`` and ``node``, and
    returns them with their own ``siblings`` and what else all nodes of a tree shall
    have. Rounds are written under ``folder``.
    """
    spark = nodes.sparkSession
    members = F.array_sort(F.collect_list(F.struct("position", *[c for c in nodes.columns if c not in ("tree", "position", "size")])))
    block = F.floor(F.col("position") / BLOCK).alias("block")
    depth = F.when(F.col("size") > BLOCK, LEVELS).when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    lowest = F.array_join(F.transform("members", lambda m: m.node), "").cast("binary")
    levels = F.aggregate(_steps(F.col("depth")), F.array("lowest"),
                         lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1)))))
    blocks = (nodes.groupBy("tree", "size", block).agg(members.alias("members"))
              .withColumns({"depth": depth.cast("int"), "lowest": lowest})
              .select("tree", "size", "block", "members", "depth", levels.alias("levels")))
    path = f"{folder}/{n_largest}"
    blocks.write.parquet(path)
    blocks = spark.read.schema(blocks.schema).parquet(path)
    roots = blocks.select("tree", "block", F.ceil(F.col("size") / BLOCK).alias("size"), F.element_at("levels", -1).cast("string").alias("node"))
    if n_largest > BLOCK:
        upper = add_siblings(roots.withColumn("position", F.col("block")), -(-n_largest // BLOCK), above, folder).drop("node")
    else:
        upper = above(roots.select("tree", "node")).withColumn("block", F.lit(0).cast("long"))
    joined = blocks.join(upper.withColumnRenamed("siblings", "further"), ["tree", "block"])
    shared = [c for c in upper.columns if c not in ("tree", "block", "siblings")]
    each = joined.select("tree", "levels", "depth", "further", *shared, F.posexplode("members").alias("at", "member"))
    own = F.transform(_steps(F.col("depth")), lambda level: _beside(
        F.element_at("levels", level + 1), F.floor(F.col("at") / F.pow(F.lit(2), level)).cast("int")))
    kept = [f"member.{c}" for c in nodes.columns if c not in ("tree", "position", "size")]
    return each.select("tree", *kept, *shared, F.concat(own, "further").alias("siblings"))


def merkle_manifest(rows: DataFrame, columns: Sequence[str], partition: str, key: str, carry: Sequence[str] = ()) -> DataFrame:
    """Per row: ``key``, ``leaf``, ``subroot`` (of its partition), ``root`` and ``siblings``, and the columns ``carry``.

    A leaf is the hash of ``columns``. The leaves of a partition stand in order of
    ``key``, then of their hash, so repeated keys have a fixed place and equal rows
    are interchangeable; nulls come first. Partitions stand in order of their name
    as UTF-8 bytes. An empty table gives no rows.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    own = {key: F.col(key), **{c: F.col(c) for c in carry}}
    leaves = keep(rows.select(tree.alias("tree"), row_hash(columns).alias("node"), F.struct(*own.values()).alias("row"), F.col(key).alias("key")), "leaves")
    placed = with_position(leaves, [F.col("tree"), F.col("key").asc_nulls_first(), F.col("node")], "place")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    largest = trees.agg(F.max("size")).first()[0]
    parts = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = placed.withColumn("part", (F.col("place") % SPREAD).cast("int")).join(parts, ["tree", "part"]).select("tree", "size", (F.col("place") - F.col("first")).alias("position"), "node", "row")

    def join_trees(roots: DataFrame) -> DataFrame:
        one = with_position(roots, [F.col("tree")], "place")
        n_trees = one.count()
        nodes = one.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("position"), F.lit(n_trees).cast("long").alias("size"),
                           "node", F.col("tree").alias("partition"))
        top = add_siblings(nodes, max(n_trees, 1), lambda last: last.select(
            "tree", F.col("node").alias("root"), F.array().cast("array<struct<left: binary, right: binary>>").alias("siblings")), f"{folder}/partitions")
        return top.select(F.col("partition").alias("tree"), F.col("node").alias("subroot"), "root", "siblings")

    found = add_siblings(placed, largest or 1, join_trees, f"{folder}/rows")
    return found.select(*[F.col("row")[c].alias(c) for c in own], F.col("node").alias("leaf"), "subroot", "root", "siblings")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; any changed row gives another."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node.cast("binary"), beside.right), 256))


def proof_hash(siblings: Column) -> Column:
    """The hash of all siblings of a leaf, joined from the bottom up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s.left, s.right).cast("string")), ""), 256)
