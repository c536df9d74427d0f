"""Merkle trees over the rows of a table, with a proof for every row.

A tree has a digest per row as its leaves; every ``fanout`` consecutive nodes
are hashed into their parent, until one is left. A leaf's proof holds the
digests beside its path, from which the root can be computed again.

Leaves are ranked, and the rank is split into digit columns to the base
``fanout``. Grouping a block of leaves by all digits but the last nests each run
of siblings in a struct with its digest; doing so again takes away the next
digit, until a block is one row that holds its whole subtree. A block has a
bounded number of leaves. Blocks are themselves the leaves of the tree above,
which is built in the same way and has a small share of the rows. Each block,
one row, then meets the part of its proofs that lies above it, and a transform
and explode turn it into its leaves with their proofs, without a join between leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.slices import in_slices, with_position
from strata.sources.workspace import workspace

#: Leaves in a block: the most that are ever nested in one row.
BLOCK_LEAVES = 1024


def field_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row's values: each as its UTF-8 byte count, ``:`` and itself; NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parent(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _nest(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per tree and block: its nodes nested by the digits of their rank, and the digest on top.

    ``nodes`` has tree, rank, n (nodes of the tree at this level), digest and leaf.
    A tree's levels end where one node is left; above, it passes through.
    """
    digits = [F.expr(f"cast(rank div {fanout**k} % {fanout} as int)").alias(f"digit{k}") for k in range(levels)]
    block = F.expr(f"rank div {fanout**levels}").alias("block")
    rows = nodes.select("tree", "n", block, *digits, F.struct("digest", "leaf").alias("node")).repartition("tree", "block")
    for k in range(levels):
        # Blocks stay where they are: each grouping only takes away the lowest digit that is left.
        keys = ["tree", "n", "block", *(f"digit{j}" for j in range(k + 1, levels))]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(f"digit{k}", "node"))).alias("run"))
        digests = F.transform("run", lambda child: child["node"]["digest"])
        several = F.col("n") > fanout**k  # else the tree has ended below
        digest = F.when(several, _parent(digests)).otherwise(digests[0]).alias("digest")
        rows = rows.select(*keys, F.struct(digest, F.transform("run", lambda child: child["node"]).alias("children")).alias("node"))
    return rows


def _beside(children: Column, place: Column) -> Column:
    """What stands left and right of one child in its run, as joined digests."""
    digests = F.transform(children, lambda child: child["digest"])
    left, right = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.size(digests))
    return F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))


def _leaves(node: Column, n: Column, fanout: int, level: int, above: Column) -> Column:
    """All leaves under a nested node with their proofs, lowest level first."""
    if level == 0:
        return F.array(F.struct(node["leaf"].alias("leaf"), node["digest"].alias("digest"), above.alias("proof")))

    def below(child: Column, place: Column) -> Column:
        # Above the top of a tree, a node only passes through and has nothing beside it.
        beside = F.filter(_beside(node["children"], place), lambda _: n > fanout ** (level - 1))
        return _leaves(child, n, fanout, level - 1, F.concat(beside, above))

    return F.flatten(F.transform(node["children"], below))


def _ranked(leaves: DataFrame, path: str) -> DataFrame:
    """Number the leaves (tree, at, digest, leaf) of each tree, and add how many it has; no tree comes to one task whole."""
    sliced = in_slices(leaves, ["tree", "at", "digest"], path)
    sizes = sliced.groupBy(F.col("tree").alias("t")).agg(F.count("*").alias("n"))
    ranked = with_position(sliced, "rank", ["tree"], ["at", "digest"])
    return ranked.join(sizes, F.col("tree").eqNullSafe(F.col("t"))).select("tree", "rank", "n", "digest", "leaf")


def _prove(nodes: DataFrame, fanout: int, block_levels: int, base: str, joined: bool) -> DataFrame:
    """One row per node: leaf, digest, subroot, root and proof. ``joined`` makes the trees' roots a tree of their own."""
    spark = nodes.sparkSession
    largest = nodes.agg(F.max("n")).first()[0] or 0
    levels = 1
    while levels < block_levels and fanout**levels < largest:
        levels += 1
    _nest(nodes, fanout, levels).write.parquet(f"{base}/blocks")
    blocks = spark.read.parquet(f"{base}/blocks")
    if largest > fanout**levels:
        n = F.expr(f"(n + {fanout**levels - 1}) div {fanout**levels}").alias("n")
        tops = blocks.select("tree", F.col("block").alias("rank"), n, "node.digest", F.struct("tree", "block").alias("leaf"))
        upper = _prove(tops, fanout, block_levels, f"{base}/above", joined)
        same = F.col("tree").eqNullSafe(F.col("leaf.tree")) & (F.col("block") == F.col("leaf.block"))
    elif joined:
        roots = blocks.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "node.digest", F.struct("tree").alias("leaf"))
        upper = _prove(_ranked(roots, f"{base}/trees"), fanout, block_levels, f"{base}/joined", joined=False)
        upper = upper.withColumn("subroot", F.col("digest"))
        same = F.col("tree").eqNullSafe(F.col("leaf.tree"))
    else:
        upper = blocks.select(F.struct("tree").alias("leaf"), F.col("node.digest").alias("root"), F.col("node.digest").alias("subroot"))
        upper = upper.withColumn("proof", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
        same = F.col("tree").eqNullSafe(F.col("leaf.tree"))
    # One row per block on both sides.
    placed = blocks.join(upper.select("leaf", "subroot", "root", "proof"), same)
    leaves = _leaves(F.col("node"), F.col("n"), fanout, levels, F.col("proof"))
    return placed.select("subroot", "root", F.explode(leaves).alias("found")).select("found.*", "subroot", "root")


def dataset_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    id_column: str = "doc_id",
    tree_column: str = "lang",
    keep: Sequence[str] = (),
    fanout: int = 2,
    block_leaves: int = BLOCK_LEAVES,
) -> DataFrame:
    """A manifest by which each row of a dataset can be checked alone: id, leaf, subroot, root and proof.

    A leaf is the digest of a row's ``columns``. Rows that share their value in
    ``tree_column`` form a tree, ascending by id, NULL first, and rows with the
    same id by digest; a tree of one leaf has it as its root. The trees' roots (``subroot``), ascending by that value, NULL first,
    form the tree above, which ends in ``root``. ``proof`` has an entry per level, from the leaf
    by its subroot to the root: the joined digests ``left`` and ``right`` of the node on
    the way, both empty where it stands alone. Columns to ``keep`` come along. An empty table gives no rows.
    """
    base = workspace(rows.sparkSession, "manifest")
    levels = 1
    while fanout ** (levels + 1) <= block_leaves:
        levels += 1
    # Only digests and ids are sorted and nested, not the rows themselves.
    carried = F.struct(F.col(id_column).alias("id"), *(F.col(c).alias(f"kept{k}") for k, c in enumerate(keep)))
    digest = field_digest([F.col(c) for c in columns])
    leaves = rows.select(F.col(tree_column).alias("tree"), F.col(id_column).alias("at"), digest.alias("digest"), carried.alias("leaf"))
    proved = _prove(_ranked(leaves, f"{base}/leaves"), fanout, levels, base, joined=True)
    kept = [F.col(f"leaf.kept{k}").alias(c) for k, c in enumerate(keep)]
    return proved.select(F.col("leaf.id").alias(id_column), *kept, F.col("digest").alias("leaf"), "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all digests in a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
