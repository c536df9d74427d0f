"""The prefix tree of conversations: which opening turns are shared, by how many, and what that saves.

Conversations are cut into blocks of ``BLOCK_TURNS`` turns. A block has one digest,
and the digests of all blocks so far name the prefix that ends with it. Grouping by
prefix and next block brings equal openings together several turns at a time.
Only where different blocks follow the same prefix are turn boundaries
inside them compared; elsewhere, all members pass the same turns, and the
nodes in between follow from one copy of the block.

Sums over subtrees need no walk through the tree. Each node is counted with
its smallest member, so what a subtree holds is a sum over its
members, which the same grouping adds up. A conversation of any length, or an
opening that most conversations share, is combined before each shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.slices import in_slices, with_position
from strata.sources.workspace import workspace

#: Turns hashed together.
BLOCK_TURNS = 4

_WORD = r"[^\x20\x09-\x0D]+"
_SPAN = 1024  # blocks whose running digests are worked out in one task
_ROOT = (0, 0)  # the digest pair of the empty prefix


def _pair(name: str, *values: Column | str) -> list[Column]:
    """Two independent 64-bit digests of the same values, as columns name1 and name2."""
    return [F.xxhash64(F.lit(k), *values).alias(f"{name}{k}") for k in (1, 2)]


def _blocks(turns: DataFrame, base: str) -> DataFrame:
    """One row per conversation and block: its turns, its digests, and digests and words of all blocks before it."""
    spark = turns.sparkSession
    words = F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words")
    order = ["id", "turn", "role", "opening", "said1", "said2"]
    said = turns.select("id", "turn", "role", F.substring("text", 1, 64).alias("opening"), *_pair("said", "role", "text"), words)
    placed = with_position(in_slices(said, order, f"{base}/turns"), "place", ["id"], order[1:])
    turn = F.struct((F.col("place") % BLOCK_TURNS).alias("k"), "said1", "said2", "words")
    blocks = placed.groupBy("id", F.expr(f"place div {BLOCK_TURNS}").alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    total = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["words"]).alias("words")
    blocks = blocks.select("id", "block", "turns", *_pair("own", "block", "turns"), total, F.expr(f"block div {_SPAN}").alias("span"))

    # Running digests and sums, in spans, so that not even a huge conversation has its blocks in one task.
    sums = {"before1": F.bit_xor("own1"), "before2": F.bit_xor("own2"), "before": F.sum("words")}
    inside = Window.partitionBy("id", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spans = blocks.groupBy("id", "span").agg(*(s.alias(f"all_{n}") for n, s in sums.items()))
    earlier = Window.partitionBy("id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = {"before1": F.bit_xor("all_before1"), "before2": F.bit_xor("all_before2"), "before": F.sum("all_before")}
    spans = spans.select("id", "span", *(s.over(earlier).alias(f"far_{n}") for n, s in carried.items())).where("span > 0")
    near = blocks.withColumns({n: F.coalesce(s.over(inside), F.lit(0)) for n, s in sums.items()}).join(spans, ["id", "span"], "left")
    far = {n: F.coalesce(f"far_{n}", F.lit(0)) for n in sums}
    near = near.withColumns({n: F.col(n) + far[n] if n == "before" else F.col(n).bitwiseXOR(far[n]) for n in sums})
    near.select("id", "block", "turns", "own1", "own2", "words", *sums).write.parquet(f"{base}/blocks")
    return spark.read.parquet(f"{base}/blocks")


def _nodes(blocks: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """All nodes below the root: digests, those of the parent, depth, words of the last turn, words before it, and sums over members.

    ``members`` names the columns of a conversation to add up; n counts them, and
    first is the smallest (id, skipped) of all.
    """
    sums = [F.sum(c).alias(c) for c in members]
    prefix = ["before1", "before2"]
    groups = blocks.groupBy(*prefix, "own1", "own2").agg(
        *(F.any_value(c).alias(c) for c in ("block", "turns", "before")), F.count("*").alias("n"), F.min("first").alias("first"), *sums
    )
    siblings = groups.groupBy(*prefix).agg(F.count("*").alias("siblings"))
    groups = groups.join(siblings, prefix)

    def digest(k: int, places: Column) -> Column:
        own = F.xxhash64(F.lit(k), "block", F.slice("turns", F.lit(1), places))
        return F.when(places == 0, F.col(f"before{k}")).otherwise(F.col(f"before{k}").bitwiseXOR(own))

    def node(i: Column) -> Column:
        passed = F.aggregate(F.slice("turns", F.lit(1), i - 1), F.col("before"), lambda n, t: n + t["words"])
        return F.struct(
            *(digest(k, i).alias(f"node{k}") for k in (1, 2)),
            *(digest(k, i - 1).alias(f"parent{k}") for k in (1, 2)),
            (F.col("block") * BLOCK_TURNS + i).alias("depth"),
            F.element_at("turns", i)["words"].alias("words"),
            passed.alias("passed"),
        )

    inner = F.transform(F.sequence(F.lit(1), F.size("turns")), node)
    summed = ["n", "first", *members]
    columns = ["node1", "node2", "parent1", "parent2", "depth", "words", "passed", *summed]
    alone = groups.where("siblings = 1").select(*summed, F.inline(inner)).select(*columns)
    apart = groups.where("siblings > 1").select(*summed, F.inline(inner)).groupBy("node1", "node2").agg(
        *(F.any_value(c).alias(c) for c in columns[2:7]), F.sum("n").alias("n"), F.min("first").alias("first"), *sums
    )
    return alone.unionByName(apart)


def _ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined ids that end at each node, ascending; read as a sorted stream, never held as a list."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node1", "node2", "ends_sha256"]
        node, text = None, None
        for batch in batches:
            done = []
            for a, b, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) != node:
                    if node:
                        done.append((*node, text.hexdigest()))
                    node, text = (a, b), hashlib.sha256(str(member).encode())
                else:
                    text.update(f",{member}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, text.hexdigest())], names)

    ordered = ends.repartition("node1", "node2").sortWithinPartitions("node1", "node2", "id")
    return ordered.select("node1", "node2", "id").mapInArrow(digest, "node1 long, node2 long, ends_sha256 string")


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per distinct sequence of opening turns (role and text), from the empty one on.

    Columns: conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members: conversations that begin so), n_children, n_leaves (childless nodes in the subtree,
    itself included), saved_tokens (over the subtree: the words of each node's last
    text, for every member but one) and ends_sha256 (SHA-256 of the comma-joined ids of
    members that end here).

    Turns stand in the order of the turn column, NULL first, equal ones by role,
    text start and digest; a repeated row is a turn of its own. A NULL role or text counts as
    empty. ``conversations`` may list ids, so that those without any turn are members of the
    root, too. Rows without an id are left out. An empty table gives no rows.
    """
    spark, base = turns.sparkSession, workspace(turns.sparkSession, "prefix-tree")
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), *(F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text")))
    )
    blocks = _blocks(rows, base)
    ids = blocks.select("id") if conversations is None else blocks.select("id").union(conversations.select(id_column).where(F.col(id_column).isNotNull()))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    # Which node each conversation is the smallest member of: its own words, and whether it stands for a leaf.
    nodes = stored(_nodes(blocks.withColumn("first", F.struct("id"))).select("node1", "node2", "parent1", "parent2", "words", "first.id"), "nodes")
    children = nodes.groupBy(F.col("parent1").alias("node1"), F.col("parent2").alias("node2")).agg(F.count("*").alias("n_children"))
    held = nodes.join(children, ["node1", "node2"], "left").groupBy("id").agg(F.sum("words").alias("held"), F.count_if(F.col("n_children").isNull()).alias("leaves"))
    sizes = blocks.groupBy("id").agg(F.sum("words").alias("total"))
    members = ids.distinct().join(sizes, "id", "left").join(held, "id", "left").fillna(0, ["total", "held", "leaves"])
    members = stored(members.withColumn("first", F.struct("id", (F.col("total") - F.col("held")).alias("skipped"))), "members")

    sums = ("total", "held", "leaves")
    below = _nodes(blocks.join(members, "id"), sums)
    top = members.agg(F.count("*").alias("n"), F.min("first").alias("first"), *(F.sum(c).alias(c) for c in sums)).where("n > 0")
    values = {"node1": _ROOT[0], "node2": _ROOT[1], "parent1": None, "parent2": None, "depth": 0, "words": 0, "passed": 0}
    top = top.withColumns({c: F.lit(v).cast("long") for c, v in values.items()}).withColumn("leaves", F.greatest("leaves", F.lit(1)))
    tree = stored(below.unionByName(top), "tree")

    last = blocks.groupBy("id").agg(F.max_by(F.struct(*(F.col(f"before{k}").bitwiseXOR(F.col(f"own{k}")).alias(f"node{k}") for k in (1, 2))), "block").alias("end"))
    ends = members.select("id").join(last, "id", "left").select("id", *(F.coalesce(f"end.node{k}", F.lit(_ROOT[k - 1])).alias(f"node{k}") for k in (1, 2)))
    parents = tree.select(F.col("node1").alias("parent1"), F.col("node2").alias("parent2"), F.col("first.id").alias("parent_conv_id"))
    found = tree.join(parents, ["parent1", "parent2"], "left").join(children, ["node1", "node2"], "left").join(_ends(ends), ["node1", "node2"], "left")
    saved = F.col("total") - F.col("held") - F.col("first.skipped") - (F.col("n") - 1) * F.col("passed")
    return found.select(
        F.col("first.id").alias("conv_id"),
        "depth",
        "parent_conv_id",
        F.col("n").alias("n_convs"),
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
