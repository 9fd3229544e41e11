"""The trie of conversations that begin alike, with totals over every subtree.

Conversations whose first turns are the same share a node for each of them. A
node is named by its depth and the least conv_id among its members.

Totals over subtrees come from contracting the tree, not from walking it. Each
round first rakes the leaves, whose totals are known, into their parents, and
then cuts nodes with one child out of their chain. Which ones is read from one
binary digit of their depth, so no two neighbours go at once and a chain is
halved each round. When only the root is left, the rounds are taken back in
reverse order: a node that was cut out has its own value and its child's total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.operators.ordering import checkpointed, ordered_index

#: Turns of a conversation that one task hashes in a row; longer conversations are split.
BLOCK_TURNS = 4096
WORD = r"[^\x20\x09-\x0D]+"
VALUES = ("n_leaves", "saved_tokens")


def with_positions(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``position``, from 1, and ``n_turns`` to rows with conv_id and turn (null first; further columns break ties).

    A conversation is numbered by as many tasks as its rows need.
    """
    ordered = ordered_index(turns, ["conv_id", "turn", *ties], "_index")
    spans = ordered.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_index").alias("_first"), F.count("*").alias("n_turns"))
    ordered = ordered.join(spans, F.col("conv_id") == F.col("_conv"))
    return ordered.withColumn("position", F.col("_index") - F.col("_first") + 1).drop("_index", "_conv", "_first")


def _running_xor(rows: DataFrame, names: list[str]) -> DataFrame:
    """Replace each hash by that of all turns up to it."""
    blocks = rows.withColumn("block", F.floor((F.col("position") - 1) / BLOCK_TURNS))
    inside = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    whole = blocks.filter(F.col("n_turns") > BLOCK_TURNS).groupBy("conv_id", "block").agg(*(F.bit_xor(x).alias(f"_{x}") for x in names))
    carried = whole.select("conv_id", (F.col("block") + 1).alias("block"), *(F.bit_xor(f"_{x}").over(earlier).alias(f"_{x}") for x in names))
    running = blocks.withColumns({x: F.bit_xor(x).over(inside) for x in names}).join(carried, ["conv_id", "block"], "left")
    return running.withColumns({x: F.col(x).bitwiseXOR(F.coalesce(f"_{x}", F.lit(0))) for x in names}).drop("block", *(f"_{x}" for x in names))


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conv_ids of each key; rows come sorted by key and conv_id, and only one digest is open."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        a, b, ids = (np.asarray(batch[name]) for name in ("a", "b", "conv_id"))
        begins = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(ids) else []
        done = []
        for begin, end in zip(begins, [*begins[1:], len(ids)], strict=False):
            joined = ",".join(map(str, ids[begin:end].tolist())).encode()
            if key == (a[begin], b[begin]):
                digest.update(b"," + joined)
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (a[begin], b[begin]), hashlib.sha256(joined)
        if done:
            yield pa.record_batch([pa.array(x) for x in zip(*done, strict=True)], ["a", "b", "ends_sha256"])
    if key is not None:
        yield pa.record_batch([pa.array([x]) for x in (*key, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _digit(node: Column | str, number: int) -> Column:
    return F.shiftright(F.col(node)["depth"] if isinstance(node, str) else node["depth"], number).bitwiseAND(F.lit(1))


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Return (node, n_leaves, saved_tokens) with both values summed over the subtree of every node.

    ``tree`` has node, a struct with its depth; parent, null for the one root;
    and each node's own values. Two small tables are written in each round.
    """
    tree = checkpointed(tree.withColumns({f"up_{v}": F.lit(0).cast("long") for v in VALUES}))  # up: what a node brings to its parent besides its total
    deepest = tree.agg(F.max("node.depth")).first()[0] or 0
    taken_back = []
    while not tree.filter("parent IS NOT NULL").isEmpty():
        number = len(taken_back) % max(1, deepest.bit_length())
        inner = tree.filter("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
        raked = tree.filter("parent IS NOT NULL").join(inner, "node", "left_anti")
        brought = raked.groupBy(F.col("parent").alias("node")).agg(*(F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"_{v}") for v in VALUES))
        left = tree.join(inner.union(tree.filter("parent IS NULL").select("node")).distinct(), "node").join(brought, "node", "left")
        left = left.withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in VALUES}).drop(*(f"_{v}" for v in VALUES))
        left = checkpointed(left)

        child = F.struct("node", *(f"up_{v}" for v in VALUES))
        only = left.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.min(child).alias("child"))
        is_cut = (_digit("node", number) == 1) & (_digit(F.col("child")["node"], number) == 0)
        cut = left.filter("parent IS NOT NULL").join(only.filter("n = 1").drop("n"), "node").filter(is_cut)
        moved = cut.select(
            F.col("child.node").alias("node"), F.col("parent").alias("_parent"), *((F.col(v) + F.col(f"up_{v}")).alias(f"_{v}") for v in VALUES)
        )
        taken_back.append((raked, cut.select("node", "child.node", *((F.col(v) + F.col(f"child.up_{v}")).alias(v) for v in VALUES)).toDF("node", "child", *VALUES)))
        tree = left.join(cut.select("node"), "node", "left_anti").join(moved, "node", "left")
        tree = tree.withColumns({f"up_{v}": F.col(f"up_{v}") + F.coalesce(f"_{v}", F.lit(0)) for v in VALUES} | {"parent": F.coalesce("_parent", "parent")})
        tree = checkpointed(tree.drop("_parent", *(f"_{v}" for v in VALUES)))

    totals = tree.select("node", *VALUES)
    for raked, cut in reversed(taken_back):
        below = totals.select(F.col("node").alias("child"), *(F.col(v).alias(f"_{v}") for v in VALUES))
        restored = cut.join(below, "child").select("node", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in VALUES))
        totals = checkpointed(totals.unionByName(restored).unionByName(raked.select("node", *VALUES)))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns are ordered by turn (null
    first), then role, then a hash of the text, and repeated rows are repeated
    turns. A null role or text is empty. ``conversations`` holds each conv_id
    once, those without turns too. Turns without conv_id belong to none and do
    not count. Other columns are ignored. Without conversations there is no row.

    Columns: conv_id, the least member; depth; parent_conv_id; n_convs;
    n_children; n_leaves below or at the node; saved_tokens, the words of
    repeated turns that a shared prefix saves below and at the node; and
    ends_sha256, a digest of the conv_ids that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    rows = with_positions(rows, "role", "a").drop("turn", "role")
    # Beginnings are the same if their turns are, each at its place.
    rows = rows.withColumns({x: F.xxhash64("position", x) for x in ("a", "b")}).withColumns({"turn_a": F.col("a"), "turn_b": F.col("b")})
    begun = checkpointed(_running_xor(rows, ["a", "b"]))

    conversations = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    root = conversations.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(zero.alias("a"), zero.alias("b"), zero.alias("depth"), "conv_id", "n_convs", zero.alias("n_words"), *(F.lit(None).cast("long").alias(x) for x in ("above_a", "above_b")))
    above = [F.min(F.col(x).bitwiseXOR(F.col(f"turn_{x}"))).alias(f"above_{x}") for x in ("a", "b")]
    nodes = begun.groupBy("a", "b", F.col("position").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_words").alias("n_words"), *above
    )
    nodes = checkpointed(nodes.unionByName(root))
    names = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(names, ["above_a", "above_b"], "left").join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = checkpointed(nodes.withColumn("node", F.struct("conv_id", "depth")))

    totals = subtree_totals(
        nodes.select(
            "node",
            F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
        )
    )
    ends = begun.filter("position = n_turns").select("a", "b", "conv_id")
    without_turns = conversations.join(ends.select("conv_id"), "conv_id", "left_anti").select(zero.alias("a"), zero.alias("b"), "conv_id")
    digests = (
        ends.unionByName(without_turns)
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_digests_of_ends, "a long, b long, ends_sha256 string")
    )
    return (
        nodes.join(totals, "node")
        .join(digests, ["a", "b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *VALUES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
        )
    )
