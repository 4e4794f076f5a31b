"""The prefix tree of a set of conversations, and what sharing prefixes saves.

A node is a distinct sequence of first turns.  It is named by its depth and two
64-bit hashes that combine those of its turns, so a node's name and its
parent's come from the turns alone, however long a conversation is.

Subtree totals are found by tree contraction.  Each round of joins first rakes:
all leaves hand their totals to their parents.  Then it compresses: about every
second node of each unary chain is taken out, and its child takes its place.  The
tree is gone after a number of rounds that grows with the logarithm of its
size, not with its depth; the nodes taken out are then put back in reverse
order, each with the total of the child that had replaced it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import stored

ship_with_tasks(__name__)

NODE = "struct<depth: int, a: bigint, b: bigint>"
# A parent with more than this share of all nodes as its children is joined by
# broadcast; there can be no more than 1,000 of them.
HOT_SHARE = 1 / 1000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``position``, from 1, in their conversation.

    Turns are ordered by ``turn``, null first, and equal ones by role and text;
    null roles and texts become empty; rows without a ``conv_id`` are left out.
    Also returns ``part``, which splits long conversations into stretches
    of consecutive turns, so that no task needs a whole one.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = ["turn", "role", F.left("text", F.lit(64)), F.xxhash64("text")]
    dealt = stored(turns.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("conv_id", "part").count().select("conv_id", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return dealt.withColumn("number", number).join(sizes, ["conv_id", "part"]).select("conv_id", "part", (F.col("earlier") + F.col("number")).alias("position"), "role", "text")


def prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Every conversation at every depth: ``conv_id``, ``node``, ``above`` (the
    parent's node, null at the root) and ``bytes`` of the node's last text."""
    links = [F.xxhash64("position", "role", "text"), F.xxhash64("text", "role", "position")]
    links = stored(numbered_turns(turns).select("conv_id", "part", "position", F.octet_length("text").alias("bytes"), *(h.alias(c) for h, c in zip(links, "ab"))))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = links.groupBy("conv_id", "part").agg(*(F.bit_xor(c).alias(c) for c in "ab")).select("conv_id", "part", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position")
    joined = links.select("*", *(F.bit_xor(c).over(so_far).alias(f"{c}1") for c in "ab")).join(earlier, ["conv_id", "part"])
    here = [F.col(f"{c}0").bitwiseXOR(F.col(f"{c}1")) for c in "ab"]
    node = F.struct(F.col("position"), *here).cast(NODE)
    above = F.struct(F.col("position") - 1, *(h.bitwiseXOR(F.col(c)) for h, c in zip(here, "ab"))).cast(NODE)
    root = F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(NODE)
    everyone = turns.select("conv_id").union(members.select("conv_id")).filter("conv_id IS NOT NULL").distinct()
    top = everyone.select(F.col("conv_id").cast("long"), root.alias("node"), F.lit(None).cast(NODE).alias("above"), F.lit(0).alias("bytes"))
    return joined.select("conv_id", node.alias("node"), above.alias("above"), "bytes").union(top)


def digests_of_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of each ``node``'s ``conv_id`` values in ascending order, joined by commas.

    Ids are joined to longer strings where they lie sorted, so the task that
    hashes a node with very many of them reads few rows, one after the other.
    """

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby(["depth", "a", "b"], sort=False)["conv_id"]
            yield groups.agg(first="min", ids=lambda v: ",".join(map(str, v))).reset_index()

    def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[["depth", "a", "b", "ids"]].itertuples(index=False, name=None):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "a", "b", "digest"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "a", "b", "digest"])

    key = ["depth", "a", "b"]
    dealt = members.select("node.*", "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    strings = dealt.mapInPandas(join_ids, "depth int, a long, b long, first long, ids string")
    found = strings.repartition(*key).sortWithinPartitions(*key, "first").mapInPandas(hash_ids, "depth int, a long, b long, digest string")
    return found.select(F.struct(*key).cast(NODE).alias("node"), "digest")


def goes_first(node: Column) -> Column:
    """Decides which of two neighbours in a chain is taken out.  Nodes at odd
    depths go first, then those at odd multiples of 2, of 4 and so on, so a
    whole chain is halved in every round."""
    depth = node["depth"]
    return F.struct(F.bit_count(depth.bitwiseAND(-depth) - 1), F.xxhash64(node))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """The sum of each of ``values`` over every node's subtree.

    ``tree`` has ``node``, ``above`` (null at the root), ``n_children`` and the
    values; returns ``node`` and the totals.
    """
    extra, child_extra = [f"{v}_passed_on" for v in values], [f"{v}_of_child" for v in values]
    live = tree.select("node", "above", "n_children", *values, *(F.lit(0).cast("long").alias(e) for e in extra))
    totals, removed = [], []
    while not live.isEmpty():
        totals.append(live.filter("n_children = 0").select("node", *values))
        inner = F.col("n_children") > 0
        handed = live.filter("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(
            F.count_if(inner).alias("left"),
            F.max(F.when(inner, F.col("node"))).alias("child"),
            *(F.sum(F.when(~inner, F.col(v) + F.col(e)).otherwise(0)).alias(f"{v}_raked") for v, e in zip(values, extra)),
            *(F.sum(F.when(inner, F.col(e))).alias(c) for e, c in zip(extra, child_extra)),
        )
        out = (F.col("left") == 1) & (goes_first(F.col("node")) < goes_first(F.col("above"))) & (goes_first(F.col("node")) < goes_first(F.col("child")))
        raked = live.filter(inner).join(handed, "node").select("node", "above", F.col("left").alias("n_children"), "child", *((F.col(v) + F.col(f"{v}_raked")).alias(v) for v in values), *extra, *child_extra, F.coalesce(out, F.lit(False)).alias("out"))
        raked = stored(raked)
        taken = raked.filter("out")
        removed.append(taken.select("node", "child", *((F.col(v) + F.col(c)).alias(v) for v, c in zip(values, child_extra))))
        moved = taken.select(F.col("child").alias("node"), F.col("above").alias("new_above"), *((F.col(v) + F.col(e) + F.col(c)).alias(f"new_{e}") for v, e, c in zip(values, extra, child_extra)))
        live = stored(raked.filter("NOT out").join(moved, "node", "left").select("node", F.coalesce("new_above", "above").alias("above"), "n_children", *values, *(F.coalesce(f"new_{e}", e).alias(e) for e in extra)))
    known = totals.pop() if totals else live.select("node", *values)
    while removed:
        back = removed.pop().alias("back").join(known.alias("known"), F.col("back.child") == F.col("known.node"))
        put_back = stored(back.select("back.node", *((F.col(f"back.{v}") + F.col(f"known.{v}")).alias(v) for v in values)))
        known = reduce(DataFrame.union, [known, put_back, *totals[-1:]])
        totals = totals[:-1]
    return known


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the parent's ``conv_id``.  Parents of very many
    nodes are few and are joined apart from the others."""
    hot = F.col("n_children") > nodes.count() * HOT_SHARE
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), hot.alias("hot")).filter("n_children > 0")
    found = nodes.join(F.broadcast(parents.filter("hot").select("above", F.col("parent_conv_id").alias("hot_parent"))), "above", "left")
    rest = found.filter("hot_parent IS NULL").join(parents.filter("NOT hot").drop("hot"), "above", "left").drop("hot_parent")
    return found.filter("hot_parent IS NOT NULL").withColumnRenamed("hot_parent", "parent_conv_id").unionByName(rest)


def conversation_tree(turns: DataFrame, members: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``members`` names
    further conversations by ``conv_id``, which may have no turns.  A node
    stands for the conversations that begin with the same turns (role and text);
    the root, at depth 0, for all.  Returns, per node: ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id`` (its parent's ``conv_id``, null
    at the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (summed over its
    subtree, the bytes of each node's last text times the conversations beyond
    the first that share it) and ``ends_sha256`` (of the ids of the conversations
    that end at the node).  A repeated row is a further turn.  Without
    conversations there are no nodes.
    """
    paths = stored(prefixes(turns, members))
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("above").alias("above"), F.max("bytes").alias("bytes"))
    nodes = stored(nodes)
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("children", F.lit(0).cast("long")))
    nodes = stored(nodes.select("node", "above", "conv_id", "n_convs", "n_children", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")))
    ends = digests_of_ids(paths.groupBy("conv_id").agg(F.max("node").alias("node")))
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    whole = with_parents(nodes.drop("n_leaves", "saved_tokens")).join(totals, "node").join(ends, "node", "left")
    digest = F.coalesce("digest", F.lit(hashlib.sha256().hexdigest()))
    return whole.select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest.alias("ends_sha256"))
