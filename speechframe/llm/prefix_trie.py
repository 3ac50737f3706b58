"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node. It is known by sums of digests, one for each
turn at its place, so the nodes of a conversation follow from running sums over its turns,
however long it is.

Totals over subtrees come from tree contraction. Each round first takes off all leaves, adding
their totals to their parents, and then takes single links out of chains of nodes with one child.
So both wide and deep tries vanish in a number of rounds that grows with the logarithm of their
size. Going back through the rounds, each removed link gets its total from the node that took its
place. Children are only ever summed up by parent and links are looked up by their own name, so
neither a common opening nor a long conversation gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.operators.ranking import running_aggregates
from speechframe.session import cut_lineage, ship_package

#: Ids that are joined in one piece before they are hashed.
IDS_AT_ONCE = 50_000
_WIDE = "decimal(38,0)"


def _node(depth: Column, one: Column, other: Column) -> Column:
    return F.md5(F.concat_ws(":", depth.cast("string"), one.cast(_WIDE).cast("string"), other.cast(_WIDE).cast("string")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the node it leads to, ``node``, and the one before, ``parent``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv is not null").select("conv", "turn", said.alias("said"), F.length(text).alias("chars"), F.lit(1).alias("one"))
    placed = running_aggregates(rows, "conv", ["turn", "said"], ["one"]).select("conv", "said", "chars", F.col("run_count_one").alias("depth"))
    digest = F.md5(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("said")))
    a, b = (F.conv(F.substring(digest, first, 15), 16, 10).cast(_WIDE) for first in (1, 16))
    sums = running_aggregates(placed.select("conv", "depth", "chars", a.alias("a"), b.alias("b")), "conv", ["depth"], ["a", "b"])
    depth, a, b = F.col("depth"), F.col("run_sum_a"), F.col("run_sum_b")
    return sums.select(
        "conv", "depth", "chars", _node(depth, a, b).alias("node"), _node(depth - 1, a - F.col("a"), b - F.col("b")).alias("parent")
    )


def _hash_ids(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the checksum of its ids in ascending order, joined by commas.

    A checksum is taken from first to last, so the ids of one node meet in one task, but joined
    into long pieces and read one piece at a time.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            piece = (batch["node"] != batch["node"].shift()).cumsum().astype(str) + ":" + (batch.index // IDS_AT_ONCE).astype(str)
            held = batch.assign(ids=batch["conv"].astype(str)).groupby(piece, sort=False)
            yield held.agg(node=("node", "first"), first=("conv", "first"), ids=("ids", ",".join))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples():
                if row.node != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = row.node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(row.ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    pieces = ends.repartitionByRange(parts, "node", "conv").sortWithinPartitions("node", "conv").mapInPandas(join, "node string, first long, ids string")
    return pieces.repartition(parts, "node").sortWithinPartitions("node", "first").mapInPandas(digest, "node string, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each value over the node and all nodes below it.

    ``nodes`` holds ``node``, ``parent`` (null for roots), ``kids`` (the number of its children)
    and the values, which are longs.
    """
    above = [f"above_{v}" for v in values]
    links = [f"link_{v}" for v in values]
    zero = F.lit(0).cast("long")
    live = cut_lineage(nodes.select("node", "parent", "kids", *values, *(zero.alias(c) for c in above)))
    removed, seed = [], 0
    while live.count():
        # What a node passes to its parent: its own total and that of the links taken out between.
        leaf = F.col("kids") == 0
        family = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("_raked"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(a))), zero).alias(f"_{v}") for v, a in zip(values, above)),
            F.max(F.when(~leaf, F.struct("node", *above))).alias("_child"),
        )
        inner = live.where(~leaf).join(family, "node").select(
            "node", "parent", (F.col("kids") - F.col("_raked")).alias("kids"), *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values), *above, "_child"
        )
        # Of neighbours in a chain only the one with the least number goes.
        number, seed = (lambda c, seed=seed: F.xxhash64(F.lit(seed), c)), seed + 1
        goes = F.col("parent").isNotNull() & (F.col("kids") == 1)
        goes = goes & (number(F.col("node")) < number(F.col("parent"))) & (number(F.col("node")) < number(F.col("_child.node")))
        none = F.lit(None)
        own = F.struct(
            "node", "parent", "kids", *values, *above,
            F.when(goes, F.col("_child.node")).alias("into"),
            *(F.when(goes, F.col(v) + F.col(f"_child.{a}")).alias(link) for v, a, link in zip(values, above, links)),
        )
        # The child moves up to the parent of the link that goes.
        word = F.when(goes, F.struct(
            F.col("_child.node").alias("node"), "parent", none.cast("long").alias("kids"), *(none.cast("long").alias(v) for v in values),
            *((F.col(v) + F.col(a)).alias(a) for v, a in zip(values, above)), none.cast("string").alias("into"), *(none.cast("long").alias(link) for link in links),
        ))
        told = inner.select(F.explode(F.array_compact(F.array(own, word))).alias("_x")).select("_x.*")
        after = cut_lineage(told.groupBy("node").agg(
            # The word of a move counts before the parent known so far.
            F.max_by("parent", F.when(F.col("kids").isNull(), 1).otherwise(0)).alias("parent"),
            *(F.max(c).alias(c) for c in ("kids", *values)),
            *(F.sum(a).alias(a) for a in above),
            *(F.max(c).alias(c) for c in ("into", *links)),
        ))
        removed.append((live.where(leaf).select("node", *values), after.where("into is not null").select("node", "into", *links)))
        live = after.where("into is null").select("node", "parent", "kids", *values, *above)
    totals = None
    for leaves, links_out in reversed(removed):
        if totals is None:
            totals = leaves
            continue
        below = totals.select(F.col("node").alias("into"), *(F.col(v).alias(f"_{v}") for v in values))
        back = links_out.join(below, "into").select("node", *((F.col(link) + F.col(f"_{v}")).alias(v) for v, link in zip(values, links)))
        totals = cut_lineage(totals.union(back)).union(leaves)
    return totals if totals is not None else live.select("node", *values)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per node of the trie over all conversations.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``depth`` their
    number and ``parent_conv_id`` the ``conv_id`` of the node one turn shorter, null for the root.
    ``n_convs`` counts the conversations that start so, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the nodes in the subtree that no conversation continues. ``saved_tokens`` is what
    keeping each shared turn once saves in the subtree, in characters. ``ends_sha256`` is the
    checksum of the conversations that end at the node: their ids ascending, joined by commas.

    Turns are taken in the order of ``turn``, nulls first; turns of equal number in an order that
    depends on what they say only. A null role or text counts as empty. ``conversations`` may name
    conversations, by integer id, that have no turns; they end at the root. Rows without a
    conversation are left out, and without any conversation there are no nodes.
    """
    spark = turns.sparkSession
    ship_package(spark)
    said = turns.select(F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    prefixes = cut_lineage(_prefixes(said))
    # In one comparison of depths every conversation yields its last node.
    ends = prefixes.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    root = _node(F.lit(0).cast("long"), F.lit(0), F.lit(0))
    if conversations is not None:
        silent = conversations.select(F.col(conv_id).cast("long").alias("conv"), root.alias("node")).where("conv is not null").distinct()
        ends = ends.union(silent.join(ends.select("conv"), "conv", "left_anti"))
    ends = cut_lineage(ends)

    members = prefixes.groupBy("node", "parent", "depth").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id"), F.max("chars").alias("chars"))
    top = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id")).where("n_convs > 0")
    top = top.select(root.alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "n_convs", "conv_id", F.lit(0).alias("chars"))
    nodes = members.union(top)
    kids = members.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    nodes = nodes.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0).cast("long")))
    nodes = cut_lineage(
        nodes.withColumn("leaves", (F.col("kids") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    )
    totals = subtree_totals(nodes.select("node", "parent", "kids", "leaves", "saved"), ["leaves", "saved"])
    full = nodes.drop("leaves", "saved").join(totals, "node").join(_hash_ids(ends), "node", "left")
    parents = nodes.where("kids > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return full.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.col("kids").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
