"""Mixing corpus sources to target weights under a token budget.

Sources form a tree, for example form -> language -> source. The budget runs down the tree by
weight. A branch that holds fewer tokens than its share gives the rest to its siblings, in
proportion to their weights, and only what all of them together cannot fill goes back to the
level above. Each leaf then reads its documents in a seeded order: whole epochs first, then
the prefix of one more epoch that its budget still covers.

Everything is DataFrame expressions. No step orders the documents of a whole leaf: their
order keys are cut into ranges, token sums per range show in which one the budget ends, and
only that range is ordered. The plan has one row per leaf, so texts are not moved to apply it unless
there are very many leaves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.operators.joins import bounded_broadcast
from speechframe.session import cut_lineage

#: Ranges of order keys per leaf, as a power of two.
RANGE_BITS = 12
_SHIFT = 63 - RANGE_BITS


def whitespace_tokens(text: str = "text") -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(levels: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of a branch: that of its path, or of its name on this level, or 1."""
    known = {path: w for path, w in weights.items() if len(path) == len(levels)}
    weight = F.lit(1.0)
    for path, w in known.items():
        fits = F.lit(True)
        for level, name in zip(levels, path):
            if name != "*":
                fits = fits & (F.col(level) == name)
        weight = F.when(fits, F.lit(float(w))).otherwise(weight)
    return weight


def _fill(nodes: DataFrame, within: list[str], node: str) -> DataFrame:
    """Adds ``_given``: each branch's part of ``_budget``, never above its ``_room``.

    Branches are taken from the fullest to the emptiest for their weight: as long as an even
    share of what is left covers a branch, it gets all it can use. The others share the rest.
    """
    family = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("_room") / F.nullif(F.col("_weight"), F.lit(0.0)), node)
    before = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = (F.col("_budget") - before) * F.col("_weight") >= F.col("_room") * rest
    return (
        nodes.withColumn("_full", full)
        .withColumn("_used", F.sum(F.when(F.col("_full"), F.col("_room")).otherwise(0.0)).over(family))
        .withColumn("_open", F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(family))
        .withColumn(
            "_given",
            F.when(F.col("_full"), F.col("_room")).otherwise(
                (F.col("_budget") - F.col("_used")) * F.col("_weight") / F.nullif(F.col("_open"), F.lit(0.0))
            ),
        )
    )


def _leaf_budgets(leaves: DataFrame, names: list[str], weights: Mapping, share: float, epochs: int) -> DataFrame:
    """``_given`` tokens for each leaf of a table with one row and ``_supply`` per leaf."""
    wanted = F.lit(True)
    for depth in range(1, len(names) + 1):
        wanted = wanted & (_weight(names[:depth], weights) > 0)
    everything = Window.partitionBy(F.lit(0))
    leaves = leaves.withColumn("_room", F.when(wanted, F.col("_supply") * float(epochs)).otherwise(0.0)).withColumn(
        "_budget", F.least(F.sum("_supply").over(everything) * share, F.sum("_room").over(everything))
    )
    given = None
    for depth in range(1, len(names) + 1):
        path = names[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("_room").alias("_room"), F.first("_budget").alias("_budget"))
        if given is not None:
            nodes = nodes.drop("_budget").join(given, path[:-1])
        nodes = nodes.withColumn("_weight", _weight(path, weights))
        given = _fill(nodes, path[:-1], path[-1]).select(*path, F.col("_given").alias("_budget"))
    return leaves.select(*names, "_supply").join(given, names).withColumnRenamed("_budget", "_given")


def mix_sources(
    df: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    share: float,
    epochs: int = 1,
    seed: int = 0,
    text: str = "text",
    row_id: str = "doc_id",
) -> DataFrame:
    """The documents chosen to fill ``share`` of all tokens, with ``mix_tokens`` and ``mix_copies``.

    ``levels`` names the levels of the tree from the top and gives each an expression; null
    counts as an empty name. ``weights`` maps paths to weights, ``*`` standing for any name
    on a level; other branches weigh 1, and weight 0 leaves a branch out. A document is used
    at most ``epochs`` times, ``mix_copies`` says how often. Rows with equal id and text are
    chosen together. No leaf exceeds its budget, and it falls short by less than the next
    documents in its order. Documents without tokens cost nothing and follow their leaf; an
    empty table gives an empty result. Columns of ``df`` named like the two added are replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    placed = df.select(
        F.struct(*(F.col(c) for c in df.columns if c not in ("mix_tokens", "mix_copies"))).alias("_row"),
        *(F.coalesce(level.cast("string"), F.lit("")).alias(name) for name, level in zip(names, levels.values())),
        whitespace_tokens(text).alias("_tokens"),
        F.xxhash64(F.col(row_id), F.col(text)).alias("_hash"),
    )
    slim = cut_lineage(placed.drop("_row"))
    leaves = cut_lineage(slim.groupBy(*names).agg(F.sum("_tokens").cast("double").alias("_supply")))
    budgets = _leaf_budgets(leaves, names, weights, share, epochs)
    whole = F.coalesce(F.floor(F.col("_given") / F.nullif(F.col("_supply"), F.lit(0.0))), F.lit(0))
    budgets = cut_lineage(
        budgets.withColumn("_epochs", F.least(whole, F.lit(epochs)).cast("int")).select(
            *names, "_epochs", (F.col("_given") - F.col("_epochs") * F.col("_supply")).alias("_rest")
        )
    )

    # The order of the epoch that is read in part; keys are 63-bit and not negative.
    key = F.shiftrightunsigned(F.xxhash64(F.col("_hash"), F.lit(seed), F.col("_epochs")), 1)
    keyed = slim.join(bounded_broadcast(budgets.where("_rest >= 1")), names).withColumn("_key", key).withColumn(
        "_range", F.shiftright("_key", _SHIFT)
    )
    sums = keyed.groupBy(*names, "_range").agg(F.sum("_tokens").alias("_n"), F.first("_rest").alias("_rest"))
    so_far = F.sum("_n").over(Window.partitionBy(*names).orderBy("_range"))
    last = (
        sums.withColumn("_sum", so_far)
        .where("_sum > _rest")
        .groupBy(*names)
        .agg(F.min(F.struct("_range", (F.col("_rest") - F.col("_sum") + F.col("_n")).alias("_left"))).alias("_last"))
        .select(*names, "_last.*")
    )
    in_range = Window.partitionBy(*names, "_range").orderBy("_key").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        keyed.select(*names, "_range", "_key", "_tokens")
        .join(last, [*names, "_range"])
        .withColumn("_sum", F.sum("_tokens").over(in_range))
        .groupBy(*names, "_range")
        .agg(F.max(F.when(F.col("_sum") <= F.col("_left"), F.col("_key"))).alias("_end"))
        .select(*names, F.coalesce("_end", F.shiftleft("_range", _SHIFT) - 1).alias("_end"))
    )
    plan = cut_lineage(budgets.join(ends, names, "left").select(*names, "_epochs", F.coalesce("_end", F.lit(-1)).alias("_end")))
    copies = F.col("_epochs") + (key <= F.col("_end")).cast("int")
    return (
        placed.join(bounded_broadcast(plan), names)
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .select("_row.*", F.col("_tokens").alias("mix_tokens"), "mix_copies")
    )
