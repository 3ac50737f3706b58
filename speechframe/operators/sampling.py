"""Reproducible splits and folds.

Rows are ordered by a seeded hash of the file name, then by the file name, the time and
the remaining columns, so the order depends only on the values: not on partitioning,
file layout or row order. Copies of one clip are adjacent, so at most one clip straddles
a split boundary. Exact positions come from :func:`exact_rank`, never from a one-task
window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions.hashing import HASH_RANGE, seeded_hash
from speechframe.operators.joins import bounded_broadcast
from speechframe.operators.ranking import exact_rank, exact_rank_with_total
from speechframe.session import cut_lineage

KEY = "filename"
LABEL = "emotion"
TIME = "timestamp"
# Ranges of hash values in which rows are counted to find the end of a split.
SPLIT_RANGES = 4096

# The learning-curve fractions 0.1 to 1.0 in five even steps, as exact fractions.
LEARNING_CURVE_FRACTIONS = (
    Fraction(1, 10),
    Fraction(13, 40),
    Fraction(11, 20),
    Fraction(31, 40),
    Fraction(1, 1),
)


def sort_key(seed: int = 0) -> list:
    """The total order used by splits, folds and learning-curve subsets."""
    return [seeded_hash(F.col(KEY), seed), F.col(KEY), F.col(TIME), F.col("features"), F.col(LABEL)]


def train_test_split(train_rows: DataFrame, test_share: float = 0.2, seed: int = 0) -> DataFrame:
    """``train_rows`` plus ``split``: the first ceil(share * n) rows in hash order are 'test'.

    The count is computed with exact rational arithmetic, so 0.2 * 15 gives 3, not 4.

    Rows are counted per range of hash values, which shows in which range the test part ends.
    Only the rows of that range are ranked; all others get their part where they are.
    """
    place = F.coalesce(F.floor(seeded_hash(F.col(KEY), seed) / F.lit(HASH_RANGE // SPLIT_RANGES)), F.lit(-1))
    counts = dict(train_rows.groupBy(place.alias("place")).count().collect())
    left = math.ceil(Fraction(str(test_share)) * sum(counts.values()))
    last = -1
    for last in sorted(counts):
        if counts[last] >= left:
            break
        left -= counts[last]
    sure = train_rows.where(place != last).withColumn("split", F.when(place < last, "test").otherwise("train"))
    ranked = exact_rank(train_rows.where(place == last), sort_key(seed), rank_col="_rank")
    return sure.unionByName(ranked.withColumn("split", F.when(F.col("_rank") <= left, "test").otherwise("train")).drop("_rank"))


def hash_split(train_rows: DataFrame, test_share: float = 0.2, seed: int = 0) -> DataFrame:
    """``split`` by a threshold on h(filename): no ranking and no shuffle."""
    threshold = math.ceil(Fraction(str(test_share)) * HASH_RANGE)
    return train_rows.withColumn(
        "split",
        F.when(seeded_hash(F.col(KEY), seed) < F.lit(threshold), F.lit("test")).otherwise(
            F.lit("train")
        ),
    )


def default_fold_count(train_part: DataFrame, max_folds: int = 10) -> int:
    """min(max_folds, rows of the smallest label)."""
    smallest = train_part.groupBy(LABEL).count().agg(F.min("count")).first()[0]
    # Without rows any fold count gives the same (empty) result.
    return int(min(max_folds, smallest)) if smallest is not None else max_folds


def stratified_folds(
    train_part: DataFrame, k: int | None = None, seed: int = 0, max_folds: int = 10
) -> tuple[DataFrame, int]:
    """``train_part`` plus ``fold`` and ``label_rank``; returns the frame and k.

    Within each label, rows in hash order take folds 0, 1, ..., k-1, 0, 1, ... so the
    folds of one label differ in size by at most one.
    """
    if k is None:
        k = default_fold_count(train_part, max_folds)
    if k < 1:
        raise ValueError(f"need at least one fold, got {k}")
    ranked = exact_rank(train_part, sort_key(seed), within=[LABEL], rank_col="label_rank")
    return ranked.withColumn("fold", ((F.col("label_rank") - 1) % k).cast("int")), k


def fold_order(folded: DataFrame, seed: int = 0) -> DataFrame:
    """``folded`` plus ``order_rank``: position among all train rows in hash order."""
    return exact_rank(folded, sort_key(seed), rank_col="order_rank")


def subset_size(fraction: Fraction, n: int) -> int:
    return math.floor(Fraction(fraction) * n)


def learning_curve_sizes(folded: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Per fold and fraction: nested subset size and the labels it holds.

    No row is copied per fold. With R the position of a row among all train rows in hash
    order, fold f's candidates are the rows outside f, so n_f = n - |f|, and a label is
    present in the first m candidates exactly when its earliest candidate has candidate
    rank <= m. Folds go round-robin within a label, so that earliest candidate is the
    label's first row (fold 0) for f != 0 and its second row otherwise; its candidate rank
    is R minus the fold-f rows before it, counted for all (label, fold) pairs in one
    aggregation.
    """
    spark = folded.sparkSession
    ranked = exact_rank(folded, sort_key(seed), rank_col="order_rank")
    heads = {
        (r[LABEL], r["label_rank"]): r["order_rank"]
        for r in ranked.where(F.col("label_rank") <= 2).select(LABEL, "label_rank", "order_rank").collect()
    }
    labels = sorted({label for label, _r in heads})
    firsts = {}
    for label in labels:
        for f in range(k):
            r = 1 if f != 0 else (2 if k > 1 else None)
            if r is not None and (label, r) in heads:
                firsts[(label, f)] = heads[(label, r)]
    fold_sizes = [F.count(F.when(F.col("fold") == f, 1)).alias(f"n{f}") for f in range(k)]
    before = [
        F.count(F.when((F.col("fold") == f) & (F.col("order_rank") < g), 1)).alias(f"b{i}")
        for i, ((_label, f), g) in enumerate(sorted(firsts.items()))
    ]
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), *fold_sizes, *before).first()
    n = agg["n"]
    cand_rank = {
        key: g - agg[f"b{i}"] for i, (key, g) in enumerate(sorted(firsts.items()))
    }
    rows = []
    for f in range(k):
        if agg[f"n{f}"] == 0:
            continue  # a fold without rows (only possible for an empty part) has no curve
        n_f = n - agg[f"n{f}"]
        for fr in LEARNING_CURVE_FRACTIONS:
            size = subset_size(fr, n_f)
            present = sum(1 for label in labels if cand_rank.get((label, f), size + 1) <= size)
            rows.append((f, float(fr), size, present))
    return spark.createDataFrame(rows, "fold int, fraction double, train_rows bigint, n_classes int")


def speaker_holdout_split(
    train_rows: DataFrame, test_share: float = 0.2, seed: int = 0, speaker_chars: int = 2
) -> DataFrame:
    """``split`` by speaker: the first ceil(share * n) of the n speakers in hash order are 'test'.

    Emotion models are usually judged on speakers they never heard; this split keeps every
    clip of a speaker together. Only the speakers are ranked, and their table is joined back.
    """
    rows = train_rows.withColumn("speaker_id", F.substring(F.col(KEY), 1, speaker_chars))
    speakers, n = exact_rank_with_total(
        rows.select("speaker_id").distinct(), [seeded_hash(F.col("speaker_id"), seed), F.col("speaker_id")], rank_col="_rank"
    )
    n_test = math.ceil(Fraction(str(test_share)) * n)
    split = F.when(F.col("_rank") <= n_test, "test").otherwise("train")
    return rows.join(bounded_broadcast(speakers.select("speaker_id", split.alias("split"))), "speaker_id")


def fold_prefix_counts(
    folded: DataFrame, k: int, seed: int = 0, num_partitions: int | None = None
) -> tuple[DataFrame, list[int]]:
    """``folded`` plus ``order_rank`` and ``cand_ranks``: for each fold f, the row's position
    among fold f's candidates (the rows outside f) in hash order.

    With R the row's position among all rows and B_f the rows of fold f before it,
    the candidate rank is R - B_f. B_f comes from running fold counts within each range
    partition plus the counts of earlier partitions, so no row is copied per fold.
    (For the row's own fold the value is meaningless and must be ignored.)
    Also returns the number of rows in each fold. The offsets table has one row per range
    partition, so it is small whatever the data size.
    """
    spark = folded.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = sort_key(seed) + [F.col("_tie")]
    numbered = cut_lineage(
        folded.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *key)
        .sortWithinPartitions(*key)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_rid", 33))
        .withColumn("_pos", F.col("_rid").bitwiseAND((1 << 33) - 1))
        .drop("_rid")
    )
    # One row per partition: its rows per fold.
    per_part = numbered.groupBy("_pid").agg(
        *[F.count(F.when(F.col("fold") == f, 1)).alias(f"c{f}") for f in range(k)]
    ).collect()
    running = [0] * k
    offsets = []
    for row in sorted(per_part, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], *running))
        running = [running[f] + row[f"c{f}"] for f in range(k)]
    table = F.broadcast(
        spark.createDataFrame(offsets, ", ".join(["_pid bigint"] + [f"_o{f} bigint" for f in range(k)]))
    )
    earlier = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = numbered.select(
        "*",
        *[F.coalesce(F.count(F.when(F.col("fold") == f, 1)).over(earlier), F.lit(0)).alias(f"_l{f}") for f in range(k)],
    )
    joined = local.join(table, "_pid")
    before = [F.col(f"_o{f}") + F.col(f"_l{f}") for f in range(k)]
    order_rank = sum(before[1:], before[0]) + 1
    with_rank = joined.withColumn("order_rank", order_rank.cast("bigint"))
    cand = F.array(*[(F.col("order_rank") - b).cast("bigint") for b in before])
    drop = ["_tie", "_pid", "_pos"] + [f"_o{f}" for f in range(k)] + [f"_l{f}" for f in range(k)]
    return with_rank.withColumn("cand_ranks", cand).drop(*drop), running
