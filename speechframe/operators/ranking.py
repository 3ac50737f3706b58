"""Exact ranks in a total order, computed without a single-task window.

A plain ``row_number()`` over an unpartitioned (or low-cardinality) window pulls every row
into one task. Instead rows are range-partitioned on the ordering key, sorted within each
partition, numbered by position, and shifted by the row counts of the partitions before
them. A unique tie-breaker joins the key so that a group of identical rows, however
large, is spread over several partitions; identical rows are interchangeable, so which
copy receives which rank never changes a result.

The numbered rows are checkpointed before the per-partition counts are taken, so counts
and positions come from the same materialized partitions even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.session import cut_lineage

_POSITION_BITS = 33


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_rank(
    df: DataFrame,
    order_by: list[str | Column],
    within: list[str] | None = None,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``rank_col``: 1-based position in ``order_by`` order within each ``within`` group.

    ``within`` columns must be low-cardinality grouping columns (labels, folds); rows of
    one group are contiguous after the range partitioning, so each partition holds few
    group boundaries and the count table has at most partitions + groups rows.
    """
    return exact_rank_with_total(df, order_by, within, rank_col, num_partitions)[0]


def exact_rank_with_total(
    df: DataFrame,
    order_by: list[str | Column],
    within: list[str] | None = None,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`exact_rank` and, without ``within`` groups, the number of rows (known from
    the partition counts; None with groups)."""
    within = list(within or [])
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [F.col(c) for c in within] + [_as_col(c) for c in order_by] + [F.col("_tie")]
    numbered = cut_lineage(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *key)
        .sortWithinPartitions(*key)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_rid", _POSITION_BITS))
        .withColumn("_pos", F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1))
        .drop("_rid")
    )
    return _apply_offsets(numbered, within, rank_col)


# Largest number of (partition, group) rows whose offsets are worked out on the driver.
OFFSET_ROWS_ON_DRIVER = 100_000


def _apply_offsets(numbered: DataFrame, within: list[str], rank_col: str) -> tuple[DataFrame, int | None]:
    spark = numbered.sparkSession
    counts = numbered.groupBy("_pid", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    # One row per (partition, group). Without groups that is one row per partition; with a
    # few groups (labels, folds) it stays small too. Only when it does not fit the bound
    # are the offsets computed with a window over the table, which stays small per group
    # because a group spans at most all partitions.
    rows = counts.limit(OFFSET_ROWS_ON_DRIVER + 1).collect()
    key_types = {f.name: f.dataType.simpleString() for f in numbered.schema.fields}
    if len(rows) <= OFFSET_ROWS_ON_DRIVER:
        running: dict[tuple, int] = {}
        offsets = []
        for row in sorted(rows, key=lambda r: r["_pid"]):
            group = tuple(row[c] for c in within)
            offsets.append((row["_pid"], *group, row["_first"], running.get(group, 0)))
            running[group] = running.get(group, 0) + row["_n"]
        fields = ", ".join(
            [f"_pid {key_types['_pid']}"]
            + [f"`{c}` {key_types[c]}" for c in within]
            + ["_first bigint", "_offset bigint"]
        )
        table = F.broadcast(spark.createDataFrame(offsets, fields))
        total = sum(running.values())
    else:
        before = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        table = counts.select(
            "_pid", *within, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
        )
        total = None if within else counts.agg(F.sum("_n")).first()[0]
    table = table.select(*[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(table.columns)])
    cond = F.col("_pid") == F.col("_o0")
    for i, c in enumerate(within, start=1):
        cond = cond & F.col(f"`{c}`").eqNullSafe(F.col(f"_o{i}"))
    n = len(within)
    ranked = numbered.join(table, cond)
    ranked = ranked.withColumn(
        rank_col,
        (F.col(f"_o{n + 2}") + F.col("_pos") - F.col(f"_o{n + 1}") + 1).cast("bigint"),
    ).drop("_tie", "_pid", "_pos", *[f"_o{i}" for i in range(n + 3)])
    return ranked, total


def running_aggregates(
    df: DataFrame,
    key: str,
    order_by: list[str],
    values: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``run_sum_<v>``, ``run_count_<v>`` and ``run_max_<v>`` for each value column:
    the aggregate of that key's rows up to and including this row, in ``order_by`` order.

    A window by key alone would put a key's whole history in one task. Here rows are
    range-partitioned on (key, order), so a long history spans several partitions; each
    partition computes its running values locally, and what a key accumulated in earlier
    partitions is added from a table with one row per (partition, key).
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key)] + [F.col(c) for c in order_by] + [F.col("_tie")]
    placed = cut_lineage(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    local = Window.partitionBy("_pid", key).orderBy(*order_by, "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = placed
    aggs = []
    for v in values:
        with_local = with_local.withColumn(f"_ls_{v}", F.sum(v).over(local))
        with_local = with_local.withColumn(f"_lc_{v}", F.count(v).over(local))
        with_local = with_local.withColumn(f"_lm_{v}", F.max(v).over(local))
        aggs += [F.sum(v).alias(f"_ss_{v}"), F.count(v).alias(f"_sc_{v}"), F.max(v).alias(f"_sm_{v}")]
    segments = placed.groupBy("_pid", key).agg(*aggs)
    # A key spans at most as many segments as there are partitions.
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select(
        "_pid",
        key,
        *[
            expr
            for v in values
            for expr in (
                F.sum(f"_ss_{v}").over(earlier).alias(f"_cs_{v}"),
                F.sum(f"_sc_{v}").over(earlier).alias(f"_cc_{v}"),
                F.max(f"_sm_{v}").over(earlier).alias(f"_cm_{v}"),
            )
        ],
    )
    joined = with_local.join(carried, ["_pid", key])
    out = joined
    for v in values:
        out = (
            out.withColumn(f"run_sum_{v}", F.col(f"_ls_{v}") + F.coalesce(F.col(f"_cs_{v}"), F.lit(0)))
            .withColumn(f"run_count_{v}", F.col(f"_lc_{v}") + F.coalesce(F.col(f"_cc_{v}"), F.lit(0)))
            .withColumn(f"run_max_{v}", F.greatest(F.col(f"_lm_{v}"), F.col(f"_cm_{v}")))
        )
    drop = ["_tie", "_pid"] + [f"_{p}_{v}" for v in values for p in ("ls", "lc", "lm", "cs", "cc", "cm")]
    return out.drop(*drop)
