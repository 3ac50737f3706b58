"""Point-in-time feature retrieval: as-of joins, current rows, upserts and daily rollups.

The as-of join avoids the usual "union, then window by key" plan because that plan sends
every row of one key to one task. Here rows are range-partitioned on (key, time), so a
key with a huge history is spread over many partitions; each partition carries its rows
forward locally and only the first key of a partition needs the last row of the
partitions before it, which is read from a per-partition summary (one row per partition).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions import ntz_literal
from speechframe.operators.joins import bounded_broadcast
from speechframe.session import cut_lineage


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    payload: list[str],
    lookback: datetime.timedelta | None = None,
    num_partitions: int | None = None,
    tie_order=None,
) -> DataFrame:
    """Each ``left`` row plus ``_match``: the ``right`` row (struct of ``right_time`` and
    ``payload``) of the same key with the largest time <= the left time, or null.

    Right rows at exactly the left time match (inclusive). With ``lookback`` the match
    must also be no older than ``left time - lookback``. Left rows with a null time get null.
    Among right rows at the same time the largest ``tie_order`` (a column over the right
    rows) wins, so the choice does not depend on how the rows were read.
    """
    spark = left.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    left_cols = left.columns
    timed = left.where(F.col(left_time).isNotNull())
    untimed = left.where(F.col(left_time).isNull())
    lrows = timed.select(
        F.col(key).alias("_k"),
        F.col(left_time).cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    )
    rrows = right.select(
        F.col(key).alias("_k"),
        F.col(right_time).cast("timestamp_ntz").alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(F.col(right_time).alias("_rt"), *[F.col(c) for c in payload]).alias("_p"),
        (tie_order if tie_order is not None else F.lit(None)).alias("_o"),
    )
    union = lrows.unionByName(rrows, allowMissingColumns=True)
    order = ["_k", "_t", "_side", "_o", "_tie"]
    placed = cut_lineage(
        union.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # Carry the last right row forward within each (partition, key) run.
    run = Window.partitionBy("_pid", "_k").orderBy("_t", "_side", "_o", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = placed.withColumn("_last", F.last("_p", ignorenulls=True).over(run)).where(
        F.col("_side") == 1
    )
    # Per partition: its first and last key and the last right row of its last key.
    bounds = placed.groupBy("_pid").agg(
        F.min("_k").alias("first_key"), F.max("_k").alias("last_key")
    )
    tails = (
        placed.where(F.col("_side") == 0)
        .groupBy(F.col("_pid").alias("_tp"), F.col("_k").alias("_tk"))
        .agg(F.max_by("_p", F.struct("_t", "_tie")).alias("tail"))
    )
    summary = (
        bounds.join(
            tails,
            (F.col("_pid") == F.col("_tp")) & (F.col("last_key") == F.col("_tk")),
            "left",
        )
        .select("_pid", "first_key", "last_key", "tail")
        .collect()
    )
    # Bounded by the partition count: walk partitions in order to find what each inherits.
    carries = []
    cur_key, cur_tail = None, None
    for row in sorted(summary, key=lambda r: r["_pid"]):
        inherited = cur_tail if (cur_key is not None and row["first_key"] == cur_key) else None
        carries.append((row["_pid"], row["first_key"], inherited))
        if row["last_key"] == cur_key:
            cur_tail = row["tail"] if row["tail"] is not None else cur_tail
        else:
            cur_key, cur_tail = row["last_key"], row["tail"]
    payload_type = rrows.schema["_p"].dataType
    carry_df = spark.createDataFrame(
        [(pid, k, t) for pid, k, t in carries if t is not None],
        f"_pid int, _ck {placed.schema['_k'].dataType.simpleString()}, _carry {payload_type.simpleString()}",
    )
    matched = local.join(F.broadcast(carry_df), (local["_pid"] == carry_df["_pid"]) & (F.col("_k") == F.col("_ck")), "left")
    best = F.coalesce(F.col("_last"), F.col("_carry"))
    if lookback is not None:
        best = F.when(F.col("_t") - F.lit(lookback) <= best["_rt"], best)
    out = matched.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols], best.alias("_match"))
    nothing = untimed.select(*left_cols, F.lit(None).cast(payload_type).alias("_match"))
    return out.unionByName(nothing)


def offline_features(
    observations: DataFrame, packed: DataFrame, lookback: datetime.timedelta | None = None
) -> DataFrame:
    """Per observation: the clip's latest feature row not newer than the observation.

    Feature rows of clips that nobody observed are left out before any are moved.
    """
    observed = bounded_broadcast(observations.select("filename").distinct())
    joined = asof_latest(
        observations.select("observation_id", "filename", "observed_at"),
        packed.join(observed, "filename", "left_semi"),
        key="filename",
        left_time="observed_at",
        right_time="timestamp",
        payload=["emotion", "features"],
        lookback=lookback,
        tie_order=_tie_order(),
    )
    return joined.select(
        "observation_id",
        "filename",
        "observed_at",
        F.col("_match._rt").alias("feature_timestamp"),
        F.col("_match.emotion").alias("emotion"),
        F.col("_match.features").alias("features"),
    )


def online_features(packed: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    """The latest row per file name with timestamp <= as_of (all rows without as_of).

    A partial aggregation (``max_by``), so a file name with a long history is reduced
    map-side before the shuffle.
    """
    rows = packed if as_of is None else packed.where(F.col("timestamp") <= ntz_literal(as_of))
    # Ties on time go to the largest (emotion, features), so every run keeps the same row.
    latest = rows.groupBy("filename").agg(
        F.max_by(F.struct("timestamp", "emotion", "features"), _tie_order("timestamp")).alias("r")
    )
    return latest.select("filename", "r.timestamp", "r.emotion", "r.features")


def _tie_order(*leading: str):
    """Order of rows competing for one key: the given columns, then label, then features
    with missing values read as minus infinity (a total order independent of null rules)."""
    filled = F.transform("features", lambda x: F.coalesce(x, F.lit(float("-inf")).cast("float")))
    return F.struct(*[F.col(c) for c in leading], F.col("emotion"), filled)


def daily_speaker_rollup(
    packed: DataFrame,
    start: datetime.datetime | None = None,
    end: datetime.datetime | None = None,
    mfcc0_position: int = 140,
) -> DataFrame:
    """Per day and speaker within [start, end): rows, clips, labelled rows, mean first MFCC."""
    rows = packed
    if start is not None:
        rows = rows.where(F.col("timestamp") >= ntz_literal(start))
    if end is not None:
        rows = rows.where(F.col("timestamp") < ntz_literal(end))
    x = F.col("features").getItem(mfcc0_position).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return rows.groupBy(
        F.to_date("timestamp").alias("day"), F.substring("filename", 1, 2).alias("speaker_id")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("filename").cast("bigint").alias("n_clips"),
        F.count("emotion").cast("bigint").alias("labelled"),
        F.avg(F.when(finite, x)).alias("mean_mfcc0"),
    )
