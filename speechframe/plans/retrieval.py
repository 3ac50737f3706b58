"""Feature-retrieval jobs: point-in-time frames, current rows, store upkeep, daily rollups."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import retrieval as ops
from speechframe.plans.features import packed_features
from speechframe.session import cut_lineage, work_dir
from speechframe.sources import feature_store
from speechframe.sources.tables import read_table


def offline_features(
    spark: SparkSession, folder: str, lookback: datetime.timedelta | None = None
) -> DataFrame:
    """For each observation, the clip's latest feature row not newer than it."""
    return ops.offline_features(
        read_table(spark, folder, "observations"), packed_features(spark, folder), lookback
    )


def online_features(
    spark: SparkSession, folder: str, as_of: datetime.datetime | None = None
) -> DataFrame:
    """The current feature row of every clip as of a time (default: all rows)."""
    return ops.online_features(packed_features(spark, folder), as_of)


def upsert_feature_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the feature table into a current-feature store month by month and return its rows.

    The table arrives one calendar month of timestamps at a time, as a store fed by monthly
    exports would be; the months are listed from the data. ``store`` is by default a fresh one.
    """
    packed = packed_features(spark, folder)
    store = store or work_dir(spark, "feature-store")
    month = F.date_trunc("month", F.col("timestamp")).alias("first")
    months = packed.select(month, (month + F.expr("interval 1 month")).alias("next")).distinct().orderBy("first")
    for m in months.collect():
        # A range of times reaches the scan as a filter.
        arrived = packed.where((F.col("timestamp") >= F.lit(m["first"])) & (F.col("timestamp") < F.lit(m["next"])))
        feature_store.upsert(spark, store, arrived)
    return feature_store.current_rows(spark, store)


def materialize_window(
    spark: SparkSession,
    folder: str,
    start: datetime.datetime | None = None,
    end: datetime.datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """Daily per-speaker aggregates for [start, end), stored partitioned by day.

    Returns everything that ``store`` holds afterwards; by default it is a fresh one. Days that
    the window touches are replaced, also by nothing; other stored days stay.
    """
    store = store or work_dir(spark, "daily-speaker")
    rollup = cut_lineage(ops.daily_speaker_rollup(packed_features(spark, folder), start, end))
    days = _stored_days(spark, store).select("day").distinct()
    if start is not None:
        days = days.where(F.col("day") >= F.lit(start.date()))
    if end is not None:
        days = days.where(F.col("day") <= F.lit((end - datetime.timedelta(microseconds=1)).date()))
    # A day without rows is overwritten by a row that counts none and is never read.
    emptied = days.join(rollup, "day", "left_anti").withColumn("n_rows", F.lit(0).cast("long"))
    write_daily(rollup.unionByName(emptied, allowMissingColumns=True), store)
    return _stored_days(spark, store).where("n_rows > 0")


def _stored_days(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the daily store; none before the first write."""
    schema = "day date, speaker_id string, n_rows bigint, n_clips bigint, labelled bigint, mean_mfcc0 double"
    try:
        return spark.read.schema(schema).parquet(store).select(*(part.split()[0] for part in schema.split(", ")))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_daily(rollup: DataFrame, path: str) -> None:
    """Replace the stored days present in ``rollup``; other stored days stay."""
    (
        rollup.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
