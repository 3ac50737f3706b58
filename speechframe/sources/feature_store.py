"""A current-feature store: the latest row per file name, kept as Parquet that only grows.

An upsert appends the rows of its batch that are newer than what is stored, and nothing else:
rows of other file names are neither read whole nor written again. Reading picks the latest row
of each file name. Rows lie in ``bucket=<b>`` folders by a hash of the file name, so an upsert
looks up only names and times, in the buckets that its batch touches.

Superseded rows stay until :func:`compact` copies the current ones into a new store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.retrieval import online_features
from speechframe.session import cut_lineage

DEFAULT_BUCKETS = 16
ROW = "filename string, timestamp timestamp_ntz, emotion string, features array<float>, bucket int"


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """Every row ever stored, superseded ones included; None before the first."""
    try:
        return spark.read.schema(ROW).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored current rows ``filename, timestamp, emotion, features``."""
    store = read_store(spark, path)
    if store is None:
        raise FileNotFoundError(path)
    return online_features(store)


def _append(rows: DataFrame, path: str) -> None:
    """Add rows that carry their bucket, one file per bucket."""
    rows.select("filename", "timestamp", "emotion", "features", "bucket").repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def upsert(spark: SparkSession, path: str, batch: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into the store at ``path``: a newer row replaces the stored one,
    equal or older rows are ignored. Merging the same batch twice changes nothing.

    A store keeps the number of buckets it was started with.
    """
    bucket = F.pmod(F.xxhash64("filename"), F.lit(n_buckets)).cast("int")
    latest = online_features(batch).withColumn("bucket", bucket)
    store = read_store(spark, path)
    if store is not None:
        latest = cut_lineage(latest)
        # At most one row per bucket.
        touched = F.broadcast(latest.select("bucket").distinct())
        known = store.select("filename", "timestamp", "bucket").join(touched, "bucket", "left_semi")
        known = known.groupBy("filename").agg(F.max("timestamp").alias("_known"))
        newer = F.col("_known").isNull() | (F.col("timestamp") > F.col("_known"))
        # Finished before the write starts, so the files it adds are never read.
        latest = cut_lineage(latest.join(known, "filename", "left").where(newer))
    _append(latest, path)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Copy the current rows of a store into a new one at ``target``, which must not exist."""
    buckets = read_store(spark, path)
    if buckets is None:
        raise FileNotFoundError(path)
    if read_store(spark, target) is not None:
        raise FileExistsError(target)
    _append(current_rows(spark, path).join(buckets.select("filename", "bucket").distinct(), "filename"), target)
