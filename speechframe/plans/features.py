"""Feature-table jobs: layouts, selection, profiling, scaling, splits and folds."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions import ntz_literal
from speechframe.operators import features as fops
from speechframe.operators import sampling, scaling
from speechframe.session import work_dir
from speechframe.sources import csv_tables
from speechframe.sources.feature_table import scan_feature_table as scan_table
from speechframe.sources.feature_table import write_feature_table as write_table
from speechframe.sources.tables import read_table, table_path

# Featurization time stamped by the stamp_features job when no other is given.
DEFAULT_AS_OF = datetime.datetime(2026, 7, 1, 0, 0, 0)


def packed_features(spark: SparkSession, folder: str) -> DataFrame:
    return fops.pack_features(read_table(spark, folder, "clip_features"))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with a complete, finite feature vector."""
    return fops.training_rows(packed_features(spark, folder))


def split_rows(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = 0) -> DataFrame:
    return sampling.train_test_split(training_rows(spark, folder), test_share, seed)


def folded_rows(
    spark: SparkSession, folder: str, k: int | None = None, seed: int = 0
) -> tuple[DataFrame, int]:
    """The 'train' part of the split with stratified folds, and the fold count."""
    train = split_rows(spark, folder, seed=seed).where(F.col("split") == "train").drop("split")
    return sampling.stratified_folds(train, k=k, seed=seed)


def pack_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with its wide columns packed into one ordered array."""
    return packed_features(spark, folder)


def widen_features(spark: SparkSession, folder: str) -> DataFrame:
    """The packed table turned back into the stored wide layout."""
    return fops.widen_features(packed_features(spark, folder))


def stamp_features(spark: SparkSession, folder: str, as_of: datetime.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The feature table re-stamped with one featurization time."""
    table = read_table(spark, folder, "clip_features").drop("timestamp")
    return fops.stamp_features(table, as_of)


def scan_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feature table read into the normalized shape."""
    return scan_table(spark, table_path(folder, "clip_features"))


def write_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table to a fresh folder, replacing its content, and read it back."""
    target = work_dir(spark, "feature-table")
    write_table(packed_features(spark, folder), target)
    return scan_table(spark, target)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Key, label and the 180 feature columns as one vector of doubles."""
    return fops.select_features(read_table(spark, folder, "clip_features"))


def preview_features(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows in key order."""
    return fops.preview_features(read_table(spark, folder, "clip_features"))


def min_class_count(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest class among the training rows."""
    return fops.min_class_count(training_rows(spark, folder))


def feature_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaN and statistics of valid values for every feature column."""
    return fops.feature_quality_profile(packed_features(spark, folder))


def feature_drift(
    spark: SparkSession, folder: str, cutoff: datetime.datetime | None = None
) -> DataFrame:
    """Per feature: how the values featurized before ``cutoff`` differ from those after it.

    Without a cutoff the midpoint of the table's featurization times is used; it comes from
    one global aggregate, the only value that reaches the driver. Rows without a time
    belong to neither side.
    """
    packed = packed_features(spark, folder)
    if cutoff is None:
        bounds = packed.agg(F.min(fops.TIME).alias("lo"), F.max(fops.TIME).alias("hi")).first()
        if bounds.lo is None:
            return fops.feature_drift(packed.limit(0), packed.limit(0))
        cutoff = bounds.lo + (bounds.hi - bounds.lo) / 2
    at = ntz_literal(cutoff)
    return fops.feature_drift(
        packed.where(F.col(fops.TIME) < at), packed.where(F.col(fops.TIME) >= at)
    )


def duplicate_feature_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (filename, timestamp) pairs: exact copies versus conflicting rows."""
    return fops.duplicate_feature_keys(packed_features(spark, folder))


def _scaled(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    train = training_rows(spark, folder)
    scaler = scaling.fit_scaler(train, kind)
    return scaler.transform(train).select("filename", "timestamp", "emotion", "features")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows standardized with population statistics of all training rows."""
    return _scaled(spark, folder, "standard")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows scaled to [0, 1] by each feature's minimum and maximum."""
    return _scaled(spark, folder, "minmax")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows labelled 'test' (first 20 % in hash order) or 'train'."""
    return split_rows(spark, folder).select("filename", "timestamp", "emotion", "split")


def hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows labelled by a hash threshold, all copies of a clip together."""
    return sampling.hash_split(training_rows(spark, folder)).select(
        "filename", "timestamp", "emotion", "split"
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The 'train' part in k label-balanced folds."""
    folded, _k = folded_rows(spark, folder)
    return folded.select("filename", "timestamp", "emotion", "fold")


def scaled_split(spark: SparkSession, folder: str) -> DataFrame:
    """Both parts of the split standardized with statistics of the 'train' part only."""
    split = split_rows(spark, folder)
    scaler = scaling.fit_standard(split.where(F.col("split") == "train"))
    return scaler.transform(split).select("filename", "timestamp", "emotion", "split", "features")


def select_partition(
    spark: SparkSession,
    folder: str,
    part: str = "train",
    fold: int | None = None,
    side: str = "fit",
) -> DataFrame:
    """The rows of one split, or of one side of one fold of the 'train' part."""
    if part not in ("train", "test"):
        raise ValueError("part is 'train' or 'test'")
    if fold is None or part == "test":
        rows = split_rows(spark, folder).where(F.col("split") == part)
    else:
        folded, _k = folded_rows(spark, folder)
        if side == "fit":
            rows = folded.where(F.col("fold") != fold)
        elif side == "score":
            rows = folded.where(F.col("fold") == fold)
        else:
            raise ValueError("side is 'fit' or 'score'")
    return rows.select(
        "filename", "timestamp", "emotion", F.col("features").cast("array<double>").alias("features")
    )


def learning_curve_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Nested training-subset sizes per fold and fraction, with the labels they hold."""
    folded, k = folded_rows(spark, folder)
    return sampling.learning_curve_sizes(folded, k)


def speaker_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows split by speaker: a fifth of them, with all their clips, are 'test'."""
    return sampling.speaker_holdout_split(training_rows(spark, folder)).select(
        "filename", "timestamp", "emotion", "speaker_id", "split"
    )


def import_feature_csv(
    spark: SparkSession, delivery: str, contract: list[tuple[str, int, str, str]], target: str | None = None
) -> DataFrame:
    """Import a feature table delivered as CSV files into a stored wide table.

    Rows go to ``table`` and damaged records, with their text and a reason, to ``quarantine`` under
    ``target``, by default a fresh folder. Returns the imported rows with packed features.
    """
    target = target or work_dir(spark, "feature-import")
    rows, damaged = csv_tables.read_delivery(spark, delivery, contract)
    rows.write.mode("errorifexists").parquet(f"{target}/table")
    damaged.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return scan_table(spark, f"{target}/table")
