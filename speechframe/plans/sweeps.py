"""Sweep jobs: grids, random trials, fold summaries, best trials and stopping rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import sweeps as ops
from speechframe.session import lasting_dir
from speechframe.sources.tables import read_table


def parameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every grid sweep, one row per parameter."""
    return ops.parameter_grid(read_table(spark, folder, "search_space"))


def grid_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """For every grid candidate, the smallest candidate that trains the same model."""
    return ops.grid_equivalence(parameter_grid(spark, folder))


def sample_trials(spark: SparkSession, folder: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Reproducible random-search trials drawn from the random sweep's distributions."""
    return ops.sample_trials(read_table(spark, folder, "search_space"), "random-sweep", n, seed)


def fold_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each trial's fold scores and fit times."""
    return ops.fold_statistics(read_table(spark, folder, "trial_metrics"))


def best_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The best trial of every experiment with its settings."""
    return ops.best_candidates(fold_statistics(spark, folder), read_table(spark, folder, "trial_params"))


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return ops.trial_series(
        read_table(spark, folder, "trial_metrics"), read_table(spark, folder, "trial_params")
    )


def early_termination(spark: SparkSession, folder: str) -> DataFrame:
    """Bandit rule with slack factor 0.1: the first step each trial falls too far behind."""
    return ops.bandit_termination(_series(spark, folder), slack_factor=0.1)


def median_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Median stopping rule: the first step a trial's best is below the median running average."""
    return ops.median_stopping(_series(spark, folder))


def truncation_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Truncation rule: the first step a trial is in the lowest 20 % of its experiment."""
    return ops.truncation_selection(_series(spark, folder), truncation_percentage=20)


def run_results(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Each trial's parameters and summary metrics, appended to a run log by experiment.

    Returns what this call appended. The log is by default one that later runs continue;
    ``logged`` tells apart what they added.
    """
    metrics = read_table(spark, folder, "trial_metrics")
    records = ops.run_records(
        read_table(spark, folder, "trial_params"), ops.fold_statistics(metrics), metrics
    )
    log = log or lasting_dir(spark, "run-log", folder)
    logged = uuid.uuid4().hex
    records.withColumn("logged", F.lit(logged)).write.mode("append").partitionBy("experiment").parquet(log)
    return spark.read.parquet(log).where(F.col("logged") == logged).select(
        "experiment", "run_id", "kind", "key", "num_value", "str_value"
    )
