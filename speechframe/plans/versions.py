"""Manifest jobs: latest and next versions, malformed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.operators import versions as ops
from speechframe.sources.tables import read_table


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid version of every asset, compared numerically."""
    return ops.latest_versions(read_table(spark, folder, "asset_versions")).select(
        "name", "latest_version", "path", "n_versions"
    )


def next_versions(spark: SparkSession, folder: str, new_names: list[str] | None = None) -> DataFrame:
    """The next version to publish for every asset in the manifest (and any new names)."""
    extra = None
    if new_names:
        extra = spark.createDataFrame([(n,) for n in new_names], "name string")
    return ops.next_versions(read_table(spark, folder, "asset_versions"), extra)


def malformed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries whose version text is not a version number."""
    return ops.malformed_versions(read_table(spark, folder, "asset_versions"))
