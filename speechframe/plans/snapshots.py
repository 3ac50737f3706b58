"""Snapshot jobs: publish the feature table as a new immutable version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.changes import snapshot_changes as changes
from speechframe.session import lasting_dir
from speechframe.sources import snapshots
from speechframe.sources.tables import read_table

DEFAULT_ASSET = "emotion-features"


def publish_feature_snapshot(
    spark: SparkSession,
    folder: str,
    name: str = DEFAULT_ASSET,
    description: str | None = "clip features",
    root: str | None = None,
) -> DataFrame:
    """Publish the feature table as the next version of ``name`` and return the manifest row.

    The manifest continues the given ``asset_versions`` table. Snapshots and their manifest
    lie in ``root``, by default a store that later runs continue.
    """
    root = root or lasting_dir(spark, "snapshots", folder)
    return snapshots.publish_snapshot(
        spark,
        read_table(spark, folder, "clip_features"),
        root,
        name,
        description,
        base_manifest=read_table(spark, folder, "asset_versions"),
    )


def read_snapshot(
    spark: SparkSession, root: str, name: str, version: str = "latest", base_manifest: DataFrame | None = None
) -> DataFrame:
    """The rows of the resolved snapshot in the normalized feature-table shape."""
    from speechframe.sources.feature_table import scan_feature_table

    path = snapshots.resolve_snapshot(spark, root, name, version, base_manifest)
    return scan_feature_table(spark, path)


def snapshot_changes(
    spark: SparkSession, folder: str, name: str = DEFAULT_ASSET, baseline: str = "v1.0.9", current: str = "v1.0.10"
) -> DataFrame:
    """The clips that differ between two published versions of the feature table, and how."""
    rows = read_table(spark, folder, "feature_snapshots").where(F.col("name") == name)
    return changes(*(rows.where(F.col("version") == version) for version in (baseline, current)))
