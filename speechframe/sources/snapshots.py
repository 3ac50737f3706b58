"""Immutable, versioned snapshots of tables with an append-only manifest.

A snapshot is a Parquet folder ``<root>/<name>/<version>``; it is written with
``errorifexists`` and never overwritten. The manifest is a Parquet log at
``<root>/_manifest`` that gains one row per publication, appended only after the data
is complete, so a reader never resolves to a half-written snapshot. Versions follow
the numeric rule of :mod:`speechframe.operators.versions`. One writer per asset name is
assumed.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import versions as vops

MANIFEST_SCHEMA = (
    "name string, version string, path string, description string, row_count bigint, "
    "created_at timestamp_ntz"
)


class SnapshotExists(RuntimeError):
    """The requested name and version is already published."""


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def published(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the manifest log (empty when nothing was published yet)."""
    try:
        return spark.read.parquet(manifest_path(root)).select(
            "name", "version", "path", "description", "row_count", "created_at"
        )
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def manifest(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """``name, version, path``: an existing manifest table (if any) plus the published log."""
    rows = published(spark, root).select("name", "version", "path")
    if base is not None:
        rows = base.select("name", "version", "path").unionByName(rows)
    return rows


def publish_snapshot(
    spark: SparkSession,
    data: DataFrame,
    root: str,
    name: str,
    description: str | None = None,
    base_manifest: DataFrame | None = None,
) -> DataFrame:
    """Write ``data`` as the next version of ``name`` and append its manifest row.

    Fails, writing nothing, when that version is already in the manifest or its folder exists.
    """
    return publish_snapshot_with(
        spark,
        root,
        name,
        description,
        base_manifest,
        lambda path: data.write.mode("errorifexists").parquet(path),
        lambda path: spark.read.parquet(path).count(),
    )


def resolve_snapshot(
    spark: SparkSession, root: str, name: str, version: str = "latest", base_manifest: DataFrame | None = None
) -> str:
    """The folder of ``name`` at ``version`` ('latest' = largest valid version number)."""
    rows = manifest(spark, root, base_manifest).where(F.col("name") == name)
    if version == "latest":
        found = vops.latest_versions(rows).first()
        if found is None or found["path"] is None:
            raise LookupError(f"{name} has no published version")
        return found["path"]
    hit = rows.where(F.trim(F.col("version")) == version.strip()).agg(F.min("path").alias("p")).first()
    if hit is None or hit["p"] is None:
        raise LookupError(f"{name} {version} is not in the manifest")
    return hit["p"]


def publish_document(
    spark: SparkSession, text: str, root: str, name: str, entity: str | None = None
) -> DataFrame:
    """Publish a text document (e.g. a contract) as the next version of ``name``.

    The document is written as a one-line-per-row text folder; the manifest row records
    the entity it is registered with in its description.
    """
    doc = spark.createDataFrame([(line,) for line in text.splitlines()], "value string").coalesce(1)
    return publish_snapshot_with(spark, root, name, f"entity={entity}" if entity else None, None,
                                 lambda path: doc.write.mode("errorifexists").text(path),
                                 lambda path: len(text.splitlines()))


def publish_snapshot_with(spark, root, name, description, base_manifest, write, count) -> DataFrame:
    """Resolve the next version, refuse an existing one, ``write(path)``, then append the
    manifest row with ``count(path)`` rows."""
    known = manifest(spark, root, base_manifest).where(F.col("name") == name)
    next_version = vops.next_versions(known, spark.createDataFrame([(name,)], "name string")).where(
        F.col("name") == name
    ).first()["next_version"]
    path = f"{root.rstrip('/')}/{name}/{next_version}"
    # The next version is one above every valid version in the manifest, so it is new there;
    # the writers refuse an existing folder, which covers a concurrent or earlier writer.
    try:
        write(path)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            raise SnapshotExists(f"{name} {next_version} is already published") from exc
        raise
    row = spark.createDataFrame(
        [(name, next_version, path, description, int(count(path)), datetime.datetime.now())], MANIFEST_SCHEMA
    )
    row.write.mode("append").parquet(manifest_path(root))
    return row
