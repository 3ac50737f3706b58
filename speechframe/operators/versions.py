"""Version arithmetic over an asset manifest.

A version is valid when, after trimming spaces, it reads ``v<A>.<B>.<C>`` with a lower-case
'v' and digit groups; its value is the integer triple, compared numerically, so v1.0.10
follows v1.0.9 (string order gets this wrong).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_PATTERN = r"^v([0-9]+)\.([0-9]+)\.([0-9]+)$"
FIRST_VERSION = "v1.0.0"
_NUM = "decimal(38,0)"


def _part(text: Column, i: int) -> Column:
    return F.when(
        text.rlike(VERSION_PATTERN), F.regexp_extract(text, VERSION_PATTERN, i).cast(_NUM)
    )


def parse_versions(manifest: DataFrame, version_col: str = "version") -> DataFrame:
    """Adds ``major, minor, patch`` (null when the version is not valid)."""
    text = F.trim(F.col(version_col))
    return manifest.select(
        "*",
        _part(text, 1).alias("major"),
        _part(text, 2).alias("minor"),
        _part(text, 3).alias("patch"),
    )


def format_version(major: Column, minor: Column, patch: Column) -> Column:
    return F.concat(
        F.lit("v"), major.cast("string"), F.lit("."), minor.cast("string"), F.lit("."), patch.cast("string")
    )


def latest_versions(manifest: DataFrame) -> DataFrame:
    """Per name: the largest valid version, the smallest path holding it, and distinct versions.

    One partial aggregation per name, so a name with many versions is combined map-side.
    """
    parsed = parse_versions(manifest)
    valid = F.col("major").isNotNull()
    value = F.struct("major", "minor", "patch")
    # min_by over (-major, -minor, -patch, path): the largest value, then the smallest path.
    pick = F.when(
        valid, F.struct((-F.col("major")).alias("a"), (-F.col("minor")).alias("b"), (-F.col("patch")).alias("c"), F.col("path"))
    )
    agg = parsed.groupBy("name").agg(
        F.min_by(F.struct(value.alias("v"), F.col("path")), pick).alias("best"),
        F.count_distinct(F.when(valid, value)).alias("n_versions"),
    )
    return agg.select(
        "name",
        format_version(F.col("best.v.major"), F.col("best.v.minor"), F.col("best.v.patch")).alias(
            "latest_version"
        ),
        F.col("best.path").alias("path"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.col("best.v.major").alias("_major"),
        F.col("best.v.minor").alias("_minor"),
        F.col("best.v.patch").alias("_patch"),
    )


def next_versions(manifest: DataFrame, new_names: DataFrame | None = None) -> DataFrame:
    """Per manifest name and per requested name: the latest with patch + 1, or v1.0.0."""
    latest = latest_versions(manifest)
    names = manifest.select("name").distinct()
    if new_names is not None:
        names = names.unionByName(new_names.select("name")).distinct()
    joined = names.join(latest, "name", "left")
    bumped = format_version(F.col("_major"), F.col("_minor"), F.col("_patch") + 1)
    return joined.select(
        "name",
        F.when(F.col("_major").isNull(), F.lit(FIRST_VERSION)).otherwise(bumped).alias("next_version"),
    )


def malformed_versions(manifest: DataFrame) -> DataFrame:
    """Distinct (name, version text) pairs that are not valid, with a reason and row count."""
    text = F.trim(F.col("version"))
    bad = manifest.where(~F.coalesce(text.rlike(VERSION_PATTERN), F.lit(False)))
    return bad.groupBy("name", "version").agg(F.count(F.lit(1)).alias("rows")).select(
        "name",
        "version",
        F.when(F.coalesce(F.length(F.trim(F.col("version"))), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("format"))
        .alias("reason"),
        F.col("rows").cast("bigint").alias("rows"),
    )
