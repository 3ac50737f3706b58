"""A lasting registry of versioned things: models, entities and feature sets.

Each kind has a log of entries, one row per version. A version is claimed before anything is
written, by creating a file that must not exist yet, so two writers never share one. Its entry
follows when everything it refers to is complete; readers only see entries. A claim without an
entry, left by a failed registration, costs a version number and nothing else.
"""

from __future__ import annotations

from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import mlp
from speechframe.operators import versions as vops
from speechframe.operators.mlp import MLPModel

SCHEMAS = {
    "models": "name string, version int, path string, n_features int, output_type string, labels array<string>",
    "entities": "name string, version int, index_column string, index_type string, stage string, tags map<string, string>",
    "feature_sets": (
        "name string, version string, entity string, entity_version int, timestamp_column string, "
        "contract string, source_path string, tags map<string, string>"
    ),
}


def entries(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Every registered version of a kind; empty before the first."""
    try:
        return spark.read.schema(SCHEMAS[kind]).parquet(f"{root}/{kind}/_entries")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[kind])


def _claim(spark: SparkSession, root: str, kind: str, name: str, version: object) -> bool:
    """Whether this version was still free and is now taken."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{kind}/_claims/{quote(name, safe='')}/{version}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.create(path, False).close()
    except Py4JJavaError:
        if files.exists(path):
            return False
        raise
    return True


def claim_number(spark: SparkSession, root: str, kind: str, name: str) -> int:
    """The next free whole number for ``name``: 1, then the largest so far plus 1."""
    known = entries(spark, root, kind).where(F.col("name") == name)
    version = (known.agg(F.max("version")).first()[0] or 0) + 1
    while not _claim(spark, root, kind, name, version):
        version += 1
    return version


def claim_patch(spark: SparkSession, root: str, kind: str, name: str) -> str:
    """The next free version number for ``name``: v1.0.0, then the latest with its patch plus 1."""
    asked = spark.createDataFrame([(name,)], "name string")
    known = entries(spark, root, kind).where(F.col("name") == name).select("name", "version", F.lit("").alias("path"))
    version = vops.next_versions(known, asked).first()["next_version"]
    while not _claim(spark, root, kind, name, version):
        front, patch = version.rsplit(".", 1)
        version = f"{front}.{int(patch) + 1}"
    return version


def add_entry(spark: SparkSession, root: str, kind: str, entry: tuple) -> None:
    spark.createDataFrame([entry], SCHEMAS[kind]).coalesce(1).write.mode("append").parquet(f"{root}/{kind}/_entries")


def register_model(spark: SparkSession, root: str, name: str, model: MLPModel) -> int:
    """Save scaler, network and labels together as the next version of ``name``."""
    version = claim_number(spark, root, "models", name)
    path = f"{root}/models/{quote(name, safe='')}/{version}"
    mlp.save_model(spark, model, path)
    add_entry(spark, root, "models", (name, version, path, model.width, "string", sorted(model.classes)))
    return version


def fetch_model(spark: SparkSession, root: str, name: str, version: int | None = None) -> tuple[MLPModel, dict]:
    """A registered model and its entry: the newest version of ``name``, or the one asked for."""
    found = entries(spark, root, "models").where(F.col("name") == name)
    if version is not None:
        found = found.where(F.col("version") == version)
    entry = found.orderBy(F.desc("version")).first()
    if entry is None:
        raise LookupError(f"{name} has no registered version" + (f" {version}" if version is not None else ""))
    return mlp.load_model(spark, entry.path), entry.asDict()
