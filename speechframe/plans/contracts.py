"""Contract jobs: derive, publish and apply the feature-set contract of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import contracts as ops
from speechframe.operators.versions import latest_versions
from speechframe.session import lasting_dir
from speechframe.sources import registry, snapshots
from speechframe.sources.tables import read_table, table_path

CONTRACT_ASSET = "emotion-features-contract"


def build_feature_contract(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The contract of the feature table, written as a YAML document and registered
    with the entity 'filename' under the next contract version.

    Contracts lie in ``root``, by default a store that later runs continue.
    """
    table = read_table(spark, folder, "clip_features")
    rows = ops.contract_rows(table.schema)
    document = ops.contract_document(rows, table_path(folder, "clip_features"))
    root = root or lasting_dir(spark, "contracts", folder)
    snapshots.publish_document(spark, document, root, CONTRACT_ASSET, entity="filename")
    return ops.build_feature_contract(spark, table)


def apply_feature_contract(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table checked against its own derived contract."""
    table = read_table(spark, folder, "clip_features")
    return ops.apply_feature_contract(table, ops.contract_rows(table.schema))


def register_feature_set(
    spark: SparkSession,
    folder: str,
    feature_set: str = "emotion-features",
    entity: str = "filename",
    root: str | None = None,
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Register the published feature table as a feature set tied to a new version of its entity.

    The entity says which column identifies a row; the feature set refers to it and holds the
    contract and the source. Without a published version of the asset nothing is stored. The
    registry lies in ``root``, by default a store that later runs continue.
    """
    manifest = read_table(spark, folder, "asset_versions").where(F.col("name") == feature_set)
    asset = latest_versions(manifest).first()
    if asset is None or asset.latest_version is None:
        raise LookupError(f"{feature_set} has no published version")
    contract = ops.contract_rows(read_table(spark, folder, "clip_features").schema, index=entity)
    (index_type,) = (kind for _name, _at, role, kind in contract if role == "index")
    (timestamp,) = (name for name, _at, role, _kind in contract if role == "timestamp")
    root = root or lasting_dir(spark, "registry", folder)
    tags = {"pii": "false"} | (tags or {})
    entity_version = registry.claim_number(spark, root, "entities", entity)
    registry.add_entry(spark, root, "entities", (entity, entity_version, entity, index_type, "Development", tags))
    version = registry.claim_patch(spark, root, "feature_sets", feature_set)
    document = ops.contract_document(contract, asset.path)
    registry.add_entry(
        spark, root, "feature_sets", (feature_set, version, entity, entity_version, timestamp, document, asset.path, tags)
    )
    n_features = sum(role == "feature" for _name, _at, role, _kind in contract)
    return spark.createDataFrame(
        [(feature_set, version, entity, entity_version, index_type, timestamp, n_features, asset.path)],
        "feature_set string, version string, entity string, entity_version int, index_type string, "
        "timestamp_column string, n_features int, source_path string",
    )
