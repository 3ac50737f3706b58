"""Streaming upkeep of the current-feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.operators.features import pack_features
from speechframe.sources import feature_store
from speechframe.streaming.common import run_available


def online_features_stream(spark: SparkSession, rows: DataFrame, store: str, checkpoint: str):
    """Upsert every micro-batch of wide feature rows into the store at ``store``.

    The merge keeps the newer row per file name, so replaying a batch changes nothing
    and rows arriving out of time order are merged, not dropped.
    """
    writer = rows.writeStream.foreachBatch(
        lambda df, _batch_id: feature_store.upsert(spark, store, pack_features(df))
    )
    return run_available(writer, checkpoint)
