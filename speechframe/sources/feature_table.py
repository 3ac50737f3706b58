"""Reading and writing stored feature tables.

Two stored layouts are accepted: ``feature0..feature179`` with ``filename``, ``emotion``
and an optional ``timestamp``; or columns named ``0..179`` with ``filename`` and
``timestamp`` and no label. Both read into ``filename, emotion, timestamp, features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions import features as fx
from speechframe.operators.features import widen_features


def _read(spark: SparkSession, path: str) -> DataFrame:
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve the footer now so type problems surface here
    except Exception as exc:  # the reader reports type problems with its own classes
        text = str(exc)
        if "NANOS" in text.upper() or "PARQUET_TYPE_ILLEGAL" in text:
            raise ValueError(
                f"{path}: timestamps are stored with nanosecond precision; "
                "rewrite them as microseconds"
            ) from exc
        raise
    return df


def scan_feature_table(spark: SparkSession, path: str, n_features: int = fx.N_FEATURES) -> DataFrame:
    """A stored feature table of either layout as ``filename, emotion, timestamp, features``."""
    df = _read(spark, path)
    cols = set(df.columns)
    if "filename" not in cols:
        raise ValueError(f"{path}: the feature table has no 'filename' column")
    script_layout = [f"feature{i}" for i in range(n_features)]
    notebook_layout = [str(i) for i in range(n_features)]
    if "feature0" in cols:
        wanted = script_layout
    elif "0" in cols:
        wanted = notebook_layout
    else:
        raise ValueError(f"{path}: no feature columns (feature0.. or 0..) found")
    missing = [c for c in wanted if c not in cols]
    if missing:
        raise ValueError(f"{path}: missing feature columns {missing[:5]}")
    label = F.col("emotion") if "emotion" in cols else F.lit(None).cast("string")
    stamp = F.col("timestamp").cast("timestamp_ntz") if "timestamp" in cols else F.lit(None).cast("timestamp_ntz")
    return df.select(
        F.col("filename").cast("string").alias("filename"),
        label.alias("emotion"),
        stamp.alias("timestamp"),
        fx.pack(wanted).alias("features"),
    )


def write_feature_table(packed: DataFrame, path: str) -> None:
    """Replace ``path`` with the wide layout: FLOAT feature columns, microsecond times."""
    widen_features(packed).write.mode("overwrite").parquet(path)
