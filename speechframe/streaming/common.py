"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(
    spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` whose names match ``pattern``.

    A table is one file or a folder of part files. The schema is taken from the files already
    present, as a streaming file source needs a fixed schema.
    """
    # A streaming source takes a single file only as the match of a pattern, which braces make of any name.
    tables = f"{folder.rstrip('/')}/{{{pattern}}}"
    reader = spark.readStream.schema(spark.read.parquet(tables).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of ``path``, replacing a replayed batch."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when nothing was written yet)."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def run_available(query_builder, checkpoint: str):
    """Start ``query_builder`` with an available-now trigger and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
