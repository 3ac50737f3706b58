"""Reading an audio corpus straight from storage.

The binary-file source lists a folder and exposes each file's bytes; column pruning
drops the bytes when a query does not use them, so listing a corpus stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, folder: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """``path, modification_time, length, content`` for the files of ``folder``.

    ``pattern`` filters file names (e.g. '*.wav'; matching is case-sensitive, so leave it
    unset to let the WAV check of the operators accept '.WAV' too).
    """
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length").cast("bigint").alias("length"),
        "content",
    )
