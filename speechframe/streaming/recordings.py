"""Collecting recordings as they land in a folder of WAV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.audio import decode_audio
from speechframe.session import cut_lineage
from speechframe.streaming.common import run_available, write_batch

# In how many tasks at most Spark looks up the files of a batch; by default it takes one for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# What Spark gives of a file read whole.
FILE = "path string, modificationTime timestamp, length long, content binary"


def recording_stream(spark: SparkSession, folder: str, files_at_once: int = 10_000) -> DataFrame:
    """The files of ``folder`` whose names end in '.wav', in upper or lower case, as a stream."""
    reader = spark.readStream.format("binaryFile").schema(FILE).option("pathGlobFilter", "*.[wW][aA][vV]")
    return reader.option("maxFilesPerTrigger", files_at_once).load(folder)


def ingest_batch(spark: SparkSession, files: DataFrame, batch_id: int, sink: str) -> None:
    """Decoded clips and damaged files of one micro-batch go to their tables."""
    decoded = cut_lineage(decode_audio(files).withColumn("file_name", F.element_at(F.split("path", "/"), -1)))
    clips = decoded.where("error is null").select("file_name", "sample_rate", "channels", "n_samples", "samples")
    write_batch(clips, f"{sink}/clips", batch_id)
    damaged = decoded.where("error is not null").select("file_name", F.col("error").alias("reason"))
    write_batch(damaged, f"{sink}/quarantine", batch_id)


def ingest_recordings(spark: SparkSession, folder: str, sink: str, files_at_once: int = 10_000):
    """Append every file that has landed since the last call to the tables under ``sink``.

    ``sink`` also holds the checkpoint, so a restart neither repeats nor skips a file: a batch
    that was cut off is written again in its own place.
    """
    writer = recording_stream(spark, folder, files_at_once).writeStream.foreachBatch(
        lambda files, batch_id: ingest_batch(spark, files, batch_id, sink)
    )
    before = spark.conf.get(LISTING_TASKS)
    # Every task sends kilobytes to the driver besides what it found.
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        return run_available(writer, f"{sink}/_checkpoint")
    finally:
        spark.conf.set(LISTING_TASKS, before)
