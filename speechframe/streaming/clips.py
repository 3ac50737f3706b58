"""Streaming featurization of audio files as they land in the corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.operators.joins import bounded_broadcast
from speechframe.session import cut_lineage
from speechframe.streaming.common import read_before, run_available, write_batch


def featurize_batch(spark, batch: DataFrame, batch_id: int, codes: tuple, sink: str) -> None:
    """Featurize one micro-batch; feature rows and quarantined files go to their sinks.

    A path that an earlier batch dealt with is left out before its audio is read, and one that
    is listed twice in a batch counts once.
    """
    from speechframe.plans.audio import featurize

    for done in ("features", "quarantine"):
        earlier = read_before(spark, f"{sink}/{done}", batch_id)
        if earlier is not None:
            # Few files are listed again, so their paths are joined rather than all audio moved.
            again = cut_lineage(batch.select("path").join(earlier.select("path"), "path", "left_semi").distinct())
            batch = batch.join(bounded_broadcast(again), "path", "left_anti")
    speakers, sentences, emotions = codes
    features, quarantine = featurize(spark, batch, speakers, sentences, emotions, as_of=None)
    write_batch(features.dropDuplicates(["path"]), f"{sink}/features", batch_id)
    write_batch(quarantine.dropDuplicates(["path"]), f"{sink}/quarantine", batch_id)


def stream_featurize_clips(
    spark: SparkSession, files: DataFrame, codes: tuple, sink: str, checkpoint: str
):
    """Run the featurization stream; ``codes`` are the speaker, sentence and emotion tables."""
    writer = files.writeStream.foreachBatch(
        lambda df, batch_id: featurize_batch(spark, df, batch_id, codes, sink)
    )
    return run_available(writer, checkpoint)
