"""Streaming jobs over a folder where table files land, run until the input is processed.

Each job reads its table's files from ``folder`` as a stream, keeps its checkpoint and
sinks in a fresh location, and returns the sink's final content. Restarting a job with
the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.operators import mlp
from speechframe.plans.models import tuned_model_path
from speechframe.session import work_dir
from speechframe.sources import feature_store
from speechframe.sources.tables import read_table
from speechframe.streaming import clips, recordings, requests, store
from speechframe.streaming.common import file_stream


def stream_predict(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predictions for every request vector, each request id answered once."""
    model = mlp.load_model(spark, model_path or tuned_model_path(spark, folder))
    sink = work_dir(spark, "stream-predict")
    requests.stream_predict(
        spark, file_stream(spark, folder, "score_requests.parquet"), model, sink, f"{sink}/_checkpoint"
    )
    return spark.read.parquet(f"{sink}/predictions").select("request_id", "position", "emotion")


def stream_featurize_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every clip that landed in the corpus folder, stamped with its file time."""
    sink = work_dir(spark, "stream-featurize")
    codes = tuple(read_table(spark, folder, t) for t in ("speakers", "sentences", "emotion_codes"))
    clips.stream_featurize_clips(
        spark, file_stream(spark, folder, "audio_files.parquet"), codes, sink, f"{sink}/_checkpoint"
    )
    return spark.read.parquet(f"{sink}/features").select("path", "filename", "emotion", "features", "timestamp")


def online_features_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current-feature store after the feature rows in the folder have streamed in."""
    sink = work_dir(spark, "stream-store")
    target = f"{sink}/store"
    store.online_features_stream(
        spark, file_stream(spark, folder, "clip_features.parquet"), target, f"{sink}/_checkpoint"
    )
    return feature_store.current_rows(spark, target)


def request_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per five-minute window and pinned deployment, from the request stream."""
    sink = work_dir(spark, "stream-activity")
    requests.request_activity_stream(
        spark, file_stream(spark, folder, "score_requests.parquet"), sink, f"{sink}/_checkpoint"
    )
    return spark.read.parquet(f"{sink}/windows").select(
        "window_start", "window_end", "deployment", "requests", "distinct_requests", "body_chars"
    )


def ingest_audio_folder(spark: SparkSession, recordings_folder: str, sink: str | None = None) -> DataFrame:
    """Every decoded recording of a folder of WAV files, collected in one table.

    Calling this again with the same ``sink`` adds only what has landed since.
    """
    sink = sink or work_dir(spark, "recordings")
    recordings.ingest_recordings(spark, recordings_folder, sink)
    return spark.read.parquet(f"{sink}/clips").select("file_name", "sample_rate", "channels", "n_samples", "samples")
