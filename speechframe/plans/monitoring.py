"""Jobs around served models: new recordings, agreement of deployments, and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions import clipnames as cn
from speechframe.operators import audio, mlp, monitoring, scoring, timeline
from speechframe.operators import features as fops
from speechframe.plans.audio import wav_files
from speechframe.plans.features import split_rows
from speechframe.plans.models import deployed_models, tuned_model_path
from speechframe.plans.snapshots import DEFAULT_ASSET
from speechframe.session import cut_lineage, work_dir
from speechframe.sources.tables import read_table


def classify_recordings(
    spark: SparkSession, folder: str, model_path: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The emotion that a saved model hears in every recording, whatever the file is called.

    WAV files that can't be decoded are written to ``quarantine`` with the reason, by default
    under the checkpoint folder.
    """
    model = mlp.load_model(spark, model_path or tuned_model_path(spark, folder))
    # Every file is decoded once; what is kept of it are 180 numbers.
    clips = cut_lineage(audio.clip_vectors(wav_files(spark, folder), "features+errors"))
    damaged = clips.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    damaged.write.mode("errorifexists").parquet(quarantine or work_dir(spark, "recording-quarantine"))
    heard = clips.where(F.col("error").isNull()).select("path", F.col("values").alias("features"))
    return mlp.predict(model, heard, check=False).select(
        "path", cn.stem(F.col("path")).alias("filename"), F.col("pred").alias("emotion")
    )


def emotion_timeline(
    spark: SparkSession, folder: str, model_path: str | None = None, window: float = 1.0
) -> DataFrame:
    """The stretches of equal emotion in each recording, heard in windows of ``window`` seconds.

    The files of a folder that share a sample rate are one recording, in order of their paths.
    """
    model = mlp.load_model(spark, model_path or tuned_model_path(spark, folder))
    windows = timeline.recording_windows(wav_files(spark, folder), window)
    return timeline.emotion_runs(mlp.predict(model, windows, check=False).withColumnRenamed("pred", "emotion"))


def deployment_agreement(spark: SparkSession, folder: str, model_paths: dict[str, str] | None = None) -> DataFrame:
    """How often each two deployments give the same emotion to the vectors of all valid requests.

    ``model_paths`` names the saved model of each model version; without it one is trained for
    each.
    """
    versions = dict(read_table(spark, folder, "deployments").select("deployment", "model_version").collect())
    models = deployed_models(spark, folder, sorted(set(versions.values())), model_paths)
    width = next(iter(models.values())).width
    # Kept, as a filter on what is read from a body would read it again for every condition.
    parsed = cut_lineage(scoring.parse_requests(read_table(spark, folder, "score_requests"), width))
    return monitoring.pairwise_agreement(scoring.request_vectors(parsed), models, versions)


def serving_drift(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Per week of requests, how far features and predicted emotions are from the training data."""
    model = mlp.load_model(spark, model_path or tuned_model_path(spark, folder))
    parsed = cut_lineage(scoring.parse_requests(read_table(spark, folder, "score_requests"), model.width))
    vectors = scoring.request_vectors(parsed, keep=("received_at",)).withColumn("_input", F.col("features"))
    train = split_rows(spark, folder).where(F.col("split") == "train")
    return monitoring.weekly_drift(train, mlp.predict(model, vectors, "_input", check=False))


def snapshot_feature_drift(
    spark: SparkSession, folder: str, name: str = DEFAULT_ASSET, baseline: str = "v1.0.9", current: str = "v1.0.10"
) -> DataFrame:
    """Per feature, how its values shifted between two published versions of the feature table."""
    rows = read_table(spark, folder, "feature_snapshots").where(F.col("name") == name)
    stored = {r[0] for r in rows.where(F.col("version").isin(baseline, current)).select("version").distinct().collect()}
    if missing := {baseline, current} - stored:
        raise ValueError(f"{name} has no rows of version {', '.join(sorted(missing))}")
    sides = (fops.pack_features(rows.where(F.col("version") == version)) for version in (baseline, current))
    return fops.feature_drift(*sides).select(
        "column_name",
        "baseline_valid",
        "current_valid",
        "baseline_mean",
        "current_mean",
        "baseline_std",
        "current_std",
        F.col("shift_in_std").alias("shift"),
    )
