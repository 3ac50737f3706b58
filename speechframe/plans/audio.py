"""Audio jobs: decoding, spectra, clip features, labelled features and corpus quality."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechframe.functions import clipnames as cn
from speechframe.functions import ntz_literal
from speechframe.operators import audio as ops
from speechframe.operators import corpus as cops
from speechframe.session import cut_lineage, work_dir
from speechframe.sources import snapshots
from speechframe.sources.tables import read_table

DEFAULT_ASSET = "emotion-features"
# Featurization time stamped on corpus features when no other is given.
DEFAULT_AS_OF = datetime.datetime(2026, 7, 1, 0, 0, 0)


def wav_files(spark: SparkSession, folder: str) -> DataFrame:
    return ops.wav_listing(read_table(spark, folder, "audio_files"))


def decode_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Every WAV file decoded to mono float samples, or an error."""
    return ops.decode_audio(wav_files(spark, folder))


def stft_frames(spark: SparkSession, folder: str, n_fft: int = ops.N_FFT, hop: int = ops.HOP) -> DataFrame:
    """Magnitude spectrum of every frame of every decoded clip."""
    return ops.stft_frames(wav_files(spark, folder), n_fft=n_fft, hop=hop)


def estimate_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Tuning offset of every decoded clip in fractions of a semitone."""
    return ops.estimate_tuning(wav_files(spark, folder))


def chroma_features(spark: SparkSession, folder: str) -> DataFrame:
    """12 pitch-class energies per decoded clip, averaged over frames."""
    return ops.chroma_features(wav_files(spark, folder))


def mel_features(spark: SparkSession, folder: str) -> DataFrame:
    """128 mel-band power values per decoded clip, averaged over frames."""
    return ops.mel_features(wav_files(spark, folder))


def mfcc_features(spark: SparkSession, folder: str) -> DataFrame:
    """40 cepstral coefficients per decoded clip, averaged over frames."""
    return ops.mfcc_features(wav_files(spark, folder))


def mean_pool_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise mean of each clip's stored frame spectra."""
    return ops.mean_pool_frames(stft_frames(spark, folder))


def clip_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 180-value feature vector of every decoded clip."""
    return ops.clip_feature_vectors(wav_files(spark, folder))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return cops.classify_files(
        read_table(spark, folder, "audio_files"),
        read_table(spark, folder, "speakers"),
        read_table(spark, folder, "sentences"),
        read_table(spark, folder, "emotion_codes"),
        keep=("content",),
    )


def labelled_vectors(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Feature vectors of accepted clips with their labels, undecodable clips kept with an error.

    Classification uses broadcast lookups and featurization is a narrow Python step,
    so labelling and featurizing the corpus is one stage with no shuffle.
    """
    clips = classified.where(F.col("reason").isNull())
    return ops.clip_vectors(
        clips, "features+errors", carry=("filename", "emotion", "speaker_id", "text_id", "take", *extra)
    )


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of accepted, decodable clips with stem and emotion label."""
    vectors = labelled_vectors(_classified(spark, folder))
    return vectors.where(F.col("error").isNull()).select(
        "path", "filename", "emotion", F.col("values").alias("features")
    )


def corpus_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus folder: accepted, rejected, undecodable and duplicate files, and seconds.

    The bytes are read once: the content digest is computed in the same projection that
    feeds the header parser, and everything after that works on one small row per file.
    """
    classified = _classified(spark, folder).select(
        "path",
        "reason",
        "content",
        F.when(F.octet_length("content") > 0, F.sha2(F.col("content"), 256)).alias("digest"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )
    files = cut_lineage(ops.audio_durations(classified, carry=("reason", "digest", "bytes")))
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("error").isNotNull(), F.lit("undecodable"))
        .otherwise(F.lit("accepted"))
    )
    first = files.where(F.col("digest").isNotNull()).groupBy("digest", "bytes").agg(
        F.min("path").alias("_first")
    )
    marked = files.join(first, ["digest", "bytes"], "left").select(
        "path",
        status.alias("status"),
        F.when(status == "accepted", F.col("n_samples") / F.col("sample_rate")).alias("seconds"),
        (F.col("_first").isNotNull() & (F.col("path") != F.col("_first"))).alias("_dup"),
    )
    return marked.groupBy(cn.folder(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count(F.when(F.col("status") == "accepted", 1)).cast("bigint").alias("accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).cast("bigint").alias("rejected"),
        F.count(F.when(F.col("status") == "undecodable", 1)).cast("bigint").alias("undecodable"),
        F.count(F.when(F.col("_dup"), 1)).cast("bigint").alias("duplicate_content"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
    )


def corpus_speaker_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted audio per speaker and sentence, to spot recordings missing from the corpus.

    One row per (speaker, sentence) with at least one accepted clip: decodable clips, their
    seconds, distinct emotions, undecodable clips, and how many sentences the speaker and
    how many speakers the sentence cover. Only WAV headers are parsed; the group-by
    combines map-side, so a speaker holding a large share of the clips costs one partial
    row per task, and the coverage windows run over at most speakers x sentences rows.
    """
    clips = _classified(spark, folder).where(F.col("reason").isNull())
    headers = ops.audio_durations(clips, carry=("speaker_id", "text_id", "emotion"))
    ok = F.col("error").isNull()
    pairs = headers.groupBy("speaker_id", "text_id").agg(
        F.count(F.when(ok, 1)).cast("bigint").alias("clips"),
        F.coalesce(F.sum(F.when(ok, F.col("n_samples") / F.col("sample_rate"))), F.lit(0.0)).alias(
            "seconds"
        ),
        F.count_distinct(F.when(ok, F.col("emotion"))).cast("bigint").alias("emotions"),
        F.count(F.when(~ok, 1)).cast("bigint").alias("undecodable"),
    )
    covered = (F.col("clips") > 0).cast("int")
    return pairs.select(
        "speaker_id",
        "text_id",
        "clips",
        "seconds",
        "emotions",
        "undecodable",
        F.sum(covered).over(Window.partitionBy("speaker_id")).cast("bigint").alias("speaker_sentences"),
        F.sum(covered).over(Window.partitionBy("text_id")).cast("bigint").alias("sentence_speakers"),
    )


def featurize(
    spark: SparkSession,
    listing: DataFrame,
    speakers: DataFrame,
    sentences: DataFrame,
    emotions: DataFrame,
    as_of: datetime.datetime | None,
) -> tuple[DataFrame, DataFrame]:
    """``(features, quarantine)`` of a corpus listing.

    ``features``: one row per accepted clip that decodes, with ``timestamp = as_of``
    (the file's ``modification_time`` when ``as_of`` is None);
    ``quarantine``: ``path, reason`` for every other file. The featurized rows are
    checkpointed once, so both outputs come from a single pass over the audio.
    """
    extra = ("modification_time",) if as_of is None else ()
    classified = cops.classify_files(listing, speakers, sentences, emotions, keep=("content", *extra))
    vectors = cut_lineage(labelled_vectors(classified, extra))
    stamp = F.col("modification_time") if as_of is None else ntz_literal(as_of)
    features = vectors.where(F.col("error").isNull()).select(
        "path",
        "filename",
        "emotion",
        "speaker_id",
        "text_id",
        "take",
        F.col("values").alias("features"),
        stamp.cast("timestamp_ntz").alias("timestamp"),
    )
    quarantine = classified.where(F.col("reason").isNotNull()).select("path", "reason").unionByName(
        vectors.where(F.col("error").isNotNull()).select(
            "path", F.concat(F.lit("undecodable: "), F.col("error")).alias("reason")
        )
    )
    return features, quarantine


def featurize_corpus(
    spark: SparkSession,
    folder: str,
    as_of: datetime.datetime = DEFAULT_AS_OF,
    asset: str = DEFAULT_ASSET,
) -> DataFrame:
    """Featurize the corpus, quarantine bad files, write the wide table and publish it.

    The wide table (``filename, feature0..feature179, emotion, timestamp`` plus path and
    codes) is published as the next version of ``asset`` in a snapshot store whose
    manifest continues the given ``asset_versions`` table.
    """
    features, quarantine = featurize(
        spark,
        read_table(spark, folder, "audio_files"),
        read_table(spark, folder, "speakers"),
        read_table(spark, folder, "sentences"),
        read_table(spark, folder, "emotion_codes"),
        as_of,
    )
    root = work_dir(spark, "snapshots")
    quarantine.write.mode("errorifexists").parquet(f"{root}/_quarantine/{asset}")
    wide = _wide_with_codes(features)
    snapshots.publish_snapshot(
        spark, wide, root, asset, "clip features", base_manifest=read_table(spark, folder, "asset_versions")
    )
    return features


def _wide_with_codes(features: DataFrame) -> DataFrame:
    """The stored wide layout with path and name codes as extra columns."""
    cols = [F.col("features").getItem(i).cast("float").alias(f"feature{i}") for i in range(180)]
    return features.select(
        "filename", *cols, "emotion", "timestamp", "path", "speaker_id", "text_id", "take"
    )
