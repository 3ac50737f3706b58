"""Corpus jobs: listing, labelling and counting the audio corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.operators import corpus as ops
from speechframe.sources.tables import read_table


def _classified(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ops.classify_files(
        read_table(spark, folder, "audio_files"),
        read_table(spark, folder, "speakers"),
        read_table(spark, folder, "sentences"),
        read_table(spark, folder, "emotion_codes"),
        keep=keep,
    )


def scan_audio_files(spark: SparkSession, folder: str) -> DataFrame:
    """WAV files of the listing with name, size and modification time."""
    return ops.scan_audio_files(read_table(spark, folder, "audio_files"))


def parse_clip_names(spark: SparkSession, folder: str) -> DataFrame:
    """Positional parts of every WAV file name."""
    return ops.parse_clip_names(read_table(spark, folder, "audio_files"))


def lookup_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """German emotion label of every parsed file name."""
    return ops.lookup_emotion(
        parse_clip_names(spark, folder), read_table(spark, folder, "emotion_codes")
    )


def lookup_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Speaker gender and age of every parsed file name."""
    return ops.lookup_speaker(parse_clip_names(spark, folder), read_table(spark, folder, "speakers"))


def lookup_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """Sentence texts of every parsed file name."""
    return ops.lookup_sentence(
        parse_clip_names(spark, folder), read_table(spark, folder, "sentences")
    )


def clip_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata of accepted clips."""
    return ops.clip_metadata(_classified(spark, folder))


def reject_clip_names(spark: SparkSession, folder: str) -> DataFrame:
    """Files that are not valid clips, with the first failing reason."""
    return ops.reject_clip_names(_classified(spark, folder))


def duplicate_audio_content(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose bytes equal another file's."""
    return ops.duplicate_audio_content(read_table(spark, folder, "audio_files"))


def speaker_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clips per speaker and emotion with shares."""
    return ops.speaker_class_distribution(_classified(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per emotion label of the feature table."""
    return ops.class_distribution(read_table(spark, folder, "clip_features"))
