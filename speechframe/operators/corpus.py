"""Corpus listing operators: clip names, code lookups, rejects, duplicates and counts.

A corpus listing has one row per stored file with at least ``path`` (and, where bytes
matter, ``content``). The code tables are small lookups (emotions, speakers, sentences)
that are broadcast after a size check, so labelling a corpus is a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions import clipnames as cn
from speechframe.operators.joins import bounded_broadcast, bounded_broadcasts

REJECT_REASONS = ("malformed", "speaker", "sentence", "emotion")


def wav_files(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Rows of the listing whose base name ends in '.wav' in any case."""
    return listing.where(cn.is_wav(F.col(path_col)))


def scan_audio_files(listing: DataFrame) -> DataFrame:
    """One row per WAV file: path, base name, byte length and modification time.

    Content is never touched, so a Parquet or binaryFile listing prunes the bytes.
    """
    path = F.col("path")
    return wav_files(listing).select(
        path,
        cn.base_name(path).alias("base_name"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modification_time"),
    )


def parse_clip_names(listing: DataFrame) -> DataFrame:
    """Split every WAV file name into speaker, sentence, emotion code and take by position."""
    path = F.col("path")
    stem = cn.stem(path)
    return wav_files(listing).select(
        path,
        cn.base_name(path).alias("base_name"),
        stem.alias("filename"),
        cn.speaker_code(stem).alias("speaker_id"),
        cn.sentence_code(stem).alias("text_id"),
        cn.emotion_code(stem).alias("emotion_code"),
        cn.take_code(stem).alias("take"),
    )


def lookup_emotion(parsed: DataFrame, emotions: DataFrame) -> DataFrame:
    """Attach the German label through the one-letter emotion code (exact match)."""
    codes = bounded_broadcast(emotions.select("emotion_code", "emotion"))
    return parsed.join(codes, "emotion_code", "left").select(
        "path", "filename", "emotion_code", "emotion"
    )


def lookup_speaker(parsed: DataFrame, speakers: DataFrame) -> DataFrame:
    """Attach gender and age through the two-digit speaker code (leading zeros matter)."""
    codes = bounded_broadcast(
        speakers.select("speaker_id", "gender", "age", F.lit(True).alias("_known"))
    )
    return parsed.join(codes, "speaker_id", "left").select(
        "path",
        "speaker_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        F.col("gender").cast("int").alias("gender"),
        F.col("age").cast("int").alias("age"),
    )


def lookup_sentence(parsed: DataFrame, sentences: DataFrame) -> DataFrame:
    """Attach sentence texts, exactly as stored, through the three-character code."""
    codes = bounded_broadcast(
        sentences.select("text_id", "text_de", "text_en", F.lit(True).alias("_known"))
    )
    return parsed.join(codes, "text_id", "left").select(
        "path",
        "text_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "text_de",
        "text_en",
    )


def classify_files(
    listing: DataFrame,
    speakers: DataFrame,
    sentences: DataFrame,
    emotions: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every file of the listing with its parsed codes, lookups and first reject reason.

    ``reason`` is null for a clip. Reasons in order: 'malformed' (not '.wav', or a stem
    that is not 7 characters), 'speaker', 'sentence', 'emotion'. Extra listing columns
    named in ``keep`` are carried through.
    """
    path = F.col("path")
    stem = cn.stem(path)
    files = listing.select(
        path,
        *[F.col(c) for c in keep],
        stem.alias("filename"),
        (cn.is_wav(path) & (F.length(stem) == cn.STEM_LENGTH)).alias("_well_formed"),
        cn.speaker_code(stem).alias("speaker_id"),
        cn.sentence_code(stem).alias("text_id"),
        cn.emotion_code(stem).alias("emotion_code"),
        cn.take_code(stem).alias("take"),
    )
    spk, sen, emo = bounded_broadcasts(
        [
            speakers.select("speaker_id", "gender", "age", F.lit(True).alias("_spk")),
            sentences.select("text_id", "text_de", "text_en", F.lit(True).alias("_sen")),
            emotions.select("emotion_code", "emotion", F.lit(True).alias("_emo")),
        ]
    )
    joined = (
        files.join(spk, "speaker_id", "left")
        .join(sen, "text_id", "left")
        .join(emo, "emotion_code", "left")
    )
    reason = (
        F.when(~F.col("_well_formed"), F.lit("malformed"))
        .when(F.col("_spk").isNull(), F.lit("speaker"))
        .when(F.col("_sen").isNull(), F.lit("sentence"))
        .when(F.col("_emo").isNull(), F.lit("emotion"))
    )
    return joined.withColumn("reason", reason).drop("_well_formed", "_spk", "_sen", "_emo")


def clip_metadata(classified: DataFrame) -> DataFrame:
    """Accepted clips with speaker, sentence and label columns."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("path").alias("filepath"),
        "filename",
        F.col("gender").cast("int").alias("gender"),
        F.col("age").cast("int").alias("age"),
        "text_de",
        "text_en",
        "emotion",
        F.col("take").alias("instance"),
    )


def reject_clip_names(classified: DataFrame) -> DataFrame:
    """Files that are not clips, with the first reason they fail."""
    return classified.where(F.col("reason").isNotNull()).select("path", "reason")


def content_digests(listing: DataFrame) -> DataFrame:
    """``path, length, digest`` for every non-empty file; digest is SHA-256 of the bytes.

    Grouping by digest and length instead of by the bytes themselves keeps shuffles at a
    few dozen bytes per file, whatever the size of the recordings.
    """
    return listing.where(F.octet_length("content") > 0).select(
        "path",
        F.octet_length("content").cast("bigint").alias("length"),
        F.sha2(F.col("content"), 256).alias("digest"),
    )


def duplicate_audio_content(listing: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: group representative and group size.

    Groups are formed by a partial aggregation (map-side combine), so a content shared by
    a large share of the corpus does not land in one task; the join back is a key join
    that AQE splits when one digest is hot.
    """
    digests = content_digests(listing)
    groups = (
        digests.groupBy("digest", "length")
        .agg(F.count(F.lit(1)).alias("n_in_group"), F.min("path").alias("group_path"))
        .where(F.col("n_in_group") >= 2)
    )
    return digests.join(groups, ["digest", "length"]).select(
        "path", "group_path", "n_in_group", "length"
    )


def later_copies(listing: DataFrame) -> DataFrame:
    """Paths of non-empty files whose bytes equal those of a file with a smaller path."""
    digests = content_digests(listing)
    first = digests.groupBy("digest", "length").agg(F.min("path").alias("_first"))
    return (
        digests.join(first, ["digest", "length"])
        .where(F.col("path") != F.col("_first"))
        .select("path")
    )


def speaker_class_distribution(classified: DataFrame) -> DataFrame:
    """Clips per speaker and emotion, with the emotion's share of the speaker's clips."""
    clips = classified.where(F.col("reason").isNull())
    counts = clips.groupBy("speaker_id", "emotion", "gender", "age").agg(
        F.count(F.lit(1)).alias("clips")
    )
    # One row per (speaker, emotion): the window runs over the aggregate, not over clips.
    per_speaker = Window.partitionBy("speaker_id")
    return counts.select(
        "speaker_id",
        "emotion",
        "clips",
        (F.col("clips") / F.sum("clips").over(per_speaker)).alias("share"),
        F.col("gender").cast("int").alias("gender"),
        F.col("age").cast("int").alias("age"),
    )


def class_distribution(table: DataFrame, label_col: str = "emotion") -> DataFrame:
    """Rows per label value (null is a value of its own) and each label's share of all rows."""
    counts = table.groupBy(F.col(label_col).alias("emotion")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # The aggregate has one row per distinct label, so a global window over it is small.
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("rows").over(everything)
    return counts.select(
        "emotion",
        "rows",
        (F.col("rows") / total).alias("share"),
        total.cast("bigint").alias("total"),
    )
