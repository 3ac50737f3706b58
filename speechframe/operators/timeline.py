"""Emotions in the course of long recordings, which may be stored as several files.

A recording is cut into windows that are featurized one by one, so neither a recording nor a
folder is ever held by one task: files are placed by running sums of their lengths, pieces of a
window meet in a group of at most two windows' samples, and runs are numbered by running sums.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from speechframe.functions import clipnames as cn
from speechframe.functions import dsp
from speechframe.operators.audio import audio_durations
from speechframe.operators.joins import bounded_broadcast
from speechframe.operators.ranking import running_aggregates
from speechframe.session import cut_lineage, ship_package

PIECES = pa.schema(
    [
        ("folder", pa.string()),
        ("sample_rate", pa.int32()),
        ("window", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("samples", pa.list_(pa.float32())),
    ]
)
PIECES_PER_BATCH = 64


def place_files(files: DataFrame) -> DataFrame:
    """``path, recording, start, total`` of each file with samples.

    A ``recording`` is a folder and sample rate; its files follow each other in order of path.
    ``start`` counts the samples before the file and ``total`` those of the whole recording.
    """
    folder = cn.folder(F.col("path"))
    lengths = audio_durations(files).where("n_samples > 0")
    lengths = lengths.select("path", F.struct(folder.alias("folder"), "sample_rate").alias("recording"), "n_samples")
    placed = cut_lineage(running_aggregates(lengths, "recording", ["path"], ["n_samples"]))
    totals = placed.groupBy("recording").agg(F.sum("n_samples").alias("total"))
    return placed.join(bounded_broadcast(totals), "recording").select(
        "path", "recording", (F.col("run_sum_n_samples") - F.col("n_samples")).alias("start"), "total"
    )


def _pieces(folder: str, content: bytes, start: int, total: int, seconds: float) -> Iterator[dict]:
    """The parts of a file that lie in different windows of its recording."""
    recording = dsp.open_wav(content)
    size = max(1, round(seconds * recording.sample_rate))
    # What is left after the last whole window belongs to that window.
    last = max(total // size, 1) - 1
    stop = start + len(recording)
    for window in range(min(start // size, last), min((stop - 1) // size, last) + 1):
        first = max(start, window * size)
        end = stop if window == last else min(stop, (window + 1) * size)
        samples = recording[first - start : end - start]
        yield dict(zip(PIECES.names, (folder, recording.sample_rate, window, first, end, samples)))


def _piece_batches(batches: Iterator[pa.RecordBatch], seconds: float) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("folder", "content", "start", "total"))))
    pieces = itertools.chain.from_iterable(_pieces(*row, seconds) for row in rows)
    for some in itertools.batched(pieces, PIECES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(some), schema=PIECES)


@F.pandas_udf(ArrayType(FloatType()))
def _features(samples: pd.Series, rates: pd.Series) -> pd.Series:
    return pd.Series([dsp.clip_features(dsp.Spectra(x, rate)).astype("float32") for x, rate in zip(samples, rates)])


def recording_windows(files: DataFrame, seconds: float = 1.0) -> DataFrame:
    """``recording, window, start, end, features`` of every window of every recording.

    ``start`` and ``end`` are in samples. A remainder shorter than a window joins the last one, or
    is the only one. Files that can't be decoded or hold no samples take no part.
    """
    ship_package(files.sparkSession)
    placed = cut_lineage(place_files(files)).select("path", "recording.folder", "start", "total")
    pieces = (
        files.select("path", "content")
        .join(bounded_broadcast(placed), "path")
        .mapInArrow(
            functools.partial(_piece_batches, seconds=seconds),
            "folder string, sample_rate int, window bigint, start bigint, end bigint, samples array<float>",
        )
    )
    windows = (
        pieces.groupBy(F.struct("folder", "sample_rate").alias("recording"), "window")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_list(F.struct("start", "samples"))).alias("pieces"),
        )
    )
    samples = F.flatten(F.col("pieces.samples"))
    return windows.select("recording", "window", "start", "end", _features(samples, F.col("recording.sample_rate")).alias("features"))


def emotion_runs(windows: DataFrame) -> DataFrame:
    """The longest runs of neighbouring windows with the same ``emotion``, in seconds."""
    windows = cut_lineage(windows)
    before = windows.select("recording", (F.col("window") + 1).alias("window"), F.col("emotion").alias("before"))
    changes = windows.join(before, ["recording", "window"], "left").withColumn(
        "change", (~F.col("emotion").eqNullSafe(F.col("before"))).cast("int")
    )
    runs = running_aggregates(changes, "recording", ["window"], ["change"]).groupBy("recording", "run_sum_change", "emotion")
    rate = F.col("recording.sample_rate")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("windows")).select(
        "recording.folder",
        "recording.sample_rate",
        (F.col("start") / rate).alias("start_seconds"),
        (F.col("end") / rate).alias("end_seconds"),
        "windows",
        "emotion",
    )
