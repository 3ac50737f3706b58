"""Audio operators: decoding and spectral features as Arrow-batched Spark tasks.

Each operator takes a listing with ``path`` and ``content`` (bytes) and runs a NumPy
kernel per clip inside ``mapInArrow``: the clip is the unit of work because the decibel
floor and the tuning estimate need the whole clip. There is no shuffle; the work spreads
with the partitions of the listing. Select the listing's rows (e.g. WAV files only)
before calling, since filters cannot be pushed through the Python step.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.functions import clipnames as cn
from speechframe.functions import dsp
from speechframe.session import ship_package

N_FFT = 2048
HOP = 512
N_MELS = 128
N_MFCC = 40

DECODED_SCHEMA = (
    "path string, sample_rate int, channels int, n_samples int, samples array<float>, error string"
)


def _list_array(values: list, value_type: pa.DataType) -> pa.Array:
    """A list array from per-row NumPy vectors (None for a null row)."""
    offsets = [0]
    chunks = []
    mask = []
    for v in values:
        if v is None:
            mask.append(True)
            offsets.append(offsets[-1])
        else:
            mask.append(False)
            chunks.append(np.asarray(v))
            offsets.append(offsets[-1] + len(v))
    flat = np.concatenate(chunks) if chunks else np.array([], dtype=value_type.to_pandas_dtype())
    return pa.ListArray.from_arrays(
        pa.array(offsets, type=pa.int32()),
        pa.array(flat, type=value_type),
        mask=pa.array(mask, type=pa.bool_()),
    )


def _open(content: bytes) -> tuple[dsp.Recording | None, str | None]:
    """The recording in a file, or what is wrong with it."""
    try:
        return dsp.open_wav(content), None
    except dsp.WavError as exc:
        return None, str(exc)


def _decode_batches(batches):
    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content").to_pylist()
        rates, chans, counts, samples, errors = [], [], [], [], []
        for content in contents:
            recording, error = _open(content)
            rates.append(None if recording is None else recording.sample_rate)
            chans.append(None if recording is None else recording.channels)
            counts.append(None if recording is None else len(recording))
            samples.append(None if recording is None else recording[:])
            errors.append(error)
        yield pa.RecordBatch.from_arrays(
            [
                paths,
                pa.array(rates, type=pa.int32()),
                pa.array(chans, type=pa.int32()),
                pa.array(counts, type=pa.int32()),
                _list_array(samples, pa.float32()),
                pa.array(errors, type=pa.string()),
            ],
            names=["path", "sample_rate", "channels", "n_samples", "samples", "error"],
        )


def decode_audio(files: DataFrame) -> DataFrame:
    """One row per file: sample rate, channels, sample count, mono samples, or an error."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def _header_batches(batches, carry: tuple = ()):
    for batch in batches:
        rates, counts, errors = [], [], []
        for content in batch.column("content").to_pylist():
            recording, error = _open(content)
            rates.append(None if recording is None else recording.sample_rate)
            counts.append(None if recording is None else len(recording))
            errors.append(error)
        yield pa.RecordBatch.from_arrays(
            [batch.column("path")]
            + [batch.column(c) for c in carry]
            + [
                pa.array(rates, type=pa.int32()),
                pa.array(counts, type=pa.int32()),
                pa.array(errors, type=pa.string()),
            ],
            names=["path", *carry, "sample_rate", "n_samples", "error"],
        )


def audio_durations(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``path, <carry...>, sample_rate, n_samples, error`` without shipping samples back."""
    ship_package(files.sparkSession)
    fields = files.select(*carry).schema.fields if carry else []
    carry_ddl = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in fields)
    fn = functools.partial(_header_batches, carry=tuple(carry))
    return files.select("path", "content", *carry).mapInArrow(
        fn, f"path string{carry_ddl}, sample_rate int, n_samples int, error string"
    )


FRAME_ROWS_PER_BATCH = 512


def _frame_batches(batches, n_fft: int, hop: int):
    """Frame rows, flushed every few hundred rows so output batches stay small."""
    out_paths, out_frames, out_mags = [], [], []

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(out_paths, type=pa.string()),
                pa.array(out_frames, type=pa.int32()),
                _list_array(out_mags, pa.float64()),
            ],
            names=["path", "frame", "magnitudes"],
        )
        out_paths.clear()
        out_frames.clear()
        out_mags.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        for path, content in zip(paths, batch.column("content").to_pylist()):
            recording, error = _open(content)
            if error is not None:
                continue
            spectra = dsp.Spectra(recording, recording.sample_rate, n_fft, hop)
            for t, magnitudes in enumerate(itertools.chain.from_iterable(spectra)):
                out_paths.append(path)
                out_frames.append(t)
                out_mags.append(magnitudes)
                if len(out_paths) >= FRAME_ROWS_PER_BATCH:
                    yield flush()
    if out_paths:
        yield flush()


def stft_frames(files: DataFrame, n_fft: int = N_FFT, hop: int = HOP) -> DataFrame:
    """One row per decoded clip and frame: the magnitude spectrum of that frame."""
    ship_package(files.sparkSession)
    fn = functools.partial(_frame_batches, n_fft=n_fft, hop=hop)
    return files.select("path", "content").mapInArrow(
        fn, "path string, frame int, magnitudes array<double>"
    )


def _vector_batches(batches, kind: str, n_fft: int, hop: int, n_mels: int, n_mfcc: int, carry: tuple):
    """Per decoded clip one vector of the requested kind; undecodable clips are skipped
    unless ``kind`` ends in '+errors', in which case they come with their error."""
    keep_errors = kind.endswith("+errors")
    base = kind.split("+")[0]
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        keep_idx, vectors, errors, extra = [], [], [], []
        for i, content in enumerate(contents):
            recording, error = _open(content)
            if error is not None:
                if keep_errors:
                    keep_idx.append(i)
                    vectors.append(None)
                    errors.append(error)
                    extra.append(None)
                continue
            rate = recording.sample_rate
            spectra = dsp.Spectra(recording, rate, n_fft, hop)
            value = tuning = None
            if base in ("tuning", "chroma"):
                tuning = dsp.estimate_tuning(spectra, rate, n_fft)
            if base == "chroma":
                value = dsp.mean_of_frames(dsp.chroma_frames(m, rate, n_fft, tuning) for m in spectra)
            elif base == "mel":
                value = dsp.mean_of_frames(dsp.mel_power(m, rate, n_fft, n_mels) for m in spectra)
            elif base == "mfcc":
                loudest = dsp.loudest_band(spectra, n_mels)
                value = dsp.mean_of_frames(
                    dsp.mfcc_frames(dsp.mel_power(m, rate, n_fft, n_mels), n_mfcc, loudest) for m in spectra
                )
            elif base == "features":
                value = dsp.clip_features(spectra, n_mels, n_mfcc).astype(np.float32)
            elif base != "tuning":
                raise ValueError(f"unknown kind {base!r}")
            extra.append(tuning)
            keep_idx.append(i)
            vectors.append(value)
            errors.append(None)
        vtype = pa.float32() if base == "features" else pa.float64()
        arrays = [pa.array([paths[i] for i in keep_idx], type=pa.string())]
        names = ["path"]
        for c in carry:
            col = batch.column(c)
            arrays.append(col.take(pa.array(keep_idx, type=pa.int64())))
            names.append(c)
        arrays.append(_list_array(vectors, vtype))
        names.append("values")
        arrays.append(pa.array(extra, type=pa.float64()))
        names.append("tuning")
        arrays.append(pa.array(errors, type=pa.string()))
        names.append("error")
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def clip_vectors(
    files: DataFrame,
    kind: str,
    carry: tuple[str, ...] = (),
    n_fft: int = N_FFT,
    hop: int = HOP,
    n_mels: int = N_MELS,
    n_mfcc: int = N_MFCC,
) -> DataFrame:
    """``path, <carry...>, values, tuning, error`` per clip for one feature kind.

    ``kind`` is 'chroma', 'mel', 'mfcc', 'tuning' or 'features' (all 180 values), with
    '+errors' to keep undecodable files as rows with an error.
    """
    ship_package(files.sparkSession)
    schema = files.select(*carry).schema if carry else None
    carry_ddl = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in (schema.fields if schema else []))
    vtype = "float" if kind.startswith("features") else "double"
    fn = functools.partial(
        _vector_batches, kind=kind, n_fft=n_fft, hop=hop, n_mels=n_mels, n_mfcc=n_mfcc, carry=tuple(carry)
    )
    return files.select("path", "content", *carry).mapInArrow(
        fn, f"path string{carry_ddl}, values array<{vtype}>, tuning double, error string"
    )


def wav_listing(listing: DataFrame) -> DataFrame:
    return listing.where(cn.is_wav(F.col("path")))


def chroma_features(files: DataFrame, **sizes) -> DataFrame:
    return clip_vectors(files, "chroma", **sizes).select("path", F.col("values").alias("chroma"))


def mel_features(files: DataFrame, **sizes) -> DataFrame:
    return clip_vectors(files, "mel", **sizes).select("path", F.col("values").alias("mel"))


def mfcc_features(files: DataFrame, **sizes) -> DataFrame:
    return clip_vectors(files, "mfcc", **sizes).select("path", F.col("values").alias("mfcc"))


def estimate_tuning(files: DataFrame, **sizes) -> DataFrame:
    return clip_vectors(files, "tuning", **sizes).select("path", "tuning")


def clip_feature_vectors(files: DataFrame, **sizes) -> DataFrame:
    """180 values per decoded clip (chroma, mel, MFCC) from one decode and one STFT."""
    return clip_vectors(files, "features", **sizes).select(
        "path", cn.stem(F.col("path")).alias("filename"), F.col("values").alias("features")
    )


def mean_pool_frames(frames: DataFrame) -> DataFrame:
    """Element-wise mean of each clip's frame vectors, independent of frame row order.

    Exploding by bin and averaging per (path, bin) is a partial aggregation, so a very
    long clip is reduced map-side; only one value per bin is gathered per clip.
    """
    per_bin = frames.select("path", F.posexplode("magnitudes").alias("bin", "m")).groupBy(
        "path", "bin"
    ).agg(F.avg("m").alias("m"), F.count(F.lit(1)).alias("n"))
    per_clip = per_bin.groupBy("path").agg(
        F.max("n").cast("int").alias("n_frames"),
        F.sort_array(F.collect_list(F.struct("bin", "m"))).alias("bins"),
    )
    return per_clip.select("path", "n_frames", F.transform("bins", lambda b: b["m"]).alias("mean_magnitudes"))
