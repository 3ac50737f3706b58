"""NumPy signal kernels run inside Spark tasks, one clip at a time.

These are the per-clip helpers behind the audio operators: WAV parsing, the short-time
Fourier transform, mel and chroma filter banks, decibels, the DCT and the tuning
estimate. Spark partitions the clips; each task calls these on its own clips.

Definitions (sizes are parameters):

* STFT: periodic Hann window ``0.5 - 0.5 cos(2 pi i / n_fft)``, ``n_fft / 2`` zeros padded
  on both sides, ``1 + floor(n / hop)`` frames, magnitudes of bins ``0..n_fft/2``.
* Mel: Slaney scale (``3f / 200`` below 1 kHz, ``15 + 27 ln(f / 1000) / ln 6.4`` above),
  ``n_mels + 2`` edges from 0 to ``sr / 2``, triangles scaled by ``2 / (f[m+2] - f[m])``,
  applied to the squared magnitude.
* MFCC: ``10 log10(max(mel, 1e-10))`` floored at the clip's maximum minus 80 dB, then an
  orthonormal DCT-II over the bands.
* Chroma: pitch-class weights over the magnitude spectrum with an estimated tuning,
  each frame divided by its maximum.
"""

from __future__ import annotations

import functools
import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

PCM16_SCALE = 32768.0
# A header of this format names the encoding by a longer identifier, this one for plain PCM.
EXTENSIBLE = 0xFFFE
PCM_SUBFORMAT = bytes.fromhex("0100000000001000800000aa00389b71")
# Chroma filter constants: octave centre and width of the Gaussian octave weighting.
CHROMA_CENTER_OCTAVE = 5.0
CHROMA_OCTAVE_WIDTH = 2.0
# Origin of the chroma pitch scale: A0 = 440 / 16 Hz.
A0_HZ = 27.5
# Peak picking for the tuning estimate.
TUNING_FMIN = 150.0
TUNING_FMAX = 4000.0
TUNING_PEAK_THRESHOLD = 0.1
TUNING_RESOLUTION = 0.01
# Frames whose spectra are held in memory at a time, about 10 MB at the usual sizes.
FRAMES_AT_ONCE = 256
DB_FLOOR_POWER = 1e-10
DB_RANGE = 80.0


class WavError(ValueError):
    """A file that is not 16-bit PCM RIFF/WAVE, or whose header is cut off."""


@dataclass(frozen=True)
class Recording:
    """A WAV file whose samples are decoded when a slice of them is read.

    Samples are PCM values divided by 32768 and averaged over channels.
    """

    sample_rate: int
    pcm: np.ndarray

    @property
    def channels(self) -> int:
        return self.pcm.shape[1]

    def __len__(self) -> int:
        return len(self.pcm)

    def __getitem__(self, part: slice) -> np.ndarray:
        return (self.pcm[part].astype(np.float64).mean(axis=1) / PCM16_SCALE).astype(np.float32)


def parse_wav(data: bytes) -> tuple[int, int, np.ndarray]:
    """``(sample_rate, channels, mono float32 samples)`` of a 16-bit PCM WAV file."""
    recording = open_wav(data)
    return recording.sample_rate, recording.channels, recording[:]


def open_wav(data: bytes) -> Recording:
    """The recording in a 16-bit PCM WAV file.

    Only whole frames inside the data chunk (at most its declared size) are used.
    """
    if data is None or len(data) < 12:
        raise WavError("file too short for a RIFF header")
    if data[0:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise WavError("not a RIFF/WAVE file")
    pos = 12
    fmt = None
    while pos + 8 <= len(data):
        chunk_id = data[pos : pos + 4]
        (size,) = struct.unpack_from("<I", data, pos + 4)
        body = pos + 8
        if chunk_id == b"fmt ":
            if body + 16 > len(data):
                raise WavError("cut-off fmt chunk")
            audio_format, channels, rate, _brate, _align, bits = struct.unpack_from("<HHIIHH", data, body)
            if audio_format == EXTENSIBLE and data[body + 24 : body + 40] == PCM_SUBFORMAT:
                audio_format = 1
            fmt = (audio_format, channels, rate, bits)
        elif chunk_id == b"data":
            if fmt is None:
                raise WavError("data chunk before fmt chunk")
            audio_format, channels, rate, bits = fmt
            if audio_format != 1 or bits != 16:
                raise WavError(f"unsupported encoding (format {audio_format}, {bits} bits)")
            if channels < 1 or rate < 1:
                raise WavError("invalid channel count or sample rate")
            available = min(size, len(data) - body)
            frame_bytes = 2 * channels
            n_frames = available // frame_bytes
            pcm = np.frombuffer(data, dtype="<i2", count=n_frames * channels, offset=body)
            return Recording(int(rate), pcm.reshape(n_frames, channels))
        pos = body + size + (size & 1)
    if fmt is None:
        raise WavError("no fmt chunk")
    raise WavError("no data chunk")


def hann(n_fft: int) -> np.ndarray:
    i = np.arange(n_fft, dtype=np.float64)
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * i / n_fft)


class Spectra:
    """The magnitudes of a clip's frames, in blocks of at most ``block`` frames.

    ``samples`` is an array or a :class:`Recording`. Only one block is held at a time, and each
    iteration computes the blocks anew, so memory doesn't grow with the length of a clip. Clips
    of a single block keep it.
    """

    def __init__(
        self,
        samples: np.ndarray | Recording,
        sample_rate: int,
        n_fft: int = 2048,
        hop: int = 512,
        block: int = FRAMES_AT_ONCE,
    ):
        self.samples, self.sample_rate, self.n_fft, self.hop, self.block = samples, sample_rate, n_fft, hop, block
        self.n_frames = 1 + len(samples) // hop
        self._only = [self._block(0)] if self.n_frames <= self.block else None

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(self._only or map(self._block, range(0, self.n_frames, self.block)))

    def _block(self, first: int) -> np.ndarray:
        """Magnitudes of the zero-padded, Hann-windowed frames from ``first`` on."""
        last = min(first + self.block, self.n_frames) - 1
        start, stop = first * self.hop - self.n_fft // 2, last * self.hop + self.n_fft - self.n_fft // 2
        part = np.asarray(self.samples[max(start, 0) : stop], dtype=np.float64)
        before = max(-start, 0)
        padded = np.pad(part, (before, stop - start - before - len(part)))
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.n_fft)[:: self.hop]
        return np.abs(np.fft.rfft(windows * hann(self.n_fft), axis=1))


def stft_magnitude(samples: np.ndarray, n_fft: int = 2048, hop: int = 512) -> np.ndarray:
    """``(frames, n_fft // 2 + 1)`` magnitudes of all frames of a short clip."""
    return np.concatenate(list(Spectra(samples, 0, n_fft, hop)))


def mean_of_frames(parts: Iterable[np.ndarray]) -> np.ndarray:
    """The mean row of blocks of rows."""
    total, n = 0.0, 0
    for part in parts:
        total, n = total + part.sum(axis=0), n + len(part)
    return total / n


def hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    linear = 3.0 * f / 200.0
    log = 15.0 + 27.0 * np.log(np.maximum(f, 1e-12) / 1000.0) / np.log(6.4)
    return np.where(f >= 1000.0, log, linear)


def mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    linear = 200.0 * m / 3.0
    log = 1000.0 * np.exp(np.log(6.4) * (m - 15.0) / 27.0)
    return np.where(m >= 15.0, log, linear)


@functools.lru_cache(maxsize=64)
def mel_filters(sample_rate: int, n_fft: int, n_mels: int) -> np.ndarray:
    """``(n_mels, n_fft // 2 + 1)`` Slaney-normalized triangular filters."""
    edges = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(sample_rate / 2.0), n_mels + 2))
    bins = np.arange(n_fft // 2 + 1) * sample_rate / n_fft
    lo, mid, hi = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    rising = (bins[None, :] - lo) / (mid - lo)
    falling = (hi - bins[None, :]) / (hi - mid)
    tri = np.maximum(0.0, np.minimum(rising, falling))
    return tri * (2.0 / (edges[2:] - edges[:-2]))[:, None]


def mel_power(magnitudes: np.ndarray, sample_rate: int, n_fft: int, n_mels: int) -> np.ndarray:
    """``(frames, n_mels)`` mel band power per frame."""
    return (magnitudes**2) @ mel_filters(sample_rate, n_fft, n_mels).T


@functools.lru_cache(maxsize=16)
def dct_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Rows 0..n_out-1 of the orthonormal DCT-II matrix of size n_in."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2.0 * n_in)) * np.sqrt(2.0 / n_in)
    m[0, :] *= 1.0 / np.sqrt(2.0)
    return m


def decibels(mel: np.ndarray) -> np.ndarray:
    return 10.0 * np.log10(np.maximum(mel, DB_FLOOR_POWER))


def loudest_band(spectra: Spectra, n_mels: int) -> float:
    """The largest decibel value of any mel band in the clip."""
    return max(decibels(mel_power(m, spectra.sample_rate, spectra.n_fft, n_mels)).max() for m in spectra)


def mfcc_frames(mel: np.ndarray, n_mfcc: int, loudest: float) -> np.ndarray:
    """``(frames, n_mfcc)``: decibels floored at the clip's maximum minus 80, then the DCT."""
    return np.maximum(decibels(mel), loudest - DB_RANGE) @ dct_matrix(mel.shape[1], n_mfcc).T


def spectral_peaks(magnitudes: np.ndarray, hz_per_bin: float) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies and heights of the clear peaks of all frames between 150 and 4000 Hz.

    A peak stands above its neighbours and above a tenth of its frame's maximum. A parabola
    through the three bins around it gives the place and height of its top.
    """
    first = max(1, math.ceil(TUNING_FMIN / hz_per_bin))
    last = min(magnitudes.shape[1] - 1, math.ceil(TUNING_FMAX / hz_per_bin))
    if first >= last:
        return np.empty(0), np.empty(0)
    below, here, above = (magnitudes[:, first + i : last + i] for i in (-1, 0, 1))
    clear = here > TUNING_PEAK_THRESHOLD * magnitudes.max(axis=1)[:, None]
    frame, place = np.nonzero(clear & (here > below) & (here >= above))
    left, top, right = (part[frame, place] for part in (below, here, above))
    aside = (right - left) / (2 * (2 * top - left - right))
    return (first + place + aside) * hz_per_bin, top + (right - left) * aside / 4


def estimate_tuning(spectra: Iterable[np.ndarray], sample_rate: int, n_fft: int) -> float:
    """How far the clip is tuned from A440, in semitones from -0.5 in steps of 0.01.

    The louder half of the spectral peaks vote with their distance to the nearest semitone;
    without peaks the answer is 0. The blocks are read twice: peaks counted by rough height show
    near which height the halves part, and only peaks of about that height are then compared.
    """
    steps = round(1 / TUNING_RESOLUTION)
    counts = np.zeros(1 << 15, dtype=np.int64)
    for magnitudes in spectra:
        _, height = spectral_peaks(magnitudes, sample_rate / n_fft)
        counts += np.bincount(_rough_height(height), minlength=counts.size)
    middle = int(counts.sum()) // 2
    if not counts.any():
        return 0.0
    parting = int(np.searchsorted(counts.cumsum(), middle, side="right"))
    votes, near = np.zeros(steps, dtype=np.int64), []
    for magnitudes in spectra:
        pitch, height = spectral_peaks(magnitudes, sample_rate / n_fft)
        vote = np.floor((12 * np.log2(pitch / A0_HZ) + 0.5) % 1.0 * steps).astype(int)
        rough = _rough_height(height)
        votes += np.bincount(vote[rough > parting], minlength=steps)
        near.append((height[rough == parting], vote[rough == parting]))
    height, vote = (np.concatenate(parts) for parts in zip(*near))
    rank = middle - int(counts[:parting].sum())
    votes += np.bincount(vote[height >= np.partition(height, rank)[rank]], minlength=steps)
    return int(votes.argmax()) / steps - 0.5


def _rough_height(height: np.ndarray) -> np.ndarray:
    """Positive numbers to about 6 %, as small integers in the same order."""
    return (np.ascontiguousarray(height).view(np.uint64) >> np.uint64(48)).astype(np.int64)


@functools.lru_cache(maxsize=512)
def chroma_filters(sample_rate: int, n_fft: int, tuning: float) -> np.ndarray:
    """``(12, n_fft // 2 + 1)`` weights of each frequency for the pitch classes C to B.

    A bin counts for the classes near its pitch, by a bell curve as wide as the bin or a
    semitone, and most in the octaves around the fifth above A0. Bin 0 has no pitch; it is
    placed one and a half octaves below bin 1.
    """
    bins = np.arange(1, n_fft // 2 + 1)
    semitones = 12 * np.log2(bins * sample_rate / n_fft / A0_HZ) - tuning
    semitones = np.insert(semitones, 0, semitones[0] - 18)
    width = np.insert(np.maximum(12 * np.log2(1 + 1 / bins), 1), 0, 18)
    # Pitches count from A, and C is three semitones above it.
    classes = np.arange(3, 15)[:, None]
    nearness = np.exp(-2 * (((semitones - classes + 6) % 12 - 6) / width) ** 2)
    octave = (semitones / 12 - CHROMA_CENTER_OCTAVE) / CHROMA_OCTAVE_WIDTH
    return nearness / np.linalg.norm(nearness, axis=0) * np.exp(-(octave**2) / 2)


def chroma_frames(magnitudes: np.ndarray, sample_rate: int, n_fft: int, tuning: float) -> np.ndarray:
    """``(frames, 12)`` chroma per frame, each frame divided by its maximum (silence stays 0)."""
    raw = magnitudes @ chroma_filters(sample_rate, n_fft, round(float(tuning), 6)).T
    peak = np.abs(raw).max(axis=1, keepdims=True)
    tiny = np.finfo(np.float64).tiny
    return raw / np.where(peak < tiny, 1.0, peak)


def clip_features(spectra: Spectra, n_mels: int = 128, n_mfcc: int = 40) -> np.ndarray:
    """Chroma (12), mel power (n_mels) and MFCC (n_mfcc) means of a clip."""
    rate, n_fft = spectra.sample_rate, spectra.n_fft
    tuning, loudest = estimate_tuning(spectra, rate, n_fft), loudest_band(spectra, n_mels)

    def frames(magnitudes: np.ndarray) -> np.ndarray:
        mel = mel_power(magnitudes, rate, n_fft, n_mels)
        return np.hstack([chroma_frames(magnitudes, rate, n_fft, tuning), mel, mfcc_frames(mel, n_mfcc, loudest)])

    return mean_of_frames(map(frames, spectra))
