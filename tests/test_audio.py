import struct
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechframe.functions import dsp
from speechframe.operators import audio
from speechframe.plans import audio as audio_jobs


def wav_bytes(samples, rate=16000, channels=1):
    """A 16-bit PCM WAV file; samples are int16 values, interleaved when stereo."""
    pcm = np.asarray(samples, dtype="<i2").tobytes()
    fmt = struct.pack("<HHIIHH", 1, channels, rate, rate * 2 * channels, 2 * channels, 16)
    body = b"WAVE" + b"fmt " + struct.pack("<I", 16) + fmt + b"data" + struct.pack("<I", len(pcm)) + pcm
    return b"RIFF" + struct.pack("<I", len(body)) + body


def sine(freq, n=16000, rate=16000, amp=0.5):
    t = np.arange(n) / rate
    return np.round(amp * 32767 * np.sin(2 * np.pi * freq * t)).astype(np.int16)


def listing(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


def test_decode_known_values_and_errors(spark):
    good = wav_bytes([-32768, 0, 16384])
    stereo = wav_bytes([1000, 3000, -2000, 0], channels=2)
    df = listing(
        spark,
        [("/a/x.wav", good), ("/a/cut.wav", good[:20]), ("/a/empty.wav", b""), ("/a/st.wav", stereo)],
    )
    rows = {r.path: r for r in audio.decode_audio(df).collect()}
    assert rows["/a/x.wav"].samples == [-1.0, 0.0, 0.5]
    assert rows["/a/x.wav"].sample_rate == 16000 and rows["/a/x.wav"].error is None
    assert rows["/a/cut.wav"].error and rows["/a/cut.wav"].samples is None
    assert rows["/a/empty.wav"].error and rows["/a/empty.wav"].n_samples is None
    assert rows["/a/st.wav"].channels == 2
    assert rows["/a/st.wav"].samples == pytest.approx([2000 / 32768, -1000 / 32768])


def test_stft_frame_count_and_brute_force_dft(spark):
    df = listing(spark, [("/a/s.wav", wav_bytes(sine(440)))])
    frames = audio.stft_frames(df).collect()
    assert len(frames) == 32 and all(len(r.magnitudes) == 1025 for r in frames)
    x = np.arange(64, dtype=np.float64) / 64.0 - 0.3
    small = dsp.stft_magnitude(x, n_fft=16, hop=4)
    assert small.shape == (17, 9)
    padded = np.concatenate([np.zeros(8), x, np.zeros(8)])
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(16) / 16)
    for t in range(17):
        seg = padded[t * 4 : t * 4 + 16] * window
        for b in range(9):
            re = sum(seg[i] * np.cos(2 * np.pi * b * i / 16) for i in range(16))
            im = -sum(seg[i] * np.sin(2 * np.pi * b * i / 16) for i in range(16))
            assert small[t, b] == pytest.approx(np.hypot(re, im), abs=1e-9)


def test_mel_and_mfcc_laws(spark):
    quiet = wav_bytes(np.zeros(8000, dtype=np.int16))
    base = sine(300, 8000, amp=0.25)
    one = wav_bytes(base)
    two = wav_bytes(base * 2)
    df = listing(spark, [("/a/quiet.wav", quiet), ("/a/one.wav", one), ("/a/two.wav", two)])
    mel = {r.path: np.array(r.mel) for r in audio.mel_features(df).collect()}
    assert np.all(mel["/a/quiet.wav"] == 0)
    assert np.all(mel["/a/one.wav"] >= 0)
    assert mel["/a/two.wav"] == pytest.approx(4 * mel["/a/one.wav"], rel=1e-9, abs=1e-15)
    mfcc = {r.path: r.mfcc for r in audio.mfcc_features(df).collect()}
    assert mfcc["/a/quiet.wav"][0] == pytest.approx(-100 * np.sqrt(128))
    assert mfcc["/a/quiet.wav"][1:] == pytest.approx([0.0] * 39, abs=1e-9)


def test_chroma_of_a440_peaks_at_a(spark):
    df = listing(spark, [("/a/a440.wav", wav_bytes(sine(440)))])
    row = audio.chroma_features(df).first()
    assert int(np.argmax(row.chroma)) == 9
    assert all(0.0 <= v <= 1.0 for v in row.chroma)


def test_fused_vector_equals_separate_features(spark):
    df = listing(spark, [("/a/03a01Wa.wav", wav_bytes(sine(220, 12000)))])
    vec = np.array(audio.clip_feature_vectors(df).first().features, dtype=np.float64)
    mel = np.array(audio.mel_features(df).first().mel)
    mfcc = np.array(audio.mfcc_features(df).first().mfcc)
    chroma = np.array(audio.chroma_features(df).first().chroma)
    assert vec.shape == (180,)
    assert vec[:12] == pytest.approx(chroma, rel=1e-4, abs=1e-6)
    assert vec[12:140] == pytest.approx(mel, rel=1e-4, abs=1e-6)
    assert vec[140:] == pytest.approx(mfcc, rel=1e-4, abs=1e-4)


def test_mean_pool_matches_numpy(spark):
    df = listing(spark, [("/a/s.wav", wav_bytes(sine(330, 4000)))])
    pooled = audio.mean_pool_frames(audio.stft_frames(df, n_fft=64, hop=16)).first()
    expected = dsp.stft_magnitude(dsp.parse_wav(wav_bytes(sine(330, 4000)))[2], 64, 16).mean(axis=0)
    assert pooled.n_frames == 1 + 4000 // 16
    assert pooled.mean_magnitudes == pytest.approx(expected.tolist(), rel=1e-9)


def test_corpus_jobs_cover_every_file(spark, folder):
    files = spark.read.parquet(f"{folder}/audio_files.parquet")
    wav = files.where(F.lower(F.col("path")).endswith(".wav")).count()
    decoded = audio_jobs.decode_audio(spark, folder)
    assert decoded.count() == wav
    ok = decoded.where("error is null").count()
    assert audio_jobs.clip_feature_vectors(spark, folder).count() == ok
    report = audio_jobs.corpus_quality_report(spark, folder).collect()
    assert sum(r.files for r in report) == files.count()
    assert all(r.accepted + r.rejected + r.undecodable == r.files for r in report)
    labelled = audio_jobs.attach_labels(spark, folder)
    assert labelled.count() == sum(r.accepted for r in report)
    features = audio_jobs.featurize_corpus(spark, folder)
    assert features.count() == labelled.count()


def test_corpus_folder_reads_like_a_listing(spark, tmp_path):
    from speechframe.operators import corpus
    from speechframe.sources.audio import read_corpus

    (tmp_path / "03a01Wa.wav").write_bytes(wav_bytes(sine(440, 800)))
    (tmp_path / "03a01Wa.v2.wav").write_bytes(wav_bytes(sine(440, 800)))
    (tmp_path / "notes.txt").write_bytes(b"made-up notes for the test")
    listing = read_corpus(spark, str(tmp_path))
    scanned = corpus.scan_audio_files(listing).collect()
    assert sorted(r.base_name for r in scanned) == ["03a01Wa.v2.wav", "03a01Wa.wav"]
    assert all(r.length == len(wav_bytes(sine(440, 800))) for r in scanned)
    decoded = audio.decode_audio(audio.wav_listing(listing)).collect()
    assert all(r.n_samples == 800 and r.error is None for r in decoded)
    dups = corpus.duplicate_audio_content(listing).collect()
    assert len(dups) == 2 and {r.n_in_group for r in dups} == {2}


def test_corpus_quality_report_matches_brute_force(spark, folder):
    import collections
    import hashlib

    import pyarrow.parquet as pq

    files = pq.read_table(f"{folder}/audio_files.parquet").to_pylist()
    codes = {
        t: {r[c] for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist()}
        for t, c in (("speakers", "speaker_id"), ("sentences", "text_id"), ("emotion_codes", "emotion_code"))
    }
    first_path = {}
    for f in sorted(files, key=lambda f: f["path"]):
        if f["content"]:
            first_path.setdefault(hashlib.sha256(f["content"]).digest(), f["path"])
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0.0])
    for f in files:
        folder_name, base = f["path"].rsplit("/", 1)
        stem = base.split(".")[0]
        row = want[folder_name]
        row[0] += 1
        ok = (
            base.lower().endswith(".wav")
            and len(stem) == 7
            and stem[:2] in codes["speakers"]
            and stem[2:5] in codes["sentences"]
            and stem[5] in codes["emotion_codes"]
        )
        if not ok:
            row[2] += 1
        else:
            try:
                rate, _ch, x = dsp.parse_wav(f["content"])
                row[1] += 1
                row[5] += len(x) / rate
            except dsp.WavError:
                row[3] += 1
        if f["content"] and first_path[hashlib.sha256(f["content"]).digest()] != f["path"]:
            row[4] += 1
    got = {r.folder: r for r in audio_jobs.corpus_quality_report(spark, folder).collect()}
    assert set(got) == set(want)
    for name, (n, acc, rej, bad, dup, secs) in want.items():
        r = got[name]
        assert (r.files, r.accepted, r.rejected, r.undecodable, r.duplicate_content) == (n, acc, rej, bad, dup)
        assert r.seconds == pytest.approx(secs)


def test_silent_clip_vector(spark):
    df = listing(spark, [("/a/03a01Wa.wav", wav_bytes(np.zeros(4000, dtype=np.int16)))])
    vec = audio.clip_feature_vectors(df).first().features
    assert vec[:12] == [0.0] * 12
    assert vec[12:140] == [0.0] * 128
    assert vec[140] == pytest.approx(-100 * np.sqrt(128), rel=1e-6)
    assert vec[141:] == pytest.approx([0.0] * 39, abs=1e-4)
    assert audio.estimate_tuning(df).first().tuning == 0.0


def test_corpus_speaker_balance_matches_brute_force(spark, folder):
    import collections

    import pyarrow.parquet as pq

    files = pq.read_table(f"{folder}/audio_files.parquet").to_pylist()
    codes = {
        t: {r[c]: r for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist()}
        for t, c in (("speakers", "speaker_id"), ("sentences", "text_id"), ("emotion_codes", "emotion_code"))
    }
    want = collections.defaultdict(lambda: [0, 0.0, set(), 0])
    for f in files:
        base = f["path"].rsplit("/", 1)[1]
        stem = base.split(".")[0]
        if not (
            base.lower().endswith(".wav")
            and len(stem) == 7
            and stem[:2] in codes["speakers"]
            and stem[2:5] in codes["sentences"]
            and stem[5] in codes["emotion_codes"]
        ):
            continue
        row = want[(stem[:2], stem[2:5])]
        try:
            rate, _ch, x = dsp.parse_wav(f["content"])
            row[0] += 1
            row[1] += len(x) / rate
            row[2].add(codes["emotion_codes"][stem[5]]["emotion"])
        except dsp.WavError:
            row[3] += 1
    per_speaker = collections.Counter(s for (s, _t), r in want.items() if r[0])
    per_sentence = collections.Counter(t for (_s, t), r in want.items() if r[0])
    got = {(r.speaker_id, r.text_id): r for r in audio_jobs.corpus_speaker_balance(spark, folder).collect()}
    assert set(got) == set(want)
    for (s, t), (clips, secs, emotions, bad) in want.items():
        r = got[(s, t)]
        assert (r.clips, r.emotions, r.undecodable) == (clips, len(emotions), bad)
        assert r.seconds == pytest.approx(secs)
        assert (r.speaker_sentences, r.sentence_speakers) == (per_speaker[s], per_sentence[t])


@pytest.mark.parametrize("cents", [-40, -12, 25, 45])
def test_tuning_of_detuned_tones(cents):
    rate = 16000
    t = np.arange(rate) / rate
    chord = sum(np.sin(2 * np.pi * f * 2 ** (cents / 1200) * t) for f in (440, 880, 1760))
    magnitudes = dsp.stft_magnitude(chord)
    tuning = dsp.estimate_tuning([magnitudes], rate, 2048)
    assert tuning == pytest.approx(cents / 100, abs=0.04)
    # With its tuning known, the tone is as clear an A as one that is in tune.
    chroma = dsp.chroma_frames(magnitudes, rate, 2048, tuning).mean(axis=0)
    assert int(chroma.argmax()) == 9


def test_chroma_weights_of_single_bins():
    """Each weight from its definition, one bin and one pitch class at a time."""
    rate, n_fft, tuning = 16000, 512, 0.2
    found = dsp.chroma_filters(rate, n_fft, tuning)
    for b in (1, 2, 14, 100, 256):
        p = 12 * np.log2(b * rate / n_fft / (27.5 * 2 ** (tuning / 12)))
        width = max(12 * np.log2((b + 1) / b), 1)
        away = [min(abs(p - c - 12 * o) for o in range(-3, 12)) for c in range(12)]
        raw = np.exp([-0.5 * (2 * d / width) ** 2 for d in away])
        want = raw / np.sqrt((raw**2).sum()) * np.exp(-0.5 * ((p / 12 - 5) / 2) ** 2)
        # Index 0 is C, three semitones above A.
        assert found[:, b] == pytest.approx(np.roll(want, -3), abs=1e-9)


def test_long_recordings_are_worked_through_in_blocks():
    rng = np.random.default_rng(5)
    rate, n = 8000, 8000 * 20 + 77
    tone = sum(np.sin(2 * np.pi * f * np.arange(n) / rate) for f in (301.0, 452.0, 1207.0))
    recording = dsp.open_wav(wav_bytes(4000 * tone + rng.normal(0, 1500, n), rate))
    blocks = dsp.Spectra(recording, rate)
    assert len(list(blocks)) > 1
    at_once = dsp.Spectra(recording[:], rate, block=10**6)
    assert len(list(at_once)) == 1
    np.testing.assert_allclose(np.concatenate(list(blocks)), next(iter(at_once)))
    np.testing.assert_allclose(dsp.clip_features(blocks), dsp.clip_features(at_once), rtol=1e-9)
    pitch, height = dsp.spectral_peaks(next(iter(at_once)), rate / 2048)
    loud = 12 * np.log2(pitch[height >= np.median(height)] / dsp.A0_HZ)
    votes = np.bincount(np.floor((loud + 0.5) % 1 * 100).astype(int), minlength=100)
    assert dsp.estimate_tuning(blocks, rate, 2048) == votes.argmax() / 100 - 0.5


def test_an_hour_of_audio_needs_little_memory():
    recording = dsp.Recording(8000, np.random.default_rng(0).integers(-9000, 9000, (8000 * 3600, 1), dtype=np.int16))
    tracemalloc.start()
    dsp.clip_features(dsp.Spectra(recording, 8000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
