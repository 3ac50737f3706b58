import collections
import itertools

import numpy as np
from pyspark.sql import functions as F

from speechframe.functions import dsp
from speechframe.operators import mlp, timeline
from speechframe.plans import audio as audio_jobs
from speechframe.plans import monitoring
from speechframe.session import work_dir
from tests.test_audio import listing, wav_bytes
from tests.test_streaming import _small_model


def test_windows_run_across_files(spark):
    rng = np.random.default_rng(2)
    lengths = {"/r/a.wav": 700, "/r/b.wav": 50, "/r/c.wav": 0, "/r/d.wav": 2600, "/s/short.wav": 30, "/t/none.wav": 0}
    clips = {path: rng.integers(-9000, 9000, n) for path, n in lengths.items()}
    files = [(path, wav_bytes(clip, 1000)) for path, clip in clips.items()]
    files += [("/r/aa.wav", b"cut"), ("/r/e.wav", wav_bytes(clips["/r/a.wav"], 2000))]
    found = {(*r.recording, r.window): r for r in timeline.recording_windows(listing(spark, files)).collect()}
    joined = np.concatenate([clips[p] for p in sorted(clips) if p.startswith("/r/")])
    wanted = {
        ("/r", 1000, 0): joined[:1000],
        ("/r", 1000, 1): joined[1000:2000],
        ("/r", 1000, 2): joined[2000:],
        ("/r", 2000, 0): clips["/r/a.wav"],
        ("/s", 1000, 0): clips["/s/short.wav"],
    }
    assert found.keys() == wanted.keys()
    for key, pcm in wanted.items():
        assert found[key].end - found[key].start == len(pcm)
        alone = dsp.clip_features(dsp.Spectra((pcm / dsp.PCM16_SCALE).astype(np.float32), key[1]))
        np.testing.assert_allclose(found[key].features, alone, rtol=1e-5, atol=1e-6)


def test_runs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    heard = {(name, 10): [str(e) for e in rng.choice(["joy", "anger"], n)] for name, n in (("a", 300), ("b", 1), ("c", 40))}
    rows = [(key, w, w * 10, w * 10 + 10, e) for key, emotions in heard.items() for w, e in enumerate(emotions)]
    schema = "recording struct<folder: string, sample_rate: int>, window bigint, start bigint, end bigint, emotion string"
    wanted = []
    for (name, rate), emotions in heard.items():
        at = 0
        for emotion, run in itertools.groupby(emotions):
            n = len(list(run))
            wanted.append((name, rate, float(at), float(at + n), n, emotion))
            at += n
    assert sorted(map(tuple, timeline.emotion_runs(spark.createDataFrame(rows, schema)).collect())) == sorted(wanted)


def test_timeline_covers_every_recording(spark, tiny_folder):
    path = work_dir(spark, "test-timeline-model")
    mlp.save_model(spark, _small_model(spark, tiny_folder), path)
    runs = collections.defaultdict(list)
    for r in monitoring.emotion_timeline(spark, tiny_folder, path).orderBy("start_seconds").collect():
        runs[r.folder, r.sample_rate].append(r)
    clips = audio_jobs.decode_audio(spark, tiny_folder).where("n_samples > 0")
    seconds = clips.groupBy(F.regexp_extract("path", "^(.*)/", 1), "sample_rate").agg(F.sum("n_samples") / F.col("sample_rate"))
    assert {key: rows[-1].end_seconds for key, rows in runs.items()} == {(r[0], r[1]): r[2] for r in seconds.collect()}
    for rows in runs.values():
        assert rows[0].start_seconds == 0
        assert all(a.end_seconds == b.start_seconds and a.emotion != b.emotion for a, b in itertools.pairwise(rows))
