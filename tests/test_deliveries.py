import os

import pytest

from speechframe.plans import features, streams
from speechframe.session import work_dir
from speechframe.sources import csv_tables
from speechframe.streaming import recordings
from tests.test_audio import sine, wav_bytes

CONTRACT = [("name", 0, "index", "STRING"), ("x", 1, "feature", "FLOAT"), ("at", 2, "timestamp", "DATETIME")]


def test_recordings_are_collected_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = {"a.wav": wav_bytes(sine(440)), "b.WAV": wav_bytes(sine(220)), "cut.wav": b"RIFF", "notes.txt": b"x"}
    for name, content in files.items():
        (landing / name).write_bytes(content)
    sink = work_dir(spark, "recordings")
    first = streams.ingest_audio_folder(spark, str(landing), sink)
    assert sorted(r.file_name for r in first.collect()) == ["a.wav", "b.WAV"]
    (landing / "c.wav").write_bytes(wav_bytes(sine(110, n=100)))
    again = streams.ingest_audio_folder(spark, str(landing), sink)
    assert sorted((r.file_name, r.n_samples) for r in again.collect()) == [("a.wav", 16000), ("b.WAV", 16000), ("c.wav", 100)]
    assert [r.file_name for r in spark.read.parquet(f"{sink}/quarantine").collect()] == ["cut.wav"]


def test_many_recordings_are_looked_up_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.wav").write_bytes(wav_bytes(sine(440, n=100)))
    sink = work_dir(spark, "test-many-recordings")
    query = recordings.ingest_recordings(spark, str(tmp_path), sink)
    assert spark.read.parquet(f"{sink}/clips").count() == 60
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds if tracker.getStageInfo(s)]
    assert tasks and max(tasks) < 60


def test_damaged_records_are_set_aside(spark, tmp_path):
    """An invented delivery with every kind of damage."""
    good = ['"a, ""b""\nc ",1.5,2026-01-02 03:04:05.000006', '"",NaN,2026-01-02 00:00:00', "  é,,2026-01-02 00:00:00"]
    bad = ["x,1.5", "x,1.5,2026-01-02 00:00:00,more", "x,abc,2026-01-02 00:00:00", "x,1.5,unknown", ",1.5,2026-01-02 00:00:00", "x,1.5,"]
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "part.csv").write_text("\n".join(["name,x,at", *good, *bad]) + "\n")
    rows, damaged = csv_tables.read_delivery(spark, str(tmp_path / "in"), CONTRACT)
    found = sorted(rows.collect())
    assert [r.name for r in found] == ["", "  é", 'a, "b"\nc ']
    assert found[1].x is None and found[2].x == 1.5 and found[2]["at"].microsecond == 6
    aside = {r.record.strip(): r.reason for r in damaged.collect()}
    assert len(aside) == len(bad) and all(aside.values())
    assert set(bad[:4]) <= set(aside)
    (tmp_path / "in" / "part.csv").write_text("x,name,at\n1,2,3\n")
    with pytest.raises(Exception, match="CSV header"):
        csv_tables.read_delivery(spark, str(tmp_path / "in"), CONTRACT)
