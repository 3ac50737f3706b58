import datetime
import glob
import os

import pytest

from speechframe.session import work_dir
from speechframe.sources import feature_store

SCHEMA = "filename string, timestamp timestamp_ntz, emotion string, features array<float>"


def batch(spark, *rows):
    return spark.createDataFrame([(name, datetime.datetime(2026, 1, day), label, [1.0]) for name, day, label in rows], SCHEMA)


def stored(spark, path):
    return sorted((r.filename, r.timestamp.day, r.emotion) for r in feature_store.current_rows(spark, path).collect())


def test_only_newer_rows_are_written(spark):
    path = work_dir(spark, "store")
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path.removeprefix('file:')}/*/*.parquet")}
    feature_store.upsert(spark, path, batch(spark, *[(f"clip{i}", 2, "old") for i in range(50)]))
    before = files()
    changes = batch(spark, ("clip7", 3, "new"), ("clip8", 1, "older"), ("clip9", 2, "equal"), ("other", 1, "new"))
    feature_store.upsert(spark, path, changes)
    after = files()
    assert before and before.items() <= after.items()
    assert spark.read.parquet(path).count() == 52
    want = sorted([(f"clip{i}", 2, "old") for i in range(50) if i != 7] + [("clip7", 3, "new"), ("other", 1, "new")])
    assert stored(spark, path) == want
    feature_store.upsert(spark, path, changes)
    assert files() == after

    target = work_dir(spark, "store")
    feature_store.compact(spark, path, target)
    assert stored(spark, target) == want and spark.read.parquet(target).count() == 51
    feature_store.upsert(spark, target, batch(spark, ("clip7", 4, "newest")))
    assert ("clip7", 4, "newest") in stored(spark, target)
    with pytest.raises(FileExistsError):
        feature_store.compact(spark, path, target)
