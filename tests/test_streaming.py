import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from speechframe.operators import mlp, retrieval
from speechframe.operators.mlp import MLPSettings, Task
from speechframe.operators.features import pack_features
from speechframe.plans import streams
from speechframe.plans.models import score_requests
from speechframe.session import work_dir
from speechframe.sources import feature_store
from speechframe.streaming import requests, store
from speechframe.streaming.common import file_stream


def _stage(spark, folder, table, parts, landing, order_by):
    """Copy a table into ``parts`` files of a landing folder, rows sorted by ``order_by``."""
    tbl = pq.read_table(os.path.join(folder, f"{table}.parquet")).sort_by(order_by)
    os.makedirs(landing, exist_ok=True)
    size = (tbl.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i}.parquet.staged")
        pq.write_table(tbl.slice(i * size, size), path)
        paths.append(path)
    return paths


def _release(paths, upto):
    for p in paths[:upto]:
        if os.path.exists(p):
            os.rename(p, p[: -len(".staged")])


def _small_model(spark, folder):
    rows = pack_features(spark.read.parquet(f"{folder}/clip_features.parquet")).where("emotion is not null")
    rows = rows.where(F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    data = rows.select(
        F.col("features").cast("array<double>").alias("features"),
        F.col("emotion").alias("label"),
        F.xxhash64("filename", "timestamp").alias("order_key"),
        F.array(F.lit(0)).alias("task_ids"),
    )
    classes = sorted(r[0] for r in rows.select("emotion").distinct().collect())
    return mlp.fit_many(data, [Task(0, MLPSettings(hidden=(8,), max_epochs=3))], classes)[0]


def _in_part_files(spark, folder, table, tmp_path):
    """A folder whose ``table`` is stored as a folder of three part files."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path), rows


def test_feature_rows_stream_from_a_table_of_part_files(spark, tiny_folder, tmp_path):
    folder, rows = _in_part_files(spark, tiny_folder, "clip_features", tmp_path)
    got = streams.online_features_stream(spark, folder).select("filename", "timestamp").collect()
    assert got and sorted(got) == sorted(rows.groupBy("filename").agg(F.max("timestamp")).collect())


def test_request_activity_streams_from_a_table_of_part_files(spark, tiny_folder, tmp_path):
    folder, rows = _in_part_files(spark, tiny_folder, "score_requests", tmp_path)
    windows = streams.request_activity_stream(spark, folder)
    assert windows.agg(F.sum("requests")).first()[0] == rows.count() > 0


def test_clips_are_featurized_from_a_table_of_part_files(spark, tiny_folder, tmp_path):
    for table in ("speakers", "sentences", "emotion_codes"):
        _in_part_files(spark, tiny_folder, table, tmp_path)
    folder, _rows = _in_part_files(spark, tiny_folder, "audio_files", tmp_path)
    got = streams.stream_featurize_clips(spark, folder).select("path").collect()
    assert got and sorted(got) == sorted(streams.stream_featurize_clips(spark, tiny_folder).select("path").collect())


def test_requests_are_scored_from_a_table_of_part_files(spark, folder, tiny_folder, tmp_path):
    path = f"{tmp_path}/model"
    mlp.save_model(spark, _small_model(spark, folder), path)
    parts, _rows = _in_part_files(spark, tiny_folder, "score_requests", tmp_path)
    got = streams.stream_predict(spark, parts, path).select("request_id", "position").collect()
    assert got and sorted(got) == sorted(streams.stream_predict(spark, tiny_folder, path).select("request_id", "position").collect())


def test_stream_predict_survives_restarts(spark, folder, tmp_path):
    model = _small_model(spark, folder)
    landing = str(tmp_path / "landing")
    paths = _stage(spark, folder, "score_requests", 3, landing, [("received_at", "ascending")])
    sink = work_dir(spark, "test-stream-predict")
    ckpt = f"{sink}/_checkpoint"
    for upto in (1, 3):
        _release(paths, upto)
        requests.stream_predict(spark, file_stream(spark, landing, "*.parquet"), model, sink, ckpt)
    got = spark.read.parquet(f"{sink}/predictions").select("request_id", "position", "emotion")
    want, _q = score_requests(spark, spark.read.parquet(f"{folder}/score_requests.parquet"), model)
    got_rows = sorted(map(tuple, got.collect()))
    assert got_rows == sorted(map(tuple, want.collect()))
    # Replaying a batch overwrites its own output instead of adding to it.
    batch = spark.read.parquet(f"{landing}/part-0.parquet")
    requests.predict_batch(spark, batch, 0, model, sink)
    again = spark.read.parquet(f"{sink}/predictions").select("request_id", "position", "emotion")
    assert sorted(map(tuple, again.collect())) == got_rows


def test_online_features_stream_matches_batch(spark, folder, tmp_path):
    landing = str(tmp_path / "landing")
    # Newest rows first, so older rows arrive after newer ones and must not win.
    paths = _stage(spark, folder, "clip_features", 3, landing, [("timestamp", "descending")])
    sink = work_dir(spark, "test-stream-store")
    target, ckpt = f"{sink}/store", f"{sink}/_checkpoint"
    for upto in (1, 2, 3):
        _release(paths, upto)
        store.online_features_stream(spark, file_stream(spark, landing, "*.parquet"), target, ckpt)
    got = feature_store.current_rows(spark, target)
    want = retrieval.online_features(pack_features(spark.read.parquet(f"{folder}/clip_features.parquet")))
    assert got.count() == want.count()
    assert sorted((r.filename, r.timestamp) for r in got.collect()) == sorted(
        (r.filename, r.timestamp) for r in want.collect()
    )


def test_activity_stream_counts_every_row(spark, folder, tmp_path):
    landing = str(tmp_path / "landing")
    paths = _stage(spark, folder, "score_requests", 3, landing, [("request_id", "ascending")])
    sink = work_dir(spark, "test-stream-activity")
    ckpt = f"{sink}/_checkpoint"
    for upto in (2, 3):
        _release(paths, upto)
        requests.request_activity_stream(spark, file_stream(spark, landing, "*.parquet"), sink, ckpt)
    got = spark.read.parquet(f"{sink}/windows").drop("day")
    src = spark.read.parquet(f"{folder}/score_requests.parquet")
    want = src.groupBy(F.window("received_at", "5 minutes").start.alias("window_start"), "deployment").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("request_id").alias("distinct_requests"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("body_chars"),
    )
    cols = ["window_start", "deployment", "requests", "distinct_requests", "body_chars"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, want.select(cols).collect()), key=repr
    )


def test_stream_featurize_clips_once_per_path(spark, folder, tmp_path):
    from speechframe.plans.audio import featurize
    from speechframe.streaming import clips

    landing = str(tmp_path / "landing")
    paths = _stage(spark, folder, "audio_files", 2, landing, [("path", "descending")])
    sink = work_dir(spark, "test-stream-featurize")
    ckpt = f"{sink}/_checkpoint"
    codes = tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("speakers", "sentences", "emotion_codes"))
    for upto in (1, 2, 2):
        _release(paths, upto)
        clips.stream_featurize_clips(spark, file_stream(spark, landing, "*.parquet"), codes, sink, ckpt)
    got = spark.read.parquet(f"{sink}/features")
    quarantined = spark.read.parquet(f"{sink}/quarantine")
    listing = spark.read.parquet(f"{folder}/audio_files.parquet")
    want, want_q = featurize(spark, listing, *codes, as_of=None)
    assert got.count() == got.select("path").distinct().count() == want.count()
    assert got.count() + quarantined.count() == listing.count()
    g = {r.path: (r.timestamp, r.features[150]) for r in got.collect()}
    w = {r.path: (r.timestamp, r.features[150]) for r in want.collect()}
    assert g == w


def test_files_listed_again_are_not_featurized_again(spark, folder, tmp_path):
    from speechframe.streaming import clips

    listing = spark.read.parquet(f"{folder}/audio_files.parquet").orderBy("path").limit(12).cache()
    sink = work_dir(spark, "test-listed-again")
    codes = tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("speakers", "sentences", "emotion_codes"))
    for rows in (listing.limit(8).union(listing.limit(3)), listing):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path))
        clips.stream_featurize_clips(spark, file_stream(spark, str(tmp_path), "*.parquet"), codes, sink, f"{sink}/_checkpoint")
    found = [r.path for part in ("features", "quarantine") for r in spark.read.parquet(f"{sink}/{part}").select("path").collect()]
    assert sorted(found) == sorted(r.path for r in listing.collect())


def test_materialized_days_compose(spark, folder):
    import datetime

    from speechframe.operators.retrieval import daily_speaker_rollup
    from speechframe.plans.retrieval import write_daily

    packed = pack_features(spark.read.parquet(f"{folder}/clip_features.parquet"))
    a, b, c = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 3, 1), datetime.datetime(2026, 7, 1)
    split_store = work_dir(spark, "test-days-split")
    write_daily(daily_speaker_rollup(packed, a, b), split_store)
    write_daily(daily_speaker_rollup(packed, b, c), split_store)
    whole_store = work_dir(spark, "test-days-whole")
    write_daily(daily_speaker_rollup(packed, a, c), whole_store)
    cols = ["day", "speaker_id", "n_rows", "n_clips", "labelled"]
    left = sorted(map(tuple, spark.read.parquet(split_store).select(cols).collect()))
    right = sorted(map(tuple, spark.read.parquet(whole_store).select(cols).collect()))
    assert left == right
    # Re-materializing one window replaces its days and keeps the others.
    write_daily(daily_speaker_rollup(packed, b, c), split_store)
    again = sorted(map(tuple, spark.read.parquet(split_store).select(cols).collect()))
    assert again == right
