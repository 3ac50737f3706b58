import collections
import datetime
import statistics

import pytest
from pyspark.sql import functions as F

from speechframe.operators import mlp, monitoring
from speechframe.plans import audio, models, query_sql
from speechframe.plans import monitoring as jobs
from tests.oracle import assert_same_rows, duckdb_for


@pytest.fixture(scope="module")
def model_path(spark, folder):
    return models.tuned_model_path(spark, folder)


def test_every_decodable_recording_is_classified(spark, folder, model_path, tmp_path):
    found = {r.path: r for r in jobs.classify_recordings(spark, folder, model_path, str(tmp_path / "damaged")).collect()}
    vectors = audio.clip_feature_vectors(spark, folder)
    direct = mlp.predict(mlp.load_model(spark, model_path), vectors).collect()
    assert {r.path: (r.filename, r.pred) for r in direct} == {p: (r.filename, r.emotion) for p, r in found.items()}
    damaged = {r.path: r.reason for r in spark.read.parquet(str(tmp_path / "damaged")).collect()}
    listed = {r.path for r in audio.wav_files(spark, folder).select("path").collect()}
    assert damaged and all(damaged.values()) and listed == damaged.keys() | found.keys()


def test_deployments_are_compared_on_the_same_vectors(spark, folder, model_path):
    names = spark.read.parquet(f"{folder}/deployments.parquet").collect()
    found = jobs.deployment_agreement(spark, folder, {r.model_version: model_path for r in names}).collect()
    scored = models.batch_score_requests(spark, folder, model_path).count()
    assert len(found) == len(names) * (len(names) - 1) / 2
    assert all(r.deployment_a < r.deployment_b and r.vectors == r.agreeing == scored and r.agreement == 1 for r in found)


def test_request_bodies_are_not_read_again_for_the_comparison(spark, tmp_path):
    # Made-up requests, the last of them with too short a vector, and a network that was never trained.
    bodies = ['{"data": [[1, 2], [3, 4]]}', '{"data": [[5, 6]]}', '{"data": [[7]]}']
    requests = [(i, datetime.datetime(2026, 1, 5), "a", body) for i, body in enumerate(bodies)]
    spark.createDataFrame(requests, "request_id long, received_at timestamp_ntz, deployment string, body string").write.parquet(
        str(tmp_path / "score_requests.parquet")
    )
    spark.createDataFrame([("a", "1"), ("b", "1")], "deployment string, model_version string").write.parquet(
        str(tmp_path / "deployments.parquet")
    )
    settings = mlp.MLPSettings(hidden=(3,))
    mlp.save_model(spark, mlp.MLPModel(settings, ["x", "y"], *mlp.init_params(settings, 2, 2, 0)), str(tmp_path / "model"))
    found = jobs.deployment_agreement(spark, str(tmp_path), {"1": str(tmp_path / "model")})
    assert "from_json" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("a", "b", 3, 3, 1.0)]


def test_agreement_counts_equal_labels(spark, folder, model_path):
    one = mlp.load_model(spark, model_path)
    other = models.train_deployment_models(spark, folder, ["x", "y"])["y"]
    vectors = audio.clip_feature_vectors(spark, folder).select("path", "features")
    labels = [{r.path: r.pred for r in mlp.predict(m, vectors).collect()} for m in (one, other)]
    (found,) = monitoring.pairwise_agreement(vectors, {"1": one, "2": other}, {"b": "1", "a": "2"}).collect()
    assert (found.deployment_a, found.deployment_b, found.vectors) == ("a", "b", len(labels[0]))
    assert found.agreeing == sum(labels[0][p] == labels[1][p] for p in labels[0])
    (none,) = monitoring.pairwise_agreement(vectors.where("false"), {"1": one}, {"b": "1", "a": "1"}).collect()
    assert (none.vectors, none.agreeing, none.agreement) == (0, 0, None)
    assert monitoring.pairwise_agreement(vectors, {"1": one}, {"a": "1"}).count() == 0


def test_weekly_drift_matches_brute_force(spark):
    train = [([1.0, 5.0, 2.0], "x"), ([3.0, 5.0, 4.0], "x"), ([5.0, 5.0, 9.0], "y"), ([3.0, 5.0, 1.0], "z")]
    monday, sunday = datetime.datetime(2026, 1, 5), datetime.datetime(2026, 1, 11, 23, 59)
    scored = [(monday, [2.0, 7.0, 1.0], "x"), (sunday, [8.0, 1.0, 1.0], "y"), (sunday + datetime.timedelta(minutes=1), [3.0, 5.0, 4.0], "z")]
    found = monitoring.weekly_drift(
        spark.createDataFrame(train, "features array<float>, emotion string"),
        spark.createDataFrame(scored, "received_at timestamp_ntz, features array<double>, pred string"),
    ).collect()
    weeks = collections.defaultdict(list)
    for at, features, label in scored:
        weeks[at.date() - datetime.timedelta(days=at.weekday())].append((features, label))
    assert {r.week for r in found} == weeks.keys()
    for r in found:
        rows, shifts = weeks[r.week], []
        for i in (0, 2):
            known = [f[i] for f, _ in train]
            shifts.append(abs(statistics.mean(f[i] for f, _ in rows) - statistics.mean(known)) / statistics.pstdev(known))
        share = lambda table, label: sum(x == label for _, x in table) / len(table)
        assert r.vectors == len(rows) and r.feature_shift == pytest.approx(statistics.mean(shifts))
        assert r.emotion_shift == pytest.approx(sum(abs(share(rows, x) - share(train, x)) for x in "xyz") / 2)


def test_requests_of_all_weeks_are_watched(spark, folder, model_path):
    found = jobs.serving_drift(spark, folder, model_path).collect()
    assert sum(r.vectors for r in found) == models.batch_score_requests(spark, folder, model_path).count()
    assert all(r.week.weekday() == 0 and r.feature_shift >= 0 and 0 <= r.emotion_shift <= 1 for r in found)


def test_drift_between_snapshots(spark, folder):
    assert_same_rows(jobs.snapshot_feature_drift(spark, folder), duckdb_for(folder), query_sql("snapshot_feature_drift"))
    same = jobs.snapshot_feature_drift(spark, folder, current="v1.0.9")
    assert same.where("shift != 0").count() == 0 and same.where(F.col("column_name") == "feature139").first().shift is None
    with pytest.raises(ValueError, match="v9"):
        jobs.snapshot_feature_drift(spark, folder, current="v9")
