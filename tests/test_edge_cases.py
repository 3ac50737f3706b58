"""Cases at the edge of what the jobs promise."""

import datetime

import pytest
from pyspark.sql import functions as F

from speechframe.operators import contracts, scoring
from speechframe.plans import features, models, retrieval
from speechframe.session import work_dir


@pytest.mark.parametrize(
    "body",
    ['{"data": [[1, 2]]} {"a": 1}', '{"data": [[1, 2]]} junk }', '{"data": [[1, 2]]}] [{}', '{"data": [[1, 2]]}, {}', '{"data": [[1, 2]]}} {"a": {}'],
)
def test_a_request_is_one_json_value(spark, body):
    """The bodies are made up: a valid request followed by something else."""
    row = "request_id long, received_at timestamp_ntz, deployment string, body string"
    at = datetime.datetime(2026, 1, 1)
    requests = spark.createDataFrame([(1, at, None, body), (2, at, None, ' {"data": [[1, 2]], "more": {"x": "}"}}\n')], row)
    reasons = {r.request_id: r.reason for r in scoring.parse_requests(requests, 2).collect()}
    assert reasons[1] and reasons[2] is None


def test_types_that_cannot_be_cast_count_as_failed(spark):
    table = spark.sql("select timestamp_ntz'2026-01-01 00:00:00' as at, 'x' as name union all select null, '1.5'")
    contract = [("at", 0, "feature", "FLOAT"), ("name", 1, "feature", "FLOAT")]
    found = contracts.apply_feature_contract(table, contract).collect()
    assert [(r.null_count, r.failed_casts) for r in found] == [(1, 1), (0, 1)]


def test_windows_replace_exactly_their_days(spark, folder):
    a, b, c = (datetime.datetime(2026, m, 1) for m in (2, 3, 4))
    store = work_dir(spark, "daily")
    retrieval.materialize_window(spark, folder, a, b, store)
    parts = retrieval.materialize_window(spark, folder, b, c, store)
    whole = retrieval.materialize_window(spark, folder, a, c)
    assert parts.count() == whole.count() and parts.exceptAll(whole).count() == 0
    assert retrieval.materialize_window(spark, folder, datetime.datetime(2031, 1, 1)).count() == 0


def test_stored_days_without_rows_left_are_emptied(spark, folder, tmp_path):
    table = spark.read.parquet(f"{folder}/clip_features.parquet")
    days = [r.d for r in table.select(F.to_date("timestamp").alias("d")).distinct().orderBy("d").limit(2).collect()]
    for name, rows in (("before", table), ("after", table.where(F.to_date("timestamp") != days[0]))):
        rows.write.parquet(f"{tmp_path}/{name}/clip_features.parquet")
    store = work_dir(spark, "daily")
    retrieval.materialize_window(spark, f"{tmp_path}/before", store=store)
    found = retrieval.materialize_window(spark, f"{tmp_path}/after", store=store)
    stored = {r.day for r in found.select("day").distinct().collect()}
    assert days[0] not in stored and days[1] in stored


def test_routed_requests_use_the_saved_models_given(spark, folder):
    path = models.tuned_model_path(spark, folder)
    versions = [r[0] for r in spark.read.parquet(f"{folder}/deployments.parquet").select("model_version").distinct().collect()]
    routed = models.routed_scoring(spark, folder, {v: path for v in versions}).select("request_id", "position", "emotion")
    direct = models.batch_score_requests(spark, folder, path)
    assert routed.count() == direct.count() and routed.exceptAll(direct).count() == 0
