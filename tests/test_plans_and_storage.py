import datetime

import pytest
from pyspark.sql import functions as F

from speechframe.operators import audio, contracts, corpus
from speechframe.plans import corpus as corpus_jobs
from speechframe.plans.snapshots import read_snapshot
from speechframe.session import work_dir
from speechframe.sources import snapshots
from speechframe.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_and_prune_bytes(spark, folder):
    plan = plan_text(corpus_jobs.clip_metadata(spark, folder))
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan
    # The listing is read without the file bytes.
    assert "ReadSchema: struct<path:string>" in plan


def test_featurizing_does_not_shuffle(spark, folder):
    files = audio.wav_listing(read_table(spark, folder, "audio_files"))
    plan = plan_text(audio.clip_feature_vectors(files))
    assert "Exchange" not in plan and "MapInArrow" in plan


def test_snapshots_publish_in_order_and_refuse_rewrites(spark, folder):
    root = work_dir(spark, "test-snapshots")
    table = read_table(spark, folder, "clip_features")
    first = snapshots.publish_snapshot(spark, table, root, "features-under-test").first()
    early = table.where(F.col("timestamp") < F.lit("2026-04-01 00:00:00").cast("timestamp_ntz"))
    second = snapshots.publish_snapshot(spark, early, root, "features-under-test").first()
    assert (first.version, second.version) == ("v1.0.0", "v1.0.1")
    assert first.row_count == table.count() and second.row_count == early.count()
    latest = read_snapshot(spark, root, "features-under-test")
    assert latest.count() == early.count()
    pinned = read_snapshot(spark, root, "features-under-test", "v1.0.0")
    assert pinned.count() == table.count()
    with pytest.raises(LookupError):
        read_snapshot(spark, root, "features-under-test", "v9.9.9")
    # A folder already holding the next version is never overwritten.
    table.limit(1).write.parquet(f"{root}/features-under-test/v1.0.2")
    with pytest.raises(snapshots.SnapshotExists):
        snapshots.publish_snapshot(spark, table, root, "features-under-test")


def test_contract_document_and_missing_columns(spark, folder):
    table = read_table(spark, folder, "clip_features")
    rows = contracts.contract_rows(table.schema)
    assert len(rows) == 183
    assert sum(1 for r in rows if r[2] == "feature" and r[3] == "FLOAT") == 180
    assert {r[0]: r[2] for r in rows if r[2] != "feature"} == {
        "filename": "index",
        "timestamp": "timestamp",
        "emotion": "label",
    }
    doc = contracts.contract_document(rows, "/data/features.parquet")
    assert doc.startswith("features:\n- name: feature0\n  type: float\n")
    assert "index_columns:\n- name: filename\n  type: string\n" in doc
    assert "emotion" not in doc
    assert doc.endswith("source:\n  path: /data/features.parquet\n  timestamp_column:\n    name: timestamp\n  type: parquet\n")
    checked = {r.column_name: r for r in contracts.apply_feature_contract(table.drop("timestamp"), rows).collect()}
    assert checked["timestamp"].present is False and checked["timestamp"].null_count is None
    assert checked["feature0"].present and checked["feature0"].actual_type == "float"
    with pytest.raises(ValueError):
        contracts.contract_rows(table.drop("filename").schema)
