import pytest
from pyspark.sql import functions as F

from speechframe.operators import mlp
from speechframe.plans import contracts, models, snapshots, sweeps
from speechframe.session import work_dir
from speechframe.sources import registry


def test_models_are_registered_in_order_and_fetched_by_name(spark, folder):
    root = work_dir(spark, "registry")
    first = models.register_emotion_model(spark, folder, root=root).first()
    second = models.register_emotion_model(spark, folder, root=root).first()
    assert (first.version, second.version) == (1, 2) and first.path != second.path
    assert first.n_features == 180 and first.labels == sorted(first.labels) and first.accuracy > 0.3
    newest, entry = registry.fetch_model(spark, root, "emotion-mlp")
    assert entry["version"] == 2
    pinned, entry = registry.fetch_model(spark, root, "emotion-mlp", 1)
    assert entry["path"] == first.path
    assert all((a == b).all() for a, b in zip(newest.weights, pinned.weights))
    with pytest.raises(LookupError):
        registry.fetch_model(spark, root, "emotion-mlp", 3)
    narrow = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    with pytest.raises(ValueError):
        mlp.predict(pinned, narrow)


def test_a_claimed_version_is_not_given_twice(spark):
    root = work_dir(spark, "registry")
    assert [registry.claim_number(spark, root, "entities", "a/b") for _ in range(3)] == [1, 2, 3]
    assert [registry.claim_patch(spark, root, "feature_sets", "x") for _ in range(2)] == ["v1.0.0", "v1.0.1"]
    assert registry.entries(spark, root, "entities").count() == 0


def test_feature_sets_refer_to_their_entity(spark, folder):
    root = work_dir(spark, "registry")
    first, second = (contracts.register_feature_set(spark, folder, root=root).first() for _ in range(2))
    assert (first.version, first.entity_version) == ("v1.0.0", 1)
    assert (second.version, second.entity_version) == ("v1.0.1", 2)
    assert (first.index_type, first.timestamp_column, first.n_features) == ("STRING", "timestamp", 180)
    stored = registry.entries(spark, root, "feature_sets").where("version = 'v1.0.0'").first()
    assert stored.tags == {"pii": "false"} and "index_columns" in stored.contract
    with pytest.raises(LookupError):
        contracts.register_feature_set(spark, folder, feature_set="never published", root=root)
    assert registry.entries(spark, root, "entities").count() == 2


def test_stores_continue_where_the_last_call_stopped(spark, folder):
    patch = [int(snapshots.publish_feature_snapshot(spark, folder).first().version.split(".")[2]) for _ in range(2)]
    assert patch[1] == patch[0] + 1
    log = work_dir(spark, "log")
    one, two = (sweeps.run_results(spark, folder, log).count() for _ in range(2))
    assert one == two and spark.read.parquet(log).count() == 2 * one
    root = work_dir(spark, "contracts")
    for _ in range(2):
        contracts.build_feature_contract(spark, folder, root)
    found = spark.read.parquet(f"{root}/_manifest").select("version").distinct()
    assert sorted(r.version for r in found.collect()) == ["v1.0.0", "v1.0.1"]


def sets(rows, *columns):
    """Per clip the set of its values, with the zeros and NaN values made equal."""
    out = {}
    for r in rows:
        out.setdefault(r.filename, set()).add(tuple("NaN" if r[c] != r[c] else r[c] and r[c] + 0.0 if c != "emotion" else r[c] for c in columns))
    return out


def test_changes_between_snapshots_match_sets_by_hand(spark, folder):
    table = spark.read.parquet(f"{folder}/feature_snapshots.parquet").where("name = 'emotion-features'")
    sides = [table.where(F.col("version") == v).collect() for v in ("v1.0.9", "v1.0.10")]
    labels = [sets(rows, "emotion") for rows in sides]
    vectors = [sets(rows, *[f"feature{i}" for i in range(180)]) for rows in sides]
    want = []
    for clip in labels[0].keys() | labels[1].keys():
        if clip not in labels[0] or clip not in labels[1]:
            want.append((clip, "added" if clip in labels[1] else "removed", None, None))
        elif (differ := tuple(s[0][clip] != s[1][clip] for s in (labels, vectors))) != (False, False):
            want.append((clip, "changed", *differ))
    found = list(map(tuple, snapshots.snapshot_changes(spark, folder).collect()))
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {row[1] for row in found} == {"added", "removed", "changed"}
    back = snapshots.snapshot_changes(spark, folder, baseline="v1.0.10", current="v1.0.9").collect()
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert sorted(((r[0], swapped[r[1]], r[2], r[3]) for r in back), key=repr) == sorted(found, key=repr)
    assert snapshots.snapshot_changes(spark, folder, current="v1.0.9").count() == 0
    with pytest.raises(ValueError):
        snapshots.snapshot_changes(spark, folder, current="v9.9.9")
