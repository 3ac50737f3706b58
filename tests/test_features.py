import pytest

from speechframe.plans import features

QUERIES = [
    "pack_features",
    "widen_features",
    "stamp_features",
    "scan_feature_table",
    "write_feature_table",
    "select_features",
    "preview_features",
    "min_class_count",
    "feature_quality_profile",
    "duplicate_feature_keys",
    "standard_scale",
    "minmax_scale",
    "train_test_split",
    "hash_split",
    "stratified_folds",
    "scaled_split",
    "select_partition",
    "learning_curve_sizes",
]


def test_scan_reports_layout_problems(spark, tmp_path):
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    from speechframe.sources.feature_table import scan_feature_table

    cols = {f"feature{i}": pa.array([0.5], pa.float32()) for i in range(180)}
    stamp = pa.array([datetime.datetime(2026, 1, 1)], pa.timestamp("ns"))
    pq.write_table(pa.table({"filename": ["03a01Wa"], **cols, "emotion": ["wut"], "timestamp": stamp}), tmp_path / "ns.parquet")
    with pytest.raises(ValueError, match="nanosecond"):
        scan_feature_table(spark, str(tmp_path / "ns.parquet")).collect()
    pq.write_table(pa.table({**cols, "emotion": ["wut"]}), tmp_path / "nokey.parquet")
    with pytest.raises(ValueError, match="filename"):
        scan_feature_table(spark, str(tmp_path / "nokey.parquet"))
    notebook = {str(i): pa.array([float(i)], pa.float32()) for i in range(180)}
    pq.write_table(
        pa.table({**notebook, "filename": ["03a01Wa"], "timestamp": pa.array([datetime.datetime(2026, 1, 1)], pa.timestamp("us"))}),
        tmp_path / "nb.parquet",
    )
    row = scan_feature_table(spark, str(tmp_path / "nb.parquet")).first()
    assert row.emotion is None and row.features[:3] == [0.0, 1.0, 2.0] and len(row.features) == 180


def test_feature_drift_matches_brute_force(spark, tmp_path):
    import datetime
    import math

    from speechframe.operators import features as fops

    t0 = datetime.datetime(2026, 1, 1)
    later = t0 + datetime.timedelta(days=2)
    nan = float("nan")
    # made-up rows: two features; a NaN, a null and a row without a time on the odd side
    rows = [
        ("03a01Wa", [1.0, 0.0], "wut", t0),
        ("03a01Wa", [3.0, nan], "wut", t0),
        ("08b02Fb", [5.0, None], "freude", t0),
        ("08b02Fb", [2.0, 4.0], "freude", later),
        ("10a05Nc", [4.0, 4.0], None, later),
        ("10a05Nc", [9.0, 9.0], "neutral", None),
    ]
    baseline = spark.createDataFrame(rows[:3], "filename string, features array<float>, emotion string, timestamp timestamp_ntz")
    current = spark.createDataFrame(rows[3:5], baseline.schema)
    got = {r.column_name: r for r in fops.feature_drift(baseline, current).collect()}

    def stats(values):
        v = [x for x in values if x is not None and not math.isnan(x)]
        mean = sum(v) / len(v)
        return len(v), mean, math.sqrt(sum((x - mean) ** 2 for x in v) / len(v))

    for pos in range(2):
        n0, m0, s0 = stats([r[1][pos] for r in rows[:3]])
        n1, m1, s1 = stats([r[1][pos] for r in rows[3:5]])
        r = got[f"feature{pos}"]
        assert (r.baseline_valid, r.current_valid) == (n0, n1)
        assert (r.baseline_mean, r.current_mean) == pytest.approx((m0, m1))
        assert (r.baseline_std, r.current_std) == pytest.approx((s0, s1))
        assert r.mean_shift == pytest.approx(m1 - m0)
        assert r.shift_in_std == (pytest.approx((m1 - m0) / s0) if s0 > 0 else None)

    # the job splits one table at the midpoint of its times and leaves untimed rows out
    folder = str(tmp_path)
    wide = spark.createDataFrame(
        [(r[0], *(r[1] + [None] * 178), r[2], r[3]) for r in rows],
        ", ".join(["filename string"] + [f"feature{i} float" for i in range(180)] + ["emotion string", "timestamp timestamp_ntz"]),
    )
    wide.write.parquet(f"{folder}/clip_features.parquet")
    job = {r.column_name: r for r in features.feature_drift(spark, folder).collect()}
    assert (job["feature0"].baseline_valid, job["feature0"].current_valid) == (3, 2)
    assert job["feature0"].mean_shift == pytest.approx(got["feature0"].mean_shift)
