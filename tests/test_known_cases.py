import datetime
import math

import numpy as np
import pytest

from speechframe.operators import ranking, retrieval, routing, sampling, scaling, versions
from speechframe.plans import sweeps as sweep_jobs

T0 = datetime.datetime(2026, 1, 1)


def test_scalers_known_values(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    std = scaling.fit_standard(df).transform(df).collect()
    assert sorted(r.features[0] for r in std) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert all(r.features[1] == 0.0 for r in std)
    mm = scaling.fit_minmax(df).transform(df).collect()
    assert sorted(r.features[0] for r in mm) == [0.0, 0.5, 1.0]
    assert all(r.features[1] == 0.0 for r in mm)


def _rows(spark, n, labels=("a", "b")):
    data = [(f"f{i:03d}", T0 + datetime.timedelta(minutes=i), labels[i % len(labels)], [float(i)]) for i in range(n)]
    return spark.createDataFrame(data, "filename string, timestamp timestamp_ntz, emotion string, features array<float>")


def test_split_of_eleven_rows_and_partitioning(spark):
    df = _rows(spark, 11)
    split = sampling.train_test_split(df).collect()
    assert sum(r.split == "test" for r in split) == 3
    again = sampling.train_test_split(df.repartition(5)).collect()
    assert sorted((r.filename, r.split) for r in split) == sorted((r.filename, r.split) for r in again)


def test_split_count_uses_exact_arithmetic(spark):
    split = sampling.train_test_split(_rows(spark, 15)).collect()
    assert sum(r.split == "test" for r in split) == 3


def test_folds_are_balanced_per_label(spark):
    folded, k = sampling.stratified_folds(_rows(spark, 47, labels=("a", "b", "c")), k=4)
    counts = {}
    for r in folded.collect():
        counts.setdefault(r.emotion, []).append(r.fold)
    for folds in counts.values():
        sizes = [folds.count(f) for f in range(k)]
        assert max(sizes) - min(sizes) <= 1


def test_exact_rank_spreads_a_group_of_copies(spark):
    # 3,000 identical rows plus a few others: ranks must still be 1..n without gaps
    same = [("hot", 1)] * 3000
    other = [(f"k{i}", i) for i in range(50)]
    df = spark.createDataFrame(same + other, "k string, v int")
    ranked = ranking.exact_rank(df, ["k", "v"], num_partitions=6).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3051))
    hot = sorted(r["rank"] for r in ranked if r.k == "hot")
    assert hot[0] == 1 + sum(1 for k, _ in other if k < "hot")


def test_versions_known_cases(spark):
    manifest = spark.createDataFrame(
        [
            ("a", "v1.0.9", "/p/9"),
            ("a", "v1.0.10", "/p/10"),
            ("a", " v1.0.10 ", "/p/010"),
            ("a", "V1.0.3", "/p/x"),
            ("a", "latest", "/p/y"),
            ("a", "1.0", "/p/z"),
            ("a", "v1.0.x", "/p/w"),
            ("a", "   ", "/p/e"),
            ("b", "junk", "/p/b"),
        ],
        "name string, version string, path string",
    )
    latest = {r.name: r for r in versions.latest_versions(manifest).collect()}
    assert latest["a"].latest_version == "v1.0.10" and latest["a"].path == "/p/010"
    assert latest["a"].n_versions == 2
    assert latest["b"].latest_version is None
    extra = spark.createDataFrame([("new",)], "name string")
    nxt = {r.name: r.next_version for r in versions.next_versions(manifest, extra).collect()}
    assert nxt == {"a": "v1.0.11", "b": "v1.0.0", "new": "v1.0.0"}
    bad = {(r.version, r.reason) for r in versions.malformed_versions(manifest).collect()}
    assert bad == {("V1.0.3", "format"), ("latest", "format"), ("1.0", "format"), ("v1.0.x", "format"), ("   ", "empty"), ("junk", "format")}


def _ts(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


def test_asof_known_case_with_lookback(spark):
    feats = spark.createDataFrame(
        [("c", _ts(1), "x", [1.0]), ("c", _ts(5), "y", [5.0])],
        "filename string, timestamp timestamp_ntz, emotion string, features array<float>",
    )
    obs = spark.createDataFrame(
        [(1, "c", _ts(0)), (2, "c", _ts(5)), (3, "c", _ts(9)), (4, "c", None), (5, "zz", _ts(9))],
        "observation_id long, filename string, observed_at timestamp_ntz",
    )
    out = {r.observation_id: r for r in retrieval.offline_features(obs, feats, datetime.timedelta(seconds=3)).collect()}
    assert out[1].feature_timestamp is None
    assert out[2].feature_timestamp == _ts(5) and out[2].emotion == "y"
    assert out[3].feature_timestamp is None
    assert out[4].feature_timestamp is None and out[5].feature_timestamp is None
    no_lookback = {r.observation_id: r for r in retrieval.offline_features(obs, feats).collect()}
    assert no_lookback[3].feature_timestamp == _ts(5)


def test_asof_hot_key_across_partitions_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    feature_times = sorted(set(int(x) for x in rng.integers(0, 5000, 2000)))
    feats = [("hot", _ts(t), str(t), [float(t)]) for t in feature_times]
    feats += [(f"k{i}", _ts(i * 7), "k", [0.0]) for i in range(30)]
    obs_times = [int(x) for x in rng.integers(0, 5200, 600)]
    obs = [(i, "hot", _ts(t)) for i, t in enumerate(obs_times)]
    obs += [(10_000 + i, f"k{i}", _ts(i * 7 + (i % 3) - 1)) for i in range(30)]
    fdf = spark.createDataFrame(feats, "filename string, timestamp timestamp_ntz, emotion string, features array<float>")
    odf = spark.createDataFrame(obs, "observation_id long, filename string, observed_at timestamp_ntz")
    joined = retrieval.asof_latest(
        odf, fdf, "filename", "observed_at", "timestamp", ["emotion"], num_partitions=7
    ).collect()
    got = {r.observation_id: (r._match._rt if r._match else None) for r in joined}
    by_key = {}
    for k, t, _e, _f in feats:
        by_key.setdefault(k, []).append(t)
    for oid, key, at in obs:
        earlier = [t for t in by_key.get(key, []) if t <= at]
        assert got[oid] == (max(earlier) if earlier else None), oid


def _ks(sample, cdf):
    xs = np.sort(np.asarray(sample))
    n = len(xs)
    f = np.array([cdf(x) for x in xs])
    return max(np.max(np.arange(1, n + 1) / n - f), np.max(f - np.arange(0, n) / n))


def test_sample_trials_follow_their_distributions(spark, folder):
    n = 1000
    rows = sweep_jobs.sample_trials(spark, folder, n=n, seed=7).collect()
    again = sweep_jobs.sample_trials(spark, folder, n=n, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    space = {r.parameter: r for r in spark.read.parquet(f"{folder}/search_space.parquet").where("sweep = 'random-sweep'").collect()}
    values = {}
    for r in rows:
        values.setdefault(r.parameter, []).append(r.str_value if r.num_value is None else r.num_value)
    bound = 1.63 / math.sqrt(n) + 0.01
    for p, spec in space.items():
        v = values[p]
        assert len(v) == n
        if spec.distribution == "choice":
            k = len(spec.choices)
            for c in spec.choices:
                assert abs(v.count(c) / n - 1 / k) <= 4 * math.sqrt((1 / k) * (1 - 1 / k) / n)
        elif spec.distribution == "uniform":
            assert _ks(v, lambda x: min(1, max(0, (x - spec.low) / (spec.high - spec.low)))) <= bound
        elif spec.distribution == "loguniform":
            assert _ks(np.log(v), lambda x: min(1, max(0, (x - spec.low) / (spec.high - spec.low)))) <= bound
        elif spec.distribution == "normal":
            assert _ks(v, lambda x: 0.5 * (1 + math.erf((x - spec.low) / (spec.high * math.sqrt(2))))) <= bound


def test_route_traffic_shares_and_pins(spark):
    reqs = spark.createDataFrame(
        [(i, T0, None, "{}") for i in range(4000)] + [(99999, T0, "legacy", "{}"), (99998, T0, "nope", "{}")],
        "request_id long, received_at timestamp_ntz, deployment string, body string",
    )
    deps = spark.createDataFrame(
        [("blue", "m:7", 90), ("green", "m:8", 10), ("legacy", "m:5", 0)],
        "deployment string, model_version string, traffic_percent int",
    )
    routed = {r.request_id: r.deployment for r in routing.route_traffic(reqs, deps).collect()}
    assert routed[99999] == "legacy" and routed[99998] in ("blue", "green")
    share_green = sum(1 for i in range(4000) if routed[i] == "green") / 4000
    assert abs(share_green - 0.10) < 0.03
    assert all(routed[i] in ("blue", "green") for i in range(4000))


def test_running_aggregates_split_a_long_history(spark):
    from speechframe.operators.ranking import running_aggregates

    rng = np.random.default_rng(5)
    rows = [("hot", s, float(rng.normal())) for s in range(4000)]
    rows += [(f"t{i}", s, float(rng.normal())) for i in range(20) for s in range(5)]
    rows.append(("hot", 4000, None))
    df = spark.createDataFrame(rows, "trial string, step int, metric double")
    got = {(r.trial, r.step): r for r in running_aggregates(df, "trial", ["step"], ["metric"], num_partitions=7).collect()}
    by = {}
    for t, s, m in rows:
        by.setdefault(t, []).append((s, m))
    for t, series in by.items():
        total, count, best = 0.0, 0, None
        for s, m in sorted(series):
            if m is not None:
                total, count = total + m, count + 1
                best = m if best is None else max(best, m)
            r = got[(t, s)]
            assert r.run_count_metric == count and r.run_max_metric == best
            assert r.run_sum_metric == pytest.approx(total)


@pytest.mark.parametrize("bound", [1, 100_000])
def test_exact_rank_offsets_on_driver_or_distributed(spark, monkeypatch, bound):
    monkeypatch.setattr(ranking, "OFFSET_ROWS_ON_DRIVER", bound)
    rng = np.random.default_rng(11)
    rows = [(str(g), int(v)) for g, v in zip(rng.integers(0, 4, 900), rng.integers(0, 50, 900))]
    rows += [(None, 7)] * 5
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = ranking.exact_rank(df, ["v"], within=["g"], num_partitions=5).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.v, r["rank"]))
    for g, pairs in by_group.items():
        pairs.sort(key=lambda p: p[1])
        assert [p[1] for p in pairs] == list(range(1, len(pairs) + 1))
        assert [p[0] for p in pairs] == sorted(p[0] for p in pairs)
    flat, total = ranking.exact_rank_with_total(df, ["g", "v"], num_partitions=5)
    assert total == len(rows)
    assert sorted(r["rank"] for r in flat.collect()) == list(range(1, len(rows) + 1))


def test_fold_prefix_ranks_match_brute_force(spark):
    # Repeated names, exact duplicate rows and an empty fold; three range partitions.
    data = []
    for i in range(40):
        name = f"f{i % 13:03d}"
        data.append((name, T0 + datetime.timedelta(minutes=i % 5), "ab"[i % 2], [float(i % 7)], i % 3))
    data += data[:6]
    df = spark.createDataFrame(
        data, "filename string, timestamp timestamp_ntz, emotion string, features array<float>, fold int"
    )
    k = 4
    ranked, fold_sizes = sampling.fold_prefix_counts(df, k, num_partitions=3)
    assert fold_sizes == [sum(r[4] == f for r in data) for f in range(k)]
    ordered = df.orderBy(*sampling.sort_key()).collect()
    want, seen = [], [0] * k
    for pos, r in enumerate(ordered, start=1):
        seen[r.fold] += 1
        want.append((r.filename, r.timestamp, r.fold, pos, tuple(pos - seen[f] for f in range(k) if f != r.fold)))
    got = [
        (r.filename, r.timestamp, r.fold, r.order_rank, tuple(c for f, c in enumerate(r.cand_ranks) if f != r.fold))
        for r in ranked.collect()
    ]
    assert sorted(got) == sorted(want)
