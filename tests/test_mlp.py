import dataclasses
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from speechframe.operators import mlp
from speechframe.operators.mlp import MLPSettings, Task
from speechframe.operators.scaling import fit_standard
from speechframe.session import work_dir


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    for activation in ("relu", "tanh", "logistic"):
        settings = MLPSettings(hidden=(5,), activation=activation, alpha=0.3)
        w, b = mlp.init_params(settings, 4, 3, seed=1)
        x = rng.normal(size=(6, 4))
        y = np.eye(3)[rng.integers(0, 3, 6)]
        _loss, gw, gb = mlp._batch_grads(w, b, x, y, settings)
        eps = 1e-6
        for params, grads in ((w, gw), (b, gb)):
            for p, g in zip(params, grads):
                it = np.nditer(p, flags=["multi_index"])
                for _ in it:
                    i = it.multi_index
                    old = p[i]
                    p[i] = old + eps
                    up = mlp._batch_grads(w, b, x, y, settings)[0]
                    p[i] = old - eps
                    down = mlp._batch_grads(w, b, x, y, settings)[0]
                    p[i] = old
                    assert g[i] == pytest.approx((up - down) / (2 * eps), abs=1e-6)


def blobs(spark, n=600, dims=8, classes=("x", "y", "z"), seed=0):
    """Made-up Gaussian clusters, one per class, with a few exact duplicates."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(scale=4.0, size=(len(classes), dims))
    rows = []
    for i in range(n):
        c = i % len(classes)
        rows.append((f"r{i}", classes[c], (centers[c] + rng.normal(size=dims)).tolist()))
    rows += rows[:5]
    return spark.createDataFrame(rows, "filename string, emotion string, features array<double>").withColumn(
        "order_key", F.xxhash64("filename")
    )


@pytest.mark.parametrize("shards", [1, 3])
def test_sharded_training_learns(spark, shards):
    df = blobs(spark)
    settings = MLPSettings(hidden=(16,), batch_size=32, max_epochs=30)
    data = df.select("features", F.col("emotion").alias("label"), "order_key", F.array(F.lit(0)).alias("task_ids"))
    model = mlp.fit_many(data, [Task(0, settings, fit_standard(df))], ["x", "y", "z"], shards=shards)[0]
    assert model.shards == shards
    assert model.losses[0] > model.losses[-1]
    preds = mlp.predict(model, df.select(F.col("emotion").alias("truth"), "features"))
    acc = preds.agg(F.avg((F.col("pred") == F.col("truth")).cast("double"))).first()[0]
    assert acc > 0.9


def test_shards_do_not_follow_from_the_row_count(spark):
    settings = MLPSettings(hidden=(4,), max_epochs=3)
    for n in (60, 600):
        data = blobs(spark, n).select("features", F.col("emotion").alias("label"), "order_key", F.array(F.lit(0)).alias("task_ids"))
        usual = mlp.fit_many(data, [Task(0, settings)], ["x", "y", "z"])[0]
        sharded = mlp.fit_many(data, [Task(0, settings)], ["x", "y", "z"], shards=4)[0]
        assert usual.shards == 4 and usual.epochs == 3
        assert np.allclose(usual.losses, sharded.losses)


def test_many_tasks_in_one_pass_and_save_load(spark):
    df = blobs(spark, n=300)
    settings = MLPSettings(hidden=(8,), batch_size=16, max_epochs=15)
    data = df.select(
        "features",
        F.col("emotion").alias("label"),
        "order_key",
        F.when(F.col("order_key") % 2 == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1))).alias("task_ids"),
    )
    tasks = [Task(0, settings), Task(1, dataclasses.replace(settings, solver="sgd", learning_rate_init=0.01))]
    models = mlp.fit_many(data, tasks, ["x", "y", "z"])
    assert set(models) == {0, 1}
    assert models[0].losses[0] > models[0].losses[-1]
    path = work_dir(spark, "test-model")
    mlp.save_model(spark, models[0], path)
    loaded = mlp.load_model(spark, path)
    rows = df.select("filename", "features")
    a = {r.filename: r.pred for r in mlp.predict(models[0], rows).collect()}
    b = {r.filename: r.pred for r in mlp.predict(loaded, rows).collect()}
    assert a == b and loaded.settings == models[0].settings and loaded.classes == ["x", "y", "z"]


def test_width_is_checked_before_scoring(spark):
    df = blobs(spark, n=60)
    data = df.select("features", F.col("emotion").alias("label"), "order_key", F.array(F.lit(0)).alias("task_ids"))
    model = mlp.fit_many(data, [Task(0, MLPSettings(hidden=(4,), max_epochs=2))], ["x", "y", "z"])[0]
    narrow = df.select(F.slice("features", 1, 7).alias("features"))
    with pytest.raises(ValueError):
        mlp.predict(model, narrow)


def test_same_seed_same_predictions(spark):
    df = blobs(spark, n=150)
    data = df.select("features", F.col("emotion").alias("label"), "order_key", F.array(F.lit(0)).alias("task_ids"))
    settings = MLPSettings(hidden=(6,), max_epochs=5)
    one = mlp.fit_many(data, [Task(0, settings)], ["x", "y", "z"])[0]
    two = mlp.fit_many(data.repartition(4), [Task(0, settings)], ["x", "y", "z"])[0]
    for w1, w2 in zip(one.weights, two.weights):
        assert np.allclose(w1, w2)


def test_estimator_in_a_pipeline(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from speechframe.operators.estimators import NetworkClassifier

    df = blobs(spark, n=240)
    wide = df.select("emotion", *[F.col("features")[i].alias(f"x{i}") for i in range(8)])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"x{i}" for i in range(8)], outputCol="vec"),
            NetworkClassifier(featuresCol="vec", labelCol="emotion", hiddenLayers=[12], maxEpochs=25, batchSize=32),
        ]
    )
    model = pipeline.fit(wide)
    out = model.transform(wide)
    assert "prediction" in out.columns and "vec" in out.columns
    acc = out.agg(F.avg((F.col("prediction") == F.col("emotion")).cast("double"))).first()[0]
    assert acc > 0.9


def test_saved_model_scales_raw_inputs_itself(spark):
    df = blobs(spark, n=150)
    scaler = fit_standard(df)
    data = df.select("features", F.col("emotion").alias("label"), "order_key", F.array(F.lit(0)).alias("task_ids"))
    model = mlp.fit_many(data, [Task(0, MLPSettings(hidden=(6,), max_epochs=8), scaler)], ["x", "y", "z"])[0]
    path = work_dir(spark, "test-scaled-model")
    mlp.save_model(spark, model, path)
    loaded = mlp.load_model(spark, path)
    assert loaded.scaler == scaler and loaded.width == 8
    raw = df.select("filename", "features")
    a = {r.filename: r.pred for r in mlp.predict(model, raw).collect()}
    b = {r.filename: r.pred for r in mlp.predict(loaded, raw).collect()}
    assert a == b


def test_any_spark_classifier_plugs_into_scaler_comparison(spark, folder):
    from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier

    from speechframe.operators import selection
    from speechframe.plans.features import split_rows

    split = split_rows(spark, folder)
    n_classes = split.select("emotion").distinct().count()
    out = selection.compare_estimators(
        split,
        {
            "logistic": LogisticRegression(maxIter=30),
            "spark_mlp": MultilayerPerceptronClassifier(layers=[180, 32, n_classes], maxIter=50, seed=0),
        },
    ).collect()
    assert {(r.scaler, r.model) for r in out} == {
        (s, m) for s in ("standard", "minmax") for m in ("logistic", "spark_mlp")
    }
    for r in out:
        assert 0.0 <= r.accuracy <= 1.0 and r.accuracy_text == f"{100 * r.accuracy:.2f}%"
    assert max(r.accuracy for r in out) > 0.3


def test_every_shard_and_group_of_models_gets_its_own_task(spark):
    ids = F.array(*map(F.lit, range(6)))
    data = blobs(spark).select("features", F.col("emotion").alias("label"), "order_key", ids.alias("task_ids"))
    placed = mlp.prepare_training(data, ["x", "y", "z"], "label", "order_key", shards=4, groups=6)
    tasks = placed.groupBy(F.spark_partition_id()).agg(F.count_distinct("shard", "task_ids").alias("held")).collect()
    assert [r.held for r in tasks] == [1] * 24


def _one_shard(n, width):
    """Made-up rows of two models as they reach a task."""
    rng = np.random.default_rng(0)
    for _ in range(n // 1000):
        lists = [pa.ListArray.from_arrays(np.arange(1001, dtype=np.int32) * k, v) for k, v in (
            (width, pa.array(rng.normal(2.0, 3.0, 1000 * width).astype(np.float32))), (2, pa.array([0, 1] * 1000, pa.int32())))]
        numbers = [np.zeros(1000, np.int32), rng.integers(0, 1 << 60, 1000), rng.integers(0, 3, 1000).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, numbers), *lists], ["shard", "order_key", "label_index", "features", "task_ids"])


def _trained(scalers, n=20_000, width=60):
    settings = MLPSettings(hidden=(4,))
    start = mlp.start_weights(settings, width, 3)
    tasks = SimpleNamespace(value={i: (settings, s) for i, s in enumerate(scalers)})
    models = SimpleNamespace(value={i: (start, 1e-3) for i in range(len(scalers))})
    return [b.column("trained")[0].as_py() for b in mlp._train_partition(_one_shard(n, width), tasks, models, 3, 0, 1, width)]


def test_a_task_holds_its_rows_once(spark):
    tracemalloc.start()
    _trained([(np.full(60, float(i)), np.full(60, 3.0)) for i in range(2)])
    _now, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * 20_000 * 60 * 4


def test_scaling_once_or_for_each_model_gives_the_same_weights():
    scaler = (np.full(60, 2.0), np.full(60, 3.0))
    assert _trained([scaler, scaler], 2000) == _trained([scaler, tuple(a.copy() for a in scaler)], 2000)


def test_rows_scored_by_several_models_at_once(spark):
    df = blobs(spark, n=90)
    ids = F.array(F.lit(0), F.lit(1))
    data = df.select("features", F.col("emotion").alias("label"), "order_key", ids.alias("task_ids"))
    models = mlp.fit_many(data, [Task(i, MLPSettings(hidden=(4,), max_epochs=2, seed=i)) for i in range(2)], ["x", "y", "z"])
    wanted = F.when(F.col("order_key") % 3 == 0, F.array().cast("array<int>")).when(F.col("order_key") % 3 == 1, ids).otherwise(F.array(F.lit(1)))
    rows = df.select("filename", "features", wanted.alias("task_ids"))
    each = mlp.predict_each(models, rows).select("filename", "task_id", "pred").collect()
    alone = mlp.predict_many(models, rows.select("filename", "features", F.explode("task_ids").alias("task_id")))
    assert each and sorted(each) == sorted(alone.select("filename", "task_id", "pred").collect())
