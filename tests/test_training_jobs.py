"""The training jobs on a small feature table, each run whole."""

import threading

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import functions as F

from speechframe.operators import mlp, selection
from speechframe.plans import models
from speechframe.plans.features import split_rows


@pytest.fixture(scope="module")
def parts(spark, folder):
    return {r.split: r.n for r in split_rows(spark, folder).groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}


@pytest.mark.parametrize("job", [models.mlp_baseline, models.mlp_tuned])
def test_networks_predict_the_test_part(spark, folder, parts, job):
    found = job(spark, folder).collect()
    assert len(found) == parts["test"]
    assert sum(r.pred == r.truth for r in found) > 0.3 * len(found)


def test_scalers_are_compared(spark, folder):
    found = models.compare_scalers(spark, folder).collect()
    assert {r.scaler for r in found} == {"standard", "minmax"}
    assert all(0.3 < r.accuracy <= 1 for r in found)


def test_grid_search_ranks_candidates(spark, folder):
    (found,) = models.grid_search(spark, folder).collect()
    assert found["rank"] == 1 and found.mean_test_score > 0.3 and found.mean_fit_time > 0


@pytest.fixture(scope="module")
def folded(spark):
    rows = [(f"clip{i}", None, "ab"[i % 2], i // 2 % 2, [float(i % 2), i % 7 / 7, i % 5 / 5]) for i in range(80)]
    return spark.createDataFrame(rows, "filename string, timestamp timestamp, emotion string, fold int, features array<float>")


def test_a_sole_candidate_trains_on_all_rows_along_with_its_folds(folded, monkeypatch):
    settings = mlp.MLPSettings(hidden=(4,), max_epochs=12, batch_size=8)
    alone = selection.fit_one(folded, settings, None)
    monkeypatch.setattr(selection, "fit_one", None)
    scores, refit = selection.grid_search(folded, 2, {1: settings, 3: settings}, None, {3: 1})
    assert [r["rank"] for r in scores.collect()] == [1, 2]
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(alone.weights + alone.biases, refit.weights + refit.biases))


def test_classifiers_named_first_start_first(folded):
    found = selection.cross_validate_classifiers(folded, 2, {"one": NaiveBayes(modelType="gaussian"), "two": LogisticRegression()})
    assert [(r.classifier, r.fold) for r in found.collect()] == [("one", 0), ("one", 1), ("two", 0), ("two", 1)]


def test_every_fold_is_scored_on_rows_it_was_not_fitted_on(spark, folder, parts):
    found = models.cross_validate(spark, folder).collect()
    assert all(r.n_fit + r.n_score == parts["train"] for r in found)
    assert sum(r.n_score for r in found) == parts["train"]
    assert sum(r.accuracy for r in found) > 0.3 * len(found)


def test_learning_curve_rises(spark, folder):
    found = models.learning_curve(spark, folder).collect()
    mean = {x: [r.cv_score for r in found if r.fraction == x] for x in (0.1, 1.0)}
    assert sum(mean[1.0]) > sum(mean[0.1])
    assert len({r.score_seconds for r in found}) > len(found) / 2


def test_training_run_records_its_scores(spark, folder):
    found = {r.metric: r.value for r in models.train_emotion_model(spark, folder).collect()}
    assert found["num_params_tested"] == 1 and found["kfold_std"] >= 0
    assert all(0.2 < found[m] <= 1 for m in ("accuracy", "precision", "recall", "f1", "best_cross_val_score", "kfold_mean"))


def test_search_folds_and_learning_curve_train_at_the_same_time(spark, folder, monkeypatch):
    class Met(Exception):
        pass

    everyone = threading.Barrier(3, timeout=60)

    def met(*_args):
        everyone.wait()
        raise Met

    for step in ("grid_search", "cross_validate", "learning_curve"):
        monkeypatch.setattr(selection, step, met)
    with pytest.raises(Met):
        models.train_emotion_model(spark, folder)


def test_saved_models_score_tables_requests_and_classes(spark, folder, parts):
    path = models.tuned_model_path(spark, folder)
    assert models.batch_predict(spark, folder, path).where("pred is null").count() == 0
    routed = models.routed_scoring(spark, folder)
    assert routed.count() == routed.dropDuplicates(["request_id", "position"]).count() > 0
    scores = models.per_class_scores(spark, folder).collect()
    assert sum(r.support for r in scores) == parts["test"]
