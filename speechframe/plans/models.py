"""Training, evaluation and scoring jobs over the feature table.

Training rows are the labelled rows whose 180 features are all present and finite. The
test part is the first 20 % in seeded-hash order; every scaler is fitted on training
rows only and saved with the model, so a served model scales its inputs itself.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions import features as fx
from speechframe.operators import metrics, mlp, sampling, scoring, selection
from speechframe.operators.estimators import NetworkClassifier
from speechframe.operators.mlp import BASELINE, TUNED, MLPModel
from speechframe.operators.joins import bounded_broadcast
from speechframe.operators.routing import route_traffic
from speechframe.operators.scaling import fit_standard
from speechframe.operators.sweeps import grid_equivalence, parameter_grid
from speechframe.plans.features import packed_features, split_rows
from speechframe.session import cut_lineage, lasting_dir, run_together, work_dir
from speechframe.sources import registry
from speechframe.sources.tables import read_table

EXPERIMENT = "emotion-training"


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(spark, folder)


def mlp_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test-part predictions of a default 100-unit network fitted on the standardized train part."""
    _model, preds = selection.fit_and_predict(_split(spark, folder), BASELINE)
    return preds


# Saved tuned models of this application, by feature-table folder.
_TUNED_PATHS: dict[tuple[str, str], str] = {}


def train_tuned(spark: SparkSession, folder: str) -> tuple[MLPModel, str, DataFrame]:
    """Fit the tuned network on the train part, save it, and return it with its path."""
    split = _split(spark, folder)
    model, preds = selection.fit_and_predict(split, TUNED)
    path = work_dir(spark, "model-mlp-tuned")
    mlp.save_model(spark, model, path)
    _TUNED_PATHS[(spark.sparkContext.applicationId, folder)] = path
    return model, path, preds


def tuned_model_path(spark: SparkSession, folder: str) -> str:
    """The tuned model saved for ``folder`` by this application, training one if none exists."""
    path = _TUNED_PATHS.get((spark.sparkContext.applicationId, folder))
    if path is None:
        _model, path, _preds = train_tuned(spark, folder)
    return path


def mlp_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Test-part predictions of the tuned network, which is saved with scaler and labels."""
    _model, _path, preds = train_tuned(spark, folder)
    return preds


def register_emotion_model(
    spark: SparkSession, folder: str, name: str = "emotion-mlp", root: str | None = None
) -> DataFrame:
    """Register the tuned network as the next version of ``name`` and score it as fetched from there.

    The registry lies in ``root``, by default a store that later runs continue.
    """
    root = root or lasting_dir(spark, "registry", folder)
    model = mlp.load_model(spark, tuned_model_path(spark, folder))
    version = registry.register_model(spark, root, name, model)
    fetched, entry = registry.fetch_model(spark, root, name, version)
    tested = selection.predictions(fetched, _split(spark, folder).where(F.col("split") == "test"))
    accuracy = tested.agg(F.avg((F.col("pred") == F.col("truth")).cast("double"))).first()[0]
    return spark.createDataFrame(
        [(name, version, entry["path"], entry["n_features"], entry["labels"], accuracy)],
        "name string, version int, path string, n_features int, labels array<string>, accuracy double",
    )


def compare_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the baseline network under standard and min-max scaling."""
    return selection.compare_scalers(_split(spark, folder), {"mlp_baseline": BASELINE})


def _train_part(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).where(F.col("split") == "train").drop("split")


def grid_search(spark: SparkSession, folder: str, sweep: str = "script-grid") -> DataFrame:
    """5-fold accuracy of every candidate of a grid sweep, ranked; the best is refitted."""
    train = _train_part(spark, folder)
    folded, k = sampling.stratified_folds(train, k=5)
    scaler = fit_standard(train)
    grid = parameter_grid(read_table(spark, folder, "search_space"))
    candidates = selection.settings_from_grid(grid, sweep, TUNED)
    result, _refit = selection.grid_search(folded, k, candidates, scaler, _equivalences(grid, sweep))
    return result


def _equivalences(grid: DataFrame, sweep: str) -> dict[int, int]:
    """Candidate -> smallest candidate training the same model (a small table)."""
    rows = grid_equivalence(grid.where(F.col("sweep") == sweep)).collect()
    return {r.candidate: r.equivalent_to for r in rows}


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned network scored by stratified k-fold, each fold scaled by its own training folds."""
    folded, k = sampling.stratified_folds(_train_part(spark, folder))
    result, _models = selection.cross_validate(folded, k, TUNED)
    return result


def default_classifiers() -> dict:
    """The tuned network, a linear model and a forest, as untrained ``pyspark.ml`` classifiers."""
    return {
        "network": NetworkClassifier.of(TUNED),
        "linear": LogisticRegression(maxIter=50, regParam=0.01),
        "trees": RandomForestClassifier(numTrees=60, maxDepth=8, seed=0),
    }


def cross_validate_classifiers(spark: SparkSession, folder: str, classifiers: dict | None = None) -> DataFrame:
    """Accuracy and macro F1 of each classifier on the same five folds of the training part."""
    folded, k = sampling.stratified_folds(_train_part(spark, folder), k=5)
    return selection.cross_validate_classifiers(folded, k, classifiers or default_classifiers())


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation accuracy of the tuned network on growing subsets of each fold."""
    train = _train_part(spark, folder)
    folded, k = sampling.stratified_folds(train)
    curve = selection.learning_curve(folded, k, TUNED, fit_standard(train))
    bands = work_dir(spark, "learning-curve-bands")
    selection.curve_bands(curve).write.mode("errorifexists").parquet(bands)
    return curve


def batch_predict(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Labels from a saved tuned model for every row with 180 present, finite features."""
    model = mlp.load_model(spark, model_path or tuned_model_path(spark, folder))
    packed = packed_features(spark, folder)
    mlp.check_width(packed, model.width)
    scorable = packed.where(F.coalesce(fx.all_finite(F.col("features")), F.lit(False)))
    return mlp.predict(model, scorable.select("filename", "timestamp", "features"), check=False).select(
        "filename", "timestamp", "pred"
    )


def score_requests(spark: SparkSession, requests: DataFrame, model: MLPModel) -> tuple[DataFrame, DataFrame]:
    """``(predictions, quarantine)`` of a table of scoring requests."""
    parsed = cut_lineage(scoring.parse_requests(requests, model.width))
    vectors = scoring.request_vectors(parsed)
    scored = mlp.predict(model, vectors.select("request_id", "position", "features"), check=False)
    return scored.select("request_id", "position", F.col("pred").alias("emotion")), scoring.quarantine(parsed)


def batch_score_requests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """One prediction per vector of every valid request; invalid requests are quarantined."""
    model = mlp.load_model(spark, model_path or tuned_model_path(spark, folder))
    preds, quarantined = score_requests(spark, read_table(spark, folder, "score_requests"), model)
    quarantined.write.mode("errorifexists").parquet(work_dir(spark, "request-quarantine"))
    return preds


def train_deployment_models(spark: SparkSession, folder: str, versions: list[str]) -> dict[str, MLPModel]:
    """One tuned model per deployed model version, all trained in the same passes.

    Versions differ by their seed, standing in for separately trained releases.
    """
    split = _split(spark, folder)
    train = split.where(F.col("split") == "train")
    scaler = fit_standard(train)
    classes = selection.classes_of(train)
    tasks = [
        mlp.Task(i, dataclasses.replace(TUNED, seed=i), scaler) for i, _v in enumerate(versions)
    ]
    ids = F.array(*[F.lit(t.task_id) for t in tasks])
    data = train.select(
        "features",
        F.col("emotion").alias("label"),
        selection.row_key().alias("order_key"),
        ids.alias("task_ids"),
    )
    fitted = mlp.fit_many(data, tasks, classes)
    return {v: fitted[i] for i, v in enumerate(versions)}


def deployed_models(
    spark: SparkSession, folder: str, versions: list[str], model_paths: dict[str, str] | None = None
) -> dict[str, MLPModel]:
    """The model of each version, loaded from ``model_paths`` or, without them, trained."""
    if model_paths is None:
        return train_deployment_models(spark, folder, versions)
    return {v: mlp.load_model(spark, model_paths[v]) for v in versions}


def routed_scoring(spark: SparkSession, folder: str, model_paths: dict[str, str] | None = None) -> DataFrame:
    """Every valid request vector scored by the model of the deployment it is routed to.

    ``model_paths`` names the saved model of each model version; without it one is trained for
    each.
    """
    deployments = read_table(spark, folder, "deployments")
    requests = read_table(spark, folder, "score_requests")
    versions = sorted(r.model_version for r in deployments.select("model_version").distinct().collect())
    models = deployed_models(spark, folder, versions, model_paths)
    width = next(iter(models.values())).width
    parsed = cut_lineage(scoring.parse_requests(requests, width))
    scoring.quarantine(parsed).write.mode("errorifexists").parquet(work_dir(spark, "routed-quarantine"))
    routes = route_traffic(requests, deployments)
    version_ids = spark.createDataFrame(
        [(v, i) for i, v in enumerate(versions)], "model_version string, task_id int"
    )
    vectors = (
        scoring.request_vectors(parsed)
        .drop("deployment")
        .join(routes, "request_id")
        .join(bounded_broadcast(deployments.select("deployment", "model_version")), "deployment")
        .join(F.broadcast(version_ids), "model_version")
    )
    scored = mlp.predict_many({i: models[v] for i, v in enumerate(versions)}, vectors, check=False)
    return scored.select("request_id", "position", "deployment", "model_version", F.col("pred").alias("emotion"))


def train_emotion_model(spark: SparkSession, folder: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Split, scale, grid-search, refit, k-fold, learning curve, confusion, save and record.

    Returns one row per recorded metric. The confusion matrix, learning curve, saved
    model and run record are written under a fresh folder of the checkpoint location.
    """
    out_dir = work_dir(spark, "training-run")
    split = _split(spark, folder)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test")
    scaler = fit_standard(train)

    grid_folded, grid_k = sampling.stratified_folds(train, k=5)
    grid = parameter_grid(read_table(spark, folder, "search_space"))
    candidates = selection.settings_from_grid(grid, "script-grid", TUNED)
    equivalences = _equivalences(grid, "script-grid")
    folded, k = sampling.stratified_folds(train)
    (search, best_model), (kfold, _models), curve = run_together(
        spark,
        lambda: selection.grid_search(grid_folded, grid_k, candidates, scaler, equivalences),
        lambda: selection.cross_validate(folded, k, TUNED),
        lambda: selection.learning_curve(folded, k, TUNED, scaler),
    )
    best = search.orderBy("rank").first()

    preds = selection.predictions(best_model, test)
    scores = {r.metric: r.value for r in metrics.classification_scores(preds).collect()}
    confusion = metrics.confusion_matrix(preds)
    confusion.write.parquet(f"{out_dir}/confusion_matrix")
    metrics.confusion_normalized(confusion).write.parquet(f"{out_dir}/confusion_normalized")

    fold_acc = kfold.agg(F.avg("accuracy").alias("m"), F.stddev_pop("accuracy").alias("s")).first()

    curve.write.parquet(f"{out_dir}/learning_curve")
    selection.curve_bands(curve).write.parquet(f"{out_dir}/learning_curve_bands")

    mlp.save_model(spark, best_model, f"{out_dir}/model")

    recorded = [
        ("accuracy", scores["accuracy"]),
        ("precision", scores["precision"]),
        ("recall", scores["recall"]),
        ("f1", scores["f1"]),
        ("best_cross_val_score", float(best["mean_test_score"])),
        ("num_params_tested", float(len(candidates))),
        ("mean_fit_time", float(best["mean_fit_time"])),
        ("kfold_mean", float(fold_acc["m"])),
        ("kfold_std", float(fold_acc["s"])),
        ("kfold_n_splits", float(k)),
    ]
    result = spark.createDataFrame(recorded, "metric string, value double")
    settings = best_model.settings
    run = spark.createDataFrame(
        [
            (experiment, 0, "param", "hidden_layer_sizes", None, str(list(settings.hidden))),
            (experiment, 0, "param", "activation", None, settings.activation),
            (experiment, 0, "param", "solver", None, settings.solver),
            (experiment, 0, "param", "alpha", float(settings.alpha), None),
            (experiment, 0, "param", "kfold_n_splits", float(k), None),
        ]
        + [(experiment, 0, "metric", m, v, None) for m, v in recorded],
        "experiment string, run_id bigint, kind string, key string, num_value double, str_value string",
    )
    run.write.mode("append").partitionBy("experiment").parquet(f"{out_dir}/runs")
    return result


def per_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per emotion of the tuned model on the test part."""
    model = mlp.load_model(spark, tuned_model_path(spark, folder))
    test = _split(spark, folder).where(F.col("split") == "test")
    classes = metrics.per_class(metrics.pair_counts(selection.predictions(model, test)))
    return classes.select(
        F.col("label").alias("emotion"),
        F.col("actual").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("correct"),
        "precision",
        "recall",
        "f1",
    )
