"""Model selection on Spark: baselines, scaler comparison, grid search, k-fold scores and
learning curves, all trained with :mod:`speechframe.operators.mlp`.

Inputs are packed feature rows (``filename, emotion, timestamp, features``) carrying the
``split`` of :func:`speechframe.operators.sampling.train_test_split` and, where folds are
used, the ``fold`` of :func:`~speechframe.operators.sampling.stratified_folds`. Every
model of one step (the folds of a candidate, the points of a learning curve) is trained
in the same passes over the data, and scores are aggregated per model on the cluster.
"""

from __future__ import annotations

import dataclasses
import json
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.operators import metrics, mlp
from speechframe.operators.mlp import MLPModel, MLPSettings, Task
from speechframe.operators.sampling import LEARNING_CURVE_FRACTIONS, fold_prefix_counts
from speechframe.operators.scaling import Scaler, fit_scaler
from speechframe.session import cut_lineage


def row_key() -> F.Column:
    """A reproducible BIGINT key per row (identical rows share it, which is harmless)."""
    return F.xxhash64("filename", "timestamp", "features", "emotion")


def classes_of(rows: DataFrame, label: str = "emotion") -> list[str]:
    """Sorted distinct labels; one row per label reaches the driver."""
    return sorted(r[0] for r in rows.select(label).distinct().collect() if r[0] is not None)


def _training_frame(rows: DataFrame, task_ids: F.Column) -> DataFrame:
    return rows.select(
        "features",
        F.col("emotion").alias("label"),
        row_key().alias("order_key"),
        task_ids.cast("array<int>").alias("task_ids"),
    )


def fit_one(
    train: DataFrame, settings: MLPSettings, scaler: Scaler | None, classes: list[str] | None = None, shards: int = mlp.SHARDS
) -> MLPModel:
    """Fit one network on raw ``train`` rows, scaled inside the tasks by ``scaler``."""
    classes = classes or classes_of(train)
    data = _training_frame(train, F.array(F.lit(0)))
    return mlp.fit_many(data, [Task(0, settings, scaler)], classes, shards=shards)[0]


def predictions(model: MLPModel, rows: DataFrame) -> DataFrame:
    """``filename, timestamp, truth, pred`` for labelled rows."""
    scored = mlp.predict(model, rows.select("filename", "timestamp", F.col("emotion").alias("truth"), "features"))
    return scored.select("filename", "timestamp", "truth", "pred")


def fit_and_predict(split: DataFrame, settings: MLPSettings, scaler_kind: str = "standard") -> tuple[MLPModel, DataFrame]:
    """Fit on the 'train' part (scaled by its own statistics) and predict the 'test' part."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    scaler = fit_scaler(train, scaler_kind)
    model = fit_one(train, settings, scaler)
    return model, predictions(model, test)


def compare_scalers(split: DataFrame, models: dict[str, MLPSettings]) -> DataFrame:
    """Test accuracy of every model under standard and min-max scaling, trained in one pass."""
    spark = split.sparkSession
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    classes = classes_of(train)
    scalers = {kind: fit_scaler(train, kind) for kind in ("standard", "minmax")}
    tasks, names = [], {}
    for i, (kind, scaler) in enumerate(scalers.items()):
        for j, (name, settings) in enumerate(models.items()):
            task_id = i * len(models) + j
            tasks.append(Task(task_id, settings, scaler))
            names[task_id] = (kind, name)
    all_ids = F.array(*[F.lit(t.task_id) for t in tasks])
    fitted = mlp.fit_many(_training_frame(train, all_ids), tasks, classes)
    scored = mlp.predict_each(fitted, test.select(F.col("emotion").alias("truth"), "features", all_ids.alias("task_ids")))
    acc = {r.task_id: r.a for r in scored.groupBy("task_id").agg(
        F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("a")
    ).collect()}
    rows = [(names[t][0], names[t][1], float(acc.get(t, 0.0))) for t in sorted(names)]
    out = spark.createDataFrame(rows, "scaler string, model string, accuracy double")
    return out.withColumn("accuracy_text", F.format_string("%.2f%%", F.col("accuracy") * 100))


def settings_from_grid(grid: DataFrame, sweep: str, base: MLPSettings) -> dict[int, MLPSettings]:
    """Candidate settings of one sweep of a parameter grid (the grid is a small table)."""
    rows = grid.where(F.col("sweep") == sweep).collect()
    by_candidate: dict[int, dict] = {}
    for r in rows:
        by_candidate.setdefault(r.candidate, {})[r.parameter] = r.value
    out = {}
    for cand, params in by_candidate.items():
        change = {}
        if "hidden_layer_sizes" in params:
            change["hidden"] = tuple(int(v) for v in json.loads(params["hidden_layer_sizes"]))
        for name in ("activation", "solver", "learning_rate"):
            if name in params:
                change[name] = params[name]
        for name in ("alpha", "epsilon", "momentum", "learning_rate_init"):
            if name in params:
                change[name] = float(params[name])
        if "batch_size" in params:
            change["batch_size"] = int(float(params["batch_size"]))
        out[cand] = dataclasses.replace(base, **change)
    return out


def _fold_task_ids(k: int, offset: int = 0) -> F.Column:
    """Task ``offset + f`` for every fold f other than the row's own."""
    return F.filter(F.sequence(F.lit(offset), F.lit(offset + k - 1)), lambda t: t - offset != F.col("fold"))


def grid_search(
    folded: DataFrame,
    k: int,
    candidates: dict[int, MLPSettings],
    scaler: Scaler | None,
    equivalent_to: dict[int, int] | None = None,
) -> tuple[DataFrame, MLPModel]:
    """Fold accuracies of every candidate, ranked by mean; the best is refitted on all rows.

    ``folded``: the training part with ``fold``. All fitted candidates and folds train in
    the same passes (task = candidate * k + fold). Candidates listed in ``equivalent_to``
    as equivalent to a smaller one train the same model, so only the smallest of each
    group is fitted and its scores are reported for the whole group. If that leaves one model
    to fit, it is the best, so its refit trains in the passes of its folds.
    """
    spark = folded.sparkSession
    classes = classes_of(folded)
    equivalent_to = equivalent_to or {}
    ids = sorted(candidates)
    fit_ids = sorted({equivalent_to.get(c, c) for c in ids})
    tasks = [Task(c * k + f, candidates[c], scaler) for c in fit_ids for f in range(k)]
    task_ids = [_fold_task_ids(k, c * k) for c in fit_ids]
    refit_id = (fit_ids[-1] + 1) * k if len(fit_ids) == 1 else None
    if refit_id is not None:
        tasks.append(Task(refit_id, candidates[fit_ids[0]], scaler, shuffle=0))
        task_ids.append(F.array(F.lit(refit_id)))
    fitted = mlp.fit_many(_training_frame(folded, F.flatten(F.array(*task_ids))), tasks, classes)
    refit = fitted.pop(refit_id, None)
    score_ids = F.array(*[F.col("fold") + F.lit(c * k) for c in fit_ids])
    scored = mlp.predict_each(fitted, folded.select(F.col("emotion").alias("truth"), "features", score_ids.alias("task_ids")))
    fold_acc = scored.groupBy("task_id").agg(F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("acc"))
    per_task = {r.task_id: r.acc for r in fold_acc.collect()}
    rows = []
    for c in ids:
        rep = equivalent_to.get(c, c)
        accs = np.array([per_task.get(rep * k + f, 0.0) for f in range(k)])
        fits = np.array([fitted[rep * k + f].fit_seconds for f in range(k)])
        rows.append((c, float(accs.mean()), float(accs.std()), float(fits.mean())))
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(ordered)}
    out = spark.createDataFrame(
        [(c, m, s, t, ranks[c]) for c, m, s, t in rows],
        "candidate int, mean_test_score double, std_test_score double, mean_fit_time double, rank int",
    )
    return out, refit or fit_one(folded, candidates[ordered[0][0]], scaler, classes)


def fold_scalers(folded: DataFrame, k: int, kind: str = "standard") -> dict[int, Scaler]:
    """Standard scalers fitted, for each fold f, on the rows of the other folds.

    One aggregation of count, sum and sum of squares per (fold, feature); the per-fold
    statistics (k x width numbers) are combined on the driver.
    """
    if kind != "standard":
        raise ValueError("per-fold scaling supports 'standard'")
    stats = (
        folded.select("fold", F.posexplode("features").alias("pos", "x"))
        .groupBy("fold", "pos")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("x").cast("double")).alias("s"),
            F.sum(F.col("x").cast("double") * F.col("x").cast("double")).alias("q"),
        )
        .collect()
    )
    if not stats:
        raise ValueError("no training rows")
    width = max(r.pos for r in stats) + 1
    n = np.zeros((k, width))
    s = np.zeros((k, width))
    q = np.zeros((k, width))
    for r in stats:
        n[r.fold, r.pos], s[r.fold, r.pos], q[r.fold, r.pos] = r.n, r.s, r.q
    out = {}
    for f in range(k):
        keep = np.arange(k) != f
        nn, ss, qq = n[keep].sum(0), s[keep].sum(0), q[keep].sum(0)
        mean = ss / nn
        var = np.maximum(qq / nn - mean * mean, 0.0)
        std = np.sqrt(var)
        std[var <= 1e-24 * np.maximum(1.0, mean * mean)] = 0.0
        out[f] = Scaler("standard", tuple(mean.tolist()), tuple(std.tolist()))
    return out


def cross_validate(folded: DataFrame, k: int, settings: MLPSettings) -> tuple[DataFrame, dict[int, MLPModel]]:
    """One fresh model per fold, scaled by its own training folds, scored on the held-out fold."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    spark = folded.sparkSession
    classes = classes_of(folded)
    scalers = fold_scalers(folded, k)
    tasks = [Task(f, settings, scalers[f]) for f in range(k)]
    fitted = mlp.fit_many(_training_frame(folded, _fold_task_ids(k)), tasks, classes)
    scored = mlp.predict_many(
        fitted, folded.select(F.col("emotion").alias("truth"), "features", F.col("fold").alias("task_id"))
    )
    acc = {r.task_id: (r.acc, r.n) for r in scored.groupBy("task_id").agg(
        F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    ).collect()}
    total = sum(n for _a, n in acc.values())
    rows = [(f, int(total - acc[f][1]), int(acc[f][1]), float(acc[f][0])) for f in range(k) if f in acc]
    out = spark.createDataFrame(rows, "fold int, n_fit bigint, n_score bigint, accuracy double")
    return out, fitted


def cross_validate_classifiers(folded: DataFrame, k: int, classifiers: dict, at_once: int = 4) -> DataFrame:
    """Scores of any ``pyspark.ml`` classifiers on the same folds, one row per classifier and fold.

    Each fold that has rows while others have rows too is scored once per classifier by a fresh
    copy, fitted on the other folds. Features are standardized by the statistics of those folds.
    Labels reach a classifier as numbers in alphabetical order. ``at_once`` models are fitted at
    the same time, those of the classifier named first before the others: networks keep only a core
    for each shard busy, so they belong in front, where none is left to train alone at the end.
    """
    spark = folded.sparkSession
    labels = classes_of(folded)
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    scalers = fold_scalers(folded, k)
    number = (F.array_position(F.array(*map(F.lit, labels)), F.col("emotion")) - 1).cast("double")

    def scored(work: tuple[str, int]) -> tuple:
        name, fold = work
        rows = scalers[fold].transform(folded).select(
            "fold", "emotion", number.alias("label"), array_to_vector(F.col("features").cast("array<double>")).alias("scaled")
        )
        given = classifiers[name]
        fresh = given.copy({given.featuresCol: "scaled", given.labelCol: "label", given.predictionCol: "found"})
        model = fresh.fit(rows.where(F.col("fold") != fold))
        found = model.transform(rows.where(F.col("fold") == fold))
        place = F.col("found").cast("double").cast("int") + 1
        pairs = found.select(F.col("emotion").alias("truth"), F.get(F.array(*map(F.lit, labels)), place - 1).alias("pred"))
        scores = {r.metric: r.value for r in metrics.classification_scores(pairs).collect()}
        return name, fold, total - sizes[fold], sizes[fold], scores["accuracy"], scores["f1"]

    work = [(name, fold) for name in classifiers for fold in sorted(sizes) if sizes[fold] < total]
    with ThreadPool(at_once) as pool:
        out = pool.map(inheritable_thread_target(spark)(scored), work)
    return spark.createDataFrame(out, "classifier string, fold int, n_fit bigint, n_score bigint, accuracy double, f1 double")


def learning_curve(folded: DataFrame, k: int, settings: MLPSettings, scaler: Scaler | None, seed: int = 0) -> DataFrame:
    """Train and validation accuracy and fit time for nested subsets of every fold's rows.

    Task ``f * 5 + j`` trains on the first ``floor(fraction_j * n_f)`` candidates of fold f
    (rows outside f in hash order) and is scored on the subset and on fold f. Rows are not
    copied per fold: each row carries the ids of all subsets it belongs to, and the trainer
    feeds it to each of those models in the same pass.
    """
    spark = folded.sparkSession
    classes = classes_of(folded)
    ranked, fold_sizes = fold_prefix_counts(folded, k, seed)
    n_rows = sum(fold_sizes)
    totals = {f: n_rows - fold_sizes[f] for f in range(k)}
    fractions = LEARNING_CURVE_FRACTIONS
    sizes = {(f, j): (fr.numerator * totals.get(f, 0)) // fr.denominator for f in range(k) for j, fr in enumerate(fractions)}
    n_steps = len(fractions)
    limits = F.array(*[F.lit(sizes[(f, j)]) for f in range(k) for j in range(n_steps)])
    # Each row appears once and lists every subset it belongs to: task t = f * n_steps + j
    # takes the row when the row is outside fold f and within the first sizes[f, j] candidates.
    subset_ids = F.filter(
        F.sequence(F.lit(0), F.lit(k * n_steps - 1)),
        lambda t: (F.floor(t / n_steps) != F.col("fold"))
        & (F.element_at("cand_ranks", (F.floor(t / n_steps) + 1).cast("int")) <= F.element_at(limits, t + 1)),
    )
    rows = cut_lineage(ranked.withColumn("task_ids", subset_ids).where(F.size("task_ids") > 0))
    tasks = [Task(f * n_steps + j, settings, scaler) for f in range(k) for j in range(n_steps)]
    fitted = mlp.fit_many(_training_frame(rows, F.col("task_ids")), tasks, classes)
    on_subset = mlp.predict_each(
        fitted, rows.select(F.col("emotion").alias("truth"), "features", "task_ids")
    ).groupBy("task_id").agg(F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("train_score"))
    held_ids = F.transform(F.sequence(F.lit(0), F.lit(n_steps - 1)), lambda j: F.col("fold") * n_steps + j)
    on_fold = mlp.predict_each(
        fitted, folded.select(F.col("emotion").alias("truth"), "features", held_ids.alias("task_ids"))
    ).groupBy("task_id").agg(
        F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("cv_score"), F.sum("seconds").alias("seconds")
    )
    train_scores = {r.task_id: r.train_score for r in on_subset.collect()}
    held_out = {r.task_id: (r.cv_score, r.seconds) for r in on_fold.collect()}
    out = []
    for f in range(k):
        for j, fr in enumerate(fractions):
            t = f * n_steps + j
            cv_score, score_seconds = held_out.get(t, (None, 0.0))
            out.append((f, float(fr), int(sizes[(f, j)]), train_scores.get(t), cv_score, fitted[t].fit_seconds, score_seconds))
    return spark.createDataFrame(
        out,
        "fold int, fraction double, train_rows bigint, train_score double, cv_score double, "
        "fit_seconds double, score_seconds double",
    )


def curve_bands(curve: DataFrame) -> DataFrame:
    """Per fraction: mean and population deviation of train score, CV score and fit time."""
    return curve.groupBy("fraction").agg(
        F.avg("train_rows").alias("mean_train_rows"),
        F.avg("train_score").alias("mean_train_score"),
        F.stddev_pop("train_score").alias("std_train_score"),
        F.avg("cv_score").alias("mean_cv_score"),
        F.stddev_pop("cv_score").alias("std_cv_score"),
        F.avg("fit_seconds").alias("mean_fit_time"),
        F.stddev_pop("fit_seconds").alias("std_fit_time"),
    )


def compare_estimators(split: DataFrame, estimators: dict) -> DataFrame:
    """Test accuracy of any ``pyspark.ml`` classifiers under standard and min-max scaling.

    Each estimator is fitted on the scaled 'train' part inside a pipeline that indexes the
    string labels (alphabetical order) and turns predicted indices back into labels, so
    Spark's own classifiers and :class:`~speechframe.operators.estimators.NetworkClassifier`
    plug in alike.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IndexToString, StringIndexer
    from pyspark.ml.functions import array_to_vector

    spark = split.sparkSession
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    rows = []
    for kind in ("standard", "minmax"):
        scaler = fit_scaler(train, kind)

        def prepared(df: DataFrame) -> DataFrame:
            scaled = scaler.transform(df)
            return scaled.select(F.col("emotion"), array_to_vector("features").alias("_vec"))

        for name, estimator in estimators.items():
            indexer = StringIndexer(
                inputCol="emotion", outputCol="_label", stringOrderType="alphabetAsc", handleInvalid="keep"
            )
            fitted_indexer = indexer.fit(train)
            model_stage = estimator.copy().setFeaturesCol("_vec").setLabelCol("_label").setPredictionCol("_pred")
            back = IndexToString(inputCol="_pred", outputCol="_pred_label", labels=fitted_indexer.labels)
            pipeline = Pipeline(stages=[fitted_indexer, model_stage, back]).fit(prepared(train))
            scored = pipeline.transform(prepared(test))
            acc = scored.agg(F.avg((F.col("_pred_label") == F.col("emotion")).cast("double"))).first()[0]
            rows.append((kind, name, float(acc or 0.0)))
    out = spark.createDataFrame(rows, "scaler string, model string, accuracy double")
    return out.withColumn("accuracy_text", F.format_string("%.2f%%", F.col("accuracy") * 100))
