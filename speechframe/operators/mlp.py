"""A data-parallel multilayer perceptron trained on Spark.

Rows are hashed into shards. Their number is a setting and never follows from the row
count, so tables of all sizes are trained the same way. Training goes in rounds: every
shard starts from the same weights and trains on its own rows for several epochs, then the
weights are averaged, weighted by rows. One round is one Spark job, the sharded rows stay
in memory between rounds, and only the weights of models still in training travel.

Many models are trained in the same rounds: every row carries ``task_ids``, the models
that use it (e.g. the folds it is a training row for), so cross-validation, learning
curves and grid candidates cost one job per round rather than one per model.

The network: ReLU, tanh or logistic hidden layers, softmax output, cross-entropy plus
``alpha / (2 * batch) * sum(W^2)``, Glorot-uniform start, Adam or Nesterov SGD, and
early stopping once the epoch loss has not improved by ``tol`` for more than
``n_iter_no_change`` epochs, at the end of that round. Optimizers start anew each round.
"""

from __future__ import annotations

import functools
import json
import math
import time
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.scaling import Scaler
from speechframe.session import cut_lineage, ship_package


@dataclass(frozen=True)
class MLPSettings:
    hidden: tuple[int, ...] = (100,)
    activation: str = "relu"
    solver: str = "adam"
    alpha: float = 1e-4
    batch_size: int = 200
    learning_rate_init: float = 1e-3
    learning_rate: str = "constant"
    momentum: float = 0.9
    beta_1: float = 0.9
    beta_2: float = 0.999
    epsilon: float = 1e-8
    max_epochs: int = 200
    tol: float = 1e-4
    n_iter_no_change: int = 10
    seed: int = 0


# The tuned settings: hidden layer 360, ReLU, Adam, alpha 1e-3, batch 32, up to 200 epochs.
TUNED = MLPSettings(hidden=(360,), activation="relu", solver="adam", alpha=1e-3, batch_size=32)
# A default one-hidden-layer network of 100 units.
BASELINE = MLPSettings(hidden=(100,))
# Shards of the training rows unless a caller names another number. It is part of the
# method: another number gives another model.
SHARDS = 4
# Epochs that each shard trains on its own before weights are averaged.
LOCAL_EPOCHS = 10
# Weights of models trained in the same rounds, in bytes; further models follow after them.
WEIGHTS_AT_ONCE = 256 << 20
# Shards whose weights are averaged at once; with more, groups of shards are averaged first.
SHARDS_AT_ONCE = 32
# Rows whose features are scaled together while a model trains.
ROWS_SCALED_AT_ONCE = 256


@dataclass
class MLPModel:
    """A fitted network with its input scaling and label list."""

    settings: MLPSettings
    classes: list[str]
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    scaler: Scaler | None = None
    shards: int = SHARDS
    epochs: int = 0
    losses: list[float] = field(default_factory=list)
    fit_seconds: float = 0.0

    @property
    def width(self) -> int:
        return int(self.weights[0].shape[0])

    def n_parameters(self) -> int:
        return int(sum(w.size for w in self.weights) + sum(b.size for b in self.biases))


# ---------------------------------------------------------------- numpy kernel

TRAIN_DTYPE = np.float32


def _act(z, name):
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "tanh":
        return np.tanh(z)
    if name == "logistic":
        return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
    if name == "identity":
        return z
    raise ValueError(f"unknown activation {name!r}")


def _act_grad(a, name):
    if name == "relu":
        return (a > 0).astype(a.dtype)
    if name == "tanh":
        return 1.0 - a * a
    if name == "logistic":
        return a * (1.0 - a)
    return np.ones_like(a)


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def init_params(settings: MLPSettings, n_in: int, n_out: int, seed: int):
    rng = np.random.default_rng(seed)
    sizes = [n_in, *settings.hidden, n_out]
    weights, biases = [], []
    factor = 2.0 if settings.activation == "logistic" else 6.0
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = math.sqrt(factor / (a + b))
        weights.append(rng.uniform(-bound, bound, (a, b)))
        biases.append(rng.uniform(-bound, bound, b))
    return weights, biases


def forward(weights, biases, x, activation):
    acts = [x]
    for i, (w, b) in enumerate(zip(weights, biases)):
        z = acts[-1] @ w + b
        acts.append(_softmax(z) if i == len(weights) - 1 else _act(z, activation))
    return acts


def _batch_grads(weights, biases, x, y_onehot, settings, into=None, spare=None):
    """Loss and gradients of one mini-batch.

    ``into`` takes the gradients and ``spare`` is overwritten; both are shaped as weights and
    biases, and new arrays if left out.
    """
    n = x.shape[0]
    gw, gb = into or ([np.empty_like(w) for w in weights], [np.empty_like(b) for b in biases])
    penalties = spare[0] if spare else [np.empty_like(w) for w in weights]
    acts = forward(weights, biases, x, settings.activation)
    probs = np.clip(acts[-1], 1e-10, 1.0)
    loss = -float(np.sum(y_onehot * np.log(probs))) / n
    loss += settings.alpha / (2.0 * n) * sum(float(np.vdot(w, w)) for w in weights)
    delta = (acts[-1] - y_onehot) / n
    for i in range(len(weights) - 1, -1, -1):
        np.matmul(acts[i].T, delta, out=gw[i])
        gw[i] += np.multiply(weights[i], settings.alpha / n, out=penalties[i])
        np.sum(delta, axis=0, out=gb[i])
        if i > 0:
            delta = (delta @ weights[i].T) * _act_grad(acts[i], settings.activation)
    return loss, gw, gb


def layer_views(flat: np.ndarray, sizes: list[int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Weights and biases of layers of these sizes as views of one array."""
    weights, biases, at = [], [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        weights.append(flat[at : at + a * b].reshape(a, b))
        at += a * b
    for b in sizes[1:]:
        biases.append(flat[at : at + b])
        at += b
    return weights, biases


def start_weights(settings: MLPSettings, n_in: int, n_out: int) -> np.ndarray:
    """The seeded start as one array, in float32 to halve the memory traffic of training."""
    weights, biases = init_params(settings, n_in, n_out, settings.seed)
    return np.concatenate([p.ravel() for p in weights + biases]).astype(TRAIN_DTYPE)


def train_locally(
    flat: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    n_classes: int,
    settings: MLPSettings,
    rate: float,
    epochs: int,
    rng: np.random.Generator,
    rows: np.ndarray | None = None,
    scaler: tuple[np.ndarray, np.ndarray] | None = None,
) -> list[float]:
    """Train the weights in ``flat`` in place on shuffled mini-batches; returns each epoch's mean loss.

    ``rows`` are the positions to train on in ``x`` and ``y``, all by default. Features are
    scaled as they are used, so that models sharing ``x`` need no copies of it.
    """
    sizes = [x.shape[1], *settings.hidden, n_classes]
    weights, biases = layer_views(flat, sizes)
    rows = np.arange(x.shape[0]) if rows is None else rows
    n = rows.size
    mean, spread, work, grad = (np.zeros_like(flat) for _ in range(4))
    grads, spare = layer_views(grad, sizes), layer_views(work, sizes)
    # Whole mini-batches, so these blocks don't show in the result.
    block = settings.batch_size * -(-ROWS_SCALED_AT_ONCE // settings.batch_size)
    root = math.sqrt(1 - settings.beta_2)
    steps, losses = 0, []
    for _ in range(epochs):
        order, total = rng.permutation(n), 0.0
        for start in range(0, n, settings.batch_size):
            if start % block == 0:
                taken = rows[order[start : start + block]]
                inputs = _scaled(x[taken], scaler).astype(flat.dtype, copy=False)
                onehot = np.zeros((taken.size, n_classes), dtype=flat.dtype)
                onehot[np.arange(taken.size), y[taken]] = 1.0
            batch = slice(start % block, start % block + settings.batch_size)
            loss, _gw, _gb = _batch_grads(weights, biases, inputs[batch], onehot[batch], settings, grads, spare)
            total += loss * len(inputs[batch])
            steps += 1
            if settings.solver == "adam":
                # In place and in few passes: these arrays are the cost of a step on few rows. ``mean``
                # and ``spread`` hold sums, whose factors 1 - beta are part of the last one.
                mean *= settings.beta_1
                mean += grad
                grad *= grad
                spread *= settings.beta_2
                spread += grad
                np.sqrt(spread, out=grad)
                grad += settings.epsilon / root
                np.divide(mean, grad, out=grad)
                corrected = math.sqrt(1 - settings.beta_2**steps) / (1 - settings.beta_1**steps)
                grad *= rate * corrected * (1 - settings.beta_1) / root
                flat -= grad
            else:
                mean *= settings.momentum
                mean -= rate * grad
                flat += settings.momentum * mean - rate * grad
        losses.append(total / n)
    return losses


@dataclass
class _Progress:
    """Where the training of one model stands."""

    flat: np.ndarray
    rate: float
    best_loss: float = math.inf
    no_improve: int = 0
    done: bool = False
    losses: list[float] = field(default_factory=list)
    seconds: float = 0.0

    def record(self, losses: list[float], settings: MLPSettings) -> None:
        """Apply the no-improvement rule to the epochs of a round."""
        for loss in losses:
            self.no_improve = self.no_improve + 1 if loss > self.best_loss - settings.tol else 0
            self.best_loss = min(self.best_loss, loss)
        self.losses += losses
        self.done = len(self.losses) >= settings.max_epochs
        if self.no_improve > settings.n_iter_no_change:
            if settings.solver == "sgd" and settings.learning_rate == "adaptive" and self.rate > 1e-6:
                self.rate, self.no_improve = self.rate / 5.0, 0
            else:
                self.done = True


# ---------------------------------------------------------------- Spark side


@dataclass(frozen=True)
class Task:
    """One model to fit: an id, settings and the rows whose ``task_ids`` contain the id.

    With a ``scaler`` the task sees its rows scaled by it (e.g. statistics of its own
    training folds); without one it sees the features as stored. Rows are shuffled by the
    seed of the settings and ``shuffle``, by default the id.
    """

    task_id: int
    settings: MLPSettings
    scaler: Scaler | None = None
    shuffle: int | None = None


def _scaled(x: np.ndarray, scaler) -> np.ndarray:
    if scaler is None:
        return x
    offset, scale = scaler  # in double precision, as is the result
    safe = np.where(scale == 0, 1.0, scale)
    return np.where(scale == 0, 0.0, (x - offset) / safe)


def _held_rows(batches, width):
    """``shard, order_key, label_index, features, row and task of each membership`` of all batches.

    Features keep their own precision and are copied out batch by batch, so a task holds them once.
    """
    columns, members, feats, n = [], [], None, 0
    for b in batches:
        if not b.num_rows:
            continue
        values = b.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        if feats is None:
            feats = np.empty(values.shape, dtype=values.dtype)
        if n + b.num_rows > len(feats):
            feats.resize((max(n + b.num_rows, len(feats) * 5 // 4), width), refcheck=False)
        feats[n : n + b.num_rows] = values
        columns.append([b.column(c).to_numpy(zero_copy_only=False).copy() for c in ("shard", "order_key", "label_index")])
        lists = b.column("task_ids")
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(n, n + b.num_rows, dtype=np.int32), lengths)
        members.append([rows, lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)])
        n += b.num_rows
    if feats is None:
        return None
    feats.resize((n, width), refcheck=False)
    return *map(np.concatenate, zip(*columns)), feats, *map(np.concatenate, zip(*members))


def _train_partition(batches, tasks_bc, models_bc, n_classes, first_epoch, epochs, width, shuffles=None):
    """Each model's weights after training on the shards held here, followed by its epoch losses."""
    held = _held_rows(batches, width)
    if held is None:
        return
    shards, keys, labels, feats, member_row, member_task = held
    # Rows in (shard, key) order, so a shard's rows are contiguous and reproducibly ordered.
    order = np.lexsort((keys, shards))
    position = np.empty_like(order)
    position[order] = np.arange(order.size)
    scalers = {id(s): s for s in (tasks_bc.value[t][1] for t in np.unique(member_task).tolist() if t in tasks_bc.value)}
    if shared := len(scalers) == 1:
        # One scaling for all models here: done once and in place.
        for at in range(0, len(feats), ROWS_SCALED_AT_ONCE):
            part = slice(at, at + ROWS_SCALED_AT_ONCE)
            feats[part] = _scaled(feats[part], *scalers.values())
    for task_id, (start, rate) in models_bc.value.items():
        settings, scaler = tasks_bc.value[task_id]
        mine = order[np.sort(position[member_row[member_task == task_id]])]
        for shard in np.unique(shards[mine]):
            rows = mine[shards[mine] == shard]
            rng = np.random.default_rng([settings.seed, (shuffles or {}).get(task_id, task_id), int(shard), first_epoch])
            started = time.perf_counter()
            flat = start.copy()
            losses = train_locally(flat, feats, labels, n_classes, settings, rate, epochs, rng, rows, None if shared else scaler)
            values = np.concatenate([flat, losses])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([task_id], type=pa.int32()),
                    pa.array([int(shard)], type=pa.int32()),
                    pa.array([float(rows.size)]),
                    pa.ListArray.from_arrays(pa.array([0, values.size], type=pa.int32()), pa.array(values)),
                    pa.array([time.perf_counter() - started], type=pa.float64()),
                ],
                names=["task_id", "shard", "n", "trained", "seconds"],
            )


def _averaged(results: DataFrame, shards: int) -> DataFrame:
    """Per model the mean of what its shards returned, weighted by their rows."""
    mean = Summarizer.mean(F.col("trained"), F.col("n")).alias("trained")
    totals = [F.sum("n").alias("n"), F.sum("seconds").alias("seconds")]
    results = results.withColumn("trained", array_to_vector("trained"))
    if shards > SHARDS_AT_ONCE:
        results = results.groupBy("task_id", (F.col("shard") % SHARDS_AT_ONCE).alias("part")).agg(mean, *totals)
    return results.groupBy("task_id").agg(mean, *totals)


def prepare_training(
    data: DataFrame,
    classes: list[str],
    label_col: str,
    order_col: str,
    shards: int,
    groups: int = 1,
) -> DataFrame:
    """Rows placed by shard and task group, checkpointed and kept in memory:
    ``shard, order_key, label_index, features, task_ids``.

    Models are spread over ``groups`` groups (task id modulo groups); a row is copied
    once per group that has a model using it, keeping only that group's task ids. Each
    (shard, group) is trained by its own Spark task, so many small models train in
    parallel even when there are few shards. Features stored as float stay so.
    """
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)) - 1
    rows = data.select(
        F.pmod(F.xxhash64(F.col(order_col)), F.lit(shards)).cast("int").alias("shard"),
        F.col(order_col).cast("bigint").alias("order_key"),
        index.cast("int").alias("label_index"),
        _numbers(data, "features").alias("features"),
        F.col("task_ids").cast("array<int>").alias("task_ids"),
    )
    if groups > 1:
        rows = rows.withColumn(
            "group", F.explode(F.array_distinct(F.transform("task_ids", lambda t: F.pmod(t, F.lit(groups)))))
        ).withColumn("task_ids", F.filter("task_ids", lambda t: F.pmod(t, F.lit(groups)) == F.col("group")))
    else:
        rows = rows.withColumn("group", F.lit(0))
    # By number, as hashes of so few keys would put several into one task and leave others without.
    placed = rows.repartitionById(shards * groups, F.col("group") * shards + F.col("shard")).drop("group")
    return cut_lineage(placed).persist()


def fit_many(
    data: DataFrame,
    tasks: list[Task],
    classes: list[str],
    label_col: str = "label",
    order_col: str = "order_key",
    shards: int = SHARDS,
    scaler: Scaler | None = None,
) -> dict[int, MLPModel]:
    """Fit every task on its rows of ``data`` (columns features, label, order key, task_ids).

    ``order_col`` must be a BIGINT key that orders rows reproducibly (e.g. a seeded hash
    of the clip name); it places rows in shards and orders them within a shard. A task holds
    the rows of one shard in memory, so large tables need more ``shards``.
    """
    spark = data.sparkSession
    ship_package(spark)
    shape = data.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("features")).alias("width")).first()
    if not shape["rows"]:
        raise ValueError("no training rows")
    width = int(shape["width"])
    # Spread models over task groups when one pass holds many of them; a few groups per
    # core keep the cores busy when models differ in cost.
    groups = max(1, min(len(tasks), 3 * spark.sparkContext.defaultParallelism // shards))
    prepared = prepare_training(data, classes, label_col, order_col, shards, groups)
    n_classes = len(classes)
    progress: dict[int, _Progress] = {}
    n_weights = max(start_weights(t.settings, width, n_classes).size for t in tasks)
    together = max(1, WEIGHTS_AT_ONCE // (n_weights * np.dtype(TRAIN_DTYPE).itemsize))
    for first in range(0, len(tasks), together):
        progress |= _train_together(prepared, tasks[first : first + together], width, n_classes, shards)
    prepared.unpersist()
    models = {}
    for t in tasks:
        state = progress[t.task_id]
        weights, biases = layer_views(state.flat.astype(np.float64), [width, *t.settings.hidden, n_classes])
        models[t.task_id] = MLPModel(
            settings=t.settings,
            classes=list(classes),
            weights=weights,
            biases=biases,
            scaler=t.scaler if t.scaler is not None else scaler,
            shards=shards,
            epochs=len(state.losses),
            losses=state.losses,
            fit_seconds=state.seconds,
        )
    return models


def _train_together(prepared: DataFrame, tasks: list[Task], width: int, n_classes: int, shards: int) -> dict[int, _Progress]:
    """Train these models in the same rounds until each of them is done."""
    sc = prepared.sparkSession.sparkContext
    # Models with equal scalers get the same object, by which tasks know that they can scale once.
    scalers = {s: s and (np.array(s.offset), np.array(s.scale)) for s in {t.scaler for t in tasks}}
    tasks_bc = sc.broadcast({t.task_id: (t.settings, scalers[t.scaler]) for t in tasks})
    shuffles = {t.task_id: t.shuffle for t in tasks if t.shuffle is not None}
    # Averaged shards act as one larger batch, which takes larger steps.
    rates = {t.task_id: t.settings.learning_rate_init * math.sqrt(shards) for t in tasks}
    progress = {t.task_id: _Progress(start_weights(t.settings, width, n_classes), rates[t.task_id]) for t in tasks}
    last = {t.task_id: t.settings.max_epochs for t in tasks}
    epoch = 0
    while open_ids := [i for i, p in progress.items() if not p.done and last[i] > epoch]:
        epochs = min(LOCAL_EPOCHS, min(last[i] for i in open_ids) - epoch)
        models_bc = sc.broadcast({i: (progress[i].flat, progress[i].rate) for i in open_ids})
        train = functools.partial(
            _train_partition, tasks_bc=tasks_bc, models_bc=models_bc, n_classes=n_classes, first_epoch=epoch, epochs=epochs,
            width=width, shuffles=shuffles,
        )
        results = prepared.mapInArrow(train, "task_id int, shard int, n double, trained array<double>, seconds double")
        # Models without any rows keep their start weights.
        for i in open_ids:
            progress[i].done = True
        for r in _averaged(results, shards).collect():
            state, trained = progress[r.task_id], r.trained.toArray()
            state.flat = trained[:-epochs].astype(TRAIN_DTYPE)
            state.seconds += r.seconds
            state.record(trained[-epochs:].tolist(), tasks_bc.value[r.task_id][0])
        models_bc.unpersist()
        epoch += epochs
    tasks_bc.unpersist()
    return progress


# ---------------------------------------------------------------- scoring


def _score_vectors(
    feats: np.ndarray, rows: np.ndarray, task_ids: np.ndarray, models: dict[int, dict]
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of a row of ``feats`` and a task id, the label that the task's model gives
    the row, and the pair's share of the seconds that took."""
    preds = np.empty(rows.size, dtype=object)
    seconds = np.empty(rows.size)
    for task_id in np.unique(task_ids):
        started = time.perf_counter()
        sel = np.nonzero(task_ids == task_id)[0]
        m = models[int(task_id)]
        x = feats[rows[sel]].astype(np.float64, copy=False)
        if m["offset"] is not None:
            x = _scaled(x, (m["offset"], m["scale"]))
        probs = forward(m["w"], m["b"], x, m["activation"])[-1]
        preds[sel] = np.array(m["classes"], dtype=object)[np.argmax(probs, axis=1)]
        seconds[sel] = (time.perf_counter() - started) / sel.size
    return preds, seconds


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long number arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _numbers(df: DataFrame, features: str) -> F.Column:
    """The feature column with numbers stored as float left so, and all others as double."""
    return F.col(features) if dict(df.dtypes)[features] == "array<float>" else F.col(features).cast("array<double>")


def _model_payload(model: MLPModel) -> dict:
    return {
        "w": model.weights,
        "b": model.biases,
        "activation": model.settings.activation,
        "classes": model.classes,
        "offset": None if model.scaler is None else np.array(model.scaler.offset),
        "scale": None if model.scaler is None else np.array(model.scaler.scale),
    }


def check_width(df: DataFrame, width: int, features: str = "features") -> None:
    """Fail before scoring when any row's feature vector is not ``width`` long."""
    bad = df.where(F.size(features) != width).limit(1).count()
    if bad:
        raise ValueError(f"feature vectors must hold {width} values to match the model")


def predict(model: MLPModel, df: DataFrame, features: str = "features", check: bool = True) -> DataFrame:
    """``df`` without ``features`` plus ``pred``: the model's label for every row.

    Raw features are scaled by the model's own scaler inside the task; the weights are
    broadcast once (they are a few hundred kilobytes).
    """
    return predict_many({0: model}, df.withColumn("task_id", F.lit(0)), features, check).drop("task_id")


def predict_many(models: dict[int, MLPModel], df: DataFrame, features: str = "features", check: bool = True) -> DataFrame:
    """Like :func:`predict`, with each row scored by the model named in its ``task_id``.

    Only the feature vector and task id go to Python (an Arrow-batched scalar UDF); every
    other column stays in the JVM.
    """
    width, payload = _sent_models(models, df, features, check)

    @F.arrow_udf("string")
    def score(vectors: pa.Array, task_ids: pa.Array) -> pa.Array:
        feats = _vectors(vectors, width)
        preds, _took = _score_vectors(feats, np.arange(len(feats)), task_ids.to_numpy(zero_copy_only=False), payload.value)
        return pa.array(preds, type=pa.string())

    return df.withColumn("pred", score(_numbers(df, features), F.col("task_id").cast("int"))).drop(features)


def predict_each(models: dict[int, MLPModel], df: DataFrame, features: str = "features", check: bool = True) -> DataFrame:
    """Like :func:`predict_many` for every model named in a row's ``task_ids``: one row for each, with
    ``task_id``, ``pred`` and the ``seconds`` that scoring took.

    A feature vector goes to Python once, however many models score it.
    """
    width, payload = _sent_models(models, df, features, check)

    @F.arrow_udf("array<struct<task_id int, pred string, seconds double>>")
    def score(vectors: pa.Array, task_ids: pa.Array) -> pa.Array:
        lengths = task_ids.value_lengths().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        ids = task_ids.flatten().to_numpy(zero_copy_only=False)
        preds, took = _score_vectors(_vectors(vectors, width), rows, ids, payload.value)
        scored = pa.StructArray.from_arrays(
            [pa.array(ids, type=pa.int32()), pa.array(preds, type=pa.string()), pa.array(took)], ["task_id", "pred", "seconds"]
        )
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), type=pa.int32()), scored)

    scored = df.withColumn("_scored", score(_numbers(df, features), F.col("task_ids").cast("array<int>")))
    return scored.drop(features, "task_ids").select("*", F.inline("_scored")).drop("_scored")


def _sent_models(models: dict[int, MLPModel], df: DataFrame, features: str, check: bool):
    """The width that the models expect, and the models as a broadcast."""
    ship_package(df.sparkSession)
    width = next(iter(models.values())).width
    if check:
        check_width(df, width, features)
    return width, df.sparkSession.sparkContext.broadcast({k: _model_payload(m) for k, m in models.items()})


# ---------------------------------------------------------------- persistence


def save_model(spark: SparkSession, model: MLPModel, path: str) -> None:
    """Write the model as two Parquet tables under ``path``: parameters and metadata."""
    rows = []
    for i, (w, b) in enumerate(zip(model.weights, model.biases)):
        rows.append((i, "W", list(w.shape), w.ravel().tolist()))
        rows.append((i, "b", list(b.shape), b.ravel().tolist()))
    spark.createDataFrame(rows, "layer int, kind string, shape array<int>, values array<double>").write.mode(
        "errorifexists"
    ).parquet(f"{path}/parameters")
    meta = {
        "settings": asdict(model.settings),
        "classes": model.classes,
        "scaler": None if model.scaler is None else model.scaler.to_json(),
        "shards": model.shards,
        "epochs": model.epochs,
        "width": model.width,
        "losses": model.losses,
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("errorifexists").parquet(
        f"{path}/metadata"
    )


def load_model(spark: SparkSession, path: str) -> MLPModel:
    meta = json.loads(spark.read.parquet(f"{path}/metadata").first()["metadata"])
    params = sorted(spark.read.parquet(f"{path}/parameters").collect(), key=lambda r: (r.layer, r.kind))
    weights, biases = [], []
    for r in params:
        arr = np.array(r["values"], dtype=np.float64).reshape(r["shape"])
        (weights if r.kind == "W" else biases).append(arr)
    s = meta["settings"]
    s["hidden"] = tuple(s["hidden"])
    return MLPModel(
        settings=MLPSettings(**s),
        classes=meta["classes"],
        weights=weights,
        biases=biases,
        scaler=None if meta["scaler"] is None else Scaler.from_json(meta["scaler"]),
        shards=meta["shards"],
        epochs=meta["epochs"],
        losses=meta["losses"],
    )
