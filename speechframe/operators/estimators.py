"""The distributed network as a ``pyspark.ml`` estimator, so it fits into ML pipelines.

``NetworkClassifier().fit(df)`` trains on a DataFrame with a feature column (array of
numbers or ML vector) and a string label, scaling the features by statistics of the
training rows; the returned ``NetworkClassifierModel`` adds a prediction column and
carries its own scaler and label list.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.operators import mlp
from speechframe.operators.mlp import MLPModel, MLPSettings, Task
from speechframe.operators.scaling import fit_scaler


def _as_array(df: DataFrame, col: str) -> DataFrame:
    if isinstance(df.schema[col].dataType, VectorUDT):
        return df.withColumn(col, vector_to_array(F.col(col)))
    return df.withColumn(col, F.col(col).cast("array<double>"))


class NetworkClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "hidden layer sizes", TypeConverters.toListInt)
    activation = Param(Params._dummy(), "activation", "relu, tanh or logistic", TypeConverters.toString)
    solver = Param(Params._dummy(), "solver", "adam or sgd", TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "L2 penalty", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch size", TypeConverters.toInt)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "largest number of epochs", TypeConverters.toInt)
    learningRateInit = Param(Params._dummy(), "learningRateInit", "initial step size", TypeConverters.toFloat)
    scaling = Param(Params._dummy(), "scaling", "standard, minmax or none", TypeConverters.toString)
    orderCol = Param(Params._dummy(), "orderCol", "BIGINT column ordering rows reproducibly (optional)", TypeConverters.toString)
    shards = Param(Params._dummy(), "shards", "number of data shards, whose weights are averaged", TypeConverters.toInt)

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            hiddenLayers=[100],
            activation="relu",
            solver="adam",
            alpha=1e-4,
            batchSize=200,
            maxEpochs=200,
            learningRateInit=1e-3,
            scaling="standard",
            shards=mlp.SHARDS,
            seed=0,
            featuresCol="features",
            labelCol="label",
            predictionCol="prediction",
        )
        self._set(**kwargs)

    @classmethod
    def of(cls, settings: MLPSettings) -> "NetworkClassifier":
        """A classifier with these settings; those without a parameter keep their defaults."""
        return cls(
            hiddenLayers=list(settings.hidden),
            activation=settings.activation,
            solver=settings.solver,
            alpha=settings.alpha,
            batchSize=settings.batch_size,
            maxEpochs=settings.max_epochs,
            learningRateInit=settings.learning_rate_init,
            seed=settings.seed,
        )

    def settings(self) -> MLPSettings:
        return MLPSettings(
            hidden=tuple(self.getOrDefault(self.hiddenLayers)),
            activation=self.getOrDefault(self.activation),
            solver=self.getOrDefault(self.solver),
            alpha=self.getOrDefault(self.alpha),
            batch_size=self.getOrDefault(self.batchSize),
            max_epochs=self.getOrDefault(self.maxEpochs),
            learning_rate_init=self.getOrDefault(self.learningRateInit),
            seed=self.getOrDefault(self.seed),
        )

    def _fit(self, dataset: DataFrame) -> "NetworkClassifierModel":
        features, label = self.getFeaturesCol(), self.getLabelCol()
        rows = _as_array(dataset, features).select(
            F.col(features).alias("features"),
            F.col(label).cast("string").alias("label"),
            (
                F.col(self.getOrDefault(self.orderCol)).cast("bigint")
                if self.isDefined(self.orderCol)
                else F.xxhash64(F.col(features), F.col(label))
            ).alias("order_key"),
        )
        kind = self.getOrDefault(self.scaling)
        scaler = None if kind == "none" else fit_scaler(rows, kind)
        classes = sorted(r[0] for r in rows.select("label").distinct().collect() if r[0] is not None)
        data = rows.where(F.col("label").isNotNull()).withColumn("task_ids", F.array(F.lit(0)))
        fitted = mlp.fit_many(
            data,
            [Task(0, self.settings(), scaler)],
            classes,
            shards=self.getOrDefault(self.shards),
        )[0]
        model = NetworkClassifierModel(fitted)
        model._set(featuresCol=features, predictionCol=self.getPredictionCol())
        return model


class NetworkClassifierModel(Model, HasFeaturesCol, HasPredictionCol):
    """A fitted network; ``network`` holds weights, scaler, labels and shard count."""

    def __init__(self, network: MLPModel | None = None):
        super().__init__()
        self.network = network
        self._setDefault(featuresCol="features", predictionCol="prediction")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, out = self.getFeaturesCol(), self.getPredictionCol()
        arrays = _as_array(dataset.withColumn("_network_input", F.col(features)), "_network_input")
        scored = mlp.predict(self.network, arrays, features="_network_input")
        return scored.withColumnRenamed("pred", out)
