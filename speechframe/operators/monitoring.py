"""Watching deployed models: how far they agree, and how far requests drift from the training data."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.operators import mlp
from speechframe.operators.joins import bounded_broadcast
from speechframe.operators.mlp import MLPModel
from speechframe.session import cut_lineage


def pairwise_agreement(vectors: DataFrame, models: Mapping[str, MLPModel], versions: Mapping[str, str]) -> DataFrame:
    """For each pair of deployments, on how many rows of ``vectors`` their models give equal labels.

    ``versions`` maps deployments to the keys of ``models``. Every vector gets one label per
    model in place, so the comparison is one aggregation without a join or shuffle of vectors.
    """
    scored = vectors.select("features")
    columns = {version: f"_label{i}" for i, version in enumerate(sorted(models))}
    for version, column in columns.items():
        scored = mlp.predict(models[version], scored.withColumn("_input", F.col("features")), "_input", check=False)
        scored = scored.withColumnRenamed("pred", column)
    pairs = list(itertools.combinations(sorted(versions), 2))
    if not pairs:
        return vectors.sparkSession.createDataFrame(
            [], "deployment_a string, deployment_b string, vectors bigint, agreeing bigint, agreement double"
        )
    equal = [F.col(columns[versions[a]]) == F.col(columns[versions[b]]) for a, b in pairs]
    counts = scored.agg(F.count(F.lit(1)).alias("vectors"), *(F.count_if(e).alias(f"_{i}") for i, e in enumerate(equal)))
    rows = [
        F.struct(F.lit(a).alias("deployment_a"), F.lit(b).alias("deployment_b"), "vectors", F.col(f"_{i}").alias("agreeing"))
        for i, (a, b) in enumerate(pairs)
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn(
        "agreement", F.col("agreeing") / F.nullif(F.col("vectors"), F.lit(0))
    )


def weekly_drift(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Per week, how far ``features`` and predicted labels (``pred``) moved away from ``train``.

    ``feature_shift`` is the mean distance of the features' means in standard deviations of
    the training rows, over the features that vary there. ``emotion_shift`` is the share of
    predictions that would have to change for labels to be as frequent as in training.
    """
    scored = cut_lineage(scored.withColumn("week", F.date_trunc("week", "received_at").cast("date")))
    value = F.col("x").cast("double")
    known = (
        train.select(F.posexplode("features").alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_std"), (F.min("x") < F.max("x")).alias("_varies"))
        .where("_varies")
    )
    means = scored.select("week", F.posexplode("features").alias("pos", "x")).groupBy("week", "pos").agg(F.avg(value).alias("_now"))
    features = (
        means.join(bounded_broadcast(known), "pos")
        .groupBy("week")
        .agg(F.avg(F.abs(F.col("_now") - F.col("_mean")) / F.col("_std")).alias("feature_shift"))
    )
    shares = train.groupBy(F.col("emotion").alias("pred")).agg(F.count(F.lit(1)).alias("_n"))
    shares = shares.select("pred", (F.col("_n") / F.lit(train.count())).alias("_expected"))
    weeks = scored.groupBy("week").agg(F.count(F.lit(1)).alias("vectors"))
    # Labels that a week doesn't predict miss their whole expected share.
    emotions = (
        scored.groupBy("week", "pred")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(bounded_broadcast(shares), "pred")
        .join(weeks, "week")
        .groupBy("week", "vectors")
        .agg(((F.sum(F.abs(F.col("_n") / F.col("vectors") - F.col("_expected"))) + 1 - F.sum("_expected")) / 2).alias("_shift"))
    )
    return emotions.join(features, "week", "left").select(
        "week", "vectors", "feature_shift", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_shift")).alias("emotion_shift")
    )
