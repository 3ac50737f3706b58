from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from speechframe.plans import models
from speechframe.plans.features import split_rows


def test_every_kind_of_classifier_is_scored_on_the_same_folds(spark, folder):
    found = models.cross_validate_classifiers(spark, folder).collect()
    train = split_rows(spark, folder).where("split = 'train'")
    n = train.count()
    folds = {}
    for r in found:
        assert r.n_fit + r.n_score == n and 0 <= r.f1 <= 1
        folds.setdefault(r.classifier, {})[r.fold] = r.n_score
    assert set(folds) == {"network", "linear", "trees"}
    assert folds["network"] == folds["linear"] == folds["trees"] and sum(folds["trees"].values()) == n
    most = train.groupBy("emotion").count().agg(F.max("count")).first()[0] / n
    for name in folds:
        assert sum(r.accuracy for r in found if r.classifier == name) / len(folds[name]) > most
    alone = models.cross_validate_classifiers(spark, folder, {"any": models.default_classifiers()["linear"]}).collect()
    assert sorted((r.fold, r.accuracy) for r in alone) == sorted((r.fold, r.accuracy) for r in found if r.classifier == "linear")
    other = models.cross_validate_classifiers(spark, folder, {"bayes": NaiveBayes(modelType="gaussian")})
    assert {r.classifier for r in other.collect()} == {"bayes"}
