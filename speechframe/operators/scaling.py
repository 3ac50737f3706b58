"""Feature scaling fitted on training rows only.

``standard``: (x - mean) / std with the population standard deviation; ``minmax``:
(x - min) / (max - min). A constant feature scales to 0 under both, and min-max values
are not clipped. Spark ML's scalers differ on exactly these points (sample deviation,
0.5 for constant columns), hence this implementation.

Fitting is one aggregation whose result (two numbers per feature) is the only thing
brought to the driver; applying is a narrow ``transform`` over the feature array.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics: scaled value = (x - offset) / scale, or 0 where scale is 0."""

    kind: str
    offset: tuple[float, ...]
    scale: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.offset)

    def transform(self, df: DataFrame, features: str = "features", out: str | None = None) -> DataFrame:
        off = F.array(*[F.lit(float(v)) for v in self.offset])
        sc = F.array(*[F.lit(float(v)) for v in self.scale])
        scaled = F.transform(
            F.col(features),
            lambda x, i: F.when(sc[i] == 0, F.lit(0.0)).otherwise(
                (x.cast("double") - off[i]) / sc[i]
            ),
        )
        return df.withColumn(out or features, scaled)

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "offset": list(self.offset), "scale": list(self.scale)})

    @staticmethod
    def from_json(text: str) -> "Scaler":
        d = json.loads(text)
        return Scaler(d["kind"], tuple(d["offset"]), tuple(d["scale"]))


def _fit(train: DataFrame, kind: str, features: str) -> Scaler:
    long = train.select(F.posexplode(features).alias("pos", "x")).select(
        "pos", F.col("x").cast("double").alias("x")
    )
    if kind == "standard":
        stats = long.groupBy("pos").agg(F.avg("x").alias("a"), F.stddev_pop("x").alias("b"))
    elif kind == "minmax":
        stats = long.groupBy("pos").agg(
            F.min("x").alias("a"), (F.max("x") - F.min("x")).alias("b")
        )
    else:
        raise ValueError(f"unknown scaler {kind!r}")
    rows = sorted(stats.collect(), key=lambda r: r.pos)
    # An empty table gives an empty scaler, which only ever meets an empty table.
    offset = tuple(float(r.a) for r in rows)
    scale = tuple(float(r.b) if r.b is not None else 0.0 for r in rows)
    return Scaler(kind, offset, scale)


def fit_standard(train: DataFrame, features: str = "features") -> Scaler:
    return _fit(train, "standard", features)


def fit_minmax(train: DataFrame, features: str = "features") -> Scaler:
    return _fit(train, "minmax", features)


def fit_scaler(train: DataFrame, kind: str, features: str = "features") -> Scaler:
    return _fit(train, kind, features)
