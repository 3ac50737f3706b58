"""Expressions for the 180-value feature vector and its wide storage layout.

Positions 0-11 hold chroma, 12-139 mel power and 140-179 MFCC. Tables store them as
FLOAT columns feature0..feature179; inside the library they travel as one array so that
plans stay narrow (and inside whole-stage code generation).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_FEATURES = 180
N_CHROMA = 12
N_MEL = 128
N_MFCC = 40


def feature_names(n: int = N_FEATURES, prefix: str = "feature") -> list[str]:
    """feature0..feature{n-1} in numeric order."""
    return [f"{prefix}{i}" for i in range(n)]


def pack(columns: list[str], element_type: str = "float") -> Column:
    """One array of the given columns in the given order; nulls and NaN are kept."""
    return F.array(*[F.col(f"`{c}`").cast(element_type) for c in columns])


def all_finite(features: Column) -> Column:
    """True when every element is non-null and finite (null for a null array)."""
    return F.forall(
        features,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def training_rows_filter(features: Column, label: Column) -> Column:
    """Rows usable for training: a label and a complete, finite feature vector."""
    return label.isNotNull() & F.coalesce(all_finite(features), F.lit(False))
