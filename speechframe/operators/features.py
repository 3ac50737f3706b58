"""Feature-table operators: packing, widening, stamping, selecting, profiling.

The stored layout is wide (``filename, feature0..feature179, emotion, timestamp``). Inside
the library a row carries its features as one ordered array, which keeps plans narrow
and lets whole-stage code generation cover them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.functions import features as fx
from speechframe.functions import ntz_literal

KEY = "filename"
LABEL = "emotion"
TIME = "timestamp"


def wide_feature_columns(df: DataFrame, prefix: str = "feature") -> list[str]:
    """Names ``<prefix><i>`` present in ``df``, in numeric order of ``i``."""
    found = []
    for name in df.columns:
        suffix = name[len(prefix) :]
        if name.startswith(prefix) and suffix.isdigit():
            found.append((int(suffix), name))
    return [name for _, name in sorted(found)]


def pack_features(table: DataFrame, element_type: str = "float") -> DataFrame:
    """``filename, emotion, timestamp, features`` with feature0.. packed in numeric order."""
    cols = wide_feature_columns(table)
    if not cols:
        raise ValueError("the table has no feature<i> columns")
    return table.select(
        F.col(KEY),
        F.col(LABEL),
        F.col(TIME),
        fx.pack(cols, element_type).alias("features"),
    )


def widen_features(packed: DataFrame, n_features: int = fx.N_FEATURES) -> DataFrame:
    """The stored wide layout ``filename, feature0..feature{n-1}, emotion, timestamp``.

    A features array of another length fails the job with an explicit error.
    """
    size_ok = F.size("features") == F.lit(n_features)
    first = F.when(
        size_ok,
        F.col("features").getItem(0),
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"features must hold {n_features} values, found "),
                F.size("features").cast("string"),
            )
        ).cast("float")
    )
    cols = [first.cast("float").alias("feature0")] + [
        F.col("features").getItem(i).cast("float").alias(f"feature{i}")
        for i in range(1, n_features)
    ]
    return packed.select(F.col(KEY), *cols, F.col(LABEL), F.col(TIME))


def stamp_features(table: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Every row stamped with the one featurization time ``as_of`` (no time zone)."""
    if as_of is None:
        raise ValueError("as_of is required")
    cols = wide_feature_columns(table)
    return table.select(
        F.col(KEY),
        F.col(LABEL),
        ntz_literal(as_of).alias(TIME),
        fx.pack(cols).alias("features"),
    )


def select_features(
    table: DataFrame,
    label: str = LABEL,
    key: str = KEY,
    timestamp: str = TIME,
    features: list[str] | None = None,
    exclude: list[str] | None = None,
) -> DataFrame:
    """``filename, label, features``: chosen columns in table order, as doubles.

    Pick by name (``features``) or by exclusion (``exclude``; default every column that
    is not the key, label or timestamp). Naming a missing column fails.
    """
    present = set(table.columns)
    for name in [label, key] + list(features or []) + list(exclude or []):
        if name not in present:
            raise ValueError(f"column {name!r} does not exist")
    reserved = {label, key, timestamp}
    if features is not None:
        wanted = set(features)
        chosen = [c for c in table.columns if c in wanted and c not in reserved]
    else:
        dropped = reserved | set(exclude or [])
        chosen = [c for c in table.columns if c not in dropped]
    return table.select(
        F.col(key).alias("filename"),
        F.col(label).alias("label"),
        fx.pack(chosen, "double").alias("features"),
    )


def training_rows(packed: DataFrame) -> DataFrame:
    """Rows with a label and 180 non-null finite features (repeats kept)."""
    return packed.where(fx.training_rows_filter(F.col("features"), F.col(LABEL)))


def preview_features(table: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by filename, timestamp, then the other columns, nulls first."""
    cols = wide_feature_columns(table)
    order = [KEY, TIME] + cols + [LABEL]
    top = table.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return top.select(KEY, LABEL, TIME, fx.pack(cols).alias("features"))


def min_class_count(train: DataFrame, label: str = LABEL) -> DataFrame:
    """The smallest class: its count and label (ties: smallest label), classes and rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The aggregate has one row per label, so the final reduction is over a tiny table.
    return counts.agg(
        F.min_by(F.struct("n", F.col(label)), F.struct("n", F.col(label))).alias("m"),
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.sum("n").cast("bigint").alias("n_rows"),
    ).select(
        F.col("m.n").cast("bigint").alias("min_count"),
        F.col(f"m.{label}").alias("emotion"),
        "n_classes",
        "n_rows",
    )


def feature_quality_profile(packed: DataFrame, prefix: str = "feature") -> DataFrame:
    """Per feature position: nulls, NaN, valid values and min/max/mean/population std.

    The array is exploded with its positions and aggregated by position, so partial
    aggregation reduces every partition to one row per feature before the shuffle.
    """
    long = packed.select(F.posexplode("features").alias("pos", "x")).select(
        "pos", F.col("x").cast("double").alias("x")
    )
    valid = F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != F.lit(float("inf")))
    v = F.when(valid, F.col("x"))
    stats = long.groupBy("pos").agg(
        F.sum(F.col("x").isNull().cast("long")).alias("null_count"),
        F.sum((F.col("x").isNotNull() & F.isnan("x")).cast("long")).alias("nan_count"),
        F.count(v).alias("valid"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.stddev_pop(v).alias("std_pop"),
    )
    return stats.select(
        F.concat(F.lit(prefix), F.col("pos").cast("string")).alias("column_name"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("nan_count").cast("bigint").alias("nan_count"),
        F.col("valid").cast("bigint").alias("valid"),
        "min_value",
        "max_value",
        "mean_value",
        "std_pop",
    )


def feature_drift(baseline: DataFrame, current: DataFrame, prefix: str = "feature") -> DataFrame:
    """Per feature position: mean and spread of valid values in two packed tables, and the shift.

    Both tables are tagged, unioned and exploded once; the aggregation by position reduces
    every partition to one row per feature before the shuffle, so the cost is one scan of
    each side whatever their size. ``shift_in_std`` is the mean shift in units of the
    baseline's population standard deviation (null when that is zero or unknown).
    """
    tagged = baseline.select(F.lit(0).alias("side"), "features").unionByName(
        current.select(F.lit(1).alias("side"), "features")
    )
    long = tagged.select("side", F.posexplode("features").alias("pos", "x")).select(
        "side", "pos", F.col("x").cast("double").alias("x")
    )
    valid = F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != F.lit(float("inf")))

    def on(side: int):
        return F.when(valid & (F.col("side") == side), F.col("x"))

    stats = long.groupBy("pos").agg(
        F.count(on(0)).alias("baseline_valid"),
        F.avg(on(0)).alias("baseline_mean"),
        F.stddev_pop(on(0)).alias("baseline_std"),
        (F.min(on(0)) < F.max(on(0))).alias("varies"),
        F.count(on(1)).alias("current_valid"),
        F.avg(on(1)).alias("current_mean"),
        F.stddev_pop(on(1)).alias("current_std"),
    )
    shift = F.col("current_mean") - F.col("baseline_mean")
    return stats.select(
        F.concat(F.lit(prefix), F.col("pos").cast("string")).alias("column_name"),
        F.col("baseline_valid").cast("bigint").alias("baseline_valid"),
        F.col("current_valid").cast("bigint").alias("current_valid"),
        "baseline_mean",
        "current_mean",
        "baseline_std",
        "current_std",
        shift.alias("mean_shift"),
        F.when(F.col("varies"), shift / F.col("baseline_std")).alias("shift_in_std"),
    )


def duplicate_feature_keys(packed: DataFrame) -> DataFrame:
    """``(filename, timestamp)`` pairs held by two or more rows, and how many rows differ.

    Rows are first collapsed to distinct rows with a multiplicity (grouping treats null
    as equal to null and NaN as equal to NaN), then counted per key; both steps are
    partial aggregations, so a heavily repeated row never lands in one task whole.
    """
    distinct_rows = packed.groupBy(KEY, TIME, LABEL, "features").agg(
        F.count(F.lit(1)).alias("m")
    )
    per_key = distinct_rows.groupBy(KEY, TIME).agg(
        F.sum("m").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
    return per_key.where(F.col("n_rows") >= 2)
