"""Scoring requests: parsing JSON bodies into vectors, quarantining bad requests, predicting.

A request body is ``{"data": [[v1, ..., vW], ...]}``. Copies of one request id (retries)
collapse to the earliest; a request is valid when its body parses, its ``data`` holds at
least one vector and every vector has exactly W numbers. Valid requests explode into one
row per vector; invalid ones go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.operators.routing import first_copies

# The default reader also takes single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BODY_SCHEMA = "struct<data: array<array<double>>>"


def parse_requests(requests: DataFrame, width: int) -> DataFrame:
    """One row per distinct request id: ``request_id, received_at, deployment, data, reason``.

    ``reason`` is null for a valid request.
    """
    first = first_copies(requests)
    # The reader stops after the first value. Only a body that is one whole value fits both into
    # a list and into an object.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{BODY_SCHEMA}>", STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "struct<body: string>", STRICT_JSON)
    whole = (F.size("_listed") == 1) & held["body"].isNotNull()
    parsed = first.withColumn("_listed", listed).withColumn("data", F.when(whole, F.get("_listed", F.lit(0))["data"]))
    reason = (
        F.when(F.col("body").isNull(), F.lit("null body"))
        .when(F.col("data").isNull(), F.lit("unreadable json or no data array"))
        .when(F.size("data") == 0, F.lit("empty data"))
        .when(F.exists("data", lambda v: v.isNull() | (F.size(v) != width)), F.lit(f"vector width is not {width}"))
        .when(F.exists("data", lambda v: F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))), F.lit("non-numeric value"))
    )
    return parsed.select("request_id", "received_at", "deployment", "data", reason.alias("reason"))


def request_vectors(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``request_id, position, deployment, features`` and ``keep`` for every vector of a valid request."""
    return parsed.where(F.col("reason").isNull()).select(
        "request_id", "deployment", *keep, F.posexplode("data").alias("position", "features")
    ).select("request_id", F.col("position").cast("int"), "deployment", "features", *keep)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "reason")
