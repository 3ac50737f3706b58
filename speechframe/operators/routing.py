"""Traffic routing of scoring requests across deployments.

Unpinned requests are spread by a hash of their id into 100 buckets; deployments own
contiguous bucket ranges sized by their traffic percentage, laid end to end in
deployment-name order. The bucket table has at most 100 rows, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions.hashing import seeded_hash
from speechframe.operators.joins import bounded_broadcast

N_BUCKETS = 100


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per request id: its earliest copy (ties: the smallest body, nulls last)."""
    order = F.struct(
        F.col("received_at"), F.col("body").isNull().alias("_nb"), F.col("body")
    )
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "deployment", "body"), order).alias("r")
    )
    return first.select("request_id", "r.received_at", "r.deployment", "r.body")


def bucket_table(deployments: DataFrame) -> DataFrame:
    """``bucket, deployment`` for the buckets 0..99 owned by each deployment."""
    ordered = Window.orderBy("deployment").rowsBetween(Window.unboundedPreceding, -1)
    # One row per deployment: the cumulative window runs over the small deployment table.
    ranges = deployments.select(
        "deployment",
        F.coalesce(F.sum("traffic_percent").over(ordered), F.lit(0)).cast("int").alias("lo"),
        F.col("traffic_percent").cast("int").alias("pct"),
    )
    return ranges.where(F.col("pct") > 0).select(
        F.explode(F.sequence(F.col("lo"), F.col("lo") + F.col("pct") - 1)).alias("bucket"),
        F.col("deployment").alias("routed"),
    ).where(F.col("bucket") < N_BUCKETS)


def route_traffic(requests: DataFrame, deployments: DataFrame, seed: int = 0) -> DataFrame:
    """``request_id, deployment``: pinned deployments that exist are kept, others hashed."""
    first = first_copies(requests)
    known = bounded_broadcast(deployments.select(F.col("deployment").alias("pinned"), F.lit(True).alias("_ok")))
    buckets = F.broadcast(bucket_table(deployments))
    with_pin = first.join(known, first["deployment"] == known["pinned"], "left")
    hashed = with_pin.withColumn("bucket", (seeded_hash(F.col("request_id"), seed) % N_BUCKETS).cast("int"))
    routed = hashed.join(buckets, "bucket", "left")
    return routed.select(
        "request_id",
        F.when(F.col("_ok"), F.col("pinned")).otherwise(F.col("routed")).alias("deployment"),
    )
