"""Routing jobs: which deployment answers each scoring request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechframe.operators import routing as ops
from speechframe.sources.tables import read_table


def route_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Deployment of every distinct request: pinned if it exists, else by traffic split."""
    return ops.route_traffic(
        read_table(spark, folder, "score_requests"), read_table(spark, folder, "deployments")
    )
