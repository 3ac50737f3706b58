"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup side that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(side)`` when it holds at most ``max_rows`` rows, else ``side`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for small code
    tables; beyond the limit the join is left to the planner (shuffle join with AQE).
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def bounded_broadcasts(sides: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several sides, checked together in one job."""
    probes = [
        side.limit(max_rows + 1).select(F.lit(i).alias("_side")) for i, side in enumerate(sides)
    ]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    sizes = {r["_side"]: r["n"] for r in union.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(side) if sizes.get(i, 0) <= max_rows else side for i, side in enumerate(sides)]
