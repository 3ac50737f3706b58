"""Exact best inner products of integer vectors, joined over Voronoi cells.

A bounded set of vectors serves as pivots, and every vector belongs to the cell of its nearest
pivot. Per cell a summary is kept: how far its vectors reach from the pivot, and the few nearest
to it. Each query's products with the summarised vectors show what its results must reach.

Queries of neighbouring cells are packed into groups of bounded size, known by their centre, the
distance of the farthest query from it and the least that any of them must reach. A cell or a
vector goes only to the groups whose queries it could still serve by the triangle inequality;
each group then compares what it was sent. Nothing that could be a result is left out, so the
results are exact. Vectors without any structure leave nothing to skip: then every group is sent
every vector, which is why groups are as large as memory allows.

A group is worked on by several tasks, each with its own share of the vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.session import cut_lineage, ship_package

#: At most so many pivots, and so many numbers in all that their summaries hold.
PIVOTS = 256
SUMMARY_NUMBERS = 2_000_000
#: Queries in a group, as long as that gives no more groups than the second number.
GROUP = 8_192
GROUPS = 2_048
_AT_ONCE = 1_024
_EXACT = 2**53
_LOWEST = np.iinfo(np.int64).min


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows, held within the range of a long."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if largest < _EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    exact = a.astype(object) @ b.T.astype(object)
    return np.clip(exact, _LOWEST, np.iinfo(np.int64).max).astype(np.int64)


def best_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, np.invert(scores), query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _neighbours_in_a_row(pivots: np.ndarray) -> np.ndarray:
    """The pivots in an order in which each is followed by the nearest one left."""
    left = list(range(1, len(pivots)))
    order = [0]
    while left:
        away = ((pivots[left] - pivots[order[-1]]).astype(float) ** 2).sum(axis=1)
        order.append(left.pop(int(away.argmin())))
    return pivots[order]


def best_products(
    df: DataFrame,
    queries: Column,
    k: int = 5,
    scale: int = 256,
    vector: str = "embedding",
    row_id: str = "vec_id",
    group: int = GROUP,
) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row where ``queries`` holds.

    Each component x becomes the integer ``floor(scale * x)``. Returns ``query_id``, ``rank``
    from 1, ``row_id`` and ``score`` as a long; ties go to the smaller id, and a query with fewer
    candidates gets them all. All rows are candidates except those with the query's own id.

    Rows without an id (an integer) take no part, nor do vectors that are null or hold null or
    non-finite components. Vectors of different lengths are compared as if the shorter ended in
    zeros. Scores beyond the range of a long are given as its bound.
    """
    spark = df.sparkSession
    ship_package(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = df.select(F.col(row_id).cast("long").alias("id"), whole.alias("vector"), queries.alias("asks"), finite.alias("finite"))
    rows = rows.where("id is not null and vector is not null and finite").select("id", "vector", "asks")
    shape = rows.agg(F.max(F.size("vector")).alias("width"), F.count_if("asks").alias("asked")).first()
    width = max(shape.width or 0, 1)

    some = rows.orderBy(F.xxhash64("id"), "id").limit(max(1, min(PIVOTS, SUMMARY_NUMBERS // (width * (k + 2)))))
    pivots = [np.pad(np.array(r.vector, np.int64), (0, width - len(r.vector))) for r in some.select("vector").distinct().collect()]
    pivots = _neighbours_in_a_row(np.array(sorted(map(tuple, pivots)), np.int64).reshape(-1, width)) if pivots else np.zeros((1, width), np.int64)

    def nearest_pivot(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x, p = vectors.astype(float), pivots.astype(float)
        cell = ((p**2).sum(axis=1) - 2 * x @ p.T).argmin(axis=1)
        return cell, np.sqrt(((x - p[cell]) ** 2).sum(axis=1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = nearest_pivot(matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], [*batch.schema.names, "cell", "away"])

    # No query needs more than k + 1 rows of one vector. The rank limit applies before rows are
    # shuffled, however many share the vector.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.select("id", "vector").withColumn("_rank", rank).where(F.col("_rank") <= k + 1).drop("_rank")
    placed = cut_lineage(few.mapInArrow(place, "id long, vector array<long>, cell int, away double"))

    central = F.row_number().over(Window.partitionBy("cell").orderBy("away", "id"))
    known = placed.withColumn("_rank", central).where(F.col("_rank") <= k + 1).select("id", "vector").toArrow()
    known_ids = known.column("id").to_numpy()
    known = matrix(known.column("vector").combine_chunks(), width) if len(known_ids) else np.zeros((0, width), np.int64)
    reach = np.full(len(pivots), -1.0)
    for r in placed.groupBy("cell").agg(F.max("away").alias("away")).collect():
        reach[r.cell] = r.away

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cell of each query and the score that its results reach at least."""
        for batch in batches:
            vectors, ids = matrix(batch.column("vector"), width), batch.column("id").to_numpy()
            least = np.full(len(ids), _LOWEST)
            if len(known_ids) > k:
                for first in range(0, len(ids), _AT_ONCE):
                    part = slice(first, first + _AT_ONCE)
                    scores = np.where(known_ids == ids[part, None], _LOWEST, products(vectors[part], known))
                    least[part] = np.partition(scores, -k, axis=1)[:, -k]
            cell = pa.array(nearest_pivot(vectors)[0], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cell, pa.array(least)], [*batch.schema.names, "cell", "least"])

    asked = rows.where("asks").select("id", "vector").distinct()
    asked = cut_lineage(asked.mapInArrow(ask, "id long, vector array<long>, cell int, least long"))
    size = max(group, -(-shape.asked // GROUPS))
    before, offsets = 0, []
    for r in asked.groupBy("cell").count().orderBy("cell").collect():
        offsets.append((r.cell, before, r["count"]))
        before += r["count"]
    offsets = F.broadcast(spark.createDataFrame(offsets, "cell int, before long, n long"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = matrix(pa.array(rows["vector"], pa.list_(pa.int64())), width)
        centre = vectors.mean(axis=0)
        away = np.sqrt(((vectors - centre) ** 2).sum(axis=1)).max()
        data = [x.tobytes() for x in (rows["id"].to_numpy(np.int64), vectors, rows["least"].to_numpy(np.int64))]
        return pd.DataFrame([(rows["group"].iloc[0], *data, centre, away, rows["least"].min())])

    in_row = F.col("before") + F.pmod(F.xxhash64("id"), "n")
    groups = cut_lineage(
        asked.join(offsets, "cell")
        .select("id", "vector", "least", F.floor(in_row / size).cast("int").alias("group"))
        .groupBy("group")
        .applyInPandas(pack, "group int, ids binary, vectors binary, least binary, centre array<double>, away double, lowest long")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summaries = groups.select("group", "centre", "away", "lowest").orderBy("group").collect()
    shares = max(1, parts // max(1, len(summaries)))
    lengths = np.sqrt((pivots.astype(float) ** 2).sum(axis=1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to the groups that it could serve, packed by group."""
        for batch in batches:
            ids, cells = batch.column("id").to_numpy(), batch.column("cell").to_numpy()
            vectors = matrix(batch.column("vector"), width)
            length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
            for s in summaries:
                centre = np.array(s.centre)
                # Rounding may not turn a result away.
                lowest = s.lowest - 1e-6 * (1 + abs(s.lowest))
                cell_open = pivots @ centre + np.sqrt(centre @ centre) * reach + s.away * (lengths + reach) >= lowest
                sent = np.flatnonzero(cell_open[cells])
                sent = sent[vectors[sent] @ centre + s.away * length[sent] >= lowest]
                if len(sent):
                    data = [[ids[sent].tobytes()], [vectors[sent].tobytes()], [b""]]
                    share = zlib.crc32(data[0][0]) % shares
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s.group], pa.int32()), pa.array([share], pa.int32()), pa.array([True]), *map(pa.array, data)],
                        ["group", "share", "data", "ids", "vectors", "least"],
                    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of what each group of queries was sent here; its queries come first."""
        asked, best = None, None

        def found() -> Iterator[pa.RecordBatch]:
            if best is not None:
                query, ids, scores = best
                yield pa.RecordBatch.from_arrays([pa.array(asked[0][query]), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])

        for batch in batches:
            for row in range(len(batch)):
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), np.int64)
                vectors = np.frombuffer(batch.column("vectors")[row].as_buffer(), np.int64).reshape(-1, width)
                if not batch.column("data")[row].as_py():
                    yield from found()
                    # The buffers belong to this batch, so what outlives it is copied.
                    asked = ids.copy(), vectors.copy(), np.frombuffer(batch.column("least")[row].as_buffer(), np.int64).copy()
                    best = tuple(np.zeros(0, np.int64) for _ in range(3))
                    continue
                for first in range(0, len(asked[0]), _AT_ONCE):
                    part = slice(first, first + _AT_ONCE)
                    for start in range(0, len(ids), _AT_ONCE):
                        some = slice(start, start + _AT_ONCE)
                        scores = products(asked[1][part], vectors[some])
                        q, x = np.nonzero((scores >= asked[2][part, None]) & (asked[0][part, None] != ids[some]))
                        new = q + first, ids[some][x], scores[q, x]
                        best = tuple(np.concatenate(pair) for pair in zip(best, new))
                        if len(best[0]) > 2 * k * len(asked[0]):
                            kept = best_of_each(*best, k)
                            best = tuple(column[kept] for column in best)
                if len(best[0]):
                    kept = best_of_each(*best, k)
                    best = tuple(column[kept] for column in best)
                    query, count = np.unique(best[0], return_counts=True)
                    full = query[count == k]
                    worst = best[2][np.searchsorted(best[0], full, side="right") - 1]
                    asked[2][full] = np.maximum(asked[2][full], worst)
        yield from found()

    columns = "group int, share int, data boolean, ids binary, vectors binary, least binary"
    questions = groups.select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(False).alias("data"), "ids", "vectors", "least"
    )
    work = questions.union(placed.mapInArrow(send, columns)).repartition(parts, "group", "share")
    results = work.sortWithinPartitions("group", "share", "data").mapInArrow(solve, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = results.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(row_id), "score")
