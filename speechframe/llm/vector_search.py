"""Nearest neighbours of vectors by beam search in sharded proximity graphs.

The vectors are dealt into shards of bounded size, and each shard gets a directed graph. A
vector is added by searching the graph for it: what the search visits are its candidate
neighbours. Pruning keeps a candidate only if no neighbour kept before is clearly closer to it
than the new vector is, so the edges lead in different directions and a search gets anywhere in
few steps. Edges back are added and pruned by the same rule.

Queries are packed into blocks and every block searches every shard, starting from the shard's
most central vector and following the best candidates found so far. The best of all shards are
then ranked by exact cosine.

All steps work on many vectors at once: searches advance together, one expansion per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.llm.embedding_links import unit_rows, usable
from speechframe.session import cut_lineage, ship_package

SHARD = 8_000
QUERIES_AT_ONCE = 500


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` closest vectors met, closest first, and their cosines.

    ``edges`` holds the neighbours of each vector, -1 where there are fewer. Missing results
    are -1 with cosine -inf.
    """
    n = len(queries)
    row = np.arange(n)[:, None]
    found = np.full((n, width), -1)
    scores = np.full((n, width), -np.inf)
    found[:, 0], scores[:, 0] = start, queries @ vectors[start]
    expanded = np.zeros((n, width), dtype=bool)
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)
    seen[:, [start, -1]] = True
    active = np.arange(n)
    while len(active):
        waiting = np.where(expanded[active] | (found[active] < 0), -np.inf, scores[active])
        best = waiting.argmax(axis=1)
        more = waiting[np.arange(len(active)), best] > -np.inf
        active, best = active[more], best[more]
        if not len(active):
            break
        expanded[active, best] = True
        near = edges[found[active, best]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        near = np.where(fresh, near, -1)
        score = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
        near, score = np.concatenate([found[active], near], axis=1), np.concatenate([scores[active], score], axis=1)
        done = np.concatenate([expanded[active], np.zeros(fresh.shape, bool)], axis=1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :width]
        at = row[: len(active)]
        found[active], scores[active], expanded[active] = near[at, order], score[at, order], done[at, order]
    found[scores == -np.inf] = -1
    return found, scores


def prune(vectors: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each vector ``of`` among its candidates (-1: none).

    Going from near to far, a candidate goes if ``slack`` times its squared distance to a
    neighbour already kept is not above its squared distance to the vector.
    """
    away = 2 - 2 * np.einsum("nd,nkd->nk", vectors[of], vectors[candidates])
    away[(candidates < 0) | (candidates == of[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    # A candidate may be listed twice; copies follow each other at distance 0 and prune each other.
    kept = np.full((len(of), degree), -1)
    every = np.arange(len(of))
    for place in range(degree):
        first = np.isfinite(away).argmax(axis=1)
        left = np.isfinite(away[every, first])
        if not left.any():
            break
        kept[left, place] = candidates[every, first][left]
        between = 2 - 2 * np.einsum("nd,nkd->nk", vectors[candidates[every, first]], vectors[candidates])
        away[(slack * between <= away) | (candidates == candidates[every, first][:, None])] = np.inf
        away[every, first] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = 32, width: int = 64, slack: float = 1.2, seed: int = 0) -> tuple[np.ndarray, int]:
    """The neighbours of each unit vector, and the vector to start searches from."""
    n = len(vectors)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    edges = np.full((n, degree), -1)
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        # Batches grow with the graph, so most vectors are added to a graph that has a shape.
        new = order[done : done + min(max(1, done), 512)]
        found, _ = beam_search(vectors, edges, start, vectors[new], width)
        edges[new] = prune(vectors, new, found, degree, slack)
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), int(count.max()) if len(count) else 0), -1)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for part in range(0, len(nodes), 512):
            some = nodes[part : part + 512]
            edges[some] = prune(vectors, some, np.concatenate([edges[some], back[part : part + 512]], axis=1), degree, slack)
        done += len(new)
    return edges, start


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shard's vectors and graph as one row."""
    shard, rows = None, []

    def built() -> pd.DataFrame:
        frame = pd.concat(rows)
        vectors = unit_rows(frame["vector"])
        edges, start = build_graph(vectors)
        packed = [x.tobytes() for x in (frame["node"].to_numpy(np.int64), vectors, edges.astype(np.int32))]
        return pd.DataFrame([(*shard, start, *packed)], columns=["size", "shard", "start", "nodes", "vectors", "edges"])

    for batch in batches:
        for now, part in batch.groupby(["size", "shard"], sort=False):
            if now != shard and rows:
                yield built()
                rows = []
            shard = now
            rows.append(part)
    if rows:
        yield built()


def nearest_vectors(
    df: DataFrame,
    queries: Column,
    k: int = 5,
    width: int = 160,
    vector: str = "embedding",
    row_id: str = "vec_id",
) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``row_id`` and ``score``, the cosine of the original
    vectors in double precision; ties go to the smaller id. All rows are indexed. Vectors that
    are null, zero or hold null or non-finite components take no part, nor do rows without an
    id; vectors are searched among those of their length. Rows with equal vectors are one
    entry of the index, which gives as many of them as can be among the nearest.
    """
    spark = df.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(row_id).alias("id"), F.transform(vector, lambda x: x + F.lit(0).cast("float")).alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("node", F.xxhash64("vector"))
    # A query needs k others, so k + 1 rows of one vector are enough. The rank limit applies
    # before rows are shuffled, however many share the vector.
    rank = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    few = rows.select("node", "id", "vector").withColumn("_rank", rank).where(F.col("_rank") <= k + 1)
    nodes = few.groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))
    nodes = cut_lineage(nodes.withColumn("size", F.size("vector")))

    shards = nodes.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    dealt = nodes.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("node", F.lit(1)), "shards"))
    index = cut_lineage(
        dealt.select("size", "shard", "node", "vector")
        .repartition(parts, "size", "shard")
        .sortWithinPartitions("size", "shard", "node")
        .mapInPandas(_index, "size int, shard long, start long, nodes binary, vectors binary, edges binary")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                vectors = np.frombuffer(row.vectors).reshape(-1, row.size)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(vectors), -1)
                names = np.frombuffer(row.nodes, np.int64)
                asked = unit_rows(pd.Series(list(row.asked)))
                found, scores = beam_search(vectors, edges, row.start, asked, width)
                found, scores = found[:, : k + 1], scores[:, : k + 1]
                there = found >= 0
                ids = np.repeat(np.asarray(row.ids), there.sum(axis=1))
                yield pd.DataFrame({"query_id": ids, "node": names[found[there]], "score": scores[there]})

    asking = rows.where("asks").select("id", "vector", F.size("vector").alias("size"))
    blocks = asking.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / QUERIES_AT_ONCE).alias("blocks"))
    packed = (
        asking.join(blocks, "size")
        .groupBy("size", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("_asked"))
        .select("size", "block", F.col("_asked.id").alias("ids"), F.col("_asked.vector").alias("asked"))
    )
    work = packed.join(shards, "size").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    pairs = work.join(index, ["size", "shard"]).select("size", "start", "nodes", "vectors", "edges", "ids", "asked")
    found = pairs.repartition(parts).mapInPandas(search, "query_id long, node long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.join(nodes.select("node", "ids"), "node")
        .select("query_id", "score", F.explode("ids").alias("id"))
        .where("id != query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(row_id), "score")
    )
