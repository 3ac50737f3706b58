"""Near-duplicate embeddings: pairs of vectors with a high cosine, and the groups they form.

Random hyperplanes give every vector a short code per table, the sides it lies on. Vectors with
a small angle agree on a code in at least one of the tables almost surely, so only vectors with
an equal code are compared, exactly and in double precision. A pair that meets in several
tables counts in the first one.

Equal vectors are handled once. A code that very many vectors share is cut into blocks, and
pairs of blocks go to different tasks; what leaves a task are counts per vector and a spanning
forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.llm.components import connected_components
from speechframe.llm.forest import spanning_forest
from speechframe.session import cut_lineage, ship_package

#: Most vectors that one task compares with each other, or with as many others.
BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors scaled to length 1, one per row."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    # Scaling by the largest component first keeps squares of extreme values finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(tables: int, bits: int, seed: int):
    @F.pandas_udf("array<int>")
    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out: list = [None] * len(batch)
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes):
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                sides = (unit_rows(batch[sizes == size]) @ planes > 0).reshape(-1, tables, bits)
                for i, code in zip(np.flatnonzero(sizes == size), (sides << np.arange(bits)).sum(axis=2, dtype=np.int32)):
                    out[i] = code
            yield pd.Series(out)

    return codes


def _links_within(least: float, table: int, side: np.ndarray, within: bool, node, copies, units, codes) -> list[tuple]:
    """Counts of links per vector and a forest of links, of pairs first met in ``table``."""
    left, right = (np.arange(len(node)),) * 2 if within else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    counts = np.zeros(len(node), np.int64)
    pairs = []
    for start in range(0, len(left), 256):
        some = left[start : start + 256]
        i, j = np.nonzero(units[some] @ units[right].T >= least)
        i, j = some[i], right[j]
        if within:
            i, j = i[i < j], j[i < j]
        if len(i):
            new = (codes[i, :table] != codes[j, :table]).all(axis=1)
            i, j = i[new], j[new]
            np.add.at(counts, i, copies[j])
            np.add.at(counts, j, copies[i])
            pairs.append(np.stack([i, j], axis=1))
    if not pairs:
        return []
    linked = np.flatnonzero(counts)
    total = [(n, None, c) for n, c in zip(node[linked].tolist(), counts[linked].tolist())]
    return total + [(x, y, 0) for x, y in spanning_forest(np.concatenate(pairs), node)]


def _compare(least: float):
    place = ["label", "table", "code", "x", "y"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, out = None, [], []

        def finish() -> None:
            parts = held[0] if len(held) == 1 else [np.concatenate(column) for column in zip(*held)]
            if len(parts[0]) > 1:
                side, *rest = parts
                out.extend(_links_within(least, int(key[2]), side, key[4] == key[5], *rest))

        def frame() -> pd.DataFrame:
            a, b, links = zip(*out) if out else ((), (), ())
            out.clear()
            return pd.DataFrame({"a": a, "b": pd.array(b, "Int64"), "links": links})

        for batch in batches:
            for size, rows in batch.groupby("size", sort=False):
                units, codes = unit_rows(rows["vector"]), np.stack(list(rows["codes"]))
                keys = [rows[c].to_numpy() for c in place]
                columns = [*(rows[c].to_numpy() for c in ("side", "node", "copies")), units, codes]
                new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
                cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(rows)]
                for start, end in zip(cuts[:-1], cuts[1:]):
                    label, table, code, x, y = (k[start] for k in keys)
                    if (now := (label, size, table, code, x, y)) != key:
                        if held:
                            finish()
                        key, held = now, []
                    held.append([column[start:end] for column in columns])
            yield frame()
        if held:
            finish()
            yield frame()

    return compare


def linked_vectors(
    df: DataFrame,
    least: float = 0.98,
    tables: int = 24,
    bits: int = 14,
    seed: int = 0,
    vector: str = "embedding",
    label: str = "label",
    row_id: str = "vec_id",
) -> DataFrame:
    """For every row: ``row_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when they have the same label, which is not null, and a cosine of at least
    ``least``. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable by links and ``kept`` says that it is the row's own. Vectors that
    are null, zero or hold null or non-finite components link with nothing, nor do vectors
    of different length. Repeated rows link with each other. With the default tables, a pair
    right at a cosine of 0.98 is missed about once in 100,000, closer pairs more rarely.
    """
    spark = df.sparkSession
    ship_package(spark)
    found = F.col(label).isNotNull() & usable(F.col(vector))
    rows = df.select(F.col(row_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), found.alias("usable"))
    # Adding 0 makes -0 and 0 equal.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    one_each = rows.where("usable").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")
    )
    one_each = cut_lineage(one_each.withColumn("codes", _codes(tables, bits, seed)("vector")))

    met = one_each.select("label", F.size("vector").alias("size"), "node", "copies", "vector", "codes", F.posexplode("codes").alias("table", "code"))
    place = ["label", "size", "table", "code"]
    large = met.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    large = large.select(*place, F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks"))
    dealt = (
        met.join(large, place)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other"), "side": (F.col("block") > F.col("other")).cast("int")})
        .drop("block", "other")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = ["size", "label", "table", "code", "x", "y"]
    links = cut_lineage(
        dealt.repartition(parts, *group).sortWithinPartitions(*group).mapInPandas(_compare(least), "a long, b long, links long")
    )
    counts = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("b is not null")).select("node", "component")
    known = one_each.select("node", "copies", "first").join(counts, "node", "left").join(groups, "node", "left")
    known = cut_lineage(known.withColumn("component", F.coalesce("component", "node")))
    smallest = known.groupBy("component").agg(F.min("first").alias("smallest"))
    known = known.join(smallest, "component").select("node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("smallest", "id")
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(row_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
