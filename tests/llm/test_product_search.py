import numpy as np
import pytest
from pyspark.sql import functions as F

from speechframe.llm import product_search
from tests.llm.helpers import empty_like, rows

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double, cell int"
ODD = [None, [], [None] * 16, [float("nan")] * 16, [float("-inf")] + [1.0] * 15, [0.0] * 16, [1.0, 2.0], [-1.0] * 16]


def by_hand(vectors, asks, k):
    """Every query against every vector, with Python's integers."""
    used = {}
    for i, v in enumerate(vectors):
        if v is not None and all(x is not None and np.isfinite(np.float32(x)) for x in v):
            used[i] = [int(np.floor(float(np.float32(x)) * 256)) for x in v]
    out = []
    for q in used:
        if asks(q):
            scored = sorted((-sum(a * b for a, b in zip(used[q], used[i])), i) for i in used if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out, key=repr)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, None, None, None) for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((25, 16)) * 3
    near = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in rng.uniform(0, 0.3, 30)]
    return near + [near[0]] * 60 + ODD


@pytest.mark.parametrize("group", [product_search.GROUP, 12])
def test_results_match_every_product(spark, vectors, group):
    found = product_search.best_products(table(spark, vectors), F.col("vec_id") % 5 == 0, group=group)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert rows(found) == by_hand(vectors, lambda i: i % 5 == 0, 5)


def test_nothing_is_lost_where_bounds_leave_most_vectors_out(spark):
    """Tight clusters far apart, with one group of queries for each."""
    rng = np.random.default_rng(2)
    clusters = [(np.eye(16)[c] * 20 + rng.standard_normal(16) * 0.01).tolist() for c in range(8) for _ in range(40)]
    found = product_search.best_products(table(spark, clusters), F.lit(True), group=40)
    assert rows(found) == by_hand(clusters, lambda i: True, 5)


def test_few_rows_huge_components_and_empty_tables(spark):
    few = [[1e30, 2.0], [1e30, -1.0], [1.0, 1.0]]
    found = {(r.query_id, r.vec_id): r.score for r in product_search.best_products(table(spark, few), F.lit(True)).collect()}
    assert len(found) == 6 and found[0, 1] == 2**63 - 1
    assert rows(product_search.best_products(empty_like(table(spark, few)), F.lit(True))) == []
    assert rows(product_search.best_products(table(spark, few), F.lit(False))) == []
    assert rows(product_search.best_products(table(spark, few[:1]), F.lit(True))) == []
