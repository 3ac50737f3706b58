import numpy as np
import pytest
from pyspark.sql import functions as F

from speechframe.llm import embedding_links, vector_search
from tests.llm.helpers import empty_like, rows

SCHEMA = "vec_id long, embedding array<float>, label int, component long, score double"


def cosines(vectors):
    rows = np.array(vectors, dtype=np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    near = [c + rng.standard_normal(16) * s for c in centres for s in (0, 0.02, 0.1, 0.15, 0.2)]
    return [*map(list, near), *[list(centres[0])] * 30]


ODD = [
    (None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([float("inf")] + [1.0] * 15, 1), ([1.0, 2.0], 1), ([1.0] * 16, None), ([1.0] * 16, None),
]


def table(spark, vectors, labels):
    data = [(i, [float(x) for x in v], l) for i, (v, l) in enumerate(zip(vectors, labels))]
    data += [(len(vectors) + i, v, l) for i, (v, l) in enumerate(ODD)]
    return spark.createDataFrame([(*row, None, None) for row in data], SCHEMA)


@pytest.mark.parametrize("block", [1024, 7])
def test_links_match_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    labels = [i // 5 % 3 for i in range(len(vectors) - 30)] + [0] * 30
    linked = (cosines(vectors) >= 0.98) & (np.array(labels)[:, None] == labels)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.where(linked, component, len(vectors)).min(axis=1)
    want = [(i, int(linked[i].sum()) - 1, int(c), bool(i == c)) for i, c in enumerate(component)]
    want += [(i, 0, i, True) for i in range(len(vectors), len(vectors) + len(ODD))]
    bits = 14 if block == 1024 else 4
    found = embedding_links.linked_vectors(table(spark, vectors, labels), bits=bits)
    assert rows(found) == sorted(want, key=repr)


def test_no_vectors(spark, vectors):
    none = empty_like(table(spark, vectors[:1], [1]))
    assert embedding_links.linked_vectors(none).count() == 0
    assert vector_search.nearest_vectors(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("shard", [8000, 60])
def test_search_recall_and_scores(spark, vectors, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    found = vector_search.nearest_vectors(table(spark, vectors, [0] * len(vectors)), F.col("vec_id") % 10 == 0).toPandas()
    exact, hits = cosines(vectors), 0
    assert set(found["query_id"]) - set(range(len(vectors))) <= {len(vectors) + 7, len(vectors) + 8}
    for query in range(0, len(vectors), 10):
        mine = found[found["query_id"] == query].sort_values("rank")
        assert list(mine["rank"]) == [1, 2, 3, 4, 5] and query not in set(mine["vec_id"])
        inside = mine[mine["vec_id"] < len(vectors)]
        assert np.allclose(inside["score"], exact[query, inside["vec_id"]], atol=1e-9)
        others = sorted((-round(s, 9), i) for i, s in enumerate(exact[query]) if i != query)[:5]
        hits += len({i for _, i in others} & set(mine["vec_id"]))
    assert hits / (5 * len(range(0, len(vectors), 10))) >= 0.9


def test_few_vectors_are_all_found(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)]) for i in (3, 1, 2)] + [(9, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(few, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 9), (2, 2), (3, 3)]
