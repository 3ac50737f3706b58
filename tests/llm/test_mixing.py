import random

import pytest
from pyspark.sql import functions as F

from speechframe.llm import mixing
from tests.llm.helpers import documents, empty_like, rows, with_odd_columns


def shared_out(budget, room, weights):
    """A budget split by weight; whoever holds less than its share passes the rest on."""
    given, open_ = dict.fromkeys(room, 0.0), [k for k in room if weights[k] > 0]
    while open_:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if room[k] * total <= budget * weights[k]]
        for k in full or open_:
            given[k] = room[k] if full else budget * weights[k] / total
        budget -= sum(room[k] for k in full)
        open_ = [k for k in open_ if k not in full] if full else []
    return given


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts, langs, sources = [], [], []
    for _ in range(3000):
        lang = rng.choice(["en", "en", "en", "de", "fr"])
        source = rng.choice(["a"] * 6 + ["b", "c"]) if lang == "en" else rng.choice("ab")
        texts.append("w " * rng.randint(1, 9))
        langs.append(lang)
        sources.append(source)
    return with_odd_columns(documents(spark, texts, langs, sources)).cache()


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.7, 1), (0.9, 3), (1.0, 1)])
def test_leaves_follow_their_budgets(corpus, share, epochs):
    weights = {("en",): 1, ("de",): 3, ("fr",): 2, ("*", "b"): 4, ("fr", "a"): 0}
    mixed = mixing.mix_sources(corpus, levels(), weights, share, epochs, seed=3)
    supply = {(r[0], r[1]): r[2] for r in corpus.groupBy("lang", "source").agg(F.sum(mixing.whitespace_tokens())).collect()}
    leaf = {k: 0.0 if k == ("fr", "a") else 4.0 if k[1] == "b" else 1.0 for k in supply}
    room = {k: v * epochs if leaf[k] else 0 for k, v in supply.items()}
    langs = {x: sum(v for k, v in room.items() if k[0] == x) for x in ("en", "de", "fr")}
    top = shared_out(share * sum(supply.values()), langs, {"en": 1, "de": 3, "fr": 2})
    used = {(r[0], r[1]): r[2] for r in mixed.groupBy("lang", "source").agg(F.sum(F.col("mix_tokens") * F.col("mix_copies"))).collect()}
    for lang, budget in top.items():
        for k, v in shared_out(budget, {k: v for k, v in room.items() if k[0] == lang}, leaf).items():
            assert v - 10 <= used.get(k, 0) <= v + 1e-6, (k, v, used.get(k))
    assert mixed.agg(F.max("mix_copies")).first()[0] <= epochs
    assert mixed.select("doc_id").distinct().count() == mixed.count()


def test_seed_decides_the_order(corpus):
    chosen = [rows(mixing.mix_sources(corpus, levels(), {}, 0.2, seed=s).select("doc_id")) for s in (1, 1, 2)]
    assert chosen[0] == chosen[1] != chosen[2]


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a b", "a b", "x " * 100_000], [None, "en", None, None, "en"], [None, "s", "s", "s", None])
    assert mixing.mix_sources(docs.union(docs), levels(), {}, 1.0).where("mix_tokens > 0").count() == 6
    assert mixing.mix_sources(empty_like(docs), levels(), {}, 0.5).count() == 0


def test_plan_runs_no_python(corpus):
    plan = mixing.mix_sources(corpus, levels(), {}, 0.5)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
