import random
import re

import numpy as np
import pytest

from speechframe.llm import similarity_join
from speechframe.llm.components import connected_components
from speechframe.llm.shingles import Shingler
from tests.llm.helpers import documents, empty_like, invented_words, rows, sentence, with_odd_columns


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size, percent):
    """Size of set and smallest reachable index for each text, over all pairs."""
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and group[j] < group[i] and 100 * len(a & b) >= percent * len(a | b):
                    group[i], changed = group[j], True
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def edited(rng, text, words, changes):
    parts = text.split(" ")
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = rng.choice(words)
    return " ".join(parts)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 75)])
def test_components_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    words = invented_words(rng, 400)
    passage = sentence(rng, 60, words)
    texts = [None, "", " \t\n", "One", "one", "one two", "One  Two", "É é", "é é"]
    for n in (8, 15, 40, 120, 400):
        original = sentence(rng, n, words)
        texts += [original, original.upper().lower(), *(edited(rng, original, words, k) for k in (1, 1, 2, 3, 5, 8, n // 12 + 1))]
    texts += [f"{sentence(rng, rng.randint(5, 90), words)} {passage}" for _ in range(25)]
    found = similarity_join.similar_documents(with_odd_columns(documents(spark, texts)), size, percent)
    assert rows(found.select("doc_id", "n_shingles", "component_id")) == sorted(components(texts, size, percent), key=repr)
    firsts = found.where("is_first and n_shingles > 0")
    assert firsts.count() == found.where("n_shingles > 0").select("component_id").distinct().count()


def test_large_group_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 4_000)
    rng = random.Random(5)
    words = invented_words(rng, 300)
    original = sentence(rng, 60, words)
    texts = [edited(rng, original, words, rng.randint(0, 3)) for _ in range(80)]
    found = similarity_join.similar_documents(documents(spark, texts), 3, 80)
    assert rows(found.select("doc_id", "n_shingles", "component_id")) == sorted(components(texts, 3, 80), key=repr)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, "other words"), (None, None)], "doc_id long, text string")
    found = rows(similarity_join.similar_documents(docs).select("doc_id", "component_id"))
    assert found == sorted([(None, 3), (3, 3), (3, 3), (2, 2), (None, None)], key=repr)
    assert similarity_join.similar_documents(empty_like(docs)).count() == 0


def test_shingles_of_texts_longer_than_a_slice():
    rng = random.Random(7)
    text = sentence(rng, 400_000, invented_words(rng, 3000))
    short, long = Shingler(4).sets(["x", text])
    assert len(long) == len(shingles(text, 4)) and len(short) == 1
    assert set(Shingler(4).sets([text[:5000]])[0].tolist()[:-1]) - set(long.tolist()) <= set(Shingler(4).sets([text[4950:5000]])[0].tolist())


@pytest.mark.parametrize("percent", [75, 80, 85])
def test_linked_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    signatures = similarity_join.PartSignatures(percent)
    for _ in range(300):
        n = int(rng.integers(3, 400))
        common = rng.integers(1, 2**63, n, dtype=np.uint64)
        spare = n * (100 - percent) // percent
        left = int(rng.integers(0, spare + 1))
        a, b = (np.concatenate([common, rng.integers(1, 2**63, k, dtype=np.uint64)]) for k in (left, spare - left))
        if spare:
            assert np.intersect1d(signatures(np.sort(a)), signatures(np.sort(b))).size


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 50 + i) for i in range(40)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = dict.fromkeys(range(31), 0) | dict.fromkeys([100, *range(50, 90)], 50) | {200: 200, 201: 200}
    assert found == want
