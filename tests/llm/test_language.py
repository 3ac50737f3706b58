import itertools
import math
import os
import random

import numpy as np
import pytest

from speechframe.llm import language
from tests.llm.helpers import documents, empty_like, invented_words, rows, sentence

PIECES = ["▁", "a", "b", "c", "ab", "bc", "▁a", "▁ab", "abc"]


def every_cut(word):
    """All ways to cut a word into parts."""
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        parts, start = [], 0
        for i, cut in enumerate(cuts, 1):
            if cut:
                parts.append(word[start:i])
                start = i
        yield [*parts, word[start:]]


@pytest.fixture
def chances():
    pieces = language.Pieces(PIECES)
    values = np.random.default_rng(1).random((len(pieces.names) + 2, 2))
    values[pieces.absent] = 0
    return pieces, values


def listed(word, pieces, chances):
    """Each cut of a word, in pieces, with its probability per language."""
    for parts in every_cut("▁" + word):
        ids = [pieces.names.index(p) if p in pieces.names else pieces.unknown if len(p) == 1 else pieces.absent for p in parts]
        yield ids, np.prod(chances[ids], axis=0)


def test_word_score_sums_all_segmentations(chances):
    words = ["a", "abc", "aabbcc", "xaby", "cab"]
    scores = language.word_scores(words, *chances)
    for word, score in zip(words, scores):
        assert np.allclose(np.exp(score), sum(p for _, p in listed(word, *chances)))


def test_expected_pieces_match_enumeration(chances):
    words, counts = ["abc", "xab", "b"], np.array([[2.0, 1.0], [0.0, 3.0], [1.0, 0.0]])
    want = np.zeros_like(chances[1])
    for word, count in zip(words, counts):
        cuts = list(listed(word, *chances))
        total = sum(p for _, p in cuts)
        for ids, p in cuts:
            np.add.at(want, ids, count * p / total)
    assert np.allclose(language.expected_pieces(words, counts, *chances), want)


def test_pieces_are_found_by_fingerprint():
    words = sorted(set(invented_words(random.Random(2), 40_000)))
    pieces = language.Pieces(words)
    keys = np.array([pieces._key(w) for w in words], dtype=np.uint64)
    assert (pieces.lookup(keys) == np.arange(len(words))).all()


@pytest.fixture(scope="module")
def vocabulary():
    return language.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_held_out_accuracy(spark, folder, vocabulary):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.train_languages(docs.where("doc_id % 4 != 2"), vocabulary)
    held_out = docs.where("doc_id % 4 = 2 and lang is not null")
    found = held_out.select("lang", language.identify_language(held_out, model).alias("p")).collect()
    judged = [r for r in found if r["p"]["lang_pred"] != "und"]
    assert len(judged) > 100
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in judged) / len(judged) > 0.97


def test_odd_texts(spark, vocabulary):
    rng = random.Random(3)
    north, south = invented_words(rng, 50, "aeioklmn"), invented_words(rng, 50, "uyrstzxw")
    texts = [sentence(rng, 30, north) for _ in range(20)] + [sentence(rng, 30, south) for _ in range(20)]
    docs = documents(spark, texts, ["no"] * 20 + ["so"] * 20)
    model = language.train_languages(docs, vocabulary)
    odd = documents(spark, [None, "", " 12 ²½ _!", north[0] * 3000 + " 日", texts[0] * 900, texts[-1].upper()])
    found = rows(odd.select("doc_id", language.identify_language(odd, model).alias("p")).select("doc_id", "p.*"))
    assert [r[1] for r in found] == ["und", "und", "und", "no", "no", "so"]
    assert all(0 <= r[2] <= 1 and math.isfinite(r[2]) for r in found)
    assert [r[2] for r in found[:3]] == [0.0] * 3


def test_nothing_to_learn_from(spark, vocabulary):
    docs = documents(spark, ["some words"])
    model = language.train_languages(empty_like(docs), vocabulary)
    assert docs.select(language.identify_language(docs, model).alias("p")).first()["p"]["lang_pred"] == "und"
