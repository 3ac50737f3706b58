"""Language identification with unigram piece models summed over all segmentations.

Every language has one probability per piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; its probability under a language is the sum over all of them, which
a forward pass over the letters computes without listing them. A text's likelihood is the
product over its words.

The probabilities are learned by expectation maximisation: each pass adds up how often every
piece is expected to be used in the words of a language, over all segmentations.

Words repeat, so a task scores each distinct word once and looks it up from then on.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.session import cut_lineage, ship_package

#: Longer runs of letters are scored in stretches of this many letters.
LONGEST_WORD = 31
_WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
_WORD_START = "▁"
_SLICE = 1 << 20
_CACHED_WORDS = 200_000
_WORDS_AT_ONCE = 400_000
_SLOT_BITS = 19
_HIGH, _LOW, _MASK = np.uint64(64 - _SLOT_BITS), np.uint64(20), np.uint64((1 << _SLOT_BITS) - 1)
_HASH = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A piece vocabulary that looks up all substrings of many words at once."""

    def __init__(self, pieces: Iterable[str]):
        self.names = sorted(set(pieces))
        self.longest = max(map(len, self.names), default=0)
        self.absent, self.unknown = len(self.names), len(self.names) + 1
        keys = np.array([self._key(p) for p in self.names] + [0, 0], dtype=np.uint64)
        self.keys = keys
        # Two direct-address tables; pieces that lose their slot in the first use the second,
        # and the few that lose both are compared one by one.
        self.first = np.full(1 << _SLOT_BITS, self.absent, dtype=np.int32)
        self.second = np.full(1 << _SLOT_BITS, self.absent, dtype=np.int32)
        self.rest = []
        for i, key in enumerate(keys[: self.absent]):
            for table, slot in ((self.first, key >> _HIGH), (self.second, key >> _LOW & _MASK)):
                if table[slot] == self.absent:
                    table[slot] = i
                    break
            else:
                self.rest.append(i)

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for letter in piece:
            key = (key + ord(letter) + 1) * int(_HASH) & 0xFFFFFFFFFFFFFFFF
        return key

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        found = self.first[keys >> _HIGH]
        missed = self.keys[found] != keys
        other = self.second[keys[missed] >> _LOW & _MASK]
        found[missed] = np.where(self.keys[other] == keys[missed], other, self.absent)
        for i in self.rest:
            found[keys == self.keys[i]] = i
        return found

    def lattice(self, letters: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Piece of each word between two positions, for words of one length (rows of code points)."""
        n = letters.shape[1]
        codes = letters.astype(np.uint64) + np.uint64(1)
        keys = np.zeros((len(letters), n), dtype=np.uint64)
        edges = {}
        for length in range(1, min(n, self.longest) + 1):
            keys = (keys[:, : n - length + 1] + codes[:, length - 1 :]) * _HASH
            found = self.lookup(keys.ravel()).reshape(keys.shape)
            if length == 1:
                found[found == self.absent] = self.unknown
            for start in range(n - length + 1):
                if length == 1 or (found[:, start] != self.absent).any():
                    edges[start, start + length] = found[:, start]
        return edges


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices and code points of the words of each length, with a word start before each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        where = np.flatnonzero(lengths == n)
        for part in np.array_split(where, len(where) // 20_000 + 1):
            text = "".join(_WORD_START + words[i] for i in part)
            yield part, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(part), n + 1)


def _forward(edges: dict, n: int, size: int, chances: np.ndarray) -> list[np.ndarray]:
    at = [np.ones((size, chances.shape[1]))] + [np.zeros((size, chances.shape[1])) for _ in range(n)]
    for (start, end), piece in sorted(edges.items(), key=lambda e: e[0][1]):
        at[end] += at[start] * chances[piece]
    return at


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word under each language, summed over all segmentations."""
    scores = np.zeros((len(words), chances.shape[1]))
    for where, letters in _by_length(words):
        n = letters.shape[1]
        scores[where] = np.log(_forward(pieces.lattice(letters), n, len(where), chances)[n])
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each language is expected to use each piece in ``counts`` of these words."""
    total = np.zeros_like(chances)
    for where, letters in _by_length(words):
        n, edges = letters.shape[1], pieces.lattice(letters)
        ahead = _forward(edges, n, len(where), chances)
        behind = [np.zeros_like(ahead[0]) for _ in range(n)] + [np.ones_like(ahead[0])]
        weight = counts[where] / ahead[n]
        for (start, end), piece in sorted(edges.items(), key=lambda e: -e[0][0]):
            share = chances[piece] * behind[end]
            behind[start] += share
            share *= ahead[start] * weight
            for language in range(total.shape[1]):
                total[:, language] += np.bincount(piece, share[:, language], len(total))
    return total


def _words(text: str) -> Iterator[list[str]]:
    for start in range(0, len(text), _SLICE):
        yield _WORD.findall(unicodedata.normalize("NFKC", text[start : start + _SLICE]).lower())


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model file that stand for text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray


class Scorer:
    """Scores texts under a model, each distinct word once while it stays in a bounded cache."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > _CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        new = list(words.difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, word_scores(new, self.model.pieces, self.model.chances)])

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The most likely language of each text and its probability among those learned."""
        texts = list(texts)
        totals = np.zeros((len(texts), len(self.model.languages)))
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, words in ((i, words) for i, text in enumerate(texts) for words in _words(text or "")):
            waiting.append((i, words))
            size += len(words)
            if size > _WORDS_AT_ONCE:
                self._add(waiting, totals)
                waiting, size = [], 0
        self._add(waiting, totals)
        return [self._best(text, total) for text, total in zip(texts, totals)]

    def _add(self, waiting: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
        self._learn(set().union(*(words for _, words in waiting)))
        for i, words in waiting:
            totals[i] += self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)

    def _best(self, text: str | None, total: np.ndarray) -> tuple[str, float]:
        if not text or not len(total) or not any(map(str.isalpha, text)):
            return "und", 0.0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def train_languages(
    df: DataFrame,
    vocabulary: Iterable[str],
    text: str = "text",
    lang: str = "lang",
    row_id: str = "doc_id",
    docs_per_language: int = 500,
    passes: int = 3,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Piece probabilities per language from a sample of the labelled rows of ``df``.

    The sample holds about ``docs_per_language`` rows of each language, picked by a hash of
    ``row_id``, and does not grow with the table. Rows without text or language are left out.
    Without labelled rows the model has no languages and predicts ``und``.
    """
    spark = df.sparkSession
    ship_package(spark)
    labelled = df.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(row_id), F.lit(17)).alias("_pick")
    ).where("text is not null and lang is not null")
    found = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(found), Pieces(vocabulary)
    chances = np.full((len(pieces.names) + 2, len(languages)), 1 / (len(pieces.names) + 1))
    chances[pieces.absent] = 0
    if not languages:
        return LanguageModel(languages, pieces, chances)
    share = F.create_map(*(F.lit(x) for k, n in found.items() for x in (k, min(1.0, docs_per_language / n))))
    sample = cut_lineage(
        labelled.where(F.pmod("_pick", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("text", "lang")
    )
    for _ in range(passes):
        model = spark.sparkContext.broadcast((languages, pieces, chances))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            languages, pieces, chances = model.value
            column = {k: i for i, k in enumerate(languages)}
            seen: dict[str, Counter] = defaultdict(Counter)
            for batch in batches:
                for text, lang in zip(batch["text"], batch["lang"]):
                    for words in _words(text):
                        seen[lang].update(words)
            words = sorted(set().union(*seen.values()))
            index = {w: i for i, w in enumerate(words)}
            counts = np.zeros((len(words), len(languages)))
            for lang, found in seen.items():
                counts[[index[w] for w in found], column[lang]] = list(found.values())
            total = expected_pieces(words, counts, pieces, chances)
            piece, language = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "language": language, "n": total[piece, language]})

        used = sample.mapInPandas(expect, "piece long, language long, n double")
        rows = used.groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        total = np.full_like(chances, smoothing)
        total[rows["piece"], rows["language"]] += rows["n"]
        total[pieces.absent] = 0
        chances = total / total.sum(axis=0)
        # A letter that the vocabulary lacks says nothing about the language.
        chances[pieces.unknown] = chances[pieces.unknown].min()
    return LanguageModel(languages, pieces, chances)


def identify_language(df: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A column ``struct<lang_pred, score>`` for the whole text of each row of ``df``.

    ``score`` is the probability of the language among those learned. A text that is null or
    has no letters is ``und`` with score 0; equal likelihoods go to the first language in
    alphabetical order.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame(scorer.predict(batch), columns=["lang_pred", "score"])

    # Otherwise a filter on the prediction would compute it a second time.
    return predicted.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
