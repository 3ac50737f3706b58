import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from speechframe.llm import packing
from tests.llm.helpers import documents, empty_like, invented_words, sentence, with_odd_columns

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("text", [
    "", "   ", "Plain words, here.\nAnd there", "İSTANBUL ΣΑΣ", "x́ ́y \xe9\x85\xa0z", "日本語 12½ 3²",
    "We'LL don't", "a" * 3000, "\x00\x1c ok", "a<|endoftext|>b", "tab\tand\r\nbreak",
])
def test_ids_equal_those_of_the_tokenizer(text):
    with open(TOKENIZER, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    ids = np.frombuffer(next(words.encode([text])), np.uint32).tolist()
    assert ids == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_a_large_vocabulary_is_encoded_once():
    with open(TOKENIZER, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    vocabulary = ["".join(w) for w in itertools.islice(itertools.product("abcdefgh", repeat=7), 300_000)]
    text = " ".join(vocabulary)
    first = list(words.encode([text]))
    words.tokenizer = None  # whatever is still to be encoded fails from here on
    assert list(words.encode([text])) == first


def fewest_sequences(counts, capacity):
    """A lower bound: no two pieces of more than half a sequence fit together, and what they
    leave free takes only pieces that are small enough."""
    best = 0
    for small in range(capacity // 2 + 1):
        alone = sum(c for n, c in counts.items() if n > capacity - small)
        free = sum((capacity - n) * c for n, c in counts.items() if capacity / 2 < n <= capacity - small)
        halves = sum(c for n, c in counts.items() if capacity / 2 < n <= capacity - small)
        rest = sum(n * c for n, c in counts.items() if small <= n <= capacity / 2) - free
        best = max(best, alone + halves + max(0, math.ceil(rest / capacity)))
    return best


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(rng.integers(1, 40)) for n in rng.integers(1, 400, 150)}
    plan = packing.plan_sequences(counts, 400)
    placed = Counter()
    for combination, times in plan:
        assert sum(combination) <= 400 and times > 0
        for n in combination:
            placed[n] += times
    assert placed == counts
    least = fewest_sequences(counts, 400)
    assert sum(times for _, times in plan) <= least * 1.02 + 1


def test_few_large_pieces_reach_the_optimum():
    assert sum(n for _, n in packing.plan_sequences({6: 3, 4: 3, 10: 2}, 10)) == 5
    assert packing.plan_sequences({}, 10) == []


def test_sequences_are_gapless_and_whole(spark):
    rng = random.Random(1)
    words = invented_words(rng, 300)
    texts = [None, "", *(sentence(rng, rng.randint(1, 300), words) for _ in range(60)), sentence(rng, 4000, words)]
    docs = with_odd_columns(documents(spark, texts + texts[5:9]))
    packed = packing.pack_documents(docs, TOKENIZER, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, pieces in packed.groupby("doc_id"):
        text = (texts + texts[5:9])[doc]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        pieces = pieces.sort_values("piece")
        assert list(pieces["piece"]) == list(range(math.ceil(len(ids) / 512)))
        for piece in pieces.itertuples():
            part = ids[piece.start : piece.start + piece.length]
            assert piece.start == piece.piece * 512 and len(part) == piece.length
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    assert packed["doc_id"].nunique() == len(texts) + 4
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 512
    assert packing.pack_documents(empty_like(docs), TOKENIZER).count() == 0
