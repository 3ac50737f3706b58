import hashlib
import random

import pytest
from pyspark.accumulators import AccumulatorParam

from speechframe.llm import repeats
from tests.llm.helpers import documents, empty_like, invented_words, rows, sentence, with_odd_columns


def plainly(texts, length):
    """Every string of every text looked up among all earlier ones."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(data[p : p + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=repr)


class Longest(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, one, other):
        return [max(one + other, default=0)]


@pytest.mark.parametrize("length", [100, 60])
def test_matches_plain_lookup(spark, length):
    rng = random.Random(length)
    words = invented_words(rng, 200) + ["é", "日本", "ß"]
    passages = [sentence(rng, 30, words) for _ in range(4)] + ["a" * 300, "ab" * 120, "x" * length]
    texts = [None, "", "short", "a" * (length - 1), "a" * length]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else sentence(rng, rng.randint(1, 40), words) for _ in range(4)]
        texts.append(" ".join(parts)[rng.randint(0, 60) :])
    texts += texts[20:25]
    found = repeats.remove_repeats(with_odd_columns(documents(spark, texts)), length)
    assert [(*r[:5], bytes(r[5])) for r in rows(found)] == plainly(texts, length)


def test_small_bounds_and_segments(spark, monkeypatch):
    for name, value in (("_SEGMENT", 500), ("_KEYS_AT_ONCE", 50), ("_STRINGS_AT_ONCE", 100)):
        monkeypatch.setattr(repeats, name, value)
    prints = repeats.Fingerprints()
    data = sentence(random.Random(1), 900, ["one", "two", "three"]).encode()
    starts, ends, grams = repeats.filed_strings(data, 100, prints)
    assert starts[0] == 0 and ends[-1] == len(data) - 99 and (starts[1:] == ends[:-1]).all()
    texts = [sentence(random.Random(i % 3), 300, ["one", "two", "three", str(i)]) for i in range(9)]
    found = repeats.remove_repeats(documents(spark, texts))
    assert [(*r[:5], bytes(r[5])) for r in rows(found)] == plainly(texts, 100)


def test_common_passage_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_STRINGS_AT_ONCE", 2_000)
    received = spark.sparkContext.accumulator([], Longest())
    compare = repeats.start_earlier

    def counted(names, ids, starts):
        received.add([len(names)])
        return compare(names, ids, starts)

    rng = random.Random(5)
    words = invented_words(rng, 3000)
    passage = sentence(rng, 30, words)
    texts = [f"{sentence(rng, 20, words)} {passage} {sentence(rng, 20, words)}" for _ in range(400)]
    monkeypatch.setattr(repeats, "start_earlier", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rows(repeats.remove_repeats(documents(spark, texts)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(*r[:5], bytes(r[5])) for r in found] == plainly(texts, 100)
    # Over 100 strings in each of the 400 documents lie in or across the passage.
    assert 0 < max(received.value) < 400 * 100 / 2


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "z" * 50 + "y" * 120), (4, "y" * 100), (4, "y" * 100)], "doc_id long, text string")
    found = {(r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect()}
    assert found == {(None, 20 + 99), (4, 100)}
    assert repeats.remove_repeats(empty_like(docs)).count() == 0
