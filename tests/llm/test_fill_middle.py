import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from speechframe.llm import fill_middle
from tests.llm.helpers import documents, empty_like, with_odd_columns

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    """Form, output, tokens and characters of prefix and middle, one text at a time."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return "plain", text, len(tokens), None, None
    if h[3] % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(tokens), len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(tokens), len(prefix), len(middle)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = ["a", "é", "日", "😀", " ", " ", "\n", "\t", "\x0b", " ", "<", "P", ">", "<P", "S>", "\x00", "\x1f"]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(600)]
    return made + [None, "", " ", "\n\n", "a", "x <M> y", "<P", ">", "word " * 70_000, "ü" * 300_000] * 3


def results(docs):
    done = docs.select("doc_id", "text", fill_middle.fill_in_middle(docs).alias("_x"))
    back = done.withColumn("_back", fill_middle.original_text(done, F.col("_x.output"), F.col("_x.form")))
    return back.select("doc_id", "text", "_x.form", "_x.output", "_x.n", "_x.prefix_chars", "_x.middle_chars", "_back").collect()


def test_every_text_is_rearranged_as_by_hand_and_comes_back(spark, texts):
    found = results(with_odd_columns(documents(spark, texts)).coalesce(2))
    assert len(found) == len(texts)
    for doc_id, text, *got, back in found:
        assert tuple(got) == by_hand(doc_id, text)
        assert back == (text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_windows_of_any_size_give_the_same_bytes(texts, monkeypatch):
    import numpy as np

    raw = [(t or "").encode() for t in texts[:300]]
    data = np.frombuffer(b"".join(raw), np.uint8)
    bounds = np.cumsum([0, *map(len, raw)])
    forms = np.array(["psm", "spm", "plain"])[np.arange(len(raw)) % 3]
    forms[[("<" in (t or "")) or not t for t in texts[:300]]] = "plain"
    draws = np.random.default_rng(0).integers(0, 1 << 32, (len(raw), 2))
    whole = fill_middle.rearrange(data, bounds, forms, draws)
    monkeypatch.setattr(fill_middle, "WINDOW", 7)
    for a, b in zip(whole, fill_middle.rearrange(data, bounds, forms, draws)):
        assert (a == b).all()
    back, back_bounds = fill_middle.restore(whole[0], whole[1], forms)
    assert (back == data).all() and (back_bounds == bounds).all()


def test_empty_tables_null_keys_and_other_seeds(spark):
    docs = documents(spark, ["a b c d"] * 40)
    assert results(empty_like(docs)) == []
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert {tuple(row[2:7]) for row in results(unnamed)} == {by_hand(None, "a b c d")}
    column = fill_middle.fill_in_middle(docs, seed=7, moved=100, suffix_first=0)
    assert {row[0] for row in docs.select(column["form"]).collect()} == {"psm"}
