"""Small tables that the tests build."""

import random

from pyspark.sql import types as T

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=None, sources=None, first=0):
    rows = [
        (first + i, t, langs[i] if langs else "en", sources[i] if sources else "s", len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentence(rng: random.Random, n: int, words: list[str]) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def invented_words(rng: random.Random, n: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def with_odd_columns(df):
    """The same rows with more columns, named as operators might name their own."""
    extra = ["component", "component_id", "rank", "node", "set", "hash", "id", "n", "score", "start", "first", "piece"]
    return df.selectExpr("*", *(f"cast(null as string) as {c}" for c in extra if c not in df.columns))


def empty_like(df):
    return df.sparkSession.createDataFrame([], T.StructType(df.schema.fields))
