"""Documents packed into training sequences of a fixed number of tokens.

Only lengths matter to a packing, and there are at most as many lengths as a sequence has
tokens. The packing is therefore planned on the histogram of lengths, which stays small for
any corpus: a plan says how many sequences to fill with which combination of lengths. Spark
then ranks the pieces of each length and hands every rank its place in the plan.

The plan solves a linear program over combinations. Each length has a price; a knapsack over
all lengths finds combinations worth the most at these prices, and lengths covered too little
so far become dearer for the next round (multiplicative weights). Rounding to whole sequences
leaves a few pieces, which are placed where they fit best.
"""

from __future__ import annotations

import array
import json
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.operators.ranking import exact_rank
from speechframe.session import cut_lineage, ship_package

_CACHED_WORDS = 500_000
_CHARS_AT_ONCE = 2_000_000

# Stands between words; no vocabulary is that large.
_NO_ID = b"\xff" * 4

# Byte-level vocabularies write each byte as a visible letter: printable bytes as themselves,
# the others as the letters from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[sorted(set(range(256)) - _PRINTABLE)] = range(256, 512 - len(_PRINTABLE))
_BYTE_LETTERS[ord("\n")] = ord("\n")

# The Latin-1 characters of the classes that split patterns use.
_LATIN = {
    f"\\p{{{kind}}}": "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind) for kind in "LN"
} | {r"\s": "\t\n\x0b\x0c\r \x85\xa0"}


class WordTokenizer:
    """Token ids of texts from a byte-pair tokenizer that first splits texts by a pattern.

    Its merges never cross a match of the pattern, and matches never hold white space. So each
    distinct word, and each distinct match within words, is encoded once while it stays in a
    bounded cache.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        for name, characters in _LATIN.items():
            pattern = pattern.replace(name, re.escape(characters))
        self.latin_pattern = re.compile(pattern + "|\n")
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > _CHARS_AT_ONCE or end == len(texts):
                split = [text.replace("\n", " ").split(" ") for text in texts[start:end]]
                if len(self.words) > _CACHED_WORDS:
                    self.words = {}
                self._learn(set().union(*split).difference(self.words))
                for words in split:
                    yield b"".join(map(self.words.__getitem__, words))
                start, size = end, 0

    def _learn(self, words: set[str]) -> None:
        special = {w for w in words if "<" in w and any(map(w.__contains__, self.special))}
        latin = [w for w in words if (w.isascii() or max(w) <= "\xff") and w not in special]
        if latin:
            # Latin letters have one normal form, so these words can be split all together.
            found = self.latin_pattern.findall("\n".join(latin).lower())
            ids = b"".join(map(self._encoded(found).__getitem__, found))
            self.words.update(zip(latin, ids.split(_NO_ID)))
        for word in words.difference(latin):
            if word in special:
                self.words[word] = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
            else:
                found = self.pattern.findall(self.tokenizer.normalizer.normalize_str(word))
                self.words[word] = b"".join(map(self._encoded(found).__getitem__, found))

    def _encoded(self, parts: list[str]) -> dict[str, bytes]:
        if len(self.parts) > _CACHED_WORDS:
            self.parts = {}
        self.parts["\n"] = _NO_ID
        new = list(set(parts).difference(self.parts))
        tokenize = self.tokenizer.model.tokenize
        letters = _BYTE_LETTERS[np.frombuffer("\n".join(new).encode(), dtype=np.uint8)].tobytes().decode("utf-16-le")
        for part, mapped in zip(new, letters.split("\n")):
            self.parts[part] = _packed([token.id for token in tokenize(mapped)])
        return self.parts


def _packed(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()


def _most_valuable(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size, the highest total price of lengths that fit, and the last length taken (0: none)."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    for size in range(1, capacity + 1):
        fitting = np.searchsorted(lengths, size, "right")
        best[size], last[size] = best[size - 1], 0
        if fitting:
            value = best[size - lengths[:fitting]] + prices[:fitting]
            i = fitting - 1 - int(value[::-1].argmax())
            if value[i] > best[size]:
                best[size], last[size] = value[i], lengths[i]
    return best, last


def _combinations(firsts: np.ndarray, last: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """For each first length, it and the lengths worth most in the rest of the sequence."""
    out = []
    for first in firsts.tolist():
        combination, room = [first], capacity - first
        while room > 0:
            if last[room]:
                combination.append(int(last[room]))
                room -= combination[-1]
            else:
                room -= 1
        out.append(tuple(sorted(combination, reverse=True)))
    return out


def plan_sequences(
    counts: Mapping[int, int], capacity: int, rounds: int = 40, rate: float = 0.5
) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences to fill with each; together, all pieces."""
    left = Counter({int(n): int(c) for n, c in counts.items() if c > 0})
    lengths = np.array(sorted(left), dtype=np.int64)
    need = np.array([left[n] for n in lengths.tolist()], dtype=float)
    index = {n: i for i, n in enumerate(lengths.tolist())}
    prices, covered = lengths / capacity, np.zeros(len(lengths))
    wanted: Counter = Counter()
    for done in range(1, rounds + 1 if len(lengths) else 1):
        best, last = _most_valuable(lengths, prices, capacity)
        for combination in _combinations(lengths, last, capacity):
            value = sum(prices[index[n]] for n in combination)
            if value < 0.98 * best[capacity]:
                continue
            uses = Counter(combination)
            amount = min(need[index[n]] / k for n, k in uses.items()) / rounds
            wanted[combination] += amount
            for n, k in uses.items():
                covered[index[n]] += amount * k
        prices = prices * np.exp(-rate * (covered / need * rounds / done - 1).clip(-1, 1))
        prices *= 1 / max(1e-12, prices.max())
    plan = []
    # Whole numbers: the fullest combinations first, as far as pieces of their lengths are left.
    for combination, amount in sorted(wanted.items(), key=lambda c: (-sum(c[0]), -c[1], c[0])):
        times = min(int(amount), *(left[n] // k for n, k in Counter(combination).items()))
        if times:
            plan.append((combination, times))
            for n in combination:
                left[n] -= times
    return plan + _fill_best(+left, capacity)


def _fill_best(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for what rounding left: the longest piece, then always the longest that fits."""
    plan = []
    lengths = np.array(sorted(left), dtype=np.int64)
    amounts = np.array([left[n] for n in lengths.tolist()], dtype=np.int64)
    while len(lengths):
        uses: Counter = Counter()
        room, at = capacity, len(lengths) - 1
        while at >= 0 and room > 0:
            at = min(at, int(np.searchsorted(lengths, room, "right")) - 1)
            if at >= 0:
                uses[at] += (k := min(int(amounts[at]), room // int(lengths[at])))
                room -= k * int(lengths[at])
                at -= 1
        times = min(int(amounts[i]) // k for i, k in uses.items())
        plan.append((tuple(int(lengths[i]) for i, k in uses.items() for _ in range(k)), times))
        for i, k in uses.items():
            amounts[i] -= times * k
        lengths, amounts = lengths[amounts > 0], amounts[amounts > 0]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces sorted by length go: from each rank on, one sequence further per piece, at one offset."""
    slots, sequence = [], 0
    for combination, times in plan:
        offset = 0
        for length in combination:
            slots.append((length, times, sequence, offset))
            offset += length
        sequence += times
    slots.sort()
    length, times, sequences, offsets = np.array(slots, dtype=np.int64).reshape(-1, 4).T
    return np.cumsum(times) - times, sequences, offsets


def token_pieces(df: DataFrame, tokenizer: str, end_id: int, capacity: int, text: str = "text") -> DataFrame:
    """Every row of ``df`` cut into pieces of at most ``capacity`` ids, ``end_id`` closing its text.

    Adds ``_piece``, ``_start``, ``_length`` and ``_crc32``. A null text counts as empty.
    ``tokenizer`` is the path of its definition; it must not join characters across spaces.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("n long, crcs array<long>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordTokenizer(definition.value)
        for batch in batches:
            rows = []
            for ids in words.encode(list(batch)):
                ids += end
                crcs = [zlib.crc32(ids[i : i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)]
                rows.append((len(ids) // 4, crcs))
            yield pd.DataFrame(rows, columns=["n", "crcs"])

    start = F.col("_piece").cast("long") * capacity
    return (
        df.withColumn("_ids", encoded(F.coalesce(F.col(text), F.lit(""))))
        .select(*(c for c in df.columns if c != text), F.col("_ids.n").alias("_n"), F.posexplode("_ids.crcs").alias("_piece", "_crc32"))
        .withColumn("_start", start)
        .withColumn("_length", F.least(F.lit(capacity), F.col("_n") - F.col("_start")))
        .drop("_n")
    )


def pack_documents(
    df: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    capacity: int = 4096,
    text: str = "text",
    row_id: str = "doc_id",
) -> DataFrame:
    """A place in a training sequence for every piece of every document.

    Returns ``row_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than a sequence are cut. Null texts count as empty and
    hold just the end id; repeated rows are packed each. An empty table gives an empty result.
    """
    pieces = cut_lineage(
        token_pieces(df.select(F.col(row_id).alias("_id"), F.col(text).alias("_text")), tokenizer, end_id, capacity, "_text")
    )
    counts = {r["_length"]: r["count"] for r in pieces.groupBy("_length").count().collect()}
    places = df.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(rank: pd.Series) -> pd.DataFrame:
        ranks, sequences, offsets = places.value
        position = rank.to_numpy() - 1
        slot = np.searchsorted(ranks, position, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + position - ranks[slot], "offset": offsets[slot]})

    return (
        exact_rank(pieces, ["_length", "_id", "_piece"], rank_col="_rank")
        .withColumn("_place", placed("_rank"))
        .select(
            F.col("_id").alias(row_id),
            F.col("_piece").alias("piece"),
            F.col("_start").alias("start"),
            F.col("_length").alias("length"),
            F.col("_crc32").alias("ids_crc32"),
            "_place.*",
        )
    )
