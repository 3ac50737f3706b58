"""Repeated passages removed from documents, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier in the corpus.
Sorting all suffixes would show every such string, but moves each byte of the corpus many
times over. Here suffixes are sorted in buckets, and only where there is something to find:

1. Every string of ``length`` bytes is filed under one short gram inside it, chosen by content,
   so equal strings are filed under equal grams. Neighbouring strings mostly share their gram,
   and only one entry per gram and document is compared. Grams found once are done with.
2. The strings under the other grams are brought together by gram. Each bucket is refined by
   the fingerprints of the whole strings, which are put together from those of later offsets.
   All but the first string of a refined bucket are repeats.
3. A passage that many documents share puts all of them under one gram. The strings under such
   a common gram are brought together by their own fingerprints instead, and each task first
   sorts out those that start earlier among its own, so no task receives a whole group.

Equal documents are handled once: all but the first are repeats from end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.shingles import BASE, BYTE_VALUES, powers, mixed
from speechframe.session import cut_lineage, ship_package

_GRAM = 24
_SEGMENT = 1 << 20
_KEYS_AT_ONCE = 1_000_000
_STRINGS_AT_ONCE = 300_000
_BYTES_AT_ONCE = 16_000_000
_MOST_COMMON = 1_000_000
_U = np.uint64
_SHARED = 0
_FIRST_ID = -(1 << 63)


class Fingerprints:
    """Fingerprints of all strings of one length in a sequence of bytes."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, dtype=_U)

    def __call__(self, codes: np.ndarray, length: int) -> np.ndarray:
        if len(codes) >= len(self.up):
            self.up, self.down = powers(BASE, len(codes) + 1), powers(pow(BASE, -1, 1 << 64), len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=_U)
        np.cumsum(BYTE_VALUES[codes] * self.up[: len(codes)], out=sums[1:])
        return mixed((sums[length:] - sums[:-length]) * self.down[: len(codes) - length + 1])


def filed_strings(data: bytes, length: int, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes with a common gram: first start, end of starts, gram."""
    found = []
    for base in range(0, max(len(data) - length + 1, 0), _SEGMENT):
        codes = np.frombuffer(data, np.uint8)[base : base + _SEGMENT + length - 1]
        grams = prints(codes, _GRAM)
        # The gram with the smallest fingerprint, and of equal ones the first.
        ranked = grams >> _U(24) << _U(24) | np.arange(len(grams), dtype=_U)
        window, span = length - _GRAM + 1, 1
        while span < window:
            step = min(span, window - span)
            ranked = np.minimum(ranked[:-step], ranked[step:])
            span += step
        new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        gram = grams[(ranked[new] & _U(0xFFFFFF)).astype(np.int64)]
        found.append((new + base, np.append(new[1:], len(ranked)) + base, gram))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, _U)
    return tuple(np.concatenate(part) for part in zip(*found))


def _shared_grams(grams: np.ndarray, docs: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each gram once, to be sent on, with its number of strings, and the documents of those found more than once."""
    order = np.lexsort((docs, grams))
    grams, docs = grams[order], docs[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)]
    if len(grams):
        strings = np.add.reduceat(strings[order], np.flatnonzero(new))
    once = new | np.concatenate([[True], docs[1:] != docs[:-1]])[: len(grams)]
    grams, docs, new = grams[once], docs[once], new[once]
    starts = np.flatnonzero(new)
    size = np.diff(np.append(starts, len(grams)))
    shared = (size > 1) | (docs[new] == _SHARED)
    if len(starts):
        shared |= np.add.reduceat(docs == _SHARED, starts) > 0
    told = np.repeat(shared, size) & (docs != _SHARED)
    told = np.stack([docs[told], grams[told].view(np.int64)], axis=1)
    return grams[new], np.where(shared, _SHARED, docs[new]), strings, told


def _packed(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(ends)):
        rows = order[ends[b] : ends[b + 1]]
        yield (int(b), *(column[rows].tobytes() for column in columns))


def _ranges(ordered: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(ordered)) + 1).tolist(), len(ordered)]
    return list(zip(cuts[:-1], cuts[1:]))


def _find_shared(texts: DataFrame, length: int, common: int) -> DataFrame:
    """Rows ``doc``, ``gram`` for the grams of each text that occur more than once.

    Grams with more than ``common`` strings have one more row, with ``_SHARED`` as ``doc``.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts

    def arise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints, grams, docs, strings, seen, held = Fingerprints(), [], [], [], set(), 0

        def dealt() -> pd.DataFrame:
            keys, owners, sizes, told = _shared_grams(*map(np.concatenate, (grams, docs, strings)))
            rows = [(*row, b"") for row in _packed((keys % _U(buckets)).astype(np.int64), buckets, keys, owners, sizes)]
            rows += [(held % buckets, b"", b"", b"", told.tobytes())]
            return pd.DataFrame(rows, columns=["bucket", "grams", "docs", "strings", "told"])

        for batch in batches:
            for text, doc in zip(batch["text"], batch["doc"]):
                if doc in seen:
                    continue
                seen.add(doc)
                starts, ends, filed = filed_strings(text.encode(), length, prints)
                found, at, count = np.unique(filed, return_inverse=True, return_counts=True)
                again = found[count > 1]
                grams += [found, again]
                docs += [np.full(len(found), doc, np.int64), np.full(len(again), _SHARED, np.int64)]
                strings += [np.bincount(at, ends - starts, len(found)).astype(np.int64), np.zeros(len(again), np.int64)]
                held += len(found)
                if held > _KEYS_AT_ONCE:
                    yield dealt()
                    grams, docs, strings, held = [], [], [], 0
        if held:
            yield dealt()

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, docs, strings = [np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            grams += [np.frombuffer(x, _U) for x in batch["grams"]]
            docs += [np.frombuffer(x, np.int64) for x in batch["docs"]]
            strings += [np.frombuffer(x, np.int64) for x in batch["strings"]]
            yield pd.DataFrame(np.frombuffer(b"".join(batch["told"]), np.int64).reshape(-1, 2), columns=["doc", "gram"])
        keys, _, sizes, told = _shared_grams(*map(np.concatenate, (grams, docs, strings)))
        yield pd.DataFrame(told, columns=["doc", "gram"])
        yield pd.DataFrame({"doc": _SHARED, "gram": keys[sizes > common].view(np.int64)})

    dealt = texts.mapInPandas(arise, "bucket long, grams binary, docs binary, strings binary, told binary")
    return dealt.repartition(parts, "bucket").mapInPandas(meet, "doc long, gram long")


def named_strings(starts: np.ndarray, ends: np.ndarray, slices: list[bytes], length: int, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of some runs: fingerprint, index of run, and start."""
    sizes = ends - starts
    run = np.repeat(np.arange(len(starts)), sizes)
    start = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[run]
    # The slices lie behind each other; strings across two of them are left out.
    offset = np.cumsum([0, *map(len, slices)])[:-1]
    return prints(np.frombuffer(b"".join(slices), np.uint8), length)[offset[run] + start - starts[run]], run, start


def start_earlier(names: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each string also starts earlier: under a smaller id, or before under the same."""
    order = np.lexsort((starts, ids, names))
    new = np.concatenate([[True], np.diff(names[order]) != 0])[: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return later


def _stretches(docs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rows of document, start and end for the bytes of some strings, neighbours taken together."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    first = np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)])[: len(docs)]
    last = np.append(first[1:], True)[: len(docs)]
    return np.stack([docs[first], starts[first], starts[last] + length], axis=1)


def _find_repeats(texts: DataFrame, length: int, common: np.ndarray) -> DataFrame:
    """Rows ``doc``, ``start``, ``end`` for bytes of ``texts`` that repeat earlier ones.

    Strings under the grams in ``common``, which are in order, are dealt by their own fingerprints.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    # A row holds runs with their bytes, or strings (keys are fingerprints, no bytes), or stretches found.
    columns = ["bucket", "keys", "docs", "ids", "starts", "ends", "bytes", "found"]
    result = ["doc", "start", "end"]

    def packed_runs(numbers: list[tuple[np.ndarray, ...]], slices: list[bytes]) -> pd.DataFrame:
        values = [np.concatenate(column) for column in zip(*numbers)]
        bucket = (values[0] % _U(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        rows = (
            (*row, b"".join([slices[i] for i in order[start:end].tolist()]), b"")
            for row, (start, end) in zip(_packed(bucket, buckets, *values), _ranges(bucket[order]))
        )
        return pd.DataFrame(list(rows), columns=columns)

    def packed_strings(numbers: list[tuple[np.ndarray, ...]], slices: list[bytes], prints: Fingerprints) -> pd.DataFrame:
        _, docs, ids, starts, ends = (np.concatenate(column) for column in zip(*numbers))
        names, run, start = named_strings(starts, ends, slices, length, prints)
        later = start_earlier(names, ids[run], start)
        found = _stretches(docs[run[later]], start[later], length)
        names, run, start = names[~later], run[~later], start[~later]
        bucket = (names % _U(buckets)).astype(np.int64)
        rows = [(*row, b"", b"", b"") for row in _packed(bucket, buckets, names, docs[run], ids[run], start)]
        rows.append((int(bucket[0]), *[b""] * 6, found.tobytes()))
        return pd.DataFrame(rows, columns=columns)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints = Fingerprints()
        runs, strings = ([], []), ([], [])
        held = named = 0
        for batch in batches:
            for text, doc, order, shared in zip(batch["text"], batch["doc"], batch["order"], batch["grams"]):
                data = text.encode()
                starts, ends, grams = filed_strings(data, length, prints)
                kept = np.isin(grams, np.asarray(shared, np.int64).view(_U))
                often = np.searchsorted(common, grams, "right") > np.searchsorted(common, grams)
                for (numbers, slices), some in ((runs, kept & ~often), (strings, kept & often)):
                    if some.any():
                        n = np.count_nonzero(some)
                        numbers.append((grams[some], np.full(n, doc, np.int64), np.full(n, order, np.int64), starts[some], ends[some]))
                        slices += [data[start : end + length - 1] for start, end in zip(starts[some].tolist(), ends[some].tolist())]
                sizes = ends - starts
                held += int((sizes + length)[kept & ~often].sum())
                named += int(sizes[kept & often].sum())
                if held > _BYTES_AT_ONCE:
                    yield packed_runs(*runs)
                    runs, held = ([], []), 0
                if named > _KEYS_AT_ONCE:
                    yield packed_strings(*strings, prints)
                    strings, named = ([], []), 0
        if held:
            yield packed_runs(*runs)
        if named:
            yield packed_strings(*strings, prints)

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints = Fingerprints()
        numbers: list[list[np.ndarray]] = [[] for _ in range(5)]
        strings: list[list[np.ndarray]] = [[] for _ in range(4)]
        slices: list[bytes] = []
        for batch in batches:
            yield pd.DataFrame(np.frombuffer(b"".join(batch["found"]), np.int64).reshape(-1, 3), columns=result)
            for row in batch[columns[1:-1]].itertuples(index=False):
                values = [np.frombuffer(row[0], _U), *(np.frombuffer(x, np.int64) for x in row[1:5])]
                for kept, value in zip(numbers if row[5] else strings, values):
                    kept.append(value)
                if row[5]:
                    ends = np.cumsum(values[4] - values[3] + length - 1)
                    slices += [row[5][a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        if strings[0]:
            names, docs, ids, starts = map(np.concatenate, strings)
            later = start_earlier(names, ids, starts)
            yield pd.DataFrame(_stretches(docs[later], starts[later], length), columns=result)
        if not slices:
            return
        grams, docs, ids, starts, ends = map(np.concatenate, numbers)
        order = np.argsort(grams, kind="stable")
        total = np.cumsum((ends - starts)[order])
        new = np.flatnonzero(np.concatenate([[True], np.diff(grams[order]) != 0]))
        # As many whole buckets at a time as fit the bound.
        cuts = [0]
        for at in new[1:]:
            if total[at - 1] - (total[cuts[-1] - 1] if cuts[-1] else 0) > _STRINGS_AT_ONCE:
                cuts.append(int(at))
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            some = order[a:b]
            names, run, start = named_strings(starts[some], ends[some], [slices[i] for i in some], length, prints)
            later = start_earlier(names, ids[some][run], start)
            yield pd.DataFrame(_stretches(docs[some][run[later]], start[later], length), columns=result)

    dealt = texts.mapInPandas(cut, ", ".join(["bucket long", *(f"{name} binary" for name in columns[1:])]))
    return dealt.repartition(parts, "bucket").mapInPandas(refine, "doc long, start long, end long")


def without_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of separate stretches taken out."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    out = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(np.diff(np.concatenate([[0], out.astype(np.int8)])) == 1))
    return np.frombuffer(data, np.uint8)[~out].tobytes(), spans


def remove_repeats(df: DataFrame, length: int = 100, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """For every row: ``row_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    ``kept`` is what remains of the UTF-8 bytes of the whole text without those that lie in a
    string of ``length`` bytes starting earlier: in a row with a smaller id, or before in the
    same text. Null texts count as empty and null ids as the smallest. Rows with equal id and
    text are both kept; different texts with one id are ordered by where a string starts.
    """
    ship_package(df.sparkSession)
    docs = df.select(F.col(row_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("order", F.coalesce(F.col("id").cast("long"), F.lit(_FIRST_ID))).withColumn(
        "doc", F.coalesce(F.nullif(F.xxhash64("text"), F.lit(_SHARED)), F.lit(1))
    )
    firsts = cut_lineage(docs.groupBy("doc").agg(F.min("order").alias("order"), F.max(F.octet_length("text")).alias("size")))
    # Few enough grams lie above this bound to send them to every task.
    common = max(_STRINGS_AT_ONCE, (firsts.agg(F.sum("size")).first()[0] or 0) // _MOST_COMMON)
    firsts = firsts.drop("size")
    long = docs.where(F.octet_length("text") >= length)
    shared = cut_lineage(_find_shared(long.select("text", "doc"), length, common).groupBy("doc").agg(F.collect_set("gram").alias("grams")))
    often = shared.where(F.col("doc") == _SHARED).first()
    often = np.sort(np.array(often["grams"] if often else [], np.int64).view(_U))
    # Both joins move the same columns of all texts, so Spark shuffles the texts once.
    held = docs.join(firsts.join(shared, "doc"), ["doc", "order"]).select("id", "text", "doc", "order", "grams")
    ranges = _find_repeats(held, length, often).groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    ranges = firsts.join(ranges, "doc", "left").withColumn("first", F.lit(True))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def removed(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, starts, ends in batches:
            rows = []
            for text, first, start, end in zip(texts, firsts, starts, ends):
                data = text.encode()
                if first:
                    kept, spans = without_ranges(data, start, end) if start is not None else (data, 0)
                else:
                    kept, spans = (b"", 1) if len(data) >= length else (data, 0)
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    done = docs.join(ranges, ["doc", "order"], "left").withColumn("_done", removed("text", F.coalesce("first", F.lit(False)), "starts", "ends"))
    return done.select(F.col("id").alias(row_id), "_done.*")
