"""Exact Jaccard join of documents on word shingles.

Comparing all pairs is out of the question, and so is joining on single shingles, since some
passages stand in a large part of all documents. The join narrows down in steps, none of which
can lose a link:

1. Linked sets share most of their shingles. So a good part of those with the smallest
   fingerprints must occur in other sets too; sets where they don't link with nothing.
2. The others are split into parts by a hash of their shingles. Two sets that link differ in a
   bounded number of shingles. There are more parts than that, so they share a whole part.
   Sets that share parts, also through others, form a neighbourhood.
3. Inside a neighbourhood, similar sets are grouped and a matrix records which shingles occur
   in each group. A set's overlap with a group's shingles bounds its overlap with every member,
   so only groups that reach the bound are opened and compared exactly.

Equal sets are handled once. Large neighbourhoods are cut into blocks by size of set, and the
pairs of blocks that hold sets of similar size go to different tasks.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.llm.components import connected_components
from speechframe.llm.forest import spanning_forest
from speechframe.llm.shingles import Shingler, mixed
from speechframe.session import cut_lineage, ship_package

#: Sets that are less alike may differ in more shingles than there are parts to split them into.
LEAST_PERCENT = 75
#: Shingles of a neighbourhood that one task compares with each other or with as many others,
#: and how many shingles the handling of a set counts for.
BLOCK = 600_000
_PER_SET = 300
_GROUP = 32
_SHINGLES_AT_ONCE = 4096
_KEYS_AT_ONCE = 1_000_000
# One in so many shingles must be found in other sets too, beyond those in which linked sets may differ.
_ASKED = 10
_U = np.uint64


def _size_class(low: int, percent: int) -> tuple[int, int, int, int]:
    """Smallest and largest size from ``low`` on, most shingles in which linked sets differ, and parts."""
    high = max(low, low * 17 // 10)
    differ = 2 * high * (100 - percent) // (100 + percent)
    # Some parts of a small set are empty; more parts make up for them.
    for parts in range(differ + 2, 8 * differ + 9):
        empty = parts * np.exp(-low * percent / 100 / parts)
        if parts - differ - 1 >= empty + np.sqrt(empty):
            break
    return low, high, differ, parts


class PartSignatures:
    """Fingerprints of the parts of a set; linked sets that are not equal share at least one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.classes = [_size_class(1, percent)]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        found = []
        largest = len(shingles) * 100 // self.percent
        while self.classes[-1][1] < largest:
            self.classes.append(_size_class(self.classes[-1][1] + 1, self.percent))
        for low, high, differ, parts in self.classes:
            # A pair meets in the class of its larger set.
            if high < len(shingles) or low > largest or not differ:
                continue
            for seed in itertools.count():
                salt = mixed(np.array([low * 64 + seed], dtype=_U))
                keys = mixed(shingles ^ salt)
                part = ((keys >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)
                held = np.bincount(part, minlength=parts) > 0
                sums = np.bincount(part, keys & _U(0xFFFFFFFF), parts).astype(_U)
                more = np.bincount(part, keys * _U(0x9E3779B97F4A7C15) >> _U(32), parts).astype(_U)
                names = mixed(np.arange(parts, dtype=_U) + salt)
                found.append(mixed(mixed(sums + names) ^ more)[held])
                # With too many empty parts a shared one may be empty: split again. The other
                # set of a pair does the same or has a part of this split in common.
                if held.sum() > differ:
                    break
        return np.concatenate(found) if found else shingles[:0]


def _name(shingles: np.ndarray) -> int:
    """A fingerprint of the whole set, never 0."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True) or 1


def _dealt(keys: np.ndarray, sets: np.ndarray, more: np.ndarray, buckets: int) -> pd.DataFrame:
    """Keys with their sets, packed by bucket of key; ``more`` travels along unchanged."""
    bucket = (keys % _U(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [
        (b, keys[order[start:end]].tobytes(), sets[order[start:end]].tobytes(), b"")
        for b, (start, end) in enumerate(itertools.pairwise(ends))
        if end > start
    ]
    if len(more):
        rows.append((int(more[0, 0]) % buckets, b"", b"", more.tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "keys", "sets", "more"])


def _met(texts: DataFrame, size: int, keys_of: Callable, meet: Callable, schema: str) -> DataFrame:
    """Brings together, by key, the sets of ``texts`` that have it.

    ``keys_of(shingles)`` gives a set's keys. ``meet(keys, sets)`` takes what one task holds of
    both, first where they arise and then once more per key for all tasks. It returns what
    must still be sent on of them and pairs of numbers, which are the result.
    """
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def arise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        keys: list[np.ndarray] = []
        sets: list[np.ndarray] = []
        seen: set[int] = set()
        held = 0
        for batch in batches:
            for shingles in shingler.sets(list(batch["text"])):
                name = _name(shingles)
                if name not in seen:
                    seen.add(name)
                    keys.append(keys_of(shingles))
                    sets.append(np.full(len(keys[-1]), name, dtype=np.int64))
                    held += len(keys[-1])
            if held > _KEYS_AT_ONCE:
                yield _dealt(*meet(np.concatenate(keys), np.concatenate(sets)), 4 * parts)
                keys, sets, seen, held = [], [], set(), 0
        if held:
            yield _dealt(*meet(np.concatenate(keys), np.concatenate(sets)), 4 * parts)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sets = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        for batch in batches:
            keys += [np.frombuffer(x, _U) for x in batch["keys"]]
            sets += [np.frombuffer(x, np.int64) for x in batch["sets"]]
            yield pd.DataFrame(np.frombuffer(b"".join(batch["more"]), np.int64).reshape(-1, 2), columns=["a", "b"])
        yield pd.DataFrame(meet(np.concatenate(keys), np.concatenate(sets))[2], columns=["a", "b"])

    dealt = texts.mapInPandas(arise, "bucket long, keys binary, sets binary, more binary")
    return dealt.repartition(parts, "bucket").mapInPandas(join, schema)


def _first_of_each(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its smallest set, and links from its other sets to that one."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    first = sets[new][np.cumsum(new) - 1] if len(sets) else sets
    links = np.stack([sets, first], axis=1)[sets != first]
    return keys[new], sets[new], np.unique(links, axis=0)


#: Stands for sets that already know that a key is shared.
_COUNTED = 0


def _count_shared(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, and for each set how many of its keys other sets have too."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    once = new | np.concatenate([[True], sets[1:] != sets[:-1]])[: len(keys)]
    keys, sets, new = keys[once], sets[once], new[once]
    starts = np.flatnonzero(new)
    size = np.diff(np.append(starts, len(keys)))
    known = np.add.reduceat(sets == _COUNTED, starts) > 0 if len(starts) else new
    shared = (size > 1) | known
    owners, count = np.unique(sets[np.repeat(shared, size)], return_counts=True)
    counts = np.stack([owners, count], axis=1)[owners != _COUNTED]
    return keys[new], np.where(shared, _COUNTED, sets[new]), counts


def _may_link(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """How many of the smallest shingles of each ``set`` are ``shared``; see :func:`_asked`."""

    def smallest(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        return shingles[: n - -(-n * percent // 100) + n // _ASKED + 1]

    counts = _met(docs, size, smallest, _count_shared, "a long, b long")
    return counts.groupBy(F.col("a").alias("set")).agg(F.sum("b").alias("shared"))


def _asked(n: Column, percent: int) -> Column:
    """Shared shingles that a set of size ``n`` needs among its smallest to link with another.

    Of sets with an overlap of ``t``, the ``n - t + k`` smallest shingles have ``k`` in common;
    the partner's ``k`` may follow from a smaller size.
    """
    return F.floor(F.ceil(n * percent / 100) / _ASKED) + 1


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Adds the ``block`` of each set of an ``area``, and the ``least`` and ``most`` block it is compared with.

    Blocks follow the size ``n``. Sets of one size are spread over as many as they need.
    """
    weight = F.col("n") + _PER_SET
    area = Window.partitionBy("area")
    reach = int(np.log(100 / percent) * 1000) + 2
    by_size = area.orderBy((F.log("n") * 1000).cast("int"))
    sizes = sets.groupBy("area", "n").agg(F.count(F.lit(1)).alias("sets")).withColumn("all", F.col("sets") * weight)
    sizes = sizes.withColumn("before", F.sum("all").over(area.orderBy("n")) - F.col("all")).select(
        "area",
        "n",
        "sets",
        "before",
        F.min(F.floor(F.col("before") / BLOCK)).over(by_size.rangeBetween(-reach, 0)).alias("least"),
        F.max(F.floor((F.col("before") + F.col("all") - 1) / BLOCK)).over(by_size.rangeBetween(0, reach)).alias("most"),
    )
    place = F.col("before") + F.pmod(F.xxhash64("set"), F.col("sets")) * weight
    return sets.join(sizes, ["area", "n"]).withColumn("block", F.floor(place / BLOCK))


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs of sets with ``100 * intersection >= percent * union``."""
    order = sorted(range(len(right)), key=lambda i: int(right[i][0]))
    sets = [*left, *(right[i] for i in order)]
    sizes = np.array([len(s) for s in sets])
    n, groups = len(left), np.arange(0, len(right), _GROUP)
    owner = np.repeat(np.arange(len(sets)), sizes)
    names, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    cuts = np.arange(0, (int(column[-1]) if len(column) else -1) + 1 + _SHINGLES_AT_ONCE, _SHINGLES_AT_ONCE)

    def slices() -> Iterator[np.ndarray]:
        for low, start, end in zip(cuts, *(lambda at: (at[:-1], at[1:]))(np.searchsorted(column, cuts))):
            rows = np.zeros((len(sets), min(_SHINGLES_AT_ONCE, int(column[-1]) + 1 - low)), dtype=np.float32)
            rows[owner[start:end], column[start:end] - low] = 1
            yield rows

    bound = np.zeros((n, len(groups)))
    for rows in slices():
        bound += rows[:n] @ np.maximum.reduceat(rows[n:], groups, axis=0).T
    opened = 100 * bound >= percent * sizes[:n, None]
    common = np.zeros((n, len(right)))
    for rows in slices():
        for group, start in enumerate(groups):
            asks = np.flatnonzero(opened[:, group])
            if len(asks):
                members = slice(start, start + _GROUP)
                common[asks, members] += rows[asks] @ rows[n:][members].T
    union = sizes[:n, None] + sizes[n:] - common
    found = np.argwhere((100 * common >= percent * union) & (common > 0))
    found[:, 1] = np.array(order)[found[:, 1]]
    return found


def _exact_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets of each neighbourhood; ``members`` has ``area``, ``x``, ``y``, ``side``, ``set``, ``text``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        key, names, sides, sets = None, [], [], []

        def links() -> list[tuple[int, int]]:
            left = [i for i, side in enumerate(sides) if side == 0]
            right = [i for i, side in enumerate(sides) if side == 1] if key[1] != key[2] else left
            if not left or not right or len(names) < 2:
                return []
            pairs = similar_pairs([sets[i] for i in left], [sets[i] for i in right], percent)
            return spanning_forest(np.stack([np.array(left)[pairs[:, 0]], np.array(right)[pairs[:, 1]]], axis=1), np.array(names))

        for batch in batches:
            out = []
            keys = zip(batch["area"], batch["x"], batch["y"])
            for now, side, name, shingles in zip(keys, batch["side"], batch["set"], shingler.sets(list(batch["text"]))):
                if now != key:
                    out += links() if names else []
                    key, names, sides, sets = now, [], [], []
                names.append(name)
                sides.append(side)
                sets.append(shingles)
            yield pd.DataFrame(out, columns=["a", "b"])
        if names:
            yield pd.DataFrame(links(), columns=["a", "b"])

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.repartition(parts, "area", "x", "y").sortWithinPartitions("area", "x", "y")
    return dealt.mapInPandas(compare, "a long, b long")


def similar_documents(
    df: DataFrame, size: int = 5, percent: int = 80, text: str = "text", row_id: str = "doc_id"
) -> DataFrame:
    """For every row: ``row_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first``.

    Rows link when their sets of ``size``-word shingles have ``100 * intersection >= percent *
    union``, ``percent`` being 75 or more; ``component_id`` is the smallest id reachable by links, the row's own included.
    Texts that are null or hold no words link with nothing. Null ids are never the smallest
    unless a component has no other. Repeated rows link with each other. Sets are told apart
    by 64-bit fingerprints. ``text_hash`` is ``xxhash64`` of the text, to find a row again;
    ``is_first`` marks one id and text of each component, and all rows without words.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100")
    ship_package(df.sparkSession)

    @F.pandas_udf("set long, n long")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        for batch in batches:
            sets = shingler.sets(list(batch))
            yield pd.DataFrame({"set": list(map(_name, sets)), "n": [len(s) for s in sets]})

    docs = df.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("hash"))
    known = cut_lineage(
        docs.withColumn("_is", described("text")).select("id", "hash", F.when(F.col("_is.n") > 0, F.col("_is.set")).alias("set"), F.col("_is.n").alias("n"))
    )
    shared = _may_link(docs.select("text"), size, percent)
    one_each = known.where("set is not null").groupBy("set", "n").agg(F.min(F.struct("id", "hash")).alias("_row"))
    chosen = one_each.join(shared, "set").where(F.col("shared") >= _asked(F.col("n"), percent)).select("set", "n", "_row.*")
    here = docs.withColumnsRenamed({"id": "_id", "hash": "_hash"})
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("hash"))
    chosen = cut_lineage(here.join(chosen, same).select("set", "n", "text").dropDuplicates(["set"]))

    links = _met(chosen.select("text"), size, PartSignatures(percent), _first_of_each, "a long, b long")
    areas = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("area"))
    blocks = _blocks(areas.join(chosen.select("set", "n"), "set"), percent)
    members = (
        blocks.join(chosen.select("set", "text"), "set")
        .withColumn("other", F.explode(F.sequence("least", "most")))
        .select(
            "area",
            F.least("block", "other").alias("x"),
            F.greatest("block", "other").alias("y"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "set",
            "text",
        )
    )
    linked = connected_components(_exact_links(members, size, percent))
    placed = known.join(linked, F.col("set") == F.col("node"), "left").select(
        "id", "hash", "n", F.coalesce("component", "set").alias("component")
    )
    placed = cut_lineage(placed)
    first = F.min(F.struct(F.col("id").isNull(), "id", "hash"))
    smallest = placed.where("component is not null").groupBy("component").agg(first.alias("first"))
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(row_id),
        F.col("hash").alias("text_hash"),
        F.col("n").alias("n_shingles"),
        F.coalesce("first.id", "id").alias("component_id"),
        (F.col("component").isNull() | is_first).alias("is_first"),
    )
