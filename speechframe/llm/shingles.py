"""Word shingles of whole texts as 64-bit fingerprints, computed on bytes without a loop over words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_AT_ONCE = 1 << 20
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that any of its bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


class Shingler:
    """Sets of ``size`` successive words; a shorter text is one shingle, a text without words none.

    Words are what stands between spaces, tabs and line breaks, with A-Z in lower case.
    """

    def __init__(self, size: int):
        self.size = size
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def _words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first byte of each word."""
        codes = np.frombuffer(data, dtype=np.uint8)
        if len(codes) >= len(self.up):
            self.up = powers(BASE, len(codes) + 1)
            self.down = powers(pow(BASE, -1, 1 << 64), len(codes) + 1)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = _IS_WORD[codes]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[codes] * self.up[: len(codes)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), starts

    def _parts(self, texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "surrogatepass").lower()
            start = 0
            while len(data) - start > _AT_ONCE:
                space = _SPACE.search(data, start + _AT_ONCE)
                end = space.start() if space else len(data)
                yield i, data[start:end]
                start = end
            yield i, data[start:]

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """The sorted distinct shingles of each text."""
        words: list[list[np.ndarray]] = [[] for _ in texts]
        waiting: list[tuple[int, bytes]] = []
        size = 0

        def split() -> None:
            found, starts = self._words(b"\n".join(data for _, data in waiting))
            ends = np.cumsum([len(data) + 1 for _, data in waiting])
            for (i, _), part in zip(waiting, np.split(found, np.searchsorted(starts, ends)[:-1])):
                words[i].append(part)

        for i, data in self._parts(texts):
            waiting.append((i, data))
            size += len(data)
            if size > _AT_ONCE:
                split()
                waiting, size = [], 0
        if waiting:
            split()
        return [self._shingles(parts[0] if len(parts) == 1 else np.concatenate(parts)) for parts in words]

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        n = min(self.size, len(words))
        if not n:
            return words
        total = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            total = (total + words[i : len(words) - n + 1 + i]) * np.uint64(BASE)
        total = mixed(total)
        total.sort()
        return total[np.concatenate([[True], total[1:] != total[:-1]])]
