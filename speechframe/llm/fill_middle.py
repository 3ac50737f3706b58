"""Rearrange texts for fill-in-the-middle training, and put them back.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the end, so that a
model that writes from left to right learns to fill gaps. The cuts fall between tokens: a run of
other characters with the whitespace before it, or whitespace at the end of the text.

The texts of a batch are treated as one array of bytes. At the start of each part an array of
differences holds how much further its bytes move than those before; its running sum is the
displacement of every byte, by which the whole batch is scattered into the output. Restoring
finds the marks in the output, derives the same displacements and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.session import ship_package

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_MARK = np.array([list(mark.encode()) for mark in MARKS], np.uint8)
PREFIX, SUFFIX, MIDDLE = range(3)
#: The parts in the order of the text, and the order in which each form writes them.
_READ = (PREFIX, MIDDLE, SUFFIX)
_WRITTEN = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

#: Bytes of text that are worked on at once, unless a single text is longer.
BYTES_AT_ONCE = 4 << 20
#: Displacements that are held at once, whatever the length of the texts.
WINDOW = 1 << 20


def displacements(starts: np.ndarray, moves: np.ndarray, n: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Where each of ``n`` bytes goes, as windows ``(first, end, target)``.

    The bytes from ``starts[i]`` up to the next start move by ``moves[i]``; starts ascend.
    """
    steps = np.diff(moves, prepend=0)
    moved = 0
    for first in range(0, n, WINDOW):
        end = min(first + WINDOW, n)
        low, high = np.searchsorted(starts, [first, end])
        change = np.zeros(end - first, np.int64)
        np.add.at(change, starts[low:high] - first, steps[low:high])
        move = moved + np.cumsum(change)
        moved = move[-1]
        yield first, end, np.arange(first, end) + move


def token_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The positions after which a token ends, over all texts of a batch."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points between each start and end."""
    return np.array([np.count_nonzero((data[a:b] & 0xC0) != 0x80) for a, b in zip(starts, ends)], np.int64)


def _layout(sizes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the outputs, and where each text's parts and marks begin in them.

    ``sizes`` holds the lengths of prefix, suffix and middle; a text without a form is all prefix.
    """
    marked = np.isin(forms, list(_WRITTEN))
    bounds = np.concatenate([[0], np.cumsum(sizes.sum(axis=1) + marked * _MARK.size)])
    parts = np.repeat(bounds[:-1, None], 3, axis=1)
    for form, order in _WRITTEN.items():
        rows = forms == form
        at = bounds[:-1][rows]
        for part in order:
            parts[rows, part] = at + _MARK.shape[1]
            at = at + _MARK.shape[1] + sizes[rows, part]
    return bounds, parts, parts[marked] - _MARK.shape[1]


def _starts(bounds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where prefix, suffix and middle begin in the texts."""
    out = np.empty_like(sizes)
    at = bounds[:-1]
    for part in _READ:
        out[:, part] = at
        at = at + sizes[:, part]
    return out


def rearrange(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(output, its bounds, number of tokens, characters of prefix and middle)`` of texts.

    Text i is ``data[bounds[i]:bounds[i + 1]]``; its two ``draws`` pick the cuts.
    """
    ends = token_ends(data, bounds)
    before = np.searchsorted(ends, bounds, side="right")
    n = np.diff(before)
    units = np.sort(draws % (n[:, None] + 1), axis=1)
    cuts = np.concatenate([[0], ends])[np.minimum(before[:-1, None] + units, len(ends))]
    cuts = np.where(units == 0, bounds[:-1, None], cuts)
    chars = np.stack([_characters(data, bounds[:-1], cuts[:, 0]), _characters(data, cuts[:, 0], cuts[:, 1])], axis=1)
    moved = np.isin(forms, list(_WRITTEN))[:, None]
    cuts = np.where(moved, cuts, bounds[1:, None])
    sizes = np.stack([cuts[:, 0] - bounds[:-1], bounds[1:] - cuts[:, 1], cuts[:, 1] - cuts[:, 0]], axis=1)
    out_bounds, parts, marks = _layout(sizes, forms)
    starts = _starts(bounds, sizes)
    out = np.empty(out_bounds[-1], np.uint8)
    read = list(_READ)
    for first, end, target in displacements(starts[:, read].ravel(), (parts - starts)[:, read].ravel(), len(data)):
        out[target] = data[first:end]
    out[marks[:, :, None] + np.arange(_MARK.shape[1])] = _MARK
    return out, out_bounds, n, chars


def restore(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, with their bounds, from outputs of :func:`rearrange` and their forms."""
    marked = np.isin(forms, list(_WRITTEN))
    inner = data[1:-1]
    at = np.flatnonzero((data[: len(inner)] == _MARK[0, 0]) & np.isin(inner, _MARK[:, 1]) & (data[len(data) - len(inner) :] == _MARK[0, 2]))
    text = np.searchsorted(bounds, at, side="right") - 1
    # Bytes of two texts that follow each other may look like a mark.
    at = at[marked[text] & (at + _MARK.shape[1] <= bounds[text + 1])].reshape(-1, 3)
    sizes = np.zeros((len(forms), 3), np.int64)
    sizes[:, PREFIX] = np.diff(bounds)
    for form, order in _WRITTEN.items():
        rows = forms == form
        mine = at[rows[marked]]
        sizes[np.ix_(rows, order)] = np.diff(mine, append=bounds[1:][rows][:, None]) - _MARK.shape[1]
    _, parts, _ = _layout(sizes, forms)
    out_bounds = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    starts = _starts(out_bounds, sizes)
    out = np.empty(out_bounds[-1], np.uint8)
    read = list(_READ)
    for first, end, source in displacements(starts[:, read].ravel(), (parts - starts)[:, read].ravel(), len(out)):
        out[first:end] = data[source]
    return out, out_bounds


def _slices(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a column of bytes in parts of bounded size: the rows, their bytes and bounds."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, side="right")) - 1)
        bounds = offsets[first : end + 1]
        yield slice(first, end), data[bounds[0] : bounds[-1]], bounds - bounds[0]
        first = end


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _rearranged(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)], axis=1)
    names = forms.to_numpy(zero_copy_only=False).astype(str)
    columns: list[list[pa.Array]] = [[pa.array([], t)] for t in (pa.binary(), pa.int64(), pa.int64(), pa.int64())]
    for rows, data, bounds in _slices(texts):
        out, out_bounds, n, chars = rearrange(data, bounds, names[rows], draws[rows])
        for column, part in zip(columns, (_binary(out, out_bounds), pa.array(n), pa.array(chars[:, 0]), pa.array(chars[:, 1]))):
            column.append(part)
    return pa.StructArray.from_arrays([pa.concat_arrays(c) for c in columns], ["output", "n", "prefix_chars", "middle_chars"])


def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    names = forms.to_numpy(zero_copy_only=False).astype(str)
    return pa.concat_arrays([pa.array([], pa.binary())] + [_binary(*restore(data, bounds, names[rows])) for rows, data, bounds in _slices(outputs)])


def fill_in_middle(
    docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80, text: str = "text", key: str = "doc_id"
) -> Column:
    """Each text of ``docs`` rearranged for training, as a struct.

    Its fields are ``form``, ``output``, ``n`` (tokens), ``prefix_chars`` and ``middle_chars``.
    Of 100 texts about ``moved`` are rearranged, and of 100 of these about ``suffix_first`` get
    the form ``spm``, with the suffix first, the others ``psm``. The rest stay ``plain``, as do
    empty texts and those that hold a mark themselves; their character counts are null.

    All choices follow from ``seed`` and ``key``, so a rerun repeats them and equal keys share
    them; a null key counts as empty. A null text counts as empty. A text is cut at any token,
    so each part may be empty. Whole texts are used, whatever their length.
    """
    ship_package(docs.sparkSession)
    whole = F.coalesce(docs[text], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[key].cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (whole == "") | (draw[2] % 100 >= moved)
    for mark in MARKS:
        plain = plain | F.contains(whole, F.lit(mark))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    fields = "output binary, n long, prefix_chars long, middle_chars long"
    done = F.arrow_udf(_rearranged, fields)(whole.cast("binary"), form, draw[0], draw[1])
    return F.struct(
        form.alias("form"),
        done["output"].cast("string").alias("output"),
        done["n"].alias("n"),
        F.when(~plain, done["prefix_chars"]).alias("prefix_chars"),
        F.when(~plain, done["middle_chars"]).alias("middle_chars"),
    )


def original_text(docs: DataFrame, output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form in ``docs``."""
    ship_package(docs.sparkSession)
    return F.arrow_udf(_restored, "binary")(output.cast("binary"), form).cast("string")
