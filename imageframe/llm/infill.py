"""Fill-in-middle training texts: each text is cut in three and its middle moved to the end.

All texts of a batch lie in one byte buffer. The cuts divide it into blocks that keep their order of bytes
and move as a whole, so a byte's way is its block's displacement. A difference array holds the changes of
displacement at the block starts; its running sum gives every byte its output position, and one NumPy
scatter writes the batch. Restoring goes the other way: the markers in the output tell where the blocks
lie, and a gather along the same kind of displacements brings the bytes back. Both work on windows of the
buffer, so index arrays stay small however long a text is.

Cuts and forms depend on the id alone, through a digest, so a task that runs again gives the same texts.

Defined results: a null text counts as empty, a null id as an empty name. Texts that hold a marker stay
plain, so that every output can be restored. Repeated rows give the same output each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from imageframe.session import ship_package

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are cut, and of those the percentage that start with the suffix.
CUT_SHARE = 90
SUFFIX_FIRST_SHARE = 20

#: Bytes of text handled at once; a longer text is handled alone.
SLICE = 4 << 20
#: Bytes whose positions are worked out at once.
WINDOW = 1 << 20
_BLOCK = 4096


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE`` bytes."""
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + SLICE, "right")) - 1)
        yield low, high
        low = high


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, text borders) of a string column, nulls as empty texts."""
    filled = pa.concat_arrays([column.fill_null("")])  # a copy, so that its borders start at 0
    _, offsets, data = filled.buffers()
    borders = np.frombuffer(offsets, np.int32, len(filled) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8)[: borders[-1]] if data else np.zeros(0, np.uint8), borders


def _strings(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])


def _places(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each window of ``size`` bytes, where its bytes go.

    Block ``i`` begins at ``starts[i]`` and moves by ``shifts[i]``; starts ascend from 0, and empty blocks may share one.
    """
    changes = np.diff(shifts, prepend=0)
    shift = 0
    for low in range(0, size, WINDOW):
        high = min(size, low + WINDOW)
        first, last = np.searchsorted(starts, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, starts[first:last] - low, changes[first:last])
        steps[0] += shift
        moved = np.cumsum(steps)
        shift = moved[-1]
        yield slice(low, high), moved + np.arange(low, high)


def _markers(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, text number) of each marker that lies within one text."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = data[1:-1]
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])
                        & ((letters == PREFIX[1]) | (letters == SUFFIX[1]) | (letters == MIDDLE[1])))
    text = np.searchsorted(borders, at, "right") - 1
    whole = at + 3 <= borders[text + 1]
    return at[whole], text[whole]


class _CodePoints:
    """Where the code points of a UTF-8 buffer begin, without a number for each byte."""

    def __init__(self, data: np.ndarray):
        self.data = data
        firsts = (data & 0xC0) != 0x80
        blocks = np.add.reduceat(firsts, np.arange(0, len(data), _BLOCK), dtype=np.int64) if len(data) else []
        self.before = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int64)

    def count(self, at: int) -> int:
        """Code points that begin before byte ``at``, which begins one itself or ends the buffer."""
        block = at // _BLOCK
        return int(self.before[block] + np.count_nonzero((self.data[block * _BLOCK : at] & 0xC0) != 0x80))

    def byte(self, number: int) -> int:
        """The first byte of code point ``number``, or the buffer's end."""
        if number >= self.before[-1]:
            return len(self.data)
        block = int(np.searchsorted(self.before, number, "right")) - 1
        part = self.data[block * _BLOCK : (block + 1) * _BLOCK]
        return block * _BLOCK + int(np.flatnonzero((part & 0xC0) != 0x80)[number - self.before[block]])


def draws(id: str, seed: int) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on ``id`` and ``seed`` alone."""
    return tuple(np.frombuffer(hashlib.sha256(f"{seed}:{id}".encode()).digest()[:16], ">u4").tolist())


def _rearrange(ids: list[str | None], texts: pa.Array, seed: int, cut_share: int, suffix_first: int) -> list[pa.Array]:
    data, borders = _flat(texts)
    points = _CodePoints(data)
    marked = set(_markers(data, borders)[1].tolist())
    numbers, forms, prefixes, middles = [], [], [], []
    starts, sizes, order = [], [], []  # blocks: start, bytes before it that the output adds, rank in the text's output
    before = points.count(int(borders[0]))
    for i, (low, high) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
        after = points.count(high)
        n, first = after - before, before
        before = after
        a, b, cut, turn = draws(ids[i] or "", seed)
        numbers.append(n)
        if n == 0 or i in marked or cut % 100 >= cut_share:
            forms.append("plain")
            prefixes.append(None)
            middles.append(None)
            starts += [low, high, high]
            order += [0, 1, 2]
            sizes += [0, 0, 0]
            continue
        one, two = sorted((a % (n + 1), b % (n + 1)))
        prefixes.append(one)
        middles.append(two - one)
        starts += [low, points.byte(first + one), points.byte(first + two)]
        sizes += [3, 3, 3]
        forms.append("spm" if turn % 100 < suffix_first else "psm")
        order += [1, 2, 0] if forms[-1] == "spm" else [0, 2, 1]
    starts, added = np.array(starts, np.int64).reshape(-1, 3), np.array(sizes, np.int64).reshape(-1, 3)
    order = np.array(order).reshape(-1, 3)
    lengths = np.diff(np.column_stack([starts, borders[1:]]), axis=1)
    ranked = np.argsort(order, axis=1)
    room = np.take_along_axis(lengths + added, ranked, 1)
    ends = np.cumsum(room.reshape(-1)).reshape(-1, 3)
    targets = np.empty_like(starts)
    np.put_along_axis(targets, ranked, ends - np.take_along_axis(lengths, ranked, 1), 1)
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for window, places in _places(starts.reshape(-1), (targets - starts).reshape(-1), len(data)):
        out[places] = data[window]
    cut = added[:, 0] > 0
    for column, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
        out[targets[cut, column, None] - 3 + np.arange(3)] = np.frombuffer(marker, np.uint8)
    return [pa.array(numbers, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
            _strings(out, np.concatenate([[0], ends[:, -1]]))]


def move_middles(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1, cut_share: int = CUT_SHARE,
                 suffix_first: int = SUFFIX_FIRST_SHARE) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) of each text; ``n`` and the others count code points.

    Form *psm* is prefix, suffix, middle, each after its marker; *spm* puts the suffix first; *plain* is the
    text as it was, with null lengths. Both cuts are drawn evenly over all places in the text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in _slices(batch.column(2)):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *_rearrange(part.column(1).to_pylist(), part.column(2), seed, cut_share, suffix_first)],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(id).cast("string").alias("name"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def _restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    data, borders = _flat(outputs)
    cut = forms != "plain"
    at, text = _markers(data, borders)
    at = at[cut[text]].reshape(-1, 3)  # a cut text has each marker once, as the text itself held none
    starts = np.column_stack([borders[:-1], borders[1:], borders[1:]])  # of prefix, middle and suffix in the output
    ends = np.column_stack([borders[1:], borders[1:], borders[1:]])
    block_starts, block_ends = at + 3, np.column_stack([at[:, 1:], borders[1:][cut]])
    ranks = np.where((forms[cut] == "spm")[:, None], [1, 2, 0], [0, 2, 1])
    starts[cut] = np.take_along_axis(block_starts, ranks, 1)
    ends[cut] = np.take_along_axis(block_ends, ranks, 1)
    stops = np.cumsum((ends - starts).reshape(-1))
    homes = np.concatenate([[0], stops[:-1]]).astype(np.int64)
    restored = np.empty(int(stops[-1]) if len(stops) else 0, np.uint8)
    for window, places in _places(homes, starts.reshape(-1) - homes, len(restored)):
        restored[window] = data[places]
    return _strings(restored, np.concatenate([[0], stops[2::3]]))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that ``move_middles`` rearranged, from its output and form."""

    @arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = np.array(forms.to_pylist(), object)
        parts = [_restore(outputs.slice(low, high - low), names[low:high]) for low, high in _slices(outputs)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return restore(output, form)
