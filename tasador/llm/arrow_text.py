"""Whole texts as byte arrays: words, lines, hashes and windows without per-word Python.

A record batch is read in slices of a few megabytes, so memory follows the
slice and not the batch; a text longer than a slice is handled whole, alone.
Every text gets a closing line break, which no word contains, so all texts of
a slice are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_P = 0x9E3779B97F4A7C15
_Q = 0xD6E8FEB86659FD93
_ROOM: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` end to end, each closed by a line break, and their n + 1 bounds.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    closed = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()),
                                         pa.scalar(b"\n", pa.large_binary()))
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    _, offsets, data = closed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[closed.offset:closed.offset + len(closed) + 1]
    if not len(closed):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true inside the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Anything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case ASCII letters and everything beyond ASCII.
LOWER_ALNUM = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: ASCII capitals mapped to small letters, every other byte to itself.
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[0x41:0x5B] += 32


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2]


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` ** i and its inverse modulo 2 ** 64, for i below ``count``."""
    held = _ROOM.get(base)
    if held is None or len(held[0]) < count:
        size = 1 << max(16, int(count - 1).bit_length())
        inverse = pow(base, -1, 1 << 64)
        held = tuple(_geometric(b, size) for b in (base, inverse))
        if size <= 1 << 23:
            _ROOM[base] = held
    return held[0][:count], held[1][:count]


def _geometric(base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    done, step = 1, base
    while done < size:
        out[done:2 * done] = out[:done] * np.uint64(step)
        step = step * step % (1 << 64)
        done *= 2
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same for equal spans wherever they stand."""
    up, down = _powers(_P, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    up, down = _powers(_Q, len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[width:] - total[:count]) * down[:count])


def window_inside(first: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which windows of ``width`` words lie in one text; ``first`` bounds each text's words."""
    inside = np.ones(max(0, count - width + 1), bool)
    for cut in first[1:-1]:
        inside[max(0, cut - width + 1):cut] = False
    return inside


def cover(marked: np.ndarray, width: int, count: int) -> np.ndarray:
    """Words covered by the marked windows of ``width`` words."""
    change = np.zeros(count + 1, np.int64)
    at = np.flatnonzero(marked)
    change[at] += 1
    np.add.at(change, at + width, -1)
    return np.cumsum(change[:count]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a per-word value over each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
