"""Texts of an Arrow batch as flat byte arrays, for numpy work over many texts at once.

Operators here read whole texts as UTF-8 bytes. Instead of a Python loop over characters they
work on one long byte array per block of rows plus the row offsets. Blocks are bounded in bytes,
so memory stays flat however many rows an Arrow batch brings; a single longer text forms a block
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def byte_blocks(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, bytes, offsets)`` for runs of rows of about ``block_bytes``.

    ``offsets`` has one more entry than there are rows. A null text counts as empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    flat = column.cast(pa.binary()).cast(pa.large_binary())
    n = len(flat)
    if n == 0:
        return
    _, offset_buffer, data_buffer = flat.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[flat.offset:flat.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of ASCII white space by one space, text by text."""
    space = SPACES[data]
    repeated = np.zeros(len(data), bool)
    repeated[1:] = space[1:] & space[:-1]
    starts = offsets[:-1]
    repeated[starts[starts < len(data)]] = False
    kept = ~repeated
    position = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kept, out=position[1:])
    return np.where(space, np.uint8(0x20), data)[kept], position[offsets]


def word_bounds(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's range of words.

    ``separator`` marks the bytes outside words. Words never reach over the end of a text.
    """
    n = len(separator)
    inside = ~separator
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= separator[:-1]
    ends[:-1] &= separator[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < n)]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)
