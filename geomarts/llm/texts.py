"""Whole texts of Arrow batches as byte arrays, and the words in them as numbers.

A batch is handled in slices of a few megabytes, so that memory stays bounded whatever the
batch size; one text longer than that is a slice of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def space_bytes() -> np.ndarray:
    """True for the bytes of white space: space, tab, line feed, vertical tab, form feed, return."""
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts hold about ``size`` bytes together, or one text."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more at the end)."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range (a bijection)."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
        if n > 4 * SLICE_BYTES:
            del _powers[base]
    return table


def word_codes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word (A-Z in lower case), and where each text's words start.

    ``separators`` says for each byte value whether it parts words. A code depends on the
    word's bytes alone, so equal words have equal codes on every machine.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separators[data], out=inside[:n])
    first = inside.copy()
    edge = np.zeros(n + 1, bool)
    edge[starts] = True
    first[1:] &= ~inside[:-1] | edge[1:]
    last = np.zeros(n + 1, bool)
    last[1:] = inside[:-1] & (~inside[1:] | edge[1:])
    begin, end = np.flatnonzero(first[:n]), np.flatnonzero(last)
    sums = np.zeros(n + 1, np.uint64)
    letters = mixed(_LOWER.astype(np.uint64) + np.uint64(1))[data]
    np.cumsum(letters * _power_table(_MULTIPLIER, n)[:n], out=sums[1:])
    codes = mixed((sums[end] - sums[begin]) * _power_table(_INVERSE, n)[begin] + (end - begin).astype(np.uint64))
    return codes, np.searchsorted(begin, starts)
