"""Words and word shingles of whole Arrow text columns, hashed with NumPy.

A word is a run of bytes other than ASCII white space (space and tab to
carriage return). Texts are handled in blocks of about a megabyte, so memory
follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64); one to one."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, BLOCK_BYTES + 1)
        _powers, _inverses = (
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
            for base in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64)))
        )


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) of consecutive rows; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and row of every word of a block, in order."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK_BYTES, side="right")))
        begin = starts[done]
        part = data[begin : ends[upto - 1]]
        _grow_powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers[: len(part)], out=sums[1:])
        low, high = starts[done:upto] - begin, ends[done:upto] - begin
        out[done:upto] = (sums[high] - sums[low]) * _inverses[low]
        done = upto
    return mix(out)


def shingles(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words of one row; a shorter row is one shingle of all its words."""
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(words) - size + 1)
    sums = np.zeros(count, np.uint64)
    for k in range(size):
        sums += words[k : k + count] * weights[k]
    whole = rows[:count] == rows[size - 1 :]
    sums, owners = sums[whole], rows[:count][whole]
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(firsts, append=len(rows))
    short = lengths < size
    if short.any():
        member = np.repeat(short, lengths)
        place = (np.arange(len(rows)) - np.repeat(firsts, lengths))[member]
        begins = np.cumsum(lengths[short]) - lengths[short]
        extra = np.add.reduceat(words[member] * weights[place], begins)
        owners = np.concatenate([owners, rows[firsts[short]]])
        order = np.argsort(owners, kind="stable")
        sums, owners = np.concatenate([sums, extra])[order], owners[order]
    return mix(sums), owners
