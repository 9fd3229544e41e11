"""Quality rules for documents: how much of a text repeats itself, from its suffix array.

The words of a text are sorted by all that follows them. Neighbours in that
order share the longest common prefixes, which give every maximal repeated
run of words. The runs of eight words or more are joined into covered spans,
and a text is rejected if they cover too much of it or if one run is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.llm import words

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_COVERED_PERCENT = 30
#: The longest repeat may be this share of all words.
MAX_LONGEST_PERCENT = 15

_BLOCK_BYTES = 1 << 18
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run that begins there and also begins elsewhere.

    Ranks are refined by doubling: two runs of 2h symbols are equal if their
    halves are. The last ranks order all suffixes; the kept ones give the
    common prefix of two neighbours in a few comparisons.
    """
    n = len(symbols)
    place = np.arange(n)
    levels = [np.unique(symbols, return_inverse=True)[1]]
    while levels[-1].max(initial=-1) < n - 1:
        half = 1 << (len(levels) - 1)
        beyond = n + place  # a run that passes the end equals no other
        beyond[: n - half] = levels[-1][half:]
        levels.append(np.unique(levels[-1] * (2 * n) + beyond, return_inverse=True)[1])
    order = np.empty(n, np.int64)
    order[levels[-1]] = place
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        same = np.flatnonzero((left < n) & (right < n))
        same = same[levels[k][left[same]] == levels[k][right[same]]]
        for of in (common, left, right):
            of[same] += 1 << k
    out = np.zeros(n, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, by row."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    keys = words.mix(words.span_hashes(data, starts, ends) + rows.astype(np.uint64))
    firsts = np.unique(keys, return_index=True)[1]
    return np.bincount(rows, minlength=len(offsets) - 1) - np.bincount(rows[firsts], minlength=len(offsets) - 1)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Word, symbol and repetition counts of each text; a null text has none."""
    parts: list[np.ndarray] = []
    for data, offsets in words.text_blocks(texts, _BLOCK_BYTES):
        starts, ends, rows = words.word_spans(data, offsets)
        n = len(offsets) - 1
        counts = np.zeros((7, n), np.int64)
        counts[0] = n_words = np.bincount(rows, minlength=n)
        counts[1] = _per_row(((data & 0xC0) != 0x80) & ~words.IS_SPACE[data], offsets)
        counts[2] = _per_row(_IS_SYMBOL[data], offsets)
        counts[3] = _repeated_lines(data, offsets, starts)
        # The row is part of the symbol, so runs never match across texts.
        longest = longest_repeats(words.mix(words.span_hashes(data, starts, ends) + rows.astype(np.uint64)))
        begins = np.flatnonzero(longest >= REPEAT_WORDS)
        edges = np.bincount(begins, minlength=len(rows) + 1) - np.bincount(begins + longest[begins], minlength=len(rows) + 1)
        covered = np.cumsum(edges)[: len(rows)] > 0
        counts[4] = np.bincount(rows[covered], minlength=n)
        np.maximum.at(counts[5], rows[begins], longest[begins])
        counts[6] = (100 * counts[4] <= MAX_COVERED_PERCENT * n_words) & (100 * counts[5] <= MAX_LONGEST_PERCENT * n_words)
        parts.append(counts)
    table = np.concatenate(parts, axis=1) if parts else np.zeros((7, 0), np.int64)
    columns = [pa.array(x) for x in table[:6]] + [pa.array(table[6].astype(bool))]
    return pa.StructArray.from_arrays(columns, [field.name for field in MEASURES])


MEASURES = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
    ]
    + [T.StructField("few_repeats", T.BooleanType())]
)


@F.arrow_udf(MEASURES)
def text_measures(texts: pa.Array) -> pa.Array:
    """Column function: the counts of :func:`measure_texts`, and ``few_repeats``, the verdict on repetition."""
    return measure_texts(texts)
