"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once. The top bits of the hash choose
one of ``BINS`` bins, and each bin keeps its smallest hash. A bin that stays
empty copies a filled one: each bin has its own fixed random order of all
bins and takes the first filled bin in it, so that empty bins borrow
independently (optimal densification). Hashes are mixed with the number of
their bin, so that bins filled by one shingle differ, and only the lowest four
bits are stored, one hexadecimal digit a bin. Unrelated bins agree in one of 16
cases by chance; the similarity estimate corrects for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.llm import words

BINS = 512
BITS = 4
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_NO_WORDS = np.uint64(0x5DEECE66D)
_EMPTY = np.uint64(2**64 - 1)
_order: np.ndarray | None = None


def _choice_order() -> np.ndarray:
    """Row b: all bins in the fixed random order in which bin b looks for a filled one."""
    global _order
    if _order is None:
        _order = words.mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS).argsort(axis=1)
    return _order


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """One fingerprint per text; a text without words has the fingerprint of the empty text."""
    choices, parts = _choice_order(), []
    for data, offsets in words.text_blocks(texts):
        starts, ends, rows = words.word_spans(data, offsets)
        hashes, owners = words.shingles(words.span_hashes(data, starts, ends), rows)
        n = len(offsets) - 1
        bins = np.full(n * BINS, _EMPTY)
        np.minimum.at(bins, owners * BINS + (hashes >> np.uint64(64 - 9)).astype(np.int64), hashes)
        bins = bins.reshape(n, BINS)
        bins[np.bincount(owners, minlength=n) == 0, 0] = _NO_WORDS
        row, free = np.nonzero(bins == _EMPTY)
        found = bins.copy()
        for attempt in range(BINS):
            if not len(row):
                break
            borrowed = bins[row, choices[free, attempt]]
            found[row, free] = borrowed
            still = borrowed == _EMPTY
            row, free = row[still], free[still]
        found = words.mix(found + np.arange(BINS, dtype=np.uint64) * np.uint64(BINS))
        parts.append(_DIGITS[(found & np.uint64(2**BITS - 1)).astype(np.uint8)])
    digits = np.concatenate(parts) if parts else np.zeros((0, BINS), np.uint8)
    ends = np.arange(len(digits) + 1, dtype=np.int32) * BINS
    return pa.StringArray.from_buffers(len(digits), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(digits)))


def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of the shingle sets behind two columns of fingerprints; null if either is null."""
    out = np.full(len(left), np.nan)
    known = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
    a, b = (
        np.frombuffer("".join(x.filter(pa.array(known)).to_pylist()).encode(), np.uint8).reshape(-1, BINS)
        for x in (left, right)
    )
    by_chance = 2.0**-BITS
    out[known] = np.clip(((a == b).mean(axis=1) - by_chance) / (1 - by_chance), 0, 1)
    return pa.array(out, mask=~known)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text column. A null text counts as empty."""
    return fingerprint_texts(texts)


@F.arrow_udf(T.DoubleType())
def fingerprint_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column function: estimated similarity, 0 to 1, of two fingerprint columns."""
    return estimate_similarity(left, right)
