"""Passages that repeat across documents, wherever they stand in a text.

Of every 13 runs of eight words that follow each other, the one with the least
hash is a seed, so all copies of 20 words share at least one. A passage of 50
words or more with a shingle similarity of 0.8 always holds such a copy, since
at most every 40th of its words can differ. Each place of a shared seed is
compared with the first document that holds the seed: the words around both are
laid side by side, and shingles they have in common tell word by word how far
the passage goes. Words that differ are bridged while the whole passage keeps
its similarity.

The first document can hold a seed without the passage around it, which only
later documents share. So every 20 words around a seed that the first document
lacks are also looked up by their own hash, and found wherever they stand again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from haulcast.llm import words
from haulcast.llm.near_duplicates import MIN_SIMILARITY
from haulcast.sources.store import stored

MIN_WORDS = 20
SEED_WORDS = 8
#: Seeds are chosen among so many, which just fit into the shortest passage.
RUN_SEEDS = MIN_WORDS - SEED_WORDS + 1
#: Words compared on both sides of a seed. Copies have the next seed within 20 words, edited passages within 50.
AROUND_WORDS = 50
PAIRS_AT_ONCE = 256
#: The upper bits of their hashes tell the few seeds of a pair of texts apart.
HALF_BITS = 33

_DOC = ["_id", "_text_key"]
_SEED = T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "low", "high")] + [T.StructField("seed", T.LongType())])


def _over_runs(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` values that follow each other."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - size + width], values[size - width :]) if width < size else values


def text_seeds(texts: pa.Array) -> pa.ListArray:
    """Seeds of each text: start, and start and end of the words around it, in code points; and a hash of the words."""
    lists, columns = [np.zeros(1, np.int64)], []
    for data, offsets in words.text_blocks(texts):
        starts, ends, rows = words.word_spans(data, offsets)
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        long_enough = (counts >= MIN_WORDS)[rows]
        starts, ends, rows = starts[long_enough], ends[long_enough], rows[long_enough]
        at = np.zeros(0, np.int64)
        runs = np.zeros(0, np.uint64)
        if len(rows):
            runs, owners = words.shingles(words.span_hashes(data, starts, ends), rows, SEED_WORDS)
            least = _over_runs(runs, RUN_SEEDS, np.minimum)
            least[owners[: len(least)] != owners[RUN_SEEDS - 1 :]] = 0
            edge = np.zeros(RUN_SEEDS - 1, np.uint64)
            at = np.flatnonzero(_over_runs(np.concatenate([edge, least, edge]), RUN_SEEDS, np.maximum) == runs)
            runs, row = runs[at], owners[at]
            # Each text has fewer runs than words.
            at += (SEED_WORDS - 1) * (np.cumsum(np.diff(owners, prepend=owners[0]) > 0)[at])
        else:
            row = at
        first, last = np.searchsorted(rows, row), np.searchsorted(rows, row, side="right") - 1
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        low, high = np.maximum(at - AROUND_WORDS, first), np.minimum(at + SEED_WORDS - 1 + AROUND_WORDS, last)
        columns.append([(chars[x] - chars[offsets[row]]).astype(np.int32) for x in (starts[at], starts[low], ends[high])] + [runs.view(np.int64)])
        lists.append(np.bincount(row, minlength=len(counts)))
    flat = [np.concatenate(x) for x in zip(*columns, strict=True)] or [np.zeros(0, t) for t in ("i4", "i4", "i4", "i8")]
    values = pa.StructArray.from_arrays([pa.array(x) for x in flat], _SEED.fieldNames())
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(lists)).astype(np.int32)), values)


@F.arrow_udf(T.ArrayType(_SEED))
def _seeds(texts: pa.Array) -> pa.Array:
    return text_seeds(texts)


def _of_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that also depend on their row."""
    return words.mix(hashes ^ words.mix(rows.astype(np.uint64)))


def _row_shingles(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Start, end, row and hash of every word, and for every shingle a hash that also depends on its row, and its first word."""
    parts, base, n_words = [], 0, 0
    for data, offsets in words.text_blocks(texts):
        starts, ends, rows = words.word_spans(data, offsets)
        word_hashes = words.span_hashes(data, starts, ends)
        hashes, owners = words.shingles(word_hashes, rows)
        first_word, first_shingle = np.searchsorted(rows, owners), np.searchsorted(owners, owners)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        keys = _of_row(hashes, owners + base)
        places = n_words + first_word + np.arange(len(owners)) - first_shingle
        parts.append((chars[starts] - chars[offsets[rows]], chars[ends] - chars[offsets[rows]], rows + base, word_hashes, keys, places))
        base, n_words = base + len(offsets) - 1, n_words + len(starts)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _similar(common: int, size: int) -> bool:
    """Whether a passage of ``size`` words with so many common shingles is similar enough to one as long."""
    return common >= MIN_SIMILARITY * (2 * (size - words.SHINGLE_WORDS + 1) - common) - 1e-9


def _passages(own: tuple[np.ndarray, ...], other_keys: np.ndarray, n: int) -> pa.ListArray:
    """Spans of each text whose words stand in common shingles, joined over differing words."""
    starts, ends, rows, _, keys, places = own
    common = places[np.isin(keys, other_keys)]
    steps = np.zeros(len(rows) + words.SHINGLE_WORDS + 1, np.int64)
    steps[common] += 1
    steps[common + words.SHINGLE_WORDS] -= 1
    inside = np.concatenate([[False], np.cumsum(steps)[: len(rows)] > 0, [False]])
    new_row = np.concatenate([[True], rows[1:] != rows[:-1], [True]])
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | new_row))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_row[1:])) + 1
    counts = np.searchsorted(common, stops) - np.searchsorted(common, begins)
    found: list[tuple[int, int, int, int]] = []
    for row, begin, stop, count in zip(rows[begins].tolist(), begins.tolist(), stops.tolist(), counts.tolist(), strict=True):
        while found and found[-1][0] == row and _similar(found[-1][3] + count, stop - found[-1][1]):
            _, begin, _, before = found.pop()
            count += before
        found.append((row, begin, stop, count))
    row, begin, stop, _ = np.array([x for x in found if x[2] - x[1] >= MIN_WORDS], np.int64).reshape(-1, 4).T
    spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (starts[begin], ends[stop - 1])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32)), spans)


def _stretches_of_words(text: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """For every ``MIN_WORDS`` words that follow each other: the first word, row, hash, and seed; and all runs that could be seeds, with their rows."""
    rows, hashes = text[2:4]
    long_enough = np.flatnonzero((np.bincount(rows) >= MIN_WORDS)[rows])
    if not len(long_enough):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), none.view(np.uint64), none
    rows, hashes = rows[long_enough], hashes[long_enough]
    stretches, owners = words.shingles(hashes, rows, MIN_WORDS)
    runs, run_owners = words.shingles(hashes, rows, SEED_WORDS)
    seeds = _over_runs(runs, RUN_SEEDS, np.minimum)[run_owners[: 1 - RUN_SEEDS] == run_owners[RUN_SEEDS - 1 :]]
    firsts = long_enough[: 1 - MIN_WORDS][rows[: 1 - MIN_WORDS] == rows[MIN_WORDS - 1 :]]
    return firsts, owners, stretches, seeds, runs, run_owners


def _to_look_up(own: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], common: pa.Array, first_too: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """Stretches of ``MIN_WORDS`` words around the ``common`` seeds that the comparison of two texts does not settle, of each text.

    Those that the other text lacks may stand in a third one. If the seed
    occurs twice in the other text, or the first text belongs to the first
    document itself (``first_too``), those that both have are looked up too.
    """
    (at, rows, hashes, seeds, _, _), (other_at, other_rows, other_hashes, _, runs, run_rows) = map(_stretches_of_words, (own, other))
    common_rows = np.repeat(np.arange(len(common)), np.asarray(common.value_lengths()))
    common = _of_row(np.asarray(common.flatten()).astype(np.uint64), common_rows)
    found, counts = np.unique(_of_row(runs, run_rows), return_counts=True)
    around = np.isin(_of_row(seeds >> np.uint64(HALF_BITS), rows), common)
    seeds, keys, other_keys = _of_row(seeds, rows), _of_row(hashes, rows), _of_row(other_hashes, other_rows)
    twice = around & np.isin(seeds, found[counts > 1])
    wanted = around & (twice | first_too[rows] | ~np.isin(keys, other_keys))
    return _stretch_lists(own, at[wanted], rows[wanted], hashes[wanted], len(first_too)), _stretch_lists(
        other, *(x[np.isin(other_keys, keys[twice])] for x in (other_at, other_rows, other_hashes)), len(first_too)
    )


def _stretch_lists(text: tuple[np.ndarray, ...], at: np.ndarray, rows: np.ndarray, hashes: np.ndarray, n: int) -> pa.ListArray:
    columns = [pa.array(x) for x in (text[0][at].astype(np.int32), text[1][at + MIN_WORDS - 1].astype(np.int32), hashes.view(np.int64))]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.StructArray.from_arrays(columns, _STRETCH.fieldNames()))


_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_STRETCH = T.StructType([*_SPAN.fields, T.StructField("words", T.LongType())])
_COMMON = T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in (("own", _SPAN), ("other", _SPAN), ("own_rest", _STRETCH), ("other_rest", _STRETCH))])


@F.arrow_udf(_COMMON)
def _common_passages(own: pa.Array, other: pa.Array, seeds: pa.Array, removed: pa.Array) -> pa.Array:
    """Passages that two texts have in common, as they stand in each, and the words of each that must be looked up elsewhere."""
    parts = [pa.array([], to_arrow_type(_COMMON))]
    for first in range(0, len(own), PAIRS_AT_ONCE):
        texts = own[first : first + PAIRS_AT_ONCE], other[first : first + PAIRS_AT_ONCE]
        a, b = map(_row_shingles, texts)
        passages = _passages(a, b[4], len(texts[0])), _passages(b, a[4], len(texts[0]))
        first_too = ~removed[first : first + PAIRS_AT_ONCE].to_numpy(zero_copy_only=False)
        parts.append(pa.StructArray.from_arrays([*passages, *_to_look_up(a, b, seeds[first : first + PAIRS_AT_ONCE], first_too)], _COMMON.fieldNames()))
    return pa.concat_arrays(parts)


def _surroundings(found: DataFrame) -> DataFrame:
    """Pairs of stretches to compare: around seeds of a document, and around the same seeds where they first occur.

    A place in the first document itself, other than the first, is compared
    with the last document instead. Stretches that overlap in both are one.
    """
    place = F.struct(*_DOC, "start", "low", "high")
    ends = stored(found.groupBy("seed").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    first = F.col("first")
    removed = (F.col("_id") != first["_id"]) | (F.col("_text_key") != first["_text_key"])
    places = found.join(ends.hint("merge"), "seed").filter(removed | (F.col("start") != first["start"]))
    other = F.when(removed, first).otherwise(F.col("last"))
    names = {"_id": "other_id", "_text_key": "other_key", "low": "other_low", "high": "other_high"}
    half = F.shiftrightunsigned("seed", HALF_BITS).cast("int").alias("seed")
    places = places.select(half, *_DOC, "start", "low", "high", removed.alias("removed"), *(other[k].alias(v) for k, v in names.items()))
    pair = [*_DOC, "removed", "other_id", "other_key"]
    in_order = Window.partitionBy(*pair).orderBy("start", "other_low")

    def before(name: str) -> Column:
        return F.lag(name).over(in_order)

    apart = (F.col("low") > before("high")) | (F.col("other_low") > before("other_high")) | (F.col("other_high") < before("other_low"))
    places = places.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("stretch", F.sum("apart").over(in_order))
    stretches = places.groupBy(*pair, "stretch").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.min("other_low").alias("other_low"), F.max("other_high").alias("other_high"), F.collect_set("seed").alias("seeds")
    )
    return stretches.drop("stretch")


def _looked_up(common: DataFrame) -> DataFrame:
    """Words left over by the comparisons that stand in several documents; the first of these keeps them."""

    def rest(side: str, low: str, *doc: str) -> Column:
        doc = [F.col(x).alias(name) for x, name in zip(doc, _DOC, strict=True)]
        return F.transform(f"common.{side}", lambda s: F.struct(*doc, (F.col(low) + s["start"]).alias("start"), (F.col(low) + s["end"]).alias("end"), s["words"].alias("words")))

    left = common.select(F.inline(F.concat(rest("own_rest", "low", *_DOC), rest("other_rest", "other_low", "other_id", "other_key"))))
    doc, same = F.struct(*_DOC), Window.partitionBy("words")
    found = left.withColumns({"first": F.min(doc).over(same), "last": F.max(doc).over(same)}).filter("first < last")
    return found.select(*_DOC, (doc != F.col("first")).alias("removed"), F.col("first._id").alias("first_id"), "start", "end")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Return one row for each document and passage of 20 words or more that also occurs elsewhere.

    Columns: doc_id, ``start`` and ``end`` (code points) of the passage, from
    its first common word to its last; ``first_doc_id``, which holds its first
    occurrence; and ``removed``, true for all but that one. Passages of one
    document that touch are one, and repeats inside one document do not count.
    Documents are ordered by doc_id (null last); rows that agree in doc_id and
    text count as one document.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_id"), "text")
    # Every seed carries the key of its text, which only documents with the same id need.
    repeated = docs.groupBy("_id").count().filter("count > 1")
    docs = docs.withColumn("_text_key", F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64("text"))
    seeds = docs.select(*_DOC, F.inline(_seeds("text")))
    doc = F.xxhash64(*_DOC)
    shared = seeds.groupBy("seed").agg(F.min(doc).alias("least"), F.max(doc).alias("most")).filter("least < most").select("seed")
    # Written out, so that the join can split a seed that very many documents share. Shared seeds grow with the documents: too many to broadcast.
    pairs = _surroundings(stored(seeds.join(stored(shared).hint("merge"), "seed")))

    pairs = pairs.select(F.struct(*pairs.drop("seeds").columns).alias("pair"), "seeds")
    own_side = F.struct("pair._id", "pair._text_key", "pair.low", "pair.high", F.lit(True).alias("own"), "seeds")
    names = {"other_id": "_id", "other_key": "_text_key", "other_low": "low", "other_high": "high"}
    other_side = F.struct(*(F.col(f"pair.{k}").alias(v) for k, v in names.items()), F.lit(False).alias("own"), F.lit(None).cast("array<int>").alias("seeds"))
    stretches = docs.join(pairs.select("pair", F.inline(F.array(own_side, other_side))), _DOC)
    stretches = stretches.select("pair", "own", "seeds", F.expr("substring(text, low + 1, high - low)").alias("text"))
    texts = stretches.groupBy("pair").agg(
        F.max(F.when(F.col("own"), F.col("text"))).alias("own"), F.max(F.when(~F.col("own"), F.col("text"))).alias("other"), F.max("seeds").alias("seeds")
    )
    common = stored(texts.select("pair.*", _common_passages("own", "other", "seeds", "pair.removed").alias("common")))

    def spans(side: str, low: str, *columns: Column) -> Column:
        return F.transform(f"common.{side}", lambda s: F.struct(*columns, (F.col(low) + s["start"]).alias("start"), (F.col(low) + s["end"]).alias("end")))

    first_id = F.when(F.col("removed"), F.col("other_id")).otherwise(F.col("_id")).alias("first_id")
    own = spans("own", "low", F.col("_id"), F.col("_text_key"), F.col("removed"), first_id)
    other = spans("other", "other_low", F.col("other_id").alias("_id"), F.col("other_key").alias("_text_key"), F.lit(False).alias("removed"), F.col("other_id").alias("first_id"))
    found = common.select(F.inline(F.when(F.col("removed"), F.concat(own, other)).otherwise(own))).union(_looked_up(common)).distinct()
    lists = found.groupBy(*_DOC, "removed").agg(F.array_sort(F.collect_list(F.struct("start", "end", "first_id"))).alias("spans"))
    no_id = F.lit(2**63 - 1)
    return lists.select("_id", "removed", F.inline(_joined("spans"))).select(
        F.nullif("_id", no_id).alias("doc_id"), "start", "end", F.nullif("first_id", no_id).alias("first_doc_id"), "removed"
    )


_SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("first_id", T.LongType())])
)


@F.arrow_udf(_SPANS)
def _joined(spans: pa.Array) -> pa.Array:
    """Join spans that touch; they are in order."""
    out = []
    for row in spans.to_pylist():
        joined: list[dict] = []
        for span in row:
            if joined and span["start"] <= joined[-1]["end"] + 1:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                joined[-1]["first_id"] = min(joined[-1]["first_id"], span["first_id"])
            else:
                joined.append(span)
        out.append(joined)
    return pa.array(out, spans.type)
