"""Near duplicates by weighted MinHash, and a check of every link on whole texts.

The multiset of a document's five-word shingles is a set of weights. Each
shingle owns random points in time, spread over the places of a signature and
over levels of weight: one level for the first occurrence, one for the second,
then two, four and so on. A point counts if its weight lies below the number
of occurrences, and each place keeps its earliest point. Two documents agree in
a place with a probability equal to their weighted Jaccard similarity. Points
are made in order of time and only as long as they can still be the earliest.

Documents that share a band of places are candidates. Candidates are joined
into components, and inside each the exact overlap of the multisets decides
which documents are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.llm import words
from haulcast.llm.components import connected_components
from haulcast.operators.ordering import checkpointed

MIN_SIMILARITY = 0.8
#: A pair at the least similarity shares a band in 998 of 1000 cases.
BANDS, BAND_PLACES = 21, 6
PLACES = BANDS * BAND_PLACES
#: Larger groups of candidates are compared block by block, each pair of blocks in its own task.
BLOCK_TEXTS = 2000

_SCALE = 2.0**-53


def _weights(texts: pa.Array):
    """Yield (distinct shingles, their rows, their counts, number of rows) of consecutive blocks."""
    for data, offsets in words.text_blocks(texts):
        starts, ends, rows = words.word_spans(data, offsets)
        hashes, owners = words.shingles(words.span_hashes(data, starts, ends), rows)
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        firsts = np.flatnonzero(new)
        yield hashes[firsts], owners[firsts], np.diff(firsts, append=len(hashes)), len(offsets) - 1


def weighted_signatures(texts: pa.Array) -> np.ndarray:
    """The earliest point in each place, one row per text. Texts without words share a signature of infinities."""
    parts = [np.zeros((0, PLACES))]
    for shingles, rows, counts, n in _weights(texts):
        earliest = np.full(n * PLACES, np.inf)
        low, width = 0, 1
        while len(shingles):  # one level of weight after the other: [0, 1), [1, 2), [2, 4), [4, 8) ...
            seeds, row, top = words.mix(shingles + np.uint64(low)), rows, counts
            time, step = np.zeros(len(seeds)), 0
            while len(seeds):
                step += 1
                draw = words.mix(seeds + np.uint64(step))
                time = time - np.log1p(-((draw >> np.uint64(11)) * _SCALE)) / (PLACES * width)
                place = words.mix(draw)
                counted = (place >> np.uint64(11)) * _SCALE * width + low < top
                np.minimum.at(earliest, (row * PLACES + (place % np.uint64(PLACES)).astype(np.int64))[counted], time[counted])
                last = earliest.reshape(n, PLACES).max(axis=1)
                going = time < last[row]
                seeds, row, top, time = seeds[going], row[going], top[going], time[going]
            low, width = low + width, max(1, low + width)
            above = counts > low
            shingles, rows, counts = shingles[above], rows[above], counts[above]
        parts.append(earliest.reshape(n, PLACES))
    return np.concatenate(parts)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    places = weighted_signatures(texts).view(np.uint64).reshape(-1, BANDS, BAND_PLACES)
    hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), places.shape[:2])
    for k in range(BAND_PLACES):
        hashes = words.mix(hashes ^ places[:, :, k])
    ends = np.arange(len(places) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel().view(np.int64)))


def linked_texts(texts: pa.Array, min_similarity: float = MIN_SIMILARITY) -> np.ndarray:
    """For each text the first text of its group; groups are joined by all pairs of at least the given similarity.

    Goes from text to text along links. Each text is compared with all those
    not yet reached, so groups of close copies take few comparisons.
    """
    n, base, parts = len(texts), 0, []
    for shingles, rows, counts, size in _weights(texts):
        parts.append((shingles, rows + base, counts))
        base += size
    if not parts:
        return np.zeros(0, np.int64)
    shingles, rows, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    vocabulary, ids = np.unique(shingles, return_inverse=True)
    sizes = np.bincount(rows, weights=counts, minlength=n)
    bounds = np.searchsorted(rows, np.arange(n + 1))
    root = np.full(n, -1)
    weight = np.zeros(len(vocabulary), np.int64)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], reached = first, [first]
        while reached:
            at = reached.pop()
            own = slice(bounds[at], bounds[at + 1])
            left = root[rows] < 0
            if not left.any():
                break
            weight[ids[own]] = counts[own]
            common = np.bincount(rows[left], weights=np.minimum(weight[ids[left]], counts[left]), minlength=n)
            weight[ids[own]] = 0
            linked = (common > 0) & (common >= min_similarity * (sizes + sizes[at] - common) - 1e-9)
            root[linked] = first
            reached += np.flatnonzero(linked).tolist()
    return root


def _verified_links(group: pa.Table) -> pa.Table:
    nodes = np.asarray(group["text_key"].combine_chunks())
    roots = linked_texts(group["text"].combine_chunks())
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(pa.array(nodes != nodes[roots]))


def candidate_groups(bands: DataFrame) -> DataFrame:
    """Return (node, component) for the text keys of (text_key, band) that share a band with another text."""
    ends = bands.groupBy("band").agg(F.min("text_key").alias("b"), F.max("text_key").alias("last"))
    # Written out, so that the join can split a band that very many texts share.
    shared = checkpointed(ends.filter("b < last").drop("last"))
    return connected_components(bands.join(shared, "band").select(F.col("text_key").alias("a"), "b"))


def with_blocks(candidates: DataFrame) -> DataFrame:
    """Add the number of blocks in which a component is compared."""
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("n_blocks"))
    return candidates.join(sizes, "component")


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Deal candidates (component, n_blocks, text_key, text) to pairs of blocks (i, j), so that every two meet."""
    blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    pairs = members.withColumn("block", F.pmod("text_key", "n_blocks").cast("int")).withColumn("other", F.explode(blocks))
    return pairs.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "text_key", "text")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text_key, root, class_id) for every row of (doc_id, text); near duplicates share a class.

    A class is named by its least doc_id; ``root``, the key of one of its texts,
    also tells classes apart whose doc_ids are missing or repeated. Equal texts always share one; null
    counts as empty. ``text_key`` is a 64-bit hash of the text. Two different
    texts are linked if their shingle multisets have a weighted Jaccard
    similarity of 0.8 or more, and classes follow links over any distance.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    keyed = checkpointed(docs.select("doc_id", "text_key", _bands("text").alias("bands")))
    candidates = with_blocks(candidate_groups(keyed.select("text_key", F.explode("bands").alias("band"))))

    # One row of each text goes to the comparison.
    texts = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    chosen = candidates.join(texts, F.col("node") == F.col("text_key")).drop("text_key")
    is_chosen = (F.col("text_key") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    members = in_block_pairs(docs.join(chosen, is_chosen).select("component", "n_blocks", "text_key", "text"))
    groups = connected_components(members.groupBy("component", "i", "j").applyInArrow(_verified_links, "a long, b long"))

    classes = texts.join(groups, F.col("text_key") == F.col("node"), "left").withColumn("root", F.coalesce("component", "text_key"))
    named = classes.join(classes.groupBy("root").agg(F.min("first_id").alias("class_id")), "root").select("text_key", "root", "class_id")
    # Written out, so that the join can split a text that very many documents share.
    return keyed.drop("bands").join(checkpointed(named), "text_key").select("doc_id", "text_key", "root", "class_id")
