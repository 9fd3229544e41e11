"""The first document of every text, by radix tries over ranges of texts.

Texts are dealt to tasks by their beginnings, in ranges of about equal size. How
much of a text counts adapts to the data: eight characters, and more only where
too many texts begin alike. Each task puts its whole texts into one trie whose
edges hold several characters, keeps the least id where a text ends, and then
walks the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a beginning; texts that still begin alike too often are told apart by a hash.
PREFIX_CHARS = (8, 32, 128)
BYTES_PER_TRIE = 32 << 20


class Edge:
    """A part of a text that leads to a place in the trie, held as a range of that text."""

    __slots__ = ("text", "start", "end", "after", "first")

    def __init__(self, text: bytes, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.after: dict[int, Edge] = {}
        self.first: tuple[bool, int, int] | None = None


def _common_bytes(a: bytes, i: int, b: bytes, j: int, most: int) -> int:
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        if a[i + low : i + middle] == b[j + low : j + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Whole texts, each with the least entry that was put in with it."""

    def __init__(self) -> None:
        self.root = Edge(b"", 0, 0)

    def insert(self, text: bytes, entry: tuple[bool, int, int]) -> None:
        edge, at = self.root, 0
        while at < len(text):
            following = edge.after.get(text[at])
            if following is None:
                following = edge.after[text[at]] = Edge(text, at, len(text))
                edge, at = following, len(text)
                break
            size = following.end - following.start
            common = _common_bytes(text, at, following.text, following.start, min(size, len(text) - at))
            if common < size:
                upper = edge.after[text[at]] = Edge(following.text, following.start, following.start + common)
                following.start += common
                upper.after[following.text[following.start]] = following
                following = upper
            edge, at = following, at + common
        if edge.first is None or entry < edge.first:
            edge.first = entry

    def entries(self) -> Iterator[tuple[bool, int, int]]:
        """The least entry of every text."""
        ahead = [self.root]
        while ahead:
            edge = ahead.pop()
            if edge.first is not None:
                yield edge.first
            ahead += edge.after.values()


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep one row of each text in a batch, so that a text with very many copies is not sent often."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["range_key", "text", "text_key"]).aggregate([("doc_id", "min")])
        yield from rows.rename_columns(["range_key", "text", "text_key", "doc_id"]).combine_chunks().to_batches()


def _first_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for batch in batches:
        for text, doc_id, text_key in zip(*(batch[name].to_pylist() for name in ("text", "doc_id", "text_key")), strict=True):
            trie.insert(text, (doc_id is None, doc_id or 0, text_key))
    found = list(trie.entries())
    ids = pa.array([None if missing else doc_id for missing, doc_id, _ in found], pa.int64())
    yield pa.record_batch([ids, pa.array([key for _, _, key in found], pa.int64())], ["doc_id", "text_key"])


def text_key(text: Column | str) -> Column:
    """A text's 64-bit hash; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _range_key(texts: DataFrame, ranges: int) -> Column:
    """The shortest beginning that less than half a range's share of all bytes has in common.

    The driver sees the hashes of longer shares only: at most twice the number of ranges for each length.
    """
    beginnings = [F.substring("text", 1, n) for n in PREFIX_CHARS]
    of_text = F.posexplode(F.array(*map(F.xxhash64, beginnings))).alias("level", "beginning")
    sizes = texts.select(of_text, F.octet_length("text").cast("long").alias("bytes")).groupBy("level", "beginning").agg(F.sum("bytes").alias("bytes"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    common = sizes.filter(F.col("bytes") > total / (2 * ranges)).collect()
    key = F.concat(beginnings[-1], F.lit("\0"), F.hex(F.xxhash64("text")))
    for level, beginning in reversed(list(enumerate(beginnings))):
        too_common = [r["beginning"] for r in common if r["level"] == level]
        key = F.when(~F.xxhash64(beginning).isin(too_common), beginning).otherwise(key) if too_common else beginning
    return key


def first_of_each_text(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text_key) of the row with the least doc_id for every distinct text of (doc_id, text).

    ``text_key`` is the text's 64-bit hash, which tells rows with the same
    doc_id apart. A null text counts as empty, a missing doc_id as the greatest.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_TRIE)
    keyed = texts.select(
        _range_key(texts, ranges).alias("range_key"), F.col("text").cast("binary").alias("text"), text_key("text").alias("text_key"), "doc_id"
    )
    sent = keyed.mapInArrow(_without_copies, "range_key string, text binary, text_key long, doc_id long")
    return sent.repartitionByRange(ranges, "range_key").mapInArrow(_first_entries, "doc_id long, text_key long")
