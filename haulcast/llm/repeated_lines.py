"""Removal of repeated lines by windows of three.

Every three consecutive lines of a document are hashed together; blank lines
are passed over and white space at the ends of lines is ignored. A window that
occurs anywhere in the corpus keeps its first occurrence, by doc_id and line.
The lines of all later occurrences are removed, so overlapping windows take
out longer passages as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.llm.columns import set_aside
from haulcast.operators.ordering import checkpointed

_BLANKS = " \t\r\x0b\x0c"
_KEY = ["_id", "_text_key"]


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of three lines: its document, two hashes, and its first and last line number."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(_BLANKS)).alias("line"), i.alias("at")))
    lines = docs.select(*_KEY, F.filter(numbered, lambda x: x["line"] != "").alias("lines")).filter(F.size("lines") >= 3)

    def window(i):
        a, b, c = (F.element_at("lines", i + k) for k in (1, 2, 3))
        return F.struct(
            F.xxhash64(a["line"], b["line"], c["line"]).alias("hash"),
            F.xxhash64(c["line"], b["line"], a["line"]).alias("check"),
            a["at"].alias("first_line"),
            c["at"].alias("last_line"),
        )

    return lines.select(*_KEY, F.inline(F.transform(F.sequence(F.lit(0), F.size("lines") - 3), window)))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())]))
def _without_lines(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, covered in zip(texts, ranges, strict=True):
        text, covered = text.as_py(), covered.as_py()
        n = 0 if text is None else text.count("\n") + 1
        removed = 0
        if covered:
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, [r["first_line"] for r in covered], 1)
            np.add.at(edges, [r["last_line"] + 1 for r in covered], -1)
            keep = np.cumsum(edges)[:n] == 0
            removed = n - int(keep.sum())
            text = "\n".join([line for line, kept in zip(text.split("\n"), keep.tolist(), strict=True) if kept])
        rows.append((text, n, removed))
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    types = (pa.string(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return all rows and columns with ``text`` trimmed, plus ``n_lines`` before and ``n_removed``.

    Documents with fewer than three lines that are not blank, and null texts,
    stay as they are. A document without doc_id comes after all others. Rows
    that share doc_id and text count as one document and are trimmed alike. A
    text whose lines all occur earlier becomes empty.
    """
    docs, columns = set_aside(docs.drop("n_lines", "n_removed"), "doc_id", "text")
    docs = docs.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "_text_key": F.xxhash64("text")}
    )
    windows = line_windows(docs)
    place = F.struct(*_KEY, "first_line")
    # Written out, so that the join below can split a window that very many documents share.
    firsts = checkpointed(
        windows.groupBy("hash", "check").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).filter("_first < _last").drop("_last")
    )
    later = windows.join(firsts, ["hash", "check"]).filter(place > F.col("_first"))
    ranges = later.groupBy(*_KEY).agg(F.collect_set(F.struct("first_line", "last_line")).alias("_ranges"))
    cut = docs.join(ranges, _KEY, "left").withColumn("_cut", _without_lines("text", "_ranges"))
    return cut.select(*(columns | {"text": F.col("_cut.text")}).values(), "_cut.n_lines", "_cut.n_removed")
