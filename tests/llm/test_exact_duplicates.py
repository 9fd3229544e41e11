"""Exact duplicates against plain grouping of all texts, on small rows made up for the tests."""

import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from haulcast.llm.exact_duplicates import exact_duplicates, sha256

SCHEMA = "doc_id long, text string, digest string, place long"
TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def number(doc_id):
    return -1 if doc_id is None else doc_id


def expected(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[(text or "").translate(TO_LOWER)].append(doc_id)
    return sorted(
        (number(i), max(map(number, ids)), len(ids)) for ids in groups.values() for i in ids
    )


def found(rows):
    return sorted((number(r["doc_id"]), number(r["keep_id"]), r["group_size"]) for r in rows)


def made_up_docs(seed, first_id, n):
    chance = random.Random(seed)
    texts = ["", None, "É a", "é a", "E A", "e a", "x" * 100_000, " e a", "e a\0", *("word %d" % (i // 2) for i in range(20))]
    return [(first_id + i, chance.choice(texts), "x", 7) for i in range(n)]


def first_letter(text):
    """A poor digest, so that different texts share one."""
    return F.substring(text, 1, 1).cast("binary")


@pytest.mark.parametrize("digest", [sha256, first_letter])
def test_groups_equal_those_of_whole_texts_and_grow_with_new_files(spark, tmp_path, digest):
    source, state = str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    docs = []
    for run in range(2):  # the second run finds the state of the first, and files that are new
        more = made_up_docs(run, 1000 * (1 - run), 200) + [(None, "no id", "x", 7), (None, "e a", "x", 7)]
        spark.createDataFrame(more, SCHEMA).write.mode("append").parquet(source)
        docs += more
        rows = exact_duplicates(spark, source, state, digest).collect()
        assert found(rows) == expected(docs)
        kept = [r for r in rows if r["kept"]]
        assert len(kept) == len({(text or "").translate(TO_LOWER) for _, text, *_ in docs})
        assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_large_groups_are_compared_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("haulcast.llm.exact_duplicates.ROWS_PER_COPY", 3)
    docs = [(i, "Same" if i % 3 else "same", "x", 7) for i in range(50)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert found(exact_duplicates(spark, str(tmp_path / "docs"), str(tmp_path / "state")).collect()) == expected(docs)


def test_an_empty_table_has_no_groups(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert exact_duplicates(spark, str(tmp_path / "docs"), str(tmp_path / "state")).count() == 0
