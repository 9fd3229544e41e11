"""Tries and the filter audit against plain loops, on small rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from haulcast.llm import queries, text_tries
from haulcast.llm.text_tries import RadixTrie, first_of_each_text

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, part string, failed long"


def odd_texts(seed, n):
    chance = random.Random(seed)
    shared = "Same beginning " * 20
    texts = ["", None, "a", "ab", "é", "x" * 100_000, "x" * 99_999 + "y", "A B C $", "w " * 300, " ".join(map(str, range(250)))]
    return [chance.choice([*texts, shared + str(chance.randrange(9)), shared[: chance.randrange(300)]]) for _ in range(n)]


def test_trie_holds_the_least_entry_of_each_text():
    chance = random.Random(1)
    texts = ["".join(chance.choices("ab", k=chance.randrange(12))).encode() for _ in range(3000)]
    trie, least = RadixTrie(), {}
    for number in chance.sample(range(3000), 3000):
        trie.insert(texts[number], (False, number, 0))
        least[texts[number]] = min(number, least.get(texts[number], number))
    assert sorted(number for _, number, _ in trie.entries()) == sorted(least.values())


@pytest.mark.parametrize("bytes_per_trie", [1 << 25, 2000])
def test_first_of_each_text(spark, monkeypatch, bytes_per_trie):
    monkeypatch.setattr(text_tries, "BYTES_PER_TRIE", bytes_per_trie)
    docs = [(i, text, "x", "x", 0) for i, text in enumerate(odd_texts(2, 120))]
    first = {}
    for i, text, *_ in docs:
        first.setdefault(text or "", i)
    shuffled = random.Random(3).sample([*docs, (None, docs[0][1], "x", "x", 0), (None, "no id", "x", "x", 0)], len(docs) + 2)
    found = [r["doc_id"] for r in first_of_each_text(spark.createDataFrame(shuffled, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([*first.values(), None], key=str)


def fails(text):
    words = re.findall(WORD, text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def test_audit_equals_filters_run_in_every_order(spark, tmp_path):
    chance = random.Random(4)
    docs = [(i, text, chance.choice(["en", "de", None]), "x", 0) for i, text in enumerate(odd_texts(5, 80))]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, 80, 2)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in queries.filter_interactions(spark, str(tmp_path)).collect()}

    marks, seen = {i: (good, toxic) for i, good, toxic in labels}, set()
    judged = []
    for i, text, lang, *_ in docs:
        judged.append((i, lang or "", fails(text or "") | {"E": (text or "") in seen}))
        seen.add(text or "")
    expected, shapley = {}, Counter()
    for part in ("en", "de", ""):
        for order in map("".join, permutations("ABCDE")):
            left = [(i, failed) for i, lang, failed in judged if lang == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i, failed in left if failed[name]]
                left = [(i, failed) for i, failed in left if not failed[name]]
                expected[part, order, step] = (
                    len(left),
                    len(gone),
                    sum(failed[name] for _, failed in everyone) - len(gone),
                    sum(failed[name] and sum(failed.values()) == 1 for _, failed in everyone),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(marks.get(i, (0, 0))[1] == 1 for i in gone),
                )
                shapley[part, name] += len(gone)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    assert {key: tuple(r[c] for c in columns) for key, r in found.items()} == expected
    assert all(r["shapley"] == shapley[part, order[step - 1]] for (part, order, step), r in found.items())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.filter_interactions(spark, str(tmp_path)).count() == 0
