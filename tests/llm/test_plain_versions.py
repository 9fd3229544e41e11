"""Corpus operators against plain loops over random texts, which are made up for these tests."""

import random
import re

import pytest

from haulcast.llm.personal_data import CONFIRMED_KINDS, find_spans
from haulcast.llm.queries import judge_quality
from haulcast.llm.repeated_lines import remove_repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_by_hand(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_by_hand(digits)
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("letters", ["a1.@-", "0123456789 -", "+12() .-", "a.@ +19é-\n", "0125."])
def test_confirmed_personal_data_equals_the_patterns(letters):
    chance = random.Random(letters)
    n_found = 0
    for _ in range(4000):
        text = "".join(chance.choices(letters, k=chance.randrange(60)))
        want = [(kind, m.start(), m.end()) for kind in CONFIRMED_KINDS for m in re.finditer(PATTERNS[kind], text) if confirmed(kind, m[0])]
        want.sort(key=lambda s: (s[1], CONFIRMED_KINDS.index(s[0])))
        assert [s[:3] for s in find_spans(text) if s[0] in CONFIRMED_KINDS] == want, text
        n_found += len(want)
    assert n_found > 20


def counted(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def random_text(chance: random.Random) -> str:
    """Sentences of few kinds, so that lines and windows repeat."""
    sentences = [" ".join(chance.choices(["load", "é#", "<b>", "van", "$5", "x\x1c"], k=chance.randrange(1, 14))) for _ in range(6)]
    return "".join(chance.choice(sentences) + chance.choice(["\n", " ", "\r\n", "\n\n", "\t"]) for _ in range(chance.randrange(16)))


def test_quality_counts_equal_plain_loops(spark):
    chance = random.Random(5)
    texts = [None, "", " \n", *(random_text(chance) for _ in range(300))]
    judged = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: (*(r.measures[name] for name in names), r.base_failed) for r in judged} == {i: counted(t) for i, t in enumerate(texts)}
    assert {r.base_failed for r in judged} == {True, False} and not any(r.kept and r.base_failed for r in judged)


def without_repeats(texts: list[str | None]) -> list[str | None]:
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        filled = [(i, line.strip(" \t\r\x0b\x0c")) for i, line in enumerate(lines)]
        filled = [(i, line) for i, line in filled if line]
        removed = set()
        for three in zip(filled, filled[1:], filled[2:]):
            window = tuple(line for _, line in three)
            if window in seen:
                removed.update(range(three[0][0], three[2][0] + 1))
            seen.add(window)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in removed))
    return out


def test_repeated_lines_equal_plain_loops(spark):
    chance = random.Random(9)
    texts = [None, "", "\n\n\n"]
    for _ in range(150):
        texts.append("\n".join(chance.choice(["", " ", "é"]) if chance.random() < 0.2 else f"{chance.choice(' x')}line {chance.randrange(9)}\r" for _ in range(chance.randrange(25))))
    trimmed = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in trimmed} == dict(enumerate(without_repeats(texts)))
    assert sum(r.n_removed for r in trimmed) > 100
