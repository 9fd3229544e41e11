"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words adjust their score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers are kept whenever their form and checksum are right. Bank accounts
need a right mod-97 checksum. Local phone numbers and social security numbers
have no checksum, so they count only beside a word that speaks of them.
All searches take time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int, float]

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "social_security")
CONFIRMED_KINDS = KINDS[:4]
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}").finditer
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])").finditer
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])").finditer
_SOCIAL_SECURITY = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])").finditer
_PHONE_WORDS = re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|handy|téléphone|portable|teléfono|móvil)\b", re.I).search
_SOCIAL_SECURITY_WORDS = re.compile(r"\b(?:ssn|social security|taxpayer)\b", re.I).search


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield "email", start, end, 1.0
        at = text.find("@", end)


def _score(text: str, start: int, end: int, near, base: float) -> float:
    """The base score, raised if a word that fits stands close by."""
    beside = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    return base + 0.4 if near(beside) else base


def find_spans(text: str | None) -> list[Span]:
    """(kind, start, end, score) of all personal data in a text, by start; offsets count code points."""
    if not text:
        return []
    spans = list(_emails(text)) if "@" in text else []
    for m in _IP(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", m.start(), m.end(), 1.0))
    for m in _CARD(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            spans.append(("card", m.start(), m.end(), 1.0))
    for m in _PHONE(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end(), 1.0))
    more = [("iban", m.start(), m.end(), 1.0) for m in _IBAN(text) if mod_97(m[0].replace(" ", ""))]
    for kind, found, near in (("local_phone", _LOCAL_PHONE, _PHONE_WORDS), ("social_security", _SOCIAL_SECURITY, _SOCIAL_SECURITY_WORDS)):
        more += [(kind, m.start(), m.end(), _score(text, m.start(), m.end(), near, 0.4)) for m in found(text)]
    taken = sorted((start, end) for _, start, end, _ in spans)
    starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for span in more:
        n_before = bisect_left(starts, span[2])
        if span[3] >= MIN_SCORE and not (n_before and ends[n_before - 1] > span[1]):
            spans.append(span)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


@F.arrow_udf(SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    """Column function: the spans of :func:`find_spans`. A null or empty text has none."""
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, span, strict=True)) for span in find_spans(text.as_py())] for text in texts], _ARROW_SPANS)
