"""Find personal data in texts.

Patterns propose spans, checks confirm them (a card number's Luhn digit, an
account number's remainder by 97, the size of an address's parts), and words
nearby move the score of the kinds whose form alone proves little.  E-mail
and network addresses, card numbers and international phone numbers are
reported whenever their check passes; bank accounts, social security numbers
and national phone numbers need a score of at least ``LEAST_SCORE``.

A null or empty text has no spans.  Every pattern takes time in proportion to
the text, also where a text is one long run of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.spans import digest

LEAST_SCORE = 0.7
NEAR = 40
"""Characters before a span in which context words count."""

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "ssn", "local_phone"]

SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# Not starting inside a run of digits changes no match and avoids trying each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, because an account number may be followed by words, or by another one, in the same form.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9-])")

_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_COUNTRY_LENGTH = {country: length for length, countries in _IBAN_LENGTHS.items() for country in countries.split()}

#: Pattern, score without context, and words that raise it.
_SCORED = {
    "iban": (_IBAN, 0.8, re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank)", re.I)),
    "ssn": (_SSN, 0.4, re.compile(r"\b(?:ssn|social|security|taxpayer)", re.I)),
    "local_phone": (_LOCAL_PHONE, 0.4, re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono)", re.I)),
}
_RAISE = 0.4


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """The check digit of card numbers."""
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, as long as their country has them.

    Of a country without a known length the longest number that passes counts.
    """
    last = 0
    for m in _IBAN.finditer(text):
        length = _COUNTRY_LENGTH.get(m[1][:2])
        ends = [i for i in range(len(m[1]), 0, -1) if m[1][i : i + 1] in ("", " ")]
        fitting = (i for i in ends if length in (None, i - m[1].count(" ", 0, i)) and mod97(m[1][:i]))
        if m.start() >= last and (end := next(fitting, 0)):
            last = m.start() + end
            yield m.start(), last


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign, back over the local part and on over the domain."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by start and then kind."""
    if not text:
        return []
    found = [("email", start, end, 1.0) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", m.start(), m.end(), 1.0) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
        found += [("card", m.start(), m.end(), 1.0) for m in _CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [("phone", m.start(), m.end(), 1.0) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
        base = list(found)
        for kind, (pattern, score, context) in _SCORED.items():
            for first, last in _accounts(text) if kind == "iban" else map(re.Match.span, pattern.finditer(text)):
                near = context.search(text, max(0, first - NEAR), first)
                own = min(1.0, score + _RAISE * bool(near))
                if own >= LEAST_SCORE and not any(start < last and first < end for _, start, end, _ in base):
                    found.append((kind, first, last, own))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def personal_spans(text: Column) -> Column:
    """Array of kind, start, end and score of the personal data in each text."""

    @F.arrow_udf(SCHEMA)
    def spans(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        names = ("kind", "start", "end", "score")
        return pa.array([[dict(zip(names, span)) for span in find_spans(text.as_py())] for text in column], kind)

    return spans(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, checksum and list of the personal data in each of ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return digest(documents.select("doc_id", personal_spans(F.col("text")).alias("spans")), BASE_KINDS)
