"""Personal data in text: patterns propose spans, checks confirm them, context scores them.

A pattern alone finds too much, so each proposed span must pass its kind's
check: parts of an address in range, Luhn's digit sum for payment cards, the
remainder modulo 97 for bank accounts, a plausible number of digits for phone
numbers. Words shortly before a span then raise or lower its score. The four
base kinds are reported whatever their score; the others (bank accounts, short
card numbers, national ids) need a score of ``min_score``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "national_id")

#: Score before context, and the words that raise it when they stand before the span.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "short_card": 0.4,
         "national_id": 0.4}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "carte", "karte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "compte", "konto", "cuenta"),
    "short_card": ("card", "amex", "credit", "carte", "karte", "tarjeta"),
    "national_id": ("ssn", "social security"),
}
#: Words before a span that speak against personal data.
AGAINST = ("example", "version", "isbn", "order no")
CONTEXT_CHARS = 40

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A digit run that fails from its start fails from every later digit too, so
# matches begin only where a run does and long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
                   r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number, its head moved to the end and letters as numbers, leaves 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses are found from their ``@``, so a long run without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, after = at, at + 1
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = after = domain.end()
            yield start, done
        at = text.find("@", after)


def _ip_part(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """The spans of each kind that pass its check."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(map(_ip_part, m[0].split("."))):
            yield "ip", *m.span()
    for m in _DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card" if len(digits) >= 16 else "short_card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod_97(m[0].replace(" ", "")):
            yield "iban", *m.span()
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def _score(text: str, kind: str, start: int) -> float:
    before = text[max(0, start - CONTEXT_CHARS):start].lower()
    score = PRIOR[kind] + 0.3 * any(w in before for w in CONTEXT[kind])
    return round(min(1.0, max(0.0, score - 0.3 * any(w in before for w in AGAINST))), 2)


def find_spans(text: str | None, min_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span, by kind as in ``KINDS``, then by start.

    Offsets count code points and the end is exclusive; a null text has none.
    """
    found = [(kind, start, end, _score(text, kind, start))
             for kind, start, end in _proposed(text or "")]
    kept = [s for s in found if s[0] in BASE_KINDS or s[3] >= min_score]
    return sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1]))


def _find_in_batch(texts: pd.Series, min_score: float) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in
                       find_spans(t, min_score)] for t in texts], dtype=object)


def personal_data(text: Column, min_score: float = 0.6) -> Column:
    """The personal data spans of a text column; an empty array for null or empty text."""
    def find(texts: pd.Series) -> pd.Series:
        return _find_in_batch(texts, min_score)
    return F.pandas_udf(find, SPANS_TYPE)(text)


def redacted(text: str | None, min_score: float = 0.6) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlaps merge."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text, min_score), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of spans of each base kind, their digest, and all spans.

    Rows are independent: repeated rows give repeated results, and only the id
    and text columns are read.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    of_kind = lambda kind: F.filter("found", lambda s: s.kind == kind)
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"))
