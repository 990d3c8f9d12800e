"""Personal data in texts: patterns propose, validators confirm, context scores."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from tripmill.llm.spans import SPANS, spans_array

#: Kinds whose confirmed spans are always reported, in the order of reports.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds reported only when their score reaches ``MIN_SCORE``.
SCORED_KINDS = ("iban", "ssn")
KINDS = BASE_KINDS + SCORED_KINDS
MIN_SCORE = 0.5
#: Characters on either side of a span that are searched for context words.
CONTEXT = 40

#: Score before context, the gain from a context word, and the context words.
SCORES = {
    "email": (0.9, 0.1, "mail contact kontakt correo courriel"),
    "ip": (0.5, 0.4, "ip host server address login adresse"),
    "card": (0.7, 0.3, "card visa mastercard amex credit karte carte tarjeta"),
    "phone": (0.6, 0.4, "phone tel call mobile fax telefon mobil"),
    "iban": (0.8, 0.2, "iban account bank konto compte cuenta"),
    "ssn": (0.3, 0.5, "ssn social security"),
}
_CONTEXT_WORDS = {kind: re.compile(rf"\b(?:{words.replace(' ', '|')})\b", re.I) for kind, (_, _, words) in SCORES.items()}

# Each run of characters is read once from its start, so long runs stay cheap.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[d] for d in values[1::2])) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number passes the ISO 7064 check of IBANs."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str):
    free = 0  # end of the last match; a later one can't begin before it
    for domain in _DOMAIN.finditer(text):
        at = start = domain.start()
        while start > free and not _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free


def _ibans(text: str):
    for match in _IBAN.finditer(text):
        found = match[0]
        while len(found) >= 15:  # words in capitals may follow the number
            if mod97(found.replace(" ", "")):
                yield match.start(), match.start() + len(found)
                break
            found = found.rpartition(" ")[0]


def _proposed(text: str):
    for start, end in _emails(text):
        yield "email", start, end
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for match in _SSN.finditer(text):
        yield "ssn", *match.span()


def personal_spans(text: str) -> list[dict]:
    """Confirmed spans of one text by start, then by the order of ``KINDS``."""
    found = []
    for kind, start, end in _proposed(text):
        score, gain, _ = SCORES[kind]
        near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
        if _CONTEXT_WORDS[kind].search(near):
            score += gain
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": round(score, 3)})
    return sorted(found, key=lambda span: (span["start"], KINDS.index(span["kind"])))


@F.arrow_udf(SPANS)
def find_personal_data(texts: pa.Array) -> pa.Array:
    """Spans of personal data in each text; none for NULL and empty texts."""
    return spans_array([personal_spans(text) if text else [] for text in texts.to_pylist()])
