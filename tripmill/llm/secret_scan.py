"""Credentials in texts: known forms, and strings that look random.

A string without a known form is judged by a battery of randomness tests over
the alphabet of its inferred encoding: chi-squared uniformity of its symbols,
runs above and below the alphabet's middle, and serial correlation. Ordinary
text fails the first test more clearly the longer it is. The chance that
ordinary text of the same length would be as uniform is the string's p-value,
and the Benjamini-Hochberg rule over a text's candidates bounds the share of
false reports.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tripmill.llm.spans import SPANS, spans_array

#: Known forms, always reported, in the order of reports; then the tested kind.
BASE_KINDS = ("assign", "access", "hex")
KINDS = BASE_KINDS + ("random",)
#: Largest expected share of ordinary strings among the random ones reported.
FALSE_SHARE = 0.01
#: Runs and serial correlation may be this unlikely in a random string.
MIN_CHANCE = 0.001

_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

#: Encodings from the narrowest: symbols, and the chance that two letters of
#: ordinary text written in them are the same.
ENCODINGS = {
    "decimal": (string.digits, 0.18),
    "hex": (string.digits + "abcdef", 0.13),
    "base32": (string.ascii_uppercase + "234567", 0.066),
    "base64": (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", 0.06),
}


def _below(z: float) -> float:
    """Chance that a standard normal value is below ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def infer_encoding(token: str) -> tuple[str, str]:
    """The narrowest encoding that can hold the token, and the token in its symbols."""
    token = token.rstrip("=").replace("-", "+").replace("_", "/")
    folded = token.lower() if token.upper() == token or token.lower() == token else token
    for name, (symbols, _) in ENCODINGS.items():
        written = folded if name == "hex" else token
        if not set(written) - set(symbols):
            return name, written
    return "base64", token


def randomness(token: str) -> tuple[float, float]:
    """Chance that ordinary text is as uniform as the token, and the smaller
    chance of the runs and serial-correlation tests for a random token."""
    name, token = infer_encoding(token)
    symbols, same = ENCODINGS[name]
    size, length = len(symbols), len(token)
    uniform = size / length * sum(n * n for n in Counter(token).values()) - length
    excess = (length - 1) * (size * same - 1)
    chance = _below((uniform - (size - 1) - excess) / math.sqrt(2 * (size - 1 + 2 * excess)))
    values = [symbols.index(c) - (size - 1) / 2 for c in token]
    high = sum(v > 0 for v in values)
    low = length - high
    if not high or not low:
        return chance, 0.0
    runs = 1 + sum((a > 0) != (b > 0) for a, b in zip(values, values[1:]))
    mean = 1 + 2 * high * low / length
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (length - 1), 1e-9))
    middle = sum(values) / length
    square = sum((v - middle) ** 2 for v in values)
    serial = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:])) / square if square else 1.0
    worst = max(abs(runs - mean) / spread, abs(serial + 1 / length) * math.sqrt(length))
    return chance, 2 * _below(-worst)


def _discoveries(tested: list[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Benjamini-Hochberg: the most likely candidates whose expected false share stays low."""
    tested.sort()
    kept = max((k for k, (chance, _, _) in enumerate(tested, 1) if chance <= FALSE_SHARE * k / len(tested)), default=0)
    return tested[:kept]


def secret_spans(text: str) -> list[dict]:
    """Spans of one text by start, then by the order of ``KINDS``."""
    found = [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    known, tested = sorted((start, end) for _, start, end, _ in found), []
    passed = reach = 0  # known spans that begin before the candidate ends, and how far they go
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while passed < len(known) and known[passed][0] < end:
            reach = max(reach, known[passed][1])
            passed += 1
        if reach > start:
            continue
        chance, regular = randomness(match[0])
        tested.append((chance if regular >= MIN_CHANCE else 1.0, start, end))
    found += [("random", start, end, 1 - chance) for chance, start, end in _discoveries(tested)]
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [dict(zip(("kind", "start", "end", "score"), span)) for span in found]


@F.arrow_udf(SPANS)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Spans of credentials in each text; none for NULL and empty texts."""
    return spans_array([secret_spans(text) if text else [] for text in texts.to_pylist()])
