"""Personal data and credentials against plain statements of the base patterns."""

import random
import re

from tripmill.llm import pii, secret_scan


def plain_pii(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if k % 2 == 0 else x * 2 - 9 * (x > 4) for k, x in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def plain_secrets(text):
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def base(spans, kinds):
    return [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in kinds]


def made_up(rng, parts):
    """Random text made up for the test from parts that provoke near misses."""
    return "".join(rng.choice(parts) * rng.choice((1, 1, 1, 3, 25)) for _ in range(rng.randint(0, 30)))


def test_personal_data_agrees_with_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "B.c", "@", "x@y", "x@y.z", ".", "-", " ", "7", "255", "256", "0", "+4", "(", ")", "é", "漢",
             "4111 1111 1111 1111", "10.0.0.1", "\n", "%"]
    for _ in range(3000):
        text = made_up(rng, parts)
        assert base(pii.personal_spans(text), pii.BASE_KINDS) == plain_pii(text), text


def test_secrets_agree_with_the_plain_patterns():
    rng = random.Random(2)
    parts = ["token", "ToKen=", "api_key", "APIKEY: ", "secret'", "=", ":", " ", '"', "ab12", "AKIA", "Z9", "f", "0", "é", "\n", "."]
    for _ in range(3000):
        text = made_up(rng, parts)
        assert base(secret_scan.secret_spans(text), secret_scan.BASE_KINDS) == plain_secrets(text), text


def test_validators_and_context():
    # Well-known example numbers, not real accounts.
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    spans = pii.personal_spans("IBAN GB82 WEST 1234 5698 7654 32 AND MORE, ssn 123-45-6789; size 123-45-6780")
    assert [(s["kind"], s["start"]) for s in spans] == [("iban", 5), ("ssn", 47), ("ssn", 65)]
    assert not base(pii.personal_spans("order 123-45-6789"), ["ssn"])
    near, far = (pii.personal_spans(t)[0]["score"] for t in ("visa 4111111111111111", "code 4111111111111111"))
    assert near > far


def test_random_strings_are_told_from_long_words():
    # Keys made up for the test.
    rng = random.Random(3)
    letters = secret_scan.ENCODINGS["base64"][0]
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(50)]
    found = sum(bool(base(secret_scan.secret_spans(f"see {k} here"), ["random"])) for k in keys)
    assert found >= 45
    words = "donaudampfschifffahrtsgesellschaft internationalization/of/everything pneumonoultramicroscopicsilicovolcanoconiosis 11111111111111111111111"
    assert not secret_scan.secret_spans(words)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "+1" + "(" * 2_000_000, "1.1." * 500_000, "f0" * 1_000_000):
        pii.personal_spans(text)
        secret_scan.secret_spans(text)
