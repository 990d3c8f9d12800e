"""Digest columns of the ready-made jobs against plain computations, with odd rows and extra columns."""

import hashlib
import random
import re
import time

import pytest

from tests.llm.test_scans import base, plain_pii, plain_secrets
from tripmill.llm import pii, queries, secret_scan


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents with personal data, credentials, benchmark passages and repeated passages."""
    rng = random.Random(21)
    words = [f"Wort{k}" for k in range(400)] + ["a.b@mail.example.com", "10.1.2.3", "+1 (227) 555-6608", "4111 1111 1111 1111 06", "é",
                                                "password = \"hunter22\"", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2]
    text = lambda n: rng.choice([" ", "\n"]).join(rng.choices(words, k=n))
    items, passage = [text(30), text(12), "wort7 solo", None, "...", text(9)], text(50)
    texts = [None, "", " \n", passage, f"{text(20)} {passage} {passage}", *[text(rng.choice([3, 40, 200])) for _ in range(40)]]
    texts += [f"{text(20)} {rng.choice(items)} {text(5)}" for _ in range(20)]
    docs, folder = list(enumerate(texts)), str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as found", "2 as row", "3 as kept", "4 as item").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, list(enumerate(items))


@pytest.mark.parametrize("job, module, find, plain", [
    (queries.personal_data, pii, pii.personal_spans, plain_pii), (queries.secrets, secret_scan, secret_scan.secret_spans, plain_secrets)])
def test_span_digests(spark, tables, job, module, find, plain):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in job(spark, folder).collect()}
    assert len(found) == len(docs)
    listing = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    for doc_id, text in docs:
        r, spans = found[doc_id], plain(text or "")
        assert [r[f"n_{kind}"] for kind in module.BASE_KINDS] == [sum(s[0] == kind for s in spans) for kind in module.BASE_KINDS]
        assert r.base_sha256 == sha(listing(spans)) and r.spans == listing(base(find(text or ""), module.KINDS))


def test_benchmark_digests(spark, tables):
    folder, docs, items = tables
    split = lambda text: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {r.doc_id: r for r in queries.benchmark_text(spark, folder).collect()}
    for doc_id, text in docs:
        words, hit, occurring = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            windows = {tuple(own[k:k + 10]) for k in range(max(1, len(own) - 9))} - {()}
            for window in windows:
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        occurring.add(str(item_id))
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(occurring), sha(",".join(sorted(occurring))), bool(hit))


def test_repeat_digests(spark, tables):
    folder, docs, _ = tables
    split = {doc_id: re.findall("[^ \t-\r]+", text or "") for doc_id, text in docs}
    places = {}
    for doc_id, words in split.items():
        for k in range(len(words) - 34):
            places.setdefault(tuple(words[k:k + 35]), []).append((doc_id, k))
    gone = {(doc_id, k + j) for held in places.values() if len(held) > 1 for doc_id, k in held for j in range(35)}
    assert gone
    found = {r.doc_id: r for r in queries.without_repeats(spark, folder).collect()}
    for doc_id, words in split.items():
        kept = [word for k, word in enumerate(words) if (doc_id, k) not in gone]
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept_sha256) == (len(words), len(words) - len(kept), sha(" ".join(kept)))


def test_run_digests(spark, tables):
    rows = [(1, "x " + "a b " * 20 + "c " * 30), (2, None)]
    found = {r.doc_id: tuple(r)[1:] for r in queries.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (2, 41, 30, 1, 30_000, sha("1,40,2\n41,30,1\n"), sha("x a b c")), 2: (0, None, None, None, None, sha(""), sha(""))}


def test_many_secrets_in_one_text():
    """Time grows with the text, not with its square: 4 MB of made-up credentials take seconds."""
    text = "token = abcdef123 " * 220_000
    began = time.process_time()
    assert len(secret_scan.secret_spans(text + "0123456789abcdef" * 2)) == 220_001
    assert time.process_time() - began < 30
