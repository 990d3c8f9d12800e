"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import pytest

from tripmill.llm.lexical import search_documents


def terms(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, count in counts:
            score = 0
            for term in set(terms(text)):
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                    length = 50 + 50 * sum(count.values()) * total // words
                    score += weight * (10**9 * count[term] // (1000 * count[term] + 20 * length))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_against_plain_scores(spark, monkeypatch):
    rng = random.Random(15)
    vocabulary = ["the", "The", "of", "é", "É", "中文", "x1"] + [f"w{k}" for k in range(80)]
    weights = [30, 20, 20, 5, 5, 3, 3] + [1 + 80 // (k + 1) for k in range(80)]
    docs = [(k // 2 if k % 40 else None, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 30, 120])))) for k in range(700)]
    docs += [(1000 + k, text) for k, text in enumerate([None, "", " .,! ", "the " * 70_000, "w1 " * 3, "w1 " * 3, "W1-W1_w1"])]
    items = [(k, " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([1, 2, 5, 12, 30, 70, 150])]
    items += [(90, None), (91, "absent"), (None, "w1"), (92, "the of")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as score").repartition(4)
    queries = spark.createDataFrame([*items, (92, "the of")], "item_id long, text string")
    wanted = sorted(map(str, plain_search(docs, items, 50)))
    for block_terms in (1 << 16, 40):  # all items at once, then block by block
        found = search_documents(frame, queries, block_terms=block_terms)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(str(tuple(r)) for r in found.collect()) == wanted


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_no_rows(spark, docs, items):
    assert search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
