"""Benchmark passages against a plain search, word by word."""

import random
import re

from tripmill.llm import positional

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs, items, window):
    out = {}
    for doc_id, text in docs:
        words, hit, names = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            length = min(window, len(own))
            for k in range(len(own) - length + 1 if length else 0):
                for at in range(len(words) - length + 1):
                    if words[at:at + length] == own[k:k + length]:
                        hit.update(range(at, at + length))
                        names.add(str(item))
        out[doc_id] = (len(words), len(hit), sorted(names))
    return out


def test_against_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["the", "The", "a", "é", "É", "x9", "漢字", "word", "it's", "end."]

    def text(length):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", " - "]) for _ in range(length))

    items = [(10, text(6)), (9, text(3)), (100, text(2)), (8, None), (7, ""), (7, text(5)), (5, "--")]
    docs = [(k, text(rng.randint(0, 60))) for k in range(150)] + [(900, None), (901, ""), (902, items[0][1] * 3)]
    docs += [(903, "word " * 30_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as items", "0 as n_words").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = positional.find_benchmark_text(table, benchmark, window=4)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == plain(docs, items, 4)
    monkeypatch.setattr(positional, "BLOCK_BYTES", 40)  # several passes over the index
    again = positional.find_benchmark_text(table, benchmark, window=4)
    assert sorted(again.collect()) == sorted(found.collect())


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "one two three four"), (3, "one two"), (4, "four three one")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", "One, two, three, four!")], "item_id string, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in positional.find_benchmark_text(docs, items, slop=1).collect()}
    assert found == {1: ([], ["q"]), 2: (["q"], ["q"]), 3: ([], []), 4: ([], [])}
    kept = positional.drop_contaminated(docs, items)
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert positional.find_benchmark_text(docs, items).count() == 0
    assert positional.find_benchmark_text(some, items).collect()[0].n_hit == 0
