"""Exact duplicates and the cuckoo-filter index."""

import hashlib
import random
from collections import defaultdict

from tripmill.llm.cuckoo import CuckooIndex
from tripmill.llm.exact import drop_exact_duplicates, exact_duplicates


def test_index_agrees_with_a_dictionary_under_insertions_and_deletions():
    rng = random.Random(4)
    index, plain = CuckooIndex(buckets=2), {}
    keys = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    for step in range(20_000):
        key = rng.choice(keys)
        assert index.find(key) == plain.get(key)
        if key in plain:
            index.delete(key)
            del plain[key]
        else:
            index.insert(key, step)
            plain[key] = step
    assert dict(index) == plain and len(index) == len(plain)


def test_groups_against_brute_force(spark):
    rng = random.Random(5)
    texts = ["", None, "Same", "sAME", "É", "é", "x" * 300_000] + [f"t{k}" for k in range(20)]
    rows = [(k, "hot" if rng.random() < 0.4 else rng.choice(texts)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as keep_id", "2 as digest").repartition(7)
    groups = defaultdict(list)
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for k, text in rows:
        groups[(text or "").translate(fold)].append(k)
    wanted = {k: (max(g), len(g), k == max(g), hashlib.sha256(text.encode()).digest()) for text, g in groups.items() for k in g}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_duplicates(docs).collect()}
    assert found == wanted
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_repeated_and_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    found = exact_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=str) == [
        (1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0
