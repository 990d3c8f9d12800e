"""Repeated passages against a count of all windows."""

import random
from collections import Counter

import numpy as np

from tripmill.llm import substrings
from tripmill.llm.fm_index import FMIndex


def plain(docs, window):
    split = {k: [w for w in (t or "").replace("\n", " ").split(" ") if w] for k, t in docs}
    seen = Counter(tuple(w[k:k + window]) for w in split.values() for k in range(len(w) - window + 1))
    out = {}
    for doc_id, words in split.items():
        gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1 for j in range(k, k + window)}
        out[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_index_counts_sequences():
    rng = np.random.default_rng(12)
    text = rng.integers(0, 4, 3000).astype(np.uint32)
    index, symbols = FMIndex(text, 16), None
    symbols = index.symbols(text)
    for length in (1, 2, 5, 12):
        for at in range(100, 140):
            low, high = np.array([0]), np.array([len(text)])
            for k in range(length - 1, -1, -1):
                low, high = index.extend(symbols[at + k:at + k + 1], low, high)
            wanted = sum((text[k:k + length] == text[at:at + length]).all() for k in range(len(text) - length + 1))
            assert abs(high[0] - low[0] - wanted) <= 1  # one more may run round the end


def test_against_all_windows(spark, monkeypatch):
    rng = random.Random(13)

    def words(count, kinds=5000):
        return " ".join(f"w{rng.randrange(kinds)}" for _ in range(count))

    passages = [words(n) for n in (7, 8, 9, 15, 40, 200)]
    docs = [(k, " ".join(rng.choice([words(rng.randint(0, 20)), rng.choice(passages), words(8, 2)]) for _ in range(rng.randint(0, 6)))) for k in range(150)]
    docs += [(500, None), (501, ""), (502, "x " * 20_000), (503, "É é\n" * 30), (504, docs[3][1]), (505, docs[3][1])]
    docs += [(600 + k, f"a{k} {passages[3]} b{k}") for k in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as start", "2 as covers").repartition(4)
    wanted = plain(docs, 8)
    for common, block in ((2000, 8 << 20), (20, 8 << 20), (20, 3000)):
        monkeypatch.setattr(substrings, "COMMON", common)
        monkeypatch.setattr(substrings, "BLOCK_BYTES", block)
        found = substrings.remove_repeated_passages(table, window=8, anchor=5).collect()
        assert len(found) == len(docs)
        for r in found:
            assert (r.n_words, r.n_removed, r.kept) == wanted[r.doc_id], r.doc_id


def test_ids_that_are_null_or_repeat(spark):
    passage = " ".join(f"p{k}" for k in range(12))
    texts = [(k, f"a{k} {passage} b{k}") for k in range(5)] + [(None, f"c {passage}"), (None, "alone"), (None, "alone"), (3, "other words"), (None, None)]
    texts += [(None, f"{passage} twice")] * 2 + [(7, f"d {passage}")] * 2
    table = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    wanted = plain(list(enumerate(text for _, text in texts)), 8)
    found = substrings.remove_repeated_passages(table, window=8, anchor=5).collect()
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found))) == sorted(
        str((doc_id, *wanted[k])) for k, (doc_id, _) in enumerate(texts))


def test_no_rows(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
