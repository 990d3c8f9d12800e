"""Periodic runs against a search that tries every period at every word."""

import random
import re

import numpy as np

from tripmill.llm.periods import collapse_periodic_runs, periodic_runs


def plain_runs(words):
    """Maximal runs by definition: extend each period as far as it goes, keep smallest periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words):
    gone = {k for start, length, period in plain_runs(words) for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def texts(rng):
    """Made-up texts with runs that overlap, touch, nest and end with the text."""
    yield from [None, "", " \n\t", "a " * 23, "a " * 24, "b" + " a" * 5000, "a b " * 12 + "a", "a a b " * 300]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40]))]
            words += (unit * rng.randint(1, 12))[:rng.randint(1, 200)]
            words += [rng.choice("abcdefghijklmnopé中") for _ in range(rng.choice([0, 0, 1, 30]))]
        yield rng.choice(["", " "]) + "".join(word + rng.choice([" ", "\n", "\t  "]) for word in words)


def test_runs_of_random_words():
    rng = random.Random(12)
    for _ in range(400):
        words = [rng.randrange(rng.choice([2, 3])) for _ in range(rng.randint(0, 150))]
        codes = np.array(words, np.int64)
        assert list(zip(*(part.tolist() for part in periodic_runs(codes, np.zeros(len(codes), np.int64))))) == plain_runs(words)


def test_collapse_against_plain_search(spark):
    rows = [(None if k % 50 == 3 else k // 2, text) for k, text in enumerate(texts(random.Random(13)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as n_words").repartition(3)
    found = collapse_periodic_runs(docs).collect()
    wanted = []
    for doc_id, text in rows:
        words = re.findall("[^ \t-\r]+", text or "")
        wanted.append((str(doc_id), len(words), plain_runs(words), plain_collapse(words)))
    assert sum(len(runs) for _, _, runs, _ in wanted) > 100
    assert sorted((str(r.doc_id), r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found) == sorted(wanted)


def test_no_rows(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts():
    """A long text with one long period takes about as long as one with short periods."""
    rng = np.random.default_rng(1)
    unit = rng.integers(0, 5000, 100_000)
    words = np.concatenate([unit, unit, unit, [7, 7], np.full(300_000, 3)])
    start, length, period = periodic_runs(words, np.zeros(len(words), np.int64))
    assert list(zip(start, length, period)) == [(0, 300_000, 100_000), (300_002, 300_000, 1)]
