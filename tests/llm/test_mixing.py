"""The mix of sources against a plain computation of its targets and blocks."""

import random

import pytest

from tripmill.llm.mixing import mix_sources


def plain_targets(sizes, weights, share, most):
    """Share by weight; sources over their limit stop there and the rest is shared again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[name] for name in free)
        over = {name for name in free if level * weight[name] > most * sizes[name]}
        for name in over or free:
            target[name] = most * sizes[name] if over else level * weight[name]
            left -= target[name]
        free -= over or free
    return target


def corpus(rng):
    """Made-up documents: one source holds a third of them, some have no words."""
    rows = []
    for k in range(600):
        source = rng.choice(["big", "big", "big", "a", "B", "é", "", None, "tiny"]) if k else "empty"
        words = 0 if source == "empty" else rng.choice([0, 1, 3, 30, 200]) if source != "tiny" else 2
        rows.append((None if k == 5 else k // 2, source, rng.choice([None, "", " \n"]) if not words else "word\t " * words))
    return rows + [(9999, "a", "x " * 20_000)]


def test_mix(spark):
    rows = corpus(random.Random(14))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as row", "2 as words").repartition(4)
    found = mix_sources(docs, block_words=100).collect()
    assert sorted(str((r.doc_id, r.source, r.size)) for r in found) == sorted(str((k, source, len((text or "").split()))) for k, source, text in rows)
    sizes = {source: sum(r.size for r in found if r.source == source) for source in {r.source for r in found}}
    targets, slots = plain_targets(sizes, (3, 1, 2), 1.5, 2), {}
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(targets[source]) for r in own)
        assert abs(sum(part.words for r in own for part in r.parts) - targets[source]) < 1 + 1e-6
        for r in own:
            taken = [0] * r.size
            for part in r.parts:
                slots[part.slot] = slots.get(part.slot, 0) + part.words
                assert part.words > 0 and part.start + part.words <= r.size
                for k in range(part.start, part.start + part.words):
                    taken[k] += 1
            assert max(taken, default=0) <= 2
    # Blocks are equal but for the last of each source, and each stretch of slots holds the sources in proportion.
    assert sum(words != 100 for words in slots.values()) <= len(sizes) and max(slots.values()) == 100
    whose = {part.slot: r.source for r in found for part in r.parts}
    order, big = sorted(whose), [whose[slot] == "big" for slot in sorted(whose)]
    share = sum(big) / len(order)
    assert all(abs(sum(big[:k]) - share * k) < 8 for k in range(len(order)))
    again = mix_sources(docs.repartition(7), block_words=100).where("doc_id > 10 and doc_id < 250").collect()
    assert sorted(str(r) for r in again if r.size > 3) == sorted(str(r) for r in found if r.doc_id and 10 < r.doc_id < 250 and r.size > 3)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_no_words(spark, rows):
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert [(r.doc_id, r.size, r.target, r.parts) for r in found] == [(k, 0, 0, []) for k, _, _ in rows]
