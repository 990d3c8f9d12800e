"""Near duplicates against a comparison of all pairs."""

import random

import numpy as np

from tripmill.llm import jaccard
from tripmill.llm.components import connected_components
from tripmill.llm.shingles import SimilarityBound


def plain_set(text, length):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}


def plain_components(ids, links):
    least = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def altered(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def texts(rng):
    found = [None, "", " \n", "one", "One", "one two", "one two three four", "x " * 50_000]
    for length in (5, 12, 40, 150, 400):
        for _ in range(3):
            source = [f"w{rng.randrange(3000)}" for _ in range(length)]
            found += [altered(rng, source, rng.randint(0, 1 + length // 25)) for _ in range(12)]
            found.append(" ".join(source))
    return found


def test_links_against_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    rows = list(enumerate(texts(rng)))
    rng.shuffle(rows)
    sets = {k: plain_set(text, 4) for k, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    wanted = plain_components(sets, links)
    assert 0 < sum(wanted[k] != k for k in wanted) < len(wanted) - 20
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as component").repartition(5)
    for sets_each in (1000, 7):  # one block for each cluster, then many
        monkeypatch.setattr(jaccard, "BLOCK_SETS", sets_each)
        found = jaccard.near_duplicates(docs, percent=85, shingle_words=4).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), wanted[k]) for k in wanted}
        assert len(found) == len(rows)
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("text is null or trim(text) = ''").count() >= 2


def test_deciding_items():
    """Of similar sets in one order, the deciding items always meet, and one item less can miss."""
    for percent in (50, 80, 85, 100):
        bound = SimilarityBound(percent)
        for size in range(1, 60):
            deciding = int(bound.deciding(np.array([size]))[0])
            lacking = max(k for k in range(size) if bound.linked(size - k, size))
            assert deciding == lacking + 1


def test_common_shingles_and_null_ids(spark):
    """Made-up documents that mostly consist of one passage that all share, so that only common shingles link them."""
    rng = random.Random(20)
    passage = [f"p{k}" for k in range(60)]
    texts = [" ".join(passage[rng.randrange(3):] + [f"own{k}-{n}" for n in range(rng.choice([0, 2, 4, 9, 30, 100]))]) for k in range(150)]
    sets = [plain_set(text, 4) for text in texts]
    links = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    wanted = plain_components(range(150), links)
    assert 20 < len(set(wanted.values())) < 130
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = jaccard.near_duplicates(docs, percent=85, shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    nulls = docs.selectExpr("if(doc_id % 3 = 0, null, doc_id) as doc_id", "text")
    groups = {k: min((j for j in wanted if wanted[j] == wanted[k] and j % 3), default=None) for k in wanted}
    found = jaccard.near_duplicates(nulls, percent=85, shingle_words=4).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in found) == sorted(str((k if k % 3 else None, groups[k])) for k in wanted)


def test_components(spark):
    rng = random.Random(11)
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    edges += [(7, 7), (5, 6), (6, 5), (5, 6)]
    nodes = {k for edge in edges if edge[0] != edge[1] for k in edge}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(plain_components(nodes, [e for e in edges if e[0] != e[1]]).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_rows(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
