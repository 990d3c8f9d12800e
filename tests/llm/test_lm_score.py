"""Model scores against models counted in plain Python."""

import math
import random
from collections import Counter

from tripmill.llm import lm_score


def plain(docs, wanted):
    split = {k: (t or "").lower().split() for k, t in docs}
    counts = {}
    for name, ids in (("target", wanted), ("all", split)):
        words, pairs = Counter(), Counter()
        for k in ids:
            words.update(split[k])
            pairs.update(zip([None, *split[k]], split[k]))
        counts[name] = words, pairs, sum(bool(split[k]) for k in ids)
    known = {w for w, n in counts["all"][0].items() if n >= 2}
    out = {}
    for k, words in split.items():
        loss = {}
        for name, (single, pairs, texts) in counts.items():
            own = int(name == "all" or k in wanted)
            rare, total = sum(n for w, n in single.items() if w not in known), 0.0
            for before, word in zip([None, *words], words):
                count = lambda w: texts if w is None else single[w] if w in known else rare
                share = (count(word) - own + 1) / (single.total() + len(known) + 1)
                pair = pairs[before, word] - own
                total -= math.log((pair + lm_score.PRIOR * share) / (max(count(before) - own, pair, 0) + lm_score.PRIOR))
            loss[name] = total / max(len(words), 1)
        out[k] = (len(words), loss["target"], loss["all"])
    return out


def test_against_plain_models(spark, monkeypatch):
    rng = random.Random(15)
    good, bad = [f"g{k}" for k in range(30)], [f"b{k}" for k in range(30)]
    docs = [(k, " ".join(rng.choices(good if k % 2 else bad, k=rng.randint(1, 40))) + f" only{k}") for k in range(80)]
    docs += [(90, None), (91, ""), (92, docs[1][1])]
    wanted = [k for k in range(1, 40, 2)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as block", "2 as score").repartition(3)
    found = {r.doc_id: r for r in lm_score.cross_entropy_difference(table, spark.createDataFrame([(k,) for k in wanted], "doc_id long")).collect()}
    assert len(found) == len(docs)
    for k, (count, target, background) in plain(docs, wanted).items():
        row = found[k]
        assert row.n_words == count and abs(row.target_loss - target) < 1e-6 and abs(row.background_loss - background) < 1e-6
    assert max(found[k].score for k in range(41, 80, 2)) < min(found[k].score for k in range(0, 80, 2))
    assert found[90].score == 0


def test_missing_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", 20)  # several blocks
    texts = ["a b c a", "a b d", "c d a b", "b b a", "d c b a"]
    find = lambda ids, wanted: sorted((row.n_words, round(row.target_loss, 9), round(row.background_loss, 9)) for row in lm_score.cross_entropy_difference(
        spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), spark.createDataFrame([(k,) for k in wanted], "doc_id long")).collect())
    assert find([7, 7, None, None, None], [7, 7, None]) == find([1, 2, 3, 4, 5], [1, 2])


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm_score.cross_entropy_difference(none, none).count() == 0
