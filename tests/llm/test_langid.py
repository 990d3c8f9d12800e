"""Language labels: held-out accuracy, switches inside a text, odd input."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmill.llm import langid
from tripmill.llm.queries import languages


@pytest.fixture(scope="module")
def model(spark, data_root):
    return langid.learn_languages(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_held_out_accuracy(spark, data_root):
    found = languages(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert right > 0.95 and found.where("score < 0 or score > 1").count() == 0


def test_words_of_switching_text(model):
    # Sentences made up for the test in the style of the tables.
    english, german = "the thation of with that and ering the", "der einung und nicht schkeit die verheit auf"
    first, chances = langid.word_chances(pa.array([f"{english} {german}"]), model)
    labels = [model.languages[k] for k in chances.argmax(1)]
    assert labels == ["en"] * 8 + ["de"] * 8 and np.allclose(chances.sum(1), 1, atol=1e-3)


def test_forward_backward_against_all_labellings(model):
    text = "der the von with"
    words = langid.split_words(pa.array([text]), langid._LETTERS, fold=True)
    emitted = langid._word_scores(langid._features(words), words.starts, model.weights).astype(float)
    count, wanted = len(model.languages), np.zeros((4, len(model.languages)))
    for path in np.ndindex(*[count] * 4):
        chance = np.exp(sum(emitted[t, k] for t, k in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            wanted[t, k] += chance
    _, found = langid.word_chances(pa.array([text]), model)
    assert np.allclose(found, wanted / wanted.sum(1, keepdims=True), atol=1e-3)


def test_odd_texts(model):
    found = langid.identify(pa.array([None, "", "123 — ²", "漢字", "the " * 100_000]), model).to_pylist()
    assert [row["lang"] for row in found[:3]] == [langid.UNDETERMINED] * 3 and found[0]["score"] == 0
    assert found[3]["lang"] in model.languages and found[4]["lang"] == "en"
    assert langid.identify(pa.array([], pa.string()), model).to_pylist() == []


def test_familiarity(spark, data_root, model):
    """Held-out texts look familiar; sentences made up for the test in languages not learned don't."""
    familiar = langid.familiarity_of(model)
    least, = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").agg(F.min(familiar("text"))).first()
    assert least > 0.7
    texts = ["Ten tekst opowiada o historii miasta oraz jego mieszkańcach.", "Это русский текст о городе.", None, "", "a b 12"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(familiar("text")).collect()]
    assert max(found[:2]) < 0.6 and found[2:] == [1.0] * 3


def test_sample_has_distinct_texts_of_each_label(spark, monkeypatch):
    rows = spark.range(6000).selectExpr("if(id < 5000, concat('copied ', id % 5), concat('single ', id)) AS text", "if(id < 5000, 'a', 'b') AS lang")
    monkeypatch.setattr(langid, "train", lambda texts, labels: list(zip(labels, texts)))
    sample = langid.learn_languages(rows)
    assert sorted(text for label, text in sample if label == "a") == [f"copied {k}" for k in range(5)]
    assert len({text for label, text in sample if label == "b"}) == len(sample) - 5 == langid.SAMPLE_TEXTS


def test_no_labels(spark):
    model = langid.learn_languages(spark.createDataFrame([("a", None)], "text string, lang string"))
    assert langid.identify(pa.array(["word"]), model).to_pylist() == [{"lang": "und", "score": 0.0}]
