"""SentencePiece encoding against the library's own, and round trips."""

import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from tripmill.llm import pieces
from tripmill.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(tokenizer_file())


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """The same pieces as a unigram model, which is applied by a search for the highest sum of scores."""
    model = proto.ModelProto()
    model.ParseFromString(open(tokenizer_file(), "rb").read())
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    file = tmp_path_factory.mktemp("model") / "unigram.model"
    file.write_bytes(model.SerializeToString())
    return str(file)


@pytest.fixture(scope="module")
def unigram(unigram_file):
    return pieces.load_vocabulary(unigram_file)


def encoded(texts, vocabulary):
    return [np.frombuffer(ids, np.int32).tolist() for ids in pieces.encode_texts(texts, vocabulary, {})]


def test_merged_ids_are_the_librarys(vocabulary, spark, data_root, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    docs = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect() if r.text]
    rng = random.Random(8)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "漢", "😀", "ing", "=", "==", "0"]
    docs += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 300))) for _ in range(500)]
    docs += [" the training", "the" * 5000, "=" * 5001, "x" * 100]
    wanted = library.encode(docs)
    assert encoded(docs, vocabulary) == wanted
    monkeypatch.setattr(pieces, "LONG_WORD", 1)
    assert encoded(docs, vocabulary) == wanted


def test_no_segmentation_scores_higher(unigram):
    def best(word):
        tops = [0.0] + [-1e300] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                found = unigram.pieces.get(word[start:end])
                tops[end] = max(tops[end], tops[start] + found[1] if found else -1e300)
        return tops[-1]

    rng = random.Random(7)
    scores = dict(unigram.pieces.values())
    words = [" " + "".join(rng.choice("aehinrst") for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    for word, ids in pieces.encode_words(list(set(words)), unigram).items():
        assert sum(scores[k] for k in np.frombuffer(ids, np.int32).tolist()) == best(word)


def test_scores_at_least_as_high_as_the_librarys_search(unigram, unigram_file, spark, data_root):
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(50).collect()
    words = sorted({word for r in docs for word in r.text.split()})
    found, theirs = encoded(words, unigram), library.encode(words)
    assert sum(a == b for a, b in zip(found, theirs)) > 0.98 * len(words)
    score = library.get_score
    assert all(sum(map(score, a)) >= sum(map(score, b)) for a, b in zip(found, theirs))


def test_round_trips(vocabulary):
    rng = random.Random(6)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "漢", "😀", "▁", "́", "Z9"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    for text, ids in zip(texts, encoded(texts, vocabulary)):
        assert pieces.decode_pieces(np.array(ids, int), vocabulary) == text


def test_columns(vocabulary, spark):
    rows = [(0, None), (1, ""), (2, "some words"), (3, "x" * 200_000), (4, "some words")]
    docs = spark.createDataFrame(rows, "pieces long, text string")
    found = docs.select("text", pieces.encoder(vocabulary)("text").alias("e"))
    out = found.select("text", "e.restored", pieces.decoder(vocabulary)("e.pieces").alias("back")).collect()
    assert all(r.restored and r.back == (r.text or "") for r in out) and len(out) == 5
    assert found.limit(0).collect() == []
    table = docs.selectExpr("pieces as doc_id", "text")
    whole = {r.doc_id: (r.pieces, r.restored) for r in pieces.encode_documents(table, vocabulary, remembered=1).collect()}
    assert whole == {r.k: (r.e.pieces, r.e.restored) for r in docs.select(docs.pieces.alias("k"), pieces.encoder(vocabulary)("text").alias("e")).collect()}
