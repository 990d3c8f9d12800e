"""The corpus pipeline keeps clean documents and drops planted bad ones."""

import random

import corpus_pipeline


def test_planted_documents(spark, workdir, data_root):
    rng = random.Random(16)
    sample = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 200").limit(60).collect()
    words = sorted({word for r in sample for word in r.text.split() if word.isascii() and word.isalpha()})

    def text(count):
        return " ".join(rng.choice(words) for _ in range(count))

    clean = [text(200) for _ in range(20)]
    item = text(30)
    near = clean[0].split()
    near[50] = "altered"
    planted = [clean[1].upper(), " ".join(near), f"{text(20)} {item} {text(20)}", None, "", "123 456",
                                   "Ten tekst opowiada o historii miasta oraz jego mieszkańcach. " * 3]
    rows = [(k, t, None if t == planted[-1] else "en", "made", 0) for k, t in enumerate(clean + planted)]
    # Ids that are NULL or repeat: copies, a near copy, benchmark passages and a clean text with the id of one.
    twice, alone, again = text(200), text(200), text(200)
    near[60] = "changed"
    rows += [(k, t, "en", "made", 0) for k, t in [(None, twice), (None, twice), (None, " ".join(near)), (None, f"{text(20)} {item}"),
                                                  (50, f"{item} {text(20)}"), (50, alone), (51, again), (51, again)]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, workdir).collect()
    # The exact copy has the larger id and stays for its original; the near copy goes.
    assert {r.doc_id for r in found if r.doc_id is not None and r.doc_id < 50} == set(range(20)) - {1} | {20}
    assert sorted(str(r.doc_id) for r in found if r.doc_id is None or r.doc_id >= 50) == ["50", "51", "None"]
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in found)


def test_no_documents(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string, lang string, _row string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(0, "a")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
