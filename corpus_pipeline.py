"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the documents that it keeps; the last one
returns their SentencePiece ids. ``run`` stores the result of every stage as
Parquet in the session's shared folder before the next one reads it, so a lost
executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import exact, jaccard, langid, pieces, positional
from tripmill.llm.queries import tokenizer_file
from tripmill.sources.storage import fresh_location

#: Share of a text's letter sequences that the learned languages know, below which a document is rejected. Held-out
#: documents have 0.75 or more, ordinary text in other languages of the same script mostly less than 0.6.
MIN_FAMILIAR = 0.6
#: Encoded words that a task keeps; executors still hold memory of the earlier stages.
REMEMBERED_WORDS = 50_000
#: Number of each row, stored by the first stage; later stages drop rows by it, as ids may be NULL or repeat.
ROW = "_row"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages of the labelled ones; adds ``_row``, in place of any column of that name."""
    model = langid.learn_languages(docs)
    label, familiar = langid.language_of(model)("text"), langid.familiarity_of(model)("text")
    found = docs.withColumn(ROW, F.struct(label["lang"].alias("lang"), familiar.alias("familiar")))
    known = found.where((F.col(ROW)["lang"] != langid.UNDETERMINED) & (F.col(ROW)["familiar"] >= MIN_FAMILIAR))
    return known.withColumn(ROW, F.monotonically_increasing_id())


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The latest document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs, row_column=ROW)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs, row_column=ROW)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return positional.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=ROW)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    found = pieces.encode_documents(docs, pieces.load_vocabulary(tokenizer_file()), REMEMBERED_WORDS)
    return found.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


STAGES = [
    ("known language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", without_benchmarks),
    ("piece ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
