"""One ready-made job for each operator, over a folder of Parquet tables.

Each function takes the session and the folder and returns the whole result as
a DataFrame. Digest columns sum up what an operator found in a row, so results
can be compared without the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import exact, jaccard, langid, lexical, lm_score, mixing, periods, pieces, pii, positional, secret_scan, spans, substrings


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _span_report(docs: DataFrame, find, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts and listings of each document's spans, by their operator."""
    found = docs.select("doc_id", find("text").alias("found"))
    return found.select(
        "doc_id", *(spans.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(spans.listing(spans.of_kinds(F.col("found"), base_kinds)), 256).alias("base_sha256"),
        spans.listing(F.col("found")).alias("spans"),
        F.array_max(F.col("found.score")).alias("top_score"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail and IP addresses, card, phone, account and social-security numbers in each document."""
    return _span_report(_documents(spark, sf_dir), pii.find_personal_data, pii.BASE_KINDS)


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: assignments, access keys, hex digests and random strings."""
    return _span_report(_documents(spark, sf_dir), secret_scan.find_secrets, secret_scan.BASE_KINDS)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(_documents(spark, sf_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def held_out(doc_id: Column) -> Column:
    """Documents that language models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside the held-out fifth."""
    docs = _documents(spark, sf_dir)
    model = langid.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), langid.language_of(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    found = pieces.encode_documents(_documents(spark, sf_dir), pieces.load_vocabulary(tokenizer_file()))
    return found.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def benchmark_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    found = positional.find_benchmark_text(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").alias("n_near_items"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.near_duplicates(_documents(spark, sf_dir), percent=85, shingle_words=4)


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more each document is like those labelled as good than like the whole corpus."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return lm_score.cross_entropy_difference(_documents(spark, sf_dir), good)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document outside passages of 35 words or more that occur again."""
    found = substrings.remove_repeated_passages(_documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that fit the words of each benchmark item best."""
    return lexical.search_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_documents(spark, sf_dir))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "parts")


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the one with most repeats, and digests of all."""
    found = periods.collapse_periodic_runs(docs)
    # Runs are in order of their start, so the first of equals stays.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
