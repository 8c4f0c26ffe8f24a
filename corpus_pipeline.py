"""Cleaning a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns what it keeps,
with the columns of ``documents``; the last returns the training mix.  Every stage's
result is written before the next one reads it, so a run that is interrupted loses
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus
from tiffin.llm.decontamination import benchmark_hits
from tiffin.llm.language_id import language_of, learn_filters
from tiffin.llm.line_dedup import drop_repeated_lines
from tiffin.llm.mixing import mixed_blocks
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.session import run_folder

#: Share of a text's n-grams that its language must explain.
LEAST_LANGUAGE_SCORE = 0.2
#: A text with fewer n-grams is too short to be rejected for its score.
ENOUGH_NGRAMS = 30


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the corpus labels, and
    those with letters that are too short to tell."""
    found = language_of(spark, learn_filters(docs), F.col("doc.text"))
    judged = docs.select(F.struct("*").alias("doc")).withColumn("found", found)
    return judged.where((F.col("found.lang_pred") != "und") & ((F.col("found.score") >= LEAST_LANGUAGE_SCORE) | (F.col("found.n_grams") < ENOUGH_NGRAMS))).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; drop documents left without any."""
    cleaned = drop_repeated_lines(docs).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id come last.  Of rows that are equal in all columns, one stays."""
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(*docs.columns).alias("row"))
    place = F.struct(F.isnull("doc.doc_id").alias("last"), "doc.doc_id", "row")
    groups = near_duplicate_groups(keyed.select(place.alias("doc_id"), "doc.text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id.row").alias("row")).agg(F.count("*").alias("n")).checkpoint()
    # Only rows that repeat are shuffled with their texts.
    repeated = keyed.join(first.where("n > 1"), "row", "left_semi").dropDuplicates(["row"])
    return keyed.join(first.where("n = 1"), "row", "left_semi").union(repeated).select("doc.*")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = benchmark_hits(spark, read_corpus(spark, corpus_dir, "benchmark"), F.col("doc.text"))
    return docs.select(F.struct("*").alias("doc")).where(F.size(found["runs"]) == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The training mix: blocks of words from all sources by their weights."""
    return mixed_blocks(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages over the documents of a corpus folder."""
    docs, folder = read_corpus(spark, corpus_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
