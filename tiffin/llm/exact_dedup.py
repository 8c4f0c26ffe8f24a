"""Finding documents with equal texts.

Equal texts are combined in three steps, each of which compares them in full and not
only by their digests: within a task, then within a digest and a salt, which spreads the
copies of a frequent text over many tasks, and last among the winners of the salts.
After the first step a task has one row per text, however many copies it read.

Every document then learns its group by the digest, and a digest that stands for
several texts is resolved by the texts themselves.  Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.balance import look_up
from tiffin.llm.corpus import read_corpus
from tiffin.session import shared_root

#: Tasks that share the copies of one text after the first step.
SALTS = 64
#: Runs of white space other than a single space, which is what they become.
WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _combined(texts: DataFrame) -> DataFrame:
    """One row per distinct text (``digest``, ``text``) with its smallest ``keep_id``
    and the number ``n`` of its documents."""
    salted = texts.withColumn("salt", F.spark_partition_id() % SALTS)
    winners = salted.groupBy("digest", "salt", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return winners.groupBy("digest", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = lambda sha256: sha256) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by equal text.

    Texts are equal if they are identical once every run of white space is one space; a
    null counts as empty.  Returns one row per document: ``doc_id``, ``keep_id`` (the
    smallest doc_id of the group), ``group_size``, ``kept`` and ``text_sha256``, the digest
    of the text as compared.  One row of each group is kept, also if a doc_id is
    repeated; rows without a doc_id are kept only if no row of their group has one.

    ``digest`` derives the key that spreads the texts from their SHA-256.
    """
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256)).withColumn("digest", digest(F.col("text_sha256")))
    rows = texts.select("doc_id", "text_sha256", "digest", F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = _combined(texts).groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"), F.count("*").alias("texts")
    ).checkpoint()
    found = look_up(rows, groups, ["digest"]).where("texts = 1").select("doc_id", "keep_id", "n", "text_sha256", "row")
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():
        # Different texts met under one digest: their documents join by text.
        unclear = texts.withColumn("row", F.monotonically_increasing_id()).join(shared, "digest", "left_semi").checkpoint()
        found = found.union(unclear.join(_combined(unclear), ["digest", "text"]).select(*found.columns))
    # One row of those that repeat the smallest doc_id.
    first = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("text_sha256").agg(F.min("row").alias("row"))
    return found.join(first.select("row", F.lit(True).alias("first")), "row", "left").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), F.coalesce("first", F.lit(False)).alias("kept"), "text_sha256"
    )


def document_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return exact_duplicates(read_corpus(spark, corpus_dir, "documents"))
