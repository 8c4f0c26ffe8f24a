"""Mixing sources to target weights.

The words of each source form a stream that is cut into blocks of fixed length.
The mix is a sequence of slots, dealt in shards.  For every shard the number of
slots of each source is drawn at random around its weight; the slots of a source
are numbered through all shards, and a pseudorandom permutation of the source's
block numbers says which block a slot takes.  A source that is used more than once
is gone through completely before a block comes again.  Slots and blocks meet in
a join, so neither order nor data passes through one machine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus
from tiffin.session import shared_root

BLOCK_WORDS = 64
SHARD_BLOCKS = 16384
MOST_REPEATS = 3
#: Documents of a source that are laid out in order by one task.
ROWS_IN_ORDER = 1000
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: dict[str | None, int], most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and again 1, 2, 3.  They
    share as many words as there are; no source gives more than ``most_repeats``
    times its size, and what that leaves is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most_repeats * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = float(most_repeats * sizes[s])
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. n-1 at the given places: a Feistel
    network on the next even number of bits, repeated while it leaves the range."""
    half = np.uint64(max(1, -(-int(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key + turn * 0x9E3779B9) % (1 << 32)) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(20)) & mask
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


@dataclass
class Packed:
    """``pieces``: the part of a document in a block (``source_no``, ``source_size``, ``target``,
    ``bucket``, ``start``, ``block``, ``words``, and ``text`` if the documents have it).  ``sources``:
    per source its number, size, target and number of blocks."""

    pieces: DataFrame
    sources: DataFrame
    blocks: list[int]
    slots: list[float]


def sized(docs: DataFrame) -> DataFrame:
    """Add ``size``, a document's words, and ``mark``, a hash that shuffles documents."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "mark": F.xxhash64("doc_id", "text"),
    })


def pack(docs: DataFrame, sizes: DataFrame, block_words: int = BLOCK_WORDS) -> Packed:
    """Lay sized documents of every source out in blocks of ``block_words`` words.

    Large sources are laid out in many buckets side by side, by a hash of the
    document, so a source with a third of all documents is no single task's.  ``sizes``
    has ``source``, ``size`` and ``mark`` of the same documents and is read several times.
    """
    spark = docs.sparkSession
    counted = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    words = {r["source"]: r["size"] for r in counted}
    targets = target_sizes(words)
    names = sorted(words, key=lambda s: (s is None, s or ""))
    buckets = {r["source"]: -(-r["docs"] // ROWS_IN_ORDER) for r in counted}
    sources = spark.createDataFrame(
        [(i, s, words[s], targets[s], buckets[s]) for i, s in enumerate(names)],
        "source_no int, source string, source_size long, target double, buckets long",
    )
    named = sources.withColumnRenamed("source", "name")
    lengths = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).groupBy(
        "source_no", F.pmod("mark", "buckets").alias("bucket")
    ).agg(F.ceil(F.sum("size") / block_words).alias("blocks")).checkpoint()
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select("source_no", "bucket", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first_block"))
    blocks = dict(lengths.groupBy("source_no").agg(F.sum("blocks")).collect())
    placed = (
        docs.join(named, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("bucket", F.pmod("mark", "buckets"))
        .withColumn("end", F.sum("size").over(Window.partitionBy("source_no", "bucket").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("size"))
        .join(offsets, ["source_no", "bucket"])
    )

    def piece(at: Column, all_words: Column) -> Column:
        skip = F.greatest(at * block_words - F.col("start"), F.lit(0))
        count = F.least("end", (at + 1) * block_words) - F.col("start") - skip
        text = [F.array_join(F.slice(all_words, (skip + 1).cast("int"), count.cast("int")), " ").alias("text")] if "text" in docs.columns else []
        return F.struct((F.col("first_block") + at).alias("block"), count.alias("words"), *text)

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
    found = F.regexp_extract_all("text", F.lit(WORD), F.lit(0)) if "text" in docs.columns else F.lit(None)
    # One element, so that a text is split once and not once for each block.
    cut = F.transform(F.array(found), lambda w: F.transform(F.sequence(first, last), lambda at: piece(at, w)))[0]
    pieces = placed.select(
        "doc_id", "size", "source_no", "source_size", "target", "bucket", "start", F.explode_outer(F.when(F.col("size") > 0, cut)).alias("piece")
    ).select("*", "piece.*").drop("piece")
    n_blocks = [blocks.get(i) or 0 for i in range(len(names))]
    # As many slots as give the target with this source's blocks, of which a
    # bucket's last may be short.
    slots = [targets[s] * n / words[s] if n else 0.0 for s, n in zip(names, n_blocks)]
    return Packed(pieces, sources, n_blocks, slots)


def deal_slots(spark: SparkSession, packed: Packed, seed: int = 0) -> DataFrame:
    """The slots of the mix: ``shard``, ``slot``, ``source_no`` and ``block``.

    A shard gets the whole part of each source's share for certain and draws the
    rest from a multinomial, so sources stay close to their targets and every shard
    can be drawn by itself.  The same seed gives the same mix.
    """
    n_blocks, slots = packed.blocks, packed.slots
    shards = max(1, round(sum(slots) / SHARD_BLOCKS))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = np.array(slots) / shards
        for batch in batches:
            for shard in batch["id"]:
                counts = np.floor(share).astype(np.int64)
                odd = share - counts
                if odd.sum() > 0:
                    counts += np.random.default_rng([seed, int(shard)]).multinomial(round(odd.sum()), odd / odd.sum())
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(counts), dtype=np.int32), "n": counts})

    drawn = spark.range(shards).mapInPandas(draw, "shard long, source_no int, n long")
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = drawn.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = n_blocks[row.source_no]
                number = np.arange(row.first, min(row.first + row.n, MOST_REPEATS * n))
                block = np.zeros(len(number), np.int64)
                for again in range(MOST_REPEATS if n else 0):
                    turn = number // n == again
                    block[turn] = permuted(number[turn] % n, n, zlib.crc32(f"{seed}/{row.source_no}/{again}".encode()))
                yield pd.DataFrame({"shard": row.shard, "slot": number - row.first, "source_no": np.int32(row.source_no), "block": block})

    return numbered.mapInPandas(fill, "shard long, slot long, source_no int, block long")


def words_taken(docs: DataFrame) -> DataFrame:
    """How often the mix uses each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` (words to
    take from the source) and ``taken`` (words of this document in the mix,
    repeats counted).  A null text has no words.
    """
    shared_root(docs.sparkSession)
    sizes = sized(docs.select("doc_id", "text", "source")).drop("text").checkpoint()
    packed = pack(sizes, sizes)
    # Spark takes the slots for a tiny table, but they grow with the documents.
    uses = deal_slots(docs.sparkSession, packed).groupBy("source_no", "block").agg(F.count("*").alias("uses")).hint("merge")
    return (
        packed.pieces.join(uses, ["source_no", "block"], "left")
        .withColumn("taken", F.coalesce(F.col("words") * F.col("uses"), F.lit(0)))
        .groupBy("source_no", "bucket", "start", F.when(F.col("size") == 0, F.monotonically_increasing_id()).alias("empty"))
        .agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.sum("taken").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_blocks(docs: DataFrame) -> DataFrame:
    """The mix itself: one row per slot with ``shard``, ``slot``, ``source``,
    ``doc_ids`` (documents with words in it), ``n_words`` and ``text``, words
    joined by single spaces."""
    shared_root(docs.sparkSession)
    docs = sized(docs.select("doc_id", "text", "source"))
    packed = pack(docs, docs.select("source", "size", "mark").checkpoint())
    parts = packed.pieces.where(F.col("size") > 0).select("source_no", "block", "words", F.struct("start", "doc_id", "text").alias("part"))
    blocks = parts.groupBy("source_no", "block").agg(F.sum("words").alias("n_words"), F.sort_array(F.collect_list("part")).alias("parts"))
    return (
        deal_slots(docs.sparkSession, packed).hint("merge").join(blocks, ["source_no", "block"])
        .join(packed.sources.select("source_no", "source"), "source_no")
        .select("shard", "slot", "source", F.array_distinct("parts.doc_id").alias("doc_ids"), "n_words", F.array_join("parts.text", " ").alias("text"))
    )


def document_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix all documents and report how many words each one gives."""
    return words_taken(read_corpus(spark, corpus_dir, "documents"))
