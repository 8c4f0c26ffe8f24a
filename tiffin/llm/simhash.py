"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of
a text's word shingles.  Fingerprints that differ in at most ``radius`` bits
link their documents, and linked documents form a group.

Distinct fingerprints are compared exactly, in tiles.  A tile holds those with
the same number of bits set in each quarter.  Two fingerprints can't be closer
than the sum of these counts' differences, so only pairs of tiles within the
radius are compared, with numpy's exclusive-or and bit count.  Tiles are split
into blocks, so no task receives more than a pair of blocks at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus
from tiffin.operators.graph import connected_components
from tiffin.session import shared_root

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BLOCK = 4096
QUARTERS = 4


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 hashes of the word shingles of a text, in bounded parts.

    ASCII letters are lower-cased and words end at ASCII white space.  A text of
    fewer words has one shingle of them all, one of none has no shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return
    line, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(words) - width + 1, 1 << 16):
        spans = zip(starts[i : i + (1 << 16)].tolist(), ends[i + width - 1 : i + width - 1 + (1 << 16)].tolist())
        yield np.array([digest(line[s:e], SEED) for s, e in spans], np.uint64)


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; a bit is set if more than half of the
    shingle hashes have it set.  Without a shingle it is zero."""
    votes, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, width):
        votes += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column, its 64 bits as a long."""

    @F.arrow_udf("long")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def _moves(radius: int) -> list[list[int]]:
    """Changes to the four quarter counts that add up to ``radius`` at most.
    Of a change and its opposite one is kept, so each pair of tiles meets once."""
    all_moves = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [list(m) for m in all_moves if sum(map(abs, m)) <= radius and list(m) >= [0] * QUARTERS]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes and links a-b, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links(home: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within the radius between two blocks:
    each fingerprint with the first of its group, not every pair."""
    near_a, near_b = [], []
    for i in range(0, len(home), 256):
        near = np.bitwise_count(home[i : i + 256, None] ^ other) <= radius
        if near.any():
            x, y = np.nonzero(near)
            near_a.append(x + i)
            near_b.append(y + len(home))
    if not near_a:
        return home[:0], home[:0]
    a, b = np.concatenate(near_a), np.concatenate(near_b)
    both = np.concatenate([home, other])
    root = _forest(len(both), a, b)
    linked = np.flatnonzero(root != np.arange(len(both)))
    return both[linked], both[root[linked]]


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints of column
    ``fingerprint`` that connect all those within ``radius`` bits."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(QUARTERS)]
    tiled = prints.select("fingerprint", F.array(*quarter).alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # A block of a tile is compared with each block of the tiles in reach.
    moves = F.explode(F.array(*[F.array(*map(F.lit, m)) for m in _moves(radius)])).alias("move")
    pairs = sizes.select(F.col("tile").alias("tile"), "blocks", moves).select(
        "tile", "blocks", F.zip_with("tile", "move", lambda t, m: t + m).alias("other")
    )
    pairs = pairs.join(sizes.select(F.col("tile").alias("other"), F.col("blocks").alias("other_blocks")), "other")
    pairs = pairs.select(
        "tile", "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), "other_blocks"
    ).select("tile", "other", "i", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("j"))
    pairs = pairs.where((F.col("tile") != F.col("other")) | (F.col("i") <= F.col("j")))
    pairs = pairs.withColumn("pair", F.struct("tile", "other", "i", "j"))
    blocks = (
        tiled.join(sizes, "tile").withColumn("i", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
        .groupBy("tile", "i").agg(F.collect_list("fingerprint").alias("prints"))
    )
    left = blocks.join(pairs.select("tile", "i", "pair"), ["tile", "i"]).select("pair", F.col("prints").alias("home"))
    right = blocks.join(pairs.select(F.col("other").alias("tile"), F.col("j").alias("i"), "pair"), ["tile", "i"])
    # The rows are small and their comparison is not: a fixed number of
    # partitions keeps adaptive execution from putting them all in one task.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = left.repartition(tasks, "pair").join(right.select("pair", "prints").repartition(tasks, "pair"), "pair").select("home", "prints")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64),) * 2] + [
                _links(np.asarray(home, np.int64).view(np.uint64), np.asarray(other, np.int64).view(np.uint64), radius)
                for home, other in zip(batch["home"], batch["prints"])
            ]
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return met.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints are linked.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` of the group.  Null and wordless texts have fingerprint zero and
    link like any other.  Rows without a ``doc_id`` take part; a group of none
    but such rows has a null ``component_id``.
    """
    shared_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), radius), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = rooted.join(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint and group of every document; the fingerprint is written as
    16 hexadecimal digits."""
    groups = near_duplicate_groups(read_corpus(spark, corpus_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
