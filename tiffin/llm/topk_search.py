"""Exact top-k search over vectors by inner product, with MaxScore pruning.

Every dimension acts as a term whose postings are the vectors' components.  In
each block of vectors a term's contribution to a query has a lowest and a highest
value.  Terms are taken by the width of that range.  The essential ones are added up
for every vector; they end where the others can't reach the query's current k-th score
by themselves.  The others are probed only for vectors that could still reach it.  Nothing that belongs in the result is lost.

Queries are broadcast in blocks of bounded size; the vectors are spread over the
cluster, each task keeps the best of what it read, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus
from tiffin.session import shared_root

QUERIES_AT_ONCE = 8192
SCALE = 1024
_EXACT = 2.0**53
_FOUND = "query_no long, query_id long, vec_id long, score long, own long"


def quantised(vector: Column) -> Column:
    """floor(1024 x) of each component; null for a vector that is null or holds
    a component that is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v[:width]
    return out


class BestOf:
    """The k best candidates so far of every query of a block."""

    def __init__(self, first: int, ids: np.ndarray, queries: np.ndarray, k: int):
        self.first, self.ids, self.queries, self.k = first, ids, queries, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one block of vectors."""
        bound = float(np.abs(self.queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        # Whole numbers below 2^53 are exact as doubles, which multiply faster.
        kind = np.float64 if bound < _EXACT else np.int64
        columns, queries = np.ascontiguousarray(vectors.T.astype(kind)), self.queries.astype(kind)
        low, high = columns.min(axis=1), columns.max(axis=1)
        for i, q in enumerate(queries):
            scores, ids = self.best[i]
            most = np.maximum(q * low, q * high)
            if len(scores) < self.k:
                rows, total = np.arange(len(vec_ids)), q @ columns
            else:
                worst = scores[-1]
                order = np.argsort(np.minimum(q * low, q * high) - most)
                # What the terms from each place on can add at most.
                rest = np.concatenate([np.cumsum(most[order][::-1])[::-1], [0]])
                essential = max(1, int(np.argmax(np.append(rest[:-1] < worst, True))))
                rows, total = None, q[order[:essential]] @ columns[order[:essential]]
                step = max(1, len(order) // 8)
                for at in range(essential, len(order) + step, step):
                    left = np.flatnonzero(total + rest[min(at, len(order))] >= worst)
                    rows, total = left if rows is None else rows[left], total[left]
                    if at >= len(order) or not len(rows):
                        break
                    terms = order[at : at + step]
                    total = total + q[terms] @ columns[np.ix_(terms, rows)]
            scores = np.concatenate([scores, total.astype(np.int64)])
            ids = np.concatenate([ids, vec_ids[rows]])
            if len(scores) > self.k:
                cut = np.flatnonzero(scores >= np.partition(scores, -self.k)[-self.k])
                scores, ids = scores[cut], ids[cut]
            top = np.lexsort((ids, -scores))[: self.k]
            self.best[i] = scores[top], ids[top]

    def rows(self) -> pd.DataFrame:
        found = [len(s) for s, _ in self.best]
        return pd.DataFrame({
            "query_no": np.repeat(np.arange(len(found)) + self.first, found), "query_id": np.repeat(self.ids, found),
            "vec_id": np.concatenate([i for _, i in self.best]), "score": np.concatenate([s for s, _ in self.best]),
            "own": np.repeat((self.queries * self.queries).sum(axis=1), found),
        })


def _search(vectors: DataFrame, first: int, ids: list[int], queries: list, k: int) -> DataFrame:
    width = max(map(len, queries))
    shared = vectors.sparkSession.sparkContext.broadcast((first, np.array(ids, np.int64), _matrix(queries, width)))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestOf(*shared.value, k)
        for batch in batches:
            if len(batch):
                best.add(batch["vec_id"].to_numpy(), _matrix(batch["vector"].tolist(), width))
        yield best.rows()

    return vectors.mapInPandas(scan, _FOUND)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of whole numbers).
    A query never finds its own row, but other rows that repeat its ``vec_id``; ties
    go to the smaller one.  A vector shorter than the query counts as padded with zeros.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    parts, ids, rows, first = [], [], [], 0
    for row in queries.select("vec_id", "vector").toLocalIterator():
        ids.append(row["vec_id"])
        rows.append(row["vector"])
        if len(ids) == QUERIES_AT_ONCE:
            parts.append(_search(vectors, first, ids, rows, k + 1).checkpoint())
            first += len(ids)
            ids, rows = [], []
    if ids:
        parts.append(_search(vectors, first, ids, rows, k + 1))
    found = spark.createDataFrame([], _FOUND)
    for part in parts:
        found = found.union(part)
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    # Rows with the query's id and its own score look the same in the result, so any
    # one of them can be left out for the query's row.
    own = F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("rank"))
    best = best.withColumn("own_rank", F.min(own).over(Window.partitionBy("query_no")))
    best = best.where(F.col("own_rank").isNull() | (F.col("rank") != F.col("own_rank")))
    rank = F.when(F.col("rank") > F.col("own_rank"), F.col("rank") - 1).otherwise(F.col("rank"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others.

    Rows without a ``vec_id`` or with an unusable vector take no part.  Rows that
    repeat a ``vec_id`` are all searched, and each is a query of its own.
    """
    vectors = (
        read_corpus(spark, corpus_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
