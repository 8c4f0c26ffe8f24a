"""Whitening embeddings with distributed block matrices.

The centred vectors are the rows of a block matrix.  Its transpose times itself is the
scatter matrix, which has only the vectors' dimensions and is decomposed on the driver;
the block matrix times the whitening matrix projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.balance import numbered
from tiffin.llm.corpus import read_corpus
from tiffin.session import shared_root

COMPONENTS = 8
#: Numbers in a block, 8 bytes each.
BLOCK_VALUES = 1 << 19
#: Blocks that a task multiplies for its part of the scatter matrix.
BLOCKS_PER_TASK = 4
#: An eigenvalue below this share of the largest is a direction without variance.
LEAST_SHARE = 1e-12
#: The embeddings' entries become whole numbers: so many steps to one, and above zero.
STEPS, ABOVE_ZERO = 1024, 100_000


@dataclass
class Whitened:
    """``rows`` has the input's columns and then ``whitened``, one number per component.
    ``n`` and ``sums`` are the number of vectors and their sum, ``explained`` is each
    component's share of the variance, and ``identity_error`` is the largest absolute
    difference between the covariance of ``whitened`` and the identity."""

    rows: DataFrame
    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def _gram(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times itself."""
    tasks = -(-matrix.numRows() // matrix.rowsPerBlock // BLOCKS_PER_TASK) or 1
    turned = matrix.transpose()
    # BlockMatrix.multiply of PySpark can't divide the rows among tasks; that of the JVM can.
    product = turned._java_matrix_wrapper._java_model.multiply(matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> Whitened:
    """Project vectors (``x``, arrays of long, all of one length) on the directions of
    their largest variance, each scaled to variance one.

    Components are numbered by falling variance.  Directions without variance can't be
    scaled and are left out, so there may be fewer components than asked for; without
    any variance, ``whitened`` is an empty array.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    indexed = numbered(vectors.select(F.struct("*").alias("given"), "x"), name="row")
    sums = indexed.select("row", F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return Whitened(vectors.withColumn("whitened", F.array().cast("array<double>")), 0, [], [], 0.0)
    n, total, width = sums[0]["n"], [r["sum"] for r in sums], len(sums)
    # Whole numbers up to the division keep the centred values exact.
    centre = F.array(*map(F.lit, total))
    centred = indexed.select("row", array_to_vector(F.transform("x", lambda v, i: (v * F.lit(n) - centre[i]) / F.lit(n))).alias("vector"))
    height = max(1, BLOCK_VALUES // width)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(height, width)
    variance, direction = np.linalg.eigh(_gram(matrix) / n)
    chosen = [i for i in np.argsort(-variance)[:components] if variance[i] > LEAST_SHARE * variance.max()]
    if not chosen:
        return Whitened(vectors.withColumn("whitened", F.array().cast("array<double>")), n, total, [], 0.0)
    scaled = direction[:, chosen] / np.sqrt(variance[chosen])
    whitening = Matrices.dense(width, len(chosen), scaled.flatten("F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, len(chosen)))
    # The mean is zero, so this is the covariance.
    error = float(np.abs(_gram(projected) / n - np.eye(len(chosen))).max())
    rows = projected.blocks.flatMap(lambda block: [
        (block[0][0] * height + i, values) for i, values in enumerate(block[1].toArray().tolist())
    ])
    found = spark.createDataFrame(rows, "row long, whitened array<double>", verifySchema=False)
    return Whitened(indexed.join(found, "row").select("given.*", "whitened"), n, total, list(variance[chosen] / variance.sum()), error)


def embedding_whitening(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whiten all embeddings: one row per vector and component.

    Vectors that are null or hold null or non-finite entries are left out, and so are those
    of another length than most.  ``deviation`` is the sum over dimensions of (n x - S)^2,
    null beyond the range of a long.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = read_corpus(spark, corpus_dir, "embeddings").where(F.coalesce(finite, F.lit(False)))
    usual = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("embedding") == (usual["length"] if usual else 0))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ABOVE_ZERO)
    found = whiten(vectors.select("vec_id", whole.alias("x")))
    n, sums, explained = F.lit(found.n).cast("long"), F.array(*map(F.lit, found.sums)), F.array(*map(F.lit, found.explained))
    apart = F.transform("x", lambda v, i: v * n - sums[i])
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, v: F.try_add(a, F.try_multiply(v, v)))
    return found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        explained[F.col("at")].cast("double").alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
