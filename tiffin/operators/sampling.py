"""Random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet table independently with probability ``fraction``.

    A row is kept by a hash of the seed, its file and its place in the file, so the
    same input and seed give the same rows however the files are split.  The sample
    needs no shuffle.  Every stratum (such as a day) is represented in proportion,
    within binomial error.  ``df`` must read the table directly.
    """
    mark = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(mark, F.lit(1 << 30)) < int(fraction * (1 << 30)))
