"""Reading the corpus tables and looking at text as bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.tables import source_path


def read_corpus(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, benchmark, embeddings, labels)."""
    return spark.read.parquet(source_path(corpus_dir, name))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch of strings, without a copy per string.

    Returns one flat byte array and the offsets of the strings in it (one
    more than there are strings).  A null counts as an empty string.
    """
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(offsets: np.ndarray, most: int):
    """Cut a batch into runs of whole strings of about ``most`` bytes in all.

    Yields (first string, end string).  A string longer than ``most`` comes
    alone, so memory follows the longest string and not the batch.
    """
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end
        first = end
