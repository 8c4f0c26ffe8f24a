"""Language identification with bit-sliced Bloom filters of n-grams.

Every row of the filter is a bit mask with one bit per language.  Looking an
n-gram up means reading a few rows and intersecting them, which answers for all
languages at once: the bits left are the languages whose filters hold it.  A
text's bits are counted per language, the number expected from false positives
is taken off, and the language with the highest count wins.

N-grams are five bytes of the text with ASCII letters lower-cased and every
other ASCII character read as a space, so any script works without a tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import byte_view, pieces, read_corpus

GRAM = 5
SPACE = 32
HASHES = 3
CHUNK_BYTES = 1 << 18
# An n-gram enters a language's filter if it makes up at least this share of
# the language's n-grams, so a filter never holds more than 1 / MIN_SHARE of
# them, however large the corpus is ...
MIN_SHARE = 1e-5
# ... and if it is at least this fraction as frequent there as in the language
# that uses it most, so that stray foreign passages don't fill the filters.
MIN_RATIO = 0.5

_LETTERS = np.full(256, SPACE, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some strings as integers, and the string each comes from.

    Strings are separated by spaces; n-grams with two spaces side by side say
    nothing about a language and are left out.
    """
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    of = np.repeat(np.arange(n), lengths)
    padded = np.full(int(offsets[-1]) + 2 * n + GRAM, SPACE, np.uint8)
    padded[np.arange(len(data)) + 2 * of + 1] = _LETTERS[data]
    owner = np.repeat(np.arange(n), lengths + 2)
    count = len(owner)
    gram = np.zeros(count, np.uint64)
    for i in range(GRAM):
        gram = (gram << np.uint64(8)) | padded[i : i + count]
    blank = padded == SPACE
    pair = blank[:-1] & blank[1:]
    keep = ~pair[:count]
    for i in range(1, GRAM - 1):
        keep &= ~pair[i : i + count]
    return gram[keep], owner[keep]


def _rows_of(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The filter rows of each n-gram, one array per hash function."""
    h = grams * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    step = (h >> np.uint64(40)) | np.uint64(1)
    for i in range(HASHES):
        yield ((h + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: ``rows[i, w]`` holds bit i of the filters of
    languages 64 w to 64 w + 63.  ``languages`` lists those with most n-grams
    first, which settles ties."""

    languages: list[str]
    rows: np.ndarray
    false_positive: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray) -> "LanguageFilters":
        most = int(np.bincount(language, minlength=1).max()) if len(grams) else 1
        size = 1 << max(10, int(16 * most - 1).bit_length())
        rows = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        bit = np.uint64(1) << (language % 64).astype(np.uint64)
        for at in _rows_of(grams, size):
            np.bitwise_or.at(rows, (at, language // 64), bit)
        filled = [float(np.mean((rows[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))) for i in range(len(languages))]
        return cls(languages, rows, np.array(filled) ** HASHES)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per string and language, the n-grams of that language, corrected for
        false positives; and per string, all its n-grams."""
        n = len(offsets) - 1
        hits, total = np.zeros((n, len(self.languages))), np.zeros(n)
        for first, end in pieces(offsets, CHUNK_BYTES):
            for start in range(int(offsets[first]), max(int(offsets[end]), int(offsets[first]) + 1), 4 * CHUNK_BYTES):
                # A string beyond the chunk size is read in parts.
                stop = min(int(offsets[end]), start + 4 * CHUNK_BYTES)
                part = np.clip(offsets[first : end + 1], start, stop) - start
                grams, of = _grams(data[start:stop], part)
                masks = None
                for at in _rows_of(grams, len(self.rows)):
                    masks = self.rows[at] if masks is None else masks & self.rows[at]
                total[first:end] += np.bincount(of, minlength=end - first)
                for i in range(len(self.languages)):
                    bits = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                    hits[first:end, i] += np.bincount(of, weights=bits, minlength=end - first)
        right = (hits - total[:, None] * self.false_positive) / (1 - self.false_positive)
        return np.clip(right, 0, total[:, None]), total


def learn_filters(docs: DataFrame) -> LanguageFilters:
    """Learn the filters from labelled texts (columns ``text`` and ``lang``).

    Each task counts the n-grams of its texts, Spark adds the counts up, and
    the driver receives the n-grams that the shares above let in.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                data, offsets = byte_view(batch.column("text").filter(pc.equal(langs, lang)))
                for first, end in pieces(offsets, CHUNK_BYTES):
                    for start in range(int(offsets[first]), int(offsets[end]), 4 * CHUNK_BYTES):
                        stop = min(int(offsets[end]), start + 4 * CHUNK_BYTES)
                        grams, n = np.unique(
                            _grams(data[start:stop], np.clip(offsets[first : end + 1], start, stop) - start)[0],
                            return_counts=True,
                        )
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                            ["lang", "gram", "n"],
                        )

    counted = docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = counted.persist()
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    sizes = {r["lang"]: r["total"] for r in totals.collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        counted.unpersist()
        return LanguageFilters.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, 1.0 / sizes[lang])]), F.col("lang")) * F.col("n")
    chosen = (
        counted.withColumn("share", share).where(F.col("share") >= MIN_SHARE)
        .groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("uses"), F.max("share").alias("most"))
        .select("gram", "most", F.explode("uses").alias("use"))
        .where(F.col("use.share") >= MIN_RATIO * F.col("most"))
        .select("gram", F.array_position(F.array(*map(F.lit, languages)), F.col("use.lang")).alias("at"))
        .toArrow()
    )
    counted.unpersist()
    grams = chosen.column("gram").to_numpy().astype(np.uint64)
    return LanguageFilters.build(languages, grams, chosen.column("at").to_numpy().astype(np.int64) - 1)


def language_of(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``n_grams`` for a text column.

    ``score`` is the share of the text's n-grams that the language's filter
    holds, from 0 to 1, and ``n_grams`` their number.  A null text, one without any letter, or any text when
    no language was learned gets ``und`` and 0.  A text with letters but no
    known n-gram gets the language with the most training text, and 0.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double, n_grams: long>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            data, offsets = byte_view(texts)
            if not model.languages:
                best, score = ["und"] * len(texts), np.zeros(len(texts))
                total = np.zeros(len(texts), np.int64)
            else:
                counts, total = model.counts(data, offsets)
                top = counts.argmax(axis=1)
                best = [model.languages[i] for i in top]
                score = counts[np.arange(len(top)), top] / np.maximum(total, 1)
            parts = [pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(total, pa.int64())]
            yield pa.StructArray.from_arrays(parts, ["lang_pred", "score", "n_grams"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_grams"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a third of the keys, by checksum."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document.

    The filters learn from the labelled documents outside the held-out third,
    so the held-out rows measure accuracy.  A document without an id is neither
    learned from nor held out.  One row per document: ``doc_id``, ``held_out``,
    ``lang_pred``, ``score``.
    """
    docs = read_corpus(spark, corpus_dir, "documents")
    filters = learn_filters(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(spark, filters, F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
