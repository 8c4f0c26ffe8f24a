"""Finding benchmark passages in training documents.

Benchmark texts are cut into windows of consecutive words.  The hashes of the
windows form a set that is broadcast; every document's own windows are looked up
in it, each hit is verified word by word, and the words under a true hit are
marked.  Jobs then drop the marked words or the documents that have any.

The set is broadcast in parts of at most ``WINDOWS_AT_ONCE`` windows.  One part
holds any usual benchmark suite; beyond it the documents are scanned once for
each part, so the memory of a task doesn't follow the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus

WINDOW = 10
WINDOWS_AT_ONCE = 2_000_000
FILTER_BITS = 24
WORDS_AT_ONCE = 1 << 18

# Words are runs of ASCII letters and digits and of everything beyond ASCII.
# All bytes of a non-ASCII character in UTF-8 are 128 or more, so bytes do.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, ASCII letters lower-cased; none for a null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


_SHORT_POWERS = np.cumprod(np.full(256, _BASE), dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    return _SHORT_POWERS if n <= 256 else np.cumprod(np.full(n, _BASE), dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = []
    for i in range(0, len(words), WORDS_AT_ONCE):
        part = words[i : i + WORDS_AT_ONCE]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(part), np.uint8).astype(np.uint64) + np.uint64(1)
        place = np.arange(len(data)) - np.repeat(starts, lengths)
        h = np.add.reduceat(data * _powers(int(lengths.max()))[place], starts)
        h ^= h >> np.uint64(31)
        out.append(h * np.uint64(0xBF58476D1CE4E5B9))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i : i + n]
    return total ^ (total >> np.uint64(29))


class WindowSet:
    """Benchmark windows: their words, the items they belong to, and per
    window width the sorted hashes behind a bit filter."""

    def __init__(self, items: list[tuple[object, list[bytes]]]):
        self.items = defaultdict(set)
        for item, window in items:
            self.items[tuple(window)].add(item)
        by_width = defaultdict(list)
        for window in self.items:
            by_width[len(window)].append(window)
        self.widths = {}
        for width, windows in by_width.items():
            flat = word_hashes([w for window in windows for w in window]).reshape(-1, width)
            hashes = np.unique(np.concatenate([window_hashes(row, width) for row in flat]))
            bits = np.zeros(1 << FILTER_BITS, bool)
            bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.widths[width] = hashes, np.packbits(bits)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie inside a benchmark window, and the items hit."""
        hit, items = np.zeros(len(words), bool), set()
        hashes = word_hashes(words)
        for width, (known, bits) in self.widths.items():
            found = window_hashes(hashes, width)
            slot = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            maybe = np.flatnonzero((bits[slot >> 3] >> (7 - (slot & 7))) & 1)
            at = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
            for i in maybe[known[at] == found[maybe]]:
                owners = self.items.get(tuple(words[i : i + width]))
                if owners:
                    hit[i : i + width] = True
                    items |= owners
        return hit, items


def benchmark_windows(text: str | None, width: int = WINDOW) -> list[list[bytes]]:
    """All windows of an item; one of fewer words is a window of its own."""
    words = words_of(text)
    return [words[i : i + width] for i in range(max(len(words) - width, 0) + 1)] if words else []


def window_sets(benchmark: DataFrame) -> Iterator[WindowSet]:
    """The benchmark (columns ``item_id`` and ``text``) as window sets of
    bounded size, read item by item."""
    part: list = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        for window in benchmark_windows(row["text"]):
            part.append((row["item_id"], window))
            if len(part) == WINDOWS_AT_ONCE:
                yield WindowSet(part)
                part = []
    yield WindowSet(part)


_FOUND = "struct<n_words: long, runs: array<struct<start: long, end: long>>, items: array<string>>"


def _find(spark: SparkSession, windows: WindowSet, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                          ("items", pa.list_(pa.string()))])
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text.as_py())
                hit, items = shared.value.find(words)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()
                rows.append({"n_words": len(words), "runs": [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])],
                             "items": [str(x) for x in items if x is not None]})
            yield pa.array(rows, kind)

    return find(text)


def _merge(found: list[Column]) -> Column:
    """One result from those of several window sets."""

    @F.arrow_udf(_FOUND)
    def merge(*parts: pa.Array) -> pa.Array:
        rows = []
        for several in zip(*(p.to_pylist() for p in parts)):
            runs: list[dict] = []
            for run in sorted((r for x in several for r in x["runs"]), key=lambda r: r["start"]):
                if runs and run["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], run["end"])
                else:
                    runs.append(run)
            rows.append({"n_words": several[0]["n_words"], "runs": runs, "items": sorted({i for x in several for i in x["items"]})})
        return pa.array(rows, parts[0].type)

    return found[0] if len(found) == 1 else merge(*found)


def benchmark_hits(spark: SparkSession, benchmark: DataFrame, text: Column) -> Column:
    """Where a text column repeats the benchmark.

    A struct of ``n_words``, ``runs`` (word positions from ``start`` to before
    ``end`` that lie inside a benchmark window, merged where they touch) and
    ``items`` (ids of the items hit, as strings).  An item without an id still
    marks words but has no id to list.  A null text has no words.
    """
    return _merge([_find(spark, windows, text) for windows in window_sets(benchmark)])


def document_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure how much of every document repeats benchmark items.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    repeated window), ``n_items``, ``items_sha256`` (of the sorted item ids,
    comma-joined) and ``contaminated``.
    """
    found = benchmark_hits(spark, read_corpus(spark, corpus_dir, "benchmark"), F.col("text"))
    docs = read_corpus(spark, corpus_dir, "documents").select("doc_id", found.alias("found"))
    n_hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return docs.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
