"""Removing every byte that lies in a long string which occurs elsewhere as well.

A string of ``LENGTH`` bytes that starts in two places is a repeat.  Sorting all
suffixes of a large corpus would show them all, at many times the corpus in size.
Only suffixes that can have a partner are sorted here:

1.  Every position is assigned to an anchor: of the shorter strings inside its
    ``LENGTH`` bytes, the one with the lowest hash.  Equal strings have equal
    anchors.  Neighbouring positions mostly share theirs and form a run.
2.  Runs with an anchor of their own are done.  A run whose bytes all occur again
    is a repeat as a whole.
3.  What is left are runs at the edges of repeats.  What follows their anchors, and
    what precedes them read backwards, is put in suffix order by deep-shallow
    sorting: multikey quicksort on the first bytes, and a blind trie for groups that
    still agree after those.  Common prefixes of neighbours in the two orders tell
    which positions have a partner.

An anchor that very many different runs share is not gathered in one task: its
strings are compared by counting digests of ever smaller slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import byte_view, pieces, read_corpus

LENGTH = 400
ANCHOR = 145
REACH = LENGTH - ANCHOR + 1
CHUNK_BYTES = 1 << 20
SHALLOW = 32
#: Different runs of one anchor that are sorted together at most.
GROUP_RUNS = 200
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(CHUNK_BYTES + LENGTH, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(CHUNK_BYTES + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))


def _digest(data) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def runs_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of some texts, in arrays: text, first and last position, anchor
    position, hash of the anchor, and digest of the bytes from the first position
    to the end of the last one's string."""
    for first, end in pieces(offsets, CHUNK_BYTES):
        for start in range(int(offsets[first]), max(int(offsets[end]), 1), CHUNK_BYTES):
            stop = min(int(offsets[end]), start + CHUNK_BYTES + LENGTH - 1)
            part = data[start:stop]
            if len(part) < LENGTH:
                continue
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(part)])])
            hashes = (total[ANCHOR:] - total[:-ANCHOR]) * _INVERSE[: len(part) - ANCHOR + 1]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(32)
            # The place in the low bits makes the first of equal anchors win.
            ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
            blocks = np.full(-(-len(ranked) // REACH) * REACH, np.iinfo(np.uint64).max)
            blocks[: len(ranked)] = ranked
            blocks = blocks.reshape(-1, REACH)
            before = np.minimum.accumulate(blocks, axis=1).ravel()
            after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            count = len(part) - LENGTH + 1
            lowest = np.minimum(after[:count], before[REACH - 1 : REACH - 1 + count])
            text = np.repeat(np.arange(first, end), np.diff(np.clip(offsets[first : end + 1], start, stop)))
            at = np.flatnonzero(text[:count] == text[LENGTH - 1 :])
            if not len(at):
                continue
            cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(lowest[at]) != 0))
            p0, p1 = at[np.concatenate([[0], cut + 1])], at[np.concatenate([cut, [len(at) - 1]])]
            anchor = (lowest[p0] & _PLACE).astype(np.int64)
            view = memoryview(np.ascontiguousarray(part))
            whole = [_digest(view[a : b + LENGTH]) for a, b in zip(p0.tolist(), p1.tolist())]
            shift = start - offsets[text[p0]]
            yield text[p0], p0 + shift, p1 + shift, anchor + shift, hashes[anchor].view(np.int64), whole


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of equal length."""
    if a == b:
        return len(a)
    low, high = 0, len(a) - 1
    while low < high:
        mid = (low + high) // 2
        low, high = (mid + 1, high) if a[low : mid + 1] == b[low : mid + 1] else (low, mid)
    return low


class BlindTrie:
    """Orders strings that agree for long.  Inner nodes know only the depth at which
    strings part; one full comparison with any leaf reached finds a string's place."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def add(self, item: int) -> None:
        if self.root is None:
            self.root = [item]
            return
        text, node = self.strings[item], self.root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        depth = _common(text, self.strings[node[0]])
        if depth == len(text):
            node.append(item)
            return
        parent, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][text[depth]] = [item]
            return
        leaf = node
        while isinstance(leaf, tuple):
            leaf = next(iter(leaf[1].values()))
        split = (depth, {self.strings[leaf[0]][depth]: node, text[depth]: [item]})
        if parent is None:
            self.root = split
        else:
            parent[1][text[parent[0]]] = split

    def order(self) -> list[int]:
        out, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo.extend(node[1][b] for b in sorted(node[1], reverse=True))
            elif node:
                out.extend(node)
        return out


def deep_shallow_order(strings: np.ndarray) -> np.ndarray:
    """Lexicographic order of the rows of a byte matrix."""
    width = strings.shape[1]
    words = np.ascontiguousarray(strings[:, : min(SHALLOW, width) // 8 * 8]).view(">u8").astype(np.uint64)
    out, todo = [], [(np.arange(len(strings)), 0)]
    while todo:
        items, depth = todo.pop()
        if len(items) < 2:
            out.extend(items.tolist())
        elif depth == words.shape[1]:
            trie = BlindTrie([strings[i].tobytes() for i in items])
            for i in range(len(items)):
                trie.add(i)
            out.extend(items[trie.order()].tolist())
        else:
            word = words[items, depth]
            pivot = word[len(word) // 2]
            todo += [(items[word > pivot], depth), (items[word == pivot], depth + 1), (items[word < pivot], depth)]
    return np.array(out, np.int64)


def _agreeing(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and how far each row agrees with the one before it."""
    order = deep_shallow_order(strings)
    differ = strings[order[1:]] != strings[order[:-1]]
    return order, np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])])


def partnered(keys: np.ndarray, left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For runs (rows) and distances to the anchor (columns), whether the string
    that starts there has a partner in another run.  ``left`` holds the bytes before
    the anchor backwards, ``right`` those from it on; distances from ``low`` to
    ``high`` belong to the run."""
    prefix = keys.astype(">i8").view(np.uint8).reshape(-1, 8)
    (order_l, agree_l), (order_r, agree_r) = (_agreeing(np.hstack([prefix, side])) for side in (left, right))
    found, group_l, group_r = np.zeros((len(keys), REACH), bool), np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    for distance in range(REACH):
        group_l[order_l] = np.cumsum(agree_l < 8 + distance)
        group_r[order_r] = np.cumsum(agree_r < 8 + LENGTH - distance)
        here = np.flatnonzero((low <= distance) & (distance <= high))
        if len(here) > 1:
            _, same, n = np.unique(group_l[here] * (len(keys) + 1) + group_r[here], return_inverse=True, return_counts=True)
            found[here, distance] = n[same] > 1
    return found


_RUN = "row long, first long, last long, anchor long, key long, whole binary"
_SPAN = "row long, first long, last long"


def _spans(found: np.ndarray, row: np.ndarray, anchor: np.ndarray) -> pd.DataFrame:
    """Runs of positions with a partner, as first and last position."""
    at, start = np.nonzero(np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1)))) == 1)
    _, stop = np.nonzero(np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1)))) == -1)
    return pd.DataFrame({"row": row[at], "first": anchor[at] - stop + 1, "last": anchor[at] - start})


def _crowded_spans(edges: DataFrame) -> DataFrame:
    """Spans with a partner among runs whose anchor very many share.

    Runs are cut into slices at fixed distances from the anchor.  A slice whose bytes
    occur again is a repeat; one whose strings' common middle is its own is done;
    only the others are cut further, down to single positions.  All of this is
    counting by digest, so no task gathers the runs of an anchor."""

    def slices(width: int):
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for e in batch.itertuples():
                    for near in range(e.low // width * width, e.high + 1, width):
                        low, high = max(e.low, near), min(e.high, near + width - 1)
                        at = REACH - 1
                        middle = e.both[at - near : at - near - width + 1 + LENGTH]
                        out.append((e.row, e.anchor, low, high, e.single, e.both, _digest(middle), _digest(e.both[at - high : at - low + LENGTH])))
                yield pd.DataFrame(out, columns=["row", "anchor", "low", "high", "single", "both", "middle", "whole"])

        return cut

    run = "row long, anchor long, low int, high int, single boolean, both binary"
    parts = edges.select("row", "anchor", "low", "high", "single", "both")
    found = None
    for width in (64, 8, 1):
        cut = parts.mapInPandas(slices(width), run + ", middle binary, whole binary").checkpoint()
        kinds = cut.groupBy("middle", "whole").agg(F.count("*").alias("n"), F.first(F.struct(*parts.columns)).alias("run"))
        again = cut.where("single").join(kinds.where("n > 1").select("middle", "whole"), ["middle", "whole"])
        spans = again.select("row", (F.col("anchor") - F.col("high")).alias("first"), (F.col("anchor") - F.col("low")).alias("last"))
        found = spans if found is None else found.union(spans)
        mixed = kinds.groupBy("middle").agg(F.count("*").alias("kinds")).where("kinds > 1").select("middle")
        parts = kinds.join(mixed, "middle").select("run.*", "n").withColumn("single", F.col("single") & (F.col("n") == 1)).drop("n")
    return found


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Positions of texts (``row``, ``text``) whose ``LENGTH`` bytes also start
    elsewhere: ``row``, ``first`` and ``last`` position."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for text, p0, p1, anchor, key, whole in runs_of(*byte_view(batch.column("text"))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[text]), *map(pa.array, (p0, p1, anchor, key)), pa.array(whole, pa.binary())],
                    ["row", "first", "last", "anchor", "key", "whole"],
                )

    runs = docs.where(F.octet_length("text") >= LENGTH).select("row", "text").mapInArrow(find_runs, _RUN)
    shared = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Written first, the keys leave the join free to split a key that very many runs share.
    runs = runs.join(shared.checkpoint(), "key").checkpoint()
    kinds = runs.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "anchor")).alias("run"))
    whole = runs.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"]).select("row", "first", "last")
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    edges = kinds.join(mixed, "key").select("run.*", "key", (F.col("n") == 1).alias("single"), (F.col("kinds") > GROUP_RUNS).alias("crowded"))
    wanted = edges.groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor", "key", "single", "crowded")).alias("edges"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, own in zip(batch["row"], batch["text"], batch["edges"]):
                data = text.encode("utf-8", "surrogatepass")
                for e in own:
                    both = data[e["first"] : e["anchor"]].rjust(REACH - 1, b"\0") + data[e["anchor"] : e["last"] + LENGTH].ljust(LENGTH, b"\0")
                    out.append((row, e["anchor"], e["anchor"] - e["last"], e["anchor"] - e["first"], e["key"], e["single"], e["crowded"], both))
            yield pd.DataFrame(out, columns=["row", "anchor", "low", "high", "key", "single", "crowded", "both"])

    texts = docs.join(wanted, "row").select("row", "text", "edges").mapInPandas(
        cut, "row long, anchor long, low int, high int, key long, single boolean, crowded boolean, both binary"
    ).checkpoint()

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        both = np.frombuffer(b"".join(rows["both"]), np.uint8).reshape(len(rows), -1)
        left, right = both[:, : REACH - 1][:, ::-1], both[:, REACH - 1 :]
        found = partnered(*(rows["key"].to_numpy(), left, right, rows["low"].to_numpy(), rows["high"].to_numpy()))
        single = rows["single"].to_numpy()
        return _spans(found[single], rows["row"].to_numpy()[single], rows["anchor"].to_numpy()[single])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come in order of their key; a key's rows may go on in the next batch.
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = int(np.searchsorted(held["key"].to_numpy(), held["key"].iloc[-1])) if len(held) else 0
            if last > 2000:
                yield solve(held[:last])
                held = held[last:]
        if held is not None and len(held):
            yield solve(held)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_out = texts.where("not crowded").repartition(tasks, "key").sortWithinPartitions("key").mapInPandas(sort, _SPAN)

    return whole.union(sorted_out).union(_crowded_spans(texts.where("crowded")))


def _without(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    rows = []
    for text, first, last in zip(texts, firsts, lasts):
        data, kept, spans = (text.as_py() or "").encode("utf-8", "surrogatepass"), [], []
        for start, end in sorted(zip(first.as_py() or [], last.as_py() or [])):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end + LENGTH)
            else:
                spans.append([start, end + LENGTH])
        at = 0
        for start, end in spans:
            kept.append(data[at:start])
            at = end
        kept.append(data[at:])
        rows.append({"n_bytes": len(data), "n_removed": sum(e - s for s, e in spans), "n_spans": len(spans), "kept": b"".join(kept)})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove repeated strings from texts (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left over.  All occurrences of a repeat go.  A null text is
    empty.  Strings are judged on the input and never span two texts.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(keyed.select("row", "text"))
    spans = spans.groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    without = F.arrow_udf(_without, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    return keyed.join(spans, "row", "left").select("doc_id", without("text", "firsts", "lasts").alias("left")).select("doc_id", "left.*")


def document_repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeats from every document; reports the remaining bytes by SHA-256."""
    cleaned = remove_repeats(read_corpus(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
