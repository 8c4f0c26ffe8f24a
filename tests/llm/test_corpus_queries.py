"""The corpus queries over whole tables, against plain Python and held-out labels."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tiffin.llm import decontamination, language_id, mixing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contamination_against_plain_python(spark, folder):
    path = f"{data_root()}/{folder}"
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{path}/benchmark.parquet").collect():
        item = words(r["text"])
        for i in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[i : i + 10])].add(r["item_id"])
    lengths = {len(w) for w in windows}
    wanted = []
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        text, hit, items = words(r["text"]), set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                if found := windows.get(tuple(text[i : i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        named = ",".join(sorted(str(i) for i in items if i is not None))
        wanted.append((r["doc_id"], len(text), len(hit), len(items), hashlib.sha256(named.encode()).hexdigest(), bool(hit)))
    got = decontamination.document_contamination(spark, path)
    assert sorted(map(repr, (tuple(r)[:6] for r in got.collect()))) == sorted(map(repr, wanted))


def test_mix_comes_near_its_targets(spark, sf001):
    source = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = mixing.document_mix(spark, sf001).collect()
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in got:
        name, size = source[r["doc_id"]]
        assert r["size"] == size and 0 <= r["taken"] <= 3 * size
        taken[name] += r["taken"]
        sizes[name] += size
        target[name] = r["target"]
    assert len(got) == len(source) and target == pytest.approx(mixing.target_sizes(dict(sizes)))
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for name in target:
        assert abs(taken[name] - target[name]) <= max(0.02 * target[name], 2 * mixing.BLOCK_WORDS)


def test_language_of_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held_out = [r for r in language_id.document_languages(spark, sf001).collect() if r["held_out"] and labels[r["doc_id"]] is not None]
    assert len(held_out) > 200 and sum(r["lang_pred"] == labels[r["doc_id"]] for r in held_out) >= 0.98 * len(held_out)
