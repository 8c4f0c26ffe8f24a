"""Equal texts against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tiffin.llm import balance
from tiffin.llm.exact_dedup import exact_duplicates

DOCS = "doc_id long, text string, row string, n int, digest string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        kept_at = ids.index(first)
        out += [(i, first, len(ids), at == kept_at, hashlib.sha256(text.encode()).hexdigest()) for at, i in enumerate(ids)]
    return sorted(map(repr, out))


@pytest.mark.parametrize("digest", [lambda sha: sha, lambda sha: F.substring(sha, 1, 1)], ids=["whole digest", "colliding digests"])
def test_equal_texts(spark, digest):
    r = random.Random(1)
    texts = ["a b", "a  b", "a\t\n b", " a b", "a b ", "a b", "", " ", None, "\r\n", "x" * 100_000, "x" * 100_000 + " ", "ü ü", "A b"]
    rows = [(i, r.choice(texts)) for i in range(300)] + [(i, "often") for i in range(1000, 1400)]
    rows += [(5, "twice"), (5, "twice"), (7, "twice"), (None, "twice"), (None, "no id"), (None, "no id")]
    r.shuffle(rows)
    docs = spark.createDataFrame([(*row, "q", 1, "z") for row in rows], DOCS).repartition(6)
    got = exact_duplicates(docs, digest)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(repr, map(tuple, got.collect()))) == expected(rows)


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_hot_and_cold_groups_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(balance, "MOST_HOT_GROUPS", 4)
    rows = spark.createDataFrame([("hot" if i % 2 else str(i), i) for i in range(100)] + [("unknown", 100)], "key string, i int")
    groups = rows.where("key <> 'unknown'").groupBy("key").agg(F.count("*").alias("n"), F.min("i").alias("first"))
    got = balance.look_up(rows, groups, ["key"]).collect()
    assert sorted((r["i"], r["first"], r["n"]) for r in got) == [(i, 1 if i % 2 else i, 50 if i % 2 else 1) for i in range(100)]


def test_numbers_follow_the_order(spark):
    values = random.Random(2).sample(range(1000), 500)
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    assert [r["v"] for r in balance.numbered(rows, "v").orderBy("number").collect()] == sorted(values)
    assert sorted(r["number"] for r in balance.numbered(rows).collect()) == list(range(500))
    assert balance.numbered(rows.limit(0), "v").count() == 0
