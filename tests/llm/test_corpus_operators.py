"""Corpus operators on small invented rows, against plain Python where that says
what is right.  All texts, tokens and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm import decontamination, language_id, mixing, secret_scan, simhash, suffix_dedup, topk_search, url_filter, warc

DOC = "doc_id long, text string, lang string, source string, lang_pred string"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls everywhere, empty and long texts, repeated rows, a clashing column."""
    long_text = words(1, 20_000)
    rows = [(1, words(2, 90), "xx", "a", None), (1, words(2, 90), "xx", "a", None), (2, None, None, None, None), (3, "", "xx", "b", "q"),
            (None, words(3, 90, "opqrstuv"), "yy", "b", None), (5, long_text, "xx", None, None), (6, "!!! 123", "yy", "a", None),
            (7, words(2, 90) + " end", "xx", "a", None), (8, "\n\n \n", "yy", "c", None)]
    return spark.createDataFrame(rows, DOC)


def test_languages(spark, odd_docs):
    filters = language_id.learn_filters(odd_docs)
    got = odd_docs.select("doc_id", "lang", language_id.language_of(spark, filters, F.col("text")).alias("f")).collect()
    for r in got:
        if r["doc_id"] in (2, 3, 6, 8):
            assert (r["f"]["lang_pred"], r["f"]["score"]) == ("und", 0.0)
        else:
            assert r["f"]["lang_pred"] == r["lang"] and 0 < r["f"]["score"] <= 1
    nothing = language_id.learn_filters(odd_docs.limit(0))
    assert odd_docs.select(language_id.language_of(spark, nothing, F.col("text")).alias("f")).where("f.lang_pred <> 'und'").count() == 0


def test_pipeline_keeps_texts_too_short_to_judge(spark):
    rows = [(1, words(2, 90), "xx"), (2, "Re.", None), (3, "A.\nAll rights reserved.", None), (4, "12 !!", None), (5, words(3, 90, "opqrstuv"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2, 3}


def test_mix_meets_targets(spark, odd_docs):
    assert mixing.target_sizes({"a": 10, "b": 100, None: 100}) == {"a": 30.0, "b": 72.0, None: 108.0}
    got = mixing.words_taken(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.words_taken(odd_docs.repartition(5)).collect()))
    assert mixing.words_taken(odd_docs.limit(0)).count() == 0
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_benchmark_hits(spark, odd_docs):
    item, short = words(2, 14), "zzz yyy"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (None, "qq"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "aa " + item.upper() + " bb"), (2, "zzz, YYY; qq"), (3, item[: len(item) // 2]), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["f"] for r in docs.select("doc_id", decontamination.benchmark_hits(spark, bench, F.col("text")).alias("f")).collect()}
    assert [(r["start"], r["end"]) for r in got[1]["runs"]] == [(1, 15)] and got[1]["items"] == ["1"]
    assert [(r["start"], r["end"]) for r in got[2]["runs"]] == [(0, 3)] and got[2]["items"] == ["2"]
    assert not got[3]["runs"] and got[4]["n_words"] == 0
    assert odd_docs.select(decontamination.benchmark_hits(spark, bench.limit(0), F.col("text")).alias("f")).where("size(f.runs) > 0").count() == 0


@pytest.mark.parametrize("group_runs", [1, 200])
def test_repeated_bytes_against_brute_force(spark, odd_docs, monkeypatch, group_runs):
    monkeypatch.setattr(suffix_dedup, "GROUP_RUNS", group_runs)
    shared, wave = words(21, 150), "ab" * 700
    rows = [(i, f"{words(i, 30)} {shared[i * 7 :]} {words(i + 50, 30)}") for i in range(12)] + [(20, wave), (21, "é" * 450), (22, None), (23, shared), (23, shared)]
    length, seen = suffix_dedup.LENGTH, Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[p : p + length] for p in range(len(data) - length + 1))
    expected = []
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - length + 1):
            if seen[data[p : p + length]] > 1:
                gone.update(range(p, p + length))
        expected.append((i, len(data), len(gone), bytes(b for p, b in enumerate(data) if p not in gone)))
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got) == sorted(expected)
    assert suffix_dedup.remove_repeats(odd_docs).count() == odd_docs.count()


def test_secrets(spark, odd_docs):
    known = secret_scan.dictionary(odd_docs)
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(f'{words(i, 4)} token = "{digest(i)}" {words(i + 1, 4)}', True) for i in range(60)]
    rows += [(f"{words(i, 4)} commit {digest(i)} by {words(i + 1, 4)}", False) for i in range(60)]
    model = secret_scan.train(spark.createDataFrame(rows, "text string, is_secret boolean"), known)
    docs = spark.createDataFrame([(1, f'so token = "{digest(900)}" it is'), (2, f"so commit {digest(901)} by me"), (3, None), (4, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["is_secret"] for r in secret_scan.scan(docs, model, known).collect()} == {1: True, 2: False}


def test_assigned_values_are_candidates(spark):
    # All of these passwords and keys are made up for the test.
    texts = ['so password = "Summer2024!" ok', "pwd=hunter2", 'api_key = "a8F3kQ9zLm2X"', "passphrase: correct-horse-battery-staple", "{'secret': 'a (b), c;d&e'}",
             'token = "0123456789abcdef0123"', "the key to it", 'password = ""', None]
    found = secret_scan.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["row"]["doc_id"], r["word_no"], r["candidate"]) for r in found) == [
        (0, 3, "Summer2024!"), (1, 0, "hunter2"), (2, 2, "a8F3kQ9zLm2X"), (3, 1, "correct-horse-battery-staple"), (4, 3, "a (b), c;d&e"), (5, 2, "0123456789abcdef0123"),
    ]


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://b.example.com/x", "same"), (1, "http://a.example.com/", "same"), (2, None, None), (4, "http://a.example.com/\r\nX: y", "WARC/1.1\r\n\r\n\r\nü"), (None, "u", "same"), (5, "v", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = warc.capture_histories(warc.read_index(spark, scratch)).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    first = {"same": 1, "": 2, pages[3][2]: 4}
    expected = [(i, len((h or "").encode()), digest(h), "response" if i in (None, first[h or ""]) else "revisit", None if i in (None, first[h or ""]) else first[h or ""]) for i, _, h in pages]
    assert sorted(map(repr, (tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for r in got))) == sorted(map(repr, expected))


def test_loser_tree():
    r = random.Random(4)
    for n in range(6):
        runs = [sorted((r.randint(0, 9), i, j) for j in range(r.randint(0, 8))) for i in range(n)]
        assert list(warc.LoserTree([iter(x) for x in runs])) == sorted(v for x in runs for v in x)


def test_simhash_groups(spark, odd_docs):
    text = "One two  THREE four"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four")]
    assert simhash.simhash(text) == hashes[0] & hashes[1] and simhash.simhash(None) == simhash.simhash(" ") == 0
    r = random.Random(9)
    base = [r.getrandbits(64) for _ in range(40)]
    prints = {b ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for b in base for _ in range(5)} | set(base)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    parent = {p[0]: p[0] for p in signed}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for link in links:
        assert ((link["a"] ^ link["b"]) & ((1 << 64) - 1)).bit_count() >= 1
        parent[find(link["a"])] = find(link["b"])
    for (a,) in signed:
        for (b,) in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                assert find(a) == find(b)
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (2, 2), (3, 2), (8, 2)} <= got


def test_near_duplicates_keep_a_column_named_row(spark):
    docs = spark.createDataFrame([(1, words(41, 90), "a"), (2, words(41, 90), "b")], "doc_id long, text string, row string")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.remove_repeated_lines):
        assert [tuple(r) for r in stage(spark, docs, "").collect()] == [(1, words(41, 90), "a")]


def test_secret_scan_without_findings(spark):
    nothing = spark.createDataFrame([], "text string, is_secret boolean")
    assert secret_scan.train(nothing, secret_scan.dictionary(nothing)) is None
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, "pwd=hunter2"), (2, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["score"], r["is_secret"]) for r in secret_scan.scan(docs, None, secret_scan.dictionary(docs)).collect()] == [(1, 1.0, True)]


def test_pipeline_keeps_one_row_of_each_group(spark):
    text, own = words(41, 90), words(42, 90, "opqrstuv")
    rows = [(None, text), (4, text), (4, text), (7, text), (None, own), (None, own), (9, words(43, 90, "klmnwxyz"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(4, text), (None, own), rows[-1]]))
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, cleaned, "").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(4, text), (None, own), rows[-1]]))


def test_url_rules(spark):
    urls = ["http://A.example.org/en/1x", "https://example.org/es/?q", "http://x.org/q", "http://x.com/fr/1", "http://x.com/de/2", "http://x.net/fr/3", None, "nothing", "http://x.org"]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["example.org/en/1", "example.org/es/", "org/", "com/fr/", "com/de/", None, None, None, None]
    assert [got[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (got[0]["host"], got[1]["path"], got[6]["host"], got[7]["path"]) == ("a.example.org", "/es/", "", "")
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_urls_beyond_the_rules(spark):
    # Made-up hosts and paths: the rules decide two hosts, the models the third.
    kinds = {"good": ["recipes", "garden", "history", "library", "science"], "bad": ["casino", "jackpot", "free-pills", "xxx-bets", "winbig"]}
    r = np.random.default_rng(5)
    path = lambda kind: "/".join([*r.choice(kinds[kind], 2), str(r.integers(1000))])
    urls = [f"http://{host}/{path(kind)}" for host, kind in (("a.net", "good"), ("b.net", "bad")) for _ in range(150)]
    kinds_of = ["good", "bad"] * 100
    urls += [f"http://c.net/{path(kind)}" for kind in kinds_of]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"a.net/": "allow", "b.net/": "block"})
    found = {x["page_id"]: x["verdict"] for x in got.where("rule is null").collect()}
    right = sum(found[i] == ("allow" if kind == "good" else "block") for i, kind in enumerate(kinds_of, 300))
    assert len(found) == 200 and right >= 190


def test_repeats_just_above_and_below_the_length(spark):
    r = np.random.default_rng(6)
    own = lambda n: "".join(r.choice(list("abcdefgh "), n))
    short, exact, longer = own(399), own(400), own(450)
    texts = [f"{own(500)}<{passage}>{own(300)}" for passage in (short, exact, longer) for _ in range(2)]
    # The marks around a passage differ, so no longer string is shared.
    texts = [text.replace("<", "<[("[i % 2]).replace(">", ">])"[i % 2]) for i, text in enumerate(texts)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x["doc_id"]: (x["n_removed"], x["n_spans"]) for x in got} == {0: (0, 0), 1: (0, 0), 2: (400, 1), 3: (400, 1), 4: (450, 1), 5: (450, 1)}


def test_top_k_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERIES_AT_ONCE", 3)
    r = np.random.default_rng(3)
    vectors = {i: r.integers(-9, 9, 8).tolist() for i in range(200)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = topk_search.top_k(df, df.where("vec_id % 40 = 0"), 7).collect()
    expected = set()
    for q in range(0, 200, 40):
        ranked = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert set(map(tuple, got)) == expected
    repeated = spark.createDataFrame([(1, [3, 0]), (1, [2, 0]), (1, [3, 0]), (2, [1, 0]), (3, [-1, 0])], "vec_id long, vector array<long>")
    got = topk_search.top_k(repeated, repeated.where("vec_id = 1 and vector[0] = 2 or vec_id = 3"), 3).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, 6), (1, 2, 1, 6), (1, 3, 2, 2), (3, 1, 2, -1), (3, 2, 1, -2), (3, 3, 1, -3)]
    odd = spark.createDataFrame([([0.5, None],), ([float("nan")],), (None,), ([-0.0001, 1.0],)], "v array<float>")
    assert [r[0] for r in odd.select(topk_search.quantised(F.col("v"))).collect()] == [None, None, None, [-1, 1024]]
