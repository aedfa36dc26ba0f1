"""Corpus operators against results worked out plainly, on small rows made up for the tests: nulls,
empty and long texts, ties, repeated rows, hot groups and clashing column names."""

from __future__ import annotations

import os
import random
import tracemalloc

import expected
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lobbyrank.llm import (benchmark_leaks, common, link_trust, near_duplicates, quality_votes,
                           repeated_passages, secret_ledger, source_mixing, token_files,
                           vector_search, web_archives)
from lobbyrank.llm.common import share_package
from lobbyrank.llm.components import connected_components, forest_roots

SCHEMA = "doc_id long, text string, source string, a string, size string"


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(5)
    vocabulary = ["the", "of", "And", "in"] * 20 + [f"w{i}" for i in range(900)]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    docs = {i: make(rng.randint(1, 120)) for i in range(60)}
    shared, base = make(30), make(100).split()
    for i in range(60, 75):  # one passage in many documents
        docs[i] = f"{make(20)}\n{shared}  {make(10)}"
    for i in range(75, 110):  # near copies of one text
        copy = base.copy()
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(100)] = rng.choice(vocabulary)
        docs[i] = " ".join(copy)
    docs |= {i: docs[3] for i in range(110, 140)}  # exact copies
    docs |= {140: None, 141: "", 142: " \n\t", 143: "One", 144: "one", 145: make(9_000),
             146: "été ünï 日本語 \U0001f600 " * 9, 147: "x" * 50_000}
    return docs


@pytest.fixture(scope="module")
def documents(spark, texts):
    share_package(spark)
    rows = [(d, t, None if d % 7 == 0 else f"s{d % 4}", "clash", None) for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df, *columns) -> dict:
    rows = df.select(df.columns[0], *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "component")
    assert got == {**{i: (1,) for i in range(1, 61)}, **{i: (100,) for i in range(100, 150)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_forest_roots(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame(chain + [(100, 101), (100, 102)], "parent long, node long")
    got = by_id(forest_roots(links), "root")
    assert got == {i: (0,) for i in range(1, 41)} | {101: (100,), 102: (100,)}
    assert forest_roots(links.limit(0)).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(documents, texts, words):
    got = by_id(near_duplicates.near_duplicates(documents, words), "n_shingles", "component_id", "kept")
    assert got == expected.near_duplicates(texts, words)


def test_near_duplicates_within_a_template_family(spark):
    """Pairs just over the threshold among many documents just under it.  All texts are made up."""
    share_package(spark)
    rng = random.Random(3)
    template = [f"t{i}" for i in range(300)]
    fresh = lambda n: [f"f{rng.getrandbits(60)}" for _ in range(n)]
    docs = {}
    for i in range(600):
        own = fresh(10)
        docs[i], docs[i + 600] = (" ".join(template + own + fresh(33)) for _ in range(2))
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = by_id(near_duplicates.near_duplicates(df), "component_id")
    assert got == {i: (i % 600,) for i in docs}


def test_repeated_passages(documents, texts):
    got = by_id(repeated_passages.remove_repeated_passages(documents), "n_words", "n_removed",
                "kept_sha256")
    assert got == expected.without_repeats(texts)


def test_secrets_and_ledger(spark, tmp_path):
    # Made-up credentials.
    odd = {1: 'Password = "hunter2hunter2" token: token: abcdef', 2: "AKIA" + "A1" * 8 + " AKIASHORT",
           3: "é\U0001f600 api_key=12345678 " + "0a" * 12, 4: None, 5: "", 6: "secret=abc",
           7: 'Password = "hunter2hunter2" token: token: abcdef'}
    rows = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    share_package(spark)
    ledger = str(tmp_path / "ledger")
    for _ in range(2):  # the second run scans nothing and finds the same
        found = {r.doc_id: r.found for r in secret_ledger.scan_versions(rows, ledger).collect()}
        for d, text in odd.items():
            counts = expected.secrets(text)
            assert tuple(sum(f.kind == k for f in found[d]) for k in ("assign", "access", "hex")
                         ) == counts[:3]
        assert spark.read.parquet(ledger).count() == 5


def test_private_keys_with_headers():
    # Made-up keys.
    pem = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\n"
           "Zm9v\n-----END RSA PRIVATE KEY-----")
    pgp = "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\nZm9v\n=Zm9v\n-----END PGP PRIVATE KEY BLOCK-----"
    text = f"-----BEGIN PRIVATE KEY----- cut off\n{pem}\n{pgp}"
    found = [text[a:b] for kind, a, b in secret_ledger.find_secrets(text) if kind == "private_key"]
    assert found == [pem, pgp]


@pytest.mark.parametrize("bits", [1, 7, 11, 16, 17, 24, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert np.array_equal(token_files.unpack(packed, bits, 1001), ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files(documents, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = texts | {142: " \n\t"}
    files = token_files.write_token_files(documents, path, str(tmp_path))
    got = by_id(token_files.read_token_files(files), "start", "n_tokens", "ids_crc32")
    tokenizer = Tokenizer.from_file(path)
    assert got == expected.encoded(texts, tokenizer)
    first = token_files.PackedFile(files.orderBy("part").first().path)
    at = len(first.doc_ids) // 2
    want = tokenizer.encode(texts[int(first.doc_ids[at])] or "", add_special_tokens=False).ids + [0]
    assert first.document(at).tolist() == want
    assert token_files.read_token_files(
        token_files.write_token_files(documents.limit(0), path, str(tmp_path))).count() == 0


def test_archives(spark, tmp_path):
    pages = [(1, "http://a.org/x y", "p" * 1000), (2, None, "p" * 1000), (3, "http://b.org/\r\nX: 1", None),
             (4, "u", ""), (5, "u", "é" * 499), (6, "u", "é" * 499), (7, "u", "p" * 1000),
             (8, "u", "WARC/1.1\r\n\r\n\r\n" * 90)]
    share_package(spark)
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = by_id(web_archives.read_archives(web_archives.write_archives(df, str(tmp_path))),
                "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == expected.archive_records(pages)


def test_url_rules_and_trust(spark):
    link = '<a href="http://bad.com/">x</a>'
    pages = [(1, "HTTP://A.Example.NET/en/1?q", None), (2, "x://example.net", ""), (3, None, None),
             (4, "no scheme", link), (5, "http://b.org/fr/", '<a href="http://good.com/1">'),
             (6, "http://good.com/", None), (7, "http://evil.net/", None),
             (8, "http://near.com/", '<a href="http://evil.net/">'), (9, "http://x.com#a://b/c", None),
             (10, "http://notnet/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in link_trust.judge_urls(df).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in rows.items()} == {
        i: expected.url_rule(u) for i, u, _ in pages}
    assert [rows[i].verdict for i in (1, 5, 6, 7, 8, 9)] == [
        "allow", "allow", "allow", "block", "block", "allow"]


def test_links_without_a_scheme(spark):
    html = '<a href="//b.com/x?u=http://c.com/"> <a href="/d.com/"> <a href=http://e.com>'
    links = link_trust.host_links(spark.createDataFrame([("a.com", html)], "host string, html string"))
    assert {(r.src, r.dst) for r in links.collect()} == {("a.com", "b.com"), ("a.com", "e.com")}


def test_trust_settles_on_long_chains(spark):
    chain = [(i, f"http://h{i}.com/", f'<a href="http://h{i + 1}.com/">') for i in range(30)]
    pages = chain + [(30, "http://h30.com/", '<a href="http://evil.net/">'), (31, "http://evil.net/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = link_trust.judge_urls(df).collect()
    assert {r.verdict for r in rows} == {"block"}
    for r in rows:  # one link each, so the share that arrives falls by the damping at every link
        assert r.distrust == pytest.approx(0.15 * 0.85 ** (31 - r.page_id), rel=1e-6)


@pytest.mark.parametrize("few", [0, 200, link_trust.FEW_WAYS])
def test_trust_spreads_in_few_jobs(spark, monkeypatch, few):
    """Scores equal those of plain steps, whether links are joined to longer ones always, at first or never."""
    monkeypatch.setattr(link_trust, "FEW_WAYS", few)
    rng = random.Random(6)
    shares = {(i, j): 1 / 3 for i in range(25) for j in rng.sample(range(30), 3)}
    first = np.zeros(30)
    first[[0, 7]] = 0.03, 0.12
    matrix = np.zeros((30, 30))
    for (i, j), share in shares.items():
        matrix[j, i] = 0.85 * share
    want = np.linalg.solve(np.eye(30) - matrix, first)
    links = spark.createDataFrame([("allow", str(i), str(j), s) for (i, j), s in shares.items()],
                                  "kind string, src string, dst string, share double")
    seeds = spark.createDataFrame([("allow", "0", 0.2), ("allow", "7", 0.8)], "kind string, host string, seed double")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(f"trust-{few}", "")
    got = {int(r.host): r.score for r in link_trust.spread(links, seeds, 0.85).collect()}
    jobs = len(tracker.getJobIdsForGroup(f"trust-{few}"))
    spark.sparkContext.setJobGroup("", "")
    assert got == pytest.approx({i: x for i, x in enumerate(want) if x}, abs=1e-6)
    assert few in (0, 200) or jobs < 120


def test_nearest_vectors(spark):
    share_package(spark)
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=16).tolist() for i in range(800)}
    vectors |= {i: vectors[5] for i in range(800, 850)}
    vectors |= {850: None, 851: [0.0] * 16, 852: [float("nan")] * 16, 853: [None] * 16, 860: [1.0]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_search.nearest_vectors(df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    del vectors[860]
    want = expected.nearest(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert got.keys() == want.keys()
    hits = [len(dict(got[q]).keys() & dict(want[q]).keys()) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    assert vector_search.nearest_vectors(df.limit(0)).count() == 0


def test_hashing_a_slice_needs_little_memory():
    """A worker keeps the buffers for hashing, so they are no larger than a slice of text needs."""
    text = pa.array(["word " * (common.SLICE_BYTES // 5)])
    common._powers.cache_clear()
    tracemalloc.start()
    try:
        common.word_hashes(text)
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept <= 30 * common.SLICE_BYTES


def test_radius_shrinks_in_larger_tables(spark):
    """In a larger table neighbours are nearer, so a smaller share of it has to be compared."""
    share_package(spark)
    vectors = np.random.default_rng(1).normal(size=(6_000, 16))
    codes = vector_search.fit_codes(vectors[:1_000])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    trials = df.limit(50).collect()
    small, large = (vector_search.fit_radius(vector_search._pack_all(df.where(f"vec_id < {n}"), 1_000), trials,
                                             codes, 20, 32) for n in (300, 6_000))
    assert large < small < 32


def test_lone_query_finds_its_number(spark):
    """A query far from all others is compared with every vector."""
    share_package(spark)
    rng = np.random.default_rng(1)
    near = rng.normal(size=(2_000, 16)) / 20 + 1
    vectors = dict(enumerate(near.tolist())) | {2_000: (-near[0]).tolist()}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df).where("query_id = 2000").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [v for v, _ in expected.nearest(vectors, [2_000], 20)[2_000]]


def test_mixing(documents, texts):
    rows = source_mixing.mix_sources(documents).collect()
    assert sorted(rows) == sorted(source_mixing.mix_sources(documents).collect())
    source = {d: None if d % 7 == 0 else f"s{d % 4}" for d in texts}
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        assert r.size == len(expected.words_of(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    want = expected.targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for s in want:
        longest = max(r.size for r in rows if source[r.doc_id] == s)
        assert abs(taken[s] - want[s]) <= longest


def test_quality_votes(spark):
    share_package(spark)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    good = {i: " ".join(word() for _ in range(80)) for i in range(0, 200, 2)}
    poor = {i: " ".join(word().upper() + "!!" for _ in range(80)) for i in range(1, 200, 2)}
    df = spark.createDataFrame([*good.items(), *poor.items(), (500, None), (501, "")],
                               "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in good)) for i in range(100)] + [(None, 1), (3, None)],
                                   "doc_id long, label int")
    score = {r.doc_id: r.score for r in quality_votes.score_quality(df, labels).collect()}
    assert all((score[i] >= 0.5) == (i in good) for i in range(200)) and len(score) == 202
    assert 0 <= score[500] == score[501] <= 1
    none = quality_votes.score_quality(df, labels.limit(0))
    assert none.where(F.col("score") == 1).count() == 202


def test_benchmark_leaks(spark, documents, texts):
    rng = random.Random(9)
    items = [" ".join(f"q{rng.randrange(400)}" for _ in range(n)) for n in (15, 30, 60)]
    reworded = items[1].split()
    reworded[4:7] = ["other", "words"]
    rows = [(1000, f"{texts[1]}\n{items[0].upper()}! {texts[2]}"), (1001, " ".join(reworded)),
            (1002, texts[145] + " " + items[2]), (1003, " ".join(items[1].split()[:9])), (1004, None)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (1, items[1])],
                                      "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000, 0), (1001, 1), (1002, 2)}
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert benchmark_leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_long_benchmark_items(spark):
    """Copies of items many passages long.  All texts are made up."""
    share_package(spark)
    rng = random.Random(4)
    make = lambda n: " ".join(f"v{rng.randrange(3000)}" for _ in range(n))
    items = {i: make(n) for i, n in enumerate([20, 150, 200, 300, 300, 600])}
    docs = [(i, f"{make(70 + i)} {items[i]} {make(90)}") for i in items]
    docs += [(i, make(400)) for i in range(100, 400)]
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in items}


def test_verbatim_copies_of_short_items(spark):
    rng = random.Random(8)
    make = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [make(n) for n in range(1, 41)] + [["w1", "w2", "w1", "w2", "w3"]]
    docs = [make(rng.randrange(30, 90)) for _ in range(120)]
    for i, words in enumerate(docs):
        at = rng.randrange(len(words))
        words[at:at] = items[i % len(items)]
    docs += [items[5], items[40][:4], items[39][1:]]
    padded = [" " + " ".join(d) + " " for d in docs]
    want = {(d, i) for d, text in enumerate(padded) for i, item in enumerate(items) if f" {' '.join(item)} " in text}
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame([(d, t.upper()) for d, t in enumerate(padded)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.where("covered = 1").collect()} >= want


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_no_words_at_all(spark, rows):
    """Every stage of the pipeline can leave such a table to the next."""
    share_package(spark)
    docs = spark.createDataFrame([(d, t, None, "clash", "clash") for d, t in rows], SCHEMA)
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == [(d, 0, d, True) for d, _ in rows]
