"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from assetpulse.llm import (
    archives, curriculum, fingerprints, main_text, near_duplicates, pieces, shards, toxicity, url_rules, vector_search)
from assetpulse.llm.components import components

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", None, " ", "\n", "one", "same text twice", "same text twice", "ä ß 梦 \x00 ▁", "x" * 3000, "a b " * 4000]


def texts(spark, values=ODD, start=0):
    return spark.createDataFrame([(start + i, t, None if i % 3 else "s", "clash") for i, t in enumerate(values)],
                                 "doc_id long, text string, source string, size string")


def sentences(seed, n, words=400):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(words)}" for _ in range(draw.randrange(20, 80))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    coder = pieces.PieceCoder(open(MODEL, "rb").read())
    draw = random.Random(2)
    made = ["".join(draw.choice("the in▁ \n梦éß!0  ") for _ in range(draw.randrange(40))) for _ in range(2000)]
    for text in [*made, *(t for t in ODD if t), *(" " * n + "x" for n in range(40))]:
        ids = library.encode(text)
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids)
        assert coder.round_trip(text) == (",".join(map(str, ids)), library.decode(ids))
    rows = {r["doc_id"]: r["n_tokens"] for r in pieces.encode_documents(texts(spark), MODEL).collect()}
    assert rows == {i: len(library.encode(t or "")) for i, t in enumerate(ODD)}


def test_near_duplicates_equal_brute_force(spark):
    base = sentences(1, 40)
    draw, copies = random.Random(3), []
    for text in base[:20]:
        for _ in range(4):
            words = text.split()
            words[draw.randrange(len(words))] = "new"
            copies.append(" ".join(words))
    values = [*ODD, *base, *copies, *base[:3]]
    sets = [set(near_duplicates.shingles(t, 4).tolist()) for t in values]
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(texts(spark, values), 4).collect()}
    assert [found[i]["component_id"] for i in range(len(values))] == group
    assert [found[i]["kept"] for i in range(len(values))] == [g == i for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(texts(spark).limit(0), 4).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = dict(components(edges).distinct().collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_changed_paragraphs_are_recovered(spark):
    lines = [f"Line number {i}" for i in range(60)]
    rows = spark.createDataFrame([(1, "\n".join(lines), "\n".join([*lines[:30], "new", *lines[31:]])), (2, None, "x")],
                                 "doc_id long, old string, new string")
    found = {r["doc_id"]: (r["removed"], r["added"]) for r in fingerprints.changed_paragraphs(rows, "old", "new").collect()}
    assert found == {1: (["Line number 30"], ["new"]), 2: ([], ["x"])}


def test_mix_meets_targets(spark):
    values = sentences(5, 300) + ["", None]
    docs = spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 7 % 4}") for i, t in enumerate(values)],
                                 "doc_id long, text string, source string")
    rows = curriculum.mix(docs).drop("text").toPandas()
    by = rows.groupby("source_rank").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by["source_size"]).all() and (abs(by["taken"] - by["target"]) <= 1).all()
    assert by["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (rows["taken"] <= 2 * rows["size"]).all() and rows["position"].dropna().between(0, 1).all()
    assert curriculum.mix(texts(spark)).count() == len(ODD) and curriculum.mix(texts(spark).limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    values = sentences(6, 600) + ODD
    rows = shards.assign_shards(texts(spark, values), 6).toPandas()
    sizes = rows[rows["size"] < 3000].groupby("shard")["size"].sum()
    assert len(rows) == len(values) and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sizes.sum() > 0 and set(rows["shard"]) <= set(range(6))
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert shards.assign_shards(texts(spark).limit(0), 4).count() == 0


def test_toxic_stems_are_found_in_unseen_words():
    draw = random.Random(8)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randrange(1, 4)))
    text = lambda bad: " ".join(f"grxxl{word()}" if bad and k % 20 == 0 else word() for k in range(60))
    labels = np.array([k % 2 for k in range(400)])
    scores = toxicity.scorer(toxicity.fit([text(k) for k in labels], labels))([text(k) for k in labels] + ["", None])
    assert ((scores[:-2] >= 0.5) == labels).mean() > 0.97 and (scores[-2:] < 0.5).all()


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (350, [1.0, None]), (400, [float("nan")] * 8)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 50).collect()
    whole, expected = np.floor(vectors.astype(float) * 256), []
    for q in range(0, 300, 50):
        order = [i for i in np.lexsort((np.arange(300), -(whole @ whole[q]))) if i != q][:5]
        expected += [(q, n + 1, i, int(whole[i] @ whole[q])) for n, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_archives_become_warc(spark, tmp_path):
    def record(url, capture, payload, fields):
        body = f"HTTP/1.1 200 OK\r\nX-Capture: {capture}\r\n\r\n".encode() + payload
        return f"\n{url} 1.2.3.4 20200102030405 text/html{fields} {len(body)}\n".encode() + body
    block = b"2 0 x\nURL IP-address Archive-date Content-type Result-code Archive-length\n"
    head = f"filedesc://a 0.0.0.0 20200101000000 text/plain {len(block)}\n".encode() + block
    long = "ä\r\n\r\nWARC/1.1\r\n".encode() * 80
    content = head + b"".join(record("http://a b", k, p, " 200") for k, p in ((1, long), (2, long), (3, b""), (4, b"")))
    made = spark.createDataFrame([("a", bytearray(content)), ("b", None)], "name string, content binary")
    archives.to_warc(made, f"{tmp_path}/out")
    found = {r["capture"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archives.read_warc(spark, f"{tmp_path}/out").collect()}
    assert found == {1: (len(long), "revisit", 2), 2: (len(long), "response", None), 3: (0, "response", None), 4: (0, "response", None)}


def test_url_rules_match_a_plain_search(spark):
    rules = [*url_rules.RULES, ("example.com", "/en/a", "allow"), ("com", "/", "block")]
    draw = random.Random(9)
    urls = [f"{draw.choice(['http', 'x'])}://{draw.choice(['WWW.', '', 'a.b.'])}{draw.choice(['example.com', 'x.net', 'com'])}"
            f"{draw.choice(['', '/', '/en/', '/en/ab?q', '/fr/#x', '/es'])}" for _ in range(200)] + [None, "", "no scheme", "a://"]
    found = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                            spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(r["page_id"] for r in found) == list(range(len(urls)))
    for r in found:
        host, path = "", ""
        if "://" in (urls[r["page_id"]] or ""):
            rest = re.split(r"[?#]", urls[r["page_id"]].split("://", 1)[1])[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        *_, rule, verdict = max(fits, default=(None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_url_rules_keep_repeated_and_null_pages(spark):
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(None, "a://x.net/es/1", 5)] * 2 + [(1, None, 5)], "page_id long, url string, key int")
    found = sorted(map(tuple, url_rules.judge(pages, rules).collect()), key=str)
    assert found == [(1, "", "", None, "allow"), *[(None, "x.net", "/es/1", "net/es/", "block")] * 2]
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert url_rules.judge(pages, rules.limit(0)).where("rule is null").count() == 3


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav>"
            "<div class=ad>Buy now.</div><article><h1>The title of it</h1><p>First &amp; longer\n paragraph with <b>words</b>.</p>"
            "<p>Second paragraph, also with words.</p></article><footer>&copy; site</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract(rows).collect()}
    assert found == {1: "The title of it\n\nFirst & longer paragraph with words.\n\nSecond paragraph, also with words.", 2: "", 3: ""}
