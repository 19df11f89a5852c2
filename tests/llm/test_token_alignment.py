"""Two vocabularies aligned, against a plain comparison of all tokens. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from assetpulse.llm import token_alignment
from assetpulse.llm.byte_tokens import byte_letters, byte_level_encoding
from assetpulse.llm.perfect_hash import PerfectHash

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
LETTERS = ["the", "in", "er", " ", "  ", "\n", "a", "s", "'s", "é", "梦", "<|endoftext|>", "<0x0A>", "--", "0", "12", "\x00"]


def made_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choice(LETTERS) for _ in range(draw.randrange(1, 60))) for _ in range(150)]
    # The two never end together within a row of exclamation marks: one group with very many links.
    return [None, "", " ", "▁", "with ▁ inside", "x" * 5000, "!" * 9000, "same text", "same text", *texts]


def plain_alignment(texts):
    one, other = tokenizers.Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    one.encode_special_tokens = True
    letters = byte_letters()
    bytes_of_b = lambda i: (bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i)
                            else other.id_to_piece(i).replace("▁", " ").encode())
    documents, holding = [], Counter()
    for text in texts:
        groups, a, b = [], [], []
        if text:
            ids = one.encode(f" {text}", add_special_tokens=False).ids, other.encode(text)
            spelled = [bytes(letters[c] for c in one.id_to_token(i)) for i in ids[0]], [bytes_of_b(i) for i in ids[1]]
            if all(b"".join(s) == f" {text}".encode() for s in spelled):
                ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    n, m = ends[0].index(end) + 1, ends[1].index(end) + 1
                    groups.append((ids[0][len(a):n], ids[1][len(b):m]))
                    a, b = ids[0][:n], ids[1][:m]
        links = Counter()
        for left, right in groups:
            for (x, n), (y, m) in ((p, q) for p in Counter(left).items() for q in Counter(right).items()):
                links[x, y] += n * m
        holding.update(links.keys())
        documents.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in holding.items():
        highest[x] = max(highest[x], n)
    for n_a, n_b, groups, links in documents:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if holding[p] == highest[p[0]]),
               sum(n * holding[p] for p, n in links.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_alignment_equals_plain_comparison(spark, monkeypatch):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(5)
    want = dict(enumerate(plain_alignment(texts)))
    assert max(n_links for _, _, _, n_links, *_ in want.values()) > token_alignment.LISTED
    for pairs_a_round in (token_alignment.ROUND, 300):
        monkeypatch.setattr(token_alignment, "ROUND", pairs_a_round)
        found = token_alignment.align_vocabularies(docs, A_FILE, B_FILE).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == want


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "one text"), (2**60 + 1, "one text"), (2**60 + 1, "one text")]
    found = token_alignment.align_vocabularies(spark.createDataFrame(rows, "doc_id long, text string"), A_FILE, B_FILE)
    assert sorted((r["doc_id"] or 0, r["count_sum"]) for r in found.collect()) == [(0, 6), (2**60 + 1, 6), (2**60 + 1, 6)]
    empty = token_alignment.align_vocabularies(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE)
    assert empty.collect() == []


def test_byte_level_encoding_equals_the_library():
    library = tokenizers.Tokenizer.from_file(A_FILE)
    library.encode_special_tokens = True
    encoding = byte_level_encoding(open(A_FILE, "rb").read())
    for text in made_texts():
        if text:
            assert encoding.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids


def test_perfect_hash_numbers_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**40, 50_000))
    index = PerfectHash(keys)
    assert np.array_equal(np.sort(index.numbers(keys)), np.arange(len(keys)))
    assert (index.numbers(keys[:-1][np.diff(keys) > 1] + 1) == -1).all()
    assert PerfectHash(keys[:0]).numbers(keys[:3]).tolist() == [-1] * 3
