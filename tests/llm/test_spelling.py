"""Spelling variants against a comparison of all words. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from assetpulse.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(texts, shortest, least, ratio):
    counts = Counter()
    for text in texts:
        word = ""
        for letter in f"{text or ''} ":
            if letter.isascii() and letter.isalpha() or "À" <= letter <= "ÿ":
                word += letter.lower() if letter.isascii() else letter
            else:
                counts[word] += len(word) >= shortest
                word = ""
    counts = {w: n for w, n in counts.items() if n >= least}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        best = min(near, default=(0, None))
        forms[word] = best[1] if -best[0] >= ratio * n else None
        rows[word] = [forms[word], n, len(near), -best[0] if forms[word] else None]
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        row.insert(1, root)
    return rows


def test_variants_equal_comparison_of_all_words(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeÀé") for _ in range(draw.randrange(5, 12))) for _ in range(60)]
    words += ["aaaaaaaa", "abababab", "Abababa", "bababab", "ababababa", "aaaaaaa", "aaaaaaaaa"]
    for word in list(words):
        for _ in range(6):
            at = draw.randrange(len(word))
            words.append(word[:at] + draw.choice(["", "a", "é", word[at] * 2]) + word[at + draw.randrange(2):])
    texts = [" ".join([word] * draw.choice([1, 2, 3, 30, 400])) for word in words]
    texts += [None, "", "123 ...", "a" * 3000, "Zürich×straße÷x1Zürichs"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    for shortest, least, ratio in ((7, 2, 10), (4, 1, 2)):
        found = {r["word"]: list(r)[1:] for r in spelling_variants(docs, shortest, least, ratio).collect()}
        assert found == expected(texts, shortest, least, ratio)
        assert any(form and form != root for form, root, *_ in found.values())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), shortest=3)
