"""Few labelled texts still make a model. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from assetpulse.llm import toxicity


def test_forty_labels_tell_toxic_texts():
    draw = random.Random(4)
    text = lambda bad: " ".join([f"w{draw.randrange(300)}" for _ in range(40)] + ["grxxl"] * (2 * bad))
    labels = np.array([k % 2 for k in range(40)])
    scores = toxicity.scorer(toxicity.fit([text(k) for k in labels], labels))([text(k) for k in labels])
    assert ((scores >= 0.5) == labels).mean() > 0.9


def test_labels_that_nothing_tells_apart_find_all_clean():
    model = toxicity.fit(["the same text"] * 30, np.array([0, 1] * 15))
    assert (toxicity.scorer(model)(["the same text", "", None]) < 0.1).all()
