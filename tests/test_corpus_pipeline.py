"""Steps of the corpus pipeline on odd ids. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

pytest.importorskip("assetpulse.llm")
corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, position int"


def test_mix_keeps_null_and_repeated_ids(spark):
    rows = [(None, "one two three", "en", "s", 1), *[(7, "four five six", "en", "s", 2)] * 3]
    docs = spark.createDataFrame(rows, COLUMNS)
    # One source is read one and a half times: 18 of 12 words, each row once or twice.
    found = Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()))
    assert set(found) == set(rows) and found.total() == 6 and found[rows[0]] <= 2


def test_repeated_rows_stay_once(spark):
    rows = [(None, "no id", "en", "s", 1), *[(7, "four five six", "en", "s", 2)] * 3, (8, "other words here", "en", "s", 3)]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert Counter(map(tuple, found)) == Counter(set(rows))


def test_encoding_gives_the_ids_and_the_text_they_stand_for(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Texts made up for the test; ids may be null or too large for a float.
    made = {2**60 + 1: "Some words, and  two spaces", None: "no id \u68a6", 3: None}
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in made.items()], COLUMNS)
    found = {r["doc_id"]: (r["ids"], r["decoded"]) for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {i: (library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in made.items()}
