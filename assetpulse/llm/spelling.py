"""Words that are likely misspellings of others, by pivotal bigrams.

Two words one edit apart share all bigrams but those that the edit touches. Of
two bigrams of a word that do not overlap, one therefore stands in the other
word too, at most one place off. So each word chooses its two rarest such
bigrams, its pivots, and meets the words that have a pivot among their own
rarest bigrams. An edit is on one side of the shared bigram and leaves the
other side as it is, so the words also have to agree on one side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from assetpulse.llm.common import stored

#: Letters that make up a word; only A-Z have a lower case here.
LETTERS = "A-Za-zÀ-ÿ"
#: One edit touches at most two bigrams, so one of three is left.
PREFIX = 3


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more: word and n."""
    words = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (docs.select(F.explode(words).alias("word"))
            .groupBy("word").count()
            .groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= least))


def chosen_pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams without overlap that are rarest together.

    ``prefix`` holds rank and place. Going from left to right, the best
    pair that ends at a place joins it to the rarest one at least two before.
    """
    by_place = sorted((place, rank) for rank, place in prefix)
    best, rarest, behind = None, None, 0
    for place, rank in by_place:
        while by_place[behind][0] <= place - 2:
            earlier = by_place[behind]
            rarest = earlier if rarest is None or earlier[1] < rarest[1] else rarest
            behind += 1
        if rarest and (best is None or rarest[1] + rank < best[0]):
            best = rarest[1] + rank, rarest[0], place
    return best[1:]


def sides(word: str, place: int) -> tuple[tuple[str, str], tuple[str, str]]:
    """A bigram with all before it and the word's end, and with all after it and the word's start."""
    return (word[:place + 2], word[-2:] + ">"), ("<" + word[:2], word[place:])


def index_rows(word: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, bool]]:
    """What a word is found by: hash, place of the bigram, and whether the word looks for others with it.

    All places of the last of the rarest bigrams count, so that equal ones are
    in or out together.
    """
    ranked = sorted((ranks[word[i:i + 2]], i) for i in range(len(word) - 1))
    prefix = [g for g in ranked if g[0] <= ranked[PREFIX - 1][0]]
    first, second = chosen_pivots(prefix)
    found_by = [(side, place, False) for _, place in prefix for side in sides(word, place)]
    found_by += [(("", word[k:]), 0, False) for k in (1, 2, 3)] + [((word[:-k], ""), 0, False) for k in (1, 2, 3)]
    looks_for = [(sides(word, first)[0], first, True), (sides(word, second)[1], second, True),
                 (("", word[2:]), 0, True), ((word[:-2], ""), 0, True)]
    for side, place, looks in found_by + looks_for:
        yield xxh3_64_intdigest(" ".join(side)) - 2**63, place, looks


def indexed_grams(words: DataFrame) -> DataFrame:
    """The index of all words by their rarest bigrams: word, side, place and pivot."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))")).alias("gram"))
    # Two letters of the alphabet above: at most 8,100 bigrams.
    counts = grams.groupBy("gram").count().orderBy("count", "gram").toPandas()
    ranks = {gram: rank for rank, gram in enumerate(counts["gram"])}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(word, *row) for word in batch["word"] for row in index_rows(word, ranks)],
                               columns=["word", "side", "place", "pivot"])

    return words.select("word").mapInPandas(index, "word string, side long, place int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, as a < b."""
    grams = stored(indexed_grams(words))
    pivots, others = grams.where("pivot").alias("p"), grams.where("not pivot").alias("o")
    close = ((F.col("p.side") == F.col("o.side")) & (F.col("p.word") != F.col("o.word"))
             & (F.abs(F.col("p.place") - F.col("o.place")) <= 1)
             & (F.abs(F.length("p.word") - F.length("o.word")) <= 1)
             & (F.levenshtein("p.word", "o.word", 1) == 1))
    return pivots.join(others, close).select(
        F.least("p.word", "o.word").alias("a"), F.greatest("p.word", "o.word").alias("b")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to: word and root.

    Each round doubles the steps taken. A form is more frequent than its word,
    so there are no circles.
    """
    found = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        longer = stored(found.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"),
                                                                 F.col("ahead").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        found = longer.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Find for every word the frequent word that it may be a misspelling of.

    ``docs`` needs text; null and empty texts have no words, repeated rows
    count again. Words are runs of Latin letters, A-Z in lower case, of at
    least ``shortest`` letters (4 or more) and ``least`` occurrences. Returns
    word, form (of the words one edit away the most frequent one, the first of
    equals, if it occurs at least ``ratio`` times as often; else null), root
    (where forms lead to in the end, the word itself without a form), n,
    n_near (how many words are one edit away) and form_n.
    """
    if shortest < PREFIX + 1 or ratio < 2:
        raise ValueError("words need four letters at least, and forms twice the occurrences of their words")
    words = stored(word_counts(docs, shortest, least))
    pairs = stored(near_words(words))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("near_n"))
    nearest = both.join(counts, "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b"))).alias("best"))
    described = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.b").alias("form"), (-F.col("best.less")).alias("n"))
               ).alias("form")))
    led = roots(described.where("form is not null").select("word", "form.form"))
    return described.join(led, "word", "left").select(
        "word", "form.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))
