"""Exact top-k search by inner product over a pivot-distance index.

One more component makes all vectors equally long, so that the highest inner
product is the least distance. Every vector is keyed by its nearest pivot and
its distance from it, which sorts the vectors around a pivot into annuli. A
query knows a distance that its results can't exceed. It takes the annuli
from the nearest outwards and stops at the first that the triangle inequality
puts beyond that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetpulse.llm.common import stored

PIVOTS, ANNULI = 8, 32
#: Vectors whose scores bound every query's results at first; a fixed number.
PILOTS = 1_024
#: Most vectors, and most queries, that meet in one task's product.
PIECE, QUERIES = 512, 4_096


def whole_components(vectors: DataFrame, scale: int) -> DataFrame:
    """Components times ``scale``, rounded down, as bytes, with their number and sum of squares.

    Rows whose vector or id is null, or that have a null or non-finite
    component, are left out.
    """
    def rounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, vector in zip(batch["vec_id"], batch["embedding"]):
                whole = None if vector is None else np.floor(np.asarray(vector, float) * scale)
                if whole is not None and np.isfinite(whole).all():
                    rows.append((own, whole.tobytes(), len(whole), float(whole @ whole)))
            yield pd.DataFrame(rows, columns=["vec_id", "vector", "width", "square"])

    return vectors.select("vec_id", "embedding").where("vec_id is not null").mapInPandas(
        rounded, "vec_id long, vector binary, width int, square double")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; components that a vector lacks are zero."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors)).reshape(len(vectors), width)


def best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` highest scores, ties to the smaller id, without the query's own row."""
    other = ids != own
    scores, ids = scores[other], ids[other]
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return [(int(ids[i]), int(scores[i])) for i in order]


def top_k(vectors: DataFrame, every: int, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each vector whose id is divisible by ``every``.

    ``vectors`` needs vec_id and embedding. Scores are inner products of the
    whole-number components, ties go to the smaller vec_id, and a query does
    not match itself. Null vectors and those with a null or non-finite
    component take no part; shorter vectors count as filled up with zeros.
    Returns query_id, rank from 1, vec_id and score.
    """
    rows = stored(whole_components(vectors, scale))
    width, longest, asked = rows.agg(F.max("width"), F.max("square"),
                                     F.count(F.when(F.col("vec_id") % every == 0, 1))).first()
    rows = rows.select("vec_id", "vector")
    width, longest, batches_of_queries = width or 1, longest or 0.0, max(1, ceil(asked / QUERIES))
    pilots = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PILOTS).toPandas()
    pilot_ids, pilot_rows = pilots["vec_id"].to_numpy(), matrix(pilots["vector"], width)
    level = lambda x: np.column_stack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(1)))])
    pivots = level(pilot_rows[:PIVOTS])
    ring_width = 2 * longest**0.5 / ANNULI or 1.0

    def from_pivots(points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, ((points[:, None] - pivots[None]) ** 2).sum(2)))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = from_pivots(level(matrix(batch["vector"], width)))
                near = far.min(1)
                yield batch.assign(pivot=far.argmin(1), ring=(near / ring_width).astype(int), far=near)

    index = stored(rows.mapInPandas(keyed, "vec_id long, vector binary, pivot int, ring int, far double"))
    annuli = index.groupBy("pivot", "ring").agg(  # at most PIVOTS * (ANNULI + 1) rows
        F.min("far").alias("low"), F.max("far").alias("high"), F.count("*").alias("n")).toPandas()
    annuli["pieces"] = np.ceil(annuli["n"] / PIECE).astype(int)

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, vector in zip(batch["vec_id"], batch["vector"]):
                query = matrix([vector], width)
                found = best(pilot_rows @ query[0], pilot_ids, own, k)
                far = from_pivots(np.column_stack([query, [0.0]]))[0][annuli["pivot"]]
                limit = np.inf
                if len(found) == k:
                    limit = max(0.0, (query**2).sum() + longest - 2 * found[-1][1]) ** 0.5
                least = np.maximum(0, np.maximum(annuli["low"] - far, far - annuli["high"]))
                order = np.argsort(least, kind="stable")
                # Rounding must not shut out an annulus that just touches the limit.
                order = order[:np.searchsorted(least[order], limit + 1e-6 * (1 + longest**0.5), "right")]
                taken = annuli.iloc[order]
                again = taken.loc[taken.index.repeat(taken["pieces"])]
                yield pd.DataFrame({
                    "pivot": again["pivot"], "ring": again["ring"], "piece": again.groupby(level=0).cumcount(),
                    "batch": own // every % batches_of_queries, "query_id": own, "query": [vector] * len(again)})

    def matched(key: tuple, candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            scores = matrix(queries["query"], width) @ matrix(candidates["vector"], width).T
            ids = candidates["vec_id"].to_numpy()
            found = [(own, *match) for own, row in zip(queries["query_id"], scores) for match in best(row, ids, own, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["pivot", "ring", "piece", "batch"]
    pieces = index.sparkSession.createDataFrame(annuli[["pivot", "ring", "pieces"]], "pivot int, ring int, pieces int")
    dealt = (index.join(F.broadcast(pieces), ["pivot", "ring"])
             .withColumn("piece", F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int"))
             .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches_of_queries - 1)))))
    queries = rows.where(F.col("vec_id") % every == 0).mapInPandas(
        reached, "pivot int, ring int, piece int, batch int, query_id long, query binary")
    found = dealt.select(*key, "vec_id", "vector").groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        matched, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), every=50)
