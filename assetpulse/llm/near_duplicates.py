"""Near duplicates by an LSH forest over MinHash signatures.

Documents are sorted by their signatures in several orders, each starting with
other components. Similar documents then stand close together in some order,
and the length of the prefix they share says how similar they may be. Only
neighbours with a common prefix are compared. The first pass compares each
document with the next one only, which has the longest common prefix, and so
joins most groups of copies by few pairs. Documents of regions that more than
two share, and that are still in several groups, are then sorted again together
with their shingles. Each is compared in place with many neighbours of other
groups, so only links leave a task, never pairs. More orders with longer
prefixes follow until a round of these joins no more groups.

Candidates are confirmed on the whole shingle sets. Documents with equal sets
are represented by one of them from the start.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetpulse.llm.common import packed, stored
from assetpulse.llm.components import Groups, components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Sorted orders, and the components of a prefix that candidates must share.
ORDERS, DEPTH = 20, 4
COMPONENTS = ORDERS * DEPTH
#: Neighbours on each side that a document of a crowded region is compared with in each order.
REACH = 32
#: Orders of one more round for crowded regions, and the components that sort them.
MORE_ORDERS, MORE_DEPTH = 8, 16
#: Sorted rows of crowded regions that make up a partition, while there are fewer than usual.
CROWD_ROWS = 20_000
#: Shingles of earlier texts, 8 MB, that a task keeps at hand while it compares pairs.
KEPT_SHINGLES = 1_000_000
#: Bits for each pair in the filter that says whose texts to move; about one text in eight too many passes.
BITS_PER_PAIR = 16
Judge = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]
_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 2**63, COMPONENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over their whole range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = WORDS.findall((text or "").translate(LOWER) if text and not text.isascii() else (text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, object), categorize=False)
    length = min(length, len(codes))
    runs = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        runs = mixed(runs * np.uint64(0xD6E8FEB86659FD93) + codes[k:k + len(runs)] + np.uint64(1))
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """The least of all shingles under each of many scatterings."""
    out = np.full(COMPONENTS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 2_048):
        part = runs[start:start + 2_048]
        for k, factor in enumerate(FACTORS):
            out[k] = min(out[k], (part * factor).min())
    return out


def signed(docs: DataFrame, length: int) -> DataFrame:
    """Size, digest and signature of every document's shingle set."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = shingles(text, length)
                if len(runs):
                    with np.errstate(over="ignore"):
                        digest = int(mixed(runs).sum(dtype=np.uint64) ^ runs[0]) - 2**63
                        marks = mixed(signature(runs)) >> np.uint64(32)
                    rows.append((doc_id, len(runs), digest, marks.astype(np.uint32).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "marks"]).astype({"digest": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, digest long, marks binary")


def in_orders(classes: DataFrame, sequences: np.ndarray) -> DataFrame:
    """One row per document and order: the prefix's hash, then deeper components.

    Each of the ``sequences`` names the components of an order. Other columns
    than the signature are kept.
    """
    kept = [c for c in classes.columns if c != "marks"]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            marks = np.frombuffer(b"".join(batch["marks"]), np.uint32).reshape(len(batch), COMPONENTS).astype(np.uint64)
            for order, sequence in enumerate(sequences):
                turned = marks[:, sequence]
                prefix = np.full(len(batch), order, np.uint64)
                for k in range(DEPTH):
                    prefix = mixed(prefix * np.uint64(31) + turned[:, k] + np.uint64(1))
                deeper = (turned[:, DEPTH:] & np.uint64(0xFFFF)).astype(">u2")
                yield pd.DataFrame({"prefix": prefix.view(np.int64), "deeper": [row.tobytes() for row in deeper],
                                    **{c: batch[c] for c in kept}})

    types = ", ".join(f"{c} {classes.schema[c].dataType.simpleString()}" for c in kept)
    return classes.mapInPandas(expand, f"prefix long, deeper binary, {types}")


def in_places(rows: DataFrame, parts: int) -> DataFrame:
    """The rows sorted and stored; ``at`` numbers them, its high bits being the partition."""
    order = ("prefix", "deeper", "doc_id")
    return stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)).withColumn(
        "at", F.monotonically_increasing_id())


def usual_parts(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def neighbours(placed: DataFrame, reach: int, judge: Callable[[], Judge], columns: str) -> DataFrame:
    """What ``judge`` makes of rows at most ``reach`` apart that share a prefix.

    Each task calls ``judge`` once. What that returns is handed a batch with the
    places of the first and the second row of each pair, and gives the rows to return.

    The first rows of each partition, a handful, are also handed to those
    before it, so it makes no difference where the partitions end.
    """
    heads = placed.where(F.col("at") % 2**33 < reach).orderBy("at").toPandas()

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bool]]:
        last = None
        for batch in batches:
            if len(batch):
                last = batch["at"].iloc[-1]
                yield batch, True
        if last is not None and len(after := heads[heads["at"] > last].head(reach)):
            yield after, False

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, judged = None, judge()
        for batch, own in followed(batches):
            # The last rows of one batch are neighbours of the first of the next.
            fresh = 0 if kept is None else len(kept)
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            prefix = batch["prefix"].to_numpy()
            for step in range(1, min(reach, len(batch) - 1) + 1):
                first = np.flatnonzero(prefix[step:] == prefix[:-step])
                first = first[(first + step >= fresh) & (own | (first < fresh))]
                if len(first):
                    yield judged(batch, first, first + step)
            kept = batch.tail(reach)

    return placed.mapInPandas(scan, columns)


def depths() -> Judge:
    """Every pair, and how far its prefix goes."""
    def judged(batch: pd.DataFrame, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
        ids = batch["doc_id"].to_numpy()
        deeper = np.frombuffer(b"".join(batch["deeper"]), ">u2").reshape(len(batch), -1)
        shared = np.cumprod(deeper[first] == deeper[second], axis=1).sum(1)
        return pd.DataFrame({"a": np.minimum(ids[first], ids[second]), "b": np.maximum(ids[first], ids[second]),
                             "depth": shared + DEPTH})

    return judged


def links_between_groups(percent: int) -> Callable[[], Judge]:
    """Pairs of similar documents from different groups, as many as it takes to join these groups."""
    least = least_agreement(percent, COMPONENTS)

    def judge() -> Judge:
        joined = Groups()

        def judged(batch: pd.DataFrame, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
            groups, ids, homes, runs = (batch[c].to_numpy() for c in ("component", "doc_id", "home", "runs"))
            apart = groups[first] != groups[second]
            first, second = first[apart], second[apart]
            # The brief signatures are looked at before the shingles.
            brief = np.frombuffer(b"".join(batch["brief"]), np.uint8).reshape(len(batch), COMPONENTS)
            alike = (brief[first] == brief[second]).sum(1) >= least
            links = []
            for i, j in zip(first[alike], second[alike]):
                if joined.of(groups[i]) != joined.of(groups[j]) and similar(
                        np.frombuffer(runs[i], np.uint32), np.frombuffer(runs[j], np.uint32), percent):
                    joined.join(groups[i], groups[j])
                    links.append((ids[i], ids[j], homes[i], homes[j]))
            return pd.DataFrame(links, columns=["a", "b", "home_a", "home_b"])

        return judged

    return judge


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets, each sorted, share enough of all that they hold."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    both = np.concatenate((one, other))
    both.sort(kind="stable")  # merges the two
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def having_ids(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents that the pairs name, and a few others.

    The tasks get a table of bits, so texts that no pair needs are not moved
    and no list of ids passes through the driver.
    """
    size = 2 ** max(15, (BITS_PER_PAIR * pairs.count()).bit_length())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    # Spark counts the bits and parts of a bitmap from 1.
    parts = ids.groupBy(F.bitmap_bucket_number(place + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")).collect()
    table = np.zeros(size // 8, np.uint8)
    for part, bits in parts:
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def named(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return docs.where(F.col("doc_id").isNotNull()).where(named(place))


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The stored ``pairs``, with all their columns, whose whole shingle sets are similar enough."""
    kept = pairs.columns

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}
        held = 0

        def runs_of(doc_id: int, text: str) -> np.ndarray:
            nonlocal held
            if doc_id not in known:
                if held > KEPT_SHINGLES:
                    known.clear()
                    held = 0
                known[doc_id] = shingles(text, length)
                held += len(known[doc_id])
            return known[doc_id]

        for batch in batches:
            same = []
            for a, b, left, right in batch[["a", "b", "left", "right"]].itertuples(index=False):
                same.append(similar(runs_of(a, left), runs_of(b, right), percent))
            yield batch.loc[same, kept]

    wanted = having_ids(docs.select("doc_id", "text"), pairs)
    return (pairs.join(wanted.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .select(*kept, "left", "right").mapInPandas(compare, pairs.schema))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent`` in 100.

    ``docs`` needs doc_id and text. Returns doc_id, n_shingles, component_id
    (the smallest doc_id that links lead to) and kept (whether that is the
    document itself). Texts that are null, empty or without words have no
    shingles and stand alone. Two documents at the threshold share a prefix in
    at least one order with a probability above 0.9999. If at most 32 others
    share it, they are compared; in more crowded regions they have to come
    close in one of many more orders.
    """
    signs = stored(signed(docs, length))
    classes = stored(signs.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks")))
    shifts = (DEPTH * np.arange(ORDERS)[:, None] + np.arange(DEPTH + 8)) % COMPONENTS
    placed = in_places(in_orders(classes.select("doc_id", "marks"), shifts), usual_parts(docs.sparkSession))
    groups = packed(first_groups(neighbours(placed, 1, depths, "a long, b long, depth int"), docs, classes, length, percent))
    merged = merged_groups(crowd_of(classes, unsettled(placed, groups), docs, length), shifts, docs, length, percent)
    found = (classes.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("digest", "n_shingles", F.coalesce("component", "doc_id").alias("home"))
             .join(merged, "home", "left")
             .select("digest", "n_shingles", F.coalesce("component", "home").alias("component_id")))
    return signs.select("doc_id", "digest", "n_shingles").join(found, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def as_links(groups: DataFrame) -> DataFrame:
    """Links that hold each group together: from its smallest id to every member."""
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b"))


def first_groups(pairs: DataFrame, docs: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """The groups that links among the given pairs form, one row per member."""
    candidates = stored(pairs.groupBy("a", "b").agg(
        F.count("*").alias("orders"), F.max("depth").alias("depth")).where("a <> b"))
    # First each document's likeliest match: in a group of copies these already join most.
    likeliest = stored(candidates.groupBy("b").agg(F.max_by("a", F.struct("orders", "depth", "a")).alias("a")))
    groups = components(confirmed(likeliest, docs, length, percent))
    of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
    apart = (candidates.join(likeliest, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
             .where("coalesce(group_a, a) <> coalesce(group_b, b)"))
    rest = packed(confirmed(packed(similar_marks(apart, classes, percent)), docs, length, percent))
    return groups if rest.isEmpty() else components(rest.unionByName(as_links(groups)))


def unsettled(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents, with their groups as ``home``, of prefixes that not all documents were compared for.

    Where all documents with a prefix are in one group, there is nothing left to find.
    """
    members = (placed.select("prefix", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("prefix", "doc_id", F.coalesce("component", "doc_id").alias("home")))
    several = members.groupBy("prefix").agg(
        F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")).where("n > 2 and low < high")
    return members.join(several.select("prefix"), "prefix").select("doc_id", "home").distinct()


def merged_groups(crowd: DataFrame, shifts: np.ndarray, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``home`` and ``component`` of groups that turn out to belong together.

    The first round goes over the given orders, so small regions are compared in full.
    """
    spark, size = docs.sparkSession, crowd.count()
    links = spark.createDataFrame([], "a long, b long")
    merged = spark.createDataFrame([], "home long, component long")
    for turn in range(size):  # each turn but the last joins at least two groups
        sequences = more_sequences(turn) if turn else shifts
        rows = crowd.join(merged, "home", "left").withColumn("component", F.coalesce("component", "home"))
        placed = in_places(in_orders(rows, sequences), min(
            usual_parts(spark), 1 + size * len(sequences) // CROWD_ROWS))
        found = packed(neighbours(placed, REACH, links_between_groups(percent),
                                  "a long, b long, home_a long, home_b long"))
        new = packed(confirmed(found, docs, length, percent).select(F.col("home_a").alias("a"), F.col("home_b").alias("b")))
        if not new.isEmpty():
            links = links.unionByName(new)
            merged = components(links).withColumnRenamed("node", "home")
        elif turn:
            break
    return merged


def more_sequences(turn: int) -> np.ndarray:
    """Components in the order of chance, other ones in each turn."""
    draw = np.random.default_rng(turn)
    return np.array([draw.permutation(COMPONENTS)[:MORE_DEPTH] for _ in range(MORE_ORDERS)])


def crowd_of(classes: DataFrame, open_docs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Documents of crowded regions with their groups, signatures, a byte of each component, and brief shingles."""
    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(
                brief=[np.frombuffer(m, np.uint32).astype(np.uint8).tobytes() for m in batch["marks"]],
                runs=[np.unique(shingles(t, length).astype(np.uint32)).tobytes() for t in batch["text"]])

    open_docs = packed(open_docs)
    texts = having_ids(docs.select("doc_id", "text"), open_docs.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")))
    return packed(open_docs.join(classes.select("doc_id", "marks"), "doc_id").join(texts, "doc_id").select(
        "doc_id", "home", "marks", "text").mapInPandas(
        shorten, "doc_id long, home long, marks binary, brief binary, runs binary"))


def least_agreement(percent: int, components: int) -> float:
    """In how many components similar sets agree in all but one case of 100,000."""
    share = percent / 100
    return components * share - 4.3 * (components * share * (1 - share)) ** 0.5


def similar_marks(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree as often as those of similar sets do."""
    least = least_agreement(percent, COMPONENTS)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(len(batch), COMPONENTS)
                           for c in ("left", "right"))
            yield batch.loc[(left == right).sum(1) >= least, ["a", "b"]]

    side = lambda node, marks: classes.select(F.col("doc_id").alias(node), F.col("marks").alias(marks))
    return pairs.select("a", "b").join(side("a", "left"), "a").join(side("b", "right"), "b").mapInPandas(
        compare, "a long, b long")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), length=4)
