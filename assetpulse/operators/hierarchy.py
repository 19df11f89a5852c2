"""Asset hierarchy: the registry's parent -> child graph, kept as DataFrames.

Each asset names at most one parent, so the graph is a forest, except where
registry defects close a cycle. Every question is answered for all assets in
one job (or for a chosen set of ids); nothing is collected to the driver.

Reachability uses pointer doubling. ``anc`` holds (node, ancestor) pairs at
distances 1..2^k and ``jump`` holds each node's ancestor at distance exactly
2^k; one round joins them to reach distances up to 2^(k+1) and squares the
jump. A chain of depth ``d`` therefore needs about log2(d) rounds instead of
``d`` frontier steps. Because each node has one parent, the walk up from a
node is deterministic, so a round that adds no pair proves the closure is
complete even on a cycle. Each round is stored below the shared checkpoint
folder so lineage stays short and a lost executor recomputes one round only.

Totals over everything below an asset need no pairs: partial sums double in
depth the same way, with one row per asset.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetpulse.functions import rules as R
from assetpulse.session import new_work_dir

MAX_ROUNDS = 64


def graph_vertices(assets: DataFrame) -> DataFrame:
    """Node table: every registered asset with its attributes and location."""
    return assets.select(
        "asset_id", F.col("asset_name").alias("name"), F.col("asset_type").alias("type"),
        "manufacturer", "site_id", "building_id", "parent_asset_id")


def graph_edges(assets: DataFrame) -> DataFrame:
    """(parent_asset_id, asset_id) where the parent is registered; self-parents included."""
    ids = assets.select(F.col("asset_id").alias("_pid"))
    kids = assets.select("parent_asset_id", "asset_id").where(
        F.col("parent_asset_id").isNotNull())
    return kids.join(ids, kids["parent_asset_id"] == ids["_pid"], "left_semi")


def assets_under_site(assets: DataFrame, site_id: str | None) -> DataFrame:
    """Assets whose registry site equals ``site_id``; ``None`` selects site-less assets."""
    return assets.where(F.col("site_id").eqNullSafe(F.lit(site_id).cast("string"))).select(
        "asset_id", "asset_name", "asset_type")


def _requested(ids: list[str] | None, spark) -> DataFrame | None:
    if ids is None:
        return None
    return spark.createDataFrame([(i,) for i in ids], "asset_id string").distinct()


def parent_and_children(assets: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Per asset: its parent along a registered edge and its sorted direct children.

    Asked for specific ids, an unregistered id gets no parent and no children.
    """
    edges = graph_edges(assets)
    kids = edges.groupBy(F.col("parent_asset_id").alias("_p")).agg(
        F.sort_array(F.collect_list("asset_id")).alias("children"))
    nodes = assets.select("asset_id")
    req = _requested(ids, assets.sparkSession)
    if req is not None:
        nodes = req
    up = edges.select(F.col("asset_id").alias("_c"), "parent_asset_id")
    out = nodes.join(up, nodes["asset_id"] == up["_c"], "left").join(
        kids, nodes["asset_id"] == kids["_p"], "left")
    return out.select(
        "asset_id", "parent_asset_id",
        F.coalesce(F.col("children"), F.array().cast("array<string>")).alias("children"))


def _keeper(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that stores a frame in a fresh shared folder and reads it back.

    A stored table has a known size. Checkpoints carry the estimate of their
    plan along, which a repeated self-join squares in every round.
    """
    folder, numbers = new_work_dir(spark, "hierarchy"), itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return keep


def _first_jump(assets: DataFrame) -> DataFrame:
    return graph_edges(assets).select(F.col("asset_id").alias("node"), F.col("parent_asset_id").alias("up"))


def _twice(jump: DataFrame) -> DataFrame:
    """Every node's ancestor at twice the distance, where it has one."""
    return jump.alias("j").join(jump.alias("k"), F.col("j.up") == F.col("k.node")).select("j.node", "k.up")


def ancestor_pairs(assets: DataFrame) -> DataFrame:
    """(node, ancestor, levels) for every ancestor reachable upward, self included on a cycle.

    ``levels`` is the fewest edges between the two.
    """
    keep = _keeper(assets.sparkSession)
    jump = keep(_first_jump(assets))
    anc = jump.select("node", F.col("up").alias("ancestor"), F.lit(1).alias("levels"))
    size = anc.count()
    for n in range(MAX_ROUNDS):
        reached = jump.alias("j").join(anc.alias("a"), F.col("j.up") == F.col("a.node")).select(
            "j.node", "a.ancestor", (F.col("a.levels") + F.lit(2 ** n)).cast("int").alias("levels"))
        grown = keep(anc.unionByName(reached).groupBy("node", "ancestor").agg(
            F.min("levels").alias("levels")))
        new_size = grown.count()
        if new_size == size:
            return grown
        jump, anc, size = keep(_twice(jump)), grown, new_size
    raise RuntimeError(f"hierarchy closure did not settle within {MAX_ROUNDS} doubling rounds")


def subtree_totals(assets: DataFrame, own: DataFrame) -> DataFrame:
    """(asset_id, total, cycle_size): ``own.own`` summed over each asset and all below it.

    ``own`` has one row per asset. Each round adds to every asset the partial
    sums of the assets 2^k levels below, so there is one row per asset and
    round, however deep the hierarchy. Once the assets that a jump reaches no
    longer get fewer, exactly those on cycles are left. Everything below one
    member of a cycle is below all of them, so they share one total.
    ``cycle_size`` is null for assets that are on no cycle.
    """
    keep = _keeper(assets.sparkSession)
    first = jump = keep(_first_jump(assets))
    own = keep(own.select("asset_id", "own"))
    totals = own.withColumnRenamed("own", "total")
    reached = jump.select("up").distinct().count()
    for _ in range(MAX_ROUNDS):
        lifted = jump.join(totals, jump["node"] == totals["asset_id"]).select(
            F.col("up").alias("asset_id"), "total")
        totals = keep(totals.unionByName(lifted).groupBy("asset_id").agg(F.sum("total").alias("total")))
        jump = keep(_twice(jump))
        before, reached = reached, jump.select("up").distinct().count()
        if reached == before:
            break
    else:
        raise RuntimeError(f"subtree totals did not settle within {MAX_ROUNDS} doubling rounds")
    if not reached:
        return totals.withColumn("cycle_size", F.lit(None).cast("bigint"))

    # Name each cycle after its lowest id, again by jumps of doubling length.
    members = jump.select(F.col("up").alias("node")).distinct()
    ring = keep(first.join(members, "node", "left_semi").select("node", "up", F.col("up").alias("cycle")))
    for _ in range(MAX_ROUNDS):
        longer = keep(ring.alias("r").join(ring.alias("s"), F.col("r.up") == F.col("s.node")).select(
            "r.node", "s.up", F.least("r.cycle", "s.cycle").alias("cycle"),
            (F.col("s.cycle") < F.col("r.cycle")).alias("changed")))
        ring = longer.drop("changed")
        if longer.where("changed").isEmpty():
            break
    names = ring.select(F.col("node").alias("up"), "cycle")
    shared = (jump.join(names, "up").join(own, F.col("node") == own["asset_id"])
              .groupBy("cycle").agg(F.sum("own").alias("total")))
    sizes = ring.groupBy("cycle").agg(F.count(F.lit(1)).alias("cycle_size"))
    on_cycle = ring.select(F.col("node").alias("asset_id"), "cycle").join(shared, "cycle").join(
        sizes, "cycle").select("asset_id", "total", "cycle_size")
    return (totals.join(on_cycle, "asset_id", "left_anti").withColumn("cycle_size", F.lit(None).cast("bigint"))
            .unionByName(on_cycle))


def downstream_pairs(assets: DataFrame) -> DataFrame:
    """(asset_id, descendant_id), the asset itself excluded even on a cycle."""
    pairs = ancestor_pairs(assets)
    return pairs.where(F.col("node") != F.col("ancestor")).select(
        F.col("ancestor").alias("asset_id"), F.col("node").alias("descendant_id"))


def downstream_impact(assets: DataFrame, ids: list[str] | None = None,
                      pairs: DataFrame | None = None) -> DataFrame:
    """Every asset downstream of each asset, with the descendant's name and type."""
    pairs = downstream_pairs(assets) if pairs is None else pairs
    req = _requested(ids, assets.sparkSession)
    if req is not None:
        pairs = pairs.join(req, "asset_id", "left_semi")
    names = assets.select(F.col("asset_id").alias("_d"), F.col("asset_name").alias(
        "descendant_name"), F.col("asset_type").alias("descendant_type"))
    return pairs.join(names, pairs["descendant_id"] == names["_d"], "inner").select(
        "asset_id", "descendant_id", "descendant_name", "descendant_type")


def _subtree_sizes(assets: DataFrame) -> DataFrame:
    return subtree_totals(assets, assets.select("asset_id", F.lit(1).cast("bigint").alias("own")))


def hierarchy_cycles(assets: DataFrame) -> DataFrame:
    """Assets that are their own ancestor, with the number of assets on their cycle."""
    return _subtree_sizes(assets).where(F.col("cycle_size").isNotNull()).select("asset_id", "cycle_size")


def orphan_assets(assets: DataFrame) -> DataFrame:
    """Assets missing a site or a building; the parent plays no part."""
    return assets.where(F.col("site_id").isNull() | F.col("building_id").isNull()).select(
        "asset_id", "asset_name", "asset_type")


def _linked(assets: DataFrame) -> DataFrame:
    edges = graph_edges(assets)
    return edges.select(F.col("parent_asset_id").alias("_id")).union(
        edges.select(F.col("asset_id").alias("_id"))).distinct()


def disconnected_assets(assets: DataFrame) -> DataFrame:
    """Located assets that are neither parent nor child on any edge."""
    located = assets.where(F.col("site_id").isNotNull() & F.col("building_id").isNotNull())
    linked = _linked(assets)
    return located.join(linked, located["asset_id"] == linked["_id"], "left_anti").select(
        "asset_id", "asset_name", "asset_type")


def graph_summary(assets: DataFrame) -> DataFrame:
    """One row: number of assets and of parent -> child edges."""
    nodes = assets.agg(F.count(F.lit(1)).alias("node_count"))
    edges = graph_edges(assets).agg(F.count(F.lit(1)).alias("edge_count"))
    return nodes.crossJoin(edges)


def asset_details(assets: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Descriptive attributes of the requested assets, or of all when ``ids`` is None."""
    out = assets
    req = _requested(ids, assets.sparkSession)
    if req is not None:
        out = out.join(req, "asset_id", "left_semi")
    return out.select("asset_id", "asset_name", "asset_type", "manufacturer", "site_id",
                      "building_id")


def inactive_assets(assets: DataFrame, silent: DataFrame) -> DataFrame:
    """Assets without any hierarchy edge or without recent telemetry, each flagged."""
    linked = _linked(assets).select(F.col("_id"), F.lit(True).alias("_linked"))
    quiet = silent.select(F.col("asset_id").alias("_sid"), F.lit(True).alias("_silent"))
    flags = assets.join(linked, assets["asset_id"] == linked["_id"], "left").join(
        quiet, assets["asset_id"] == quiet["_sid"], "left").select(
        "asset_id", "asset_name", "asset_type",
        F.col("_linked").isNull().alias("no_connections"),
        F.col("_silent").isNotNull().alias("no_recent_telemetry"))
    return flags.where(F.col("no_connections") | F.col("no_recent_telemetry"))


def fault_downstream_impact(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Per asset that raised Fault events: the faults and how many assets lie downstream."""
    faults = events.where(F.col("event_type") == "Fault").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("fault_count"))
    return faults.join(_subtree_sizes(assets), "asset_id", "left").select(
        "asset_id", "fault_count",
        F.coalesce(F.col("total") - 1, F.lit(0)).cast("bigint").alias("impacted_assets"))


def subtree_energy(energy: DataFrame, assets: DataFrame, hours: float = 0.25) -> DataFrame:
    """Each asset's own energy and that of itself plus every descendant (each once)."""
    power = energy.groupBy("asset_id").agg(F.sum(R.exact(F.col("power_consumption"))).alias("_p"))
    # Stored once: the totals and the result both need it.
    own = _keeper(assets.sparkSession)(assets.select("asset_id").join(power, "asset_id", "left").select(
        "asset_id", F.coalesce("_p", F.lit(0).cast(R.EXACT_TYPE)).alias("own")))
    kwh = lambda c: R.energy_kwh(F.col(c), hours).cast("double")
    return own.join(subtree_totals(assets, own), "asset_id").select(
        "asset_id", kwh("own").alias("own_energy_kwh"), kwh("total").alias("subtree_energy_kwh"))
