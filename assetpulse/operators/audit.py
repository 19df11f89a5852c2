"""Data-quality audit of the raw feeds.

Every check reads the bronze rows, repeats included, and checks are
independent, so one row can count under several. The row-level listings
(``duplicate_telemetry_rows`` and friends) say *which* rows fail; the
``quality_audit`` figures count them in one aggregate per feed instead of
re-scanning the feed once per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetpulse.functions import rules as R
from assetpulse.operators.cleaning import compare_digest, event_compare_key, telemetry_compare_key
from assetpulse.sources.feeds import ASSET_PAYLOAD, EVENT_PAYLOAD, TELEMETRY_PAYLOAD

SAMPLE_SIZE = 5


def feed_row_counts(assets_b: DataFrame, telemetry_b: DataFrame, events_b: DataFrame) -> DataFrame:
    """Landed rows per feed, every repeated and invalid row included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_records")).select(
            F.lit(name).alias("feed"), "total_records")
        for name, df in (("assets", assets_b), ("telemetry", telemetry_b), ("events", events_b))
    ]
    return reduce(DataFrame.unionByName, parts)


def _null_counts(df: DataFrame, feed: str, payload: tuple[str, ...]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in payload])
    return counts.select(
        F.lit(feed).alias("feed"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
            for c in payload
        ])).alias("_c"),
    ).select("feed", "_c.column_name", "_c.null_count")


def null_profile(assets_b: DataFrame, telemetry_b: DataFrame, events_b: DataFrame) -> DataFrame:
    """Nulls per payload column of each feed, zero counts included."""
    return reduce(DataFrame.unionByName, [
        _null_counts(assets_b, "assets", ASSET_PAYLOAD),
        _null_counts(telemetry_b, "telemetry", TELEMETRY_PAYLOAD),
        _null_counts(events_b, "events", EVENT_PAYLOAD),
    ])


def _repeats(df: DataFrame, key: Column) -> DataFrame:
    """Rows whose key also occurs on a lower ``ingest_seq``, with that lowest seq.

    Groups are aggregated map-side first, and only keys that occur more than
    once are joined back, so the join's build side is the (usually small) set
    of repeated keys.
    """
    keyed = df.withColumn("_k", compare_digest(key))
    repeated = (
        keyed.groupBy("_k")
        .agg(F.min("ingest_seq").alias("first_seq"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col("_k").alias("_rk"), "first_seq")
    )
    joined = keyed.join(repeated, keyed["_k"] == repeated["_rk"], "inner")
    return joined.where(F.col("ingest_seq") > F.col("first_seq")).drop("_k", "_rk")


def duplicate_asset_rows(assets_b: DataFrame) -> DataFrame:
    """Registry lines repeating an asset id landed earlier, whatever else they say."""
    return _repeats(assets_b, F.struct(F.col("asset_id"))).select(
        "ingest_seq", "asset_id", "first_seq")


def duplicate_telemetry_rows(telemetry_b: DataFrame) -> DataFrame:
    """Readings equal to an earlier reading in every payload column."""
    return _repeats(telemetry_b, telemetry_compare_key(telemetry_b)).select(
        "ingest_seq", "first_seq")


def duplicate_event_rows(events_b: DataFrame) -> DataFrame:
    """Events equal to an earlier event in every payload column, as exact text."""
    return _repeats(events_b, event_compare_key()).select("ingest_seq", "event_id", "first_seq")


def _known_flag(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Adds ``_known``: the stripped id is registered (null id: false)."""
    r = ids.select(F.col("asset_id").alias("_rid"), F.lit(True).alias("_hit"))
    out = df.withColumn("_sid", R.strip_ws("asset_id"))
    out = out.join(r, out["_sid"] == r["_rid"], "left")
    return out.withColumn("_known", F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_sid", "_rid", "_hit")


def unknown_asset_rows(telemetry_b: DataFrame, events_b: DataFrame, ids: DataFrame) -> DataFrame:
    """Readings and events whose trimmed asset id is null or unregistered."""
    return _unknown(telemetry_b, "telemetry", ids).unionByName(_unknown(events_b, "events", ids))


def _unknown(df: DataFrame, feed: str, ids: DataFrame) -> DataFrame:
    sid = df.select("ingest_seq", "asset_id", R.strip_ws("asset_id").alias("_sid"))
    r = ids.select(F.col("asset_id").alias("_rid"))
    unknown = sid.join(r, sid["_sid"] == r["_rid"], "left_anti")
    return unknown.select(F.lit(feed).alias("feed"), "ingest_seq", "asset_id")


def unknown_asset_ids(telemetry_b: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct unregistered telemetry ids as landed, with their first ``ingest_seq``."""
    return _unknown(telemetry_b, "telemetry", ids).groupBy("asset_id").agg(
        F.min("ingest_seq").alias("first_seq"))


def invalid_timestamp_rows(telemetry_b: DataFrame, events_b: DataFrame) -> DataFrame:
    """Readings and events whose time is null or not an exact valid instant."""
    parts = [
        df.where(~R.is_valid_time("timestamp")).select(
            F.lit(feed).alias("feed"), "ingest_seq", "timestamp")
        for feed, df in (("telemetry", telemetry_b), ("events", events_b))
    ]
    return reduce(DataFrame.unionByName, parts)


def temperature_outliers(telemetry_b: DataFrame,
                         bounds: tuple[float, float] = R.TEMPERATURE_RANGE) -> DataFrame:
    """Readings whose temperature is a number strictly outside the range."""
    v = R.number_value("temperature")
    return telemetry_b.where(R.out_of_range(v, bounds)).select(
        "ingest_seq", "timestamp", "asset_id", v.alias("temperature"))


def power_outliers(telemetry_b: DataFrame,
                   bounds: tuple[float, float] = R.POWER_RANGE) -> DataFrame:
    """Readings whose power draw is a number strictly outside the range."""
    v = R.number_value("power_consumption")
    return telemetry_b.where(R.out_of_range(v, bounds)).select(
        "ingest_seq", "timestamp", "asset_id", v.alias("power_consumption"))


def _with_newest(telemetry_b: DataFrame) -> DataFrame:
    """Adds ``_ts`` (parsed time) and ``_m`` (newest valid time of the whole feed)."""
    parsed = telemetry_b.withColumn("_ts", R.parse_time("timestamp"))
    newest = parsed.agg(F.max("_ts").alias("_m"))
    # A one-row aggregate: broadcasting it is bounded by construction.
    return parsed.crossJoin(F.broadcast(newest))


def _late(hours: int) -> Column:
    return F.coalesce(F.col("_ts") < F.col("_m") - F.make_dt_interval(F.lit(0), F.lit(hours)),
                      F.lit(False))


def late_telemetry_rows(telemetry_b: DataFrame, hours: int = R.LATE_AFTER_HOURS) -> DataFrame:
    """Readings dated strictly more than ``hours`` before the newest valid reading."""
    return _with_newest(telemetry_b).where(_late(hours)).select(
        "ingest_seq", "timestamp", "asset_id")


def outlier_samples(telemetry_b: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` temperature outliers, power outliers and late readings.

    Each set takes its ``n`` lowest ``ingest_seq`` with a top-k (per-task
    top ``n``, then a merge of those), never a sort of the whole set.
    """
    sets = [
        temperature_outliers(telemetry_b).select(
            F.lit("temperature").alias("sample_set"), "ingest_seq", "timestamp", "asset_id",
            F.col("temperature").alias("value")),
        power_outliers(telemetry_b).select(
            F.lit("power").alias("sample_set"), "ingest_seq", "timestamp", "asset_id",
            F.col("power_consumption").alias("value")),
        late_telemetry_rows(telemetry_b).select(
            F.lit("late").alias("sample_set"), "ingest_seq", "timestamp", "asset_id",
            F.lit(None).cast("double").alias("value")),
    ]
    firsts = reduce(DataFrame.unionByName, [s.orderBy("ingest_seq").limit(n) for s in sets])
    # At most 3 * n rows remain, so ranking them in one window is bounded.
    rank = F.row_number().over(Window.partitionBy("sample_set").orderBy("ingest_seq"))
    return firsts.select("sample_set", rank.cast("int").alias("rank"), "ingest_seq",
                         "timestamp", "asset_id", "value")


def _long(feed: str, row: DataFrame, metrics: list[str]) -> DataFrame:
    return row.select(
        F.lit(feed).alias("feed"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("bigint").alias("value"))
            for m in metrics
        ])).alias("_m"),
    ).select("feed", "_m.metric", "_m.value")


def _duplicate_count(df: DataFrame, key: Column) -> DataFrame:
    """Rows beyond the first per key: rows minus distinct keys, in one aggregate."""
    return df.groupBy(compare_digest(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicates"))


def telemetry_flags(telemetry_b: DataFrame, ids: DataFrame) -> DataFrame:
    """One narrow row per landed reading with everything the audit asks of it.

    Parsing is the costly part of the audit; this frame parses each reading
    once, so it can be stored and every figure, sample and id list read from
    it instead of from the raw feed.
    """
    parsed = R.computed_once(telemetry_b, [
        R.parse_time("timestamp").alias("parsed_time"),
        R.number_value("temperature").alias("temperature_value"),
        R.number_value("power_consumption").alias("power_value"),
    ])
    return _known_flag(parsed, ids).select(
        "ingest_seq", "timestamp", "asset_id", "parsed_time", "temperature_value",
        "power_value", (~F.col("_known")).alias("unknown_asset"),
        *[F.col(c).isNull().alias(f"null__{c}") for c in TELEMETRY_PAYLOAD])


def _late_flag(flags: DataFrame, hours: int) -> DataFrame:
    newest = flags.agg(F.max("parsed_time").alias("_m"))
    # A one-row aggregate: broadcasting it is bounded by construction.
    late = F.coalesce(F.col("parsed_time") < F.col("_m") - F.make_dt_interval(
        F.lit(0), F.lit(hours)), F.lit(False))
    return flags.crossJoin(F.broadcast(newest)).withColumn("late", late).drop("_m")


def telemetry_figures(flags: DataFrame, telemetry_b: DataFrame,
                      hours: int = R.LATE_AFTER_HOURS,
                      groups: DataFrame | None = None) -> DataFrame:
    """Telemetry audit figures from the flags, plus the duplicate count.

    The duplicate count comes from stored ``groups`` of equal readings when
    given (rows beyond the first of each group), else from the feed.
    """
    if groups is not None:
        dups = groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicates"))
    else:
        dups = _duplicate_count(telemetry_b, telemetry_compare_key(telemetry_b))
    row = _late_flag(flags, hours).agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.col(f"null__{c}")).alias(f"missing:{c}") for c in TELEMETRY_PAYLOAD],
        F.count_if(F.col("unknown_asset")).alias("invalid_asset_ids_count"),
        F.count_if(F.col("parsed_time").isNull()).alias("invalid_timestamps_count"),
        F.count_if(R.out_of_range(F.col("temperature_value"), R.TEMPERATURE_RANGE)).alias(
            "temp_outliers_count"),
        F.count_if(R.out_of_range(F.col("power_value"), R.POWER_RANGE)).alias(
            "power_outliers_count"),
        F.count_if(F.col("late")).alias("late_arriving_count"),
    ).crossJoin(dups)
    metrics = (["total_records", "duplicates"] + [f"missing:{c}" for c in TELEMETRY_PAYLOAD]
               + ["invalid_asset_ids_count", "invalid_timestamps_count", "temp_outliers_count",
                  "power_outliers_count", "late_arriving_count"])
    return _long("telemetry", row, metrics)


def flagged_samples(flags: DataFrame, n: int = SAMPLE_SIZE,
                    hours: int = R.LATE_AFTER_HOURS) -> DataFrame:
    """``outlier_samples`` taken from stored flags instead of the raw feed."""
    f = _late_flag(flags, hours)
    sets = [
        f.where(R.out_of_range(F.col("temperature_value"), R.TEMPERATURE_RANGE)).select(
            F.lit("temperature").alias("sample_set"), "ingest_seq", "timestamp", "asset_id",
            F.col("temperature_value").alias("value")),
        f.where(R.out_of_range(F.col("power_value"), R.POWER_RANGE)).select(
            F.lit("power").alias("sample_set"), "ingest_seq", "timestamp", "asset_id",
            F.col("power_value").alias("value")),
        f.where("late").select(
            F.lit("late").alias("sample_set"), "ingest_seq", "timestamp", "asset_id",
            F.lit(None).cast("double").alias("value")),
    ]
    firsts = reduce(DataFrame.unionByName, [s.orderBy("ingest_seq").limit(n) for s in sets])
    rank = F.row_number().over(Window.partitionBy("sample_set").orderBy("ingest_seq"))
    return firsts.select("sample_set", rank.cast("int").alias("rank"), "ingest_seq",
                         "timestamp", "asset_id", "value")


def flagged_unknown_ids(flags: DataFrame) -> DataFrame:
    """``unknown_asset_ids`` taken from stored flags."""
    return flags.where("unknown_asset").groupBy("asset_id").agg(
        F.min("ingest_seq").alias("first_seq"))


def quality_audit(assets_b: DataFrame, telemetry_b: DataFrame, events_b: DataFrame,
                  ids: DataFrame, hours: int = R.LATE_AFTER_HOURS,
                  flags: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """All audit figures as (feed, metric, value), zero counts included.

    Per feed, one aggregate computes the volume, null, id, time and range
    checks together; duplicates come from one grouped count. Pass stored
    ``flags`` (see :func:`telemetry_flags`) and ``groups`` (see
    ``cleaning.reading_groups``) to avoid parsing the readings again.
    """
    def miss(cols: tuple[str, ...]) -> list[Column]:
        return [F.count_if(F.col(c).isNull()).alias(f"missing:{c}") for c in cols]

    a = assets_b.agg(F.count(F.lit(1)).alias("total_records"), *miss(ASSET_PAYLOAD))
    a = a.crossJoin(_duplicate_count(assets_b, F.struct("asset_id")))
    a_metrics = ["total_records", "duplicates"] + [f"missing:{c}" for c in ASSET_PAYLOAD]

    flags = telemetry_flags(telemetry_b, ids) if flags is None else flags
    t = telemetry_figures(flags, telemetry_b, hours, groups)

    e = _known_flag(events_b, ids).agg(
        F.count(F.lit(1)).alias("total_records"), *miss(EVENT_PAYLOAD),
        F.count_if(~F.col("_known")).alias("invalid_asset_ids_count"),
        F.count_if(~R.is_valid_time("timestamp")).alias("invalid_timestamps_count"),
    ).crossJoin(_duplicate_count(events_b, event_compare_key()))
    e_metrics = (["total_records", "duplicates"] + [f"missing:{c}" for c in EVENT_PAYLOAD]
                 + ["invalid_asset_ids_count", "invalid_timestamps_count"])

    return reduce(DataFrame.unionByName, [
        _long("assets", a, a_metrics), t, _long("events", e, e_metrics),
    ])


HEADLINE = (
    ("assets_total", "assets", "total_records"),
    ("assets_duplicates", "assets", "duplicates"),
    ("telemetry_total", "telemetry", "total_records"),
    ("telemetry_duplicates", "telemetry", "duplicates"),
    ("events_total", "events", "total_records"),
    ("events_duplicates", "events", "duplicates"),
    ("telemetry_unknown_assets", "telemetry", "invalid_asset_ids_count"),
    ("telemetry_invalid_times", "telemetry", "invalid_timestamps_count"),
    ("telemetry_late", "telemetry", "late_arriving_count"),
)


def dq_headline(audit: DataFrame) -> DataFrame:
    """The ten dashboard figures; outliers add temperature and power counts."""
    def pick(feed: str, metric: str) -> Column:
        return F.max(F.when((F.col("feed") == feed) & (F.col("metric") == metric), F.col("value")))

    cols = [F.coalesce(pick(f, m), F.lit(0)).cast("bigint").alias(name) for name, f, m in HEADLINE]
    cols.append((F.coalesce(pick("telemetry", "temp_outliers_count"), F.lit(0))
                 + F.coalesce(pick("telemetry", "power_outliers_count"), F.lit(0))
                 ).cast("bigint").alias("telemetry_outliers"))
    return audit.agg(*cols)
