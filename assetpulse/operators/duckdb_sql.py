"""Independent SQL statements (DuckDB dialect) of what the jobs return.

Each constant is one self-contained statement over the raw landing tables,
registered as views under their own names. They restate the rules in plain
SQL, with window ranking where the Spark jobs use grouped aggregates, so a
comparison of the two catches mistakes in either. Exact figures use DECIMAL
arithmetic on the landed text, and rounding is half away from zero.
"""

from __future__ import annotations

from assetpulse.functions.rules import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _isnum(c: str) -> str:
    return (f"coalesce(regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\s*'),"
            " false)")


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _num(c: str) -> str:
    return f"CASE WHEN {_isnum(c)} THEN TRY_CAST({_trimmed(c)} AS DOUBLE) END"


def _dec(c: str) -> str:
    return f"CASE WHEN {_isnum(c)} THEN TRY_CAST({_trimmed(c)} AS DECIMAL(24,6)) END"


def _txt(c: str) -> str:
    return f"CASE WHEN NOT {_isnum(c)} THEN {c} END"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


_A = ("asset_id", "asset_name", "asset_type", "manufacturer", "installation_date", "site_id",
      "building_id", "parent_asset_id")
_T = ("timestamp", "site_id", "building_id", "asset_id", "sensor_id", "temperature", "humidity",
      "pressure", "vibration", "power_consumption", "operating_mode")
_E = ("event_id", "timestamp", "asset_id", "event_type", "severity", "message")
_M = ("temperature", "humidity", "pressure", "vibration", "power_consumption")

_TKEY = ", ".join(["timestamp", "site_id", "building_id", "asset_id", "sensor_id"]
                  + [f"{m}_n, {m}_t" for m in _M] + ["operating_mode"])
_EKEY = ", ".join(_E)

# Bronze, silver and star building blocks shared by the statements below.
PRELUDE = f"""
ab AS (SELECT ingest_seq, {", ".join(_nt(c) for c in _A)} FROM asset_registry),
tb AS (SELECT ingest_seq, {", ".join(_nt(c) for c in _T)}, ingested_at FROM telemetry_raw),
eb AS (SELECT ingest_seq, {", ".join(_nt(c) for c in _E)}, ingested_at FROM asset_events_raw),
reg AS (SELECT DISTINCT asset_id FROM ab WHERE asset_id IS NOT NULL),
sa AS (
  SELECT asset_id, asset_name, asset_type, manufacturer, installation_date,
         nullif(site_id, '') AS site_id, nullif(building_id, '') AS building_id,
         nullif(parent_asset_id, '') AS parent_asset_id
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY ingest_seq) AS rn FROM ab)
  WHERE rn = 1),
tv AS (
  SELECT *, {", ".join(f"{_num(m)} AS {m}_n, {_txt(m)} AS {m}_t, {_dec(m)} AS {m}_d" for m in _M)},
         {_ts("timestamp")} AS ts
  FROM tb),
tk AS (
  SELECT *, min(ingest_seq) OVER (PARTITION BY {_TKEY}) AS first_seq FROM tv),
st AS (
  SELECT ingest_seq, ts AS timestamp, site_id, building_id, asset_id, sensor_id,
         temperature_n AS temperature, humidity_n AS humidity, pressure_n AS pressure,
         vibration_n AS vibration, power_consumption_n AS power_consumption, operating_mode,
         power_consumption_d AS power_d, temperature_d AS temp_d
  FROM tk
  WHERE ingest_seq = first_seq AND asset_id IN (SELECT asset_id FROM reg) AND ts IS NOT NULL
    AND temperature_n BETWEEN -50 AND 100 AND power_consumption_n BETWEEN 0 AND 2000),
ek AS (
  SELECT *, {_ts("timestamp")} AS ts, min(ingest_seq) OVER (PARTITION BY {_EKEY}) AS first_seq
  FROM eb),
se AS (
  SELECT ingest_seq, event_id, ts AS timestamp, asset_id, event_type, severity, message
  FROM ek
  WHERE ingest_seq = first_seq AND asset_id IN (SELECT asset_id FROM reg) AND ts IS NOT NULL),
fe AS (
  SELECT row_number() OVER (ORDER BY ingest_seq) AS energy_id, timestamp, site_id, building_id,
         asset_id, power_consumption, power_d
  FROM st),
ds AS (SELECT DISTINCT site_id, replace(site_id, 'SITE_', 'Site ') AS site_name
       FROM sa WHERE site_id IS NOT NULL),
ad AS (
  SELECT CAST(timestamp AS DATE) AS date, asset_id, sum(power_d) * 0.25 AS e, sum(temp_d) AS ts_,
         count(temp_d) AS tn
  FROM st GROUP BY ALL),
ed AS (SELECT CAST(timestamp AS DATE) AS date, asset_id, count(*) AS n FROM se GROUP BY ALL),
adm AS (
  SELECT coalesce(ad.date, ed.date) AS date, coalesce(ad.asset_id, ed.asset_id) AS asset_id,
         coalesce(CAST(ad.e AS DOUBLE), 0.0) AS total_energy_kwh,
         coalesce(CAST(ad.ts_ AS DOUBLE) / ad.tn, 0.0) AS avg_temperature,
         CAST(coalesce(ed.n, 0) AS BIGINT) AS total_faults
  FROM ad FULL JOIN ed ON ad.date = ed.date AND ad.asset_id = ed.asset_id),
edges AS (
  SELECT parent_asset_id, asset_id FROM sa
  WHERE parent_asset_id IS NOT NULL AND parent_asset_id IN (SELECT asset_id FROM sa)),
sst AS (
  SELECT ingest_seq, ts AS timestamp, site_id, building_id, asset_id, sensor_id,
         temperature_n AS temperature, humidity_n AS humidity, pressure_n AS pressure,
         vibration_n AS vibration, power_consumption_n AS power_consumption, operating_mode,
         coalesce(ts < m - INTERVAL 24 HOUR, false) AS is_late,
         power_consumption_d AS power_d, temperature_d AS temp_d
  FROM (SELECT *,
          lag(ingested_at) OVER (PARTITION BY {_TKEY} ORDER BY ingested_at, ingest_seq) AS prev_at,
          max(ts) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
        FROM tv)
  WHERE (prev_at IS NULL OR prev_at < ingested_at - INTERVAL 1 HOUR)
    AND asset_id IN (SELECT asset_id FROM reg) AND ts IS NOT NULL
    AND temperature_n BETWEEN -50 AND 100 AND power_consumption_n BETWEEN 0 AND 2000),
sse AS (
  SELECT ingest_seq, event_id, ts AS timestamp, asset_id, event_type, severity, message
  FROM (SELECT *, {_ts("timestamp")} AS ts,
          lag(ingested_at) OVER (PARTITION BY {_EKEY} ORDER BY ingested_at, ingest_seq) AS prev_at
        FROM eb)
  WHERE (prev_at IS NULL OR prev_at < ingested_at - INTERVAL 1 HOUR)
    AND asset_id IN (SELECT asset_id FROM reg) AND ts IS NOT NULL),
walk AS (
  SELECT * FROM (
    WITH RECURSIVE w(start_id, cur, path) AS (
      SELECT parent_asset_id, asset_id, [parent_asset_id, asset_id] FROM edges
      UNION ALL
      SELECT w.start_id, e.asset_id, list_append(w.path, e.asset_id)
      FROM w JOIN edges e ON e.parent_asset_id = w.cur
      WHERE NOT list_contains(w.path, e.asset_id))
    SELECT DISTINCT start_id AS asset_id, cur AS descendant_id FROM w
    WHERE cur <> start_id))
"""


def _with(body: str) -> str:
    return f"WITH {PRELUDE.strip()},\n{body.strip()}" if body.lstrip().startswith("q AS") else (
        f"WITH {PRELUDE.strip()}\n{body.strip()}")


def _round_ratio(num: str, den: str) -> str:
    """round(num / den, 2) half away from zero for non-negative operands, in integers."""
    n = f"CAST(({num}) * 10000000000 AS HUGEINT)"
    d = f"CAST(({den}) * 10000000000 AS HUGEINT)"
    return f"CAST((2 * {n} * 100 + {d}) // (2 * {d}) AS DOUBLE) / 100"


def _text_cols(cols: tuple[str, ...]) -> str:
    return ", ".join(cols)


ORACLE_SQL: dict[str, str] = {
    "assets_bronze": _with("SELECT ingest_seq, " + _text_cols(_A) + " FROM ab"),
    "telemetry_bronze": _with("SELECT ingest_seq, " + _text_cols(_T) + ", ingested_at FROM tb"),
    "events_bronze": _with("SELECT ingest_seq, " + _text_cols(_E) + ", ingested_at FROM eb"),
    "feed_row_counts": _with("""
        SELECT 'assets' AS feed, count(*)::BIGINT AS total_records FROM ab
        UNION ALL SELECT 'telemetry', count(*) FROM tb
        UNION ALL SELECT 'events', count(*) FROM eb"""),
    "null_profile": _with(" UNION ALL ".join(
        [f"SELECT 'assets' AS feed, '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count FROM ab" for c in _A]
        + [f"SELECT 'telemetry', '{c}', count_if({c} IS NULL) FROM tb" for c in _T]
        + [f"SELECT 'events', '{c}', count_if({c} IS NULL) FROM eb" for c in _E])),
    "duplicate_asset_rows": _with("""
        SELECT ingest_seq, asset_id, first_seq FROM (
          SELECT ingest_seq, asset_id, min(ingest_seq) OVER (PARTITION BY asset_id) AS first_seq
          FROM ab) WHERE ingest_seq > first_seq"""),
    "duplicate_telemetry_rows": _with(
        "SELECT ingest_seq, first_seq FROM tk WHERE ingest_seq > first_seq"),
    "duplicate_event_rows": _with(
        "SELECT ingest_seq, event_id, first_seq FROM ek WHERE ingest_seq > first_seq"),
    "unknown_asset_rows": _with(f"""
        SELECT 'telemetry' AS feed, ingest_seq, asset_id FROM tb
        WHERE asset_id IS NULL OR {_trimmed('asset_id')} NOT IN (SELECT asset_id FROM reg)
        UNION ALL
        SELECT 'events', ingest_seq, asset_id FROM eb
        WHERE asset_id IS NULL OR {_trimmed('asset_id')} NOT IN (SELECT asset_id FROM reg)"""),
    "unknown_asset_ids": _with(f"""
        SELECT asset_id, min(ingest_seq) AS first_seq FROM tb
        WHERE asset_id IS NULL OR {_trimmed('asset_id')} NOT IN (SELECT asset_id FROM reg)
        GROUP BY asset_id"""),
    "invalid_timestamp_rows": _with(f"""
        SELECT 'telemetry' AS feed, ingest_seq, timestamp FROM tb WHERE {_ts('timestamp')} IS NULL
        UNION ALL
        SELECT 'events', ingest_seq, timestamp FROM eb WHERE {_ts('timestamp')} IS NULL"""),
    "temperature_outliers": _with("""
        SELECT ingest_seq, timestamp, asset_id, temperature_n AS temperature FROM tv
        WHERE temperature_n < -50 OR temperature_n > 100"""),
    "power_outliers": _with("""
        SELECT ingest_seq, timestamp, asset_id, power_consumption_n AS power_consumption FROM tv
        WHERE power_consumption_n < 0 OR power_consumption_n > 2000"""),
    "late_telemetry_rows": _with("""
        SELECT ingest_seq, timestamp, asset_id FROM tv
        WHERE ts < (SELECT max(ts) FROM tv) - INTERVAL 24 HOUR"""),
    "outlier_samples": _with("""
        SELECT sample_set, rank::INTEGER AS rank, ingest_seq, timestamp, asset_id, value FROM (
          SELECT *, row_number() OVER (PARTITION BY sample_set ORDER BY ingest_seq) AS rank FROM (
            SELECT 'temperature' AS sample_set, ingest_seq, timestamp, asset_id,
                   temperature_n AS value FROM tv WHERE temperature_n < -50 OR temperature_n > 100
            UNION ALL
            SELECT 'power', ingest_seq, timestamp, asset_id, power_consumption_n FROM tv
            WHERE power_consumption_n < 0 OR power_consumption_n > 2000
            UNION ALL
            SELECT 'late', ingest_seq, timestamp, asset_id, NULL FROM tv
            WHERE ts < (SELECT max(ts) FROM tv) - INTERVAL 24 HOUR))
        WHERE rank <= 5"""),
    "silver_assets": _with("SELECT * FROM sa"),
    "silver_telemetry": _with("""
        SELECT ingest_seq, timestamp, site_id, building_id, asset_id, sensor_id, temperature,
               humidity, pressure, vibration, power_consumption, operating_mode FROM st"""),
    "silver_events": _with("SELECT * FROM se"),
    "missing_reading_flags": _with("""
        SELECT ingest_seq, temperature_n IS NULL AS missing_temperature,
               humidity_n IS NULL AS missing_humidity, pressure_n IS NULL AS missing_pressure,
               vibration_n IS NULL AS missing_vibration,
               power_consumption_n IS NULL AS missing_power,
               operating_mode IS NULL AS missing_mode
        FROM tk WHERE ingest_seq = first_seq AND asset_id IN (SELECT asset_id FROM reg)
          AND ts IS NOT NULL"""),
    "quarantine_rows": _with("""
        SELECT feed, ingest_seq, reasons FROM (
          SELECT 'telemetry' AS feed, ingest_seq, list_filter([
              CASE WHEN asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM reg)
                   THEN 'unknown_asset' END,
              CASE WHEN ts IS NULL THEN 'invalid_timestamp' END,
              CASE WHEN temperature_n IS NULL THEN 'temperature_missing' END,
              CASE WHEN temperature_n < -50 OR temperature_n > 100
                   THEN 'temperature_out_of_range' END,
              CASE WHEN power_consumption_n IS NULL THEN 'power_missing' END,
              CASE WHEN power_consumption_n < 0 OR power_consumption_n > 2000
                   THEN 'power_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
          FROM tk WHERE ingest_seq = first_seq
          UNION ALL
          SELECT 'events', ingest_seq, list_filter([
              CASE WHEN asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM reg)
                   THEN 'unknown_asset' END,
              CASE WHEN ts IS NULL THEN 'invalid_timestamp' END], lambda x: x IS NOT NULL)
          FROM ek WHERE ingest_seq = first_seq)
        WHERE len(reasons) > 0"""),
    "dim_site": _with("SELECT * FROM ds"),
    "dim_building": _with("""
        SELECT DISTINCT building_id, replace(building_id, 'BLDG_', 'Building ') AS building_name,
               site_id FROM sa WHERE building_id IS NOT NULL AND site_id IS NOT NULL"""),
    "dim_asset": _with("SELECT * FROM sa"),
    "dim_time": _with("""
        SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS time_id, hour(t)::INTEGER AS hour,
               day(t)::INTEGER AS day, (isodow(t) - 1)::INTEGER AS day_of_week,
               week(t)::INTEGER AS week, month(t)::INTEGER AS month, year(t)::INTEGER AS year,
               CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END::INTEGER AS is_weekend
        FROM (SELECT timestamp AS t FROM st UNION SELECT timestamp FROM se)"""),
    "fact_telemetry": _with("""
        SELECT row_number() OVER (ORDER BY ingest_seq) AS telemetry_id, timestamp, site_id,
               building_id, asset_id, sensor_id, temperature, humidity, pressure, vibration,
               operating_mode FROM st"""),
    "fact_energy": _with("""
        SELECT energy_id, timestamp, site_id, building_id, asset_id, power_consumption FROM fe"""),
    "fact_event": _with("""
        SELECT event_id, timestamp, asset_id, event_type, severity, message FROM se"""),
    "hourly_energy": _with("""
        SELECT date_trunc('hour', timestamp) AS timestamp, site_id, building_id, asset_id,
               CAST(sum(power_d) AS DOUBLE) / count(*) AS avg_power,
               CAST(sum(power_d) * 0.25 AS DOUBLE) AS energy_kwh
        FROM st WHERE site_id IS NOT NULL AND building_id IS NOT NULL AND asset_id IS NOT NULL
        GROUP BY ALL"""),
    "daily_asset_utilization": _with("""
        SELECT CAST(timestamp AS DATE) AS date, site_id, building_id, asset_id,
               count(operating_mode) AS total_readings,
               count(*) FILTER (WHERE operating_mode = 'NORMAL') AS normal_readings,
               CASE WHEN count(operating_mode) > 0
                    THEN count(*) FILTER (WHERE operating_mode = 'NORMAL') / count(operating_mode) END
                 AS utilization_rate
        FROM st WHERE site_id IS NOT NULL AND building_id IS NOT NULL AND asset_id IS NOT NULL
        GROUP BY ALL"""),
    "daily_environment": _with("""
        SELECT CAST(timestamp AS DATE) AS date, site_id, building_id, asset_id,
               avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
               avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
        FROM st WHERE site_id IS NOT NULL AND building_id IS NOT NULL AND asset_id IS NOT NULL
        GROUP BY ALL"""),
    "daily_fault_stats": _with("""
        SELECT CAST(timestamp AS DATE) AS date, asset_id, count(*) AS total_events,
               count(*) FILTER (WHERE event_type = 'Alarm') AS num_alarms,
               count(*) FILTER (WHERE event_type = 'Warning') AS num_warnings,
               count(*) FILTER (WHERE event_type = 'Fault') AS num_faults,
               count(*) FILTER (WHERE severity = 'High') AS num_high_severity
        FROM se GROUP BY ALL"""),
    "events_with_assets": _with("""
        SELECT se.ingest_seq, se.event_id, se.timestamp, se.asset_id, se.event_type, se.severity,
               se.message, sa.asset_name, sa.asset_type, sa.manufacturer, sa.installation_date,
               sa.site_id, sa.building_id, sa.parent_asset_id
        FROM se LEFT JOIN sa ON se.asset_id = sa.asset_id"""),
    "site_daily_metrics": _with("""
        q AS (SELECT CAST(timestamp AS DATE) AS date, site_id, sum(power_d) * 0.25 AS e,
                     CAST(sum(temp_d) AS DOUBLE) / count(*) AS t
              FROM st WHERE site_id IS NOT NULL GROUP BY ALL),
        v AS (SELECT CAST(se.timestamp AS DATE) AS date, sa.site_id, count(*) AS n
              FROM se JOIN sa ON se.asset_id = sa.asset_id WHERE sa.site_id IS NOT NULL
              GROUP BY ALL)
        SELECT coalesce(q.date, v.date) AS date, coalesce(q.site_id, v.site_id) AS site_id,
               coalesce(CAST(q.e AS DOUBLE), 0.0) AS total_energy_kwh,
               coalesce(q.t, 0.0) AS avg_temperature, coalesce(v.n, 0)::BIGINT AS total_faults
        FROM q FULL JOIN v ON q.date = v.date AND q.site_id = v.site_id"""),
    "building_daily_metrics": _with("""
        q AS (SELECT CAST(timestamp AS DATE) AS date, building_id, sum(power_d) * 0.25 AS e,
                     CAST(sum(temp_d) AS DOUBLE) / count(*) AS t
              FROM st WHERE building_id IS NOT NULL GROUP BY ALL),
        v AS (SELECT CAST(se.timestamp AS DATE) AS date, sa.building_id, count(*) AS n
              FROM se JOIN sa ON se.asset_id = sa.asset_id WHERE sa.building_id IS NOT NULL
              GROUP BY ALL)
        SELECT coalesce(q.date, v.date) AS date,
               coalesce(q.building_id, v.building_id) AS building_id,
               coalesce(CAST(q.e AS DOUBLE), 0.0) AS total_energy_kwh,
               coalesce(q.t, 0.0) AS avg_temperature, coalesce(v.n, 0)::BIGINT AS total_faults
        FROM q FULL JOIN v ON q.date = v.date AND q.building_id = v.building_id"""),
    "asset_daily_metrics": _with("SELECT * FROM adm"),
    "top_energy_assets": _with("""
        SELECT t.asset_id, sa.asset_name, sa.asset_type, sa.site_id,
               CAST(t.kwh AS DOUBLE) AS total_energy_kwh
        FROM (SELECT asset_id, round(sum(power_d) * 0.25, 2) AS kwh FROM fe GROUP BY asset_id) t
        JOIN sa ON t.asset_id = sa.asset_id
        ORDER BY t.kwh DESC, t.asset_id LIMIT 10"""),
    "avg_daily_site_energy": _with("""
        SELECT site_id, """ + _round_ratio("sum(e)", "count(*)") + """ AS avg_daily_energy_kwh
        FROM (SELECT site_id, CAST(timestamp AS DATE) AS d,
                     CAST(sum(power_d) * 0.25 AS DECIMAL(38,10)) AS e
              FROM fe WHERE site_id IS NOT NULL GROUP BY ALL)
        GROUP BY site_id"""),
    "frequent_fault_assets": _with("""
        SELECT f.asset_id, sa.asset_name, sa.asset_type, f.n AS fault_count
        FROM (SELECT asset_id, count(*) AS n FROM se
              WHERE event_type = 'Fault'
                AND timestamp >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 30 DAY
              GROUP BY asset_id HAVING count(*) > 10) f
        JOIN sa ON f.asset_id = sa.asset_id"""),
    "silent_assets": _with("""
        SELECT sa.asset_id, sa.asset_name, sa.asset_type, sa.site_id,
               l.last AS last_reported_time
        FROM sa LEFT JOIN (SELECT asset_id, max(timestamp) AS last FROM st GROUP BY asset_id) l
          ON sa.asset_id = l.asset_id
        WHERE l.last IS NULL OR l.last < (SELECT max(timestamp) FROM st) - INTERVAL 24 HOUR"""),
    "hourly_building_utilization": _with("""
        SELECT building_id, date_trunc('hour', timestamp) AS hour_timestamp,
               count(*) FILTER (WHERE operating_mode = 'NORMAL') AS normal_readings, count(*) AS total_readings,
               """ + _round_ratio("count(*) FILTER (WHERE operating_mode = 'NORMAL') * 100", "count(*)") + """
                 AS utilization_percentage
        FROM st WHERE building_id IS NOT NULL GROUP BY ALL
        ORDER BY building_id, hour_timestamp"""),
    "site_energy_spikes": _with("""
        q AS (SELECT site_id, CAST(timestamp AS DATE) AS d,
                     CAST(sum(power_d) * 0.25 AS DECIMAL(38,10)) AS e
              FROM fe WHERE site_id IS NOT NULL GROUP BY ALL),
        l AS (SELECT *, lag(e) OVER (PARTITION BY site_id ORDER BY d) AS p FROM q)
        SELECT site_id, d AS detection_date, CAST(round(p, 2) AS DOUBLE) AS previous_day_energy_kwh,
               CAST(round(e, 2) AS DOUBLE) AS current_day_energy_kwh,
               """ + _round_ratio("(e - p) * 100", "p") + """ AS percentage_increase
        FROM l WHERE p > 0 AND e > p * 1.5"""),
    "list_sites": _with("SELECT site_id FROM ds"),
    "site_assets": _with("SELECT asset_id, asset_name FROM sa WHERE site_id = 'SITE_NW1'"),
    "asset_daily_history": _with("""
        SELECT date, total_energy_kwh, avg_temperature, total_faults FROM adm
        WHERE asset_id = 'ASSET_00000001' ORDER BY date"""),
    "asset_kpis": _with("""
        SELECT asset_id, round(sum(total_energy_kwh), 2) AS total_energy_kwh,
               round(avg(avg_temperature), 2) AS avg_temperature,
               sum(total_faults)::BIGINT AS total_faults
        FROM adm GROUP BY asset_id"""),
    "asset_time_series": _with("""
        SELECT timestamp, temperature, humidity, pressure, vibration FROM st
        WHERE asset_id = 'ASSET_00000001' ORDER BY timestamp"""),
    "asset_graph_vertices": _with("""
        SELECT asset_id, asset_name AS name, asset_type AS type, manufacturer, site_id,
               building_id, parent_asset_id FROM sa"""),
    "asset_graph_edges": _with("SELECT parent_asset_id, asset_id FROM edges"),
    "assets_under_site": _with(
        "SELECT asset_id, asset_name, asset_type FROM sa WHERE site_id = 'SITE_NW1'"),
    "parent_and_children": _with("""
        SELECT sa.asset_id, up.parent_asset_id,
               coalesce(k.children, CAST([] AS VARCHAR[])) AS children
        FROM sa
        LEFT JOIN edges up ON up.asset_id = sa.asset_id
        LEFT JOIN (SELECT parent_asset_id, list_sort(list(asset_id)) AS children
                   FROM edges GROUP BY parent_asset_id) k ON k.parent_asset_id = sa.asset_id"""),
    "downstream_impact": _with("""
        SELECT w.asset_id, w.descendant_id, sa.asset_name AS descendant_name,
               sa.asset_type AS descendant_type
        FROM walk w JOIN sa ON sa.asset_id = w.descendant_id"""),
    "orphan_assets": _with("""
        SELECT asset_id, asset_name, asset_type FROM sa
        WHERE site_id IS NULL OR building_id IS NULL"""),
    "disconnected_assets": _with("""
        SELECT asset_id, asset_name, asset_type FROM sa
        WHERE site_id IS NOT NULL AND building_id IS NOT NULL
          AND asset_id NOT IN (SELECT parent_asset_id FROM edges)
          AND asset_id NOT IN (SELECT asset_id FROM edges)"""),
    "graph_summary": _with("""
        SELECT (SELECT count(*) FROM sa) AS node_count, (SELECT count(*) FROM edges) AS edge_count"""),
    "asset_details": _with("""
        SELECT asset_id, asset_name, asset_type, manufacturer, site_id, building_id FROM sa"""),
    "inactive_assets": _with("""
        q AS (SELECT sa.asset_id, sa.asset_name, sa.asset_type,
                     sa.asset_id NOT IN (SELECT parent_asset_id FROM edges)
                       AND sa.asset_id NOT IN (SELECT asset_id FROM edges) AS no_connections,
                     (l.last IS NULL OR l.last < (SELECT max(timestamp) FROM st)
                        - INTERVAL 24 HOUR) AS no_recent_telemetry
              FROM sa LEFT JOIN (SELECT asset_id, max(timestamp) AS last FROM st
                                 GROUP BY asset_id) l ON sa.asset_id = l.asset_id)
        SELECT * FROM q WHERE no_connections OR no_recent_telemetry"""),
    "fault_downstream_impact": _with("""
        SELECT f.asset_id, f.n AS fault_count, coalesce(d.n, 0)::BIGINT AS impacted_assets
        FROM (SELECT asset_id, count(*) AS n FROM se WHERE event_type = 'Fault'
              GROUP BY asset_id) f
        LEFT JOIN (SELECT asset_id, count(*) AS n FROM walk GROUP BY asset_id) d
          ON d.asset_id = f.asset_id"""),
    "subtree_energy": _with("""
        q AS (SELECT sa.asset_id, coalesce(sum(st.power_d) * 0.25, 0) AS own
              FROM sa LEFT JOIN st ON st.asset_id = sa.asset_id GROUP BY sa.asset_id)
        SELECT q.asset_id, CAST(q.own AS DOUBLE) AS own_energy_kwh,
               CAST(q.own + coalesce((SELECT sum(o.own) FROM walk w JOIN q o
                                      ON o.asset_id = w.descendant_id
                                      WHERE w.asset_id = q.asset_id), 0) AS DOUBLE)
                 AS subtree_energy_kwh
        FROM q"""),
    "telemetry_outages": _with("""
        q AS (SELECT asset_id, timestamp AS s,
                     lead(timestamp) OVER (PARTITION BY asset_id ORDER BY timestamp) AS e
              FROM (SELECT DISTINCT asset_id, timestamp FROM st))
        SELECT asset_id, asset_name, asset_type, site_id, s AS outage_start, e AS outage_end,
               (epoch_us(coalesce(e, m)) - epoch_us(s)) / 3.6e9 AS outage_hours
        FROM q JOIN sa USING (asset_id), (SELECT max(timestamp) AS m FROM st)
        WHERE coalesce(e, m) > s + INTERVAL 24 HOUR"""),
    "pre_fault_conditions": _with("""
        q AS (SELECT asset_id, avg(temperature) AS usual_temperature, avg(vibration) AS usual_vibration,
                     avg(power_consumption) AS usual_power
              FROM st GROUP BY asset_id)
        SELECT f.ingest_seq, f.event_id, f.asset_id, f.timestamp, count(r.ingest_seq) AS readings,
               max(r.timestamp) AS last_reading_at, avg(r.temperature) AS avg_temperature,
               avg(r.vibration) AS avg_vibration, avg(r.power_consumption) AS avg_power,
               usual_temperature, usual_vibration, usual_power
        FROM se f LEFT JOIN q ON q.asset_id = f.asset_id
        LEFT JOIN st r ON r.asset_id = f.asset_id AND r.timestamp < f.timestamp
                      AND r.timestamp >= f.timestamp - INTERVAL 24 HOUR
        WHERE f.event_type = 'Fault' GROUP BY ALL"""),
    "fault_root_causes": _with("""
        q AS (SELECT * FROM se WHERE event_type = 'Fault'),
        up AS (
          SELECT * FROM (
            WITH RECURSIVE w(node, cur, path) AS (
              SELECT asset_id, parent_asset_id, [asset_id, parent_asset_id] FROM edges
              WHERE asset_id <> parent_asset_id
              UNION ALL
              SELECT w.node, e.parent_asset_id, list_append(w.path, e.parent_asset_id)
              FROM w JOIN edges e ON e.asset_id = w.cur
              WHERE NOT list_contains(w.path, e.parent_asset_id))
            SELECT node, cur AS ancestor, len(path) - 1 AS levels FROM w)),
        c AS (
          SELECT DISTINCT ON (f.ingest_seq) f.ingest_seq, up.ancestor, up.levels, g.timestamp AS at
          FROM q f JOIN up ON up.node = f.asset_id
          JOIN q g ON g.asset_id = up.ancestor AND g.timestamp <= f.timestamp
                  AND g.timestamp >= f.timestamp - INTERVAL 24 HOUR
          ORDER BY f.ingest_seq, up.levels DESC, g.timestamp DESC)
        SELECT q.ingest_seq, event_id, asset_id, timestamp, c.ancestor AS root_asset_id,
               c.levels AS root_levels, c.at AS root_fault_at
        FROM q LEFT JOIN c ON c.ingest_seq = q.ingest_seq"""),
    "fill_missing_readings": _with(f"""
        q AS (
          SELECT *, {", ".join(
              f'''last_value(CASE WHEN {usable} THEN {m}_n END IGNORE NULLS) OVER (
                    PARTITION BY asset_id, sensor_id ORDER BY ts, ingest_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {m}_p'''
              for m, usable in (("temperature", "temperature_n BETWEEN -50 AND 100"), ("humidity", "true"),
                                ("pressure", "true"), ("vibration", "true"),
                                ("power_consumption", "power_consumption_n BETWEEN 0 AND 2000")))}
          FROM tk WHERE ingest_seq = first_seq AND ts IS NOT NULL
            AND asset_id IN (SELECT asset_id FROM reg))
        SELECT ingest_seq, ts AS timestamp, site_id, building_id, asset_id, sensor_id,
               {", ".join(f"coalesce({m}_n, {m}_p) AS {m}" for m in _M)}, operating_mode,
               list_filter([{", ".join(f"CASE WHEN {m}_n IS NULL AND {m}_p IS NOT NULL THEN '{m}' END"
                                       for m in _M)}], lambda x: x IS NOT NULL) AS filled
        FROM q WHERE coalesce(temperature_n, temperature_p) BETWEEN -50 AND 100
          AND coalesce(power_consumption_n, power_consumption_p) BETWEEN 0 AND 2000"""),
    "daily_active_assets_approx": _with("""
        SELECT CAST(timestamp AS DATE) AS date, site_id,
               count(DISTINCT asset_id)::BIGINT AS active_assets
        FROM st WHERE site_id IS NOT NULL GROUP BY ALL"""),
    "stream_bronze": _with("SELECT ingest_seq, " + _text_cols(_T) + ", ingested_at FROM tb"),
    "stream_silver": _with("""
        SELECT ingest_seq, timestamp, site_id, building_id, asset_id, sensor_id, temperature,
               humidity, pressure, vibration, power_consumption, operating_mode, is_late
        FROM sst"""),
    "stream_events_silver": _with("SELECT * FROM sse"),
    "stream_hourly_energy": _with("""
        SELECT date_trunc('hour', timestamp) AS timestamp, site_id, building_id, asset_id,
               CAST(sum(power_d) AS DOUBLE) / count(*) AS avg_power,
               CAST(sum(power_d) * 0.25 AS DOUBLE) AS energy_kwh
        FROM sst WHERE site_id IS NOT NULL AND building_id IS NOT NULL AND asset_id IS NOT NULL
        GROUP BY ALL"""),
    "stream_daily_asset_metrics": _with("""
        q AS (SELECT CAST(timestamp AS DATE) AS date, asset_id, sum(power_d) * 0.25 AS e,
                     CAST(sum(temp_d) AS DOUBLE) / count(*) AS t
              FROM sst GROUP BY ALL),
        v AS (SELECT CAST(timestamp AS DATE) AS date, asset_id, count(*) AS n FROM sse
              GROUP BY ALL)
        SELECT coalesce(q.date, v.date) AS date, coalesce(q.asset_id, v.asset_id) AS asset_id,
               coalesce(CAST(q.e AS DOUBLE), 0.0) AS total_energy_kwh,
               coalesce(q.t, 0.0) AS avg_temperature, coalesce(v.n, 0)::BIGINT AS total_faults
        FROM q FULL JOIN v ON q.date = v.date AND q.asset_id = v.asset_id"""),
    "quality_audit": _with(
        "q AS (" + " UNION ALL ".join(
            ["SELECT 'assets' AS feed, 'total_records' AS metric, count(*) AS value FROM ab",
             "SELECT 'assets', 'duplicates', count(*) - count(DISTINCT asset_id) "
             "- CASE WHEN count_if(asset_id IS NULL) > 0 THEN 1 ELSE 0 END FROM ab",
             "SELECT 'telemetry', 'total_records', count(*) FROM tb",
             "SELECT 'telemetry', 'duplicates', count_if(ingest_seq > first_seq) FROM tk",
             "SELECT 'events', 'total_records', count(*) FROM eb",
             "SELECT 'events', 'duplicates', count_if(ingest_seq > first_seq) FROM ek"]
            + [f"SELECT 'assets', 'missing:{c}', count_if({c} IS NULL) FROM ab" for c in _A]
            + [f"SELECT 'telemetry', 'missing:{c}', count_if({c} IS NULL) FROM tb" for c in _T]
            + [f"SELECT 'events', 'missing:{c}', count_if({c} IS NULL) FROM eb" for c in _E]
            + [f"SELECT '{f}', 'invalid_asset_ids_count', count_if(asset_id IS NULL OR "
               f"{_trimmed('asset_id')} NOT IN (SELECT asset_id FROM reg)) FROM {t}"
               for f, t in (("telemetry", "tb"), ("events", "eb"))]
            + ["SELECT 'telemetry', 'invalid_timestamps_count', count_if(ts IS NULL) FROM tv",
               "SELECT 'events', 'invalid_timestamps_count', count_if(ts IS NULL) FROM ek",
               "SELECT 'telemetry', 'temp_outliers_count', "
               "count_if(temperature_n < -50 OR temperature_n > 100) FROM tv",
               "SELECT 'telemetry', 'power_outliers_count', "
               "count_if(power_consumption_n < 0 OR power_consumption_n > 2000) FROM tv",
               "SELECT 'telemetry', 'late_arriving_count', "
               "count_if(ts < (SELECT max(ts) FROM tv) - INTERVAL 24 HOUR) FROM tv"])
        + ") SELECT feed, metric, CAST(value AS BIGINT) AS value FROM q"),
    "partitioned_fact_write": _with("""
        SELECT 'fact_telemetry' AS table_name, CAST(timestamp AS DATE) AS date, site_id,
               count(*) AS rows FROM st GROUP BY ALL
        UNION ALL
        SELECT 'fact_energy', CAST(timestamp AS DATE), site_id, count(*) FROM st GROUP BY ALL"""),
}

# Independent statements of the JSON landing and the schema findings.
_NUMERIC_KINDS = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT')"
_JSON_TEXT = ("timestamp", "site_id", "building_id", "asset_id", "sensor_id", "operating_mode")


def _jkind(f: str) -> str:
    return f"CASE WHEN obj THEN json_type(record, '$.\"{f}\"') END"


def _jpresent(f: str) -> str:
    return f"(obj AND list_contains(keys, '{f}'))"


def _jfits(f: str) -> str:
    expected = (f"{_jkind(f)} IN {_NUMERIC_KINDS}" if f in _M else f"{_jkind(f)} = 'VARCHAR'")
    return f"(NOT {_jpresent(f)} OR coalesce({_jkind(f)}, 'NULL') = 'NULL' OR {expected})"


_JSON_BASE = f"""
WITH jb AS (
  SELECT *, obj AND {" AND ".join(_jfits(f) for f in _T)} AS fits
  FROM (SELECT *, CASE WHEN obj THEN json_keys(record) END AS keys
        FROM (SELECT *, coalesce(json_valid(record), false)
                        AND CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT'
                        AS obj
              FROM telemetry_json)))
"""

ORACLE_SQL["json_telemetry_scan"] = _JSON_BASE + "SELECT ingest_seq, received_at, " + ", ".join(
    (f"CASE WHEN obj AND {_jkind(f)} IN {_NUMERIC_KINDS} "
     f"THEN CAST(json_extract(record, '$.\"{f}\"') AS DOUBLE) END AS {f}") if f in _M else
    (f"CASE WHEN obj AND {_jkind(f)} = 'VARCHAR' "
     f"THEN json_extract_string(record, '$.\"{f}\"') END AS {f}")
    for f in _T) + ", CASE WHEN NOT fits THEN record END AS corrupt_record FROM jb"

ORACLE_SQL["schema_check"] = _JSON_BASE + ", fi AS (" + " UNION ALL ".join(
    ["SELECT 'malformed_record' AS finding, CAST(NULL AS VARCHAR) AS field_name, ingest_seq "
     "FROM jb WHERE NOT obj"]
    + [f"SELECT 'missing_field', '{f}', ingest_seq FROM jb WHERE obj AND NOT {_jpresent(f)}"
       for f in _T]
    + [f"SELECT 'wrong_type', '{f}', ingest_seq FROM jb WHERE obj AND NOT {_jfits(f)}"
       for f in _T]
    + ["SELECT DISTINCT 'unexpected_field', k, ingest_seq FROM "
       "(SELECT ingest_seq, unnest(keys) AS k FROM jb WHERE obj) WHERE k NOT IN ("
       + ", ".join(f"'{f}'" for f in _T) + ")"]
) + ") SELECT finding, field_name, count(*) AS records FROM fi GROUP BY ALL"

ORACLE_SQL["dq_headline"] = "WITH a AS (" + ORACLE_SQL["quality_audit"] + """)
SELECT
  sum(value) FILTER (WHERE feed = 'assets' AND metric = 'total_records') AS assets_total,
  sum(value) FILTER (WHERE feed = 'assets' AND metric = 'duplicates') AS assets_duplicates,
  sum(value) FILTER (WHERE feed = 'telemetry' AND metric = 'total_records') AS telemetry_total,
  sum(value) FILTER (WHERE feed = 'telemetry' AND metric = 'duplicates') AS telemetry_duplicates,
  sum(value) FILTER (WHERE feed = 'events' AND metric = 'total_records') AS events_total,
  sum(value) FILTER (WHERE feed = 'events' AND metric = 'duplicates') AS events_duplicates,
  sum(value) FILTER (WHERE feed = 'telemetry' AND metric = 'invalid_asset_ids_count')
    AS telemetry_unknown_assets,
  sum(value) FILTER (WHERE feed = 'telemetry' AND metric = 'invalid_timestamps_count')
    AS telemetry_invalid_times,
  sum(value) FILTER (WHERE feed = 'telemetry' AND metric = 'late_arriving_count')
    AS telemetry_late,
  sum(value) FILTER (WHERE feed = 'telemetry' AND metric IN
    ('temp_outliers_count', 'power_outliers_count')) AS telemetry_outliers
FROM a"""
ORACLE_SQL["dq_headline"] = "SELECT " + ", ".join(
    f"CAST({c} AS BIGINT) AS {c}" for c in (
        "assets_total", "assets_duplicates", "telemetry_total", "telemetry_duplicates",
        "events_total", "events_duplicates", "telemetry_unknown_assets",
        "telemetry_invalid_times", "telemetry_late", "telemetry_outliers")
) + " FROM (" + ORACLE_SQL["dq_headline"] + ")"

# The declared keys, required columns and references of the star tables.
_STAR = {
    "dim_site": ("SELECT * FROM ds", "site_id", ["site_name"]),
    "dim_building": ("SELECT DISTINCT building_id, replace(building_id, 'BLDG_', 'Building ') "
                     "AS building_name, site_id FROM sa WHERE building_id IS NOT NULL "
                     "AND site_id IS NOT NULL", "building_id", ["building_name"]),
    "dim_asset": ("SELECT * FROM sa", "asset_id", ["asset_name"]),
    "dim_time": ("SELECT DISTINCT strftime(t, '%Y-%m-%d %H:%M:%S') AS time_id FROM "
                 "(SELECT timestamp AS t FROM st UNION ALL SELECT timestamp FROM se)",
                 "time_id", []),
    "fact_telemetry": ("SELECT strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, site_id, "
                       "building_id, asset_id FROM st", None, ["timestamp", "asset_id"]),
    "fact_energy": ("SELECT strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, site_id, "
                    "building_id, asset_id FROM st", None, ["timestamp", "asset_id"]),
    "fact_event": ("SELECT event_id, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, "
                   "asset_id FROM se", "event_id", ["timestamp", "asset_id"]),
}
_REFS = [
    ("dim_building", "site_id", "dim_site", "site_id"),
    ("dim_asset", "site_id", "dim_site", "site_id"),
    ("dim_asset", "building_id", "dim_building", "building_id"),
    ("dim_asset", "parent_asset_id", "dim_asset", "asset_id"),
    ("fact_telemetry", "timestamp", "dim_time", "time_id"),
    ("fact_telemetry", "site_id", "dim_site", "site_id"),
    ("fact_telemetry", "building_id", "dim_building", "building_id"),
    ("fact_telemetry", "asset_id", "dim_asset", "asset_id"),
    ("fact_energy", "timestamp", "dim_time", "time_id"),
    ("fact_energy", "site_id", "dim_site", "site_id"),
    ("fact_energy", "building_id", "dim_building", "building_id"),
    ("fact_energy", "asset_id", "dim_asset", "asset_id"),
    ("fact_event", "timestamp", "dim_time", "time_id"),
    ("fact_event", "asset_id", "dim_asset", "asset_id"),
]


def _constraint_sql() -> str:
    ctes = ",\n".join(f"x_{t} AS ({body})" for t, (body, _, _) in _STAR.items())
    parts = []
    for t, (_, pk, required) in _STAR.items():
        if pk:
            parts.append(f"SELECT '{t}' AS table_name, 'pk:{pk}' AS rule, "
                         f"count(*) - count(DISTINCT {pk}) - CASE WHEN count_if({pk} IS NULL) > 0 "
                         f"THEN 1 ELSE 0 END AS violations FROM x_{t}")
        for c in required:
            parts.append(f"SELECT '{t}', 'not_null:{c}', count_if({c} IS NULL) FROM x_{t}")
    for t, c, rt, rc in _REFS:
        parts.append(f"SELECT '{t}', 'fk:{c}', count(*) FROM x_{t} WHERE {c} IS NOT NULL "
                     f"AND {c} NOT IN (SELECT {rc} FROM x_{rt} WHERE {rc} IS NOT NULL)")
    return (f"WITH {PRELUDE.strip()},\n{ctes},\nq AS ({' UNION ALL '.join(parts)})\n"
            "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM q")


ORACLE_SQL["constraint_violations"] = _constraint_sql()

ORACLE_SQL["run_named_queries"] = " UNION ALL ".join(
    f"SELECT '{q}' AS query_name, 'ok' AS status, "
    f"(SELECT count(*) FROM ({ORACLE_SQL[q]}))"
    f"::BIGINT AS row_count"
    for q in ("top_energy_assets", "avg_daily_site_energy", "frequent_fault_assets",
              "silent_assets", "hourly_building_utilization", "site_energy_spikes"))

ORACLE_SQL["site_hourly_load_profile"] = _with("""
    q AS (SELECT site_id, CAST(timestamp AS DATE) AS d, hour(timestamp)::INTEGER AS hour_of_day,
                 CAST(sum(power_d) * 0.25 AS DECIMAL(38,10)) AS e
          FROM fe WHERE site_id IS NOT NULL GROUP BY ALL)
    SELECT site_id, hour_of_day, count(*) AS days,
           """ + _round_ratio("sum(e)", "count(*)") + """ AS avg_energy_kwh
    FROM q GROUP BY site_id, hour_of_day""")

ORACLE_SQL["asset_type_energy_share"] = _with("""
    q AS (SELECT fe.site_id, sa.asset_type, sum(fe.power_d) AS p
          FROM fe LEFT JOIN sa ON fe.asset_id = sa.asset_id
          WHERE fe.site_id IS NOT NULL GROUP BY ALL),
    t AS (SELECT site_id, sum(p) AS total FROM q GROUP BY site_id)
    SELECT q.site_id, q.asset_type, CAST(round(q.p * 0.25, 2) AS DOUBLE) AS energy_kwh,
           """ + _round_ratio("q.p * 100", "t.total") + """ AS share_percent
    FROM q JOIN t ON q.site_id = t.site_id""")

ORACLE_SQL["hierarchy_cycles"] = _with("""
    SELECT DISTINCT start_id AS asset_id, CAST(len(path) AS BIGINT) AS cycle_size FROM (
      WITH RECURSIVE w(start_id, cur, path) AS (
        SELECT parent_asset_id, asset_id, [parent_asset_id] FROM edges
        UNION ALL
        SELECT w.start_id, e.asset_id, list_append(w.path, w.cur)
        FROM w JOIN edges e ON e.parent_asset_id = w.cur
        WHERE NOT list_contains(w.path, w.cur))
      SELECT * FROM w WHERE cur = start_id)""")

# Rows are ranked among their equals by the week of their arrival, then by landing order.
_WEEK = "CAST(date_trunc('week', ingested_at) AS DATE)"
ORACLE_SQL["incremental_warehouse_load"] = _with(f"""
    q AS (
      SELECT {_WEEK} AS load_week, 'telemetry' AS feed, CAST(ts AS DATE) AS day,
             row_number() OVER (PARTITION BY {_TKEY} ORDER BY {_WEEK}, ingest_seq) AS place,
             coalesce(asset_id IN (SELECT asset_id FROM reg) AND ts IS NOT NULL AND temperature_n BETWEEN -50 AND 100
                      AND power_consumption_n BETWEEN 0 AND 2000, false) AS good
      FROM tv
      UNION ALL
      SELECT {_WEEK}, 'events', CAST(ts AS DATE),
             row_number() OVER (PARTITION BY {_EKEY} ORDER BY {_WEEK}, ingest_seq),
             coalesce(asset_id IN (SELECT asset_id FROM reg) AND ts IS NOT NULL, false)
      FROM ek)
    SELECT load_week, feed, count(*) AS landed_rows, count(*) FILTER (place > 1) AS duplicate_rows,
           count(*) FILTER (place = 1 AND NOT good) AS rejected_rows, count(*) FILTER (place = 1 AND good) AS loaded_rows,
           count(DISTINCT day) FILTER (place = 1 AND good) AS refreshed_dates
    FROM q GROUP BY load_week, feed""")
