"""Reference SQL (DuckDB dialect) for the event log jobs, used by the tests."""

_RFC3339 = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"


def _decoded(check_resource: bool) -> str:
    resource = (
        "AND coalesce(json_type(j, '$.resource_id'), 'NULL') IN ('NULL', 'VARCHAR')" if check_resource else ""
    )
    return f"""
log AS (
  SELECT seq, key, value, received_at AT TIME ZONE 'UTC' AS received_at,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM event_log
),
typed AS (
  SELECT *, json_type(j) AS kind,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(j->>'$.timestamp', '{_RFC3339}')
         THEN try_cast(j->>'$.timestamp' AS TIMESTAMPTZ) END AS ts
  FROM log
),
flagged AS (
  SELECT *, coalesce(kind = 'OBJECT'
    AND json_type(j, '$.event_id') = 'VARCHAR' AND j->>'$.event_id' <> ''
    AND json_type(j, '$.tenant_id') = 'VARCHAR' AND j->>'$.tenant_id' <> ''
    AND json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' <> ''
    AND coalesce(json_type(j, '$.quantity'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND ts IS NOT NULL {resource}, false) AS ok
  FROM typed
),
all_records AS (
  SELECT seq, key, received_at, value, ok,
    CASE WHEN ok THEN j->>'$.tenant_id' END AS tenant_id,
    CASE WHEN ok THEN j->>'$.event_id' END AS event_id,
    CASE WHEN ok THEN j->>'$.type' END AS event_type,
    CASE WHEN ok THEN coalesce(try_cast(j->>'$.quantity' AS DOUBLE), 0.0) END AS quantity,
    CASE WHEN ok AND json_type(j, '$.resource_id') = 'VARCHAR' AND j->>'$.resource_id' <> ''
         THEN j->>'$.resource_id' END AS resource_id,
    CASE WHEN ok THEN ts AT TIME ZONE 'UTC' END AS occurred_at
  FROM flagged
),
decoded AS (SELECT * FROM all_records WHERE ok)
"""


_GRAINS = """
grains(window_duration, width, part) AS (
  VALUES ('1 minute', INTERVAL 1 MINUTE, 'minute'), ('1 hour', INTERVAL 1 HOUR, 'hour'), ('1 day', INTERVAL 1 DAY, 'day')
)
"""

_CLASSIFIED = """
with_max AS (
  SELECT *, max(occurred_at) OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM decoded
),
windowed AS (
  SELECT w.*, g.window_duration, date_trunc(g.part, w.occurred_at) AS window_start,
         date_trunc(g.part, w.occurred_at) + g.width AS window_end
  FROM with_max w CROSS JOIN grains g
),
classified AS (
  SELECT *, CASE WHEN m IS NULL OR m < window_end + INTERVAL 30 SECOND THEN 'on_time'
                 WHEN m < window_end + INTERVAL 330 SECOND THEN 'late_update'
                 ELSE 'too_late' END AS class
  FROM windowed
)
"""

_BASE = "WITH " + _decoded(False) + "," + _GRAINS

USAGE_ALL_GRAINS_SQL = _BASE + """
SELECT d.tenant_id, d.event_type, date_trunc(g.part, d.occurred_at) AS window_start,
  date_trunc(g.part, d.occurred_at) + g.width AS window_end, g.window_duration,
  sum(d.quantity::DECIMAL(38, 12))::DOUBLE AS total_quantity, count(*)::BIGINT AS event_count
FROM decoded d CROSS JOIN grains g
GROUP BY 1, 2, 3, 4, 5
"""

CLASSIFY_LATENESS_SQL = _BASE + "," + _CLASSIFIED + """
SELECT seq, window_duration, tenant_id, event_type, window_start, window_end, class FROM classified
"""

LATE_EVENTS_SQL = _BASE + "," + _CLASSIFIED + """
SELECT seq, window_duration, tenant_id, event_id, event_type, quantity, occurred_at, received_at, window_end,
       m AS watermark_at
FROM classified WHERE class = 'too_late'
"""

LATENESS_SUMMARY_SQL = _BASE + "," + _CLASSIFIED + """
SELECT window_duration, occurred_at::DATE AS day, class, count(*)::BIGINT AS records,
       sum(quantity::DECIMAL(38, 12))::DOUBLE AS quantity
FROM classified GROUP BY 1, 2, 3
"""

LATENESS_LOSS_BY_TENANT_SQL = _BASE + "," + _CLASSIFIED + """
SELECT tenant_id, event_type, occurred_at::DATE AS day, count(*)::BIGINT AS records,
       sum(quantity::DECIMAL(38, 12))::DOUBLE AS quantity
FROM classified WHERE class = 'too_late' AND window_duration = '1 day' GROUP BY 1, 2, 3
"""

AGGREGATE_USAGE_STREAM_SQL = _BASE + "," + _CLASSIFIED + """
SELECT tenant_id, event_type, window_start, window_end, window_duration,
       sum(quantity::DECIMAL(38, 12))::DOUBLE AS total_quantity, count(*)::BIGINT AS event_count
FROM classified WHERE class <> 'too_late' GROUP BY 1, 2, 3, 4, 5
"""

AGGREGATE_HOURLY_BATCHES_SQL = _BASE + """,
batches AS (SELECT date_trunc('hour', received_at) AS batch, max(occurred_at) AS bmax FROM decoded GROUP BY 1),
marks AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM batches),
judged AS (
  SELECT d.*, g.window_duration, date_trunc(g.part, d.occurred_at) AS window_start,
         date_trunc(g.part, d.occurred_at) + g.width AS window_end, m.w
  FROM decoded d JOIN marks m ON m.batch = date_trunc('hour', d.received_at) CROSS JOIN grains g
)
SELECT tenant_id, event_type, window_start, window_end, window_duration,
       sum(quantity::DECIMAL(38, 12))::DOUBLE AS total_quantity, count(*)::BIGINT AS event_count
FROM judged WHERE w IS NULL OR w < window_end + INTERVAL 330 SECOND
GROUP BY 1, 2, 3, 4, 5
"""

FUTURE_EVENT_QUARANTINE_SQL = _BASE + """
SELECT seq, tenant_id, event_id, occurred_at, received_at,
       (epoch_us(occurred_at) - epoch_us(received_at)) / 1e6 AS skew_seconds
FROM decoded WHERE occurred_at > received_at + INTERVAL 60 SECOND
"""

ARRIVAL_DELAY_PROFILE_SQL = _BASE + """,
d AS (SELECT tenant_id, (epoch_us(received_at) - epoch_us(occurred_at)) / 1e6 AS delay FROM decoded),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY delay) AS rk,
             count(*) OVER (PARTITION BY tenant_id) AS n FROM d)
SELECT tenant_id, count(*)::BIGINT AS records,
  max(delay) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50,
  max(delay) FILTER (WHERE rk = greatest(1, ceil(0.99 * n))) AS p99,
  max(delay) AS max_delay,
  count(*) FILTER (WHERE delay > 30)::BIGINT AS over_30s,
  count(*) FILTER (WHERE delay > 330)::BIGINT AS over_330s
FROM r GROUP BY tenant_id
"""

HEAVY_HITTER_TENANTS_SQL = """
SELECT key, count(*)::BIGINT AS records, count(*) / (SELECT count(*) FROM event_log) AS share
FROM event_log GROUP BY key HAVING count(*) >= 0.01 * (SELECT count(*) FROM event_log)
"""

DECODE_EVENT_LOG_SQL = "WITH " + _decoded(True) + """
SELECT seq, key, CASE WHEN ok THEN 'ok' ELSE 'undecodable' END AS status, tenant_id, event_id, event_type,
       quantity, resource_id, occurred_at, received_at
FROM all_records
"""

APPEND_USAGE_EVENTS_KEYS_SQL = "WITH " + _decoded(True) + """,
firsts AS (SELECT tenant_id, event_id, min({'r': received_at, 's': seq}) AS f FROM decoded GROUP BY 1, 2)
SELECT tenant_id, event_id FROM usage_events
UNION ALL
SELECT f.tenant_id, f.event_id FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM usage_events u WHERE u.tenant_id = f.tenant_id AND u.event_id = f.event_id)
"""

PEAK_ARRIVAL_RATE_SQL = """
WITH held AS (
  SELECT key AS tenant_id, received_at AT TIME ZONE 'UTC' AS r, count(*) OVER (
    PARTITION BY key ORDER BY received_at RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING
  ) AS n
  FROM event_log
)
SELECT tenant_id, count(*)::BIGINT AS records, max(n)::BIGINT AS peak_records,
  min(r) FILTER (WHERE n = top) AS peak_from
FROM (SELECT *, max(n) OVER (PARTITION BY tenant_id) AS top FROM held) GROUP BY 1
"""
