"""Reference SQL (DuckDB dialect) for the ingestion jobs, used by the tests."""

from meterline.plans.aggregation_sql import _decoded

_RFC3339 = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"


def _t(f):
    return f"json_type(j, '$.{f}')"


def _present(f):
    return f"coalesce({_t(f)}, 'NULL') <> 'NULL'"


def _str_ok(f):
    return f"(NOT {_present(f)} OR {_t(f)} = 'VARCHAR')"


# Requests typed as the ingestion endpoint decodes them.
_PARSED = f"""
req AS (
  SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at, body,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM usage_requests
),
kinds AS (SELECT *, json_type(j) AS kind FROM req),
typed AS (
  SELECT *,
    CASE WHEN kind = 'OBJECT' AND {_t('timestamp')} = 'VARCHAR'
              AND regexp_full_match(j->>'$.timestamp', '{_RFC3339}')
         THEN try_cast(j->>'$.timestamp' AS TIMESTAMPTZ) END AS ts
  FROM kinds
),
checked AS (
  SELECT *,
    NOT coalesce(kind = 'NULL' OR (kind = 'OBJECT'
      AND {_str_ok('event_id')} AND {_str_ok('tenant_id')} AND {_str_ok('type')} AND {_str_ok('resource_id')}
      AND (NOT {_present('quantity')} OR {_t('quantity')} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (NOT {_present('timestamp')} OR ts IS NOT NULL)
      AND (NOT {_present('metadata')} OR ({_t('metadata')} = 'OBJECT' AND coalesce(list_bool_and(
            list_transform(json_extract(j, '$.metadata.*'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
    ), false) AS malformed
  FROM typed
),
parsed AS (
  SELECT seq, received_at, body, malformed,
    CASE WHEN NOT malformed AND kind = 'OBJECT' AND {_t('tenant_id')} = 'VARCHAR' THEN j->>'$.tenant_id' END AS tenant_id,
    CASE WHEN NOT malformed AND kind = 'OBJECT' AND {_t('event_id')} = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
    CASE WHEN NOT malformed AND kind = 'OBJECT' AND {_t('type')} = 'VARCHAR' THEN j->>'$.type' END AS event_type,
    CASE WHEN NOT malformed THEN coalesce(CASE WHEN kind = 'OBJECT' THEN try_cast(j->>'$.quantity' AS DOUBLE) END, 0.0) END AS quantity,
    CASE WHEN NOT malformed AND kind = 'OBJECT' AND {_t('resource_id')} = 'VARCHAR' AND j->>'$.resource_id' <> ''
         THEN j->>'$.resource_id' END AS resource_id,
    CASE WHEN malformed THEN NULL
         WHEN ts IS NULL OR ts = '0001-01-01 00:00:00+00'::TIMESTAMPTZ THEN received_at
         ELSE ts AT TIME ZONE 'UTC' END AS occurred_at
  FROM checked
),
labelled AS (
  SELECT *,
    NOT malformed AND (coalesce(tenant_id, '') = '' OR coalesce(event_id, '') = '' OR coalesce(event_type, '') = '')
      AS missing_field
  FROM parsed
),
valid AS (SELECT * FROM labelled WHERE NOT malformed AND NOT missing_field)
"""

# The 24-hour rule: per key, the first arrival, then the first at or after 24 h past it, and so on.
_ACCEPTED = """
accepted AS (
  SELECT tenant_id, event_id, min({'r': received_at, 's': seq}) AS f FROM valid GROUP BY 1, 2
  UNION ALL
  SELECT v.tenant_id, v.event_id, min({'r': v.received_at, 's': v.seq})
  FROM accepted a JOIN valid v
    ON v.tenant_id = a.tenant_id AND v.event_id = a.event_id AND v.received_at >= a.f.r + INTERVAL 24 HOUR
  GROUP BY 1, 2
),
outcomes AS (
  SELECT l.*,
    CASE WHEN malformed THEN 'malformed' WHEN missing_field THEN 'missing_field'
         WHEN seq IN (SELECT f.s FROM accepted) THEN 'accepted' ELSE 'duplicate' END AS outcome
  FROM labelled l
)
"""

_WITH = "WITH RECURSIVE " + _PARSED + "," + _ACCEPTED

INGEST_OUTCOMES_SQL = _WITH + """
SELECT seq, received_at, tenant_id, event_id, outcome FROM outcomes
"""

INGEST_EVENTS_SQL = _WITH + """
SELECT seq, received_at, tenant_id, event_id, event_type, quantity, resource_id, occurred_at
FROM outcomes WHERE outcome = 'accepted'
"""

DISTINCT_EVENTS_SQL = "WITH " + _PARSED + """,
firsts AS (SELECT tenant_id, event_id, min({'r': received_at, 's': seq}) AS f FROM valid GROUP BY 1, 2)
SELECT v.tenant_id, v.event_id, v.seq, v.event_type, v.quantity, v.resource_id, v.occurred_at, v.received_at
FROM valid v JOIN firsts f ON f.f.s = v.seq
"""

DUPLICATE_REPORT_SQL = _WITH + """
SELECT tenant_id, event_id, count(*)::BIGINT AS sends,
  count(*) FILTER (WHERE outcome = 'accepted')::BIGINT AS accepted,
  count(*) FILTER (WHERE outcome = 'duplicate')::BIGINT AS duplicates,
  min(received_at) AS first_arrival, max(received_at) AS last_arrival,
  count(DISTINCT quantity)::BIGINT AS distinct_quantities
FROM outcomes WHERE outcome IN ('accepted', 'duplicate')
GROUP BY 1, 2 HAVING count(*) > 1
"""

INGEST_VOLUME_DAILY_SQL = _WITH + """
SELECT tenant_id, received_at::DATE AS day, count(*)::BIGINT AS received,
  count(*) FILTER (WHERE outcome = 'accepted')::BIGINT AS accepted,
  count(*) FILTER (WHERE outcome = 'duplicate')::BIGINT AS duplicate,
  count(*) FILTER (WHERE outcome = 'malformed')::BIGINT AS malformed,
  count(*) FILTER (WHERE outcome = 'missing_field')::BIGINT AS missing_field
FROM outcomes GROUP BY 1, 2
"""

ENCODE_EVENT_LOG_KEYS_SQL = _WITH + """
SELECT seq, received_at, tenant_id AS key FROM outcomes WHERE outcome = 'accepted'
"""

RECOVER_LOST_EVENTS_SQL = "WITH " + _PARSED + f""",
logged AS (WITH {_decoded(False)} SELECT DISTINCT tenant_id, event_id FROM decoded),
firsts AS (SELECT tenant_id, event_id, min({{'r': received_at, 's': seq}}) AS f FROM valid GROUP BY 1, 2)
SELECT v.tenant_id, v.event_id, v.seq, v.received_at, v.event_type, v.quantity, v.resource_id, v.occurred_at
FROM valid v JOIN firsts f ON f.f.s = v.seq
WHERE NOT EXISTS (FROM logged l WHERE l.tenant_id = v.tenant_id AND l.event_id = v.event_id)
"""

MISSPELLED_USAGE_KEYS_SQL = "WITH " + _PARSED + """,
billable AS (SELECT DISTINCT tenant_id, event_type FROM pricing_plans WHERE tenant_id IN (SELECT id FROM tenants))
SELECT v.tenant_id, v.event_type, b.tenant_id AS billable_tenant_id, b.event_type AS billable_event_type,
  count(DISTINCT v.event_id)::BIGINT AS events
FROM valid v JOIN billable b
  ON lower(trim(b.tenant_id)) = lower(trim(v.tenant_id)) AND lower(trim(b.event_type)) = lower(trim(v.event_type))
WHERE NOT EXISTS (FROM billable e WHERE e.tenant_id = v.tenant_id AND e.event_type = v.event_type)
GROUP BY ALL
"""
