"""Reference SQL (DuckDB dialect) for the stored-table jobs, used by the tests."""

_AGG = """
agg AS (
  SELECT tenant_id, event_type, window_start AT TIME ZONE 'UTC' AS window_start,
         window_end AT TIME ZONE 'UTC' AS window_end, window_duration, total_quantity, event_count,
         updated_at AT TIME ZONE 'UTC' AS updated_at
  FROM usage_aggregates
)
"""

_EV = """
ev AS (
  SELECT tenant_id, event_id, event_type, quantity, resource_id, occurred_at AT TIME ZONE 'UTC' AS occurred_at,
         ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM usage_events
)
"""

_GRAINS = """
grains(window_duration, width, part) AS (
  VALUES ('1 minute', INTERVAL 1 MINUTE, 'minute'), ('1 hour', INTERVAL 1 HOUR, 'hour'), ('1 day', INTERVAL 1 DAY, 'day')
)
"""

_EXACT = "sum({}::DECIMAL(38, 12))::DOUBLE"

USAGE_DAY_FROM_AUDIT_SQL = "WITH " + _EV + """,
one AS (SELECT DISTINCT ON (tenant_id, event_id) * FROM ev)
SELECT tenant_id, event_type, date_trunc('day', occurred_at) AS window_start,
  date_trunc('day', occurred_at) + INTERVAL 1 DAY AS window_end, '1 day' AS window_duration,
  """ + _EXACT.format("quantity") + """ AS total_quantity, count(*)::BIGINT AS event_count
FROM one GROUP BY 1, 2, 3
"""

MERGE_AGGREGATES_SQL = "WITH " + ",".join([_AGG, _EV, _GRAINS]) + """,
audit AS (
  SELECT e.tenant_id, e.event_type, date_trunc(g.part, e.occurred_at) AS window_start, g.window_duration,
         e.quantity AS q, 1 AS c
  FROM ev e CROSS JOIN grains g
),
parts AS (
  SELECT tenant_id, event_type, window_start, window_duration, total_quantity AS q, event_count AS c FROM agg
  UNION ALL SELECT * FROM audit
)
SELECT p.tenant_id, p.event_type, p.window_start, p.window_start + g.width AS window_end, p.window_duration,
  """ + _EXACT.format("p.q") + """ AS total_quantity, sum(p.c)::BIGINT AS event_count
FROM parts p JOIN grains g USING (window_duration)
GROUP BY 1, 2, 3, 4, 5
"""

ROLLUP_AGGREGATES_SQL = "WITH " + ",".join([_AGG, _GRAINS]) + """
SELECT a.tenant_id, a.event_type, date_trunc(g.part, a.window_start) AS window_start,
  date_trunc(g.part, a.window_start) + g.width AS window_end, g.window_duration,
  """ + _EXACT.format("a.total_quantity") + """ AS total_quantity, sum(a.event_count)::BIGINT AS event_count
FROM agg a CROSS JOIN grains g
WHERE a.window_duration = '1 minute' AND g.window_duration IN ('1 hour', '1 day')
GROUP BY 1, 2, 3, 4, 5
"""

GRAIN_CONSISTENCY_SQL = "WITH " + _AGG + """,
hours AS (
  SELECT tenant_id, event_type, window_start::DATE AS day, """ + _EXACT.format("total_quantity") + """ AS hour_quantity,
         sum(event_count)::BIGINT AS hour_count, count(*)::BIGINT AS hours
  FROM agg WHERE window_duration = '1 hour' GROUP BY 1, 2, 3
),
days AS (
  SELECT tenant_id, event_type, window_start::DATE AS day, total_quantity AS day_quantity, event_count AS day_count
  FROM agg WHERE window_duration = '1 day'
)
SELECT h.tenant_id, h.event_type, h.day, d.day_quantity, d.day_count, h.hour_quantity, h.hour_count, h.hours
FROM hours h LEFT JOIN days d USING (tenant_id, event_type, day)
WHERE d.day_count IS NULL OR d.day_count <> h.hour_count
   OR abs(d.day_quantity - h.hour_quantity) > 1e-6 * greatest(1, abs(d.day_quantity))
"""

UPSERT_AGGREGATES_KEYS_SQL = "WITH " + ",".join([_AGG, _EV, _GRAINS]) + """,
new AS (
  SELECT e.tenant_id, e.event_type, date_trunc(g.part, e.occurred_at) AS window_start,
    date_trunc(g.part, e.occurred_at) + g.width AS window_end, g.window_duration,
    """ + _EXACT.format("e.quantity") + """ AS total_quantity, count(*)::BIGINT AS event_count
  FROM ev e CROSS JOIN grains g GROUP BY 1, 2, 3, 4, 5
)
SELECT tenant_id, event_type, window_start, window_end, window_duration, total_quantity, event_count FROM new
UNION ALL
SELECT a.tenant_id, a.event_type, a.window_start, a.window_end, a.window_duration, a.total_quantity, a.event_count
FROM agg a WHERE NOT EXISTS (
  SELECT 1 FROM new n WHERE n.tenant_id = a.tenant_id AND n.event_type = a.event_type
    AND n.window_start = a.window_start AND n.window_duration = a.window_duration)
"""

TENANT_MONTH_USAGE_SQL = "WITH " + _AGG + """
SELECT tenant_id, event_type, date_trunc('month', window_start)::DATE AS month,
  """ + _EXACT.format("total_quantity") + """ AS total_quantity, sum(event_count)::BIGINT AS event_count,
  count(*)::BIGINT AS active_days
FROM agg WHERE window_duration = '1 day' GROUP BY 1, 2, 3
"""

USAGE_BY_RESOURCE_SQL = "WITH " + _EV + """
SELECT tenant_id, resource_id, event_type, occurred_at::DATE AS day, """ + _EXACT.format("quantity") + """ AS quantity,
  count(*)::BIGINT AS events
FROM ev GROUP BY 1, 2, 3, 4
"""

RECONCILE_AGGREGATES_SQL = "WITH " + ",".join([_AGG, _EV]) + """,
stored AS (
  SELECT tenant_id, event_type, window_start::DATE AS day, total_quantity AS stored_quantity, event_count AS stored_count
  FROM agg WHERE window_duration = '1 day'
),
audit AS (
  SELECT tenant_id, event_type, occurred_at::DATE AS day, """ + _EXACT.format("quantity") + """ AS audit_quantity,
         count(*)::BIGINT AS audit_count
  FROM ev GROUP BY 1, 2, 3
)
SELECT coalesce(s.tenant_id, a.tenant_id) AS tenant_id, coalesce(s.event_type, a.event_type) AS event_type,
  coalesce(s.day, a.day) AS day, s.stored_quantity, s.stored_count, a.audit_quantity, a.audit_count
FROM stored s FULL OUTER JOIN audit a ON s.tenant_id = a.tenant_id AND s.event_type = a.event_type AND s.day = a.day
WHERE s.stored_count IS NULL OR a.audit_count IS NULL OR s.stored_count <> a.audit_count
   OR abs(s.stored_quantity - a.audit_quantity) > 1e-6 * greatest(1, abs(s.stored_quantity))
"""

TENANT_ACTIVITY_SUMMARY_SQL = "WITH " + _EV + """
SELECT t.id AS tenant_id, min(e.occurred_at) AS first_event, max(e.occurred_at) AS last_event,
  count(DISTINCT e.occurred_at::DATE)::BIGINT AS active_days, count(e.event_id)::BIGINT AS events,
  coalesce(list_sort(list_distinct(list(e.event_type))), []) AS event_types
FROM tenants t LEFT JOIN ev e ON e.tenant_id = t.id GROUP BY t.id
"""

USAGE_BEFORE_TENANT_CREATION_SQL = "WITH " + _EV + """
SELECT e.tenant_id, t.created_at AT TIME ZONE 'UTC' AS created_at, count(*)::BIGINT AS events,
  min(e.occurred_at) AS first_event, """ + _EXACT.format("e.quantity") + """ AS quantity
FROM ev e JOIN tenants t ON t.id = e.tenant_id
WHERE t.created_at IS NOT NULL AND e.occurred_at < t.created_at AT TIME ZONE 'UTC'
GROUP BY 1, 2
"""

WRITE_BY_TENANT_SQL = "WITH " + _AGG + """
SELECT *, window_start::DATE AS day FROM agg
"""

FIND_EVENTS_SQL = "WITH " + _EV + """
SELECT * FROM ev WHERE tenant_id = (
  SELECT tenant_id FROM usage_events GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1)
"""

CONFORM_TENANTS_KEYS_SQL = """
SELECT id AS tenant_id, name, coalesce(seats, 1) AS seats FROM tenants
"""


def _not_null(table, cols):
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violating_rows FROM {table}"
        for c in cols
    )


def _unique(table, key):
    cond = " AND ".join(f"{c} IS NOT NULL" for c in key)
    k = ", ".join(key)
    return (
        f"SELECT '{table}', 'unique:{','.join(key)}', coalesce(sum(n), 0)::BIGINT FROM "
        f"(SELECT count(*) AS n FROM {table} WHERE {cond} GROUP BY {k} HAVING count(*) > 1)"
    )


CONSTRAINT_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join([
    _not_null("tenants", ["id", "name", "seats", "created_at"]),
    _not_null("pricing_plans", ["tenant_id", "event_type", "config", "effective_at"]),
    _not_null("usage_events", ["tenant_id", "event_id", "event_type", "quantity", "occurred_at", "ingested_at"]),
    _not_null("usage_aggregates", ["tenant_id", "event_type", "window_start", "window_end", "window_duration",
                                   "total_quantity", "event_count", "updated_at"]),
    _not_null("invoices", ["tenant_id", "period_start", "period_end", "total_cents", "line_items", "status",
                           "created_at"]),
    _unique("tenants", ["id"]),
    _unique("pricing_plans", ["tenant_id", "event_type", "effective_at"]),
    _unique("usage_events", ["tenant_id", "event_id"]),
    _unique("usage_aggregates", ["tenant_id", "event_type", "window_start", "window_duration"]),
    "SELECT 'pricing_plans', 'foreign_key:tenant_id', count(*)::BIGINT FROM pricing_plans p "
    "WHERE p.tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenants t WHERE t.id = p.tenant_id)",
]) + "\n) WHERE violating_rows > 0"

APPROX_DISTINCT_RESOURCES_KEYS_SQL = "WITH " + _EV + """
SELECT tenant_id, occurred_at::DATE AS day, count(*)::BIGINT AS events FROM ev GROUP BY 1, 2
"""
