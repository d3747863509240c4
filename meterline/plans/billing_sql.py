"""Reference SQL (DuckDB dialect) for the billing jobs, used by the tests.

Each constant states what one job returns, over the stored tables registered
as views under their names. Timestamps are compared as UTC wall time.
"""

# Month-to-date period: the billing clock is the start of the latest stored usage day.
_PERIOD = """
params AS (
  SELECT max(window_start AT TIME ZONE 'UTC') AS as_of
  FROM usage_aggregates WHERE window_duration = '1 day'
),
period AS (SELECT date_trunc('month', as_of) AS period_start, as_of AS period_end FROM params)
"""

_DAILY = """
daily AS (
  SELECT tenant_id, event_type, window_start AT TIME ZONE 'UTC' AS window_start,
         window_end AT TIME ZONE 'UTC' AS window_end, total_quantity
  FROM usage_aggregates WHERE window_duration = '1 day'
)
"""

_INT_OK = (
    "(json_type({j}, '{p}') IS NULL OR json_type({j}, '{p}') = 'NULL' OR "
    "(json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT') AND try_cast({j}->>'{p}' AS BIGINT) IS NOT NULL))"
)

# Plan configs typed as the billing job reads them.
_PLANS = """
plan_raw AS (
  SELECT tenant_id, event_type, effective_at AT TIME ZONE 'UTC' AS effective_at, config,
         json_valid(config) AND json_type(config) = 'OBJECT' AS is_obj
  FROM pricing_plans
),
plan_typed AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(config, '$.type') = 'VARCHAR' THEN config->>'$.type' END AS ptype,
    CASE WHEN is_obj THEN
      coalesce(json_type(config, '$.tiers'), 'NULL') = 'NULL' OR (json_type(config, '$.tiers') = 'ARRAY' AND
      coalesce(list_bool_and(list_transform(json_extract(config, '$.tiers[*]'), lambda x:
        json_type(x) = 'OBJECT'
        AND coalesce(json_type(x, '$.up_to'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND """ + _INT_OK.format(j="x", p="$.unit_price_cents") + """)), true))
    END AS tiers_ok
  FROM plan_raw
),
plans AS (
  SELECT tenant_id, event_type, effective_at, config,
    coalesce(is_obj AND ptype IN ('per_request', 'tiered', 'seat_based')
      AND """ + _INT_OK.format(j="config", p="$.unit_price_cents") + """
      AND """ + _INT_OK.format(j="config", p="$.seat_price_cents") + """
      AND tiers_ok, false) AS valid,
    ptype AS plan_type,
    coalesce(try_cast(config->>'$.unit_price_cents' AS BIGINT), 0) AS unit_price_cents,
    coalesce(try_cast(config->>'$.seat_price_cents' AS BIGINT), 0) AS seat_price_cents,
    CASE WHEN json_type(config, '$.tiers') = 'ARRAY' THEN
      list_transform(json_extract(config, '$.tiers[*]'), lambda x: {
        'up_to': CASE WHEN json_type(x, '$.up_to') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN try_cast(x->>'$.up_to' AS DOUBLE) END,
        'price': coalesce(try_cast(x->>'$.unit_price_cents' AS BIGINT), 0)})
    END AS tiers
  FROM plan_typed
)
"""


def _priced(usage: str) -> str:
    """Every row of ``usage`` joined to its tenant and each plan version, priced."""
    return f"""
joined AS (
  SELECT u.tenant_id, u.event_type, u.window_start, u.window_end, u.total_quantity AS q, t.seats,
         p.effective_at, p.valid, p.plan_type, p.unit_price_cents, p.seat_price_cents, p.tiers
  FROM {usage} u
  JOIN tenants t ON t.id = u.tenant_id
  JOIN plans p ON p.tenant_id = u.tenant_id AND p.event_type = u.event_type
),
priced AS (
  SELECT *,
    CASE WHEN NOT valid THEN NULL
      WHEN plan_type = 'per_request' THEN try(try_cast(trunc(q) AS BIGINT) * unit_price_cents)
      WHEN plan_type = 'seat_based' THEN try(coalesce(seats, 1)::BIGINT * seat_price_cents)
      WHEN plan_type = 'tiered' THEN
        list_reduce(coalesce(tiers, []), lambda acc, t:
          CASE WHEN acc.r > 0 THEN {{
            'r': acc.r - CASE WHEN t.up_to IS NULL THEN acc.r ELSE least(acc.r, t.up_to) END,
            't': try(acc.t + try(try_cast(trunc(CASE WHEN t.up_to IS NULL THEN acc.r
                                                    ELSE least(acc.r, t.up_to) END) AS BIGINT) * t.price))}}
          ELSE acc END,
          {{'r': q, 't': 0::BIGINT}}).t
    END AS total_cents
  FROM joined
),
lines AS (
  SELECT tenant_id, window_start, effective_at, event_type AS description, q AS quantity,
         total_cents // greatest(1, coalesce(try_cast(trunc(q) AS BIGINT), 1)) AS unit_price_cents, total_cents
  FROM priced WHERE total_cents IS NOT NULL
)
"""


_MTD = "WITH " + ",".join([_PERIOD, _DAILY, _PLANS]) + """,
usage AS (
  SELECT d.* FROM daily d, period p WHERE d.window_start >= p.period_start AND d.window_end <= p.period_end
),
""" + _priced("usage")

INVOICE_TOTALS_SQL = _MTD + """
SELECT t.id AS tenant_id, count(l.total_cents)::BIGINT AS lines, coalesce(sum(l.total_cents), 0)::BIGINT AS total_cents
FROM tenants t LEFT JOIN lines l ON l.tenant_id = t.id
GROUP BY t.id
"""

LINE_ITEMS_SQL = _MTD + """
SELECT tenant_id, window_start, effective_at, description, quantity, unit_price_cents, total_cents FROM lines
"""

BILLABLE_USAGE_SQL = "WITH " + ",".join([_PERIOD, _DAILY]) + """
SELECT d.tenant_id, d.event_type, d.window_start, d.window_end, d.total_quantity, t.seats,
       p.effective_at AT TIME ZONE 'UTC' AS effective_at, p.config
FROM daily d, period pr, tenants t, pricing_plans p
WHERE d.window_start >= pr.period_start AND d.window_end <= pr.period_end
  AND t.id = d.tenant_id AND p.tenant_id = d.tenant_id AND p.event_type = d.event_type
"""

PRICE_USAGE_SQL = "WITH " + ",".join([_DAILY, _PLANS]) + "," + _priced("daily") + """
SELECT tenant_id, event_type, window_start, effective_at, q AS quantity, total_cents,
       total_cents // greatest(1, coalesce(try_cast(trunc(q) AS BIGINT), 1)) AS unit_price_cents,
       total_cents IS NULL AS pricing_error
FROM priced
"""

TOP_TENANTS_BY_CHARGES_SQL = _MTD + """,
per_tenant AS (SELECT tenant_id, sum(total_cents)::BIGINT AS total_cents, count(*)::BIGINT AS lines
               FROM lines GROUP BY tenant_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_cents DESC, tenant_id ASC)::INTEGER AS rank, tenant_id, total_cents, lines
  FROM per_tenant) WHERE rank <= 10
"""

REVENUE_BY_TYPE_DAILY_SQL = _MTD + """
SELECT description AS event_type, window_start::DATE AS day, sum(total_cents)::BIGINT AS cents,
       count(DISTINCT tenant_id)::BIGINT AS tenants, count(*)::BIGINT AS lines
FROM lines GROUP BY 1, 2
"""

UNPRICED_USAGE_SQL = _MTD + """
SELECT u.tenant_id, u.event_type, u.window_start, NULL::TIMESTAMP AS effective_at, u.total_quantity, 'unknown_tenant' AS reason
FROM usage u WHERE NOT EXISTS (SELECT 1 FROM tenants t WHERE t.id = u.tenant_id)
UNION ALL
SELECT u.tenant_id, u.event_type, u.window_start, NULL::TIMESTAMP, u.total_quantity, 'no_plan'
FROM usage u WHERE EXISTS (SELECT 1 FROM tenants t WHERE t.id = u.tenant_id)
  AND NOT EXISTS (SELECT 1 FROM pricing_plans p WHERE p.tenant_id = u.tenant_id AND p.event_type = u.event_type)
UNION ALL
SELECT tenant_id, event_type, window_start, effective_at, q, 'pricing_error' FROM priced WHERE total_cents IS NULL
"""

INVOICE_PERIOD_RATING_SQL = "WITH " + ",".join([_PERIOD, _DAILY, _PLANS]) + """,
usage AS (
  SELECT d.tenant_id, d.event_type, min(d.window_start) AS window_start, max(d.window_end) AS window_end,
         sum(d.total_quantity::DECIMAL(38, 12))::DOUBLE AS total_quantity
  FROM daily d, period p
  WHERE d.window_start >= p.period_start AND d.window_end <= p.period_end
    AND d.tenant_id IN (SELECT id FROM tenants)
  GROUP BY 1, 2
),
""" + _priced("usage") + """
SELECT t.id AS tenant_id, count(l.total_cents)::BIGINT AS lines, coalesce(sum(l.total_cents), 0)::BIGINT AS total_cents
FROM tenants t LEFT JOIN lines l ON l.tenant_id = t.id GROUP BY t.id
"""

INVOICE_AS_OF_PLANS_SQL = "WITH " + ",".join([_PERIOD, _DAILY, _PLANS]) + """,
usage AS (
  SELECT d.* FROM daily d, period p WHERE d.window_start >= p.period_start AND d.window_end <= p.period_end
),
in_force AS (
  SELECT u.tenant_id, u.event_type, u.window_start, max(p.effective_at) AS effective_at
  FROM usage u JOIN plans p ON p.tenant_id = u.tenant_id AND p.event_type = u.event_type
  WHERE p.effective_at <= u.window_start GROUP BY 1, 2, 3
),
""" + _priced("usage") + """,
chosen AS (
  SELECT l.* FROM lines l JOIN in_force f USING (tenant_id, window_start, effective_at)
  WHERE f.event_type = l.description
)
SELECT t.id AS tenant_id, count(c.total_cents)::BIGINT AS lines, coalesce(sum(c.total_cents), 0)::BIGINT AS total_cents
FROM tenants t LEFT JOIN chosen c ON c.tenant_id = t.id GROUP BY t.id
"""

PRICE_TIERED_SQL = "WITH " + ",".join([_DAILY, _PLANS]) + """
SELECT d.tenant_id, d.event_type, d.window_start, p.effective_at, d.total_quantity AS quantity,
  list_reduce(coalesce(p.tiers, []), lambda acc, t:
    CASE WHEN acc.r > 0 THEN {
      'r': acc.r - CASE WHEN t.up_to IS NULL THEN acc.r ELSE least(acc.r, t.up_to) END,
      't': try(acc.t + try(try_cast(trunc(CASE WHEN t.up_to IS NULL THEN acc.r
                                              ELSE least(acc.r, t.up_to) END) AS BIGINT) * t.price))}
    ELSE acc END,
    {'r': d.total_quantity, 't': 0::BIGINT}).t AS total_cents
FROM daily d JOIN plans p ON p.tenant_id = d.tenant_id AND p.event_type = d.event_type
WHERE p.valid AND p.plan_type = 'tiered'
"""

PARSE_PLANS_SQL = "WITH " + _PLANS + """
SELECT tenant_id, event_type, effective_at, valid,
  CASE WHEN valid THEN plan_type END AS plan_type,
  CASE WHEN valid THEN unit_price_cents END AS unit_price_cents,
  CASE WHEN valid THEN seat_price_cents END AS seat_price_cents,
  CASE WHEN valid THEN list_transform(coalesce(tiers, []), lambda t: {'up_to': t.up_to, 'unit_price_cents': t.price}) END AS tiers,
  CASE WHEN NOT json_valid(config) THEN 'not_json'
    WHEN json_type(config) <> 'OBJECT' THEN 'not_an_object'
    WHEN plan_type IS NULL THEN 'missing_type'
    WHEN plan_type NOT IN ('per_request', 'tiered', 'seat_based') THEN 'unknown_type'
    WHEN NOT """ + _INT_OK.format(j="config", p="$.unit_price_cents") + """ THEN 'bad_unit_price_cents'
    WHEN NOT """ + _INT_OK.format(j="config", p="$.seat_price_cents") + """ THEN 'bad_seat_price_cents'
    WHEN NOT valid THEN 'bad_tiers'
  END AS error
FROM plans
"""

ORPHAN_PLANS_SQL = """
SELECT p.tenant_id, p.event_type, p.config, p.effective_at AT TIME ZONE 'UTC' AS effective_at
FROM pricing_plans p WHERE NOT EXISTS (SELECT 1 FROM tenants t WHERE t.id = p.tenant_id)
"""

PLAN_VERSIONS_SQL = """
SELECT tenant_id, event_type, effective_at AT TIME ZONE 'UTC' AS valid_from,
  lead(effective_at AT TIME ZONE 'UTC') OVER w AS valid_to,
  row_number() OVER w::INTEGER AS version,
  effective_at > now() AS is_future, config
FROM pricing_plans WINDOW w AS (PARTITION BY tenant_id, event_type ORDER BY effective_at)
"""

PLAN_CHANGE_IMPACT_SQL = _MTD + """,
per_version AS (
  SELECT tenant_id, event_type, effective_at, count(*)::BIGINT AS days,
         count(*) FILTER (WHERE total_cents IS NULL)::BIGINT AS unpriced_days,
         coalesce(sum(total_cents), 0)::BIGINT AS total_cents
  FROM priced GROUP BY 1, 2, 3
),
current_version AS (
  SELECT p.tenant_id, p.event_type, max(p.effective_at AT TIME ZONE 'UTC') AS cur
  FROM pricing_plans p, period pr WHERE p.effective_at AT TIME ZONE 'UTC' <= pr.period_end GROUP BY 1, 2
)
SELECT v.tenant_id, v.event_type, v.effective_at, v.days, v.unpriced_days, v.total_cents,
       coalesce(v.effective_at = c.cur, false) AS in_force
FROM per_version v LEFT JOIN current_version c USING (tenant_id, event_type)
"""
