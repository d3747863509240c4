"""Reference SQL (DuckDB dialect) for the stored-invoice jobs, used by the tests."""

from meterline.plans.billing_sql import _DAILY, _PLANS

_INV = """
inv AS (
  SELECT tenant_id, period_start AT TIME ZONE 'UTC' AS period_start, period_end AT TIME ZONE 'UTC' AS period_end,
         total_cents, line_items, status, created_at AT TIME ZONE 'UTC' AS created_at
  FROM invoices
)
"""

INVOICE_INTEGRITY_SQL = "WITH " + _INV + """,
parsed AS (
  SELECT *, CASE WHEN json_valid(line_items) THEN line_items::JSON END AS j FROM inv
),
sums AS (
  SELECT *, CASE WHEN json_type(j) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'),
      lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.total_cents') IN ('BIGINT', 'UBIGINT')
                AND try_cast(x->>'$.total_cents' AS BIGINT) IS NOT NULL)), true)
    THEN coalesce(list_sum(list_transform(json_extract(j, '$[*]'), lambda x: try_cast(x->>'$.total_cents' AS BIGINT))), 0)
    END AS line_sum
  FROM parsed
)
SELECT tenant_id, period_start, created_at, status, total_cents, line_sum::BIGINT AS line_sum,
  status IN ('draft', 'finalized', 'void') AS status_ok
FROM sums
WHERE line_sum IS NULL OR line_sum <> total_cents OR status NOT IN ('draft', 'finalized', 'void')
"""

EFFECTIVE_INVOICES_SQL = "WITH " + _INV + """,
n AS (SELECT *, lower(trim(status)) AS s FROM inv),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, period_start
    ORDER BY created_at DESC, (s = 'finalized') DESC, total_cents DESC) AS rk
  FROM n WHERE s <> 'void'
),
voids AS (SELECT tenant_id, period_start, count(*) FILTER (WHERE s = 'void')::BIGINT AS voided FROM n GROUP BY 1, 2)
SELECT r.tenant_id, r.period_start, r.period_end, r.total_cents, r.s AS status, r.created_at, v.voided
FROM ranked r JOIN voids v USING (tenant_id, period_start) WHERE rk = 1
"""

FIND_INVOICES_SQL = "WITH " + _INV + """
SELECT * FROM inv WHERE tenant_id = (SELECT tenant_id FROM invoices GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1)
"""

SET_INVOICE_STATUS_SQL = "WITH " + _INV + """,
req AS (
  SELECT tenant_id, period_start AT TIME ZONE 'UTC' AS period_start, lower(trim(status)) AS s,
         row_number() OVER (PARTITION BY tenant_id, period_start ORDER BY requested_at DESC, update_id DESC) AS rk
  FROM invoice_updates WHERE lower(trim(status)) IN ('draft', 'finalized', 'void')
)
SELECT i.tenant_id, i.period_start, i.period_end, i.total_cents, i.line_items, coalesce(r.s, i.status) AS status,
       i.created_at
FROM inv i LEFT JOIN req r ON r.tenant_id = i.tenant_id AND r.period_start = i.period_start AND r.rk = 1
"""

INVOICE_RECONCILIATION_SQL = "WITH " + ",".join([_INV, _DAILY, _PLANS]) + """,
fin AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, period_start ORDER BY created_at DESC, total_cents DESC) AS rk
  FROM inv WHERE lower(trim(status)) = 'finalized'
),
latest AS (SELECT tenant_id, period_start, period_end, total_cents AS stored_cents FROM fin WHERE rk = 1),
usage AS (
  SELECT d.*, l.period_start AS p_start FROM daily d JOIN latest l ON l.tenant_id = d.tenant_id
  WHERE d.window_start >= l.period_start AND d.window_end <= l.period_end
),
joined AS (
  SELECT u.tenant_id, u.p_start, u.total_quantity AS q, t.seats, p.valid, p.plan_type, p.unit_price_cents,
         p.seat_price_cents, p.tiers
  FROM usage u JOIN tenants t ON t.id = u.tenant_id
  JOIN plans p ON p.tenant_id = u.tenant_id AND p.event_type = u.event_type
),
priced AS (
  SELECT tenant_id, p_start,
    CASE WHEN NOT valid THEN NULL
      WHEN plan_type = 'per_request' THEN try(try_cast(trunc(q) AS BIGINT) * unit_price_cents)
      WHEN plan_type = 'seat_based' THEN try(coalesce(seats, 1)::BIGINT * seat_price_cents)
      WHEN plan_type = 'tiered' THEN
        list_reduce(coalesce(tiers, []), lambda acc, t:
          CASE WHEN acc.r > 0 THEN {
            'r': acc.r - CASE WHEN t.up_to IS NULL THEN acc.r ELSE least(acc.r, t.up_to) END,
            't': try(acc.t + try(try_cast(trunc(CASE WHEN t.up_to IS NULL THEN acc.r
                                                    ELSE least(acc.r, t.up_to) END) AS BIGINT) * t.price))}
          ELSE acc END,
          {'r': q, 't': 0::BIGINT}).t
    END AS total_cents
  FROM joined
),
recomputed AS (SELECT tenant_id, p_start AS period_start, sum(total_cents)::BIGINT AS cents FROM priced
               WHERE total_cents IS NOT NULL GROUP BY 1, 2)
SELECT l.tenant_id, l.period_start, l.stored_cents, coalesce(r.cents, 0)::BIGINT AS recomputed_cents,
       l.stored_cents - coalesce(r.cents, 0)::BIGINT AS diff_cents
FROM latest l LEFT JOIN recomputed r USING (tenant_id, period_start)
WHERE l.stored_cents <> coalesce(r.cents, 0)
"""

INVOICE_HISTORY_SQL = "WITH " + _INV + """,
n AS (SELECT *, lower(trim(status)) AS s FROM inv),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, period_start
    ORDER BY created_at DESC, (s = 'finalized') DESC, total_cents DESC) AS rk
  FROM n WHERE s <> 'void'
),
in_force AS (SELECT tenant_id, period_start, period_end, s AS status, total_cents FROM ranked WHERE rk = 1)
SELECT *, lag(total_cents) OVER w AS previous_cents, total_cents - lag(total_cents) OVER w AS change_cents
FROM in_force WINDOW w AS (PARTITION BY tenant_id ORDER BY period_start)
"""

ALLOCATE_PAYMENTS_SQL = """
WITH due AS (
  SELECT tenant_id, period_start, arg_max(total_cents, {'c': created_at, 't': total_cents}) AS cents
  FROM invoices WHERE lower(trim(status)) = 'finalized' GROUP BY 1, 2
),
paid AS (SELECT tenant_id, period_start, sum(amount_cents)::BIGINT AS cents FROM payments GROUP BY 1, 2),
periods AS (
  SELECT tenant_id, period_start, coalesce(d.cents, 0) AS due_cents, coalesce(p.cents, 0) AS received_cents,
    greatest(due_cents - received_cents, 0) AS short, greatest(received_cents - due_cents, 0) AS spare
  FROM due d FULL JOIN paid p USING (tenant_id, period_start)
),
placed AS (
  SELECT *, sum(short) OVER so_far AS short_to, sum(spare) OVER so_far AS spare_to,
    least(sum(short) OVER account, sum(spare) OVER account) AS moves
  FROM periods WINDOW account AS (PARTITION BY tenant_id), so_far AS (PARTITION BY tenant_id ORDER BY period_start)
),
moved AS (
  SELECT *, (least(short_to, moves) - least(short_to - short, moves)
    - least(spare_to, moves) + least(spare_to - spare, moves))::BIGINT AS moved_cents
  FROM placed
)
SELECT tenant_id, period_start AT TIME ZONE 'UTC' AS period_start, due_cents, received_cents, moved_cents,
  due_cents - received_cents - moved_cents AS balance_cents
FROM moved
"""
