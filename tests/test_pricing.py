"""Pricing rules, hand-traced cases and a property against a plain loop."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.functions import pricing as P

TIERS = '[{"up_to":100,"unit_price_cents":10},{"up_to":200,"unit_price_cents":5},{"up_to":null,"unit_price_cents":1}]'

# (config, quantity, seats, total, unit price); None means a pricing error.
CASES = [
    ('{"type":"per_request","unit_price_cents":3}', 2.9, None, 6, 3),
    ('{"type":"per_request","unit_price_cents":3}', 0.5, None, 0, 0),
    ('{"type":"per_request","unit_price_cents":3}', -2.9, None, -6, -6),
    ('{"type":"per_request"}', 5.0, None, 0, 0),
    ('{"type":"per_request"}', 1e30, None, 0, 0),  # free, however much it is
    ('{"type":"per_request","unit_price_cents":1}', 1e30, None, None, None),
    ('{"type":"seat_based","seat_price_cents":500}', 1e30, 4, 2000, 0),
    ('{"type":"seat_based","seat_price_cents":500}', 7.0, 4, 2000, 285),
    ('{"type":"seat_based","seat_price_cents":500}', 7.0, None, 500, 71),
    ('{"type":"seat_based","seat_price_cents":500}', 7.0, 0, 0, 0),
    ('{"type":"tiered","tiers":%s}' % TIERS, 50.0, None, 500, 10),
    ('{"type":"tiered","tiers":%s}' % TIERS, 100.0, None, 1000, 10),
    ('{"type":"tiered","tiers":%s}' % TIERS, 100.9, None, 1000, 10),
    ('{"type":"tiered","tiers":%s}' % TIERS, 250.0, None, 1750, 7),
    ('{"type":"tiered","tiers":%s}' % TIERS, 350.0, None, 2050, 5),
    ('{"type":"tiered","tiers":%s}' % TIERS, 0.0, None, 0, 0),
    ('{"type":"tiered","tiers":%s}' % TIERS, -5.0, None, 0, 0),
    ('{"type":"tiered","tiers":[{"up_to":100,"unit_price_cents":10}]}', 150.0, None, 1000, 6),
    ('{"type":"tiered","tiers":[{"up_to":1.5,"unit_price_cents":10},{"up_to":null,"unit_price_cents":1}]}', 3.0, None, 11, 3),
    ('{"type":"tiered","tiers":[{"up_to":null,"unit_price_cents":3},{"up_to":10,"unit_price_cents":99}]}', 20.0, None, 60, 3),
    ('{"type":"tiered","tiers":[{"up_to":0,"unit_price_cents":99},{"up_to":null,"unit_price_cents":2}]}', 5.0, None, 10, 2),
    ('{"type":"tiered","tiers":[{"up_to":-5,"unit_price_cents":10},{"up_to":null,"unit_price_cents":1}]}', 10.0, None, -35, -3),
    ('{"type":"tiered"}', 5.0, None, 0, 0),
    ('{"type":"tiered","tiers":null}', 5.0, None, 0, 0),
    ('{"type": "tiered", "tiers": [], "note": "extra"}', 5.0, None, 0, 0),
    ('{"type":"flat"}', 5.0, None, None, None),
    ('{"unit_price_cents":3}', 5.0, None, None, None),
    ('{"type":"Tiered"}', 5.0, None, None, None),
    ('{"type":"per_request","unit_price_cents":1.5}', 5.0, None, None, None),
    ('{"type":"per_request","unit_price_cents":"2"}', 5.0, None, None, None),
    ('{"type":"tiered","tiers":[{"up_to":"10","unit_price_cents":1}]}', 5.0, None, None, None),
    ('{"type":"tiered","tiers":{}}', 5.0, None, None, None),
    ('{"type":"per_request","unit_price_cents":9223372036854775807}', 5.0, None, None, None),
    ('{"type":"per_request","unit_price_cents":3}', 1e300, None, None, None),
    ("not json", 1.0, None, None, None),
    ("[1]", 1.0, None, None, None),
]


def priced(spark, rows):
    df = spark.createDataFrame(rows, "config string, q double, seats int")
    plan = P.parse_config(F.col("config"))
    total = F.when(plan["valid"], P.price(plan, F.col("q"), F.col("seats")))
    return df.select("config", "q", "seats", total.alias("total")).withColumn(
        "unit", P.unit_price(F.col("total"), F.col("q"))
    )


def test_golden_pricing(spark):
    got = priced(spark, [(c, q, s) for c, q, s, _, _ in CASES]).collect()
    for row, (config, q, seats, total, unit) in zip(got, CASES):
        assert (row["total"], row["unit"]) == (total, unit), (config, q, seats)


def reference_tiered(tiers, q):
    remaining, total = q, 0
    for up_to, price in tiers:
        if remaining <= 0:
            break
        take = remaining if up_to is None else min(remaining, up_to)
        total += math.trunc(take) * price
        remaining -= take
    return total


tier = st.tuples(
    st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda x: round(x, 2))),
    st.integers(min_value=0, max_value=1000),
)


@settings(max_examples=25, deadline=None)
@given(tiers=st.lists(tier, max_size=5), qs=st.lists(st.floats(min_value=-100, max_value=5000).map(lambda x: round(x, 3)), min_size=1, max_size=8))
def test_tier_fold_matches_loop(spark, tiers, qs):
    import json

    config = json.dumps({"type": "tiered", "tiers": [{"up_to": u, "unit_price_cents": p} for u, p in tiers]})
    got = priced(spark, [(config, q, None) for q in qs]).collect()
    for row, q in zip(got, qs):
        assert row["total"] == reference_tiered(tiers, q)


def test_staged_typing_equals_column_typing(spark):
    import os

    from tests.conftest import data_root
    from tests.helpers import spark_rows

    plans = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pricing_plans.parquet"))
    staged = P.typed_plans(plans).select("tenant_id", "event_type", "effective_at", "plan")
    inline = plans.select("tenant_id", "event_type", "effective_at", P.parse_config(F.col("config")).alias("plan"))
    assert spark_rows(staged) == spark_rows(inline)
