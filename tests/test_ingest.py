"""Request typing, the 24-hour dedup rule and first-arrival uniqueness.

All request bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from meterline.operators.events import parse_request_bodies
from meterline.sources import schemas

T0 = dt.datetime(2025, 10, 1, 0, 0, 0)


def requests(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(hours=h), b) for i, (h, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.USAGE_REQUESTS)


def ev(eid="e1", tenant="t1", typ="api", extra=""):
    return f'{{"event_id":"{eid}","tenant_id":"{tenant}","type":"{typ}"{extra}}}'


def test_bodies_are_one_json_value_of_any_size(spark):
    # Made-up bodies: text after the object, very many and very long metadata keys, quantities out of range.
    import json

    good = {"event_id": "e", "tenant_id": "t", "type": "api"}
    text = json.dumps(good)
    bodies = {
        1: text, 2: text + " trailing", 3: text + text, 4: text + ',"x"', 5: text + "]", 6: "null", 7: "",
        8: json.dumps(good | {"metadata": {f"k{i}": "v" for i in range(10_000)}}),
        9: json.dumps(good | {"metadata": {"k" * 20_000: "v", "`q`": None}}),
        10: json.dumps(good | {"metadata": {"a": "v", "b": 1}}), 11: json.dumps(good | {"metadata": ["v"]}),
        12: text[:-1] + ', "quantity": 1e400}', 13: text[:-1] + ', "quantity": 1e30}',
    }
    rows = spark.createDataFrame(list(bodies.items()), "seq long, body string").selectExpr(
        "*", "timestamp '2025-01-01' AS received_at"
    )
    typed = {r["seq"]: r for r in parse_request_bodies(rows).collect()}
    assert {k for k, r in typed.items() if not r["malformed"]} == {1, 6, 8, 9, 13}
    assert len(typed[8]["metadata"]) == 10_000 and typed[13]["quantity"] == 1e30
