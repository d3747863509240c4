"""Decoding event log values: what decodes, what is quarantined.

The values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from meterline import session
from meterline.operators import events as E
from meterline.sources import schemas

T = dt.datetime(2025, 10, 1, 12, 0, 0)
GOOD = '{"event_id":"e","tenant_id":"t","type":"api","quantity":2,"timestamp":"2025-10-01T11:59:00.5Z"'


def decode(spark, values, check_resource=True):
    session.prepare(spark)
    rows = [(i, i % 4, "t", v, T) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.EVENT_LOG)
    return [r.asDict() for r in E.decode_log_values(df, check_resource).orderBy("seq").collect()]


def test_decodable_and_not(spark):
    values = [
        GOOD + "}",
        GOOD + ',"metadata":{"n":1},"extra":[1]}',     # metadata and unknown members are ignored
        GOOD + ',"resource_id":7}',                     # numeric resource id
        GOOD.replace('"quantity":2', '"quantity":"2"') + "}",
        GOOD.replace('"quantity":2,', "") + "}",         # absent quantity is 0
        GOOD.replace('"tenant_id":"t",', "") + "}",
        GOOD.replace('"type":"api"', '"type":""') + "}",
        GOOD.replace("2025-10-01T11:59:00.5Z", "2025-10-01") + "}",
        GOOD,                                            # cut off
        "",
        "[]",
    ]
    got = decode(spark, values)
    assert [r["decoded"] for r in got] == [True, True, False, False, True, False, False, False, False, False, False]
    assert got[0]["occurred_at"] == dt.datetime(2025, 10, 1, 11, 59, 0, 500000)
    assert got[4]["quantity"] == 0.0
    relaxed = decode(spark, [values[2]], check_resource=False)
    assert relaxed[0]["decoded"] and relaxed[0]["resource_id"] is None
