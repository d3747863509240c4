"""Published totals, late corrections, spend alerts and cost by tag, replayed record by record in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from meterline.functions import windows as W
from meterline.operators import events as E
from meterline.plans import aggregation, billing, streams
from meterline.sources import schemas
from meterline.sources.tables import read_event_log, read_table
from tests.conftest import data_root
from tests.helpers import norm
from tests.test_streaming import split_in_arrival_order, stage

EPOCH = dt.datetime(1970, 1, 1)
SECOND = dt.timedelta(seconds=1)


def in_log_order(spark, tables_dir: str, tag: str | None = None) -> list:
    typed = E.decode_log_values(read_event_log(spark, tables_dir), check_resource=False, tag=tag).drop("value").collect()
    return sorted((r for r in typed if r.decoded), key=lambda r: (r.received_at, r.seq))


def window(at: dt.datetime, seconds: int) -> tuple[dt.datetime, dt.datetime]:
    start = at - (at - EPOCH) % (seconds * SECOND)
    return start, start + seconds * SECOND


def replayed(records: list) -> tuple[list, list]:
    """All published totals, and the corrected total after each late record."""
    totals, published, late = defaultdict(lambda: [Decimal(0), 0]), defaultdict(list), []
    closing, latest = {}, None
    for r in records:
        for label, seconds in W.GRAINS:
            start, end = window(r.occurred_at, seconds)
            key = r.tenant_id, r.event_type, start, end, label
            if latest is None or latest < end + 30 * SECOND:
                on_time = True
            elif latest < end + 330 * SECOND:
                on_time = False
            else:
                continue
            totals[key][0] += Decimal(repr(r.quantity))
            totals[key][1] += 1
            now = float(totals[key][0]), totals[key][1]
            if on_time:
                closing[key] = now
            else:
                late.append((r.seq, *key, *now))
                published[key].append((r.received_at, *now))
        latest = r.occurred_at if latest is None else max(latest, r.occurred_at)
    for key, now in closing.items():
        closed = next((r.received_at for r in records if r.occurred_at >= key[3] + 30 * SECOND), None)
        if closed:
            published[key].insert(0, (closed, *now))
    rows = [
        (*key, i + 1, some[i][1], some[i][2], some[i][0], some[i + 1][0] if i + 1 < len(some) else None)
        for key, some in published.items() for i in range(len(some))
    ]
    return rows, late


HISTORY = ["tenant_id", "event_type", "window_start", "window_end", "window_duration", "revision", "total_quantity",
           "event_count", "known_from", "known_to"]
EVENT = '{{"event_id":"{}","tenant_id":"t","type":"api","quantity":{},"timestamp":"2025-12-01T{}Z","metadata":{}}}'


def same_rows(got, columns, expected):
    assert sorted(map(repr, (tuple(norm(r[c]) for c in columns) for r in got))) == sorted(repr(norm(e)) for e in expected)


def write_log(spark, root: str, events: list[tuple]) -> str:
    """A made-up log: one record a second, given as event time, quantity and metadata."""
    start = dt.datetime(2025, 12, 1, 13)
    rows = [
        (i, 0, "t", EVENT.format(i, q, at, json.dumps(meta)), start + i * SECOND) for i, (at, q, meta) in enumerate(events)
    ]
    spark.createDataFrame(rows, schemas.EVENT_LOG).write.parquet(f"{root}/event_log.parquet")
    return root


def test_two_late_records_give_two_corrected_totals(spark, tmp_path):
    times = [("12:00:10", 1), ("12:01:20", 2), ("12:01:40", 1), ("12:00:30", 5), ("12:00:40", -1), ("12:09:00", 1), ("12:00:50", 9)]
    root = write_log(spark, str(tmp_path), [(at, q, {}) for at, q in times])
    minute = [r for r in streams.stream_late_updates(spark, root).collect() if r.window_duration == "1 minute"]
    assert [(r.seq, r.total_quantity, r.event_count) for r in sorted(minute, key=lambda r: r.seq)] == [(3, 6.0, 2), (4, 5.0, 3)]
    at = lambda i: dt.datetime(2025, 12, 1, 13, 0, i)
    history = aggregation.usage_total_history(spark, root).where("window_duration = '1 minute'").collect()
    first = [tuple(r)[5:] for r in sorted(history, key=lambda r: (r.window_start, r.revision)) if r.window_start.minute == 0]
    assert first == [(1, 1.0, 1, at(2), at(3)), (2, 6.0, 2, at(3), at(4)), (3, 5.0, 3, at(4), None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_and_corrections_match_a_replay(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    rows, late = replayed(in_log_order(spark, tables_dir))
    same_rows(aggregation.usage_total_history(spark, tables_dir).collect(), HISTORY, rows)
    same_rows(streams.stream_late_updates(spark, tables_dir).collect(), ["seq", *HISTORY[:5], "total_quantity", "event_count"], late)


def test_corrections_do_not_depend_on_the_batches(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    files = split_in_arrival_order(f"{tables_dir}/event_log.parquet", str(tmp_path), 4)
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for upto in (2, 4):
        stage(files, source, upto)
        streams.aggregate_usage_stream(spark, "", out_dir=out, log_dir=source, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/updates").collect()
    same_rows(got, ["seq", *HISTORY[:5], "total_quantity", "event_count"], replayed(in_log_order(spark, tables_dir))[1])


def price(plan, quantity: float, seats: int | None) -> int:
    if plan.plan_type == "per_request":
        return int(quantity) * plan.unit_price_cents
    if plan.plan_type == "seat_based":
        return (1 if seats is None else seats) * plan.seat_price_cents
    total = 0
    for tier in plan.tiers:
        if quantity <= 0:
            break
        taken = quantity if tier.up_to is None else min(quantity, tier.up_to)
        total, quantity = total + int(taken) * tier.unit_price_cents, quantity - taken
    return total


def priced_types(spark, tables_dir: str) -> tuple[dict, dict]:
    from meterline.operators import billing as B

    plans = defaultdict(list)
    for r in B.parsed_plans(read_table(spark, tables_dir, "pricing_plans")).where("plan.valid").collect():
        plans[r.tenant_id, r.event_type].append(r.plan)
    return plans, {r.id: r.seats for r in read_table(spark, tables_dir, "tenants").collect()}


def alerts_by_replay(spark, tables_dir: str) -> list:
    plans, seats = priced_types(spark, tables_dir)
    limits = {r.tenant_id: r.limit_cents for r in read_table(spark, tables_dir, "credit_limits").collect()}
    totals, costs, spend, found = defaultdict(Decimal), defaultdict(int), defaultdict(int), {}
    for r in in_log_order(spark, tables_dir):
        limit = limits.get(r.tenant_id)
        if r.tenant_id not in seats or limit is None:
            continue
        key, month = (r.tenant_id, r.event_type, r.occurred_at.date()), (r.tenant_id, r.occurred_at.date().replace(day=1))
        totals[key] += Decimal(repr(r.quantity))
        cost = sum(price(p, float(totals[key]), seats[r.tenant_id]) for p in plans[key[:2]])
        spend[month] += cost - costs[key]
        costs[key] = cost
        if spend[month] > limit:
            found.setdefault(month, (r.seq, r.received_at, spend[month], limit))
    return [(*month, *rest) for month, rest in found.items()]


ALERTS = ["tenant_id", "month", "seq", "received_at", "spend_cents", "limit_cents"]


def test_spend_alerts_match_a_replay_across_restarts(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    expected = alerts_by_replay(spark, tables_dir)
    assert expected
    same_rows(streams.spend_limit_alerts(spark, tables_dir).collect(), ALERTS, expected)
    files = split_in_arrival_order(f"{tables_dir}/event_log.parquet", str(tmp_path), 6)
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for upto in (3, 6, 6):
        stage(files, source, upto)
        got = streams.spend_limit_alerts(spark, tables_dir, out_dir=out, log_dir=source, max_files_per_trigger=2)
    same_rows(got.collect(), ALERTS, expected)


def test_cost_by_tag_shares_out_all_charges(spark, tmp_path):
    events = [("01:00:00", 3, {"region": "eu"}), ("02:00:00", -1, {"region": "us"}), ("03:00:00", 4, {"region": 5}), ("04:00:00", 0, {})]
    root = write_log(spark, str(tmp_path), events)
    spark.createDataFrame([("t", "T", 2, None)], schemas.TENANTS).write.parquet(f"{root}/tenants.parquet")
    configs = ['{"type":"per_request","unit_price_cents":8}', '{"type":"seat_based","seat_price_cents":4}', '{"type":"flat"}']
    plans = [("t", "api", c, dt.datetime(2025, 1, i + 1)) for i, c in enumerate(configs)]
    spark.createDataFrame(plans, schemas.PRICING_PLANS).write.parquet(f"{root}/pricing_plans.parquet")
    got = {r.tag_value: (r.records, r.quantity, r.cents) for r in billing.usage_cost_by_tag(spark, root).collect()}
    assert got == {"eu": (1, 3.0, 21.0), "us": (1, -1.0, 7.0), None: (2, 4.0, 28.0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cost_by_tag_matches_a_replay(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    plans, seats = priced_types(spark, tables_dir)
    days = defaultdict(list)
    for r in in_log_order(spark, tables_dir, tag="region"):
        if r.tenant_id in seats:
            days[r.tenant_id, r.event_type, r.occurred_at.date()].append(r)
    expected = defaultdict(lambda: [0, Decimal(0), 0.0])
    for (tenant, kind, day), some in days.items():
        charge = sum(price(p, float(sum(Decimal(repr(r.quantity)) for r in some)), seats[tenant]) for p in plans[tenant, kind])
        size = sum(abs(r.quantity) for r in some)
        for r in some:
            row = expected[tenant, kind, day.replace(day=1), r.tag_value]
            row[0] += 1
            row[1] += Decimal(repr(r.quantity))
            row[2] += charge * (abs(r.quantity) / size if size else 1 / len(some))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in billing.usage_cost_by_tag(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (records, quantity, cents) in expected.items():
        assert got[key][:2] == (records, pytest.approx(float(quantity))) and got[key][2] == pytest.approx(cents, abs=1e-6)
