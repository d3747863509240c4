"""Month-to-date invoices on small tables written by the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meterline.plans import billing
from meterline.plans.common import billing_clock
from meterline.sources import schemas

TIERS = [{"up_to": 100, "unit_price_cents": 10}, {"up_to": 200, "unit_price_cents": 5}, {"up_to": None, "unit_price_cents": 1}]


def day(y, m, d):
    return dt.datetime(y, m, d)


def write_tables(spark, root, plans):
    daily = [
        (day(2023, 12, 31), "api", 10.0),
        (day(2024, 1, 1), "api", 150.0),
        (day(2024, 1, 1), "disk", 9.0),
        (day(2024, 1, 1), "login", 7.0),
        (day(2024, 1, 2), "api", 150.0),
        (day(2024, 1, 2), "login", 1.0),
        (day(2024, 1, 3), "api", 10.0),
    ]
    aggs = [
        ("t1", typ, start, start + dt.timedelta(days=1), "1 day", q, 1, start + dt.timedelta(days=1))
        for start, typ, q in daily
    ]
    # A minute row of the same day must never be billed.
    aggs.append(("t1", "api", day(2024, 1, 1), day(2024, 1, 1) + dt.timedelta(minutes=1), "1 minute", 99.0, 1, day(2024, 1, 1)))
    spark.createDataFrame(aggs, schemas.USAGE_AGGREGATES).write.mode("overwrite").parquet(f"{root}/usage_aggregates.parquet")
    spark.createDataFrame(
        [("t1", "Tenant One", 4, day(2023, 1, 1)), ("t2", "Idle", None, None)], schemas.TENANTS
    ).write.mode("overwrite").parquet(f"{root}/tenants.parquet")
    spark.createDataFrame(plans, schemas.PRICING_PLANS).write.mode("overwrite").parquet(f"{root}/pricing_plans.parquet")


BASE_PLANS = [
    ("t1", "api", json.dumps({"type": "tiered", "tiers": TIERS}), day(2023, 6, 1)),
    ("t1", "login", '{"type":"seat_based","seat_price_cents":500}', day(2023, 6, 1)),
]


@pytest.fixture()
def tables(spark, tmp_path):
    root = str(tmp_path / "tables")
    write_tables(spark, root, BASE_PLANS)
    return root


def totals(spark, root, as_of):
    return {r["tenant_id"]: (r["lines"], r["total_cents"]) for r in billing.invoice_totals(spark, root, as_of=as_of).collect()}


def test_month_to_date_invoice(spark, tables):
    assert totals(spark, tables, "2024-01-03T12:00:00Z") == {"t1": (4, 6500), "t2": (0, 0)}
    inv = {r["tenant_id"]: r for r in billing.build_invoices(spark, tables, as_of="2024-01-03T12:00:00Z").collect()}
    lines = inv["t1"]["line_items"]
    assert [(l["description"], l["total_cents"]) for l in lines][:2] == [("api", 1250), ("login", 2000)]
    assert sum(l["total_cents"] for l in lines) == inv["t1"]["total_cents"] == 6500
    assert inv["t2"]["line_items"] is None and inv["t2"]["total_cents"] == 0
    assert inv["t1"]["period_start"] == day(2024, 1, 1)


def test_every_plan_version_bills_again(spark, tmp_path):
    root = str(tmp_path / "versions")
    write_tables(spark, root, BASE_PLANS + [("t1", "api", json.dumps({"type": "tiered", "tiers": TIERS}), day(2025, 1, 1))])
    assert totals(spark, root, "2024-01-03T12:00:00Z")["t1"] == (6, 9000)
    # With the version in force per day, the future version is ignored.
    as_of = {r["tenant_id"]: (r["lines"], r["total_cents"])
             for r in billing.invoice_as_of_plans(spark, root, as_of="2024-01-03T12:00:00Z").collect()}
    assert as_of["t1"] == (4, 6500)


def test_total_beyond_64_bits_is_no_amount(spark, tmp_path):
    root = str(tmp_path / "large")
    seat = json.dumps({"type": "seat_based", "seat_price_cents": 3 * 2**59})  # one day's four seats fit, two days' don't
    write_tables(spark, root, [("t1", "login", seat, day(2023, 6, 1))])
    assert totals(spark, root, "2024-01-03T12:00:00Z") == {"t1": (2, None), "t2": (0, 0)}
    built = billing.build_invoices(spark, root, as_of="2024-01-03T12:00:00Z")
    assert {r["tenant_id"]: r["total_cents"] for r in built.collect()} == {"t1": None, "t2": 0}


def test_future_usage_does_not_move_the_billing_month(spark, tables):
    coming = dt.datetime.now() + dt.timedelta(days=400)
    row = ("t1", "api", coming, coming + dt.timedelta(days=1), "1 day", 5.0, 1, coming)
    spark.createDataFrame([row], schemas.USAGE_AGGREGATES).write.mode("append").parquet(f"{tables}/usage_aggregates.parquet")
    assert billing_clock(spark, tables) == day(2024, 1, 3)


def test_new_month_has_no_lines(spark, tables):
    assert totals(spark, tables, "2024-02-01T00:00:00Z")["t1"] == (0, 0)


def test_period_rating_prices_once(spark, tables):
    got = {r["tenant_id"]: (r["lines"], r["total_cents"])
           for r in billing.invoice_period_rating(spark, tables, as_of="2024-01-03T12:00:00Z").collect()}
    # api: 300 under the tiers once = 1000 + 1000; login: seats once = 2000.
    assert got["t1"] == (2, 4000)


def test_unpriced_reasons(spark, tables):
    rows = billing.unpriced_usage(spark, tables, period_start="2024-01-01 00:00:00", period_end="2024-01-03 12:00:00")
    assert sorted((r["event_type"], r["reason"]) for r in rows.collect()) == [("disk", "no_plan")]


def test_document_is_json(spark, tables, tmp_path):
    docs = billing.export_invoices(spark, tables, as_of="2024-01-03T12:00:00Z", out_dir=str(tmp_path / "out")).collect()
    parsed = {d["tenant_id"]: json.loads(d["document"]) for d in docs}
    assert parsed["t1"]["total_cents"] == 6500 and len(parsed["t1"]["line_items"]) == 4
    assert parsed["t2"]["line_items"] is None
    assert parsed["t1"]["period_start"].startswith("2024-01-01T00:00:00")


def test_closing_a_month_twice_adds_no_second_draft(spark, tables, tmp_path):
    spark.createDataFrame([], schemas.INVOICES).write.parquet(f"{tables}/invoices.parquet")
    out = str(tmp_path / "close")
    first = billing.close_month_invoices(spark, tables, month="2024-01-15T00:00:00Z", out_dir=out)
    drafts = {(r["tenant_id"], r["total_cents"]) for r in first.collect()}
    # The whole month is billed, its last day included: 1250 + 2000 + 1250 + 2000 + 10 * 10.
    assert drafts == {("t1", 6600), ("t2", 0)}
    second = billing.close_month_invoices(spark, tables, month="2024-01-15T00:00:00Z", out_dir=out)
    assert second.count() == 2
    assert {r["line_items"] for r in second.collect() if r["tenant_id"] == "t2"} == {"[]"}
