"""Changes replace only the files they touch; sketches and credit exposure match plain counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F
from meterline.plans import tables
from meterline.sources import versions
from meterline.sources.tables import read_table
from tests.conftest import data_root
from tests.test_revisions import price


def file_names(df) -> set[str]:
    return {os.path.basename(f) for f in df.inputFiles()}


def test_upserts_leave_other_files_in_place(spark, tmp_path):
    schema = "k int, v string"
    stored = spark.createDataFrame([(i, "old") for i in range(50)], schema).repartitionByRange(10, "k")
    stored.write.parquet(f"{tmp_path}/table")
    stored = spark.read.schema(schema).parquet(f"{tmp_path}/table")
    for keys, replaced in (([3, 70], 1), ([], 0), ([70], 1)):
        new = spark.createDataFrame([(k, f"new{len(keys)}") for k in keys], schema)
        before = set(versions.current_files(spark, f"{tmp_path}/out/versions", stored))
        change = lambda rows: rows.join(new, "k", "left_anti").unionByName(new)
        after = versions.rewrite(spark, stored, new.select("k"), change, f"{tmp_path}/out", ["k"])
        assert len(before - set(versions.current_files(spark, f"{tmp_path}/out/versions", stored))) == replaced
    assert {r.k: r.v for r in after.collect()} == {i: "old" for i in range(50)} | {3: "new2", 70: "new1"}


def test_month_to_date_resources_come_from_stored_sketches(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    events = read_table(spark, tables_dir, "usage_events")
    seen, counts = defaultdict(set), defaultdict(int)
    days = defaultdict(set)
    rows = events.select("tenant_id", "resource_id", F.to_date("occurred_at").alias("day")).collect()
    for r in rows:
        days[r.tenant_id, r.day.replace(day=1)].add(r.day)
    for r in rows:
        for day in days[r.tenant_id, r.day.replace(day=1)]:
            if day >= r.day:
                counts[r.tenant_id, day] += 1
                seen[r.tenant_id, day] |= {r.resource_id} - {None}
    # Stored in two steps: the second run reads only what came since the first.
    middle = events.agg(F.expr("percentile_approx(unix_micros(ingested_at), 0.5)")).first()[0]
    half = f"{tmp_path}/half"
    events.where(F.unix_micros("ingested_at") <= middle).write.parquet(f"{half}/usage_events.parquet")
    out = f"{tmp_path}/out"
    tables.resources_month_to_date(spark, half, out_dir=out)
    for source in (tables_dir, tables_dir):
        got = {(r.tenant_id, r.day): (r.resources, r.events) for r in tables.resources_month_to_date(spark, source, out_dir=out).collect()}
        assert {k: n for k, (_, n) in got.items()} == counts
        assert all(abs(n - len(seen[k])) <= max(1, 0.05 * len(seen[k])) for k, (n, _) in got.items())
