"""The command-line entry lists jobs and runs one with parameters."""

from __future__ import annotations

import os

from meterline.__main__ import jobs, main
from tests.conftest import data_root


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["invoice_totals", os.path.join(data_root(), "sf0.001"), "--as-of", "2025-12-15T00:00:00Z", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["tenant_id", "lines", "total_cents"]
