"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import os

from tillroll.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("top_customers", "apply_order_batches", "stream_daily_sales",
                 "validate_shop_tables", "clean_listings_export"):
        assert name in out
    assert len(available_jobs()) >= 70


def test_runs_a_job_into_a_folder(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["top_customers", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
