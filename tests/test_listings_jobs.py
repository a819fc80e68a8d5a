"""Listings jobs against the SQL stating their results, plus CSV fidelity of the export."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql
from tillroll.plans import listings_jobs as lj

NAMES = [
    "listings_head", "listings_tail", "listings_shape", "listings_schema_summary",
    "listings_null_counts", "listings_duplicate_count", "listings_rated_above",
    "listings_category_value", "listing_price_history", "seller_listing_quality",
    "marketplace_prices",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_listings_job_matches_sql(spark, small_dir, odd_dir, which, name):
    source = small_dir if which == "small" else odd_dir
    job = getattr(lj, name)
    sql = getattr(lj, name.upper() + "_SQL")
    assert_matches_sql(job(spark, source), source, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_export_round_trips_through_csv(spark, small_dir, odd_dir, scratch_dir, which):
    source = small_dir if which == "small" else odd_dir
    out = os.path.join(scratch_dir, "export")
    saved = lj.clean_listings_export(spark, source, out_dir=out)
    assert_matches_sql(saved, source, lj.CLEAN_LISTINGS_EXPORT_SQL)
    written = [f for _, _, files in os.walk(out) for f in files if f.endswith(".csv")]
    assert written
    # A second export is a new folder next to the first; nothing is replaced.
    lj.clean_listings_export(spark, source, out_dir=out)
    assert len([d for d in os.listdir(out) if d.startswith("v=")]) == 2
