"""Every library job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from caseledger import jobs
from caseledger.oracle import ORACLE_SQL
from tests.conftest import assert_same_rows, data_folder, duck_for

# Jobs registered under another function name in the library.
JOB_NAMES = {
    "normalize_api_summary": "normalize_api_summary_job",
    "normalize_province_report": "normalize_province_report_job",
    "normalize_state_testing": "normalize_state_testing_job",
    "normalize_country_series": "normalize_country_series_job",
    "normalize_us_counts": "normalize_us_counts_job",
    "normalize_world_snapshot": "normalize_world_snapshot_job",
}

# Queries whose job writes a whole warehouse; they run on the smallest tables only.
WAREHOUSE_JOBS = {
    "stage_world", "stage_us", "replace_staging", "ingest_api_summary", "ingest_object_store_feeds",
    "ingest_archive_feeds", "dim_world_confirmed", "dim_world_active", "dim_world_deaths",
    "dim_world_recovered", "dim_us_confirmed", "dim_us_deaths", "dim_us_hospital", "star_join_world",
    "star_join_us", "load_star_world", "load_star_us", "audit_warehouse", "refresh_warehouse",
    "check_primary_keys", "check_foreign_keys", "export_staging_jsonl", "conform_world_rows",
    "conform_us_rows", "load_manifest",
}

LIBRARY = sorted(name for name in ORACLE_SQL if hasattr(jobs, JOB_NAMES.get(name, name)))
CASES = [(name, folder) for name in LIBRARY for folder in ("sf0.001", "odd")
         if folder == "sf0.001" or name not in WAREHOUSE_JOBS]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same_rows(job(spark, path), duck_for(path), ORACLE_SQL[name])
