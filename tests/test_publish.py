"""Tests for publishing. The SQL database runs in-process and does not open a port."""

import os
from datetime import date

import pytest
from tillroll.plans import queries as jobs
from tillroll.sources.data_folder import read_tables


@pytest.fixture
def awkward_tables(spark, data_folder):
    data_dir = data_folder(
        users=[{"state": "WI  ", "role": "", "created_date": date(1969, 12, 31)}, {}],
        brands=[{"name": "Ö'😀\"\n", "top_brand": False}],
        receipts=[
            {
                "bonus_reason": "long " * 20_000,
                "total_spent": 0.1 + 0.2,
                "item_count": -1,
            }
        ],
    )
    return read_tables(spark, data_dir)


def test_catalog_scan_reads_source_file_without_copying(spark, sample_data):
    (file,) = jobs.scan_catalog_receipts(spark, sample_data).inputFiles()
    assert file.endswith(f"{sample_data}/receipts.parquet")
