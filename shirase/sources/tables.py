"""Reading the archive's tables.

Each table is one Parquet dataset under a base folder, named after the table.
Schemas are declared so that a job never infers types from data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gazetteer": "municipality string, region string, prefix_known boolean",
    "recipients": "entry string",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "article_pages": "capture_id bigint, article_id string, url string, fetched_at timestamp_ntz, html string",
    "issue_files": "path string, landed_at timestamp_ntz, text string",
    "export_files": "file_id bigint, path string, kind string, created_at timestamp_ntz, content string",
    "site_commits": "commit_id bigint, path string, committed_at timestamp_ntz, content string",
    "publish_checks": (
        "check_id bigint, issue_date date, url string, started_at timestamp_ntz, "
        "marker string, optional_markers array<string>"
    ),
    "fetch_log": (
        "fetch_id bigint, check_id bigint, url string, attempt int, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
