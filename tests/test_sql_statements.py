"""Queries whose result SQL can state exactly, checked against DuckDB."""

import math
import os

import duckdb
import pytest

from shirase.plans import exports, issues, pages, publish

CASES = {
    "scan_issue_files": (issues.scan_issue_files, issues.SCAN_ISSUE_FILES_SQL),
    "flag_holiday": (issues.flag_holiday, issues.FLAG_HOLIDAY_SQL),
    "find_missing_issues": (exports.find_missing_issues, exports.FIND_MISSING_ISSUES_SQL),
    "latest_capture_per_article": (pages.latest_capture_per_article, pages.LATEST_CAPTURE_PER_ARTICLE_SQL),
    "resolve_post_date": (publish.resolve_post_date, publish.RESOLVE_POST_DATE_SQL),
    "latest_version": (publish.latest_version, publish.LATEST_VERSION_SQL),
    "audit_publication": (publish.audit_publication, publish.AUDIT_PUBLICATION_SQL),
    "extract_issue_links": (pages.extract_issue_links, pages.EXTRACT_ISSUE_LINKS_SQL),
    "resolve_issue_date": (pages.resolve_issue_date, pages.RESOLVE_ISSUE_DATE_SQL),
    "latest_issues": (pages.latest_issues, pages.LATEST_ISSUES_SQL),
    "select_issue_by_date": (pages.select_issue_by_date, pages.SELECT_ISSUE_BY_DATE_SQL),
    "clean_unicode": (pages.clean_unicode, pages.CLEAN_UNICODE_SQL),
    "restamp_posts": (publish.restamp_posts, publish.RESTAMP_POSTS_SQL),
    "changed_posts": (publish.changed_posts, publish.CHANGED_POSTS_SQL),
    "publish_site_posts": (publish.publish_site_posts, publish.PUBLISH_SITE_POSTS_SQL),
    "upsert_posts": (publish.upsert_posts, publish.UPSERT_POSTS_SQL),
}
TABLES = ["issue_files", "article_pages", "listing_pages", "export_files", "site_commits", "publish_checks", "fetch_log"]


def normalize(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def duck_rows(base, sql, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(normalize(x) for x in r) for r in rel.fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_its_sql_statement(spark, data_root, name, which):
    base = os.path.join(data_root, which)
    query, sql = CASES[name]
    df = query(spark, base)
    got = sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=repr)
    assert got == duck_rows(base, sql, df.columns)
