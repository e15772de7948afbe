"""Jobs run twice: what a later capture has changed replaces what was written before."""

import datetime as dt
import os

import pytest

from made_up_issues import LINE, issue_file, write_tables
from shirase.plans import daily, exports, issues, publish
from shirase.sources.tables import SCHEMAS

HOLIDAY = "本日は休刊日です。"


@pytest.fixture()
def twice(spark, scratch_dir):
    """Tables of two issues, and the same after a recapture found the second to be a holiday."""
    first = [issue_file("e1", "2025-08-04", LINE), issue_file("e1", "2025-08-05", LINE)]
    return [
        write_tables(spark, os.path.join(scratch_dir, name), files)
        for name, files in (("before", first), ("after", [*first, issue_file("e1", "2025-08-05", HOLIDAY, landed=2)]))
    ]


def test_parse_job(spark, scratch_dir, twice):
    out = os.path.join(scratch_dir, "out")
    counts = [{x.issue_date.day: (x.entries, x.outcome) for x in issues.parse_issue_files_job(spark, base, out).collect()} for base in twice]
    assert counts == [{4: (1, "ok"), 5: (1, "ok")}, {4: (1, "ok"), 5: (0, "holiday")}]
    assert [x.issue_date.day for x in spark.read.parquet(f"{out}/notices").collect()] == [4]


def test_export_job(spark, scratch_dir, twice):
    out = os.path.join(scratch_dir, "out")
    kinds = [{x.issue_date.day: (x.csv_rows, x.post_kind) for x in exports.export_issue_outputs_job(spark, base, out).collect()} for base in twice]
    assert kinds == [{4: (1, "report"), 5: (1, "report")}, {4: (1, "report"), 5: (0, "holiday")}]
    posts = {x.path: x.value for x in spark.read.text(f"{out}/posts", wholetext=True).collect()}
    assert len(posts) == 2 and sum("休刊日" in x for x in posts.values()) == 1


def test_sheet_job(spark, scratch_dir, twice):
    out = os.path.join(scratch_dir, "out")
    issues_with_sheets = [exports.write_by_municipality_job(spark, base, out).select("issue_id").distinct().count() for base in twice]
    assert issues_with_sheets == [2, 1]


def test_backfill_job(spark, scratch_dir, twice):
    out = os.path.join(scratch_dir, "out")
    exports.backfill_issue_range_job(spark, twice[0], out, "2025-08-01", "2025-08-31")
    found = exports.backfill_issue_range_job(spark, twice[1], out, "2025-08-05", "2025-08-06").orderBy("issue_date").collect()
    assert [(x.present, x.notices) for x in found] == [(True, 0), (False, None)]
    assert [x.issue_date.day for x in exports.backfilled_notices(spark, out).collect()] == [4]


def test_a_day_without_notices(spark, scratch_dir, twice):
    for name in ("listing_pages", "article_pages", "export_files", "site_commits", "publish_checks", "fetch_log", "recipients"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{twice[0]}/{name}.parquet")
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{twice[1]}/{name}.parquet")
    out, day = os.path.join(scratch_dir, "out"), dt.date(2025, 8, 5)
    found = [daily.daily_run_job(spark, base, out, day).first() for base in twice]
    assert [(x.notices, x.holidays, x.posts) for x in found] == [(1, 0, 1), (0, 1, 1)]
    assert spark.read.schema(issues.NOTICE_SCHEMA).parquet(f"{out}/notices").count() == 0


def test_publishing_without_new_input(spark, data_root, scratch_dir):
    base, out = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "posts")
    first = publish.publish_site_posts_job(spark, base, out)
    assert first.count() == publish.publish_site_posts(spark, base).count() > 0
    assert publish.publish_site_posts_job(spark, base, out).count() == 0
    assert spark.read.parquet(out).count() == first.count()
