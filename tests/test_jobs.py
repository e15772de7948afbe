"""Jobs that write: files land where expected and read back unchanged."""

import glob
import os

from pyspark.sql import functions as F

from shirase.plans import exports, issues, pages, publish


def test_parse_job_writes_notices_rejects_and_status(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    status = issues.parse_issue_files_job(spark, base, scratch_dir)
    notices = spark.read.parquet(os.path.join(scratch_dir, "notices"))
    expected = issues.parse_issue_files(spark, base)
    assert notices.select(*issues.NOTICE_COLUMNS).exceptAll(expected).count() == 0
    assert expected.exceptAll(notices.select(*issues.NOTICE_COLUMNS)).count() == 0
    assert glob.glob(os.path.join(scratch_dir, "notices", "issue_date=*"))
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert rejects.where(F.col("reason").isNull()).count() == 0
    lines = issues.parse_notices(spark, base)
    assert rejects.count() + notices.count() == lines.count()
    assert status.exceptAll(issues.issue_status(spark, base)).count() == 0


def test_csv_files_round_trip_byte_for_byte(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    exports.write_notice_csv_job(spark, base, scratch_dir)
    expected = {(r["issue_id"].split("/")[1], r["issue_id"].rsplit("/", 1)[1]): r["csv"]
                for r in exports.write_notice_csv(spark, base).collect()}
    files = glob.glob(os.path.join(scratch_dir, "issue_date=*", "edition=*", "file=*", "part-*"))
    assert len(files) == len(expected)
    for f in files[:50]:
        key = (f.split("edition=")[1].split("/")[0], f.split("file=")[1].split("/")[0])
        with open(f, encoding="utf-8", newline="") as fh:
            assert fh.read() == expected[key]


def test_archive_job_round_trip(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    rows = pages.write_issue_archive_job(spark, base, scratch_dir)
    back = spark.read.parquet(os.path.join(scratch_dir, "archive"))
    assert back.select(*rows.columns).exceptAll(rows).count() == 0
    assert rows.exceptAll(back.select(*rows.columns)).count() == 0
    raw = spark.read.parquet(os.path.join(scratch_dir, "raw_html"))
    assert raw.select("html_key").distinct().count() == rows.select("html_key").distinct().count()


def test_posts_job_replaces_only_changed_paths(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    posts_dir = os.path.join(scratch_dir, "posts")
    files = lambda: {p: os.path.getmtime(p) for p in glob.glob(os.path.join(posts_dir, "path=*", "*.parquet"))}
    expected = sorted(map(tuple, publish.upsert_posts_job(spark, base, posts_dir).collect()))
    stored = lambda: sorted(map(tuple, spark.read.parquet(posts_dir).select("path", "content", "source").collect()))
    assert stored() == expected == sorted(map(tuple, publish.upsert_posts(spark, base).collect()))
    # The next run mends the one post that differs; the others keep their files.
    before, path = files(), expected[0][0]
    other = spark.createDataFrame([(path, "other", "site")], "path string, content string, source string")
    other.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("path").parquet(posts_dir)
    publish.upsert_posts_job(spark, base, posts_dir)
    assert stored() == expected
    assert len(before.keys() - files().keys()) == 1
    after = files()
    publish.upsert_posts_job(spark, base, posts_dir)
    assert files() == after


def test_outbox_job(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.1")
    out = publish.build_outbox_job(spark, base, os.path.join(scratch_dir, "outbox"))
    assert out.count() == publish.build_outbox(spark, base).count() > 0


def test_sheet_job_writes_one_folder_per_sheet(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    out = exports.write_by_municipality_job(spark, base, scratch_dir)
    expected = exports.write_by_municipality(spark, base)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    sheets = glob.glob(os.path.join(scratch_dir, "issue_file=*", "slice=*"))
    assert len(sheets) == expected.select("issue_id", "slice").distinct().count()


def test_daily_run_job_writes_each_stage(spark, data_root, scratch_dir):
    import datetime as dt

    from shirase.plans import daily

    base = os.path.join(data_root, "sf0.01")
    day = dt.date(2016, 11, 5)
    summary = {r["edition"]: r for r in daily.daily_run_job(spark, base, scratch_dir, day).collect()}
    notices = spark.read.parquet(os.path.join(scratch_dir, "notices"))
    assert notices.count() == sum(r["notices"] for r in summary.values()) > 0
    assert glob.glob(os.path.join(scratch_dir, "csv", "issue_date=2016-11-05", "edition=*", "file=*", "part-*"))
    assert os.path.isdir(os.path.join(scratch_dir, "status", "run_date=2016-11-05"))
    assert os.path.isdir(os.path.join(scratch_dir, "outbox", "run_date=2016-11-05"))


def test_calendar_takes_iso_strings_and_empty_ranges(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    a = exports.find_missing_issues(spark, base, "2016-11-01", "2016-11-30")
    editions = a.select("edition").distinct().count()
    assert a.count() == 30 * editions
    assert exports.find_missing_issues(spark, base, "2016-11-30", "2016-11-01").count() == 0
