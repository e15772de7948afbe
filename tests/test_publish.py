"""Exports, posts, publication checks and messages.  All content is made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shirase.operators import publish as pb
from shirase.operators import reports as rp

NOTICE_SCHEMA = (
    "issue_id string, issue_date date, seq int, region string, municipality string, name string, reading string, "
    "address string, death_date string, age int, occupation string, chief_mourner string, relatives array<string>, "
    "wake string, funeral string, venue string, priority int, rank int"
)


def test_notice_csv_round_trips_through_the_reader(spark):
    d = dt.date(2025, 8, 4)
    notices = spark.createDataFrame([
        ("i1", d, 0, "甲 府", "甲府市", "試験\"一", "よみ", "甲府市見本,1", "３日", None, "元会社員\n嘱託", "",
         [], "", "６日正午", "見本ホール", 3, 2),
        ("i1", d, 1, "峡 中", "中央市", "仮名二", "よみ", "例示２", "４日", 85, "", "長男一さん、長女二さん",
         ["長男一さん", "長女二さん"], "５日", "", "", 1, 1),
    ], NOTICE_SCHEMA)
    status = spark.createDataFrame([("i1", d, "ok")], "issue_id string, issue_date date, outcome string")
    csv = rp.notice_csv(notices, status).collect()[0]
    assert csv["rows"] == 2
    assert csv["csv"].startswith("\ufeff地域,市町村,氏名")
    exports = spark.createDataFrame([(1, "out/e1/2025/08/notices_20250804_060000.csv", "csv",
                                      dt.datetime(2025, 8, 4, 6), csv["csv"])],
                                    "file_id bigint, path string, kind string, created_at timestamp_ntz, content string")
    back = pb.csv_records(exports).orderBy("row").collect()
    assert [r["name"] for r in back] == ["仮名二", "試験\"一"]
    assert back[1]["address"] == "甲府市見本,1" and back[1]["occupation"] == "元会社員\n嘱託"
    assert back[1]["age"] is None and back[0]["age"] == 85
    assert back[0]["relatives"] == ["長男一さん", "長女二さん"] and back[1]["relatives"] == []


def test_header_only_csv_gives_no_rows(spark):
    exports = spark.createDataFrame([(1, "out/e1/x.csv", "csv", dt.datetime(2025, 1, 1), "\ufeff" + rp.CSV_HEADER + "\n")],
                                    "file_id bigint, path string, kind string, created_at timestamp_ntz, content string")
    assert pb.csv_records(exports).count() == 0


def test_restamp_replaces_front_matter_and_first_heading(spark):
    content = "---\ntitle: old\n---\n\n# お悔やみ情報 (2020年01月01日)\n本文\n# お悔やみ情報 (2020年01月01日)\n"
    md = spark.createDataFrame([("e1", dt.date(2025, 8, 4), content)], "edition string, post_date date, content string")
    row = pb.restamp(md).collect()[0]
    assert row["path"] == "_posts/e1/2025-08-04-notice-info.md"
    assert row["content"].startswith('---\nlayout: post\ntitle: "お悔やみ情報 (2025年08月04日)"\ndate: 2025-08-04 00:00:00 +0900\n')
    body = row["content"].split("---\n\n", 1)[1]
    assert body == "# お悔やみ情報 (2025年08月04日)\n本文\n# お悔やみ情報 (2020年01月01日)\n"


def test_unterminated_front_matter_is_kept(spark):
    content = "---\ntitle: old\n# お悔やみ情報 (2020年01月01日)\n"
    md = spark.createDataFrame([("e1", dt.date(2025, 8, 4), content)], "edition string, post_date date, content string")
    body = pb.restamp(md).collect()[0]["content"].split("---\n\n", 1)[1]
    assert body == "---\ntitle: old\n# お悔やみ情報 (2025年08月04日)\n"


def test_recipients_are_cleaned_and_flagged(spark):
    # Recipient ids are made up.
    good = "U" + "a" * 32
    entries = [(f'"{good}"',), (f"  {good} ",), ("Ub,  Uc",), ("",), (" , ",), ("R" + "F" * 32,)]
    ids = {r["recipient"]: r["recipient_valid"] for r in pb.recipient_ids(spark.createDataFrame(entries, "entry string")).collect()}
    assert ids == {good: True, "Ub": False, "Uc": False, "R" + "F" * 32: True}


def test_outbox_payload_is_json_per_recipient(spark):
    digests = spark.createDataFrame([(1, "m1"), (2, None), (3, "m3")], "check_id bigint, message string")
    audit = spark.createDataFrame([(1, True), (2, True), (3, False)], "check_id bigint, confirmed boolean")
    recips = spark.createDataFrame([("U" + "0" * 32 + ",Ux",)], "entry string")
    rows = pb.outbox(digests, audit, recips).collect()
    assert sorted(r["recipient"] for r in rows) == ["U" + "0" * 32, "Ux"]
    for r in rows:
        assert json.loads(r["payload"]) == {"to": r["recipient"], "messages": [{"type": "text", "text": "m1"}]}


def test_digest_mean_rounds_like_python(spark):
    checks = spark.createDataFrame([(1, dt.date(2025, 8, 4), "https://site.invalid/e1/posts/2025/08/04/x/")],
                                   "check_id bigint, issue_date date, url string")
    records = spark.createDataFrame([(9, 80, "甲府市"), (9, 80, "甲府市"), (9, 80, ""), (9, 81, "中央市")],
                                    "file_id bigint, age int, municipality string")
    newest = spark.createDataFrame([("e1", dt.date(2025, 8, 4), 9)], "edition string, post_date date, file_id bigint")
    msg = pb.digests(checks, records, newest).collect()[0]["message"]
    assert "- 平均年齢: 80.2歳" in msg and "- 総人数: 4名" in msg
    assert msg.endswith("市町村別人数\n- 中央市: 1名\n- 甲府市: 2名")


def test_upsert_replaces_only_changed_paths(spark):
    commits = spark.createDataFrame([
        (1, "p1", dt.datetime(2025, 1, 1), "old1"), (2, "p1", dt.datetime(2025, 1, 2), "new1"),
        (3, "p2", dt.datetime(2025, 1, 1), "same2"),
    ], "commit_id bigint, path string, committed_at timestamp_ntz, content string")
    posts = spark.createDataFrame([("p1", "new1"), ("p2", "other2"), ("p3", "fresh3")], "path string, content string")
    ch = {r["path"]: r["change"] for r in pb.changed(posts, commits).collect()}
    assert ch == {"p2": "changed", "p3": "new"}
    site = {r["path"]: (r["content"], r["source"]) for r in pb.upsert(pb.changed(posts, commits), commits).collect()}
    assert site == {"p1": ("new1", "site"), "p2": ("other2", "run"), "p3": ("fresh3", "run")}
    again = pb.upsert(pb.changed(posts, commits), commits)
    site_commits = again.select(F.lit(9).cast("bigint").alias("commit_id"), "path",
                                F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("committed_at"), "content")
    assert pb.changed(posts, site_commits).count() == 0


def test_latest_version_overall_and_ties(spark):
    rows = [
        (1, "out/e1/2025/08/notices_20250804_060000.csv", "csv", dt.datetime(2025, 8, 4, 6)),
        (2, "out/e1/2025/08/notices_20250804_070000.csv", "csv", dt.datetime(2025, 8, 4, 7)),
        (3, "out/e2/2025/08/notices_20250804_070000.csv", "csv", dt.datetime(2025, 8, 4, 7)),
        (4, "out/e1/report_latest.md", "md", dt.datetime(2025, 8, 1)),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, path string, kind string, created_at timestamp_ntz")
    dated = pb.post_dates(df, as_of=dt.date(2026, 12, 31)).withColumn("edition", F.split("path", "/").getItem(1))
    overall = pb.newest(dated, ()).collect()
    assert [(r["file_id"], r["path"]) for r in overall] == [(3, "out/e2/2025/08/notices_20250804_070000.csv")]
    per = {(r["edition"], r["kind"], r["post_date"]): r["file_id"] for r in pb.newest(dated).collect()}
    assert per == {("e1", "csv", dt.date(2025, 8, 4)): 2, ("e2", "csv", dt.date(2025, 8, 4)): 3,
                   ("e1", "md", dt.date(2026, 12, 31)): 4}
