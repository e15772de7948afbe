"""Reports, placeholders and counts of small made-up issues, with expected values worked out by hand."""

import datetime as dt
import os

from made_up_issues import LINE, issue_file, write_tables
from shirase.operators import publish as pb
from shirase.plans import exports, issues, pages, publish
from shirase.sources.tables import SCHEMAS


def tables(spark, folder):
    body = "■ 郡 内 ■\n◇都留市\n" + LINE + "\n仮二さん（かり） " + "長" * 20 + "。３日。８０歳。喪主は妻花さん、ｎｅｃ｜長男四さん。\n試験三さん（み） 町。３日。年。\n印のない行"
    return write_tables(spark, folder, [
        issue_file("e1", "2025-08-04", body), issue_file("e1", "2025-08-05", "休刊日"), issue_file("e1", "2025-08-06", "■ 郡 内 ■"),
    ])


def test_reports_of_an_issue(spark, scratch_dir):
    base = tables(spark, scratch_dir)
    first, second = exports.render_compact_report(spark, base).orderBy("rank").collect()
    assert (first.name_cell, first.age_cell, first.address_cell, first.relatives_cell) == ("試験一", "90", "都留市見本１", "")
    assert second.address_cell == "都留市" + "長" * 12 + "..."
    assert (second.relatives_cell, second.relatives_red) == ("妻花さん<br>nec｜長男四さん", True)
    full = {x.issue_id[-6:-4]: x.content for x in exports.render_full_table(spark, base).collect()}
    assert full["05"] == full["06"] == "データがありません。\n"
    assert "| 郡 内 | 都留市 | 試験一 | しけん・いち | 見本１ | ３日 | 90 | 農業 | - | - | - | - | - |\n" in full["04"]


def test_placeholders_and_summary(spark, scratch_dir):
    base = tables(spark, scratch_dir)
    posts = {x.path: x.content for x in exports.placeholder_posts(spark, base).collect()}
    assert posts.keys() == {f"_posts/e1/2025-08-0{d}-notice-info.md" for d in (5, 6)}
    assert 'title: "お悔やみ情報 (2025年08月05日 休刊日)"' in posts["_posts/e1/2025-08-05-notice-info.md"]
    assert "> 本日のお悔やみ情報はありません。\n" in posts["_posts/e1/2025-08-06-notice-info.md"]
    summary = {x.issue_date.day: (x.csv_rows, x.post_kind) for x in exports.export_issue_outputs(spark, base).collect()}
    assert summary == {4: (2, "report"), 5: (0, "holiday"), 6: (None, "nodata")}
    rejects = {(x.edition, x.month, x.reason): x.lines for x in issues.reject_summary(spark, base).collect()}
    assert rejects == {("e1", dt.date(2025, 8, 1), "no_age"): 1, ("e1", dt.date(2025, 8, 1), "no_marker"): 1}


def test_exported_csv_comes_back(spark, scratch_dir):
    """Records of any width, with columns in another order, quotes and line ends in fields."""
    base = tables(spark, scratch_dir)
    csv = exports.write_notice_csv(spark, base).where("rows > 0").first().csv
    wide = ",".join(f"x{i}" for i in range(20)) + ',氏名,年齢,関係者,会場\r\n' + "," * 20 + '"甲 ""乙""",80歳,"丙さん、丁さん","一\n二"\r\n' + "," * 20 + "戊, 70 ,,\n"
    files = [(1, "out/e1/2025-08-04.csv", "csv", dt.datetime(2025, 8, 5), csv), (2, "out/e2/20250804.csv", "csv", dt.datetime(2025, 8, 5), wide)]
    spark.createDataFrame(files, SCHEMAS["export_files"]).write.parquet(f"{base}/export_files.parquet")
    rows = {(x.file_id, x.row): x for x in publish.scan_notice_csv(spark, base).collect()}
    assert (rows[1, 0].name, rows[1, 0].age, rows[1, 1].relatives) == ("試験一", 90, ["妻花さん", "nec｜長男四さん"])
    assert (rows[2, 0].name, rows[2, 0].age, rows[2, 0].relatives, rows[2, 0].venue, rows[2, 0].region) == ('甲 "乙"', None, ["丙さん", "丁さん"], "一\n二", "")
    assert (rows[2, 1].name, rows[2, 1].age, rows[2, 1].relatives) == ("戊", 70, [])
    cells = publish.rebuild_reports_from_csv(spark, base).where("edition = 'e2'").orderBy("rank").collect()
    assert [(x.name_cell, x.age_cell, x.relatives_cell) for x in cells] == [("甲 &quot;乙&quot;", "", "丙さん<br>丁さん"), ("戊", "70", "")]


def test_restamped_heading(spark):
    old = "---\na: b\n---\n\n𠮷田𠮷男より # お悔やみ情報 (x)\n# お悔やみ情報 (2020年)文\n# お悔やみ情報 (2020年)"
    posts = spark.createDataFrame([("e1", dt.date(2025, 8, 4), old)], "edition string, post_date date, content string")
    assert pb.restamp(posts).first().content.endswith("---\n\n𠮷田𠮷男より # お悔やみ情報 (x)\n# お悔やみ情報 (2025年08月04日)文\n# お悔やみ情報 (2020年)")


def test_uncaptured_links(spark):
    page = lambda i, day, *urls: (i, "https://example.com/e1/", dt.datetime(2025, 8, day), "".join(f"<a href='{u}'>おくやみ（８月{day}日付）</a>" for u in urls))
    listing = spark.createDataFrame([page(1, 4, "/a", "/b", "/b"), page(2, 5, "/b", "/c"), page(3, 5, "/b")], SCHEMAS["listing_pages"])
    captured = spark.createDataFrame([(1, "x", "/a", dt.datetime(2025, 8, 4), "")], SCHEMAS["article_pages"])
    found = {x.url: (x.issue_date.day, x.listings, x.first_listed_at.day, x.last_listed_at.day) for x in pages.uncaptured(listing, captured).collect()}
    assert found == {"/b": (5, 3, 4, 5), "/c": (5, 1, 5, 5)}
