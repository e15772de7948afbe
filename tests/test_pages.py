"""Captured listing and article pages: links, dates, content and layout.

All pages below are made up for the tests.
"""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shirase.functions.html import locate_content
from shirase.operators import pages as pg

LISTING = (
    "<html><body><nav>ホーム</nav><ul>"
    '<li><A HREF="https://paper.invalid/e1/article/2025/12/31/000000001">おくやみ（１２月３１日付）</A></li>'
    "<li><a>おくやみ（１２月３０日付）</a></li>"
    '<li><a href="https://paper.invalid/news/1">おくやみ（お知らせ）</a></li>'
    '<li><a href="https://paper.invalid/e1/article/2026/01/01/000000002">\n  おくやみ（1月1日付）　</a></li>'
    '<li><a href="https://paper.invalid/e1/article/2025/12/31/000000001"><span>おくやみ（１２月３１日付）</span></a></li>'
    '<li><a href="https://paper.invalid/e1/article/2026/02/30/000000003">おくやみ（２月３０日付）</a></li>'
    "</ul></body></html>"
)


def listing_df(spark, fetched):
    return spark.createDataFrame(
        [(1, "https://paper.invalid/e1/list/notices?page=1", fetched, LISTING)],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    )


def test_issue_links_keep_order_and_repeats(spark):
    links = pg.issue_links(listing_df(spark, dt.datetime(2026, 1, 2, 6, 0))).orderBy("pos").collect()
    assert [r["pos"] for r in links] == [0, 1, 2, 3]
    assert [r["title"] for r in links] == [
        "おくやみ（１２月３１日付）", "おくやみ（1月1日付）", "おくやみ（１２月３１日付）", "おくやみ（２月３０日付）"]
    assert links[0]["url"] == links[2]["url"]


@pytest.mark.parametrize("fetched, expected", [
    (dt.datetime(2026, 1, 2, 6, 0), [dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2025, 12, 31), None]),
    (dt.datetime(2025, 12, 31, 6, 0), [dt.date(2025, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 12, 31), None]),
])
def test_issue_dates_infer_the_year(spark, fetched, expected):
    links = pg.resolve_issue_date(pg.issue_links(listing_df(spark, fetched))).orderBy("pos").collect()
    assert [r["issue_date"] for r in links] == expected


ARTICLE = (
    "<html><head><script>var s='</p>';</script><style>p{}</style></head><body>"
    "<header><ul><li>ホーム</li><li>ログアウト</li></ul></header>"
    '<div id="p_textarea"><p>■　甲　府<br>■<br>試<br>験<br>太郎さん（しけん・たろう）　見本町１。３日。９０歳。'
    "<br>末尾の行です。架空一さん（かくう・いち）　見本２。４日。８１歳。<br></p><div>unclosed"
    "</div></div><footer><p>Copyright 見本</p></footer></body></html>"
)


def test_locate_content_prefers_the_column_element():
    selector, inner, content = locate_content(ARTICLE, "p_textarea", ("article",))
    assert selector == "p_textarea"
    assert inner.startswith("<p>■　甲　府<br>") and inner.endswith("</div>")
    assert "var s" not in content and "Copyright" not in content


def test_locate_content_falls_back_to_selectors_and_body():
    assert locate_content("<html><body><article><p>本文</p></article></body></html>", "p_textarea", ("article",))[0] == "article"
    assert locate_content("<html><body><div class='x'>本文</div>", "p_textarea", ("article",))[0] == "body"
    assert locate_content("<html><body>  </body></html>", "p_textarea", ("article",)) == (None, None, None)


def test_html_route_rebuilds_lines(spark):
    pages = spark.createDataFrame([(7, ARTICLE)], "capture_id bigint, html string")
    content = pg.main_content(pages)
    out = pg.issue_text(content).select(
        "capture_id", "text",
        pg.merge_fragments(pg.layout_lines(F.col("inner_html"))).alias("merged"),
    ).collect()[0]
    assert out["merged"][0] == "■ 甲 府"
    assert out["merged"][2] == "試験太郎さん（しけん・たろう） 見本町１。３日。９０歳。"
    assert out["merged"][3] == "末尾の行です。"
    # Too little would remain after the filter, so the text is kept unchanged.
    assert out["text"].splitlines()[0] == "■ 甲 府 ■"


def test_boilerplate_filter_drops_menu_lines_when_enough_remains(spark):
    body = "\n".join(["ホーム", "〒４００-００００ 見本", "(055)000", "Copyright x"] + ["見本の本文行です。" * 3] * 5)
    df = spark.createDataFrame([(body,)], "t string")
    out = df.select(pg.boilerplate_filter(F.col("t")).alias("x")).collect()[0]["x"]
    assert out.splitlines() == ["見本の本文行です。" * 3] * 5


def test_clean_unicode_is_nfc_and_idempotent(spark):
    # Decomposed kana, a replacement character and control characters, made up.
    raw = "が�き\x01\n\tく"
    df = spark.createDataFrame([(raw,)], "t string")
    once = df.select(pg.clean_unicode(F.col("t")).alias("t"))
    twice = once.select(pg.clean_unicode(F.col("t")).alias("t"))
    assert once.collect()[0]["t"] == "がきく"
    assert twice.collect()[0]["t"] == "がきく"


def test_pages_become_objects_a_few_at_a_time(spark):
    assert [len(x) for x in pg.in_parts(pa.array(range(150)))] == [64, 64, 22]
    pages = spark.range(150).coalesce(1).selectExpr("id capture_id", "concat('<body><p>\t', id, '</p></body>') html")
    found = pg.main_content(pages).orderBy("capture_id").collect()
    assert [(x.capture_id, x.selector, x.content) for x in found] == [(i, "body", str(i)) for i in range(150)]
    cleaned = pages.select("capture_id", pg.clean_unicode(F.col("html")).alias("text")).orderBy("capture_id").collect()
    assert [tuple(x) for x in cleaned] == [(i, f"<body><p>{i}</p></body>") for i in range(150)]
