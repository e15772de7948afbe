"""A small invented issue and single-rule edge cases, parsed end to end.

Every name, place and person below is made up for the tests.
"""

import datetime as dt
import os

import pytest

from shirase.plans import issues as iq
from shirase.sources.tables import read_table

HEADER = "取得日時: 2025-08-04 06:00:00\nタイトル: おくやみ（８月４日付）\n日付: 2025-08-04\n" + "=" * 50 + "\n\n"
GOLDEN = "\n".join([
    "■　甲　府　■",
    "試験太郎さん（しけん・たろう）　見本町１。３日。９０歳。",
    "■　峡　中　■",
    "　◇中央市　",
    "仮名花子さん（かめい・はなこ）　元ＡＢＣ商事勤務。例示２の３。７月３１日。８５歳。"
    "通夜５日午後６時、告別式６日正午、例示の見本ホール(斎場の地図はこちら)。"
    "農業仮名三郎さんの母。喪主は長男一郎（いちろう）さん、長女春子（はるこ）さん。",
    "■　郡　内　■",
    "　◇都留市　",
    "架空次郎さん（かくう・じろう）　模擬４。２日。７１歳。告別式７日午前１１時、模擬の見本聖苑(斎場の地図はこちら)。"
    "喪主は長男でＮＥＣ勤務四郎（しろう）さん。",
])
N = "試験一さん（よみ） "
T = "見本。３日。９０歳。"


@pytest.fixture(scope="module")
def gazetteer(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "gazetteer")


def issue_files(spark, bodies):
    rows = [(f"inbox/e900/2025/08/notices_{i:08d}.txt", dt.datetime(2025, 8, 4, 6, 0), HEADER + b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, text string")


def parse(spark, gazetteer, body):
    return [r.asDict() for r in iq.parse_issue_table(issue_files(spark, [body]), gazetteer).orderBy("seq").collect()]


def test_golden_issue(spark, gazetteer):
    rows = parse(spark, gazetteer, GOLDEN)
    assert [r["name"] for r in rows] == ["試験太郎", "仮名花子", "架空次郎"]
    a, b, c = rows
    assert (a["region"], a["municipality"], a["address"], a["age"], a["priority"], a["rank"]) == (
        "甲 府", "甲府市", "甲府市見本町１", 90, 3, 3)
    assert (b["region"], b["municipality"], b["occupation"], b["death_date"], b["wake"], b["funeral"], b["venue"]) == (
        "峡 中", "中央市", "元ABC商事勤務", "７月３１日", "５日午後６時", "６日正午", "例示の見本ホール")
    assert b["chief_mourner"] == "長男一郎（いちろう）さん、長女春子（はるこ）さん"
    assert b["relatives"] == ["長男一郎（いちろう）さん", "長女春子（はるこ）さん", "農業仮名三郎さんの母"]
    assert (b["priority"], b["rank"]) == (2, 2)
    assert (c["region"], c["municipality"], c["venue"], c["funeral"], c["wake"]) == ("郡 内", "都留市", "", "７日午前１１時", "")
    assert c["chief_mourner"] == "長男でNEC勤務四郎（しろう）さん"
    assert (c["priority"], c["rank"]) == (1, 1)
    assert all(r["issue_date"] == dt.date(2025, 8, 4) for r in rows)


def test_golden_issue_packed_on_one_line(spark, gazetteer):
    packed = GOLDEN.replace("\n", "")
    rows = parse(spark, gazetteer, packed)
    assert [r["name"] for r in rows] == ["試験太郎", "仮名花子", "架空次郎"]
    assert [r["municipality"] for r in rows] == ["甲府市", "中央市", "都留市"]


@pytest.mark.parametrize("body, field, expected", [
    (N + "農業。元町議。" + T, "occupation", "農業"),
    (N + "見本。９０歳。喪主は妻花さん。", "death_date", "９０歳"),
    (N + "元保母。" + T, "occupation", ""),
    ("☆（字の説明）" + N + T, "name", "試験一"),
    (N + T + "通夜祭５日午後６時。", "wake", "祭５日午後６時"),
    (N + T + "見本会館、見本ホール。", "venue", "見本ホール"),
    (N + T + "喪主は親族一同。", "chief_mourner", "親族一同。"),
    (N + T + "喪主は親族一同。", "relatives", []),
    (N + T + "甲さん、甲氏、乙さんの父。", "relatives", ["甲さん", "乙さんの父"]),
    ("◇中央市" + N + T, "municipality", "中央市"),
    ("◇甲州市仮一さん（よみ） " + T, "municipality", "甲州市"),
    ("■ 峡 南 ■\n◇市川三郷町\n" + N + T, "region", "峡 東"),
    ("■ 郡 内 ■\n◇東京都\n" + N + T, "region", "郡 内"),
    ("◇北杜市\n■ 峡 中 ■\n" + N + T, "municipality", "峡中"),
    (N + T, "region", "甲 府"),
    (N + T, "address", "甲府市見本"),
    ("■ 甲 府\n■\n" + N + T, "region", "甲 府"),
])
def test_edge_case_field(spark, gazetteer, body, field, expected):
    rows = parse(spark, gazetteer, body)
    assert len(rows) == 1
    assert rows[0][field] == expected


@pytest.mark.parametrize("body, reason", [
    (N + "見本。３日。９０歳", "few_parts"),
    (N + "見本。３日。不詳。", "no_age"),
    ("見本のお知らせです。", "no_marker"),
])
def test_rejected_lines_carry_a_reason(spark, gazetteer, body, reason):
    issues = iq.current_issues(issue_files(spark, [body]))
    lines = iq.parsed_lines(issues, gazetteer).collect()
    assert [r["reason"] for r in lines] == [reason]


def test_inline_mark_without_known_prefix_loses_the_notice(spark, gazetteer):
    assert parse(spark, gazetteer, "◇甲州市" + N + T) == []


def test_holiday_issue_has_no_notices_and_holiday_status(spark, gazetteer):
    files = issue_files(spark, [N + T + "\n明日は休刊日です。"])
    issues = iq.current_issues(files)
    assert iq.notices_from_issues(issues, gazetteer).count() == 0
    assert issues.select("holiday").collect()[0][0] is True


def test_glued_heading_stays_on_the_notice_line(spark, gazetteer):
    rows = parse(spark, gazetteer, "■ 甲 府 ■" + N + T + "■ 郡 内 ■◇都留市" + N + T)
    assert [(r["region"], r["municipality"]) for r in rows] == [("甲 府", "甲府市"), ("甲 府", "都留市")]


def test_context_never_crosses_issues(spark, gazetteer):
    files = issue_files(spark, ["■ 郡 内 ■\n◇都留市\n" + N + T, N + T])
    rows = iq.parse_issue_table(files, gazetteer).orderBy("issue_id").collect()
    assert [(r["region"], r["municipality"]) for r in rows] == [("郡 内", "都留市"), ("甲 府", "甲府市")]


def test_result_does_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    files = read_table(spark, base, "issue_files")
    gaz = read_table(spark, base, "gazetteer")
    a = iq.parse_issue_table(files, gaz)
    b = iq.parse_issue_table(files.repartition(13), gaz)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# The same invented issue as captured HTML: one line, <br> breaks, map links.
GOLDEN_HTML = (
    '<html><body><div id="p_textarea"><p>■　甲　府　■<br>'
    "試験太郎さん（しけん・たろう）　見本町１。３日。９０歳。<br><br>"
    "■　峡　中　■<br>　◇中央市　<br>"
    "仮名花子さん（かめい・はなこ）　元ＡＢＣ商事勤務。例示２の３。７月３１日。８５歳。"
    '通夜５日午後６時、告別式６日正午、例示の見本ホール(<a href="https://example.com/1">斎場の地図はこちら</a>)。'
    "農業仮名三郎さんの母。喪主は長男一郎（いちろう）さん、長女春子（はるこ）さん。<br><br>"
    "■　郡　内　■<br>　◇都留市　<br>"
    "架空次郎さん（かくう・じろう）　模擬４。２日。７１歳。"
    '告別式７日午前１１時、模擬の見本聖苑(<a href="https://example.com/2">斎場の地図はこちら</a>)。'
    "喪主は長男でＮＥＣ勤務四郎（しろう）さん。</p><!-- end --></div></body></html>"
)


def test_html_and_text_routes_give_the_same_notices(spark, gazetteer):
    from shirase.operators import pages as pg

    pages = spark.createDataFrame([(1, GOLDEN_HTML)], "capture_id bigint, html string")
    text = pg.issue_text(pg.main_content(pages)).collect()[0]["text"]
    from_html = parse(spark, gazetteer, text)
    from_text = parse(spark, gazetteer, GOLDEN)
    cols = ["name", "region", "municipality", "address", "age", "occupation", "chief_mourner", "relatives",
            "wake", "funeral", "venue", "priority", "rank"]
    assert [[r[c] for c in cols] for r in from_html] == [[r[c] for c in cols] for r in from_text]
