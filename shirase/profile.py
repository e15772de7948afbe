"""Parameters of a notice column: markers, keywords, defaults and limits.

A :class:`Profile` gathers every value the jobs would otherwise hard-code, so
another paper's column can be processed by passing a different profile.  The
default profile describes the Yamanashi obituary column the library was built
for.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    # Words that mark an issue without a column (holiday, nothing published).
    holiday_keywords: tuple[str, ...] = ("休刊日", "掲載はありません", "掲載なし")

    # Marker between a person's name and the reading in parentheses.
    notice_marker: str = "さん（"

    # Occupation text containing one of these is a kin or mourner remark.
    occupation_kin_words: tuple[str, ...] = (
        "喪主", "長男", "長女", "次男", "次女", "夫", "妻", "父", "母",
    )

    # Venue keywords, in priority order.
    venue_keywords: tuple[str, ...] = ("ホール", "会館", "セレモニー")
    # Caption of the map link that follows a venue name.
    map_caption: str = "(斎場の地図はこちら)"

    # Relatives: clauses with these words are service details, not people.
    relative_skip_words: tuple[str, ...] = ("通夜", "告別式", "会場")
    relative_person_words: tuple[str, ...] = ("さん", "氏")

    # Watch list: a notice naming a watch word ranks first, then notices in
    # the watched municipality.
    watch_words: tuple[str, ...] = ("NEC", "ＮＥＣ")
    watched_municipality: str = "中央市"
    # Case-insensitive ASCII pattern that colours a report's relatives cell.
    report_watch_pattern: str = "(?i)nec"

    # Default section: the city whose notices are printed first, often
    # without a heading.
    default_region: str = "甲 府"
    default_municipality: str = "甲府市"
    # A heading containing all of these characters is the default city's;
    # under it a blank municipality or the bare name becomes the default city.
    default_region_chars: tuple[str, ...] = ("甲", "府")
    default_city_bare: str = "甲府"
    # Region heading that names no single municipality.
    regionless_heading: str = "峡北・甲斐"

    # Boilerplate lines of the captured site (whole-line matches).
    boilerplate_lines: tuple[str, ...] = (
        "音声読み上げ", "写真画像を拡大する", "斎場の地図はこちら", "ホーム",
        "ログアウト", "記事スクラップ", "マイニュースメール", "見本日報社",
    )
    boilerplate_min_chars: int = 100

    # Selectors tried, in order, after the column's own element.
    content_selectors: tuple[str, ...] = (
        "article", ".article-body", ".news-body", ".content-body", "#main-content",
        ".main-content", ".article-content", "#article", ".post-content",
    )
    content_element_id: str = "p_textarea"
    capture_failure_text: str = "お悔やみ情報を取得できませんでした"

    # Listing titles.
    link_prefix: str = "おくやみ（"
    link_marker: str = "日付）"

    # Site publication.
    post_slug: str = "notice-info"
    post_categories: str = "[obituary, news]"
    post_tags: str = "[お悔やみ, 訃報, 山梨]"
    post_author: str = "お悔やみ情報bot"
    publication_wait_seconds: int = 600
    digest_max_chars: int = 950


DEFAULT_PROFILE = Profile()

# Japanese CSV headers of the 13 notice columns, in file order, paired with
# the column names used in tables.
NOTICE_CSV_COLUMNS: tuple[tuple[str, str], ...] = (
    ("地域", "region"),
    ("市町村", "municipality"),
    ("氏名", "name"),
    ("ふりがな", "reading"),
    ("住所", "address"),
    ("死亡日", "death_date"),
    ("年齢", "age"),
    ("職歴・属性", "occupation"),
    ("喪主", "chief_mourner"),
    ("関係者", "relatives"),
    ("通夜", "wake"),
    ("告別式", "funeral"),
    ("会場", "venue"),
)

__all__ = ["Profile", "DEFAULT_PROFILE", "NOTICE_CSV_COLUMNS"]
