"""Captured pages to issue links and issue texts, and the issue archive.

Functions taking ``(spark, base_dir)`` read ``listing_pages`` and
``article_pages`` under ``base_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shirase.operators import pages as pg
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import sinks
from shirase.sources.tables import read_table

# Default wanted date of the issue picker: a date every edition carries.
DEFAULT_WANTED = (dt.date(2021, 8, 4),)


def dated_links(listing_pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return pg.resolve_issue_date(pg.issue_links(listing_pages, profile))


def extract_issue_links(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Issue links of each listing page in page order, repeats kept."""
    return pg.issue_links(read_table(spark, base_dir, "listing_pages"), profile).select("page_id", "pos", "title", "url")


def resolve_issue_date(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Issue date of each link, the year inferred from the listing's capture date."""
    return dated_links(read_table(spark, base_dir, "listing_pages"), profile).select("page_id", "pos", "issue_date")


def pick_issues(links: DataFrame, listing_pages: DataFrame, wanted) -> DataFrame:
    """First listed link of each edition to each wanted date, or the first ten
    titles available.  Both picks are partial aggregations / group limits, so
    a busy edition never funnels all its links through one task."""
    ed = links.withColumn("edition", pg.listing_edition(F.col("page_url")))
    order = F.struct("page_fetched_at", "page_id", "pos")
    hits = ed.where(F.col("issue_date").isin(list(wanted))).groupBy("edition", "issue_date").agg(
        F.min_by(F.struct("page_id", "pos", "url"), order).alias("hit")
    )
    w = Window.partitionBy("edition").orderBy("page_fetched_at", "page_id", "pos")
    first_ten = (
        ed.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 10)
        .groupBy("edition")
        .agg(F.array_sort(F.collect_list(F.struct("_n", "title"))).alias("_avail"))
    )
    editions = listing_pages.select(pg.listing_edition(F.col("url")).alias("edition")).distinct()
    wanted_arr = F.array(*[F.lit(d).cast("date") for d in wanted]) if wanted else F.array().cast("array<date>")
    grid = editions.select("edition", F.explode(wanted_arr).alias("issue_date"))
    out = grid.join(hits, ["edition", "issue_date"], "left").join(first_ten, "edition", "left")
    available = F.when(
        F.col("hit").isNull(), F.coalesce(F.transform("_avail", lambda s: s["title"]), F.array().cast("array<string>"))
    ).otherwise(F.array().cast("array<string>"))
    return out.select(
        "edition", "issue_date",
        F.col("hit.page_id").alias("page_id"), F.col("hit.pos").alias("pos"), F.col("hit.url").alias("url"),
        available.alias("available"),
    )


def select_issue_by_date(spark: SparkSession, base_dir: str, wanted=DEFAULT_WANTED, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """For each edition and wanted date, the first listed link, or what was available."""
    listing = read_table(spark, base_dir, "listing_pages")
    return pick_issues(dated_links(listing, profile), listing, wanted)


def latest_issues(spark: SparkSession, base_dir: str, n: int = 1, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The first ``n`` issue links of each listing page, in page order."""
    if n < 1:
        raise ValueError("n must be at least 1")
    links = pg.issue_links(read_table(spark, base_dir, "listing_pages"), profile)
    return links.where(F.col("pos") < n).select("page_id", "pos", "title", "url")


def _spread_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured pages, dealt evenly to ``spark.sql.shuffle.partitions`` tasks.

    Parsing a page takes far longer than moving it, and captures may come in few
    or uneven files.
    """
    return read_table(spark, base_dir, "article_pages").repartition("capture_id")


def extract_main_content(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The column's element, its inner HTML and its text in each capture."""
    return pg.main_content(_spread_pages(spark, base_dir), profile)


def clean_unicode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture HTML normalised to NFC without replacement and control characters."""
    pages = read_table(spark, base_dir, "article_pages")
    return pages.select("capture_id", pg.clean_unicode(F.col("html")).alias("text"))


def _layout(spark, base_dir, profile):
    content = pg.main_content(_spread_pages(spark, base_dir), profile)
    return content.where(F.col("selector") == F.lit("p_textarea")).select(
        "capture_id", pg.layout_lines(F.col("inner_html"), profile.notice_marker).alias("lines")
    )


def _explode(df: DataFrame, col: str) -> DataFrame:
    out = df.select("capture_id", F.posexplode_outer(col).alias("pos", "line"))
    return out.where(F.col("pos").isNotNull())


def restore_layout(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Lines of each column rebuilt from its inner HTML."""
    return _explode(_layout(spark, base_dir, profile), "lines")


def merge_line_fragments(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Lines after joining runs of single-kanji fragments onto the next line."""
    merged = _layout(spark, base_dir, profile).select("capture_id", pg.merge_fragments(F.col("lines")).alias("lines"))
    return _explode(merged, "lines")


def _texts(spark, base_dir, profile):
    content = pg.main_content(_spread_pages(spark, base_dir), profile)
    return pg.issue_text(content, profile)


def filter_boilerplate(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Captured text without menu, copyright, postcode and phone lines."""
    # Filter on the cheap source column: a filter on the derived text would be
    # pushed below the projection and evaluate the whole chain twice.
    content = pg.main_content(_spread_pages(spark, base_dir), profile)
    found = content.where(F.col("selector").isNotNull())
    return pg.issue_text(found, profile).select("capture_id", F.col("filtered").alias("text"))


def html_to_issue_text(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean issue text of each capture, as the capture step stores it."""
    return _texts(spark, base_dir, profile).select("capture_id", "text")


def capture_stats(article_pages: DataFrame) -> DataFrame:
    """Per article: captures, distinct html versions, latest capture, first
    and last capture time.  Versions are counted on a SHA-256 of the html in
    two partial aggregations, so repeated captures of a hot article collapse
    on the map side."""
    versions = article_pages.groupBy("article_id", F.sha2("html", 256).alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("latest"),
        F.max(F.struct("fetched_at", "capture_id")).alias("latest_key"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    return versions.groupBy("article_id").agg(
        F.sum("n").alias("captures"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("latest", "latest_key").alias("latest_capture_id"),
        F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"),
    )


def latest_capture_per_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current capture per article with capture and version counts."""
    return capture_stats(read_table(spark, base_dir, "article_pages"))


def newest_links(links: DataFrame, key: str) -> DataFrame:
    """Each key's link from the listing fetched last, then with the smaller page id and position."""
    order = F.struct("page_fetched_at", (-F.col("page_id")).alias("p"), (-F.col("pos")).alias("q"))
    link = F.max_by(F.struct("issue_date", "title", "page_fetched_at", "page_id", "pos"), order)
    return links.groupBy(key).agg(link.alias("link")).select(key, "link.*")


def article_links(links: DataFrame, urls: DataFrame) -> DataFrame:
    """The newest link to each article; ``urls``: url, article_id.

    Links are reduced to one per url before the join, so an article that very
    many listings name costs no more than others.
    """
    return newest_links(newest_links(links, "url").join(urls.distinct(), "url"), "article_id")


def newest_captures(article_pages: DataFrame) -> DataFrame:
    """article_id with the capture_id, capture_url, fetched_at and html of its latest capture."""
    capture = F.struct("capture_id", F.col("url").alias("capture_url"), "fetched_at", "html")
    latest = F.max_by(capture, F.struct("fetched_at", "capture_id"))
    return article_pages.groupBy("article_id").agg(latest.alias("c")).select("article_id", "c.*")


def issue_archive(listing_pages: DataFrame, article_pages: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  day: dt.date | None = None) -> DataFrame:
    """One dated issue text per article reached by a listing link; with ``day``, of that date alone.

    Html never travels through the link join, and only the chosen captures go
    through the HTML helper.
    """
    best_link = article_links(dated_links(listing_pages, profile), article_pages.select("url", "article_id"))
    # Both sides are aggregates keyed by article_id, so the join needs no
    # further exchange; the article's fields pass through the HTML step.
    chosen = newest_captures(article_pages).join(best_link.select("article_id", "issue_date", "title"), "article_id")
    if day is not None:
        chosen = chosen.where(F.col("issue_date") == F.lit(day).cast("date"))
    keep = ("article_id", "capture_id", "capture_url", "fetched_at", "issue_date", "title")
    content = pg.main_content(chosen, profile, keep)
    return pg.issue_text(content, profile).select(
        "article_id", "issue_date", "title", "fetched_at", "text", "capture_url", "capture_id"
    )


def archive_rows(archive: DataFrame) -> DataFrame:
    """Archive text with its header, and the key the raw page is kept under."""
    header = F.concat(
        F.lit("取得日時: "), F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss"), F.lit("\n"),
        F.lit("タイトル: "), F.coalesce(F.col("title"), F.lit("")), F.lit("\n"),
        F.lit("日付: "), F.coalesce(F.date_format("issue_date", "yyyy-MM-dd"), F.lit("unknown")), F.lit("\n"),
        F.lit("=" * 50 + "\n\n"),
    )
    html_key = html_key_of(F.col("capture_url"), F.col("fetched_at"))
    return archive.select(
        "article_id", "issue_date", F.concat(header, F.col("text")).alias("archive_text"), html_key.alias("html_key")
    )


def html_key_of(url: F.Column, fetched_at: F.Column) -> F.Column:
    """Article id from ``/article/YYYY/MM/DD/<id>`` in the URL, else the capture time."""
    key = F.regexp_extract(url, r"/article/[0-9]{4}/[0-9]{2}/[0-9]{2}/([0-9]+)", 1)
    return F.when(key != F.lit(""), key).otherwise(F.date_format(fetched_at, "yyyyMMdd_HHmmss"))


def uncaptured(listing_pages: DataFrame, article_pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listed issue urls without a captured article, described by the newest listing page that names them."""
    links = dated_links(listing_pages, profile)
    missing = links.join(article_pages.select("url").distinct(), "url", "left_anti")
    newest = F.struct("page_fetched_at", -F.col("page_id"), -F.col("pos"))
    by_page = missing.groupBy("url", "page_id").agg(
        F.max("page_fetched_at").alias("listed_at"), F.max(F.struct(newest.alias("order"), "title", "issue_date")).alias("link")
    )
    return by_page.groupBy("url").agg(
        F.max("link").alias("link"), F.count("*").alias("listings"),
        F.min("listed_at").alias("first_listed_at"), F.max("listed_at").alias("last_listed_at"),
    ).select("url", "link.title", "link.issue_date", "listings", "first_listed_at", "last_listed_at")


def uncaptured_links(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Issues that listing pages link to but that were never captured, so that they can still be fetched."""
    return uncaptured(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "article_pages"), profile)


def capture_issue_archive(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One dated issue text per linked article, from its latest capture."""
    listing = read_table(spark, base_dir, "listing_pages")
    pages = read_table(spark, base_dir, "article_pages")
    return issue_archive(listing, pages, profile).select("article_id", "issue_date", "title", "fetched_at", "text")


def write_issue_archive(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Archive text with header and raw-page key of each linked article."""
    listing = read_table(spark, base_dir, "listing_pages")
    pages = read_table(spark, base_dir, "article_pages")
    return archive_rows(issue_archive(listing, pages, profile))


def write_issue_archive_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the archive (partitioned by issue_date) and the raw pages keyed
    by html_key under ``out_dir``; return the archive rows."""
    listing = read_table(spark, base_dir, "listing_pages")
    pages = read_table(spark, base_dir, "article_pages")
    archive = issue_archive(listing, pages, profile)
    rows = archive_rows(archive)
    sinks.write_table(rows, f"{out_dir}/archive", partition_by=["issue_date"], whole=True)
    raw = archive.select("capture_id").join(pages.select("capture_id", "html", "url", "fetched_at"), "capture_id")
    raw_rows = raw.select(html_key_of(F.col("url"), F.col("fetched_at")).alias("html_key"), "html")
    sinks.write_table(raw_rows.sortWithinPartitions("html_key"), f"{out_dir}/raw_html")
    return rows


# The result stated in SQL (DuckDB); the tests compare with it.
LATEST_CAPTURE_PER_ARTICLE_SQL = r"""
SELECT article_id,
       count(*) AS captures,
       count(DISTINCT html) AS versions,
       first(capture_id ORDER BY fetched_at DESC, capture_id DESC) AS latest_capture_id,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM article_pages
GROUP BY article_id
"""

# Issue links of each listing page, in page order (DuckDB).
EXTRACT_ISSUE_LINKS_SQL = r"""
WITH a AS (
  SELECT page_id, fetched_at,
         unnest(regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>.*?</a\s*>')) AS anchor,
         generate_subscripts(regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', '', 'g'), '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>.*?</a\s*>'), 1) AS k
  FROM listing_pages),
p AS (
  SELECT page_id, fetched_at, k,
         coalesce(nullif(regexp_extract(anchor, '(?is)^<a\s(?:(?:[^>"'']|"[^"]*"|''[^'']*'')*?\s)?href\s*=\s*"([^"]*)"', 1), ''),
                  nullif(regexp_extract(anchor, '(?is)^<a\s(?:(?:[^>"'']|"[^"]*"|''[^'']*'')*?\s)?href\s*=\s*''([^'']*)''', 1), ''),
                  nullif(regexp_extract(anchor, '(?is)^<a\s(?:(?:[^>"'']|"[^"]*"|''[^'']*'')*?\s)?href\s*=\s*([^\s"''>]+)', 1), '')) AS url,
         regexp_replace(regexp_replace(regexp_replace(anchor, '(?is)^<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>|</a\s*>$', '', 'g'),
                        '<[^>]*>', '', 'g'),
                        '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS title
  FROM a),
kept AS (
  SELECT page_id, fetched_at, k, title, url FROM p
  WHERE url IS NOT NULL AND starts_with(title, 'おくやみ（') AND contains(title, '日付）'))
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY k) - 1)::INTEGER AS pos, title, url, fetched_at
FROM kept
"""

# Issue date of each link, the year inferred from the listing's capture date (DuckDB).
RESOLVE_ISSUE_DATE_SQL = r"""
WITH l AS (""" + EXTRACT_ISSUE_LINKS_SQL + r"""),
m AS (SELECT page_id, pos, fetched_at,
             regexp_extract(translate(title, '０１２３４５６７８９', '0123456789'), '（([0-9]{1,2})月([0-9]{1,2})日付）', 1) AS mo,
             regexp_extract(translate(title, '０１２３４５６７８９', '0123456789'), '（([0-9]{1,2})月([0-9]{1,2})日付）', 2) AS d
      FROM l)
SELECT page_id, pos,
       CASE WHEN mo = '' THEN NULL ELSE try_strptime(
           CAST(CASE WHEN CAST(mo AS INTEGER) > month(fetched_at) THEN year(fetched_at) - 1 ELSE year(fetched_at) END
                AS VARCHAR) || '-' || lpad(mo, 2, '0') || '-' || lpad(d, 2, '0'), '%Y-%m-%d')::DATE END AS issue_date
FROM m
"""

# The first link of each listing page (n = 1) (DuckDB).
LATEST_ISSUES_SQL = "SELECT page_id, pos, title, url FROM (" + EXTRACT_ISSUE_LINKS_SQL + ") WHERE pos < 1"

# First listed link of each edition to the default wanted date, or the
# edition's first ten titles on a miss (DuckDB).
SELECT_ISSUE_BY_DATE_SQL = r"""
WITH d AS (""" + RESOLVE_ISSUE_DATE_SQL + r"""),
l AS (SELECT e.page_id, e.pos, e.title, e.url, e.fetched_at, d.issue_date,
             split_part(regexp_extract(lp.url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/([^?#]*)', 1), '/', 1) AS edition
      FROM (""" + EXTRACT_ISSUE_LINKS_SQL + r""") e
      JOIN d ON d.page_id = e.page_id AND d.pos = e.pos
      JOIN listing_pages lp ON lp.page_id = e.page_id),
eds AS (SELECT DISTINCT split_part(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/([^?#]*)', 1), '/', 1)
        AS edition FROM listing_pages),
hit AS (SELECT edition, issue_date,
               first(page_id ORDER BY fetched_at, page_id, pos) AS page_id,
               first(pos ORDER BY fetched_at, page_id, pos) AS pos,
               first(url ORDER BY fetched_at, page_id, pos) AS url
        FROM l WHERE issue_date = DATE '2021-08-04' GROUP BY edition, issue_date),
ten AS (SELECT edition, list(title ORDER BY fetched_at, page_id, pos) AS titles FROM l GROUP BY edition)
SELECT eds.edition, DATE '2021-08-04' AS issue_date, hit.page_id, hit.pos::INTEGER AS pos, hit.url,
       CASE WHEN hit.page_id IS NULL THEN coalesce(ten.titles[1:10], []::VARCHAR[]) ELSE []::VARCHAR[] END
           AS available
FROM eds LEFT JOIN hit ON hit.edition = eds.edition LEFT JOIN ten ON ten.edition = eds.edition
"""

# Capture html without control and replacement characters, in NFC (DuckDB).
CLEAN_UNICODE_SQL = r"""
SELECT capture_id, nfc_normalize(regexp_replace(html, '[\x00-\x1f\x{fffd}]', '', 'g')) AS text
FROM article_pages
"""
