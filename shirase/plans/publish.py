"""Earlier exports to site posts, digests, publication audits and messages.

Functions taking ``(spark, base_dir)`` read ``export_files``,
``site_commits``, ``publish_checks``, ``fetch_log`` and ``recipients``.
Jobs never read the clock: the run date is the ``as_of`` parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import publish as pb
from shirase.operators import region as rg
from shirase.operators import reports as rp
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import sinks
from shirase.sources.tables import read_table

# Default run date: the last day of the archive.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def dated_exports(export_files: DataFrame, explicit=None, infer: bool = True, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pb.post_dates(export_files, explicit, infer, as_of).withColumn("edition", pb.second_segment(F.col("path")))


def scan_notice_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notice rows reloaded from exported CSV files."""
    return pb.csv_records(read_table(spark, base_dir, "export_files"))


def resolve_post_date(spark: SparkSession, base_dir: str, explicit=None, infer: bool = True, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Date of each export artifact: explicit, inferred from the name, or the run date."""
    ex = pb.post_dates(read_table(spark, base_dir, "export_files"), explicit, infer, as_of)
    return ex.select("file_id", "post_date")


def latest_version(spark: SparkSession, base_dir: str, keys=("edition", "kind", "post_date"), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest artifact per edition, kind and date (or per other keys, or overall)."""
    ex = dated_exports(read_table(spark, base_dir, "export_files"), as_of=as_of)
    return pb.newest(ex, keys)


def newest_reports(export_files: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest report (kind md) per edition and date, with its content."""
    ex = dated_exports(export_files, as_of=as_of)
    latest = pb.newest(ex, ("edition", "kind", "post_date")).where(F.col("kind") == F.lit("md"))
    return latest.join(ex.select("file_id", "content"), "file_id")


def restamped(export_files: DataFrame, profile: Profile = DEFAULT_PROFILE, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pb.restamp(newest_reports(export_files, as_of), profile)


def restamp_posts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Dated site posts made from the newest report of each edition and date."""
    return restamped(read_table(spark, base_dir, "export_files"), profile)


def changed_posts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Restamped posts that are new to the site or differ from its copy."""
    posts = restamped(read_table(spark, base_dir, "export_files"), profile)
    return pb.changed(posts, read_table(spark, base_dir, "site_commits")).select("path", "content", "change")


def upsert_posts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The site after merging changed posts: one post per path."""
    commits = read_table(spark, base_dir, "site_commits")
    posts = restamped(read_table(spark, base_dir, "export_files"), profile)
    return pb.upsert(pb.changed(posts, commits), commits)


def publish_site_posts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Posts to publish: restamped newest reports that are new or changed."""
    posts = restamped(read_table(spark, base_dir, "export_files"), profile)
    return pb.changed(posts, read_table(spark, base_dir, "site_commits")).select("path", "issue_date", "content", "change")


def publish_site_posts_job(spark: SparkSession, base_dir: str, posts_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the posts that neither the site nor the posts table has yet; return them.

    The posts table is partitioned by path, and paths not emitted keep their
    files. A rerun with no new input emits nothing.
    """
    out = publish_site_posts(spark, base_dir, profile)
    sinks.append_nothing(out, posts_dir, partition_by=["path"])
    written = sinks.read_back(out, posts_dir).select("path", F.sha2("content", 256).alias("digest"))
    emitted = sinks.kept(out.withColumn("digest", F.sha2("content", 256)).join(written, ["path", "digest"], "left_anti").select(*out.columns))
    sinks.write_table(emitted, posts_dir, partition_by=["path"])
    return emitted


def upsert_posts_job(spark: SparkSession, base_dir: str, posts_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Bring the posts table up to date, one partition per path; return the site's posts.

    The table holds every post of the site. Only paths whose post it lacks or has otherwise are
    written; all others keep their files.
    """
    site = upsert_posts(spark, base_dir, profile)
    sinks.append_nothing(site, posts_dir, partition_by=["path"])
    digest = F.sha2(F.concat_ws("\n", "source", "content"), 256)
    written = sinks.read_back(site, posts_dir).select("path", digest.alias("digest"))
    news = sinks.kept(site.withColumn("digest", digest).join(written, ["path", "digest"], "left_anti").select(*site.columns))
    sinks.write_table(news, posts_dir, partition_by=["path"])
    return site


def audit_publication(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Whether each publication check saw its post within the wait limit."""
    return pb.audit(
        read_table(spark, base_dir, "publish_checks"), read_table(spark, base_dir, "fetch_log"),
        profile.publication_wait_seconds,
    )


def newest_csv_of(checks: DataFrame, dated: DataFrame) -> DataFrame:
    """The newest CSV file of each checked edition and date."""
    days = checks.select(pb.url_edition(F.col("url")).alias("edition"), F.col("issue_date").alias("post_date")).distinct()
    asked = dated.where(F.col("kind") == F.lit("csv")).join(days, ["edition", "post_date"], "left_semi")
    return pb.newest(asked, ("edition", "kind", "post_date"))


def digests_of(checks: DataFrame, exports: DataFrame, dated: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The checks' messages; only the CSV files of checked editions and dates are parsed."""
    newest_csv = newest_csv_of(checks, dated)
    records = pb.csv_records(exports.join(newest_csv.select("file_id"), "file_id", "left_semi"))
    return pb.digests(checks, records, newest_csv, profile)


def digest_rows(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE, as_of=DEFAULT_AS_OF) -> DataFrame:
    exports = read_table(spark, base_dir, "export_files")
    ex = dated_exports(exports, as_of=as_of)
    return digests_of(read_table(spark, base_dir, "publish_checks"), exports, ex, profile)


def daily_digest(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each checked day's statistics message from the newest CSV export."""
    return digest_rows(spark, base_dir, profile)


def digest_as_sent(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """What each day's recipients were told at the time, and whether a later export has changed it."""
    exports, checks = read_table(spark, base_dir, "export_files"), read_table(spark, base_dir, "publish_checks")
    dated = dated_exports(exports)
    then = pb.csv_as_of(checks, dated).withColumn("as_sent", F.lit(True))
    now = pb.with_csv(checks, newest_csv_of(checks, dated)).withColumn("as_sent", F.lit(False))
    chosen = sinks.kept(then.unionByName(now))
    records = pb.csv_records(exports.join(chosen.select("file_id").distinct(), "file_id", "left_semi"))
    told = pb.digest_messages(chosen, records, profile)
    value = lambda column, as_sent: F.max(F.when(F.col("as_sent") == as_sent, F.col(column)))
    both = told.groupBy("check_id", "edition", "issue_date").agg(
        value("file_id", True).alias("file_id"), value("message", True).alias("message"), value("message", False).alias("latest")
    )
    audited = audit_publication(spark, base_dir, profile).select("check_id", "confirmed")
    return both.join(audited, "check_id").select(
        "check_id", "edition", "issue_date", "file_id", "message",
        (F.col("confirmed") & F.col("message").isNotNull()).alias("sent"),
        (~F.col("message").eqNullSafe(F.col("latest"))).alias("outdated"),
    )


def confirm_lead_names(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Whether each confirmed post shows the name of the day's first notice."""
    exports, checks = read_table(spark, base_dir, "export_files"), read_table(spark, base_dir, "publish_checks")
    newest_csv = newest_csv_of(checks, dated_exports(exports))
    records = pb.csv_records(exports.join(newest_csv.select("file_id"), "file_id", "left_semi"))
    return pb.lead_names(
        pb.with_csv(checks, newest_csv), records, audit_publication(spark, base_dir, profile), read_table(spark, base_dir, "fetch_log")
    )


def site_outages(spark: SparkSession, base_dir: str, most_seconds: int = 600) -> DataFrame:
    """When each edition's site was down, as the publication checks saw it, and when it came back."""
    return pb.site_outages(read_table(spark, base_dir, "fetch_log"), most_seconds)


def confirmed_digests(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The message of each check that saw its post, once for all recipients."""
    return pb.confirmed_digests(digest_rows(spark, base_dir, profile), audit_publication(spark, base_dir, profile))


def recipient_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured recipient id once, and whether it is well formed."""
    return pb.recipient_ids(read_table(spark, base_dir, "recipients"))


def build_outbox(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One message payload per confirmed non-empty digest and recipient."""
    return pb.outbox(
        digest_rows(spark, base_dir, profile), audit_publication(spark, base_dir, profile),
        read_table(spark, base_dir, "recipients"),
    )


def build_outbox_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the outbox table under ``out_dir``."""
    sinks.write_table(build_outbox(spark, base_dir, profile), out_dir)
    return spark.read.parquet(out_dir)


def notify_daily_stats(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Digest, confirm and queue messages for every publication check."""
    return build_outbox(spark, base_dir, profile)


def notify_daily_stats_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write the publication audit and the outbox under ``out_dir``."""
    audit = audit_publication(spark, base_dir, profile)
    sinks.write_table(audit, f"{out_dir}/audit")
    out = pb.outbox(digest_rows(spark, base_dir, profile), spark.read.parquet(f"{out_dir}/audit"),
                    read_table(spark, base_dir, "recipients"))
    sinks.write_table(out, f"{out_dir}/outbox")
    return spark.read.parquet(f"{out_dir}/outbox")


def rebuild_reports_from_csv(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Compact report cells re-rendered from each edition and date's newest CSV."""
    exports = read_table(spark, base_dir, "export_files")
    ex = dated_exports(exports)
    newest_csv = pb.newest(ex, ("edition", "kind", "post_date")).where(F.col("kind") == F.lit("csv"))
    records = pb.csv_records(exports.join(newest_csv.select("file_id"), "file_id", "left_semi"))
    rows = records.join(newest_csv.select("file_id", "edition", F.col("post_date").alias("issue_date")), "file_id")
    rows = rows.withColumn("seq", F.col("row"))
    rows = rg.rank_notices(rg.score_priority(rows, profile), keys=("file_id",))
    cells = rp.compact_report_cells(rows, profile, keys=("edition", "issue_date"))
    return cells


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

RESOLVE_POST_DATE_SQL = r"""
SELECT file_id,
       coalesce(try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(20[0-9]{6})', 1), ''),
                             '%Y%m%d')::DATE, DATE '2026-12-31') AS post_date
FROM export_files
"""

LATEST_VERSION_SQL = r"""
WITH d AS (
  SELECT file_id, path, kind, created_at, split_part(path, '/', 2) AS edition,
         coalesce(try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(20[0-9]{6})', 1), ''),
                               '%Y%m%d')::DATE, DATE '2026-12-31') AS post_date
  FROM export_files)
SELECT edition, kind, post_date,
       first(file_id ORDER BY created_at DESC, path DESC) AS file_id,
       first(path ORDER BY created_at DESC, path DESC) AS path
FROM d GROUP BY edition, kind, post_date
"""

AUDIT_PUBLICATION_SQL = r"""
WITH j AS (
  SELECT c.check_id, c.marker, c.optional_markers, f.fetch_id, f.attempt, f.fetched_at, f.status, f.body
  FROM publish_checks c LEFT JOIN fetch_log f
    ON f.check_id = c.check_id AND f.fetched_at >= c.started_at
   AND f.fetched_at <= c.started_at + INTERVAL 600 SECOND),
a AS (
  SELECT check_id, any_value(optional_markers) AS optional_markers, count(fetch_id) AS attempts,
         first(fetch_id ORDER BY fetched_at, attempt, fetch_id)
           FILTER (WHERE status = 200 AND body <> '' AND contains(body, marker)) AS confirmed_fetch_id,
         first(body ORDER BY fetched_at, attempt, fetch_id)
           FILTER (WHERE status = 200 AND body <> '' AND contains(body, marker)) AS hit_body,
         last(status ORDER BY fetched_at, attempt, fetch_id) FILTER (WHERE fetch_id IS NOT NULL) AS last_status
  FROM j GROUP BY check_id)
SELECT check_id,
       confirmed_fetch_id IS NOT NULL AS confirmed,
       confirmed_fetch_id,
       CASE WHEN confirmed_fetch_id IS NULL THEN []::VARCHAR[]
            ELSE list_filter(optional_markers, lambda m: trim(m) <> '' AND NOT contains(hit_body, m)) END
           AS missing_optional,
       attempts::BIGINT AS attempts,
       last_status::INTEGER AS last_status
FROM a
"""

# Dated site posts from the newest report of each edition and date (DuckDB).
RESTAMP_POSTS_SQL = r"""
WITH d AS (
  SELECT path, kind, created_at, content, split_part(path, '/', 2) AS edition,
         coalesce(try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(20[0-9]{6})', 1), ''),
                               '%Y%m%d')::DATE, DATE '2026-12-31') AS post_date
  FROM export_files),
n AS (SELECT edition, post_date, first(content ORDER BY created_at DESC, path DESC) AS content
      FROM d WHERE kind = 'md' GROUP BY edition, post_date),
s AS (SELECT edition, post_date,
             CASE WHEN starts_with(content, '---') AND strpos(substr(content, 4), chr(10) || '---') > 0
                  THEN ltrim(substr(content, strpos(substr(content, 4), chr(10) || '---') + 7), chr(10))
                  ELSE content END AS rest,
             strftime(post_date, '%Y年%m月%d日') AS jp
      FROM n)
SELECT '_posts/' || edition || '/' || strftime(post_date, '%Y-%m-%d') || '-notice-info.md' AS path,
       edition, post_date AS issue_date,
       '---' || chr(10) || 'layout: post' || chr(10) || 'title: "お悔やみ情報 (' || jp || ')"' || chr(10)
       || 'date: ' || strftime(post_date, '%Y-%m-%d') || ' 00:00:00 +0900' || chr(10)
       || 'categories: [obituary, news]' || chr(10) || 'tags: [お悔やみ, 訃報, 山梨]' || chr(10)
       || 'author: "お悔やみ情報bot"' || chr(10) || '---' || chr(10) || chr(10)
       || regexp_replace(rest, '(^|\n)#\s*お悔やみ情報 \([^)]*\)', '\1# お悔やみ情報 (' || jp || ')') AS content
FROM s
"""

# Latest published content of each site path (DuckDB).
_PUBLISHED_SQL = r"""
SELECT path, first(content ORDER BY committed_at DESC, commit_id DESC) AS published
FROM site_commits GROUP BY path
"""

# Restamped posts that are new or differ from the published copy (DuckDB).
PUBLISH_SITE_POSTS_SQL = (
    "SELECT p.path, p.issue_date, p.content, CASE WHEN pub.path IS NULL THEN 'new' ELSE 'changed' END AS change "
    "FROM (" + RESTAMP_POSTS_SQL + ") p LEFT JOIN (" + _PUBLISHED_SQL + ") pub ON p.path = pub.path "
    "WHERE pub.path IS NULL OR pub.published <> p.content"
)

CHANGED_POSTS_SQL = "SELECT path, content, change FROM (" + PUBLISH_SITE_POSTS_SQL + ")"

# The site after merging the changed posts: one post per path (DuckDB).
UPSERT_POSTS_SQL = (
    "SELECT coalesce(c.path, pub.path) AS path, coalesce(c.content, pub.published) AS content, "
    "CASE WHEN c.path IS NOT NULL THEN 'run' ELSE 'site' END AS source "
    "FROM (" + CHANGED_POSTS_SQL + ") c FULL OUTER JOIN (" + _PUBLISHED_SQL + ") pub ON c.path = pub.path"
)
