"""One day's whole cycle: capture, parse, export, publish, digest, confirm, notify.

``daily_run`` runs every stage for a single run date over the whole tables
and returns what each stage produced per edition, so an operator can see at
a glance whether a day went through: issues captured from the site, issue
files parsed, notices found, CSV files and posts made, posts published,
publication checks confirmed and messages queued.  Each stage is the same
DataFrame job the stage's own query runs; the summary reads each stage once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import publish as pb
from shirase.plans import exports as ex
from shirase.plans import issues as iq
from shirase.plans import pages as pq
from shirase.plans import publish as pp
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import sinks
from shirase.sources.issue_files import edition_of
from shirase.sources.tables import read_table

# Default run date: a day every edition of the archive carries.
DEFAULT_DAY = dt.date(2021, 8, 4)

METRICS = (
    "captured_issues", "issue_files", "notices", "holidays", "empty_issues", "csv_files", "posts",
    "published_posts", "checks", "confirmed", "messages",
)


def _by_edition(rows: DataFrame, edition: F.Column, **counts: F.Column) -> DataFrame:
    """Sums of columns per edition, all from one pass over the rows."""
    return rows.groupBy(edition.alias("edition")).agg(*(F.sum(x.cast("long")).alias(name) for name, x in counts.items()))


def daily_cycle(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DAY,
                profile: Profile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Every stage's output for ``day``."""
    on_day = F.col("issue_date") == F.lit(day).cast("date")
    listing = read_table(spark, base_dir, "listing_pages")
    pages = read_table(spark, base_dir, "article_pages")
    archive = pq.issue_archive(listing, pages, profile, day)

    issue_files = read_table(spark, base_dir, "issue_files")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    issues = iq.current_issues(issue_files, profile).where(on_day)
    notices = iq.notices_from_issues(issues, gazetteer, profile)
    csv, posts, _, status = ex.issue_outputs(issues, notices, profile)

    exports = read_table(spark, base_dir, "export_files")
    published = pb.changed(pp.restamped(exports, profile), read_table(spark, base_dir, "site_commits")).where(on_day)

    checks = read_table(spark, base_dir, "publish_checks").where(on_day)
    audit = pb.audit(checks, read_table(spark, base_dir, "fetch_log"), profile.publication_wait_seconds)
    ex_dated = pp.dated_exports(exports)
    digests = pp.digests_of(checks, exports, ex_dated, profile)
    outbox = pb.outbox(digests, audit, read_table(spark, base_dir, "recipients"))
    return {
        "archive": archive, "issues": issues, "notices": notices, "status": status, "csv": csv, "posts": posts,
        "published": published, "checks": checks, "audit": audit, "digests": digests, "outbox": outbox,
    }


def daily_run(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DAY,
              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per edition: what each stage of the day's cycle produced."""
    day = ex.as_date(day)
    s = daily_cycle(spark, base_dir, day, profile)
    one, outcome = F.lit(1), F.col("outcome")
    checks = s["checks"].select("check_id", pb.url_edition(F.col("url")).alias("edition"))
    parts = [
        _by_edition(s["archive"], pb.url_edition(F.col("capture_url")), captured_issues=one),
        # Every issue of the day has one post; empty ones have no CSV file.
        _by_edition(
            s["status"], edition_of(F.col("issue_id")), issue_files=one, notices=F.col("entries"), holidays=outcome == "holiday",
            empty_issues=outcome == "empty", csv_files=outcome != "empty", posts=one,
        ),
        _by_edition(s["published"], F.col("edition"), published_posts=one),
        _by_edition(checks.join(s["audit"], "check_id"), F.col("edition"), checks=one, confirmed=F.col("confirmed")),
        _by_edition(s["outbox"].join(checks, "check_id"), F.col("edition"), messages=one),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p, allowMissingColumns=True)
    return counts.groupBy("edition").agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in METRICS)).select(
        "edition", F.lit(day).cast("date").alias("run_date"), *METRICS
    )


def daily_run_job(spark: SparkSession, base_dir: str, out_dir: str, day: dt.date = DEFAULT_DAY,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Run the day's cycle and write every stage's output under ``out_dir``.

    archive, notices and csv files lie in a folder of this day, which a rerun
    replaces whole; so do status, audit and outbox.  Posts and published posts
    are replaced by path: each dated issue always has one.  Stages read the
    notices back from storage, so lineage stops there.
    """
    day = ex.as_date(day)
    s = daily_cycle(spark, base_dir, day, profile)
    folder = f"issue_date={day.isoformat()}"
    sinks.write_table(pq.archive_rows(s["archive"]).drop("issue_date"), f"{out_dir}/archive/{folder}")
    of_day = s["notices"].drop("issue_date")
    sinks.write_table(of_day, f"{out_dir}/notices/{folder}")
    notices = sinks.read_back(of_day, f"{out_dir}/notices/{folder}").withColumn("issue_date", F.lit(day).cast("date"))
    csv, posts, _, status = ex.issue_outputs(s["issues"], notices, profile)
    sinks.write_table(status, f"{out_dir}/status/run_date={day.isoformat()}")
    files = csv.select(
        "csv", edition_of(F.col("issue_id")).alias("edition"),
        F.regexp_extract("issue_id", r"([^/]+)$", 1).alias("file"),
    )
    sinks.write_text_per_key(files, "csv", ["edition", "file"], f"{out_dir}/csv/{folder}", whole=True)
    sinks.write_text_per_key(posts, "content", ["path"], f"{out_dir}/posts")
    sinks.write_table(s["published"].select("path", "content", "change"), f"{out_dir}/site", partition_by=["path"])
    sinks.write_table(s["audit"], f"{out_dir}/audit/run_date={day.isoformat()}")
    audit = spark.read.parquet(f"{out_dir}/audit/run_date={day.isoformat()}")
    outbox = pb.outbox(s["digests"], audit, read_table(spark, base_dir, "recipients"))
    sinks.write_table(outbox, f"{out_dir}/outbox/run_date={day.isoformat()}")
    return daily_run(spark, base_dir, day, profile)
