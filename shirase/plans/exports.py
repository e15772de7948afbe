"""Outputs of parsed issues: CSV texts, report cells and posts, calendars.

Query functions take ``(spark, base_dir)`` and return DataFrames without side
effects; the ``*_job`` functions write the same results to an output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import reports as rp
from shirase.operators import stats as st
from shirase.plans import issues as iq
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import sinks
from shirase.sources.issue_files import edition_of
from shirase.sources.tables import read_table
from shirase.streaming.incremental import KeyedState

# Default calendar range: the whole span of the archive.
DEFAULT_START = dt.date(2016, 1, 1)
DEFAULT_END = dt.date(2026, 12, 31)


def parsed(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE):
    """Current issues, their notices and their status."""
    issues, notices = iq._notices(spark, base_dir, profile)
    return issues, notices, st.issue_status(issues, notices)


def documents(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per current issue: status, CSV records and report rows (one pass over the notices)."""
    issues, notices = iq._notices(spark, base_dir, profile)
    return rp.issue_documents(issues, notices, profile)


def write_notice_csv(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One CSV text per dated issue (ok or holiday): BOM, headers, rows in rank order."""
    return rp.csv_from_documents(documents(spark, base_dir, profile))


def write_by_municipality(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows of each issue's full sheet and one sheet per municipality."""
    _, notices, _ = parsed(spark, base_dir, profile)
    return rp.municipality_slices(notices)


def render_compact_report(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Cells of each issue's compact report table, in rank order."""
    _, notices, _ = parsed(spark, base_dir, profile)
    return rp.compact_report_cells(notices, profile)


def render_full_table(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """All notice columns of each current issue as a Markdown table."""
    issues, notices = iq._notices(spark, base_dir, profile)
    return rp.full_tables(issues, notices)


def placeholder_posts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Placeholder posts for dated holidays and empty issues."""
    _, _, status = parsed(spark, base_dir, profile)
    return rp.placeholder_posts(status, profile)


def issue_outputs(issues: DataFrame, notices: DataFrame, profile: Profile = DEFAULT_PROFILE):
    """CSV texts, posts (reports and placeholders), the per-issue summary and
    the status, all from one pass over the notices."""
    docs = rp.issue_documents(issues, notices, profile)
    status = docs.select("issue_id", "issue_date", "landed_at", "entries", "outcome")
    csv = rp.csv_from_documents(docs)
    posts = rp.reports_from_documents(docs, profile).unionByName(rp.placeholder_posts(status, profile))
    summary = docs.where(F.col("issue_date").isNotNull()).select(
        "issue_id",
        "issue_date",
        F.when(F.col("outcome").isin("ok", "holiday"), F.col("entries")).cast("int").alias("csv_rows"),
        F.when(F.col("entries") > 0, F.lit("report"))
        .when(F.col("outcome") == F.lit("holiday"), F.lit("holiday"))
        .otherwise(F.lit("nodata"))
        .alias("post_kind"),
    )
    return csv, posts, summary, status


def export_issue_outputs(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per dated current issue: rows written to its CSV and the kind of post made."""
    issues, notices = iq._notices(spark, base_dir, profile)
    return issue_outputs(issues, notices, profile)[2]


def export_issue_outputs_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Write CSV files and posts under ``out_dir``; return the summary.

    CSV files land in ``csv/issue_date=…/edition=…/file=…``; posts in
    ``posts/path=…``.  A rerun replaces them all, so that nothing stays of an issue
    that a later capture has changed.
    """
    # The notices are written once and read back, so the CSV files, posts and
    # summary do not re-run the parser.
    issues, notices = iq._notices(spark, base_dir, profile)
    sinks.write_table(notices, f"{out_dir}/notices", partition_by=["issue_date"], whole=True)
    stored = sinks.read_back(notices, f"{out_dir}/notices")
    csv, posts, summary, _ = issue_outputs(issues, stored, profile)
    files = csv.select(
        "csv", "issue_date",
        edition_of(F.col("issue_id")).alias("edition"),
        F.regexp_extract("issue_id", r"([^/]+)$", 1).alias("file"),
    )
    sinks.write_text_per_key(files, "csv", ["issue_date", "edition", "file"], f"{out_dir}/csv", whole=True)
    sinks.write_text_per_key(posts, "content", ["path"], f"{out_dir}/posts", whole=True)
    return summary


def as_date(d) -> dt.date:
    """A date from a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def presence(spark: SparkSession, issues: DataFrame, issue_files: DataFrame, start, end) -> DataFrame:
    """Every edition × date of the range, with whether a current issue has that date."""
    start, end = as_date(start), as_date(end)
    editions = issue_files.select(edition_of(F.col("path")).alias("edition")).distinct()
    days = editions.select(
        "edition",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("issue_date"),
    ) if start <= end else editions.select("edition", F.lit(None).cast("date").alias("issue_date")).limit(0)
    have = issues.where(F.col("issue_date").isNotNull()).select(
        edition_of(F.col("issue_id")).alias("edition"), "issue_date"
    ).distinct().withColumn("present", F.lit(True))
    return days.join(have, ["edition", "issue_date"], "left").select(
        "edition", "issue_date", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def find_missing_issues(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Each edition's dates in [start, end] marked present or missing."""
    issue_files = read_table(spark, base_dir, "issue_files")
    issues = iq.current_issues(issue_files, profile)
    return presence(spark, issues, issue_files, start, end)


def backfill_issue_range(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Dates of the range per edition: present or missing, and the notices re-parsed."""
    issue_files = read_table(spark, base_dir, "issue_files")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    issues = iq.current_issues(issue_files, profile)
    start, end = as_date(start), as_date(end)
    in_range = issues.where(F.col("issue_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    notices = iq.notices_from_issues(in_range, gazetteer, profile)
    counts = notices.groupBy(edition_of(F.col("issue_id")).alias("edition"), "issue_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    cal = presence(spark, issues, issue_files, start, end)
    out = cal.join(counts, ["edition", "issue_date"], "left")
    return out.select(
        "edition", "issue_date", "present",
        F.when(F.col("present"), F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("notices"),
    )


# The result stated in SQL (DuckDB), for the default range; the tests compare with it.
FIND_MISSING_ISSUES_SQL = r"""
WITH cur AS (SELECT path, arg_max(text, landed_at) AS text FROM issue_files GROUP BY path),
     d AS (SELECT DISTINCT split_part(path, '/', 2) AS edition,
                  try_strptime(nullif(regexp_extract(text, '日付: (20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''),
                               '%Y-%m-%d')::DATE AS issue_date
           FROM cur),
     e AS (SELECT DISTINCT split_part(path, '/', 2) AS edition FROM issue_files),
     cal AS (SELECT edition, CAST(g AS DATE) AS issue_date
             FROM e, generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(g))
SELECT cal.edition, cal.issue_date, d.edition IS NOT NULL AS present
FROM cal LEFT JOIN d ON d.edition = cal.edition AND d.issue_date = cal.issue_date
"""


def write_notice_csv_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One CSV file per dated issue under ``out_dir/issue_date=…/edition=…/file=…``."""
    csv = write_notice_csv(spark, base_dir, profile)
    files = csv.select(
        "csv", "issue_date", edition_of(F.col("issue_id")).alias("edition"),
        F.regexp_extract("issue_id", r"([^/]+)$", 1).alias("file"),
    )
    sinks.write_text_per_key(files, "csv", ["issue_date", "edition", "file"], out_dir, whole=True)
    return csv.select("issue_id", "issue_date", "rows")


def write_by_municipality_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One file per issue and sheet, each holding the sheet's notices in position order.

    A rerun replaces them all, so that no sheet stays of an issue that a later capture changed.
    """
    _, notices = iq._notices(spark, base_dir, profile)
    rows = rp.municipality_slices(notices, keep=tuple(notices.columns)).withColumn(
        "issue_file", F.regexp_replace("issue_id", "/", "_")
    )
    sheets = rows.repartition("issue_file", "slice").sortWithinPartitions("issue_file", "slice", "position")
    sinks.write_table(sheets, out_dir, partition_by=["issue_file", "slice"], whole=True)
    return sinks.read_back(rows, out_dir).select("issue_id", "slice", "seq", "position")


def backfill_issue_range_job(spark: SparkSession, base_dir: str, out_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                             profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Re-parse the range and replace the notices of all its dates under ``out_dir``.

    Each run records the dates that it covers, those without notices included;
    ``backfilled_notices`` reads every date from the last run that covered it.
    """
    issue_files = read_table(spark, base_dir, "issue_files")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    start, end = as_date(start), as_date(end)
    issues = iq.current_issues(issue_files, profile)
    in_range = issues.where(F.col("issue_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("issue_date"))
    state = KeyedState(out_dir, ["issue_date"])
    state.publish(iq.notices_from_issues(in_range, gazetteer, profile), days, state.next_batch(spark))
    return backfill_issue_range(spark, base_dir, start, end, profile)


def backfilled_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The notices that ``backfill_issue_range_job`` has written, each date's from its last run."""
    return KeyedState(out_dir, ["issue_date"]).current(spark, iq.NOTICE_SCHEMA)
