"""Issue files to notices: the parsing job and each of its steps as a query.

Plan shape: one shuffle (the per-path choice of the current version, a
partial aggregation) hash-partitions issues by ``issue_id``.  Segmentation
runs inside each issue row; the exploded lines keep that partitioning, so
the context, sequence, backfill and rank windows and the broadcast gazetteer
joins add no further exchange.

Every function taking ``(spark, base_dir)`` reads the ``issue_files`` and
``gazetteer`` tables under ``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import extract as ex
from shirase.operators import region as rg
from shirase.operators import segment as sg
from shirase.operators import stats as st
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import issue_files as src
from shirase.sources import sinks
from shirase.sources.tables import read_table

NOTICE_COLUMNS = (
    "issue_id", "issue_date", "seq", "region", "municipality", "name", "reading", "address",
    "death_date", "age", "occupation", "chief_mourner", "relatives", "wake", "funeral", "venue",
    "priority", "rank",
)
NOTICE_SCHEMA = (
    "issue_id string, issue_date date, seq int, region string, municipality string, name string, "
    "reading string, address string, death_date string, age int, occupation string, chief_mourner string, "
    "relatives array<string>, wake string, funeral string, venue string, priority int, rank int"
)


# ---------------------------------------------------------------- DataFrame steps

def current_issues(issue_files: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Current version of each path with header fields and the holiday flag."""
    return sg.flag_holiday(src.current_issues(issue_files), profile)


def repaired(issues: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return sg.repaired_lines(issues, profile)


def split_lines(issues: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return sg.split_inline_municipality(sg.repaired_lines(issues, profile), gazetteer, profile)


def context_lines(issues: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return sg.carry_section_context(split_lines(issues, gazetteer, profile))


def parsed_lines(issues: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every candidate line, accepted (reason NULL) or rejected with a reason."""
    return ex.parse_notices(context_lines(issues, gazetteer, profile), profile)


def accepted_notices(issues: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Accepted notices with the tail fields extracted and normalised, region
    assigned, before scoring."""
    n = parsed_lines(issues, gazetteer, profile).where(F.col("reason").isNull())
    n = ex.extract_tail_fields(n, profile)
    n = rg.assign_region(n, gazetteer, profile)
    return ex.normalize_fields(n)


def notices_from_issues(issues: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The notices table: one row per accepted notice of a current issue."""
    n = accepted_notices(issues, gazetteer, profile)
    n = rg.score_priority(n, profile)
    n = rg.rank_notices(n)
    n = rg.backfill_blank_region(n, profile)
    n = n.withColumn("address", rg.qualified_address(F.col("address"), F.col("municipality"), profile))
    return n.select(*NOTICE_COLUMNS)


def parse_issue_table(issue_files: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return notices_from_issues(current_issues(issue_files, profile), gazetteer, profile)


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, base_dir: str, profile: Profile):
    issue_files = read_table(spark, base_dir, "issue_files")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    return current_issues(issue_files, profile), gazetteer


def scan_issue_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed version with header fields, body and the current flag."""
    return src.scan_issue_files(read_table(spark, base_dir, "issue_files"))


def flag_holiday(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Current issues announcing that no column was published."""
    issues, _ = _inputs(spark, base_dir, profile)
    return issues.select("issue_id", "holiday")


def segment_records(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Lines of each current non-holiday issue body."""
    issues, _ = _inputs(spark, base_dir, profile)
    return sg.issue_lines(issues, profile)


def repair_region_headings(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Lines with recognised (and mended) region headings."""
    issues, _ = _inputs(spark, base_dir, profile)
    return repaired(issues, profile).select("issue_id", "pos", "line", "heading")


def split_inline_municipality(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Municipality marks separated from notices printed on the same line."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return split_lines(issues, gazetteer, profile).select("issue_id", "pos", "heading", "city", "text")


def carry_section_context(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Candidate lines with the region heading and municipality mark above them."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return context_lines(issues, gazetteer, profile).select(
        "issue_id", "pos", "text", "section_region", "section_city"
    )


def parse_notices(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Accepted notices with their basic fields and rejected lines with a reason."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return parsed_lines(issues, gazetteer, profile).select(
        "issue_id", "pos", "seq", "reason", *ex.NOTICE_FIELDS
    )


def _accepted(spark, base_dir, profile):
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return parsed_lines(issues, gazetteer, profile).where(F.col("reason").isNull())


def extract_service_times(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Wake and funeral day-and-time text of each notice."""
    return ex.extract_service_times(_accepted(spark, base_dir, profile)).select("issue_id", "seq", "wake", "funeral")


def extract_venue(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Venue clause of each notice by keyword priority."""
    return ex.extract_venue(_accepted(spark, base_dir, profile), profile).select("issue_id", "seq", "venue")


def extract_chief_mourner(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Chief mourner text of each notice."""
    return ex.extract_chief_mourner(_accepted(spark, base_dir, profile)).select("issue_id", "seq", "chief_mourner")


def extract_relatives(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """People named in each notice's tail, mourners first, without repeats."""
    return ex.extract_relatives(_accepted(spark, base_dir, profile), profile).select("issue_id", "seq", "relatives")


def infer_occupation(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Occupation inferred from each notice's tail by ordered patterns."""
    return ex.infer_occupation(_accepted(spark, base_dir, profile)).select(
        "issue_id", "seq", "occupation", F.col("inferred_occupation")
    )


def normalize_fields(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Normalised occupation, mourner, relatives and municipality."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return accepted_notices(issues, gazetteer, profile).select(
        "issue_id", "seq", "occupation", "chief_mourner", "relatives", "municipality"
    )


def assign_region(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Region and municipality of each notice from the gazetteer and headings."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return accepted_notices(issues, gazetteer, profile).select("issue_id", "seq", "region", "municipality")


def backfill_blank_region(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Region and municipality after default-city backfill."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    n = rg.backfill_blank_region(accepted_notices(issues, gazetteer, profile), profile)
    return n.select("issue_id", "seq", "region", "municipality")


def qualify_address(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Stored and display addresses of each notice."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    n = rg.backfill_blank_region(accepted_notices(issues, gazetteer, profile), profile)
    return rg.qualify_address(n, profile).select("issue_id", "seq", "address", "display_address")


def score_priority(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Priority of each notice: watch word, watched municipality, others."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return rg.score_priority(accepted_notices(issues, gazetteer, profile), profile).select("issue_id", "seq", "priority")


def rank_notices(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rank of each notice within its issue."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    n = rg.rank_notices(rg.score_priority(accepted_notices(issues, gazetteer, profile), profile))
    return n.select("issue_id", "seq", "rank")


def parse_issue_files(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The notices table over every current issue file."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return notices_from_issues(issues, gazetteer, profile)


# ---------------------------------------------------------------- statistics

def _notices(spark, base_dir, profile):
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return issues, notices_from_issues(issues, gazetteer, profile)


def age_summary(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices and mean, maximum and minimum age per issue."""
    return st.age_summary(_notices(spark, base_dir, profile)[1])


def municipality_counts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices per issue and municipality, blank included."""
    return st.municipality_counts(_notices(spark, base_dir, profile)[1])


def relatives_coverage(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices naming at least one relative, out of all, per issue."""
    return st.relatives_coverage(_notices(spark, base_dir, profile)[1])


def issue_status(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Entry count and outcome (ok, holiday, empty) of each current issue."""
    issues, notices = _notices(spark, base_dir, profile)
    return st.issue_status(issues, notices)


def lead_notice(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Name of each issue's first ranked notice."""
    return st.lead_notice(_notices(spark, base_dir, profile)[1])


def daily_municipality_age_stats(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per edition, day and municipality: notices and age statistics."""
    return st.daily_municipality_age_stats(_notices(spark, base_dir, profile)[1])


def watch_list_hits(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every notice naming a watch word."""
    return st.watch_list_hits(_notices(spark, base_dir, profile)[1])


def region_month_counts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices and mean age per edition, month and region."""
    return st.region_month_counts(_notices(spark, base_dir, profile)[1])


def reject_summary(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rejected candidate lines per edition, month and reason."""
    issues, gazetteer = _inputs(spark, base_dir, profile)
    return st.reject_summary(parsed_lines(issues, gazetteer, profile))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

SCAN_ISSUE_FILES_SQL = r"""
WITH v AS (SELECT DISTINCT ON (path, landed_at) path, landed_at, text FROM issue_files),
     m AS (SELECT path, max(landed_at) AS latest FROM issue_files GROUP BY path),
     r AS (SELECT v.*, m.latest, strpos(text, '==========') AS rule_at FROM v JOIN m USING (path))
SELECT path AS issue_id,
       landed_at,
       try_strptime(nullif(regexp_extract(text, '日付: (20[0-9]{2}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE
           AS issue_date,
       CASE WHEN regexp_matches(text, '(^|\n)タイトル: ') THEN regexp_extract(text, '(?:^|\n)タイトル: ([^\n]*)', 1) END
           AS title,
       try_strptime(nullif(regexp_extract(text,
           '取得日時: ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1), ''), '%Y-%m-%d %H:%M:%S')
           AS fetched_at,
       CASE WHEN rule_at = 0 THEN text
            WHEN strpos(substr(text, rule_at), chr(10)) = 0 THEN ''
            ELSE substr(substr(text, rule_at), strpos(substr(text, rule_at), chr(10)) + 1) END AS body,
       landed_at = latest AS current
FROM r
"""

FLAG_HOLIDAY_SQL = r"""
SELECT path AS issue_id,
       contains(text, '休刊日') OR contains(text, '掲載はありません') OR contains(text, '掲載なし') AS holiday
FROM (SELECT path, arg_max(text, landed_at) AS text FROM issue_files GROUP BY path)
"""


# ---------------------------------------------------------------- jobs that write

def parse_issue_files_job(spark: SparkSession, base_dir: str, out_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Parse every current issue and write the results under ``out_dir``.

    ``notices`` is partitioned by issue_date; a rerun replaces it whole, since an
    issue may have lost its notices to a later capture.  ``rejects`` keeps every rejected line with its reason, and
    ``status`` the per-issue outcome.  The candidate lines are written once
    and both notices and rejects are read back from that table, so the text
    is segmented and parsed a single time and lineage stops at the write.
    """
    issues, gazetteer = _inputs(spark, base_dir, profile)
    lines = parsed_lines(issues, gazetteer, profile)
    lines_dir = f"{out_dir}/_lines"
    lines.write.mode("overwrite").parquet(lines_dir)
    stored = spark.read.parquet(lines_dir)
    stored.where(F.col("reason").isNotNull()).select(
        "issue_id", "issue_date", "pos", "text", "reason"
    ).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    n = ex.extract_tail_fields(stored.where(F.col("reason").isNull()), profile)
    n = ex.normalize_fields(rg.assign_region(n, gazetteer, profile))
    n = rg.rank_notices(rg.score_priority(n, profile))
    n = rg.backfill_blank_region(n, profile)
    n = n.withColumn("address", rg.qualified_address(F.col("address"), F.col("municipality"), profile))
    n = n.select(*NOTICE_COLUMNS)
    sinks.write_table(n, f"{out_dir}/notices", partition_by=["issue_date"], whole=True)
    notices = sinks.read_back(n, f"{out_dir}/notices")
    status = st.issue_status(issues, notices)
    status.write.mode("overwrite").parquet(f"{out_dir}/status")
    return spark.read.parquet(f"{out_dir}/status")
