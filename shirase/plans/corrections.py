"""Corrections between captures of the same issue.

Papers correct their columns: a recapture may add a late notice, drop one
printed by mistake, or fix a time or a venue.  ``notice_corrections``
compares the current version of every recaptured issue file with the
version landed just before it and lists each notice that was added, removed
or changed, with the names of the fields that differ.

Both versions are parsed by the same pipeline; the previous version is only
parsed for paths that have one.  Notices are matched by issue, name and
reading (and their order among equal names), so a reordered column is not
reported as a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shirase.operators import segment as sg
from shirase.plans import issues as iq
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources import issue_files as src
from shirase.sources.tables import read_table

COMPARED = ("region", "municipality", "address", "death_date", "age", "occupation", "chief_mourner", "relatives",
            "wake", "funeral", "venue")


def previous_issues(issue_files: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The version of each path landed just before its current one.

    Each task passes on two versions of a path at most, so a path landed very
    many times costs no more than others.
    """
    versions = issue_files.where(F.col("path").isNotNull() & F.col("landed_at").isNotNull()).groupBy("path", "landed_at").agg(
        F.max("text").alias("text")
    )
    newest_first = Window.partitionBy("path").orderBy(F.desc("landed_at"))
    prev = versions.withColumn("_n", F.row_number().over(newest_first)).where("_n = 2").select(
        F.col("path").alias("issue_id"), "landed_at", "text"
    )
    h = src.header_fields(F.col("text"))
    issues = prev.select(
        "issue_id", "landed_at", h["issue_date"].alias("issue_date"), h["title"].alias("title"),
        h["fetched_at"].alias("fetched_at"), "text", h["body"].alias("body"),
    )
    return sg.flag_holiday(issues, profile)


def _keyed(notices: DataFrame, landed: DataFrame, side: str) -> DataFrame:
    w = Window.partitionBy("issue_id", "name", "reading").orderBy("seq")
    n = notices.withColumn("occurrence", F.row_number().over(w)).join(landed, "issue_id")
    return n.select(
        "issue_id", "name", "reading", "occurrence", F.col("landed_at").alias(f"{side}_landed_at"),
        F.struct(*[F.col(c) for c in COMPARED]).alias(side),
    )


def corrections(issue_files: DataFrame, gazetteer: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    current = iq.current_issues(issue_files, profile)
    previous = previous_issues(issue_files, profile)
    recaptured = current.join(previous.select("issue_id"), "issue_id", "left_semi")
    cur_n = _keyed(iq.notices_from_issues(recaptured, gazetteer, profile), recaptured.select("issue_id", "landed_at"), "now")
    prev_n = _keyed(iq.notices_from_issues(previous, gazetteer, profile), previous.select("issue_id", "landed_at"), "before")
    both = cur_n.join(prev_n, ["issue_id", "name", "reading", "occurrence"], "full_outer")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("now").isNull(), F.lit("removed"))
        .when(F.size(differs) > 0, F.lit("changed"))
    )
    # Issues whose recapture lost or gained every notice still pair up by path.
    landed = recaptured.select("issue_id", F.col("landed_at").alias("_now_at")).join(
        previous.select("issue_id", F.col("landed_at").alias("_before_at")), "issue_id"
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(landed, "issue_id")
        .select(
            "issue_id",
            F.col("_before_at").alias("previous_landed_at"),
            F.col("_now_at").alias("landed_at"),
            "name", "reading", "occurrence", "change",
            F.when(F.col("change") == F.lit("changed"), differs).otherwise(F.array().cast("array<string>")).alias("fields"),
        )
    )


def notice_corrections(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices added, removed or changed by the latest recapture of each issue."""
    return corrections(read_table(spark, base_dir, "issue_files"), read_table(spark, base_dir, "gazetteer"), profile)
