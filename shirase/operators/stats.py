"""Aggregations over the notices table.

Grouping keys are parameters and default to the issue.  Every aggregate is a
built-in one, so Spark computes partial aggregates before the shuffle; when
the notices are already hash-partitioned by ``issue_id`` (as the parser
leaves them) the per-issue groupings need no exchange at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirase.sources.issue_files import edition_of


def age_summary(notices: DataFrame, keys=("issue_id",)) -> DataFrame:
    """Row count and mean, maximum and minimum age; NULL ages count in the total only."""
    return notices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("notices"),
        F.avg("age").alias("mean_age"),
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
    )


def municipality_counts(notices: DataFrame, keys=("issue_id",)) -> DataFrame:
    return notices.groupBy(*keys, "municipality").agg(F.count(F.lit(1)).alias("notices"))


def relatives_coverage(notices: DataFrame, keys=("issue_id",)) -> DataFrame:
    return notices.groupBy(*keys).agg(
        F.count_if(F.size("relatives") > 0).alias("with_relatives"),
        F.count(F.lit(1)).alias("notices"),
    )


def issue_status(issues: DataFrame, notices: DataFrame) -> DataFrame:
    """Entry count and outcome of each current issue: ok, holiday or empty."""
    counts = notices.groupBy("issue_id").agg(F.count(F.lit(1)).alias("entries"))
    joined = issues.select("issue_id", "issue_date", "landed_at", "holiday").join(counts, "issue_id", "left")
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")
    outcome = F.when(F.col("holiday"), F.lit("holiday")).when(entries > 0, F.lit("ok")).otherwise(F.lit("empty"))
    return joined.select("issue_id", "issue_date", "landed_at", entries.alias("entries"), outcome.alias("outcome"))


def lead_notice(notices: DataFrame, keys=("issue_id",)) -> DataFrame:
    """Trimmed name of each issue's first ranked notice (lowest priority, then seq)."""
    first = F.min_by("name", F.struct("priority", "seq"))
    return notices.groupBy(*keys).agg(F.trim(first).alias("name"))


def daily_municipality_age_stats(notices: DataFrame) -> DataFrame:
    """Per edition, day and municipality: count, mean, lowest and highest age."""
    dated = notices.where(F.col("issue_date").isNotNull()).withColumn("edition", edition_of(F.col("issue_id")))
    return dated.groupBy("edition", "issue_date", "municipality").agg(
        F.count(F.lit(1)).alias("notices"),
        F.avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def region_month_counts(notices: DataFrame) -> DataFrame:
    dated = (
        notices.where(F.col("issue_date").isNotNull())
        .withColumn("edition", edition_of(F.col("issue_id")))
        .withColumn("month", F.trunc("issue_date", "month"))
    )
    return dated.groupBy("edition", "month", "region").agg(
        F.count(F.lit(1)).alias("notices"), F.avg("age").alias("mean_age")
    )


def reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected candidate lines per edition, month and reason."""
    rej = (
        lines.where(F.col("reason").isNotNull() & F.col("issue_date").isNotNull())
        .withColumn("edition", edition_of(F.col("issue_id")))
        .withColumn("month", F.trunc("issue_date", "month"))
    )
    return rej.groupBy("edition", "month", "reason").agg(F.count(F.lit(1)).alias("lines"))


def watch_list_hits(notices: DataFrame) -> DataFrame:
    return notices.where(F.col("priority") == 1).select(
        "issue_id", "seq", "issue_date", "name", "municipality", "occupation", "chief_mourner"
    )
