"""Ages at death over any period, from small summaries stored per edition and issue date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.plans import issues as iq
from shirase.plans.exports import as_date
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources.issue_files import edition_of
from shirase.sources.tables import read_table
from shirase.streaming.incremental import KeyedState

# Size of a sketch. Its quantiles are off by about 0.3 % in rank, however many are merged.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
SUMMARY_SCHEMA = "edition string, issue_date date, ages binary"


def daily_ages(notices: DataFrame) -> DataFrame:
    """A sketch of the ages per edition and issue date; notices without a date or an age don't count."""
    known = notices.where("issue_date is not null and age is not null").withColumn("edition", edition_of(F.col("issue_id")))
    return known.groupBy("edition", "issue_date").agg(F.kll_sketch_agg_bigint(F.col("age").cast("long"), SKETCH_SIZE).alias("ages"))


def quantiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Number and quantiles of ages per edition and period, from the summaries alone.

    periods: first and last date of each; they may overlap. Without them, every calendar year.
    """
    if periods is None:
        year = F.trunc("issue_date", "year")
        spans = F.array(F.struct(year.alias("first_date"), F.date_sub(F.add_months(year, 12), 1).alias("last_date")))
    else:
        ends = [F.struct(*(F.lit(as_date(d)).cast("date").alias(n) for d, n in zip(x, ("first_date", "last_date"), strict=True))) for x in periods]
        spans = F.filter(F.array(*ends), lambda x: F.col("issue_date").between(x["first_date"], x["last_date"]))
    merged = summaries.select("edition", "ages", F.explode(spans).alias("x")).groupBy("edition", "x").agg(F.kll_merge_agg_bigint("ages", SKETCH_SIZE).alias("ages"))
    return merged.select(
        "edition", "x.*", F.kll_sketch_get_n_bigint("ages").alias("ages"),
        *(F.kll_sketch_get_quantile_bigint("ages", F.lit(q)).cast("int").alias(name) for name, q in QUANTILES.items()),
    )


def age_quantiles(spark: SparkSession, base_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Low, median and high age at death per edition and period."""
    return quantiles(daily_ages(iq.parse_issue_files(spark, base_dir, profile)), periods)


def store_daily_ages_job(spark: SparkSession, base_dir: str, out_dir: str, start, end, profile: Profile = DEFAULT_PROFILE) -> None:
    """Summarise the issues of the dates from start to end; other dates stay as they are stored.

    A date that is summarised again, after a recapture, replaces what it had before.
    """
    start, end = as_date(start), as_date(end)
    issues = iq.current_issues(read_table(spark, base_dir, "issue_files"), profile)
    within = issues.where(F.col("issue_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("issue_date"))
    state = KeyedState(out_dir, ["issue_date"])
    state.publish(daily_ages(iq.notices_from_issues(within, read_table(spark, base_dir, "gazetteer"), profile)), days, state.next_batch(spark))


def stored_age_quantiles(spark: SparkSession, out_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Quantiles of any period from what ``store_daily_ages_job`` has written, without any notice."""
    return quantiles(KeyedState(out_dir, ["issue_date"]).current(spark, SUMMARY_SCHEMA), periods)
