"""When and where the wakes and funerals of the notices take place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.functions.dates import days_around
from shirase.functions.text import fold_digits, remove_ws
from shirase.plans import issues as iq
from shirase.profile import DEFAULT_PROFILE, Profile

SERVICES = ("wake", "funeral")
DAY = r"(?:([0-9]{1,2})月)?([0-9]{1,2})日"
# The first day, and the time right after it.
TIME = rf"^(?:(?!{DAY}).)*+{DAY}(?:(正午)|(午前|午後)([0-9]+)時(?:(半)|([0-9]+)分)?)"


def _number(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def service_day(text: Column, issue_date: Column) -> Column:
    """The date nearest to the issue that the first day in the text can mean; of two, the later.

    The text has the day of the month and sometimes the month (``12月3日``). NULL if it has
    neither, or if there is no such date.
    """
    days = days_around(_number(text, DAY, 1), _number(text, DAY, 2), issue_date)
    return F.array_min(F.transform(days, lambda d: F.struct(F.abs(F.datediff(d, issue_date)), F.datediff(issue_date, d), d.alias("day"))))["day"]


def service_minute(text: Column) -> Column:
    """Minutes from midnight to the service; NULL unless a time follows the first day."""
    part = lambda group: F.regexp_extract(text, TIME, group)
    # Groups 1 to 4 are those of DAY, which the pattern holds twice.
    hour, past = part(7).try_cast("int"), part(9).try_cast("int")
    minutes = F.when(part(8) == "半", 30).when(part(9) == "", 0).when(past < 60, past)
    return F.when(part(5) == "正午", 12 * 60).when(hour < 12, (hour + F.when(part(6) == "午後", 12).otherwise(0)) * 60 + minutes)


def services(notices: DataFrame) -> DataFrame:
    """A row for each wake and funeral that a notice gives a text for.

    ``starts_at`` is NULL where the text doesn't tell the day and time, so that nothing said is lost.
    """
    each = F.explode(F.array(*(F.struct(F.lit(x).alias("service"), F.col(x).alias("text")) for x in SERVICES)))
    told = notices.select("issue_id", "issue_date", "seq", "venue", each.alias("s")).where("s.text <> ''")
    told = told.withColumn("plain", fold_digits(remove_ws(F.col("s.text"))))
    starts_on = service_day(F.col("plain"), F.col("issue_date")).cast("timestamp_ntz")
    return told.select(
        "issue_id", "seq", "s.service", F.col("s.text").alias("service_text"),
        (starts_on + F.make_dt_interval(mins=service_minute(F.col("plain")))).alias("starts_at"), "venue",
    )


def service_calendar(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every announced wake and funeral with its day, time and place."""
    return services(iq.parse_issue_files(spark, base_dir, profile))
