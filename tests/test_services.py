"""Days and times of services; all notices are made up."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from shirase.functions.dates import days_around
from shirase.plans import issues, services

SCHEMA = "issue_id string, issue_date date, seq int, venue string, wake string, funeral string"
ISSUE = dt.date(2020, 12, 30)


@pytest.mark.parametrize("text, issued, expected", [
    ("３０日午後６時", ISSUE, (2020, 12, 30, 18, 0)),
    ("祭 ２９日 午前１１時半より", ISSUE, (2020, 12, 29, 11, 30)),
    ("２日正午", ISSUE, (2021, 1, 2, 12, 0)),
    ("１月５日午後１時１５分", ISSUE, (2021, 1, 5, 13, 15)),
    ("１５日午前０時", ISSUE, (2020, 12, 15, 0, 0)),
    ("１５日正午", dt.date(2020, 12, 31), (2021, 1, 15, 12, 0)),
    ("１５日正午", dt.date(2021, 4, 30), (2021, 5, 15, 12, 0)),  # as near as 15 April
    ("３１日正午", dt.date(2021, 2, 10), (2021, 1, 31, 12, 0)),
    ("２月２９日正午", dt.date(2021, 3, 1), (2020, 2, 29, 12, 0)),
    ("３日午後６時、４日正午", ISSUE, (2021, 1, 3, 18, 0)),
    ("３日と４日正午", ISSUE, None),
    ("祭４日午後１２時", ISSUE, None),
    ("３日１８時", ISSUE, None),
    ("２２日", ISSUE, None),
    ("２月３０日午前９時", ISSUE, None),
    ("３日午後６時７５分", ISSUE, None),
    ("後日", ISSUE, None),
    ("３日正午", None, None),
])
def test_start_of_a_service(spark, text, issued, expected):
    rows = services.services(spark.createDataFrame([("a", issued, 1, "v", text, "")], SCHEMA)).collect()
    assert [tuple(x) for x in rows] == [("a", 1, "wake", text, expected and dt.datetime(*expected), "v")]


def test_printed_times_are_those_of_the_calendar(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    dated = issues.parse_issue_files(spark, base).select("issue_id", "seq", "issue_date")
    found = services.service_calendar(spark, base).join(dated, ["issue_id", "seq"]).where("starts_at is not null").collect()
    assert found
    for x in found:
        text = re.sub(r"\s", "", x.service_text)
        assert x.starts_at.day == int(re.search(r"(\d+)日", text)[1])
        assert abs(x.starts_at.date() - x.issue_date).days <= 16 or "月" in text
        assert ("午前" in text) == (x.starts_at.hour < 12)


def test_parts_of_a_date_are_read_once(spark, capsys):
    read = lambda text: F.regexp_extract(text, "[0-9]+", 0).try_cast("int")
    dates = spark.createDataFrame([("3", "4", ISSUE)], "month string, day string, around date")
    dates.select(days_around(read("month"), read("day"), F.col("around")).alias("days")).explain()
    assert capsys.readouterr().out.count("regexp_extract") == 2


def test_few_dates_are_tried_and_the_nearest_are_among_them(spark):
    given = [(None, 1), (None, 29), (None, 30), (None, 31), (1, 1), (2, 28), (2, 29), (12, 31)]
    around = [dt.date(y, 1, 1) + dt.timedelta(i) for y in (1899, 1904, 2020, 2021) for i in range(0, 366, 5)]
    rows = spark.createDataFrame([(m, d, a) for m, d in given for a in around], "month int, day int, around date")
    found = rows.withColumn("days", days_around(F.col("month"), F.col("day"), F.col("around"))).collect()
    every = [dt.date(1890, 1, 1) + dt.timedelta(i) for i in range(150 * 365)]
    meant = {(m, d): [x for x in every if x.day == d and m in (None, x.month)] for m, d in given}
    for x in found:
        days = meant[x.month, x.day]
        assert max(y for y in days if y <= x.around) in x.days and min(y for y in days if y >= x.around) in x.days
        assert x.days == sorted(x.days) and len(x.days) <= 5
