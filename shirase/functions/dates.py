"""Dates that a text gives only in part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# So many years lie between two 29 Februaries at most.
LEAP_GAP = 8
# Any other day comes again by the second month, or if it has a month, by the next year.
REACH = 2


def days_around(month: Column, day: Column, around: Column) -> Column:
    """Existing dates near ``around`` with that day and month, or in any month if it is NULL.

    An array in order of time, with the nearest ones on both sides if there is such a date at all.
    """
    # As fields of one value the arguments are worked out once, not anew for each date tried.
    given = F.array(F.struct(month.alias("month"), day.alias("day"), around.alias("around")))
    return F.transform(given, _days_around)[0]


def _days_around(given: Column) -> Column:
    month, day, around = given["month"], given["day"], given["around"]
    first = F.when(month.isNull(), F.trunc(around, "month")).otherwise(F.add_months(F.trunc(around, "year"), month - 1))
    step = F.when(month.isNull(), 1).otherwise(12)
    reach = F.when((month == 2) & (day == 29), LEAP_GAP).otherwise(REACH)
    days = F.transform(F.sequence(-reach, reach), lambda i: F.date_add(F.add_months(first, (i * step).cast("int")), day - 1))
    # A day that its month lacks has run over into the next one.
    return F.when(month.isNull() | month.between(1, 12), F.filter(days, lambda d: F.dayofmonth(d) == day))
