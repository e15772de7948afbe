"""Quantiles of ages from stored summaries against all ages."""

import datetime as dt
import os
from collections import defaultdict

from made_up_issues import LINE, issue_file, write_tables
from shirase.plans import ages, issues


def test_quantiles_within_their_error(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    notices = issues.parse_issue_files(spark, base).select("issue_id", "issue_date", "age").where("age is not null and issue_date is not null").toPandas()
    known = defaultdict(list)
    periods = [(dt.date(2016, 1, 1), dt.date(2026, 12, 31)), (dt.date(2021, 8, 4), dt.date(2021, 8, 4))]
    for issue_id, day, age in notices.itertuples(index=False):
        for first, last in periods:
            if first <= day <= last:
                known[issue_id.split("/")[1], first, last].append(age)
    found = ages.age_quantiles(spark, base, periods).collect()
    assert len(found) == len(known)
    for x in found:
        all_ages = known[x.edition, x.first_date, x.last_date]
        assert x.ages == len(all_ages) and x.p10 <= x.p50 <= x.p90
        for q, value in ((0.1, x.p10), (0.5, x.p50), (0.9, x.p90)):
            assert value in all_ages
            assert sum(a < value for a in all_ages) <= (q + 0.01) * len(all_ages)
            assert sum(a <= value for a in all_ages) >= (q - 0.01) * len(all_ages)


def test_stored_days_are_replaced_one_by_one(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ages")
    files = [issue_file("e1", f"2025-08-0{d}", LINE.replace("９０", a)) for d, a in ((4, "７０"), (5, "８０"))]
    base = write_tables(spark, os.path.join(scratch_dir, "in"), files)
    ages.store_daily_ages_job(spark, base, out, "2025-08-04", "2025-08-05")
    read = lambda *periods: [(x.ages, x.p10, x.p90) for x in ages.stored_age_quantiles(spark, out, list(periods) or None).collect()]
    assert read() == [(2, 70, 80)]
    # Only what has come since is there to be read; one day was captured anew.
    base = write_tables(spark, os.path.join(scratch_dir, "later"), [issue_file("e1", "2025-08-05", "本日は休刊日です。", landed=2), issue_file("e1", "2025-08-06", LINE)])
    ages.store_daily_ages_job(spark, base, out, "2025-08-05", "2025-08-06")
    assert read() == [(2, 70, 90)]
    assert read(("2025-08-05", "2025-08-06"), ("2025-08-05", "2025-08-05")) == [(1, 90, 90)]
