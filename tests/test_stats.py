"""Statistics over parsed notices against the same figures computed in Python."""

import os
from collections import defaultdict

import pytest

from shirase.plans import issues as iq


@pytest.fixture(scope="module")
def parsed(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return base, [r.asDict() for r in iq.parse_issue_files(spark, base).collect()]


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_age_summary(spark, parsed):
    base, rows = parsed
    groups = defaultdict(list)
    for r in rows:
        groups[r["issue_id"]].append(r["age"])
    got = {r["issue_id"]: r for r in iq.age_summary(spark, base).collect()}
    assert set(got) == set(groups)
    for k, ages in groups.items():
        known = [a for a in ages if a is not None]
        g = got[k]
        assert g["notices"] == len(ages)
        assert close(g["mean_age"], sum(known) / len(known) if known else None)
        assert g["max_age"] == (max(known) if known else None) and g["min_age"] == (min(known) if known else None)


def test_counts_coverage_lead_and_hits(spark, parsed):
    base, rows = parsed
    muni = defaultdict(int)
    cover = defaultdict(lambda: [0, 0])
    lead = {}
    for r in rows:
        muni[(r["issue_id"], r["municipality"])] += 1
        cover[r["issue_id"]][1] += 1
        cover[r["issue_id"]][0] += 1 if r["relatives"] else 0
        if r["rank"] == 1:
            lead[r["issue_id"]] = r["name"].strip()
    assert {(r["issue_id"], r["municipality"]): r["notices"] for r in iq.municipality_counts(spark, base).collect()} == dict(muni)
    assert {r["issue_id"]: [r["with_relatives"], r["notices"]] for r in iq.relatives_coverage(spark, base).collect()} == \
        {k: v for k, v in cover.items()}
    assert {r["issue_id"]: r["name"] for r in iq.lead_notice(spark, base).collect()} == lead
    hits = {(r["issue_id"], r["seq"]) for r in rows if r["priority"] == 1}
    assert {(r["issue_id"], r["seq"]) for r in iq.watch_list_hits(spark, base).collect()} == hits


def test_daily_and_monthly_counts(spark, parsed):
    base, rows = parsed
    daily = defaultdict(list)
    monthly = defaultdict(list)
    for r in rows:
        if r["issue_date"] is None:
            continue
        edition = r["issue_id"].split("/")[1]
        daily[(edition, r["issue_date"], r["municipality"])].append(r["age"])
        monthly[(edition, r["issue_date"].replace(day=1), r["region"])].append(r["age"])
    got = {(r["edition"], r["issue_date"], r["municipality"]): r for r in iq.daily_municipality_age_stats(spark, base).collect()}
    assert set(got) == set(daily)
    for k, ages in daily.items():
        known = [a for a in ages if a is not None]
        assert got[k]["notices"] == len(ages)
        assert close(got[k]["mean_age"], sum(known) / len(known) if known else None)
    got_m = {(r["edition"], r["month"], r["region"]): r["notices"] for r in iq.region_month_counts(spark, base).collect()}
    assert got_m == {k: len(v) for k, v in monthly.items()}


def test_issue_status_counts_every_current_issue(spark, parsed):
    base, rows = parsed
    per = defaultdict(int)
    for r in rows:
        per[r["issue_id"]] += 1
    status = {r["issue_id"]: r for r in iq.issue_status(spark, base).collect()}
    holidays = {r["issue_id"] for r in iq.flag_holiday(spark, base).collect() if r["holiday"]}
    for k, s in status.items():
        assert s["entries"] == per.get(k, 0)
        expected = "holiday" if k in holidays else ("ok" if per.get(k, 0) else "empty")
        assert s["outcome"] == expected
