"""Digests as sent, lead names, outages and time-outs of publication checks; made-up rows besides the test tables."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shirase.operators import publish as pb
from shirase.plans import publish
from shirase.sources.tables import SCHEMAS, read_table
from shirase.streaming import timeouts
from shirase.streaming.incremental import new_state_dir

DAY, START = dt.date(2025, 8, 4), dt.datetime(2025, 8, 4, 7)
URL = "https://site.example/e1/posts/2025/08/04/"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture()
def tables(spark, scratch_dir):
    """Writes small tables and gives their folder."""

    def write(**rows):
        for name in ("export_files", "publish_checks", "fetch_log", "site_commits"):
            spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return scratch_dir

    return write


def test_digests_as_sent_and_lead_names(spark, tables):
    text = lambda *names: "﻿氏名,年齢\n" + "".join(f"{n},80\n" for n in names)
    files = [("b", 10, text("見本一 ")), ("a", 10, text("古い")), ("c", 30, text("例示二", "三")), ("d", 50, "氏名\n"), ("e", 60, text("　"))]
    exports = [(i, f"out/e1/{p}_20250804.csv", "csv", at(t), x) for i, (p, t, x) in enumerate(files)]
    started = [5, 10, 29, 30, 55, 99]
    checks = [(i, DAY, URL, at(t), "印", []) for i, t in enumerate(started)] + [(9, DAY, "https://site.example/e2/", at(0), "印", [])]
    fetches = [(i, i, URL, 1, at(t + 1), 200, f"印 {x}") for i, (t, x) in enumerate(zip(started, ["", "例示二", "", "", "", "　"]))]
    base = tables(export_files=exports, publish_checks=checks, fetch_log=fetches[:3])
    found = {x.check_id: x for x in publish.digest_as_sent(spark, base).collect()}
    assert [found[i].file_id for i in (0, 1, 2, 3, 4, 5, 9)] == [None, 0, 0, 2, 3, 4, None]
    assert "確認できません" in found[0].message and "総人数: 2名" in found[3].message and found[4].message is None
    assert [(found[i].sent, found[i].outdated) for i in (0, 1, 3, 4, 5, 9)] == [(True, True), (True, False), (False, True), (False, True), (False, False), (False, False)]
    assert {x.lead_name for x in publish.confirm_lead_names(spark, base).collect()} == {None}  # the newest file's name is blank
    base = tables(export_files=exports[:3], publish_checks=checks, fetch_log=fetches[:3])
    shown = {x.check_id: tuple(x)[1:] for x in publish.confirm_lead_names(spark, base).collect()}
    assert shown[0] == (True, "例示二", False) and shown[1] == (True, "例示二", True)
    assert shown[3] == (False, "例示二", None) and shown[9] == (False, None, None) and len(shown) == 7


def outages(fetches, most):
    """Moments of each edition, one after the other."""
    moments = defaultdict(lambda: defaultdict(list))
    for x in fetches:
        moments[x[2].split("/")[3]][x[4]].append(x)
    out = []
    for edition, seen in moments.items():
        run = None
        times = sorted(seen)
        for t, later in zip(times, [*times[1:], None]):
            down = all(x[5] is None or x[5] >= 500 for x in seen[t])
            if run and not (down and t - run[2] <= most):
                out.append(run)
                run = None
            if down:
                run = run or [edition, t, t, 0, set(), None]
                run[2], run[3] = t, run[3] + len(seen[t])
                run[4] |= {x[1] for x in seen[t]}
                run[5] = later if later and later - t <= most else None
        out += [run] if run else []
    return sorted((e, a, b, n, len(c), r) for e, a, b, n, c, r in out)


def test_outages_equal_going_through_all_moments(spark):
    rng = random.Random(7)
    fetches = [(i, rng.randrange(5), f"https://s.example/e{rng.randrange(3)}/x", 1, at(300 * rng.randrange(400)), rng.choice((None, 500, 503, 500, 200, 404)), "") for i in range(500)]
    found = pb.site_outages(spark.createDataFrame(fetches, SCHEMAS["fetch_log"])).collect()
    expected = outages(fetches, dt.timedelta(seconds=600))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(x[1] < x[2] for x in expected) and any(x[5] for x in expected) and any(x[5] is None for x in expected)


def test_timeouts_are_reported_once_and_withdrawn(spark, scratch_dir):
    checks = spark.createDataFrame([(i, DAY, URL, at(0), "印", []) for i in range(3)] + [(7, DAY, URL, at(5000), "印", [])], SCHEMAS["publish_checks"])
    commits = spark.createDataFrame([(1, "_posts/e1/2025-08-04-notice-info.md", at(600), "x")], SCHEMAS["site_commits"])
    state_dir, inbox = new_state_dir(spark, "test_timeouts"), os.path.join(scratch_dir, "inbox")

    def arrive(*fetches):
        """What is reported after these fetches have come and the stream has run anew."""
        if fetches:
            spark.createDataFrame(fetches, SCHEMAS["fetch_log"]).write.mode("append").parquet(inbox)
        state = timeouts.watch_fetch_stream(spark, inbox, checks, state_dir)
        return sorted((x.check_id, x.attempts, x.last_status, x.committed) for x in timeouts.timed_out(spark, checks, commits, state).collect())

    assert arrive((1, 0, URL, 1, at(9), 200, "印"), (2, 1, URL, 1, at(600), 404, "")) == []
    late = (3, 99, URL, 1, at(601), None, "")  # of no known check, but it tells the time
    assert arrive(late) == [(1, 1, 404, True), (2, 0, None, True)]
    assert arrive() == [(1, 1, 404, True), (2, 0, None, True)]
    assert arrive((4, 2, URL, 1, at(8), 200, "印"), late) == [(1, 1, 404, True)]


def test_timeouts_agree_with_the_audit(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    found = {x.check_id: (x.attempts, x.last_status) for x in timeouts.publication_timeouts(spark, base).collect()}
    now = read_table(spark, base, "fetch_log").agg(F.max("fetched_at")).first()[0]
    started = {x.check_id: x.started_at for x in read_table(spark, base, "publish_checks").collect()}
    audit = publish.audit_publication(spark, base).where("not confirmed").collect()
    assert found == {x.check_id: (x.attempts, x.last_status) for x in audit if started[x.check_id] + dt.timedelta(seconds=600) < now}
