"""Streams give the batch result whatever the arrival order, across restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shirase.plans import issues as iq
from shirase.plans import pages as pq
from shirase.plans import publish as pp
from shirase.sources.tables import read_table
from shirase.streaming import audit as sa
from shirase.streaming import capture as sc
from shirase.streaming import issues as si
from shirase.streaming.incremental import KeyedState, new_state_dir


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_issue_stream_equals_batch_after_restarts_and_late_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    files = read_table(spark, base, "issue_files")
    gaz = read_table(spark, base, "gazetteer")
    inbox = tempfile.mkdtemp(prefix="shirase-inbox-")
    state_dir = new_state_dir(spark, "test_ingest")
    # Newest captures land first; older captures of the same paths land later.
    ranked = files.withColumn("r", F.dense_rank().over(Window.partitionBy("path").orderBy(F.desc("landed_at"))))
    land(ranked.where("r = 1").drop("r"), inbox, "part-a")
    si.ingest_issue_files(spark, inbox, gaz, state_dir)
    land(ranked.where("r > 1").drop("r"), inbox, "part-b")
    land(files.limit(40), inbox, "part-c")  # repeated deliveries
    state = si.ingest_issue_files(spark, inbox, gaz, state_dir)
    got = si.current_notices(spark, state)
    assert same(got.select(*iq.NOTICE_COLUMNS), iq.parse_issue_files(spark, base))
    status = si.current_status(spark, state)
    assert same(status, iq.issue_status(spark, base))
    # A restart with nothing new changes nothing.
    state = si.ingest_issue_files(spark, inbox, gaz, state_dir)
    assert same(si.current_notices(spark, state).select(*iq.NOTICE_COLUMNS), iq.parse_issue_files(spark, base))


def test_audit_stream_equals_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    log = read_table(spark, base, "fetch_log")
    checks = read_table(spark, base, "publish_checks")
    inbox = tempfile.mkdtemp(prefix="shirase-fetch-")
    state_dir = new_state_dir(spark, "test_audit")
    land(log.where("fetch_id % 2 = 1"), inbox, "odd-ids")
    sa.audit_fetch_stream(spark, inbox, checks, state_dir)
    land(log.where("fetch_id % 2 = 0"), inbox, "even-ids")
    land(log.where("fetch_id % 5 = 0"), inbox, "delivered-again")
    state = sa.audit_fetch_stream(spark, inbox, checks, state_dir)
    assert same(sa.current_audit(spark, checks, state), pp.audit_publication(spark, base))


def test_audit_of_checks_without_fetches(spark, data_root):
    checks = read_table(spark, os.path.join(data_root, "sf0.001"), "publish_checks")
    nothing = KeyedState(new_state_dir(spark, "test_no_fetches"), ["check_id"])
    found = sa.current_audit(spark, checks, nothing).collect()
    assert len(found) == checks.count()
    assert {(x.confirmed, x.attempts, x.last_status, len(x.missing_optional)) for x in found} == {(False, 0, None, 0)}


def test_capture_stream_equals_batch_when_links_arrive_late(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    listing = read_table(spark, base, "listing_pages")
    pages = read_table(spark, base, "article_pages")
    lst_in = tempfile.mkdtemp(prefix="shirase-listing-")
    art_in = tempfile.mkdtemp(prefix="shirase-article-")
    state_dir = new_state_dir(spark, "test_capture")
    # Later captures land first, and links last.
    land(pages.where("fetched_at >= '2021-01-01'"), art_in, "later")
    land(listing.limit(0), lst_in, "none")
    sc.capture_streams(spark, lst_in, art_in, state_dir)
    land(pages.where("fetched_at < '2021-01-01'"), art_in, "earlier")
    land(listing, lst_in, "all")
    state = sc.capture_streams(spark, lst_in, art_in, state_dir)
    assert same(sc.current_archive(spark, state), pq.capture_issue_archive(spark, base))
