"""Results do not depend on how the input tables are partitioned."""

import os

from shirase.operators import publish as pb
from shirase.plans import pages as pq
from shirase.plans import publish as pp
from shirase.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_independent_of_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    listing, pages = read_table(spark, base, "listing_pages"), read_table(spark, base, "article_pages")
    a = pq.issue_archive(listing, pages)
    b = pq.issue_archive(listing.repartition(7), pages.repartition(5, "capture_id"))
    assert same(a, b)


def test_audit_and_versions_independent_of_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    checks, log = read_table(spark, base, "publish_checks"), read_table(spark, base, "fetch_log")
    assert same(pb.audit(checks, log), pb.audit(checks.repartition(3), log.repartition(11)))
    exports = read_table(spark, base, "export_files")
    dated = pp.dated_exports(exports)
    assert same(pb.newest(dated), pb.newest(dated.repartition(9)))
