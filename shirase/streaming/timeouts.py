"""Publications that weren't seen in time, reported while the fetch log arrives as a stream.

The latest fetch of any check tells the time. So a check times out without another attempt of
its own, and one without any attempt does, too. Each micro-batch lands what its fetches showed and how late it
was; readers put the batches together. So a confirmation that arrives late withdraws a report,
and a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.operators import publish as pb
from shirase.operators.reports import post_path
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources.tables import SCHEMAS, read_table, table_path
from shirase.streaming.audit import current_audit
from shirase.streaming.incremental import KeyedState, new_state_dir, run_available, stream_path


def watch_fetch_stream(spark: SparkSession, source: str, checks: DataFrame, state_dir: str, profile: Profile = DEFAULT_PROFILE) -> KeyedState:
    """Read the fetches that have arrived since the last call with this ``state_dir``."""
    state = KeyedState(f"{state_dir}/timeouts", ["check_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.land(pb.fetch_outcomes(checks, batch, profile.publication_wait_seconds), batch_id)
        state.land(batch.agg(F.max("fetched_at").alias("now")), batch_id, "clock")

    stream = spark.readStream.schema(SCHEMAS["fetch_log"]).option("recursiveFileLookup", "true").parquet(source)
    run_available(stream, handle, f"{state_dir}/checkpoint")
    return state


def timed_out(spark: SparkSession, checks: DataFrame, site_commits: DataFrame, state: KeyedState, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Checks whose time has passed unconfirmed, once each.

    ``committed`` says whether the site had the post in time, so that a slow site is told from a
    missing post.
    """
    now = state.landed(spark, "now timestamp_ntz", "clock").agg(F.max("now")).first()[0]
    deadline = F.col("started_at") + F.expr(f"INTERVAL {int(profile.publication_wait_seconds)} SECONDS")
    late = checks.withColumn("deadline", deadline).where(F.col("deadline") < F.lit(now).cast("timestamp_ntz"))
    unseen = current_audit(spark, checks, state).where("not confirmed").select("check_id", "attempts", "last_status")
    first_commit = site_commits.groupBy("path").agg(F.min("committed_at").alias("committed_at"))
    path = post_path(pb.url_edition(F.col("url")), F.col("issue_date"), profile)
    return late.join(unseen, "check_id").withColumn("path", path).join(first_commit, "path", "left").select(
        "check_id", "issue_date", "deadline", "attempts", "last_status",
        F.coalesce(F.col("committed_at") <= F.col("deadline"), F.lit(False)).alias("committed"),
    )


def publication_timeouts(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Publication checks that timed out, from ``fetch_log`` read as a stream."""
    checks = read_table(spark, base_dir, "publish_checks")
    state_dir = new_state_dir(spark, "publication_timeouts")
    state = watch_fetch_stream(spark, stream_path(table_path(base_dir, "fetch_log")), checks, state_dir, profile)
    return timed_out(spark, checks, read_table(spark, base_dir, "site_commits"), state, profile)
