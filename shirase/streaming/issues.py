"""Incremental parsing of landed issue files with Structured Streaming.

Issue files arrive in any order and may be recaptured or delivered twice.
Each micro-batch parses its own files alone and records when the files of each
path landed; readers take a path's outputs from the latest one.  So an older
capture arriving late never replaces a newer one and a repeated delivery
changes nothing, and the cost of a batch doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.plans import exports as ex
from shirase.plans import issues as iq
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources.inbox import stream_inbox
from shirase.sources.tables import SCHEMAS, read_table, table_path
from shirase.streaming.incremental import KeyedState, new_state_dir, run_available, stream_path

STATUS_SCHEMA = "issue_id string, issue_date date, landed_at timestamp_ntz, entries bigint, outcome string"
POST_SCHEMA = "issue_id string, path string, reason string, content string"


def ingest_stream(spark: SparkSession, stream: DataFrame, gazetteer: DataFrame, state_dir: str,
                  profile: Profile = DEFAULT_PROFILE) -> dict[str, KeyedState]:
    """Run a stream of issue_files rows (path, landed_at, text) through the
    parser over everything available now; return the state."""
    notices = KeyedState(f"{state_dir}/notices", ["issue_id"])
    status = KeyedState(f"{state_dir}/status", ["issue_id"])
    posts = KeyedState(f"{state_dir}/posts", ["issue_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        notices.land(batch.dropDuplicates(["path", "landed_at"]), batch_id)
        files = notices.landed_in(spark, SCHEMAS["issue_files"], batch_id)
        issues = iq.current_issues(files, profile)
        keys = files.groupBy(F.col("path").alias("issue_id")).agg(F.max("landed_at").alias("version"))
        # Parse once: status and posts are derived from the written notices.
        notices.publish(iq.notices_from_issues(issues, gazetteer, profile), keys, batch_id)
        _, batch_posts, _, batch_status = ex.issue_outputs(issues, notices.batch_rows(spark, batch_id), profile)
        status.publish(batch_status, keys, batch_id)
        posts.publish(batch_posts, keys, batch_id)

    run_available(stream, handle, f"{state_dir}/checkpoint")
    return {"notices": notices, "status": status, "posts": posts}


def ingest_issue_files(spark: SparkSession, source: str, gazetteer: DataFrame, state_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> dict[str, KeyedState]:
    """Stream issue_files rows landing as Parquet under ``source``."""
    stream = spark.readStream.schema(SCHEMAS["issue_files"]).option("recursiveFileLookup", "true").parquet(source)
    return ingest_stream(spark, stream, gazetteer, state_dir, profile)


def ingest_inbox(spark: SparkSession, root: str, gazetteer: DataFrame, state_dir: str,
                 profile: Profile = DEFAULT_PROFILE) -> dict[str, KeyedState]:
    """Stream issue text files as they land in the folder ``root``."""
    return ingest_stream(spark, stream_inbox(spark, root), gazetteer, state_dir, profile)


def current_notices(spark: SparkSession, state: dict[str, KeyedState]) -> DataFrame:
    return state["notices"].current(spark, iq.NOTICE_SCHEMA)


def current_status(spark: SparkSession, state: dict[str, KeyedState]) -> DataFrame:
    return state["status"].current(spark, STATUS_SCHEMA)


def current_posts(spark: SparkSession, state: dict[str, KeyedState]) -> DataFrame:
    return state["posts"].current(spark, POST_SCHEMA)


def ingest_issue_stream(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Notices kept current by streaming ``issue_files`` through the parser."""
    state_dir = new_state_dir(spark, "ingest_issue_stream")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    state = ingest_issue_files(spark, stream_path(table_path(base_dir, "issue_files")), gazetteer, state_dir, profile)
    return current_notices(spark, state).select(*iq.NOTICE_COLUMNS)
