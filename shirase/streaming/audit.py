"""Publication audit kept current from the fetch log read as a stream.

``publish_checks`` is a static table.  Each micro-batch lands what its own
fetches showed, without their bodies; readers put the fetches of a check
together.  So the audit equals the batch audit whatever the arrival order,
and the cost of a batch doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shirase.operators import publish as pb
from shirase.profile import DEFAULT_PROFILE, Profile
from shirase.sources.tables import SCHEMAS, read_table, table_path
from shirase.streaming.incremental import KeyedState, new_state_dir, run_available, stream_path

OUTCOME_SCHEMA = (
    "check_id bigint, fetch_id bigint, fetched_at timestamp_ntz, attempt int, status int, confirms boolean, "
    "missing_optional array<string>"
)


def audit_fetch_stream(spark: SparkSession, source: str, checks: DataFrame, state_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> KeyedState:
    state = KeyedState(f"{state_dir}/audit", ["check_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.land(pb.fetch_outcomes(checks, batch, profile.publication_wait_seconds), batch_id)

    stream = spark.readStream.schema(SCHEMAS["fetch_log"]).option("recursiveFileLookup", "true").parquet(source)
    run_available(stream, handle, f"{state_dir}/checkpoint")
    return state


def current_audit(spark: SparkSession, checks: DataFrame, state: KeyedState) -> DataFrame:
    """The audit of every check; a fetch delivered several times counts once."""
    return pb.audit_of(checks, state.landed(spark, OUTCOME_SCHEMA).dropDuplicates(["check_id", "fetch_id"]))


def stream_publication_audit(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Publication audit computed by streaming ``fetch_log`` against the checks."""
    checks = read_table(spark, base_dir, "publish_checks")
    state_dir = new_state_dir(spark, "stream_publication_audit")
    state = audit_fetch_stream(spark, stream_path(table_path(base_dir, "fetch_log")), checks, state_dir, profile)
    return current_audit(spark, checks, state)
