"""Keeping keyed outputs current from a stream of arriving rows.

Each micro-batch (``foreachBatch``):

1. lands its rows, or what it found in them, under ``landed/batch=<id>`` and computes
   outputs from these rows alone; arrival order and late rows do not matter;
2. where a key's outputs come from one batch, writes them under ``rows/batch=<id>``
   and records the keys it owns now, with their version, under ``owners/batch=<id>``.
   A replay after a failure overwrites the batch's folders instead of duplicating rows.

Readers keep, per owned key, the rows of the batch with its latest version, so a key whose
outputs shrank (a recapture that became a holiday) is replaced, never
appended to.  Where a key's outputs need several batches, readers put together
what these found.  The stream's checkpoint lives beside the state.  State paths are
derived from ``spark.checkpoint.dir``, the shared folder the cluster names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; streaming jobs need a shared folder for their state")
    return root


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh state folder for one job run under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "shirase", name, uuid.uuid4().hex)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file
    or one folder: the last character is made a one-letter glob."""
    return path[:-1] + "[" + path[-1] + "]"


class KeyedState:
    """Landed rows, per-batch outputs and key owners under one folder."""

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def land(self, batch: DataFrame, batch_id: int, part: str = "landed") -> None:
        batch.write.mode("overwrite").parquet(f"{self.path(part)}/batch={batch_id}")

    def landed(self, spark: SparkSession, schema: str, part: str = "landed") -> DataFrame:
        """The rows of all batches; none before the first."""
        try:
            return spark.read.schema(schema + ", batch int").parquet(self.path(part)).drop("batch")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def landed_in(self, spark: SparkSession, schema: str, batch_id: int, part: str = "landed") -> DataFrame:
        """The rows of one batch alone."""
        return spark.read.schema(schema).parquet(f"{self.path(part)}/batch={batch_id}")

    def publish(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Write the rows of the touched keys and take ownership.

        A column ``version`` of ``touched`` decides between batches that own a
        key; without it, or where it is equal, the later batch does.
        """
        rows.write.mode("overwrite").parquet(f"{self.path('rows')}/batch={batch_id}")
        if "version" not in touched.columns:
            touched = touched.withColumn("version", F.lit(None).cast("timestamp_ntz"))
        touched.select(*self.keys, "version").distinct().write.mode("overwrite").parquet(f"{self.path('owners')}/batch={batch_id}")

    def next_batch(self, spark: SparkSession) -> int:
        """The number after the last batch, for jobs that run outside a stream."""
        if not self.has_output(spark):
            return 0
        return spark.read.parquet(self.path("owners")).agg(F.max("batch")).first()[0] + 1

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote, read back from storage (lineage stops here)."""
        return spark.read.parquet(f"{self.path('rows')}/batch={batch_id}")

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """Rows of each key's latest owning batch."""
        owners = spark.read.parquet(self.path("owners"))
        latest = owners.groupBy(*self.keys).agg(F.max(F.struct("version", "batch"))["batch"].alias("batch"))
        rows = spark.read.schema(schema + ", batch int").parquet(self.path("rows"))
        return rows.join(latest, [*self.keys, "batch"], "left_semi").drop("batch")

    def has_output(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path("owners"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
