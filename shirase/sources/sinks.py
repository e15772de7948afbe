"""Writing tables and per-key text files.

Spark names its own part files, so "one file per key" is one directory per
key (``key=value``) holding a single part file: rows are repartitioned by
the key before a partitioned write, so each key is written by exactly one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names or places of so many rows take some 20 MB.
BROADCAST_ROWS = 200_000


def write_text_per_key(df: DataFrame, text_col: str, keys: list[str], out_dir: str, whole: bool = False) -> None:
    """Write ``text_col`` of each row as the whole content of one file per key.

    Keys without a row keep their file, or with ``whole`` lose it.

    The text writer ends every value with a line feed, so a value that
    already ends in one is written without it and comes back byte for byte.
    """
    text = F.col(text_col)
    value = F.when(text.endswith("\n"), F.expr(f"substring(`{text_col}`, 1, length(`{text_col}`) - 1)")).otherwise(text)
    (
        df.select(*keys, value.alias("value"))
        .repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*keys)
        .text(out_dir)
    )


def write_table(df: DataFrame, out_dir: str, partition_by: list[str] | None = None, whole: bool = False) -> None:
    """Parquet table; with ``partition_by`` a rerun replaces only the partitions it writes, or with ``whole`` all."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out_dir)


def read_back(df: DataFrame, out_dir: str) -> DataFrame:
    """The table that ``df`` was written to. Its schema is known, so that it may have no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(out_dir).select(*df.columns)


def append_nothing(df: DataFrame, out_dir: str, partition_by: list[str]) -> None:
    """Make the table's folder if there is none yet."""
    df.limit(0).write.mode("append").partitionBy(*partition_by).parquet(out_dir)


def kept(df: DataFrame) -> DataFrame:
    """The rows of ``df`` computed once, in the shared folder that spark.checkpoint.dir names."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir"))
    return df.checkpoint()


def sent_whole_if_small(stored: DataFrame) -> DataFrame:
    """A stored table, marked for a broadcast join if it has few rows.

    Spark doesn't know the size of stored rows before it runs, and would shuffle both sides of the join.
    """
    return F.broadcast(stored) if stored.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else stored
