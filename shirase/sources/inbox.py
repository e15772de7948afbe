"""Issue files and exports read straight from folders of text files.

Captured issues land as UTF-8 text files under an inbox folder, for example
``<root>/inbox/<edition>/YYYY/MM/notices_YYYYMMDD.txt``.  These readers turn
such a folder into the ``issue_files`` table (path, landed_at, text): one row
per file, the whole file as ``text``, the path relative to ``root`` and the
file's modification time as ``landed_at``.  A recapture must land as a new
file (or a newer modification time) to count as a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_issue_files(df: DataFrame, root: str) -> DataFrame:
    prefix = root.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    # The metadata path is a URI (file:/…, hdfs://…); keep what follows the root.
    rel = F.regexp_extract(full, "^.*?" + _quote(prefix.split("://")[-1].lstrip("/")) + "(.*)$", 1)
    return df.select(
        F.when(rel != F.lit(""), rel).otherwise(full).alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("text"),
    )


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)


def read_inbox(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """All text files under ``root`` (recursively) as issue_files rows."""
    # ``wholetext`` must be passed to text() itself; as a reader option it is ignored.
    df = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root, wholetext=True)
    return _as_issue_files(df, root)


def stream_inbox(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """Text files as they land under ``root``, as a stream of issue_files rows."""
    df = (
        spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
        .text(root, wholetext=True)
    )
    return _as_issue_files(df, root)


def read_exports(spark: SparkSession, root: str, pattern: str = "*.{csv,md}", kind: str | None = None) -> DataFrame:
    """Earlier exports (``*.csv`` and ``*.md`` under ``root``) as export_files rows.

    ``file_id`` is a 64-bit hash of the relative path, ``kind`` the file
    extension unless given, and ``created_at`` the modification time.  Files
    written by Spark's text writer end in ``.txt``: read them with
    ``pattern="*.txt"`` and the kind they hold.
    """
    df = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root, wholetext=True)
    files = _as_issue_files(df, root)
    extension = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        (F.lit(kind) if kind else extension).alias("kind"),
        F.col("landed_at").alias("created_at"),
        F.col("text").alias("content"),
    )
