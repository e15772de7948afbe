"""Landed issue files: header fields, body and which version is current.

An issue file is a UTF-8 text with a small header::

    取得日時: 2025-08-04 06:00:00
    タイトル: おくやみ（８月４日付）
    日付: 2025-08-04
    ==================================================

    <column text>

The same path lands again when an issue is recaptured; the latest
``landed_at`` of a path is the current version.  Repeated deliveries of the
same (path, landed_at) are copies and collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


RULE = "=" * 10


def header_fields(text: F.Column) -> dict[str, F.Column]:
    """Issue date, title, capture time and body parsed from a file text."""
    date_txt = F.regexp_extract(text, r"日付: (20[0-9]{2}-[0-9]{2}-[0-9]{2})", 1)
    issue_date = F.try_to_date(F.nullif(date_txt, F.lit("")), "yyyy-MM-dd")
    title = F.when(
        text.rlike(r"(?:\A|\n)タイトル: "),
        F.regexp_extract(text, r"(?:\A|\n)タイトル: ([^\n]*)", 1),
    )
    fetched_txt = F.regexp_extract(
        text, r"取得日時: ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})", 1
    )
    fetched_at = F.nullif(fetched_txt, F.lit("")).try_cast("timestamp_ntz")
    # The body starts after the end of the first line holding ten '='.
    rule_at = F.instr(text, RULE)
    after_rule = F.substring(text, rule_at, 1 << 30)
    newline_at = F.instr(after_rule, "\n")
    body = (
        F.when(rule_at == 0, text)
        .when(newline_at == 0, F.lit(""))
        .otherwise(F.substring(after_rule, newline_at + 1, 1 << 30))
    )
    return {
        "issue_date": issue_date,
        "title": title,
        "fetched_at": fetched_at,
        "body": body,
    }


def scan_issue_files(issue_files: DataFrame) -> DataFrame:
    """All versions of every landed file, one row per (path, landed_at).

    Repeated deliveries collapse in a partial aggregation.  A version is current
    if it is its path's newest: the join on path and time has one row per
    version, however often a path lands.
    """
    versions = issue_files.where(F.col("path").isNotNull()).groupBy("path", "landed_at").agg(F.first("text").alias("text"))
    newest = issue_files.groupBy("path").agg(F.max("landed_at").alias("landed_at")).withColumn("newest", F.lit(True))
    h = header_fields(F.col("text"))
    return versions.join(newest, ["path", "landed_at"], "left").select(
        F.col("path").alias("issue_id"),
        "landed_at",
        h["issue_date"].alias("issue_date"),
        h["title"].alias("title"),
        h["fetched_at"].alias("fetched_at"),
        h["body"].alias("body"),
        F.when(F.col("landed_at").isNotNull(), F.col("newest").isNotNull()).alias("current"),
    )


def current_issues(issue_files: DataFrame) -> DataFrame:
    """The current version of each path: issue_id, landed_at, issue_date, text, body.

    ``max_by`` runs as a partial aggregate, so map tasks reduce every path to
    one candidate before the shuffle and a hot path costs no more than any
    other.  The result is hash-partitioned by ``issue_id``; the per-line
    windows downstream reuse that partitioning without another exchange.
    """
    # One struct holds the chosen version: every consumer of the current
    # issues then needs the same aggregate, so when notices and per-issue
    # status are combined in one plan Spark reuses a single exchange instead
    # of shuffling the text twice.
    # Paths are never NULL; stating it keeps the scan identical whether or
    # not a later join infers the same filter, so the exchange can be shared.
    cur = issue_files.where(F.col("path").isNotNull()).groupBy(F.col("path").alias("issue_id")).agg(
        F.max_by(F.struct("landed_at", "text"), "landed_at").alias("cur"),
    ).select("issue_id", F.col("cur.landed_at").alias("landed_at"), F.col("cur.text").alias("text"))
    h = header_fields(F.col("text"))
    return cur.select(
        "issue_id",
        "landed_at",
        h["issue_date"].alias("issue_date"),
        h["title"].alias("title"),
        h["fetched_at"].alias("fetched_at"),
        "text",
        h["body"].alias("body"),
    )


def edition_of(issue_id: F.Column) -> F.Column:
    """Second segment of an inbox path such as ``inbox/<edition>/YYYY/...``."""
    return F.split(issue_id, "/").getItem(1)


__all__ = ["scan_issue_files", "current_issues", "header_fields", "edition_of"]
