"""Repeated lines across documents, found without moving texts and kept as bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shirase.llm.common import table

MIN_KEY_CHARS = 10
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The documents that hold one line are first searched in so many separate groups.
SLOTS = 1024
#: Columns that stand beside those of the documents for a while.
ID, COPY, DROPPED = "__repeated_id", "__repeated_copy", "__repeated_dropped"


def _key_lines(text: Column) -> Column:
    """The lines of a text with A-Z in lower case; lower() would change other letters, too."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), "\n")


def _copy(text: Column) -> Column:
    """Tells rows with one doc_id and different texts apart."""
    return F.xxhash64(text)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Bitmaps of the lines to drop, one row per document that loses any: doc_id, copy, dropped.

    documents: columns doc_id and text. A line's key is the line without white space at its
    ends and with A-Z in lower case. A key of at least 10 characters stays in the smallest
    doc_id that holds it, however often, and is dropped from all others; a null doc_id counts
    as the largest. `dropped` maps i to a 64-bit word whose bit j says that line 64 i + j (from
    0) goes; all lines of words that are absent stay.

    Only hashes move: they are range-partitioned and sorted by document and position, so that
    a key's first occurrence comes before all others. A key of very many documents is
    searched in slots first; only each slot's first document meets those of other slots.
    """
    text = F.coalesce("text", F.lit(""))
    lines = documents.select("doc_id", _copy(text).alias("copy"), F.posexplode(_key_lines(text)).alias("line", "key"))
    key = F.btrim("key", F.lit(BLANKS))
    hashed = lines.where(F.char_length(key) >= MIN_KEY_CHARS).select(
        F.xxhash64(key).alias("h1"),
        F.xxhash64(F.lit(1), key).alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"),
        "doc_id",
        "copy",
        "line",
    )
    in_order = [F.col("doc_id").asc_nulls_last(), "line"]
    slot = Window.partitionBy("h1", "h2", "slot").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    found = hashed.repartitionByRange("h1", "h2", "slot").withColumn("first_id", F.first("doc_id").over(slot))
    later = found.withColumn("later", ~F.col("doc_id").eqNullSafe(F.col("first_id")))

    # What is known to go is dealt out by itself, so that no key's rows gather in one task.
    dealt = later.withColumn("h1", F.when(F.col("later"), F.xxhash64("doc_id", "copy", "line")).otherwise(F.col("h1")))
    whole = Window.partitionBy("h1", "h2", "later").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    dropped = dealt.withColumn("first_id", F.first("doc_id").over(whole)).where(
        F.col("later") | ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    words = (
        dropped.repartition("doc_id", "copy")
        .groupBy("doc_id", "copy", F.expr("line div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
    )
    return words.groupBy("doc_id", "copy").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _with_bitmaps(documents: DataFrame) -> DataFrame:
    bitmaps = repeated_lines(documents).toDF(ID, COPY, DROPPED).hint("shuffle_hash")
    same = documents["doc_id"].eqNullSafe(bitmaps[ID]) & (_copy(F.coalesce(documents["text"], F.lit(""))) == bitmaps[COPY])
    return documents.join(bitmaps, same, "left")


def _kept_text(text: Column) -> Column:
    stays = lambda _, i: F.coalesce(F.getbit(F.col(DROPPED)[F.floor(i / 64).cast("int")], i % 64), F.lit(0)) == 0
    return F.when(F.col(DROPPED).isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, all rows and columns, their texts without the lines that repeated_lines() drops.

    A text that loses all its lines becomes empty; one that loses none stays as it is, null included.
    """
    return _with_bitmaps(documents).withColumn("text", _kept_text(F.col("text"))).drop(ID, COPY, DROPPED)


def repeated_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats, and the digest of the text that stays."""
    documents = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = F.aggregate(F.map_values(DROPPED), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return _with_bitmaps(documents).select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(counts, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(_kept_text(F.col("text")), 256).alias("kept_sha256"),
    )
