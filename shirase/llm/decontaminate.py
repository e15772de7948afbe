"""Benchmark passages in documents, found by joining on their rarest words."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, table, texts

WINDOW_WORDS = 13
#: Bits of the filter that keeps words of no benchmark item out of the join; 1 MB at any size.
FILTER_BITS = 2**23
#: A document is contaminated if at least one word of so many is hit.
CONTAMINATED_ONE_IN = 20

#: A-Z become lower case; other ASCII characters that are no letters or digits become spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _bits(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, items), np.uint32, len(items)) % np.uint32(FILTER_BITS)


def word_filter(found: DataFrame) -> bytes:
    """A bitmap with the bit of every value of column `word`, put together from one row per 64-bit word."""
    bit = F.pmod(F.crc32("word"), F.lit(FILTER_BITS))
    rows = found.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    held = rows.toPandas()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[held["at"]] = held["bits"]
    return filled.tobytes()


def _positions(found: list[bytes], bitmap: np.ndarray) -> np.ndarray:
    at = _bits(found)
    return np.flatnonzero(bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1)


def _counted(bitmap: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents hold each word that the filter lets through, by batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in texts(batch.column("text")):
                found = list(set(words(text)))
                counts.update(found[i] for i in _positions(found, bits))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return count


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = [words(x) for x in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(split, pa.list_(pa.binary()))], ["item_id", "words"])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every window of an item its rarest word, with what stands around it in the item."""
    for batch in batches:
        out = []
        for item, found, counts in zip(*(batch.column(x).to_pylist() for x in ("item_id", "words", "counts")), strict=True):
            size = min(WINDOW_WORDS, len(found))
            rarest = {min(range(i, i + size), key=lambda j: (counts[j], found[j], j)) for i in range(len(found) - size + 1)}
            out += [(found[i], item, size, *_around(found, i)) for i in sorted(rarest)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("word", "item_id", "size", "before", "after"), x, strict=True)) for x in out],
            pa.schema([("word", pa.binary()), ("item_id", pa.string()), ("size", pa.int32()), ("before", pa.binary()), ("after", pa.binary())]),
        )


def _around(found: list[bytes], i: int) -> tuple[bytes, bytes]:
    """What a window with word i can hold beside it: the words before, from the nearest, and those after."""
    return b" ".join(found[max(0, i - WINDOW_WORDS + 1) : i][::-1]), b" ".join(found[i + 1 : i + WINDOW_WORDS])


def _candidates(bitmap: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each document word that the filter lets through; one for the document if there is none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            rows, taken = [], []
            for row, text in enumerate(texts(batch.column("text"))):
                found = words(text)
                at = _positions(found, bits).tolist()
                # No word holds a space, so that this one joins with nothing, and not all in one task.
                rows += [(len(found), i, found[i], *_around(found, i)) for i in at] or [(len(found), -1, b" %d" % row, b"", b"")]
                taken += [row] * max(1, len(at))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
            keys = [batch.column(x).take(pa.array(taken, pa.int64())) for x in ("doc_id", "copy")]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(x, k) for x, k in zip(columns, kinds, strict=True))],
                ["doc_id", "copy", "n_words", "at", "word", "before", "after"],
            )

    return find


def _alike(a: bytes, b: bytes) -> int:
    """How many words two texts share from their start."""
    count = 0
    for x, y in zip(a.split(), b.split(), strict=False):
        if x != y:
            break
        count += 1
    return count


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch of the document around each candidate that its item holds word by word, if a window fits in."""
    names = ("item_id", "size", "at", "before", "after", "item_before", "item_after")
    for batch in batches:
        starts, ends = [], []
        for item, size, at, before, after, item_before, item_after in zip(*(batch.column(x).to_pylist() for x in names), strict=True):
            a = b = None
            if item is not None:
                left, right = _alike(before, item_before), _alike(after, item_after)
                if left + 1 + right >= size:
                    a, b = at - left, at + right + 1
            starts.append(a)
            ends.append(b)
        hit = pa.array([x is not None for x in starts])
        items = pa.compute.if_else(hit, batch.column("item_id"), pa.scalar(None, batch.column("item_id").type))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("doc_id", "copy", "n_words")), items, pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            ["doc_id", "copy", "n_words", "item_id", "start", "end"],
        )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, copy, n_words, n_hit, items (their ids as sorted strings) and contaminated.

    documents: doc_id, text; benchmark: item_id, text. Words are runs of letters and digits, A-Z in
    lower case. Each 13 consecutive words of an item are a window, or all words of a shorter
    item. A document's word is hit if it lies in an occurrence of a window; a document is
    contaminated if at least a twentieth of its words are hit. A null text has no words. Rows
    that repeat a doc_id are told apart by `copy`, a hash of the text, and equal rows count once.

    A document can only hold a window if it holds the window's rarest word. So only these words
    are joined, with the words before and after them, which then decide: the stretch that
    document and item share there must be as long as the window.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    items = checkpointed(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(_item_words, "item_id string, words array<binary>")
    )
    places = items.where("item_id is not null and size(words) > 0").distinct().select("item_id", "words", F.posexplode("words").alias("i", "word"))
    seen = docs.select("text").mapInArrow(_counted(word_filter(places)), "word binary, n long")
    rarity = places.join(seen.groupBy("word").agg(F.sum("n").alias("n")), "word", "left").groupBy("item_id", "words").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", F.coalesce("n", F.lit(0)).alias("n")))), lambda x: x["n"]).alias("counts")
    )
    prefixes = checkpointed(rarity.mapInArrow(_prefixes, "word binary, item_id string, size int, before binary, after binary"))

    found = docs.mapInArrow(
        _candidates(word_filter(prefixes)), "doc_id long, copy long, n_words long, at int, word binary, before binary, after binary"
    )
    joined = found.join(prefixes.withColumnsRenamed({"before": "item_before", "after": "item_after"}), "word", "left")
    hits = joined.mapInArrow(_verified, "doc_id long, copy long, n_words long, item_id string, start int, end int")
    stretches = F.sort_array(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))))
    covered = F.aggregate(
        stretches,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(
            F.greatest(done["end"], x["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return (
        hits.groupBy("doc_id", "copy", "n_words")
        .agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without those that contamination() finds contaminated."""
    found = contamination(documents, benchmark).where("contaminated").select("doc_id", "copy").toDF("_id", "_copy")
    same = documents["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == found["_copy"])
    return documents.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items."""
    found = contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
