"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, runs, spaced_words, table, texts
from shirase.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
#: Each permutation gives two values, its least and its greatest hash. At a similarity of 0.85,
#: all bands of a pair differ in 4 of 100,000 cases.
PERMUTATIONS = 128
BAND_VALUES = 8
#: A group of candidates with more shingles is compared in blocks of half this size, in pairs.
TASK_SHINGLES = 2_000_000
#: Sets belong to one class while the logarithms of their sizes round down to the same multiple of
#: this. Similar sets are then in the same class or in neighbouring ones, with a percent to spare.
CLASS_WIDTH = math.log(100 / (SIMILARITY_PERCENT - 1))

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, PERMUTATIONS, np.uint64)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _random.integers(1, 2**63, BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        total += hashes[place : len(words) - size + 1 + place] * _PLACES[place]
    return np.unique(_scrambled(total))


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the signature of least and greatest values."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 512):
        permuted = np.multiply.outer(_FACTORS, shingles[start : start + 512])
        permuted += _OFFSETS[:, None]
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(most, permuted.max(axis=1), out=most)
    values = np.stack([least, most], axis=1).reshape(-1, BAND_VALUES)
    number = np.arange(len(values), dtype=np.uint64)
    return _scrambled(_scrambled(values * _MIX).sum(axis=1, dtype=np.uint64) + number).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in texts(batch.column("text")):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(bands(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the sets as all pairs of sufficient similarity would, without loops."""
    sizes = np.array([len(x) for x in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    counts = np.diff(ends, prepend=0)
    group = np.arange(len(sets))
    links = []
    start = 0
    for i, size in enumerate(sizes):
        own = shingle[start : start + size]
        start += size
        own = own[counts[own] > 1]
        if not len(own):
            continue
        long = counts[own]
        at = np.repeat(ends[own] - np.cumsum(long), long) + np.arange(long.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        close = 100 * shared >= SIMILARITY_PERCENT * (size + sizes - shared)
        for j in np.flatnonzero(close & (group != group[i])):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, 3):
        ids = group.column("doc_id").to_numpy()
        sets = [shingle_set(x) for chunk in group.column("text").chunks for x in texts(chunk)]
        if links := linked_sets(sets):
            a, b = np.array(links).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def block_pairs(candidates: DataFrame) -> DataFrame:
    """Which sets to compare in one task: component, i, j and doc_id, a task for each component, i and j.

    candidates: component, node and n_shingles. A component that fits into a task gets one. Of a
    larger one, each class of set sizes is cut into blocks, and a block meets the others of its
    class and of the two classes beside it. Sets of other classes differ too much in size to be similar.
    """
    sized = candidates.withColumn("size_class", F.floor(F.log("n_shingles") / CLASS_WIDTH))
    classes = sized.groupBy("component", "size_class").agg(F.sum("n_shingles").alias("shingles"))
    count = F.ceil(2 * F.col("shingles") / TASK_SHINGLES)
    blocks = classes.groupBy("component").agg(
        (F.sum("shingles") > TASK_SHINGLES).alias("large"),
        F.map_from_entries(F.collect_list(F.struct("size_class", count))).alias("blocks"),
    )
    block = lambda size_class, number: size_class * 2**32 + number

    def of_class(size_class):
        last = F.coalesce(F.try_element_at("blocks", size_class), F.lit(0)) - 1
        numbers = F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last)).otherwise(F.array().cast("array<long>"))
        return F.transform(numbers, lambda number: block(size_class, number))

    own = block(F.col("size_class"), F.pmod(F.xxhash64("node"), F.try_element_at("blocks", F.col("size_class"))))
    near = F.concat(*(of_class(F.col("size_class") + step) for step in (-1, 0, 1)))
    others = F.filter(near, lambda x: x != F.col("own"))
    alone = ~F.col("large") | (F.size("others") == 0)
    return (
        sized.join(blocks, "component")
        .withColumn("own", F.when(F.col("large"), own).otherwise(F.lit(0)))
        .withColumn("others", F.when(F.col("large"), others).otherwise(F.array().cast("array<long>")))
        .select("component", F.col("node").alias("doc_id"), "own", F.explode(F.when(alone, F.array("own")).otherwise(F.col("others"))).alias("other"))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    documents: columns doc_id (an integer) and text; others are ignored. Documents are linked
    where their sets of shingles share at least 85 of 100 members of their union;
    component_id is the smallest doc_id reachable over links, and that document is kept. A
    null, empty or blank text has no shingles and stands alone. Rows that repeat a doc_id
    count as one document. A row without doc_id is kept and has no component.

    Equal sets are first reduced to one. Sets that share a band form candidate groups, in which
    every link is looked for on full sets; a group that is too large for a task is dealt to
    several as pairs of blocks of sets of like size. Only links that join something leave a task.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(docs.mapInArrow(_signed, "doc_id long, n_shingles long, digest binary, bands array<long>"))
    known = signed.where("doc_id is not null and digest is not null")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    chosen = known.join(first, "digest").where("doc_id = first_id")

    banded = chosen.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    near = banded.join(shared, "band").select("a", F.col("doc_id").alias("b")).distinct()
    candidates = checkpointed(
        connected_components(near).join(chosen.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    )

    dealt = block_pairs(candidates)
    compared = (
        docs.join(dealt, "doc_id")
        .select("component", "i", "j", "doc_id", "text")
        .repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j")
        .mapInArrow(_confirmed, "a long, b long")
    )
    same_set = known.join(first, "digest").where("doc_id > first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(compared.union(same_set))

    return signed.join(groups, signed.doc_id == groups.node, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with one of each group of near-duplicates."""
    dropped = near_duplicates(documents).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(table(spark, sf_dir, "documents"))
