"""Exact top-k search by inner product, with blocks of vectors skipped by their bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, table

K = 10
SCALE = 1024
QUERY_EVERY = 100
#: Vectors in a block, blocks that one task searches, and queries that it answers.
BLOCK_ROWS = 512
TASK_BLOCKS = 64
TASK_QUERIES = 4096
LOWEST = -(2**63)

RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector: floor(1024 x) of each component.

    Rows without vec_id, and vectors that are null or empty or hold null, NaN or an infinity, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("x", finite) & (F.size("x") > 0), F.lit(False)))
        .select("vec_id", F.transform("x", lambda x: F.floor(x * SCALE).cast("long")).alias("vector"))
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive vectors of one length, each with the bounds of its components."""
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        vectors = batch.column("vector")
        sizes = pa.compute.list_value_length(vectors).to_numpy()
        flat, ends = vectors.flatten().to_numpy(), np.cumsum(sizes)
        rows = []
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            for at in range(0, len(own), BLOCK_ROWS):
                part = own[at : at + BLOCK_ROWS]
                block = np.stack([flat[ends[i] - size : ends[i]] for i in part])
                rows.append({"size": size, "first": int(ids[part[0]]), "ids": ids[part].tobytes(), "vectors": block.tobytes(), "least": block.min(0), "most": block.max(0)})
        yield pa.RecordBatch.from_pylist(rows, BLOCKS)


BLOCKS = pa.schema(
    [("size", pa.int32()), ("first", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("least", pa.list_(pa.int64())), ("most", pa.list_(pa.int64()))]
)


def search_blocks(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, most: np.ndarray, k: int
) -> tuple[list[tuple[int, int, int]], int]:
    """(query id, vector id, score) of each query's k best vectors in the blocks, ties to the smaller id.

    floors: a score for each query that k vectors elsewhere reach; lower ones are left out.
    The largest score that a block can have is the sum of each component's larger product with
    the block's bounds. Blocks go by that sum, until it is below the kth score found. Also
    returns how many times a block was searched for a query.
    """
    # Floating point is fast, and exact up to 2**53. Beyond that, integers are used and no block is skipped.
    largest = np.abs(queries.astype(float)).max(initial=0) * max(np.abs(x.astype(float)).max(initial=0) for x in (least, most)) * queries.shape[1]
    exact = largest < 2**53
    if exact:
        queries, least, most = (x.astype(float) for x in (queries, least, most))
        blocks = [(ids, vectors.astype(float)) for ids, vectors in blocks]
        bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    else:
        bounds = np.full((len(queries), len(blocks)), np.iinfo(np.int64).max)
    out, searched = [], 0
    for query, own_id, kth, bound in zip(queries, query_ids, floors, bounds, strict=True):
        scores, ids = np.empty(0, queries.dtype), np.empty(0, np.int64)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] < kth:
                break
            searched += 1
            block_ids, vectors = blocks[b]
            found = vectors @ query
            good = (found >= kth) & (block_ids != own_id)
            scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, block_ids[good]])
            best = np.lexsort([ids, -scores])[:k]
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                kth = scores[-1]
        out += [(int(own_id), int(i), int(s)) for i, s in zip(ids, scores, strict=True)]
    return out, searched


def _best(k: int):
    def search(key: tuple, blocks: pa.Table, queries: pa.Table) -> pa.Table:
        size = key[0].as_py()
        if not blocks.num_rows or not queries.num_rows:
            return RESULT.empty_table()
        held = [
            (np.frombuffer(i, np.int64), np.frombuffer(v, np.int64).reshape(-1, size))
            for i, v in zip(blocks.column("ids").to_pylist(), blocks.column("vectors").to_pylist(), strict=True)
        ]
        least, most = (np.array(blocks.column(x).to_pylist(), np.int64) for x in ("least", "most"))
        asked = np.array(queries.column("vector").to_pylist(), np.int64)
        rows, _ = search_blocks(asked, queries.column("query_id").to_numpy(), queries.column("floor").to_numpy(), held, least, most, k)
        return pa.table([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=RESULT) if rows else RESULT.empty_table()

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """Per query its k highest inner products: query_id, rank (from 1), vec_id and score.

    vectors: vec_id and vector (an array of integers whose products add up to less than 2**63);
    queries: query_id and vector. Ties go to the smaller vec_id. A query doesn't find its own id,
    nor vectors of another length; with fewer than k others it finds all. Repeated rows count
    as often as they occur.

    Vectors are range-partitioned by id and cut into blocks. Groups of blocks meet groups of
    queries, both of bounded size. What a query finds in its first group is its floor in the
    others, which then skip most blocks and return only rows that reach it.
    """
    blocks = checkpointed(
        vectors.repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
        .mapInArrow(_blocks, "size int, first long, ids binary, vectors binary, least array<long>, most array<long>")
    )
    groups = {}
    for name, rows, held in (("block_groups", blocks.count(), TASK_BLOCKS), ("query_groups", queries.count(), TASK_QUERIES)):
        groups[name] = max(1, -(-rows // held))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.lit(groups[name] - 1)))
    dealt = blocks.withColumn("block_group", F.pmod(F.xxhash64("first", "ids"), F.lit(groups["block_groups"])).cast("int"))
    asked = queries.withColumn("size", F.size("vector")).withColumn("query_group", F.pmod(F.xxhash64("query_id"), F.lit(groups["query_groups"])).cast("int"))
    keys = ["size", "block_group", "query_group"]

    def search(blocks, queries):
        return blocks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_best(k), "query_id long, vec_id long, score long")

    # Each group of queries first meets one group of blocks, which gives most queries a floor.
    first = F.pmod("query_group", F.lit(groups["block_groups"])).cast("int")
    asked = asked.withColumn("floor", F.lit(LOWEST))
    found = search(
        dealt.withColumn("query_group", every("query_groups")).where(F.col("block_group") == first),
        asked.withColumn("block_group", first),
    )
    if groups["block_groups"] > 1:
        found = checkpointed(found)
        floors = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") >= k)
        asked = asked.drop("floor").join(floors, "query_id", "left").withColumn("floor", F.coalesce("kth", F.lit(LOWEST)))
        others = search(
            dealt.withColumn("query_group", every("query_groups")).where(F.col("block_group") != first),
            asked.withColumn("block_group", every("block_groups")).where(F.col("block_group") != first),
        )
        found = found.union(others)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all others."""
    vectors = integer_vectors(table(spark, sf_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, queries)
