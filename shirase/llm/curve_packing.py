"""Packing of tokenized documents into sequences along a space-filling curve.

Documents with similar words lie close to each other on a Hilbert curve. Sequences are
cut from the documents in the curve's order, so that a sequence holds related texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, table, texts
from shirase.llm.tokens import Encoder, byte_pairs

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1
#: Buckets that token ids are hashed to, and the dimensions that these are projected to.
BUCKETS, DIMENSIONS = 1024, 4
#: Bits of each coordinate; a key has DIMENSIONS times as many.
BITS = 15

ENCODED = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("tokens", pa.int64()), ("ids", pa.binary())])
PIECES = pa.schema([(x, pa.int64()) for x in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Each point's place on the Hilbert curve through all points of so many bits a coordinate.

    points: one row per point, of unsigned integers below 2**bits. From the highest bit down,
    a cell of the curve is a turned or mirrored copy of the whole curve; undoing that in the
    lower bits leaves a Gray code of the place.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[i] ^= swapped
    key = np.zeros(x.shape[1], np.int64)
    last = np.zeros_like(key)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            last ^= row >> bit & 1
            key = key << 1 | last
    return key


def projection() -> np.ndarray:
    """A random direction in few dimensions for each bucket, always the same."""
    return np.random.default_rng(13).standard_normal((BUCKETS, DIMENSIONS))


def coordinates(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Where a document lies in few dimensions, as integers of BITS bits."""
    weights = np.log1p(np.bincount(ids % BUCKETS, minlength=BUCKETS))
    weights -= weights.mean()
    at = weights @ directions / max(np.linalg.norm(weights), 1e-9)
    return ((1 + at / np.sqrt(1 + at * at)) * (1 << BITS - 1)).astype(np.int64).clip(0, (1 << BITS) - 1)


def _encoded(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's ids, their number and the document's place on the curve."""
    kind = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, directions = Encoder(ranks), projection()
        for batch in batches:
            ids = [np.append(encoder.ids(x), SEPARATOR_ID).astype(kind) for x in texts(batch.column("text"))]
            points = np.array([coordinates(x, directions) for x in ids], np.int64).reshape(-1, DIMENSIONS)
            keys = hilbert_keys(points, BITS)
            rows = [batch.column("doc_id"), pa.array(keys), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(rows, schema=ENCODED)

    return encoded


def _placed(first: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where each document begins among all tokens; first: where each part of the curve begins."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict[int, int] = {}
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
                ends = at.get(part, first[part]) + np.cumsum(batch.column("tokens").to_numpy())
                at[part] = int(ends[-1])
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ends - batch.column("tokens").to_numpy())], ["row", "at"])

    return placed


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents' pieces, cut wherever a sequence ends."""
    for batch in batches:
        rows = []
        for doc_id, tokens, ids, at in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "tokens", "ids", "at")), strict=True):
            found = np.frombuffer(ids, f"<u{len(ids) // tokens}").astype("<u4")
            cuts = [0, *range(-at % SEQUENCE_TOKENS or SEQUENCE_TOKENS, tokens, SEQUENCE_TOKENS), tokens]
            rows += [(doc_id, a, b - a, zlib.crc32(found[a:b]), tokens, *divmod(at + a, SEQUENCE_TOKENS)) for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * len(PIECES), schema=PIECES)


def pack_along_curve(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    documents: columns doc_id and text; others are ignored. A document is the token ids of its
    text (null: none) and a separator; doc_tokens counts both. Every row is packed, also where
    rows or ids repeat or doc_id is null. No documents give no pieces.

    The documents lie one after another in the order of their places on the curve, and every
    2048 tokens make a sequence: only the very last one may be shorter. Only places and lengths
    are sorted; a document's ids stay where they are until their cuts are known. Copies share a
    place on the curve and go by row, so that many of them still spread over tasks.
    """
    ranks = byte_pairs(vocabulary_path)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = docs.mapInArrow(_encoded(ranks), "doc_id long, key long, tokens long, ids binary")
    encoded = checkpointed(encoded.withColumn("row", F.monotonically_increasing_id()))
    order = encoded.select("key", "row", "tokens").repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    order = checkpointed(order.select("row", "tokens", F.spark_partition_id().alias("part")))
    first, total = {}, 0
    for part, tokens in sorted(order.groupBy("part").agg(F.sum("tokens")).collect()):
        first[part] = total
        total += tokens
    starts = order.mapInArrow(_placed(first), "row long, at long")
    return encoded.join(starts, "row").select("doc_id", "tokens", "ids", "at").mapInArrow(_cut, ", ".join(f"{x} long" for x in PIECES.names))


def packed_along_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens along the curve; TOKENIZER_DIR names the vocabulary's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_along_curve(table(spark, sf_dir, "documents"), path)
