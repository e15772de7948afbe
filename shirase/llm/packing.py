"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, table, texts
from shirase.llm.tokens import Encoder, byte_pairs

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)
#: Each piece with its ids, packed (empty if they aren't asked for), its task, and its number among the task's pieces of that length.
NUMBERED = pa.schema([*PIECES, ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])
SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(ranks)
    packed = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")
    schema = pa.schema([*PIECES, ("ids", pa.binary())])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
            ids = np.append(encoder.ids(text), SEPARATOR_ID).astype("<u4")
            first = (len(ids) - 1) % SEQUENCE_TOKENS + 1
            ends = range(first, len(ids) + 1, SEQUENCE_TOKENS)
            starts = [0, *ends][:-1]
            for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
                rows.append((doc_id, i, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].astype(packed).tobytes() if with_ids else b""))
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)


def _numbered(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], with_ids: bool) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    seen = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for batch in _pieces(batches, ranks, with_ids):
        lengths = batch.column("length").to_numpy()
        counts = np.bincount(lengths, minlength=len(seen))
        nth = np.empty(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        nth[order] = np.arange(len(lengths)) + (seen - np.cumsum(counts) + counts)[lengths[order]]
        seen += counts
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), task, np.int32)), pa.array(nth)], schema=NUMBERED)


def best_fit(counts: np.ndarray) -> np.ndarray:
    """A plan for counts[n] pieces of each length n: they go, from long to short, where they leave the least room.

    Its rows are sorted: length, number of the first piece of that length that the row is for,
    first sequence, offset there, and how many such pieces each sequence takes. Sequences that
    are filled alike are planned as one, so the work depends on the lengths, not on the pieces.
    """
    plan = []
    sequences = 0
    by_room: list[list[tuple[int, int]]] = [[] for _ in range(SEQUENCE_TOKENS + 1)]  # first sequence and how many
    some = 0  # bit r: there is a sequence with room r
    for length in range(SEQUENCE_TOKENS, 0, -1):
        nth, count = 0, int(counts[length])
        while nth < count:
            if fits := some >> length:
                room = length + (fits & -fits).bit_length() - 1
                first, alike = by_room[room].pop()
                if not by_room[room]:
                    some ^= 1 << room
            else:
                room, first, alike = SEQUENCE_TOKENS, sequences, -(-(count - nth) // (SEQUENCE_TOKENS // length))
                sequences += alike
            each = room // length
            plan.append((length, nth, first, SEQUENCE_TOKENS - room, each))
            placed = min(count - nth, alike * each)
            full, over = divmod(placed, each)
            nth += placed
            rests = [(room - each * length, first, full), (room - over * length, first + full, int(over > 0))]
            rests.append((room, first + full + (over > 0), alike - full - (over > 0)))
            for left, start, number in rests:
                if number:
                    by_room[left].append((start, number))
                    some |= 1 << left
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def places(plan: np.ndarray, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the nth pieces of the lengths."""
    row = plan[np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (lengths << 48) + nth, side="right") - 1]
    into, place = np.divmod(nth - row[:, 1], row[:, 4])
    return row[:, 2] + into, row[:, 3] + place * lengths


def _placed(plan: np.ndarray, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            columns = dict(zip(PIECES.names, (batch.column(x) for x in PIECES.names), strict=True))
            columns |= dict(zip(("sequence_id", "offset"), map(pa.array, places(plan, lengths, batch.column("nth").to_numpy())), strict=True))
            if with_ids:
                data = b"".join(batch.column("ids").to_pylist())
                ids = np.frombuffer(data, f"<u{len(data) // max(1, int(lengths.sum())) or 2}").astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), ids)
            yield pa.RecordBatch.from_pydict(columns)

    return placed


def pack_documents(documents: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    documents: columns doc_id and text. A document is the token ids of its text (null: none)
    and a separator. One of over 2048 ids is cut into pieces of 2048, of which the first may be
    shorter. Each row is packed, also where rows or ids repeat; no documents give no pieces.
    sequence_id and offset say where a piece lies; sequences have no gaps before their end. With
    with_ids, a column ids holds the piece's token ids: those of a sequence's pieces, by offset,
    are the sequence.

    All pieces are packed together by best fit. The plan needs only the number of pieces of each
    length; a piece finds its place there by its number among all pieces of its length.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranks = byte_pairs(vocabulary_path)
    pieces = checkpointed(docs.mapInArrow(lambda batches: _numbered(batches, ranks, with_ids), f"{SCHEMA}, ids binary, task int, nth long"))
    of_task = pieces.groupBy("length", "task").agg(F.count("*").alias("count"))
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for length, count in of_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    up_to_task = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    earlier = of_task.select("length", "task", (up_to_task - F.col("count")).alias("earlier"))
    numbered = pieces.join(earlier, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("earlier"))
    return numbered.mapInArrow(_placed(best_fit(counts), with_ids), f"{SCHEMA}, sequence_id long, offset long" + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; TOKENIZER_DIR names the vocabulary's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(table(spark, sf_dir, "documents"), path)
