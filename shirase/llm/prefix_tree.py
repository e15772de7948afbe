"""What conversations share: the tree of their first turns.

Conversations that begin alike share those turns in the tree, and a trainer that reads the
tree instead of each conversation saves them. Sorted conversations are cut into blocks. A
block's tree is a sequence of balanced parentheses: a turn opens one, and all that follows
it lies before the one that closes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed

#: Bytes of the digest that stands for a turn and all turns before it.
DIGEST = 16
ROOT = bytes(DIGEST)
#: Turns that a block holds before it ends.
BLOCK_TURNS = 1_000_000

PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("sizes", pa.binary())])
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_KINDS = {"block": "long", "node": "binary", "parent": "binary", "depth": "long", "conv_id": "long", "parent_conv_id": "long"}
NODE_KINDS |= {**dict.fromkeys(COUNTS, "long"), "ends": "binary"}
NODES = pa.schema([(k, pa.int64() if v == "long" else pa.binary()) for k, v in NODE_KINDS.items()])


class BlockMinima:
    """The smallest values of blocks of 1, 2, 4 and more neighbours, to search ranges with."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            if len(values) % 2:
                values = np.append(values, np.iinfo(values.dtype).max)
                self.levels[-1] = values
            values = np.minimum(values[::2], values[1::2])
            self.levels.append(values)

    def least(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value of each range, which must not be empty."""
        found = self.levels[0][first]
        for level in self.levels:
            for odd, at in (((first < end) & (first % 2 == 1), first), ((first < end) & (end % 2 == 1), end - 1)):
                found[odd] = np.minimum(found[odd], level[at[odd]])
            first, end = (first + 1) // 2, end // 2
        return found

    def next_at_most(self, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The first place from each start on with a value of at most so much; there must be one."""
        at, height = start.copy(), np.full(len(start), -1)
        for k, level in enumerate(self.levels):
            seek = np.flatnonzero((height < 0) & (at % 2 == 1))
            hit = level[at[seek]] <= most[seek]
            height[seek[hit]] = k
            at[seek[~hit]] += 1
            at[height < 0] //= 2
        height[height < 0] = len(self.levels) - 1
        for k in range(len(self.levels) - 1, 0, -1):
            down = np.flatnonzero(height >= k)
            left = 2 * at[down]
            at[down] = left + (self.levels[k - 1][left] > most[down])
        return at


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the digests of its first 0, 1, 2... turns, one after the other, and the sizes of those turns."""
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=DIGEST).digest())
            rows.append((conv_id, b"".join(path), np.array([0, *(x["size"] for x in turns)], "<i8").tobytes()))
        yield pa.RecordBatch.from_pylist([dict(zip(PATHS.names, x, strict=True)) for x in rows], PATHS)


def nodes_of(block: pa.Table, number: int, before: int, after: int) -> pa.RecordBatch:
    """The nodes of a block's tree.

    Of the first conversation's path, `before` nodes are also in the block before; of the last
    one's, `after` are in the next. These carry the digests that they are merged by, and the
    ids of the conversations that end there as text. They count here what the block adds to
    them: what a block before has opened already isn't a new child, leaf or text.
    """
    ids = block.column("conv_id").to_numpy()
    digests = np.frombuffer(b"".join(block.column("path").to_pylist()), "<u8").reshape(-1, 2)
    sizes = np.frombuffer(b"".join(block.column("sizes").to_pylist()), "<i8")
    lengths = np.array([len(x) // 8 for x in block.column("sizes").to_pylist()])
    starts = np.cumsum(lengths) - lengths
    conv = np.repeat(np.arange(len(ids)), lengths)
    depth = np.arange(len(conv)) - starts[conv]

    # A turn opens a node unless the conversation before has the same first turns.
    above = np.flatnonzero((conv > 0) & (depth < lengths[conv - 1]))
    opens = np.ones(len(conv), bool)
    opens[above] = (digests[above] != digests[starts[conv[above] - 1] + depth[above]]).any(axis=1)
    opened = np.add.reduceat(opens, starts, dtype=np.int64)
    closed = np.append(0, lengths[:-1]) - np.append(0, (lengths - opened)[1:])
    runs = np.append(np.stack([closed, opened], 1).ravel(), lengths[-1])
    parentheses = np.repeat(np.arange(len(runs)) % 2, runs)
    excess = np.cumsum(2 * parentheses - 1)
    start = np.flatnonzero(parentheses)
    end = BlockMinima(excess).next_at_most(start + 1, excess[start] - 1)
    node = np.arange(len(start))
    subtree = node + (end - start + 1) // 2

    def within(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[subtree] - total[node]

    # The node of every turn: the last one opened at its depth.
    by_depth = np.argsort(depth, kind="stable")
    last = np.maximum.accumulate(np.where(opens[by_depth], np.arange(len(conv)), 0))
    node_of = np.empty(len(conv), np.int64)
    node_of[by_depth] = (np.cumsum(opens) - 1)[by_depth[last]]

    entry = np.flatnonzero(opens)
    parent = np.where(depth[entry] > 0, node_of[entry - 1], -1)
    new = node >= before
    goes_on = np.zeros(len(node), bool)
    goes_on[node_of[starts[-1] :][:after]] = True
    shared = ~new | goes_on
    ends_at = node_of[starts + lengths - 1]
    convs = within(np.bincount(ends_at, minlength=len(node)))
    leaf = parentheses[start + 1] == 0
    leaf[ends_at[-1]] &= after < lengths[-1]
    least = BlockMinima(ids.copy()).least(conv[entry], conv[entry] + convs)

    bounds = np.searchsorted(ends_at, np.arange(len(node) + 1))
    names = ids.astype(str)
    ends = [",".join(names[a:b]).encode() for a, b in zip(bounds, bounds[1:], strict=False)]
    key = [digests[x].tobytes() if s else None for x, s in zip(entry, shared, strict=True)]
    columns = [
        np.full(len(node), number),
        key,
        [key[p] if p >= 0 else None for p in parent],
        depth[entry],
        least,
        pa.array(least[parent], mask=(parent < 0) | shared[parent]),
        convs,
        np.bincount(parent[new & (parent >= 0)], minlength=len(node)),
        within(leaf),
        within((convs - new) * sizes[entry]),
        [x if s else hashlib.sha256(x).digest() for x, s in zip(ends, shared, strict=True)],
    ]
    return pa.RecordBatch.from_arrays([pa.array(x, t) if isinstance(x, list) else pa.array(x).cast(t) for x, t in zip(columns, NODES.types, strict=True)], schema=NODES)


def common_turns(a: bytes, b: bytes) -> int:
    """How many digests two paths have in common from the start."""
    x, y = (np.frombuffer(p, f"V{DIGEST}")[: min(len(a), len(b)) // DIGEST] for p in (a, b))
    return int(np.count_nonzero(x == y))


def _trees(before: dict[int, int], after: dict[int, int], turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The nodes of each part's blocks; before and after: nodes that a part shares with its neighbours."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            first = 0
            ends = np.cumsum([len(x) // 8 for x in batch.column("sizes").to_pylist()])
            while first < batch.num_rows:
                done = ends[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(ends, done + turns - size, side="right")))
                held.append(batch.slice(first, end - first))
                size += ends[end - 1] - done
                first = end
                if size >= turns or first < batch.num_rows:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number, shared = None, 0, 0
        for block in blocks(batches):
            if last is None:
                part = block.column("part")[0].as_py()
                number, shared = part << 32, before[part]
            else:
                both = common_turns(last.column("path")[-1].as_py(), block.column("path")[0].as_py())
                yield nodes_of(last, number, shared, both)
                number, shared = number + 1, both
            last = block
        if last is not None:
            yield nodes_of(last, number, shared, after[part])

    return trees


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shared node, whose rows arrive in the order of their blocks; only one node is held."""
    now: dict | None = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([now | {"ends": now["ends"].digest()}], NODES)

    for batch in batches:
        for x in batch.to_pylist():
            if now is None or now["node"] != x["node"]:
                if now:
                    yield row()
                now = x | {"ends": hashlib.sha256(x["ends"]), "some": bool(x["ends"])}
                continue
            now["conv_id"] = min(now["conv_id"], x["conv_id"])
            now |= {c: now[c] + x[c] for c in COUNTS}
            if x["ends"]:
                now["ends"].update(b"," * now["some"] + x["ends"])
                now["some"] = True
    if now:
        yield row()


def _common(a: str, b: str) -> Column:
    """Digests that two paths have in common; 0 where one is null."""
    at = lambda path, i: F.expr(path).substr(i * DIGEST + 1, F.lit(DIGEST))
    steps = F.sequence(F.lit(0), (F.least(F.length(a), F.length(b)) / DIGEST).cast("int") - 1)
    return F.coalesce(F.size(F.filter(steps, lambda i: at(a, i) == at(b, i))), F.lit(0))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Per distinct beginning of conversations: what is shared there.

    turns: columns conv_id, turn, role and text; others are ignored. conversations: their ids
    (conv_id), for those without turns. Turns go by `turn`, nulls first; rows that share a turn
    go in a fixed order by what they say, and all stay. A null role or text counts as empty;
    rows without conv_id belong to no conversation. Without conversations there is no node.

    A node is a sequence of first turns, the empty one included; its members are the
    conversations that begin so. Columns: conv_id (smallest member), depth (turns),
    parent_conv_id (conv_id of the node one turn shorter; null for the empty one), n_convs
    (members), n_children, n_leaves (nodes without children in the subtree, itself included),
    saved_tokens (in the subtree: bytes of each node's last text, for each member but one)
    and ends_sha256 (digest of the ids of members without further turns, in order, comma-joined).

    A conversation is held as 24 bytes a turn. Nodes that go over from one block to the next are
    merged by the digest of their turns: a block has at most two paths of them.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", said.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = known.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    paths = checkpointed(whole.mapInArrow(_paths, "conv_id long, path binary, sizes binary"))
    # Equal paths go by id, so that many copies of a conversation spread over parts.
    order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    order = checkpointed(order.withColumn("part", F.spark_partition_id()))

    # One row per part: what its first conversation shares with the last one of the part before.
    edges = order.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.withColumn("earlier", F.lag("last").over(Window.orderBy("part")))
    before = dict(edges.select("part", _common("earlier", "first")).orderBy("part").collect())
    after = dict(zip(before, [*list(before.values())[1:], 0], strict=False))

    kinds = ", ".join(f"{k} {v}" for k, v in NODE_KINDS.items())
    nodes = checkpointed(order.mapInArrow(_trees(before, after, block_turns), kinds))
    split = nodes.where("node is not null")
    merged = checkpointed(split.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_merged, kinds))
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("name"))
    # Nodes with a split parent look up its id by block, so that the many children of one node spread.
    in_blocks = split.select("block", F.col("node").alias("parent")).join(names, "parent")
    found = nodes.where("node is null").join(in_blocks, ["block", "parent"], "left")
    found = found.unionByName(merged.join(names, "parent", "left"))
    return found.select(
        "conv_id", "depth", F.coalesce("name", "parent_conv_id").alias("parent_conv_id"), *COUNTS, F.lower(F.hex("ends")).alias("ends_sha256")
    )
