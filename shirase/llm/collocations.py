"""Phrases whose words occur together far more often than apart.

All sequences of two to four words are counted exactly, in counting quotient filters. The
numbers of a phrase's words, packed into one key, are permuted so that keys spread evenly.
The high bits of a permuted key, its quotient, say where it lies in a filter; only the rest
is stored. The permutation can be undone, so no two phrases are ever taken for one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, table, texts

LONGEST = 4
#: Occurrences from which on a phrase counts.
LEAST = 30
#: A phrase goes if a longer one around it has so many percent of its occurrences.
COVERED_PERCENT = 80
#: Phrases reported per language.
MOST = 2000
SCALE = 2_000_000
#: Words that a block holds before it is closed, and filters that are merged at a time.
BLOCK_WORDS = 2_000_000
FAN_IN = 256

#: Lower case, and one mark for everything that ends a piece.
_ENDS = b".,;:!?\n\v\f\r"
_TO_MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_ENDS))

BLOCKS = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("text", pa.binary())])
FILTER_KINDS = {"team": "long", "range": "long", "size": "long", "quotients": "binary", "high": "binary", "low": "binary", "counts": "binary", "large": "binary"}
FILTERS = pa.schema([(k, pa.int64() if v == "long" else pa.binary()) for k, v in FILTER_KINDS.items()])
PHRASES = pa.schema([("words", pa.list_(pa.int64())), ("a", pa.int64())])


# ---------------------------------------------------------------- words and their numbers


class _Block:
    """Texts as numbers of words, by first appearance; 0 ends a piece."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.translate(_TO_MARKS).replace(b".", b" . ").split()
        self.texts += [np.fromiter(map(self.numbers.__getitem__, words), "<u4", len(words)), np.zeros(1, "<u4")]
        self.size += len(words)

    def row(self, lang: str) -> pa.RecordBatch:
        numbers = np.concatenate(self.texts)
        words = pa.array(list(self.numbers)[1:], pa.binary()).cast(pa.string()).to_pylist()
        counts = np.bincount(numbers, minlength=len(self.numbers))[1:]
        packed = len(numbers).to_bytes(8, "little") + pa.compress(numbers.tobytes(), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((lang, words, counts, packed), BLOCKS.types, strict=True)], schema=BLOCKS)


def _blocks(most_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of texts of one language, with their words and counts."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Block] = defaultdict(_Block)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text")), strict=True):
                held[lang].add(text)
                if held[lang].size >= most_words:
                    yield held.pop(lang).row(lang)
                elif sum(x.size for x in held.values()) >= 2 * most_words:
                    largest = max(held, key=lambda x: held[x].size)
                    yield held.pop(largest).row(largest)
        for lang, block in held.items():
            yield block.row(lang)

    return blocks


# ---------------------------------------------------------------- keys and filters


def _mixed(x: np.ndarray, turn: int, half: int) -> np.ndarray:
    """`half` well-spread bits that depend on all bits of x."""
    x = (x + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - half)


def permuted(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of two halves of so many bits, permuted: each half is masked by turns with a mix of the other."""
    for turn in range(4):
        left, right = right, left ^ _mixed(right, turn, half)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    for turn in reversed(range(4)):
        left, right = right ^ _mixed(left, turn, half), left
    return left, right


def counted(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts (1 each if not given)."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    first = np.flatnonzero(new)
    total = np.diff(np.append(first, len(left))) if counts is None else np.add.reduceat(counts[order], first) if len(first) else counts
    return left[first], right[first], total


def _low_bytes(x: np.ndarray, bits: int) -> bytes:
    return x.astype("<u8").view("u1").reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _from_low_bytes(data: bytes, size: int, bits: int) -> np.ndarray:
    whole = np.zeros((size, 8), "u1")
    whole[:, : -(-bits // 8)] = np.frombuffer(data, "u1").reshape(size, -(-bits // 8))
    return whole.view("<u8").ravel()


def _bits(x: np.ndarray, count: int) -> np.ndarray:
    return x & np.uint64((1 << count) - 1)


def to_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, half: int, known: int) -> list:
    """A filter's columns from `size` on. The keys are sorted and agree in their first `known` bits.

    The next bits are the quotient. A bit string has a 1 for each key, and a 0 after the keys of
    each quotient; so keys need about two bits for it. Counts from 255 on are kept apart.
    """
    quotient = min(len(left).bit_length(), half - known)
    rest = half - known - quotient
    marks = np.zeros(len(left) + (1 << quotient), bool)
    marks[(_bits(left, half - known) >> np.uint64(rest)).astype(np.int64) + np.arange(len(left))] = True
    small = np.minimum(counts, 255).astype("u1")
    return [len(left), np.packbits(marks).tobytes(), _low_bytes(_bits(left, rest), rest), _low_bytes(right, half), small.tobytes(), counts[small == 255].astype("<i8").tobytes()]


def from_filter(size: int, quotients: bytes, high: bytes, low: bytes, small: bytes, large: bytes, half: int, known: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts of a filter whose keys all begin with the `known` bits of prefix."""
    quotient = min(size.bit_length(), half - known)
    rest = half - known - quotient
    at = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, "u1"))) - np.arange(size) + (prefix << quotient)
    left = at.astype(np.uint64) << np.uint64(rest) | _from_low_bytes(high, size, rest)
    counts = np.frombuffer(small, "u1").astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, "<i8")
    return left, _from_low_bytes(low, size, half), counts


def _split(left: np.ndarray, right: np.ndarray, counts: np.ndarray, team: int, half: int, known: int) -> pa.RecordBatch:
    """A filter for each range of keys that agree in their first `known` bits."""
    ranges = (left >> np.uint64(half - known)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    rows = [[team, int(ranges[a]), *to_filter(left[a:b], right[a:b], counts[a:b], half, known)] for a, b in zip(first, [*first[1:], len(left)], strict=True)]
    return pa.RecordBatch.from_pylist([dict(zip(FILTERS.names, x, strict=True)) for x in rows], FILTERS)


def _counted_blocks(width: int, known: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Filters of the phrases in each block; width: bits of a word's number."""
    half, bits = 2 * width, np.uint64(width)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                team, packed, size, local, number = (batch.column(x)[row].as_py() for x in ("team", "text", "size", "local", "number"))
                numbers = np.zeros(size + 1, np.uint64)
                numbers[local] = number
                text = numbers[np.frombuffer(pa.decompress(packed[8:], 4 * int.from_bytes(packed[:8], "little"), codec="zstd"), "<u4")]
                text = np.append(text, np.zeros(LONGEST - 1, np.uint64))
                words = [text[i : len(text) - LONGEST + 1 + i] for i in range(LONGEST)]
                left, right, whole = words[0] << bits | words[1], np.zeros_like(words[0]), (words[0] > 0) & (words[1] > 0)
                keys = [(left[whole], right[whole])]
                for word, shift in ((words[2], bits), (words[3], np.uint64(0))):
                    right = right | word << shift
                    whole = whole & (word > 0)
                    keys.append((left[whole], right[whole]))
                found = counted(*permuted(*(np.concatenate(x) for x in zip(*keys, strict=True)), half))
                yield _split(*found, team, half, known)

    return filters


def _merge(rows: pa.Table, width: int, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    half = 2 * width
    parts = [from_filter(*(x[c] for c in FILTERS.names[2:]), half, known, x["range"]) for x in rows.to_pylist()]
    return counted(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _merged(width: int, known: int, more: int, fan_in: int) -> Callable[[pa.Table], pa.Table]:
    """One team's filters of a range as one, dealt to the next round's narrower ranges."""

    def merged(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_split(*_merge(rows, width, known), rows.column("team")[0].as_py() // fan_in, 2 * width, known + more)])

    return merged


def _frequent(width: int, known: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """The phrases of a range that occur often enough, as numbers of words."""

    def frequent(rows: pa.Table) -> pa.Table:
        left, right, counts = _merge(rows, width, known)
        often = counts >= least
        left, right = restored(left[often], right[often], 2 * width)
        words = np.stack([left >> np.uint64(width), _bits(left, width), right >> np.uint64(width), _bits(right, width)], 1).astype(np.int64)
        return pa.table([pa.array([x[x > 0] for x in words], pa.list_(pa.int64())), pa.array(counts[often])], schema=PHRASES)

    return frequent


def frequent_phrases(blocks: DataFrame, numbers: DataFrame, width: int, least: int, fan_in: int = FAN_IN) -> DataFrame:
    """words (their numbers) and a (occurrences) of all phrases with at least so many.

    Filters of neighbouring blocks are merged, fan_in at a time, and cut into as many ranges for
    the next round; so neither a filter nor what a task merges grows with the input.
    """
    count = blocks.count()
    teams = [-(-count // fan_in)]
    while teams[-1] > 1:
        teams.append(-(-teams[-1] // fan_in))
    # A round merges up to so many filters, and so needs so many ranges.
    splits = [(min(fan_in, x) - 1).bit_length() for x in (count, *teams[:-1])]
    at = numbers.groupBy("block").agg(F.collect_list("local").alias("local"), F.collect_list("number").alias("number"))
    team = F.pmod(F.xxhash64("block"), F.lit(max(teams[0], 1)))
    schema = ", ".join(f"`{k}` {v}" for k, v in FILTER_KINDS.items())
    known = splits[0]
    rows = blocks.select("block", team.alias("team"), "text", F.size("words").alias("size")).join(at, "block")
    filters = rows.mapInArrow(_counted_blocks(width, known), schema)
    for more in splits[1:]:
        filters = filters.groupBy("team", "range").applyInArrow(_merged(width, known, more, fan_in), schema)
        known += more
    return filters.groupBy("range").applyInArrow(_frequent(width, known, least), "words array<long>, a long")


# ---------------------------------------------------------------- scores


def scored(counts: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """words, a, l, r and score of each phrase that no longer one covers.

    counts: words and a, of single words as well. A phrase cut in two has l, how often the first
    part occurs, and r, the same of the rest; the cut with the lowest score counts.
    """
    longer = counts.where("size(words) > 1").withColumnRenamed("words", "whole")
    spans = [(s, n) for n in range(1, LONGEST) for s in range(LONGEST - n + 1)]
    parts = F.array(*(F.struct(F.lit(s).alias("start"), F.lit(n).alias("length")) for s, n in spans))
    inside = F.filter(parts, lambda x: (x["start"] + x["length"] <= F.size("whole")) & (x["length"] < F.size("whole")))
    inside = longer.select("whole", "a", F.explode(inside).alias("x")).select("*", F.slice("whole", F.col("x.start") + 1, F.col("x.length")).alias("words"))
    around = inside.groupBy("words").agg(F.max("a").alias("around"))
    kept = longer.join(around.withColumnRenamed("words", "whole"), "whole", "left").where(f"around is null or 100 * around < {covered_percent} * a")
    # Only phrases that stay need scores: each cut asks for the counts of its two parts.
    cuts = kept.select("whole", "a", F.explode(F.sequence(F.lit(1), F.size("whole") - 1)).alias("k"))
    first, rest = F.slice("whole", F.lit(1), F.col("k")), F.slice("whole", F.col("k") + 1, F.size("whole") - F.col("k"))
    sides = F.explode(F.array(F.struct(F.lit(True).alias("first"), first.alias("words")), F.struct(F.lit(False).alias("first"), rest.alias("words"))))
    asked = cuts.select("whole", "a", "k", sides.alias("x")).select("whole", "a", "k", "x.*")
    both = asked.join(counts.withColumnRenamed("a", "times"), "words").groupBy("whole", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("times"))).alias("l"), F.max(F.when(~F.col("first"), F.col("times"))).alias("r")
    )
    score = F.expr(f"cast({SCALE} as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("x")
    return both.groupBy("whole", "a").agg(lowest).select(F.col("whole").alias("words"), "a", "x.l", "x.r", "x.score")


def collocations(documents: DataFrame, least: int = LEAST, most: int = MOST, covered_percent: int = COVERED_PERCENT, block_words: int = BLOCK_WORDS, fan_in: int = FAN_IN) -> DataFrame:
    """The phrases of each language whose words belong together most.

    documents: columns text and lang; others are ignored, and repeated rows count each. A null
    text is empty, a null lang `und`. Texts are cut into pieces at . , ; : ! ? and line ends,
    and these at spaces and tabs into words, A-Z in lower case. Phrases are two to four words
    that follow each other in a piece, at least `least` times in the language's texts. A phrase
    goes if one around it has covered_percent of its occurrences.

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those of the two parts of
    its weakest cut), n (all words of the language) and score, floor(2000000 * a / (l + r)). The
    first `most` of each language by score, then a, then phrase stay. Without phrases: no rows.
    """
    docs = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    blocks = docs.mapInArrow(_blocks(block_words), "lang string, words array<string>, counts array<long>, text binary")
    blocks = checkpointed(blocks.withColumn("block", F.monotonically_increasing_id()))
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "x")).select(
        "block", "lang", (F.col("at") + 1).alias("local"), F.col("x.words").alias("word"), F.col("x.counts").alias("count")
    )
    # Only words that are frequent themselves can be in a frequent phrase; they get small numbers.
    known = words.groupBy("lang", "word").agg(F.sum("count").alias("a")).where(F.col("a") >= least)
    known = checkpointed(known.withColumn("at", F.monotonically_increasing_id()))
    part, nth = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    parts, longest = known.agg(F.max(part), F.max(nth)).first()
    parts, longest = (parts or 0) + 1, longest or 0
    width = max(16, ((longest + 1) * parts).bit_length())
    if width > 32:
        raise ValueError(f"{(longest + 1) * parts} frequent words are too many for keys of 128 bits; raise `least`")
    known = known.select("lang", "word", "a", (nth * parts + part + 1).alias("number"))
    numbers = words.select("block", "lang", "local", "word").join(known.drop("a"), ["lang", "word"]).select("block", "local", "number")
    phrases = checkpointed(frequent_phrases(blocks, numbers, width, least, fan_in))
    found = scored(phrases.union(known.select(F.array("number"), "a")), covered_percent)

    spelled = found.select("*", F.posexplode("words").alias("at", "number")).join(known.select("number", "lang", "word"), "number")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    spelled = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(phrase.alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    best = spelled.withColumn("rank", rank).where(F.col("rank") <= most).join(total, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(table(spark, sf_dir, "documents"))
