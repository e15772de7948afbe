"""Documents scored by how much better a model of target texts predicts them than one of all texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import table, texts

#: Texts are dealt to blocks, and words and pairs to ranges of their hashes, of about so many bytes of text.
BLOCK_BYTES = 6_000_000
#: How many times each word of the vocabulary counts as seen besides where it stands.
UNSEEN = 1.0
#: For how many places after a word the chances of words alone count. The more, the less rare pairs say.
BACK_OFF = 20.0
#: Taken from each pair's count, so that a pair that stands in one other text or so decides little.
DISCOUNT = 0.5

#: Letters of scripts that put no spaces between words, each a token: Thai to Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff]")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_FACTORS = np.random.default_rng(9).integers(1, 2**63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
#: Stands after all other keys, for the count of all tokens. Keys of single words are odd, those of pairs even.
_ALL = np.uint64(2**64 - 2)
#: Bytes of a key that are sent; the rest is told by its range.
_KEY_BYTES = 6


def tokens(text: bytes) -> list[str]:
    """Words and single marks, in lower case."""
    found = text.decode("utf-8", "replace").lower()
    return _TOKEN.findall(found if found.isascii() else _UNSPACED.sub(r" \g<0> ", found))


def _packed(numbers: np.ndarray, width: int = 8) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: small numbers then compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpacked(packed: bytes, width: int = 8) -> np.ndarray:
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


class _Block:
    """Some documents as words, one after another, each text that has any closed by an end mark.

    The word before a text's first one is so the end mark of another text. `words` and `pairs` give
    for each place where `keys` holds its word, and that word with the one before it.
    """

    def __init__(self, rows: pa.Table) -> None:
        named = rows.column("names_target").to_numpy()
        documents = rows.filter(pa.array(~named))
        self.doc_id = documents.column("doc_id")
        self.is_target = pa.compute.is_in(self.doc_id, rows.filter(pa.array(named)).column("doc_id"), skip_nulls=True).to_numpy()
        own, lengths = [np.empty(0, np.uint64)], []
        for chunk in documents.column("text").chunks:
            for found in map(tokens, texts(chunk)):
                lengths.append(len(found))
                if found:
                    own += [np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)), np.zeros(1, np.uint64)]
        self.n_tokens = np.array(lengths, np.int64)
        self.places = self.n_tokens + (self.n_tokens > 0)
        self.document = np.repeat(np.arange(len(lengths)), self.places)
        words = np.concatenate(own)
        one = np.uint64(1)
        pairs = (np.roll(words, 1) * _FACTORS[0] + words * _FACTORS[1]) & ~one
        keys, at = np.unique(np.concatenate([words | one, pairs]), return_inverse=True)
        self.keys = np.append(keys, _ALL)
        self.words, self.pairs = np.split(at, 2)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key stands in the chosen documents, and last the count of their words."""
        here = chosen[self.document]
        out = np.bincount(self.words[here], minlength=len(self.keys)) + np.bincount(self.pairs[here], minlength=len(self.keys))
        out[-1] = np.count_nonzero(here)
        return out

    def in_own_document(self, keys: np.ndarray) -> np.ndarray:
        """For each place, how often its document holds its key."""
        _, at, counts = np.unique((self.document << 32) | keys, return_inverse=True, return_counts=True)
        return counts[at]


COUNTS = "range long, block long, keys binary, background binary, target binary"
TOTALS = "range long, block long, vocabulary long, background binary, target binary"


def _counted(rows: pa.Table, ranges: int) -> pa.Table:
    """The counts of a block's distinct words and pairs, one row for each range of keys."""
    block = _Block(rows)
    of_range = ((block.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(of_range, prepend=-1))
    columns = [(block.keys, _KEY_BYTES), (block.counts(np.ones(len(block.places), bool)), 8), (block.counts(block.is_target), 8)]
    parts = [[_packed(x, width) for x in np.split(column, starts[1:])] for column, width in columns]
    number = pa.array([rows.column("block")[0].as_py()] * len(starts), pa.int64())
    return pa.table([pa.array(of_range[starts]), number, *parts], names=["range", "block", "keys", "background", "target"])


def _summed(rows: pa.Table) -> pa.Table:
    """For each block its keys' counts in all blocks, in the order in which the block gave them, and the range's number of words."""
    given = [_unpacked(x, _KEY_BYTES) for x in rows.column("keys").to_pylist()]
    keys, at = np.unique(np.concatenate(given), return_inverse=True)
    ends = np.cumsum([len(x) for x in given])[:-1]
    sums = []
    for name in ("background", "target"):
        counts = np.concatenate([_unpacked(x) for x in rows.column(name).to_pylist()])
        sums.append([_packed(x) for x in np.split(np.bincount(at, counts)[at], ends)])
    vocabulary = pa.array([np.count_nonzero(keys & np.uint64(1))] * len(given), pa.int64())
    return pa.table([rows.column("range"), rows.column("block"), vocabulary, *sums], names=["range", "block", "vocabulary", "background", "target"])


def _chances(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """The chance of each word after the one before it, from the counts of both together and of each."""
    alone = (word + UNSEEN) / (total + UNSEEN * vocabulary)
    return (np.maximum(pair - DISCOUNT, 0) + BACK_OFF * alone) / (before + BACK_OFF)


def _scored(rows: pa.Table, totals: pa.Table, ranges: int) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    block = _Block(rows)
    totals = totals.sort_by("range")
    background, target = (np.concatenate([_unpacked(x) for x in totals.column(name).to_pylist()]).astype(float) for name in ("background", "target"))
    # Every block hears from the last range, and words are dealt to ranges by chance.
    vocabulary = max(1, totals.column("vocabulary")[-1].as_py() * ranges)
    is_target, length = block.is_target[block.document], block.places[block.document]
    pairs, words = block.in_own_document(block.pairs), block.in_own_document(block.words)
    parts = ((block.pairs, pairs), (np.roll(block.words, 1), np.roll(words, 1)), (block.words, words))
    size = target[-1] - length * is_target
    scale = size / np.maximum(1, background[-1] - length)
    expected = _chances(*(scale * (background[at] - own) for at, own in parts), size, vocabulary)
    found = _chances(*(target[at] - own * is_target for at, own in parts), size, vocabulary)
    sums = np.bincount(block.document, np.log(expected / found), minlength=len(block.places))
    return block.doc_id, block.n_tokens, sums / np.maximum(1, block.places)


def cross_entropy_differences(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens and score, the mean loss difference of its tokens in nats.

    documents: doc_id and text; target_ids: doc_id of the target texts. A token is a word, a
    mark, or a letter of a script without spaces. The lower the score, the more a text is like
    the target texts and unlike the rest. A null or empty text has no tokens and the score 0.
    Each row is scored, also where rows repeat.

    Both models give the chance of each token, and of the text's end, after the token before it.
    They back off to the chance of the token alone, so a target's words also count in new order.
    The vocabulary is that of all documents. The background is all documents; its counts are scaled
    to the size of the target texts, as what backs off would else weigh less there. A document's own
    tokens are left out of both models, or target texts would be known by heart.

    The models are tables of all distinct words and pairs, and grow with the documents. Blocks of
    documents send their counts to ranges of hashes, where they are summed, and get the sums back.
    So a frequent pair is sent once a block, not once a text.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    kind = documents.schema["doc_id"].dataType
    named = target_ids.select(F.col("doc_id").cast(kind).alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("names_target"))
    rows = documents.select("doc_id", "text", F.lit(False).alias("names_target")).union(named)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    counts = rows.groupBy("block").applyInArrow(lambda x: _counted(x, blocks), COUNTS)
    totals = counts.groupBy("range").applyInArrow(_summed, TOTALS)

    def scores(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("doc_id", "n_tokens", "score"), _scored(rows, totals, blocks), strict=True)))

    return rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(scores, f"doc_id {kind.simpleString()}, n_tokens long, score double")


def documents_by_target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents scored for likeness to those that are labelled good."""
    targets = table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    return cross_entropy_differences(table(spark, sf_dir, "documents"), targets)
