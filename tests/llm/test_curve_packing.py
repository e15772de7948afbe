"""Packing along the curve: an exact round trip of every token, and the curve itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from llm.rows import documents, odd_texts, words
from tokenizers import Tokenizer

from shirase.llm.curve_packing import SEQUENCE_TOKENS, hilbert_keys, pack_along_curve


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def pack(rows):
    return pack_along_curve(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()


def test_every_token_lies_in_one_piece(spark):
    texts = [*odd_texts(), "an <|endoftext|> inside", *["the same text " * 50] * 200]
    rows = documents(spark, texts).repartition(5)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, 1], "<u4") for i, x in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in pack(rows):
        assert x.doc_tokens == len(expected[x.doc_id])
        assert x.ids_crc32 == zlib.crc32(expected[x.doc_id][x.start : x.start + x.length])
        pieces[x.doc_id].append((x.start, x.length))
        sequences[x.sequence_id].append((x.offset, x.length))
    assert pieces.keys() == expected.keys()
    for parts, whole in [*((pieces[i], len(x)) for i, x in expected.items()), *((x, None) for x in sequences.values())]:
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and whole in (None, ends[-1])
    lengths = sorted(sum(n for _, n in x) for x in sequences.values())
    assert set(lengths[1:]) == {SEQUENCE_TOKENS} and lengths[0] <= SEQUENCE_TOKENS


def test_repeated_and_missing_ids(spark):
    rows = documents(spark, ["a b", None]).drop("doc_id").selectExpr("cast(null as long) doc_id", "text")
    assert sorted((x.doc_tokens, x.offset) for x in pack(rows.union(rows)))[-1][0] == 3
    assert len(pack(rows.union(rows))) == 4
    assert pack(documents(spark, [])) == []


def test_alike_documents_share_sequences(spark):
    rng = random.Random(6)
    topics = [words(rng, 40) for _ in range(4)]
    texts = [" ".join(rng.choices(topics[i % 4], k=150)) for i in range(120)]
    held = defaultdict(set)
    for x in pack(documents(spark, texts)):
        held[x.sequence_id].add(x.doc_id % 4)
    assert sum(map(len, held.values())) < 2 * len(held)
