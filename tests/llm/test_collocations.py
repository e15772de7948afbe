"""Phrase mining against plain counting of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from llm.rows import documents, odd_texts

from shirase.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows, least, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        here = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(found)
            for n in range(1, 5):
                here.update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        covered = {p[i : i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * c[p[i : i + n]]}
        rows = []
        for p in phrases.keys() - covered:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Odd texts, and many of few words with marks between, so that phrases repeat and tie."""
    rng = random.Random(4)
    some = ["New", "york", "NEW", "é", "日本", "a\x00b", "x|y", "the", "the", "the"]
    return odd_texts() + ["".join(rng.choice(some) + rng.choice(("  ", " ", " ", "\t", ", ", ".", "\n", "!\r")) for _ in range(60)) for _ in range(60)]


@pytest.mark.parametrize(("block_words", "fan_in"), [(co.BLOCK_WORDS, co.FAN_IN), (40, 3)])
def test_phrases_equal_plain_counting(spark, texts, block_words, fan_in):
    rows = documents(spark, texts).repartition(3)
    found = co.collocations(rows, least=5, most=20, block_words=block_words, fan_in=fan_in)
    expected = by_counting([tuple(x) for x in rows.select("lang", "text").collect()], 5, 20)
    assert {x[0] for x in expected} == {"en", "und"} and max(x[1] for x in expected) == 20
    assert sorted(map(tuple, found.collect())) == expected


def test_no_phrases(spark):
    for rows in ([], [None, "", "one", " \n"]):
        assert co.collocations(documents(spark, rows)).count() == 0


def test_scores_beyond_64_bits(spark):
    most = 2**62
    counts = spark.createDataFrame([([1], most), ([2], most), ([1, 2], most - 1)], "words array<long>, a long")
    row = co.scored(counts).first()
    assert (row.l, row.r, row.score) == (most, most, 2_000_000 * (most - 1) // (2 * most))


@given(st.lists(st.tuples(st.integers(0, 2**62), st.integers(0, 2**62), st.integers(1, 2**40)), min_size=1), st.integers(16, 32), st.integers(0, 9))
def test_filters_lose_nothing(keys, width, known):
    half = 2 * width
    left, right = (np.array([x[i] for x in keys], np.uint64) & np.uint64(2**half - 1) for i in (0, 1))
    expected = Counter()
    for a, b, (_, _, n) in zip(left.tolist(), right.tolist(), keys, strict=True):
        expected[a, b] += n
    at = co.counted(*co.permuted(left, right, half), np.array([x[2] for x in keys]))
    found = {}
    for row in co._split(*at, 0, half, known).to_pylist():
        a, b, n = co.from_filter(*(row[c] for c in co.FILTERS.names[2:]), half, known, row["range"])
        a, b = co.restored(a, b, half)
        found |= dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True))
    assert found == expected
