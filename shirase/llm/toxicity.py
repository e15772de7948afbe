"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import spaced_words, table, texts

#: Terms are words and beginnings of words, which inflected forms share; both are hashed to so many numbers.
TERM_BITS = 20
BEGINNING_BYTES = 4
#: The most labelled documents of each label that the model is fitted on.
SAMPLE_PER_LABEL = 8000
#: Terms in fewer labelled documents aren't learned.
LEAST_DOCUMENTS = 4
#: The model has up to so many terms whose labels are at least LEAST_Z standard errors apart, and besides them
#: those that weigh most, alone or in pairs, once all have been fitted.
TERMS_ALONE, LEAST_Z, TERMS_BESIDE = 900, 4.0, 100
FACTORS = 4
#: Passes over the documents that fit all terms, documents at a time, and steps that refine the model's own.
PASSES, BATCH, STEPS = 3, 256, 150
RATE, DECAY = 0.1, 1e-4
#: How strongly the refined weights and factors are held to 0, against one document's evidence.
PRIOR = 1.0
HELD_OUT_ONE_IN = 5

_PUNCTUATION = b".,;:!?\"'()[]{}|*#%$&"


def hashed_terms(text: bytes) -> np.ndarray:
    """The distinct numbers of a text's terms."""
    words = {w.strip(_PUNCTUATION) for w in spaced_words(text)}
    terms = [*words, *{b"^" + w[:BEGINNING_BYTES] for w in words}]
    return np.unique(np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms)) >> np.uint32(32 - TERM_BITS))


@dataclass
class FactorizationMachine:
    """Log odds = bias + the weights of a text's terms + the products of its terms' factors, in pairs."""

    feature: np.ndarray  # of each hashed term; -1: none
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, documents: list[bytes]) -> np.ndarray:
        odds = np.empty(len(documents))
        for i, text in enumerate(documents):
            own = self.feature[hashed_terms(text)]
            own = own[own >= 0]
            v = self.factors[own]
            odds[i] = self.bias + self.weights[own].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _odds(rows: np.ndarray, values: np.ndarray, bias: float, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of so many documents, and the sums of their terms' values.

    rows: the document of each term, in order; values: the term's weight and factors.
    """
    sums, squares = np.zeros((total, values.shape[1]), np.float32), np.zeros(total, np.float32)
    if len(rows):
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        sums[rows[first]] = np.add.reduceat(values, first)
        squares[rows[first]] = np.add.reduceat((values[:, 1:] ** 2).sum(axis=1), first)
    return bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums


def _errors(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels).astype(np.float32)


def _gradient(error: np.ndarray, sums: np.ndarray, rows: np.ndarray, columns: np.ndarray, state: np.ndarray) -> np.ndarray:
    """What each term's weight and factors add to the loss; columns: the terms, sorted, and rows: their documents."""
    found = np.zeros_like(state)
    if len(rows):
        each = error[:, None] * np.concatenate([np.ones((len(error), 1), np.float32), sums[:, 1:]], axis=1)
        first = np.flatnonzero(np.diff(columns, prepend=-1))
        found[columns[first]] = np.add.reduceat(each[rows], first)
        found[:, 1:] -= state[:, 1:] * found[:, :1]
    return found


def _all_terms(own: list[np.ndarray], labels: np.ndarray, count: int, bias: float) -> np.ndarray:
    """Weights and factors of all terms after a few passes over the documents in small batches."""
    random = np.random.default_rng(8)
    state = np.concatenate([np.zeros((count, 1)), random.normal(0, 0.05, (count, FACTORS))], axis=1).astype(np.float32)
    seen, seen_bias = np.full_like(state, 1e-8), 1e-8
    for _ in range(PASSES):
        for batch in np.array_split(random.permutation(len(own)), -(-len(own) // BATCH)):
            rows = np.repeat(np.arange(len(batch)), [len(own[i]) for i in batch])
            known, columns = np.unique(np.concatenate([own[i] for i in batch]), return_inverse=True)
            here = state[known]
            odds, sums = _odds(rows, here[columns], bias, len(batch))
            error = _errors(odds, labels[batch]) / len(batch)
            order = np.argsort(columns, kind="stable")
            gradient = _gradient(error, sums, rows[order], columns[order], here) + DECAY * here
            seen[known] += gradient**2
            state[known] -= RATE * gradient / np.sqrt(seen[known])
            seen_bias += float(error.sum()) ** 2
            bias -= RATE * float(error.sum()) / np.sqrt(seen_bias)
    return state


def fit(terms: list[np.ndarray], labels: np.ndarray, prior: float) -> FactorizationMachine:
    """terms: of each labelled text; prior: the share of label 1 among all texts, which the sample need not have.

    No term is left out for being as common under one label as under the other: it may tell them
    apart beside another term. First all terms are fitted roughly. Then those that tell the labels apart
    and those that turned out to weigh most, by themselves or by their factors, are fitted well.
    """
    share = float(labels.mean()) if len(labels) else 0.0
    prior_odds = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    held = np.bincount(np.concatenate([*terms, np.empty(0, np.uint32)]).astype(np.int64), minlength=2**TERM_BITS)
    common = np.flatnonzero(held >= LEAST_DOCUMENTS)
    feature = np.full(2**TERM_BITS, -1, np.int32)
    if not 0 < share < 1 or not len(common):
        return FactorizationMachine(feature, float(prior_odds), np.zeros(0), np.zeros((0, FACTORS)))

    feature[common] = np.arange(len(common))
    own = [x[x >= 0] for x in (feature[x] for x in terms)]
    sample_odds = np.log(share / (1 - share))
    state = _all_terms(own, labels, len(common), sample_odds)
    worth = np.maximum(np.abs(state[:, 0]), (state[:, 1:] ** 2).sum(axis=1)) * np.sqrt(held[common])
    positive = np.bincount(np.concatenate([x for x, y in zip(terms, labels, strict=True) if y]).astype(np.int64), minlength=2**TERM_BITS)[common]
    apart = np.abs(positive - held[common] * share) / np.sqrt(held[common] * share * (1 - share))
    alone = np.argsort(-apart, kind="stable")[: min(TERMS_ALONE, int((apart >= LEAST_Z).sum()))]
    worth[alone] = -1
    best = np.append(alone, np.argsort(-worth, kind="stable")[: min(TERMS_BESIDE, len(common) - len(alone))])
    feature[:] = -1
    feature[common[best]] = np.arange(len(best))
    own = [x[x >= 0] for x in (feature[x] for x in terms)]
    rows, columns = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own)
    order = np.argsort(columns, kind="stable")
    rows_by_term, terms_in_order = rows[order], columns[order]

    # The last row is the bias, in column 0.
    state = np.concatenate([state[best], np.zeros((1, 1 + FACTORS), np.float32)])
    state[-1, 0] = sample_odds
    momentum, scale = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        odds, sums = _odds(rows, state[columns], state[-1, 0], len(own))
        error = _errors(odds, labels)
        gradient = _gradient(error, sums, rows_by_term, terms_in_order, state)
        gradient[-1, 0] = error.sum()
        gradient = (gradient + PRIOR * state) / len(own)
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        state -= RATE * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    bias = state[-1, 0] + prior_odds - sample_odds
    return FactorizationMachine(feature, float(bias), state[:-1, 0].astype(float), state[:-1, 1:].astype(float))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model of labels.toxic, fitted on at most SAMPLE_PER_LABEL documents of each label, never on held-out ones.

    Which documents these are depends on a hash of doc_id alone. Labels other than 0 and 1 are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    by_hash = known.withColumn("order", F.xxhash64("doc_id"))
    sample = by_hash.where("toxic = 0").orderBy("order").limit(SAMPLE_PER_LABEL).union(by_hash.where("toxic = 1").orderBy("order").limit(SAMPLE_PER_LABEL))
    terms = F.arrow_udf(lambda column: pa.array([hashed_terms(x) for x in texts(column)], pa.list_(pa.int32())), "array<int>")
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", terms("text").alias("terms")).toArrow()
    found = [np.asarray(x, np.uint32) for chunk in rows.column("terms").chunks for x in chunk.to_numpy(zero_copy_only=False)]
    return fit(found, rows.column("toxic").to_numpy().astype(float), counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity_score(model: FactorizationMachine) -> object:
    """A function of a text column: the chance, from 0 to 1, that the whole text is toxic. Null counts as empty."""
    return F.arrow_udf(lambda column: pa.array(model.scores(texts(column)), pa.float64()), "double")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns, without those that are more likely toxic than not.

    A null text counts as empty, repeated rows are judged alike, and no documents give none. Where
    labels are missing or all the same, their share decides for every text.
    """
    return documents.where(toxicity_score(train(documents, labels))("text") < 0.5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: whether it was held out from training, its score and the label that follows."""
    documents = table(spark, sf_dir, "documents")
    score = toxicity_score(train(documents, table(spark, sf_dir, "labels")))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
