"""Text quality from a document's own form and from what its site is like."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed, table, texts

#: The most labelled documents of each label that the classifier is fitted on.
SAMPLE_PER_LABEL = 8000
LEAST_CHANCE = 0.5

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:?"
_SYMBOLS = b"!|*#%$&<>{}[]=+^~@_\\/"


def form(text: bytes) -> list[float]:
    """How a text is written, whatever its words: length, repeats and kinds of characters."""
    words, lines = text.split(), text.split(b"\n")
    count, size = max(1, len(words)), max(1, len(text))
    share = lambda characters: (len(text) - len(text.translate(None, characters))) / size
    return [
        np.log1p(len(words)),
        len(set(words)) / count,
        len(set(words)) / count**0.8,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        np.log1p(size / count),
        np.log1p(count / len(lines)),
        *(share(x) for x in (_UPPER, _DIGITS, _STOPS, _SYMBOLS)),
    ]


def _terms(forms: np.ndarray) -> np.ndarray:
    """Each measure, and each product of two."""
    a, b = np.triu_indices(forms.shape[1])
    return np.concatenate([np.ones((len(forms), 1)), forms, forms[:, a] * forms[:, b]], axis=1)


class Classifier:
    """Logistic regression on the measures of form() and their products."""

    def __init__(self, forms: np.ndarray, labels: np.ndarray, prior: float) -> None:
        self.mean, self.scale = (forms.mean(0), forms.std(0) + 1e-6) if len(forms) else (np.zeros(11), np.ones(11))
        prior_odds = np.log((prior + 1e-6) / (1 - prior + 1e-6))
        x = _terms(self._standard(forms)) if len(forms) else np.zeros((0, 78))
        self.weights = np.zeros(x.shape[1])
        share = labels.mean() if len(labels) else 0
        if not 0 < share < 1:
            self.weights[0] = prior_odds
            return
        penalty = np.full(len(self.weights), 1.0)
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            spread = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(penalty)
            self.weights -= np.linalg.solve(spread, x.T @ (chance - labels) + penalty * self.weights)
        self.weights[0] += prior_odds - np.log(share / (1 - share))

    def _standard(self, forms: np.ndarray) -> np.ndarray:
        return np.clip((forms - self.mean) / self.scale, -5, 5)

    def chances(self, documents: list[bytes]) -> np.ndarray:
        if not documents:
            return np.empty(0)
        odds = _terms(self._standard(np.array([form(x) for x in documents]))) @ self.weights
        return 1 / (1 + np.exp(-np.clip(odds, -12, 12)))


def train(documents: DataFrame, labels: DataFrame) -> Classifier:
    """A model of labels.quality, fitted on at most SAMPLE_PER_LABEL documents of each label, chosen by a hash of doc_id."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    by_hash = known.withColumn("order", F.xxhash64("doc_id"))
    low, high = (by_hash.where(F.col("quality") == x).orderBy("order").limit(SAMPLE_PER_LABEL) for x in (0, 1))
    forms = F.arrow_udf(lambda column: pa.array([form(x) for x in texts(column)], pa.list_(pa.float64())), "array<double>")
    rows = documents.select("doc_id", "text").join(F.broadcast(low.union(high)), "doc_id").select("quality", forms("text").alias("form")).toPandas()
    return Classifier(np.array(rows["form"].tolist()), rows["quality"].to_numpy(float), counts.get(1, 0) / max(1, sum(counts.values())))


def _weight(groups: DataFrame) -> float:
    """How many documents the mean of all groups counts for beside a group's own.

    From the groups' n, total and squares: the variance of documents within groups over that
    between groups. Few or equal groups give much weight to the mean of all.
    """
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum("total").alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(F.col("total") ** 2 / F.col("n")).alias("between"),
        F.sum(F.col("n").cast("double") ** 2).alias("n_squares"),
    ).first()
    if not row["n"] or row["groups"] < 2 or row["n"] <= row["groups"]:
        return 100.0
    within = max(1e-9, (row["squares"] - row["between"]) / (row["n"] - row["groups"]))
    size = (row["n"] - row["n_squares"] / row["n"]) / (row["groups"] - 1)
    between = ((row["between"] - row["total"] ** 2 / row["n"]) / (row["groups"] - 1) - within) / max(size, 1e-9)
    return float(np.clip(within / max(between, 1e-9), 1.0, 1e6))


def site_quality(scored: DataFrame) -> DataFrame:
    """Per row of scored: doc_id, chance, host_chance, path_chance and quality.

    scored: columns doc_id, host, path and chance (the classifier's, between 0 and 1). A host's
    chance is the mean of its documents, drawn to that of all documents; a path's is drawn
    to its host's. The fewer documents a site has, and the more alike sites are, the
    stronger the pull. Each document then has its own evidence on top of its path's odds
    instead of the general ones. Null hosts or paths form one group.
    """
    sums = [F.count("*").alias("n"), F.sum("chance").alias("total"), F.sum(F.col("chance") ** 2).alias("squares")]
    paths = checkpointed(scored.groupBy("host", "path").agg(*sums))
    hosts = paths.groupBy("host").agg(*(F.sum(x).alias(x) for x in ("n", "total", "squares")))
    every = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    general = F.lit(0.5 if every is None else every)
    host_weight, path_weight = _weight(hosts), _weight(paths)
    host_chances = hosts.select(F.col("host").alias("_host"), ((F.col("total") + host_weight * general) / (F.col("n") + host_weight)).alias("host_chance"))
    sites = paths.join(host_chances, paths["host"].eqNullSafe(F.col("_host"))).select(
        F.col("host").alias("_host"),
        F.col("path").alias("_path"),
        "host_chance",
        ((F.col("total") + path_weight * F.col("host_chance")) / (F.col("n") + path_weight)).alias("path_chance"),
    )
    odds = lambda x: F.log(x / (1 - x))
    quality = 1 / (1 + F.exp(-(odds(F.col("chance")) + odds(F.col("path_chance")) - odds(general))))
    joined = scored.join(sites, scored["host"].eqNullSafe(F.col("_host")) & scored["path"].eqNullSafe(F.col("_path")))
    return joined.select("doc_id", "chance", "host_chance", "path_chance", quality.alias("quality"))


def document_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Per document what site_quality() finds, and whether it is kept: if it is more likely good than not.

    documents: doc_id, text and what host and path need; labels: doc_id and quality (1: good).
    A null or empty text has the form of an empty one.
    """
    model = train(documents, labels)
    chance = F.arrow_udf(lambda column: pa.array(model.chances(texts(column)), pa.float64()), "double")
    scored = checkpointed(documents.select("doc_id", host.alias("host"), path.alias("path"), chance("text").alias("chance")))
    return site_quality(scored).withColumn("kept", F.col("quality") >= LEAST_CHANCE)


def documents_by_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of all documents; a document's host is its source, and its path the language there."""
    documents, labels = (table(spark, sf_dir, x) for x in ("documents", "labels"))
    return document_quality(documents, labels, F.col("source"), F.col("lang"))
