"""Toxicity detection with a classifier chain.

One linear model per label, in a fixed order.  Each model sees how the words of
a document begin, which also covers inflected and compound words, and the
probabilities that the earlier models gave it.  For training, those
probabilities come from models that did not see the document (out of fold), so
later models learn how far earlier ones can be trusted.  The decision threshold
is the one that did best out of fold.

Models are fitted on the driver, on a sample of labelled documents of bounded
size; all documents are scored in the tasks that read them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import words
from ledgerwatch.session import stored

#: Labelled documents that the models are fitted on, at most; a hash of the id chooses them.
SAMPLE_DOCS = 10_000
#: Word beginnings that one model weighs, those that depend most on its label.
FEATURES = 500
LEAST_DOCS = 5  # labelled documents that must hold a beginning
#: Standard deviations from an even spread over the label's values, for words and for decisions.
LEAST_SURPRISE = 5.0
PREFIX_BYTES = (3, 4, 5, 6)
FOLDS = 4
RIDGE = 1.0


def word_beginnings(texts: pa.Array):
    """For each text the distinct first bytes of its words, A-Z lower-cased, as whole numbers."""
    for text in texts:
        data = (text.as_py() or "").encode().lower()
        raw = np.frombuffer(data + bytes(max(PREFIX_BYTES)), np.uint8)
        _, starts, ends = words.scan(data)
        key, found = np.zeros(len(starts), dtype=np.int64), []
        for k in range(max(PREFIX_BYTES)):
            key |= np.where(starts + k < ends, raw[starts + k].astype(np.int64) << (8 * k), 0)
            if k + 1 in PREFIX_BYTES:
                found.append(key.copy())
        yield words.distinct(np.concatenate(found))


def _beginnings(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = pa.array(list(word_beginnings(batch["text"])), pa.list_(pa.int64()))
    return pa.record_batch({"doc_id": batch["doc_id"], "beginnings": found})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last column is the constant."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ weights)
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Link:
    """One model of the chain: weights of word beginnings, earlier probabilities and a constant."""

    beginnings: np.ndarray
    weights: np.ndarray

    def inputs(self, docs: list[np.ndarray], earlier: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(docs), len(self.weights)), dtype=np.float64)
        for row, own in zip(x, docs, strict=True):
            row[: len(self.beginnings)] = np.isin(self.beginnings, own, assume_unique=True)
        for k, p in enumerate(earlier):
            x[:, len(self.beginnings) + k] = p
        x[:, -1] = 1
        return x

    def probabilities(self, docs: list[np.ndarray], earlier: list[np.ndarray]) -> np.ndarray:
        """Like ``inputs`` times the weights, without building the inputs."""
        sums = np.full(len(docs), self.weights[-1])
        for i, own in enumerate(docs):
            at = np.searchsorted(own, self.beginnings)
            at[at == len(own)] = 0
            if len(own):
                sums[i] += self.weights[: len(at)][own[at] == self.beginnings].sum()
        for k, p in enumerate(earlier):
            sums += self.weights[len(self.beginnings) + k] * p
        return _sigmoid(sums)


@dataclass
class ToxicityChain:
    """Fitted models by label, in order, and the threshold of the last one."""

    links: dict[str, Link]
    threshold: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, p_<label>...)`` for every document."""

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, earlier = list(word_beginnings(batch["text"])), []
            for link in self.links.values():
                earlier.append(link.probabilities(found, earlier))
            names = [f"p_{label}" for label in self.links]
            return pa.record_batch([batch["doc_id"], *map(pa.array, earlier)], ["doc_id", *names])

        schema = ", ".join(["doc_id long", *(f"p_{label} double" for label in self.links)])
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(words.per_batch(score), schema)


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability above which decisions have the best F1, halfway to the next lower one.

    Infinite unless the rows above it hold far more positives than chance would put there.
    """
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[order])
    f1 = 2 * right / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][p[order][1:] == p[order][:-1]] = 0  # equal scores can't be parted
    last = int(np.argmax(f1))
    chosen, share = last + 1, y.mean()
    if right[last] - chosen * share < LEAST_SURPRISE * np.sqrt(chosen * share * (1 - share)):
        return math.inf
    below = p[order][last + 1] if last + 1 < len(p) else 0.0
    return float(p[order][last] + below) / 2


def _telling(sample: DataFrame, label: str) -> np.ndarray:
    """The word beginnings whose documents differ most from the rest in ``label``."""
    total = sample.agg(F.count("*").alias("n"), F.sum(label).alias("yes")).first()
    share = total["yes"] / total["n"]
    counts = (
        sample.select(label, F.explode("beginnings").alias("beginning"))
        .groupBy("beginning")
        .agg(F.count("*").alias("n"), F.sum(label).alias("yes"))
        .filter(F.col("n") >= LEAST_DOCS)
    )
    surprise = F.abs(F.col("yes") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share))
    counts = counts.withColumn("surprise", surprise).filter(F.col("surprise") >= LEAST_SURPRISE)
    top = counts.orderBy(F.desc("surprise"), "beginning").limit(FEATURES).collect()
    return np.sort(np.array([r["beginning"] for r in top], dtype=np.int64))


def fit_chain(
    docs: DataFrame, labels: DataFrame, chain: tuple[str, ...], sample_docs: int = SAMPLE_DOCS
) -> ToxicityChain | None:
    """Fit a chain on documents that ``labels(doc_id, <label>...)`` covers.

    Labels are 0 or 1; rows with a null label are left out.  None if no
    document is labelled or a label has one value only.
    """
    chosen = (
        labels.select("doc_id", *(F.col(c).cast("double") for c in chain))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_docs)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    found = texts.mapInArrow(words.per_batch(_beginnings), "doc_id long, beginnings array<long>")
    sample = stored(found.join(F.broadcast(chosen), "doc_id"), "toxicity")
    if min(sample.agg(*(F.count_distinct(c) for c in chain)).first()) < 2:
        return None
    telling = {label: _telling(sample, label) for label in chain}
    wanted = F.array(*(F.lit(int(b)) for b in np.unique(np.concatenate([*telling.values()]))))
    rows = (
        sample.select("doc_id", *chain, F.array_intersect("beginnings", wanted).alias("own"))
        .orderBy("doc_id")
        .collect()
    )
    held = [np.sort(np.array(r["own"], dtype=np.int64)) for r in rows]
    fold = np.arange(len(rows)) % FOLDS
    links, earlier = {}, []
    for label in chain:
        y = np.array([r[label] for r in rows])
        link = Link(telling[label], np.zeros(len(telling[label]) + len(earlier) + 1))
        x = link.inputs(held, earlier)
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            unseen[fold == k] = _sigmoid(x[fold == k] @ fit_linear(x[fold != k], y[fold != k]))
        link.weights = fit_linear(x, y)
        links[label] = link
        earlier.append(unseen)
    return ToxicityChain(links, best_threshold(earlier[-1], y))


def toxic_documents(
    docs: DataFrame, labels: DataFrame, chain: tuple[str, ...] = ("quality", "toxic")
) -> DataFrame:
    """``(doc_id, p_<label>...)`` of the documents that the last label of the chain applies to.

    Null and empty texts have no words and are judged by the models' constants.
    Without usable labels, or if the models tell labelled documents apart no
    better than chance, no document is toxic.
    """
    fitted = fit_chain(docs, labels, chain)
    if fitted is None:
        columns = [F.lit(None).cast("double").alias(f"p_{label}") for label in chain]
        return docs.select(F.col("doc_id").cast("long"), *columns).filter(F.lit(False))
    return fitted.score(docs).filter(F.col(f"p_{chain[-1]}") >= fitted.threshold)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones."""
    return docs.join(toxic_documents(docs, labels).select("doc_id"), "doc_id", "left_anti")
