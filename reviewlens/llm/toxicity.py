"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and their beginnings, so inflected forms share terms.
Besides a weight, each term has a short vector; the products of these vectors score pairs
of terms, such as an insult beside a group's name, that mean more together than apart.
Terms that tell something alone are fitted first. Terms that tell something only in pairs
crowd in the texts which that fit misjudges; they are added and the model is fitted again.
The model is fitted on a bounded sample of labelled texts and then scores every whole text
where it lies. Null and empty texts have no terms and get the score of the bias alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.columns import carry, restore

TERMS = 1 << 18
BEGINNINGS = (4, 5, 6)
SAMPLE = 12_000  # labelled texts that a model is fitted on, at most
LEAST_TEXTS = 4
LEAST_DEVIATIONS = 5
MOST_FITS = 6
REMEMBERED_WORDS = 1_000_000
WORD = re.compile(r"\w+")


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


class _WordTerms(dict):
    """The hashed terms of each run of characters between white space; only those that
    ``telling`` marks, if given."""

    def __init__(self, telling: np.ndarray | None = None):
        super().__init__()
        self.telling = telling

    def __missing__(self, run: str) -> tuple[int, ...]:
        words = WORD.findall(run)
        terms = tuple({crc32(term.encode()) % TERMS for word in words for term in
                       (word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n))})
        if self.telling is not None:
            terms = tuple(term for term in terms if self.telling[term])
        if len(self) < REMEMBERED_WORDS:
            self[run] = terms
        return terms


def hashed_terms(text: str, known: _WordTerms) -> np.ndarray:
    """The distinct terms of a whole text."""
    runs = set(text.lower().split())
    return np.unique(np.fromiter(chain.from_iterable(map(known.__getitem__, runs)), np.int32))


def _sums(model: Model, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's score before the logistic function, and its sum of term vectors."""
    vectors = model.factors[terms]
    together = np.add.reduceat(vectors, starts, axis=0)
    alone = np.add.reduceat((vectors ** 2).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[terms], starts)
    return model.bias + linear + ((together ** 2).sum(axis=1) - alone) / 2, together


def _probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def telling_terms(texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Whether each term's share of toxic texts differs clearly from that of all texts."""
    counts = np.bincount(np.concatenate(texts), minlength=TERMS)
    toxic = np.bincount(np.concatenate(texts), np.repeat(labels, [len(terms) for terms in texts]), TERMS)
    share = labels.mean()
    deviation = np.sqrt(np.maximum(counts * share * (1 - share), 1e-9))
    return (counts >= LEAST_TEXTS) & (np.abs(toxic - counts * share) >= LEAST_DEVIATIONS * deviation)


def missed_terms(model: Model, texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Whether each term is clearly more frequent in the toxic texts that the model misses, or in
    those it wrongly calls toxic, than in all texts."""
    known = (model.weights != 0) | model.factors.any(axis=1)
    toxic = np.array([score(model, terms[known[terms]]) >= 0.5 for terms in texts])
    shares = np.bincount(np.concatenate(texts), minlength=TERMS) / len(texts)
    found = np.zeros(TERMS, bool)
    for wrong in (~toxic & (labels == 1), toxic & (labels == 0)):
        if wrong.any():
            counts = np.bincount(np.concatenate([texts[i] for i in np.flatnonzero(wrong)]), minlength=TERMS)
            expected = shares * wrong.sum()
            deviation = np.sqrt(np.maximum(expected * (1 - shares), 1e-9))
            found |= (counts >= LEAST_TEXTS) & (counts - expected >= LEAST_DEVIATIONS * deviation)
    return found


def fit(texts: Sequence[np.ndarray], labels: Sequence[int], **settings) -> Model:
    """Fit to arrays of terms, with terms added as long as misjudged texts have some in common.
    ``settings`` are those of ``fit_terms``."""
    labels = np.asarray(labels, float)
    chosen = telling_terms(texts, labels) if len(texts) else np.zeros(TERMS, bool)
    model = fit_terms(texts, labels, chosen, **settings)
    for _ in range(MOST_FITS - 1 if len(texts) else 0):
        new = missed_terms(model, texts, labels) & ~chosen
        if not new.any():
            break
        chosen = chosen | new
        model = fit_terms(texts, labels, chosen, **settings)
    return model


def fit_terms(texts: Sequence[np.ndarray], labels: np.ndarray, chosen: np.ndarray, factors: int = 4, epochs: int = 10,
              rate: float = 0.3, decay: float = 1e-4, batch: int = 128, seed: int = 7) -> Model:
    """Fit the chosen terms by adaptive gradient steps on the log loss."""
    random = np.random.default_rng(seed)
    table = np.zeros((TERMS, factors + 1))
    table[:, 1:] = random.normal(0, 0.01, (TERMS, factors))
    squares = np.full(table.shape, 1e-2)
    texts = [terms[chosen[terms]] for terms in texts]
    table[~chosen] = 0
    used = [i for i, terms in enumerate(texts) if len(terms)]
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.001
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs if used else 0):
        for rows in np.array_split(random.permutation(used), -(-len(used) // batch)):
            terms = np.concatenate([texts[i] for i in rows])
            sizes = np.array([len(texts[i]) for i in rows])
            scores, together = _sums(Model(bias, table[:, 0], table[:, 1:]), terms, np.cumsum(sizes) - sizes)
            error = np.repeat((_probability(scores) - labels[rows]) / len(rows), sizes)
            slopes = np.column_stack([error, error[:, None] * (np.repeat(together, sizes, axis=0) - table[terms, 1:])])
            distinct, place = np.unique(terms, return_inverse=True)
            steps = np.column_stack([np.bincount(place, slope, len(distinct)) for slope in slopes.T])
            steps += decay * table[distinct]
            squares[distinct] += steps ** 2
            table[distinct] -= rate * steps / np.sqrt(squares[distinct])
    return Model(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def score(model: Model, terms: np.ndarray) -> float:
    """The probability that a text with these terms is toxic."""
    if not len(terms):
        return float(_probability(model.bias))
    return float(_probability(_sums(model, terms, np.array([0]))[0][0]))


def train(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
          sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids. Rows of
    the held-out fold (the checksum of the id as text, modulo ``folds``) are never used."""
    chosen = (labels.where("toxic is not null").where(fold(folds) != held_out)
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample))
    rows = chosen.join(documents.select("doc_id", "text"), F.col("doc_id") == F.col("labelled_id"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordTerms()
        for batch in batches:
            found = [hashed_terms(text.as_py() or "", known) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(found, pa.list_(pa.int32()))],
                names=["doc_id", "toxic", "terms"])

    fitted = (rows.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
              .mapInArrow(terms, "doc_id long, toxic int, terms array<int>").toArrow()
              .sort_by("doc_id"))
    return fit([found.values.to_numpy() for found in fitted["terms"]], fitted["toxic"].to_pylist())


def fold(folds: int):
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def with_score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        known = _WordTerms((fitted.weights != 0) | fitted.factors.any(axis=1))
        for texts in batches:
            yield pa.array([score(fitted, hashed_terms(text.as_py() or "", known)) for text in texts],
                           pa.float64())

    return documents.withColumn("score", scored("text"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score below ``threshold``."""
    scored = with_score(carry(documents, "doc_id", "text"), train(documents, labels))
    return restore(scored.where(F.col("score") < threshold), documents.columns)
