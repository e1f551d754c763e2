"""Toxicity as an ordinal severity.

A cumulative-link model: one weight per term, shared by all severity levels, and one
threshold per level, so P(severity >= k) = sigmoid(weights . terms - threshold[k]).
Terms are words and their first letters, which also catch inflected forms. A term
enters the model only if it marks toxic texts that no better term marks; all others
weigh nothing, so long clean documents gather no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardpanel.llm import words as W
from cardpanel.llm.rows import beside_id
from cardpanel.llm.samples import labelled_texts

#: Labelled documents to learn from, of each class at most.
SAMPLE_PER_CLASS = 1200
#: Lengths in bytes of the word beginnings that are terms.
BEGINNINGS = (4, 5, 6)
#: Toxic texts without a better term that a new one must mark, by number and by share, and how many
#: times more frequent it must be in toxic than in clean texts.
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = 3, 0.001, 100
LEVELS = 3
STEPS, RATE, SHRINK = 800, 0.05, 1e-5


@dataclass
class SeverityModel:
    terms: W.HashIndex
    weights: np.ndarray
    thresholds: np.ndarray


def _terms(run: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes and the text of each."""

    def beginnings(hasher: W.SpanHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.stack([np.where(ends - starts > k, hasher(starts, np.minimum(starts + k, ends)) + np.uint64(k), 0)
                         for k in BEGINNINGS], 1)

    found = W.words(run, W.ALPHANUMERIC, fold=True, extra=beginnings)
    if not len(found.hash):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.concatenate([found.hash[:, None], found.extra], 1)
    used = hashes != 0
    return hashes[used], np.broadcast_to(found.text[:, None], hashes.shape)[used]


def _marks(terms: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms that mark toxic texts, from the distinct terms of each text: again and again the one with most texts that have none so far."""
    known, place = np.unique(terms, return_inverse=True)
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    held = toxic[text]
    clean = np.bincount(place[~held], minlength=len(known)) / n_clean
    clear = np.bincount(place[held], minlength=len(known)) / n_toxic >= LEAST_RATIO * clean
    held &= clear[place]
    text, place, chosen = text[held], place[held], []
    while len(text):
        marked = np.bincount(place, minlength=len(known))
        best = int(marked.argmax())
        if marked[best] < max(LEAST_TEXTS, LEAST_SHARE * n_toxic):
            break
        chosen.append(best)
        left = np.ones(len(toxic), bool)
        left[text[place == best]] = False
        text, place = text[left[text]], place[left[text]]
    return known[np.array(chosen, int)]


def _strength(count: np.ndarray) -> np.ndarray:
    """What a term that stands so often in a text counts for."""
    return np.log2(1 + count)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that make the grades 0..levels likeliest."""
    weights, thresholds = np.zeros(x.shape[1]), np.linspace(1, 2, levels)
    first, second = np.zeros(x.shape[1] + levels), np.zeros(x.shape[1] + levels)
    rows, own = np.arange(len(x)), np.zeros((len(x), levels + 2))
    for step in range(1, STEPS + 1):
        own[:, 0], own[:, -1] = 1, 0
        own[:, 1:-1] = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights.astype(x.dtype))[:, None], -50, 50)))
        low, high = own[rows, grade], own[rows, grade + 1]
        chance = np.maximum(low - high, 1e-9)
        slope = np.zeros((len(x), levels + 2))
        slope[rows, grade] = low * (1 - low) / chance
        slope[rows, grade + 1] -= high * (1 - high) / chance
        gradient = np.r_[(low + high - 1).astype(x.dtype) @ x / len(x) + SHRINK * weights, slope[:, 1:-1].mean(0)]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        change = RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights = np.maximum(0, weights - change[:x.shape[1]])  # a mark never speaks for a text
        thresholds = np.maximum.accumulate(thresholds - change[x.shape[1]:])
    return weights, thresholds


def fit_severity(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from labels.toxic (0 or 1) on at most SAMPLE_PER_CLASS documents of each class.

    The labels have no degrees, so toxic texts are graded by how much marks them,
    in LEVELS equal parts. Without labels of both kinds the model
    has no terms and every document is clean.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.texts(batch["text"]):
                terms, text = _terms(run)
                cuts = np.searchsorted(text, np.arange(len(run) + 1))  # terms stand in the order of their texts
                found = [np.unique(terms[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t.tobytes() for t, _ in found], pa.binary()),
                     pa.array([np.minimum(c, 255).astype(np.uint8).tobytes() for _, c in found], pa.binary()),
                     batch["label"].slice(run.first, len(run))], ["terms", "counts", "label"])

    rows = labelled_texts(documents, labels, "toxic", SAMPLE_PER_CLASS).mapInArrow(
        collect, "terms binary, counts binary, label int").toArrow().to_pylist()
    rows = list({r["terms"]: r for r in rows}.values())  # copies teach nothing new
    toxic = np.array([r["label"] == 1 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return SeverityModel(W.HashIndex(np.zeros(0, np.uint64)), np.zeros(0), np.ones(LEVELS))
    sets = [np.frombuffer(r["terms"], np.uint64) for r in rows]
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    terms = np.concatenate(sets)
    index = W.HashIndex(_marks(terms, text, toxic))
    at, place = index.find(terms)
    n = len(index.hashes)
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint8) for r in rows])[at]
    x = _strength(np.bincount(text[at] * n + place, counts, len(rows) * n).reshape(len(rows), n)).astype(np.float32)
    total = x.sum(1)
    steps = np.quantile(total[toxic], np.arange(1, LEVELS) / LEVELS)
    grade = np.where(toxic, 1 + np.searchsorted(steps, total), 0)
    return SeverityModel(index, *fit_ordinal(x, grade, LEVELS))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (expected grade, 0 to LEVELS), grade (levels likelier reached than not) and
    toxic (grade above 0) per row of `documents`. Null and empty texts have no terms."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            chances = [np.zeros((0, len(fitted.thresholds)))]
            for run in W.texts(batch["text"]):
                terms, text = _terms(run)
                at, place = fitted.terms.find(terms)
                n = len(fitted.weights)
                pairs, count = np.unique(text[at] * n + place, return_counts=True)
                text, place = (pairs // n, pairs % n) if n else (pairs, pairs)
                total = np.bincount(text, fitted.weights[place] * _strength(count), len(run))
                chance = 1 / (1 + np.exp(np.clip(fitted.thresholds - total[:, None], -50, 50)))
                chance[np.bincount(text, minlength=len(run)) == 0] = 0
                chances.append(chance)
            chance = np.concatenate(chances)
            grade = (chance >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "severity": chance.sum(1), "grade": grade, "toxic": grade > 0})

    return documents.select("doc_id", "text").mapInArrow(score, beside_id(documents, "severity double, grade int, toxic boolean"))
