"""Quality classifier on averaged word and character n-gram vectors.

Every word, pair of neighbouring words and run of characters is hashed to one of
BUCKETS learned vectors. A text is the mean of its vectors, and a softmax over that
mean gives the probability of each class. As the output is linear in the mean, the
trained vectors are folded to one number per bucket for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cardpanel.llm import words as W
from cardpanel.llm.rows import beside_id
from cardpanel.llm.samples import labelled_texts

#: Labelled documents to learn from, of each class at most.
SAMPLE_PER_CLASS = 1200
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Lengths in bytes of the character runs.
RUNS = (2, 4)
STEPS, BATCH, RATE = 1000, 32, 2.0
#: Share of label 1 in every batch: a text that says little is rather good.
SHARE_GOOD = 0.7
THRESHOLD = 0.7


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(run: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of some texts, and where each text's end."""
    found = W.words(run, W.SPACED)
    n = len(found.hash)
    # The difference of two words' hashes: the same for every word that is repeated at once.
    pairs = W.mix(found.hash[1:] - found.hash[:-1])[found.text[1:] == found.text[:-1]] if n > 1 else np.zeros(0, np.uint64)
    hashes = [found.hash, pairs]
    text = [found.text, found.text[1:][found.text[1:] == found.text[:-1]]]
    of_byte = np.repeat(np.arange(len(run)), np.diff(run.offsets))
    for at in range(0, len(run.data), W.BLOCK_BYTES):
        # Blocks overlap, so that no run of characters is lost between them.
        data = run.data[at:at + W.BLOCK_BYTES + max(RUNS) - 1]
        hasher = W.SpanHasher(data)
        for size in RUNS:
            starts = np.arange(min(W.BLOCK_BYTES, len(data) - size + 1))
            inside = of_byte[at + starts] == of_byte[at + starts + size - 1]
            hashes.append(hasher(starts[inside], starts[inside] + size))
            text.append(of_byte[at + starts[inside]])
    text = np.concatenate(text)
    order = np.argsort(text, kind="stable")
    buckets = (np.concatenate(hashes) >> np.uint64(48)).astype(np.uint16)[order]
    return buckets, np.searchsorted(text[order], np.arange(len(run) + 1))


def train(features: list[np.ndarray], label: np.ndarray, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over the vectors and the softmax, from texts' feature buckets."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    classes = [np.flatnonzero(label == k) for k in (0, 1)]
    n_good = round(BATCH * SHARE_GOOD)
    for step in range(STEPS):
        chosen = np.r_[random.choice(classes[1], n_good), random.choice(classes[0], BATCH - n_good)]
        sizes = np.array([len(features[i]) for i in chosen])
        buckets = np.concatenate([features[i] for i in chosen])
        means = np.add.reduceat(vectors[buckets], np.cumsum(sizes) - sizes) / sizes[:, None]
        scores = means @ output + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        wrong = chance / chance.sum(1, keepdims=True)
        wrong[np.arange(len(chosen)), label[chosen]] -= 1
        rate = RATE * (1 - step / STEPS)
        back = wrong @ output.T / sizes[:, None]
        output -= rate * means.T @ wrong / len(chosen)
        bias -= rate * wrong.mean(0)
        for d in range(DIMENSIONS):
            vectors[:, d] -= rate * np.bincount(buckets, np.repeat(back[:, d], sizes), BUCKETS)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, keep: Column | None = None) -> QualityModel:
    """Learn labels.quality (0 or 1) from at most SAMPLE_PER_CLASS texts of each class.

    `keep` selects the label rows that may be learned from. Without labels of both
    kinds every text scores one half.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.texts(batch["text"]):
                buckets, ends = _features(run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([buckets[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                     batch["label"].slice(run.first, len(run))], ["features", "label"])

    rows = labelled_texts(documents, labels, "quality", SAMPLE_PER_CLASS, keep).mapInArrow(
        collect, "features binary, label int").toArrow().to_pylist()
    rows = [r for r in rows if r["features"]]
    label = np.array([r["label"] for r in rows], np.int64)
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    return train([np.frombuffer(r["features"], np.uint16) for r in rows], label)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (probability of label 1) and predicted (1 from THRESHOLD on) per row of `documents`.

    Null and empty texts have no features and get the score of the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for run in W.texts(batch["text"]):
                buckets, ends = _features(run)
                mean = W.sums(fitted.weights[buckets], ends) / np.maximum(1, np.diff(ends))
                scores.append(1 / (1 + np.exp(np.clip(-mean - fitted.bias, -50, 50))))
            result = np.concatenate(scores)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": result,
                                              "predicted": (result >= THRESHOLD).astype(np.int32)})

    return documents.select("doc_id", "text").mapInArrow(score, beside_id(documents, "score double, predicted int"))
