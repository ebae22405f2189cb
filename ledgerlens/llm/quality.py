"""Document quality from a linear-chain conditional random field over lines.

Each line of a text gets a label, good or bad.  The evidence is what the line
looks like (capitals, symbols, digits, repeated words, length, ending) and what
the lines before and after it look like; a transition weight makes labels of
neighbouring lines agree.  Forward-backward sums give each line's probability
of being good, and a document's quality is their mean, weighted by the lines'
lengths and then calibrated on labelled documents.

Documents are labelled, lines are not.  Training starts from the documents'
labels and then lets the model itself say which lines of a bad document are the
bad ones, with the document's worst line always among them.

Null and empty texts count as one empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text_arrays
from ledgerlens.llm.labelled import fold, training_sample
from ledgerlens.llm.storage import documents_of

MAX_TRAINING_DOCS = 4_000
OWN_FEATURES = 8
FEATURES = 3 * OWN_FEATURES

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = np.isin(_CODES, np.frombuffer(b"!?.,;:'\"()-", dtype=np.uint8))
_SYMBOL = (_CODES > 32) & ~_LETTER & ~_DIGIT & ~_MARK
_KINDS = np.column_stack([_UPPER, _LETTER, _DIGIT, _SYMBOL, _CODES == ord("!")]).astype(np.float32)


@dataclass
class Lines:
    """The non-empty lines of a batch of documents (one empty line for documents without any)."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    """For each document the number of lines before it, and the number of all at the end."""


def line_features(texts: list[str | None]) -> Lines:
    """Features of every line and of its neighbours."""
    buffer, doc_starts = text_arrays.joined([text or "" for text in texts])
    found = text_arrays.words(buffer, doc_starts)
    breaks = np.flatnonzero(buffer == 10)
    starts = np.concatenate([[0], breaks[:-1] + 1])
    word_first = np.searchsorted(found.starts, np.append(starts, len(buffer)))
    n_words = np.diff(word_first)
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    kept = n_words > 0
    without = np.bincount(doc[kept], minlength=len(texts)) == 0
    kept |= without[doc] & (starts == doc_starts[doc])

    totals = np.zeros((len(starts), _KINDS.shape[1]))
    for kind in range(_KINDS.shape[1]):
        totals[:, kind] = np.add.reduceat(_KINDS[:, kind][buffer], starts)
    upper, letters, digits, symbols, shouts = totals[kept].T
    repeats = np.zeros(len(found.hashes) + 1)
    repeats[1:-1] = found.hashes[1:] == found.hashes[:-1]
    repeats[word_first[:-1][n_words > 0]] = 0
    repeated = np.diff(np.concatenate([[0], np.cumsum(repeats)])[word_first])[kept]
    words = np.maximum(n_words[kept], 1)
    ends = breaks[kept] - 1
    sizes = (breaks - starts)[kept]
    own = np.column_stack(
        [
            upper / np.maximum(letters, 1),
            np.minimum(symbols / words, 3),
            np.minimum(shouts / words, 3),
            np.minimum(digits / words, 3),
            repeated / words,
            np.minimum(letters / words, 20) / 10,
            np.log1p(words) / 5,
            ~np.isin(buffer[ends], np.frombuffer(b".!?:\"'", dtype=np.uint8)),
        ]
    )
    doc = doc[kept]
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (doc[1:] == doc[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return Lines(np.hstack([own, before, after]), sizes + 1.0, np.searchsorted(doc, np.arange(len(texts) + 1)))


@dataclass
class LineField:
    """Weights of the conditional random field, and the calibration of document scores."""

    weights: np.ndarray
    bias: float
    agree: float
    """Added to the log-odds of neighbouring lines having the same label."""
    scale: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of having the label of the line before it."""
        return chain_marginals(features @ self.weights + self.bias, self.agree, first)

    def quality(self, texts: list[str | None]) -> np.ndarray:
        lines = line_features(texts)
        good, _ = self.marginals(lines.features, lines.first)
        mean = np.add.reduceat(good * lines.sizes, lines.first[:-1]) / np.add.reduceat(lines.sizes, lines.first[:-1])
        return 1 / (1 + np.exp(-(self.scale * mean + self.shift)))


def chain_marginals(odds: np.ndarray, agree: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of two labels, all chains side by side.

    ``odds`` are the lines' own log-odds of the first label, ``agree`` the weight
    of equal neighbours; ``first`` bounds the chains.  Messages are log-odds too.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")

    def passed(x):
        return np.logaddexp(x + agree, 0) - np.logaddexp(x, agree)

    forward, backward = np.zeros(len(odds)), np.zeros(len(odds))
    for step in range(1, len(running)):
        at = starts[: running[step]] + step
        forward[at] = passed(forward[at - 1] + odds[at - 1])
    for step in range(len(running) - 1, 0, -1):
        at = starts[: running[step]] + step
        backward[at - 1] = passed(backward[at] + odds[at])
    good = 1 / (1 + np.exp(-np.clip(forward + odds + backward, -50, 50)))
    left, right = np.zeros(len(odds)), odds + backward
    left[1:] = (forward + odds)[:-1]
    both, none = agree + np.logaddexp(left + right, 0), np.logaddexp(left, right)
    same = 1 / (1 + np.exp(-np.clip(both - none, -50, 50)))
    same[first[:-1]] = 0
    return good, same


def fit_line_field(lines: Lines, labels: np.ndarray, rounds: int = 4, steps: int = 60) -> LineField:
    """Learn the field from documents' ``labels`` (1: good) by gradient ascent on the conditional likelihood."""
    features, first = lines.features, lines.first
    doc = np.repeat(np.arange(len(labels)), np.diff(first))
    begins = np.zeros(len(doc), dtype=bool)
    begins[first[:-1]] = True
    inner = max(1, int((~begins).sum()))
    spread = features.std(axis=0) + 1e-3
    scaled = features / spread
    field = LineField(np.zeros(FEATURES), 0.0, 0.0)
    target = labels[doc].astype(float)
    # A long document has as much say as a short one.
    share = 1 / np.diff(first)[doc] / len(labels)
    for _ in range(rounds):
        momentum = velocity = np.zeros(FEATURES + 2)
        for step in range(1, steps + 1):
            good, same = chain_marginals(scaled @ field.weights + field.bias, field.agree, first)
            wrong = (target - good) * share
            agreed = np.zeros(len(doc))
            agreed[1:] = target[1:] * target[:-1] + (1 - target[1:]) * (1 - target[:-1])
            gradient = np.concatenate(
                [scaled.T @ wrong - 1e-4 * field.weights, [wrong.sum()], [((agreed - same) * ~begins).sum() / inner - 1e-3 * field.agree]]
            )
            momentum = 0.9 * momentum + 0.1 * gradient
            velocity = 0.99 * velocity + 0.01 * gradient**2
            change = 0.15 * (momentum / (1 - 0.9**step)) / (np.sqrt(velocity / (1 - 0.99**step)) + 1e-8)
            field.weights = field.weights + change[:FEATURES]
            field.bias += change[FEATURES]
            field.agree = float(np.clip(field.agree + change[FEATURES + 1], 0, 4))
        good, _ = chain_marginals(scaled @ field.weights + field.bias, field.agree, first)
        worst = np.minimum.reduceat(good, first[:-1])[doc]
        target = np.where(labels[doc] == 1, 1.0, np.where(good == worst, 0.0, good))
    field.weights = field.weights / spread
    return field


def fit_quality(sample: DataFrame) -> LineField:
    """Learn from labelled texts (``text``, ``label``); without any, every text scores one half."""

    def featurise(frames):
        for frame in frames:
            for some in text_arrays.small_batches([frame]):
                lines = line_features(some["text"].tolist())
                cuts = list(zip(lines.first[:-1], lines.first[1:], strict=True))
                packed = np.column_stack([lines.features, lines.sizes]).astype("<f4")
                yield pd.DataFrame({"lines": [packed[a:b].tobytes() for a, b in cuts], "label": some["label"].to_numpy()})

    # Only line features of a bounded sample of documents.
    rows = sample.mapInPandas(featurise, "lines binary, label double").toPandas()
    if rows["label"].nunique() < 2:
        return LineField(np.zeros(FEATURES), 0.0, 0.0, 0.0, 0.0 if rows.empty else 8 * rows["label"].iloc[0] - 4)
    parts = [np.frombuffer(line, dtype="<f4").reshape(-1, FEATURES + 1) for line in rows["lines"]]
    table = np.vstack(parts).astype(float)
    lines = Lines(table[:, :-1], table[:, -1], np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
    labels = rows["label"].to_numpy()
    field = fit_line_field(lines, labels)
    good, _ = field.marginals(lines.features, lines.first)
    mean = np.add.reduceat(good * lines.sizes, lines.first[:-1]) / np.add.reduceat(lines.sizes, lines.first[:-1])
    field.scale, field.shift = _calibrated(mean, labels)
    return field


def _calibrated(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of the logistic curve that best turns scores into probabilities."""
    x = np.column_stack([score, np.ones(len(score))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag([0.01, 0.01])
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + 0.01 * weights)
    return max(0.0, float(weights[0])), float(weights[1])


def score_quality(docs: DataFrame, field: LineField, column: str = "quality") -> DataFrame:
    """``docs`` with ``column``: 0 to 1, higher for good texts (replacing a column of that name)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = text_arrays.small_batches([texts.to_frame("text")])
        return pd.Series(np.concatenate([field.quality(part["text"].tolist()) for part in parts] or [np.empty(0)]))

    return docs.withColumn(column, score("text"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from four of five folds of the labelled ones."""
    docs, labels = documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    sample = training_sample(docs, labels, "quality", fold("doc_id", 5) != 0, MAX_TRAINING_DOCS)
    return score_quality(docs, fit_quality(sample)).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= threshold).cast("int").alias("predicted"),
    )
