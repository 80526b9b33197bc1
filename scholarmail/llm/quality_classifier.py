"""Document quality: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

A token is a run of letters and digits or a run of other signs. Features are single tokens and pairs of neighbouring
tokens, hashed to ``2 ** bits`` slots; a pair of equal tokens always takes the same slot, so stuttering text is
recognised whatever word it repeats. A document is a sparse vector of relative frequencies, its score the logistic
function of a sparse dot product with the weights.

Training reads a bounded sample of labelled documents (``per_class`` of each label); scoring is one pass over all
texts without a shuffle. Null and empty texts get the score of the bias alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmail.llm.samples import labelled_sample
from scholarmail.llm.textbytes import IS_SPACE, TextBlock, append_columns, sums, windows

BITS = 18
FREQUENCY_SCALE = 30.0

_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
_KIND[IS_SPACE] = 0


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(block: TextBlock, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the single tokens with their ``first_of``, then those of the pairs."""
    kind = _KIND[block.data]
    cut = np.zeros(len(kind) + 1, dtype=bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[block.bounds] = True
    starts = np.flatnonzero(cut[:-1] & (kind != 0))
    ends = np.flatnonzero(cut[1:] & (kind != 0)) + 1
    h = block.span_hash(starts, ends)
    firsts = block.first_of(starts)
    at, pairs = windows(h, firsts, 2)
    pairs[h[at] == h[at + 1]] = np.uint64(0)
    shift = np.uint64(64 - bits)
    return ((h >> shift).astype(np.int64), firsts, (pairs >> shift).astype(np.int64), np.searchsorted(at, firsts))


def _sparse_vectors(sample: DataFrame, bits: int) -> pa.Table:
    def compute():
        def of_block(block: TextBlock) -> list:
            single, first, pair, first_pair = _features(block, bits)
            slots, values = [], []
            for i in range(block.n):
                both = np.concatenate((single[first[i]:first[i + 1]], pair[first_pair[i]:first_pair[i + 1]]))
                slot, count = np.unique(both, return_counts=True)
                slots.append(slot.astype(np.int32))
                values.append((count / max(len(both), 1)).astype(np.float32))
            return [pa.array(slots, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
        return of_block

    return append_columns(sample, "slots array<int>, freqs array<float>", compute).drop("text").toArrow()


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The list of each row, as a view of the column's own memory."""
    views = []
    for chunk in column.chunks:
        values, ends = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        views += [values[start:end] for start, end in zip(ends[:-1], ends[1:])]
    return views


def _ftrl(vectors: list[np.ndarray], freqs: list[np.ndarray], labels: np.ndarray, bits: int, epochs: int,
          alpha: float, beta: float, l1: float) -> QualityModel:
    """Per-coordinate follow-the-regularised-leader updates, one document at a time; both labels weigh the same."""
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)      # the last slot is the bias

    def weights(at=slice(None)) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) * alpha / (beta + np.sqrt(n[at])))

    share = min(max(labels.mean(), 1e-6), 1 - 1e-6) if len(labels) else 0.5
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            at = np.append(vectors[i], size)
            x = np.append(freqs[i].astype(np.float64) * FREQUENCY_SCALE, 1.0)
            w = weights(at)
            p = 1.0 / (1.0 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - labels[i]) * x * (0.5 / share if labels[i] else 0.5 / (1 - share))
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights()
    return QualityModel(final[:size].astype(np.float32), float(final[size]))


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, per_class: int = 3000,
                  bits: int = BITS, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0,
                  l1: float = 0.001) -> QualityModel:
    """Fit on at most ``per_class`` documents of each ``quality`` label outside the held-out fold.

    Without any labelled document every score is 0.5.
    """
    rows = _sparse_vectors(labelled_sample(docs, labels, "quality", folds, held_out, per_class), bits)
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    slots, freqs = _lists(rows["slots"]), _lists(rows["freqs"])
    return _ftrl([slots[i] for i in order], [freqs[i] for i in order], rows["_label"].to_numpy()[order].astype(np.float64),
                 bits, epochs, alpha, beta, l1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Input columns named ``score`` or ``predicted`` are replaced; every row stays, nulls and repeated rows included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)     # 2 ** bits floats, whatever the data

    def compute():
        weights, bias = shared.value.weights.astype(np.float64), shared.value.bias
        bits = len(weights).bit_length() - 1

        def of_block(block: TextBlock) -> list:
            single, first, pair, first_pair = _features(block, bits)
            total = sums(weights[single], first) + sums(weights[pair], first_pair)
            n = np.maximum(np.diff(first) + np.diff(first_pair), 1)
            score = 1.0 / (1.0 + np.exp(-np.clip(bias + FREQUENCY_SCALE * total / n, -30, 30)))
            return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
        return of_block

    return append_columns(docs, "score double, predicted int", compute)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, columns unchanged."""
    kept = score_quality(docs.withColumn("_row", F.struct(*docs.columns)), model).where("predicted = 1")
    return kept.select("_row.*")
