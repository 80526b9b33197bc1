"""Toxic language: a support vector machine over a gap-tolerant subsequence kernel with Nystroem landmarks.

Two strings are similar if they share subsequences of three letters; a subsequence counts less the more it is spread
out. Insults with inserted or missing letters thus stay close to their plain form; signs between letters are passed
over. Words are the strings compared, and a run
of single letters ("x y z") is read as one word. A sentence is as toxic as its most toxic word, and a text as its
most toxic sentence.

Training reads sentences of a bounded sample of labelled documents. The landmarks are the words most typical of toxic
documents and the clean words closest to them. Every word is described by its (cubed, normalised) kernel values with the
landmarks, whitened by their kernel matrix, and a linear machine with squared hinge loss separates toxic from clean. In a
toxic document only the sentence that the current machine finds worst counts as toxic, since most of its sentences are not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scholarmail.llm.samples import labelled_sample
from scholarmail.llm.textbytes import TextBlock, append_columns, blocks, byte_table, mix, owner

SPAN = 8            # letters and gaps that a shared subsequence may cover
DECAY = 0.7
PIECE = 16          # longer words are read in overlapping pieces of this length
POWER = 3
NEAR = 0.5          # words less similar than this to every landmark count as similar to none

_LETTER = np.zeros(256, dtype=np.int64)
for _b in range(256):
    if _b >= 0xC0:
        _LETTER[_b] = 0
    elif _b >= 0x80:
        _LETTER[_b] = 27 + _b % 5
    elif chr(_b).isalpha():
        _LETTER[_b] = ord(chr(_b).lower()) - 96
_SENTENCE_END = byte_table(b".!?\n")


def _pieces(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the strings to compare."""
    starts, ends = block.words()
    text = owner(block.first_of(starts))
    single = (ends - starts == 1) & (_LETTER[block.data[starts]] > 0) if len(starts) else np.zeros(0, bool)
    joined = single[1:] & single[:-1] & (text[1:] == text[:-1])
    starts, text = starts[np.append(True, ~joined)[:len(starts)]], text[np.append(True, ~joined)[:len(text)]]
    ends = ends[np.append(~joined, True)[:len(ends)]]
    n = np.maximum(-(-(ends - starts - PIECE) // (PIECE // 2)), 0) + 1
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = np.repeat(starts, n) + step * (PIECE // 2)
    return starts, np.minimum(starts + PIECE, np.repeat(ends, n)), np.repeat(text, n)


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The letters of each piece, one row per position, without the other signs between them; 0 fills the end."""
    out = np.zeros((PIECE, len(starts)), dtype=np.int32)
    for i in range(PIECE):
        inside = np.flatnonzero(starts + i < ends)
        out[i, inside] = _LETTER[data[starts[inside] + i]]
    return np.take_along_axis(out, np.argsort(out == 0, axis=0, kind="stable"), axis=0)


def _subsequences(letters: np.ndarray):
    """Codes of the subsequences at each choice of three positions, with their weight. Codes that hold a 0 are none."""
    for first in range(PIECE - 2):
        for second in range(first + 1, min(first + SPAN - 1, PIECE - 1)):
            two = (letters[first] << 10) | (letters[second] << 5)
            for third in range(second + 1, min(first + SPAN, PIECE)):
                yield two | letters[third], np.float32(DECAY ** (third - first - 2))


def _norms(letters: np.ndarray) -> np.ndarray:
    """Length of the weight vector of each piece, which depends on where its letters are."""
    pattern = ((letters > 0).astype(np.int64) << np.arange(PIECE)[:, None]).sum(axis=0)
    known, which = np.unique(pattern, return_inverse=True)
    norm = np.zeros(len(known))
    for code, weight in _subsequences(((known >> np.arange(PIECE)[:, None]) & 1).astype(np.int32)):
        norm += np.where(code == (1 << 10) | (1 << 5) | 1, weight ** 2, 0.0)
    return np.sqrt(np.maximum(norm, 1e-9)).astype(np.float32)[which]


def _landmark_table(letters: np.ndarray) -> np.ndarray:
    """Normalised weight of every subsequence (rows) in every landmark (columns)."""
    table = np.zeros((1 << 15, letters.shape[1]), dtype=np.float32)
    for code, weight in _subsequences(letters):
        table[code, np.arange(letters.shape[1])] += weight
    codes = np.arange(1 << 15)
    table[(codes >> 10 == 0) | (codes >> 5 & 31 == 0) | (codes & 31 == 0)] = 0
    return table / _norms(letters)


def _kernel(letters: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that come near a landmark, and their kernel values with all landmarks."""
    most, norm = table.max(axis=1), _norms(letters)
    bound = np.zeros(letters.shape[1], dtype=np.float32)
    for code, weight in _subsequences(letters):
        bound += most[code] * weight
    near = np.flatnonzero(bound >= NEAR * norm)
    values = np.zeros((len(near), table.shape[1]), dtype=np.float32)
    for start in range(0, len(near), 4096):
        some = slice(start, start + 4096)
        for code, weight in _subsequences(np.ascontiguousarray(letters[:, near[some]])):
            held = np.flatnonzero(most[code])
            values[some][held] += table[code[held]] * weight
    values = np.minimum(values / norm[near][:, None], 1.0)
    return near, np.where(values >= NEAR, values, 0.0) ** POWER


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` act on kernel values directly: the whitening of the landmarks is folded in."""

    table: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def decide(self, letters: np.ndarray) -> np.ndarray:
        out = np.full(letters.shape[1], self.bias)
        if self.table.shape[1]:
            near, values = _kernel(letters, self.table)
            out[near] += values @ self.weights
        return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Newton steps for a linear support vector machine with squared hinge loss; y is -1 or 1."""
    x = np.column_stack((x, np.ones(len(x))))
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        on = y * (x @ w) < 1
        gram = x[on].T * weight[on]
        new = np.linalg.solve(gram @ x[on] + ridge, gram @ y[on])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def _calibrate(f: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic function that turns decisions into probabilities."""
    x, w = np.column_stack((f, np.ones(len(f)))), np.array([1.0, 0.0])
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def _spelled_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts by their letters alone, and for each occurrence its word, text and sentence."""
    keys, letters, word, text, sentence, done, ended = [], [], [], [], [], 0, 0
    for _, block in blocks(rows.to_batches(), "text"):
        starts, ends, own = _pieces(block)
        _, first, same = np.unique(block.span_hash(starts, ends), return_index=True, return_inverse=True)
        spelled = _letters(block.data, starts[first], ends[first])
        packed = np.zeros((2, len(first)), dtype=np.uint64)
        for i, row in enumerate(spelled):
            packed[i % 2] = (packed[i % 2] << np.uint64(5)) | row.astype(np.uint64)
        key = mix(packed[0]) ^ packed[1]
        keys.append(key)
        letters.append(spelled.astype(np.int8))
        word.append(key[same])
        text.append(own + done)
        sentence.append(np.concatenate(([0], np.cumsum(_SENTENCE_END[block.data])))[starts] + own + ended)
        done, ended = done + block.n, ended + int(_SENTENCE_END[block.data].sum()) + block.n
    known, first = np.unique(np.concatenate(keys), return_index=True)
    spelled = np.concatenate(letters, axis=1)[:, first].astype(np.int32)
    return spelled, np.searchsorted(known, np.concatenate(word)), np.concatenate(text), np.concatenate(sentence)


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, per_class: int = 2500,
                   landmarks: int = 96) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each ``toxic`` label outside the held-out fold.

    Without documents of both labels every score is 0.5.
    """
    rows = labelled_sample(docs, labels, "toxic", folds, held_out, per_class).toArrow().sort_by("doc_id").combine_chunks()
    toxic = rows["_label"].to_numpy()
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros((1 << 15, 0), np.float32), np.zeros(0), 0.0, 1.0, 0.0)
    letters, word, text, sentence = _spelled_words(rows)
    words = letters.shape[1]

    pairs = np.unique(text * words + word)
    seen = np.stack([np.bincount(pairs[toxic[pairs // words] == c] % words, minlength=words)
                     for c in (0, 1)])
    share = (seen + 0.5) / (np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]) + 1)
    gain = np.where((letters > 0).sum(axis=0) >= 3, seen[1] * np.log(share[1] / share[0]), -np.inf)
    typical = np.argsort(-gain, kind="stable")[:landmarks * 2 // 3]
    typical = typical[gain[typical] > 0]
    near, values = _kernel(letters, _landmark_table(letters[:, typical]))
    clean = near[np.argsort(-(values.max(axis=1, initial=0) * np.log1p(seen[0][near]) * (gain[near] <= 0)), kind="stable")]
    chosen = np.unique(np.concatenate((typical, clean[:landmarks - len(typical)])))
    table = _landmark_table(letters[:, chosen])

    among, own = _kernel(letters[:, chosen], table)
    gram = np.zeros((len(chosen), len(chosen)))
    gram[among] = own
    scale, vectors = np.linalg.eigh((gram + gram.T) / 2 + 0.01 * np.eye(len(chosen)))
    whiten = vectors / np.sqrt(np.maximum(scale, 0.01))
    near, values = _kernel(letters, table)
    # Words like no landmark share the last row, which is zero.
    features = np.concatenate((values @ whiten.astype(np.float32), np.zeros((1, len(chosen)), np.float32)))
    row = np.full(words, len(near))
    row[near] = np.arange(len(near))

    decision = np.where(gain > 0, gain, 0.0)
    for _ in range(4):
        order = np.lexsort((-decision[word], sentence))     # the worst word of each sentence
        worst = order[np.append(True, np.diff(sentence[order]) != 0)]
        bad = worst[toxic[text[worst]] == 1]
        bad = bad[np.lexsort((-decision[word[bad]], text[bad]))]
        bad = bad[np.append(True, np.diff(text[bad]) != 0)]     # the worst sentence of each toxic document
        good, count = np.unique(word[worst[toxic[text[worst]] == 0]], return_counts=True)
        x = np.concatenate((features[row[word[bad]]], features[row[good]])).astype(float)
        y = np.concatenate((np.ones(len(bad)), -np.ones(len(good))))
        weights, bias = _squared_hinge(x, y, np.concatenate((np.ones(len(bad)), np.minimum(count, 20.0))))
        decision = (features @ weights.astype(np.float32) + bias)[row]
    top = np.full(len(toxic), bias)
    np.maximum.at(top, text, decision[word])
    return ToxicityModel(table, whiten @ weights, bias, *_calibrate(top, toxic.astype(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts score as a text without any word like a landmark. Input columns named ``score`` or
    ``predicted`` are replaced; every row stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)        # its size depends on the number of landmarks alone

    def compute():
        def of_block(block: TextBlock) -> list:
            top = np.full(block.n, shared.value.bias)
            starts, ends, text = _pieces(block)
            if len(starts):
                _, first, word = np.unique(block.span_hash(starts, ends), return_index=True, return_inverse=True)
                decision = shared.value.decide(_letters(block.data, starts[first], ends[first]))
                np.maximum.at(top, text, decision[word])
            score = 1 / (1 + np.exp(-np.clip(shared.value.slope * top + shared.value.offset, -30, 30)))
            return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
        return of_block

    return append_columns(docs, "score double, predicted int", compute)
