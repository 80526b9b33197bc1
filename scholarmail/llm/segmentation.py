"""Sampled subword segmentations without replacement, and decoding.

The pieces of a SentencePiece vocabulary span a lattice over each text. Segmentations are drawn by Gumbel top-k: every
segmentation has its log probability perturbed by Gumbel noise, and those with the highest perturbed values are a sample
without replacement. They are found by a best-first (A*) search from the top down. After a segmentation has been emitted,
the search frontier holds, for each word, all segmentations that agree with it before the word and differ there; the
perturbed maximum of such a set is drawn from its total probability, and the best set gives the next segmentation. At the
word where it branches off, it is drawn from the lattice without the segmentations already used there, so even the least
likely ones are reached.

No piece crosses from a word into the space after it, so the lattice of a text is a chain of small lattices, built once
for each distinct word of a block of texts. Piece probabilities follow Zipf's law by the piece's rank in the vocabulary.
A space is put before each text, as the vocabulary expects. Bytes that no piece covers use byte pieces, so decoding
returns every text exactly. All draws are seeded by the row key.
"""

from __future__ import annotations

import math
import os
import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarmail.llm.textbytes import TextBlock, blocks, mix, uniform

_U = np.uint64
BYTE_LOG_PROB = -25.0
LEAST_MASS = 1e-18      # of the alternatives of a word, where rounding leaves none
DECODED_ROWS = 256      # decoded at a time
BLOCK_BYTES = 1 << 18   # of text whose lattices are held at a time

SAMPLES = "array<struct<sample:int,log_prob:double,inclusion:double,pieces:array<int>,decodes:boolean>>"


@dataclass(frozen=True)
class Vocabulary:
    pieces: list[bytes]         # by id; b"" for control pieces
    byte_ids: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces, byte_ids = [], np.zeros(256, dtype=np.int64)
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(name[3:5], 16)] = i
            pieces.append(bytes([int(name[3:5], 16)]))
        else:
            pieces.append(b"" if model.is_control(i) or model.is_unknown(i) else name.replace("▁", " ").encode())
    return Vocabulary(pieces, byte_ids)


class Decoder:
    """The bytes of all pieces, end to end."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        self.size = np.array([len(p) for p in vocabulary.pieces], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size

    def decode(self, pieces: np.ndarray, cuts: np.ndarray) -> TextBlock:
        """The texts of the pieces between each two ``cuts``, each with the space put before it."""
        size = self.size[pieces]
        at = np.append(0, np.cumsum(size))
        block = TextBlock(pa.array([], pa.string()))
        block.n, block.bounds = len(cuts) - 1, at[cuts]
        block.data = self.data[np.arange(at[-1]) + np.repeat(self.start[pieces] - at[:-1], size)]
        return block


class _Index:
    """Vocabulary pieces by hash: the top bits of a hash lead to a slot with the number of a piece. Pieces whose slot is
    taken are in a second table under other bits. ``kinds`` marks by its lowest bits which hashes may be a piece (1) and
    which may be the beginning of a longer one (2)."""

    SLOT_BITS = 20

    def __init__(self, vocabulary: Vocabulary):
        bytes_only = set(vocabulary.byte_ids.tolist())
        ids = np.array([i for i, p in enumerate(vocabulary.pieces) if p and i not in bytes_only], dtype=np.int64)
        block = TextBlock(pa.array([vocabulary.pieces[i].decode() for i in ids], pa.string()))
        h = block.span_hash(block.bounds[:-1], block.bounds[1:])
        self.hashes, self.ids = h, ids
        weight = 1.0 / (np.arange(len(ids)) + 10.0)
        self.log_prob = np.log(weight / weight.sum())
        self.slots, left = [], np.arange(len(ids))
        while len(left):
            slots = np.zeros(1 << self.SLOT_BITS, dtype=np.int32)
            at = self._slot(h[left], len(self.slots))
            slots[at] = left
            self.slots.append(slots)
            left = left[slots[at] != left]
        size = np.diff(block.bounds)
        self.longest = int(size.max())
        self.kinds = np.zeros(1 << self.SLOT_BITS, dtype=np.uint8)
        self.kinds[self._kind(h)] = 1
        for k in range(1, self.longest):
            begins = block.bounds[:-1][size > k]
            self.kinds[self._kind(block.span_hash(begins, begins + k))] |= 2
        self.byte_ids = vocabulary.byte_ids
        self.decoder = Decoder(vocabulary)

    def _slot(self, h: np.ndarray, table: int) -> np.ndarray:
        return ((h >> _U(44 - 11 * (table % 4))) & _U((1 << self.SLOT_BITS) - 1)).astype(np.int64)

    def _kind(self, h: np.ndarray) -> np.ndarray:
        return (h & _U((1 << self.SLOT_BITS) - 1)).astype(np.int64)

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``h`` that are pieces, and the pieces' numbers in this index."""
        number = self.slots[0][self._slot(h, 0)]
        left = np.flatnonzero(self.hashes[number] != h)
        for table, slots in enumerate(self.slots[1:], start=1):
            number[left] = slots[self._slot(h[left], table)]
            left = left[self.hashes[number[left]] != h[left]]
        found = np.ones(len(h), dtype=bool)
        found[left] = False
        return np.flatnonzero(found), number[found]


class _Lattices:
    """The lattices of all distinct words of a block: the incoming edges of each node and their running probability."""

    def __init__(self, words: TextBlock, index: _Index):
        size = np.diff(words.bounds)
        n = len(words.data)
        place = np.arange(n) - np.repeat(words.bounds[:-1], size)
        left = np.repeat(size, size) - place
        # The node before byte p of word w is p + w, so each word has one more node than bytes.
        node = np.arange(n) + np.repeat(np.arange(words.n), size)
        start, length, piece, logp = [], [], [], []
        at = np.arange(n)       # the places where a piece of this length may start
        for k in range(1, index.longest + 1):
            at = at[left[at] >= k]
            if not len(at):
                break
            h = words.span_hash(at, at + k)
            kind = index.kinds[index._kind(h)]
            likely = np.flatnonzero(kind & 1)
            hit, number = index.find(h[likely])
            hit = likely[hit]
            if k == 1:      # byte pieces stand in where no piece has just this byte
                rest = np.ones(n, dtype=bool)
                rest[at[hit]] = False
                rest = np.flatnonzero(rest)
                start.append(rest)
                length.append(np.ones(len(rest), np.int64))
                piece.append(index.byte_ids[words.data[rest]])
                logp.append(np.full(len(rest), BYTE_LOG_PROB))
            start.append(at[hit])
            length.append(np.full(len(hit), k))
            piece.append(index.ids[number])
            logp.append(index.log_prob[number])
            at = at[kind >= 2]
        # By node, and longer (mostly likelier) pieces first.
        start, length, piece, logp = (np.concatenate(x[::-1]) for x in (start, length, piece, logp))
        head = node[start] + length
        order = np.argsort(head, kind="stable")
        head, start, length, piece, logp = head[order], start[order], length[order], piece[order], logp[order]
        tail, depth = head - length, place[start] + length
        deepest = size.max(initial=0)
        order = np.argsort(depth.astype(np.uint16) if deepest < 1 << 16 else depth, kind="stable")
        total = np.full(n + words.n, -np.inf)
        self.first = words.bounds[:-1] + np.arange(words.n)
        self.last = self.first + size
        total[self.first] = 0.0
        cuts = np.searchsorted(depth[order], np.arange(1, deepest + 2))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            step = order[lo:hi]
            new = np.flatnonzero(np.append(True, head[step][1:] != head[step][:-1]))
            ways = total[tail[step]] + logp[step]
            likeliest = np.maximum.reduceat(ways, new)
            ways = np.exp(ways - np.repeat(likeliest, np.diff(new, append=len(step))))
            total[head[step[new]]] = likeliest + np.log(np.add.reduceat(ways, new))
        self.log_prob = total[tail] + logp - total[head]
        self.tail, self.piece = tail, piece
        self.opening = np.append(0, np.cumsum(np.bincount(head, minlength=n + words.n)))
        running = np.concatenate(([0.0], np.cumsum(np.exp(self.log_prob))))
        self.reach = running[1:] - running[self.opening[head]]
        self.reach[self.opening[head + 1] - 1] = 2.0        # the last edge of a node takes what rounding leaves
        self._listed: dict[int, list[tuple[int, int, float]]] = {}
        # Single bytes always lead through a word, so it has alternatives if it has more edges than bytes.
        self.forks = self.opening[self.last + 1] - self.opening[self.first] > size

    def walk(self, word: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Draw a segmentation for each occurrence of a word. Returns its log probability, and for all pieces together:
        occurrence, number from the end, piece."""
        logp = np.zeros(len(word))
        live, node = np.arange(len(word)), self.last[word]
        goal, at, steps, pieces = self.first[word], [], [], []
        step = 0
        while len(live):
            u, edge = uniform(mix(seed[live] + _U(step))), self.opening[node]
            behind = np.flatnonzero(self.reach[edge] <= u)
            while len(behind):
                edge[behind] += 1
                behind = behind[self.reach[edge[behind]] <= u[behind]]
            at.append(live)
            steps.append(np.full(len(live), step))
            pieces.append(self.piece[edge])
            logp[live] += self.log_prob[edge]
            node = self.tail[edge]
            on = node > goal[live]
            live, node = live[on], node[on]
            step += 1
        none = np.zeros(0, np.int64)
        return logp, *(np.concatenate([none, *x]) for x in (at, steps, pieces))

    def _edges(self, node: int) -> list[tuple[int, int, float]]:
        """Piece, node before it and log probability of each way into a node."""
        if node not in self._listed:
            own = slice(self.opening[node], self.opening[node + 1])
            self._listed[node] = list(zip(self.piece[own].tolist(), self.tail[own].tolist(), self.log_prob[own].tolist()))
        return self._listed[node]

    def unused(self, word: int, used: list[list[int]]) -> tuple[list[dict[int, int]], list[float]]:
        """The tree of the ``used`` segmentations of a word, read from its end (for each place: piece to next place), and the
        probability of all other segmentations that go on from each place."""
        first, tree, nodes = int(self.first[word]), [{}], [int(self.last[word])]
        for path in used:
            place = 0
            for piece in path:
                if piece not in tree[place]:
                    tree[place][piece] = len(tree)
                    tree.append({})
                    nodes.append(next(tail for p, tail, _ in self._edges(nodes[place]) if p == piece))
                place = tree[place][piece]
        rest = [0.0] * len(tree)
        for place in range(len(tree) - 1, -1, -1):      # places further on have higher numbers
            if nodes[place] > first:
                rest[place] = sum(math.exp(logp) * (rest[tree[place][p]] if p in tree[place] else 1.0)
                                  for p, _, logp in self._edges(nodes[place]))
        return tree, rest

    def draw_unused(self, word: int, used: list[list[int]], seed: int) -> tuple[list[int], float]:
        """Draw one of the segmentations of a word that are not ``used``: its pieces from the end and log probability."""
        tree, rest = self.unused(word, used)
        rng, pieces, total = random.Random(seed), [], 0.0
        node, place = int(self.last[word]), 0
        while node > self.first[word]:
            edges = [(p, tail, logp, math.exp(logp) * (rest[tree[place][p]] if place is not None and p in tree[place] else 1.0))
                     for p, tail, logp in self._edges(node)]
            piece, node, logp, _ = rng.choices(edges, [e[3] for e in edges])[0]
            place = None if place is None else tree[place].get(piece)
            pieces.append(piece)
            total += logp
        return pieces, total


def _truncated_gumbel(log_mass: np.ndarray, ceiling: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The maximum of Gumbel noise over sets of the given mass, known to lie below ``ceiling``."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.logaddexp(-ceiling, np.log(-np.log(uniform(seed))) - log_mass)


Sample = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]      # as ``walk`` returns them


def _paths(sample: Sample, at: np.ndarray) -> dict[int, list[int]]:
    """The pieces, from the end, that a sample has for the words at the given places."""
    _, where, step, piece = sample
    own = np.flatnonzero(np.isin(where, at))
    own = own[np.lexsort((step[own], where[own]))]
    cut = np.flatnonzero(np.append(True, where[own][1:] != where[own][:-1])[:len(own)])
    return {int(where[rows[0]]): piece[rows].tolist() for rows in np.split(own, cut[1:]) if len(rows)}


def _sample_block(texts: TextBlock, keys: np.ndarray, k: int, index: _Index) -> pa.Array:
    size = np.diff(texts.bounds)
    data = np.full(len(texts.data) + texts.n, 32, dtype=np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(np.arange(texts.n), size) + 1] = texts.data
    texts.data, texts.bounds = data, texts.bounds + np.arange(texts.n + 1)
    opens = (data == 32) & np.append(True, data[:-1] != 32)[:len(data)]
    opens[texts.bounds[:-1]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    firsts = texts.first_of(starts)
    _, first, word = np.unique(texts.span_hash(starts, ends), return_index=True, return_inverse=True)
    length = ends[first] - starts[first]
    bounds = np.append(0, np.cumsum(length))
    words = TextBlock(pa.array([], pa.string()))
    words.n, words.bounds = len(first), bounds
    words.data = data[np.repeat(starts[first] - bounds[:-1], length) + np.arange(bounds[-1])]
    lattices = _Lattices(words, index)

    n, total = texts.n, len(word)
    doc = np.repeat(np.arange(n), np.diff(firsts))
    place = np.arange(total)
    base = mix(mix(keys.astype(np.uint64) + _U(0x2545F4914F6CDD1D))[doc] + (place - firsts[doc]).astype(np.uint64) + _U(1))
    head = mix(keys.astype(np.uint64) + _U(0x5851F42D4C957F2D))

    samples = [lattices.walk(word, base)]
    value = [-np.log(-np.log(uniform(head)))]           # perturbed log probability of each emitted segmentation
    emitted = [np.ones(n, dtype=bool)]
    frontier, parents = [], [(np.full(n, -1), np.full(n, -1))]

    def open_sets(j: int, since: np.ndarray) -> None:
        """Put the sets that branch off sample ``j`` from word ``since`` of each text on into the frontier."""
        logp = samples[j][0]
        before = np.cumsum(logp) - logp
        before = before - before[firsts[:-1]][doc]
        open_ = lattices.forks[word] & (place >= since[doc]) & emitted[j][doc]
        mass = np.where(open_, before + np.log(np.maximum(-np.expm1(logp), LEAST_MASS)), -np.inf)
        frontier.append(_truncated_gumbel(mass, value[j][doc], mix(base + _U(1000 + j))))

    open_sets(0, firsts[:-1])
    for j in range(1, k + 1):
        best = np.stack([np.maximum.reduceat(f, firsts[:-1]) for f in frontier])
        parent, top = best.argmax(axis=0), best.max(axis=0)
        if j == k:
            break
        held = np.stack(frontier)[parent[doc], place]
        hit = np.flatnonzero((held == top[doc]) & np.isfinite(held))
        branch = firsts[1:].copy()
        branch[doc[hit][::-1]] = hit[::-1]
        alive = branch < firsts[1:]
        # The word where the new segmentation branches off must differ from all segmentations already tried there.
        at, paths = branch[alive], [_paths(s, branch[alive]) for s in samples]
        seeds, turned, rest = mix(base[at] + _U(j << 32)), [], []
        for a, m, seed in zip(at.tolist(), parent[alive].tolist(), seeds.tolist()):
            used = [paths[m][a]] + [paths[i][a] for i in range(1, j) if parents[i][0][doc[a]] == m and parents[i][1][doc[a]] == a]
            turned.append(lattices.draw_unused(int(word[a]), used, seed))
            rest.append(lattices.unused(int(word[a]), [*used, turned[-1][0]])[1][0])
        fresh = np.flatnonzero((place > branch[doc]) & alive[doc])
        new = lattices.walk(word[fresh], mix(base[fresh] + _U(j << 32)))
        logp = np.stack([s[0] for s in samples])[parent[doc], place]
        logp[fresh], logp[at] = new[0], [t[1] for t in turned]
        kept = [[s[i][(parent[doc[s[1]]] == m) & (s[1] < branch[doc[s[1]]])] for i in (1, 2, 3)] for m, s in enumerate(samples)]
        length = np.array([len(t[0]) for t in turned], dtype=np.int64)
        here = (np.repeat(at, length), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length),
                np.array([p for t in turned for p in t[0]], dtype=np.int64))
        samples.append((logp, *(np.concatenate([*(part[i] for part in kept), here[i], (fresh[new[1]], new[2], new[3])[i]])
                                for i in range(3))))
        value.append(np.where(alive, top, -np.inf))
        emitted.append(alive)
        parents.append((np.where(alive, parent, -1), branch))
        # What is left of the set the sample came from.
        before = np.cumsum(logp) - logp
        with np.errstate(divide="ignore"):
            mass = before[at] - before[firsts[:-1]][doc[at]] + np.log(np.array(rest, dtype=float))
        left = _truncated_gumbel(mass, top[doc[at]], mix(seeds + _U(7)))
        for m in range(len(frontier)):
            own = parent[alive] == m
            frontier[m][at[own]] = left[own]
        open_sets(j, np.minimum(branch + 1, firsts[1:]))
    return _as_lists(samples, emitted, top, firsts, texts, index.decoder)


def _as_lists(samples: list[Sample], emitted: list[np.ndarray], top: np.ndarray, firsts: np.ndarray, texts: TextBlock,
              decoder: Decoder) -> pa.Array:
    """For each text, the list of its samples as structs."""
    pieces, log_prob, inclusion, decodes = [], [], [], []
    original = texts.span_hash(texts.bounds[:-1], texts.bounds[1:])
    for logp, at, step, piece in samples:
        order = np.lexsort((-step, at))
        piece, cuts = piece[order], np.searchsorted(at[order], firsts)
        pieces.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(piece.astype(np.int32))))
        back = decoder.decode(piece, cuts)
        decodes.append(back.span_hash(back.bounds[:-1], back.bounds[1:]) == original)
        whole = np.add.reduceat(logp, firsts[:-1])
        log_prob.append(whole)
        with np.errstate(over="ignore"):
            inclusion.append(-np.expm1(-np.exp(whole - top)))
    doc, sample = np.nonzero(np.stack(emitted, axis=1))
    rows = pa.StructArray.from_arrays(
        [pa.array((sample + 1).astype(np.int32)), pa.array(np.stack(log_prob)[sample, doc]),
         pa.array(np.stack(inclusion)[sample, doc]), pa.concat_arrays(pieces).take(pa.array(sample * len(top) + doc)),
         pa.array(np.stack(decodes)[sample, doc])],
        names=["sample", "log_prob", "inclusion", "pieces", "decodes"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(top) + 1)).astype(np.int32)), rows)


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``samples``: up to ``k`` distinct segmentations of each text, in the order they were drawn.

    ``inclusion`` is the probability that a segmentation is among the sample given the threshold that ended it, and
    ``decodes`` tells whether its pieces, decoded, are the text again. A null
    text counts as an empty one, whose only segmentation is that of the leading space. Rows with equal keys and texts
    get equal samples; a null key counts as 0. A column named ``samples`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)       # the vocabulary's size is fixed
    kept = [f for f in docs.schema.fields if f.name.lower() != "samples"]
    out_type = T._parse_datatype_string(SAMPLES)
    seed = "_key"
    while seed in docs.columns:
        seed += "_"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(shared.value)
        for part, block in blocks(batches, "text", BLOCK_BYTES):
            keys = part.column(seed).to_numpy()
            columns = [part.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, _sample_block(block, keys, k, index)],
                                             names=[f.name for f in kept] + ["samples"])

    return docs.withColumn(seed, F.xxhash64(key)).mapInArrow(run, T.StructType([*kept, T.StructField("samples", out_type)]))


def decode_pieces(df: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces") -> DataFrame:
    """``df`` with ``text``: the text whose segmentation ``pieces`` is (null for null); an existing one is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in df.schema.fields if f.name.lower() != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                held = part.column(part.schema.get_field_index(pieces))
                sizes = held.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                back = decoder.decode(held.flatten().to_numpy(), np.append(0, np.cumsum(sizes)))
                texts = [back.data[s + 1:e].tobytes().decode() if valid else None
                         for s, e, valid in zip(back.bounds[:-1], back.bounds[1:], held.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(f.name)) for f in kept),
                                                  pa.array(texts, pa.string())], names=[f.name for f in kept] + ["text"])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())]))
