"""Whole texts as numpy byte arrays inside Arrow tasks.

An Arrow batch is cut into blocks of at most ``BLOCK_BYTES`` of text (one longer text is a block of its own), so the
memory of a task is bounded by the longest single text. Words, lines and windows are then found and hashed for all
texts of a block at once. White space is the six ASCII characters space, tab, newline, vertical tab, form feed and
carriage return. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INV = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def uniform(h: np.ndarray) -> np.ndarray:
    """64-bit hashes as doubles in (0, 1)."""
    return ((h >> _U(11)).astype(np.float64) + 0.5) * (1.0 / (1 << 53))


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_table(b" \t\n\x0b\x0c\r")
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_arrays(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INV)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


class TextBlock:
    """The texts of some rows laid end to end: ``data`` holds their UTF-8 bytes, text ``i`` lies at
    ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        if texts.null_count:
            texts = texts.fill_null("")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        if len(texts) == 0 or offsets is None:
            off = np.zeros(len(texts) + 1, dtype=np.int64)
        else:
            off = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        self.data = raw[off[0]:off[-1]]
        self.bounds = off - off[0]
        self.n = len(texts)
        self._sums: np.ndarray | None = None

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of True bytes, cut where a text ends."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        before[self.bounds[self.bounds < len(inside)]] = False
        after[self.bounds[self.bounds > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~IS_SPACE[self.data])

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes have equal hashes in every block."""
        up, down = _power_arrays(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.concatenate((np.zeros(1, np.uint64),
                                         np.cumsum(_BYTE_CODE[self.data] * up[:len(self.data)], dtype=np.uint64)))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def first_of(self, starts: np.ndarray) -> np.ndarray:
        """Index of the first span of each text, and the number of spans at the end."""
        return np.searchsorted(starts, self.bounds)


def owner(firsts: np.ndarray) -> np.ndarray:
    """The text each span belongs to, from the spans' ``first_of``."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the spans' values for each text."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[firsts[1:]] - total[firsts[:-1]]


def windows(h: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``k`` consecutive spans of one text start, and a hash of each such window."""
    n = len(h) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    last = np.repeat(firsts[1:], np.diff(firsts))[:n]
    acc = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        acc *= _U(0xD1342543DE82EF95)
        acc += h[j:n + j]
    at = np.flatnonzero(np.arange(n) + k <= last)
    return at, mix(acc[at])


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """The batches cut into blocks of at most ``size`` bytes of text (or one longer text)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        whole = TextBlock(column)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(whole.bounds, whole.bounds[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            part = batch.slice(start, end - start)
            yield part, TextBlock(column.slice(start, end - start))
            start = end


def append_columns(df: DataFrame, ddl: str, compute: Callable[[], Callable[[TextBlock], list]],
                   text: str = "text") -> DataFrame:
    """``df`` with columns computed from whole texts; they replace columns of the same name.

    ``compute()`` runs once per task and returns the function that turns a block into one array per column of ``ddl``.
    """
    added = T._parse_datatype_string(ddl)
    names = {f.name.lower() for f in added.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    keep_names = [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_block = compute()
        for part, block in blocks(batches, text):
            arrays = [part.column(part.schema.get_field_index(name)) for name in keep_names]
            arrays += [a if isinstance(a, pa.Array) else pa.array(a) for a in of_block(block)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep_names + [f.name for f in added.fields])

    return df.mapInArrow(run, T.StructType(kept + added.fields))
