"""Exact top-k search by inner product over a bit-sliced index.

Vectors are integers per attribute. The index cuts the rows into blocks and stores, for each block and attribute, one
bitmap per bit of the attribute's high-order part: bit ``r`` of a bitmap belongs to row ``r``. For a query, the bitmaps
of all attributes are added up, weighted by the query's components, with bitmap arithmetic only: full adders turn three
bitmaps of one weight into a sum and a carry, for all rows of the block at once. The rows with the highest sums are then
selected from the most significant slice downward. The low-order bits left out of the index can shift a sum by a known
bound, so all rows within that bound of the boundary are resolved with the exact inner product.

Every vector is sent once, to the task of its block, where the index is built once. The queries are copied to all blocks and
stream past them, so a task holds one block and one batch of queries. A block passes on its best ``k`` rows of each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
LOW_BITS = 4


class BitSlicedBlock:
    """The bit-sliced index of some integer vectors."""

    def __init__(self, vectors: np.ndarray, low_bits: int = LOW_BITS):
        self.vectors, self.low_bits = vectors, low_bits
        high = vectors >> low_bits
        self.base = high.min(axis=0)
        high = high - self.base
        self.bits = [int(top).bit_length() for top in high.max(axis=0)]
        self.tops = [(1 << bits) - 1 for bits in self.bits]
        self.valid = self._pack(np.ones(len(vectors), dtype=bool))
        self.slices = [[self._pack((high[:, d] >> b) & 1) for b in range(bits)] for d, bits in enumerate(self.bits)]

    @staticmethod
    def _pack(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros(-(-len(flags) // 64) * 64, dtype=np.uint8)
        padded[:len(flags)] = flags
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of a non-negative sum, lowest first, and the constant that turns it into query x high-order parts.

        A negative component multiplies the complement of its attribute, which is never negative."""
        columns: list[list[np.ndarray]] = [[]]
        constant = int(query @ self.base)
        for q, top, slices in zip(query.tolist(), self.tops, self.slices):
            if q < 0:
                constant += q * top
                slices = [~s & self.valid for s in slices]
            weight = abs(q)
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for b, bitmap in enumerate(slices, start=shift):
                        while len(columns) <= b:
                            columns.append([])
                        columns[b].append(bitmap)
        result, at = [], 0
        while at < len(columns):
            held = columns[at]
            if at + 1 == len(columns) and len(held) > 1:
                columns.append([])
            while len(held) > 1:
                x, y = held.pop(), held.pop()
                half = x ^ y
                if held:
                    z = held.pop()
                    columns[at + 1].append((x & y) | (half & z))
                    half = half ^ z
                else:
                    columns[at + 1].append(x & y)
                held.insert(0, half)
            result.append(held[0] if held else np.zeros_like(self.valid))
            at += 1
        return result, constant

    def candidates(self, query: np.ndarray, k: int, among: np.ndarray) -> np.ndarray:
        """Rows of the bitmap ``among`` that can belong to the ``k`` highest inner products."""
        slices, _ = self.sums(query)
        sure, open_, boundary = np.zeros_like(among), among.copy(), 0
        if int(np.bitwise_count(among).sum()) <= k:
            return self._rows(among)
        for b in range(len(slices) - 1, -1, -1):        # the k-th highest sum, bit by bit
            with_bit = open_ & slices[b]
            if int(np.bitwise_count(sure).sum() + np.bitwise_count(with_bit).sum()) >= k:
                open_, boundary = with_bit, boundary | 1 << b
            else:
                sure, open_ = sure | with_bit, open_ & ~slices[b]
        # What the low-order bits can add to one row and not to another, in units of the index.
        reach = int(np.abs(query).sum()) * ((1 << self.low_bits) - 1)
        least = max(boundary - -(-reach // (1 << self.low_bits)), 0)
        above, equal = np.zeros_like(among), among.copy()
        for b in range(max(len(slices), least.bit_length()) - 1, -1, -1):      # all sums from ``least`` on
            bitmap = slices[b] if b < len(slices) else np.zeros_like(among)
            if least >> b & 1:
                equal = equal & bitmap
            else:
                above, equal = above | (equal & bitmap), equal & ~bitmap
        return self._rows(above | equal)


def _ids_and_values(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate([b["vec_id"].to_numpy() for b in batches])
    values = np.concatenate([b["values"].flatten().to_numpy() for b in batches])
    return ids, values.reshape(len(ids), -1)


def _search(k: int):
    """The best rows of each block for each query, from batches ordered by block, the rows of a block before its queries."""
    def best_rows(block: BitSlicedBlock, ids: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for query_id, query in zip(*_ids_and_values([queries])):
            near = block.candidates(query, k, block.valid & ~block._pack(ids == query_id))
            score = block.vectors[near] @ query
            best = np.lexsort((ids[near], -score))[:k]
            found.append(np.stack((np.full(len(best), query_id), ids[near][best], score[best])))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["query_id", "vec_id", "score"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = -1, [], None
        for batch in batches:
            number, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in pairwise([0, *changes.tolist(), len(number)]):
                if start == end:
                    continue
                if number[start] != current:
                    current, held, index = number[start], [], None
                if not asks[start]:
                    held.append(batch.slice(start, end - start))
                elif held or index:
                    if index is None:
                        ids, vectors = _ids_and_values(held)
                        order = np.argsort(ids, kind="stable")
                        index, ids, held = BitSlicedBlock(vectors[order]), ids[order], []
                    yield best_rows(index, ids, batch.slice(start, end - start))
    return run


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest inner products, for each query.

    Both inputs have vec_id and values (array<long>, all of one length). A query never finds rows with its own id; equal
    scores rank by vec_id. Rows with a null id, null values or a null component take no part; repeated rows are found
    once each, and a repeated query counts once.
    """
    def ready(df: DataFrame) -> DataFrame:
        whole = F.col("values").isNotNull() & ~F.exists("values", lambda v: v.isNull())
        return df.where(F.col("vec_id").isNotNull() & whole).select("vec_id", F.col("values").cast("array<long>"))

    vectors, queries = ready(vectors), ready(queries).distinct()
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "*")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.lit(True).alias("asks"), "*")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))      # a fixed number keeps small blocks apart
    found = (rows.unionByName(asked).repartition(parts, "block").sortWithinPartitions("block", "asks")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
