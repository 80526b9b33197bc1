"""Near-duplicate documents by SimHash fingerprints, found through deletion variants.

A fingerprint has 64 bits. It is cut into ``SEGMENTS`` segments, fewer than the ``REACH`` bits in which two linked
fingerprints may differ, so that one segment of every linked pair differs in one bit at most. Each segment is indexed once
for each of its bits, with that bit left out: such a pair has equal variants at some bit. Variants meet in a shuffle on
equality, and every pair under one variant is verified on its whole fingerprints.

Only links that connect something leave a task, so a dense group costs as many rows as it has fingerprints, not their
square. Equal fingerprints are one entry of the index. A variant with more than ``BLOCK_ROWS`` fingerprints is compared in
blocks that meet two at a time in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmail.llm.components import connected_components
from scholarmail.llm.storage import written
from scholarmail.llm.textbytes import TextBlock, append_columns

SHINGLE = 4
HASH_SEED = 42
REACH = 4
SEGMENTS = ((0, 22), (22, 43), (43, 64))        # first and past-the-last bit
BLOCK_ROWS = 8192
FEW = 48            # groups up to this size are compared all at once
SLOTS = 1 << 16     # at most so many rows are broadcast to find the members of large groups
CHUNK = 1 << 16     # shingles whose bits are counted at a time


def simhash(text: bytes) -> int:
    """The fingerprint of a text: a bit is set if it is set in over half the hashes of its word shingles.

    A-Z count as a-z. A text of fewer words than a shingle is a single shingle, one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    ends = ends[SHINGLE - 1:] if len(words) >= SHINGLE else ends[-1:]
    starts, ends = starts[:len(ends)].tolist(), ends.tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``simhash`` (long, the fingerprint's bits)."""
    def compute():
        def of_block(block: TextBlock) -> list:
            found = [simhash(block.data[s:e].tobytes()) for s, e in zip(block.bounds[:-1], block.bounds[1:])]
            return [pa.array(np.array(found, dtype=np.uint64).view(np.int64))]
        return of_block

    return append_columns(docs, "simhash long", compute).drop("text")


def _variants(simhash: str) -> Column:
    """For each bit: the segment around it without that bit, marked with the bit's number."""
    found = []
    for first, last in SEGMENTS:
        for bit in range(first, last):
            rest = (1 << last) - (1 << first) - (1 << bit)
            rest = rest - (1 << 64) if rest >= 1 << 63 else rest
            segment = F.shiftrightunsigned(F.col(simhash).bitwiseAND(F.lit(rest).cast("long")), first)
            found.append(segment.bitwiseOR(F.lit(bit << 32).cast("long")))
    return F.array(*found)


def _close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x ^ y) <= REACH


def _forest(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group that close pairs connect, one fewer than each part has members."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _close(prints[left], prints[at])
            if near.any():
                new, left = left[near], left[~near]
                a.append(np.full(len(new), at))
                b.append(new)
                reached.extend(new.tolist())
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links_within(variant: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (pairs of fingerprints) among groups of equal, sorted variants."""
    starts = np.flatnonzero(np.append(True, variant[1:] != variant[:-1])[:len(variant)])
    size = np.diff(np.append(starts, len(variant)))
    row_size = np.repeat(size, size)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    few = np.flatnonzero((row_size > 1) & (row_size <= FEW))
    kept, name = prints[few], variant[few]
    for step in range(1, int(row_size[few].max(initial=1))):
        hit = np.flatnonzero((name[step:] == name[:-step]) & _close(kept[step:], kept[:-step]))
        a.append(kept[:-step][hit])
        b.append(kept[step:][hit])
    for at in np.flatnonzero(size > FEW):
        own = prints[starts[at]:starts[at] + size[at]]
        x, y = _forest(own)
        a.append(own[x])
        b.append(own[y])
    return np.concatenate(a), np.concatenate(b)


def _pairs(a: np.ndarray, b: np.ndarray, large: list[int]) -> pa.RecordBatch:
    pairs = np.unique(np.stack((a, b), axis=1), axis=0).view(np.int64).reshape(-1, 2)
    empty = np.zeros(len(large), dtype=np.int64)
    marks = pa.array([None] * len(pairs) + large, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate((pairs[:, 0], empty))),
                                       pa.array(np.concatenate((pairs[:, 1], empty))), marks], names=["a", "b", "large"])


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows that come ordered by variant. A group that outgrows a block is only named, in ``large``."""
    name, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    large: list[int] = []
    for batch in batches:
        variant, prints = batch.column("variant").to_numpy(), batch.column("simhash").to_numpy().view(np.uint64)
        if large:
            fresh = variant != large[-1]
            variant, prints = variant[fresh], prints[fresh]
        name, held = np.concatenate((name, variant)), np.concatenate((held, prints))
        if not len(name):
            continue
        cut = int(np.searchsorted(name, name[-1]))      # the last group may go on in the next batch
        if len(name) - cut > BLOCK_ROWS:
            large.append(int(name[-1]))
            name, held = name[:cut], held[:cut]
        yield _pairs(*_links_within(name[:cut], held[:cut]), [])
        name, held = name[cut:], held[cut:]
    yield _pairs(*_links_within(name, held), large)


def _links(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect every two fingerprints of ``prints`` that are connected by close pairs."""
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = prints.select("simhash", F.explode(_variants("simhash")).alias("variant"))
    met = written(filed.repartition(parts, "variant").sortWithinPartitions("variant")
                  .mapInArrow(_meet, "a long, b long, large long"), "simhash_links")
    # Blocks of the large groups, by hash; each two of them meet in one task. A bounded list of slots that hold such a group
    # goes first, so that the rest of the index is not shuffled again.
    named = met.where("large is not null").select(F.col("large").alias("variant"))
    slot = F.pmod(F.hash("variant"), F.lit(SLOTS))
    large = (filed.withColumn("slot", slot).join(F.broadcast(named.select(slot.alias("slot")).distinct()), "slot", "left_semi")
             .join(named, "variant", "left_semi").drop("slot"))
    blocks = large.groupBy("variant").agg((F.ceil(F.count("*") / BLOCK_ROWS) + 1).cast("int").alias("blocks"))
    own = large.join(blocks, "variant").withColumn("own", F.pmod(F.hash("simhash"), F.col("blocks")))
    other = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own <> other")

    def compare(group: pa.Table) -> pa.Table:
        held = group["simhash"].to_numpy().view(np.uint64)
        x, y = _forest(held)
        return pa.table({"a": held[x].view(np.int64), "b": held[y].view(np.int64)})

    rest = (other.select("variant", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "simhash")
            .groupBy("variant", "i", "j").applyInArrow(compare, "a long, b long"))
    return met.where("large is null").select("a", "b").unionByName(rest)


def simhash_components(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, simhash and component_id: the smallest doc_id among all documents that a chain
    of fingerprints with at most ``REACH`` differing bits connects.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null doc_id stay and connect
    others, but give a component no name; one that has no other rows has a null component_id. Repeated rows stay.
    """
    signed = written(fingerprints(docs.select("doc_id", "text")), "simhash")
    prints = written(signed.groupBy("simhash").agg(F.min("doc_id").alias("least")), "fingerprints")
    parts = connected_components(_links(prints.select("simhash")))
    rooted = (prints.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left")
              .withColumn("component", F.coalesce("component", "simhash")))
    named = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    return signed.join(rooted.join(named, "component").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id")
