"""Language identification by rank order: a document's most frequent n-grams against a profile of each language.

N-grams are 1 to 3 bytes of lower-cased text in which everything but letters counts as one space, hashed to
``SLOTS`` ids. A profile lists the ``depth`` most frequent n-grams of all training documents of a language. The distance
of a document sums, over its own most frequent n-grams, how far each is out of place in the profile; n-grams missing
there cost ``depth``. The nearest profile wins, ties go to the language first in order.

Profiles are counted by Spark over every training document; their size is fixed by the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.llm.textbytes import TextBlock, append_columns, blocks, mix

SLOTS = 1 << 13
ROWS = 256      # documents whose counts are held as one dense table

_LOWER = np.full(256, 32, dtype=np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalpha():
        _LOWER[_b] = _b if _b >= 128 else ord(chr(_b).lower())


def _counts(block: TextBlock) -> Iterator[np.ndarray]:
    """Tables of n-gram counts, one row per document and one column per slot, ``ROWS`` documents at a time."""
    for start in range(0, block.n, ROWS):
        stop = min(start + ROWS, block.n)
        lo, hi = block.bounds[start], block.bounds[stop]
        size = np.diff(block.bounds[start:stop + 1])
        text = np.full(hi - lo + 2 * (stop - start) + 1, 32, dtype=np.uint64)      # a space on each side
        row = np.repeat(np.arange(stop - start), size)
        text[np.arange(hi - lo) + 2 * row + 1] = _LOWER[block.data[lo:hi]]
        owner = np.repeat(np.arange(stop - start), size + 2)
        one, two, three = text[:-1], text[1:], np.append(text[2:], np.uint64(32))
        solid = [one != 32, (one != 32) | (two != 32), (two != 32)]
        grams = [one, (one << np.uint64(8)) | two | np.uint64(1 << 32),
                 (one << np.uint64(16)) | (two << np.uint64(8)) | three | np.uint64(1 << 33)]
        table = np.zeros((stop - start) * SLOTS, dtype=np.int64)
        for gram, ok in zip(grams, solid):
            slot = (mix(gram[ok]) >> np.uint64(51)).astype(np.int64)
            table += np.bincount(owner[ok] * SLOTS + slot, minlength=len(table))
        yield table.reshape(stop - start, SLOTS)


def language_profiles(docs: DataFrame, depth: int = 300) -> dict[str, np.ndarray]:
    """The rank of every slot in the profile of each non-null ``lang`` (``depth`` if it is not listed)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part, block in blocks(batches, "text"):
            langs = np.array(part.column(part.schema.get_field_index("lang")).to_pylist(), dtype=object)
            start = 0
            for table in _counts(block):
                own = langs[start:start + len(table)]
                start += len(table)
                for lang in set(own):
                    total[lang] = total.get(lang, 0) + table[own == lang].sum(axis=0)
        for lang, counts in total.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots),
                                              pa.array(counts[slots])], names=["lang", "slot", "n"])

    top = (docs.where("lang is not null and text is not null").select("lang", "text")
           .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot")) - 1)
           .where(F.col("rank") < depth))
    profiles: dict[str, np.ndarray] = {}
    for row in sorted(top.select("lang", "slot", "rank").collect()):
        profiles.setdefault(row.lang, np.full(SLOTS, depth, dtype=np.float32))[row.slot] = row.rank
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], depth: int = 300) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1 for a document whose n-grams rank as in the profile).

    Texts that are null or hold no letter get ``und`` and 0, as do all texts if there is no profile. Input columns
    of these names are replaced; every row stays.
    """
    names = np.array([*profiles, "und"], dtype=object)
    shared = docs.sparkSession.sparkContext.broadcast(np.array([*profiles.values()]).reshape(-1, SLOTS))

    def compute():
        ranks = shared.value

        def of_block(block: TextBlock) -> list:
            best = np.full(block.n, len(names) - 1)
            score = np.zeros(block.n)
            start = 0
            for table in _counts(block) if len(ranks) else ():
                # Counts made distinct by slot, so that equal counts rank in slot order.
                keyed = table * SLOTS + np.arange(SLOTS - 1, -1, -1)
                top = -np.partition(-keyed, depth - 1, axis=1)[:, :depth]
                top = -np.sort(-top, axis=1)
                slot, seen = SLOTS - 1 - top % SLOTS, top >= SLOTS
                place = np.arange(depth, dtype=np.float32)
                far = np.stack([np.where(seen, np.where(r[slot] < depth, np.abs(r[slot] - place), depth), 0).sum(axis=1)
                                for r in ranks], axis=1)
                here = slice(start, start + len(table))
                best[here] = far.argmin(axis=1)
                score[here] = 1 - far.min(axis=1) / (depth * np.maximum(seen.sum(axis=1), 1))
                start += len(table)
            ascii_letter = np.concatenate(([0], np.cumsum((_LOWER[block.data] > 32) & (block.data < 128))))
            for i in np.flatnonzero(ascii_letter[block.bounds[1:]] == ascii_letter[block.bounds[:-1]]):
                text = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                if not any(map(str.isalpha, text)):
                    best[i], score[i] = len(names) - 1, 0.0
            return [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0.0, 1.0))]
        return of_block

    return append_columns(docs, "lang_pred string, score double", compute)
