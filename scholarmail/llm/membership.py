"""Finding the rows that belong to a set of keys without shuffling all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20      # of 64 bits each; bounds the table that is broadcast


def split_by_keys(df: DataFrame, keys: DataFrame, on: list[str], words: int = FILTER_WORDS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may be in ``keys`` (``on``: its columns, never null) and those that surely are not.

    A bitmap of the hashed keys decides. It has ``words`` rows at most, however many keys there are; rows that share a bit
    with a key by chance count as possible ones, so a join must follow."""
    bit = F.pmod(F.xxhash64(*on), F.lit(words * 64))
    word, mask = F.floor(bit / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap = F.broadcast(keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")))
    known = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return df.join(bitmap, known, "left_semi"), df.join(bitmap, known, "left_anti")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
