"""Phrases whose words keep company, mined from counts of the longest word windows alone.

Every word opens one window with the words that lead on from it, shorter where its piece of text ends. Only these
windows are counted. Each contiguous phrase starts at exactly one word, so the count of any shorter phrase is the sum over
the windows that begin with it: a ``ROLLUP`` over the window's columns gives the counts of all lengths at once, and no
n-gram is ever exploded for a length of its own.

Almost all windows of a corpus are rare. They travel packed, as lines of text under a bucket that their first two words
decide. A bucket thus sees all windows of a phrase and cuts back those that cannot be frequent phrases to the part that may
be one, so that few distinct windows reach the ``ROLLUP`` and no count changes.

Phrases are then cut in two at each place and compared with how often both parts occur. Those parts occur at least as
often as the phrase, so all joins run on frequent phrases only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.llm.storage import written
from scholarmail.llm.textbytes import TextBlock, blocks, byte_table, mix, owner

SCALE = 1_000_000
BUCKET_BITS = 10
SPREAD = 16             # buckets for the windows of one first word
BLOCK_BYTES = 1 << 20

_PIECE_END = byte_table(b".,;:!?\n\x0b\x0c\r")
_BETWEEN = _PIECE_END | byte_table(b" \t")
_U = np.uint64


def _spliced(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, closing: int) -> tuple[np.ndarray, np.ndarray]:
    """The given spans laid end to end with a closing byte each, and where each one starts there (and the total)."""
    at = np.append(0, np.cumsum(sizes + 1))
    out = np.full(at[-1], closing, dtype=np.uint8)
    place = np.arange(at[-1]) - np.repeat(at[:-1], sizes + 1)
    inside = place < np.repeat(sizes, sizes + 1)
    out[inside] = data[(place + np.repeat(starts, sizes + 1))[inside]]
    return out, at


def _pack_windows(longest: int):
    """Rows (bucket, lang, windows): the windows that start in a block of text, one per line with single spaces."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches, "text", BLOCK_BYTES):
            block.data = block.data + np.where((block.data >= 65) & (block.data <= 90), 32, 0).astype(np.uint8)
            starts, ends = block.runs(~_BETWEEN[block.data])
            if not len(starts):
                continue
            text = owner(block.first_of(starts))
            piece = np.append(0, np.cumsum(_PIECE_END[block.data]))[starts] + text
            n = len(starts)
            last = np.searchsorted(piece, piece, side="right") - 1      # of the piece
            last = np.minimum(last, np.arange(n) + longest - 1)
            names, lang = np.unique(np.array(part.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
            lang = lang[text]

            h = block.span_hash(starts, ends)
            after = np.where(last > np.arange(n), np.append(h[1:], _U(0)), _U(0))
            bucket = (mix(mix(h) + mix(after) % _U(SPREAD)) >> _U(64 - BUCKET_BITS)).astype(np.int64)
            order = np.lexsort((mix(h) + after, bucket, lang))        # equal pairs side by side compress well
            joined, at = _spliced(block.data, starts, ends - starts, ord(" "))
            size = at[last + 1] - 1 - at[:-1]
            lines, cut = _spliced(joined, at[:-1][order], size[order], ord("\n"))
            key = lang[order] * (1 << BUCKET_BITS) + bucket[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            rows = pa.Array.from_buffers(pa.large_string(), len(first),
                                         [None, pa.py_buffer(np.append(cut[first], cut[-1])), pa.py_buffer(lines)])
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][first].astype(np.int32)),
                                              pa.array(names[lang[order][first]], pa.string()), rows.cast(pa.string())],
                                             names=["bucket", "lang", "windows"])
    return run


def window_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n): how often each window of up to ``longest`` words occurs. A window whose first words, and some
    more, occur less than ``least`` times together counts as one of those first words alone."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = (docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
              .mapInArrow(_pack_windows(longest), "bucket int, lang string, windows string").repartition(parts, "bucket"))
    # Everything below is grouped within buckets, so it needs no further shuffle.
    counted = (packed.select("bucket", "lang", F.explode(F.split("windows", "\n")).alias("phrase")).where("phrase <> ''")
               .groupBy("bucket", "lang", "phrase").agg(F.count("*").alias("n")).withColumn("total", F.col("n")))
    for words in range(longest, 1, -1):
        # ``n`` counts windows that go on no further, ``total`` all that begin so. Each phrase passes its total on to its
        # first words, and a rare one its windows too.
        start = F.substring_index("phrase", " ", words - 1)
        here = (start != F.col("phrase")) & (F.substring_index("phrase", " ", words) == F.col("phrase"))
        own = F.struct("phrase", "n", "total")
        left = F.struct(start.alias("phrase"), F.when(F.col("total") < least, F.col("n")).otherwise(0).alias("n"), "total")
        rows = F.when(~here, F.array(own)).when(F.col("total") < least, F.array(left)).otherwise(F.array(own, left))
        counted = (counted.select("bucket", "lang", F.explode(rows).alias("row")).select("bucket", "lang", "row.*")
                   .groupBy("bucket", "lang", "phrase").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more in its
    language; the phrase of no words stands for all words of the language."""
    names = [f"w{k}" for k in range(1, longest + 1)]
    word = F.split("phrase", " ")
    windows = window_counts(docs, longest, least).select(
        "lang", "n", *[F.coalesce(F.get(word, k), F.lit("")).alias(name) for k, name in enumerate(names)])
    summed = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # The grouping id has a bit for every column that was summed over.
    words = (longest - F.bit_count("left_out")).cast("int")
    last = F.element_at(F.array(*names), F.greatest(F.col("words"), F.lit(1)))
    return (summed.withColumn("words", words).where("words >= 0")
            .where((F.col("words") == 0) | ((last != "") & (F.col("n") >= least)))
            .select("lang", F.concat_ws(" ", *names).alias("phrase"), "words", "n"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int | None = 2000,
                 inside_percent: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the best phrases of 2 to ``longest`` words in each language of ``docs``
    (text, lang).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that scores lowest, and ``n`` all words of the
    language; ``score`` is ``a * a / (l * r)`` in millionths, rounded down. Phrases need ``a >= least``. One that lies inside
    a longer phrase goes if that occurs in at least ``inside_percent`` of a hundred of its own occurrences. A null
    language is ``und``, null and empty texts have no words, repeated rows count again. ``top=None`` returns every phrase.
    """
    counted = written(phrase_counts(docs, longest, least), "phrases")
    known = counted.where("words > 0")
    phrases = counted.where("words > 1").withColumnRenamed("n", "a")

    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    parts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Products of two counts pass 64 bits, so they are decimals; the quotient is at most SCALE.
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    score = F.call_function("div", a * a * F.lit(SCALE), l * r)
    scored = (parts.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s ->
                      substring_index(substring_index(phrase, ' ', s + m - 1), ' ', -m))))""")
    around = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= inside_percent * F.col("a")
    own = scored.join(around, ["lang", "phrase"], "left").where(~covered)

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    total = counted.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
