"""Importance resampling towards a target distribution of hashed word n-grams.

A pre-tokeniser that needs no training, a split at everything but letters, digits and non-ASCII characters, gives the
offsets of all words of the lower-cased text. Windows over these offsets are the features: runs of one or more words,
each counted in the bucket of its CRC-32. Two histograms, one over the raw documents and one over the target texts, give
each bucket a gain: the log ratio of its shares. A document's weight is the mean gain of its features; with Gumbel noise
added, the highest scores are a sample without replacement in proportion to the weights.

Texts are read once: the buckets of each document are stored as two bytes a feature, and everything after that reads
those. Ranks come from the number of documents at each (integer) score, so no task sees all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.llm.storage import written
from scholarmail.llm.textbytes import TextBlock, append_columns

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"     # of lower-cased text
CHUNK = 1 << 20     # bytes of a text that are split at a time


def _splitter():
    """A tokeniser that knows no words: it only splits texts and gives offsets."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task on each core already
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"": 0}, unk_token=""))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(NOT_IN_WORDS), "removed")
    return tokenizer


def _chunks(data: bytes) -> Iterator[bytes]:
    """Very long texts in parts that end between words (at a space or line break, if there is one)."""
    while len(data) > CHUNK:
        cut = max(data.rfind(b" ", 0, CHUNK), data.rfind(b"\n", 0, CHUNK))
        if cut <= 0:
            ahead = [at for at in (data.find(b" ", CHUNK), data.find(b"\n", CHUNK)) if at > 0]
            cut = min(ahead, default=len(data))
        yield data[:cut]
        data = data[cut:]
    if data:
        yield data


def word_spans(texts: list[bytes], splitter) -> list[list[bytes]]:
    """The words of each text of ``texts``, cut out by the splitter's offsets."""
    parts = [(i, part) for i, text in enumerate(texts) for part in _chunks(text.lower())]
    words: list[list[bytes]] = [[] for _ in texts]
    for (i, part), split in zip(parts, splitter.encode_batch([part.decode() for _, part in parts], add_special_tokens=False)):
        offsets = np.array(split.offsets, dtype=np.int64).reshape(-1, 2)
        if not part.isascii():      # offsets count characters
            lead = np.flatnonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80)
            offsets = np.append(lead, len(part))[offsets]
        words[i] += [part[s:e] for s, e in offsets.tolist()]
    return words


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` consecutive words, joined by single spaces."""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.append(0, ends + 1)[:len(words)].tolist()
    ends = ends.tolist()
    hashes = [crc32(joined[s:e]) for n in range(longest) for s, e in zip(starts, ends[n:])]
    return (np.array(hashes, dtype=np.int64) % buckets).astype("<u2")


def _with_buckets(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``docs`` without its text, with n_words, n_features and buckets (two bytes for each feature)."""
    def compute():
        splitter = _splitter()

        def of_block(block: TextBlock) -> list:
            n_words, found = np.zeros(block.n, np.int64), []
            bounds, start = block.bounds, 0
            while start < block.n:
                end = max(int(np.searchsorted(bounds, bounds[start] + CHUNK, side="right")) - 1, start + 1)
                texts = [block.data[bounds[i]:bounds[i + 1]].tobytes() for i in range(start, end)]
                for i, words in enumerate(word_spans(texts, splitter), start=start):
                    n_words[i] = len(words)
                    found.append(feature_buckets(words, longest, buckets))
                start = end
            return [pa.array(n_words), pa.array(np.array([len(f) for f in found], dtype=np.int64)),
                    pa.array([f.tobytes() for f in found], pa.binary())]
        return of_block

    return append_columns(docs, "n_words long, n_features long, buckets binary", compute).drop("text")


def _histogram(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall in each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                total += np.bincount(np.frombuffer(held.as_buffer(), "<u2"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for row in bucketed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n       # one row for each bucket, whatever the data
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths: the log ratio of its smoothed shares in the target and in the raw texts."""
    n = len(raw)
    ratio = (target + 1.0) * (raw.sum() + float(n)) / ((raw + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighted(bucketed: DataFrame, gains: np.ndarray) -> DataFrame:
    shared = bucketed.sparkSession.sparkContext.broadcast(gains)        # one number for each bucket

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(shared.value[np.frombuffer(held.as_buffer(), "<u2")].sum()) // max(len(held.as_buffer()) // 2, 1)
                      for held in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), batch.column("n_features"),
                                              pa.array(weight, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    kind = bucketed.schema["doc_id"].dataType.simpleString()
    return (bucketed.select("doc_id", "n_words", "n_features", "buckets")
            .mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long"))


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 and so on for the best ``percent`` of its rows by score, else null."""
    # Scores are integers within a few tens of thousands, so this table has a bounded number of rows.
    best = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))
    levels = (scored.groupBy("score").agg(F.count("*").alias("_here"))
              .select("score", (F.sum("_here").over(best) - F.col("_here")).alias("_before"),
                      F.floor(F.sum("_here").over(Window.partitionBy(F.lit(0))) * percent / 100).alias("_drawn")))
    placed = scored.join(F.broadcast(levels), "score")
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    drawn = (placed.where("_before < _drawn").withColumn("rank", (F.col("_before") + within).cast("long"))
             .withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank"))))
    return (drawn.unionByName(placed.where("_before >= _drawn").withColumn("rank", F.lit(None).cast("long")))
            .drop("_before", "_drawn"))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10000,
                      min_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    ``percent`` of the documents with ``min_words`` words or more are drawn: those with the highest scores, ties to the
    smaller doc_id; ``rank`` numbers them and is null for all others. ``target`` has text. Null and empty texts have no
    features and weight 0. The noise depends on seed and doc_id alone, a null id counts as an empty one and ranks last.
    """
    if buckets > 1 << 16:
        raise ValueError("a bucket's number must fit in two bytes")
    bucketed = written(_with_buckets(docs.select("doc_id", "text"), longest, buckets), "feature_buckets")
    wanted = _with_buckets(target.select("text"), longest, buckets)
    gains = bucket_gains(_histogram(bucketed, buckets), _histogram(wanted, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = written(_weighted(bucketed, gains).withColumn("score", F.col("weight") + noise), "importance")
    few = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return _ranked(scored.where(F.col("n_words") >= min_words), percent).select(columns).unionByName(few.select(columns))


def draw_like_target(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``importance_sample`` draws, columns unchanged; doc_id should be unique."""
    drawn = importance_sample(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)
