"""Near-duplicate documents by ProbMinHash over weighted word shingles, with banding and exact verification.

A document is the multiset of its shingles of five consecutive words. Each shingle arrives repeatedly at random times,
with a rate equal to its count, and each arrival falls on one of ``REGISTERS`` registers, which keeps the shingle that
came first. Two documents agree in a register with the probability Jaccard similarity of their weighted shingles.
Arrivals stop early: only those before the time by which all registers are almost surely filled are drawn.

``BANDS`` bands of ``REGISTERS / BANDS`` registers pick candidates: a pair at 0.8 shares a band with probability
0.9996. Candidates are verified on whole texts with the exact probability Jaccard similarity.

Groups of copies can be huge, so a band is not expanded into all of its pairs. Copies with the same words are reduced to
one text before the banding. Then, in each of ``PIVOT_ROUNDS`` rounds, every band whose members are not all connected yet
compares one of them with the rest. What is still unconnected after that is compared pair by pair inside tasks, in blocks
of bounded size, and only the links found leave the task. All comparisons start with the signatures, and every pair that
agrees in enough registers is verified unless other links connect it already.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmail.llm.components import connected_components
from scholarmail.llm.storage import written
from scholarmail.llm.textbytes import TextBlock, append_columns, mix, owner, sums, uniform, windows

SHINGLE = 5
REGISTERS = 100
BANDS = 20
PIVOT_ROUNDS = 2
BLOCK_ROWS = 1000
BLOCK_BYTES = 16 << 20
FILTER_WORDS = 1 << 20      # of 64 bits each; bounds the table that is broadcast to find the texts of candidates
AGREEING = 65       # registers; a pair at 0.8 agrees in fewer with probability 0.0002

_U = np.uint64


def _shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts and text numbers, and the words' hashes with ``first_of``.
    A text of one to four words is a single shingle."""
    starts, ends = block.words()
    h, firsts = block.span_hash(starts, ends), block.first_of(starts)
    at, shingle = windows(h, firsts, SHINGLE)
    text = owner(firsts)[at]
    short = np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < SHINGLE))
    if len(short):
        whole = _sequence_hash(h, firsts, 0)[short]
        text, shingle = np.concatenate((text, short)), np.concatenate((shingle, whole))
    _, first, count = np.unique(mix(shingle ^ mix(text.astype(np.uint64))), return_index=True, return_counts=True)
    return shingle[first], count, text[first], h, firsts


def _sequence_hash(h: np.ndarray, firsts: np.ndarray, seed: int) -> np.ndarray:
    """A hash of the word sequence of each text."""
    place = (np.arange(len(h)) - np.repeat(firsts[:-1], np.diff(firsts))).astype(np.uint64)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h + mix(place + _U(seed << 40))), dtype=np.uint64)))
    return mix(total[firsts[1:]] - total[firsts[:-1]] + np.diff(firsts).astype(np.uint64))


def probminhash(shingle: np.ndarray, count: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The signature (``n`` x ``REGISTERS`` shingle hashes) of texts 0..n-1; texts without shingles keep zeros."""
    names = np.zeros(n * REGISTERS, dtype=np.uint64)
    weight = np.bincount(text, weights=count, minlength=n)
    limit = REGISTERS * (np.log(REGISTERS) + 6) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        times = np.full(n * REGISTERS, np.inf)
        live = np.flatnonzero(todo[text])
        e, rate, t, time = shingle[live], count[live], text[live], np.zeros(len(live))
        arrival = 0
        while len(e):
            arrival += 1
            drawn = mix(e + _U(arrival * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
            time = time - np.log(uniform(drawn)) / rate
            on = np.flatnonzero(time <= limit[t])
            e, rate, t, time, drawn = e[on], rate[on], t[on], time[on], drawn[on]
            register = t * REGISTERS + ((mix(drawn) >> _U(32)) * _U(REGISTERS) >> _U(32)).astype(np.int64)
            np.minimum.at(times, register, time)
            won = times[register] == time
            names[register[won]] = e[won]
        full = np.isfinite(times).reshape(n, REGISTERS).all(axis=1)
        todo &= ~full
        limit = limit * 2       # the few texts with an empty register draw further arrivals
    return names.reshape(n, REGISTERS)


def _band_keys(names: np.ndarray) -> np.ndarray:
    rows = REGISTERS // BANDS
    parts = names.reshape(len(names), BANDS, rows)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(names), 1))
    for r in range(rows):
        key = mix(key * _U(0xE7037ED1A0B428DB) + parts[:, :, r])
    return key


def _signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, words, copy, bands): a hash pair of the word sequence and the band keys of each document."""
    def compute():
        def of_block(block: TextBlock) -> list:
            shingle, count, text, h, firsts = _shingles(block)
            names = probminhash(shingle, count, text, block.n)
            keys, short = _band_keys(names), (names & _U(255)).astype(np.uint8)
            copies = [_sequence_hash(h, firsts, seed).view(np.int64) for seed in (1, 2)]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(block.n + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys.reshape(-1).view(np.int64)))
            return [pa.array(np.diff(firsts)), pa.array(copies[0]), pa.array(copies[1]), bands,
                    pa.array([row.tobytes() for row in short], pa.binary())]
        return of_block

    return append_columns(docs, "words long, copy1 long, copy2 long, bands array<long>, registers binary",
                          compute).drop("text")


def probability_jaccard(x: dict | np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets: sorted distinct items and their counts."""
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    a, b = nx[i].astype(float), ny[j].astype(float)
    only_x, only_y = nx.sum() - a.sum(), ny.sum() - b.sum()
    pairs, times = np.unique(np.stack((a, b)), axis=1, return_counts=True)
    total = 0.0
    for (p, q), n in zip(pairs.T, times):
        total += n / (np.maximum(pairs[0] / p, pairs[1] / q) @ times + only_x / p + only_y / q)
    return float(total)


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts reach the threshold."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def of_text(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        shingle, count, text, _, _ = _shingles(TextBlock(column))
        order = np.lexsort((shingle, text))
        cut = np.searchsorted(text[order], np.arange(len(column) + 1))
        return [(shingle[order[s:e]], count[order[s:e]]) for s, e in zip(cut[:-1], cut[1:])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                left, right = (of_text(part.column(part.schema.get_field_index(c))) for c in ("text_a", "text_b"))
                keep = [probability_jaccard(*x, *y) >= threshold for x, y in zip(left, right)]
                yield pa.RecordBatch.from_arrays([part.column(part.schema.get_field_index(c)).filter(pa.array(keep, pa.bool_()))
                                                  for c in ("a", "b")], names=["a", "b"])

    # Few pairs carry much work, so they are spread over all tasks whatever their size in bytes.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(parts, "a", "b").mapInArrow(run, "a long, b long")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _agreeing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose ``registers`` and ``others`` agree well enough to be worth verifying."""
    for batch in batches:
        a, b, own, other = batch.columns
        close = (_registers(own) == _registers(other)).sum(axis=1) >= AGREEING
        yield pa.RecordBatch.from_arrays([a.filter(pa.array(close)), b.filter(pa.array(close))], names=["a", "b"])


def _links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(a, b): pairs at or above the threshold that connect all parts of a band that have such a pair between them.

    ``members`` has band, a, part, registers. Large bands are cut into blocks, by rows and by bytes, that meet two at a time."""
    texts = texts.withColumnRenamed("doc_id", "a")
    sized = members.select("band", "a").join(texts.select("a", F.octet_length("text").alias("bytes")), "a")
    blocks = sized.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES))
                                       .cast("int").alias("blocks"))
    own = members.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
    met = own.join(texts, "a").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "a", "part",
                     "registers", "text")

    def run(group: pa.Table) -> pa.Table:
        a, part, own = (group[c].to_numpy().copy() for c in ("a", "part", "own"))
        registers, n = _registers(group["registers"]), len(a)
        across = group["i"][0].as_py() + group["j"][0].as_py()
        shingle, count, text, _, _ = _shingles(TextBlock(group["text"].combine_chunks()))
        order = np.lexsort((shingle, text))
        shingle, count, text = shingle[order], count[order], text[order]
        names, place = np.unique(shingle, return_inverse=True)
        cut = np.searchsorted(text, np.arange(n + 1))
        size, once = np.diff(cut), np.bincount(text, weights=count, minlength=n) == np.diff(cut)
        held, found = np.zeros(len(names), dtype=bool), []
        for x in range(n):
            later = np.arange(x + 1, n)
            against = later[(own[later] == across - own[x]) & (part[later] != part[x])]
            close = against[(registers[against] == registers[x]).sum(axis=1) >= AGREEING]
            if not len(close):
                continue
            mine = slice(cut[x], cut[x + 1])
            held[place[mine]] = True
            shared = np.bincount(text[held[place]], minlength=n)[close]
            held[place[mine]] = False
            alike = shared / (size[x] + size[close] - shared) >= threshold     # exact where no shingle repeats
            for y, good in zip(close, alike):
                if part[y] == part[x] or (once[x] and once[y] and not good):
                    continue
                yours = slice(cut[y], cut[y + 1])
                if probability_jaccard(shingle[mine], count[mine], shingle[yours], count[yours]) >= threshold:
                    found.append((a[x], a[y]))
                    part[part == part[y]] = part[x]
        pairs = np.sort(np.array(found, dtype=np.int64).reshape(-1, 2), axis=1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(parts, "band", "i", "j").groupBy("band", "i", "j").applyInArrow(run, "a long, b long").distinct()


def _of_candidates(docs: DataFrame, ids: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``.

    A bitmap of the hashed ids goes first, so that few other texts are shuffled. It has ``words`` rows at most, however
    many ids there are; ids that share a bit by chance are sorted out by the join."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(words * 64))
    word, mask = F.floor(bit / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    found = docs.join(F.broadcast(bitmap), (word == F.col("word")) & (F.col("bits").bitwiseAND(mask) != 0), "left_semi")
    return found.join(ids, "doc_id", "left_semi")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, text_key) for each distinct doc_id of ``docs`` (doc_id: long, text); class_id is the smallest
    doc_id of all documents connected by pairs at or above ``threshold``.

    Documents without a word, or with a null text, are classes of their own. Rows that share a doc_id count as one
    document with the longest of their texts, whose hash is ``text_key``; rows with a null doc_id are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.length("text").alias("length"), F.xxhash64("text").alias("text_key"))
    signed = written(_signatures(docs), "signatures")
    one = (signed.groupBy("doc_id")
           .agg(F.max(F.struct("length", "text_key", "words", "copy1", "copy2", "bands", "registers")).alias("s"))
           .select("doc_id", "s.*"))
    copies = written(one.where("words > 0").groupBy("copy1", "copy2")
                     .agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands"), F.first("registers").alias("registers")),
                     "copies")
    members = copies.select("a", F.explode("bands").alias("band"))
    full = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(members.join(full, "band").drop("n").join(copies.select("a", "registers"), "a"), "bands")
    texts = written(_of_candidates(docs, shared.select(F.col("a").alias("doc_id"))).groupBy("doc_id")
                    .agg(F.max(F.struct("length", "text_key", "text")).alias("t")).select("doc_id", "t.text"), "texts")

    parts = docs.sparkSession.createDataFrame([], "node long, component long")

    def placed() -> DataFrame:
        """The members of all bands that are not connected yet, with their components and a member of each band."""
        rows = (shared.join(parts.withColumnRenamed("node", "a"), "a", "left")
                .withColumn("part", F.coalesce("component", "a")).drop("component"))
        split = (rows.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                          F.min(F.struct(F.xxhash64("a", F.lit(turn)), "a", "part",
                                                          "registers")).alias("pivot"))
                 .where("low < high").select("band", "pivot"))
        return rows.join(split, "band")

    def connect(links: DataFrame) -> DataFrame:
        return written(connected_components(parts.toDF("a", "b").union(links)), "parts")

    for turn in range(PIVOT_ROUNDS):
        pairs = (placed().where("part <> pivot.part")
                 .select("a", F.col("pivot.a").alias("b"), "registers", F.col("pivot.registers").alias("others"))
                 .mapInArrow(_agreeing, "a long, b long")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        parts = connect(_similar(pairs, texts, threshold))
    parts = connect(_links(placed().drop("pivot"), texts, threshold))

    copy_of = one.where("words > 0").join(copies.select("copy1", "copy2", "a"), ["copy1", "copy2"]).select("doc_id", "text_key", "a")
    classes = (copy_of.join(parts.withColumnRenamed("node", "a"), "a", "left")
               .select("doc_id", F.coalesce("component", "a").alias("class_id"), "text_key"))
    return classes.unionByName(one.where("words = 0").select("doc_id", F.col("doc_id").alias("class_id"), "text_key"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that near-duplicate one with a smaller doc_id.

    Rows with a null doc_id stay. Of rows that share a doc_id, only those with the longest text are compared; the others
    stay, so no text goes for what another one holds."""
    gone = near_duplicate_classes(docs, threshold).where("doc_id <> class_id").alias("gone")
    same = (F.col("rows.doc_id") == F.col("gone.doc_id")) & (F.xxhash64("rows.text") == F.col("gone.text_key"))
    return docs.alias("rows").join(gone, same, "left_anti")
