"""Substring deduplication by recompression: passages that occurred earlier in the corpus are cut out.

Words are named by hashes. In each recompression round, a hash bit splits all symbols into left and right ones, and
every left symbol followed by a right one becomes a single symbol named after the pair. Names and splits depend on the
symbols alone, so all tasks agree on them without exchanging a dictionary, and equal word sequences are parsed into
equal symbols except at their edges: ``ROUNDS`` rounds can disturb at most ``2 ** ROUNDS - 1`` words at each end. (A
symbol never pairs with itself, so runs of one word keep a symbol for each word; a collapsed run could be longer than
the window and hide it.)

Every window of ``width`` words is filed under the symbol with the smallest name in its undisturbed interior. Equal
windows therefore meet under the same symbol, where comparing window hashes tells repeats from chance meetings and
finds the earliest occurrence. Symbols with very many windows are found in a sample of the documents; their windows are
filed under their own hashes instead, which spreads them out and still lets equal ones meet. Blocks of text first settle the repeats among themselves, so a passage that a large
part of all documents share arrives once per block and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarmail.llm.membership import free_name, split_by_keys
from scholarmail.llm.storage import written
from scholarmail.llm.textbytes import TextBlock, append_columns, blocks, mix, owner, windows

ROUNDS = 2
EDGE = (1 << ROUNDS) - 1
TAG_BYTES = 8       # the whole hash of a window, compared among the windows that share a symbol
LARGE = 1 << 19     # windows under one symbol from which on they are spread out
SAMPLED = 1 / 16    # of the documents, to find such symbols

BLOCK_BYTES = 2 << 20   # of text whose windows are held at a time

_U = np.uint64
_FILED = "symbol long, doc_key long, text_key long, start int, n int, tags binary"


def recompress(names: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Symbol names after some rounds and the index of the first word of each; ``text`` numbers the words' texts."""
    start = np.arange(len(names))
    for r in range(rounds):
        right = (mix(names + _U(r + 1)) & _U(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & (text[start][:-1] == text[start][1:])
        merged = names.copy()
        merged[:-1][pair] = mix(names[:-1][pair] * _U(0xD6E8FEB86659FD93) + names[1:][pair])
        keep = np.ones(len(names), dtype=bool)
        keep[1:][pair] = False
        names, start = merged[keep], start[keep]
    return names, start


def _sliding_min(values: np.ndarray, k: int) -> np.ndarray:
    """Minimum of each ``k`` consecutive values."""
    span, low = 1, values
    while span * 2 <= k:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(values) - k + 1], low[k - span:]) if k > span else low


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """Numbers that rise wherever one of the keys changes."""
    new = np.zeros(len(keys[0]), dtype=np.int64)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _later(group: np.ndarray | None, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which items have an earlier one of the same group and content; items come ordered by place (doc, start)."""
    order = np.argsort(content, kind="stable") if group is None else np.lexsort((content, group))
    new = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
    if group is not None:
        new[1:] |= group[order][1:] != group[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(content), dtype=bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _file_windows(width: int, large: np.ndarray):
    """Windows of each block filed under their symbols: a row lists consecutive windows of one text and symbol, with
    tags unless the block itself holds earlier copies of them. Windows of ``large`` symbols (sorted) have rows and keys
    of their own."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in blocks(batches, "text", BLOCK_BYTES):
            part = part.take(pa.array(np.lexsort((part.column("text_key").to_numpy(), part.column("doc_key").to_numpy()))))
            block = TextBlock(part.column("text"))
            starts, ends = block.words()
            h, firsts = block.span_hash(starts, ends), block.first_of(starts)
            at, content = windows(h, firsts, width)
            if not len(at):
                continue
            text = owner(firsts)
            names, first_word = recompress(h, text)
            size = np.diff(np.append(first_word, len(h)))
            ranked = np.repeat((names & _U(0xFFFFFFFF00000000)) | first_word.astype(np.uint64), size)
            anchor = (_sliding_min(ranked, width - 2 * EDGE)[at + EDGE] & _U(0xFFFFFFFF)).astype(np.int64)
            doc_key, text_key = part.column("doc_key").to_numpy(), part.column("text_key").to_numpy()
            doc = _numbered(doc_key, text_key)[text[at]]
            start = at - firsts[text[at]]
            later = _later(None, content, doc, start)

            # The symbol is specified further by the word after it, which every window filed here holds as well.
            key = mix(ranked[anchor] & _U(0xFFFFFFFF00000000)) ^ h[anchor] ^ mix(h[anchor + 1])
            spread = np.isin(key, large) & ~later
            key[spread] = mix(content[spread])
            cut = np.append(True, (anchor[1:] != anchor[:-1]) & ~(later[1:] & later[:-1]) | (later[1:] != later[:-1])
                            | (at[1:] != at[:-1] + 1) | (text[at][1:] != text[at][:-1]) | spread[1:] | spread[:-1])
            row = np.flatnonzero(cut)
            doc_key, text_key = doc_key[text[at][row]], text_key[text[at][row]]
            n = np.diff(np.append(row, len(at)))
            key, known = key[row], later[row]
            key[known] = mix((doc_key ^ text_key)[known].astype(np.uint64) + start[row][known].astype(np.uint64))
            tags = content[~later].tobytes()
            offsets = np.append(0, np.cumsum(np.where(known, 0, n) * TAG_BYTES)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(doc_key), pa.array(text_key),
                 pa.array(start[row].astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(tags)])],
                names=["symbol", "doc_key", "text_key", "start", "n", "tags"])
    return run


def _repeated_windows(rows: pa.Table) -> pa.RecordBatch:
    """(doc_key, text_key, start, n) of consecutive windows that occurred earlier; whole symbol groups, ordered by place."""
    symbol, doc_key, text_key = (rows[name].to_numpy() for name in ("symbol", "doc_key", "text_key"))
    doc = _numbered(symbol, doc_key, text_key)
    start, n = rows["start"].to_numpy().astype(np.int64), rows["n"].to_numpy().astype(np.int64)
    tags = rows["tags"].combine_chunks()
    tags = tags.chunk(0) if isinstance(tags, pa.ChunkedArray) else tags
    offsets = np.frombuffer(tags.buffers()[1], np.int32)[tags.offset:tags.offset + len(tags) + 1].astype(np.int64)
    known = np.diff(offsets) == 0
    same = symbol[1:] == symbol[:-1]
    shared = np.flatnonzero((np.append(same, False) | np.append(False, same)) & ~known)
    group = np.cumsum(np.append(0, ~same))[shared]

    length = n[shared]
    row = np.repeat(np.arange(len(shared)), length)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    tag = np.frombuffer(tags.buffers()[2] or b"", np.uint64)[offsets[:-1][shared][row] // TAG_BYTES + inner]
    where = start[shared][row] + inner
    later = _later(group[row], tag, doc[shared][row], where)
    hit = np.flatnonzero(later)
    new = np.flatnonzero(np.append(True, (row[hit][1:] != row[hit][:-1]) | (hit[1:] != hit[:-1] + 1))[:len(hit)])
    found = np.concatenate((np.flatnonzero(known), shared[row[hit][new]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_key[found]), pa.array(text_key[found]),
         pa.array(np.concatenate((start[known], where[hit][new])).astype(np.int32)),
         pa.array(np.concatenate((n[known], np.diff(np.append(new, len(hit))))).astype(np.int32))],
        names=["doc_key", "text_key", "start", "n"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the windows under each symbol; rows come ordered by symbol and place, the last symbol of a batch waits
    for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        symbol = batch.column("symbol").to_numpy()
        cut = int(np.searchsorted(symbol, symbol[-1]))
        if cut or (waiting and waiting[-1].column("symbol")[0].as_py() != symbol[0]):
            yield _repeated_windows(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _repeated_windows(pa.Table.from_batches(waiting))


def _large_symbols(docs: DataFrame, width: int) -> np.ndarray:
    """Symbols under which some ``LARGE`` windows or more are filed, by a sample; at most one for that many windows."""
    filed = docs.sample(SAMPLED, seed=1).mapInArrow(_file_windows(width, np.zeros(0, np.uint64)), _FILED)
    counted = filed.where(F.octet_length("tags") > 0).groupBy("symbol").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= LARGE * SAMPLED).select("symbol").toArrow()["symbol"].to_numpy()
    return np.sort(found.view(np.uint64))


def repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """(doc_key, text_key, spans) for each document with windows that start earlier in the corpus: ``n`` consecutive
    windows from word ``start`` on, for each span. ``docs`` has doc_key and text_key (both long), which name a document
    and order the corpus, and text."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_key", "text_key", "text")
    filed = docs.mapInArrow(_file_windows(width, _large_symbols(docs, width)), _FILED)
    return (filed.repartition(parts, "symbol").sortWithinPartitions("symbol", "doc_key", "text_key", "start")
            .mapInArrow(_compare, "doc_key long, text_key long, start int, n int")
            .groupBy("doc_key", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("spans")))


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as structs, with doc_key and text_key. Rows without a doc_id are numbered, and stored so that the numbers stay."""
    docs = docs.select(F.struct(*docs.columns).alias("row"))
    named = docs.where("row.doc_id is not null").select("row", F.col("row.doc_id").cast("long").alias("doc_key"),
                                                        F.xxhash64("row.text").alias("text_key"))
    unnamed = docs.where("row.doc_id is null").select("row", F.lit((1 << 63) - 1).alias("doc_key"),
                                                      F.monotonically_increasing_id().alias("text_key"))
    return named.unionByName(written(unnamed, "unnamed"))


def cut_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words left, joined by single spaces.

    A word goes if any window of ``width`` consecutive words around it also starts earlier: in a document with a
    smaller doc_id, or before it in the same document. Different texts with one doc_id are documents of their own, in the
    order of their hashes; rows that share doc_id and text count as one document, so they do not remove each other. Every
    row with a null id is a document of its own, and these come last. Null texts have no words. Input columns with the
    names of the new ones are replaced.
    """
    if width <= 2 * EDGE:
        raise ValueError(f"width must exceed {2 * EDGE}")
    keyed, keys = _keyed(docs), ["doc_key", "text_key"]
    found = written(repeated_passages(keyed.select(*keys, "row.text"), width), "repeated_passages")
    # Only documents that may have repeats go through the join.
    possible, clean = split_by_keys(keyed, found, keys)
    spans = free_name(docs, "spans")
    joined = possible.join(found, keys, "left").unionByName(clean.withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType)))
    return _without_spans(joined.select("row.*", F.col("spans").alias(spans)), spans, width)


def _without_spans(joined: DataFrame, repeats: str, width: int) -> DataFrame:
    added = T._parse_datatype_string("n_words long, n_removed long, kept_text string")
    names = [c for c in joined.columns if c.lower() not in ("n_words", "n_removed", "kept_text") and c != repeats]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches, "text"):
            spans = part.column(repeats)
            total, removed, texts = [], [], []
            for i in range(block.n):
                words = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes().split()
                total.append(len(words))
                if spans[i].is_valid:
                    step = np.zeros(len(words) + 1, dtype=np.int64)
                    own = spans[i].values
                    start, n = own.field("start").to_numpy(), own.field("n").to_numpy()
                    np.add.at(step, start, 1)
                    np.add.at(step, start + n + width - 1, -1)
                    left = np.flatnonzero(np.cumsum(step)[:-1] == 0)
                    words = [words[j] for j in left]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column(name) for name in names]
                + [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=names + added.fieldNames())

    return joined.mapInArrow(run, T.StructType([joined.schema[name] for name in names] + added.fields))


def drop_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` (and ``n_chars`` adjusted, if there is one).

    Texts without repeats stay exactly as they are; documents of which nothing is left go."""
    cut = cut_repeated_passages(docs, width).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    columns = {c: F.col(c) for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return cut.select(*(c.alias(name) for name, c in columns.items()))
