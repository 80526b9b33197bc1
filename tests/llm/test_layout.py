"""Shards, source mixes, vector search and segmentations."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scholarmail.llm import segmentation, vector_search
from scholarmail.llm.mixing import MOST_REPEATS, mix_sources, mixed_documents, output_slots, source_targets
from scholarmail.llm.segmentation import decode_pieces, load_vocabulary, sample_segmentations
from scholarmail.llm.sharding import interleave_shards
from scholarmail.llm.textbytes import blocks
from scholarmail.llm.vector_search import BitSlicedBlock, top_by_inner_product
from tests.llm.corpus import frame, odd_texts, words


def test_shards_are_even_and_mixed(spark):
    rows = [(i, "hot" if i % 3 else [None, "a", "b"][i % 9 // 3], 7) for i in range(1003)] + [(5, "hot", 7)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard int")
    got = interleave_shards(docs, shards=10).collect()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert {len(v) for v in by_shard.values()} <= {100, 101} and len(by_shard) == 10
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    for source in {r[1] for r in rows}:
        counts = [sum(r.source == source for r in v) for v in by_shard.values()]
        assert max(counts) - min(counts) <= 2
    assert sorted(r.shard for r in interleave_shards(docs.limit(3), shards=10).collect()) == sorted({r.shard for r in interleave_shards(docs.limit(3), shards=10).collect()})
    assert interleave_shards(docs.limit(0)).count() == 0


def test_targets_are_shared_out_below_the_caps(spark):
    sizes = {"0a": 1000, "0b": 10, "0c": 500, "0d": 0, "1": 90}
    got = {r._source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "_source string, source_size long")).collect()}
    target, weights = dict.fromkeys(sizes, 0.0), dict(zip(sizes, [1, 2, 3, 1, 2]))
    free, left = set(sizes), float(sum(sizes.values()))
    while True:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            target.update(share)
            break
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= full
    assert got == pytest.approx(target)


def test_mix_meets_targets_and_keeps_words(spark):
    texts = odd_texts() + [" ".join(words(i, 50 + i)) for i in range(400)]
    docs = frame(spark, texts)
    sized = docs.selectExpr("*", r"cast(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) as long) as size")
    rows = mix_sources(sized).collect()
    assert len(rows) == len(texts) and all(r.taken <= MOST_REPEATS * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=64)
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in mix_sources(sized.repartition(3)).collect())
    taken = Counter()
    mixed = mixed_documents(docs)
    for r in mixed.collect():
        taken[r.doc_id] += len(re.findall("[^\x20\x09-\x0D]+", r.text))
        assert set(r.text.split()) <= set(texts[r.doc_id].split())
    assert taken == Counter({r.doc_id: r.taken for r in rows if r.taken}) and mixed.columns == docs.columns


@pytest.mark.parametrize("block_rows", [8192, 50])
def test_vector_search_equals_all_products(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (700, 8))
    vectors[100:180] = vectors[100]     # many equal scores
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [1] * 7 + [None]), (None, [1] * 8)], "vec_id long, values array<int>")
    got = [tuple(r) for r in top_by_inner_product(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 700, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:10]
        expected += [(q, n, i, score[i]) for n, i in enumerate(best, start=1)]
    assert got == expected
    assert top_by_inner_product(table.limit(0), table.limit(0)).count() == 0
    slices, constant = BitSlicedBlock(vectors, low_bits=0).sums(vectors[3])
    rows_of = [np.unpackbits(s.view(np.uint8), bitorder="little")[:700].astype(np.int64) for s in slices]
    assert (sum(bits << b for b, bits in enumerate(rows_of)) + constant == vectors @ vectors[3]).all()


def test_segmentations_are_distinct_likely_and_decode_exactly(spark):
    vocabulary, texts = load_vocabulary(), odd_texts() + ["a  b\n\n c", "the cat"] * 2
    rows = sample_segmentations(frame(spark, texts), vocabulary, k=3).selectExpr("doc_id", "inline(samples)")
    back = decode_pieces(rows, vocabulary).collect()
    assert {r.doc_id for r in back} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") and r.decodes for r in back)
    assert len({(r.doc_id, tuple(r.pieces)) for r in back}) == len(back) and all(0 <= r.inclusion <= 1 for r in back)
    # First draws follow the probabilities of the segmentations, second draws those of what is left.
    n = 4000
    many = sample_segmentations(frame(spark, ["the cat"] * n), vocabulary, k=2).collect()
    p = {tuple(s.pieces): math.exp(s.log_prob) for r in many for s in r.samples}
    both = Counter(tuple(tuple(s.pieces) for s in r.samples) for r in many)
    for (a, b), count in both.most_common(2):
        assert count / n == pytest.approx(p[a] * p[b] / (1 - p[a]), abs=0.04)


def test_unlikely_segmentations_are_reached(spark):
    vocabulary = load_vocabulary()
    texts = ["of", "De.", "A.", "is a", "", "x"]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "'mine' as _key")
    rows = sample_segmentations(docs, vocabulary, k=5).collect()
    assert all(r._key == "mine" for r in rows)
    found = {texts[r.doc_id]: [tuple(s.pieces) for s in r.samples] for r in rows}
    assert all(len(set(v)) == len(v) for v in found.values())
    known = set(vocabulary.pieces)

    def ways(word: bytes) -> int:
        return sum(ways(word[i:]) for i in range(1, len(word) + 1) if word[:i] in known) if word else 1

    for text, samples in found.items():
        assert len(samples) == min(5, math.prod(ways(w.encode()) for w in re.findall(r" [^ ]*", " " + text)))
    assert len(found["of"]) == 4 and len(found[""]) == 1
    assert sample_segmentations(docs.limit(0), vocabulary).count() == 0


def test_small_sources_meet_their_targets(spark):
    docs = spark.createDataFrame([(i, s, 30) for i, s in enumerate("abcd")], "doc_id long, source string, size long")
    rows = mix_sources(docs).collect()
    assert len(rows) == 4 and all(abs(r.taken - r.target) <= 0.5 for r in rows)


def test_blocks_are_permuted_beyond_64_bit_products(spark):
    size = 64 * 10**12
    targets = spark.createDataFrame([("0a", size, 64.0 * 9000)], "_source string, source_size long, target double")
    blocks = [r._block for r in output_slots(targets, 4).collect()]
    assert len(set(blocks)) == len(blocks) == 9000 and 0 <= min(blocks) and max(blocks) < 10**12


def test_small_sources_spread_over_the_shards(spark):
    docs = spark.createDataFrame([(i, f"source {i}") for i in range(200)], "doc_id long, source string")
    rows = interleave_shards(docs.union(spark.range(1000, 3000).selectExpr("id", "'large'")), shards=10).collect()
    small = Counter(r.shard for r in rows if r.source != "large")
    assert len(small) == 10 and max(small.values()) < 45


def test_repeated_queries_and_large_components(spark):
    rows = [(0, [3 * 10**9, 1])] * 2 + [(i, [i, 10**9]) for i in range(1, 6)]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>")
    got = [tuple(r) for r in top_by_inner_product(table, table.where("vec_id = 0"), k=10).orderBy("rank").collect()]
    assert got == [(0, n, i, 3 * 10**9 * i + 10**9) for n, i in enumerate([5, 4, 3, 2, 1], start=1)]


def test_the_mix_leaves_out_texts_without_words_and_keeps_each_repeated_row(spark):
    text = " ".join(words(3, 200))
    rows = [(1, text, "a"), (1, text, "a"), (2, None, "a"), (3, "", None), (4, " \n ", "a"), (None, text, "a")]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.text == text) for r in mixed) == [(0, True), (1, True), (1, True)]


def test_the_words_of_a_mix_go_to_the_drawn_shards(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 3 // 2], 90 + i % 7) for i in range(900)], "doc_id long, source string, size long")
    rows = mix_sources(docs, shards=5).collect()
    sizes = Counter()
    for r in rows:
        sizes["0" + r.source] += r.size
    targets = source_targets(spark.createDataFrame(list(sizes.items()), "_source string, source_size long"))
    drawn, found = Counter(), Counter()
    for r in output_slots(targets, 5).collect():
        drawn[r._source[1:], r.shard] += r._words
    for r in rows:
        for p in r.pieces or []:
            assert len(p.shards) == p.times
            for shard in p.shards:
                found[r.source, shard] += p.n
    assert sum(found.values()) == sum(r.taken for r in rows) and len(found) == 10
    assert all(found[k] == pytest.approx(drawn[k], abs=64) for k in drawn)      # a source's last block may be short


def test_segmenting_a_batch_of_texts_takes_little_memory():
    texts = pa.array([" ".join(f"word{i * j % 9973}" for j in range(300)) for i in range(400)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    index = segmentation._Index(load_vocabulary())
    peaks = []
    for part, block in blocks([batch], "text", segmentation.BLOCK_BYTES):
        tracemalloc.start()
        segmentation._sample_block(block, np.arange(part.num_rows), 2, index)
        peaks.append(tracemalloc.get_traced_memory()[1] >> 20)
        tracemalloc.stop()
    assert max(peaks) < 60, peaks
