"""SimHash components, phrases and importance resampling against plain Python over invented corpora."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash

from scholarmail.llm import simhash_dedup
from scholarmail.llm.collocations import collocations
from scholarmail.llm.importance import draw_like_target, importance_sample
from scholarmail.llm.simhash_dedup import simhash_components
from tests.llm.corpus import frame, odd_texts, words

SPACE = re.compile("[\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def fingerprint(text):
    w = [x for x in SPACE.split(lower(text)) if x]
    shingles = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if root[i] != root[j] and (prints[i] ^ prints[j]).bit_count() <= 4:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


@pytest.mark.parametrize("few, block", [(48, 8192), (3, 20)])
def test_simhash_components_equal_all_pairs(spark, monkeypatch, few, block):
    monkeypatch.setattr(simhash_dedup, "FEW", few)
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", block)
    rng, texts = random.Random(4), odd_texts() + ["One TWO three", "one two THREE", "one\ttwo\vthree four"]
    for base in range(4):
        original = words(base + 50, 120)
        for _ in range(30):
            copy = list(original)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(120)] = "Changed"
            texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in simhash_components(frame(spark, texts).repartition(4)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [rows[i].simhash & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert {i: r.component_id for i, r in rows.items()} == components(prints)


def test_simhash_of_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "x y z u v")],
                                 "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in simhash_components(docs).collect())
    assert got == {(None, 7): 1, (7, 7): 2, (None, None): 1}
    assert simhash_components(docs.limit(0)).count() == 0


def phrases_by_hand(rows, longest, least, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            w = [x for x in re.split("[ \t]+", piece) if x]
            total[lang or "und"] += len(w)
            for n in range(1, longest + 1):
                count[lang or "und"].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        kept = []
        for p, a in found.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, b in found.items() if len(q) > len(p))
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(kept)[:top], start=1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(3, 40), (4, 10**6)])
def test_phrases_equal_counts_by_hand(spark, longest, top):
    rng, rows = random.Random(2), [(t, "en") for t in odd_texts()]
    for i in range(60):
        parts = [rng.choice(["New York", "new york city", "a", "b c", "b c d", "é", "im Haus", "x"]) + rng.choice([" ", "  ", "\t", ". ", ",", "\n"])
                 for _ in range(40)]
        rows.append(("".join(parts), ["en", "de", None][i % 3]))
    docs = spark.createDataFrame([(t, lang, "kept out", "x") for t, lang in rows], "text string, lang string, phrase string, w1 string")
    got = sorted(tuple(r) for r in collocations(docs, longest=longest, least=5, top=top).collect())
    assert got == phrases_by_hand(rows, longest, 5, top) and got
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample_equals_formulas(spark, longest):
    texts = odd_texts() + [" ".join(words(i, 15 + i % 20)) + "; Naïve-42 漢字 Ünï" for i in range(150)]
    target = [" ".join(words(3, 40)), None, "naïve 42"]

    def buckets(text):
        w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(w), [crc32(" ".join(w[i:i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    features = [buckets(t) for t in texts]
    raw, wanted = Counter(b for _, f in features for b in f), Counter(b for t in target for b in buckets(t)[1])
    s, t = sum(raw.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 100) / ((raw[b] + 1) * (t + 100)))) for b in range(100)]
    expected = {}
    for i, (_, f) in enumerate(features):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        expected[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((i for i, (n, _) in enumerate(features) if n >= 20), key=lambda i: (-expected[i][2], i))
    rank = {i: n for n, i in enumerate(order[:len(order) * 30 // 100], start=1)}

    docs, wish = frame(spark, texts).repartition(3), spark.createDataFrame([(x,) for x in target], "text string")
    got = {r.doc_id: r for r in importance_sample(docs, wish, percent=30, longest=longest, buckets=100).collect()}
    assert {i: (r.n_features, r.weight, r.score) for i, r in got.items()} == expected
    assert {i: r.rank for i, r in got.items() if r.rank} == rank and rank
    drawn = draw_like_target(docs, wish, percent=30, longest=longest, buckets=100)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(rank)


def test_importance_sample_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "w " * 30)] * 3 + [(1, "w " * 30)] * 3, "doc_id long, text string")
    empty = docs.select("text").limit(0)
    got = importance_sample(docs, empty, percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4, 5, 6]
    assert {r.weight for r in got} == {math.floor(1000 * math.log((180 + 10000) / (181 * 10000)))}
    assert importance_sample(docs.limit(0), docs).count() == 0


def test_very_long_texts_are_split_between_words():
    from scholarmail.llm import importance
    text = (" ".join(words(9, 400)) + " ").encode()
    assert b"".join(importance._chunks(text * 700)) == text * 700 and len(list(importance._chunks(text * 700))) > 1
    assert list(importance._chunks(b"x" * (1 << 21))) == [b"x" * (1 << 21)]
    assert np.array_equal(importance.feature_buckets([], 3, 10), np.zeros(0))
