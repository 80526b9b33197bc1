"""Near-duplicate classes against all pairs compared in plain Python."""

import random

from scholarmail.llm.components import connected_components
from scholarmail.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import frame, odd_texts, words


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def classes(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_classes_equal_all_pairs(spark):
    rng, texts = random.Random(3), odd_texts()
    for base in range(6):
        original = words(base + 20, 300)
        texts += [" ".join(original), "  ".join(original)]
        for _ in range(base * 4):
            copy = list(original)
            copy[rng.randrange(300)] = "changed"        # at most five of 296 shingles differ
            texts.append(" ".join(copy))
        texts.append(" ".join(original[:150] + words(base + 90, 150)))      # far below the threshold
    docs = frame(spark, texts).repartition(4)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == classes(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(got.values())


def test_a_clean_text_stays_though_its_id_is_shared(spark):
    copied, clean = " ".join(words(1, 60)), " ".join(words(2, 40))
    rows = [(1, copied, "a"), (5, copied, "b"), (5, clean, "c"), (5, None, "d"), (None, copied, "e"), (7, clean + " x", "f")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, text_key string"))
    assert sorted(r.text_key for r in kept.collect()) == ["a", "c", "d", "e", "f"]


def test_no_link_is_lost_among_copies_around_the_threshold(spark):
    rng, texts = random.Random(8), []
    original = words(5, 120)
    for i in range(150):
        copy = list(original)
        for _ in range(rng.randint(1, 4)):      # pairs lie between 0.5 and 1
            copy[rng.randrange(120)] = f"changed{i}"
        texts.append(" ".join(copy))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame(spark, texts).repartition(4)).collect()}
    assert got == classes(texts) and len(set(got.values())) > 1


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}
    assert near_duplicate_classes(frame(spark, [])).count() == 0
