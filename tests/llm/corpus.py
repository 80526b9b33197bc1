"""Small invented corpora for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, repetitive, non-ASCII and very long texts."""
    return [None, "", " \n\t ", "one", "again " * 60, "naïve café 漢字 ▁ x y", " ".join(words(1, 5000)), "x" * 3000]


def frame(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
