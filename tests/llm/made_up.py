"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, lang string, source string, text string, n int, size string, component int, votes string, anchor int, spans int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ti", "vo", "zu") for b in ("n", "r", "sta", "lem", "dor", "x", "pi", "go")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, very long and non-Latin texts."""
    rng = random.Random(11)
    return [None, "", " \n\t ", "one", "one two three four", "One TWO three four", "é 日本語 🙂 ½ " * 9, "same line\nsame line\n\nsame line",
            sentence(rng, 40_000), "a" * 130 + "b", "a" * 130, "# * $ % | <b> &", "<|endoftext|> x\x00y\x85z w"]


def frame(spark, texts, ids=None):
    """A documents table; further columns carry names that operators use inside."""
    ids = ids or range(len(texts))
    rows = [(i, "en" if k % 3 else None, "web", t, 1, "x", 2, "y", 3, 4) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def tables(spark, folder, texts, ids=None) -> str:
    """A folder that holds these texts as its documents table."""
    frame(spark, texts, ids).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
