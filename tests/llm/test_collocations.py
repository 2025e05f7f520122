"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up import WORDS, frame, odd_texts, sentence
from pyspark.sql import functions as F

from cardwatch.llm import collocations


def _expected(rows, most, least):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [b for p, b in f.items() if len(p) == 3 > len(phrase) and b >= least and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _texts():
    rng = random.Random(8)
    texts = odd_texts()
    for _ in range(60):
        words = sentence(rng, 60).split(" ")
        for phrase in ("New York", "new york city", "as well as", "ß ü", "a.b c!d e", "x x x x"):
            words.insert(rng.randrange(len(words)), phrase)
        texts.append(rng.choice([" ", "  ", "\t"]).join(words) + rng.choice([".", "\x0b end", "\n"]))
    return texts + [texts[-1]] * 12


@pytest.mark.parametrize("most, least", [(2000, 10), (7, 3)])
def test_equals_a_count_of_every_phrase(spark, most, least):
    docs = frame(spark, _texts())
    got = collocations.collocations(docs, most, least).collect()
    assert got and sorted(map(tuple, got)) == _expected([(r.lang, r.text) for r in docs.collect()], most, least)


def test_many_ranges_and_shards_give_the_same(spark, monkeypatch):
    """A shard ends within a text, and every range unites many shards."""
    docs = frame(spark, _texts()).repartition(6)
    whole = sorted(map(tuple, collocations.frequent_phrases(docs, 5).collect()), key=repr)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5000)
    cut = sorted(map(tuple, collocations.frequent_phrases(docs, 5).collect()), key=repr)
    assert cut == whole


def test_a_phrase_across_two_shards_counts(monkeypatch):
    """Phrases that begin in one shard of words and end in the next are whole."""
    import pyarrow as pa

    def counts(words):
        monkeypatch.setattr(collocations, "_SHARD_WORDS", words)
        batch = pa.record_batch({"lang": ["en"] * 3, "text": [" ".join(WORDS[:20] * 3), "a b. c", ""]})
        parts = pa.Table.from_batches(list(collocations._count(1, np.full(1 << 23, 255, np.uint8))([batch])))
        return sorted(map(str, collocations._unite(1)(parts).to_pylist()))

    assert counts(7) == counts(1000)


def test_the_sieve_lets_all_frequent_phrases_through(spark):
    """What the sieve holds back is rare, and it holds most rare phrases back."""
    docs = frame(spark, _texts()).selectExpr("coalesce(lang, 'und') lang", "coalesce(text, '') text")
    sieve = collocations._sieve(docs, 4, 10)
    everything = np.full_like(sieve, 255)

    def phrases(own):
        return sorted(map(str, docs.mapInArrow(collocations._count(1, own), collocations._PARTS).groupBy("part")
                          .applyInArrow(collocations._unite(10), collocations._GRAMS).collect()))

    assert phrases(sieve) == phrases(everything)
    assert np.unpackbits(sieve).sum() < 20_000


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(collocations._score(*[F.lit(x) for x in (10**12 + 7, 10**12 + 9, 3 * 10**12)]).alias("s")).first()
    assert row.s == 10**6 * (10**12 + 7) ** 2 // ((10**12 + 9) * 3 * 10**12)


def test_empty_tables_have_no_phrases(spark):
    assert collocations.collocations(frame(spark, ["a"]).limit(0)).collect() == []
    assert collocations.collocations(frame(spark, [None, ""])).collect() == []
