"""Packed sequences hold every token once, in order and with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from made_up import frame, odd_texts, sentence, tables

from cardwatch.llm import packing


def _ids(texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]


def test_pieces_make_up_all_documents_and_fill_sequences(spark, tmp_path):
    rng = random.Random(3)
    texts = odd_texts() + [sentence(rng, rng.choice([3, 50, 300, 700, 1500])) for _ in range(300)] + [sentence(rng, 5)] * 90
    ids = _ids(texts)
    rows = packing.document_pieces(spark, tables(spark, tmp_path, texts)).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(documents) == len(texts)
    for parts, most in [*((p, len(ids[d])) for d, p in documents.items()), *((p, 2048) for p in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at <= most
    total = sum(map(len, ids))
    assert total == sum(r.length for r in rows)
    assert 2048 * len(sequences) < 1.02 * total + 2048


def test_ids_are_the_default_output_and_an_empty_table_has_none(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one two", None, "one two"]
    got = packing.pack(frame(spark, texts, [7, None, 7]), path).collect()
    assert sorted(bytes(r.ids) for r in got) == sorted(i.tobytes() for i in _ids(texts))
    assert len({r.sequence_id for r in got}) == 1
    assert packing.pack(frame(spark, texts).limit(0), path).count() == 0


def test_least_squares_finds_an_exact_solution():
    """A histogram made from known combinations is used up by those found."""
    ways = packing.combinations(64)
    assert (ways.sum(axis=1) == 64).all() and len(np.unique(np.sort(ways), axis=0)) == len(ways)
    rng = np.random.default_rng(1)
    histogram = np.zeros(65, np.int64)
    for k in rng.choice(len(ways), 25, replace=False):
        np.add.at(histogram, ways[k], int(rng.integers(50, 5000)))
    histogram[0] = 0
    counts = packing.repeat_counts(histogram.astype(float), ways)
    used = np.zeros(65)
    for place in ways.T:
        np.add.at(used, place, counts)
    assert (counts >= 0).all() and abs(used - histogram)[1:].max() < 1
    left = histogram.copy()
    for bins, n in packing.plan(histogram):
        np.subtract.at(left, list(bins), n)
    assert (left >= 0).all() and left.sum() < 0.01 * histogram.sum()
