"""Near copies, repeated text and benchmark leaks against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
from made_up import frame, odd_texts, sentence, tables

from cardwatch.llm import ngram_join, repeated_text


def _texts_with_copies() -> list[str | None]:
    rng = random.Random(5)
    texts = odd_texts()
    for _ in range(12):
        words = sentence(rng, rng.choice([30, 80, 200])).split(" ")
        for _ in range(rng.choice([1, 2, 6])):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_equal_all_pairs(spark, tmp_path):
    texts = _texts_with_copies()
    sets = [_shingles(t) for t in texts]
    component = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert len(set(component)) < len(component) - 5
    got = ngram_join.near_duplicates(spark, tables(spark, tmp_path, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, len(s), component[i]) for i, s in enumerate(sets)]
    kept = ngram_join.keep_one_of_each(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))
    assert kept.columns == frame(spark, texts).columns


def test_repeated_text_equals_all_windows(spark, tmp_path):
    texts = [t for t in _texts_with_copies() if len(t or "") < 10_000]
    seen, expected = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sum(e[2] for e in expected) > 1000
    got = repeated_text.document_repeats(spark, tables(spark, tmp_path, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == expected


def test_long_texts_are_cut_into_blocks():
    """Every window keeps its anchor, wherever blocks end."""
    rng = random.Random(8)
    texts = [sentence(rng, n).encode() for n in (900, 1, 60, 400)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])

    def anchors(block):
        return {int(w): (int(text), int(anchor)) for start, count, text, anchor in zip(*repeated_text.stretches(data, offsets, block)) for w in range(start, start + count)}

    whole = anchors(repeated_text.BLOCK)
    assert len(whole) == sum(max(len(t) - repeated_text.WINDOW + 1, 0) for t in texts)
    assert all(anchors(block) == whole for block in (70, 333, 1000))


def test_crowded_anchors_give_the_same_result(spark, monkeypatch):
    """Anchors with too many stretches for one collection are split into windows."""
    docs = frame(spark, [t for t in _texts_with_copies() if len(t or "") < 10_000])
    usual = sorted(map(tuple, repeated_text.remove_repeats(docs).drop("kept").collect()))
    monkeypatch.setattr(repeated_text, "COLLECTION", 2)
    assert sorted(map(tuple, repeated_text.remove_repeats(docs).drop("kept").collect())) == usual


def test_many_stretches_of_one_anchor_are_compared_in_linear_time():
    """Made-up stretches around one 32-byte anchor, against a table of all windows."""
    rng = random.Random(14)
    part = lambda n: [bytes(rng.choices(b"abcdefgh ", k=n)) for _ in range(40)]
    left, right, anchor = part(60), part(60), bytes(range(100, 132))
    value = repeated_text.anchor_values(np.frombuffer(anchor, np.uint8))[0]
    strings = [rng.choice(left)[rng.randrange(60) :] + anchor + rng.choice(right) + bytes(rng.choices(b"xyz", k=rng.randrange(8, 60))) for _ in range(20_000)]
    seen, expected = set(), []
    for i, s in enumerate(strings):
        windows = [s[k : k + 100] for k in range(len(s) - 99)]
        expected += [(i, k) for k, w in enumerate(windows) if w in seen]
        seen.update(windows)
    begun = time.process_time()
    owner, place = repeated_text.repeated_windows(strings, np.full(len(strings), value))
    assert time.process_time() - begun < 6
    assert len(expected) > 10_000 and list(zip(owner.tolist(), place.tolist())) == expected
