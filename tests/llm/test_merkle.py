"""Merkle proofs against a tree built row by row."""

from __future__ import annotations

import hashlib

from made_up import frame, odd_texts
from pyspark.sql import functions as F

from cardwatch.llm import merkle


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, **changed):
    values = [changed.get(f, row[f]) for f in merkle.FIELDS]
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _tree(nodes):
    """The root, and each node's neighbours from the bottom to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    paths = [[(lv[(k >> d) ^ 1], (k >> d) & 1) if (k >> d) ^ 1 < len(lv) else None for d, lv in enumerate(levels[:-1])] for k in range(len(nodes))]
    return levels[-1][0], paths


def _expected(rows, received):
    """Per row (leaf, subroot, root, digest of the proof, folded root)."""
    by_lang = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r))):
        by_lang.setdefault(r.lang, []).append(r)
    langs = sorted(by_lang, key=lambda c: (c is not None, (c or "").encode()))
    trees = [_tree([_leaf(r) for r in by_lang[c]]) for c in langs]
    root, upper = _tree([t[0] for t in trees])
    out = []
    for lang, (subroot, paths), above in zip(langs, trees, upper):
        for r, path in zip(by_lang[lang], paths):
            folded = received(r)
            for step in path + above:
                folded = _hash([folded] if step is None else [step[0], folded] if step[1] else [folded, step[0]])
            out.append((r.doc_id, _leaf(r), subroot, root, _hash(s[0] for s in path + above if s), folded, folded == root))
    return sorted(out, key=repr)


def _documents(spark, n):
    texts = [(t or "")[:50] or t for t in odd_texts()]
    table = frame(spark, [texts[i % len(texts)] for i in range(n)], [None if i == 5 else i // 2 if i < 20 else i for i in range(n)])
    lang = F.expr("case when n > 0 and doc_id % 11 = 0 then 'ß' when doc_id % 7 = 0 then '' when doc_id = 23 then 'alone' else lang end")
    return table.withColumn("n_chars", F.when(F.col("doc_id") % 3 > 0, F.length("text").cast("long"))).withColumn("lang", lang)


def test_proofs_equal_a_tree_built_row_by_row(spark):
    docs = _documents(spark, 150)
    changed = F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    # small superblocks give several passes even with few rows
    got = merkle.manifest(docs, {"n_chars": changed}, height=2).collect()

    def received(r):
        return _leaf(r, n_chars=r.n_chars + 1) if r.n_chars is not None and r.doc_id % 5 == 0 else _leaf(r)

    assert sorted(map(tuple, got), key=repr) == _expected(docs.collect(), received)
    assert {r.verified for r in got} == {True, False}


def test_small_and_empty_tables(spark):
    docs = _documents(spark, 40)
    for part in (docs.where("doc_id = 30"), docs.where("doc_id is null"), docs):
        got = merkle.manifest(part).collect()
        assert sorted(map(tuple, got), key=repr) == _expected(part.collect(), _leaf)
    assert merkle.manifest(docs.limit(0)).collect() == []


def test_a_proof_leads_to_the_root(spark):
    rows = merkle.proofs(_documents(spark, 30)).collect()
    assert all(merkle.fold(r.leaf, r.proof) == r.root == r.folded_root for r in rows)
    assert any(merkle.ALONE in r.proof for r in rows)
