"""The corpus pipeline from end to end on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from made_up import SCHEMA, odd_texts, sentence
from pyspark.sql import functions as F

PLAIN = "the of and to a in is that it for was on with as by this from are be at or an have".split(" ")


def _prose(rng, words):
    """Words and common function words in turn, in lines that end with a full stop."""
    text = [w for pair in zip(sentence(rng, words // 2).split(" "), rng.choices(PLAIN, k=words // 2)) for w in pair]
    return ".\n".join(" ".join(text[k : k + 12]) for k in range(0, len(text), 12))


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    rng = random.Random(4)
    clean = [_prose(rng, 30_000 if k == 9 else 200) for k in range(40)]
    # a long text without common words would count as the language's norm
    odd = [t for t in odd_texts() if len(t or "") < 10_000]
    secretive = _prose(rng, 200)
    item = " ".join(_prose(rng, 30).split())
    key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))  # made up, opens nothing
    texts = [*clean, clean[3], clean[3] + " once more", clean[5] + "\n" + item + ".\n" + clean[6][:300], secretive + f"\nkey {key} end.", *odd]
    rows = [(i, "en", "web", t, 1, "x", 2, "y", 3, 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "en", None, _prose(rng, 150), 1, "x", 2, "y", 3, 4), rows[0]], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        seen[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == SCHEMA.replace(" string", "").replace(" long", "").replace(" int", "").split(", ")
    ids = {name: [r.doc_id for r in d.select("doc_id").collect()] for name, d in seen.items()}
    assert set(range(44)) <= set(ids["quality rules"])
    assert set(ids["near duplicates"]) & set(range(44)) == set(range(40)) | {42, 43}
    assert 42 not in ids["benchmark leaks"] and set(range(40)) <= set(ids["benchmark leaks"])
    masked = seen["secrets"].where("doc_id = 43").first().text
    assert key not in masked and masked.startswith(secretive)
    assert sorted(ids["encoding"], key=repr) == sorted(ids["secrets"], key=repr)
    assert seen["encoding"].where(F.col("n_tokens") == 0).count() == 0
    whole = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    assert sorted(whole, key=repr) == sorted(seen["encoding"].select("doc_id", "n_tokens").collect(), key=repr)


def test_an_empty_corpus_passes_through(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
