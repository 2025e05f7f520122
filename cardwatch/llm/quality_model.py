"""Score document quality with a classifier trained on weak labels.

Simple heuristics each call a document good, bad, or abstain. How far each can be
trusted is not known; expectation-maximisation finds the accuracies that explain best
how they agree and differ over the whole corpus, and with them the chance that a
document is good. These chances train a linear scorer on hashed byte trigrams,
which then scores every document, also those on which the heuristics are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from cardwatch.llm.quality_rules import profiles
from cardwatch.llm.textarrays import Texts, map_texts

#: Documents that the scorer is trained on; the rest are only scored.
TRAINING_DOCUMENTS = 4000
FEATURE_BITS = 12
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)


def votes(profiled: DataFrame) -> list[Column]:
    """What each heuristic says: 1 good, -1 bad, 0 nothing."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    classes = F.col("classes")
    common = 1 - F.element_at("common", -1) / words

    def says(bad: Column, good: Column) -> Column:
        return F.when(F.col("n_words") == 0, -1).when(bad, -1).when(good, 1).otherwise(0)

    symbols, capitals = F.col("n_symbols") / chars, classes[_UPPER] / chars
    repeated, lines, length = F.col("n_repeat_words") / words, F.col("n_dup_lines"), F.col("word_chars") / words
    return [says(symbols > 0.03, symbols < 0.005), says(capitals > 0.2, capitals < 0.08), says(repeated > 0.3, repeated < 0.05),
            says(common < 0.1, common > 0.2), says(lines > 2, F.lit(False)), says((length < 3) | (length > 12), F.lit(False)),
            says(F.col("n_words") < 20, F.col("n_words") > 100)]


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that documents with each pattern of votes are good."""
    chance = 1 / (1 + np.exp(-patterns.sum(axis=1)))
    for _ in range(rounds):
        logs = []
        for weight in (chance * counts, (1 - chance) * counts):
            # how often each heuristic gives each vote on documents of this class
            table = np.stack([((patterns == v) * weight[:, None]).sum(axis=0) + 0.1 for v in (-1, 0, 1)])
            table /= table.sum(axis=0)
            logs.append(np.log(weight.sum() + 1) + np.log(np.take_along_axis(table, patterns + 1, axis=0)).sum(axis=1))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def _trigrams(texts: Texts) -> np.ndarray:
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    joined = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def _histograms(column: pa.Array) -> list[pa.Array]:
    texts = Texts.of(column)
    features, size = _trigrams(texts), 1 << FEATURE_BITS
    rows = [np.bincount(features[a:b], minlength=size) / max(1, b - a) for a, b in zip(texts.offsets, texts.offsets[1:])]
    return [pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())]


def train(x: np.ndarray, chance: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant."""
    scale = 1 / (x.std(axis=0) + 1e-3)
    rows = np.concatenate([x * scale, np.ones((len(x), 1), np.float32)], axis=1, dtype=np.float32)
    weights, speed = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    # both classes weigh the same
    balance = np.where(chance > 0.5, 0.5 / max(1e-3, (chance > 0.5).mean()), 0.5 / max(1e-3, (chance <= 0.5).mean())).astype(np.float32)
    step = 1 / max(1e-6, float((rows**2).sum(axis=1).mean()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        speed = 0.9 * speed - step * (rows.T @ (balance * (p - chance)) / len(rows) + 1e-3 * weights)
        weights += speed
    weights[:-1] *= scale
    return weights


def score(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``weak_label`` (the heuristics' joint verdict), ``score`` (both from 0
    to 1) and ``kept`` (score of a half or more).

    Null and empty texts are scored 0. ``docs`` needs doc_id, text and lang;
    repeated rows are scored alike. An empty table gives an empty result.
    """
    profiled = profiles(docs, ["doc_id", "lang"])
    voted = profiled.select("doc_id", F.array(*votes(profiled)).alias("votes"))
    counted = voted.groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([r["votes"] for r in counted], np.int64)
    chance = label_model(patterns, np.array([r["count"] for r in counted], float)) if counted else np.zeros(0)
    verdict = {tuple(p): float(c) for p, c in zip(patterns.tolist(), chance)}

    drawn = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.join(F.broadcast(drawn), "doc_id", "left_semi").select("doc_id", "text", "lang")
    labelled = map_texts(profiles_with_text(sample), ["votes"], [StructField("histogram", BinaryType())], _histograms).toArrow()
    size = 1 << FEATURE_BITS
    x = np.frombuffer(b"".join(labelled.column("histogram").to_pylist()), np.float32).reshape(-1, size)
    weights = train(x, np.array([verdict[tuple(v)] for v in labelled.column("votes").to_pylist()], np.float32)) if len(x) else np.zeros(size + 1, np.float32)

    def compute(column):
        texts = Texts.of(column)
        sums = np.concatenate([[0.0], np.cumsum(weights[_trigrams(texts)], dtype=np.float64)])
        lengths = np.diff(texts.offsets)
        linear = np.diff(sums[texts.offsets]) / np.maximum(lengths, 1) + weights[-1]
        return [pa.array(np.where(lengths > 0, 1 / (1 + np.exp(-np.clip(linear, -30, 30))), 0.0))]

    table = docs.sparkSession.createDataFrame([(list(k), v) for k, v in verdict.items()], "votes array<int>, weak_label double")
    scored = map_texts(profiles_with_text(docs), ["doc_id", "votes"], [StructField("score", DoubleType())], compute)
    return scored.join(F.broadcast(table), "votes", "left").select("doc_id", "weak_label", "score", (F.col("score") >= 0.5).alias("kept"))


def profiles_with_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and votes of each document."""
    profiled = profiles(docs.withColumn("__own", F.col("text")), ["doc_id", "__own"])
    return profiled.select("doc_id", F.col("__own").alias("text"), F.array(*votes(profiled)).alias("votes"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the documents table and score all of it."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"))
