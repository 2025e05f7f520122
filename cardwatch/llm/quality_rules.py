"""Reject documents whose make-up departs from that of their language.

Each document gives two histograms: its characters by class, and its words by a
short list of each language's commonest function words. They are compared with
the pooled histogram of all documents of the same language by Jensen-Shannon
distance (base 2, so 0 to 1). Short documents fluctuate more, so the largest word
distance allowed falls as they get longer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from cardwatch.llm.components import stored
from cardwatch.llm.textarrays import Texts, map_texts, span_hashes

#: The commonest function words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as by this from are be at or an have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec ce",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
}
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Words from which the class distance is judged, and the largest one kept.
CLASS_GUARD, MAX_CLASS_DISTANCE = 50, 0.28
#: The largest word distance kept in endless documents. Chance adds to the squared
#: distance in proportion to one over the number of words.
MAX_WORD_DISTANCE, WORD_CHANCE = 0.26, 1.6

#: Bytes of text profiled at once. Counting takes about fifty times as much memory.
PROFILE_BYTES = 1 << 19

_CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _class_table() -> np.ndarray:
    """The class of each byte; a multi-byte character counts at its first byte, as a small letter."""
    table = np.full(256, _CLASSES.index("other"), np.uint8)
    for b in range(128):
        c = chr(b)
        table[b] = _CLASSES.index("lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else
                                  "space" if c in " \t\n\x0b\x0c\r" else "stop" if c in ".,;:?'\"()-" else
                                  "symbol" if b > 32 and b != 127 else "other")
    table[0xC0:] = _CLASSES.index("lower")
    table[0x80:0xC0] = len(_CLASSES)
    return table


_CLASS_OF = _class_table()
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_LIST = sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def _word_keys() -> np.ndarray:
    raw = [w.encode() for w in _WORD_LIST]
    ends = np.cumsum([len(w) for w in raw])
    return span_hashes(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], ends[:-1]]), ends)


def _profile(column: pa.Array) -> list[pa.Array]:
    texts = Texts.of(column)
    n = len(texts)
    words = texts.words()
    n_words = words.counts()
    head = (texts.data & 0xC0) != 0x80
    word_chars = texts.per_text(head & ~texts.spaces())
    symbols = texts.per_text(_SYMBOL[texts.data])

    lines = texts.lines()
    first = np.searchsorted(words.starts, lines.starts)
    worded = np.searchsorted(words.starts, lines.ends) > first
    owner, hashes = lines.owner[worded], lines.hashes[worded]
    order = np.lexsort((hashes, owner))
    again = np.flatnonzero((np.diff(hashes[order]) == 0) & (np.diff(owner[order]) == 0)) if len(order) else []
    dup_lines = np.bincount(owner[order][again], minlength=n) if len(again) else np.zeros(n, np.int64)

    at, windows = words.windows(3)
    covered = np.zeros(len(words.starts) + 1, bool)
    if len(at):
        # the text's number sets its windows apart from equal ones elsewhere in the slice
        keys = windows ^ (words.owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        for k in range(3):
            covered[twice + k] = True
    repeated = np.bincount(words.owner[covered[:-1]], minlength=n)

    owners = np.repeat(np.arange(n), np.diff(texts.offsets))
    width = len(_CLASSES) + 1
    classes = np.bincount(owners * width + _CLASS_OF[texts.data], minlength=n * width).reshape(n, width)[:, :-1]
    lower = texts.words(lower=True)
    keys = _word_keys()
    rank = np.argsort(keys)
    place = np.minimum(np.searchsorted(keys[rank], lower.hashes), len(keys) - 1)
    which = np.where(keys[rank][place] == lower.hashes, rank[place], len(keys))
    width = len(keys) + 1
    common = np.bincount(lower.owner * width + which, minlength=n * width).reshape(n, width)

    def lists(table):
        return pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, table.shape[1]), pa.int32()), pa.array(table.ravel(), pa.int64()))

    return [*(pa.array(x, pa.int64()) for x in (n_words, word_chars, symbols, dup_lines, repeated)), lists(classes), lists(common)]


def profiles(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts and both histograms of each document. A null text has no words."""
    return map_texts(docs, keep, [*(StructField(c, LongType()) for c in _COUNTS),
                                  StructField("classes", ArrayType(LongType())), StructField("common", ArrayType(LongType()))], _profile, most=PROFILE_BYTES)


def references(profiled: DataFrame) -> DataFrame:
    """One row per language: the summed histograms of all its documents."""
    def summed(c: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(c)[i]) for i in range(size)]).alias(f"{c}_reference")

    return profiled.groupBy("lang").agg(summed("classes", len(_CLASSES)), summed("common", len(_WORD_LIST) + 1))


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms with the same bins; 0 if either is empty."""
    def total(c: Column) -> Column:
        return F.aggregate(c, F.lit(0.0), lambda a, x: a + x)

    both = F.arrays_zip(F.transform(counts, lambda x: x / total(counts)).alias("p"),
                        F.transform(reference, lambda x: x / total(reference)).alias("q"))

    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x)).otherwise(0.0)

    divergence = F.aggregate(both, F.lit(0.0), lambda a, x: a + (part(x["p"]) + part(x["q"])) / 2 - part((x["p"] + x["q"]) / 2))
    return F.when((total(counts) > 0) & (total(reference) > 0), F.sqrt(F.greatest(divergence, F.lit(0.0)))).otherwise(0.0)


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per document its counts, both distances, ``base_failed`` and ``kept``, after the
    columns ``keep`` (by default its doc_id).

    Documents of null language are compared with each other. Texts that are
    null, empty or under 50 words fail, as do those with over half of their
    words in repeated three-word runs. ``docs`` needs doc_id, text and lang;
    other columns play no part. Repeated rows are judged alike.
    """
    keep = keep or ["doc_id"]
    # one row per language: once written, Spark knows its size and sends it to the documents
    known = stored(references(profiles(docs, ["lang"])).withColumnRenamed("lang", "reference_lang"), "references")
    profiled = profiles(docs, list(dict.fromkeys([*keep, "lang"])))
    joined = profiled.join(known, profiled.lang.eqNullSafe(known.reference_lang), "left")
    judged = joined.select(
        *keep, *_COUNTS,
        ((F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))).alias("base_failed"),
        distance(F.col("classes"), F.col("classes_reference")).alias("class_distance"),
        distance(F.col("common"), F.col("common_reference")).alias("word_distance"))
    odd = (((F.col("n_words") >= CLASS_GUARD) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
           | (F.col("word_distance") > F.sqrt(MAX_WORD_DISTANCE**2 + WORD_CHANCE / F.greatest("n_words", F.lit(1)))))
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns. Each row is judged by
    itself, so repeated rows stay or go together, with or without a doc_id."""
    # the columns travel under names that no count or histogram has
    own = {c: f"__own_{c}" for c in docs.columns}
    named = docs.select(*[F.col(c).alias(n) for c, n in own.items()], "lang", "text")
    return judge(named, list(own.values())).where("kept").select(*[F.col(n).alias(c) for c, n in own.items()])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
