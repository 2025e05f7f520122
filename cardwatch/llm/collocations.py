"""Phrases whose words stand together far more often than chance would have it.

Every shard of the corpus sorts its one- to three-word phrases and turns them into
a weighted acyclic automaton: two words lead to a state that weighs how often they
stand together, and each arc that leaves it, a third word, weighs how often that one
follows. Automata are cut by ranges of hashed two-word prefixes. The parts that cover
one range are united, which sums their weights, and phrases below the minimum go. No
part of a frequent phrase is rare, so what stays answers all that follows: a phrase's
parts are found by composing it with the arcs that are left, as joins.

For the same reason, a first pass over the texts can tell most rare words and pairs by
a sieve of fixed size. It may let rare ones through, but never holds back a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import stored
from cardwatch.llm.textarrays import Texts, mix, slices, span_hashes
from cardwatch.session import ship_package

MIN_COUNT = 10
#: Phrases reported for each language.
MOST = 2000
#: A phrase goes if a longer one accounts for this share of its occurrences, in hundredths.
CONTAINED = 50
UNKNOWN = "und"
#: Bytes of text that a range of prefixes stands for.
RANGE_BYTES = 1 << 25
#: The sieve of words and pairs has two to this power bits, 8 MB. It is sent to all tasks.
SIEVE_BITS = 26

_SHARD_BYTES = 6 << 20
_ID_BITS = 21
#: Words sorted at once; two more are looked at. With the languages, they have ids of 21 bits.
_SHARD_WORDS = 1 << _ID_BITS - 1
_U = np.uint64
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))
_PARTS = "part int, words array<string>, singles binary, states binary, arcs binary"
_GRAMS = "lang string, first string, second string, third string, n long, front long"


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cut = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0]))
    return keys[cut], np.add.reduceat(weights[order], cut)


def _spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, whose they are, and whether the next word belongs
    to the same piece of text."""
    gap = _GAP[texts.data]
    edge = np.ones(len(gap) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[texts.offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] = gap
    edge[texts.offsets] = True
    ends = np.flatnonzero(edge[1:] & ~gap) + 1
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets)))
    broken = np.searchsorted(np.flatnonzero(_BREAK[texts.data]), starts)
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (owner[1:] == owner[:-1]) & (broken[1:] == broken[:-1])
    return starts, ends, owner, follows


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans as an array of strings."""
    stops = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(stops[-1]) + np.repeat(starts - stops[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data[at]))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _U(3) + second)


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((mix(hashes) >> _U(32)) * _U(ranges) >> _U(32)).astype(np.int64)


@dataclass
class _Shard:
    """Consecutive words: hashes that tell languages apart, spans, and which go together.
    Phrases that begin in the first ``own`` words belong to this shard."""

    hashes: np.ndarray
    follows: np.ndarray
    owner: np.ndarray
    spell: Callable[[np.ndarray], pa.Array]
    own: int
    langs: list[str]
    salts: np.ndarray
    lang_of: np.ndarray


def _shards(batches) -> Iterator[_Shard]:
    for batch in batches:
        for part in slices(batch, "text", _SHARD_BYTES):
            texts = Texts.of(part.column("text"))
            data = texts.lowered()
            starts, ends, owner, follows = _spans(texts)
            lang = part.column("lang")
            coded = lang.dictionary_encode()
            langs, lang_of = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            salts = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in langs], np.uint64)
            hashes = mix(span_hashes(data, starts, ends) + salts[lang_of][owner])
            for at in range(0, len(starts), _SHARD_WORDS):
                upto = slice(at, at + _SHARD_WORDS + 2)

                def spell(k, at=at):
                    k = k + at
                    return pc.binary_join_element_wise(lang.take(pa.array(owner[k])), _spelled(data, starts[k], ends[k]), "\t")

                goes_on = follows[upto].copy()
                goes_on[-1] = False
                yield _Shard(hashes[upto], goes_on, owner[upto], spell, _SHARD_WORDS, langs, salts, lang_of)


def _tally(parts: int, least: int):
    """Counts the words and pairs of each shard by 32 bits of their hashes."""
    def run(batches):
        for shard in _shards(batches):
            two = np.flatnonzero(shard.follows[: shard.own])
            keys = np.concatenate([shard.hashes[: shard.own], _pair(shard.hashes[two], shard.hashes[two + 1])]) >> _U(32)
            keys, n = np.unique(keys.astype(np.uint32), return_counts=True)
            cut = np.searchsorted(keys, np.arange(parts + 1) * ((1 << 32) // parts))
            n = np.minimum(n, least).astype("<u4")
            full = np.flatnonzero(np.diff(cut))
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int32()), *(pa.array([x[cut[k] : cut[k + 1]].tobytes() for k in full], pa.binary())
                                              for x in (np.diff(keys, prepend=np.uint32(0)), n)),
                pa.array([int(keys[cut[k] - 1]) if cut[k] else 0 for k in full], pa.int64())], names=["part", "steps", "counts", "before"])

    return run


def _sift(least: int):
    """The bits of the sieve at which enough words or pairs meet, for one part of it."""
    def run(table: pa.Table) -> pa.Table:
        keys = [before + np.cumsum(np.frombuffer(x, "<u4").astype(np.int64)) for x, before in zip(table.column("steps").to_pylist(), table.column("before").to_pylist())]
        n = [np.frombuffer(x, "<u4").astype(np.int64) for x in table.column("counts").to_pylist()]
        keys, n = _counted(np.concatenate(keys), np.concatenate(n))
        bits = np.unique(keys[n >= least] >> 32 - SIEVE_BITS)
        low = int(table.column("part")[0].as_py())
        return pa.table({"part": pa.array([low], pa.int32()), "bits": pa.array([bits.astype("<u4").tobytes()], pa.binary())})

    return run


def _sieve(texts: DataFrame, parts: int, least: int) -> np.ndarray:
    """Packed bits, one for each range of hashes in which a frequent word or pair may lie."""
    parts = min(1 << (parts - 1).bit_length(), 1 << SIEVE_BITS)
    tallies = texts.mapInArrow(_tally(parts, least), "part int, steps binary, counts binary, before long")
    found = np.zeros(1 << SIEVE_BITS, bool)
    # writing the bits first lets go of the tallies, which would fill the disks beside the automata
    for row in stored(tallies.groupBy("part").applyInArrow(_sift(least), "part int, bits binary"), "sieve").toLocalIterator():
        found[np.frombuffer(row.bits, "<u4")] = True
    return np.packbits(found, bitorder="little")


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> _U(64 - SIEVE_BITS)
    return (sieve[(at >> _U(3)).astype(np.int64)] >> (at & _U(7)).astype(np.uint8) & 1).astype(bool)


def _automata(shard: _Shard, ranges: int, sieve: np.ndarray):
    """The automaton of a shard's phrases, without what the sieve holds back, one row
    per range. The empty word stands for all words of a language."""
    own = shard.own
    values, first, ids = np.unique(shard.hashes, return_index=True, return_inverse=True)
    langs = np.bincount(shard.lang_of[shard.owner[:own]], minlength=len(shard.langs))
    words = pa.concat_arrays([shard.spell(first), pa.array([f"{v}\t" for v in shard.langs], pa.string())])
    single_n = np.concatenate([np.bincount(ids[:own], minlength=len(values)), langs])
    values = np.concatenate([values, shard.salts])
    keep = _passes(sieve, values)
    keep[len(values) - len(langs) :] = True
    singles = np.flatnonzero((single_n > 0) & keep)
    two = np.flatnonzero(shard.follows[:own])
    frequent = np.zeros(len(ids) + 1, bool)
    at = np.flatnonzero(shard.follows)
    frequent[at] = _passes(sieve, _pair(shard.hashes[at], shard.hashes[at + 1]))
    two = two[frequent[two]]
    three = two[frequent[two + 1]]
    pairs, pair_n = np.unique(ids[two] << _ID_BITS | ids[two + 1], return_counts=True)
    triples, triple_n = np.unique((ids[three] << _ID_BITS | ids[three + 1]) << _ID_BITS | ids[three + 2], return_counts=True)
    low = (1 << _ID_BITS) - 1
    a, b, c = pairs >> _ID_BITS, pairs & low, triples & low
    state = np.searchsorted(pairs, triples >> _ID_BITS)
    arcs = np.bincount(state, minlength=len(pairs))

    of_pair = _ranges(_pair(values[a], values[b]), ranges)
    by_part = [(_ranges(values[singles], ranges), [singles, single_n[singles]]), (of_pair, [a, b, pair_n, arcs]), (of_pair[state], [c, triple_n])]
    cuts = []
    for part, columns in by_part:
        order = np.argsort(part, kind="stable")
        cuts.append((np.searchsorted(part[order], np.arange(ranges + 1)), [x[order] for x in columns]))
    for k in range(ranges):
        (s, s_n), (a_, b_, n, m), (c_, c_n) = ([x[at[k] : at[k + 1]] for x in columns] for at, columns in cuts)
        if len(s) or len(a_):
            used, local = np.unique(np.concatenate([s, a_, b_, c_]), return_inverse=True)
            s, a_, b_, c_ = np.split(local, np.cumsum([len(s), len(a_), len(b_)]))
            yield (k, words.take(pa.array(used)), *(np.stack(x).astype("<u4").tobytes() for x in ([s, s_n], [a_, b_, n, m], [c_, c_n])))


def _rows(parts: list[tuple]) -> pa.RecordBatch:
    ranges, words, *arrays = zip(*parts)
    limits = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    return pa.RecordBatch.from_arrays([
        pa.array(ranges, pa.int32()), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.concat_arrays(words)),
        *(pa.array(x, pa.binary()) for x in arrays)], names=[f.split(" ")[0] for f in _PARTS.split(", ")])


def _count(ranges: int, sieve: np.ndarray):
    """Turns texts into automata, a shard at a time."""
    def run(batches):
        for shard in _shards(batches):
            if parts := list(_automata(shard, ranges, sieve)):
                yield _rows(parts)

    return run


def _arrays(column: pa.ChunkedArray, rows: int) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4").reshape(rows, -1).astype(np.int64) for x in column.to_pylist()]


def _unite(least: int):
    """Unites the automata of one range and drops what is rarer than ``least``."""
    def run(table: pa.Table) -> pa.Table:
        lists = table.column("words").combine_chunks()
        coded = pc.list_flatten(lists).dictionary_encode()
        codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        limits = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])

        singles, states, arcs = ([], []), ([], []), ([], [], [])
        for low, (s, s_n), (a, b, n, m), (c, c_n) in zip(limits, _arrays(table.column("singles"), 2), _arrays(table.column("states"), 4), _arrays(table.column("arcs"), 2)):
            pair = codes[low + a] * len(words) + codes[low + b]
            for target, made in ((singles, (codes[low + s], s_n)), (states, (pair, n)), (arcs, (np.repeat(pair, m), codes[low + c], c_n))):
                for held, x in zip(target, made):
                    held.append(x)
        single, single_n = _counted(*map(np.concatenate, singles))
        pair, pair_n = _counted(*map(np.concatenate, states))
        from_pair, third, third_n = map(np.concatenate, arcs)
        arc, arc_n = _counted(np.searchsorted(pair, from_pair) * len(words) + third, third_n)

        split = pc.list_flatten(pc.split_pattern(words, "\t", max_splits=1, reverse=True))
        langs, spelled = split[::2], split[1::2]
        out = []
        keep, kept_pair, kept_arc = single_n >= least, pair_n >= least, arc_n >= least
        state, third = np.divmod(arc[kept_arc], max(len(words), 1))
        for ids, n, front in (((single[keep],), single_n[keep], None), (np.divmod(pair[kept_pair], max(len(words), 1)), pair_n[kept_pair], None),
                              ((*np.divmod(pair[state], max(len(words), 1)), third), arc_n[kept_arc], pair_n[state])):
            columns = {"lang": langs.take(pa.array(ids[0])), "n": n} | {name: spelled.take(pa.array(x)) for name, x in zip(("first", "second", "third"), ids)}
            out.append(pa.table(columns | ({} if front is None else {"front": front})))
        schema = pa.schema([("lang", pa.string()), ("first", pa.string()), ("second", pa.string()), ("third", pa.string()), ("n", pa.int64()), ("front", pa.int64())])
        return pa.concat_tables([pa.table({f.name: t.column(f.name).cast(f.type) if f.name in t.column_names else pa.nulls(len(t), f.type) for f in schema}) for t in out])

    return run


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """Phrases of one to three words (``first``, ``second``, ``third``) that occur at
    least ``least`` times in a language, with their number ``n``, and for three words
    also that of the first two (``front``). Rows without words hold the number of all
    words of the language, in parts that add up."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    automata = texts.mapInArrow(_count(ranges, _sieve(texts, 2 * ranges, least)), _PARTS)
    return stored(automata.groupBy("part").applyInArrow(_unite(least), _GRAMS), "phrases")


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a * a / (left * right), rounded down, in exact arithmetic."""
    wide = [c.cast("decimal(15,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0]), wide[1] * wide[2])


def score_phrases(grams: DataFrame) -> DataFrame:
    """Phrases of two and three words with ``a``, their number, and the parts ``l``
    and ``r`` of the cut that scores lowest, without those that longer ones contain."""
    one = grams.where("first <> '' and second is null").select("lang", F.col("first").alias("word"), "n")
    two = grams.where("second is not null and third is null").select("lang", "first", "second", F.col("n").alias("a"))
    three = grams.where("third is not null").withColumnRenamed("n", "a")

    def with_part(phrases: DataFrame, word: str, count: str) -> DataFrame:
        return phrases.join(one.select("lang", F.col("word").alias(word), F.col("n").alias(count)), ["lang", word])

    # each longer phrase speaks for the two that it contains
    inner = three.select("lang", "a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"))
    longest = inner.groupBy("lang", "p.first", "p.second").agg(F.max("a").alias("longer"))
    free = two.join(longest, ["lang", "first", "second"], "left").where(f"longer is null or 100 * longer < {CONTAINED} * a")
    short = with_part(with_part(free, "first", "l"), "second", "r").select(
        "lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))

    back = two.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("back"))
    parts = with_part(with_part(three.join(back, ["lang", "second", "third"]), "first", "head"), "third", "tail")
    cuts = F.array(*[F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
                     for k, left, right in ((1, F.col("head"), F.col("back")), (2, F.col("front"), F.col("tail")))])
    long = parts.withColumn("cut", F.array_min(cuts)).select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    return short.union(long)


def collocations(docs: DataFrame, most: int = MOST, least: int = MIN_COUNT) -> DataFrame:
    """Each language's ``most`` best phrases: ``lang``, ``rank``, ``phrase``, how often
    it (``a``), its two parts (``l``, ``r``) and any word (``n``) occur, and ``score``.

    Null texts have no words; rows of null language count as ``und``. Repeated rows
    count each time. Equal scores are ranked by ``a``, then by phrase. ``docs`` needs
    lang and text; other columns play no part.
    """
    grams = frequent_phrases(docs, least)
    totals = grams.where("first = ''").select("lang", "n")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each share first, so that no task ranks all phrases of a language
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    few = score_phrases(grams).withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the documents table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
