"""Documents that share most of their five-word shingles, found exactly.

The similarity of two documents is the Jaccard coefficient of their sets of
shingles. All shingles stand in one global order, rare ones first, which is cut
into fragments. A document's set falls into one segment per fragment; overlaps
are counted segment by segment, apart from each other, and summed per pair.

Two similar sets share a shingle among the first few of each (the longer the
set, the more), so only documents that meet there are compared. Documents with
equal sets are compared once. Groups of near copies would still meet in every
pair, so each document is first compared with the most typical one of its group;
afterwards all pairs that are not yet connected are compared, unless the shingles
that no other document has already keep them apart.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import components, stored, stored_briefly
from cardwatch.llm.textarrays import Texts, mix, releasing, slices
from cardwatch.session import ship_package

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in hundredths.
MIN_SIMILARITY = 80
#: Shingles whose frequency the order heeds; the rest count as rare. This bounds
#: what is broadcast and has no effect on results.
FREQUENT_SHINGLES = 1 << 17
#: Shingles that a task gathers before it reports those seen repeatedly.
GATHERED = 1 << 21

_TEXT_BITS = 12
_BITS = 64 - _TEXT_BITS
_MASK = np.uint64((1 << _BITS) - 1)
_FREQUENT = np.uint64(1 << (_BITS - 1))
#: Rare shingles fill four fragments, the frequent ones a fifth.
FRAGMENTS = 5
_FRAGMENT_SHIFT = _BITS - 3
PAIR = ["a", "b", "size_a", "size_b"]
_U = np.uint64


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a slice as text number (high bits) and hash, sorted,
    and the number of each text's. Texts of one to four words have one shingle."""
    words = Texts.of(column).words(lower=True)
    at, hashes = words.windows(SHINGLE_WORDS)
    counts = words.counts()
    owners = [words.owner[at]]
    found = [hashes]
    for n in range(1, SHINGLE_WORDS):
        at, hashes = words.windows(n)
        whole = counts[words.owner[at]] == n
        owners.append(words.owner[at][whole])
        found.append(mix(hashes[whole] + _U(n)))
    keys = np.sort(np.concatenate(owners).astype(np.uint64) << _U(_BITS) | np.concatenate(found) >> _U(_TEXT_BITS))
    keys = keys[np.concatenate([[True], np.diff(keys) != 0])] if len(keys) else keys
    return keys, np.bincount((keys >> _U(_BITS)).astype(np.int64), minlength=len(column))


def _parts(batches, most: int = 1 << 21):
    for batch in batches:
        for part in slices(batch, "text", most):
            for k in range(0, len(part), 1 << _TEXT_BITS):
                yield part.slice(k, 1 << _TEXT_BITS)


def _signatures(batches):
    """A row per document with two digests of its set, and rows for shingles that
    stand in several documents near each other, with their number."""
    names = ["doc_id", "n_shingles", "low", "high"]
    held, size = [], 0

    def repeated():
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        blank = pa.nulls(int(often.sum()), pa.int64())
        return pa.RecordBatch.from_arrays([blank, pa.array(counts[often], pa.int64()), pa.array(values[often].astype(np.int64)), blank], names=names)

    for part in _parts(batches):
        keys, counts = _shingles(part.column("text"))
        grams = keys & _MASK
        stops = np.concatenate([[0], np.cumsum(counts)])
        digests = []
        for salt in (1, 2):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + _U(salt << 60)))])
            digests.append(pa.array((sums[stops[1:]] - sums[stops[:-1]]).view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), *digests], names=names)
        held.append(grams)
        size += len(grams)
        if size > GATHERED:
            yield repeated()
            held, size = [], 0
    if held:
        yield repeated()


def _ordered(part: pa.RecordBatch, frequent: np.ndarray, ranks: np.ndarray, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's shingles by their place in the global order."""
    keys, counts = _shingles(part.column("text"))
    grams = keys & _MASK
    order = grams >> _U(1)
    maybe = np.flatnonzero(sieve[(grams & _U(len(sieve) - 1)).astype(np.int64)])
    if len(maybe):
        at = np.minimum(np.searchsorted(frequent, grams[maybe]), len(frequent) - 1)
        hit = frequent[at] == grams[maybe]
        order[maybe[hit]] = _FREQUENT | ranks[at[hit]]
    return np.sort(keys & ~_MASK | order), counts


class _Order:
    """Makes rows from documents whose shingles stand in the global order."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent

    def _each(self, batches):
        by_value = np.argsort(self.frequent)
        frequent, ranks = self.frequent[by_value], by_value.astype(np.uint64)
        sieve = np.zeros(1 << 24, bool)
        sieve[(frequent & _U(len(sieve) - 1)).astype(np.int64)] = True
        for part in _parts(batches):
            keys, counts = _ordered(part, frequent, ranks, sieve)
            yield np.asarray(part.column("doc_id").cast(pa.int64())), keys, counts

    def prefixes(self, batches):
        """The first shingles of each document: two similar sets share one."""
        for ids, keys, counts in self._each(batches):
            owner = (keys >> _U(_BITS)).astype(np.int64)
            place = np.arange(len(keys)) - np.concatenate([[0], np.cumsum(counts)])[owner]
            first = place <= counts[owner] - -(-MIN_SIMILARITY * counts[owner] // 100)
            yield pa.RecordBatch.from_arrays([pa.array((keys[first] & _MASK).astype(np.int64)), pa.array(ids[owner[first]]),
                                              pa.array(place[first].astype(np.int32))], names=["gram", "doc", "place"])

    def segments(self, batches):
        """One row per document and fragment of the order that it has shingles in."""
        for ids, keys, _ in self._each(batches):
            cut = np.flatnonzero(np.concatenate([[True], np.diff(keys >> _U(_FRAGMENT_SHIFT)) != 0])) if len(keys) else np.zeros(0, np.int64)
            grams = pa.ListArray.from_arrays(pa.array(np.append(cut, len(keys)), pa.int32()), pa.array((keys & _MASK).astype(np.int64)))
            owner = (keys[cut] >> _U(_BITS)).astype(np.int64)
            fragment = (keys[cut] & _MASK) >> _U(_FRAGMENT_SHIFT)
            yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(fragment.astype(np.int32)), grams], names=["doc", "fragment", "grams"])


def linked(pairs: DataFrame, texts: DataFrame, order: _Order) -> DataFrame:
    """Those ``pairs`` (a, b and their set sizes) that are similar. Only documents that
    stand in a pair are cut into segments. Overlaps are counted fragment by fragment and
    summed, frequent shingles first, as groups of copies consist of them; a pair leaves
    as soon as what is still uncounted cannot change whether it is similar."""
    pairs = stored(pairs, "pairs")
    # once written, Spark knows how few they are and need not shuffle the texts to meet them
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree")), "named")
    # segments travel once per pair on side a, once per document on side b: there stands
    # the document with more pairs, and a pair named from both ends is compared once
    ends = [F.struct(f"degree_{x}", x, f"size_{x}").cast("struct<degree:long,doc:long,size:long>") for x in "ab"]
    met = pairs.join(named.toDF("a", "degree_a"), "a").join(named.toDF("b", "degree_b"), "b").select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    pairs = met.select("a.doc", "b.doc", "a.size", "b.size").toDF(*PAIR).distinct()
    pairs = stored(pairs.select("*", F.lit(0).alias("shared"), F.col("size_a").alias("left_a"), F.col("size_b").alias("left_b")), "pairs")
    cut = texts.join(named, "doc_id", "left_semi").mapInArrow(releasing(order.segments), "doc long, fragment int, grams array<long>")
    similar = f"100 * (shared + %s) >= {MIN_SIMILARITY} * (size_a + size_b - shared - %s)"
    certain, possible = F.expr(similar % (0, 0)), F.expr(similar % (("least(left_a, left_b)",) * 2))
    found = []
    with stored_briefly(cut, "segments", ("fragment",)) as segments:
        for fragment in reversed(range(FRAGMENTS)):
            summed = stored(_counted(pairs, segments.where(F.col("fragment") == fragment)).where(possible), "pairs")
            found.append(summed.where(certain).select("a", "b"))
            pairs = summed.where(~certain)
    return reduce(DataFrame.union, found)


def _counted(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """``pairs`` with the overlaps of one fragment added to ``shared``, and its shingles
    taken off those left to count on each side."""
    first = segments.select(F.col("doc").alias("a"), F.col("grams").alias("grams_a"))
    second = segments.select(F.col("doc").alias("b"), F.col("grams").alias("grams_b")).join(pairs.select("b"), "b", "left_semi")
    both = pairs.select("a", "b").join(first, "a").join(second, "b")
    overlaps = stored(both.select("a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("more"),
                                  F.size("grams_a").alias("seen_a"), F.size("grams_b").alias("seen_b")), "overlaps")
    # a repeated doc_id has several segments: the most alike ones count
    overlaps = overlaps.groupBy("a", "b").agg(F.max("more").alias("more"), F.min("seen_a").alias("seen_a"), F.min("seen_b").alias("seen_b"))
    return pairs.join(overlaps, ["a", "b"], "left").select(
        *PAIR, (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"),
        *[(F.col(f"left_{x}") - F.coalesce(f"seen_{x}", F.lit(0))).alias(f"left_{x}") for x in "ab"])


def _relabel(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc, size, component) after joining the components of linked documents."""
    named = groups.select(F.col("doc"), F.col("component"))
    ends = (links.join(named.toDF("a", "from"), "a").join(named.toDF("b", "to"), "b")
            .select(F.col("from").alias("a"), F.col("to").alias("b")))
    merged = components(ends)
    return stored(groups.join(merged, groups.component == merged.node, "left")
                  .select("doc", "size", F.coalesce(merged.component, groups.component).alias("component")), "groups")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest doc_id that
    links of similar documents lead to (its own if there are none).

    Null or empty texts have no shingles and link with nothing. ``docs`` needs
    doc_id and text; rows that repeat a doc_id count as one document each and
    share its component. Rows without a doc_id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    made = stored(texts.mapInArrow(releasing(_signatures), "doc_id long, n_shingles long, low long, high long"), "sets")
    sets = made.where("doc_id is not null")
    often = (made.where("doc_id is null").groupBy("low").agg(F.sum("n_shingles").alias("n"))
             .orderBy(F.desc("n"), "low").limit(FREQUENT_SHINGLES).select("low").toPandas()["low"])
    order = _Order(often.to_numpy(np.int64)[::-1].astype(np.uint64))

    alike = ["n_shingles", "low", "high"]
    equal = sets.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"))
    own = stored(equal.select(F.col("first").alias("doc"), F.col("n_shingles").alias("size")), "representatives")

    postings = texts.mapInArrow(releasing(order.prefixes), "gram long, doc long, place int")
    in_gram = Window.partitionBy("gram")
    met = postings.withColumn("n", F.count("*").over(in_gram)).where("n > 1").select("gram", "doc", "place")
    met = met.join(own, "doc").withColumn("n", F.count("*").over(in_gram)).where("n > 1")
    # Shingles that stand before a shared one and meet no other document are missing
    # in every document that has the shared one: there they would stand before it too.
    alone = F.col("place") + 1 - F.row_number().over(Window.partitionBy("doc").orderBy("gram"))
    met = stored(met.select("gram", "doc", "size", (F.col("size") - alone).alias("shareable"), (F.col("size") - F.col("place")).alias("rest")), "postings")
    groups = stored(met.select("doc", "size").distinct().withColumn("component", F.col("doc")), "groups")

    def open_postings() -> DataFrame:
        """Shingles that documents of several components share."""
        placed = met.join(groups.select("doc", "component"), "doc")
        return (placed.withColumn("low", F.min("component").over(in_gram)).withColumn("high", F.max("component").over(in_gram))
                .where("low <> high").drop("low", "high"))

    def side(name: str) -> list:
        return [F.col("doc").alias(name), F.col("size").alias(f"size_{name}"), F.col("shareable").alias(f"most_{name}"), F.col("rest").alias(f"rest_{name}"),
                F.col("component").alias(f"component_{name}")]

    # an overlap can exceed neither side's shareable part
    possible = F.expr(f"component_a <> component_b and {100 + MIN_SIMILARITY} * least(most_a, most_b) >= {MIN_SIMILARITY} * (size_a + size_b)")
    # the document with the least of its own resembles most of its group
    partner = F.max(F.struct((F.col("shareable") / F.col("size")).alias("typical"), *side("b"))).over(in_gram)
    offered = open_postings().select(*side("a"), partner.alias("p")).select("*", "p.*").where(possible)
    best = offered.groupBy("a", "size_a").agg(F.max(F.struct("typical", "b", "size_b")).alias("p")).select("a", "size_a", "p.b", "p.size_b")
    groups = _relabel(groups, linked(best, texts, order))
    left = open_postings()
    # nothing before the first shingle that two documents share is common to both
    first_shared = F.expr(f"{100 + MIN_SIMILARITY} * least(rest_a, rest_b) >= {MIN_SIMILARITY} * (size_a + size_b)")
    rest = left.select("gram", *side("a")).join(left.select("gram", *side("b")), "gram").where("a < b").where(possible & first_shared).select(*PAIR).distinct()
    groups = _relabel(groups, linked(rest, texts, order))

    named = equal.join(groups.select(F.col("doc").alias("first"), "component"), "first", "left").select(
        *alike, F.coalesce("component", "first").alias("component_id"))
    return sets.join(named, alike, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` except those whose document resembles an earlier one, the
    first of its similar group. Rows without a doc_id stay."""
    gone = stored(similar_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("__gone")).distinct(), "copies")
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the similar documents of the whole table."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
