"""Remove text of 100 bytes or more that already stands earlier in the corpus.

Each window of 100 bytes is named by its anchor, the 32-byte string in it with the
least hash. Neighbouring windows share anchors, so texts fall into short stretches,
and equal windows always lie in stretches of the same anchor. Stretches that are
equal as a whole need no search. The others are gathered by anchor and laid side by
side, anchor under anchor, and the positional Burrows-Wheeler transform of each
collection is built row by row: every round adds one more symbol of every stretch, from
the last to the first, sorts the suffixes that begin there and updates the lengths of
their common prefixes. Suffixes next to each other that share 100 bytes are repeats; all
but the earliest are removed. The work is linear in the bytes of the stretches.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cardwatch.llm.components import stored
from cardwatch.llm.textarrays import Texts, mix, slices, span_hashes
from cardwatch.session import ship_package

WINDOW = 100
ANCHOR = 32
#: Stretches whose transform is built at once. An anchor with more of them is
#: split into its windows, which then meet by content across all tasks.
COLLECTION = 1 << 15
_U = np.uint64
_PLACE_BITS = 26
#: Windows that are cut into stretches at once; their places must fit _PLACE_BITS.
BLOCK = 1 << 22


def anchor_values(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each place on."""
    values, size, base = data.astype(np.uint64) + _U(1), 1, 0x9E3779B97F4A7C15
    while size < ANCHOR:
        values = values[:-size] * _U(base) + values[size:]
        base, size = base * base % (1 << 64), 2 * size
    return mix(values)


def stretches(data: np.ndarray, offsets: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, ...]:
    """First window, number of windows, text and anchor value of each stretch.

    A window's anchor depends on its own bytes alone, so long texts are cut into
    blocks of windows; a stretch ends where its block does.
    """
    none = np.zeros(0, np.int64)
    parts = [(none, none, none, none.astype(np.uint64))]
    for first in range(0, len(data) - WINDOW + 1, block):
        last = min(first + block + WINDOW - 1, len(data))
        starts, *rest = _block_stretches(data[first:last], np.clip(offsets, first, last) - first)
        parts.append((starts + first, *rest))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _block_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    values = anchor_values(data)
    places = np.arange(len(values), dtype=np.uint64)
    least = values >> _U(_PLACE_BITS) << _U(_PLACE_BITS) | places
    width, size = WINDOW - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    anchors = (least & _U((1 << _PLACE_BITS) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    inside = np.arange(len(anchors)) + WINDOW <= offsets[owner + 1]
    fresh = np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(owner) != 0)])
    starts = np.flatnonzero(fresh & inside)
    counts = np.diff(np.concatenate([[0], np.cumsum(inside)])[np.append(starts, len(anchors))])
    return starts, counts, owner[starts], values[anchors[starts]]


def _cut(batches):
    """A row per stretch, with a digest of its bytes."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            texts = Texts.of(part.column("text"))
            starts, counts, owner, anchors = stretches(texts.data, texts.offsets)
            digests = span_hashes(texts.data, starts, starts + counts + WINDOW - 1)
            ids = part.column("doc_id").cast(pa.int64()).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)), ids,
                                              pa.array(starts - texts.offsets[owner]), pa.array(counts.astype(np.int32))],
                                             names=["anchor", "digest", "doc_id", "start", "windows"])


def _side_by_side(strings: list[bytes], anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column per string with all anchors in the same rows, bytes counted from 1 and
    0 where a string has none; and the row in which each string begins."""
    lengths = np.array([len(s) for s in strings])
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(strings), np.uint8)
    owner = np.repeat(np.arange(len(strings)), lengths)
    # a stretch's anchor is the first string of that value, and lies in its first window
    hits = np.flatnonzero(anchor_values(data) == anchors[owner[: len(data) - ANCHOR + 1]])
    lead = hits[np.searchsorted(hits, starts)] - starts
    begin = WINDOW - ANCHOR - lead
    rows = np.arange(len(data)) + np.repeat(begin - starts, lengths)
    symbols = np.zeros((int(rows.max()) + 1, len(strings)), np.uint16)
    symbols[rows, owner] = data.astype(np.uint16) + 1
    return symbols, begin


def repeated_windows(strings: list[bytes], anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of WINDOW bytes that also stand in an earlier string: the string's
    number and the place in it, in that order.

    Equal windows stand at the same distance from their anchor, so only suffixes that
    begin in the same row are compared. ``order`` sorts them, and ``common`` is the length
    each shares with the one before it.
    """
    symbols, begin = _side_by_side(strings, anchors)
    order, common = np.arange(len(strings)), np.zeros(len(strings) + 1, np.int32)
    found = [(order[:0], order[:0])]
    for row in range(len(symbols) - 1, -1, -1):
        # A suffix one symbol longer stands where its symbol sorts, then its old suffix.
        column = symbols[row, order]
        sources = np.argsort(column, kind="stable")
        order, column = order[sources], column[sources]
        apart = np.cumsum(common[:-1] == 0)[sources]
        longer = np.zeros_like(common)
        same = np.flatnonzero((column[1:] == column[:-1]) & (column[1:] > 0)) + 1
        longer[same] = 1
        same = same[apart[same] == apart[same - 1]]
        if len(same):
            limits = np.stack([sources[same - 1] + 1, sources[same] + 1], axis=1).ravel()
            longer[same] += np.minimum.reduceat(common, limits)[::2]
        common = longer
        alike = common >= WINDOW
        if alike.any():
            members = np.flatnonzero(alike[:-1] | alike[1:])
            heads = np.flatnonzero(~alike[members])
            first = np.minimum.reduceat(order[members], heads)
            later = order[members][order[members] != np.repeat(first, np.diff(np.append(heads, len(members))))]
            found.append((later, row - begin[later]))
    owner, place = (np.concatenate(x) for x in zip(*found))
    sort = np.lexsort((place, owner))
    return owner[sort], place[sort]


def _search(batches):
    """Repeats within collections of whole anchors; rows come sorted by anchor."""
    held: list[tuple] = []

    def found(rows):
        rows.sort(key=lambda r: (r[1], r[2]))
        anchors, docs, starts = (np.array(x, np.int64) for x in list(zip(*rows))[:3])
        owner, place = repeated_windows([r[3] for r in rows], anchors.view(np.uint64))
        # one range for each run of neighbouring windows
        cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(owner) != 0))
        first, last = (np.append(0, cut + 1), np.append(cut, len(place) - 1)) if len(place) else (cut, cut)
        columns = docs[owner[first]], starts[owner[first]] + place[first], starts[owner[last]] + place[last] + WINDOW
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "from", "to"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "bytes"))):
            if len(held) >= COLLECTION // 2 and row[0] != held[-1][0]:
                yield found(held)
                held = []
            held.append(row)
    if held:
        yield found(held)


def _fetch(batches):
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = [(w["anchor"], doc, w["start"], text[w["start"] : w["start"] + w["windows"] + WINDOW - 1], w["crowd"])
                    for doc, text, wanted in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), part.column("wanted").to_pylist())
                    for w in wanted]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=["anchor", "doc_id", "start", "bytes", "crowd"])


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``from``, ``to``: byte ranges (end exclusive) to remove; they may overlap."""
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("text is not null")
    cut = texts.mapInArrow(_cut, "anchor long, digest long, doc_id long, start long, windows int")
    by_anchor = Window.partitionBy("anchor")
    met = stored(cut.withColumn("n", F.count("*").over(by_anchor)).where("n > 1").drop("n"), "stretches")
    first = met.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    whole = met.join(first, ["anchor", "digest"]).where("struct(doc_id, start) > struct(first.doc_id, first.start)").select(
        "doc_id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("to"))

    open_ones = first.withColumn("crowd", F.count("*").over(by_anchor)).where("crowd > 1").select("anchor", "crowd", "first.*")
    wanted = open_ones.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowd")).alias("wanted"))
    # rows that repeat a document hold the same stretches
    fetched = stored(texts.dropDuplicates(["doc_id"]).join(wanted, "doc_id").mapInArrow(_fetch, "anchor long, doc_id long, start long, bytes binary, crowd long"), "contents")
    partial = (fetched.where(F.col("crowd") <= COLLECTION).select("anchor", "doc_id", "start", "bytes").repartition("anchor")
               .sortWithinPartitions("anchor").mapInArrow(_search, "doc_id long, from long, to long"))
    single = fetched.where(F.col("crowd") > COLLECTION).select("doc_id", "start", F.explode(F.expr(
        f"transform(sequence(0, length(bytes) - {WINDOW}), i -> struct(i as at, sha2(substring(bytes, i + 1, {WINDOW}), 256) as content))")).alias("w"))
    windows = single.select("doc_id", (F.col("start") + F.col("w.at")).alias("from"), F.col("w.content").alias("content"))
    earliest = windows.groupBy("content").agg(F.min(F.struct("doc_id", "from")).alias("first"))
    crowded = windows.join(earliest, "content").where("struct(doc_id, from) > first").select("doc_id", "from", (F.col("from") + WINDOW).alias("to"))
    return whole.union(partial).union(crowded)


def _removed(text: bytes, ranges: list[dict] | None) -> np.ndarray:
    edges = np.zeros(len(text) + 1, np.int64)
    if ranges:
        np.add.at(edges, [r["from"] for r in ranges], 1)
        np.add.at(edges, [r["to"] for r in ranges], -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs),
    ``kept`` (the remaining bytes, which may cut a character) and their ``kept_sha256``.

    What repeats is judged on the texts as given. Null texts count as empty;
    rows that repeat a doc_id count as one document. Texts under 100 bytes stay whole.
    """
    ranges = repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    joined = docs.select("doc_id", "text").join(ranges, "doc_id", "left")
    schema = joined.select("doc_id").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    schema = schema.add("kept", "binary").add("kept_sha256", StringType())

    def apply(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, found in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("ranges").to_pylist()):
                    text = text or b""
                    gone = _removed(text, found)
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
                kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], names=schema.names)

    return joined.mapInArrow(apply, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated text from all documents and report what is left."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
