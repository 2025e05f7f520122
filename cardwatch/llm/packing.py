"""Pack tokenised documents into training sequences of one length.

Documents are cut at the sequence length; what remains of each is a piece shorter
than that. Piece lengths, rounded up to a few hundred bins, give a histogram. All
combinations of up to three bins that fill a sequence are listed, and non-negative
least squares finds how often to repeat each so that together they use up the
histogram. Repeats are rounded down to what there is. The pieces left over are laid
end to end, in as many sequences as they fill, and cut where a sequence ends.

Only the histogram reaches the driver. Pieces are dealt to sequences by their number
within their bin, so documents of one length need not meet in one task.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.bpe import _byte_letters
from cardwatch.llm.components import stored
from cardwatch.llm.textarrays import slices
from cardwatch.session import ship_package

SEQUENCE_TOKENS = 2048
#: Bins of the length histogram. A piece wastes at most a bin's width, less one.
BINS = 256
#: The token that ends each document.
END_TOKEN = 1

_PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary, bin int, block int, number long"


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """An encoder for a byte-level vocabulary file whose ids follow the order of merges."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = {letter: b for b, letter in _byte_letters().items()}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})


def _cut(vocabulary: str, window: int, end: int):
    """Makes pieces from documents: number each within its bin and task."""
    def run(batches):
        encoder = byte_encoder(vocabulary)
        block = TaskContext.get().partitionId()
        used = np.zeros(BINS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end).astype("<u4")
                    for start in range(0, len(ids), window):
                        own = ids[start : start + window]
                        k = -(-len(own) * BINS // window)
                        rows.append((doc, len(ids), start, len(own), own.tobytes(), k, block, int(used[k])))
                        used[k] += 1
                names = [f.split(" ")[0] for f in _PIECES.split(", ")]
                kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return run


def combinations(bins: int = BINS) -> np.ndarray:
    """All ways to fill a sequence with one to three bins, largest first; unused places are 0."""
    return np.array([(a, b, bins - a - b) for a in range(bins, 0, -1) for b in range(min(a, bins - a), -1, -1)
                     if 0 <= bins - a - b <= b])


def repeat_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Non-negative least squares by an active set: how often to repeat each way
    so that the bins used come nearest to the histogram."""
    scale = max(float(histogram.max()), 1.0)
    target = histogram / scale
    target[0] = 0
    uses = np.zeros((len(histogram), len(ways)))
    for place in ways.T:
        np.add.at(uses, (place, np.arange(len(ways))), 1)
    uses[0] = 0
    x = np.zeros(len(ways))
    active = np.zeros(len(ways), bool)
    for _ in range(3 * len(histogram)):
        rest = target - uses @ x
        gain = np.where(active, -1.0, rest[ways].sum(axis=1))
        best = int(gain.argmax())
        if gain[best] < 1e-9:
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            own = uses[:, at]
            # the small diagonal keeps ways apart that depend on each other
            solved = np.linalg.solve(own.T @ own + 1e-10 * np.eye(len(at)), own.T @ target)
            if (solved > 0).all():
                x[at] = solved
                break
            # go towards the solution until a count reaches zero, and let that way go
            bad = solved <= 0
            step = (x[at][bad] / np.maximum(x[at][bad] - solved[bad], 1e-300)).min()
            x[at] += step * (solved - x[at])
            gone = at[bad & (x[at] < 1e-12)]
            x[gone] = 0
            active[gone] = False
            if not len(gone):
                break
    return x * scale


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of bins and how often to use each; no bin is used more often
    than the histogram has it."""
    ways = combinations(len(histogram) - 1)
    wanted = repeat_counts(histogram.astype(float), ways)
    left = histogram.copy()
    out = []
    for k in np.argsort(-wanted, kind="stable"):
        bins, each = np.unique(ways[k][ways[k] > 0], return_counts=True)
        n = min(int(round(wanted[k])), int((left[bins] // each).min()))
        if wanted[k] <= 0:
            break
        if n:
            left[bins] -= n * each
            out.append((tuple(int(b) for b in ways[k] if b), n))
    return out


def pack(docs: DataFrame, vocabulary: str, outputs: dict[str, Column] | None = None, window: int = SEQUENCE_TOKENS,
         end: int = END_TOKEN) -> DataFrame:
    """Per piece of a document: ``doc_id``, its ``start`` in the document, ``length``,
    ``doc_tokens`` with the end token, ``sequence_id``, ``offset`` there, and
    ``outputs``, columns made from the piece's ``ids`` (binary, little-endian unsigned
    32-bit; by default the ids themselves).

    A null or empty text is a document of the end token alone. Rows that repeat a
    doc_id, or have none, are packed as documents of their own. ``docs`` needs doc_id
    and text; other columns play no part. ``window`` must be a multiple of the bins.
    """
    if window % BINS:
        raise ValueError(f"the sequence length must be a multiple of {BINS}")
    ship_package(docs.sparkSession)
    outputs = outputs or {"ids": F.col("ids")}
    made = [c.alias(name) for name, c in outputs.items()]
    spark = docs.sparkSession
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cut(vocabulary, window, end), _PIECES), "pieces")

    # once written, Spark knows how small it is and need not shuffle the pieces to meet it
    counts = stored(pieces.groupBy("block", "bin").agg(F.count("*").alias("n")), "counts")
    histogram = np.zeros(BINS + 1, np.int64)
    for row in counts.groupBy("bin").agg(F.sum("n").alias("n")).collect():
        histogram[row.bin] = row.n
    slots, sequences, used = [], 0, np.zeros(BINS + 1, np.int64)
    for bins, repeats in plan(histogram):
        for place, b in enumerate(bins):
            slots.append((b, int(used[b]), int(used[b]) + repeats, sequences, place))
            used[b] += repeats
        sequences += repeats
    # a few rows for each bin, whatever the number of documents
    dealt = F.broadcast(spark.createDataFrame(slots, "bin int, low long, high long, first long, place int"))
    earlier = F.sum("n").over(Window.partitionBy("bin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("block", "bin", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["block", "bin"]).withColumn("number", F.col("number") + F.col("before"))

    names = ["doc_id", "start", "length", *outputs, "doc_tokens", "sequence_id", "offset"]
    planned = (numbered.join(dealt, (numbered.bin == dealt.bin) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
               .select("doc_id", "start", "length", "doc_tokens", "place", (F.col("first") + F.col("number") - F.col("low")).alias("sequence_id"), *made))
    in_sequence = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    planned = planned.withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0))).select(*names)

    # pieces past the last planned one of their bin follow each other without gaps
    taken = F.broadcast(spark.createDataFrame([(b, int(n)) for b, n in enumerate(used)], "bin int, taken long"))
    rest = numbered.join(taken, "bin").where("number >= taken")
    blocks = rest.groupBy("block").agg(F.sum("length").alias("tokens"))
    so_far = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that cut pieces
    blocks = blocks.select("block", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)).alias("block_from"))
    in_block = Window.partitionBy("block").orderBy("bin", "number").rowsBetween(Window.unboundedPreceding, -1)
    laid = rest.withColumn("at", F.coalesce(F.sum("length").over(in_block), F.lit(0))).join(blocks, "block").withColumn("at", F.col("at") + F.col("block_from"))
    cut = laid.withColumn("window", F.explode(F.sequence(F.expr(f"at div {window}"), F.expr(f"(at + length - 1) div {window}"))))
    low = F.greatest(F.col("at"), F.col("window") * window)
    cut = (cut.withColumn("skip", low - F.col("at")).withColumn("offset", low - F.col("window") * window)
           .withColumn("length", F.least(F.col("at") + F.col("length"), (F.col("window") + 1) * window) - low))
    cut = cut.select("doc_id", (F.col("start") + F.col("skip")).alias("start"), "length", "doc_tokens", "offset",
                     (F.col("window") + sequences).alias("sequence_id"),
                     F.substring("ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"))
    return planned.union(cut.select("*", *[c.alias(f"_{name}") for name, c in outputs.items()]).drop("ids")
                         .withColumnsRenamed({f"_{name}": name for name in outputs}).select(*names))


def document_pieces(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack the documents table; each piece's ids are given by their checksum."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, {"ids_crc32": F.crc32("ids")})
