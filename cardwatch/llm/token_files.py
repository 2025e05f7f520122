"""Count the tokens of each document in flat token files that have no index.

A token file is a run of fixed-width little-endian ids in which every document
ends with a separator id. Tasks read equal blocks of bytes and search them for
separators; a document that crosses blocks is put together by a prefix scan over
what each block holds before its first and after its last separator.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import ship_package

BLOCK_TOKENS = 1 << 22


def _scan(separator: int, width: int):
    kind = np.dtype(f"<u{width}")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = pafs.FileSystem.from_uri(row["file"])
                with system.open_input_file(path) as f:
                    # read_at may return less than asked for only at the end of the file
                    ids = np.frombuffer(f.read_at(row["size"], row["start"]), kind)
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(ends, prepend=-1) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["file"]]), pa.array([row["block"]]), pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([len(ids) - (int(ends[-1]) + 1 if len(ends) else 0)], pa.int64())], names=["file", "block", "lengths", "rest"])

    return run


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` (its number in the file, from 0) and ``n_tokens``
    without the separator, for all documents in all files of a folder.

    Tokens after the last separator of a file count as a document if there are
    any. Two separators in a row enclose an empty document; an empty file has none.
    Workers read the files by their URI through Arrow's file systems.
    """
    ship_package(spark)
    size = block_tokens * width
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where("length > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(length - 1) div {size}"))).alias("block"))
    tasks = blocks.select("file", "block", (F.col("block") * size).alias("start"), F.lit(size).alias("size"))
    found = tasks.repartition("file", "block").mapInArrow(_scan(separator, width), "file string, block long, lengths array<long>, rest long")

    # each block learns what documents and tokens came before it, and what its first separator closes
    ordered = Window.partitionBy("file").orderBy("block")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    closes = F.size("lengths") > 0
    scanned = found.withColumn("epoch", F.coalesce(F.sum(closes.cast("int")).over(earlier), F.lit(0)))
    since = Window.partitionBy("file", "epoch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (scanned.withColumn("own", F.when(closes, 0).otherwise(F.col("rest")))
               .withColumn("rest_before", F.lag(F.when(closes, F.col("rest"))).over(ordered))
               .withColumn("opened", F.first("rest_before").over(Window.partitionBy("file", "epoch").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("carry", F.coalesce("opened", F.lit(0)) + F.coalesce(F.sum("own").over(since), F.lit(0)))
               .withColumn("first", F.coalesce(F.sum(F.size("lengths")).over(earlier), F.lit(0)))
               .withColumn("last", F.lead("block").over(ordered).isNull()))
    closed = F.transform("lengths", lambda n, i: n + F.when(i == 0, F.col("carry")).otherwise(0))
    open_end = F.when(closes, F.col("rest")).otherwise(F.col("carry") + F.col("rest"))
    whole = F.when(F.col("last") & (open_end > 0), F.concat(closed, F.array(open_end))).otherwise(closed)
    each = carried.select("file", "block", "first", F.posexplode(whole).alias("i", "n_tokens"))
    return each.select("file", (F.col("first") + F.col("i")).alias("document"), "n_tokens")
