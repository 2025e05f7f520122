"""Connected components of a link table, by joins and groupings alone."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import scratch_path

#: Shuffle files of a finished write serve nothing more, yet would fill the disks.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str, by: tuple[str, ...]) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.partitionBy(*by).parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so that
    later steps neither repeat the work before it nor depend on one executor.
    Reads that pick values of the columns ``by`` skip the rest."""
    return _written(df, scratch_path(df.sparkSession, name), by)


@contextmanager
def stored_briefly(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> Iterator[DataFrame]:
    """Like ``stored``, for large tables that nothing needs after the block: its files
    are removed then."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        yield _written(df, path, by)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of the links ``a``, ``b``.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node next to it. Depth
    shrinks geometrically, and no step makes more links than it was given.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        edges = stored(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "links")
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
        edges.select("b", F.col("b").alias("component")).distinct())
