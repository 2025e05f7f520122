"""The stored alert table on plain Parquet, kept as numbered versions.

Parquet has no MERGE, so an upsert writes a complete new version beside the
old one. A version counts once Spark has written its ``_SUCCESS`` marker;
readers take the newest such version, so a failed or half-written upsert
leaves the previous version in force. Re-running an upsert for the same
version number overwrites only that unfinished version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import ALERT_TABLE, ALERT_FIELDS

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def ensure_table(spark: SparkSession, location: str) -> None:
    """Create an empty alert table with the declared schema when nothing
    exists at ``location``; an existing table is left untouched."""
    if not path_exists(spark, location):
        spark.createDataFrame([], ALERT_TABLE).write.mode("ignore").parquet(location)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Create the table if missing, then read it with the declared schema."""
    ensure_table(spark, location)
    return spark.read.schema(ALERT_TABLE).parquet(location).select(*ALERT_FIELDS)


def versions(spark: SparkSession, store: str) -> list[int]:
    """Finished version numbers under ``store``, ascending."""
    fs, p, jvm = _fs(spark, store)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def version_path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def remove_version(spark: SparkSession, store: str, version: int) -> None:
    """Remove a version that the calling run has written itself."""
    fs, p, _ = _fs(spark, version_path(store, version))
    fs.delete(p, True)


def current_version(spark: SparkSession, store: str) -> int | None:
    v = versions(spark, store)
    return v[-1] if v else None


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The newest finished version, or an empty table when there is none."""
    v = current_version(spark, store)
    if v is None:
        return spark.createDataFrame([], ALERT_TABLE)
    return spark.read.schema(ALERT_TABLE).parquet(version_path(store, v)).select(*ALERT_FIELDS)


def initialise(spark: SparkSession, store: str, seed: DataFrame | None = None) -> int:
    """Create version 0 from ``seed`` (or empty) when the store has none."""
    v = current_version(spark, store)
    if v is not None:
        return v
    rows = seed.select(*ALERT_FIELDS) if seed is not None else spark.createDataFrame([], ALERT_TABLE)
    rows.write.mode("overwrite").parquet(version_path(store, 0))
    return 0


APPLIED = "_applied"


def write_version(table: DataFrame, store: str, version: int, keep_extra: bool = False) -> None:
    """Write ``table`` as ``version``. Overwrites only that version's folder,
    so a retried write of the same version replaces its own partial output.
    With ``keep_extra`` the ``_applied`` column (hashes of the messages
    already applied to each alert) is stored too; readers of the table never
    see it."""
    cols = ALERT_FIELDS + ([APPLIED] if keep_extra and APPLIED in table.columns else [])
    table.select(*cols).write.mode("overwrite").parquet(version_path(store, version))


def read_versioned(spark: SparkSession, store: str, version: int) -> DataFrame:
    """One version with its ``_applied`` column (empty where not recorded)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    schema = T.StructType(ALERT_TABLE.fields + [T.StructField(APPLIED, T.ArrayType(T.StringType()))])
    t = spark.read.schema(schema).parquet(version_path(store, version))
    return t.withColumn(APPLIED, F.coalesce(F.col(APPLIED), F.array().cast("array<string>")))


def note_batch(spark: SparkSession, store: str, version: int, query_id: str, batch_id: int) -> None:
    """Note which micro-batch makes ``version``; it counts once the version is finished."""
    (spark.createDataFrame([(query_id, batch_id)], "query_id string, batch_id bigint").coalesce(1)
     .write.mode("overwrite").parquet(f"{store}/batches/{VERSION_PREFIX}{version}"))


def is_applied(spark: SparkSession, store: str, query_id: str, batch_id: int) -> bool:
    """Whether a finished version holds this micro-batch of this query."""
    if not path_exists(spark, f"{store}/batches"):
        return False
    notes = spark.read.schema("query_id string, batch_id bigint, version bigint").parquet(f"{store}/batches")
    return not notes.where((notes.query_id == query_id) & (notes.batch_id == batch_id)
                           & (notes.version <= current_version(spark, store))).isEmpty()
