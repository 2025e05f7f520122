"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and let JSON objects repeat a field.

    Bucketing by hour or day and formatting instants as text read the session
    zone; the alert wire format and all dashboard buckets are defined in UTC.
    Of the values of a repeated field, the last counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor can reach. Only when it is unset (a local session, as in
    tests) is a fresh local folder chosen and set as the context's
    checkpoint folder, so later calls find it again.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="cardwatch-")
        sc.setCheckpointDir(root)
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "cardwatch", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for the command line and tests."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED = "cardwatch.shipped"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (stateful and
    per-window functions run there), once per session.

    Rows travel there in batches of 10,000, which long texts would make large on
    both sides, so their bytes are bounded too unless the session has a bound."""
    if spark.conf.get(_SHIPPED, "") == "1":
        return
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    import cardwatch
    root = os.path.dirname(os.path.abspath(cardwatch.__file__))
    folder = tempfile.mkdtemp(prefix="cardwatch-pkg-")
    archive = os.path.join(folder, "cardwatch.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED, "1")
