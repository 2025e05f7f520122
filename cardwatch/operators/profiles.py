"""Card spending profiles maintained day by day.

Each day's profile of a card extends its previous profile with that day's
transactions, so a day's profile depends only on history up to its end. The
running statistics are count, mean and the sum of squared deviations (M2),
merged with the pairwise update of Chan et al., which stays exact where
sums of squares would cancel (for example a card paying the same amount
again and again).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.history import first_delivered
from cardwatch.session import scratch_path

PROFILE_DAY_COLUMNS = ["card_id", "day", "transaction_count", "mean_amount", "stddev_amount"]


def _finite_positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c > 0)


def daily_partials(tx: DataFrame) -> DataFrame:
    """Per card and UTC day of event time: transactions (``n``), finite
    positive amounts (``k``), their mean (``m``) and M2 (``m2``), and a
    ``mark`` that changes with any of its transactions.

    Copies of a transaction id share their event time, so they meet in one
    card and day; the dedup is keyed by transaction id and the aggregate by
    card and day, each with partial aggregation before its shuffle.
    """
    one = first_delivered(tx.select("transaction_id", "card_id", "amount", "event_time", "ingested_at"),
                          ["card_id", "amount", "event_time"])
    one = one.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
    amt = F.when(_finite_positive(F.col("amount")), F.col("amount"))
    return (one.groupBy("card_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(amt).alias("k"), F.avg(amt).alias("m"),
                 (F.var_pop(amt) * F.count(amt)).alias("m2"),
                 F.bit_xor(F.xxhash64("transaction_id", "card_id", "amount", "event_time")).alias("mark")))


def extend(previous: DataFrame | None, today: DataFrame) -> DataFrame:
    """Yesterday's running profiles of all cards merged with one day's
    partials; ``active`` marks the cards that transacted that day."""
    t = today.select("card_id", "n", "k", F.col("m").alias("tm"), F.coalesce("m2", F.lit(0.0)).alias("tm2"))
    if previous is None:
        merged = t.select("card_id", "n", "k", F.col("tm").alias("m"), F.col("tm2").alias("m2"),
                          F.lit(True).alias("active"))
    else:
        p = previous.select("card_id", F.col("n").alias("pn"), F.col("k").alias("pk"),
                            F.col("m").alias("pm"), F.col("m2").alias("pm2"))
        j = p.join(t, "card_id", "full_outer")
        pk, tk = F.coalesce("pk", F.lit(0)), F.coalesce("k", F.lit(0))
        k = pk + tk
        delta = F.col("tm") - F.col("pm")
        mean = (F.when(tk == 0, F.col("pm")).when(pk == 0, F.col("tm"))
                .otherwise(F.col("pm") + delta * tk / k))
        m2 = (F.when(tk == 0, F.col("pm2")).when(pk == 0, F.col("tm2"))
              .otherwise(F.col("pm2") + F.col("tm2") + delta * delta * pk * tk / k))
        merged = j.select("card_id", (F.coalesce("pn", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n"),
                          k.alias("k"), mean.alias("m"), m2.alias("m2"), F.col("n").isNotNull().alias("active"))
    return merged


def profile_columns(state: DataFrame) -> DataFrame:
    """Running statistics as profile columns; the sample deviation needs two
    amounts."""
    stddev = F.when(F.col("k") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("k") - 1)))
    return state.select("card_id", "day", F.col("n").cast("long").alias("transaction_count"),
                        F.when(F.col("k") > 0, F.col("m")).alias("mean_amount"), stddev.alias("stddev_amount"))


def build_daily_profiles(spark: SparkSession, tx: DataFrame, store: str) -> DataFrame:
    """Write one partition per day under ``store`` and return the profiles of
    the cards active on each day.

    The history is aggregated once into per-card-day partials; then each day
    in turn reads the previous day's profiles (all cards seen so far) and the
    day's partials, and writes its own. A day's folder is named for all history
    up to its end: days whose history is unchanged are kept, so a rerun resumes
    where it stopped, and a later or corrected day is built anew with all days
    after it. The loop runs over days, a list bounded by the time span.
    """
    made = daily_partials(tx)
    partials_dir = scratch_path(spark, "profile-partials")
    made.write.partitionBy("day").parquet(partials_dir)
    partials = spark.read.schema(made.schema).parquet(partials_dir)
    history, previous, parts = "", None, []
    for day, mark in sorted(map(tuple, partials.groupBy("day").agg(F.bit_xor("mark")).collect())):
        history = hashlib.sha256(f"{history} {day} {mark}".encode()).hexdigest()
        part = f"{store}/day={day.isoformat()}/history={history}"
        if not _finished(spark, part):
            today = partials.where(F.col("day") == F.lit(day)).drop("day")
            extend(previous, today).write.mode("overwrite").parquet(part)
        previous = spark.read.parquet(part)
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], "card_id string, day date, transaction_count bigint, "
                                         "mean_amount double, stddev_amount double")
    return profile_columns(spark.read.option("basePath", store).parquet(*parts).where("active"))


def _finished(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
