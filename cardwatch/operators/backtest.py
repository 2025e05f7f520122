"""What each signal would have caught in labelled history, and what only it catches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signal_backtest(labelled: DataFrame, alerts: dict[str, DataFrame]) -> DataFrame:
    """One row per signal of ``alerts``, also for signals without any.

    ``labelled`` has one row per ``transaction_id`` with ``is_fraud_label`` (null means
    false). All alerts are counted per transaction and signal in one pass; the
    transactions they name then meet their labels once, for all signals together.
    """
    names = list(alerts)
    named = reduce(DataFrame.union, [a.select("transaction_id", F.lit(s).alias("signal")) for s, a in alerts.items()])
    marks = named.groupBy("transaction_id").agg(*[F.count_if(F.col("signal") == s).alias(f"n{i}") for i, s in enumerate(names)])
    judged = labelled.select("transaction_id", F.coalesce("is_fraud_label", F.lit(False)).alias("fraud")).join(marks, "transaction_id", "left")
    flags = [F.coalesce(F.col(f"n{i}") > 0, F.lit(False)) for i in range(len(names))]
    signals = reduce(lambda a, b: a + b, [f.cast("int") for f in flags])
    fraud = F.col("fraud")
    totals = judged.agg(F.count_if(fraud).alias("frauds"), *[c for i, f in enumerate(flags) for c in (
        F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"alerts{i}"), F.count_if(f & fraud).alias(f"tp{i}"), F.count_if(f & ~fraud).alias(f"fp{i}"),
        F.count_if(f & fraud & (signals == 1)).alias(f"only{i}"))])
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("signal_type"), F.col(f"alerts{i}").alias("alert_count"), F.col(f"tp{i}").alias("tp"),
                                        F.col(f"fp{i}").alias("fp"), (F.col("frauds") - F.col(f"tp{i}")).alias("fn"), F.col(f"only{i}").alias("only_tp"))
                               for i, s in enumerate(names)])).alias("r")

    def share(of: str):
        return F.when(F.col("tp") + F.col(of) > 0, F.col("tp") / (F.col("tp") + F.col(of)))

    return totals.select(rows).select("r.*").withColumn("precision", share("fp")).withColumn("recall", share("fn"))
