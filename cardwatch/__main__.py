"""Run all signals over a transaction history and store the alerts.

    spark-submit --py-files cardwatch.zip cardwatch/__main__.py TABLES STORE
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cardwatch.operators import deviation, geography, velocity
from cardwatch.plans.batch import detect_and_store


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardwatch", description="Detect suspicious card transactions and store the alerts.",
                                     formatter_class=argparse.ArgumentDefaultsHelpFormatter)
    parser.add_argument("tables", help="folder that holds card_transactions.parquet")
    parser.add_argument("store", help="folder of the alert table; made if it is missing")
    parser.add_argument("--threshold", type=int, default=velocity.THRESHOLD, help="transactions in a window that raise a velocity alert")
    parser.add_argument("--size-s", type=int, default=velocity.WINDOW_SECONDS, help="seconds in a window")
    parser.add_argument("--slide-s", type=int, default=velocity.SLIDE_SECONDS, help="seconds between the starts of two windows")
    parser.add_argument("--sigmas", type=float, default=deviation.SIGMAS, help="deviations from the card's mean amount")
    parser.add_argument("--max-gap-s", type=int, default=geography.MAX_GAP_SECONDS, help="seconds within which a change of country counts")
    chosen = vars(parser.parse_args(arguments))
    spark = SparkSession.builder.appName("cardwatch").getOrCreate()
    detect_and_store(spark, chosen.pop("tables"), chosen.pop("store"), **chosen)


if __name__ == "__main__":
    main()
