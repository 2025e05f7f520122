"""Card-fraud signal engine on Spark DataFrames and Structured Streaming.

Transactions are validated, scored by three signals (bursts of use, unusual
amounts, quick changes of country), stored idempotently as alerts, and
queried through listings, statistics and dashboard metrics.
"""

__version__ = "0.1.0"
