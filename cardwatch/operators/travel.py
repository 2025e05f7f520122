"""Impossible-travel signal: a card used in two places too far apart for the time between.

A transaction is compared with the card's previous one, however long ago that was.
Cards are spread over days, so a busy card is not one task: within a day the previous
row is at hand, and the last row of each day is carried to the card's next active day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.alerts import as_alerts
from cardwatch.operators.history import first_delivered

EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 900.0
MIN_DISTANCE_KM = 100.0
_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places given in degrees, by the haversine formula."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def with_previous(rows: DataFrame, payload: list[str]) -> DataFrame:
    """Add ``_previous``, a struct of the card's row before this one (by ``_us``, then
    transaction id), null for a card's first row."""
    rows = rows.withColumn("_day", F.expr(f"_us div {_DAY_US}")).repartition("card_id", "_day")
    row = F.struct("_us", "transaction_id", *payload)
    in_day = Window.partitionBy("card_id", "_day").orderBy("_us", "transaction_id")
    # one row per card and active day, whatever the number of transactions
    days = rows.groupBy("card_id", "_day").agg(F.max(row).alias("_last"))
    carried = days.select("card_id", "_day", F.lag("_last").over(Window.partitionBy("card_id").orderBy("_day")).alias("_carried"))
    return (rows.withColumn("_before", F.lag(row).over(in_day)).join(carried, ["card_id", "_day"])
            .withColumn("_previous", F.coalesce("_before", "_carried")).drop("_before", "_carried", "_day"))


def impossible_travel_alerts(tx: DataFrame, places: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH,
                             min_distance_km: float = MIN_DISTANCE_KM, detected_at: Column | None = None) -> DataFrame:
    """One alert per transaction that lies at least ``min_distance_km`` from the card's
    previous one and would need a higher speed than ``max_speed_kmh``.

    ``places`` gives ``latitude`` and ``longitude`` for each ``city``. Transactions
    elsewhere, or without card or time, are passed over: they neither alert nor
    count as the previous one.
    """
    known = places.where(_finite("latitude") & _finite("longitude")).select("city", "latitude", "longitude")
    rows = (first_delivered(tx.select("transaction_id", "card_id", "amount", "city", "event_time", *_arrival(tx)), ["card_id", "amount", "city", "event_time"])
            .where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
            .join(known, "city").withColumn("_us", F.unix_micros("event_time")))
    pairs = with_previous(rows, ["city", "latitude", "longitude"]).where("_previous is not null")
    distance = great_circle_km(F.col("_previous.latitude"), F.col("_previous.longitude"), F.col("latitude"), F.col("longitude"))
    gap = F.col("_us") - F.col("_previous._us")
    hits = pairs.withColumn("distance_km", distance).withColumn("_gap", gap).where(
        (F.col("distance_km") >= min_distance_km) & (F.col("distance_km") > max_speed_kmh * F.col("_gap") / _HOUR_US))
    details = F.to_json(F.struct(F.col("_previous.city").alias("previous_city"), "city", "distance_km", F.expr("_gap div 1000").alias("gap_ms")))
    shaped = hits.select("transaction_id", "card_id", "amount", F.lit(1.0).alias("score"), F.timestamp_micros("_previous._us").alias("window_start"),
                         F.col("event_time").alias("window_end"), details.alias("details"))
    return as_alerts(shaped, "impossible_travel", detected_at, per_transaction=True)


def _arrival(tx: DataFrame) -> list[str]:
    return [c for c in ("ingested_at",) if c in tx.columns]


# Which transactions alert, and the distance and gap to the one before, in DuckDB SQL.
IMPOSSIBLE_TRAVEL_SQL = """
WITH one AS (
    SELECT transaction_id, card_id, amount, city, event_time
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
), placed AS (
    SELECT o.*, epoch_us(event_time) AS us, radians(latitude) AS lat, radians(longitude) AS lon
    FROM one o JOIN city_locations c USING (city)
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
), paired AS (
    SELECT *, lag(us) OVER w AS previous_us, lag(city) OVER w AS previous_city, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM placed
    WINDOW w AS (PARTITION BY card_id ORDER BY us, transaction_id)
), measured AS (
    SELECT *, 6371 * acos(least(1, sin(lat0) * sin(lat) + cos(lat0) * cos(lat) * cos(lon - lon0))) AS km
    FROM paired
    WHERE previous_us IS NOT NULL
)
SELECT transaction_id, card_id, amount, make_timestamp(previous_us) AS window_start, event_time AS window_end,
       previous_city, city, round(km, 3) AS distance_km, (us - previous_us) // 1000 AS gap_ms
FROM measured
WHERE km >= 100 AND km > 900 * (us - previous_us) / 3600000000
"""
