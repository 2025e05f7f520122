"""Transaction and alert records: decode, validate, quarantine and encode.

Every step is a column expression over whole message tables; malformed
messages stay visible as rows with reasons instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import jsonvalue as J
from cardwatch.functions.timeparse import iso_utc, strict_event_time
from cardwatch.schemas import ALERT_FIELDS, TRANSACTION_RECORD_FIELDS, VALID_TRANSACTION_FIELDS

STRING_FIELDS = ["transaction_id", "card_id", "currency", "merchant", "country", "city", "timestamp"]
REQUIRED_TEXT = ["transaction_id", "card_id", "merchant", "country", "city", "timestamp"]
DEFAULT_CURRENCY = "INR"
DECODED_FIELDS = ["kafka_partition", "kafka_offset", "parse_ok", "transaction_id", "card_id", "amount",
                  "currency", "merchant", "country", "city", "timestamp", "is_fraud_label"]


def decode_transactions(feed: DataFrame) -> DataFrame:
    """Typed transaction fields of each message; ``parse_ok`` false (and all
    fields null) when the text is not a JSON object. Keeps the message
    columns ``kafka_*`` for later steps."""
    text = F.col("kafka_value")
    v = J.parse(text)
    ok = J.is_object(v)
    fields = {f: J.string_field(F.col("_v"), f) for f in STRING_FIELDS}
    fields["amount"] = J.number_field(F.col("_v"), "amount", text)
    fields["is_fraud_label"] = J.boolean_field(F.col("_v"), "is_fraud_label")
    staged = feed.withColumn("_v", v).withColumn("parse_ok", ok)
    out = staged.select(
        *[c for c in feed.columns],
        "parse_ok",
        *[F.when(F.col("parse_ok"), expr).alias(name) for name, expr in fields.items()],
    )
    return out


def _finite_positive(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))) & (c > 0)


def with_reasons(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` and the sorted list of failed rules, ``reasons``."""
    et = strict_event_time(F.col("timestamp"))
    rules = [F.when(F.col(f).isNull(), F.lit(f"missing_{f}")) for f in REQUIRED_TEXT]
    rules.append(F.when(~_finite_positive(F.col("amount")), F.lit("bad_amount")))
    rules.append(F.when(F.col("timestamp").isNotNull() & F.col("event_time").isNull(), F.lit("bad_timestamp")))
    reasons = F.when(~F.col("parse_ok"), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_compact(F.array(*rules))))
    return decoded.withColumn("event_time", F.when(F.col("parse_ok"), et)).withColumn("reasons", reasons)


def keep_rows(df: DataFrame, condition, columns: list) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    The test runs inside a generator rather than as a filter. A filter would
    be pushed below the projection that parses each message, and Catalyst
    would then inline the parse once per field the test reads (dozens of
    JSON parses per row); the generator reads the fields parsed once."""
    packed = F.explode(F.when(condition, F.array(F.struct(*columns)))).alias("_row")
    return df.select(packed).select("_row.*")


def validate_transactions(decoded: DataFrame) -> DataFrame:
    """Messages satisfying the record model, defaults filled
    (currency INR, label false) and event time parsed."""
    checked = with_reasons(decoded)
    return keep_rows(checked, F.size("reasons") == 0, [
        "transaction_id", "card_id", "amount",
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "merchant", "country", "city", "event_time",
        F.coalesce("is_fraud_label", F.lit(False)).alias("is_fraud_label"),
        *[c for c in checked.columns if c.startswith("kafka_") and c not in ("kafka_key", "kafka_value")],
    ])


def transaction_rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine side: rejected messages with raw text and reasons."""
    checked = with_reasons(decoded)
    return keep_rows(checked, F.size("reasons") > 0, ["kafka_partition", "kafka_offset", "kafka_value", "reasons"])


def event_time_parse(decoded: DataFrame) -> DataFrame:
    """Timestamp text of each decoded message and its instant cut to
    milliseconds, null for text that is no valid date-time."""
    return (decoded.where(F.col("parse_ok"))
            .select("kafka_partition", "kafka_offset", "timestamp",
                    strict_event_time(F.col("timestamp")).alias("event_time")))


def accepted_transactions(feed: DataFrame) -> DataFrame:
    """Decode then validate: the accepted transactions of a message table."""
    return validate_transactions(decode_transactions(feed)).select(
        *VALID_TRANSACTION_FIELDS, *[c for c in ("kafka_timestamp",) if c in feed.columns])


# ---------------------------------------------------------------- alerts

ALERT_TEXT_FIELDS = ["alert_id", "transaction_id", "card_id", "signal_type", "window_start",
                     "window_end", "detected_at"]
ALERT_NUMBER_FIELDS = ["amount", "score"]
REQUIRED_ALERT_FIELDS = ["alert_id", "transaction_id", "card_id", "amount", "signal_type", "score",
                         "window_start", "window_end", "detected_at"]


def parse_alert_messages(feed: DataFrame) -> DataFrame:
    """Per alert message: its variant (``_v``), whether it is an object,
    which fields it holds, and each field's value as the table stores it.

    ``_has_<field>`` is true when the field is present, JSON null included;
    ``details`` becomes JSON text (an object or a string keeps its JSON form).
    """
    text = F.col("kafka_value")
    staged = feed.withColumn("_v", J.parse(text))
    v = F.col("_v")
    cols = [F.col(c) for c in feed.columns]
    cols.append(J.is_object(v).alias("_object"))
    cols.append(J.top_level_keys(text).alias("_keys"))
    for f in ALERT_FIELDS:
        cols.append(J.present(v, f).alias(f"_has_{f}"))
        cols.append(J.kind(v, f).alias(f"_kind_{f}"))
    for f in ALERT_TEXT_FIELDS:
        cols.append(J.string_field(v, f).alias(f))
    for f in ALERT_NUMBER_FIELDS:
        cols.append(J.number_field(v, f, text).alias(f))
    cols.append(J.json_text(v, "details").alias("details"))
    return staged.select(*cols)


def alert_reasons(parsed: DataFrame) -> DataFrame:
    """Reasons an alert message fails the alert model (empty when valid)."""
    rules = [F.when(~F.col(f"_has_{f}") | (F.col(f"_kind_{f}") == "VOID"), F.lit(f"missing_{f}"))
             for f in REQUIRED_ALERT_FIELDS]
    score_given = F.col("_has_score") & (F.col("_kind_score") != "VOID")
    rules.append(F.when(score_given & (F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)
                                       | F.isnan("score")), F.lit("bad_score")))
    amount_given = F.col("_has_amount") & (F.col("_kind_amount") != "VOID")
    rules.append(F.when(amount_given & F.col("amount").isNull(), F.lit("bad_amount")))
    rules.append(F.when(F.col("_has_details") & ~F.coalesce(F.col("_kind_details").startswith("OBJECT"), F.lit(False)),
                        F.lit("bad_details")))
    reasons = F.when(~F.col("_object"), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_compact(F.array(*rules))))
    return parsed.withColumn("reasons", reasons)


def validate_alerts(feed: DataFrame) -> DataFrame:
    """Each alert message checked against the alert model; details may be
    missing (meaning ``{}``), partial updates are invalid here."""
    checked = alert_reasons(parse_alert_messages(feed))
    return checked.select("kafka_partition", "kafka_offset",
                          F.when(F.col("_object"), F.col("alert_id")).alias("alert_id"),
                          (F.size("reasons") == 0).alias("valid"), "reasons")


# ---------------------------------------------------------------- encoders

_JSON_NULLS = {"ignoreNullFields": "false"}


def transaction_records(tx: DataFrame) -> DataFrame:
    """Transactions as keyed JSON records: key is the card id, value the
    record with ``timestamp`` as ISO-8601 UTC text and NaN amounts as null."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    record = F.struct(
        "transaction_id", "card_id", amount.alias("amount"), "currency", "merchant", "country", "city",
        iso_utc("event_time").alias("timestamp"), "is_fraud_label")
    return tx.select(F.col("card_id").alias("key"), F.to_json(record, _JSON_NULLS).alias("value"))


def _details_object(details):
    parsed = F.try_parse_json(details)
    is_obj = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return F.when(is_obj, parsed).otherwise(F.parse_json(F.lit("{}")))


def alert_json(alerts: DataFrame) -> DataFrame:
    """Stored alerts as JSON wire records, details nested as an object
    (``{}`` when missing or not an object); times stay as stored text."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    score = F.when(~F.isnan("score"), F.col("score"))
    record = F.struct("alert_id", "transaction_id", "card_id", amount.alias("amount"), "signal_type",
                      score.alias("score"), "window_start", "window_end", "detected_at",
                      _details_object(F.col("details")).alias("details"))
    return alerts.select("alert_id", F.to_json(record, _JSON_NULLS).alias("value"))


def signal_alert_records(alerts: DataFrame) -> DataFrame:
    """Signal alerts (instants as timestamps) as the alert service's wire
    records: times as ISO-8601 UTC text with ``+00:00``, details nested."""
    stored = alerts.select(
        "alert_id", "transaction_id", "card_id", "amount", "signal_type", "score",
        iso_utc("window_start").alias("window_start"), iso_utc("window_end").alias("window_end"),
        iso_utc("detected_at").alias("detected_at"), "details")
    return alert_json(stored).select("value")


# ---------------------------------------------------------------- schema drift

_TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
#: JSON types that the record model allows besides text.
_MODEL_TYPES = {"amount": ["number"], "is_fraud_label": ["boolean", "missing"], "currency": ["string", "missing"]}


def schema_report(feed: DataFrame) -> DataFrame:
    """Every top-level field of the messages that are JSON objects, by value type:
    how many messages have it, when first and last, and whether the record model
    allows that type (null for fields it lacks). Model fields that a message lacks
    count as ``missing``. A field that a message repeats counts once, with its last value."""
    spark = feed.sparkSession
    messages = keep_rows(feed.withColumn("_v", J.parse(F.col("kafka_value"), non_finite="0")), J.is_object(F.col("_v")), ["_v", "kafka_timestamp"])
    seen = [F.count(F.lit(1)).alias("message_count"), F.min("kafka_timestamp").alias("first_seen"), F.max("kafka_timestamp").alias("last_seen")]
    given = messages.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer())).select(
        "kafka_timestamp", F.col("key").alias("field_name"), F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0).alias("_type"))
    name = F.coalesce(F.create_map(*[F.lit(x) for kv in _TYPE_NAMES.items() for x in kv])[F.col("_type")], F.lit("number"))
    # a message lacks few fields or none, so only those are put out
    absent = F.filter(F.array(*[F.when(F.variant_get("_v", f"$.{f}", "variant").isNull(), F.lit(f)) for f in TRANSACTION_RECORD_FIELDS]), lambda f: f.isNotNull())
    missing = messages.select("kafka_timestamp", F.explode(absent).alias("field_name"), F.lit("missing").alias("json_type"))
    counted = given.select("kafka_timestamp", "field_name", name.alias("json_type")).union(missing).groupBy("field_name", "json_type").agg(*seen)
    allowed = F.create_map(*[x for f in TRANSACTION_RECORD_FIELDS for x in (F.lit(f), F.array(*[F.lit(t) for t in _MODEL_TYPES.get(f, ["string"])]))])
    return counted.withColumn("conforms", F.array_contains(allowed[F.col("field_name")], F.col("json_type")))
