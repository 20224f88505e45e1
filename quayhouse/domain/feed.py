"""Parsing and validation of real-time feed messages, each expected to hold one tick as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from quayhouse.functions.json import is_single_object, parse_single_object
from quayhouse.functions.time import parse_iso_timestamp
from quayhouse.operators.columns import all_not_null
from quayhouse.operators.keyed import MergeRule

MESSAGE_SCHEMA = (
    "message_id bigint, payload string, received_at timestamp, batch_id bigint"
)
TICK_COLUMNS = ("id", "last_updated", "price", "volume", "venue_id", "message_id")
QUARANTINE_COLUMNS = ("message_id", "batch_id", "reason", "payload")

BY_EVENT_TIME = MergeRule(("id",), order_by=("last_updated", "message_id"))

_PAYLOAD_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("last_updated", StringType())
    .add("price", DoubleType())
    .add("volume", DoubleType())
    .add("venue_id", LongType())
)

# Some producers send timestamps as DD/MM/YYYY hh:mm in UTC.
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed tick fields and ``reason``, the first validation check that a message fails.

    ``reason`` is ``bad_json``, ``bad_id``, ``bad_time`` or ``bad_price``, or null for a valid
    message. An unparseable volume or venue becomes null but does not invalidate the message.
    """
    payload = col("payload")
    fields = [f"_tick.{name}" for name in _PAYLOAD_SCHEMA.names]
    # Spark does not push filters through a generator, so explode prevents re-parsing downstream.
    tick = explode(array(parse_single_object(payload, _PAYLOAD_SCHEMA)))
    # A syntax error inside a field can look like a type mismatch, so revalidate if any is null.
    is_object = isnotnull("_tick") & (all_not_null(fields) | is_single_object(payload))
    reason = (
        when(~is_object, "bad_json")
        .when(col("id").isNull(), "bad_id")
        .when(col("last_updated").isNull(), "bad_time")
        .when(~coalesce(_has_valid_price(), lit(False)), "bad_price")
    )
    return (
        messages.withColumn("_tick", tick)
        .select("*", *fields)
        .withColumn("last_updated", parse_iso_timestamp(col("last_updated")))
        .withColumn("reason", reason)
        .drop("_tick")
    )


def get_valid_ticks(parsed_messages: DataFrame) -> DataFrame:
    """Return the ticks from messages that passed validation in ``parse_messages``."""
    return parsed_messages.filter("reason IS NULL").select(*TICK_COLUMNS)


def get_invalid_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages that failed ``parse_messages``, with the reason and raw payload."""
    return parsed_messages.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def repair_quarantined_ticks(quarantined: DataFrame) -> DataFrame:
    """Recover the tick and ``batch_id`` of each message whose only error is its timestamp format.

    Supported formats are integer epoch milliseconds and ``DD/MM/YYYY hh:mm``, from 1970 to 9999.
    """

    def extract_last_updated(data_type: str) -> Column:
        schema = StructType().add("last_updated", data_type)
        return parse_single_object(col("payload"), schema)["last_updated"]

    millis, text = col("_millis"), col("_text")
    ts_from_millis = when(
        millis.between(0, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )
    ts_from_text = parse_iso_timestamp(
        regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1T$4:00Z")
    )
    return (
        parse_messages(quarantined.filter("reason = 'bad_time'"))
        .withColumns(
            {
                "_millis": extract_last_updated("long"),
                "_text": extract_last_updated("string"),
            }
        )
        .withColumn("last_updated", coalesce(ts_from_millis, ts_from_text))
        .filter(_has_valid_price() & (unix_micros("last_updated") >= 0))
        .select(*TICK_COLUMNS, "batch_id")
    )


def _has_valid_price() -> Column:
    return (col("price") > 0) & (col("price") < float("inf"))
