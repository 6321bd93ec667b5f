"""Schemas and the per-type event contract of mobile-network usage data.

Everything here is plain data: column lists, Spark schemas and the rules each
event type is meant to follow.  Operators import these instead of repeating
column names, so batch and streaming code agree on one layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a usage event, in wire order.
EVENT_FIELDS = [
    "event_id",
    "msisdn",
    "event_type",
    "event_subtype",
    "duration_seconds",
    "data_mb",
    "amount",
    "region",
    "cell_tower_id",
    "timestamp",
]

TEXT_FIELDS = ["event_id", "msisdn", "event_type", "event_subtype", "region"]
INT_FIELDS = ["duration_seconds", "cell_tower_id"]
DOUBLE_FIELDS = ["data_mb", "amount"]

# Typed event as stored in the archive (timestamp already parsed).
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_subtype", T.StringType()),
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("data_mb", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("cell_tower_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

# Shape used to decode a JSON payload: the event time stays text so that it can
# be validated strictly before it is parsed.
PAYLOAD_SCHEMA = T.StructType(
    [f if f.name != "timestamp" else T.StructField("timestamp", T.StringType()) for f in EVENT_SCHEMA.fields]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

ARCHIVE_COLUMNS = EVENT_FIELDS + ["created_at"]

# A raw record of the usage topic, as a Kafka source or a topic dump delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

METRIC_COLUMNS = [
    "window_start",
    "window_end",
    "event_type",
    "event_count",
    "total_duration",
    "total_data_mb",
    "total_amount",
    "region",
    "processed_at",
]

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("total_data_mb", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

# Minute totals as a batch computes them (no write stamp).
MINUTE_COLUMNS = [
    "window_start",
    "window_end",
    "event_type",
    "region",
    "event_count",
    "total_duration",
    "total_data_mb",
    "total_amount",
]

DAILY_COLUMNS = [
    "date",
    "event_type",
    "region",
    "total_events",
    "total_duration_hours",
    "total_data_tb",
    "total_amount",
    "avg_duration_seconds",
    "avg_data_per_user_mb",
]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("total_duration_hours", T.DoubleType()),
        T.StructField("total_data_tb", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("avg_duration_seconds", T.DoubleType()),
        T.StructField("avg_data_per_user_mb", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ALL_REGIONS_LABEL = "ALL"
MOST_ACTIVE_LABEL = "most_active"

ANOMALY_COLUMNS = ["event_id", "event_type", "anomaly_type", "anomaly_description", "detected_at"]

# --- Event contract -------------------------------------------------------
# The five event types a producer may send.
EVENT_TYPES = ["call", "sms", "data_session", "balance_recharge", "service_activation"]

# Allowed subtypes for calls and SMS.
SUBTYPES = ["incoming", "outgoing"]

# Which optional field each type requires; every other type must leave it null.
# Values: (types that require the field, inclusive low, inclusive high).
SUBTYPE_TYPES = ["call", "sms"]
DURATION_RANGES = {"call": (10, 600), "data_session": (60, 7200)}
DATA_MB_RANGE = {"data_session": (1, 500)}
RECHARGE_AMOUNTS = [500, 1000, 2000, 3000, 5000, 10000]  # tenge, the only top-up values sold
AMOUNT_TYPES = ["balance_recharge"]
TOWER_RANGE = {"call": (1000, 9999), "sms": (1000, 9999), "data_session": (1000, 9999)}

# A masked subscriber number: the country prefix 770, four digits, four asterisks.
MASKED_MSISDN_PATTERN = r"\A770[0-9]{4}\*{4}\z"

# --- Planned load over the local day --------------------------------------
# Local time-of-day bands of the traffic plan: (name, first hour, end hour, load factor).
# Hours not covered by a band are "normal" with factor 1.0.
LOAD_BANDS = [
    ("night", 0, 6, 0.3),
    ("morning", 8, 10, 1.5),
    ("lunch", 12, 14, 1.3),
    ("evening", 18, 22, 2.0),
]
NORMAL_BAND = ("normal", 1.0)
LOCAL_UTC_OFFSET_HOURS = 6
