"""Decoding of raw stream records into typed usage events.

A record's value must be one UTF-8 JSON object.  Fields are matched by exact
name and unknown fields are ignored.  Text fields accept any JSON value (a
non-string becomes its JSON text); ``duration_seconds`` and ``cell_tower_id``
accept only JSON integers in int range; ``data_mb`` and ``amount`` accept any
JSON number.  A value of the wrong JSON type becomes NULL and sets
``field_errors``; the rest of the record is kept.  The event time is ISO-8601
text; anything else gives a NULL time without a field error.

The same function serves batch tables and streams: it is a projection only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netusage.functions.time import parse_iso_timestamp
from netusage.schema import CORRUPT_COLUMN, EVENT_FIELDS, PAYLOAD_SCHEMA

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    # Strict JSON: Spark accepts single-quoted strings and NaN/Infinity (also
    # as strings in numeric fields) unless told otherwise.
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

DECODED_COLUMNS = ["decodable", "field_errors"] + EVENT_FIELDS


def payload_text(value: str = "value") -> Column:
    """The record value read as UTF-8 text."""
    return F.col(value).cast("string")


def parse_payload(text: Column) -> Column:
    """The payload parsed against the fixed field schema, with the corrupt marker."""
    return F.from_json(text, PAYLOAD_SCHEMA, JSON_OPTIONS)


def is_decodable(parsed: Column, text: Column) -> Column:
    """Whether the text is one JSON object and nothing else."""
    p = parsed
    any_field = F.greatest(*[p[f].isNotNull() for f in EVENT_FIELDS])
    # The reader stops after the first object, so text after it is checked here
    # (the regex only runs for the rare payloads not ending in a brace).
    ends_with_object = text.endswith("}") | text.rlike(r"\}\s*$")
    # Text with a brace before the last one may hold more than one value: in an
    # array with a marker behind it, a single object gives exactly two elements.
    several = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":1}]')), "array<map<string,string>>")) != 2
    one_object = ~(text.rlike(r"\}[^}]*\}") & F.coalesce(several, F.lit(True)))
    # A payload Spark could not read at all comes back with every field NULL and
    # the corrupt marker set; an object whose only fields were of the wrong type
    # looks the same, so only then is the text parsed again, as a map of any
    # values, to tell whether it is one JSON object.
    return (
        F.when(p.isNull() | ~ends_with_object | ~one_object, F.lit(False))
        .when(p[CORRUPT_COLUMN].isNull(), F.lit(True))
        .when(any_field, F.lit(True))
        .otherwise(F.from_json(text, "map<string,string>", JSON_OPTIONS).isNotNull())
    )


def decoded_fields(parsed: Column, decodable: Column) -> list[Column]:
    """decodable, field_errors and the ten typed fields from a parsed payload column."""
    field_errors = decodable & parsed[CORRUPT_COLUMN].isNotNull()
    out = [decodable.alias("decodable"), field_errors.alias("field_errors")]
    for f in EVENT_FIELDS:
        value = parse_iso_timestamp(parsed[f]) if f == "timestamp" else parsed[f]
        out.append(F.when(decodable, value).alias(f))
    return out


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each record's value into ``decodable``, ``field_errors`` and the ten event fields.

    ``keep`` lists record columns to carry along (default: partition, offset).
    Decoding is row-local, so it runs in the scan's tasks without a shuffle.

    Each record's JSON is parsed once, and checked once in a step of its own,
    because all columns depend on the check.  They are produced by a generator
    over a one-element array: Catalyst would otherwise push a later filter on
    them (such as :func:`usable_events`) below the projection and parse the
    payload a second time inside the filter.
    """
    keep = ["partition", "offset"] if keep is None else keep
    parsed = messages.select(*keep, payload_text().alias("_text")).select(
        *keep, "_text", parse_payload(F.col("_text")).alias("_payload")
    )
    checked = parsed.select(*keep, "_payload", is_decodable(F.col("_payload"), F.col("_text")).alias("_decodable"))
    fields = F.struct(*decoded_fields(F.col("_payload"), F.col("_decodable")))
    return checked.select(*keep, F.inline(F.array(fields)))


def usable_events(decoded: DataFrame) -> DataFrame:
    """Decoded records that can feed metrics: decodable and with an event time."""
    return decoded.where(F.col("decodable") & F.col("timestamp").isNotNull())
