"""Data-quality operators: keys, repeats, replays and the event contract.

All groupings here are hash aggregations with a map-side partial step, so a
hot key (an event id or a (minute, type, region) key holding a large share of
rows) is combined in every scan task before it is shuffled; no group is ever
gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.functions.text import is_masked_msisdn
from netusage.schema import (
    AMOUNT_TYPES,
    ARCHIVE_COLUMNS,
    DATA_MB_RANGE,
    DURATION_RANGES,
    EVENT_FIELDS,
    EVENT_TYPES,
    METRIC_COLUMNS,
    RECHARGE_AMOUNTS,
    SUBTYPE_TYPES,
    SUBTYPES,
    TOWER_RANGE,
)

# ---------------------------------------------------------------- archive keys


def keep_first(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of every key group by ``order``.

    Planned as ``row_number() = 1``, which Spark executes with a partial
    group limit before the shuffle: every task keeps one row per key, so even
    a key holding a third of all rows reaches the final task as at most one row
    per input task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the first load of each event.

    The kept row has the earliest ``created_at``, then the earliest event time
    (NULL last), then the smallest remaining fields in order (NULL last, text by
    code points).  Identical rows collapse to one.
    """
    order = [F.col("created_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ["timestamp"] + EVENT_FIELDS[1:9]]
    return keep_first(events.select(*ARCHIVE_COLUMNS), ["event_id"], order)


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids loaded more than once, with copies, content variants and load span.

    ``variants`` counts distinct combinations of the nine other event fields
    (NULLs equal), so 1 means plain reloads.  Repeats are rare, so the ids
    are first counted with a narrow (event_id, created_at) aggregation; only
    the rows of repeated ids are then grouped by content.  Both steps
    aggregate partially before their shuffles.
    """
    content = EVENT_FIELDS[1:]
    per_id = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    ).where(F.col("copies") >= 2)
    repeated = events.join(per_id.select("event_id"), "event_id", "left_semi")
    variants = repeated.groupBy("event_id", *content).agg(F.lit(1).alias("_one")).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("variants")
    )
    return per_id.join(variants, "event_id").select("event_id", "copies", "variants", "first_created", "last_created")


def duplicate_metric_keys(metrics: DataFrame) -> DataFrame:
    """(window_start, event_type, region) keys written more than once.

    ``versions`` counts distinct contents (window end, count and sums), so 1
    means pure replays; ``extra_events`` is what a daily rollup over-counts if
    the copies are replays: the summed counts minus the largest.
    """
    key = ["window_start", "event_type", "region"]
    content = ["window_end", "event_count", "total_duration", "total_data_mb", "total_amount"]
    per_version = metrics.groupBy(*key, *content).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy(*key).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("event_count") * F.col("n")).cast("long").alias("_sum"),
        F.max("event_count").alias("_max"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        *key, "rows", "versions", (F.col("_sum") - F.col("_max")).alias("extra_events")
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations that occur in more than one row (NULLs equal), with their row count ``rows``."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("rows") >= 2)


def duplicate_daily_keys(stats: DataFrame) -> DataFrame:
    """(date, event_type, region) keys of the daily table that occur more than once (NULLs equal)."""
    return duplicate_keys(stats, ["date", "event_type", "region"])


def drop_metric_replays(metrics: DataFrame) -> DataFrame:
    """Minute metrics with replayed writes removed.

    Rows equal in every column but ``processed_at`` (NULLs equal, doubles
    compared exactly) are copies of one write; the earliest ``processed_at`` is
    kept.  Rows that differ in any other column all stay.  Idempotent.
    """
    content = [c for c in METRIC_COLUMNS if c != "processed_at"]
    kept = metrics.groupBy(*content).agg(F.min("processed_at").alias("processed_at"))
    return kept.select(*METRIC_COLUMNS)


# ------------------------------------------------------------- event contract


def _in_range(c: str, lo, hi) -> Column:
    return F.col(c).between(F.lit(lo), F.lit(hi))


# Readable description of each finding code.
FINDING_TEXT = {
    "unknown_type": "event type is not one of the five known types",
    "unknown_region": "region is not a planned region",
    "missing_time": "event time is missing or unreadable",
    "bad_msisdn": "number is not masked as 770, four digits, ****",
    "bad_subtype": "event_subtype must be incoming or outgoing",
    "unexpected_subtype": "event_subtype is not allowed for this type",
    "bad_duration": "duration_seconds is missing or outside the range of its type",
    "unexpected_duration": "duration_seconds is not allowed for this type",
    "bad_data": "data_mb is missing or outside 1-500 MB",
    "unexpected_data": "data_mb is not allowed for this type",
    "bad_amount": "amount is missing or not a sold top-up value",
    "unexpected_amount": "amount is not allowed for this type",
    "bad_tower": "cell_tower_id is missing or outside 1000-9999",
    "unexpected_tower": "cell_tower_id is not allowed for this type",
    "field_type": "a numeric field had the wrong JSON type",
    "undecodable": "payload is not one JSON object",
}


def _finding(cond: Column, code: str) -> Column:
    return F.when(
        cond, F.struct(F.lit(code).alias("anomaly_type"), F.lit(FINDING_TEXT[code]).alias("anomaly_description"))
    )


def _any_range(column: str, ranges: dict[str, tuple[int, int]]) -> Column:
    t = F.col("event_type")
    ok = F.lit(False)
    for typ, (lo, hi) in ranges.items():
        ok = ok | ((t == typ) & _in_range(column, lo, hi))
    return ok


def contract_findings(known_regions: Column) -> Column:
    """Array of (anomaly_type, anomaly_description) for every rule an event breaks.

    ``known_regions`` is a boolean column: the region is one of the planned
    regions.  Codes: unknown_type, unknown_region, missing_time, bad_msisdn, and
    for a known type bad_F (required but NULL or invalid) or unexpected_F
    (forbidden but present) for F in subtype, duration, data, amount, tower.
    Ranges are inclusive and text is compared exactly.
    """
    t = F.col("event_type")
    known_type = F.coalesce(t.isin(EVENT_TYPES), F.lit(False))
    checks = [
        _finding(~known_type, "unknown_type"),
        _finding(~F.coalesce(known_regions, F.lit(False)), "unknown_region"),
        _finding(F.col("timestamp").isNull(), "missing_time"),
        _finding(~is_masked_msisdn("msisdn"), "bad_msisdn"),
    ]

    def field_rule(name: str, column: str, required_types: list[str], valid: Column) -> None:
        required = F.coalesce(t.isin(required_types), F.lit(False))
        checks.append(_finding(required & ~F.coalesce(valid, F.lit(False)), f"bad_{name}"))
        checks.append(_finding(known_type & ~required & F.col(column).isNotNull(), f"unexpected_{name}"))

    field_rule("subtype", "event_subtype", SUBTYPE_TYPES, F.col("event_subtype").isin(SUBTYPES))
    field_rule("duration", "duration_seconds", list(DURATION_RANGES), _any_range("duration_seconds", DURATION_RANGES))
    field_rule("data", "data_mb", list(DATA_MB_RANGE), _any_range("data_mb", DATA_MB_RANGE))
    field_rule("amount", "amount", AMOUNT_TYPES, F.col("amount").isin([float(a) for a in RECHARGE_AMOUNTS]))
    field_rule("tower", "cell_tower_id", list(TOWER_RANGE), _any_range("cell_tower_id", TOWER_RANGE))
    # F.when yields NULL where a rule holds; array_compact drops those entries.
    return F.array_compact(F.array(*checks))


def with_region_check(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``_known_region``: whether the event's region is one of ``regions.value``.

    ``regions`` is a small dimension (the planned regions), broadcast behind a
    size check by the caller; the join is on exact text.
    """
    known = regions.select(F.col("value").alias("_region")).distinct().withColumn("_known_region", F.lit(True))
    joined = events.join(known, events["region"] == known["_region"], "left")
    return joined.drop("_region").withColumn("_known_region", F.coalesce("_known_region", F.lit(False)))


def contract_violations(events: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per event and broken contract rule: event_id, event_type, anomaly_type, anomaly_description."""
    checked = with_region_check(events, regions)
    found = checked.select("event_id", "event_type", F.explode(contract_findings(F.col("_known_region"))).alias("f"))
    return found.select("event_id", "event_type", "f.anomaly_type", "f.anomaly_description")


def message_contract_violations(decoded: DataFrame, regions: DataFrame) -> DataFrame:
    """Contract findings per stream record, keyed by (partition, offset, anomaly_type).

    An undecodable record gives one ``undecodable`` finding; a decodable one
    gives ``field_type`` when a field had the wrong JSON type, then every event
    rule of :func:`contract_findings`.
    """
    checked = with_region_check(decoded, regions)
    undecodable = F.array(_finding(F.lit(True), "undecodable"))
    field_type = F.array(_finding(F.col("field_errors"), "field_type"))
    rules = F.array_compact(F.concat(field_type, contract_findings(F.col("_known_region"))))
    findings = F.when(F.col("decodable"), rules).otherwise(undecodable)
    found = checked.select("partition", "offset", "event_id", "event_type", F.explode(findings).alias("f"))
    return found.select("partition", "offset", "event_id", "event_type", "f.anomaly_type", "f.anomaly_description")


def quarantine(messages: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Records that cannot feed the metrics: reason ``undecodable`` or ``bad_time``.

    ``decoded`` must be ``decode_messages(messages, keep=[partition, offset,
    timestamp, value])`` when given; otherwise it is computed here.
    """
    from netusage.operators.decode import decode_messages

    if decoded is None:
        decoded = decode_messages(
            messages.withColumnRenamed("timestamp", "arrival"), keep=["partition", "offset", "arrival", "value"]
        )
    reason = F.when(~F.col("decodable"), F.lit("undecodable")).when(F.col("timestamp").isNull(), F.lit("bad_time"))
    out = decoded.select("partition", "offset", "arrival", reason.alias("reason"), F.col("value").cast("string").alias("payload"))
    return out.where(F.col("reason").isNotNull())
