"""Report and data-quality jobs over the usage tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.operators import approx, checks, mix, quality
from netusage.operators import reports as report_ops
from netusage.operators.forecast import hourly_forecast
from netusage.operators.offsets import lost_offsets
from netusage.operators.sessions import peak_sessions
from netusage.operators.spikes import spike_alerts
from netusage.schema import ARCHIVE_COLUMNS
from netusage.session import run_folder
from netusage.sources.sinks import append_anomalies, write_archive
from netusage.sources.tables import read_table

# Report days and check ranges used when a caller gives none.
REPORT_DAY = dt.date(2025, 11, 15)
GATE_RANGE = (dt.date(2025, 11, 1), dt.date(2025, 11, 30))
VALIDATION_RANGE = (dt.date(2025, 10, 15), dt.date(2025, 11, 30))


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "traffic_weights")
    return weights.where(F.col("dimension") == "region").select("value")


def recent_activity(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Metric rows and events per type in the hour up to ``as_of`` (default: the latest window end)."""
    metrics = read_table(spark, data_dir, "real_time_metrics")
    as_of = as_of or report_ops.latest(metrics, "window_end")
    if as_of is None:
        return report_ops.recent_activity(metrics.limit(0), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    return report_ops.recent_activity(metrics, as_of)


def top_regions_by_traffic(spark: SparkSession, data_dir: str, day: dt.date | None = None, k: int = 5) -> DataFrame:
    """The k regions with the most data traffic on ``day`` (default: the latest day)."""
    metrics = read_table(spark, data_dir, "real_time_metrics")
    day = day or report_ops.latest_day(metrics)
    if day is None:
        return report_ops.top_regions(metrics.limit(0), dt.date(1970, 1, 1), k)
    return report_ops.top_regions(metrics, day, k)


def region_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data traffic per region and day, in MB and TB."""
    return report_ops.region_traffic_by_day(read_table(spark, data_dir, "real_time_metrics"))


def top_regions_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k regions with the most data traffic on each day."""
    return report_ops.top_regions_per_day(read_table(spark, data_dir, "real_time_metrics"), k)


def daily_report(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """One day of stored daily statistics without ``ALL`` rows, busiest first."""
    return report_ops.daily_report(read_table(spark, data_dir, "stored_daily_stats"), day)


def data_availability(spark: SparkSession, data_dir: str, first: dt.date = GATE_RANGE[0], last: dt.date = GATE_RANGE[1]) -> DataFrame:
    """Metric rows per date of a range and whether the daily rollup may run."""
    return checks.availability(read_table(spark, data_dir, "real_time_metrics"), first, last)


def metrics_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the minutes with stored metric rows, their share of the day and the longest gap."""
    return checks.minute_coverage(read_table(spark, data_dir, "real_time_metrics"))


def result_validation(
    spark: SparkSession, data_dir: str, first: dt.date = VALIDATION_RANGE[0], last: dt.date = VALIDATION_RANGE[1]
) -> DataFrame:
    """Stored daily rows and distinct types and regions per date; empty dates only warn."""
    summary = checks.validation_summary(read_table(spark, data_dir, "stored_daily_stats"), first, last)
    checks.warn_empty_days(summary)
    return summary


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed event archive (one row per event_id, the first load kept) and return it."""
    archive = f"{run_folder(spark, 'event-archive')}/events"
    write_archive(quality.deduplicate_events(read_table(spark, data_dir, "usage_events")), archive)
    return spark.read.parquet(archive).select(*ARCHIVE_COLUMNS)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids loaded more than once, reloads told apart from reused ids."""
    return quality.duplicate_event_ids(read_table(spark, data_dir, "usage_events"))


def duplicate_metric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-metric keys written more than once."""
    return quality.duplicate_metric_keys(read_table(spark, data_dir, "real_time_metrics"))


def duplicate_daily_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-table keys that occur more than once."""
    return quality.duplicate_daily_keys(read_table(spark, data_dir, "stored_daily_stats"))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one finding per archived event and broken contract rule to the anomalies table; return them."""
    findings = quality.contract_violations(read_table(spark, data_dir, "usage_events"), _regions(spark, data_dir))
    table = f"{run_folder(spark, 'contract-check')}/anomalies"
    append_anomalies(findings, table)
    return spark.read.parquet(table).select("event_id", "event_type", "anomaly_type", "anomaly_description")


def message_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One finding per topic record and broken rule, undecodable payloads included."""
    from netusage.operators.decode import decode_messages

    decoded = decode_messages(read_table(spark, data_dir, "usage_messages"))
    return quality.message_contract_violations(decoded, _regions(spark, data_dir))


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against planned shares of regions and event types."""
    weights = read_table(spark, data_dir, "traffic_weights")
    return mix.traffic_mix(read_table(spark, data_dir, "usage_events"), weights)


def traffic_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against planned shares per UTC day."""
    weights = read_table(spark, data_dir, "traffic_weights")
    return mix.traffic_mix_by_day(read_table(spark, data_dir, "usage_events"), weights)


def activity_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per local hour (UTC+6) against the planned load bands."""
    return mix.activity_by_local_hour(read_table(spark, data_dir, "usage_events"))


def duration_percentiles_by_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of durations per type and day."""
    return approx.duration_percentiles(read_table(spark, data_dir, "usage_events"))


def approx_distinct_numbers_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct numbers active per region and day."""
    return approx.approx_distinct_numbers(read_table(spark, data_dir, "usage_events"))


def traffic_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append alerts for minutes whose traffic jumps sharply above normal to the anomalies table; return them."""
    alerts = spike_alerts(read_table(spark, data_dir, "live_minute_metrics"))
    table = f"{run_folder(spark, 'spike-alerts')}/anomalies"
    append_anomalies(alerts, table)
    baseline = ["baseline_minutes", "baseline_mean", "baseline_stddev"]
    return spark.read.parquet(table).select("window_start", "event_type", "region", "event_count", *baseline)


def anomalies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the archive check, the record check and the traffic alerts, appended to one table."""
    table = f"{run_folder(spark, 'all-findings')}/anomalies"
    shared = ["event_id", "event_type", "anomaly_type", "anomaly_description"]
    place = F.format_string(" (partition %d, offset %d)", "partition", "offset")
    records = message_contract_violations(spark, data_dir).withColumn(
        "anomaly_description", F.concat("anomaly_description", place)
    )
    archived = quality.contract_violations(read_table(spark, data_dir, "usage_events"), _regions(spark, data_dir))
    alerts = spike_alerts(read_table(spark, data_dir, "live_minute_metrics"))
    for findings in (archived, records, alerts):
        append_anomalies(findings.select(*shared), table)
    return spark.read.parquet(table)


def daily_stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows that don't agree with what the minute metrics give now."""
    metrics = read_table(spark, data_dir, "real_time_metrics")
    return checks.reconcile_daily(read_table(spark, data_dir, "stored_daily_stats"), metrics)


def data_per_user_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average data traffic per real user, region and day."""
    events = quality.deduplicate_events(read_table(spark, data_dir, "usage_events"))
    return report_ops.data_per_user_by_day(events)


def peak_sessions_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per region and day, and the most in progress at one instant."""
    return peak_sessions(quality.deduplicate_events(read_table(spark, data_dir, "usage_events")))


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per region and hour beside their forecast of the day before, up to tomorrow."""
    events = quality.deduplicate_events(read_table(spark, data_dir, "usage_events"))
    return hourly_forecast(events, _regions(spark, data_dir))


def topic_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of topic offsets that were lost before either dump could read them."""
    return lost_offsets(
        read_table(spark, data_dir, "usage_messages"), read_table(spark, data_dir, "usage_messages_next")
    )
