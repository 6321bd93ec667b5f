"""Run one job over a folder of tables and write its result.

``python -m netusage.plans.cli JOB DATA_DIR OUTPUT [--format parquet|csv|json]``
runs the job (see ``--list``) and writes what it returns to OUTPUT, so a
scheduler can run reports and checks without any Python of its own.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from netusage.plans import batch, reports, streams, topic_refresh, writes

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "decoded_messages": batch.decoded_messages,
    "quarantined_messages": batch.quarantined_messages,
    "encoded_messages": batch.encoded_messages,
    "minute_metrics": batch.minute_metrics,
    "minute_metrics_from_messages": batch.minute_metrics_from_messages,
    "minute_metrics_unique_events": batch.minute_metrics_unique_events,
    "metrics_for_day": batch.metrics_for_day,
    "daily_by_region": batch.daily_by_region,
    "daily_all_regions": batch.daily_all_regions,
    "daily_most_active": batch.daily_most_active,
    "daily_stats": batch.daily_stats,
    "daily_stats_without_replays": batch.daily_stats_without_replays,
    "daily_stats_from_events": batch.daily_stats_from_events,
    "backfill_daily_from_messages": batch.backfill_daily_from_messages,
    "masked_events": batch.masked_events,
    "daily_backfill": writes.daily_backfill,
    "daily_stats_job": writes.daily_stats_job,
    "nightly_daily_run": writes.nightly_daily_run,
    "metrics_replay_cleanup": writes.metrics_replay_cleanup,
    "archive_merge_messages": writes.archive_merge_messages,
    "recent_activity": reports.recent_activity,
    "top_regions_by_traffic": reports.top_regions_by_traffic,
    "region_traffic_by_day": reports.region_traffic_by_day,
    "top_regions_per_day": reports.top_regions_per_day,
    "daily_report": reports.daily_report,
    "data_availability": reports.data_availability,
    "result_validation": reports.result_validation,
    "metrics_minute_coverage": reports.metrics_minute_coverage,
    "deduplicated_events": reports.deduplicated_events,
    "duplicate_event_ids": reports.duplicate_event_ids,
    "duplicate_metric_keys": reports.duplicate_metric_keys,
    "duplicate_daily_keys": reports.duplicate_daily_keys,
    "contract_violations": reports.contract_violations,
    "message_contract_violations": reports.message_contract_violations,
    "traffic_mix": reports.traffic_mix,
    "traffic_mix_by_day": reports.traffic_mix_by_day,
    "activity_by_local_hour": reports.activity_by_local_hour,
    "duration_percentiles_by_type_day": reports.duration_percentiles_by_type_day,
    "approx_distinct_numbers_by_region_day": reports.approx_distinct_numbers_by_region_day,
    "traffic_spike_alerts": reports.traffic_spike_alerts,
    "anomalies_table": reports.anomalies_table,
    "daily_stats_reconciliation": reports.daily_stats_reconciliation,
    "data_per_user_by_day": reports.data_per_user_by_day,
    "topic_lost_offsets": reports.topic_lost_offsets,
    "incremental_topic_refresh": topic_refresh.incremental_topic_refresh,
    "stream_event_archive": streams.stream_event_archive,
    "stream_anomaly_findings": streams.stream_anomaly_findings,
    "stream_deduplicated_events": streams.stream_deduplicated_events,
    "stream_minute_metrics": streams.stream_minute_metrics,
    "stream_late_drops": streams.stream_late_drops,
    "late_loss_by_window": streams.late_loss_by_window,
    "watermark_delay_profile": streams.watermark_delay_profile,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one netusage job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("give JOB DATA_DIR OUTPUT, or --list")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"netusage-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
