"""Reference SQL (DuckDB dialect) for what the jobs return, used to test them.

Each constant states one job's result over the stored tables, registered as
views under their table names.  Statements are written directly from the
job definitions, independently of the Spark code, and share a few fragments
(the UTC date of a timestamp, the message decoding, the daily rollup).
Columns whose value is a write time (processed_at, created_at of new rows,
detected_at) are given as NULL; tests compare everything else.
"""

from __future__ import annotations

# --- fragments ---------------------------------------------------------------


def _utc(ts: str) -> str:
    """A TIMESTAMPTZ as naive UTC."""
    return f"timezone('UTC', {ts})"


def _date(ts: str) -> str:
    return f"CAST({_utc(ts)} AS DATE)"


def _minute(ts: str) -> str:
    """Start of the UTC minute of ts, as TIMESTAMPTZ."""
    return f"timezone('UTC', date_trunc('minute', {_utc(ts)}))"


def _round_text(x: str, places: int) -> str:
    """Decimal from the shortest text of a double, rounded half away from zero."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DECIMAL(20,{places}))"


_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _text_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IS NULL OR json_type(j, '$.{name}') = 'NULL' THEN NULL "
        f"WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') "
        f"ELSE CAST(json_extract(j, '$.{name}') AS VARCHAR) END"
    )


def _int_ok(name: str) -> str:
    return (
        f"(json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') AND "
        f"TRY_CAST(json_extract_string(j, '$.{name}') AS INTEGER) IS NOT NULL)"
    )


def _num_ok(name: str) -> str:
    return f"(json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))"


def _absent(name: str) -> str:
    return f"(json_type(j, '$.{name}') IS NULL OR json_type(j, '$.{name}') = 'NULL')"


# Every topic record decoded: partition, offset, arrival, payload text, decodable,
# field_errors and the ten event fields.
def _decoded(records: str) -> str:
    return f"""
SELECT "partition", "offset", "timestamp" AS arrival, payload,
       decodable,
       decodable AND NOT ((({_absent('duration_seconds')}) OR {_int_ok('duration_seconds')})
                      AND (({_absent('cell_tower_id')}) OR {_int_ok('cell_tower_id')})
                      AND (({_absent('data_mb')}) OR {_num_ok('data_mb')})
                      AND (({_absent('amount')}) OR {_num_ok('amount')})) AS field_errors,
       CASE WHEN decodable THEN {_text_field('event_id')} END AS event_id,
       CASE WHEN decodable THEN {_text_field('msisdn')} END AS msisdn,
       CASE WHEN decodable THEN {_text_field('event_type')} END AS event_type,
       CASE WHEN decodable THEN {_text_field('event_subtype')} END AS event_subtype,
       CASE WHEN decodable AND {_int_ok('duration_seconds')}
            THEN CAST(json_extract_string(j, '$.duration_seconds') AS INTEGER) END AS duration_seconds,
       CASE WHEN decodable AND {_num_ok('data_mb')} THEN CAST(json_extract_string(j, '$.data_mb') AS DOUBLE) END AS data_mb,
       CASE WHEN decodable AND {_num_ok('amount')} THEN CAST(json_extract_string(j, '$.amount') AS DOUBLE) END AS amount,
       CASE WHEN decodable THEN {_text_field('region')} END AS region,
       CASE WHEN decodable AND {_int_ok('cell_tower_id')}
            THEN CAST(json_extract_string(j, '$.cell_tower_id') AS INTEGER) END AS cell_tower_id,
       CASE WHEN decodable AND json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.timestamp'), '{_ISO}')
            THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'), '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                               THEN json_extract_string(j, '$.timestamp')
                               ELSE json_extract_string(j, '$.timestamp') || 'Z' END AS TIMESTAMPTZ) END AS "timestamp"
FROM (
  SELECT *, CASE WHEN decodable THEN payload ELSE '{{}}' END AS j
  FROM (
    SELECT "partition", "offset", "timestamp", payload,
           COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE) AS decodable
    FROM (SELECT "partition", "offset", "timestamp", decode(value) AS payload FROM {records})
  )
)
"""


DECODED_MESSAGES_RELATION = _decoded("usage_messages")

DECODED_MESSAGES_SQL = f"""
SELECT "partition", "offset", decodable, field_errors, event_id, msisdn, event_type, event_subtype,
       duration_seconds, data_mb, amount, region, cell_tower_id, "timestamp"
FROM ({DECODED_MESSAGES_RELATION})
"""

MESSAGE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", arrival,
       CASE WHEN NOT decodable THEN 'undecodable' ELSE 'bad_time' END AS reason,
       payload
FROM ({DECODED_MESSAGES_RELATION})
WHERE NOT decodable OR "timestamp" IS NULL
"""


def _minute_totals(events: str) -> str:
    return f"""
SELECT {_minute('"timestamp"')} AS window_start,
       {_minute('"timestamp"')} + INTERVAL 1 MINUTE AS window_end,
       event_type, region,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration,
       sum(data_mb) AS total_data_mb,
       sum(amount) AS total_amount
FROM ({events}) ev
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


USABLE_MESSAGES = f'SELECT * FROM ({DECODED_MESSAGES_RELATION}) WHERE decodable AND "timestamp" IS NOT NULL'

MINUTE_METRICS_SQL = _minute_totals("SELECT * FROM usage_events")
MINUTE_METRICS_FROM_MESSAGES_SQL = _minute_totals(USABLE_MESSAGES)

DEDUPLICATED_EVENTS_SQL = """
SELECT event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb, amount, region,
       cell_tower_id, "timestamp", created_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY created_at, "timestamp" NULLS LAST, msisdn NULLS LAST, event_type NULLS LAST,
               event_subtype NULLS LAST, duration_seconds NULLS LAST, data_mb NULLS LAST, amount NULLS LAST,
               region NULLS LAST, cell_tower_id NULLS LAST) AS rn
  FROM usage_events)
WHERE rn = 1
"""

MINUTE_METRICS_UNIQUE_EVENTS_SQL = _minute_totals(DEDUPLICATED_EVENTS_SQL)


def _region_rows(minutes: str) -> str:
    return f"""
SELECT {_date('window_start')} AS date, event_type, region,
       CAST(sum(event_count) AS BIGINT) AS total_events,
       CAST(sum(total_duration) AS DOUBLE) / 3600 AS total_duration_hours,
       sum(total_data_mb) / 1024 / 1024 AS total_data_tb,
       sum(total_amount) AS total_amount,
       avg(total_duration) AS avg_duration_seconds,
       avg(total_data_mb) AS avg_data_per_user_mb
FROM ({minutes}) mm
GROUP BY ALL
"""


def _all_rows(minutes: str) -> str:
    return f"""
SELECT {_date('window_start')} AS date, event_type, 'ALL' AS region,
       CAST(sum(event_count) AS BIGINT) AS total_events,
       CAST(sum(total_duration) AS DOUBLE) / 3600 AS total_duration_hours,
       sum(total_data_mb) / 1024 / 1024 AS total_data_tb,
       sum(total_amount) AS total_amount,
       avg(total_duration) AS avg_duration_seconds,
       avg(total_data_mb) AS avg_data_per_user_mb
FROM ({minutes}) mm
GROUP BY 1, 2
"""


def _most_active(minutes: str) -> str:
    return f"""
SELECT date, 'most_active' AS event_type, region, total_events, total_duration_hours, total_data_tb,
       total_amount, avg_duration_seconds, avg_data_per_user_mb
FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_events DESC, region ASC NULLS FIRST,
                                                           event_type ASC NULLS FIRST) AS rn
  FROM ({_region_rows(minutes)}) r)
WHERE rn = 1
"""


def _daily(minutes: str) -> str:
    return f"{_region_rows(minutes)} UNION ALL {_all_rows(minutes)} UNION ALL {_most_active(minutes)}"


METRICS = "SELECT * FROM real_time_metrics"
DAILY_BY_REGION_SQL = _region_rows(METRICS)
DAILY_ALL_REGIONS_SQL = _all_rows(METRICS)
DAILY_MOST_ACTIVE_SQL = _most_active(METRICS)
DAILY_STATS_SQL = _daily(METRICS)
DAILY_STATS_FROM_EVENTS_SQL = _daily(MINUTE_METRICS_SQL)
BACKFILL_DAILY_FROM_MESSAGES_SQL = _daily(MINUTE_METRICS_FROM_MESSAGES_SQL)

METRICS_REPLAY_CLEANUP_SQL = """
SELECT window_start, window_end, event_type, event_count, total_duration, total_data_mb, total_amount, region,
       min(processed_at) AS processed_at
FROM real_time_metrics
GROUP BY window_start, window_end, event_type, event_count, total_duration, total_data_mb, total_amount, region
"""

DAILY_STATS_WITHOUT_REPLAYS_SQL = _daily(METRICS_REPLAY_CLEANUP_SQL)

_LATEST_DAY = f"(SELECT {_date('max(window_start)')} FROM real_time_metrics)"

METRICS_FOR_DAY_SQL = f"""
SELECT * FROM real_time_metrics WHERE {_date('window_start')} = {_LATEST_DAY}
"""

RECENT_ACTIVITY_SQL = """
WITH a AS (SELECT max(window_end) AS as_of FROM real_time_metrics)
SELECT event_type, CAST(count(*) AS BIGINT) AS windows, CAST(sum(event_count) AS BIGINT) AS total_events
FROM real_time_metrics, a
WHERE window_start BETWEEN a.as_of - INTERVAL 1 HOUR AND a.as_of
GROUP BY event_type
ORDER BY total_events DESC, event_type ASC NULLS FIRST
"""

REGION_TRAFFIC_BY_DAY_SQL = f"""
SELECT date, region, data_mb, {_round_text('data_mb / 1024 / 1024', 4)} AS data_tb
FROM (SELECT {_date('window_start')} AS date, region, sum(total_data_mb) AS data_mb
      FROM real_time_metrics GROUP BY ALL)
"""

TOP_REGIONS_PER_DAY_SQL = f"""
SELECT date, CAST(rk AS INTEGER) AS rank, region, data_tb
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY data_tb DESC NULLS LAST, region ASC NULLS FIRST) AS rk
      FROM ({REGION_TRAFFIC_BY_DAY_SQL}))
WHERE rk <= 5
"""

TOP_REGIONS_BY_TRAFFIC_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, region, data_tb
FROM (SELECT *, row_number() OVER (ORDER BY data_tb DESC NULLS LAST, region ASC NULLS FIRST) AS rk
      FROM ({REGION_TRAFFIC_BY_DAY_SQL}) WHERE date = {_LATEST_DAY})
WHERE rk <= 5
ORDER BY rank
"""

DAILY_REPORT_SQL = """
SELECT date, event_type, region, total_events,
       CAST(round(CAST(CAST(total_data_tb AS VARCHAR) AS DECIMAL(38,18)), 4) AS DECIMAL(20,4)) AS data_tb,
       CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(20,2)) AS amount
FROM stored_daily_stats
WHERE date = DATE '2025-11-15' AND region <> 'ALL'
ORDER BY total_events DESC
"""

DATA_AVAILABILITY_SQL = f"""
SELECT CAST(d.day AS DATE) AS date, CAST(count(m.window_start) AS BIGINT) AS records,
       count(m.window_start) > 0 AS available
FROM generate_series(DATE '2025-11-01', DATE '2025-11-30', INTERVAL 1 DAY) AS d(day)
LEFT JOIN real_time_metrics m ON {_date('m.window_start')} = CAST(d.day AS DATE)
GROUP BY 1 ORDER BY 1
"""

RESULT_VALIDATION_SQL = """
SELECT CAST(d.day AS DATE) AS date, CAST(count(s.date) AS BIGINT) AS total_records,
       CAST(count(DISTINCT s.event_type) AS BIGINT) AS event_types,
       CAST(count(DISTINCT s.region) AS BIGINT) AS regions, count(s.date) > 0 AS has_rows
FROM generate_series(DATE '2025-10-15', DATE '2025-11-30', INTERVAL 1 DAY) AS d(day)
LEFT JOIN stored_daily_stats s ON s.date = CAST(d.day AS DATE)
GROUP BY 1 ORDER BY 1
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants,
       min(lo) AS first_created, max(hi) AS last_created
FROM (SELECT event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb, amount, region,
             cell_tower_id, "timestamp", count(*) AS n, min(created_at) AS lo, max(created_at) AS hi
      FROM usage_events GROUP BY ALL)
GROUP BY event_id HAVING sum(n) >= 2
"""

DUPLICATE_METRIC_KEYS_SQL = """
SELECT window_start, event_type, region, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(event_count * n) - max(event_count) AS BIGINT) AS extra_events
FROM (SELECT window_start, event_type, region, window_end, event_count, total_duration, total_data_mb,
             total_amount, count(*) AS n
      FROM real_time_metrics GROUP BY ALL)
GROUP BY window_start, event_type, region HAVING sum(n) >= 2
"""

DUPLICATE_DAILY_KEYS_SQL = """
SELECT date, event_type, region, CAST(count(*) AS BIGINT) AS rows
FROM stored_daily_stats GROUP BY ALL HAVING count(*) >= 2
"""

MASKED_NUMBERS_SQL = """
SELECT event_id, CASE WHEN msisdn IS NOT NULL THEN substr(msisdn, 1, 7) || '****' END AS msisdn,
       event_type, event_subtype, duration_seconds, data_mb, amount, region, cell_tower_id, "timestamp", created_at
FROM usage_events
"""

# One finding per broken rule, with the fixed descriptions the jobs use.
_RULES = [
    ("unknown_type", "event type is not one of the five known types",
     "event_type IS NULL OR event_type NOT IN ('call','sms','data_session','balance_recharge','service_activation')"),
    ("unknown_region", "region is not a planned region",
     "region IS NULL OR region NOT IN (SELECT value FROM traffic_weights WHERE dimension = 'region')"),
    ("missing_time", "event time is missing or unreadable", '"timestamp" IS NULL'),
    ("bad_msisdn", "number is not masked as 770, four digits, ****",
     "msisdn IS NULL OR NOT regexp_full_match(msisdn, '^770[0-9]{4}[*]{4}$')"),
    ("bad_subtype", "event_subtype must be incoming or outgoing",
     "event_type IN ('call','sms') AND (event_subtype IS NULL OR event_subtype NOT IN ('incoming','outgoing'))"),
    ("unexpected_subtype", "event_subtype is not allowed for this type",
     "event_type IN ('data_session','balance_recharge','service_activation') AND event_subtype IS NOT NULL"),
    ("bad_duration", "duration_seconds is missing or outside the range of its type",
     "(event_type = 'call' AND (duration_seconds IS NULL OR duration_seconds NOT BETWEEN 10 AND 600)) OR "
     "(event_type = 'data_session' AND (duration_seconds IS NULL OR duration_seconds NOT BETWEEN 60 AND 7200))"),
    ("unexpected_duration", "duration_seconds is not allowed for this type",
     "event_type IN ('sms','balance_recharge','service_activation') AND duration_seconds IS NOT NULL"),
    ("bad_data", "data_mb is missing or outside 1-500 MB",
     "event_type = 'data_session' AND (data_mb IS NULL OR NOT (data_mb BETWEEN 1 AND 500))"),
    ("unexpected_data", "data_mb is not allowed for this type",
     "event_type IN ('call','sms','balance_recharge','service_activation') AND data_mb IS NOT NULL"),
    ("bad_amount", "amount is missing or not a sold top-up value",
     "event_type = 'balance_recharge' AND (amount IS NULL OR amount NOT IN (500, 1000, 2000, 3000, 5000, 10000))"),
    ("unexpected_amount", "amount is not allowed for this type",
     "event_type IN ('call','sms','data_session','service_activation') AND amount IS NOT NULL"),
    ("bad_tower", "cell_tower_id is missing or outside 1000-9999",
     "event_type IN ('call','sms','data_session') AND (cell_tower_id IS NULL OR cell_tower_id NOT BETWEEN 1000 AND 9999)"),
    ("unexpected_tower", "cell_tower_id is not allowed for this type",
     "event_type IN ('balance_recharge','service_activation') AND cell_tower_id IS NOT NULL"),
]


def _violations(events: str, keys: str = "") -> str:
    lead = f"{keys}, " if keys else ""
    parts = [
        f"SELECT {lead}event_id, event_type, '{code}' AS anomaly_type, '{text}' AS anomaly_description "
        f"FROM ({events}) ev WHERE {cond}"
        for code, text, cond in _RULES
    ]
    return " UNION ALL ".join(parts)


CONTRACT_VIOLATIONS_SQL = _violations("SELECT * FROM usage_events")

MESSAGE_CONTRACT_VIOLATIONS_SQL = (
    f"""SELECT "partition", "offset", NULL AS event_id, NULL AS event_type, 'undecodable' AS anomaly_type,
       'payload is not one JSON object' AS anomaly_description
FROM ({DECODED_MESSAGES_RELATION}) WHERE NOT decodable
UNION ALL
SELECT "partition", "offset", event_id, event_type, 'field_type' AS anomaly_type,
       'a numeric field had the wrong JSON type' AS anomaly_description
FROM ({DECODED_MESSAGES_RELATION}) WHERE decodable AND field_errors
UNION ALL
"""
    + _violations(f"SELECT * FROM ({DECODED_MESSAGES_RELATION}) WHERE decodable", '"partition", "offset"')
)


def _mix(events: str, by: str) -> str:
    by_sel = f"{by}, " if by else ""
    part = f"PARTITION BY {('a.' + by + ', ') if by else ''}a.dimension"
    return f"""
WITH ev AS ({events}),
obs AS (
  SELECT {by_sel}'region' AS dimension, region AS value, count(*) AS events FROM ev GROUP BY ALL
  UNION ALL
  SELECT {by_sel}'event_type' AS dimension, event_type AS value, count(*) AS events FROM ev GROUP BY ALL),
w AS (SELECT dimension, value, weight / sum(weight) OVER (PARTITION BY dimension) AS expected_share FROM traffic_weights),
g AS (SELECT DISTINCT {by_sel}dimension FROM obs),
planned AS (SELECT {'g.' + by + ', ' if by else ''}g.dimension, w.value, 0 AS events FROM g JOIN w ON g.dimension = w.dimension),
allv AS (SELECT {by_sel}dimension, value, CAST(sum(events) AS BIGINT) AS events
         FROM (SELECT * FROM obs UNION ALL BY NAME SELECT * FROM planned) GROUP BY ALL)
SELECT {('a.' + by + ', ') if by else ''}a.dimension, a.value, a.events,
       a.events / sum(a.events) OVER ({part}) AS share, w.expected_share
FROM allv a LEFT JOIN w ON a.dimension = w.dimension AND a.value = w.value
"""


TRAFFIC_MIX_SQL = _mix("SELECT * FROM usage_events", "")
_DATED_EVENTS = f"""SELECT *, {_date('"timestamp"')} AS date FROM usage_events WHERE "timestamp" IS NOT NULL"""
TRAFFIC_MIX_BY_DAY_SQL = _mix(_DATED_EVENTS, "date")

ACTIVITY_BY_LOCAL_HOUR_SQL = """
WITH h AS (
  SELECT CAST(range AS INTEGER) AS local_hour FROM range(24)),
b AS (
  SELECT local_hour,
         CASE WHEN local_hour < 6 THEN 'night' WHEN local_hour >= 8 AND local_hour < 10 THEN 'morning'
              WHEN local_hour >= 12 AND local_hour < 14 THEN 'lunch' WHEN local_hour >= 18 AND local_hour < 22 THEN 'evening'
              ELSE 'normal' END AS band,
         CASE WHEN local_hour < 6 THEN 0.3 WHEN local_hour >= 8 AND local_hour < 10 THEN 1.5
              WHEN local_hour >= 12 AND local_hour < 14 THEN 1.3 WHEN local_hour >= 18 AND local_hour < 22 THEN 2.0
              ELSE 1.0 END::DOUBLE AS load_factor
  FROM h),
c AS (
  SELECT CAST(hour(timezone('UTC', "timestamp") + INTERVAL 6 HOUR) AS INTEGER) AS local_hour, count(*) AS events
  FROM usage_events WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT b.local_hour, band, load_factor, CAST(COALESCE(events, 0) AS BIGINT) AS events,
       COALESCE(COALESCE(events, 0) / NULLIF(sum(COALESCE(events, 0)) OVER (), 0), 0) AS share,
       load_factor / sum(load_factor) OVER () AS expected_share
FROM b LEFT JOIN c USING (local_hour)
ORDER BY local_hour
"""

# --- the minute-metrics stream: 30-second arrival batches, 2-minute watermark ---

_STREAM_RECORDS = f"""
WITH d AS (
  SELECT *, CAST(floor(epoch_us(arrival) / 30000000) AS BIGINT) AS batch,
         {_minute('"timestamp"')} AS window_start
  FROM ({USABLE_MESSAGES})),
b AS (SELECT batch, max("timestamp") AS mx FROM d GROUP BY batch),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 2 MINUTE AS watermark FROM b),
r AS (SELECT d.*, w.watermark, COALESCE(d.window_start + INTERVAL 1 MINUTE <= w.watermark, FALSE) AS late
      FROM d JOIN w USING (batch)),
f AS (SELECT max("timestamp") - INTERVAL 2 MINUTE AS final_watermark FROM d)
"""

STREAM_LATE_DROPS_SQL = f"""
{_STREAM_RECORDS}
SELECT "partition", "offset", arrival, "timestamp" AS event_time, window_start, watermark FROM r WHERE late
"""

STREAM_MINUTE_METRICS_SQL = f"""
{_STREAM_RECORDS}
SELECT window_start, window_end, event_type, event_count, total_duration, total_data_mb, total_amount, region,
       CAST(NULL AS TIMESTAMPTZ) AS processed_at
FROM ({_minute_totals('SELECT * FROM r WHERE NOT late')}) m, f
WHERE window_end <= f.final_watermark
"""

STREAM_LATE_CORRECTIONS_SQL = f"""
{_STREAM_RECORDS}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_type, region,
       count(*) AS event_count, CAST(sum(duration_seconds) AS BIGINT) AS total_duration, sum(data_mb) AS total_data_mb,
       sum(amount) AS total_amount, count(*) FILTER (late) AS late_count, CAST(NULL AS TIMESTAMPTZ) AS processed_at
FROM r, f WHERE window_start + INTERVAL 1 MINUTE <= f.final_watermark
GROUP BY window_start, event_type, region
"""

LATE_LOSS_BY_WINDOW_SQL = f"""
{_STREAM_RECORDS},
bm AS ({_minute_totals('SELECT * FROM d')}),
sm AS ({_minute_totals('SELECT * FROM r WHERE NOT late')})
SELECT bm.window_start, bm.event_type, bm.region, bm.event_count AS batch_count,
       CAST(COALESCE(sm.event_count, 0) AS BIGINT) AS stream_count,
       bm.event_count - COALESCE(sm.event_count, 0) AS lost
FROM bm CROSS JOIN f
LEFT JOIN sm ON bm.window_start = sm.window_start AND bm.event_type IS NOT DISTINCT FROM sm.event_type
             AND bm.region IS NOT DISTINCT FROM sm.region
WHERE bm.window_end <= f.final_watermark AND bm.event_count > COALESCE(sm.event_count, 0)
"""

STREAM_EVENT_ARCHIVE_SQL = f"""
SELECT event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb, amount, region, cell_tower_id,
       "timestamp", {_date('"timestamp"')} AS event_date, CAST(NULL AS TIMESTAMPTZ) AS created_at
FROM ({DECODED_MESSAGES_RELATION}) WHERE decodable
"""

STREAM_ANOMALY_FINDINGS_SQL = f"""
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS detected_at FROM ({MESSAGE_CONTRACT_VIOLATIONS_SQL})
"""

# --- jobs that replace days of the stored daily table ----------------------

_DAILY_NEW = f"SELECT *, CAST(NULL AS TIMESTAMPTZ) AS created_at FROM ({DAILY_STATS_SQL})"

DAILY_BACKFILL_SQL = f"""
SELECT * FROM stored_daily_stats
WHERE date NOT IN (SELECT DISTINCT {_date('window_start')} FROM real_time_metrics)
UNION ALL {_DAILY_NEW}
"""

DAILY_STATS_JOB_SQL = f"""
SELECT * FROM stored_daily_stats WHERE date <> {_LATEST_DAY}
UNION ALL SELECT * FROM ({_DAILY_NEW}) WHERE date = {_LATEST_DAY}
"""

NIGHTLY_DAILY_RUN_SQL = f"""
WITH a AS ({DATA_AVAILABILITY_SQL}),
n AS (SELECT date, count(*) AS total_records, count(DISTINCT event_type) AS event_types,
             count(DISTINCT region) AS regions
      FROM ({DAILY_STATS_SQL}) GROUP BY date)
SELECT a.date, a.records, a.available,
       CASE WHEN a.available THEN CAST(n.total_records AS BIGINT) END AS total_records,
       CASE WHEN a.available THEN CAST(n.event_types AS BIGINT) END AS event_types,
       CASE WHEN a.available THEN CAST(n.regions AS BIGINT) END AS regions,
       CASE WHEN a.available THEN 'ok' ELSE 'no_data' END AS status
FROM a LEFT JOIN n ON a.date = n.date
ORDER BY a.date
"""

ARCHIVE_MERGE_MESSAGES_SQL = f"""
WITH t AS ({DEDUPLICATED_EVENTS_SQL}),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival, "partition", "offset") AS rn
    FROM ({DECODED_MESSAGES_RELATION}) WHERE decodable AND event_id IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM t
UNION ALL
SELECT event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb, amount, region, cell_tower_id,
       "timestamp", CAST(NULL AS TIMESTAMPTZ) AS created_at
FROM s WHERE event_id NOT IN (SELECT event_id FROM t)
"""

METRICS_MINUTE_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT {_date('window_start')} AS date, window_start FROM real_time_metrics),
g AS (SELECT date, window_start,
             (epoch(window_start) - epoch(lag(window_start) OVER (PARTITION BY date ORDER BY window_start))) / 60 - 1
                 AS gap
      FROM m)
SELECT date, CAST(count(*) AS BIGINT) AS covered_minutes, count(*) / 1440 AS coverage,
       min(window_start) AS first_minute, max(window_start) AS last_minute,
       CAST(COALESCE(max(gap), 0) AS BIGINT) AS longest_gap_minutes
FROM g GROUP BY date
"""

DAILY_STATS_RECONCILIATION_SQL = f"""
WITH c AS ({DAILY_STATS_SQL}),
cur AS (SELECT date, event_type, region, count(*) AS n, sum(total_events) AS events, any_value(c) AS r FROM c GROUP BY ALL),
sto AS (SELECT date, event_type, region, count(*) AS n, sum(total_events) AS events, any_value(s) AS r
        FROM stored_daily_stats s WHERE date IN (SELECT date FROM c) GROUP BY ALL),
j AS (SELECT COALESCE(sto.date, cur.date) AS date,
             CASE WHEN sto.n IS NULL THEN cur.event_type ELSE sto.event_type END AS event_type,
             CASE WHEN sto.n IS NULL THEN cur.region ELSE sto.region END AS region,
             CASE WHEN sto.n IS NULL THEN 'missing' WHEN cur.n IS NULL THEN 'extra'
                  WHEN sto.n > 1 OR cur.n > 1 THEN 'repeated'
                  WHEN {" OR ".join(
                      f"(sto.r.{f} IS NULL) <> (cur.r.{f} IS NULL) OR COALESCE(abs(sto.r.{f} - cur.r.{f})"
                      f" > 1e-9 * greatest(abs(sto.r.{f}), abs(cur.r.{f})), FALSE)"
                      for f in ("total_events", "total_duration_hours", "total_data_tb", "total_amount",
                                "avg_duration_seconds", "avg_data_per_user_mb"))} THEN 'changed' END AS status,
             CAST(sto.events AS BIGINT) AS stored_events, CAST(cur.events AS BIGINT) AS current_events
      FROM sto FULL JOIN cur ON sto.date = cur.date AND sto.event_type IS NOT DISTINCT FROM cur.event_type
                            AND sto.region IS NOT DISTINCT FROM cur.region)
SELECT * FROM j WHERE status IS NOT NULL
"""

DATA_PER_USER_BY_DAY_SQL = f"""
SELECT {_date('"timestamp"')} AS date, region, count(DISTINCT substr(msisdn, 1, 7)) AS users,
       sum(data_mb) AS total_data_mb, sum(data_mb) / count(DISTINCT substr(msisdn, 1, 7)) AS data_per_user_mb
FROM ({DEDUPLICATED_EVENTS_SQL}) e
WHERE "timestamp" IS NOT NULL AND msisdn IS NOT NULL AND data_mb IS NOT NULL
GROUP BY ALL
"""

# The records of both topic dumps, each once; the first dump's copy holds.
_BOTH_DUMPS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY dump, "timestamp") AS copy
  FROM (SELECT *, 1 AS dump FROM usage_messages UNION ALL BY NAME SELECT *, 2 AS dump FROM usage_messages_next))
WHERE copy = 1
"""

TOPIC_LOST_OFFSETS_SQL = f"""
SELECT topic, "partition", "offset" + 1 AS first_offset, after - 1 AS last_offset, after - "offset" - 1 AS lost,
       "timestamp" AS arrived_before, arrived_after
FROM (SELECT *, lead("offset") OVER w AS after, lead("timestamp") OVER w AS arrived_after
      FROM ({_BOTH_DUMPS}) WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE after > "offset" + 1
"""


def _usable(records: str) -> str:
    return f'SELECT * FROM ({_decoded(records)}) WHERE decodable AND "timestamp" IS NOT NULL'


INCREMENTAL_TOPIC_REFRESH_SQL = f"""
SELECT *, date IN (SELECT {_date('"timestamp"')} FROM ({_usable(f"({_BOTH_DUMPS} AND dump = 2)")})) AS refreshed
FROM ({_daily(_minute_totals(_usable(f"({_BOTH_DUMPS})")))})
"""

# Statement per job name.
# Every minute of at least 5 events against the group's traffic in the covered minutes of the hour before it.
TRAFFIC_SPIKE_ALERTS_SQL = """
    WITH once AS (SELECT DISTINCT * EXCLUDE (processed_at) FROM live_minute_metrics),
    traffic AS (
        SELECT window_start, event_type, region, CAST(sum(event_count) AS BIGINT) AS event_count FROM once GROUP BY ALL),
    minutes AS (SELECT DISTINCT window_start AS minute FROM once),
    baseline AS (
        SELECT t.*, m.minute, coalesce(b.event_count, 0) AS earlier
        FROM traffic t
        JOIN minutes m ON m.minute >= t.window_start - INTERVAL 60 MINUTE AND m.minute < t.window_start
        LEFT JOIN traffic b ON b.window_start = m.minute AND b.event_type IS NOT DISTINCT FROM t.event_type
            AND b.region IS NOT DISTINCT FROM t.region
        WHERE t.event_count >= 5)
    SELECT window_start, event_type, region, event_count, count(*) AS baseline_minutes,
        avg(earlier) AS baseline_mean, stddev_samp(earlier) AS baseline_stddev
    FROM baseline GROUP BY window_start, event_type, region, event_count
    HAVING count(*) >= 10 AND count(*) * event_count > sum(earlier)
        AND (count(*) * event_count - sum(earlier)) ** 2 * (count(*) - 1)
            > 9 * count(*) * (count(*) * sum(earlier * earlier) - sum(earlier) ** 2)
"""

# A session raises the number in progress at its start, or at midnight, and lowers it at its end.
PEAK_SESSIONS_BY_REGION_DAY_SQL = f"""
    WITH sessions AS (
        SELECT event_type, region, {_utc('"timestamp"')} AS a, {_utc('"timestamp"')} + to_seconds(duration_seconds) AS b
        FROM ({DEDUPLICATED_EVENTS_SQL})
        WHERE "timestamp" IS NOT NULL AND (event_type = 'call' AND duration_seconds BETWEEN 10 AND 600
            OR event_type = 'data_session' AND duration_seconds BETWEEN 60 AND 7200)),
    parts AS (
        SELECT CAST(d AS DATE) AS date, event_type, region, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
        FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
              FROM sessions)),
    changes AS (
        SELECT date, event_type, region, t, sum(c) AS c FROM (
            SELECT date, event_type, region, a AS t, 1 AS c FROM parts
            UNION ALL SELECT date, event_type, region, b, -1 FROM parts) GROUP BY ALL),
    running AS (SELECT *, sum(c) OVER (PARTITION BY date, event_type, region ORDER BY t) AS n FROM changes),
    peaks AS (
        SELECT DISTINCT ON (date, event_type, region) date, event_type, region, n, t
        FROM running ORDER BY date, event_type, region, n DESC, t),
    totals AS (
        SELECT date, event_type, region, count(*) AS sessions, sum(date_diff('microsecond', a, b)) / 3.6e9 AS hours
        FROM parts GROUP BY ALL)
    SELECT t.date, t.event_type, t.region, t.sessions, CAST(p.n AS BIGINT) AS peak_sessions,
        timezone('UTC', p.t) AS peak_at, t.hours AS session_hours
    FROM totals t JOIN peaks p ON t.date = p.date AND t.event_type = p.event_type AND t.region IS NOT DISTINCT FROM p.region
"""

EXPECTED_SQL = {
    "peak_sessions_by_region_day": PEAK_SESSIONS_BY_REGION_DAY_SQL,
    "traffic_spike_alerts": TRAFFIC_SPIKE_ALERTS_SQL,
    "decode_event_messages": DECODED_MESSAGES_SQL,
    "message_quarantine": MESSAGE_QUARANTINE_SQL,
    "minute_metrics": MINUTE_METRICS_SQL,
    "minute_metrics_from_messages": MINUTE_METRICS_FROM_MESSAGES_SQL,
    "minute_metrics_unique_events": MINUTE_METRICS_UNIQUE_EVENTS_SQL,
    "deduplicated_events": DEDUPLICATED_EVENTS_SQL,
    "daily_by_region": DAILY_BY_REGION_SQL,
    "daily_all_regions": DAILY_ALL_REGIONS_SQL,
    "daily_most_active": DAILY_MOST_ACTIVE_SQL,
    "daily_stats": DAILY_STATS_SQL,
    "daily_stats_from_events": DAILY_STATS_FROM_EVENTS_SQL,
    "backfill_daily_from_messages": BACKFILL_DAILY_FROM_MESSAGES_SQL,
    "metrics_replay_cleanup": METRICS_REPLAY_CLEANUP_SQL,
    "daily_stats_without_replays": DAILY_STATS_WITHOUT_REPLAYS_SQL,
    "metrics_for_day": METRICS_FOR_DAY_SQL,
    "recent_activity": RECENT_ACTIVITY_SQL,
    "region_traffic_by_day": REGION_TRAFFIC_BY_DAY_SQL,
    "top_regions_per_day": TOP_REGIONS_PER_DAY_SQL,
    "top_regions_by_traffic": TOP_REGIONS_BY_TRAFFIC_SQL,
    "daily_report": DAILY_REPORT_SQL,
    "data_availability": DATA_AVAILABILITY_SQL,
    "result_validation": RESULT_VALIDATION_SQL,
    "duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
    "duplicate_metric_keys": DUPLICATE_METRIC_KEYS_SQL,
    "duplicate_daily_keys": DUPLICATE_DAILY_KEYS_SQL,
    "masked_numbers": MASKED_NUMBERS_SQL,
    "contract_violations": CONTRACT_VIOLATIONS_SQL,
    "message_contract_violations": MESSAGE_CONTRACT_VIOLATIONS_SQL,
    "traffic_mix": TRAFFIC_MIX_SQL,
    "traffic_mix_by_day": TRAFFIC_MIX_BY_DAY_SQL,
    "activity_by_local_hour": ACTIVITY_BY_LOCAL_HOUR_SQL,
    "daily_backfill": DAILY_BACKFILL_SQL,
    "daily_stats_job": DAILY_STATS_JOB_SQL,
    "nightly_daily_run": NIGHTLY_DAILY_RUN_SQL,
    "archive_merge_messages": ARCHIVE_MERGE_MESSAGES_SQL,
    "metrics_minute_coverage": METRICS_MINUTE_COVERAGE_SQL,
    "daily_stats_reconciliation": DAILY_STATS_RECONCILIATION_SQL,
    "data_per_user_by_day": DATA_PER_USER_BY_DAY_SQL,
    "topic_lost_offsets": TOPIC_LOST_OFFSETS_SQL,
    "incremental_topic_refresh": INCREMENTAL_TOPIC_REFRESH_SQL,
}
