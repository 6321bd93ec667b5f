"""Decoding of raw records: bad payloads, wrong JSON types, time formats, and the encode round trip.

All payloads are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from netusage.operators.decode import decode_messages, usable_events
from netusage.plans.batch import encoded_messages
from netusage.functions.json import event_json
from tests.helpers import events_df, messages_df

BASE = {
    "event_id": "e1",
    "msisdn": "7701001****",
    "event_type": "call",
    "event_subtype": "outgoing",
    "duration_seconds": 100,
    "data_mb": None,
    "amount": None,
    "region": "Zhelken",
    "cell_tower_id": 1001,
    "timestamp": "2025-11-09T10:00:05.123456Z",
}


def _decode(spark, payloads):
    return decode_messages(messages_df(spark, payloads)).orderBy("offset").collect()


def test_undecodable_payloads(spark):
    rows = _decode(spark, [None, "", "heartbeat", '{"event_id": "x", "msi', "[" + '{"event_id": "x"}' + "]", "null", "42"])
    for r in rows:
        assert r.decodable is False and r.field_errors is False
        assert all(r[f] is None for f in BASE)


def test_empty_object_is_decodable(spark):
    (r,) = _decode(spark, ["{}"])
    assert r.decodable and not r.field_errors and r.event_id is None


def test_wrong_json_types_become_null_with_field_errors(spark):
    payloads = [
        dict(BASE, duration_seconds="12"),
        dict(BASE, duration_seconds=1.5),
        dict(BASE, cell_tower_id="1001"),
        dict(BASE, data_mb="244.94", event_type="data_session"),
        dict(BASE, duration_seconds=2**40),
        {"duration_seconds": "abc"},
    ]
    rows = _decode(spark, payloads)
    assert [r.decodable for r in rows] == [True] * 6
    assert [r.field_errors for r in rows] == [True] * 6
    assert rows[0].duration_seconds is None and rows[0].event_id == "e1" and rows[0].cell_tower_id == 1001
    assert rows[1].duration_seconds is None
    assert rows[2].cell_tower_id is None and rows[2].duration_seconds == 100
    assert rows[3].data_mb is None
    assert rows[4].duration_seconds is None


def test_text_fields_take_any_json_value_as_text_and_numbers_take_ints(spark):
    rows = _decode(spark, [dict(BASE, region=123, msisdn=True, amount=500, app_version="4.3.0")])
    (r,) = rows
    assert r.region == "123" and r.msisdn == "true"
    assert r.amount == 500.0 and not r.field_errors


def test_single_quotes_are_not_json(spark):
    (r,) = _decode(spark, ["{'event_id': 'e1'}"])
    assert r.decodable is False


def test_time_formats(spark):
    texts = [
        "2025-11-09T10:00:05.123456Z",
        "2025-11-09T10:00:05.123Z",
        "2025-11-09T10:00:05Z",
        "2025-11-09T16:00:05+06:00",
        "2025-11-09T10:00:05",
        "2025-11-09 10:00:05",
        "2025-11-09T10:00Z",
        "yesterday",
        "",
        "11/09/2025 10:00:05",
        "2025-13-40T10:00:05Z",
        "2025-11-09T10:00:05.1234567Z",
    ]
    rows = _decode(spark, [dict(BASE, timestamp=t) for t in texts] + [dict(BASE, timestamp=None), {"event_id": "x"}])
    utc = dt.timezone.utc
    want = [
        dt.datetime(2025, 11, 9, 10, 0, 5, 123456),
        dt.datetime(2025, 11, 9, 10, 0, 5, 123000),
        dt.datetime(2025, 11, 9, 10, 0, 5),
        dt.datetime(2025, 11, 9, 10, 0, 5),
        dt.datetime(2025, 11, 9, 10, 0, 5),
        dt.datetime(2025, 11, 9, 10, 0, 5),
        dt.datetime(2025, 11, 9, 10, 0, 0),
    ] + [None] * 7
    got = [None if r.timestamp is None else r.timestamp.replace(tzinfo=None) for r in rows]
    assert got == want
    assert not any(r.field_errors for r in rows)
    assert utc  # times are compared in the UTC session of the test fixture


def test_usable_events_keep_field_errors_but_need_time(spark):
    rows = decode_messages(messages_df(spark, [dict(BASE, duration_seconds="1"), dict(BASE, timestamp="n/a"), "x"]))
    assert usable_events(rows).count() == 1


def test_encode_round_trip_is_exact(spark, sf001):
    encoded = encoded_messages(spark, sf001)
    events = spark.read.parquet(f"{sf001}/usage_events.parquet")
    decoded = decode_messages(encoded.selectExpr("CAST(value AS BINARY) AS value"), keep=[])
    assert decoded.where("NOT decodable OR field_errors").count() == 0
    fields = list(BASE)
    original = events.select(*fields)
    back = decoded.select(*fields)
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_encoded_json_shape(spark):
    df = events_df(spark, [("e1", None, "sms", "incoming", None, None, None, "Zhelken", 1001, "2025-11-09 10:00:05")])
    (value,) = df.select(event_json().alias("v")).first()
    assert value.startswith('{"event_id":"e1","msisdn":null,')
    assert '"timestamp":"2025-11-09T10:00:05.000000Z"' in value


def test_strict_json_edges(spark):
    rows = _decode(
        spark,
        [
            '{"event_id": "a"} trailing text',
            '{"event_id": "a",}',
            '{"data_mb": NaN}',
            dict(BASE, data_mb="NaN"),
            ' {"event_id": "a"}\n',
        ],
    )
    assert [r.decodable for r in rows] == [False, False, False, True, True]
    assert rows[3].data_mb is None and rows[3].field_errors


def test_field_names_match_exactly(spark):
    rows = _decode(spark, ['{"Event_ID": "x", "REGION": "y", "event_id": "z"}', '{"Event_ID": "x"}'])
    assert [(r.decodable, r.event_id, r.region) for r in rows] == [(True, "z", None), (True, None, None)]
