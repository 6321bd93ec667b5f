"""Laws of the daily statistics on random minute metrics (generated for the test, with NULLs and variants)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from netusage.operators.daily import daily_stats
from netusage.schema import METRICS_SCHEMA

TYPES = ["call", "sms", "data_session", "Call", " call", None]
REGIONS = ["Zhelken", "Ornabad", "zhelken", "ALL", None, "Kumbel"]


def _random_metrics(seed: int, n: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(n):
        t = start + dt.timedelta(minutes=rnd.randrange(3 * 1440))
        rows.append(
            (
                t,
                t + dt.timedelta(minutes=1),
                rnd.choice(TYPES),
                rnd.randint(1, 9),
                rnd.choice([None, rnd.randint(10, 5000)]),
                rnd.choice([None, round(rnd.uniform(1, 500), 2)]),
                rnd.choice([None, float(rnd.choice([500, 1000, 2000]))]),
                rnd.choice(REGIONS),
                t + dt.timedelta(minutes=3),
            )
        )
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_laws(spark, seed):
    rows = _random_metrics(seed)
    metrics = spark.createDataFrame(rows, METRICS_SCHEMA)
    stats = daily_stats(metrics).collect()
    best = defaultdict(int)
    # Expected rows straight from the input: region rows, one ALL row per (date, type)
    # equal to the type's total, and one most_active copy of the busiest region row.
    by_key = defaultdict(int)
    for (ws, _we, typ, cnt, *_rest, region, _p) in rows:
        by_key[(ws.date(), typ, region)] += cnt
    per_type = defaultdict(int)
    for (d, typ, _region), cnt in by_key.items():
        per_type[(d, typ)] += cnt
        best[d] = max(best[d], cnt)
    got = Counter((r.date, r.event_type, r.region, r.total_events) for r in stats)
    want = Counter({(d, typ, region, cnt): 1 for (d, typ, region), cnt in by_key.items()})
    for (d, typ), cnt in per_type.items():
        want[(d, typ, "ALL", cnt)] += 1
    for d, cnt in best.items():
        top = min(
            ((region, typ) for (dd, typ, region), c in by_key.items() if dd == d and c == cnt),
            key=lambda k: (k[0] is not None, k[0] or "", k[1] is not None, k[1] or ""),
        )
        want[(d, "most_active", top[0], cnt)] += 1
    assert got == want
    assert Counter(r.date for r in stats if r.event_type == "most_active") == Counter(best.keys())


@pytest.mark.parametrize("partitions", [1, 7])
def test_daily_stats_do_not_depend_on_partitioning(spark, partitions):
    metrics = spark.createDataFrame(_random_metrics(5), METRICS_SCHEMA)
    base = Counter(tuple(r) for r in daily_stats(metrics).collect())
    other = Counter(tuple(r) for r in daily_stats(metrics.repartition(partitions)).collect())
    assert {k[:4] for k in base} == {k[:4] for k in other}
    assert sum(base.values()) == sum(other.values())
