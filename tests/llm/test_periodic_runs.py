"""Periodic runs against a search through every period."""

from __future__ import annotations

import random

import pytest

from netusage.llm import periodic_runs
from netusage.llm.periodic_runs import collapsed, runs_of


def every_run(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """All runs, by comparing the words with themselves at every distance."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = period
        while i < n:
            end = i
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - i + period >= max(least, 2 * period):
                found.setdefault((i - period, end - i + period), period)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("steps", [0, 50, 10**9], ids=["blocks", "both", "diagonals"])
def test_runs_equal_those_of_every_period(monkeypatch, steps):
    monkeypatch.setattr(periodic_runs, "STEPS_PER_WORD", steps)
    pick = random.Random(3)
    for _ in range(1500):
        n, kinds = pick.randrange(70), pick.choice([1, 2, 3, 6])
        words = [b"%d" % pick.randrange(kinds) for _ in range(n)]
        if n and pick.random() < 0.6:
            start = pick.randrange(n)
            period = 1 + (n - start) // pick.randrange(2, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert runs_of(words) == every_run(words)


def test_one_word_repeated_a_hundred_thousand_times():
    words = [b"a"] * 100_000
    assert runs_of(words) == [(0, 100_000, 1)]
    assert runs_of([*words, b"b", *words]) == [(0, 100_000, 1), (100_001, 100_000, 1)]
    assert collapsed(words, runs_of(words)) == [b"a"]


def test_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "no repeats here", "x"), (None, "a b " * 7 + "end", "x"), (1, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], bytes(r.text)) for r in periodic_runs.periodic_runs(docs).collect()))
    assert found == [
        (0, 15, [(0, 14, 2)], b"a b end"), (1, 0, [], b""), (1, 0, [], b""), (2, 0, [], b""), (3, 0, [], b""), (4, 3, [], b"no repeats here"),
    ]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
