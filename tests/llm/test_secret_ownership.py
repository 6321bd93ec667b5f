"""Credentials against Python's own regular expressions.  All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from netusage.llm import secret_ownership
from netusage.llm.secret_ownership import secrets

ASSIGNED = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
SCHEMA = "doc_id long, text string, source string, row string, found string"


def base_spans(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def found_spans(spark, rows: list[tuple]) -> list[tuple[int, list]]:
    docs = spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA).repartition(3)
    return [(r.doc_id, r.spans) for r in secrets(docs, repository=F.col("doc_id"), owner=F.col("source")).collect()]


@pytest.mark.parametrize("common", [1, 1000])
def test_base_spans_of_random_texts(spark, monkeypatch, common):
    monkeypatch.setattr(secret_ownership, "COMMON", common)
    pick = random.Random(9)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " = ", '"', "'", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "e", "é😀", " ", "\n", "x.y-z/w+", "deadbeef"]
    texts = [None, "", "plain", *("".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(400))]
    found = dict(found_spans(spark, [(i, t, f"s{i % 7}") for i, t in enumerate(texts)]))
    for i, text in enumerate(texts):
        assert [(x.kind, x.start, x.end) for x in found[i] if x.kind != "mixed"] == base_spans(text), text


def test_copied_examples_and_live_keys(spark):
    example, own = "xQ9fKp2LmN8vRt4WzY7b", "Zt5gHj8KwQ1nBv6CxM3d"
    rows = [(i, f"use {example} here", f"s{i}") for i in range(5)] + [(10 + i, f"é {own}", "s1") for i in range(40)]
    rows += [(60 + i, "token = abcdefghijklm", f"s{i}") for i in range(5)]
    found = dict(found_spans(spark, rows))
    assert all(found[i] == [] for i in range(5))
    assert all([tuple(x) for x in found[10 + i]] == [("mixed", 2, 22, 1, 40, True)] for i in range(40))
    assert all([tuple(x) for x in found[60 + i]] == [("assign", 0, 21, 5, 5, False)] for i in range(5))


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "token: 'abcdefghijklm'", None), (1, "token: 'abcdefghijklm'", None), (None, None, None)]
    found = found_spans(spark, rows)
    assert sorted((i or 0, len(x)) for i, x in found) == [(0, 0), (1, 1), (1, 1)]
    assert found_spans(spark, []) == []
