"""Source mixing: exact quotas, nothing lost, weights in every block."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigia.llm.mixing import find_exponent, mix_sources

SCHEMA = "doc_id long, text string, source string, tokens long, weight string"


def _rows():
    sizes = {"large": 6000, "middle": 1500, "small": 700, None: 300}
    rows, at = [], 0
    for source, count in sizes.items():
        for i in range(count):
            rows.append((at, "word " * (i % 7), source, i % 7 + 1, "x"))
            at += 1
    return rows


def _shares(spark, shares):
    return spark.createDataFrame([(float(s),) for s in shares], "share double")


def test_exponent_meets_the_limits(spark):
    shares = [0.7, 0.2, 0.1]
    table = _shares(spark, shares)
    exponent = find_exponent(table, None, 2.0)
    assert 7 ** (1 - exponent) == pytest.approx(2.0, rel=1e-4)
    exponent = find_exponent(table, 0.9, None)
    powered = [s**exponent for s in shares]
    weights = [p / sum(powered) for p in powered]
    entropy = -sum(w * math.log(w) for w in weights) / math.log(3)
    assert entropy == pytest.approx(0.9, rel=1e-4)
    assert find_exponent(table, None, 100.0) == 0.0
    assert find_exponent(_shares(spark, [1.0]), 0.5, 1.0) == 0.0


def test_every_document_is_read_by_weight(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table, tokens=F.col("tokens"), max_repetition=3.0, block_tokens=4000).collect()
    reads = Counter((r["document"]["doc_id"], r["repetition"]) for r in mixed)
    assert set(reads.values()) == {1}
    times = Counter(r["document"]["doc_id"] for r in mixed)
    assert set(times) == {r[0] for r in rows}
    assert max(times.values()) == 3
    assert all(times[r[0]] == 1 for r in rows if r[2] == "large")
    blocks = defaultdict(Counter)
    for r in mixed:
        blocks[r["block"]][r["document"]["source"]] += r["document"]["tokens"]
    weights = {r["document"]["source"]: r["weight"] for r in mixed}
    assert sum(weights.values()) == pytest.approx(1)
    for tokens in blocks.values():
        for source, weight in weights.items():
            assert tokens[source] / sum(tokens.values()) == pytest.approx(weight, abs=0.01)


def test_budget_and_odd_rows(spark):
    table = spark.createDataFrame(_rows(), SCHEMA)
    cut = mix_sources(table, tokens=F.col("tokens"), budget_tokens=5000).collect()
    assert sum(r["document"]["tokens"] for r in cut) == pytest.approx(5000, abs=30)
    odd = spark.createDataFrame([(None, None, None, None, None)] * 3 + [(1, "", "a", 0, "")], SCHEMA)
    assert mix_sources(odd, max_repetition=1.0).count() == 4
    assert mix_sources(odd.limit(0)).count() == 0


def test_texts_without_spaces_weigh_as_much_as_others(spark):
    rows = [(i, "word " * 60, "spaced", 0, "") for i in range(50)]
    rows += [(50 + i, "語" * 100, "unspaced", 0, "") for i in range(50)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(mixed) == 100
    assert {round(r["weight"], 6) for r in mixed} == {0.5}
