"""Alerts for runs that stopped logging, on event lines made up for the test."""

from __future__ import annotations

import json
import random

from tests.test_plans import formatted_plan
from vigia.streaming import stalls as S


def _line(app, number, event, **fields):
    return (f"eventlog_v2_{app}/events_1_{app}", number, json.dumps({"Event": event, **fields}))


def _start(app, number, time):
    return _line(app, number, "SparkListenerTaskStart", **{"Stage ID": 0, "Task Info": {"Launch Time": time}})


LINES = [
    *[_start("steady", i, i * 20_000) for i in range(10)],
    *[_start("paused", i, time) for i, time in enumerate([0, 30_000, 60_001, 170_000])],
    _start("silent", 1, 100_000),
    _start("ended", 1, 0),
    _line("ended", 2, "SparkListenerApplicationEnd", Timestamp=1000),
    _line("untimed", 1, "SparkListenerApplicationEnd"),
    _start("untimed", 2, 5000),
    ("eventlog_v2_silent/events_1_silent", 2, '{"Event": "SparkListenerApplicationEnd", "Time'),
]


def _alerts(rows):
    return sorted((r.app_id, int(r.desde.timestamp() * 1000), r.duracao_ms, r.ate is None) for r in rows.collect())


WANT = [("paused", 30_000, 30_001, False), ("paused", 60_001, 109_999, False), ("silent", 100_000, None, True)]


def test_alerts(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no long, line string")
    got = S.stall_alerts(S.event_times(lines))
    assert [(a, n, o) for a, _, n, o in _alerts(got)] == [(a, n, o) for a, _, n, o in WANT]


def test_stream_in_any_order_with_restarts(spark, tmp_path):
    lines, table = str(tmp_path / "lines"), str(tmp_path / "table")
    shuffled = random.Random(4).sample(LINES, len(LINES))
    for wave in range(3):
        part = spark.createDataFrame(shuffled[wave::3], S.LINE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(lines)
        S.start_stall_watch(spark, lines, table, str(tmp_path / "checkpoint")).awaitTermination()
        if wave == 1:
            S.compact_stall_watch(spark, table)
    got = S.read_stall_alerts(spark, table)
    assert [(a, n, o) for a, _, n, o in _alerts(got)] == [(a, n, o) for a, _, n, o in WANT]


def test_a_line_is_parsed_once(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no long, line string")
    assert formatted_plan(S.event_times(lines)).count("from_json(") == 1
