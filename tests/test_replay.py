"""Replayed runs against a plain search for the free core."""

from __future__ import annotations

from collections import defaultdict

from vigia.operators.replay import CORES, replay_runs


def _expected(tasks):
    stages = defaultdict(list)
    for r in tasks:
        if None not in (r.stage_id, r.launch_time, r.finish_time) and r.finish_time >= r.launch_time:
            stages[r.app_id, r.stage_id, r.stage_attempt or 0].append((r.launch_time, r.finish_time - r.launch_time))
    result = defaultdict(int)
    for (app, *_), listed in stages.items():
        for cores in CORES:
            busy = [0] * cores
            for _, length in sorted(listed):
                busy[busy.index(min(busy))] += length
            result[app, cores] += max(busy)
    return result


def test_tasks_without_times_and_of_no_length(spark):
    schema = "app_id string, stage_id int, stage_attempt int, launch_time long, finish_time long"
    rows = [("a", 1, None, 5, 5), ("a", None, 0, 0, 9), ("a", 1, 0, None, 9), ("a", 1, 0, 9, 5), ("b", 1, 0, 9, 5)]
    got = replay_runs(spark.createDataFrame(rows, schema)).collect()
    assert {(r.app_id, r.duracao_ms, r.ocupacao) for r in got} == {("a", 0, None)}
    assert replay_runs(spark.createDataFrame([], schema)).count() == 0
