"""Replaying recorded stages on other numbers of cores."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORES = (1, 2, 4, 8, 16, 32)
STAGE = ["app_id", "stage_id", "attempt"]


def stage_length(lengths: list[int], cores: int) -> int:
    """Time until all tasks are done if each starts, in order, on the core that is free first."""
    free = [0] * cores
    for length in lengths:
        heapq.heapreplace(free, free[0] + length)
    return max(free)


def replay_runs(tasks: DataFrame) -> DataFrame:
    """(app_id, nucleos, duracao_ms, ocupacao): how long each run takes on 1 to 32 cores.

    ``tasks`` are task ends (see ``sources.event_logs.task_ends``). Stages follow each other, so
    each is replayed by itself, in a task of its own, and their lengths add up. Tasks start in
    the recorded order, shorter ones first among equals; those without both times or with an
    end before their start are left out. ocupacao is the share of core time in use."""
    length = F.col("finish_time") - F.col("launch_time")
    timed = tasks.where(F.col("stage_id").isNotNull() & (length >= 0)).select(
        "app_id", "stage_id", F.coalesce("stage_attempt", F.lit(0)).alias("attempt"), "launch_time", length.alias("length"))

    def replay(stage: pd.DataFrame) -> pd.DataFrame:
        lengths = stage.sort_values(["launch_time", "length"])["length"].tolist()
        return pd.DataFrame({
            "app_id": stage["app_id"].iloc[0],
            "nucleos": CORES,
            "stage_ms": [stage_length(lengths, cores) for cores in CORES],
            "task_ms": sum(lengths),
        })

    stages = timed.groupBy(*STAGE).applyInPandas(replay, "app_id string, nucleos int, stage_ms long, task_ms long")
    runs = stages.groupBy("app_id", "nucleos").agg(F.sum("stage_ms").alias("duracao_ms"), F.sum("task_ms").alias("task_ms"))
    return runs.select(
        "app_id", "nucleos", "duracao_ms", F.try_divide("task_ms", F.col("duracao_ms") * F.col("nucleos")).alias("ocupacao"))
