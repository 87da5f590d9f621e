"""Spark event logs as parsed events.

The logs are given as a table of lines (path, line_no, line); every file of an
``eventlog_v2_<app id>`` folder belongs to one run. Lines are parsed with a declared
schema (inference over the long environment events is slow and fails on duplicate
names); a line that is not one JSON object, such as the truncated last line of a run
that stopped early, is flagged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import eventlog as E


def parse_lines(lines: DataFrame) -> DataFrame:
    """(app_id, path, line_no, valid, e): e is the parsed event, NULL when invalid."""
    parsed = E.parse_event(F.col("line"))
    staged = lines.select("path", "line_no", "line", parsed.alias("_e"))
    valid = F.coalesce(E.is_json_object(F.col("line")), F.lit(False))
    return staged.select(
        E.app_id(F.col("path")).alias("app_id"), "path", "line_no",
        valid.alias("valid"), F.when(valid, F.col("_e")).alias("e"),
    )


def events(lines: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Valid events only: (app_id, path, line_no, e).

    With ``kinds`` (event names), lines that cannot hold one of them - they do not
    contain the name - are dropped before parsing, and only those events are kept."""
    if kinds:
        mention = None
        for k in kinds:
            cond = F.col("line").contains(k)
            mention = cond if mention is None else mention | cond
        lines = lines.where(mention)
    # An exploded column is computed once, not again for each field that is read from it.
    parsed = F.explode(F.array(E.parse_event(F.col("line")))).alias("e")
    out = lines.where(E.is_json_object(F.col("line"))).select(E.app_id(F.col("path")).alias("app_id"), "path", "line_no", parsed)
    return out.where(F.col("e.Event").isin(kinds)) if kinds else out


def task_ends(lines: DataFrame) -> DataFrame:
    """Task-end events with flat columns: app_id, stage_id, stage_attempt, reason, host,
    memory_bytes_spilled and the nine summed metrics (missing values as 0).

    ``run_time`` keeps the raw Executor Run Time, NULL when it was not logged."""
    # Other lines (long environment updates among them) never reach the JSON parser.
    ev = events(lines, ["SparkListenerTaskEnd"])
    e = F.col("e")
    metrics = [E.metric(e, path).alias(name) for name, path in E.TASK_METRICS]
    return ev.select(
        "app_id",
        e["Stage ID"].alias("stage_id"),
        e["Stage Attempt ID"].alias("stage_attempt"),
        e["Task End Reason"]["Reason"].alias("reason"),
        e["Task Info"]["Host"].alias("host"),
        e["Task Info"]["Launch Time"].alias("launch_time"),
        e["Task Info"]["Finish Time"].alias("finish_time"),
        e["Task Metrics"]["Executor Run Time"].alias("run_time"),
        E.metric(e, ["Memory Bytes Spilled"]).alias("memory_bytes_spilled"),
        *metrics,
    )
