"""Spark event-log lines: the declared schema of the fields used and run ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.json_text import is_one_json_value

CORRUPT = "_corrupt_record"

_long = T.LongType()
_int = T.IntegerType()
_str = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k.replace("_", " "), v) for k, v in fields.items()])


# Nine task metrics summed per run and stage, with their output column names.
TASK_METRICS = [
    ("executor_run_time", ["Executor Run Time"]),
    ("executor_cpu_time", ["Executor CPU Time"]),
    ("jvm_gc_time", ["JVM GC Time"]),
    ("disk_bytes_spilled", ["Disk Bytes Spilled"]),
    ("input_bytes_read", ["Input Metrics", "Bytes Read"]),
    ("input_records_read", ["Input Metrics", "Records Read"]),
    ("output_bytes_written", ["Output Metrics", "Bytes Written"]),
    ("output_records_written", ["Output Metrics", "Records Written"]),
    ("shuffle_bytes_written", ["Shuffle Write Metrics", "Shuffle Bytes Written"]),
]

# Only the fields the jobs read; everything else in a line is skipped by the parser.
EVENT_SCHEMA = T.StructType([
    T.StructField("Event", _str),
    T.StructField("Timestamp", _long),
    T.StructField("Job ID", _int),
    T.StructField("Submission Time", _long),
    T.StructField("Completion Time", _long),
    T.StructField("Stage IDs", T.ArrayType(_int)),
    T.StructField("Job Result", _struct(Result=_str)),
    T.StructField("Stage ID", _int),
    T.StructField("Stage Attempt ID", _int),
    T.StructField("Task End Reason", _struct(Reason=_str)),
    T.StructField("Task Info", T.StructType([
        T.StructField("Host", _str), T.StructField("Launch Time", _long), T.StructField("Finish Time", _long)])),
    T.StructField("Stage Info", T.StructType([
        T.StructField("Stage ID", _int), T.StructField("Stage Attempt ID", _int),
        T.StructField("Number of Tasks", _int), T.StructField("Completion Time", _long)])),
    T.StructField("Task Metrics", T.StructType([
        T.StructField("Executor Run Time", _long),
        T.StructField("Executor CPU Time", _long),
        T.StructField("JVM GC Time", _long),
        T.StructField("Disk Bytes Spilled", _long),
        T.StructField("Memory Bytes Spilled", _long),
        T.StructField("Input Metrics", T.StructType([
            T.StructField("Bytes Read", _long), T.StructField("Records Read", _long)])),
        T.StructField("Output Metrics", T.StructType([
            T.StructField("Bytes Written", _long), T.StructField("Records Written", _long)])),
        T.StructField("Shuffle Write Metrics", T.StructType([T.StructField("Shuffle Bytes Written", _long)])),
    ])),
    T.StructField(CORRUPT, _str),
])

EVENT_LOG_FOLDER = r"^eventlog_v2_([^/]*)/"


def app_id(path: Column) -> Column:
    """Run id: the folder part of ``eventlog_v2_<app id>/events_<n>_<app id>``."""
    folder = F.substring_index(path, "/", 1)
    return F.regexp_replace(folder, "^eventlog_v2_", "")


def parse_event(line: Column) -> Column:
    """The line parsed with the declared schema; malformed text lands in the corrupt
    record field instead of failing the job."""
    return F.from_json(line, EVENT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(line: Column) -> Column:
    """The whole line is one JSON object, whatever the types of its fields (a truncated
    line is not)."""
    text = F.btrim(line, F.lit(" \t\r\n"))
    return text.startswith("{") & is_one_json_value(text)


def metric(parsed: Column, path: list[str]) -> Column:
    """A task metric, 0 when the field or the whole metrics object is missing."""
    c = parsed["Task Metrics"]
    for p in path:
        c = c[p]
    return F.coalesce(c, F.lit(0).cast("long"))
