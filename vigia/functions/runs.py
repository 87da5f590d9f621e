"""Run identity: run files are named ``<prefix>_exec<NNN>.<txt|json>``.

The prefix joins the report kind, a dataset label, the core count and a memory tag,
for example ``stage_metrics2021-1-4`` or ``task_metrics2021-2022-16-4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# <prefix>_exec<at least three digits>.<txt|json>
RUN_FILE = r"^(.*)_exec(\d{3,})\.(txt|json)$"
# (stage|task)_metrics<dataset>[-]<cores>-<tag>
PREFIX = r"^(stage|task)_metrics(.*?)-?(\d+)-(\d+)$"


def top_level(path: Column, suffix: str) -> Column:
    """A file directly in the folder (no '/') whose name ends with ``suffix``."""
    return ~path.contains("/") & path.endswith(suffix)


def run_parts(name: Column) -> Column:
    """Struct (prefix, run) of a run file name; NULL when the name is not a run file."""
    ok = name.rlike(RUN_FILE)
    return F.when(ok, F.struct(
        F.regexp_extract(name, RUN_FILE, 1).alias("prefix"),
        (F.regexp_extract(name, RUN_FILE, 2)).try_cast("int").alias("run"),
    ))


def prefix_parts(prefix: Column) -> Column:
    """Struct (kind, dataset, cores, tag) decoded from a prefix; all NULL when the
    prefix does not follow the pattern."""
    ok = prefix.rlike(PREFIX)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(prefix, PREFIX, i))

    return F.struct(
        part(1).alias("kind"),
        part(2).alias("dataset"),
        part(3).try_cast("int").alias("cores"),
        part(4).try_cast("int").alias("tag"),
    )


def report_kind(name: Column) -> Column:
    """'stage' or 'task' from the name's leading metrics word, else 'other'."""
    return (
        F.when(name.startswith("stage_metrics"), "stage")
        .when(name.startswith("task_metrics"), "task")
        .otherwise("other")
    )
