"""Run one job from the command line.

    python -m vigia mart_outcomes --data /data/landing --out /data/results/mart_outcomes
    spark-submit --py-files vigia.zip vigia/__main__.py publish_gold_marts --data /data/landing

A job is any public function of the plan modules taking (spark, data_dir). Its result
is written as Parquet to --out (overwriting), or printed when --out is absent.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vigia.plans import analytics, epidemics, event_logs, incremental, notifications, releases, run_metrics, surveillance

PLAN_MODULES = [notifications, surveillance, epidemics, releases, run_metrics, event_logs, analytics, incremental]


def find_job(name: str):
    """The plan function called ``name``."""
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if (not name.startswith("_") and inspect.isfunction(job) and job.__module__ == module.__name__
                and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vigia", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. publish_gold_marts or event_log_task_totals")
    parser.add_argument("--data", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"vigia-{args.job}").getOrCreate()
    result = job(spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
