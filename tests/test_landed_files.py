"""Streams read files whatever their age, and a CSV mart has one header line."""

from __future__ import annotations

import os
import time

from pyarrow import parquet

from vigia.operators.silver import clean_notifications
from vigia.plans import notifications as N
from vigia.sources.notifications import conform_bronze
from vigia.streaming.notifications import read_silver, start_silver


def _age(path: str, days: int) -> None:
    then = time.time() - days * 86_400
    os.utime(path, (then, then))


def test_silver_takes_files_with_old_times(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/notifications.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    for half in range(2):
        part = rows.where(f"row_id % 2 = {half}").toArrow()
        parquet.write_table(part, landing / f"half{half}.parquet")
        _age(str(landing / f"half{half}.parquet"), 30 * half)
        start_silver(spark, str(landing), rows.schema, str(tmp_path / "t"), str(tmp_path / "c")).awaitTermination()
    assert read_silver(spark, str(tmp_path / "t")).count() == clean_notifications(conform_bronze(rows)).count()


def test_csv_mart_has_one_header(spark, sf0001, tmp_path):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        N.export_mart_csv(spark, sf0001, str(tmp_path / "mart"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    files = [f for f in os.listdir(tmp_path / "mart") if f.endswith(".csv")]
    assert len(files) == 1
    lines = (tmp_path / "mart" / files[0]).read_text().splitlines()
    assert sum(line.startswith("SEM_NOT,") for line in lines) == 1
