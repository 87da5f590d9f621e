"""After an erasure every stored table is as if the erased rows had never landed."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.test_notification_cases import write_notifications
from tests.test_streaming_jobs import _row
from vigia.operators import erasure
from vigia.plans import notifications as N

TABLES = [erasure.BRONZE, erasure.SILVER, erasure.OUTCOMES]

# Made-up notifications: copies, numbers with spaces, invalid rows, and a week of one patient.
ROWS = [
    _row(1, "11", 1, "SP", 30, 1, 10), _row(2, " 11", 1, "SP", 31, 2, 20), _row(3, "11 ", 2, "RJ", 200, 1, 30),
    _row(4, "11", 7, "AC", 70, 2, 30), _row(5, "12", 1, "SP", 30, 1, 10), _row(6, "12", 1, "SP", 30, 2, 5),
    _row(7, None, 2, "SP", 5, 9, 10), _row(8, "", 2, "SP", 5, 1, 10), _row(9, "111", 2, "RJ", 40, 3, 10),
]


def _files(folder: str, table: str) -> dict[str, int]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/{table}/**/*.parquet", recursive=True)}


def _rows(spark, folder: str, table: str):
    return rows_of(tuple(r) for r in spark.read.parquet(f"{folder}/{table}").collect())


def _requests(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "NU_NOTIFIC string")


@pytest.mark.parametrize("numbers", [("11", "11 ", None, "404"), ("",), ("404",), (), ("11", "12", "", "111")])
def test_tables_are_as_if_the_rows_never_landed(spark, tmp_path, numbers):
    bronze = N.bronze(spark, write_notifications(tmp_path, ROWS))
    folder, never = str(tmp_path / "stored"), str(tmp_path / "never")
    asked = {n.strip(" ") for n in numbers if n is not None}
    gone = [r["row_id"] for r in ROWS if r["NU_NOTIFIC"] is not None and r["NU_NOTIFIC"].strip(" ") in asked]
    erasure.store_notifications(bronze, folder)
    erasure.store_notifications(bronze.where(~bronze["row_id"].isin(gone)), never)
    erasure.erase_notifications(folder, _requests(spark, *numbers))
    for table in TABLES:
        assert _rows(spark, folder, table) == _rows(spark, never, table)
    for table in TABLES[:2]:
        for file in _files(folder, table):
            assert not set(gone) & set(pq.ParquetFile(file).read(["row_id"])["row_id"].to_pylist())


def test_a_second_run_rewrites_nothing(spark, tmp_path):
    folder = str(tmp_path / "stored")
    erasure.store_notifications(N.bronze(spark, write_notifications(tmp_path, ROWS)), folder)
    untouched = {f for f in _files(folder, erasure.SILVER) if "SEM_NOT=2" in f}
    erasure.erase_notifications(folder, _requests(spark, "11"))
    once = [_files(folder, t) for t in TABLES[:2]]
    assert untouched <= once[1].keys()
    outcomes = _rows(spark, folder, erasure.OUTCOMES)
    erasure.erase_notifications(folder, _requests(spark, "11"))
    assert [_files(folder, t) for t in TABLES[:2]] == once
    assert _rows(spark, folder, erasure.OUTCOMES) == outcomes


def test_a_stopped_erasure_is_completed(spark, tmp_path):
    folder, requests = str(tmp_path / "stored"), _requests(spark, "11")
    bronze = N.bronze(spark, write_notifications(tmp_path, ROWS))
    erasure.store_notifications(bronze, folder)
    erasure.erase_numbers(f"{folder}/{erasure.BRONZE}", requests, erasure.MONTH)
    erasure.erase_numbers(f"{folder}/{erasure.SILVER}", requests, "SEM_NOT")
    assert any(row[0] == 7 for row in _rows(spark, folder, erasure.OUTCOMES))
    erasure.erase_notifications(folder, requests)
    assert not any(row[0] == 7 for row in _rows(spark, folder, erasure.OUTCOMES))


def test_requests_are_read_once(spark, tmp_path):
    folder, read = str(tmp_path / "stored"), spark.sparkContext.accumulator(0)
    erasure.store_notifications(N.bronze(spark, write_notifications(tmp_path, ROWS)), folder)

    def counted(number):
        read.add(1)
        return (number,)

    numbers = ["11", "11 ", None, "404"]
    erasure.erase_notifications(folder, spark.createDataFrame(
        spark.sparkContext.parallelize(numbers, 2).map(counted), "NU_NOTIFIC string"))
    assert read.value == len(numbers)
    assert {row["NU_NOTIFIC"] for row in spark.read.parquet(f"{folder}/{erasure.BRONZE}").collect()} == {"12", None, "", "111"}


def test_rows_of_one_number_and_one_file_are_dealt_out(spark):
    rows = spark.range(4000, numPartitions=1).select(F.col("id").alias("row_id"), F.lit("000000000000").alias("NU_NOTIFIC"))
    kept = erasure.without_numbers(rows, spark.createDataFrame([("11",)], "_requested string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tasks would be joined
    try:
        sizes = [r["count"] for r in kept.select("row_id", F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 4000
    assert max(sizes) < 2500
