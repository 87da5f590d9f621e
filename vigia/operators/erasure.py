"""Erase patients' notifications from the stored bronze, silver and outcome tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.operators.incremental import (
    finish_replacement,
    forget_replacement,
    replace_partitions,
    save_silver_for_upserts,
)
from vigia.operators.marts import MARTS, mart
from vigia.operators.silver import clean_notifications
from vigia.sinks.files import publish_mart, save_parquet

MONTH = "MES_CHEGADA"
# Tasks among which the rows of one number are shared out, as a placeholder number can have very many.
SHARES = 16
BRONZE, SILVER, OUTCOMES = "bronze.parquet", "silver.parquet", "ouro_principal.parquet"


def publish_outcomes(spark: SparkSession, folder: str) -> None:
    """Write the weekly outcomes of the stored silver table."""
    silver = spark.read.parquet(f"{folder}/{SILVER}")
    publish_mart(mart(silver, "ouro_principal"), f"{folder}/{OUTCOMES}", MARTS["ouro_principal"].sort_by)


def store_notifications(bronze: DataFrame, folder: str) -> None:
    """Store bronze by month of landing, silver by week, and the weekly outcomes in ``folder``."""
    forget_replacement(bronze.sparkSession, f"{folder}/{BRONZE}")
    landed = F.year("ingested_at") * 100 + F.month("ingested_at")
    save_parquet(bronze.withColumn(MONTH, F.coalesce(landed, F.lit(0))), f"{folder}/{BRONZE}", partition_by=[MONTH])
    save_silver_for_upserts(clean_notifications(bronze), f"{folder}/{SILVER}")
    publish_outcomes(bronze.sparkSession, folder)


def without_numbers(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` whose trimmed NU_NOTIFIC is not in the column ``_requested`` of ``numbers``.

    Each number meets every share of the rows, so that the rows of a frequent number, requested
    or not, don't all go to one task. The join is always a shuffled one: it also deals out the rows
    of a large partition of a stored table, which would otherwise stay together in one task."""
    shared = numbers.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).hint("shuffle_hash")
    share = F.pmod(F.xxhash64("row_id"), F.lit(SHARES)).cast("int")
    return rows.join(shared, (F.trim("NU_NOTIFIC") == F.col("_requested")) & (share == F.col("_of")), "left_anti")


def erase_numbers(path: str, requests: DataFrame, partition: str) -> None:
    """Rewrite those partitions of a stored table that hold a requested number, without its rows.

    The table is partitioned by the integer column ``partition``, which is never null. One search of
    its numbers tells which partitions hold requested ones and which hold no others; only the values
    of these come to the driver. Erased rows are written nowhere."""
    spark = requests.sparkSession
    finish_replacement(spark, path, partition)
    table = spark.read.parquet(path)
    requests = requests.select(F.trim("NU_NOTIFIC").alias("_requested")).distinct()
    stored = table.select(partition, F.trim("NU_NOTIFIC").alias("_stored")).distinct()
    asked = F.col("_requested").isNotNull()
    found = stored.join(requests, F.col("_stored") == F.col("_requested"), "left").groupBy(partition).agg(
        F.bool_or(asked).alias("touched"), F.bool_and(asked).alias("emptied"))
    touched = {row[partition]: row["emptied"] for row in found.where("touched").collect()}
    reduced = [value for value, emptied in touched.items() if not emptied]
    if reduced:
        replace_partitions(path, partition, without_numbers(table.where(F.col(partition).isin(reduced)), requests))
    for value in touched.keys() - set(reduced):
        save_parquet(table.drop(partition).limit(0), f"{path}/{partition}={value}")


def erase_notifications(folder: str, requests: DataFrame) -> None:
    """Erase the requested numbers from the tables that ``store_notifications`` wrote.

    ``requests`` has a column NU_NOTIFIC and must not be read from these tables. Every row whose
    number equals a requested one, but for surrounding spaces, goes, in any week and valid or not;
    null asks for nothing. All copies of a notification go together, so silver stays what cleaning
    the remaining bronze gives. The outcomes are counted anew even if nothing was erased, so a
    stopped erasure is completed by running it again. The requests are read once and their numbers
    kept on the executors' disks until both tables are done."""
    numbers = requests.select(F.trim("NU_NOTIFIC").alias("NU_NOTIFIC")).distinct().persist(StorageLevel.DISK_ONLY)
    try:
        erase_numbers(f"{folder}/{BRONZE}", numbers, MONTH)
        erase_numbers(f"{folder}/{SILVER}", numbers, codes.WEEK)
    finally:
        numbers.unpersist()
    publish_outcomes(requests.sparkSession, folder)
