"""Incremental jobs: resumable extract loading and silver upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.incremental import load_units_resumable, merge_into_silver, save_silver_for_upserts
from vigia.operators.silver import clean_notifications as to_silver
from vigia.plans.notifications import bronze
from vigia.session import fresh_dir

UPSERT_CUTOFF = "2024-01-01 00:00:00"


def incremental_silver_upsert(spark: SparkSession, data_dir: str, cutoff: str = UPSERT_CUTOFF,
                              silver_path: str | None = None) -> DataFrame:
    """Build silver from rows landed before ``cutoff``, then merge the rows landed from
    ``cutoff`` on into it in place; returns the merged silver's key columns."""
    b = bronze(spark, data_dir)
    before = F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))
    silver_path = silver_path or fresh_dir(spark, "silver_upsert") + "/silver.parquet"
    save_silver_for_upserts(to_silver(b.where(before)), silver_path)
    merged = merge_into_silver(spark, silver_path, b.where(~before))
    return merged.select("row_id", "NU_NOTIFIC", "SEM_NOT", "EVOLUCAO", "ingested_at")


def resume_extract_load(spark: SparkSession, data_dir: str, bronze_dir: str | None = None,
                        done_dir: str | None = None) -> DataFrame:
    """Load every extract file into bronze unit by unit, recording finished units;
    returns the rows per extract file found in bronze."""
    root = fresh_dir(spark, "bronze_load")
    bronze_dir = bronze_dir or f"{root}/bronze"
    done_dir = done_dir or f"{root}/_loaded_units"
    load_units_resumable(spark, bronze(spark, data_dir), bronze_dir, done_dir)
    return spark.read.parquet(bronze_dir).groupBy("extract_file").agg(F.count(F.lit(1)).alias("linhas"))
