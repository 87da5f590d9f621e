"""Streaming silver and the weekly outcome mart over landing extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigia.operators.features import add_features
from vigia.operators.marts import mart
from vigia.operators.quality import keep_latest, valid_rows
from vigia.sources.notifications import conform_bronze
from vigia.streaming.changelog import ANY_AGE, BATCH_SIZE, compact, log_changes, read_changes


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, bytes_per_batch: int = BATCH_SIZE) -> DataFrame:
    """Landed extract files as a stream of bronze rows, in arrival order."""
    raw = spark.readStream.schema(schema).options(maxBytesPerTrigger=bytes_per_batch, maxFileAge=ANY_AGE).parquet(landing_dir)
    return conform_bronze(raw)


def start_silver(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                 checkpoint_dir: str, bytes_per_batch: int = BATCH_SIZE, available_now: bool = True) -> StreamingQuery:
    """Keep silver current from landing files.

    Each micro-batch logs its own survivors: per (NU_NOTIFIC, SEM_NOT) the valid copy with
    the latest (ingested_at, row_id). Readers pick the latest of all batches, so an older
    late copy never replaces a newer one, however late it lands."""
    bronze = landing_stream(spark, landing_dir, schema, bytes_per_batch)
    return log_changes(bronze, table_dir, checkpoint_dir, available_now, lambda batch: keep_latest(valid_rows(batch)))


def compact_silver(spark: SparkSession, table_dir: str) -> None:
    """Reduce the log of finished micro-batches to one row per notification and week."""
    compact(spark, table_dir, keep_latest)


def read_silver(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current silver: the latest survivor per key, with the derived columns."""
    return add_features(keep_latest(read_changes(spark, table_dir)))


def read_weekly_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current weekly cases and deaths of the silver that ``start_silver`` maintains. A
    revised delivery moves its notification's count, since only survivors are counted."""
    return mart(read_silver(spark, table_dir), "ouro_principal")
