"""Incremental maintenance of bronze and silver tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import SILVER_DERIVED
from vigia.operators.features import add_features
from vigia.operators.quality import keep_latest, valid_rows
from vigia.session import fresh_dir

WEEK = "SEM_NOT"
LOG_SCHEMA = "staged string, finished boolean"


def _log(path: str) -> str:
    return f"{path.rstrip('/')}_replacements"


def _record(spark: SparkSession, path: str, staged: str, finished: bool) -> None:
    spark.createDataFrame([(staged, finished)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(path))


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Staged folders not yet in place: one at most, as each replacement first finishes the last."""
    # Appending an empty frame creates the log folder on the first run.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(_log(path))
    steps = spark.read.schema(LOG_SCHEMA).parquet(_log(path)).groupBy("staged").agg(F.max("finished").alias("finished"))
    return [row["staged"] for row in steps.where("not finished").collect()]


def _put_in_place(spark: SparkSession, path: str, partition: str, staged: str) -> None:
    # Rebalanced, so that each partition gets few files and a large one is still split.
    (spark.read.parquet(staged).hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    _record(spark, path, staged, True)


def finish_replacement(spark: SparkSession, path: str, partition: str) -> None:
    """Complete a ``replace_partitions`` that was stopped, if there is one."""
    for staged in _unfinished(spark, path):
        _put_in_place(spark, path, partition, staged)


def forget_replacement(spark: SparkSession, path: str) -> None:
    """Give up a stopped replacement, as the whole table is about to be written anew."""
    for staged in _unfinished(spark, path):
        _record(spark, path, staged, True)


def replace_partitions(path: str, partition: str, rows: DataFrame) -> None:
    """Replace those partitions of a stored table that occur in ``rows``, which may be read from it.

    Replacing files is not atomic. So the rows are first written to a folder of their own, which a
    log beside the table names. If the job stops while files are replaced, ``finish_replacement``
    repeats that step from there; if it stops earlier, the table is as before. The copy is emptied
    at the end."""
    spark = rows.sparkSession
    staged = fresh_dir(spark, "staged_partitions")
    rows.write.parquet(staged)
    _record(spark, path, staged, False)
    _put_in_place(spark, path, partition, staged)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(staged)


def save_silver_for_upserts(silver: DataFrame, silver_path: str) -> None:
    """Store silver partitioned by week, the layout ``merge_into_silver`` updates."""
    forget_replacement(silver.sparkSession, silver_path)
    silver.write.mode("overwrite").partitionBy(WEEK).parquet(silver_path)


def merge_into_silver(spark: SparkSession, silver_path: str, new_bronze: DataFrame) -> DataFrame:
    """Upsert newly landed rows into a stored silver table (partitioned by week), in
    place.

    Valid new rows compete with the stored survivor of their (NU_NOTIFIC, SEM_NOT): the
    latest (ingested_at, row_id) wins, so a newer copy replaces it and an older late
    copy does not; invalid rows change nothing and untouched keys keep their row.
    The week is part of the key, so only the weeks present among the new valid rows
    can change: just those week folders are read and rewritten. A merge that was stopped
    loses nothing: running it again first completes the weeks it was replacing."""
    finish_replacement(spark, silver_path, WEEK)
    stored = spark.read.parquet(silver_path)
    base_cols = [c for c in stored.columns if c not in SILVER_DERIVED]
    incoming = valid_rows(new_bronze).select(*base_cols)
    # Distinct supplied weeks: at most 54 values, whatever the size of the release.
    weeks = [r[0] for r in incoming.select(WEEK).distinct().collect()]
    if weeks:
        touched = stored.where(F.col(WEEK).isin(weeks)).select(*base_cols)
        replace_partitions(silver_path, WEEK, add_features(keep_latest(touched.unionByName(incoming))))
    return spark.read.parquet(silver_path)


def pending_units(spark: SparkSession, source: DataFrame, done_dir: str,
                  unit_col: str = "extract_file") -> list[tuple[str, int]]:
    """Units (extract files) not yet recorded as loaded, in name order, with their numbers of
    rows. This is one entry per release, not the rows."""
    units = source.groupBy(unit_col).count()
    # Appending an empty frame creates the log folder on the first run.
    spark.createDataFrame([], f"{unit_col} string").write.mode("append").parquet(done_dir)
    done = spark.read.schema(f"{unit_col} string").parquet(done_dir)
    return sorted(tuple(r) for r in units.join(done, unit_col, "left_anti").collect())


def load_units_resumable(spark: SparkSession, source: DataFrame, bronze_dir: str, done_dir: str,
                         unit_col: str = "extract_file", units_per_job: int = 128,
                         rows_per_job: int = 1_000_000) -> None:
    """Append each pending unit's rows to a bronze table partitioned by unit, then
    record the unit as done.

    Units are written with dynamic partition overwrite, so a unit left half-written by
    a stopped load is replaced, not duplicated, when it is loaded again; a unit is
    recorded only after its rows are committed, and recorded units are skipped on
    restart. Units are loaded one at a time, except that small ones share a job while
    they hold up to ``rows_per_job`` rows together, as starting a job takes longer than
    loading them."""
    jobs: list[list[str]] = []
    held = 0
    for unit, rows in pending_units(spark, source, done_dir, unit_col):
        if not jobs or held + rows > rows_per_job or len(jobs[-1]) == units_per_job:
            jobs.append([])
            held = 0
        jobs[-1].append(unit)
        held += rows
    for units in jobs:
        rows = source.where(F.col(unit_col).isin(units))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(unit_col).parquet(bronze_dir))
        spark.createDataFrame([(u,) for u in units], f"{unit_col} string").write.mode("append").parquet(done_dir)
