"""Parquet, CSV and JSON writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def save_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet folder in the given save mode, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, **options: str) -> None:
    """Write a CSV folder: comma separated, optional header line; extra writer options
    (for instance keeping surrounding spaces) pass through."""
    df.write.mode(mode).options(**options).csv(path, header=header)


def publish_mart(df: DataFrame, path: str, sort_by: Sequence[str] = (), fmt: str = "parquet",
                        mode: str = "overwrite", **options: str) -> None:
    """Write a small, key-bounded result (a mart) as a folder with exactly one data file.

    ``repartition(1)`` keeps the upstream aggregate parallel and only moves its small
    result into one task; a requested order is applied inside that one partition."""
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode(mode).format(fmt).options(**options).save(path)
