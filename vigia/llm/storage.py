"""Cutting lineage on storage that every executor sees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigia.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
