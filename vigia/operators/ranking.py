"""Top-k with ties, without a global sort of the whole input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, rank being 1 plus the number of rows with a
    strictly larger ``value``; ties share a rank and all of them are kept.

    Only values that can reach rank ``k`` matter, and there are at most ``k`` of them:
    the distinct values are counted with partial aggregation, the ``k`` largest are
    picked with a distributed top-k (each partition keeps ``k``), ranked in one small
    task, and the at most ``k`` surviving values are broadcast and joined back. The
    input is never sorted globally nor gathered in one task."""
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    largest = per_value.orderBy(F.col(value).desc()).limit(k)
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        largest.withColumn(rank_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
        .where(F.col(rank_col) <= k)
        .select(value, rank_col)
    )
    return df.join(F.broadcast(ranks), on=value, how="inner")
