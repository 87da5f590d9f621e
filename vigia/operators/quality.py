"""Validation, quarantine and deduplication of notification rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions import codes

DEDUP_KEYS = ("NU_NOTIFIC", "SEM_NOT")
REQUIRED_FIELDS = ("EVOLUCAO", "SG_UF_NOT", "SEM_NOT")


def age_ok(column: str = "NU_IDADE_N") -> Column:
    """Age within the valid range; NULL age fails."""
    return F.coalesce(F.col(column).between(codes.AGE_MIN, codes.AGE_MAX), F.lit(False))


def is_valid() -> Column:
    """A row is valid when its age is in range and outcome, state and week are present."""
    cond = age_ok()
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def rejection_reason() -> Column:
    """The first failed rule: 'age', 'outcome', 'state' or 'week'; NULL for valid rows."""
    return (
        F.when(~age_ok(), "age")
        .when(F.col("EVOLUCAO").isNull(), "outcome")
        .when(F.col("SG_UF_NOT").isNull(), "state")
        .when(F.col("SEM_NOT").isNull(), "week")
    )


def filter_age_range(df: DataFrame, low: int = codes.AGE_MIN, high: int = codes.AGE_MAX) -> DataFrame:
    """Keep ages from ``low`` to ``high`` inclusive; NULL age is dropped."""
    return df.where(F.col("NU_IDADE_N").between(low, high))


def filter_required_fields(df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (an empty string is kept)."""
    for column in columns:  # conditions of their own reach the Parquet scan
        df = df.where(F.col(column).isNotNull())
    return df


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Keep valid rows: age in range, outcome, state and week present. The range and
    not-null tests reach the Parquet scan."""
    return filter_required_fields(filter_age_range(bronze))


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of the columns. The hash function skips NULLs, so which columns are NULL
    is hashed as well."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def latest_first(order: Sequence[str] = ("ingested_at", "row_id")) -> list[Column]:
    """Ordering that puts the most recently landed copy first (ties: larger row_id)."""
    return [F.col(c).desc_nulls_last() for c in order]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order: Sequence[str] = ("ingested_at", "row_id"),
) -> DataFrame:
    """One row per key, the latest by ``order``. NULL keys group together.

    Written as ``row_number() == 1`` so Catalyst plans a partial group limit before the
    shuffle: a hot key (for instance a placeholder number) is cut to one row per input
    partition before it moves, instead of shipping all its copies to one task."""
    w = Window.partitionBy(*keys).orderBy(*latest_first(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_notifications(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order_by: Sequence[str] = ("ingested_at", "row_id"),
) -> DataFrame:
    """One row per (NU_NOTIFIC, SEM_NOT): the most recently landed copy (ties to the
    larger row_id). The same number in another week survives; NULL numbers of one week
    form one group."""
    return keep_latest(df, keys, order_by)


def latest_with_copies(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = DEDUP_KEYS,
) -> DataFrame:
    """Per key, the latest copy's ``columns`` and ``copies``, the group's row count.

    An aggregate with map-side partial aggregation: each input partition sends at most
    one partial row per key, so skewed keys do not pile up in one task."""
    survivor = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct("ingested_at", "row_id"))
    out = df.groupBy(*keys).agg(survivor.alias("_s"), F.count(F.lit(1)).alias("copies"))
    return out.select(*[F.col(f"_s.{c}").alias(c) for c in columns], "copies")
