"""Versions of notifications that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.operators.quality import DEDUP_KEYS, row_digest

#: A key's rows of one landing date are ordered together.
LANDING = [*DEDUP_KEYS, "landed"]
#: Keys with a larger share of all rows are not brought together in one task.
FREQUENT_SHARE = 0.001


def versions_by_landing(valid: DataFrame) -> DataFrame:
    """The versions of frequent keys.

    Rows are ordered within one landing date of a key only, and the dates of a key are put in
    order by one summary row each. So a number that feeders use as a placeholder, with a large
    part of all rows, is spread over as many tasks as it has weeks and landing dates."""
    in_landing = Window.partitionBy(*LANDING).orderBy("ingested_at", "row_id")
    rows = (
        valid.withColumn("landed", F.to_date("ingested_at"))
        .select(*LANDING, "ingested_at", "row_id", row_digest(codes.SOURCE_COLUMNS).alias("digest"))
        .withColumn("place", F.row_number().over(in_landing).cast("long"))
        .withColumn("before", F.lag("digest").over(in_landing))
    )
    differs = F.col("before").isNotNull() & (F.col("digest") != F.col("before"))
    landings = rows.groupBy(*LANDING).agg(
        F.count("*").alias("rows"),
        F.min_by("digest", "place").alias("first"),
        F.max_by("digest", "place").alias("last"),
        F.count_if(differs).alias("changes"),
        F.min(F.when(differs, F.col("place"))).alias("first_change"),
        F.min("ingested_at").alias("first_time"),
        F.min(F.when(differs, F.col("ingested_at"))).alias("change_time"),
    )
    by_landing = Window.partitionBy(*DEDUP_KEYS).orderBy("landed")
    earlier = by_landing.rowsBetween(Window.unboundedPreceding, -1)
    # Later dates come first here, so that the next one is the last seen and no frame is read anew.
    later = Window.partitionBy(*DEDUP_KEYS).orderBy(F.desc("landed")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        landings.withColumn("opens", ~F.col("first").eqNullSafe(F.lag("last").over(by_landing)))
        .withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .withColumn("versions", F.col("changes") + F.col("opens").cast("int"))
        .withColumn("start", F.col("rows_before") + F.when(F.col("opens"), 1).otherwise(F.col("first_change")))
        .withColumn("start_time", F.when(F.col("opens"), F.col("first_time")).otherwise(F.col("change_time")))
        .select(
            *[F.col(c).alias(f"of_{c}") for c in LANDING],
            "opens",
            "rows_before",
            F.coalesce(F.sum("versions").over(earlier), F.lit(0)).alias("versions_before"),
            F.last("start", ignorenulls=True).over(later).alias("next_start"),
            F.last("start_time", ignorenulls=True).over(later).alias("next_time"),
            F.sum("rows").over(Window.partitionBy(*DEDUP_KEYS)).alias("all_rows"),
        )
    )
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in LANDING]
    starts = rows.where(F.col("before").isNull() | differs).join(placed, same).where(
        F.col("before").isNotNull() | F.col("opens")
    )
    position = F.col("rows_before") + F.col("place")
    next_position = F.coalesce(
        F.lead(position).over(in_landing), F.col("next_start"), F.col("all_rows") + 1
    )
    versions = starts.select(
        "row_id",
        (F.col("versions_before") + F.row_number().over(in_landing)).alias("versao"),
        F.col("ingested_at").alias("valido_de"),
        F.coalesce(F.lead("ingested_at").over(in_landing), F.col("next_time")).alias("valido_ate"),
        (next_position - position).alias("copias"),
    )
    return versions.join(valid.select("row_id", *codes.SOURCE_COLUMNS), "row_id")


def versions_by_key(valid: DataFrame) -> DataFrame:
    """The versions of keys whose rows one task can hold together, so that they move only once."""
    in_key = Window.partitionBy(*DEDUP_KEYS).orderBy("ingested_at", "row_id")
    all_rows = in_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        valid.select("row_id", "ingested_at", *codes.SOURCE_COLUMNS, row_digest(codes.SOURCE_COLUMNS).alias("digest"))
        .withColumn("place", F.row_number().over(in_key).cast("long"))
        .withColumn("before", F.lag("digest").over(in_key))
        .withColumn("rows", F.count("*").over(all_rows))
        .where(F.col("before").isNull() | (F.col("digest") != F.col("before")))
    )
    return starts.select(
        "row_id",
        F.row_number().over(in_key).cast("long").alias("versao"),
        F.col("ingested_at").alias("valido_de"),
        F.lead("ingested_at").over(in_key).alias("valido_ate"),
        (F.coalesce(F.lead("place").over(in_key), F.col("rows") + 1) - F.col("place")).alias("copias"),
        *codes.SOURCE_COLUMNS,
    )


def notification_versions(valid: DataFrame) -> DataFrame:
    """Number the versions of each (NU_NOTIFIC, SEM_NOT), in order of landing and row_id.

    A row starts a version if it is the first of its key or differs from the row before it in a
    source column. Returns that row's row_id and source columns with versao (from 1), valido_de,
    valido_ate (when the next version starts, NULL for the last) and copias (its rows).

    The rows of a key are brought together, except for keys with over a thousandth of all rows.
    The search for these finds all of them, and some others, at most a thousand in total."""
    key = F.xxhash64(*DEDUP_KEYS)
    frequent = key.isin(valid.select(key.alias("key")).freqItems(["key"], FREQUENT_SHARE).first()[0])
    return versions_by_key(valid.where(~frequent)).unionByName(versions_by_landing(valid.where(frequent)))
