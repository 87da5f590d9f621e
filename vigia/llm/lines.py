"""Removal of lines that many pages of the same site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.storage import stored

#: Standard errors by which a line's share must exceed the ratio, as few pages tell little of a host.
CERTAINTY = 3.0
#: Up to so many boilerplate lines (eight bytes each) are sent to every executor.
BROADCAST_LINES = 200_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Hash of a line without white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _surely_shared(pages: Column, total: Column) -> Column:
    """Lower bound of the share of a host's pages that hold a line (Wilson's interval)."""
    share, spread = pages / total, CERTAINTY**2 / total
    return (share + spread / 2 - CERTAINTY * F.sqrt((share * (1 - share) + spread / 4) / total)) / (1 + spread)


def boilerplate_lines(pages: DataFrame, host_column: str, text_column: str, max_ratio: float) -> DataFrame:
    """(host, lines): hashes of the lines that a large share of a host's pages contain.

    Pages of a host with equal text count once, so copies do not turn content into
    boilerplate. A host has at most (lines per page / ``max_ratio``) such lines.
    """
    text = F.col(text_column)
    pages_of_host = (
        pages.where(F.col(host_column).isNotNull() & text.isNotNull())
        .select(
            F.col(host_column).alias("host"),
            F.xxhash64(text).alias("content"),
            F.array_distinct(F.transform(_lines(text), _line_key)).alias("keys"),
        )
        .groupBy("host", "content")
        .agg(F.first("keys").alias("keys"))
    )
    # The null key, added to every page, counts the pages of a host.
    keys = F.array_append(F.array_compact("keys"), F.lit(None).cast("long"))
    counts = stored(
        pages_of_host.select("host", F.explode(keys).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("line").isNull() | (F.col("pages") > 1))
    )
    totals = counts.where("line is null").select("host", F.col("pages").alias("total"))
    return (
        counts.where("line is not null")
        .join(totals, "host")
        .where(_surely_shared(F.col("pages"), F.col("total")) > max_ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    max_ratio: float = 0.08,
) -> DataFrame:
    """Pages without the lines that a large share of their host's pages contain.

    Returns ``page`` (a struct of all columns of the input row, whatever their names),
    ``text`` without those lines and ``dropped_lines``. A line is dropped if two different pages of
    the host have it at least and its share of the host's different pages is above ``max_ratio``
    by ``CERTAINTY`` standard errors. On small hosts a few pages exceed the ratio by chance, so
    there a larger share is needed. Lines are compared without white space around them;
    blank lines stay. Text without such a line is unchanged; null text and pages without a
    host are passed on as they are; a page of nothing but boilerplate ends up empty.
    """
    found = stored(boilerplate_lines(pages, host_column, text_column, max_ratio))
    size = found.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    rows = pages.select(
        F.struct("*").alias("page"), F.col(host_column).alias("host"), F.col(text_column).alias("old")
    )
    joined = rows.join(F.broadcast(found) if size <= BROADCAST_LINES else found, "host", "left")
    kept = F.filter(
        _lines(F.col("old")),
        lambda line: ~F.coalesce(F.array_contains("lines", _line_key(line)), F.lit(False)),
    )
    return (
        joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
        .withColumn("dropped_lines", F.size(_lines(F.col("old"))) - F.size("kept"))
        .select(
            "page",
            F.when(F.col("dropped_lines") > 0, F.array_join("kept", "\n"))
            .otherwise(F.col("old"))
            .alias("text"),
            F.when(F.col("dropped_lines") > 0, F.col("dropped_lines")).otherwise(0).alias("dropped_lines"),
        )
    )
