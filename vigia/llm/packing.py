"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.storage import stored
from vigia.llm.tokens import default_vocabulary, token_ids

PIECE_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    capacity: int,
    end_id: int,
    vocabulary_file: str,
    with_ids: bool,
) -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``capacity``.

    Of a longer document the first piece takes what the full ones leave.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.append(token_ids(text or "", vocabulary_file), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[start:end]
                    row = (doc, piece, start, end - start, zlib.crc32(part.tobytes()))
                    rows.append((*row, part.astype("i4")) if with_ids else row)
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pd.DataFrame(rows, columns=names).astype({"id": "Int64"})

    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInPandas(cut, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def _take(counts: np.ndarray, parts: tuple[int, ...]) -> int:
    """How many times ``parts`` can be taken together from ``counts``."""
    return min(int(counts[p]) // parts.count(p) for p in parts)


def _pair(counts: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two lengths in stock that sum to ``total``, the longest possible one first."""
    longer = np.arange(total - 1, (total - 1) // 2, -1)
    fits = (counts[longer] > 0) & (counts[total - longer] > (longer * 2 == total))
    at = int(np.argmax(fits)) if len(fits) else 0
    return (int(longer[at]), total - int(longer[at])) if len(fits) and fits[at] else None


def _complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three lengths in stock that fill ``gap`` exactly."""
    if counts[gap]:
        return (gap,)
    if pair := _pair(counts, gap):
        return pair
    for longest in range(gap - 2, (gap - 1) // 3, -1):
        if counts[longest]:
            counts[longest] -= 1
            pair = _pair(counts, gap - longest)
            counts[longest] += 1
            if pair:
                return (longest, *pair)
    return None


def pack_lengths(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences of ``capacity`` from so many pieces of each length.

    Returns (lengths in one sequence, number of such sequences). From the longest length
    down, what a piece leaves free is filled exactly by one, two or three other lengths as
    long as they are in stock; the rest is packed by best fit, longest first. Work and result
    depend on the number of different lengths only, not on the number of pieces.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    filled: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            rest = _complement(counts, capacity - length) if length < capacity else ()
            counts[length] += 1
            if rest is None:
                break
            times = _take(counts, (length, *rest))
            for part in (length, *rest):
                counts[part] -= times
            filled.append(((length, *rest), times))
    gaps: list[int] = []  # of sequences still open, ascending, with their contents
    open_with: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(parts: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(parts)
        if gap not in open_with:
            insort(gaps, gap)
        open_with.setdefault(gap, []).append((parts, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, left)
                put((length,) * each, left // each)
                left %= each
                continue
            parts, times = open_with[gaps[at]].pop()
            if not open_with[gaps[at]]:
                del open_with[gaps.pop(at)]
            used = min(times, left)
            if times > used:
                put(parts, times - used)
            put((*parts, length), used)
            left -= used
    return filled + [group for groups in open_with.values() for group in groups]


def _slots(packed: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset): where ranked pieces go."""
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for parts, times in packed:
        offset = 0
        for length in parts:
            rank = used.get(length, 0)
            slots.append((length, rank, rank + times, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return slots


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    vocabulary_file: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Pack whole documents into few sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Returns one row per piece: the id, piece
    (from 0), start (ids of the document before it), length, ids_crc32 (of the little-endian
    32-bit ids), sequence_id, offset in the sequence and, if asked for, the ids. Null text
    counts as empty and still takes its end id; repeated rows are packed as often as they
    occur; an empty table gives no rows; other columns are ignored.

    The plan needs the count of each length only, ``capacity`` numbers at most. Pieces of a
    length are ranked in buckets, so a length that many pieces share is ranked by many tasks.
    """
    spark = docs.sparkSession
    vocabulary_file = vocabulary_file or default_vocabulary()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(
        token_pieces(docs, id_column, text_column, capacity, end_id, vocabulary_file, with_ids)
        .withColumn("bucket", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(buckets)))
    )
    held = stored(pieces.groupBy("length", "bucket").agg(F.count("*").alias("held")))
    lengths = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("held").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(pack_lengths(lengths, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        "length", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")
    )
    order = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, ["length", "bucket"])
        .withColumn("rank", F.col("base") + F.col("place"))
    )
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    # A few thousand slots at most, whatever the number of documents.
    return (
        ranked.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")),
                    (F.col("length") == F.col("slot_length")) & inside)
        .select(
            F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
            "offset", *["ids"] * with_ids,
        )
    )
