"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.components import connected_components
from vigia.llm.storage import stored

HASH_SEED = 42
BITS = 64
#: Buckets of up to this many fingerprints are compared together, row by row offset.
SMALL_BUCKET = 24
#: Fingerprints of a bucket that one comparison holds, twice at most.
LARGE_BUCKET = 50_000
#: Signatures whose counts are followed to find large buckets.
FOLLOWED = 100_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is 1 if it is set
    in over half of the hashes of all shingles, repeats included. A text shorter than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(ends)
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255):  # so many fit into a byte's sum
        block = hashes[at : at + 255].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column, as a signed long holding the 64 bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = [simhash(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return signed(text)


def segment_bounds(max_distance: int) -> list[tuple[int, int]]:
    """Cut 64 bits into the fewest segments of which one must differ by at most one bit."""
    count = max(2, max_distance // 2 + 1)
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def _signatures(fp: Column, max_distance: int) -> Column:
    """One signature per bit: its segment without that bit, marked with the bit's position."""
    variants = []
    for low, high in segment_bounds(max_distance):
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(low, high):
            kept = value.bitwiseAND(F.lit(((1 << (high - low)) - 1) & ~(1 << (bit - low))))
            variants.append(kept * BITS + bit)
    return F.array(*variants)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; of a signed number NumPy would count the bits of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _bucket_links(fps: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Links that span each group of near fingerprints in one bucket: fewer than its rows."""
    left, links = fps, []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = _distance(left, front[0]) <= max_distance
            found, left = left[near], left[~near]
            links.append(np.stack([np.broadcast_to(front[0], found.shape), found]))
            front = np.concatenate([front[1:], found])
    return links


def _links(keys: np.ndarray, fps: np.ndarray, max_distance: int) -> np.ndarray:
    """Links within the buckets of equal ``keys``, which are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    links = []
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        links += _bucket_links(fps[start : start + size], max_distance)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, min(SMALL_BUCKET, len(keys))):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(same):
            break
        near = _distance(fps[same], fps[same + step]) <= max_distance
        links.append(np.stack([fps[same[near]], fps[same[near] + step]]))
    found = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
    return np.unique(np.sort(found, axis=0), axis=1)


def _split_buckets(index: DataFrame, large: int) -> DataFrame:
    """``index`` with its large buckets cut into parts, of which every two meet in a bucket.

    A sketch of frequent signatures finds the large buckets: surely all with over a thousandth of
    the fingerprints. Others are small enough for a task at any size. At most ``FOLLOWED``
    signatures are broadcast."""
    # Sketches are merged in two steps, as one task would have to read those of all tasks. Both
    # steps group, since without a group a task without rows would add a sketch that can't be merged.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (
        index.select("signature", (F.spark_partition_id() % math.isqrt(tasks)).alias("merger"))
        .groupBy("merger").agg(F.expr(f"approx_top_k_accumulate(signature, {FOLLOWED})").alias("sketch"))
        .groupBy(F.lit(True)).agg(F.expr(f"approx_top_k_combine(sketch, {FOLLOWED})").alias("sketch"))
    )
    frequent = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {FOLLOWED})")).alias("top"))
    counts = frequent.where(F.col("top.count") > large).select(
        F.col("top.item").alias("signature"), F.ceil(F.col("top.count") / large).alias("parts")
    )
    part = F.pmod(F.xxhash64("fp"), "parts")
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("signature", F.least(part, other), F.greatest(part, other)),
    )
    buckets = F.when(F.col("parts").isNull(), F.array("signature")).otherwise(meetings)
    return index.join(F.broadcast(counts), "signature", "left").select(F.explode(buckets).alias("signature"), "fp")


def near_fingerprints(fps: DataFrame, max_distance: int = 4, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``fps`` has one long column ``fp`` of different values. Two values that differ by at most
    ``max_distance`` bits agree in one segment but for one bit at most, so they meet in a
    bucket of equal signatures, where the distance of every pair is computed. A bucket yields
    links that span its near groups, not all pairs. Buckets above ``large_bucket`` values are
    compared in parts.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["signature"].to_numpy()])
            held = np.concatenate([held, batch["fp"].to_numpy()])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:  # the last bucket may go on in the next batch
                yield pd.DataFrame(_links(keys[:done], held[:done], max_distance).T, columns=["a", "b"])
                keys, held = keys[done:], held[done:]
        if len(keys):
            yield pd.DataFrame(_links(keys, held, max_distance).T, columns=["a", "b"])

    # Dealt out anew, as each row becomes dozens and few rows may lie in one task. By a hash, since
    # Spark drops a repartition by the column that the rows are already partitioned by.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = fps.repartition(tasks, F.xxhash64("fp"))
    index = dealt.select(F.explode(_signatures(F.col("fp"), max_distance)).alias("signature"), "fp")
    return (
        _split_buckets(index, large_bucket).repartition("signature")
        .sortWithinPartitions("signature")
        .mapInPandas(compare, "a long, b long")
    )


def _grouped(docs: DataFrame, id_column: str, text_column: str, words: int, bits: int) -> DataFrame:
    """(id, digest of the text, fp, component) per row; components are named by a fingerprint."""
    text = F.col(text_column)
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text).alias("digest"),
            fingerprint(text, words).alias("fp"),
        )
    )
    distinct = rows.select("fp").distinct()
    linked = connected_components(near_fingerprints(distinct, bits))
    return rows.join(linked, rows["fp"] == linked["node"], "left").select(
        "id", "digest", "fp", F.coalesce("component", "fp").alias("component")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by steps of ``max_distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id of the group. Equal fingerprints are compared once, so
    a large group of copies costs no more than one text. Null and empty texts share
    fingerprint 0; repeated rows stay repeated; ``component_id`` is null only where every id
    of a group is. Other columns are ignored.
    """
    rows = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    # Stored, so that the join deals out both sides itself and can split a large group.
    lowest = stored(rows.groupBy("component").agg(F.min("id").alias("component_id")))
    return rows.join(lowest, "component").select(
        F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    All columns stay, whatever their names. A null id comes last in its group. Of rows that
    repeat both id and text one stays.
    """
    rows = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    chosen = rows.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first")
    ).select(F.col("first.id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    whole = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(text_column)).alias("digest"),
    )
    same = whole["id"].eqNullSafe(chosen["kept_id"]) & (whole["digest"] == chosen["kept_digest"])
    repeats = Window.partitionBy("id", "digest").orderBy("digest")
    return (
        whole.join(chosen, same, "left_semi")
        .withColumn("copy", F.row_number().over(repeats))
        .where("copy = 1")
        .select("row.*")
    )
