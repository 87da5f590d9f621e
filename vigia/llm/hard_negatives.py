"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Candidates are written to Parquet in blocks along a Hilbert curve, so that a block holds similar
vectors. Beside its vectors, a block keeps the lowest and highest value of every dimension. They
bound the scores that an anchor can reach in the block, and blocks whose bounds miss all of its
windows are not searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vigia.llm.storage import stored
from vigia.session import fresh_dir

#: Steps to one unit of a component.
SCALE = 256
BLOCK_ROWS = 1024
#: Anchors sent to all tasks at once; more are searched for in several passes.
PASS_ANCHORS = 8192
#: Rows found before a task drops those that others of the same window surpass.
HELD_ROWS = 1_000_000
#: Anchors compared with a block in one step.
STEP_ANCHORS = 512
BLOCKS = (
    "block long, ids array<long>, labels array<long>, vectors binary, "
    "low array<double>, high array<double>, low_label long, high_label long"
)


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on the Hilbert curve of every row of cell numbers below ``2**bits``, as sortable bytes.

    Follows J. Skilling, Programming the Hilbert curve (2004).
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            moved = np.where(flip, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(flip, lower, moved)
            axis ^= moved
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = [(x >> bit & 1).T for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)]


def _curve_place(vector: Column) -> Column:
    @F.pandas_udf(BinaryType())
    def place(vectors: pd.Series) -> pd.Series:
        lengths = vectors.map(len)
        keys = pd.Series([b""] * len(vectors), index=vectors.index, dtype=object)
        for length in lengths[lengths > 0].unique():
            rows = np.stack(vectors[lengths == length].to_list()).astype(np.float64)
            usual = np.sqrt(np.square(rows).mean(axis=1, keepdims=True)) + 1e-300
            keys[lengths == length] = hilbert_keys(np.clip(np.floor(rows / usual) + 2, 0, 3), 2)
        return keys

    return place(vector)


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of successive rows whose vectors have the same length."""
    held = pd.DataFrame()
    for batch in chain(batches, [None]):
        held = held if batch is None else pd.concat([held, batch])
        while len(held) >= BLOCK_ROWS or (batch is None and len(held)):
            lengths = held["vector"].iloc[:BLOCK_ROWS].map(len).to_numpy()
            size = int(np.argmax(lengths != lengths[0])) or len(lengths)
            rows, held = held.iloc[:size].sort_values("id"), held.iloc[size:]
            vectors = np.stack(rows["vector"].to_list()).astype(np.float64)
            yield pd.DataFrame(
                {
                    "block": [int(rows["id"].iloc[0])],
                    "ids": [rows["id"].to_numpy()],
                    "labels": [rows["label"].to_numpy()],
                    "vectors": [vectors.astype("<f8").tobytes()],
                    "low": [vectors.min(axis=0)],
                    "high": [vectors.max(axis=0)],
                    "low_label": [rows["label"].min()],
                    "high_label": [rows["label"].max()],
                }
            )


def write_blocks(vectors: DataFrame) -> DataFrame:
    """Write (id, label, vector) in blocks along the curve, one label after the other."""
    key = ["label", "key", "id"]
    packed = (
        vectors.withColumn("key", _curve_place(F.col("vector")))
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .select("id", "label", "vector")
        .mapInPandas(_packed, BLOCKS)
    )
    path = fresh_dir(vectors.sparkSession, "vector-blocks")
    packed.write.parquet(path)
    return vectors.sparkSession.read.schema(BLOCKS).parquet(path)


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each row with any vector between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _steps(anchors: pd.DataFrame) -> list[tuple[np.ndarray, pd.DataFrame]]:
    """Anchors with vectors of one length, a few hundred at a time."""
    lengths = anchors["vector"].map(len)
    return [
        (np.stack(part["vector"].to_list()).astype(np.float64), part)
        for _, rows in anchors.groupby(lengths, sort=True)
        for at in range(0, len(rows), STEP_ANCHORS)
        for part in [rows.iloc[at : at + STEP_ANCHORS]]
    ]


def _find_positives(anchors: pd.DataFrame, count: int) -> Callable:
    """Per anchor and block, the best ``count`` other vectors of the anchor's label."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = [(v, a["id"].to_numpy(), a["label"].to_numpy(), np.full(len(a), -np.inf)) for v, a in _steps(anchors)]
        for block in (row for batch in batches for row in batch.itertuples()):
            rows = np.frombuffer(block.vectors, "<f8").reshape(len(block.ids), -1)
            for vectors, ids, labels, enough in steps:
                if vectors.shape[1] != rows.shape[1]:
                    continue
                best_here = _bounds(vectors, block.low, block.high)[1]
                asked = (best_here >= enough) & (block.low_label <= labels) & (labels <= block.high_label)
                if not asked.any():
                    continue
                scores = vectors[asked] @ rows.T
                scores[(labels[asked, None] != block.labels) | (ids[asked, None] == block.ids)] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                scores = np.take_along_axis(scores, order, axis=1)
                if scores.shape[1] == count:
                    enough[asked] = np.maximum(enough[asked], scores[:, -1])
                row, place = np.nonzero(scores > -np.inf)
                yield pd.DataFrame(
                    {
                        "anchor_id": ids[asked][row],
                        "positive_id": block.ids[order[row, place]],
                        "positive_score": scores[row, place].astype(np.int64),
                    }
                )

    return find


def _hardest(found: list[pd.DataFrame], count: int) -> pd.DataFrame:
    """The first ``count`` rows of every window, of what a task has found so far."""
    rows = pd.concat(found).sort_values(["negative_score", "negative_id"], ascending=[False, True])
    return rows.groupby(["anchor_id", "positive_id"]).head(count)


def _find_negatives(anchors: pd.DataFrame, count: int, least: int, most: int) -> tuple[Callable, Callable]:
    """Two steps over blocks: which must be read, and the best rows of each window in those.

    ``anchors`` has arrays ``positives`` and ``scores``. A window reaches from ``least`` to
    ``most`` percent of a positive's score.
    """

    def windows() -> list[tuple]:
        found = []
        for vectors, part in _steps(anchors):
            width = part["scores"].map(len).max()
            scores = np.full((len(part), width), np.nan)  # no comparison with a missing one holds
            for row, values in enumerate(part["scores"]):
                scores[row, : len(values)] = values
            found.append((vectors, part["id"].to_numpy(), part["label"].to_numpy(), part["positives"].to_numpy(), scores))
        return found

    def touched(block: tuple, vectors: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        if vectors.shape[1] != len(block.low):
            return np.zeros(len(vectors), bool)
        lowest, highest = _bounds(vectors, block.low, block.high)
        inside = (100 * highest[:, None] >= least * scores) & (100 * lowest[:, None] <= most * scores)
        own = (block.low_label == labels) & (block.high_label == labels)
        return inside.any(axis=1) & ~own

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = windows()
        for batch in batches:
            needed = [
                any(touched(block, vectors, labels, scores).any() for vectors, _, labels, _, scores in asked)
                for block in batch.itertuples()
            ]
            yield batch.loc[needed, ["block"]]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, kept = windows(), []
        for block in (row for batch in batches for row in batch.itertuples()):
            rows = np.frombuffer(block.vectors, "<f8").reshape(len(block.ids), -1)
            if sum(map(len, kept)) > HELD_ROWS:
                kept = [_hardest(kept, count)]
            for vectors, ids, labels, positives, limits in steps:
                asked = np.flatnonzero(touched(block, vectors, labels, limits))
                if not len(asked):
                    continue
                scores = vectors[asked] @ rows.T
                scores[labels[asked, None] == block.labels] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")
                scores = 100 * np.take_along_axis(scores, order, axis=1)
                for column, limit in enumerate(limits[asked].T):
                    first = (scores > most * limit[:, None]).sum(axis=1)
                    places = first[:, None] + np.arange(count)
                    inside = np.minimum(places, len(rows) - 1)
                    held = np.take_along_axis(scores, inside, axis=1)
                    row, place = np.nonzero((places < len(rows)) & (held >= least * limit[:, None]) & (held > -np.inf))
                    kept.append(pd.DataFrame(
                        {
                            "anchor_id": ids[asked[row]],
                            "positive_id": np.array([positives[asked[r]][column] for r in row], np.int64),
                            "positive_score": limit[row].astype(np.int64),
                            "negative_id": block.ids[order[row, inside[row, place]]],
                            "negative_score": (held[row, place] / 100).round().astype(np.int64),
                        }
                    ))
        if kept:
            yield _hardest(kept, count)

    return choose, find


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its nearest vectors of equal label, the hardest negatives.

    Components are rounded down to steps of 1 / ``SCALE``, and a score is the inner product of the
    steps, exact below 2**53. Of the vectors of other labels, those that score from
    ``least_percent`` to ``most_percent`` of the positive's score count; the highest come
    first, and of equal scores the smaller id. All rows are candidates of all anchors.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows take no part if their id, label or vector is null or a component is
    null or not finite. Vectors of different lengths are not compared. An anchor has no other row
    of its own id as a positive. Other columns are ignored; an empty table gives no rows.
    """
    parts = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(parts, lambda x: F.floor(x * SCALE).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    blocks = write_blocks(rows.select("id", "label", "vector"))
    anchors = stored(rows.where("is_anchor").select("id", "label", "vector").dropDuplicates(["id"]))
    passes = -(-anchors.count() // PASS_ANCHORS)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    result = None
    for number in range(max(passes, 1)):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(passes, 1))) == number).toPandas()
        found = (
            blocks.mapInPandas(_find_positives(part, positives), "anchor_id long, positive_id long, positive_score long")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= positives)
            .toPandas()
            .sort_values(["anchor_id", "rank"])
            .groupby("anchor_id")
            .agg(positives=("positive_id", list), scores=("positive_score", list))
        )
        choose, find = _find_negatives(part.merge(found, left_on="id", right_index=True), negatives, least_percent, most_percent)
        needed = blocks.select("block", "low", "high", "low_label", "high_label").mapInPandas(choose, "block long")
        mined = (
            blocks.join(needed, "block", "left_semi")
            .mapInPandas(
                find,
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
            )
            .withColumn("rank", F.row_number().over(hardest))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        )
        result = mined if result is None else result.unionByName(mined)
    return result
