"""Links between near-identical vectors, found by refining a neighbour graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.components import connected_components
from vigia.llm.storage import stored

EDGES = "node long, near long, cosine float, grp long, near_grp long"
#: Vectors compared with each other along one random order.
ORDER_BLOCK = 256
#: Random planes that place a vector in an order.
PLANES = 20
#: Longest list of neighbours; exact comparisons within groups see to what lies beyond it.
MOST_NEIGHBOURS = 40
#: Vectors of a group in one block; two blocks at most are compared in one step.
GROUP_BLOCK = 1000
#: What single precision may lose; exact cosines decide in the end.
SLACK = 1e-4


def _usable(vector: Column) -> Column:
    """Whether an array of doubles has a direction: no null or infinite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _normed(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large parts overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(nodes: np.ndarray, groups: np.ndarray, units: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest other rows of every row in its group, and as many outside it.

    Gives positions and cosines as three columns.
    """
    cosines = units @ units.T
    same = groups[:, None] == groups
    np.fill_diagonal(cosines, -2)
    found = []
    for hidden in (same, ~same) if len(np.unique(groups)) < len(nodes) else (same,):
        visible = np.where(hidden, -2, cosines)
        some = min(count, len(nodes) - 1)
        best = np.argpartition(-visible, some - 1, axis=1)[:, :some] if some else same[:, :0]
        near = np.take_along_axis(visible, best.astype(np.int64), axis=1)
        rows, places = np.nonzero(near > -2)
        found.append(np.stack([rows, best[rows, places], near[rows, places]], axis=1))
    return np.concatenate(found)


def _edges(nodes: np.ndarray, groups: np.ndarray, found: np.ndarray) -> pd.DataFrame:
    """Rows of ``EDGES`` for the positions and cosines that ``_nearest`` gives."""
    own, near = found[:, 0].astype(np.int64), found[:, 1].astype(np.int64)
    return pd.DataFrame(
        {
            "node": nodes[own],
            "near": nodes[near],
            "cosine": found[:, 2],
            "grp": groups[own],
            "near_grp": groups[near],
        }
    )


def _units(values: list[bytes] | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), "<f4").reshape(len(values), -1)


def _places(units: np.ndarray, seed: int, orders: int) -> np.ndarray:
    """Places in random orders in which close vectors tend to be close, one column per order.

    An order sorts by the sides of ``PLANES`` random planes on which a vector lies, so its blocks
    have the same size however the vectors are distributed.
    """
    planes = np.random.default_rng([seed, units.shape[1]]).normal(size=(units.shape[1], orders * PLANES))
    sides = (units @ planes > 0).reshape(len(units), orders, PLANES)
    return sides @ (1 << np.arange(PLANES)[::-1])


def _along_random_orders(nodes: DataFrame, orders: list[int], count: int) -> DataFrame:
    """Neighbours within blocks of some of the random orders in ``places``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(["order", "kind"], sort=False):
                for at in range(0, len(rows), ORDER_BLOCK):
                    block = rows.iloc[at : at + ORDER_BLOCK]
                    ids, groups = block["node"].to_numpy(), block["grp"].to_numpy()
                    yield _edges(ids, groups, _nearest(ids, groups, _units(block["unit"]), count))

    key = ["order", "kind", "place", "node"]
    return (
        nodes.withColumn("order", F.explode(F.lit(orders)))
        .select("node", "grp", "kind", "unit", "order", F.get("places", F.col("order")).alias("place"))
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .mapInPandas(compare, EDGES)
    )


def _best(edges: DataFrame, count: int) -> DataFrame:
    """The nearest neighbours that ``edges`` hold for each node, inside and outside its group.

    Of its own group a node lists the ``count`` nearest vectors, of the ``count`` nearest other
    groups one vector each. So a large group close by never hides another one.
    """
    own = F.col("grp") == F.col("near_grp")
    order = Window.partitionBy("node", "own").orderBy(F.desc("cosine"), "near")
    return (
        edges.groupBy("node", "grp", own.alias("own"), F.when(own, F.col("near")).otherwise(F.col("near_grp")))
        .agg(F.max(F.struct("cosine", "near", "near_grp")).alias("found"))
        .select("node", "found.near", "found.cosine", "grp", "found.near_grp", "own")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= count)
        .drop("place", "own")
    )


def _through_neighbours(graph: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Neighbours of neighbours: compare all vectors that are next to the same node.

    Next to a node are those it lists and the nearest of those that list it.
    """
    back = graph.select(
        F.col("near").alias("node"),
        F.col("node").alias("near"),
        "cosine",
        F.col("near_grp").alias("grp"),
        F.col("grp").alias("near_grp"),
    )
    around = (
        _best(graph.unionByName(back), 2 * count)
        .select("node", F.col("near").alias("member"), "near_grp")
        .join(nodes.select(F.col("node").alias("member"), "unit"), "member")
        .groupBy("node")
        .agg(
            F.collect_list("member").alias("members"),
            F.collect_list("near_grp").alias("groups"),
            F.collect_list("unit").alias("units"),
        )
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, start = [], 0
            for members, groups, units in batch.itertuples(index=False):
                near = _nearest(members, groups, _units(list(units)), count // 2)
                found.append(near + [start, start, 0])
                start += len(members)
            if found:
                members, groups = np.concatenate(batch["members"]), np.concatenate(batch["groups"])
                yield _edges(members, groups, np.concatenate(found))

    return around.select("members", "groups", "units").mapInPandas(compare, EDGES)


def _merged(table: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    """``table`` with the groups in ``column`` replaced by those they were merged into."""
    into = merges.select(F.col("node").alias(column), "component")
    return (
        table.join(into, column, "left")
        .withColumn(column, F.coalesce("component", column))
        .drop("component")
    )


def _audited(grouped: DataFrame, count: int, seed: int) -> tuple[list, float]:
    """Vectors to audit, and the share of groups that the last round changed.

    One random vector each is drawn from ``count`` groups and from ``count`` vectors without a
    link, so a large group counts no more than a pair. ``stands_for`` is the number of groups
    or vectors that a drawn one represents.
    """
    draw = F.xxhash64(F.lit(seed), "node")
    groups = stored(
        grouped.groupBy("grp").agg(
            F.min_by("node", draw).alias("node"),
            (F.count("*") > 1).alias("linked"),
            (F.min("earlier") != F.max("earlier")).alias("changed"),
        )
    )
    linked, changed, alone = groups.agg(
        F.count_if("linked"), F.count_if("changed"), F.count_if(~F.col("linked"))
    ).first()
    drawn = [
        groups.where(F.col("linked") == kind)
        .orderBy(draw)
        .limit(count)
        .select("node", F.lit(size / max(1, min(size, count))).alias("stands_for"))
        for kind, size in ((True, linked), (False, alone))
    ]
    units = grouped.select("node", "grp", "kind", "unit")
    sample = units.join(F.broadcast(drawn[0].unionByName(drawn[1])), "node").collect()
    return sample, changed / linked if linked else 0.0


def _recall(nodes: DataFrame, sample: list, min_cosine: float) -> float:
    """Share of the true links of a vector that lead to its own group, as a mean over vectors.

    The vectors of ``sample`` are compared with all others, in batches. Those without a true
    link do not count, the others as often as they stand for a group or vector.
    """
    queries: dict[str, tuple] = {}
    for kind in {r["kind"] for r in sample}:
        own = [r for r in sample if r["kind"] == kind]
        queries[kind] = (
            np.array([r["node"] for r in own]),
            np.array([r["grp"] for r in own]),
            _units([bytes(r["unit"]) for r in own]),
        )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {kind: np.zeros((2, len(ids)), np.int64) for kind, (ids, _, _) in queries.items()}
        for batch in batches:
            for kind, rows in batch.groupby("kind"):
                for at in range(0, len(rows) if kind in queries else 0, GROUP_BLOCK):
                    block = rows.iloc[at : at + GROUP_BLOCK]
                    ids, groups, units = queries[kind]
                    linked = units @ _units(block["unit"]).T >= min_cosine + SLACK
                    linked &= ids[:, None] != block["node"].to_numpy()
                    same = linked & (groups[:, None] == block["grp"].to_numpy())
                    totals[kind] += np.stack([linked.sum(axis=1), same.sum(axis=1)])
        for kind, (links, found) in totals.items():
            some = links > 0
            yield pd.DataFrame({"node": queries[kind][0][some], "links": links[some], "found": found[some]})

    seen = (
        nodes.select("node", "grp", "kind", "unit")
        .mapInPandas(count, "node long, links long, found long")
        .groupBy("node")
        .agg((F.sum("found") / F.sum("links")).alias("share"))
        .collect()
    )
    weights = {r["node"]: r["stands_for"] for r in sample}
    total = sum(weights[r["node"]] for r in seen)
    return sum(weights[r["node"]] * r["share"] for r in seen) / total if total else 1.0


def _links_in_groups(members: DataFrame, min_cosine: float) -> DataFrame:
    """Exact links within each group: (node, links, root) per block comparison.

    Groups of one vector are left out. A group is cut into blocks, and each pair of blocks is compared by itself, so a large group
    is spread over many tasks. ``root`` is the smallest node reachable within the comparison.
    """
    sizes = (
        members.groupBy("grp")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
        .select("grp", F.ceil(F.col("size") / GROUP_BLOCK).cast("int").alias("blocks"))
    )
    blocks = members.join(sizes, "grp").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = blocks.withColumn("other", other).select(
        "grp",
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
        "own",
        "node",
        "copies",
        "vector",
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        units, own = _normed(rows["vector"]), rows["own"].to_numpy()
        linked = units @ units.T >= min_cosine
        np.fill_diagonal(linked, False)
        # Links within a block count where the block meets itself.
        counted = linked if own.min() == own.max() and _alone(rows) else linked & (own[:, None] != own)
        roots, before = np.arange(len(rows)), None
        while before is None or (roots != before).any():
            before = roots
            roots = np.minimum(roots, np.where(linked, roots, len(rows)).min(axis=1))
        nodes = rows["node"].to_numpy()
        return pd.DataFrame(
            {"node": nodes, "links": counted @ rows["copies"].to_numpy(), "root": nodes[roots]}
        )

    return cells.groupBy("grp", "first", "second").applyInPandas(
        compare, "node long, links long, root long"
    )


def _alone(rows: pd.DataFrame) -> bool:
    return bool((rows["first"] == rows["second"]).all())


def link_near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    min_cosine: float = 0.98,
    neighbours: int = 10,
    min_recall: float = 0.995,
    audited: int = 512,
    max_rounds: int = 8,
    seed: int = 0,
    on_audit: Callable[[float], None] | None = None,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its
    own). Vectors that are null, zero or hold a null or non-finite part, and those without a
    label, link with nothing. Equal vectors are compared once. Other columns are ignored.

    A graph of near vectors starts from random orders and is refined through neighbours of
    neighbours. Links join vectors to groups. From then on each vector lists its nearest
    ``neighbours`` within its group and, apart from them, the nearest other groups, so further
    rounds find the links between groups however large these are. If a list of other groups is
    full of links once groups have formed, it may hide more, so lists get twice the length in the
    next round, up to ``MOST_NEIGHBOURS``. After each round one vector
    each of ``audited`` groups, and as many vectors without a link, are compared with all
    others; ``on_audit`` gets the share of their links that the groups hold. Few links in a
    large table can escape such a sample, so rounds go on until that share reaches
    ``min_recall`` and a round has also left that share of the groups as they were. Vectors
    within a group are then compared exactly, in blocks. If ``max_rounds`` do not suffice,
    all vectors of a label are compared in this way, which takes time with their square.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.concat_ws(":", F.size(vector), F.col(label_column).cast("string")).alias("kind"),
        vector.alias("vector"),
        (_usable(vector) & F.col(label_column).isNotNull()).alias("usable"),
    )

    def add_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("kind"):
                units = _normed(part["vector"]).astype("<f4")
                places = _places(units, seed, 2 * max_rounds)
                yield part.assign(unit=[unit.tobytes() for unit in units], places=list(places))

    nodes = stored(
        rows.where("usable")
        .groupBy("kind", "vector")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .mapInPandas(
            add_units,
            "kind string, vector array<double>, lowest long, copies long, node long, unit binary, places array<long>",
        )
    )
    grouped = nodes.select("node", "kind", "unit", "places", F.col("node").alias("grp"))
    graph = None
    for turn in range(max_rounds):
        found = _along_random_orders(grouped, [2 * turn, 2 * turn + 1], neighbours)
        graph = stored(_best(found if graph is None else found.unionByName(graph), neighbours))
        graph = stored(
            _best(graph.unionByName(_through_neighbours(graph, grouped, neighbours)), neighbours)
        )
        close = graph.where((F.col("cosine") >= min_cosine - SLACK) & (F.col("grp") != F.col("near_grp")))
        merges = connected_components(close.select(F.col("grp").alias("a"), F.col("near_grp").alias("b")))
        grouped = stored(_merged(grouped.withColumn("earlier", F.col("grp")), merges, "grp"))
        graph = _merged(_merged(graph, merges, "grp"), merges, "near_grp").select(graph.columns)
        sample, changed = _audited(grouped, audited, seed + turn)
        recall = _recall(grouped, sample, min_cosine)
        if on_audit:
            on_audit(recall)
        if recall >= min_recall and changed <= 1 - min_recall:
            break
        full = close.groupBy("node").agg(F.count("*").alias("links")).where(F.col("links") >= neighbours)
        if turn and not full.isEmpty():
            neighbours = min(2 * neighbours, MOST_NEIGHBOURS)
    else:  # compare all vectors of a label
        whole = nodes.groupBy("kind").agg(F.min("node").alias("grp"))
        grouped = nodes.select("node", "kind").join(whole, "kind")
    members = nodes.join(grouped.select("node", "grp"), "node")
    compared = stored(_links_in_groups(members, min_cosine))
    joined = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.select("node", "kind", "vector", "lowest", "copies")
        .join(joined, "node", "left")
        .join(counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = linked.groupBy("component").agg(F.min("lowest").alias("component_id"))
    resolved = linked.join(lowest, "component").select(
        "kind",
        "vector",
        "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    usable = rows.where("usable").join(resolved, ["kind", "vector"])
    alone = rows.where("not usable").select("id", F.col("id").alias("component_id"), F.lit(0).alias("n_links"))
    return (
        usable.select("id", "component_id", "n_links")
        .unionByName(alone)
        .select(
            F.col("id").alias(id_column),
            F.col("n_links").cast("long").alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
