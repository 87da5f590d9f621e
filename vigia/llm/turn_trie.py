"""A trie of conversations that share their first turns, built as a z-fast trie.

A compacted node stands for a run of turns without branches. It is found by the hash of its turns
up to one depth, its handle: the depth between the node above and its own end that is divisible
by the largest power of two. A conversation halves its way to the place where it leaves the trie
with one look-up for each such power, however long the runs are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import accumulate, groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from vigia.llm.storage import stored

#: Hash of no turns: the root.
ROOT = bytes(16)
#: Sequences inserted at once for each turn by which some leave the trie.
BATCH = 16
NODES = "node binary, parent binary, above int, depth int, hashes array<binary>, totals array<long>, before long"
#: Ids joined into one piece of text before a list of ids is hashed.
IDS_IN_PIECE = 4096


def _chained(before: bytes, turn: bytes) -> bytes:
    return blake2b(before + turn, digest_size=16).digest()


@F.pandas_udf(ArrayType(BinaryType()))
def _prefix_hashes(turns: pd.Series) -> pd.Series:
    """Hash of the first 1, 2, ... turns, and of all with an end after them."""
    return pd.Series([list(accumulate([*t, b"end"], _chained, initial=ROOT))[1:] for t in turns])


@F.pandas_udf(ArrayType(LongType()))
def _running_totals(lengths: pd.Series) -> pd.Series:
    return pd.Series([list(accumulate([*values, 0])) for values in lengths])


def _conversations(turns: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """(id, hashes, totals): prefix hashes and code points so far, by depth from 1."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        F.col(order_column).alias("order"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("hash"),
        F.length(text).cast("long").alias("length"),
    )
    listed = turns.groupBy(F.col(id_column).alias("id")).agg(
        F.array_sort(F.collect_list(F.when(F.col(order_column).isNotNull(), turn))).alias("turns")
    )
    return listed.select(
        "id", _prefix_hashes("turns.hash").alias("hashes"), _running_totals("turns.length").alias("totals")
    )


def _fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` up to ``high`` that the largest power of two divides."""
    power = F.pow(F.lit(2), F.length(F.bin(low.bitwiseXOR(high))) - 1).cast("int")
    return high - high % power


def _with_handle(nodes: DataFrame) -> DataFrame:
    depth = _fattest(F.col("above"), F.col("depth"))
    return nodes.withColumn("handle", F.get("hashes", depth - F.col("above") - 1))


def _exits(rest: DataFrame, trie: DataFrame, look_ups: int) -> DataFrame:
    """Where each sequence leaves the trie: ``known`` turns deep, on the way to node ``edge``.

    ``edge`` is null where the sequence leaves at a node. Rows enter with ``known`` at a depth
    where the trie has a node of theirs.
    """
    handles = trie.select(
        "handle", F.col("node").alias("found"), F.col("above").alias("found_above"), F.col("depth").alias("found_depth")
    )
    rest = rest.withColumn("limit", F.size("hashes"))
    for _ in range(look_ups):
        searching = F.col("known") < F.col("limit")
        probe = F.when(searching, _fattest(F.col("known"), F.col("limit")))
        rest = rest.withColumn("probe", probe).withColumn(
            # A finished row asks for its own end, which is not in the trie.
            "asked", F.coalesce(F.get("hashes", F.col("probe") - 1), F.col("sequence"))
        )
        hit = F.col("found").isNotNull()
        passed = hit & F.coalesce(F.get("hashes", F.col("found_depth") - 1) == F.col("found"), F.lit(False))
        rest = rest.join(handles, F.col("asked") == F.col("handle"), "left").select(
            "sequence",
            "hashes",
            "totals",
            F.when(passed, F.col("found_depth")).when(hit, F.col("found_above")).otherwise(F.col("known")).alias("known"),
            F.when(passed | F.col("probe").isNull(), F.col("limit"))
            .when(hit, F.col("found_above"))
            .otherwise(F.col("probe") - 1)
            .alias("limit"),
        )
    edges = trie.select(F.get("hashes", F.lit(0)).alias("first"), F.col("node").alias("edge"), F.col("hashes").alias("way"))
    shared = F.size(F.filter("way", lambda h, i: F.coalesce(h == F.get("hashes", F.col("known") + i), F.lit(False))))
    return rest.join(edges, F.get("hashes", F.col("known")) == F.col("first"), "left").select(
        "sequence", "hashes", "totals", (F.col("known") + F.coalesce(shared, F.lit(0))).alias("known"), "edge"
    )


def _split(trie: DataFrame, cuts: DataFrame) -> DataFrame:
    """Nodes cut at the depths where new branches leave them. ``cuts``: (edge, depths)."""
    parts = F.transform(
        F.array_sort(F.array_union(F.coalesce("depths", F.array().cast("array<int>")), F.array("depth"))),
        lambda end: end,
    )
    bounds = trie.join(cuts, F.col("node") == F.col("edge"), "left").withColumn("ends", parts)
    piece = bounds.select("*", F.posexplode("ends").alias("place", "end")).withColumn(
        "start", F.when(F.col("place") == 0, F.col("above")).otherwise(F.get("ends", F.col("place") - 1))
    )
    skipped, length = F.col("start") - F.col("above"), F.col("end") - F.col("start")
    return piece.select(
        F.get("hashes", skipped + length - 1).alias("node"),
        F.when(F.col("place") == 0, F.col("parent")).otherwise(F.get("hashes", skipped - 1)).alias("parent"),
        F.col("start").alias("above"),
        F.col("end").alias("depth"),
        F.slice("hashes", skipped + 1, length).alias("hashes"),
        F.slice("totals", skipped + 1, length).alias("totals"),
        F.when(F.col("place") == 0, F.col("before")).otherwise(F.get("totals", skipped - 1)).alias("before"),
    )


def _branches(sequences: list[tuple[list, list]], known: int) -> Iterator[tuple]:
    """Nodes of different sequences that all go on from depth ``known`` by the same turn."""
    waiting = [(sorted(sequences), known)]
    while waiting:
        group, above = waiting.pop()
        (hashes, totals), (last, _) = group[0], group[-1]
        depth = above + 1
        while depth < len(hashes) and hashes[depth] == last[depth]:  # so all between them agree
            depth += 1
        parent, before = (hashes[above - 1], totals[above - 1]) if above else (ROOT, 0)
        yield hashes[depth - 1], parent, above, depth, hashes[above:depth], totals[above:depth], before
        if len(group) > 1:
            waiting += [(list(part), depth) for _, part in groupby(group, lambda row: row[0][depth])]


def _new_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_branches`` of all rows that leave the trie by the same turn; these follow each other."""
    rows = (row for batch in batches for row in zip(batch["next"], batch["known"], batch["hashes"], batch["totals"], strict=True))
    nodes = (
        node
        for (_, known), group in groupby(rows, lambda row: row[:2])
        for node in _branches([(hashes.tolist(), totals.tolist()) for *_, hashes, totals in group], known)
    )
    while found := list(islice(nodes, 10_000)):
        yield pd.DataFrame(found, columns=["node", "parent", "above", "depth", "hashes", "totals", "before"])


def build_trie(sequences: DataFrame) -> DataFrame:
    """Compacted nodes of a trie of different ``sequences`` (sequence, hashes, totals).

    Each batch inserts up to ``BATCH`` sequences for every turn by which some leave the trie; the
    others go on from there. Those inserted are the smallest by hash, in effect random ones,
    so the number of batches grows with the logarithm of the number of sequences at most.

    Returns ``node`` and ``parent`` (hashes of all turns down to their ends), ``above`` and
    ``depth`` (the ends' depths), and the run's ``hashes`` and running ``totals`` with the total
    ``before`` it. The root is not listed.
    """
    rest = stored(sequences.withColumn("known", F.lit(0)))
    longest = rest.agg(F.max(F.size("hashes"))).first()[0] or 0
    trie = rest.sparkSession.createDataFrame([], f"{NODES}, handle binary")
    smallest = Window.partitionBy("next").orderBy("sequence")
    while not rest.isEmpty():
        located = _exits(rest, trie, longest.bit_length()).withColumn("next", F.get("hashes", F.col("known")))
        exits = stored(located)
        chosen = stored(exits.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= BATCH))
        new = (
            chosen.select("next", "known", "hashes", "totals")
            .repartition("next")
            .sortWithinPartitions("next")
            .mapInPandas(_new_nodes, NODES)
        )
        cuts = chosen.where("edge is not null").groupBy("edge").agg(F.collect_set("known").alias("depths"))
        trie = stored(_with_handle(_split(trie, cuts).unionByName(new)))
        rest = stored(exits.join(chosen.select("sequence"), "sequence", "left_anti").drop("edge", "next"))
    return trie


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n``, ``low``, ``leaves``, ``reach`` and ``run`` over their subtrees.

    Each step adds what lies one, two, four, ... nodes below, so that deep tries take few steps.
    """
    state = stored(nodes.withColumn("up", F.col("parent")))
    totals = [F.sum(c).alias(f"{c}_") for c in ("n", "leaves", "reach", "run")]
    while not state.where("up is not null").isEmpty():
        below = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(*totals, F.min("low").alias("low_"))
        higher = state.select(F.col("node").alias("up"), F.col("up").alias("next_up"))
        state = stored(
            state.join(below, "node", "left")
            .join(higher, "up", "left")
            .select(
                *nodes.columns[:-5],
                *((F.col(c) + F.coalesce(f"{c}_", F.lit(0))).alias(c) for c in ("n", "leaves", "reach", "run")),
                F.least("low", "low_").alias("low"),
                F.col("next_up").alias("up"),
            )
        )
    return state.drop("up")


def _hashed_ids(members: DataFrame) -> DataFrame:
    """(sequence, ends): SHA-256 of the ids of equal conversations, ascending, comma-joined.

    Ids are joined in pieces first; a task then reads the pieces of a sequence one by one.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, sha256()
        for batch in batches:
            done = []
            for sequence, ids in zip(batch["sequence"], batch["ids"], strict=True):
                if sequence == current:
                    digest.update(b",")
                else:
                    done.append((current, digest.hexdigest()))
                    current, digest = sequence, sha256()
                digest.update(ids.encode())
            yield pd.DataFrame([row for row in done if row[0] is not None], columns=["sequence", "ends"])
        if current is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["sequence", "ends"])

    pieces = members.groupBy("sequence", F.floor(F.col("id") / IDS_IN_PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    return (
        pieces.repartition("sequence")
        .sortWithinPartitions("sequence", "piece")
        .mapInPandas(hashed, "sequence binary, ends string")
    )


def conversation_trie(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn") -> DataFrame:
    """Every distinct sequence of first turns, with the conversations that begin with it.

    ``turns`` has an integer id, an order, ``role`` and ``text``; a null role or text is empty.
    A row without an order adds its conversation but no turn. Turns of equal order are taken in
    a fixed order of their contents; repeated rows are repeated turns. Rows without an id and
    other columns are ignored. An empty table gives no node.

    Returns one row per node: ``conv_id`` (its smallest conversation), ``depth`` (0 for the root,
    which has no turn), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree), ``saved_tokens`` (code points that need no second reading when shared
    turns are read once, over its subtree) and ``ends_sha256`` (hash of the ids of those that end here).
    """
    members = stored(
        _conversations(turns.where(F.col(id_column).isNotNull()), id_column, order_column).withColumn(
            "sequence", F.element_at("hashes", -1)
        )
    )
    sequences = stored(
        members.groupBy("sequence").agg(
            F.first("hashes").alias("hashes"),
            F.first("totals").alias("totals"),
            F.count("*").alias("n"),
            F.min("id").alias("low"),
        )
    )
    trie = build_trie(sequences.select("sequence", "hashes", "totals"))

    end_only = F.col("depth") == F.col("above") + 1
    leaf = F.col("sequence").isNotNull()
    own = trie.drop("handle").join(sequences.select("sequence", "n", "low"), F.col("node") == F.col("sequence"), "left")
    root = trie.sparkSession.range(1).select(
        F.lit(ROOT).alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(-1).alias("above"),
        F.lit(0).alias("depth"),
        F.array(F.lit(0).cast("long")).alias("totals"),
        F.lit(0).cast("long").alias("before"),
        F.lit(False).alias("is_leaf"),
        F.lit(False).alias("end_only"),
        *(F.lit(0).cast("long").alias(c) for c in ("n", "leaves", "reach", "run")),
        F.lit(None).cast(sequences.schema["low"].dataType).alias("low"),
    )
    last = F.element_at("totals", -1)
    count = F.coalesce("n", F.lit(0))
    nodes = own.select(
        "node",
        "parent",
        "above",
        "depth",
        "totals",
        "before",
        leaf.alias("is_leaf"),
        (leaf & end_only).alias("end_only"),
        count.alias("n"),
        (leaf & ~end_only).cast("long").alias("leaves"),
        (count * last).alias("reach"),  # code points of whole conversations
        (last - F.col("before")).alias("run"),  # code points of the node's own turns
        "low",
    ).unionByName(root)
    summed = stored(_subtree_sums(nodes)).where("n > 0")

    children = summed.groupBy(F.col("parent").alias("node")).agg(F.count_if(~F.col("end_only")).alias("branches"))
    ends = (
        summed.where("is_leaf")
        .select(F.col("node").alias("sequence"), F.when(F.col("end_only"), F.col("parent")).otherwise(F.col("node")).alias("node"))
        .join(_hashed_ids(members.select("sequence", "id")), "sequence")
        .drop("sequence")
    )
    above = summed.select(F.col("node").alias("parent"), F.col("low").alias("parent_low"))
    whole = (
        summed.where("not end_only")
        .join(children, "node", "left")
        .join(ends, "node", "left")
        .join(above, "parent", "left")
        .withColumn("last", F.col("depth") - F.col("is_leaf").cast("int"))
        .select("*", F.posexplode(F.slice("totals", 1, F.col("last") - F.col("above"))).alias("place", "total"))
    )
    depth = F.col("above") + 1 + F.col("place")
    here = depth == F.col("last")
    before = F.when(F.col("place") == 0, F.col("before")).otherwise(F.get("totals", F.col("place") - 1))
    below = F.col("run") - (before - F.col("before"))  # code points of the turns from here on, each once
    return whole.select(
        F.col("low").alias("conv_id"),
        depth.cast("long").alias("depth"),
        F.when(F.col("place") == 0, F.col("parent_low")).otherwise(F.col("low")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(~here, 1).otherwise(F.coalesce("branches", F.lit(0))).cast("long").alias("n_children"),
        F.greatest("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.col("reach") - F.col("n") * before - below).alias("saved_tokens"),
        F.when(here, F.col("ends")).alias("ends"),
    ).withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256))).drop("ends")
