"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from vigia.llm.components import connected_components
from vigia.llm.simhash import _split_buckets, keep_one_per_group, near_duplicate_groups, near_fingerprints

SCHEMA = "doc_id long, text string, fp string, digest string, row string"


def _fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _expected(rows):
    prints = [_fingerprint(r[1]) for r in rows]
    distinct = np.array(sorted(set(prints)), np.uint64)
    near = np.bitwise_count(distinct[:, None] ^ distinct) <= 4
    roots, before = np.arange(len(distinct)), None
    while before is None or (roots != before).any():
        before, roots = roots, np.where(near, roots, len(distinct)).min(axis=1)
    root = dict(zip(distinct.tolist(), roots.tolist(), strict=True))
    lowest = {}
    for row, value in zip(rows, prints, strict=True):
        if row[0] is not None:
            lowest[root[value]] = min(row[0], lowest.get(root[value], row[0]))
    return sorted(
        ((r[0], p, lowest.get(root[p])) for r, p in zip(rows, prints, strict=True)), key=str
    )


def _rows():
    rng = np.random.default_rng(3)
    base = [f"w{x}" for x in rng.integers(0, 5000, 400)]
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "a\x0bb c d e", "Ünï cödé É words here"]
    for _ in range(60):
        copy = list(base)
        copy[int(rng.integers(0, 400))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 30 + ["long " * 100_000]
    texts += [" ".join(f"x{x}" for x in rng.integers(0, 99, 30)) for _ in range(50)]
    return [(1000 - i, text, "a", "b", "c") for i, text in enumerate(texts)] + [
        (None, "one", "a", "b", "c"),
        (None, "nowhere else", "a", "b", "c"),
    ]


def test_groups_match_all_pairs(spark):
    rows = _rows()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    found = [(r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in got]
    assert sorted(found, key=str) == _expected(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_all_pairs(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    got = near_duplicate_groups(docs).collect()
    found = [(r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in got]
    assert sorted(found, key=str) == _expected([tuple(r) for r in docs.collect()])


def test_one_document_of_each_group_stays(spark):
    rows = _rows() + [(1000, None, "a", "b", "c")]
    kept = keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {group for _, _, group in _expected(rows)}
    assert sorted((r["doc_id"] for r in kept), key=str) == sorted(groups, key=str)
    assert kept[0]["row"] == "c"


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5, 8])
def test_no_near_pair_is_lost(spark, distance):
    rng = np.random.default_rng(distance)
    values = set(rng.integers(-(2**63), 2**63 - 1, 40).tolist())
    for value in list(values):
        for _ in range(4):
            bits = rng.choice(64, size=int(rng.integers(1, 10)), replace=False)
            flipped = np.uint64(value % 2**64) ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))
            values.add(int(np.int64(flipped.view(np.int64))))
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), distance)
    pairs = {tuple(r) for r in links.collect()}
    count = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert all(count(a, b) <= distance for a, b in pairs)
    root = {r["node"]: r["component"] for r in connected_components(links).collect()}
    for a in values:
        for b in values:
            if a != b and count(a, b) <= distance:
                assert root[a] == root[b]


def test_large_buckets_are_compared_in_parts(spark):
    rng = np.random.default_rng(8)
    # Two dense clusters; the values of each share all buckets of their upper bits.
    values = {int(x) for x in rng.integers(0, 2**12, 1500)} | {int(x) + (0xFFF << 12) for x in rng.integers(0, 2**12, 1500)}
    fps = spark.createDataFrame([(v,) for v in sorted(values)], "fp long")
    whole, parts = (
        {r["node"]: r["component"] for r in connected_components(near_fingerprints(fps, 1, size)).collect()}
        for size in (50_000, 100)
    )
    assert whole == parts and len(set(parts.values())) > 1
    near = near_fingerprints(fps, 1, 100).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 1 for r in near)
    index = spark.createDataFrame([(7, v) for v in range(1000)] + [(8, 1)], "signature long, fp long")
    sizes = [r["count"] for r in _split_buckets(index, 100).groupBy("signature").count().collect()]
    assert max(sizes) < 300 and min(sizes) == 1


def test_most_tasks_may_be_empty(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)  # as on a cluster, where empty partitions stay
    try:
        for values in ([], [1], [1, 3, 1 << 40]):
            links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 1).collect()
            assert {tuple(r) for r in links} == ({(1, 3)} if len(values) > 1 else set())
    finally:
        spark.conf.unset(setting)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(500)]
    star = [(1000, 1001 + i) for i in range(500)]
    other = [(5, 5), (None, 7), (9000, -3), (-3, 9000), (9000, -3)]
    links = spark.createDataFrame(chain + star + other, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(501)} | {1000 + i: 1000 for i in range(501)} | {9000: -3, -3: -3}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
