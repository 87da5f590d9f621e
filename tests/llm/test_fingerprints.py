"""Multiset fingerprints: order, updates and likeness."""

from __future__ import annotations

import hashlib
import random
import re

from vigia.llm.fingerprints import (
    document_fingerprint,
    fingerprint_likeness,
    likeness,
    multiset_hash,
    updated_fingerprint,
)


def _parts(seed, count):
    rng = random.Random(seed)
    return [f"paragraph {rng.random()} ends here." for _ in range(count)]


def test_order_does_not_matter_but_repeats_do():
    parts = _parts(1, 700)
    other = random.Random(2).sample(parts, len(parts))
    assert (multiset_hash("\n".join(parts)) == multiset_hash("\n\n".join(other))).all()
    assert (multiset_hash("\n".join(parts)) != multiset_hash("\n".join([*parts, parts[0]]))).any()


def _plain(text):
    """The same fingerprint, number by number."""
    total = [0] * 198
    for part in re.split(r"\n|(?<=[.!?]) ", text):
        if part.strip():
            digest = hashlib.blake2b(part.strip().encode(), digest_size=24).digest()
            bits = [byte >> bit & 1 for byte in digest for bit in range(7, -1, -1)]
            numbers = [int.from_bytes(digest[i : i + 4], "little") for i in range(0, 24, 4)]
            total = [(a + b) % 2**32 for a, b in zip(total, [2 * b - 1 for b in bits] + numbers, strict=True)]
    return total


def test_matches_a_plain_sum():
    for text in ("", "one", "one. two! three\nfour\n\n four", "a\n" * 700):
        assert multiset_hash(text).tolist() == _plain(text)


def test_many_repeats_stay_apart():
    texts = ["", "alpha\n" * 32768, "beta\n" * 32768, "alpha\n" * 65536, "beta\n" * 65536]
    prints = [multiset_hash(text).tobytes() for text in texts]
    assert len(set(prints)) == len(texts)
    assert likeness(prints[1], prints[2]) < 0.3 < likeness(prints[1], prints[3])


def test_likeness_follows_the_shared_part():
    parts = _parts(3, 400)
    one = multiset_hash("\n".join(parts[:300])).tobytes()
    for shared in (0, 150, 300):
        other = "\n".join(parts[300 - shared : 600 - shared])
        text = other + "\n" + "\n".join(_parts(shared, 300 - len(other.splitlines())))
        assert abs(likeness(one, multiset_hash(text).tobytes()) - shared / 300) < 0.2 or shared == 0
    assert likeness(one, multiset_hash("\n".join(_parts(9, 300))).tobytes()) < 0.25
    empty = multiset_hash(None).tobytes()
    assert likeness(empty, empty) == 1 and likeness(one, empty) == 0


def test_columns(spark):
    rows = [("a b.\nc d.", "new.", "c d."), (None, "x", ""), ("", None, None), ("long. " * 100_000, "", "long.")]
    table = spark.createDataFrame(rows, "text string, added string, removed string")
    result = table.select(
        document_fingerprint("text").alias("own"), "added", "removed"
    ).select("own", updated_fingerprint("own", "added", "removed").alias("new"))
    want = ["a b.\nnew.", "x", "", "long. " * 99_999]
    got = result.select("new", fingerprint_likeness("own", "new").alias("alike")).collect()
    assert [bytes(r["new"]) for r in got] == [multiset_hash(t).tobytes() for t in want]
    assert all(0 <= r["alike"] <= 1 for r in got)
