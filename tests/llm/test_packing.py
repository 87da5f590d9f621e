"""Packed sequences: exact ids, whole documents, gapless sequences, few of them."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vigia.llm.packing import pack_documents, pack_lengths
from vigia.llm.tokens import default_vocabulary, token_ids

SCHEMA = "doc_id long, text string, length string, rank string, bucket string"


def _check(df, rows, capacity=1024):
    encoder = Tokenizer.from_file(default_vocabulary())
    want = Counter()
    for doc, text, *_ in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        first = len(ids) % capacity or capacity
        for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
            want[doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
            start = end
    packed = df.collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        reached = 0
        for offset, length in sorted(parts):
            assert offset == reached
            reached += length
        assert reached <= capacity
    return len(sequences), sum(r["length"] for r in packed)


def test_odd_texts(spark):
    texts = [None, "", "a<|endoftext|>b", " x\n\n  y \u0085 漢字 'll ²½ ", "word " * 3000, "z" * 5000] + ["same text"] * 50
    rows = [(i if i else None, t, "", "", "") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    _check(pack_documents(table), rows)
    small = pack_documents(table, capacity=16, with_ids=True)
    _check(small, rows, 16)
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in small.collect())
    assert pack_documents(table.limit(0)).count() == 0


def test_ids_of_very_long_runs():
    file = default_vocabulary()
    encoder = Tokenizer.from_file(file)
    for text in [" " * 1_100_000 + "x", "\n" * 1_100_000, "a" * 200_000]:
        assert token_ids(text, file).tolist() == encoder.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    sequences, tokens = _check(pack_documents(docs), [tuple(r) for r in docs.collect()])
    assert sequences <= 1.02 * tokens / 1024 + 1


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50)))
def test_plan_places_every_piece_once(lengths):
    packed = pack_lengths(lengths, 40)
    placed = Counter()
    for parts, times in packed:
        assert sum(parts) <= 40 and times > 0
        for part in parts:
            placed[part] += times
    assert placed == Counter(lengths)
    # No two sequences could be joined, or best fit would have done so.
    free = sorted(sum(parts) for parts, times in packed for _ in range(min(times, 2)))
    assert len(free) < 2 or free[0] + free[1] > 40
