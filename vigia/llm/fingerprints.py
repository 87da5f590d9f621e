"""Order-independent fingerprints of documents that can be updated paragraph by paragraph.

A paragraph is hashed to 192 bits. Its vector holds them twice: each as +1 or -1, which tells how
alike documents are, and together as six numbers of 32 bits, which tell different documents apart.
A document's fingerprint is the sum of its paragraphs' vectors modulo 2**32. Documents with the same
paragraphs in any order have the same fingerprint; adding or removing a paragraph adds or
subtracts its vector.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 192
#: Paragraphs end with a line; a sentence counts as a paragraph, since many texts have one line.
BREAK = re.compile(r"\n|(?<=[.!?]) ")


def multiset_hash(text: str | None) -> np.ndarray:
    """Sum of the vectors of a text's paragraphs. Blank paragraphs and null add nothing."""
    digests = [
        blake2b(part.encode(), digest_size=LANES // 8).digest()
        for part in map(str.strip, BREAK.split(text or ""))
        if part
    ]
    numbers = np.frombuffer(b"".join(digests), "<u4").reshape(-1, LANES // 32)
    ones = np.zeros(LANES, np.int64)
    for at in range(0, len(digests), 255):  # so many fit into a byte's sum
        block = np.frombuffer(b"".join(digests[at : at + 255]), np.uint8).reshape(-1, LANES // 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.uint8)
    signs = (2 * ones - len(digests)).astype("<u4")
    return np.concatenate([signs, numbers.sum(axis=0, dtype=np.uint32)]).astype("<u4")


def _vector(value: bytes) -> np.ndarray:
    return np.frombuffer(value, "<u4")


def document_fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column, as binary."""

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([multiset_hash(text).tobytes() for text in texts])

    return hashed(text)


def updated_fingerprint(
    fingerprint: str | Column, inserted: str | Column, deleted: str | Column
) -> Column:
    """Fingerprint after paragraphs were inserted and deleted, without the rest of the text."""

    @F.pandas_udf("binary")
    def updated(old: pd.Series, added: pd.Series, removed: pd.Series) -> pd.Series:
        rows = zip(old, added, removed, strict=True)
        return pd.Series(
            [(_vector(o) + multiset_hash(a) - multiset_hash(r)).tobytes() for o, a, r in rows]
        )

    return updated(fingerprint, inserted, deleted)


def likeness(first: bytes, second: bytes) -> float:
    """Estimated share of paragraphs that two documents have in common, from 0 to 1.

    The squared length of a sum of such vectors estimates how many paragraphs it holds, and
    the difference of two fingerprints holds those that are in one document only. Two
    documents without paragraphs are alike. The error is about 0.07 for unrelated ones.
    """
    a, b = _vector(first), _vector(second)
    if first == second:
        return 1.0
    one, two, apart = (v[:LANES].astype("<i4").astype(np.float64) for v in (a, b, a - b))
    return float(np.clip(1 - (apart @ apart) / max(one @ one + two @ two, 1), 0, 1))


def fingerprint_likeness(first: str | Column, second: str | Column) -> Column:
    """``likeness`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)])

    return compared(first, second)
