"""Byte-pair token ids from the vocabulary file of a public tokenizer."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family cut text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others take code points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_ids(text: str, vocabulary_file: str) -> np.ndarray:
    """The ids of a text of any length; special tokens that it spells out count as such."""
    try:
        return byte_bpe(vocabulary_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of a million spaces exceeds the stack of the faster encoder
        encoding = _slower_encoder(vocabulary_file).encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


@lru_cache(maxsize=2)
def _slower_encoder(vocabulary_file: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file)


@lru_cache(maxsize=2)
def byte_bpe(vocabulary_file: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary in JSON form, one per Python process.

    It gives the ids that the ``tokenizers`` library gives for the same file, several times
    faster: ids follow the order of merges, so they serve as merge ranks.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    symbols = _byte_symbols()
    ranks = {
        bytes(symbols[c] for c in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )
