"""The language model against plain recursions and counts, and its worth on unseen texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm import hidden_markov as hm

SYMBOLS = 3000
SCHEMA = "doc_id long, text string, n_tokens string, word string, row string"


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def _random_model():
    rng = np.random.default_rng(5)
    counts = rng.gamma(0.5, size=(SYMBOLS + hm.STATES + 1, hm.STATES))
    return hm.Model.fitted(counts, np.ones(SYMBOLS))


def _forward(model, symbols):
    """Unscaled forward probabilities; the sequences are short enough for that."""
    rows = [model.start * model.emits[symbols[0]]]
    for symbol in symbols[1:]:
        rows.append((rows[-1] @ model.moves) * model.emits[symbol])
    return rows


def test_likelihood_is_that_of_the_plain_recursion():
    model, rng = _random_model(), np.random.default_rng(6)
    lengths = np.array([1, 40, 7, 33, 1, 16, 17])
    sequence = rng.integers(0, SYMBOLS, lengths.sum())
    parts = np.split(sequence, np.cumsum(lengths)[:-1])
    want = [math.log10(_forward(model, part)[-1].sum()) for part in parts]
    assert np.allclose(model.log10_likelihood(sequence, lengths), want, rtol=1e-12)


def test_expected_counts_are_those_of_all_state_paths():
    model, rng = _random_model(), np.random.default_rng(7)
    lengths = np.array([1, 9, 4, 12])
    sequence = rng.integers(0, 50, lengths.sum())
    want = np.zeros((SYMBOLS + hm.STATES + 1, hm.STATES))
    for part in np.split(sequence, np.cumsum(lengths)[:-1]):
        ahead, behind = _forward(model, part), [np.ones(hm.STATES)]
        for symbol in part[:0:-1]:
            behind.insert(0, model.moves @ (model.emits[symbol] * behind[0]))
        whole = ahead[-1].sum()
        for t, symbol in enumerate(part):
            want[symbol] += ahead[t] * behind[t] / whole
            if t:
                step = model.emits[symbol] * behind[t]
                want[SYMBOLS : -1] += ahead[t - 1][:, None] * model.moves * step / whole
        want[-1] += ahead[0] * behind[0] / whole
    assert np.allclose(model.expected_counts(sequence, lengths), want)


def test_long_texts_are_counted_in_full():
    model = _random_model()
    lengths = np.array([3 * hm.PIECE + 5, 1, hm.PIECE])
    counts = model.expected_counts(np.arange(lengths.sum()) % 99, lengths)
    assert np.allclose(counts[: SYMBOLS].sum(), lengths.sum())
    assert np.allclose(counts[-1].sum(), 3)


@pytest.fixture
def few_common_words(monkeypatch):
    """Most words are rare and looked up by the join, as in a large corpus."""
    monkeypatch.setattr(hm, "COMMON_SHARE", 0.15)
    monkeypatch.setattr(hm, "SYMBOL_SHARE", 0.2)


def test_scores_of_odd_texts(spark, few_common_words):
    texts = ["The cat\x0bSAT", "the  cat sat on\tthe mat ", None, "", " \n", "ÉTÉ été x\x1cy", "the cat sat"]
    training = [(i, text, "a", "b", "c") for i, text in enumerate(texts * 3)]
    asked = [*training, (None, "never seen words never", "a", "b", "c"), (5, "long the " * 50_000, "a", "b", "c")]
    learned = hm.learn_language_model(spark.createDataFrame(training, SCHEMA))
    got = hm.score_texts(spark.createDataFrame(asked, SCHEMA), learned).collect()
    counts = Counter(word for row in training for word in [*_words(row[1]), None])
    total, types = sum(counts.values()), len(counts)
    want = []
    for row in asked:
        tokens = [*_words(row[1]), None]
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens)
        want.append((row[0], len(tokens), sum(t in counts for t in tokens), total, round(base, 4)))
    found = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert all(r["score"] < 0 for r in got)


def test_probabilities_of_single_words_add_up_to_one(spark, few_common_words):
    rows = [(i, text, "", "", "") for i, text in enumerate(["a b", "b c b", "d", "b"])]
    learned = hm.learn_language_model(spark.createDataFrame(rows, SCHEMA))
    first = learned.model.start @ learned.model.emits.T
    assert np.isclose(first.sum(), 1)
    known = {r["word"]: r["n"] for r in learned.counts.collect()}
    assert sorted(known.values()) == [1, 1, 1, 4]


def test_without_training_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    learned = hm.learn_language_model(none)
    assert hm.score_texts(none, learned).count() == 0
    row = hm.score_texts(spark.createDataFrame([(1, "a b", "", "", "")], SCHEMA), learned).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)


def test_unseen_documents_are_likelier_than_by_word_frequency(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen = F.col("doc_id") % 5 == 0
    learned = hm.learn_language_model(docs.where(~unseen))
    sums = hm.score_texts(docs.where(unseen), learned).agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.98 * sums[1]
