"""Text likelihood under a hidden Markov model of words, learned from the whole corpus.

A hidden state follows each word (it tends to settle on a language or a kind of text) and says
which words come next. Words have one symbol each if they are common; the others share a symbol
by their ending and are told apart by their counts, which come from all training texts however
many different words these hold. Every task knows the common words; rare ones are looked up by
a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.storage import stored

STATES = 8
#: Words that are more than this share of all are known to every task: a million at most.
COMMON_SHARE = 1e-6
#: Words that are more than this share of all have a symbol of their own: 100,000 at most.
SYMBOL_SHARE = 1e-5
#: Symbols that all other words share, by the hash of their last three bytes.
ENDINGS = 1024
#: The symbol after the last word of a text. Those of single words follow it.
END = ENDINGS
#: Training texts read in each pass, in 64ths: together all of them, once.
SHARES = (1, 1, 2, 4, 8, 16, 32)
#: What earlier passes count for in the next one.
MEMORY = 0.5
#: Words by which each state's word frequencies are pulled towards those of the corpus.
PRIOR = 200.0
#: Training reads texts in pieces of so many words, which bounds the memory of a task.
PIECE = 256
#: Bytes of text that a task holds in one step, when it only reads and when it trains; a longer
#: text is a step of its own.
STEP_BYTES = 16_000_000
TRAINING_STEP_BYTES = 4_000_000


@dataclass(frozen=True)
class Words:
    """Words of some texts: different ones with their hashes, and the place of each word."""

    hashes: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words of every text: runs without ASCII white space, with A-Z in lower case."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    parts = pc.ascii_split_whitespace(trimmed)
    counts = np.where(np.asarray(pc.binary_length(trimmed)) > 0, np.asarray(pc.list_value_length(parts)), 0)
    flat = parts.flatten()
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    words = coded.dictionary.cast(pa.binary())
    endings = pc.binary_slice(words, -3).dictionary_encode()
    keys = np.array([zlib.crc32(ending) % ENDINGS for ending in endings.dictionary.to_pylist()], np.int64)
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return Words(
        np.fromiter(hashes, np.uint64, len(words)).view(np.int64),
        keys[np.asarray(endings.indices)],
        np.asarray(coded.indices).astype(np.int64),
        counts.astype(np.int64),
    )


def _steps(batches: Iterable[pa.RecordBatch], most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``most`` bytes of ``text``."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0)).astype(np.int64)
        steps = np.cumsum(sizes) // most
        edges = np.r_[0, np.flatnonzero(np.diff(steps)) + 1, len(sizes)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _steps(batches):
        words = split_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.hashes))
        yield pa.record_batch([words.hashes, words.endings, counts], ["word", "ending", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the training texts' words: totals and the common words."""

    tokens: int
    types: int
    texts: int
    hashes: np.ndarray  # of the common words, ascending
    counts: np.ndarray
    symbols: np.ndarray  # own symbol, or -1
    ending_tokens: np.ndarray  # of words without an own symbol
    ending_types: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not common) and symbol of the different words."""
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), max(len(self.hashes) - 1, 0))
        if not len(self.hashes):
            return np.full(len(at), -1), words.endings
        common = self.hashes[at] == words.hashes
        own = common & (self.symbols[at] >= 0)
        return (
            np.where(common, self.counts[at], -1),
            np.where(own, self.symbols[at], words.endings),
        )

    def symbol_totals(self) -> np.ndarray:
        """How often the training texts hold each symbol."""
        own = self.symbols >= 0
        totals = np.r_[self.ending_tokens, self.texts, np.zeros(own.sum())]
        totals[self.symbols[own]] = self.counts[own]
        return totals


def _sequences(words: Words, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, each with its end, and their lengths."""
    return np.insert(symbols[words.codes], np.cumsum(words.counts), END), words.counts + 1


@dataclass(frozen=True)
class Model:
    """Probabilities of first states, of the next state, and of each symbol in a state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # one row per symbol

    @staticmethod
    def initial(totals: np.ndarray) -> Model:
        """States that differ by chance and tend to stay."""
        chance = np.random.default_rng(0).gamma(4, size=(len(totals), STATES))
        moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return Model.fitted(np.vstack([chance * totals[:, None], moves, np.ones((1, STATES))]), totals)

    @staticmethod
    def fitted(counts: np.ndarray, totals: np.ndarray) -> Model:
        """The model that expected counts (symbols, then moves, then first states) suggest."""
        overall = (totals + 1) / (totals + 1).sum()
        emits = counts[: len(totals)] + PRIOR * overall[:, None]
        moves = counts[len(totals) : -1] + 0.01
        start = counts[-1] + 0.01
        return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def log10_likelihood(self, sequence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact log10 probability of every sequence, by the scaled forward recursion.

        All sequences advance together, longest first, so that those still running are a prefix.
        """
        order = np.argsort(-lengths, kind="stable")
        at = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.broadcast_to(self.start, (len(lengths), STATES)).copy()
        scale, result, ones = np.ones(len(lengths)), np.zeros(len(lengths)), np.ones(STATES)
        for step, count in enumerate(running.tolist()):
            ahead = state[:count] @ self.moves if step else state[:count]
            ahead *= self.emits[sequence[at[:count] + step]]
            total = ahead @ ones
            np.divide(ahead, total[:, None], out=state[:count])
            scale[:count] *= total
            if step % 16 == 15:  # products of more steps could underflow
                result += np.log10(scale)
                scale[:] = 1
        found = np.empty(len(lengths))
        found[order] = result + np.log10(scale)
        return found

    def expected_counts(self, sequence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts over texts cut into pieces: symbols, moves and first states.

        A piece that continues a text starts with any state that the model moves to on average.
        """
        pieces = -(-lengths // PIECE)
        first = np.repeat(np.cumsum(lengths) - lengths, pieces)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = first + number * PIECE
        size = np.minimum(np.repeat(lengths, pieces) - number * PIECE, PIECE)
        order = np.argsort(-size, kind="stable")
        at, size, opening = at[order], size[order], number[order] == 0
        running = np.searchsorted(-size, -np.arange(PIECE), side="left")
        running = running[running > 0]
        edges = np.r_[0, np.cumsum(running)]
        symbols = np.concatenate([sequence[at[:n] + t] for t, n in enumerate(running.tolist())])
        emits, forward = self.emits[symbols], np.empty((edges[-1], STATES))
        scale, usual = np.empty(edges[-1]), np.linalg.matrix_power(self.moves, 64)[0]
        ahead = np.where(opening[:, None], self.start, usual)
        for t, n in enumerate(running.tolist()):
            now = slice(edges[t], edges[t + 1])
            ahead = (ahead[:n] if t == 0 else forward[edges[t - 1] : edges[t - 1] + n] @ self.moves) * emits[now]
            scale[now] = ahead @ np.ones(STATES)
            forward[now] = ahead / scale[now, None]
        emits /= scale[:, None]
        moves, known = np.zeros((STATES, STATES)), np.empty((0, STATES))
        for t, n in reversed(list(enumerate(running.tolist()))):
            now, longer = slice(edges[t], edges[t + 1]), len(known)
            behind = np.ones((n, STATES))  # pieces that end here have nothing behind them
            behind[:longer] = known @ self.moves.T
            moves += forward[edges[t] : edges[t] + longer].T @ known
            forward[now] *= behind
            known = behind * emits[now]
        each = [np.bincount(symbols, weights=state, minlength=len(self.emits)) for state in forward.T]
        first = forward[: running[0]][opening].sum(0)
        return np.vstack([np.stack(each, axis=1), moves * self.moves, first])


def _learn_vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Totals and common words, and the table (word, n) of all counts."""
    counts = stored(
        texts.mapInArrow(_count_words, "word long, ending long, n long")
        .groupBy("word")
        .agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    )
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    words, number = int(endings["n"].sum()), texts.count()
    common = counts.where(F.col("n") > COMMON_SHARE * words).toPandas().sort_values("word")
    own = common["n"].to_numpy() > SYMBOL_SHARE * words
    keys, own_keys = (frame["ending"].to_numpy(np.int64) for frame in (endings, common[own]))
    return Vocabulary(
        tokens=words + number,
        types=int(endings["types"].sum()) + (number > 0),
        texts=number,
        hashes=common["word"].to_numpy(np.int64),
        counts=common["n"].to_numpy(np.int64),
        symbols=np.where(own, END + np.cumsum(own), -1),
        ending_tokens=np.bincount(keys, endings["n"], ENDINGS) - np.bincount(own_keys, common["n"][own], ENDINGS),
        ending_types=np.bincount(keys, endings["types"], ENDINGS) - np.bincount(own_keys, minlength=ENDINGS),
    ), counts.select("word", "n")


def _pass(texts: DataFrame, vocabulary: Vocabulary, model: Model) -> np.ndarray:
    """Expected counts over all ``texts``, added up over the partitions."""
    names = [f"state{k}" for k in range(STATES)]
    shape = (len(model.emits) + STATES + 1, STATES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in _steps(batches, TRAINING_STEP_BYTES):
            words = split_words(batch["text"])
            total += model.expected_counts(*_sequences(words, vocabulary.look_up(words)[1]))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([used, *total[used].T], ["row", *names])

    found = (
        texts.mapInArrow(count, "row long, " + ", ".join(f"{name} double" for name in names))
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toPandas()
    )
    result = np.zeros(shape)
    result[found["row"].to_numpy(np.int64)] = found[names].to_numpy()
    return result


@dataclass(frozen=True)
class LanguageModel:
    """A learned model with its word counts."""

    vocabulary: Vocabulary
    model: Model
    counts: DataFrame


def learn_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn word counts and hidden states from all ``docs``.

    Texts are dealt at random over ``SHARES``. Each Baum-Welch pass reads one share, the early
    ones a small part and the last one half, so that together they read every text once; what
    earlier passes counted fades by ``MEMORY``. Null texts count as empty ones. Without any text
    the model knows no word.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    vocabulary, counts = _learn_vocabulary(texts)
    totals = vocabulary.symbol_totals()
    model, seen, start = Model.initial(totals), 0.0, 0
    dealt = texts.withColumn("share", F.floor(F.rand(seed=7) * sum(SHARES)))
    for share in SHARES if vocabulary.texts else ():
        part = dealt.where(F.col("share").between(start, start + share - 1)).select("text")
        seen = MEMORY * seen + _pass(part, vocabulary, model)
        model, start = Model.fitted(seen, totals), start + share
    return LanguageModel(vocabulary, model, counts)


def _sums(words: Words, values: np.ndarray) -> np.ndarray:
    """Per text, the sum of a value of its words."""
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    return np.bincount(texts, weights=values[words.codes], minlength=len(words.counts))


def _rare_words(words: Words, rare: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Lists of each text's different rare words, by hash, and how often it has them."""
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    chosen = rare[words.codes]
    pairs, times = np.unique(texts[chosen] * len(rare) + words.codes[chosen], return_counts=True)
    text, code = np.divmod(pairs, max(len(rare), 1))
    edges = pa.array(np.searchsorted(text, np.arange(len(words.counts) + 1)), pa.int32())
    return (
        pa.ListArray.from_arrays(edges, pa.array(words.hashes[code])),
        pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int64))),
    )


def score_texts(
    docs: DataFrame, learned: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Log10 probability of every text, with that of words drawn independently beside it.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (add-one smoothed word frequencies) and
    ``score`` (the hidden Markov model). A null text is an empty one, which has its end only.
    Repeated rows and null ids stay; other columns are ignored.
    """
    vocabulary, model = learned.vocabulary, learned.model
    whole = np.log10(vocabulary.tokens + vocabulary.types + 1)
    per_ending = np.log10(vocabulary.ending_tokens + vocabulary.ending_types + 1)
    end = np.log10(vocabulary.texts + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            words = split_words(batch["text"])
            counts, symbols = vocabulary.look_up(words)
            shared = symbols < ENDINGS
            known = np.log10(np.maximum(counts, 0) + 1)
            within = np.where(shared, known - per_ending[words.endings], 0)
            yield pa.record_batch(
                [
                    batch["id"],
                    words.counts + 1,
                    _sums(words, counts > 0).astype(np.int64) + (vocabulary.texts > 0),
                    _sums(words, known) + end - whole * (words.counts + 1),
                    model.log10_likelihood(*_sequences(words, symbols)) + _sums(words, within),
                    *_rare_words(words, counts < 0),
                ],
                ["id", "n_tokens", "n_known", "base", "score", "rare", "times"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scored = stored(
        rows.mapInArrow(
            score,
            f"id {id_type}, n_tokens long, n_known long, base double, score double, "
            "rare array<long>, times array<long>",
        )
    ).withColumn("row", F.monotonically_increasing_id())
    looked_up = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("found"))
        .select("row", F.col("found.rare").alias("word"), F.col("found.times").alias("times"))
        .join(learned.counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    )

    def plus(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(more, F.lit(0))

    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        plus("n_known", "more").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        plus("base", "gain").alias("base_score"),
        plus("score", "gain").alias("score"),
    )
