"""Linking notifications whose numbers were mistyped to the ones already known.

Pairs are compared only if their numbers agree but for a few neighbouring digits. How much the
agreement of each column tells is learned from the pairs themselves, without right answers
(record linkage after Fellegi and Sunter, fitted by expectation-maximisation).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.dates import dmy_date, iso_date
from vigia.session import fresh_dir

#: Digits left out of a number, from the first one on. A mistyped digit, or two swapped ones, lie
#: within one of these runs, so that the rest of the number is equal.
LEFT_OUT, RUNS = 4, 4
ANSWERS = [c for c in codes.CODED_COLUMNS if c != "EVOLUCAO"]
COMPARED = ["NU_IDADE_N", codes.WEEK, codes.STATE, "EVOLUCAO"]
ROUNDS = 200


def _keys(number: Column) -> Column:
    """A number without one run of digits, for every run."""
    step = LEFT_OUT - 1
    return F.array(*[
        F.concat(F.lit(f"{run}:"), F.substring(number, 1, run * step), F.substring(number, run * step + LEFT_OUT + 1, 99))
        for run in range(RUNS)
    ])


def _parts(rows: DataFrame, id_column: str) -> DataFrame:
    """(row, run, part): each row under its number without one run of digits, for every run."""
    number = F.trim("NU_NOTIFIC")
    row = F.struct(
        F.col(id_column).alias("id"),
        number.alias("number"),
        F.coalesce(iso_date("DT_NOTIFIC"), dmy_date("DT_NOTIFIC")).alias("day"),
        F.array(*ANSWERS).alias("answers"),
        *COMPARED,
    )
    # A number of one repeated digit is a placeholder that tells nothing.
    telling = F.length(number).between(LEFT_OUT * RUNS - RUNS, LEFT_OUT * RUNS - RUNS + 1) & ~number.rlike(r"^(.)\1*$")
    return rows.where(telling).select(row.alias("row")).select("row", F.posexplode(_keys(F.col("row.number"))).alias("run", "part"))


def _same(column: str) -> Column:
    """0 if equal, 1 if one is missing, 2 if different."""
    new, known = F.col(f"new.{column}"), F.col(f"known.{column}")
    return F.when(new == known, 0).when(new.isNull() | known.isNull(), 1).otherwise(2)


def _levels() -> dict[str, Column]:
    """How well a pair (new, known) agrees, by column; 0 is best."""
    typed = F.levenshtein("new.number", "known.number")
    years = F.abs(F.col("new.NU_IDADE_N") - F.col("known.NU_IDADE_N"))
    differing = F.size(F.filter(F.zip_with("new.answers", "known.answers", lambda a, b: a != b), lambda other: other))
    return {
        "number": F.when(typed == 0, 0).when(typed <= 2, 1).otherwise(2),
        "week": _same(codes.WEEK),
        "state": _same(codes.STATE),
        "day": _same("day"),
        "outcome": _same("EVOLUCAO"),
        "age": F.when(years == 0, 0).when(years == 1, 1).when(years.isNull(), 2).otherwise(3),
        "answers": F.when(differing == 0, 0).when(differing <= 2, 1).when(differing <= 5, 2).otherwise(3),
    }


def candidate_pairs(new: DataFrame, known: DataFrame, id_column: str = "row_id") -> DataFrame:
    """(new_id, known_id) and the level of each comparison, once per pair that shares a part."""
    left = _parts(new, id_column).select("part", "run", F.col("row").alias("new"))
    right = _parts(known, id_column).select("part", F.col("row").alias("known"))
    equal = F.zip_with(_keys(F.col("new.number")), _keys(F.col("known.number")), lambda a, b: a == b)
    first = F.array_position(equal, F.lit(True)) - 1  # pairs that share several parts count at the first
    return left.join(right, "part").where(F.col("run") == first).select(
        F.col("new.id").alias("new_id"), F.col("known.id").alias("known_id"), *[c.alias(n) for n, c in _levels().items()]
    )


def learn_weights(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Log odds of a match before any comparison, and what each level of each column adds.

    ``patterns`` has a row for each combination of levels, ``counts`` how many pairs show it.
    Matches and others are told apart by repeating two steps: how likely each pattern is a
    match, and how often each level occurs among matches and among others.
    """
    sizes = patterns.max(axis=0) + 1
    match = np.clip(0.95 - 0.3 * (patterns > 0).sum(axis=1), 0.01, 0.95)
    for _ in range(ROUNDS):
        weights = []
        for column, size in enumerate(sizes):
            seen = [np.bincount(patterns[:, column], counts * share, size) + 0.1 for share in (match, 1 - match)]
            weights.append(np.log(seen[0] / seen[0].sum()) - np.log(seen[1] / seen[1].sum()))
        share = np.clip((counts @ match) / counts.sum(), 1e-6, 1 - 1e-6)
        prior = float(np.log(share / (1 - share)))
        odds = prior + sum(w[patterns[:, column]] for column, w in enumerate(weights))
        match = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return prior, weights


def link_notifications(new: DataFrame, known: DataFrame, id_column: str = "row_id", least: float = 0.5) -> DataFrame:
    """The known notification that each new one most likely repeats: (new_id, known_id, probability).

    The probability weighs the best candidate against all others and against there being none; new
    rows for which it is not above ``least`` give no row. Numbers that are missing, of another length
    or placeholders link nothing. Only the counts of level combinations, a few thousand at most,
    leave the cluster. The compared pairs are stored, as they are read twice.
    """
    spark, names = new.sparkSession, list(_levels())
    stored = fresh_dir(spark, "candidate_pairs")
    candidate_pairs(new, known, id_column).write.parquet(stored)
    pairs = spark.read.parquet(stored)
    counted = pairs.groupBy(*names).agg(F.count("*").alias("pairs")).toPandas()
    schema = f"new_id {new.schema[id_column].dataType.simpleString()}, known_id {known.schema[id_column].dataType.simpleString()}, probability double"
    if counted.empty:
        return spark.createDataFrame([], schema)
    prior, weights = learn_weights(counted[names].to_numpy(np.int64), counted["pairs"].to_numpy(float))
    told = [F.get(F.array(*[F.lit(float(x)) for x in w]), F.col(name)) for name, w in zip(names, weights, strict=True)]
    odds = F.exp(F.least(reduce(lambda a, b: a + b, told, F.lit(prior)), F.lit(50.0)))
    best = pairs.select("new_id", "known_id", odds.alias("odds")).groupBy("new_id").agg(
        F.max(F.struct("odds", "known_id")).alias("best"), F.sum("odds").alias("all"))
    return best.select("new_id", "best.known_id", (F.col("best.odds") / (1 + F.col("all"))).alias("probability")).where(
        F.col("probability") > least)
