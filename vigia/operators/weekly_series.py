"""Weekly notification series per state: spread, steady periods and clusters.

All functions take a table (uf, semana, notificacoes) with one row per state and calendar week that
has notifications. It grows with the calendar, not with the number of notifications.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import codes

#: Share of new cases that a case causes one, two and three weeks later.
GENERATION_SHARES = (0.7, 0.25, 0.05)
#: Standard errors to each side of a 95% interval.
INTERVAL = 1.96
#: Longest cluster in weeks.
LONGEST_CLUSTER = 8


def reproduction_numbers(weekly: DataFrame) -> DataFrame:
    """``weekly`` with the cases expected if every case led to one new case, and their ratio r.

    Each week's cases are carried forward to the weeks in which they infect others. In the first
    weeks, whose earlier cases are unknown, nothing is expected. The interval r_min to r_max
    covers chance in the week's count.
    """
    carried = F.array(*[
        F.struct(F.date_add("semana", 7 * lag).alias("semana"), (F.col("notificacoes") * share).alias("esperado"))
        for lag, share in enumerate(GENERATION_SHARES, 1)
    ])
    caused = weekly.select("uf", F.explode(carried).alias("c")).groupBy("uf", "c.semana").agg(F.sum("c.esperado").alias("esperado"))
    known_from = weekly.select(F.date_add(F.min("semana"), 7 * len(GENERATION_SHARES))).scalar()
    ratio, error = F.col("r"), F.lit(INTERVAL) / F.sqrt("notificacoes")
    return (
        weekly.join(caused, ["uf", "semana"], "left")
        .withColumn("esperado", F.when(F.col("semana") >= known_from, F.coalesce("esperado", F.lit(0.0))))
        .withColumn("r", F.when(F.col("esperado") > 0, F.col("notificacoes") / F.col("esperado")))
        .select("uf", "semana", "notificacoes", "esperado", "r",
                (ratio * F.exp(-error)).alias("r_min"), (ratio * F.exp(error)).alias("r_max"))
    )


def best_split(values: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """The start of each value's period in the cheapest split of a series, and its cost.

    A period costs ``penalty`` plus the squared distances of its values from their mean. The
    cheapest split up to each value follows from those up to all earlier ones.
    """
    sums, squares = (np.r_[0, np.cumsum(v)] for v in (values, values * values))
    cost, before = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(spread, 0) + penalty
        before[end] = np.argmin(total)
        cost[end] = total[before[end]]
    starts, end = np.empty(len(values), int), len(values)
    while end:
        starts[before[end] : end] = before[end]
        end = before[end]
    return starts, float(cost[-1])


def every_week(weekly: DataFrame) -> DataFrame:
    """``weekly`` with a row for every state and week from the first to the last; new ones count 0."""
    weeks = weekly.select(F.sequence(F.min("semana"), F.max("semana"), F.expr("interval 7 days"))).scalar()
    return (
        weekly.select("uf").distinct().select("uf", F.explode(weeks).alias("semana"))
        .join(weekly, ["uf", "semana"], "left").fillna(0, "notificacoes")
    )


def steady_periods(weekly: DataFrame) -> DataFrame:
    """Every week of every state with the steady period that holds it.

    The square roots of counts vary equally at any level, so periods are judged by them. One task
    splits one state's series, whose length is the number of calendar weeks.
    """
    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("semana", ignore_index=True)
        starts, cost = best_split(np.sqrt(series["notificacoes"].to_numpy(float)), math.log(len(series)))
        level = series.groupby(starts)["notificacoes"].transform("mean")
        return series.assign(inicio=series["semana"].to_numpy()[starts], nivel=level, custo=cost)

    return every_week(weekly).groupBy("uf").applyInPandas(
        split, "uf string, semana date, notificacoes long, inicio date, nivel double, custo double"
    )


def _regions(states: list[str]) -> np.ndarray:
    """Which states belong to each state alone and, in a second layer, with its neighbours."""
    alone = np.eye(len(states))
    near = np.array([[a == b or b in codes.NEIGHBOURS[a] for b in states] for a in states], float)
    return np.stack([alone, near])


def _ratios(counts: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood ratio, rows and expected rows of all clusters.

    ``counts`` has a row per state and a column per week; results are indexed by layer of
    ``regions``, state, weeks less one and first week. Clusters that are no excess have ratio
    -inf.
    """
    total, weeks = counts.sum(), counts.shape[1]
    upto = np.pad(np.cumsum(regions @ counts, axis=2), ((0, 0), (0, 0), (1, 0)))
    shape = (*upto.shape[:2], min(LONGEST_CLUSTER, weeks), weeks)
    found, expected = np.zeros(shape), np.ones(shape)
    every_week = np.r_[0, np.cumsum(counts.sum(axis=0))]
    for length in range(1, shape[2] + 1):
        starts = slice(0, weeks - length + 1)
        found[:, :, length - 1, starts] = upto[:, :, length:] - upto[:, :, :-length]
        in_weeks = every_week[length:] - every_week[:-length]
        expected[:, :, length - 1, starts] = upto[:, :, -1:] * in_weeks / total
    ratio = np.full(shape, -np.inf)
    excess = found > expected
    inside, usual = found[excess], expected[excess]
    outside = total - inside
    rest = np.where(outside > 0, outside * np.log(np.maximum(outside, 1) / np.maximum(total - usual, 1e-300)), 0)
    ratio[excess] = inside * np.log(inside / usual) + rest
    return ratio, found, expected


def _reshuffled(counts: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """Counts after the weeks were dealt anew to the rows: totals per state and week stay."""
    left, result = counts.sum(axis=0), np.zeros_like(counts)
    for state, rows in enumerate(counts.sum(axis=1)):
        if left.sum() < 1_000_000_000:
            result[state] = chance.multivariate_hypergeometric(left, rows, method="marginals")
        else:  # more than the generator takes; so many rows are in effect drawn independently
            result[state] = np.minimum(chance.multinomial(rows, left / left.sum()), left)
        left = left - result[state]
    return result


def clusters(weekly: DataFrame, shuffles: int = 999) -> DataFrame:
    """Each state's strongest cluster: up to eight weeks, in the state or with its neighbours.

    A cluster is stronger the less likely its rows are if weeks and states are independent.
    p_valor is the share of random reshufflings in which the strongest cluster of all is as
    strong. The shuffles are dealt over all tasks; each works on the counts alone.
    """
    table = weekly.toPandas()
    schema = "uf string, vizinhos boolean, inicio date, semanas int, casos long, esperado double, llr double"
    spark = weekly.sparkSession
    if table.empty:
        return spark.createDataFrame([], schema).withColumn("p_valor", F.lit(None).cast("double"))
    first = table["semana"].min()
    week = table["semana"].map(lambda day: (day - first).days // 7)
    states = sorted(table["uf"].unique())
    counts = np.zeros((len(states), week.max() + 1), np.int64)
    counts[table["uf"].map(states.index), week] = table["notificacoes"]
    regions = _regions(states)

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tables = (_reshuffled(counts, np.random.default_rng(seed)) for seed in batch["id"])
            yield pd.DataFrame({"llr": [_ratios(shuffled, regions)[0].max() for shuffled in tables]})

    ratio, found, expected = _ratios(counts, regions)
    rows = []
    for state, name in enumerate(states):
        # The first of equal ones: the state alone, then fewer weeks, then the earlier start.
        layer, length, start = best = np.unravel_index(np.argmax(ratio[:, state]), ratio[:, state].shape)
        if ratio[:, state][best] > -np.inf:
            at = (layer, state, length, start)
            begin = first + pd.Timedelta(days=7 * int(start))
            rows.append((name, bool(layer), begin, int(length) + 1, int(found[at]), float(expected[at]), float(ratio[at])))
    by_chance = spark.range(shuffles).mapInPandas(strongest, "llr double").select(F.collect_list("llr")).scalar()
    as_strong = F.size(F.filter("chance", lambda llr: llr >= F.col("llr")))
    return (
        spark.createDataFrame(rows, schema).withColumn("chance", by_chance)
        .withColumn("p_valor", as_strong / F.lit(shuffles)).drop("chance")
    )
