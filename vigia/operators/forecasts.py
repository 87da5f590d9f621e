"""Forecasts of weekly series that learn from their own past errors."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.operators.weekly_series import every_week

#: Weeks over which recent levels are averaged.
LEVELS = (1, 2, 4, 8)
YEAR = 52
#: The season changes a level by this factor at most, up or down.
LARGEST_CHANGE = 4.0


def _rules(ahead: int) -> list[Column]:
    """Ways to forecast ``notificacoes`` from rows ``ahead`` weeks old or older.

    For each number of recent weeks: the state's own level, its share of the past year times the
    national level, and the latter changed as the national series changed a year before. Each gives
    a mean; forecast is the median of a count with that mean (a Poisson count), which is closer as a
    rule where weeks have few notifications."""
    state = Window.partitionBy("uf").orderBy("semana")

    def mean(column: str, weeks: int, newest: int = ahead) -> Column:
        return F.avg(column).over(state.rowsBetween(1 - weeks - newest, -newest))

    share = F.coalesce(F.try_divide(mean("notificacoes", YEAR), mean("nacional", YEAR)), F.lit(0.0))
    rules = []
    for weeks in LEVELS:
        year_ago = F.try_divide(mean("nacional", 3, YEAR - 1), mean("nacional", weeks, YEAR + ahead))
        change = F.greatest(F.lit(1 / LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), F.coalesce(year_ago, F.lit(1.0))))
        part = share * mean("nacional", weeks)
        rules += [mean("notificacoes", weeks), part, part * change]
    return [F.ceil(F.coalesce(rule, F.lit(0.0)) - math.log(2)).cast("double") for rule in rules]


def weekly_forecasts(weekly: DataFrame, first: dt.date, ahead: int = 4) -> DataFrame:
    """Each state's weekly notifications from ``first`` on, with the forecast made ``ahead`` weeks before.

    ``weekly`` has columns uf, semana and notificacoes; weeks without a row count 0. Every week uses
    the rule whose forecasts were closest, over all states, in the latest year known by then. So a
    forecast depends only on weeks that lie ``ahead`` weeks before it or earlier. States without
    rows before ``first`` have nothing to learn from and are left out. The table grows with the
    calendar; one task works on one state's weeks."""
    if not 1 <= ahead < YEAR:
        raise ValueError("ahead must be from 1 to 51 weeks")
    week = Window.partitionBy("semana")
    known = Window.partitionBy("uf").orderBy("semana").rowsBetween(1 - YEAR - ahead, -ahead)
    numbers = range(3 * len(LEVELS))
    series = every_week(weekly).withColumn("nacional", F.sum("notificacoes").over(week))
    tried = series.select("*", *[rule.alias(f"f{i}") for i, rule in zip(numbers, _rules(ahead), strict=True)])
    judged = tried.select("*", *[F.sum(F.abs(F.col(f"f{i}") - F.col("notificacoes"))).over(week).alias(f"e{i}") for i in numbers])
    errors = judged.select("*", *[F.coalesce(F.sum(f"e{i}").over(known), F.lit(0.0)).alias(f"p{i}") for i in numbers])
    best = F.array_min(F.array(*[F.struct(F.round(f"p{i}", 6), F.lit(i), F.col(f"f{i}").alias("previsto")) for i in numbers]))
    learned = weekly.where(F.col("semana") < F.lit(first)).select("uf").distinct()
    return (
        errors.where(F.col("semana") >= F.lit(first)).join(learned, "uf", "left_semi")
        .select("uf", "semana", "notificacoes", best["previsto"].alias("previsto"))
    )
