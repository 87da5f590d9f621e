"""Jobs on the course of epidemics: spread, waves, clusters, stays and distinct patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.dates import iso_date
from vigia.operators import weekly_series as W
from vigia.operators.forecasts import weekly_forecasts
from vigia.plans.notifications import bronze, silver
from vigia.session import fresh_dir, table_path
from vigia.sinks.files import save_parquet

BAND, STATE = codes.BAND, codes.STATE

#: Forecasts are shown and judged for the weeks that start in this year.
FORECAST_YEAR = 2025
#: A notification that lands later than this has a mistyped date.
LATEST_LANDING = 730
#: A longer hospital stay has a mistyped year.
LONGEST_STAY = 365
#: Sketches of 2**14 registers: estimates are within 1% as a rule, and 16 kB at most.
SKETCH_SIZE = 14


def weekly_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uf, semana, notificacoes): silver rows per state and week, the latter by its Sunday.

    The week is that of the notification date, as the supplied week carries no year."""
    day, state = iso_date("DT_NOTIFIC"), F.upper(F.trim(STATE))
    delay = F.datediff(F.to_date("ingested_at"), day)
    rows = silver(spark, data_dir).where(state.isin(codes.STATE_CODES) & delay.between(0, LATEST_LANDING))
    week = F.date_sub(day, F.dayofweek(day) - 1)
    return rows.groupBy(state.alias("uf"), week.alias("semana")).agg(F.count("*").alias("notificacoes"))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new cases each case leads to, per state and week, with a 95% interval."""
    return W.reproduction_numbers(weekly_notifications(spark, data_dir))


def weekly_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's weekly series split into periods of steady level."""
    return W.steady_periods(weekly_notifications(spark, data_dir))


def outbreak_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's strongest cluster of notifications, and how often chance gives one."""
    return W.clusters(weekly_notifications(spark, data_dir))


def weekly_case_forecast(spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Each state's notifications in every week of a year, with the forecast of four weeks before."""
    forecasts = weekly_forecasts(weekly_notifications(spark, data_dir), dt.date(year, 1, 1))
    return forecasts.where(F.year("semana") == year)


def hospital_stay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients still in hospital after each number of days, per age band.

    A patient whose end date is blank was still there when the row landed, so the stay counts
    among those at risk up to that day (a product-limit estimate). Stays are counted per length
    first; what follows works on a few hundred rows a band."""
    dates = spark.read.parquet(table_path(data_dir, "notification_dates")).select(
        "row_id", iso_date("DT_INTERNA").alias("start"), iso_date("DT_EVOLUCA").alias("end"),
        F.col("DT_EVOLUCA").isNull().alias("open"))
    until = F.when(F.col("open"), F.to_date("ingested_at")).otherwise(F.col("end"))
    stays = silver(spark, data_dir).select("row_id", BAND, "ingested_at").join(dates, "row_id").select(
        BAND, F.datediff(until, "start").alias("dia"), "open")
    counts = stays.where(F.col("dia").between(0, LONGEST_STAY)).groupBy(BAND, "dia").agg(
        F.count("*").alias("stays"), F.count_if(~F.col("open")).alias("saidas"))
    band = Window.partitionBy(BAND)
    at_risk = F.sum("stays").over(band.orderBy(F.desc("dia")))
    ended = counts.withColumn("em_risco", at_risk).where("saidas > 0")
    staying = F.product(1 - F.col("saidas") / F.col("em_risco")).over(
        band.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ended.select(BAND, "dia", "em_risco", "saidas", staying.alias("ainda_internados"))


def store_number_sketches(rows: DataFrame, path: str) -> None:
    """Write one summary of the notification numbers of each landing date to ``path``.

    A summary (a HyperLogLog sketch) has a fixed largest size. Those of any dates can be
    united, and a number that landed on several of them then counts once."""
    save_parquet(rows.groupBy(F.to_date("ingested_at").alias("data")).agg(
        F.count("*").alias("linhas"), F.hll_sketch_agg("NU_NOTIFIC", F.lit(SKETCH_SIZE)).alias("resumo")), path)


def distinct_numbers_over_time(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct notification numbers of each landing date and of all dates up to it.

    Both are estimated from the stored summaries; one row per date is ordered in one task."""
    path = path or fresh_dir(spark, "number_sketches") + "/sketches.parquet"
    store_number_sketches(bronze(spark, data_dir), path)
    upto = Window.orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spark.read.parquet(path).select(
        "data", "linhas",
        F.hll_sketch_estimate("resumo").cast("double").alias("numeros"),
        F.hll_sketch_estimate(F.hll_union_agg("resumo").over(upto)).cast("double").alias("numeros_ate"))
