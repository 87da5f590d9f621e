"""Jobs whose results leave the house: open data, and comparisons that even out the patients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.features import is_case, is_death
from vigia.plans.notifications import silver
from vigia.session import checkpoint_dir, fresh_dir
from vigia.sinks.files import save_parquet

WEEK, STATE, BAND, YEAR, STATUS = codes.WEEK, codes.STATE, codes.BAND, codes.YEAR, codes.STATUS

#: Rows that a released group has at least.
SMALLEST_GROUP = 10
#: Keys of the released groups, from the finest detail to none.
DETAIL = [[YEAR, WEEK, "uf", BAND], [YEAR, "uf", BAND], [YEAR, "uf"], [YEAR], []]
COMPARED = ["parcial", "completo", "reforco"]
INTERVAL = 1.96


def publish_open_notifications(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Release notifications as counts in which no patient can be singled out.

    Groups of ten rows or more are released at the finest detail. The rows of smaller groups are
    grouped again by fewer keys, so each row counts once, at the finest detail that ten
    allow; nine rows at most stay unreleased. Only counts are regrouped."""
    checkpoint_dir(spark)
    state = F.upper(F.trim(STATE))
    counts = ["linhas", "casos", "obitos"]
    rest = silver(spark, data_dir).groupBy(
        YEAR, WEEK, F.when(state.isin(codes.STATE_CODES), state).alias("uf"), BAND
    ).agg(F.count("*").alias("linhas"), F.count_if(is_case()).alias("casos"), F.count_if(is_death()).alias("obitos")).checkpoint()
    types = dict(rest.dtypes)
    released = []
    for level, keys in enumerate(DETAIL, 1):
        groups = rest.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
        shown = [F.col(k) if k in keys else F.lit(None).cast(types[k]).alias(k) for k in DETAIL[0]]
        released.append(groups.where(F.col("linhas") >= SMALLEST_GROUP).select(F.lit(level).alias("nivel"), *shown, *counts))
        rest = groups.where(F.col("linhas") < SMALLEST_GROUP)
    path = path or fresh_dir(spark, "open_notifications") + "/notifications.parquet"
    save_parquet(reduce(DataFrame.unionByName, released), path)
    return spark.read.parquet(path)


def vaccination_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of death of vaccinated patients relative to unvaccinated ones, per age band.

    Patients are compared within strata of equal year, decade of age and number of comorbidities,
    and the strata are pooled (the Mantel-Haenszel risk ratio with its 95% interval)."""
    rows = silver(spark, data_dir).where(is_case() | is_death())

    def group(status: str) -> list[Column]:
        member = F.col(STATUS) == status
        return [F.count_if(member).cast("double").alias(f"n_{status}"), F.count_if(member & is_death()).cast("double").alias(f"d_{status}")]

    strata = rows.groupBy(BAND, YEAR, F.floor(F.col("NU_IDADE_N") / 10).alias("decade"), "QTD_COMORBIDADES").agg(
        *[c for status in ("nao_vacinado", *COMPARED) for c in group(status)])
    pairs = F.array(*[
        F.struct(F.lit(s).alias(STATUS), F.col(f"n_{s}").alias("n"), F.col(f"d_{s}").alias("a")) for s in COMPARED])
    compared = strata.select(
        BAND, F.col("n_nao_vacinado").alias("m"), F.col("d_nao_vacinado").alias("b"), F.explode(pairs).alias("s")
    ).select(BAND, "m", "b", "s.*")
    n, a, m, b = map(F.col, "namb")
    t = n + m

    def total(value: Column) -> Column:  # a stratum without rows of either group adds nothing
        return F.sum(F.when(t > 0, value).otherwise(0.0))

    pooled = compared.groupBy(BAND, STATUS).agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("m").alias("m"), F.sum("b").alias("b"),
        total(F.try_divide(a * m, t)).alias("above"), total(F.try_divide(b * n, t)).alias("below"),
        total(F.try_divide((a + b) * n * m, t * t) - F.try_divide(a * b, t)).alias("spread"),
    ).where("n > 0")
    ratio = F.try_divide("above", "below")
    error = F.sqrt(F.try_divide(F.col("spread"), F.col("above") * F.col("below")))
    return pooled.select(
        BAND, STATUS, F.col("n").cast("long").alias("linhas"), F.col("a").cast("long").alias("obitos"),
        F.try_divide(F.try_divide("a", "n"), F.try_divide("b", "m")).alias("risco_bruto"),
        ratio.alias("risco_ajustado"),
        (ratio * F.exp(-INTERVAL * error)).alias("minimo"), (ratio * F.exp(INTERVAL * error)).alias("maximo"),
    )
