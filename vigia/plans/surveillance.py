"""Surveillance jobs: occupancy, delays, alerts, figures as once known, and risk factors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.dates import iso_date
from vigia.functions.features import is_case, is_code, is_death, notification_year
from vigia.operators.history import notification_versions
from vigia.operators.quality import DEDUP_KEYS, valid_rows
from vigia.plans.notifications import bronze, silver
from vigia.session import checkpoint_dir, fresh_dir, table_path
from vigia.sinks.files import save_parquet

WEEK, STATE, YEAR = codes.WEEK, codes.STATE, codes.YEAR

#: A longer stay has a mistyped year.
LONGEST_STAY = 365
#: Standard deviations above the mean of earlier years at which a week is unusual.
ALERT_DEVIATIONS = 1.96
#: Guards comparisons of computed numbers against rounding.
ROUNDING = 1e-6


def _dated_silver(spark: SparkSession, data_dir: str, columns: list[str], dates: list[str]) -> DataFrame:
    """Silver rows that came with clinical dates, the latter read as dates."""
    clinical = spark.read.parquet(table_path(data_dir, "notification_dates"))
    read = clinical.select("row_id", *[iso_date(d).alias(d) for d in dates])
    return silver(spark, data_dir).select("row_id", *columns).join(read, "row_id")


def daily_hospital_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in hospital and in intensive care per state and day.

    A stay covers the days from its start up to, not including, its end. Only arrivals and
    departures are counted per day; their running sum over a state's days gives the patients
    present, so no stay is expanded into its days."""
    stays = [("DT_INTERNA", "DT_EVOLUCA", "internados"), ("DT_ENTUTI", "DT_SAIDUTI", "em_uti")]
    rows = _dated_silver(spark, data_dir, [STATE], [d for stay in stays for d in stay[:2]])

    def moves(start: str, end: str, name: str) -> Column:
        def move(day: str, change: int) -> Column:
            return F.struct(F.col(day).alias("dia"), *[
                F.lit(change if name == other else 0).alias(other) for _, _, other in stays])

        return F.when(F.datediff(end, start).between(1, LONGEST_STAY), F.array(move(start, 1), move(end, -1)))

    changes = rows.select(STATE, F.explode(F.flatten(F.array_compact(F.array(*[moves(*s) for s in stays])))).alias("m"))
    days = changes.groupBy(STATE, "m.dia").agg(*[F.sum(f"m.{name}").alias(name) for _, _, name in stays])
    by_day = Window.partitionBy(STATE).orderBy("dia")
    present = days.select(
        STATE, "dia", F.lead("dia").over(by_day).alias("ate"),
        *[F.sum(name).over(by_day).cast("long").alias(name) for _, _, name in stays],
    )
    return present.where("internados > 0 or em_uti > 0").select(
        STATE, F.explode(F.sequence("dia", F.date_sub("ate", 1))).alias("dia"), "internados", "em_uti"
    )


def onset_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first symptoms to admission and to notification, per year and state.

    Median and 90th percentile are exact: delays are counted per value first, so a group of
    any size is a short list of counts."""
    rows = _dated_silver(spark, data_dir, [YEAR, STATE, "DT_NOTIFIC"], ["DT_SIN_PRI", "DT_INTERNA"])
    ends = {"sintoma_internacao": F.col("DT_INTERNA"), "sintoma_notificacao": iso_date("DT_NOTIFIC")}
    delays = F.array(*[
        F.struct(F.lit(name).alias("medida"), F.datediff(end, "DT_SIN_PRI").alias("dias")) for name, end in ends.items()])
    keys = ["medida", YEAR, STATE]
    counts = (
        rows.select(YEAR, STATE, F.explode(delays).alias("d")).select("d.*", YEAR, STATE)
        .where("dias is not null").groupBy(*keys, "dias").agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy("dias"))
    ranked = counts.withColumns({"upto": upto, "all": F.sum("n").over(group)})
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("linhas"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("dias"))).alias("mediana"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all") * 9, F.col("dias"))).alias("p90"),
        F.coalesce(F.sum(F.when(F.col("dias") < 0, F.col("n"))), F.lit(0)).cast("long").alias("negativos"),
    )


def endemic_channel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a state has more notifications than earlier years lead one to expect.

    The limit is the mean of the same week in all earlier years plus 1.96 sample standard
    deviations; a year without notifications from the state counts as 0. It needs two earlier
    years. States are compared by their normalised code, and week 53 is left out."""
    state = F.upper(F.trim(STATE))
    weekly = (
        silver(spark, data_dir)
        .where(state.isin(codes.STATE_CODES) & F.col(YEAR).isNotNull() & F.col(WEEK).between(1, 52))
        .groupBy(state.alias("uf"), YEAR, WEEK).agg(F.count("*").alias("notificacoes"))
    )
    # One row per calendar year.
    years = weekly.select(YEAR).distinct().withColumn(
        "anos", (F.row_number().over(Window.orderBy(YEAR)) - 1).cast("long"))
    earlier = Window.partitionBy("uf", WEEK).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, -1)
    n, count = F.col("anos"), F.col("notificacoes").cast("double")
    total = F.coalesce(F.sum(count).over(earlier), F.lit(0.0))
    squares = F.coalesce(F.sum(count * count).over(earlier), F.lit(0.0))
    enough = n >= 2
    return (
        weekly.join(F.broadcast(years), YEAR)
        .withColumns({"total": total, "squares": squares})
        .withColumn("media", F.when(enough, F.col("total") / n))
        .withColumn("desvio", F.when(enough, F.sqrt(
            F.greatest(n * F.col("squares") - F.col("total") * F.col("total"), F.lit(0.0)) / (n * (n - 1)))))
        .withColumn("limite", F.col("media") + ALERT_DEVIATIONS * F.col("desvio"))
        .select("uf", YEAR, WEEK, "notificacoes", "anos", "media", "desvio", "limite",
                (count > F.col("limite") + ROUNDING).alias("alerta"))
    )


def weekly_outcomes_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """National weekly cases and deaths as they stood at every landing date.

    A delivery takes the place of the copy before it from its landing date on. So each date
    only adds the new survivors and takes away those they replace, and running sums per week
    give the figures. Copies of one date are reduced to the last before they are compared,
    which leaves a placeholder number one row a week and date."""
    landed = F.to_date("ingested_at")
    rows = bronze(spark, data_dir)
    kept = F.struct(notification_year().alias(YEAR), is_case().cast("int").alias("casos"), is_death().cast("int").alias("obitos"))
    latest = valid_rows(rows).groupBy(*DEDUP_KEYS, landed.alias("dia")).agg(
        F.max_by(kept, F.struct("ingested_at", "row_id")).alias("novo"))
    before = F.lag("novo").over(Window.partitionBy(*DEDUP_KEYS).orderBy("dia"))
    changes = latest.withColumn("antigo", before).select(WEEK, "dia", F.explode(F.array(
        F.struct(F.lit(1).alias("sinal"), F.col("novo").alias("s")),
        F.struct(F.lit(-1).alias("sinal"), F.col("antigo").alias("s")),
    )).alias("m")).where("m.s is not null")
    group = [YEAR, WEEK]
    daily = changes.groupBy(F.col(f"m.s.{YEAR}").alias(YEAR), WEEK, "dia").agg(
        F.sum("m.sinal").alias("linhas"), *[F.sum(F.col("m.sinal") * F.col(f"m.s.{c}")).alias(c) for c in ("casos", "obitos")])
    by_day = Window.partitionBy(*group).orderBy("dia")
    known = daily.select(
        *group, "dia", F.lead("dia").over(by_day).alias("ate"),
        *[F.sum(c).over(by_day).cast("long").alias(c) for c in ("linhas", "casos", "obitos")],
    ).where("linhas > 0")
    # One array of calendar dates for the whole table.
    dates = rows.agg(F.array_sort(F.collect_set(landed)).alias("datas")).scalar()
    shown = F.filter("datas", lambda d: (d >= F.col("dia")) & (F.col("ate").isNull() | (d < F.col("ate"))))
    return known.withColumn("datas", dates).select(F.explode(shown).alias("conhecido_em"), *group, "casos", "obitos")


#: Symptoms and comorbidities; each is one bit of a pattern, in alphabetical order.
FACTORS = sorted([*codes.SYMPTOMS, *codes.COMORBIDITIES])
#: Bits of a pattern that one step cuts down to all their subsets.
STEP_BITS = 7


def risk_factor_combinations(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more symptoms and comorbidities that ``min_share`` of silver rows have
    together, with their deaths and how these compare with all rows.

    Rows are first counted per pattern of factors. Each pattern then counts for all sets it
    contains, a few factors at a time, so the work after the first count is bounded by the
    number of possible sets, whatever the number of rows."""
    checkpoint_dir(spark)
    pattern = reduce(lambda a, b: a + b, [is_code(c, 1).cast("int") * (1 << i) for i, c in enumerate(FACTORS)])
    sets = silver(spark, data_dir).groupBy(pattern.alias("fatores")).agg(
        F.count("*").alias("linhas"), F.count_if(is_death()).alias("obitos")).checkpoint()
    rows, deaths = sets.agg(F.sum("linhas"), F.sum("obitos")).first()
    for low in range(0, len(FACTORS), STEP_BITS):
        mask = (1 << STEP_BITS) - 1 << low
        held = F.col("fatores").bitwiseAND(F.lit(mask))
        subsets = F.filter(F.sequence(F.lit(0), F.lit(mask), F.lit(1 << low)), lambda s: s.bitwiseAND(held) == s)
        sets = sets.select((F.col("fatores") - held).alias("rest"), F.explode(subsets).alias("part"), "linhas", "obitos").groupBy(
            (F.col("rest") + F.col("part")).alias("fatores")).agg(F.sum("linhas").alias("linhas"), F.sum("obitos").alias("obitos"))
    names = F.array_compact(F.array(*[
        F.when(F.col("fatores").bitwiseAND(F.lit(1 << i)) != 0, name) for i, name in enumerate(FACTORS)]))
    lethality = F.col("obitos") / F.col("linhas")
    return sets.where((F.bit_count("fatores") >= 2) & (F.col("linhas") >= F.lit(min_share * (rows or 0)) - ROUNDING)).select(
        F.array_join(names, "+").alias("fatores"), F.bit_count("fatores").alias("tamanho"), "linhas", "obitos",
        lethality.alias("letalidade"), (lethality / F.lit(deaths / rows if deaths else None).cast("double")).alias("lift"),
    )


def notification_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every version of every notification, with all source columns and its period of
    validity, to ``path``; returns the versions with outcome and intensive care."""
    path = path or fresh_dir(spark, "notification_history") + "/history.parquet"
    save_parquet(notification_versions(valid_rows(bronze(spark, data_dir))), path)
    return spark.read.parquet(path).select(
        "row_id", *DEDUP_KEYS, "versao", "valido_de", "valido_ate", "copias", "EVOLUCAO", "UTI"
    )
