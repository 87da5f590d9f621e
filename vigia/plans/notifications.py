"""Notification jobs: bronze, silver, the gold marts and the analyses built on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.dates import date_layout, epi_week, iso_date
from vigia.functions.features import is_case, is_code, is_death, outcome_class
from vigia.operators import marts as M
from vigia.operators.quality import is_valid, latest_with_copies, rejection_reason, row_digest, valid_rows
from vigia.operators.ranking import top_k_with_ties
from vigia.operators.silver import clean_notifications as to_silver
from vigia.session import fresh_dir, table_path
from vigia.sinks.files import publish_mart, save_parquet
from vigia.sources.notifications import scan_parquet_extracts

TABLE = "notifications"
WEEK, STATE, BAND, YEAR, STATUS = codes.WEEK, codes.STATE, codes.BAND, codes.YEAR, codes.STATUS


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed notification row in the bronze contract."""
    return scan_parquet_extracts(spark, table_path(data_dir, TABLE))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver notifications of the given extracts (see ``vigia.operators.silver``)."""
    return to_silver(bronze(spark, data_dir))


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def _rows() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- bronze and silver


def load_notification_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row, typed to the bronze contract; nothing filtered."""
    return bronze(spark, data_dir).select(
        "row_id", "extract_file", "NU_NOTIFIC", "DT_NOTIFIC", WEEK, STATE, "NU_IDADE_N", "EVOLUCAO"
    )


def clean_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: valid rows, latest copy per notification and week, derived features."""
    return silver(spark, data_dir).select(
        "row_id", "NU_NOTIFIC", WEEK, STATE, "NU_IDADE_N", "EVOLUCAO", *codes.SILVER_DERIVED
    )


def dedupe_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving copy of each (NU_NOTIFIC, SEM_NOT) among valid rows, with the
    group's number of valid copies."""
    valid = valid_rows(bronze(spark, data_dir))
    return latest_with_copies(valid, ["row_id", "NU_NOTIFIC", WEEK, "EVOLUCAO", "ingested_at"])


def quarantine_invalid_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected row with its first failed rule to a quarantine table and
    return that table's key columns."""
    rejected = bronze(spark, data_dir).withColumn("reason", rejection_reason()).where(~is_valid())
    path = fresh_dir(spark, "quarantine") + "/notifications_rejected.parquet"
    save_parquet(rejected, path)
    return spark.read.parquet(path).select("row_id", "NU_NOTIFIC", WEEK, "reason")


# ---------------------------------------------------------------- gold marts


def mart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths by state and age band, ordered by week."""
    return M.mart(silver(spark, data_dir), "ouro_principal")


def mart_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases, deaths, symptom total, dyspnoea and low saturation."""
    return M.mart(silver(spark, data_dir), "ouro_sintomas")


def mart_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows and deaths with and without comorbidity."""
    return M.mart(silver(spark, data_dir), "ouro_comorb")


def mart_hospital_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly admissions, intensive care, ventilation and deaths in intensive care."""
    return M.mart(silver(spark, data_dir), "ouro_internacao")


def mart_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly positive PCR and antigen tests by state."""
    return M.mart(silver(spark, data_dir), "ouro_testes")


def mart_vaccination_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases, deaths, admissions and intensive care by vaccination status,
    published as ``ouro_vacinacao.parquet`` with one data file."""
    path = fresh_dir(spark, "gold") + "/ouro_vacinacao.parquet"
    publish_mart(M.mart(silver(spark, data_dir), "ouro_vacinacao"), path)
    return spark.read.parquet(path)


def publish_gold_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       names: list[str] | None = None) -> DataFrame:
    """The batch job: bronze to silver to the published marts.

    Silver is aggregated once at the finest grain; the base aggregate is written to the
    output folder (cutting the lineage back to the scan) and every mart is re-summed
    from it, so all marts see the same silver and the notifications are scanned and
    deduplicated once. Each mart is a Parquet folder ``<name>.parquet`` with one data
    file; ``ouro_principal`` is ordered by week. Returns the published marts in long
    form, read back from the written files."""
    out_dir = out_dir or fresh_dir(spark, "gold")
    names = names or M.DEFAULT_PUBLISHED
    base_path = f"{out_dir}/_base_aggregate.parquet"
    save_parquet(M.base_aggregate(silver(spark, data_dir)), base_path)
    base = spark.read.parquet(base_path)
    # The marts are small, independent jobs over the same stored base aggregate, so they
    # are submitted together and share the cluster instead of queueing one by one.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        done = [
            pool.submit(publish_mart, M.mart_from_base(base, name), f"{out_dir}/{name}.parquet",
                        M.MARTS[name].sort_by)
            for name in names
        ]
        for job in done:
            job.result()
    parts = [M.long_form(spark.read.parquet(f"{out_dir}/{name}.parquet"), name) for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CSV_SCHEMA = "SEM_NOT INT, SG_UF_NOT STRING, FAIXA_ETARIA STRING, casos BIGINT, obitos BIGINT"


def export_mart_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the weekly outcome mart as a CSV folder with a header line; returns the
    folder read back. Values keep their spaces (the writer would trim them by default)."""
    path = path or fresh_dir(spark, "csv") + "/ouro_principal_csv"
    df = M.mart(silver(spark, data_dir), "ouro_principal")
    # One data file, so that the folder has one header line however the mart is partitioned.
    publish_mart(df, path, fmt="csv", header="true", ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
    # The writer quotes an empty string ("") and leaves NULL unquoted and empty. On read,
    # a quoted empty field becomes NULL only if it equals nullValue, so nullValue is set
    # to a control character that never occurs; unquoted empty fields still read as NULL.
    return spark.read.schema(CSV_SCHEMA).options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", nullValue="\u0000"
    ).csv(path)


def publish_silver_partitioned(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write silver as Parquet partitioned by ANO (NULL years in their own partition)
    and return the rows written per year, counted from the written table."""
    path = path or fresh_dir(spark, "silver") + "/silver.parquet"
    save_parquet(to_silver(bronze(spark, data_dir)), path, partition_by=[YEAR])
    return spark.read.parquet(path).groupBy(YEAR).agg(_rows().alias("linhas"))


# ---------------------------------------------------------------- analyses over silver


def outcomes_by_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths with the notification year as an extra key."""
    return M.aggregate(silver(spark, data_dir), [YEAR, *codes.MART_KEYS], ["casos", "obitos"])


def weekly_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, care and test counts rolled up to week and state."""
    s = silver(spark, data_dir)
    return s.groupBy(WEEK, STATE).agg(
        _rows().alias("rows"),
        *[M.MEASURES[m]().alias(m) for m in ["casos", "obitos", "internacoes", "casos_uti", "confirmados_pcr"]],
    )


def national_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """National weekly cases and deaths per year with cumulative deaths in the year.

    The running sum runs over the aggregated series (at most 54 weeks per year)."""
    weekly = M.aggregate(silver(spark, data_dir), [YEAR, WEEK], ["casos", "obitos"])
    running = Window.partitionBy(YEAR).orderBy(WEEK).rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("obitos_acumulados", F.sum("obitos").over(running).cast("long"))


def symptom_frequency_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows reporting each symptom, by age band and outcome class."""
    s = silver(spark, data_dir).withColumn("classe", outcome_class())
    agg = s.groupBy(BAND, "classe").agg(
        _rows().alias("rows"), *[_count(is_code(c, 1)).alias(c) for c in codes.SYMPTOMS]
    )
    long = agg.select(
        BAND, "classe", "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("sintoma"), F.col(c).alias("com_sintoma"))
                           for c in codes.SYMPTOMS])).alias("_s"),
    )
    return long.select(BAND, "classe", "_s.sintoma", "rows", "_s.com_sintoma",
                       (F.col("_s.com_sintoma") / F.col("rows")).alias("share"))


def comorbidity_frequency_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and deaths having each comorbidity, by age band, with the death share."""
    s = silver(spark, data_dir)
    aggs = []
    for c in codes.COMORBIDITIES:
        aggs += [_count(is_code(c, 1)).alias(f"{c}__com"), _count(is_code(c, 1) & is_death()).alias(f"{c}__obitos")]
    agg = s.groupBy(BAND).agg(*aggs)
    long = agg.select(
        BAND,
        F.explode(F.array(*[F.struct(F.lit(c).alias("comorbidade"), F.col(f"{c}__com").alias("com"),
                                     F.col(f"{c}__obitos").alias("obitos_com"))
                           for c in codes.COMORBIDITIES])).alias("_c"),
    )
    return long.select(
        BAND, "_c.comorbidade", "_c.com", "_c.obitos_com",
        F.when(F.col("_c.com") > 0, F.col("_c.obitos_com") / F.col("_c.com")).alias("share_obito"),
    )


def symptom_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and deaths per number of reported symptoms, by age band."""
    return silver(spark, data_dir).groupBy(BAND, "QTD_SINTOMAS").agg(
        _rows().alias("rows"), _count(is_death()).alias("obitos")
    )


def vaccination_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, deaths and intensive care by year, state and vaccination status."""
    return silver(spark, data_dir).groupBy(YEAR, STATE, STATUS).agg(
        _rows().alias("rows"), M.MEASURES["obitos"]().alias("obitos"), M.MEASURES["casos_uti"]().alias("casos_uti")
    )


def lab_confirmation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows confirmed by PCR only, antigen only, both or neither, by year and state."""
    pcr, ant = is_code("PCR_SARS2", 1), is_code("AN_SARS2", 1)
    return silver(spark, data_dir).groupBy(YEAR, STATE).agg(
        _count(pcr & ~ant).alias("so_pcr"),
        _count(~pcr & ant).alias("so_antigeno"),
        _count(pcr & ant).alias("ambos"),
        _count(~pcr & ~ant).alias("nenhum"),
    )


def outcome_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often re-delivered notifications change outcome between the first and the
    latest valid copy, per state of the latest copy."""
    valid = valid_rows(bronze(spark, data_dir)).where(F.col("NU_NOTIFIC").isNotNull())
    order = F.struct("ingested_at", "row_id")
    groups = valid.groupBy("NU_NOTIFIC", WEEK).agg(
        _rows().alias("n"),
        F.min_by("EVOLUCAO", order).alias("first_outcome"),
        F.max_by(F.struct("EVOLUCAO", STATE), order).alias("latest"),
    ).where(F.col("n") >= 2)
    first, last = F.col("first_outcome"), F.col("latest.EVOLUCAO")
    death = F.coalesce(last.isin(list(codes.DEATH_CODES)), F.lit(False))
    first_death = F.coalesce(first.isin(list(codes.DEATH_CODES)), F.lit(False))
    return groups.groupBy(F.col(f"latest.{STATE}").alias(STATE)).agg(
        _rows().alias("grupos"),
        _count(~first.eqNullSafe(last)).alias("revisados"),
        _count(death & ~first_death).alias("para_obito"),
    )


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per year, state and week against the previous week of the same year.

    The previous week is read with a one-week range frame over the aggregated series,
    so a missing week gives 0 without a self-join."""
    weekly = M.aggregate(silver(spark, data_dir), [YEAR, STATE, WEEK], ["casos"])
    prev_frame = Window.partitionBy(YEAR, STATE).orderBy(WEEK).rangeBetween(-1, -1)
    prev = F.when(F.col(WEEK) == 1, F.lit(0)).otherwise(F.coalesce(F.sum("casos").over(prev_frame), F.lit(0)))
    out = weekly.withColumn("casos_anterior", prev.cast("long"))
    return out.select(
        YEAR, STATE, WEEK, "casos", "casos_anterior",
        F.when(F.col("casos_anterior") != 0, F.col("casos") / F.col("casos_anterior")).alias("crescimento"),
    )


def top_death_weeks_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the three weeks with most deaths, ties kept. The ranking runs over
    the (state, week) aggregate, which is bounded by the number of states and weeks."""
    weekly = silver(spark, data_dir).groupBy(STATE, WEEK).agg(_count(is_death()).alias("obitos"))
    w = Window.partitionBy(STATE).orderBy(F.col("obitos").desc())
    return weekly.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= 3)


def outcomes_pivot_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths by state, one column per age band (fixed labels, so no
    extra pass to discover pivot values)."""
    band = F.col(BAND)
    cases = [_count((band == b) & is_case()).alias(f"casos_{b}") for b in codes.AGE_BAND_LABELS]
    deaths = [_count((band == b) & is_death()).alias(f"obitos_{b}") for b in codes.AGE_BAND_LABELS]
    return silver(spark, data_dir).groupBy(WEEK, STATE).agg(*cases, *deaths)


def ids_across_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification numbers that survive cleaning in more than one week. Silver holds
    one row per (number, week), so the row count is the number of distinct weeks."""
    s = silver(spark, data_dir).where(F.col("NU_NOTIFIC").isNotNull())
    return (
        s.groupBy("NU_NOTIFIC")
        .agg(_rows().alias("semanas"), F.min(WEEK).alias("primeira"), F.max(WEEK).alias("ultima"),
             _rows().alias("linhas"))
        .where(F.col("semanas") >= 2)
    )


def icu_without_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: intensive care without admission, invasive ventilation without
    intensive care."""
    return silver(spark, data_dir).groupBy(STATE).agg(
        _rows().alias("linhas"),
        _count((F.col("UTI_BIN") == 1) & (F.col("HOSPITALIZADO_BIN") == 0)).alias("uti_sem_internacao"),
        _count((F.col("SUPORT_VEN_BIN") == 1) & (F.col("UTI_BIN") == 0)).alias("ventilacao_sem_uti"),
    )


def _delay_days(df: DataFrame) -> DataFrame:
    """Rows with a readable ISO date, with atraso: whole days to the landing date."""
    return (
        df.withColumn("_date", iso_date("DT_NOTIFIC"))
        .where(F.col("_date").isNotNull())
        .withColumn("atraso", F.datediff(F.to_date("ingested_at"), F.col("_date")))
    )


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay from notification date to landing, per year and state."""
    return _delay_days(silver(spark, data_dir)).groupBy(YEAR, STATE).agg(
        _rows().alias("linhas"),
        F.avg("atraso").alias("media_atraso"),
        F.max("atraso").cast("int").alias("max_atraso"),
        _count(F.col("atraso") > 30).alias("acima_30"),
    )


def approx_delay_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the reporting delay per state
    (bounded-memory sketches, mergeable across partitions)."""
    q = F.percentile_approx("atraso", [0.5, 0.9], 10000)
    out = _delay_days(silver(spark, data_dir)).groupBy(STATE).agg(_rows().alias("linhas"), q.alias("_q"))
    return out.select(STATE, "linhas", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile per state and age band."""
    q = F.percentile_approx("NU_IDADE_N", [0.25, 0.5, 0.75, 0.9], 10000)
    out = silver(spark, data_dir).groupBy(STATE, BAND).agg(_rows().alias("linhas"), q.alias("_q"))
    return out.select(STATE, BAND, "linhas", *[F.col("_q")[i].cast("double").alias(n)
                                                for i, n in enumerate(["p25", "p50", "p75", "p90"])])


# ---------------------------------------------------------------- profiles of landed rows


def approx_distinct_ids_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct notification numbers per raw state value,
    with a HyperLogLog++ sketch (2% relative standard deviation)."""
    return bronze(spark, data_dir).groupBy(STATE).agg(
        _rows().alias("linhas"), F.approx_count_distinct("NU_NOTIFIC", 0.02).cast("double").alias("ids_aprox")
    )


def most_repeated_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty notification numbers found in most landed rows, ties kept."""
    numbers = bronze(spark, data_dir).where(F.col("NU_NOTIFIC").isNotNull())
    top = top_k_with_ties(numbers.groupBy("NU_NOTIFIC").agg(_rows().alias("linhas")), "linhas", 20)
    # Weeks and states are looked up for the numbers kept only. Both domains are small (at most
    # 54 weeks, a few dozen raw state values), so the sets stay bounded even for a placeholder
    # number found in a tenth of all rows, and they combine map-side.
    return numbers.join(top, "NU_NOTIFIC").groupBy("NU_NOTIFIC", "linhas", "rank").agg(
        F.size(F.collect_set(WEEK)).cast("long").alias("semanas"),
        F.size(F.collect_set(STATE)).cast("long").alias("estados"),
    ).select("NU_NOTIFIC", "linhas", "semanas", "estados", "rank")


def state_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state values that are not one of the 27 codes, with a normalised code when
    trimming and upper-casing yields one."""
    st = F.col(STATE)
    anomalies = bronze(spark, data_dir).where(st.isNotNull() & ~st.isin(codes.STATE_CODES))
    normal = F.upper(F.trim(st))
    return anomalies.groupBy(STATE).agg(_rows().alias("linhas")).withColumn(
        "normalizado", F.when(normal.isin(codes.STATE_CODES), normal)
    )


def date_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts of the notification date text per extract file."""
    return bronze(spark, data_dir).groupBy("extract_file", date_layout("DT_NOTIFIC").alias("layout")).agg(
        _rows().alias("linhas")
    )


def duplicate_notification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once among valid rows, and whether the copies differ.

    Copies are all equal exactly when the smallest and largest digest of their source
    columns coincide, so one pass of partial aggregation answers it without a distinct or a
    self-join, and only a few bytes per row are shuffled."""
    valid = valid_rows(bronze(spark, data_dir))
    row = row_digest(codes.SOURCE_COLUMNS)
    return (
        valid.groupBy("NU_NOTIFIC", WEEK)
        .agg(_rows().alias("copies"), F.size(F.collect_set("EVOLUCAO")).cast("long").alias("distinct_outcomes"),
             F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") >= 2)
        .select("NU_NOTIFIC", WEEK, "copies", "distinct_outcomes", (F.col("_lo") != F.col("_hi")).alias("conflicting"))
    )


def null_profile_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of each of the 37 source columns per extract file."""
    agg = bronze(spark, data_dir).groupBy("extract_file").agg(
        _rows().alias("linhas"), *[_count(F.col(c).isNull()).alias(c) for c in codes.SOURCE_COLUMNS]
    )
    long = agg.select(
        "extract_file", "linhas",
        F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("nulos"))
                           for c in codes.SOURCE_COLUMNS])).alias("_n"),
    )
    return long.select("extract_file", "_n.coluna", "linhas", "_n.nulos",
                       (F.col("_n.nulos") / F.col("linhas")).alias("share"))


def invalid_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values outside their allowed sets, per column and value. Each row emits
    only its out-of-set codes, which are then counted with partial aggregation."""
    entries = []
    for c in codes.CODED_COLUMNS:
        allowed = list(codes.ALLOWED_CODES.get(c, codes.DEFAULT_ALLOWED))
        bad = F.col(c).isNotNull() & ~F.col(c).isin(allowed)
        entries.append(F.when(bad, F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor"))))
    bad_codes = bronze(spark, data_dir).select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_b"))
    return bad_codes.groupBy("_b.coluna", "_b.valor").agg(_rows().alias("linhas"))


def week_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose supplied week differs from the epidemiological week of their date."""
    b = bronze(spark, data_dir).withColumn("_date", iso_date("DT_NOTIFIC")).where(
        F.col("_date").isNotNull() & F.col(WEEK).isNotNull()
    )
    b = b.withColumn("semana_data", epi_week(F.col("_date")))
    return b.where(F.col(WEEK) != F.col("semana_data")).select("row_id", "DT_NOTIFIC", WEEK, "semana_data")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: rows landed, valid rows and silver survivors."""
    b = bronze(spark, data_dir)
    landed = b.groupBy("extract_file").agg(_rows().alias("linhas"), _count(is_valid()).alias("validas"))
    survived = to_silver(b).groupBy("extract_file").agg(_rows().alias("sobreviventes"))
    # Both sides hold one row per extract file.
    return landed.join(survived, "extract_file", "left").select(
        "extract_file", "linhas", "validas", F.coalesce("sobreviventes", F.lit(0)).cast("long").alias("sobreviventes")
    )


def late_rows_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: rows, rows with a readable date, rows landing over 90 days late."""
    b = bronze(spark, data_dir).withColumn("_date", iso_date("DT_NOTIFIC"))
    late = F.datediff(F.to_date("ingested_at"), F.col("_date")) > 90
    return b.groupBy("extract_file").agg(
        _rows().alias("linhas"), _count(F.col("_date").isNotNull()).alias("com_data"), _count(late).alias("atrasadas")
    )


def case_fatality_by_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths over cases plus deaths per year, age band and vaccination status, to
    compare severity across vaccination levels; NULL when the group has neither."""
    out = M.aggregate(silver(spark, data_dir), [YEAR, BAND, STATUS], ["casos", "obitos"])
    total = F.col("casos") + F.col("obitos")
    return out.withColumn("letalidade", F.when(total > 0, F.col("obitos") / total))


def weekly_outcomes_normalised_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths by state and age band with state text trimmed and
    upper-cased when that gives one of the 27 codes, so ' SP' and 'sp' count with 'SP';
    values that do not normalise to a code form one NULL state group."""
    normal = F.upper(F.trim(F.col(STATE)))
    s = silver(spark, data_dir).withColumn("UF", F.when(normal.isin(codes.STATE_CODES), normal))
    return M.aggregate(s, [WEEK, "UF", BAND], ["casos", "obitos"])


def severity_by_comorbidity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, deaths and intensive care by age band and number of comorbidities, with
    death and intensive-care shares: how risk grows with accumulated conditions."""
    out = silver(spark, data_dir).groupBy(BAND, "QTD_COMORBIDADES").agg(
        _rows().alias("linhas"), M.MEASURES["obitos"]().alias("obitos"), M.MEASURES["casos_uti"]().alias("casos_uti")
    )
    return out.withColumns({
        "share_obito": F.col("obitos") / F.col("linhas"),
        "share_uti": F.col("casos_uti") / F.col("linhas"),
    })


def age_distribution_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per outcome class and five-year age group (0-4, 5-9, ... 120)."""
    s = silver(spark, data_dir).select(
        outcome_class().alias("classe"), (F.floor(F.col("NU_IDADE_N") / 5) * 5).cast("int").alias("idade_de")
    )
    return s.groupBy("classe", "idade_de").agg(_rows().alias("linhas"))
