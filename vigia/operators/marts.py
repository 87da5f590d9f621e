"""Weekly gold marts: measure definitions, mart specifications and aggregation.

All fifteen measures are additive counts or sums and every mart's keys are a subset of
the vaccination mart's keys. So a batch that publishes several marts aggregates silver
once at the finest grain (the base aggregate) and derives each mart by re-summing that
small table, instead of scanning and deduplicating the notifications once per mart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.features import is_case, is_code, is_death

K = codes.MART_KEYS


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0).cast("long"))


def _count(cond: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(cond())


# Measure name -> aggregate expression over silver rows. Every measure is a non-NULL long.
MEASURES: dict[str, Callable[[], Column]] = {
    "casos": _count(is_case),
    "obitos": _count(is_death),
    "sintomas_totais": lambda: _sum("QTD_SINTOMAS"),
    "casos_dispneia": _count(lambda: is_code("DISPNEIA", 1)),
    "casos_sat_baixa": _count(lambda: is_code("SATURACAO", 1)),
    "casos_com_comorb": _count(lambda: F.col("QTD_COMORBIDADES") > 0),
    "casos_sem_comorb": _count(lambda: F.col("QTD_COMORBIDADES") == 0),
    "obitos_com_comorb": _count(lambda: (F.col("QTD_COMORBIDADES") > 0) & is_death()),
    "obitos_sem_comorb": _count(lambda: (F.col("QTD_COMORBIDADES") == 0) & is_death()),
    "internacoes": lambda: _sum("HOSPITALIZADO_BIN"),
    "casos_uti": lambda: _sum("UTI_BIN"),
    "casos_suporte_ven": lambda: _sum("SUPORT_VEN_BIN"),
    "obitos_em_uti": _count(lambda: is_death() & (F.col("UTI_BIN") == 1)),
    "confirmados_pcr": _count(lambda: is_code("PCR_SARS2", 1)),
    "confirmados_antigeno": _count(lambda: is_code("AN_SARS2", 1)),
}


@dataclass(frozen=True)
class MartSpec:
    """A published mart: its grouping keys, measures and optional output order."""

    keys: Sequence[str]
    measures: Sequence[str]
    sort_by: Sequence[str] = ()


MARTS: dict[str, MartSpec] = {
    "ouro_principal": MartSpec(K, ["casos", "obitos"], sort_by=[codes.WEEK]),
    "ouro_sintomas": MartSpec(
        K, ["casos", "obitos", "sintomas_totais", "casos_dispneia", "casos_sat_baixa"]
    ),
    "ouro_comorb": MartSpec(
        K, ["casos_com_comorb", "casos_sem_comorb", "obitos_com_comorb", "obitos_sem_comorb"]
    ),
    "ouro_internacao": MartSpec(
        K, ["internacoes", "casos_uti", "casos_suporte_ven", "obitos_em_uti"]
    ),
    "ouro_testes": MartSpec([codes.WEEK, codes.STATE], ["confirmados_pcr", "confirmados_antigeno"]),
    "ouro_vacinacao": MartSpec([*K, codes.STATUS], ["casos", "obitos", "internacoes", "casos_uti"]),
}

# The marts the batch job publishes by default; the vaccination mart is opt-in.
DEFAULT_PUBLISHED = ["ouro_principal", "ouro_sintomas", "ouro_comorb", "ouro_internacao", "ouro_testes"]

# Finest grain: every mart's keys are a subset of these.
BASE_KEYS = [*K, codes.STATUS]


def aggregate(silver: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group silver by ``keys`` and compute ``measures``; only groups with rows appear."""
    return silver.groupBy(*keys).agg(*[MEASURES[m]().alias(m) for m in measures])


def mart(silver: DataFrame, name: str) -> DataFrame:
    """One mart computed straight from silver (one scan, one aggregate)."""
    spec = MARTS[name]
    out = aggregate(silver, spec.keys, spec.measures)
    return out.orderBy(*spec.sort_by) if spec.sort_by else out


def base_aggregate(silver: DataFrame) -> DataFrame:
    """All fifteen measures at the finest grain, for deriving several marts."""
    return aggregate(silver, BASE_KEYS, list(MEASURES))


def mart_from_base(base: DataFrame, name: str) -> DataFrame:
    """Re-sum the base aggregate to one mart's keys."""
    spec = MARTS[name]
    return base.groupBy(*spec.keys).agg(*[F.sum(m).cast("long").alias(m) for m in spec.measures])


def long_form(df: DataFrame, name: str) -> DataFrame:
    """A mart as rows of (mart, SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, measure, value);
    FAIXA_ETARIA is NULL for marts without an age band."""
    spec = MARTS[name]
    band = F.col(codes.BAND) if codes.BAND in spec.keys else F.lit(None).cast("string")
    ids = [F.lit(name).alias("mart"), F.col(codes.WEEK), F.col(codes.STATE), band.alias(codes.BAND)]
    stacked = df.select(
        *ids,
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value"))
                           for m in spec.measures])).alias("_m"),
    )
    return stacked.select("mart", codes.WEEK, codes.STATE, codes.BAND, "_m.measure", "_m.value")
