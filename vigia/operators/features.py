"""Derived notification features as DataFrame transforms (``df.transform(...)``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigia.functions import codes
from vigia.functions.features import (
    age_band,
    count_flags,
    indicator,
    is_case,
    is_death,
    notification_year,
    outcome_class,
    vaccination_status,
)

CARE_INDICATORS = {"HOSPITALIZADO_BIN": "HOSPITAL", "UTI_BIN": "UTI", "SUPORT_VEN_BIN": "SUPORT_VEN"}


def derive_year(df: DataFrame) -> DataFrame:
    """ANO: year of a readable ISO notification date, else NULL."""
    return df.withColumn("ANO", notification_year())


def derive_age_band(df: DataFrame, bands: Sequence[tuple[int, int, str]] = tuple(codes.AGE_BANDS),
                    default: str = codes.AGE_BAND_DEFAULT) -> DataFrame:
    """FAIXA_ETARIA from ``(lower, upper, label)`` bands; anything else is ``default``."""
    return df.withColumn("FAIXA_ETARIA", age_band("NU_IDADE_N", bands, default))


def count_symptoms(df: DataFrame, columns: Sequence[str] = tuple(codes.SYMPTOMS)) -> DataFrame:
    """QTD_SINTOMAS: how many symptom codes equal 1."""
    return df.withColumn("QTD_SINTOMAS", count_flags(columns))


def count_comorbidities(df: DataFrame, columns: Sequence[str] = tuple(codes.COMORBIDITIES)) -> DataFrame:
    """QTD_COMORBIDADES: how many comorbidity codes equal 1."""
    return df.withColumn("QTD_COMORBIDADES", count_flags(columns))


def derive_care_indicators(df: DataFrame) -> DataFrame:
    """HOSPITALIZADO_BIN, UTI_BIN, SUPORT_VEN_BIN: 1 for code 1, else 0."""
    return df.withColumns({name: indicator(source) for name, source in CARE_INDICATORS.items()})


def derive_vaccination_status(df: DataFrame) -> DataFrame:
    """VAC_COV_STATUS by the first matching vaccination rule."""
    return df.withColumn("VAC_COV_STATUS", vaccination_status())


def classify_outcome(df: DataFrame) -> DataFrame:
    """Outcome predicates: caso (1 or 9), obito (2 or 3) and classe ('caso', 'obito',
    'outro')."""
    return df.withColumns({"caso": is_case(), "obito": is_death(), "classe": outcome_class()})


def add_features(df: DataFrame) -> DataFrame:
    """The eight derived columns of silver, in order."""
    return (
        df.transform(derive_year).transform(derive_age_band).transform(count_symptoms).transform(count_comorbidities)
        .transform(derive_care_indicators).transform(derive_vaccination_status)
    )
