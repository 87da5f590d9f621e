"""Notification extracts into the bronze contract.

Bronze keeps every landed row, duplicates and invalid rows included, with the 37
required source columns typed (three text columns, 34 32-bit integer codes) after the
landing columns. Extra columns pass through after them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions import codes

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_DATELIKE = (T.DateType, T.TimestampType, T.TimestampNTZType)


class BronzeContractError(ValueError):
    """An extract lacks a required column or holds a column of an unusable type."""


def _as_int(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, _INTEGRAL):
        return c.try_cast("int") if isinstance(dtype, T.LongType) else c.cast("int")
    if isinstance(dtype, _DATELIKE):
        raise BronzeContractError(f"column {name} holds {dtype.simpleString()}, expected a code")
    # Text or fractional input: whole numbers become codes, anything else NULL.
    as_double = (c.cast("string")).try_cast("double")
    return F.when(as_double == F.floor(as_double), as_double.try_cast("int"))


def conform_bronze(df: DataFrame) -> DataFrame:
    """Cast one extract to the bronze contract.

    A missing symptom, comorbidity or dose column is added as all NULL; any other
    missing required column is an error."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in codes.SOURCE_COLUMNS if c not in present]
    fatal = [c for c in missing if c not in codes.OPTIONAL_COLUMNS]
    if fatal:
        raise BronzeContractError(f"required columns missing: {', '.join(fatal)}")
    typed: list[Column] = []
    for name in codes.SOURCE_COLUMNS:
        if name not in present:
            kind = "string" if name in codes.TEXT_COLUMNS else "int"
            typed.append(F.lit(None).cast(kind).alias(name))
        elif name in codes.TEXT_COLUMNS:
            typed.append(F.col(name).cast("string").alias(name))
        else:
            typed.append(_as_int(name, present[name]).alias(name))
    landing = [F.col(c) for c in codes.LANDING_COLUMNS if c in present]
    extra = [F.col(c) for c in df.columns if c not in codes.SOURCE_COLUMNS and c not in codes.LANDING_COLUMNS]
    return df.select(*landing, *typed, *extra)


def scan_parquet_extracts(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read one or more Parquet extracts as one bronze table (UNION ALL).

    Each extract is conformed on its own before the union, so extracts whose footers
    disagree on types or optional columns still combine. A missing path is an error."""
    if isinstance(paths, str):
        paths = [paths]
    frames = [conform_bronze(spark.read.parquet(p)) for p in paths]
    if not frames:
        raise ValueError("no extract paths given")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
