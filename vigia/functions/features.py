"""Per-row derived features of a notification, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.dates import iso_date


def is_code(column: str | Column, code: int) -> Column:
    """True only when the code equals ``code``; NULL and other codes are false."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c == F.lit(code), F.lit(False))


def indicator(column: str | Column, code: int = 1) -> Column:
    """1 when the code equals ``code``, else 0 (NULL included)."""
    return is_code(column, code).cast("int")


def count_flags(columns: Iterable[str], code: int = 1) -> Column:
    """How many of ``columns`` hold ``code`` (an int, never NULL)."""
    return reduce(lambda a, b: a + b, [indicator(c, code) for c in columns])


def in_codes(column: str, values: Sequence[int]) -> Column:
    """True when the code is one of ``values``; NULL is false."""
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def is_case() -> Column:
    """Outcome counted as a case: cure or ignored. Deaths are not cases."""
    return in_codes("EVOLUCAO", codes.CASE_CODES)


def is_death() -> Column:
    """Outcome counted as a death, from the disease or from other causes."""
    return in_codes("EVOLUCAO", codes.DEATH_CODES)


def outcome_class() -> Column:
    """'obito' for deaths, 'caso' for cases, 'outro' for any other code."""
    return F.when(is_death(), "obito").when(is_case(), "caso").otherwise("outro")


def age_band(
    column: str = "NU_IDADE_N",
    bands: Sequence[tuple[int, int, str]] = tuple(codes.AGE_BANDS),
    default: str = codes.AGE_BAND_DEFAULT,
) -> Column:
    """Label of the first band with ``lower <= age < upper``; the default otherwise,
    NULL and negative ages included."""
    age = F.col(column)
    expr = None
    for lower, upper, label in bands:
        cond = (age >= lower) & (age < upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def vaccination_status() -> Column:
    """First matching rule; comparisons use SQL three-valued logic, so a NULL dose
    never satisfies 'not 1'."""
    vac, d1, d2, ref = (F.col(c) for c in codes.VACCINATION)
    return (
        F.when(vac == 2, "nao_vacinado")
        .when((vac == 1) & (d1 == 1) & (d2 != 1), "parcial")
        .when((vac == 1) & (d2 == 1) & (ref != 1), "completo")
        .when((vac == 1) & (ref == 1), "reforco")
        .otherwise("ignorado")
    )


def notification_year(column: str = "DT_NOTIFIC") -> Column:
    """Calendar year of a readable ISO notification date, else NULL."""
    return F.year(iso_date(column))
