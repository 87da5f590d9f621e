"""Notification date text: layouts, readable dates and epidemiological weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-mm-dd alone, or followed by a space and a time of day.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?$"
DAY_MONTH_YEAR = r"^\d{2}/\d{2}/\d{4}$"


def _text(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def iso_date(column: str | Column = "DT_NOTIFIC") -> Column:
    """The date of a valid ``yyyy-mm-dd`` text, alone or followed by a space and a time;
    NULL for anything else, impossible dates included."""
    text = _text(column)
    shaped = text.rlike(ISO_DATE) | text.rlike(ISO_DATE_TIME)
    return F.when(shaped, F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).cast("date"))


def dmy_date(column: str | Column = "DT_NOTIFIC") -> Column:
    """The date of a valid ``dd/mm/yyyy`` text, else NULL."""
    text = _text(column)
    return F.when(text.rlike(DAY_MONTH_YEAR), F.try_to_timestamp(text, F.lit("dd/MM/yyyy")).cast("date"))


def date_layout(column: str | Column = "DT_NOTIFIC") -> Column:
    """'null', 'iso', 'iso_time', 'dmy' or 'invalid'."""
    text = _text(column)
    valid_iso = iso_date(text).isNotNull()
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(ISO_DATE) & valid_iso, "iso")
        .when(text.rlike(ISO_DATE_TIME) & valid_iso, "iso_time")
        .when(dmy_date(text).isNotNull(), "dmy")
        .otherwise("invalid")
    )


def epi_week(date: Column) -> Column:
    """Epidemiological week (1 to 53) of a date.

    Weeks run Sunday to Saturday; week 1 of a year is the week holding 4 January, and
    days before it belong to the last week of the previous year. A Sunday-to-Saturday
    week holds 4 January exactly when its Wednesday falls on 1 to 7 January, so the
    week belongs to the year of its Wednesday and is numbered from that day of year."""
    # dayofweek: Sunday 1 .. Saturday 7, so Wednesday is day 4 of the week.
    wednesday = F.date_add(date, 4 - F.dayofweek(date))
    return (F.floor((F.dayofyear(wednesday) - 1) / 7) + 1).cast("int")
