"""Bronze to silver: validate, deduplicate, derive features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigia.operators.features import add_features
from vigia.operators.quality import keep_latest, valid_rows


def clean_notifications(bronze: DataFrame) -> DataFrame:
    """Silver: valid rows, one per (NU_NOTIFIC, SEM_NOT) - the latest landed copy -
    with the eight derived columns appended.

    Filters run before deduplication, so an invalid copy never displaces a valid one.
    Every input column is kept unchanged."""
    return add_features(keep_latest(valid_rows(bronze)))
