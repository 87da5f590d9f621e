"""Tests of JSON text that do not depend on what it holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, with nothing after it.

    Spark's JSON functions ignore what follows the first value. Only a single value stays
    valid both as the one element of an array and as the value of an object's key. Names
    and strings in single quotes are accepted, as by those functions."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))
