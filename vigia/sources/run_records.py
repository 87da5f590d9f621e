"""JSON run records: one JSON object of metric name to value per run file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.json_text import is_one_json_value
from vigia.functions.runs import run_parts, top_level
from vigia.sources.files import read_folder

# Keep the last occurrence of a repeated key instead of rejecting the record.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_WS = r"(?U)^\s+|\s+$"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Parse JSON records with last-wins semantics for repeated keys."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def _kind(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return (
        F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "long")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "double")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "STRING", "text")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def json_files(files: DataFrame) -> DataFrame:
    """Top-level ``.json`` files, parsed: (file_name, modified_at, body, doc, motivo).

    doc is the parsed variant when the body is exactly one JSON object, else NULL;
    motivo says why not: 'empty', 'not_object' or 'invalid'. A repeated key keeps its
    last value (the session is set to allow repeated keys when parsing)."""
    allow_repeated_keys(files.sparkSession)
    body = F.regexp_replace(F.col("body"), _WS, "")
    doc = F.try_parse_json(body)
    valid = is_one_json_value(body) & doc.isNotNull()
    is_object = valid & body.startswith("{")
    motivo = F.when(body == "", "empty").when(~valid, "invalid").when(~is_object, "not_object")
    return files.where(top_level(F.col("path"), ".json")).select(
        F.col("path").alias("file_name"), "modified_at", "body",
        F.when(is_object, doc).alias("doc"), motivo.alias("motivo"),
    )


def run_files(files: DataFrame) -> DataFrame:
    """Run-record files with their prefix and run: json_files plus (prefix, run)."""
    parsed = json_files(files).withColumn("_r", run_parts(F.col("file_name")))
    return parsed.where(F.col("_r").isNotNull()).select(
        "*", F.col("_r.prefix").alias("prefix"), F.col("_r.run").alias("run")
    ).drop("_r")


def entries(runs: DataFrame) -> DataFrame:
    """One row per top-level key of each valid record: file_name, for run files prefix and
    run, and (key, kind, number, text). number holds numbers and booleans (1 or 0)."""
    identity = [c for c in ("file_name", "prefix", "run") if c in runs.columns]
    exploded = runs.where(F.col("doc").isNotNull()).select(
        *identity,
        F.explode(F.col("doc").cast("map<string,variant>")).alias("key", "value"),
    )
    kind = _kind(F.col("value"))
    return exploded.select(
        *identity, "key", kind.alias("kind"),
        F.when(kind.isin("long", "double", "boolean"), F.try_variant_get("value", "$", "double")).alias("number"),
        F.when(kind == "text", F.try_variant_get("value", "$", "string")).alias("text"),
    )


def scan_run_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON run records directly in ``folder``, flattened to one row per file and
    top-level key (see ``entries``)."""
    allow_repeated_keys(spark)
    return entries(run_files(read_folder(spark, folder, ".json")))
