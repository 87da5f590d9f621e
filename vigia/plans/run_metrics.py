"""Run-metrics jobs over text reports and JSON run records.

Repeated runs of one configuration share a prefix; a run is ``<prefix>_exec<NNN>``.
Means over runs divide by the number of runs found, so a run that lacks a metric, or
holds text for it, counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vigia.functions.reports import line_count
from vigia.functions.runs import prefix_parts, report_kind, run_parts, top_level
from vigia.operators.run_metrics import (
    RUN_RANGE,
    filter_numeric_metrics,
    mean_across_runs,
    select_run_range,
)
from vigia.session import checkpoint_dir, fresh_dir, table_path
from vigia.sinks.json import sink_run_json, sink_summary_json
from vigia.sources import reports as RS
from vigia.sources import run_records as RR
from vigia.sources.files import scan_folder


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.report_files(spark.read.parquet(table_path(data_dir, "report_files")))


def _run_files(spark: SparkSession, data_dir: str, table: str = "run_records") -> DataFrame:
    RR.allow_repeated_keys(spark)
    return RR.run_files(spark.read.parquet(table_path(data_dir, table)))


# ---------------------------------------------------------------- text reports


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level .txt reports as ordered lines."""
    return RS.report_lines(_reports(spark, data_dir))


def report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed key-value records of every report."""
    return RS.typed_records(RS.report_lines(_reports(spark, data_dir)))


def report_text_to_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert each report into one JSON object (numbers as numbers, text as strings,
    non-ASCII unescaped, an empty report as ``{}``) written as the file ``<name>.json``;
    returns the typed records."""
    reports = _reports(spark, data_dir)
    checkpoint_dir(spark)
    records = RS.typed_records(RS.report_lines(reports)).checkpoint()  # parsed once for both uses
    sink_run_json(reports, records, out_dir or fresh_dir(spark, "report_json"))
    return records


def _report_runs(reports: DataFrame) -> DataFrame:
    """Reports that are runs 1 to 5 of a prefix, empty ones included, with their
    prefix and run next to the body."""
    r = reports.withColumn("_r", run_parts(F.col("file_name"))).where(F.col("_r").isNotNull())
    return select_run_range(r.select("file_name", "body", "_r.prefix", "_r.run"))


def reports_to_run_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """From text reports to per-prefix metric means over runs 1 to 5, in one job.
    The prefix is read back from each record's file name, so no join with the run
    list is needed to attach it."""
    runs = _report_runs(_reports(spark, data_dir))
    records = RS.typed_records(RS.report_lines(runs))
    values = records.where(F.col("kind").isin("long", "double")).select(
        run_parts(F.col("file_name"))["prefix"].alias("prefix"), "key",
        F.coalesce(F.col("long_value").cast("double"), F.col("double_value")).alias("value"),
    )
    return mean_across_runs(runs, values)


def metric_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric keys per report kind, with how often each value kind occurs."""
    records = report_records(spark, data_dir).withColumn("kind_report", report_kind(F.col("file_name")))
    return records.groupBy(F.col("kind_report").alias("kind"), "key").agg(
        F.count(F.lit(1)).alias("arquivos"),
        F.count_if(F.col("kind") == "long").alias("longs"),
        F.count_if(F.col("kind") == "double").alias("doubles"),
        F.count_if(F.col("kind") == "text").alias("textos"),
    )


def report_parse_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: lines, arrow lines, repeated key lines, final text values and
    whether the body holds a CR.

    One aggregate per (report, key) gives the key's line count and final kind, a
    second per report sums them; the line count and CR flag come from the body
    itself, so the only join is between two one-row-per-report tables."""
    reports = _reports(spark, data_dir)
    typed = RS.type_metric_values(RS.extract_key_values(RS.report_lines(reports)))
    per_key = typed.groupBy("file_name", "key").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("kind", "line_no").alias("_kind")
    )
    per_report = per_key.groupBy("file_name").agg(
        F.sum("_n").alias("com_seta"), F.count(F.lit(1)).alias("_keys"), F.count_if(F.col("_kind") == "text").alias("textos")
    )
    base = reports.select("file_name", line_count(F.col("body")).cast("long").alias("linhas"),
                          F.col("body").contains("\r").alias("crlf"))
    out = base.join(per_report, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_name", "linhas",
        F.coalesce(F.col("com_seta").cast("long"), zero).alias("com_seta"),
        F.coalesce((F.col("com_seta") - F.col("_keys")).cast("long"), zero).alias("repetidas"),
        F.coalesce(F.col("textos"), zero).alias("textos"),
        "crlf",
    )


def report_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stage durations listed in reports: keys 'Stage <n> duration' with an
    integer value."""
    pattern = r"^Stage (\d+) duration$"
    records = report_records(spark, data_dir).where(F.col("key").rlike(pattern) & (F.col("kind") == "long"))
    return records.select(
        "file_name", (F.regexp_extract("key", pattern, 1)).try_cast("int").alias("stage"),
        F.col("long_value").alias("duracao_ms"),
    )


def speedup_by_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean elapsed time per core count for the same report kind, dataset and memory
    tag, and the speedup over one core."""
    means = reports_to_run_means(spark, data_dir).where(F.col("key") == "elapsedTime")
    decoded = means.withColumn("_p", prefix_parts(F.col("prefix"))).where(F.col("_p.kind").isNotNull())
    grouped = decoded.groupBy(
        F.col("_p.kind").alias("kind"), F.col("_p.dataset").alias("dataset"),
        F.col("_p.tag").alias("tag"), F.col("_p.cores").alias("cores"),
    ).agg(F.avg("mean").alias("media_ms"))
    config = Window.partitionBy("kind", "dataset", "tag")
    one_core = F.max(F.when(F.col("cores") == 1, F.col("media_ms"))).over(config)
    return grouped.withColumn(
        "speedup", F.when(F.col("media_ms") != 0, one_core / F.col("media_ms"))
    )


# ---------------------------------------------------------------- run identity


def decode_run_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run file of the report and record folders with prefix, run number and the
    configuration decoded from the prefix."""
    def runs(table: str, suffix: str, source: str) -> DataFrame:
        files = spark.read.parquet(table_path(data_dir, table)).where(top_level(F.col("path"), suffix))
        r = files.select(F.lit(source).alias("source"), F.col("path").alias("file_name"),
                         run_parts(F.col("path")).alias("_r"))
        return r.where(F.col("_r").isNotNull())

    both = runs("report_files", ".txt", "report").unionByName(runs("run_records", ".json", "record"))
    return both.select(
        "source", "file_name", F.col("_r.prefix").alias("prefix"), F.col("_r.run").alias("run"),
        prefix_parts(F.col("_r.prefix")).alias("_p"),
    ).select("source", "file_name", "prefix", "run", "_p.kind", "_p.dataset", "_p.cores", "_p.tag")


# ---------------------------------------------------------------- JSON run records


def scan_run_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid run record flattened to (file_name, key, kind, number, text)."""
    return RR.entries(_run_files(spark, data_dir)).select("file_name", "key", "kind", "number", "text")


def _valid_runs(files: DataFrame) -> DataFrame:
    """Run files 1 to 5 whose body is one valid JSON object."""
    return select_run_range(files).where(F.col("doc").isNotNull())


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_runs(_run_files(spark, data_dir))


def _means(files: DataFrame) -> DataFrame:
    """Mean of each numeric metric per prefix; the files are parsed once for both uses."""
    checkpoint_dir(files.sparkSession)
    counted = _valid_runs(files).select("file_name", "prefix", "run", "doc").checkpoint()
    return mean_across_runs(counted, _numeric(counted))


def _numeric(counted: DataFrame) -> DataFrame:
    return filter_numeric_metrics(RR.entries(counted))


def numeric_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric values (booleans as 1 or 0) of counted run records, as doubles."""
    return _numeric(_counted(spark, data_dir))


def mean_metrics_across_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of each numeric metric over runs 1 to 5 per prefix, dividing by the runs
    found. Writes ``<prefix>_media.json`` (key to mean) per prefix with counted runs and
    the list of rejected files apart; returns (prefix, key, mean, n_runs)."""
    checkpoint_dir(spark)
    counted = _counted(spark, data_dir).select("file_name", "prefix", "run", "doc").checkpoint()
    means = mean_across_runs(counted, _numeric(counted)).checkpoint()
    out_dir = out_dir or fresh_dir(spark, "run_means")
    sink_summary_json(counted, means, f"{out_dir}/summaries")
    invalid_run_files(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/rejected_files")
    return means


def invalid_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level .json files (summaries included) whose body is not one JSON object."""
    RR.allow_repeated_keys(spark)
    files = RR.json_files(spark.read.parquet(table_path(data_dir, "run_records")))
    return files.where(F.col("motivo").isNotNull()).select("file_name", "motivo")


def run_missing_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run numbers 1 to 5 without a run file, for every prefix with some run file."""
    files = spark.read.parquet(table_path(data_dir, "run_records")).where(top_level(F.col("path"), ".json"))
    runs = files.select(run_parts(F.col("path")).alias("_r")).where(F.col("_r").isNotNull()).select("_r.prefix", "_r.run")
    expected = runs.select("prefix").distinct().select(
        "prefix", F.explode(F.sequence(F.lit(RUN_RANGE[0]), F.lit(RUN_RANGE[1]))).alias("run")
    )
    return expected.join(runs, ["prefix", "run"], "left_anti")


def metric_spread_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and population standard deviation of each numeric
    metric over counted runs 1 to 5 per prefix."""
    return _numeric(_counted(spark, data_dir)).groupBy("prefix", "key").agg(
        F.count(F.lit(1)).alias("valores"), F.min("value").alias("minimo"), F.max("value").alias("maximo"),
        F.stddev_pop("value").alias("desvio"),
    )


def stage_duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each listed stage duration over runs 1 to 5 of a report prefix: runs
    listing it, minimum, maximum, mean and population standard deviation (ms)."""
    pattern = r"^Stage (\d+) duration$"
    records = RS.typed_records(RS.report_lines(_report_runs(_reports(spark, data_dir))))
    stages = records.where(F.col("key").rlike(pattern) & (F.col("kind") == "long"))
    return stages.groupBy(
        run_parts(F.col("file_name"))["prefix"].alias("prefix"),
        F.regexp_extract("key", pattern, 1).try_cast("int").alias("stage"),
    ).agg(
        F.count(F.lit(1)).alias("execucoes"), F.min("long_value").alias("minimo"), F.max("long_value").alias("maximo"),
        F.avg("long_value").alias("media"), F.stddev_pop("long_value").alias("desvio"),
    )


def publish_run_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports as JSON files, and the means of repeated runs computed from those files.

    ``<report>.json`` and ``<prefix>_media.json`` lie in one new folder, where a mean takes the
    place of a report of the same name. JSON has no infinite numbers, so they are left out.
    Returns the folder read back, one row per file and key."""
    out_dir = out_dir or fresh_dir(spark, "run_summaries")
    reports = _reports(spark, data_dir)
    checkpoint_dir(spark)
    records = RS.typed_records(RS.report_lines(reports)).checkpoint()
    infinite = F.abs("double_value") == float("inf")
    sink_run_json(reports, records.where(~F.coalesce(infinite, F.lit(False))), out_dir)
    means = _means(RR.run_files(scan_folder(spark, out_dir, ".json"))).where(F.abs("mean") < float("inf")).checkpoint()
    sink_summary_json(means, means, out_dir)
    published = RR.entries(RR.json_files(scan_folder(spark, out_dir, ".json")))
    return published.select("file_name", "key", "number", "text")


# ---------------------------------------------------------------- sweeps over configurations

#: A change of a mean by more than this share is reported, beyond what rounding explains.
NOTABLE_CHANGE = 0.2
ROUNDING = 1e-9


def _sweep_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric per decoded configuration; the spellings of one configuration
    are averaged."""
    means = _means(_run_files(spark, data_dir, "sweep_records"))
    decoded = means.select(prefix_parts(F.col("prefix")).alias("p"), "key", "mean").select("p.*", "key", "mean")
    known = decoded.where("kind is not null and cores is not null and tag is not null")
    return known.groupBy("kind", "dataset", "cores", "tag", "key").agg(F.avg("mean").alias("mean"))


def run_metric_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics whose mean changes by more than 20% from one memory size (eixo 'tag') or core
    count (eixo 'cores') to the next one measured, all else equal."""
    means = _sweep_means(spark, data_dir)
    cores, tag = (Window.partitionBy("kind", "dataset", "key", fixed).orderBy(moving)
                  for fixed, moving in (("tag", "cores"), ("cores", "tag")))

    def step(axis: str, fixed: str, order: WindowSpec) -> Column:
        return F.struct(
            F.lit(axis).alias("eixo"), F.col(fixed).alias("fixo"), F.lag(axis).over(order).alias("de"),
            F.col(axis).alias("para"), F.lag("mean").over(order).alias("antes"), F.col("mean").alias("depois"))

    steps = means.select("kind", "dataset", "key", step("tag", "cores", tag).alias("a"), step("cores", "tag", cores).alias("b"))
    pairs = steps.select("kind", "dataset", "key", F.explode(F.array("a", "b")).alias("s")).select("kind", "dataset", "key", "s.*")
    before, after = F.col("antes"), F.col("depois")
    changed = pairs.where("de is not null").withColumn("variacao", F.when(before != 0, (after - before) / F.abs(before)))
    return changed.where((F.abs("variacao") > NOTABLE_CHANGE + ROUNDING) | ((before == 0) & (after != 0)))


def serial_share_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time split into a part that more cores do not shorten and one they share.

    Fits serial + parallel / cores to the mean elapsed times of a dataset and memory size by
    least squares; needs two core counts."""
    times = _sweep_means(spark, data_dir).where("key = 'elapsedTime' and cores <> 0")
    share = F.lit(1.0) / F.col("cores")
    fitted = times.groupBy("kind", "dataset", "tag").agg(
        F.count("*").alias("configuracoes"), F.regr_intercept("mean", share).alias("serial_ms"),
        F.regr_slope("mean", share).alias("paralelo_ms"),
    ).where("configuracoes >= 2")
    total = F.col("serial_ms") + F.col("paralelo_ms")
    return fitted.withColumn("fracao_serial", F.when(total != 0, F.col("serial_ms") / total))
