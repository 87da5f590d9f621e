"""Alerts while a recorded run has stopped logging, from event-log lines as they land.

A run's events are kept as spans of time in which it logged without a long pause. Each micro-batch
logs the spans of its own lines, and spans that come near each other are joined when they are read,
so the order in which files arrive does not matter and what is kept grows with the number of
pauses, not of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigia.sources.event_logs import events
from vigia.streaming.changelog import ANY_AGE, BATCH_SIZE, compact, log_changes, read_changes
from vigia.streaming.reports import LINE_SCHEMA

#: Milliseconds without an event after which a run has stalled.
SILENCE = 30_000
END = "SparkListenerApplicationEnd"
#: Where the time of each event lies.
TIMES = {
    "SparkListenerApplicationStart": ["Timestamp"],
    END: ["Timestamp"],
    "SparkListenerJobStart": ["Submission Time"],
    "SparkListenerJobEnd": ["Completion Time"],
    "SparkListenerStageCompleted": ["Stage Info", "Completion Time"],
    "SparkListenerTaskStart": ["Task Info", "Launch Time"],
    "SparkListenerTaskEnd": ["Task Info", "Finish Time"],
}


def event_times(lines: DataFrame) -> DataFrame:
    """(app_id, start, end, ended): each event that has a time or ends a run, as a span of no length."""

    def field(path: list[str]) -> Column:
        found = F.col("e")
        for name in path:
            found = found[name]
        return found

    kind = F.col("e.Event")
    time = F.coalesce(*[F.when(kind == name, field(path)) for name, path in TIMES.items()])
    found = events(lines, list(TIMES)).select("app_id", time.alias("start"), time.alias("end"), (kind == END).alias("ended"))
    return found.where("start is not null or ended")


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of a run that lie within ``SILENCE`` of each other as one."""
    in_order = Window.partitionBy("app_id").orderBy("start", "end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    paused = F.coalesce(F.col("start") - F.max("end").over(earlier) > SILENCE, F.lit(False))
    return (
        spans.withColumn("paused", paused.cast("int"))
        .withColumn("span", F.sum("paused").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("app_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("ended").alias("ended"))
        .drop("span")
    )


def stall_alerts(spans: DataFrame) -> DataFrame:
    """(app_id, desde, ate, duracao_ms): every pause of more than ``SILENCE``.

    The alert of a run that has not ended is open, without an end, while the latest event of any
    run is more than ``SILENCE`` past its own last one."""
    run = Window.partitionBy("app_id")
    now = spans.select(F.max("end")).scalar()
    until = F.lead("start").over(run.orderBy("start"))
    silent = F.col("until").isNotNull() | (~F.col("over") & (F.col("now") - F.col("end") > SILENCE))
    return (
        joined_spans(spans).withColumns({"until": until, "over": F.max("ended").over(run), "now": now})
        .where(F.col("end").isNotNull() & silent)
        .select(
            "app_id",
            F.timestamp_millis("end").alias("desde"),
            F.timestamp_millis("until").alias("ate"),
            (F.col("until") - F.col("end")).alias("duracao_ms"),
        )
    )


def start_stall_watch(spark: SparkSession, lines_dir: str, table_dir: str, checkpoint_dir: str,
                      bytes_per_batch: int = BATCH_SIZE, available_now: bool = True) -> StreamingQuery:
    """Follow event-log lines that land as Parquet files of (path, line_no, line). A restart
    neither repeats nor loses a line."""
    lines = spark.readStream.schema(LINE_SCHEMA).options(maxBytesPerTrigger=bytes_per_batch, maxFileAge=ANY_AGE).parquet(lines_dir)
    return log_changes(lines, table_dir, checkpoint_dir, available_now, lambda batch: joined_spans(event_times(batch)))


def compact_stall_watch(spark: SparkSession, table_dir: str) -> None:
    """Reduce the log of finished micro-batches to the joined spans."""
    compact(spark, table_dir, joined_spans)


def read_stall_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts as of now; those without an end are open."""
    return stall_alerts(read_changes(spark, table_dir))
