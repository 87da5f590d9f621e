"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before it kept,
and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.language import identify_language, learn_dictionaries
from vigia.llm.lines import drop_boilerplate_lines
from vigia.llm.mixing import mix_sources
from vigia.llm.packing import pack_documents
from vigia.llm.simhash import keep_one_per_group
from vigia.session import fresh_dir, table_path


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear, judged from their text alone."""
    dictionaries = learn_dictionaries(docs)
    return docs.where(~identify_language("text", dictionaries)["rejected"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many documents of their source share."""
    cleaned = drop_boilerplate_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col("page")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in a few bits."""
    return keep_one_per_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of rare sources up to twice."""
    return mix_sources(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last one's table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
