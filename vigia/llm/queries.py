"""Jobs over the tables of a data folder, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.archives import read_archives, write_archives
from vigia.llm.hidden_markov import learn_language_model, score_texts
from vigia.llm.language import identify_language, learn_dictionaries
from vigia.llm.lines import drop_boilerplate_lines
from vigia.llm.mixing import estimated_tokens, mix_sources
from vigia.llm.neighbours import link_near_vectors
from vigia.llm.packing import pack_documents
from vigia.llm.secrets import find_secrets
from vigia.llm.simhash import near_duplicate_groups
from vigia.session import fresh_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by their id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def credentials_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the strong spans, and all spans."""
    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(F.col("strong_spans").cast("binary"), 256).alias("base_sha256"),
        "spans",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that a large share of their source's documents contain."""
    return drop_boilerplate_lines(_table(spark, data_dir, "documents")).select(
        "page.doc_id", "page.source", "text", "dropped_lines"
    )


def near_identical_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of a label linked by a cosine of 0.98 or more, and which of them to keep."""
    return link_near_vectors(_table(spark, data_dir, "embeddings"))


def mixed_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's places in a training order that reads rare sources up to twice."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", estimated_tokens("text").alias("tokens")
    )
    return mix_sources(docs, tokens=F.col("tokens")).select(
        "document.doc_id", "document.source", "repetition", "block", "place", "weight"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return docs.select(
        "doc_id", held_out().alias("held_out"), identify_language("text", dictionaries).alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    archives = write_archives(_table(spark, data_dir, "pages"), fresh_dir(spark, "archives"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, learn_language_model(docs.where(F.coalesce(~unseen, F.lit(True)))))
    return scores.select(
        "doc_id",
        F.coalesce(unseen, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
