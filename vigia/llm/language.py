"""Language identification by compression against a sample of each language."""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Text is compressed in pieces so that a long one cannot serve as its own dictionary.
PIECE_BYTES = 2048
LEVEL = 7


def _letters(text: str) -> bytes:
    """What tells languages apart: words in lower case, without digits and punctuation."""
    return NOT_LETTERS.sub(" ", text).strip().lower().encode()


def learn_dictionaries(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 256,
    characters_per_document: int = 1000,
) -> dict[str, bytes]:
    """Sample text of every language, to be used as raw-content dictionaries.

    The sample is bounded: at most ``documents_per_language`` documents, those with the lowest
    hash of their id and text, and ``characters_per_document`` of each. Rows without a text or
    a language teach nothing; without any labelled row the result is empty.
    """
    rows = labelled.select(
        F.col(language_column).alias("language"),
        F.substring(text_column, 1, characters_per_document).alias("sample"),
        F.xxhash64(F.col(id_column), F.length(text_column)).alias("draw"),
    ).where("language is not null and sample <> ''")
    lowest = Window.partitionBy("language").orderBy("draw")
    # Draws spread evenly over all longs. Those below the limit are about four times as many as
    # needed, so that ranking a language takes no more rows in a large corpus than in a small one.
    share = F.least(F.lit(1.0), 4.0 * documents_per_language / F.approx_count_distinct("draw"))
    limits = rows.groupBy("language").agg((share * 2.0**64 - 2.0**63).alias("limit"))
    # Documents are drawn by themselves, so that only text that is used leaves its task.
    drawn = (
        rows.select("language", "draw")
        .join(F.broadcast(limits), "language")
        .where(F.col("draw") <= F.col("limit"))
        .select("language", "draw")
        .distinct()
        .withColumn("place", F.row_number().over(lowest))
        .where(F.col("place") <= documents_per_language)
    )
    texts = (
        rows.join(F.broadcast(drawn), ["language", "draw"])
        .groupBy("language", "place")
        .agg(F.min("sample").alias("sample"))
    )
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("language", "place").collect():  # bounded by the two parameters
        samples.setdefault(row["language"], []).append(row["sample"])
    return {language: _letters(" ".join(texts)) for language, texts in samples.items()}


def identify_language(
    text: str | Column, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> Column:
    """The language whose dictionary compresses a text best.

    A struct of ``language``, ``score`` (from 0 to 1: the share of bytes that the best
    dictionary saves over the second best) and ``rejected``. A text is rejected if the score is
    below ``min_margin``, or if it is null or has no letter; the latter are ``und`` with score
    0, and so is every text when there is no dictionary. With a single dictionary the score
    is 1. Whole texts are compressed.
    """

    @F.pandas_udf("language string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        compressors = {
            language: zstandard.ZstdCompressor(
                level=LEVEL, dict_data=_precomputed(content), write_content_size=False
            )
            for language, content in sorted(dictionaries.items())
        }

        def one(value: str | None) -> tuple[str, float, bool]:
            data = memoryview(_letters(value or ""))
            # Signs such as superscripts and fractions pass as word characters.
            if not compressors or not any(map(str.isalpha, value or "")):
                return UNDETERMINED, 0.0, True
            pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            sizes = {
                language: sum(len(compressor.compress(piece)) for piece in pieces)
                for language, compressor in compressors.items()
            }
            best = min(sizes, key=sizes.get)
            second = min((size for name, size in sizes.items() if name != best), default=None)
            score = 1.0 if second is None else 1 - sizes[best] / second
            return best, score, score < min_margin

        return pd.DataFrame(map(one, texts), columns=["language", "score", "rejected"])

    return classify(text)


def _precomputed(content: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary
