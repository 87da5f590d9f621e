"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigia.llm.language import identify_language, learn_dictionaries
from vigia.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, kept, total = judged.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double")),
        F.avg((~F.col("rejected")).cast("double")),
        F.count("*"),
    ).first()
    assert total > 1500
    assert right > 0.98
    assert kept > 0.98


def test_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(i, f"the cat and the dog went home with {i}", "en", 0) for i in range(50)]
        + [(100 + i, f"der Hund und die Katze gingen nach Hause mit {i}", "de", 0) for i in range(50)]
        + [(200, None, "fr", 0), (201, "", "fr", 0), (202, "sans langue", None, 0), (None, "the end", "en", 0)],
        "doc_id long, text string, lang string, score int",
    )
    dictionaries = learn_dictionaries(labelled)
    assert set(dictionaries) == {"en", "de"}
    texts = [None, "", "12 34 !? ² ½", "the dog and the cat " * 50_000, "die Katze und der Hund"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows.select("doc_id", identify_language("text", dictionaries).alias("f")).orderBy("doc_id")
    result = [tuple(r["f"]) for r in found.collect()]
    assert result[:3] == [("und", 0.0, True)] * 3
    assert [r[0] for r in result[3:]] == ["en", "de"]
    assert all(0 <= r[1] <= 1 for r in result)
    nothing = learn_dictionaries(labelled.limit(0))
    assert {r["f"]["language"] for r in rows.select(identify_language("text", nothing).alias("f")).collect()} == {"und"}
