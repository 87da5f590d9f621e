"""Operator-level transforms and folder sources on small hand-built inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vigia.operators.features import (
    classify_outcome,
    count_comorbidities,
    count_symptoms,
    derive_age_band,
    derive_care_indicators,
    derive_vaccination_status,
    derive_year,
)
from vigia.operators.marts import mart
from vigia.operators.quality import dedupe_notifications, filter_age_range, filter_required_fields
from vigia.sources.run_records import run_files, scan_run_json


def test_feature_transforms(spark):
    cols = ("NU_IDADE_N int, DT_NOTIFIC string, EVOLUCAO int, FEBRE int, TOSSE int, CARDIOPATI int, "
            "HOSPITAL int, UTI int, SUPORT_VEN int, VACINA_COV int, DOSE_1_COV int, DOSE_2_COV int, DOSE_REF int")
    df = spark.createDataFrame([
        (17, "2022-05-01", 2, 1, 1, 1, 1, 2, None, 1, 1, 2, None),
        (-1, "01/05/2022", 4, None, 9, None, None, 1, 1, None, None, None, None),
    ], cols)
    out = (df.transform(derive_year).transform(derive_age_band)
           .transform(lambda d: count_symptoms(d, ["FEBRE", "TOSSE"]))
           .transform(lambda d: count_comorbidities(d, ["CARDIOPATI"]))
           .transform(derive_care_indicators).transform(derive_vaccination_status).transform(classify_outcome))
    a, b = out.orderBy(F.desc("NU_IDADE_N")).collect()
    assert (a.ANO, a.FAIXA_ETARIA, a.QTD_SINTOMAS, a.QTD_COMORBIDADES) == (2022, "menor", 2, 1)
    assert (a.HOSPITALIZADO_BIN, a.UTI_BIN, a.SUPORT_VEN_BIN, a.VAC_COV_STATUS) == (1, 0, 0, "parcial")
    assert (a.caso, a.obito, a.classe) == (False, True, "obito")
    # A negative age outside validation still gets the default band.
    assert (b.ANO, b.FAIXA_ETARIA, b.QTD_SINTOMAS, b.UTI_BIN, b.classe) == (None, "idoso", 0, 1, "outro")


def test_filters_and_dedup(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, "SP", 30, 1, 5), (2, "a", 1, "", 30, 1, 6), (3, None, 1, "SP", 130, 1, 7),
         (4, None, 1, "SP", 20, None, 8), (5, None, 1, "SP", 20, 2, 1), (6, None, 1, "RJ", 20, 1, 2)],
        "row_id long, NU_NOTIFIC string, SEM_NOT int, SG_UF_NOT string, NU_IDADE_N int, EVOLUCAO int, t int",
    ).withColumn("ingested_at", F.timestamp_seconds("t"))
    kept = filter_required_fields(filter_age_range(df))
    assert sorted(r.row_id for r in kept.collect()) == [1, 2, 5, 6]
    assert sorted(r.row_id for r in dedupe_notifications(kept).collect()) == [2, 6]
    weeks = mart(spark.createDataFrame([(3, "SP", "idoso", 1), (1, "SP", "idoso", 1), (2, "SP", "idoso", 1)],
                                       "SEM_NOT int, SG_UF_NOT string, FAIXA_ETARIA string, EVOLUCAO int"), "ouro_principal")
    assert [r.SEM_NOT for r in weeks.collect()] == [1, 2, 3]


def _write(folder, name, body: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)


def test_repeated_keys_without_setup(spark, tmp_path):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    folder = str(tmp_path)
    _write(folder, "q_exec001.json", '{"a": 1, "a": 5}')
    got = [(r.key, r.number) for r in scan_run_json(spark, folder).collect()]
    assert got == [("a", 5.0)]


def test_extracts_with_different_schemas_union(spark, tmp_path):
    from vigia.functions import codes
    from vigia.sources.notifications import scan_parquet_extracts

    required = [c for c in codes.SOURCE_COLUMNS if c not in codes.OPTIONAL_COLUMNS]
    as_text = ", ".join(f"{c} string" for c in required)
    # First extract: every code as text; second: integer codes plus one symptom column.
    text_values = {"NU_NOTIFIC": "1", "DT_NOTIFIC": "2024-01-01", "SEM_NOT": "3", "SG_UF_NOT": "SP", "NU_IDADE_N": "40"}
    first = spark.createDataFrame(
        [(1, "a.parquet", *[text_values.get(c, "1") for c in required])],
        f"row_id bigint, extract_file string, {as_text}",
    )
    int_cols = [c for c in required if c not in codes.TEXT_COLUMNS]
    int_values = {"SEM_NOT": 4, "NU_IDADE_N": 50}
    second = spark.createDataFrame(
        [(2, "b.parquet", "2", "2024-01-02", "RJ", *[int_values.get(c, 1) for c in int_cols], 1)],
        "row_id bigint, extract_file string, NU_NOTIFIC string, DT_NOTIFIC string, SG_UF_NOT string, "
        + ", ".join(f"{c} int" for c in int_cols) + ", FEBRE int",
    )
    p1, p2 = str(tmp_path / "a"), str(tmp_path / "b")
    first.write.parquet(p1)
    second.write.parquet(p2)
    bronze = scan_parquet_extracts(spark, [p1, p2])
    rows = {r.row_id: r for r in bronze.collect()}
    assert len(bronze.columns) == 2 + len(codes.SOURCE_COLUMNS)
    assert (rows[1].SEM_NOT, rows[1].NU_IDADE_N, rows[1].FEBRE) == (3, 40, None)
    assert (rows[2].SEM_NOT, rows[2].NU_IDADE_N, rows[2].FEBRE) == (4, 50, 1)
    assert bronze.schema["EVOLUCAO"].dataType.simpleString() == "int"
