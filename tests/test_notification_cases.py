"""Hand-built notification rows, date logic, publishing layout, approximate statistics
and model quality."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigia.functions import codes
from vigia.functions.dates import date_layout, epi_week, iso_date
from vigia.operators.incremental import load_units_resumable
from vigia.operators.marts import mart
from vigia.plans import notifications as N
from vigia.sources.notifications import BronzeContractError, conform_bronze

T0 = dt.datetime(2024, 1, 1)

# (row_id, NU_NOTIFIC, SEM_NOT, SG_UF_NOT, NU_IDADE_N, EVOLUCAO, hours after T0)
ROWS = [
    (1, "a", 1, "SP", 0, 1, 50), (2, "b", 1, "SP", 17, 2, 0), (3, "c", 1, "SP", 18, 9, 0),
    (4, "d", 1, "SP", 59, 3, 0), (5, "e", 1, "RJ", 60, 4, 0), (6, "f", 1, "SP", 121, 1, 90),
    (7, "f", 1, "SP", 120, 2, 10), (8, "g", 1, "SP", -1, 1, 0), (9, "h", 1, "SP", None, 1, 0),
    (10, "i", 1, "SP", 30, None, 0), (11, "j", 1, None, 30, 1, 0), (12, "k", None, "SP", 30, 1, 0),
    (13, "a", 1, "RJ", 70, 2, 20), (14, "a", 2, "SP", 30, 1, 0), (15, None, 2, "SP", 30, 1, 40),
    (16, None, 2, "RJ", 40, 2, 30),
]


def write_notifications(folder, rows: list[dict]) -> str:
    cols = ["row_id", "extract_file", "ingested_at", *codes.SOURCE_COLUMNS]
    df = pd.DataFrame([{c: r.get(c) for c in cols} for r in rows], columns=cols)
    for c in codes.INT_COLUMNS:
        df[c] = df[c].astype("Int32")
    df["row_id"] = df["row_id"].astype("int64")
    df.to_parquet(os.path.join(folder, "notifications.parquet"), index=False, coerce_timestamps="us")
    return str(folder)


@pytest.fixture()
def cases(tmp_path):
    rows = [
        {"row_id": r, "extract_file": "notif24_20240101.parquet", "ingested_at": T0 + dt.timedelta(hours=h),
         "NU_NOTIFIC": n, "SEM_NOT": w, "SG_UF_NOT": uf, "NU_IDADE_N": age, "EVOLUCAO": ev, "DT_NOTIFIC": "2024-01-03"}
        for r, n, w, uf, age, ev, h in ROWS
    ]
    return write_notifications(tmp_path, rows)


def test_silver_and_outcome_mart(spark, cases):
    silver = {r.row_id for r in N.clean_notifications(spark, cases).collect()}
    assert silver == {1, 2, 3, 4, 5, 7, 14, 15}
    mart = {tuple(r) for r in N.mart_outcomes(spark, cases).collect()}
    assert mart == {(1, "SP", "menor", 1, 1), (1, "SP", "adulto", 1, 1), (1, "SP", "idoso", 0, 1),
                    (1, "RJ", "idoso", 0, 0), (2, "SP", "adulto", 2, 0)}
    reasons = {r.row_id: r.reason for r in N.quarantine_invalid_notifications(spark, cases).collect()}
    assert reasons == {6: "age", 8: "age", 9: "age", 10: "outcome", 11: "state", 12: "week"}
    copies = {r.row_id: r.copies for r in N.dedupe_notifications(spark, cases).collect()}
    assert copies[1] == 2 and copies[15] == 2 and copies[7] == 1


def test_empty_input_gives_no_mart_rows(spark, tmp_path):
    folder = write_notifications(tmp_path, [])
    assert N.mart_outcomes(spark, folder).count() == 0


VACCINATION = [
    ((2, 1, 1, 1), "nao_vacinado"), ((1, 1, 2, None), "parcial"), ((1, 1, 2, 1), "parcial"),
    ((1, None, 1, 9), "completo"), ((1, 1, 1, 1), "reforco"), ((1, 1, None, 1), "reforco"),
    ((1, 1, None, None), "ignorado"), ((1, 1, 1, None), "ignorado"), ((9, 1, 1, 1), "ignorado"),
    ((None, 1, 1, 1), "ignorado"),
]


def test_vaccination_status(spark, tmp_path):
    rows = []
    for i, (answers, _) in enumerate(VACCINATION):
        row = {"row_id": i, "extract_file": "x", "ingested_at": T0, "NU_NOTIFIC": str(i), "SEM_NOT": 1,
               "SG_UF_NOT": "SP", "NU_IDADE_N": 30, "EVOLUCAO": 1}
        row.update(dict(zip(codes.VACCINATION, answers)))
        rows.append(row)
    folder = write_notifications(tmp_path, rows)
    got = {r.row_id: r.VAC_COV_STATUS for r in N.clean_notifications(spark, folder).collect()}
    assert got == {i: label for i, (_, label) in enumerate(VACCINATION)}


def test_bronze_contract(spark):
    # Text codes as a feeder might send them; flag columns are left out on purpose.
    given = {"NU_NOTIFIC": "1", "DT_NOTIFIC": "2024-01-01", "SEM_NOT": "3", "SG_UF_NOT": "SP",
             "NU_IDADE_N": "1.0", "EVOLUCAO": "1.5"}
    required = [c for c in codes.SOURCE_COLUMNS if c not in codes.OPTIONAL_COLUMNS]
    values = [given.get(c) for c in required]
    schema = "row_id bigint, extract_file string, " + ", ".join(f"{c} string" for c in required)
    df = spark.createDataFrame([(1, "x", *values)], schema)
    out = conform_bronze(df).first()
    assert out.SEM_NOT == 3 and out.NU_IDADE_N == 1 and out.EVOLUCAO is None and out.FEBRE is None
    assert conform_bronze(df).schema["SEM_NOT"].dataType.simpleString() == "int"
    assert len(conform_bronze(df).columns) == 2 + len(codes.SOURCE_COLUMNS)
    with pytest.raises(BronzeContractError):
        conform_bronze(df.drop("SG_UF_NOT"))


def test_dates_and_weeks(spark):
    texts = ["2023-02-28", "2023-02-30", "2024-13-01", "2021-01-04 00:00:00", "04/01/2021", "31/02/2021",
             "00/00/0000", "", "ignorado", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.layout) for r in df.select(iso_date(F.col("t")).alias("d"), date_layout(F.col("t")).alias("layout")).collect()]
    assert got == [
        (dt.date(2023, 2, 28), "iso"), (None, "invalid"), (None, "invalid"), (dt.date(2021, 1, 4), "iso_time"),
        (None, "dmy"), (None, "invalid"), (None, "invalid"), (None, "invalid"), (None, "invalid"), (None, "null"),
    ]
    days = pd.date_range("2018-12-01", "2027-01-31").date

    def brute(day: dt.date) -> int:
        # Week-year: the year whose 4 January falls in the day's Sunday-to-Saturday week.
        start = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        for year in (start.year + 1, start.year, start.year - 1):
            jan4 = dt.date(year, 1, 4)
            first = jan4 - dt.timedelta(days=(jan4.weekday() + 1) % 7)
            if start >= first:
                return (start - first).days // 7 + 1
        raise AssertionError(day)

    weeks = spark.createDataFrame([(d,) for d in days], "d date").select("d", epi_week(F.col("d")).alias("w"))
    assert {(r.d, r.w) for r in weeks.collect()} == {(d, brute(d)) for d in days}


def test_published_marts_have_one_sorted_file(spark, sf001, tmp_path):
    out = str(tmp_path / "gold")
    N.publish_gold_marts(spark, sf001, out_dir=out)
    for name in ["ouro_principal", "ouro_sintomas", "ouro_comorb", "ouro_internacao", "ouro_testes"]:
        files = [f for f in os.listdir(f"{out}/{name}.parquet") if f.endswith(".parquet")]
        assert len(files) == 1, name
    principal = pd.read_parquet(f"{out}/ouro_principal.parquet")
    assert principal["SEM_NOT"].is_monotonic_increasing


def _rank_ok(values: list[float], q: float, f: float) -> bool:
    n = len(values)
    s = sorted(values)
    lo = sum(v < q for v in s)
    hi = sum(v <= q for v in s)
    return q in s and lo - 0.01 * n <= f * n <= hi + 0.01 * n


def test_approximate_distinct_within_five_percent(spark, sf001):
    exact = {r.SG_UF_NOT: r.n for r in N.bronze(spark, sf001).groupBy(codes.STATE).agg(
        F.count_distinct("NU_NOTIFIC").alias("n")).collect()}
    for r in N.approx_distinct_ids_by_state(spark, sf001).collect():
        assert abs(r.ids_aprox - exact[r.SG_UF_NOT]) <= 0.05 * exact[r.SG_UF_NOT] + 1e-9


def test_resume_replaces_half_written_unit(spark, tmp_path):
    src = spark.createDataFrame([(i, f"u{i % 3}") for i in range(30)], "row_id long, extract_file string")
    bronze_dir, done_dir = str(tmp_path / "bronze"), str(tmp_path / "done")
    # A stopped load: half of unit u0 written, nothing recorded.
    src.where("extract_file = 'u0' AND row_id < 15").write.partitionBy("extract_file").parquet(bronze_dir)
    load_units_resumable(spark, src, bronze_dir, done_dir, units_per_job=1)
    counts = {r.extract_file: r["count"] for r in spark.read.parquet(bronze_dir).groupBy("extract_file").count().collect()}
    assert counts == {"u0": 10, "u1": 10, "u2": 10}
    load_units_resumable(spark, src, bronze_dir, done_dir)
    assert spark.read.parquet(bronze_dir).count() == 30


def test_large_units_are_loaded_one_at_a_time(spark, tmp_path):
    src = spark.createDataFrame([(i, f"u{i % 3}") for i in range(30)], "row_id long, extract_file string")
    stops = F.when(F.col("row_id") == 29, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("row_id"))
    bronze_dir, done_dir = str(tmp_path / "bronze"), str(tmp_path / "done")
    with pytest.raises(Exception, match="stopped"):
        load_units_resumable(spark, src.withColumn("row_id", stops), bronze_dir, done_dir, rows_per_job=10)
    assert {r.extract_file for r in spark.read.parquet(done_dir).collect()} == {"u0", "u1"}
    load_units_resumable(spark, src, bronze_dir, done_dir)
    assert sorted(r.row_id for r in spark.read.parquet(bronze_dir).collect()) == list(range(30))


def test_marts_come_from_the_silver_they_are_given(spark, sf001, sf0001, tmp_path):
    path = str(tmp_path / "silver.parquet")
    N.publish_silver_partitioned(spark, sf001, path=path)
    fresh = {tuple(r) for r in N.mart_outcomes(spark, sf001).collect()}
    assert {tuple(r) for r in mart(spark.read.parquet(path), "ouro_principal").collect()} == fresh
    spark.conf.set("vigia.silver.path", path)
    try:  # no setting changes which extracts are read
        assert {tuple(r) for r in N.mart_outcomes(spark, sf0001).collect()} != fresh
    finally:
        spark.conf.unset("vigia.silver.path")
