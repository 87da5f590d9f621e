"""Property tests on random dirty notification tables: silver equals a brute-force
dedup, and the marts keep their arithmetic invariants."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_notification_cases import write_notifications
from vigia.functions import codes
from vigia.operators import marts as M
from vigia.plans import notifications as N

CODE = st.sampled_from([None, 0, 1, 2, 3, 4, 9])
ROW = st.fixed_dictionaries({
    "NU_NOTIFIC": st.sampled_from([None, "1", "2", " 2", "000000000000"]),
    "SEM_NOT": st.sampled_from([None, 0, 1, 2]),
    "SG_UF_NOT": st.sampled_from([None, "SP", "sp", "RJ", ""]),
    "NU_IDADE_N": st.sampled_from([None, -1, 0, 17, 18, 59, 60, 120, 121]),
    "EVOLUCAO": CODE,
    "hours": st.integers(0, 3),
    "DISPNEIA": CODE, "SATURACAO": CODE, "CARDIOPATI": CODE, "UTI": CODE, "HOSPITAL": CODE,
    "PCR_SARS2": CODE, "VACINA_COV": CODE, "DOSE_1_COV": CODE, "DOSE_2_COV": CODE, "DOSE_REF": CODE,
})


def _valid(r) -> bool:
    age = r["NU_IDADE_N"]
    return age is not None and 0 <= age <= 120 and all(r[c] is not None for c in ("EVOLUCAO", "SG_UF_NOT", "SEM_NOT"))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=0, max_size=40))
def test_silver_and_mart_invariants(spark, tmp_path_factory, rows):
    base = dt.datetime(2024, 5, 1)
    table = [{**r, "row_id": i, "extract_file": f"f{i % 2}", "ingested_at": base + dt.timedelta(hours=r["hours"])}
             for i, r in enumerate(rows)]
    folder = write_notifications(tmp_path_factory.mktemp("props"), table)

    best = {}
    for r in table:
        if _valid(r):
            key = (r["NU_NOTIFIC"], r["SEM_NOT"])
            if key not in best or (r["ingested_at"], r["row_id"]) > (best[key]["ingested_at"], best[key]["row_id"]):
                best[key] = r
    silver = N.silver(spark, folder)
    assert sorted(r.row_id for r in silver.collect()) == sorted(r["row_id"] for r in best.values())

    outcomes = {tuple(r[:3]): (r.casos, r.obitos) for r in M.mart(silver, "ouro_principal").collect()}
    want = defaultdict(lambda: [0, 0])
    for r in best.values():
        age = r["NU_IDADE_N"]
        band = "menor" if age < 18 else "adulto" if age < 60 else "idoso"
        cell = want[(r["SEM_NOT"], r["SG_UF_NOT"], band)]
        cell[0] += r["EVOLUCAO"] in codes.CASE_CODES
        cell[1] += r["EVOLUCAO"] in codes.DEATH_CODES
    assert outcomes == {k: tuple(v) for k, v in want.items()}

    for r in M.mart(silver, "ouro_comorb").collect():
        casos, obitos = outcomes[tuple(r[:3])]
        rows_in_group = r.casos_com_comorb + r.casos_sem_comorb
        assert casos + obitos <= rows_in_group
        assert r.obitos_com_comorb + r.obitos_sem_comorb == obitos
    by_status = defaultdict(lambda: [0, 0])
    for r in M.mart(silver, "ouro_vacinacao").collect():
        by_status[tuple(r[:3])][0] += r.casos
        by_status[tuple(r[:3])][1] += r.obitos
    assert {k: tuple(v) for k, v in by_status.items()} == outcomes
    base_marts = M.base_aggregate(silver)
    for name in M.DEFAULT_PUBLISHED:
        direct = {tuple(r) for r in M.mart(silver, name).collect()}
        shared = {tuple(r) for r in M.mart_from_base(base_marts, name).collect()}
        assert direct == shared, name


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 6), min_size=0, max_size=30), st.integers(1, 5))
def test_top_k_with_ties_matches_brute_force(spark, values, k):
    from vigia.operators.ranking import top_k_with_ties

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {(r.id, r.rank) for r in top_k_with_ties(df, "v", k).collect()}
    want = set()
    for i, v in enumerate(values):
        rank = 1 + sum(other > v for other in values)
        if rank <= k:
            want.add((i, rank))
    assert got == want
