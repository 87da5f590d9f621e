"""Epidemic jobs against DuckDB SQL, all splits of short series and clusters listed one by one."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck
from tests.test_notification_cases import write_notifications
from vigia.functions import codes
from vigia.operators import weekly_series as W
from vigia.plans import epidemics as E
from vigia.plans import epidemics_sql as Q

WEEKLY = "uf string, semana date, notificacoes long"
CASES = [(E.reproduction_number, Q.REPRODUCTION_SQL), (E.hospital_stay_estimate, Q.HOSPITAL_STAYS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_numbers_are_close(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {r[0]: r[1:] for r in duck(data_dir).sql(Q.DISTINCT_NUMBERS_SQL).fetchall()}
    got = {r.data: r for r in E.distinct_numbers_over_time(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for day, (rows, numbers, upto) in want.items():
        assert got[day].linhas == rows
        assert abs(got[day].numeros - numbers) <= max(1, 0.05 * numbers)
        assert abs(got[day].numeros_ate - upto) <= max(1, 0.05 * upto)


def _cost(values, starts):
    edges = [*starts, len(values)]
    parts = [values[a:b] for a, b in itertools.pairwise(edges)]
    return sum(math.log(len(values)) + ((p - p.mean()) ** 2).sum() for p in parts)


def test_no_split_is_cheaper():
    rng = np.random.default_rng(1)
    for _ in range(30):
        values = np.sqrt(rng.poisson(rng.choice([2, 30], 9)))
        cuts = (c for size in range(9) for c in itertools.combinations(range(1, 9), size))
        best = min(_cost(values, (0, *c)) for c in cuts)
        starts, cost = W.best_split(values, math.log(9))
        assert math.isclose(cost, best, abs_tol=1e-9)
        assert math.isclose(_cost(values, sorted(set(starts.tolist()))), cost, abs_tol=1e-9)


def test_periods_cover_every_week(spark):
    start = dt.date(2024, 1, 7)
    rows = [("SP", start + dt.timedelta(7 * i), 100 if i < 10 else 900) for i in range(20) if i != 4]
    got = W.steady_periods(spark.createDataFrame([*rows, ("AC", start, 3)], WEEKLY)).toPandas()
    assert len(got) == 40
    sp = got[got["uf"] == "SP"].sort_values("semana")
    assert sp["inicio"].iloc[-1] == start + dt.timedelta(70)
    assert sp["notificacoes"].iloc[4] == 0 and sp["nivel"].iloc[-1] == 900


def test_states_border_each_other():
    assert sorted(codes.NEIGHBOURS) == codes.STATE_CODES
    for state, others in codes.NEIGHBOURS.items():
        assert all(state in codes.NEIGHBOURS[other] for other in others)


def _plain_clusters(rows):
    total = sum(n for *_, n in rows)
    days = sorted({day for _, day, _ in rows})
    weeks = [days[0] + dt.timedelta(7 * i) for i in range((days[-1] - days[0]).days // 7 + 1)]
    result = {}
    for state in {uf for uf, *_ in rows}:
        for near, length, start in itertools.product([False, True], range(1, 9), range(len(weeks))):
            if start + length > len(weeks):
                continue
            region = {state, *(codes.NEIGHBOURS[state] if near else ())}
            chosen = set(weeks[start : start + length])
            c = sum(n for uf, day, n in rows if uf in region and day in chosen)
            e = sum(n for uf, _, n in rows if uf in region) * sum(n for _, day, n in rows if day in chosen) / total
            if c > e:
                llr = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
                if llr > result.get(state, (0,) * 7)[6] + 1e-9:
                    result[state] = (state, near, weeks[start], length, c, e, llr)
    return result


def test_no_rows(spark, tmp_path):
    folder = write_notifications(tmp_path, [])
    for job in (E.reproduction_number, E.weekly_series_breaks, E.outbreak_search, E.distinct_numbers_over_time):
        assert job(spark, folder).count() == 0
