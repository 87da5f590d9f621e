"""Physical-plan checks: pruned and filtered scans, no Python evaluation, one scan
for all marts."""

from __future__ import annotations

import contextlib
import io
import re

from vigia.operators import marts as M
from vigia.plans import notifications as N


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_columns(plan: str) -> list[set[str]]:
    """Column names of every scan's ReadSchema."""
    return [set(re.findall(r"([A-Za-z_0-9]+):", m)) for m in re.findall(r"ReadSchema: struct<(.*)>", plan)]


def test_outcome_mart_reads_only_its_columns(spark, sf001):
    plan = formatted_plan(N.mart_outcomes(spark, sf001))
    assert read_columns(plan) == [{"row_id", "ingested_at", "NU_NOTIFIC", "SEM_NOT", "SG_UF_NOT", "NU_IDADE_N", "EVOLUCAO"}]
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for column in ("EVOLUCAO", "SG_UF_NOT", "SEM_NOT"):
        assert f"IsNotNull({column})" in pushed
    assert "Python" not in plan
    # The dedup limits each key to one row before the shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_all_marts_share_one_scan(spark, sf001):
    plan = formatted_plan(M.base_aggregate(N.silver(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "Python" not in plan
