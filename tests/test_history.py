"""Versions of notifications against a plain loop, for ordinary and very frequent numbers."""

from __future__ import annotations

import re
from itertools import groupby

from tests.conftest import rows_of
from tests.test_notification_cases import write_notifications
from tests.test_plans import formatted_plan
from tests.test_streaming_jobs import _row
from vigia.operators.history import notification_versions, versions_by_key
from vigia.operators.quality import valid_rows
from vigia.plans import notifications as N

COLUMNS = ["row_id", "versao", "valido_de", "valido_ate", "copias", "NU_NOTIFIC", "SEM_NOT", "EVOLUCAO", "UTI"]


def _made_up_rows() -> list[dict]:
    """Over a thousand keys, so that not all count as frequent: numbers delivered one to four times
    with contents that return, and many rows without a number, with an empty and with a default one."""
    rows = []
    for i in range(3000):
        number = [None, "", "000000000000"][i % 3] if i % 5 == 0 else str(i % 1300)
        rows.append(_row(i, number, 1 + i % 2, "SP", 30, 1 + i // 1300 % 2, i * 7 % 400, uti=[None, 1][i // 600 % 2]))
    return rows


def _plain_versions(rows: list[dict]) -> list[tuple]:
    def key(row):
        return row["NU_NOTIFIC"] is not None, row["NU_NOTIFIC"] or "", row["SEM_NOT"]

    found = []
    for _, group in groupby(sorted(rows, key=lambda r: (key(r), r["ingested_at"], r["row_id"])), key):
        versions = [list(same) for _, same in groupby(group, lambda r: (r["EVOLUCAO"], r["UTI"]))]
        ends = [v[0]["ingested_at"] for v in versions[1:]] + [None]
        for i, (version, end) in enumerate(zip(versions, ends, strict=True), 1):
            first = version[0]
            found.append((first["row_id"], i, first["ingested_at"], end, len(version), *[first[c] for c in COLUMNS[5:]]))
    return found


def test_versions_match_a_plain_loop(spark, tmp_path):
    rows = _made_up_rows()
    got = notification_versions(valid_rows(N.bronze(spark, write_notifications(tmp_path, rows)))).select(*COLUMNS)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(_plain_versions(rows))


def test_no_rows_have_no_versions(spark, tmp_path):
    assert notification_versions(N.bronze(spark, write_notifications(tmp_path, []))).count() == 0


def test_rows_of_ordinary_numbers_are_shuffled_once(spark, sf001):
    plan = formatted_plan(versions_by_key(valid_rows(N.bronze(spark, sf001))))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
