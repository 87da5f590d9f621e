"""Streaming jobs on small landing folders built by the tests, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from tests.test_notification_cases import write_notifications
from tests.test_plans import formatted_plan
from vigia.streaming import notifications as SN

T0 = dt.datetime(2024, 3, 1)


def _row(row_id, number, week, state, age, outcome, hours, uti=None):
    return {"row_id": row_id, "extract_file": "notif24_20240304.parquet", "ingested_at": T0 + dt.timedelta(hours=hours),
            "NU_NOTIFIC": number, "DT_NOTIFIC": "2024-03-01", "SEM_NOT": week, "SG_UF_NOT": state,
            "NU_IDADE_N": age, "EVOLUCAO": outcome, "UTI": uti}


def _land(spark, landing, name, rows):
    stage = os.path.join(os.path.dirname(landing), f"stage-{name}")
    os.makedirs(stage, exist_ok=True)
    write_notifications(stage, rows)
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(stage, "notifications.parquet"), os.path.join(landing, f"{name}.parquet"))
    return spark.read.parquet(os.path.join(landing, f"{name}.parquet")).schema


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_silver_and_outcomes_with_late_copies_and_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = [_row(1, "a", 5, "SP", 30, 1, 10), _row(2, "b", 5, "SP", 70, 1, 10), _row(3, None, 5, "RJ", 10, 9, 10)]
    # Second wave: a newer copy of a (now a death, another state), an older late copy
    # of b (must not win), an invalid newer copy of b (ignored) and a new number.
    second = [_row(4, "a", 5, "RJ", 30, 2, 20), _row(5, "b", 5, "SP", 70, 2, 1),
              _row(6, "b", 5, "SP", 130, 2, 30), _row(7, "c", 6, "SP", 5, 1, 20)]
    silver_dir = str(tmp_path / "silver")
    schema = _land(spark, landing, "w1", first)
    _run(SN.start_silver(spark, landing, schema, silver_dir, str(tmp_path / "ck1")))
    mart = {tuple(r) for r in SN.read_weekly_outcomes(spark, silver_dir).collect()}
    assert mart == {(5, "SP", "adulto", 1, 0), (5, "SP", "idoso", 1, 0), (5, "RJ", "menor", 1, 0)}
    _land(spark, landing, "w2", second)
    _run(SN.start_silver(spark, landing, schema, silver_dir, str(tmp_path / "ck1")))
    # A restart with nothing new changes nothing.
    _run(SN.start_silver(spark, landing, schema, silver_dir, str(tmp_path / "ck1")))
    silver = {r.row_id: r.EVOLUCAO for r in SN.read_silver(spark, silver_dir).collect()}
    assert silver == {4: 2, 2: 1, 3: 9, 7: 1}
    mart = {tuple(r) for r in SN.read_weekly_outcomes(spark, silver_dir).collect()}
    # Group (5, SP, adulto) lost its only row to RJ and is gone.
    assert mart == {(5, "RJ", "adulto", 0, 1), (5, "SP", "idoso", 1, 0), (5, "RJ", "menor", 1, 0),
                    (6, "SP", "menor", 1, 0)}


def test_upsert_rewrites_only_touched_weeks(spark, tmp_path):
    from vigia.operators.incremental import merge_into_silver, save_silver_for_upserts
    from vigia.plans import notifications as N

    old = [_row(1, "a", 1, "SP", 30, 1, 10), _row(2, "b", 2, "SP", 30, 1, 10), _row(3, "c", 2, "RJ", 30, 9, 10)]
    new = [_row(4, "b", 2, "SP", 30, 2, 20), _row(5, "c", 2, "RJ", 30, 2, 1), _row(6, "c", 2, "RJ", 130, 2, 30),
           _row(7, "d", 2, "SP", 30, 1, 20)]
    old_dir, new_dir, all_dir = (tmp_path / "old", tmp_path / "new", tmp_path / "all")
    for folder, rows in [(old_dir, old), (new_dir, new), (all_dir, old + new)]:
        folder.mkdir()
        write_notifications(folder, rows)
    path = str(tmp_path / "silver")
    save_silver_for_upserts(N.silver(spark, str(old_dir)), path)
    week1 = sorted(os.listdir(f"{path}/SEM_NOT=1"))
    merged = merge_into_silver(spark, path, N.bronze(spark, str(new_dir)))
    assert sorted(os.listdir(f"{path}/SEM_NOT=1")) == week1
    got = {r.row_id: r.EVOLUCAO for r in merged.collect()}
    assert got == {r.row_id: r.EVOLUCAO for r in N.silver(spark, str(all_dir)).collect()} == {1: 1, 4: 2, 3: 9, 7: 1}


def test_a_stopped_upsert_loses_no_week(spark, tmp_path, monkeypatch):
    from vigia.operators import incremental
    from vigia.plans import notifications as N

    old = [_row(1, "a", 1, "SP", 30, 1, 10), _row(2, "b", 2, "SP", 30, 1, 10)]
    new = [_row(3, "b", 2, "SP", 30, 2, 20), _row(4, "c", 2, "RJ", 30, 1, 20)]
    old_dir, new_dir, path = tmp_path / "old", tmp_path / "new", str(tmp_path / "silver")
    for folder, rows in [(old_dir, old), (new_dir, new)]:
        folder.mkdir()
        write_notifications(folder, rows)
    incremental.save_silver_for_upserts(N.silver(spark, str(old_dir)), path)

    def stop(*_):
        os.rename(f"{path}/SEM_NOT=2", tmp_path / "lost")  # old files gone, new ones not there yet
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_put_in_place", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.merge_into_silver(spark, path, N.bronze(spark, str(new_dir)))
    assert [r.row_id for r in spark.read.parquet(path).collect()] == [1]
    for _ in range(2):
        merged = incremental.merge_into_silver(spark, path, N.bronze(spark, str(new_dir)))
        assert sorted(r.row_id for r in merged.collect()) == [1, 3, 4]


def test_compaction_changes_no_result(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / name) for name in ("landing", "silver", "ck"))
    waves = [[_row(1, "a", 5, "SP", 30, 1, 10), _row(2, "b", 5, "SP", 70, 1, 10)], [_row(3, "a", 5, "RJ", 30, 2, 20)],
             [_row(4, "a", 5, "SP", 30, 9, 15), _row(5, None, 6, "SP", 5, 1, 20)], [_row(6, "b", 5, "SP", 70, 2, 30)]]
    for i, rows in enumerate(waves):
        schema = _land(spark, landing, f"w{i}", rows)
        _run(SN.start_silver(spark, landing, schema, table, ckpt))
        before = sorted(map(str, SN.read_silver(spark, table).collect()))
        SN.compact_silver(spark, table)
        assert sorted(map(str, SN.read_silver(spark, table).collect())) == before
    assert {r.row_id for r in SN.read_silver(spark, table).collect()} == {3, 5, 6}
    # Change folders in the snapshot are no longer read.
    assert re.search(r"PartitionFilters: \[.*batch#\d+ > 2\)", formatted_plan(SN.read_silver(spark, table)))
