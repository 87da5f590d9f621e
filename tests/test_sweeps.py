"""Published run summaries and sweep comparisons against plain-Python versions."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.test_run_metrics import _py_entries
from tests.test_run_metrics_brute_force import PREFIX, RUN, _close, _report_means, _top
from vigia.plans import run_metrics as RM


def _configuration_means(root: str) -> dict[tuple, float]:
    """(kind, dataset, cores, tag, key) -> mean over runs, then over spellings."""
    runs, sums = defaultdict(int), defaultdict(float)
    files = _top(pd.read_parquet(f"{root}/sweep_records.parquet"), ".json")
    for name, body in files[["path", "body"]].itertuples(index=False):
        entries, run = _py_entries(body), RUN.match(name)
        if entries is None or not run or not 1 <= int(run.group(2)) <= 5:
            continue
        runs[run.group(1)] += 1
        for key, (kind, number, _) in entries.items():
            if kind in ("long", "double", "boolean"):
                sums[(run.group(1), key)] += number
    spellings = defaultdict(list)
    for (prefix, key), total in sums.items():
        if p := PREFIX.match(prefix):
            spellings[(p.group(1), p.group(2), int(p.group(3)), int(p.group(4)), key)].append(total / runs[prefix])
    return {k: sum(v) / len(v) for k, v in spellings.items()}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_regressions_and_serial_share(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    means = _configuration_means(root)
    want, alike = {}, defaultdict(list)
    for k in means:
        alike[(k[0], k[1], k[4])].append(k)
    for (kind, dataset, cores, tag, key), after in means.items():
        for axis, fixed, here, place in (("tag", cores, tag, 3), ("cores", tag, cores, 2)):
            others = [k for k in alike[(kind, dataset, key)] if k[5 - place] == fixed and k[place] < here]
            if not others:
                continue
            nearest = max(others, key=lambda k: k[place])
            before = means[nearest]
            change = (after - before) / abs(before) if before else None
            if (change is None and after) or (change is not None and abs(change) > 0.2 + 1e-9):
                want[(kind, dataset, key, axis, fixed, nearest[place], here)] = (before, after, change)
    got = {tuple(r)[:7]: tuple(r)[7:] for r in RM.run_metric_regressions(spark, root).collect()}
    assert set(got) == set(want) and want
    assert all(_close(a, b) for k in want for a, b in zip(got[k], want[k]))

    times = defaultdict(dict)
    for (kind, dataset, cores, tag, key), mean in means.items():
        if key == "elapsedTime" and cores:
            times[(kind, dataset, tag)][cores] = mean
    rows = {tuple(r)[:3]: r for r in RM.serial_share_by_dataset(spark, root).collect()}
    assert set(rows) == {k for k, v in times.items() if len(v) > 1}
    for k, r in rows.items():
        slope, start = np.polyfit([1 / c for c in times[k]], list(times[k].values()), 1)
        assert r.configuracoes == len(times[k])
        assert np.allclose([r.serial_ms, r.paralelo_ms, r.fracao_serial], [start, slope, start / (start + slope)], rtol=1e-6)


def test_published_summaries(spark, odd, tmp_path):
    out = str(tmp_path / "summaries")
    rows = RM.publish_run_summaries(spark, odd, out).collect()
    names = set(os.listdir(out))
    means = _report_means(odd)
    summaries = {f"{prefix}_media.json" for prefix, _ in means}
    assert summaries <= names and {r.file_name for r in rows} <= names
    got = {(r.file_name, r.key): r.number for r in rows if r.file_name in summaries}
    want = {(f"{prefix}_media.json", key): mean for (prefix, key), (mean, _) in means.items() if math.isfinite(mean)}
    assert set(got) == set(want) and all(_close(got[k], want[k]) for k in want)
    again = RM.publish_run_summaries(spark, odd, out).collect()
    assert set(os.listdir(out)) == names and sorted(map(str, again)) == sorted(map(str, rows))


def test_summary_replaces_report_and_leaves_out_infinity(spark, tmp_path):
    reports = {"p_exec001.txt": "a => 2\nb => 1e999\n", "p_exec002.txt": "a => 4\nb => 6\nc => text\n",
               "p_media.txt": "a => 100\n", "q_exec001.txt": ""}
    spark.createDataFrame(list(reports.items()), "path string, body string").selectExpr(
        "path", "timestamp'2024-01-01' as modified_at", "body").write.parquet(str(tmp_path / "report_files.parquet"))
    out = str(tmp_path / "out")
    rows = {tuple(r) for r in RM.publish_run_summaries(spark, str(tmp_path), out).collect()}
    assert rows == {("p_exec001.json", "a", 2.0, None), ("p_exec002.json", "a", 4.0, None), ("p_exec002.json", "b", 6.0, None),
                    ("p_exec002.json", "c", None, "text"), ("p_media.json", "a", 3.0, None), ("p_media.json", "b", 3.0, None)}
    assert sorted(n for n in os.listdir(out) if n.endswith(".json")) == [
        "p_exec001.json", "p_exec002.json", "p_media.json", "q_exec001.json"]
