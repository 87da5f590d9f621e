"""Run-metric jobs against plain-Python versions computed from the same tables."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from tests.test_run_metrics import _py_entries, py_lines, py_record
from vigia.plans import run_metrics as RM

RUN = re.compile(r"^(.*)_exec(\d{3,})\.(txt|json)$")
PREFIX = re.compile(r"^(stage|task)_metrics(.*?)-?(\d+)-(\d+)$")
FOLDERS = ["sf0.1", "odd"]


def _top(df: pd.DataFrame, suffix: str) -> pd.DataFrame:
    return df[~df.path.str.contains("/") & df.path.str.endswith(suffix)]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _reports(root):
    return _top(pd.read_parquet(f"{root}/report_files.parquet"), ".txt")


def _records(root):
    return _top(pd.read_parquet(f"{root}/run_records.parquet"), ".json")


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_anomalies_and_catalog(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want_anomalies, catalog = {}, defaultdict(lambda: [0, 0, 0, 0])
    for name, body in _reports(root)[["path", "body"]].itertuples(index=False):
        lines = [ln.strip() for ln in py_lines(body)]
        keyed = [ln.split("=>", 1)[0].strip() for ln in lines if "=>" in ln]
        rec = py_record(body)
        want_anomalies[name] = (len(py_lines(body)), len(keyed), len(keyed) - len(set(keyed)),
                                sum(v[0] == "text" for v in rec.values()), "\r" in body)
        kind = "stage" if name.startswith("stage_metrics") else "task" if name.startswith("task_metrics") else "other"
        for k, v in rec.items():
            cell = catalog[(kind, k)]
            cell[0] += 1
            cell[1 + ["long", "double", "text"].index(v[0])] += 1
    got = {r.file_name: tuple(r)[1:] for r in RM.report_parse_anomalies(spark, root).collect()}
    assert got == want_anomalies
    got_catalog = {(r.kind, r.key): [r.arquivos, r.longs, r.doubles, r.textos]
                   for r in RM.metric_key_catalog(spark, root).collect()}
    assert got_catalog == dict(catalog)


def _report_means(root):
    runs, sums = defaultdict(int), defaultdict(float)
    for name, body in _reports(root)[["path", "body"]].itertuples(index=False):
        m = RUN.match(name)
        if not m or not 1 <= int(m.group(2)) <= 5:
            continue
        runs[m.group(1)] += 1
        for k, (kind, lv, dv, _) in py_record(body).items():
            if kind in ("long", "double"):
                sums[(m.group(1), k)] += lv if kind == "long" else dv
    return {k: (v / runs[k[0]], runs[k[0]]) for k, v in sums.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_means_and_speedup(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = _report_means(root)
    got = {(r.prefix, r.key): (r.mean, r.n_runs) for r in RM.reports_to_run_means(spark, root).collect()}
    assert set(got) == set(want)
    assert all(_close(got[k][0], want[k][0]) and got[k][1] == want[k][1] for k in want)
    groups = defaultdict(list)
    for (prefix, key), (mean, _) in want.items():
        m = PREFIX.match(prefix)
        if key == "elapsedTime" and m:
            groups[(m.group(1), m.group(2), int(m.group(4)), int(m.group(3)))].append(mean)
    media = {k: sum(v) / len(v) for k, v in groups.items()}
    speed = {}
    for (kind, dataset, tag, cores), ms in media.items():
        one = media.get((kind, dataset, tag, 1))
        speed[(kind, dataset, tag, cores)] = (ms, one / ms if one is not None and ms != 0 else None)
    got_speed = {tuple(r)[:4]: tuple(r)[4:] for r in RM.speedup_by_cores(spark, root).collect()}
    assert set(got_speed) == set(speed)
    assert all(_close(got_speed[k][0], speed[k][0]) and _close(got_speed[k][1], speed[k][1]) for k in speed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_identity_and_missing_runs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = {}
    for source, df, suffix in [("report", _reports(root), ".txt"), ("record", _records(root), ".json")]:
        for name in df.path:
            m = RUN.match(name)
            if m and name.endswith(suffix):
                p = PREFIX.match(m.group(1))
                parts = (p.group(1), p.group(2), int(p.group(3)), int(p.group(4))) if p else (None,) * 4
                want[(source, name)] = (m.group(1), int(m.group(2)), *parts)
    got = {(r.source, r.file_name): tuple(r)[2:] for r in RM.decode_run_identity(spark, root).collect()}
    assert got == want
    present = defaultdict(set)
    for (source, _), (prefix, run, *_) in want.items():
        if source == "record":
            present[prefix].add(run)
    missing = {(p, n) for p, runs in present.items() for n in range(1, 6) if n not in runs}
    assert {tuple(r) for r in RM.run_missing_in_range(spark, root).collect()} == missing


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_numbers_means_spread_and_invalid(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    numeric, runs, invalid = [], defaultdict(int), {}
    for name, body in _records(root)[["path", "body"]].itertuples(index=False):
        entries = _py_entries(body)
        if entries is None:
            stripped = body.strip()
            try:
                json.loads(stripped)
                reason = "not_object"
            except ValueError:
                reason = "empty" if stripped == "" else "invalid"
            invalid[name] = reason
        m = RUN.match(name)
        if entries is None or not m or not 1 <= int(m.group(2)) <= 5:
            continue
        runs[m.group(1)] += 1
        for k, (kind, number, _) in entries.items():
            if kind in ("long", "double", "boolean"):
                numeric.append((m.group(1), int(m.group(2)), k, number))
    got_numeric = sorted(tuple(r) for r in RM.numeric_run_metrics(spark, root).collect())
    assert [g[:3] for g in got_numeric] == [w[:3] for w in sorted(numeric)]
    assert all(_close(g[3], w[3]) for g, w in zip(got_numeric, sorted(numeric)))
    values = defaultdict(list)
    for prefix, _, key, v in numeric:
        values[(prefix, key)].append(v)
    means = {(r.prefix, r.key): (r.mean, r.n_runs) for r in RM.mean_metrics_across_runs(spark, root).collect()}
    assert set(means) == set(values)
    for k, vs in values.items():
        assert _close(means[k][0], sum(vs) / runs[k[0]]) and means[k][1] == runs[k[0]]
    spread = {(r.prefix, r.key): r for r in RM.metric_spread_across_runs(spark, root).collect()}
    for k, vs in values.items():
        mu = sum(vs) / len(vs)
        sd = math.sqrt(sum((v - mu) ** 2 for v in vs) / len(vs))
        r = spread[k]
        assert (r.valores, r.minimo, r.maximo) == (len(vs), min(vs), max(vs)) and _close(r.desvio, sd)
    got_invalid = {r.file_name: r.motivo for r in RM.invalid_run_files(spark, root).collect()}
    assert got_invalid == invalid
