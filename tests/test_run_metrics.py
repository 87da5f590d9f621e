"""Report parsing and run-record jobs: hand-built cases, and a plain-Python parser
applied to every report and record of the test tables as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigia.plans import run_metrics as RM

LINE_BREAK = re.compile(r"\r\n|\r|\n")
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_lines(body: str) -> list[str]:
    if body == "":
        return []
    parts = LINE_BREAK.split(body)
    return parts[:-1] if body[-1] in "\r\n" else parts


def py_record(body: str) -> dict[str, tuple]:
    out: dict[str, tuple] = {}
    for line in py_lines(body):
        line = line.strip()
        if "=>" not in line:
            continue
        key, raw = (p.strip() for p in line.split("=>", 1))
        token = raw.split("(", 1)[0].strip()
        if INTEGER.fullmatch(token):
            v = int(token)
            out[key] = ("long", v, None, None) if -(2**63) <= v < 2**63 else ("double", None, float(v), None)
        elif DECIMAL.fullmatch(token.replace(",", ".")):
            out[key] = ("double", None, float(token.replace(",", ".")), None)
        else:
            out[key] = ("text", None, None, raw)
    return out


def write_table(folder, name: str, rows: list[dict]) -> None:
    pd.DataFrame(rows).to_parquet(os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")


def _file(path: str, body: str) -> dict:
    return {"path": path, "modified_at": dt.datetime(2025, 1, 1), "body": body}


def _reports(root: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{root}/report_files.parquet")
    return df[~df.path.str.contains("/") & df.path.str.endswith(".txt")]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_report_records_match_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = sorted(
        (name, k, *v) for name, body in _reports(root)[["path", "body"]].itertuples(index=False)
        for k, v in py_record(body).items()
    )
    got = sorted(tuple(r) for r in RM.report_records(spark, root).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5] == w[5]
        assert (g[4] is None and w[4] is None) or math.isclose(g[4], w[4], rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_report_lines_match_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = sorted(
        (name, i + 1, line) for name, body in _reports(root)[["path", "body"]].itertuples(index=False)
        for i, line in enumerate(py_lines(body))
    )
    got = sorted(tuple(r) for r in RM.report_lines(spark, root).collect())
    assert got == want


def test_parsing_cases(spark, tmp_path):
    body = "\r\n".join([
        "header without arrow",
        "tasks => 12",
        "\telapsed => 1500 (2 s)",
        "delta=>-7",
        "ratio => 1,234",
        "size => 1e3",
        "grouped => 1.234,5",
        "mode => n/a (none)",
        "route => a => b",
        "note => (3)",
        "duração => 1d",
        "big => 123456789012345678901234",
        "tasks => 13",
    ]) + "\r\n"
    write_table(tmp_path, "report_files", [
        _file("stage_metricsX-1-4_exec001.txt", body),
        _file("stage_metricsX-1-4_exec002.txt", ""),
        _file("archive/stage_metricsX-1-4_exec003.txt", "tasks => 1"),
        _file("stage_metricsX-1-4_exec004.txt.bak", "tasks => 1"),
        _file("notes_x.md", "tasks => 1"),
    ])
    got = {r.key: (r.kind, r.long_value, r.double_value, r.text_value)
           for r in RM.report_records(spark, str(tmp_path)).collect()}
    assert got == {
        "tasks": ("long", 13, None, None),
        "elapsed": ("long", 1500, None, None),
        "delta": ("long", -7, None, None),
        "ratio": ("double", None, 1.234, None),
        "size": ("double", None, 1000.0, None),
        "grouped": ("text", None, None, "1.234,5"),
        "mode": ("text", None, None, "n/a (none)"),
        "route": ("text", None, None, "a => b"),
        "note": ("text", None, None, "(3)"),
        "duração": ("text", None, None, "1d"),
        "big": ("double", None, 1.2345678901234568e23, None),
    }
    lines = RM.report_lines(spark, str(tmp_path)).collect()
    assert {r.file_name for r in lines} == {"stage_metricsX-1-4_exec001.txt"}
    assert len(lines) == 13

    anomalies = {r.file_name: r for r in RM.report_parse_anomalies(spark, str(tmp_path)).collect()}
    assert set(anomalies) == {"stage_metricsX-1-4_exec001.txt", "stage_metricsX-1-4_exec002.txt"}
    a = anomalies["stage_metricsX-1-4_exec001.txt"]
    assert (a.linhas, a.com_seta, a.repetidas, a.textos, a.crlf) == (13, 12, 1, 5, True)
    e = anomalies["stage_metricsX-1-4_exec002.txt"]
    assert (e.linhas, e.com_seta, e.repetidas, e.textos, e.crlf) == (0, 0, 0, 0, False)


def test_report_json_objects(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    write_table(data, "report_files", [
        _file("task_metricsY-2-4_exec001.txt", "a => 1\nb => 2,5\nc => olá (x)\n"),
        _file("task_metricsY-2-4_exec002.txt", ""),
    ])
    out = str(tmp_path / "json")
    RM.report_text_to_json(spark, str(data), out_dir=out)
    docs = {name: open(os.path.join(out, name), encoding="utf-8").read() for name in os.listdir(out)}
    assert len(docs) == 2
    assert docs["task_metricsY-2-4_exec002.json"] == "{}"
    first = docs["task_metricsY-2-4_exec001.json"]
    assert "olá" in first
    assert json.loads(first) == {"a": 1, "b": 2.5, "c": "olá (x)"}


def test_mean_over_runs_divides_by_runs_found(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    p = "stage_metrics2021-1-4"
    write_table(data, "run_records", [
        _file(f"{p}_exec001.json", '{"a": 10, "b": 6, "c": "2"}'),
        _file(f"{p}_exec002.json", '{"a": 20, "b": "n/a", "d": true}'),
        _file(f"{p}_exec004.json", "{}"),
        _file(f"{p}_exec005.json", '{"a": 30}'),
        _file(f"{p}_exec006.json", '{"a": 1000}'),
        _file(f"{p}_media.json", '{"a": 5}'),
        # Made-up broken records for the test: truncated, empty, and an array.
        _file("other_exec001.json", '{"a": 1,'),
        _file("other_exec002.json", "   "),
        _file("other_exec003.json", "[1, 2]"),
        _file("dup_exec001.json", '{"a": 1, "a": 3}'),
    ])
    means = {(r.prefix, r.key): (r.mean, r.n_runs)
             for r in RM.mean_metrics_across_runs(spark, str(data), out_dir=str(tmp_path / "out")).collect()}
    assert means == {
        (p, "a"): (15.0, 4), (p, "b"): (1.5, 4), (p, "d"): (0.25, 4), ("dup", "a"): (3.0, 1),
    }
    invalid = {r.file_name: r.motivo for r in RM.invalid_run_files(spark, str(data)).collect()}
    assert invalid == {"other_exec001.json": "invalid", "other_exec002.json": "empty",
                       "other_exec003.json": "not_object"}
    missing = {(r.prefix, r.run) for r in RM.run_missing_in_range(spark, str(data)).collect()}
    assert (p, 3) in missing and (p, 1) not in missing and ("other", 4) in missing
    summaries = os.listdir(tmp_path / "out" / "summaries")
    assert f"{p}_media.json" in summaries


def _py_entries(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for k, v in doc.items():
        if isinstance(v, bool):
            out[k] = ("boolean", float(v), None)
        elif isinstance(v, int):
            out[k] = ("long", float(v), None) if -(2**63) <= v < 2**63 else ("double", float(v), None)
        elif isinstance(v, float):
            out[k] = ("double", v, None)
        elif isinstance(v, str):
            out[k] = ("text", None, v)
        elif v is None:
            out[k] = ("null", None, None)
        else:
            out[k] = ("object" if isinstance(v, dict) else "array", None, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_run_json_entries_match_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    df = pd.read_parquet(f"{root}/run_records.parquet")
    runs = df[~df.path.str.contains("/") & df.path.str.match(r"^.*_exec\d{3,}\.json$")]
    want = sorted(
        (name, k, *v) for name, body in runs[["path", "body"]].itertuples(index=False)
        for k, v in (_py_entries(body) or {}).items()
    )
    got = sorted(tuple(r) for r in RM.scan_run_json(spark, root).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[4] == w[4]
        assert (g[3] is None and w[3] is None) or math.isclose(g[3], w[3], rel_tol=1e-12)


def test_decode_run_identity(spark, tmp_path):
    write_table(tmp_path, "report_files", [
        _file("task_metrics2021-2022-2023-2024-2025-16-4_exec001.txt", ""),
        _file("stage_metrics2021-2022-2023-2024-2025-TESTE1-4_exec005.txt", ""),
        _file("metrics_w1_stage_exec002.txt", ""),
        _file("stage_metrics2021-1-4_exec01.txt", ""),
    ])
    write_table(tmp_path, "run_records", [
        _file("stage_metrics2021-1-4_exec0003.json", "{}"),
        _file("stage_metrics2021-1-4_media.json", "{}"),
    ])
    got = {r.file_name: (r.source, r.prefix, r.run, r.kind, r.dataset, r.cores, r.tag)
           for r in RM.decode_run_identity(spark, str(tmp_path)).collect()}
    assert got == {
        "task_metrics2021-2022-2023-2024-2025-16-4_exec001.txt":
            ("report", "task_metrics2021-2022-2023-2024-2025-16-4", 1, "task", "2021-2022-2023-2024-2025", 16, 4),
        "stage_metrics2021-2022-2023-2024-2025-TESTE1-4_exec005.txt":
            ("report", "stage_metrics2021-2022-2023-2024-2025-TESTE1-4", 5, "stage",
             "2021-2022-2023-2024-2025-TESTE", 1, 4),
        "metrics_w1_stage_exec002.txt": ("report", "metrics_w1_stage", 2, None, None, None, None),
        "stage_metrics2021-1-4_exec0003.json": ("record", "stage_metrics2021-1-4", 3, "stage", "2021", 1, 4),
    }


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stage_duration_spread_matches_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    per_stage: dict[tuple, list[int]] = {}
    for name, body in _reports(root)[["path", "body"]].itertuples(index=False):
        m = re.match(r"^(.*)_exec(\d{3,})\.txt$", name)
        if not m or not 1 <= int(m.group(2)) <= 5:
            continue
        for key, (kind, long_value, _, _) in py_record(body).items():
            s = re.fullmatch(r"Stage (\d+) duration", key)
            if s and kind == "long":
                per_stage.setdefault((m.group(1), int(s.group(1))), []).append(long_value)
    got = {(r.prefix, r.stage): r for r in RM.stage_duration_spread(spark, root).collect()}
    assert set(got) == set(per_stage)
    for k, values in per_stage.items():
        r = got[k]
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        assert (r.execucoes, r.minimo, r.maximo) == (len(values), min(values), max(values))
        assert math.isclose(r.media, mean) and math.isclose(r.desvio, sd, abs_tol=1e-6)


# Made-up report text for the test: random fragments around arrows, signs, commas,
# exponents, annotations, tabs and non-ASCII letters.
PIECES = st.sampled_from(["=>", " ", "\t", "(", ")", ",", ".", "-", "+", "e", "E", "1", "23", "0", "x", "é", "nan",
                          "_", "inf", "999999999999999999999", "ms", "k"])
LINE = st.lists(PIECES, max_size=8).map("".join)
BODY = st.lists(LINE, max_size=8).flatmap(
    lambda lines: st.sampled_from(["\n", "\r\n", "\r"]).map(lambda sep: sep.join(lines)))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(BODY, min_size=1, max_size=4))
def test_random_reports_match_plain_python(spark, tmp_path_factory, bodies):
    folder = tmp_path_factory.mktemp("fuzz")
    write_table(folder, "report_files", [_file(f"r{i}.txt", b) for i, b in enumerate(bodies)])
    want = sorted((f"r{i}.txt", k, *v) for i, b in enumerate(bodies) for k, v in py_record(b).items())
    got = sorted(tuple(r) for r in RM.report_records(spark, str(folder)).collect())
    assert [g[:4] + g[5:] for g in got] == [w[:4] + w[5:] for w in want]
    for g, w in zip(got, want):
        assert (g[4] is None and w[4] is None) or math.isclose(g[4], w[4], rel_tol=1e-12)


# Made-up run records for the test: random flat objects, sometimes with a repeated key,
# sometimes broken or not an object.
SCALAR = st.one_of(
    st.integers(-(2**70), 2**70), st.floats(allow_nan=False, allow_infinity=False, width=64), st.booleans(),
    st.none(), st.text(alphabet="abcé 1\"\\", max_size=5), st.just([1, 2]), st.just({"x": 1}),
)
OBJECT = st.dictionaries(st.text(alphabet="abcdé", min_size=1, max_size=3), SCALAR, max_size=5)


def _record_text(obj: dict, repeat: bool, damage: str) -> str:
    body = json.dumps(obj, ensure_ascii=False)
    if repeat and obj:
        k = next(iter(obj))
        body = body[:-1] + ", " + json.dumps(k, ensure_ascii=False) + ": 7}"
    if damage == "truncate":
        body = body[:-1]
    elif damage == "array":
        body = "[" + body + "]"
    return body


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(OBJECT, st.booleans(), st.sampled_from(["", "", "", "truncate", "array"])),
                min_size=1, max_size=5))
def test_random_run_records_match_plain_python(spark, tmp_path_factory, records):
    folder = tmp_path_factory.mktemp("records")
    bodies = [_record_text(obj, rep, dmg) for obj, rep, dmg in records]
    write_table(folder, "run_records", [_file(f"p_exec{i + 1:03d}.json", b) for i, b in enumerate(bodies)])
    want = sorted((f"p_exec{i + 1:03d}.json", k, *v) for i, b in enumerate(bodies)
                  for k, v in (_py_entries(b) or {}).items())
    got = sorted(tuple(r) for r in RM.scan_run_json(spark, str(folder)).collect())
    assert [(g[0], g[1], g[2], g[4]) for g in got] == [(w[0], w[1], w[2], w[4]) for w in want]
    for g, w in zip(got, want):
        assert (g[3] is None and w[3] is None) or math.isclose(g[3], w[3], rel_tol=1e-12, abs_tol=1e-300)


def test_summaries_are_read_without_listing_file_names(spark, sf0001, monkeypatch):
    def listed(self):
        raise AssertionError("file names were listed on the driver")

    monkeypatch.setattr(type(spark.range(1)), "inputFiles", listed)
    assert RM.publish_run_summaries(spark, sf0001).count() > 0
