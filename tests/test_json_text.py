"""Exactly one JSON value, in run records and event-log lines made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vigia.functions.json_text import is_one_json_value
from vigia.sources.event_logs import parse_lines
from vigia.sources.run_records import json_files

TEXTS = [
    '{"a":1}', '{"a":1}{"b":2}', '{"a":1} x}', "5 x", "5", '"x"', "[1,2]", "1,2", '{"a":1}}', '{"a":1}],[{"b":2}',
    '{"a":1}]],[[{"b":2}', '{"a":1},"w":{"b":2}', '{"a":1,"a":2}', '{"a":', "", "null", '{"a":"}{"}',
]


def _valid(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_one_value(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", is_one_json_value(F.col("t")).alias("v"))
    wrong = {r["t"]: r["v"] for r in rows.collect() if r["v"] != _valid(r["t"])}
    assert not wrong


def test_run_records(spark):
    rows = [(f"p_exec{i:03d}.json", None, f" {t}\r\n") for i, t in enumerate([*TEXTS, "{'a':1}"])]
    table = spark.createDataFrame(rows, "path string, modified_at timestamp, body string")
    found = {r["body"].strip(): r["motivo"] for r in json_files(table).collect()}
    for text in [*TEXTS, "{'a':1}"]:
        expected = "empty" if not text else "invalid" if not _valid(text) else None if text[0] == "{" else "not_object"
        assert found[text] == expected, text


def test_event_lines(spark):
    lines = {
        '{"Event":"X"}\r': "X", '{"Event":"X"}\t ': "X", '{"Event":"X","Timestamp":"soon"}': "X",
        '{"Event":"X"} {"x":1}': None, '{"Event":"X"': None, "": None, None: None, '{"Timestamp":"soon","Event":"Y"}': "Y",
    }
    rows = [("eventlog_v2_a/events_1_a", i, line) for i, line in enumerate(lines)]
    parsed = parse_lines(spark.createDataFrame(rows, "path string, line_no long, line string")).orderBy("line_no")
    assert [(r["valid"], r["e"] and r["e"]["Event"]) for r in parsed.collect()] == [(v is not None, v) for v in lines.values()]
