"""Boilerplate lines against plain Python."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np

from vigia.llm.lines import drop_boilerplate_lines

SCHEMA = "id long, source string, text string, lines string, host string"


@cache
def _surely_shared(pages, total):
    """The smallest share at which so many pages are three standard errors off."""
    shares = np.linspace(0, 1, 100_001)
    return shares[(pages / total - shares) ** 2 <= 9 * shares * (1 - shares) / total + 1e-12].min()


def _expected(rows, max_ratio):
    pages = {(host, text) for _, host, text, *_ in rows if host is not None and text is not None}
    totals = Counter(host for host, _ in pages)
    counts = Counter(
        (host, line) for host, text in pages for line in {x.strip(" \t\r") for x in text.split("\n")}
    )

    def clean(host, text):
        if host is None or text is None:
            return text
        return "\n".join(
            line
            for line in text.split("\n")
            if not (key := line.strip(" \t\r"))
            or counts[host, key] < 2
            or _surely_shared(counts[host, key], totals[host]) <= max_ratio
        )

    return {row[0]: clean(row[1], row[2]) for row in rows}


def _rows():
    rows = []
    for i in range(60):
        host = ("big", "small", None)[0 if i < 50 else 1 if i < 58 else 2]
        header = "  Menu\r\n" if i % 2 else ""
        rows.append((i, host, f"{header}\nonly {i}\n\nshared {i % 25}\nMenu?", "x", "y"))
    rows += [(60 + i, "big", "copied page\nwith two lines", "x", "y") for i in range(40)]
    rows += [(100, "big", None, "x", "y"), (101, "big", "", "x", "y"), (102, "big", "Menu", "x", "y")]
    return rows


def test_lines_match_plain_count(spark):
    rows = _rows()
    got = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA), max_ratio=0.2)
    result = {r["page"]["id"]: r for r in got.collect()}
    want = _expected(rows, 0.2)
    assert {k: r["text"] for k, r in result.items()} == want
    assert result[1]["page"]["lines"] == "x"
    assert result[60]["dropped_lines"] == 0  # copies do not make a page boilerplate
    assert result[102]["text"] == "" and result[102]["dropped_lines"] == 1


def test_small_hosts_lose_lines_on_most_pages(spark):
    rows = [(i, "five", f"only {i}\n" + ("footer" if i else "end"), "", "") for i in range(5)]
    rows += [(5 + i, "two", f"page {i}\nfooter", "", "") for i in range(2)]
    rows += [(7, "one", "page\nfooter", "", "")]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {r["page"]["id"]: r["text"] for r in got}
    assert texts == {0: "only 0\nend", **{i: f"only {i}" for i in range(1, 5)},
                     5: "page 0", 6: "page 1", 7: "page\nfooter"}


def test_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        rows = [(i, r["source"], r["text"]) for i, r in enumerate(docs.collect())]
        got = drop_boilerplate_lines(docs).select("text").collect()
        assert Counter(r[0] for r in got) == Counter(_expected(rows, 0.08).values())


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA)).count() == 0
