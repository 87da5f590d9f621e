"""Archives: exact round trip, revisits, dictionary frame."""

from __future__ import annotations

import base64
import hashlib
import struct

import pytest
import zstandard

from vigia.llm.archives import page_of, read_archives, record_uri, write_archives

SCHEMA = "page_id long, url string, html string, digest string, first string"


def _expected(rows, least=0):
    first = {}
    for page, _, html, *_ in rows:
        first[html or ""] = min(page, first.get(html or "", page))
    result = []
    for page, url, html, *_ in rows:
        payload = (html or "").encode()
        source = first[html or ""] if len(payload) >= least else page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = source != page
        result.append((page, " ".join((url or "").split()), "revisit" if revisit else "response",
                       source if revisit else None, digest, len(payload), None if revisit else html or "", True))
    return sorted(result, key=str)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    texts = [None, "", "same", "same", "é\r\n\r\nContent-Length: 7\r\n\r\n", "long text " * 200_000, "long text " * 200_000]
    rows = [(i * 7 - 20, "http://a.example/\r\nX: y" if i else None, t, "", "") for i, t in enumerate(texts)]
    rows.append(rows[2])
    table = spark.createDataFrame(rows, SCHEMA)
    archives = write_archives(table, str(tmp_path / "out"), min_revisit_bytes=least)
    assert sorted(map(tuple, read_archives(archives).collect()), key=str) == _expected(rows, least)
    assert archives.selectExpr("sum(records)").first()[0] == len(rows)
    assert write_archives(table.limit(0), str(tmp_path / "none")).count() == 0


def test_records_can_be_read_one_by_one(spark, data_root, tmp_path):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    archives = write_archives(pages, str(tmp_path)).collect()
    assert sorted(map(tuple, read_archives(spark.createDataFrame(archives)).collect()), key=str) == _expected(
        [tuple(r) for r in pages.collect()]
    )
    with open(archives[0]["path"], "rb") as file:
        magic, size = struct.unpack("<II", file.read(8))
        assert magic == 0x184D2A5D
        content, rest = file.read(size), file.read()
    one = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content)).decompressobj()
    assert one.decompress(rest).count(b"WARC/1.1\r\n") == 1
    plain = zstandard.ZstdDecompressor().decompressobj()
    assert plain.decompress(struct.pack("<II", magic, size) + content) == b""


@pytest.mark.parametrize("page", [0, 1, -1, 2**63 - 1, -(2**63), 1 << 62])
def test_record_names_hold_the_page(page):
    assert page_of(record_uri(page)) == page


def test_pages_without_an_id_are_archived(spark, tmp_path):
    large = 2**62 + 1
    rows = [(None, "a", "one", "", ""), (None, "b", "one", "", ""), (large, "c", "two", "", ""),
            (None, "d", "two", "", ""), (large + 1, "e", "two", "", "")]
    archives = write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    got = {r["url"]: (r["page_id"], r["refers_to"], r["payload"]) for r in read_archives(archives).collect()}
    assert got == {"a": (None, None, "one"), "b": (None, None, "one"), "c": (large, None, "two"),
                   "d": (None, large, None), "e": (large + 1, large, None)}
