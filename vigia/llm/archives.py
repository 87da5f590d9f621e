"""Web archives of individually compressed records that share a Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.storage import stored
from vigia.sinks.executor_files import whole_file

#: Skippable frame in which this kind of archive carries its dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000
#: Records the dictionary is built from, and what is read of each.
SAMPLE_RECORDS = 256
SAMPLE_CHARACTERS = 16_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_SPACE = 0x76696769_612D_8000  # marks a custom (version 8) UUID that holds a page id


def record_uri(page_id: int | None) -> str:
    """The record's name: a UUID that holds the 64 bits of the page id, or a random one."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    bits = page_id & (1 << 64) - 1
    low = 1 << 63 | bits & (1 << 62) - 1
    return f"<urn:uuid:{uuid.UUID(int=(ID_SPACE | bits >> 62) << 64 | low)}>"


def page_of(uri: str) -> int | None:
    """The page id in a name made by ``record_uri``; none in a random name."""
    value = uuid.UUID(uri.strip("<>").removeprefix("urn:uuid:")).int
    if value >> 66 != ID_SPACE >> 2:
        return None
    bits = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: dict[str, str]) -> bytes:
    # A value cannot hold a line break, which would start another field.
    clean = {name: " ".join(value.split()) for name, value in lines.items()}
    return "".join(f"{name}: {value}\r\n" for name, value in clean.items()).encode() + b"\r\n"


def warc_record(
    page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """One WARC 1.1 record: a response, or a revisit of the page ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\n" + _header(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}
    )
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + _header(fields) + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary trained on records; their own bytes if too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive every page below ``folder``; returns (path, records) per archive written.

    Each archive starts with the dictionary in a skippable frame, then has one Zstandard frame
    per record, so a record can be read on its own. Of pages with equal payloads of at least
    ``min_revisit_bytes`` that with the smallest id is a response and the others revisit it;
    rows that repeat that id are responses too. Null payloads and URLs count as empty; pages
    without an id get a random record name; an empty table gives no archive. Other columns are ignored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(url_column, F.lit("")).alias("url"),
        F.coalesce(payload_column, F.lit("")).alias("payload"),
    )
    # Ids are drawn by themselves, so that no task sends payloads that are not used.
    drawn = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_RECORDS)
    drawn = drawn.distinct().withColumnRenamed("id", "drawn")
    sample = (
        rows.join(F.broadcast(drawn), F.col("id").eqNullSafe(F.col("drawn")))
        .select("id", "url", F.substring("payload", 1, SAMPLE_CHARACTERS).alias("payload"))
        .limit(SAMPLE_RECORDS)
        .collect()
    )
    content = build_dictionary(
        [warc_record(r["id"], r["url"], r["payload"].encode(), None, date) for r in sample]
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content))
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        records = 0
        with whole_file(path) as stream:
            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            while batch is not None:
                for page, url, payload, first in batch.itertuples(index=False):
                    source = None if pd.isna(first) or first == page else int(first)
                    name = None if pd.isna(page) else int(page)
                    record = warc_record(name, url, payload.encode(), source, date)
                    stream.write(compressor.compress(record))
                records += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path], "records": [records]})

    digest = F.sha1(F.col("payload").cast("binary"))
    keyed = rows.withColumn("digest", digest)
    firsts = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    # As text, since pandas turns a column of numbers and nulls into inexact ones.
    named = keyed.join(firsts, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", F.col("first").cast("string")
    )
    return stored(named.mapInPandas(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives listed by ``path``.

    Returns page_id (null for a random record name), url, record_type, refers_to (a page id, for revisits), payload_digest and
    payload_bytes (both of the full payload), payload (null for revisits) and intact: whether
    the payload read has the digest stated. Records are decompressed one after the other.
    """

    def fields(stream: io.BufferedReader) -> dict[str, str]:
        found = {}
        while line := stream.readline().decode().strip():
            name, _, value = line.partition(":")
            found[name] = value.strip()
        return found

    def records(path: str) -> Iterator[tuple]:
        filesystem, inner = FileSystem.from_uri(path)
        with filesystem.open_input_stream(inner, compression=None) as file:
            _, size = struct.unpack("<II", file.read(8))
            dictionary = zstandard.ZstdCompressionDict(file.read(size))
            frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
                file, read_across_frames=True
            )
            reader = io.BufferedReader(frames, 1 << 20)
            while reader.readline():
                head = fields(reader)
                block = reader.read(int(head["Content-Length"]) + 4)[:-4]
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(http.rpartition(b"Content-Length:")[2])
                revisit = head["WARC-Type"] == "revisit"
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                yield (
                    page_of(head["WARC-Record-ID"]),
                    head["WARC-Target-URI"],
                    head["WARC-Type"],
                    page_of(head["WARC-Refers-To"]) if revisit else None,
                    digest,
                    length,
                    None if revisit else payload.decode(),
                    revisit or (payload_digest(payload) == digest and len(payload) == length),
                )

    def table(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=names, dtype=object)
        return found.astype({"page_id": "Int64", "refers_to": "Int64"})

    names = "page_id url record_type refers_to payload_digest payload_bytes payload intact".split()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for record in records(path):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                yield table(rows)

    return archives.select("path").mapInPandas(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, "
        "payload_bytes long, payload string, intact boolean",
    )
