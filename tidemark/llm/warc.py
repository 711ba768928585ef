"""A deterministic, sharded writer of web archives, and a reader of what it writes.

Records are sorted by id and written as WARC 1.1, one gzip member each. Headers and
digests are made anew from the payloads. A page whose payload another record holds
becomes a revisit of it. Files are closed at a compressed size, get their names only
when complete, and count only if the manifest names them; the same rows give the
same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shards import in_key_order, new_file, open_input
from tidemark.llm.tables import saved
from tidemark.session import fresh_location

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = re.compile(r"<urn:record:(-?\d+|none):\d+>")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, size: int, payload_digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One record: a response with its payload, or a revisit without it, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    headers = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id), ("WARC-Date", date)]
    if url and not re.search(r"\s", url):
        headers.append(("WARC-Target-URI", url))
    if refers_to:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", refers_to)]
    headers += [("WARC-Payload-Digest", f"sha1:{payload_digest}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
                ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_records(stream):
    """Yields the headers (a dict) and the block of each record; fails on a damaged one."""
    with gzip.GzipFile(fileobj=stream) as records:
        while line := records.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"no record starts with {line[:40]!r}")
            headers = {}
            while (line := records.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[name] = value
            block = records.read(int(headers["Content-Length"]))
            if records.read(4) != b"\r\n\r\n" or f"sha1:{digest(block)}" != headers["WARC-Block-Digest"]:
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            yield headers, block


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, file_bytes: int = 64 << 20, shard_bytes: int = 24 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row to ``folder`` and return the manifest: ``path``, ``records``, ``bytes``.

    Of rows with equal payloads of at least ``least_bytes``, those with the largest id are
    responses and the others revisit it; smaller payloads are all responses. A NULL
    payload is empty. Rows with a NULL id are written first and are responses. A URL
    that is NULL or holds white space is left out. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload").cast("long")})
    held = saved(rows.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.max("id").alias("held"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "payloads")
    revisits = F.col("id") < F.col("held")
    rows = rows.join(held, "sha1", "left").select(
        "id", "url", "sha1", "size", F.when(revisits, F.col("held")).alias("held"),
        F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")).alias("payload"))

    def write(batches):
        import pandas as pd

        out = path = None
        previous, repeats, number, done = None, 0, 0, []
        records = ((int(b["shard"].iloc[0]), r) for b in batches if len(b) for r in b.drop(columns="shard").astype(object).where(
            b.drop(columns="shard").notna(), None).itertuples(index=False))
        for shard, r in records:
            if out is None:
                path = f"{folder}/{shard:06d}-{number:04d}.warc.gz"
                opened = new_file(path)
                out, count, size = opened.__enter__(), 0, 0
            name = "none" if r.id is None else int(r.id)
            repeats = repeats + 1 if name == previous else 0
            previous = name
            data = record(f"<urn:record:{name}:{repeats}>", r.url, (r.payload or "").encode("utf-8", "surrogatepass"), r.size,
                          base64.b32encode(r.sha1).decode(), None if r.held is None else f"<urn:record:{int(r.held)}:0>", date)
            out.write(data)
            count, size = count + 1, size + len(data)
            if size >= file_bytes:
                opened.__exit__(None, None, None)
                done.append((path, count, size))
                out, number = None, number + 1
        if out is not None:
            opened.__exit__(None, None, None)
            done.append((path, count, size))
        yield pd.DataFrame(done, columns=["path", "records", "bytes"])

    # Ids pass through Python as text: pandas would round large ones beside a NULL.
    return saved(in_key_order(rows, "id", "payload", shard_bytes).select(
        "shard", F.col("id").cast("string"), "url", "sha1", "size", F.col("held").cast("string"), "payload")
                 .mapInPandas(write, "path string, records long, bytes long"), "archive-manifest")


def read_archives(manifest: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Per record of the manifest's files: its row's id, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    A response's size and digest are taken from its payload, and the digest must be that
    of its header; a revisit's are those its headers give of the payload it refers to.
    """
    def number(record_id):
        found = RECORD_ID.fullmatch(record_id)[1]
        return None if found == "none" else found

    def read(batches):
        import pandas as pd

        for batch in batches:
            for path in batch["path"]:
                rows = []
                with open_input(path) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if revisit := headers["WARC-Type"] == "revisit":
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        else:
                            size = len(payload)
                            if digest(payload) != stated:
                                raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
                        rows.append((number(headers["WARC-Record-ID"]), size, stated, headers["WARC-Type"],
                                     number(headers["WARC-Refers-To"]) if revisit else None))
                yield pd.DataFrame(rows, columns=["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return manifest.select("path").repartition(max(1, manifest.count())).mapInPandas(
        read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string").withColumns(
        {c: F.col(c).cast("long") for c in ("id", "refers_to")}).withColumnRenamed("id", id_col)


def archive_contents(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to a new folder of the shared location and return what the archives hold of each."""
    return read_archives(write_archives(pages, fresh_location(pages.sparkSession, "archives"), **options))
