"""Web archives written with an index and read back by byte ranges.

Every record is a gzip member of its own in a WARC file, so it can be read
without the rest.  While a task writes its archive it reports where each record
lies, how long it is, its URL and the digest of its payload; this index is a
table.  Readers select records in the index first, then fetch neighbouring ones
with one read each.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read, written
from tidemark.session import job_dir

INDEX = "page_id long, url string, digest string, archive string, offset long, length long"
PARSED = ("page_id long, url string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, payload binary")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """Page, URL, payload size and digest, type, reference and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page_id = int(fields["WARC-Record-ID"].rpartition(":")[2][:-1])
    if fields["WARC-Type"] == "response":
        return (page_id, fields.get("WARC-Target-URI"), len(payload),
                hashlib.sha1(payload).hexdigest(), "response", None, payload)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
    refers_to = int(fields["WARC-Refers-To"].rpartition(":")[2][:-1])
    return page_id, fields.get("WARC-Target-URI"), size, digest, "revisit", refers_to, None


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the page that keeps an equal payload, else null.

    Of equal payloads of at least ``least_bytes`` the page with the largest id
    keeps it.  Only payloads that occur more than once are joined back.
    """
    sized = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = (sized.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
                .filter("copies > 1").drop("copies"))
    keeper = F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))
    return sized.join(repeated, "digest", "left").select("page_id", "url", "html", keeper.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = 1 << 30, level: int = 3) -> DataFrame:
    """Write pages to WARC files below a shared folder; returns their index.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to``; other columns
    are ignored.  A null page is an empty payload.  Each task attempt writes files
    of its own, and the index names only those of attempts that succeeded.
    """
    spark = pages.sparkSession
    prepare(spark)

    def write(batches):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in batch.itertuples(index=False, name=None):
                if out is None or offset >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                target = None if pd.isna(refers_to) else int(refers_to)
                data = packer.compress(record(page_id, url, payload, target, date)) + packer.flush()
                out.write(data)
                rows.append((page_id, url, hashlib.sha1(payload).hexdigest(), name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    rows = pages.select("page_id", "url", "html", F.col("refers_to").cast("string"))
    return written(rows.mapInPandas(write, INDEX), "archive-index")


def read_records(selected: DataFrame, folder: str, gap: int = 1 << 16,
                 most: int = 1 << 23) -> DataFrame:
    """Read the records that rows of the index name.

    Records of an archive are read in order of their offsets.  Those at most
    ``gap`` bytes apart share a read of up to ``most`` bytes, or of one record
    if that is longer.
    """
    prepare(selected.sparkSession)

    def ranges(rows):
        """Runs of neighbouring records of one archive."""
        run = []
        for archive, offset, length in rows:
            if run and (archive != run[0][0] or offset > run[-1][1] + run[-1][2] + gap
                        or offset + length > run[0][1] + most):
                yield run
                run = []
            run.append((archive, offset, length))
        if run:
            yield run

    def fetch(batches):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in ranges(batch.itertuples(index=False, name=None)):
                first, last = run[0], run[-1]
                with store.open_input_file(f"{root}/{first[0]}") as archive:
                    data = archive.read_at(last[1] + last[2] - first[1], first[1])
                parts = (data[at - first[1]:at - first[1] + size] for _, at, size in run)
                yield pd.DataFrame([parse(zlib.decompress(part, 31)) for part in parts],
                                   columns=[c.split()[0] for c in PARSED.split(", ")]
                                   ).astype({"refers_to": "Int64"})

    region = F.floor(F.col("offset") / F.lit(8 * most))
    return (selected.select("archive", "offset", "length").repartition("archive", region)
            .sortWithinPartitions("archive", "offset").mapInPandas(fetch, PARSED))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and read all back."""
    folder = job_dir(spark, "archives")
    pages = read(spark, data_dir, "pages").withColumn("html", F.coalesce("html", F.lit("")))
    index = write_archives(mark_revisits(pages), folder)
    return read_records(index, folder).drop("url", "payload")
