"""Web archives (WARC) whose records can be read one by one.

A crawler's stream is often one gzip member over a whole file, which must be inflated
from its start to reach any record.  The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and lists the members in an index
beside the file, so that each record can be read with one seek.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.rows import KEY, with_row_keys
from tickerlake.llm.storage import new_file, open_random, open_stream
from tickerlake.session import scratch_dir

CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "path string"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` that leaves out the payload.

    Either one's HTTP header tells the length of the whole payload.
    """
    line = lambda text: "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in text or "")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": line(url), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    fields["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def inflated(source) -> Iterator[bytes]:
    """The plain bytes of a gzip stream of one or many members, piece by piece."""
    inflate = zlib.decompressobj(_GZIP)
    while data := source.read(CHUNK):
        while data:
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
            if piece := inflate.decompress(data, CHUNK):
                yield piece
            data = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
    if not inflate.eof and (rest := inflate.flush()):
        yield rest


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Header fields (lower-case names) and raw bytes of every record of a plain WARC stream.

    A record's bytes come in pieces, so no record is ever held whole; they must be
    used up before the next record is asked for.
    """
    held = b""
    while True:
        while (cut := held.find(b"\r\n\r\n")) < 0:
            if (more := next(pieces, None)) is None:
                if held.strip():
                    raise ValueError("the archive ends inside a record header")
                return
            held += more
        header = held[: cut + 4]
        fields = dict(f.split(": ", 1) for f in header.decode().split("\r\n")[1:] if ": " in f)
        fields = {k.lower(): v for k, v in fields.items()}
        left = len(header) + int(fields["content-length"]) + 4

        def content() -> Iterator[bytes]:
            nonlocal held, left
            while left:
                if not held and not (held := next(pieces, b"")):
                    raise ValueError("the archive ends inside a record")
                part, held = held[:left], held[left:]
                left -= len(part)
                yield part

        yield fields, content()


def normalise(path: str, folder: str) -> tuple[str, str]:
    """Rewrite an archive with one gzip member a record; returns the paths of the new file and of its index.

    The index has a line of JSON for each record: ``offset`` and ``length`` of its
    member and its ``id``, ``type`` and ``digest``.
    """
    with open_stream(path) as source, new_file(folder, ".warc.gz") as (out, archive), new_file(folder, ".index") as (index, entries):
        offset = 0
        for fields, content in records(inflated(source)):
            deflate, length = zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
            for part in chain(map(deflate.compress, content), (deflate.flush() for _ in range(1))):
                out.write(part)
                length += len(part)
            entry = {"offset": offset, "length": length, "id": fields["warc-record-id"], "type": fields["warc-type"], "digest": fields.get("warc-payload-digest")}
            index.write((json.dumps(entry) + "\n").encode())
            offset += length
    return archive, entries


def read_record(source, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of the record in one gzip member."""
    plain = zlib.decompress(source.read_at(length, offset), _GZIP)
    header, _, rest = plain.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in (f.split(": ", 1) for f in header.decode().split("\r\n")[1:])}
    return fields, rest[: int(fields["content-length"])]


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of the pages whose payload an earlier page already has."""
    keys = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size")).where(F.col("size") >= least_bytes)
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")


def write_streams(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record, one gzip stream a task; returns the list of files.

    The payload is ``html`` in UTF-8, null as empty.  Of pages with equal payloads of at
    least ``least_bytes`` that with the smallest ``page_id`` is written in full and the
    others as revisits.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = pages.join(first_copies(pages, least_bytes), "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None or not first.num_rows:
            return
        with new_file(folder, ".warc.gz") as (out, path):
            deflate = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
            while first is not None:
                for at in range(0, first.num_rows, 256):
                    for p in first.slice(at, 256).to_pylist():
                        out.write(deflate.compress(record(p["page_id"], p["url"], p["html"].encode(), p["refers_to"], date)))
                first = next(batches, None)
            out.write(deflate.flush())
        yield pa.RecordBatch.from_pylist([{"path": path}])

    marked.mapInArrow(run, _FILES).write.parquet(f"{folder}/_streams")
    return pages.sparkSession.read.parquet(f"{folder}/_streams")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each listed archive for random access, a task a file; returns ``archive`` and ``index`` paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive, index = normalise(path, folder)
                yield pa.RecordBatch.from_pylist([{"archive": archive, "index": index}])

    spread = files.repartition(max(1, files.count()))
    spread.mapInArrow(run, "archive string, index string").write.parquet(f"{folder}/_archives")
    return files.sparkSession.read.parquet(f"{folder}/_archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives, read by its index entry.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to``; a response whose payload does not have the
    digest in its header is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                with open_random(row["archive"]) as source, open_random(row["index"]) as index:
                    for line in io.BufferedReader(index):
                        entry = json.loads(line)
                        fields, block = read_record(source, entry["offset"], entry["length"])
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged payload of {entry['id']} in {row['archive']}")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        rows.append((number(entry["id"]), size, digest, fields["warc-type"], number(fields["warc-refers-to"]) if revisit else None))
                        if len(rows) == 4096:
                            yield _table(rows)
                            rows = []
                if rows:
                    yield _table(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def archive_pages(pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Archive all pages, make the archives randomly readable, and return what is read back.

    ``folder`` must be new and shared by the cluster; unset, one is made under the
    checkpoint folder.  Null and empty pages are records with an empty payload; empty
    tables write nothing and give no rows.  Rows with a null or repeated ``page_id`` have
    records of their own, under numbers in place of the ids; of equal payloads that with the
    smallest ``page_id`` is the response.  Other columns are ignored.
    """
    folder = folder or scratch_dir(pages.sparkSession, "warc")
    rows, numbered = with_row_keys(pages.select(F.col("page_id").cast("long").alias("doc_id"), "url", F.col("html").alias("text")), F.col("doc_id").asc_nulls_last())
    named = rows.select(F.col(KEY).alias("page_id"), "url", F.col("text").alias("html"))
    found = read_archives(normalise_archives(write_streams(named, folder, least_bytes), folder))
    if not numbered:
        return found
    own = rows.select(F.col(KEY).alias("page_id"), F.col("doc_id").alias("own"))
    first = rows.select(F.col(KEY).alias("refers_to"), F.col("doc_id").alias("first"))
    return found.join(own, "page_id").join(first, "refers_to", "left").select(
        F.col("own").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("first").alias("refers_to")
    )
