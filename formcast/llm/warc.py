"""Web pages in WARC archives that store each payload once.

Of pages with equal payloads one is written as a response; the others become revisit
records, which refer to it and hold headers only. Headers are shuffled by payload digest
to find them; payloads move once, to spread the pages evenly over the archives. Each
record is a gzip member of its own, so that other tools can read single records.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.joins import join_counted
from formcast.session import materialize

ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_PAGE = "urn:page:"
_RECORD = "page_id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 digest of binary ``payload`` in base 32 (``A-Z2-7``), as WARC headers give it."""
    digits = F.sha1(payload)
    # Ten hexadecimal digits are eight digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0") for start in range(1, 40, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The pages whose payload a page with a smaller id has as well: ``page_id,
    payload_digest, refers_to, refers_to_url``.

    ``headers`` holds ``page_id, url, payload_bytes`` and ``payload_digest``. Payloads of
    under ``min_bytes`` are never shared.
    """
    eligible = headers.where(F.col("page_id").isNotNull() & (F.col("payload_bytes") >= min_bytes))
    first = F.min(F.struct("page_id", "url"))
    shared = eligible.groupBy("payload_digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    copies = join_counted(eligible.select("page_id", "payload_digest"), materialize(shared), ["payload_digest"])
    revisits = copies.where(F.col("page_id") != F.col("first.page_id"))
    return revisits.select("page_id", "payload_digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_to_url")).distinct()


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + _BLANK_LINE + block + _BLANK_LINE


def _uri(page_id: str | None) -> str | None:
    return None if page_id is None else f"<{_PAGE}{quote(page_id, safe='')}>"


def _plain(url: str | None) -> str | None:
    """``url`` without the characters that would end a header line."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def page_record(page: dict, date: str) -> bytes:
    """The WARC record of a page: a revisit if ``refers_to`` is set, else a response."""
    payload, original = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _BLANK_LINE
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _uri(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _plain(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return _record(fields, http + payload)
    fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _uri(original), "WARC-Refers-To-Target-URI": _plain(page["refers_to_url"])}
    return _record(fields, http)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write each row of ``pages`` (``page_id, url, html``) as a WARC record below ``path``.

    Returns one row per archive: ``file, records``. Of equal payloads of at least
    ``min_bytes`` the page with the smallest id is the response. A null ``html`` is an empty
    payload; a page without an id is always a response; rows that repeat an id and payload
    are all written alike; other columns are ignored. ``path`` names a shared folder that
    Spark and Arrow can both open. A task writes under a name of its own and renames
    complete archives, so one that is repeated leaves the same files.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload"), "payload_digest": payload_digest(F.col("payload"))}
    )
    rows = full.join(find_revisits(full.drop("payload"), min_bytes), ["page_id", "payload_digest"], "left")
    columns = ["page_id", "url", "payload", "payload_digest", "refers_to", "refers_to_url"]
    rows = rows.select(*[F.col(c) if c == "payload" else F.col(c).cast("string").alias(c) for c in columns])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder_system, folder = FileSystem.from_uri(path)
    folder_system.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        task = TaskContext.get()
        pages = (page for batch in batches for page in batch.to_pylist())
        page = next(pages, None)
        number = 0
        while page is not None:
            name = f"pages-{task.partitionId():06}-{number:04}.warc.gz"
            own = f"{folder}/_{name}-{task.taskAttemptId()}"
            records = 0
            with system.open_output_stream(own, compression=None) as out:
                while page is not None and (records == 0 or out.tell() < archive_bytes):
                    out.write(gzip.compress(page_record(page, date), mtime=0))
                    records += 1
                    page = next(pages, None)
            system.move(own, f"{folder}/{name}")
            number += 1
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    return materialize(rows.mapInArrow(write, "file string, records long"))


def parse_records(pieces: Iterator[bytes]) -> Iterator[dict]:
    """The records of archives given as their pieces between blank lines."""
    held = b""

    def hold(size: int) -> None:
        nonlocal held
        parts, have = [held], len(held)
        while have < size:
            parts += [next(pieces), _BLANK_LINE]
            have += len(parts[-2]) + len(_BLANK_LINE)
        held = b"".join(parts)

    for piece in pieces:
        # An archive may end in more line ends than belong to its last record.
        held = (held + piece + _BLANK_LINE).lstrip(b"\r\n")
        while held:
            head, _, held = held.partition(_BLANK_LINE)
            fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
            size = int(fields["content-length"])
            hold(size)
            block, held = held[:size], held[size:].lstrip(b"\r\n")
            if fields["warc-type"] in ("response", "revisit"):
                yield _page(fields, block)


def _page(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(_BLANK_LINE)
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    revisit = fields["warc-type"] == "revisit"
    page_of = lambda name: unquote(fields[name].strip("<>").removeprefix(_PAGE)) if name in fields else None
    return {
        "page_id": page_of("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(length[1]) if revisit and length else None if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "refers_to": page_of("warc-refers-to"),
    }


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 1 << 25) -> DataFrame:
    """The response and revisit records of the ``.warc.gz`` archives below ``path``.

    Spark unpacks each archive as a stream of pieces between blank lines, from which the
    records are cut by their stated lengths, so that payloads may hold blank lines too.
    A revisit has no payload; its ``payload_bytes`` and ``payload_digest`` are the original's.
    """
    schema = pa.schema(
        [(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string()) for c in re.findall(r"(\w+) \w+", _RECORD)]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for record in parse_records(piece for batch in batches for piece in batch.column(0).to_pylist()):
            waiting.append(record)
            size += len(record["payload"] or b"")
            if size > batch_bytes:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema)

    pieces = spark.read.option("lineSep", _BLANK_LINE.decode()).text(path, pathGlobFilter="*.warc.gz")
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, _RECORD)
