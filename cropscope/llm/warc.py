"""Web archives in ZIP packages: written by tasks, located by directory, read by range.

A package is a ZIP file that stores, without further compression, a WARC file of singly
compressed records and an index of where each one lies.  The reader parses the ZIP
directory (with its ZIP64 extensions), reads the index, and then fetches runs of records
by byte range, so no package is ever unpacked or read whole by one task.

Payloads that occur more than once are stored once; further records only refer to them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.session import reliable_checkpoint, scratch_path

#: A package is closed once its archive has so many bytes.
PACKAGE_BYTES = 256 << 20
#: Records are fetched in runs of about so many bytes.
RANGE_BYTES = 4 << 20
#: A task reads about so many bytes of archives.
TASK_BYTES = 16 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Capture time of pages that come without one.
UNDATED = "1970-01-01T00:00:00Z"
RECORDS = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    local = re.sub(r"^file:/+", "/", path)
    return (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(path)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace each value that is all ones by its 64-bit form in the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in values]
        at += 4 + size
    return values


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(begin, length) in the file of every member that a ZIP package stores uncompressed."""

    def read(at: int, count: int) -> bytes:
        file.seek(at)
        return file.read(count)

    tail_at = max(size - 65_557, 0)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, begin = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        wide = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, begin = struct.unpack_from("<QQQ", wide, 32)
    directory, at, members = read(begin, length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, unpacked, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name_at = at + 46
        extra = directory[name_at + name_size : name_at + name_size + extra_size]
        unpacked, packed, header = _wide(extra, [unpacked, packed, header])
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(header + 26, 4))
            members[directory[name_at : name_at + name_size].decode()] = (header + 30 + own_name + own_extra, packed)
        at = name_at + name_size + extra_size + note_size
    return members


def _record(page: dict) -> bytes:
    """One WARC record; a revisit keeps the HTTP head but not the payload."""
    payload = page["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{quote(page['record_id'])}>",
        "WARC-Date": UNDATED,
        "WARC-Target-URI": page["target_uri"] and quote(page["target_uri"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + page["digest"],
        "WARC-Refers-To": f"<urn:record:{quote(page['refers_to'])}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """One uncompressed WARC record as a row of ``RECORDS``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda field: re.sub(r"^<urn:record:(.*)>$", r"\1", field) if field else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (size != len(payload) or digest != payload_digest(payload)):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "record_id": name(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": name(fields.get("WARC-Refers-To")),
        "target_uri": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_packages(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row of ``pages`` into packages under ``folder``; returns their (path, bytes).

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, that with the smallest
    id becomes the response and the others revisit it.  Null pages have an empty payload,
    null addresses are left out.  Ids are whole numbers and should be unique.

    Every task attempt writes files of its own, and only those of finished tasks are
    listed, so a lost executor leaves at most files that nothing refers to.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("sha1"),
    )
    copies = (
        rows.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
        .where("rows > 1").drop("rows")
    )
    linked = rows.join(copies, "sha1", "left").select(
        F.col("id").cast("string").alias("record_id"), "target_uri", F.col("payload").cast("binary").alias("payload"),
        F.when((F.col("id") != F.col("first")) & (F.octet_length("payload") >= revisit_bytes), F.col("first"))
        .cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        records = (row for batch in batches for row in batch.to_pylist())
        page = next(records, None)
        while page is not None:
            name = f"part-{uuid.uuid4().hex}.wacz"
            lines, at = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while page is not None and at < PACKAGE_BYTES:
                        page["digest"] = payload_digest(page["payload"])
                        data = gzip.compress(_record(page), 1, mtime=0)
                        archive.write(data)
                        where = {"digest": page["digest"], "offset": at, "length": len(data), "filename": ARCHIVE}
                        lines.append(f"{quote(page['target_uri'] or '-')} {re.sub(r'[^0-9]', '', UNDATED)} {json.dumps(where)}\n")
                        at += len(data)
                        page = next(records, None)
                package.writestr(INDEX, "".join(sorted(lines)))
            info = store.get_file_info(f"{root}/{name}")
            yield pa.record_batch({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [info.size]})

    return reliable_checkpoint(linked.mapInArrow(write, "path string, bytes long"))


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages listed in ``packages`` (path, bytes), as ``RECORDS``.

    Response payloads are checked against their size and digest; a damaged record fails.
    A revisit has no payload of its own but the size and digest of the one it refers to.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(path, begin, lengths): runs of records that lie side by side."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(row["path"])
            with store.open_input_file(path) as file:
                members = stored_members(file, row["bytes"])
                file.seek(members[INDEX][0])
                lines = file.read(members[INDEX][1]).decode().splitlines()
            places = [json.loads(line.split(" ", 2)[2]) for line in lines]
            places = sorted((members[p["filename"]][0] + int(p["offset"]), int(p["length"])) for p in places)
            runs: list[tuple[int, list[int]]] = []
            for begin, length in places:
                if not runs or sum(runs[-1][1]) >= RANGE_BYTES or runs[-1][0] + sum(runs[-1][1]) != begin:
                    runs.append((begin, []))
                runs[-1][1].append(length)
            yield pa.record_batch(
                {
                    "path": pa.array([row["path"]] * len(runs), pa.string()),
                    "begin": pa.array([begin for begin, _ in runs], pa.int64()),
                    "lengths": pa.array([lengths for _, lengths in runs], pa.list_(pa.int64())),
                }
            )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(run["path"])
            with store.open_input_file(path) as file:
                file.seek(run["begin"])
                data = io.BytesIO(file.read(sum(run["lengths"])))
            records = [parse_record(gzip.decompress(data.read(length))) for length in run["lengths"]]
            columns = {name: [record[name] for record in records] for name in records[0]}
            kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
            yield pa.record_batch({name: pa.array(column, kinds.get(name, pa.string())) for name, column in columns.items()})

    runs = packages.mapInArrow(locate, "path string, begin long, lengths array<long>")
    # The rows that describe ranges are tiny, so without a count they would all be merged into one task.
    tasks = 1 + int(packages.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES
    return runs.repartition(tasks, "path", "begin").mapInArrow(fetch, RECORDS)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to packages in the session's shared scratch folder and read all records back."""
    return read_packages(write_packages(pages, scratch_path(spark, "packages")))
