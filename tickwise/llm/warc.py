"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import materialize

#: An archive is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
#: Archives are read by as many tasks as there are archives, up to this number.
MAX_READERS = 10_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Where a record can begin: a gzip member or, in a plain archive, a version line.
BEGINS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORD = ("archive string, start long, stop long, problem string, page_id string, record_type string, refers_to string, "
          "url string, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, is_response: bool, date: str) -> bytes:
    """One record: a response with the payload, or a revisit that names the response with an equal payload."""
    block = HTTP + payload if is_response else b""
    fields = {"WARC-Type": "response" if is_response else "revisit", "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
              "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url or "urn:none"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Payload-Length": len(payload),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if not is_response:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def check_digest(data: bytes, digest: str, what: str) -> None:
    """Raise ValueError if ``algorithm:value`` is not the digest of ``data``, in base32 or hexadecimal digits.

    An algorithm that is unknown here proves nothing.
    """
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if value and name in ("md5", "sha1", "sha256", "sha384", "sha512"):
        own = hashlib.new(name, data).digest()
        if value.lower() != own.hex() and value.upper().rstrip("=") != base64.b32encode(own).decode().rstrip("="):
            raise ValueError(f"wrong {what} digest")


def parse_record(data: bytes) -> dict:
    """The fields and payload of one whole record; ValueError says what is wrong with it.

    The payload of an ``application/http`` record is what follows its HTTP header; that of any other is its whole block. The
    payload digest of a response sent in chunks is not checked, as writers differ in what it covers.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no version line or header")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n"))}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = payload = rest[:-4]
    digest = fields.get("warc-payload-digest", "")
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if not re.search(rb"(?i)\r\ntransfer-encoding:", http) and fields.get("warc-type") == "response":
            check_digest(payload, digest, "payload")
    check_digest(block, fields.get("warc-block-digest", ""), "block")
    bare = lambda name: fields.get(name, "")[1:-1].removeprefix("urn:page:") or None
    return {"page_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": bare("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_digest": digest.removeprefix("sha1:"),
            "payload_bytes": int(fields.get("warc-payload-length") or len(payload)), "payload": payload}


class _Window:
    """The bytes of a stream from ``at`` on, as far as they were needed."""

    def __init__(self, stream):
        self.stream, self.at, self.data = stream, 0, bytearray()

    def reach(self, n: int) -> bool:
        """Read on until there are ``n`` bytes; whether there are."""
        while len(self.data) < n and (more := self.stream.read(max(CHUNK, n - len(self.data)))):
            self.data += more
        return len(self.data) >= n

    def drop(self, n: int) -> None:
        del self.data[:n]
        self.at += n

    def to_next_start(self) -> None:
        """Move to where a record may begin next, or to the end."""
        self.drop(1)
        while True:
            if found := BEGINS.search(self.data):
                return self.drop(found.start())
            seen = len(self.data)
            if not self.reach(seen + 1):
                return self.drop(seen)
            self.drop(max(0, seen - 9))  # a start may straddle two reads


def _member(window: _Window) -> tuple[bytes, int]:
    """The record at the start of the window and its length in the archive."""
    if window.reach(3) and window.data[:3] == b"\x1f\x8b\x08":
        unzip, parts, read = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            if not window.reach(read + 1):
                raise ValueError("the archive ends within a member")
            chunk = bytes(window.data[read:read + CHUNK])
            read += len(chunk)
            parts.append(unzip.decompress(chunk))
        return b"".join(parts), read - len(unzip.unused_data)
    at = -1
    while (at := window.data.find(b"\r\n\r\n", max(0, at))) < 0 and len(window.data) < CHUNK:
        if not window.reach(len(window.data) + 1):
            break
    length = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)\r\n", bytes(window.data[:at + 2])) if at >= 0 else None
    if not length or not window.reach(size := at + 8 + int(length[1])):
        raise ValueError("no header, or the archive ends within a record")
    return bytes(window.data[:size]), size


def salvage(stream) -> Iterator[dict]:
    """The good records of an archive in order, and a row with ``problem`` for each gap between them.

    A record counts once its checksum, length and payload digest hold. After a failure the search goes on from the next
    byte for another gzip member or version line; the bytes up to the next good record are reported as one gap.
    """
    window, gap, problem = _Window(stream), None, ""
    while window.reach(1):
        start = window.at
        try:
            data, size = _member(window)
            found = parse_record(data)
        except (ValueError, zlib.error) as error:
            gap, problem = (start, str(error)) if gap is None else (gap, problem)
            window.to_next_start()
            continue
        if gap is not None:
            yield {"start": gap, "stop": start, "problem": problem}
            gap = None
        window.drop(size)
        yield {"start": start, "stop": window.at, **found}
    if gap is not None:
        yield {"start": gap, "stop": window.at, "problem": problem}


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   text_column: str = "html", date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write a record per page to gzip archives in ``folder`` and return the list of archives (``archive``, ``records``).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is the response and the
    others revisit it. NULL is an empty payload. Rows that share that largest id are all responses. A page without
    an id can only be a revisit, or a response if no equal page has an id. Files get new names at every attempt of a
    task, and only those of attempts that ended well are listed; without pages there are none. Texts are shuffled
    once, by id and content, so that a group of copies of any size spreads over all tasks.
    """
    rows = pages.select(F.col(id_column).cast("string").alias("page"), F.col(id_column).alias("id"),
                        F.col(url_column).alias("url"), F.coalesce(text_column, F.lit("")).cast("binary").alias("payload")
                        ).withColumn("sha", F.unhex(F.sha2("payload", 256)))
    keys = materialize(rows.select("id", "sha", F.octet_length("payload").alias("n")).distinct(), "page-digests")
    first = keys.filter(F.col("n") >= min_bytes).groupBy("sha").agg(F.max("id").alias("first_id"))
    revisits = keys.join(first, "sha").filter(~F.col("id").eqNullSafe(F.col("first_id"))).select(
        F.col("id").alias("own_id"), F.col("sha").alias("own_sha"), F.col("first_id").cast("string").alias("refers_to"))
    decided = rows.join(revisits, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("sha") == F.col("own_sha")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name, out, size, count = "", None, 0, 0
        written: list[tuple[str, int]] = []
        for batch in batches:
            for page, url, payload, refers_to in zip(*(batch[c] for c in ("page", "url", "payload", "refers_to"))):
                if out is None:
                    name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                to = refers_to.as_py()
                zipper = zlib.compressobj(1, wbits=31)
                data = zipper.compress(record(page.as_py(), url.as_py(), payload.as_py(), to, to is None, date)) + zipper.flush()
                out.write(data)
                size, count = size + len(data), count + 1
                if size > ARCHIVE_BYTES:
                    out.close()
                    written.append((name, count))
                    out = None
        if out is not None:
            out.close()
            written.append((name, count))
        names, counts = zip(*written) if written else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string()),
                                          pa.array(counts, pa.int64())], ["archive", "records"])

    return materialize(decided.select("page", "url", "payload", "refers_to").mapInArrow(run, "archive string, records long"),
                       "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives listed in column ``archive``, and the damaged gaps as rows with a ``problem``.

    Archives are dealt out over all tasks and read as streams: memory holds one record. ``start`` and ``stop`` are places
    in the archive. ``with_payload=False`` leaves the payloads out.
    """
    fields = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORD.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                files, name = _open(path)
                rows, held = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for found in salvage(stream):
                        held += len(found.get("payload") or b"") + 500
                        rows.append({"archive": path, **found} | ({} if with_payload else {"payload": None}))
                        if held > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    tasks = min(max(archives.count(), 1), MAX_READERS)  # a given number, else Spark takes the few small rows for little work
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(run, RECORD)
