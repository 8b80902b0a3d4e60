"""Write web pages as WARC archives that store each payload once, and read them back."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records end with two line breaks; the text writer puts them after each row.
RECORD_END = "\r\n\r\n"

#: Compressed bytes that are unpacked at a time.
PIECE = 1 << 18

RECORD_SCHEMA = ("record_key long, target_uri string, record_type string, payload_digest string, "
                 "payload_bytes long, refers_to long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: ten hex digits are eight base32 digits."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``original``: the smallest key among records with the same payload.

    ``records`` has ``record_key``, ``digest`` and ``bytes``. Only digests that
    occur more than once are joined back, and they are counted before the
    shuffle, so a payload held by many pages is one row on the small side and
    Spark can split it on the other. Payloads under ``min_bytes`` are their own
    originals.
    """
    originals = (records.where(F.col("bytes") >= min_bytes).groupBy("digest")
                 .agg(F.min("record_key").alias("first_key"), F.count("*").alias("copies"))
                 .where("copies > 1").select("digest", "first_key"))
    first = F.when(F.col("bytes") >= min_bytes, F.col("first_key"))
    return (records.join(originals, "digest", "left")
            .withColumn("original", F.coalesce(first, F.col("record_key"))).drop("first_key"))


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _record_text(written_at: str) -> Column:
    """A whole record: WARC headers, HTTP headers and, for a response, the payload."""
    revisit = ~F.col("record_key").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    url = F.replace(F.replace(F.coalesce(F.col("url"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("record_key")),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), _record_id(F.col("original")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes.cast("string"), F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, records_per_file: int = 5_000) -> None:
    """Write one record per page into gzip-compressed archives under ``path``.

    The page with the smallest key holds a payload's ``response`` record;
    others with the same payload become ``revisit`` records that refer to it.
    NULL payloads are empty, NULL addresses are blank, and rows that repeat
    both key and payload are all responses. An empty table writes no record.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    records = pages.select(F.col(key).cast("long").alias("record_key"), F.col(url).alias("url"), body.alias("payload"),
                           base32_sha1(body).alias("digest"), F.octet_length(body).cast("long").alias("bytes"))
    (resolve_revisits(records, min_bytes).select(_record_text(written_at).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


class _Unpacked:
    """Reads a gzip-compressed archive piece by piece, one record in memory at a time."""

    def __init__(self, packed: bytes) -> None:
        self.packed = memoryview(packed)
        self.at = 0
        self.inflate = zlib.decompressobj(31)
        self.ready = bytearray()

    def _more(self) -> bool:
        if self.inflate.eof:
            self.inflate, rest = zlib.decompressobj(31), self.inflate.unused_data
            self.ready += self.inflate.decompress(rest) if rest else b""
        if self.at >= len(self.packed):
            return False
        self.ready += self.inflate.decompress(self.packed[self.at:self.at + PIECE])
        self.at += PIECE
        return True

    def until(self, mark: bytes) -> bytes:
        """The bytes before ``mark``, which is passed over; all that is left if it is absent."""
        seen = 0
        while (found := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self._more():
                break
        end = found if found >= 0 else len(self.ready)
        taken = bytes(self.ready[:end])
        del self.ready[:end + len(mark)]
        return taken

    def exactly(self, size: int) -> bytes:
        while len(self.ready) < size and self._more():
            pass
        if len(self.ready) < size:
            raise ValueError("the archive ends inside a record")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _key(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:record:").removesuffix(">")
    return int(digits) if digits else None


def parse_archive(packed: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of ``RECORD_SCHEMA``.

    A response's digest and size are computed from its payload and must agree
    with its headers; a revisit's are those its headers state for the payload
    it refers to.
    """
    source = _Unpacked(packed)
    while head := source.until(RECORD_END.encode()):
        warc = _headers(head)
        block = source.exactly(int(warc["content-length"]))
        source.exactly(len(RECORD_END))
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(_headers(http)["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        if warc["warc-type"] == "response":
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if (found, len(payload)) != (digest, size):
                raise ValueError(f"record {warc['warc-record-id']} does not match its digest")
        yield (_key(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"], digest, size,
               _key(warc.get("warc-refers-to")), payload)


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """All records under ``path``; ``payloads=False`` leaves the payload column NULL."""
    types = [("record_key", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
             ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
             ("payload", pa.binary())]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                rows, held = [], 0
                for row in parse_archive(packed.as_py()):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(row[-1]) if payloads else 0
                    if len(rows) == 5_000 or held > 1 << 24:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(types)], [name for name, _ in types])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)
