"""WARC archive I/O. Writes one gzip member per record; reads both that format and uncompressed archives."""

import base64
import hashlib
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import batched, chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rampwise.llm.batches import split_batch
from rampwise.llm.files import (
    create_output_folder,
    repartition_files,
    new_file,
    open_file,
)
from rampwise.storage import qualify_path, materialize

SUFFIX = ".warc.gz"
_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_BLANK_LINE = b"\r\n\r\n"
# A header with no terminating blank line within this limit is treated as corrupt.
_MAX_HEADER_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES, _INFLATE_BYTES = 1 << 22, 1 << 13
_RECORDS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def _serialise_record(
    record_type: str, record_name: str, date: str, fields: dict[str, str], block: bytes
) -> bytes:
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{record_name} {date} {digest}').urn}>",
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_lines = "".join(f"{field}: {value}\r\n" for field, value in header.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        1,
        _GZIP_FORMAT,
    )


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write each ``url`` and ``html`` as a WARC resource record, with the ISO timestamp ``date`` as capture time.

    Writes one archive per input partition to a new ``folder`` and returns each archive's ``file``, ``n_records``
    and ``n_bytes``. Null HTML becomes an empty block and a null URL becomes ``about:blank``. Duplicate rows get
    distinct record ids. Empty input produces no archives.
    """
    folder = create_output_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch)
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():07d}{SUFFIX}"
        with new_file(f"{folder}/{filename}") as stream:
            fields = {
                "WARC-Filename": filename,
                "Content-Type": "application/warc-fields",
            }
            n_bytes = stream.write(
                _serialise_record(
                    "warcinfo",
                    filename,
                    date,
                    fields,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for n_records, page in enumerate(chain([first_row], rows), start=2):
                target_uri = quote(
                    page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
                )
                fields = {
                    "WARC-Target-URI": target_uri,
                    "Content-Type": "text/html; charset=utf-8",
                }
                n_bytes += stream.write(
                    _serialise_record(
                        "resource",
                        f"{filename}#{n_records}",
                        date,
                        fields,
                        page["html"] or b"",
                    )
                )
        yield pa.record_batch(
            {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    binary_df = pages.select(F.col("url").cast("binary"), F.col("html").cast("binary"))
    return materialize(
        binary_df.mapInArrow(
            write_partition, "file string, n_records bigint, n_bytes bigint"
        )
    )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*)", header)
    return match and match[1].decode(errors="replace")


class _ArchiveReader(ABC):
    """Scans an archive with bounded memory, even if its records are very large or corrupt."""

    _record_start: bytes

    def __init__(self, source: pa.NativeFile):
        self._source, self._size = source, source.size()
        self._window_start, self._window = 0, b""

    def _blocks(
        self, start: int, end: int, overlap: int = 0
    ) -> Iterator[tuple[int, bytes]]:
        for pos in range(start, end, _INFLATE_BYTES):
            stop = min(pos + _INFLATE_BYTES + overlap, end)
            if (
                not self._window_start
                <= pos
                < stop
                <= self._window_start + len(self._window)
            ):
                self._window_start, self._window = pos, self._source.read_at(
                    min(_READ_BYTES, self._size - pos), pos
                )
            yield pos, self._window[
                pos - self._window_start : stop - self._window_start
            ]

    def _digest(self, algorithm: str, start: int, end: int) -> bytes:
        hasher = hashlib.new(algorithm)
        for _, block in self._blocks(start, end):
            hasher.update(block)
        return hasher.digest()

    @abstractmethod
    def _record_at(self, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and header of the record at ``start``, or None if absent or its checksum fails."""

    def _next_record(self, after: int) -> int:
        for pos, block in self._blocks(
            after + 1, self._size, overlap=len(self._record_start) - 1
        ):
            for match in re.finditer(self._record_start, block):
                if self._record_at(pos + match.start()):
                    return pos + match.start()
        return self._size

    def records(self) -> Iterator[dict]:
        """Yield one entry per intact record or corrupt byte range, covering every byte exactly once."""
        start = 0
        while start < self._size:
            record = self._record_at(start)
            end, header = record or (self._next_record(start), b"")
            yield {
                "offset": start,
                "length": end - start,
                "sha256": self._digest("sha256", start, end),
                "intact": record is not None,
                "record_id": _get_header_field(header, b"WARC-Record-ID"),
                "target_uri": _get_header_field(header, b"WARC-Target-URI"),
            }
            start = end


class _GzipArchiveReader(_ArchiveReader):
    """Reads archives with one gzip member per record. The gzip checksum covers the header and content block."""

    _record_start = b"\x1f\x8b\x08"

    def _record_at(self, start: int) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        header = b""
        for pos, block in self._blocks(start, self._size):
            try:
                content = decompressor.decompress(block)
            except zlib.error:
                return None
            if _BLANK_LINE not in header:
                if len(header) > _MAX_HEADER_BYTES:
                    return None
                header += content
            if not b"WARC/".startswith(header[:5]):
                return None
            if decompressor.eof:
                return (
                    pos + len(block) - len(decompressor.unused_data),
                    header.partition(_BLANK_LINE)[0],
                )
        return None


class _PlainArchiveReader(_ArchiveReader):
    """Reads uncompressed archives, delimiting records by ``Content-Length`` and verifying any block digest."""

    _record_start = b"WARC/"

    def _header_at(self, start: int) -> bytes:
        header = b""
        for _, block in self._blocks(start, min(start + _MAX_HEADER_BYTES, self._size)):
            header, blank_line, _ = (header + block).partition(_BLANK_LINE)
            if not header.startswith(self._record_start):
                break
            if blank_line:
                return header
        return b""

    def _has_digest(self, start: int, end: int, expected: str) -> bool:
        algorithm, _, value = expected.lower().replace("-", "").partition(":")
        if algorithm not in _DIGEST_ALGORITHMS:
            return True
        digest = self._digest(algorithm, start, end)
        return value.rstrip("= ") in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )

    def _record_at(self, start: int) -> tuple[int, bytes] | None:
        header = self._header_at(start)
        content_length = _get_header_field(header, b"Content-Length") or ""
        if not re.fullmatch(r"[0-9]{1,19} *", content_length):
            return None
        block_start = start + len(header) + len(_BLANK_LINE)
        block_end = block_start + int(content_length)
        end = block_end + len(_BLANK_LINE)
        trailer = b"".join(
            block for _, block in self._blocks(block_end, min(end, self._size))
        )
        expected = _get_header_field(header, b"WARC-Block-Digest") or ""
        return (
            (end, header)
            if trailer == _BLANK_LINE
            and self._has_digest(block_start, block_end, expected)
            else None
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``.warc`` and ``.warc.gz`` files, with their full ``path`` and folder-relative ``file``."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=_ARCHIVE_GLOB, recursiveFileLookup=True
    )
    return files_df.select(
        "path",
        F.substr("path", F.lit(len(qualify_path(spark, folder)) + 2)).alias("file"),
    )


def hash_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset``, ``length``, id, target URI and the ``sha256`` of its stored bytes.

    Unparseable byte ranges produce rows with ``intact`` set to false. So do records that fail the gzip checksum or,
    in an uncompressed archive, do not match their declared length or block digest.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader_cls = (
                _GzipArchiveReader
                if entry["file"].endswith(SUFFIX)
                else _PlainArchiveReader
            )
            with open_file(entry["path"]) as source:
                for records in batched(
                    reader_cls(source).records(), _RECORDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(
                        [entry | record for record in records], _RECORD_SCHEMA
                    )

    return repartition_files(list_archives(spark, folder)).mapInArrow(
        scan_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
