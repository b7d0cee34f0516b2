"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member. The writer stores its archive, offset, length, URL and payload
digest in a Parquet index, which readers can query like any other table. The selected byte ranges
are sorted, and nearby ranges are coalesced into a single read.

The index is the source of truth for committed records. Orphaned archives from failed tasks are not indexed.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.files import FileSystem
from panelworks.llm.executors import map_batches
from panelworks.operators.joins import skew_aware_join

_PAGE_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, record_id STRING, refers_to BIGINT, refers_to_record STRING, "
    "payload_digest STRING"
)
_INDEX_SCHEMA = f"{_PAGE_SCHEMA}, payload_bytes BIGINT, archive STRING, offset BIGINT, length BIGINT"
_RECORDS_SCHEMA = f"{_PAGE_SCHEMA}, payload BINARY"
_ARROW_TYPES = {"BIGINT": pa.int64(), "STRING": pa.string(), "BINARY": pa.binary()}

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:panelworks:no-url"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1024
_MAX_READ_BYTES = 4 << 20


class DamagedRecordError(ValueError):
    """Raised when a record is corrupt or does not match its index entry."""


@dataclass(frozen=True)
class WarcCollection:
    """WARC archives and their index under ``folder``, on a file system accessible to both Spark and Arrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        archive_bytes: int = 1 << 30,
        compression: int = 3,
    ) -> None:
        """Write a record for each row of ``page_id``, ``url`` and ``html``. Collections are write-once.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest page id (nulls
        last, ties broken by URL) is stored as the response. All others, including duplicates of that row,
        become revisits. Duplicates are aggregated before the shuffle, so they don't cause skew.

        Null HTML is stored as an empty payload, and long pages are not truncated. Characters that are invalid
        in a header are percent-encoded there, but not in the index. Other columns are ignored, and empty
        input produces an empty index.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        writer = partial(
            _write_archives, self._archives(), date, archive_bytes, compression
        )
        captures = pages.selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "binary(coalesce(html, '')) AS payload",
        ).selectExpr(
            "*",
            "sha2(payload, 256) AS payload_digest",
            "bigint(length(payload)) AS payload_bytes",
        )
        should_dedupe = F.col("payload_bytes") >= min_revisit_bytes

        first = F.min(
            F.struct(F.isnull("page_id"), "page_id", "url", "payload_bytes", "payload")
        ).alias("first")
        originals = (
            captures.filter(should_dedupe)
            .groupBy("payload_digest")
            .agg(first)
            .select("payload_digest", "first.*")
        )
        responses = originals.select(*captures.columns).union(
            captures.filter(~should_dedupe).hint("rebalance")
        )
        map_batches(responses, writer, _INDEX_SCHEMA).write.parquet(
            self._index_of("responses")
        )

        response_index = self._read_index("responses").filter(should_dedupe)
        metadata = captures.filter(should_dedupe).drop("payload")
        targets = response_index.selectExpr(
            "payload_digest",
            "page_id AS refers_to",
            "record_id AS refers_to_record",
            "url AS refers_to_url",
        )
        revisits = skew_aware_join(
            metadata.exceptAll(response_index.select(*metadata.columns)),
            targets,
            "payload_digest",
            "inner",
        )
        map_batches(revisits, writer, _INDEX_SCHEMA).write.parquet(
            self._index_of("revisits")
        )

    def index(self) -> DataFrame:
        """Return one row per record with its page, URL, type, digest, ``archive``, ``offset`` and ``length``."""
        return self._read_index("responses", "revisits")

    def read_records(
        self, entries: DataFrame, max_gap_bytes: int = 64 << 10
    ) -> DataFrame:
        """Read the records referenced by the index rows in ``entries``. Revisits have a null ``payload``.

        Records up to ``max_gap_bytes`` apart share one read. A corrupt record raises ``DamagedRecordError``.
        """
        locations = entries.select("archive", "offset", "length", "record_id")
        # Set the partition count explicitly, or Spark would size tasks by the small index rows, not the records.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = locations.repartition(
            num_partitions, "archive", F.expr(f"offset DIV {_MAX_READ_BYTES}")
        )
        reader = partial(_read_archives, self._archives(), max_gap_bytes)
        return map_batches(
            partitioned.sortWithinPartitions("archive", "offset"),
            reader,
            _RECORDS_SCHEMA,
        )

    def read_pages(self, where: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match ``where``, resolving each revisit to its original payload."""
        selected = self.index().filter(where)
        revisits = selected.filter("record_type = 'revisit'")
        referenced_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
        originals = self.read_records(
            self._read_index("responses").join(referenced_ids, "record_id", "left_semi")
        )
        payloads = originals.selectExpr("record_id AS refers_to_record", "payload")
        # Avoid a broadcast join: payloads can be arbitrarily large even when there are only a few rows.
        resolved = skew_aware_join(
            self.read_records(revisits).drop("payload"),
            payloads.hint("merge"),
            "refers_to_record",
        )
        return self.read_records(
            selected.filter("record_type = 'response'")
        ).unionByName(resolved)

    def _archives(self) -> str:
        return FileSystem(self.spark, self.folder).qualify(f"{self.folder}/archives")

    def _index_of(self, kind: str) -> str:
        return f"{self.folder}/index/{kind}"

    def _read_index(self, *kinds: str) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *map(self._index_of, kinds)
        )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int = _MAX_READ_BYTES
) -> Iterator[list[dict]]:
    """Group nearby entries into single reads. The entries must be from one archive and sorted by ``offset``."""
    group, group_end = [], 0
    for entry in entries:
        entry_end = entry["offset"] + entry["length"]
        if group and (
            entry["offset"] - group_end > max_gap
            or entry_end - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
        group_end = entry_end
    if group:
        yield group


def _write_archives(
    folder: str,
    date: str,
    archive_bytes: int,
    compression: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def write_records() -> Iterator[dict]:
        captures = _batches_to_rows(batches)
        capture = next(captures, None)
        while capture:
            filesystem, path = _resolve_filesystem(folder)
            filesystem.create_dir(path)
            archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
            with filesystem.open_output_stream(
                f"{path}/{archive}.open", None, _MAX_READ_BYTES
            ) as stream:
                while capture and (not offset or offset < archive_bytes):
                    capture["record_type"] = (
                        "response" if "payload" in capture else "revisit"
                    )
                    capture["record_id"] = f"<{uuid.uuid4().urn}>"
                    length = stream.write(
                        zlib.compress(
                            _serialize_record(capture, date), compression, _GZIP_WBITS
                        )
                    )
                    yield {
                        **capture,
                        "payload": None,
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }
                    capture, offset = next(captures, None), offset + length
            filesystem.move(f"{path}/{archive}.open", f"{path}/{archive}")

    return _rows_to_batches(write_records(), _INDEX_SCHEMA)


def _read_archives(
    folder: str, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for archive, entries in groupby(
            _batches_to_rows(batches), itemgetter("archive")
        ):
            filesystem, path = _resolve_filesystem(folder)
            with filesystem.open_input_file(f"{path}/{archive}") as file:
                for group in coalesce_ranges(entries, max_gap):
                    start = group[0]["offset"]
                    content = memoryview(
                        file.read_at(
                            group[-1]["offset"] + group[-1]["length"] - start, start
                        )
                    )
                    for entry in group:
                        try:
                            yield _parse_record(
                                content[entry["offset"] - start :][: entry["length"]],
                                entry["record_id"],
                            )
                        except (zlib.error, KeyError, ValueError) as error:
                            raise DamagedRecordError(
                                f"{archive} at byte {entry['offset']}: {error}"
                            ) from error

    return _rows_to_batches(iter_records(), _RECORDS_SCHEMA)


def _serialize_record(capture: dict, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + capture.get("payload", b"")
    fields = {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['payload_digest']}",
    }
    if capture["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = capture["refers_to_record"]
        fields["WARC-Refers-To-Target-URI"] = _target_uri(capture["refers_to_url"])
        fields["WARC-Refers-To-Date"] = date
        fields["WARC-Refers-To-Page-ID"] = capture["refers_to"]
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(gzip_member: memoryview, record_id: str) -> dict:
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    if fields["WARC-Record-ID"] != record_id:
        raise ValueError(f"found {fields['WARC-Record-ID']} in place of {record_id}")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[
            body.index(_BLANK_LINE) + len(_BLANK_LINE) : int(fields["Content-Length"])
        ]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("the payload doesn't have its digest")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "record_id": record_id,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def _target_uri(url: str | None) -> str:
    return _NO_URL if url is None else quote(url, safe=string.punctuation)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _rows_to_batches(rows: Iterator[dict], schema_ddl: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema_ddl.split(","))
    )
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _BYTES_PER_ROW + len(row["payload"] or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
