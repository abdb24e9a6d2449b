"""Write pages to WARC archives, make archives seekable, and read records through an index.

An archive gzipped as a single stream can only be read sequentially, by one task. `normalize_archives`
decompresses it once and writes each record as a separate gzip member, with a sidecar index of member
offsets. Any task can then read any record, and standard gzip tools can still read the whole file.
"""

import gzip
import io
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.functions import named_columns
from tickerloom.llm.files import create, unique_path, open_file
from tickerloom.llm.frames import join_lookup, stored, to_valid_text
from tickerloom.llm.warc_records import (
    RECORD_END,
    parse_header_fields,
    build_page_record,
    read_records,
)
from tickerloom.operators.skew import repartition_by_key

MIN_REVISIT_BYTES = 100
BYTES_PER_ARCHIVE = 1 << 30
INDEX_SUFFIX = ".idx.jsonl"

_GZIP_WBITS = 31
_STREAM_LEVEL, _MEMBER_LEVEL = 1, 4
_BYTES_PER_READ = 4 << 20
_BYTES_PER_BATCH = 4 << 20
_INDEX_SCHEMA = "path string, offset bigint, length bigint, record_type string, record_id string, url string"
_PAGES_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    bytes_per_archive: int = BYTES_PER_ARCHIVE,
) -> DataFrame:
    """Write one record per row to single-stream gzip archives in a new `output_dir` and return their `path`s.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least `min_revisit_bytes`
    are deduplicated: rows with the lowest `page_id` become response records and the rest become revisit
    records. A null ID never counts as the lowest. Duplicate rows are written again with the same record
    ID. A null or empty URL is written as `about:blank`, and invalid URI characters are percent-encoded.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = to_valid_text("html").cast("binary")
    columns = (
        to_valid_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), *columns)
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicate_digests = stored(
        by_digest.agg(*named_columns(least_id="min(page_id)", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    original_id_sql = "if(page_id <=> least_id, NULL, least_id) AS original"
    records = join_lookup(rows, duplicate_digests, ["digest"], "left").selectExpr(
        *rows.columns, original_id_sql
    )

    def write_partition(partition_pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in partition_pages:
            path = unique_path(f"{output_dir}/archives", ".warc.gz")
            with create(path) as file, gzip.GzipFile(
                "", "wb", _STREAM_LEVEL, file, mtime=0
            ) as stream:
                for page in chain([first_page], partition_pages):
                    stream.write(build_page_record(**page, date=date))
                    if stream.tell() >= bytes_per_archive:
                        break
            yield {"path": path}

    return stored(
        _map_partitions(records, write_partition, "path string"),
        f"{output_dir}/manifest",
    )


def normalize_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Rewrite the archives listed in `path` to a new `output_dir`, with one gzip member per record and a sidecar index.

    Returns `source`, the new `path` and `n_records`. The index is written to `path + INDEX_SUFFIX` with
    one JSON line per record. Records are copied byte for byte in chunks, regardless of their size or
    the input's gzip member boundaries. Null paths are skipped and duplicate paths are read once.
    A corrupt archive fails the job rather than silently dropping records.
    """

    def recompress_partition(sources: Iterator[dict]) -> Iterator[dict]:
        for source in map(itemgetter("path"), sources):
            path = unique_path(f"{output_dir}/archives", ".warc.gz")
            try:
                yield {
                    "source": source,
                    "path": path,
                    "n_records": _recompress_per_record(source, path),
                }
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{source} is damaged: {error}") from error

    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartition(max(archives.count(), 1))
    manifest = _map_partitions(
        partitioned_paths,
        recompress_partition,
        "source string, path string, n_records bigint",
    )
    return stored(manifest, f"{output_dir}/manifest")


def read_index(archives: DataFrame) -> DataFrame:
    """Read the indexes of normalized archives: `path`, `offset`, `length`, `record_type`, `record_id` and `url`."""

    def read_entries(partition_archives: Iterator[dict]) -> Iterator[dict]:
        for archive in partition_archives:
            with io.TextIOWrapper(
                open_file(archive["path"] + INDEX_SUFFIX), "ascii"
            ) as index_file:
                yield from (archive | json.loads(line) for line in index_file)

    return _map_partitions(archives.select("path"), read_entries, _INDEX_SCHEMA)


def read_pages(index: DataFrame) -> DataFrame:
    """Read the response and revisit records for any subset of `read_index` rows, in parallel even within one archive.

    A revisit has a null `payload`; its `payload_bytes` and `payload_digest` come from its headers and
    describe the full payload. `page_id` and `refers_to` are null in archives written by other tools.
    """

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for path, archive_entries in groupby(entries, itemgetter("path")):
            with open_file(path) as file:
                for entry in archive_entries:
                    yield _parse_page(
                        zlib.decompress(
                            file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                        )
                    )

    page_entries = index.where("record_type IN ('response', 'revisit')")
    byte_ranges = page_entries.selectExpr(
        "path", "offset", "length", f"offset div {_BYTES_PER_READ} AS stretch"
    )
    return _map_partitions(
        repartition_by_key(byte_ranges, "path", "stretch").sortWithinPartitions(
            "path", "offset"
        ),
        read_partition,
        _PAGES_SCHEMA,
    )


def _recompress_per_record(source_path: str, output_path: str) -> int:
    n_records = 0
    with open_file(source_path) as source_file, create(
        output_path
    ) as output_file, create(output_path + INDEX_SUFFIX) as index_file:
        for n_records, record in enumerate(
            read_records(gzip.GzipFile("", "rb", fileobj=source_file)), 1
        ):
            offset, compressor = output_file.tell(), zlib.compressobj(
                _MEMBER_LEVEL, wbits=_GZIP_WBITS
            )
            for chunk in chain([record.header], record.block, [RECORD_END]):
                output_file.write(compressor.compress(chunk))
            output_file.write(compressor.flush())
            entry = {
                "offset": offset,
                "length": output_file.tell() - offset,
                "record_type": record.fields.get("warc-type"),
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
            index_file.write(json.dumps(entry).encode() + b"\n")
    return n_records


def _parse_page(record_bytes: bytes) -> dict:
    _, fields, block = next(read_records(io.BytesIO(record_bytes)))
    http_header, _, payload = b"".join(block).partition(b"\r\n\r\n")
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": (
            _parse_optional_int(parse_header_fields(http_header).get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": None if is_revisit else payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows, returning its output to Spark in Arrow batches of bounded byte size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        buffer, buffered_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 8
                for value in row.values()
            )
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
