"""Read and write WARC archives with an index of each record's location, URL and digest.

Records are selected by filtering or joining the index, which is a Parquet table. Only their byte ranges
are then read, in file order and with nearby ranges coalesced into one request. Executors open the
archives through ``pyarrow.fs``, so the folder must be on a file system accessible to both Spark and Arrow.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    sha1,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightmart.llm.arrays import bounded_slices
from nightmart.llm.warc_records import Capture, read_record, write_record
from nightmart.operators.joins import skew_aware_join
from nightmart.sources.locations import Location
from nightmart.sources.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "stretch": pa.int64(),
        "record_type": pa.string(),
        "stored_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# Records in the same file split are read by the same task.
_SPLIT_BYTES = 16 * 2**20
# Reading across a gap of this size is cheaper than making another request.
_MAX_GAP_BYTES = 64 * 2**10
_IO_BUFFER_BYTES = 4 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per page to ``archives/*.warc.gz`` in a new ``folder`` and return the stored index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response and the rest as revisits. Null payloads are written as empty. Null URLs and ids stay
    null in the index and sort lowest. Duplicate rows each get a record, and empty input gives an empty index.

    An archive rolls over at ``file_bytes`` and gets its final name only after it is closed. The index lists
    only files from successful tasks, so failed or retried tasks do not add duplicate pages.
    """
    spark = pages.sparkSession
    root = Location(spark, folder).absolute()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    pages = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    records = skew_aware_join(
        pages,
        _find_revisits(pages, min_revisit_bytes),
        ["page_id", "digest"],
        "left",
        null_safe=True,
    )
    write = partial(
        _write_files,
        folder=(root / "archives").make_folder().uri,
        date=date,
        file_bytes=file_bytes,
    )
    records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        (root / "index").uri
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``digest``, ``record_type``, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (Location(spark, folder) / "index").uri
    )


def read_pages(selected: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload`` for ``selected`` index rows.

    A revisit resolves to the payload of the response it references, even if that response was not selected.
    Payloads are never shuffled: revisits of a page are distributed across tasks, and each task reads it directly.
    """
    spark = selected.sparkSession
    archives_uri = (Location(spark, folder).absolute() / "archives").uri
    split_id = xxhash64("file", floor(col("offset") / _SPLIT_BYTES))
    entries = selected.select(*_INDEX_SCHEMA.names, split_id.alias("stretch"))
    is_revisit = col("record_type") == "revisit"

    responses = _read_records(entries.where(~is_revisit), archives_uri)
    revisits = _read_records(entries.where(is_revisit), archives_uri)
    revisits = materialize(
        revisits.select("page_id", "url", "digest", "stretch", "refers_to"), "revisits"
    )
    originals = (
        read_index(spark, folder)
        .where(~is_revisit)
        .groupBy(col("page_id").alias("refers_to"), "digest")
        .agg(F.min(struct("file", "offset", "length")).alias("place"))
        .select("refers_to", "digest", "place.*")
    )
    resolved = _read_records(
        skew_aware_join(revisits, originals, ["refers_to", "digest"]), archives_uri
    )
    resolved = resolved.withColumns(
        {"record_type": lit("revisit"), "refers_to": col("stored_id")}
    )
    return responses.unionByName(resolved).select(
        "page_id", "url", "record_type", "refers_to", "payload"
    )


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one file's index entries, already sorted by offset, into size-bounded range requests."""
    request: list[dict] = []
    for entry in entries:
        if request and (
            entry["offset"] - _end_offset(request[-1]) > _MAX_GAP_BYTES
            or _end_offset(entry) - request[0]["offset"] > _IO_BUFFER_BYTES
        ):
            yield request
            request = []
        request.append(entry)
    if request:
        yield request


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``digest`` of duplicate pages, with the ``original`` page that stores their payload."""
    candidates = materialize(
        pages.where(length("payload") >= min_revisit_bytes).drop("payload"), "digests"
    )
    original = F.max(struct("page_id", "url")).alias("original")
    originals = (
        candidates.groupBy("digest")
        .agg(original, count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = skew_aware_join(candidates, originals, ["digest"]).where(
        "page_id IS DISTINCT FROM original.page_id"
    )
    return materialize(
        duplicates.select("page_id", "digest", "original").distinct(), "revisits"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _open_folder(folder)
    pages = (
        page
        for batch in batches
        for row_slice in bounded_slices(
            pc.binary_length(batch["payload"]).to_numpy(), _IO_BUFFER_BYTES
        )
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        temp_path, entries, content_hash = (
            f"{path}/.{uuid.uuid4().hex}.open",
            [],
            hashlib.sha1(),
        )
        with fs.open_output_stream(temp_path, buffer_size=_IO_BUFFER_BYTES) as archive:
            for page in chain([first_page], pages):
                capture = Capture(page["page_id"], page["url"], page["digest"])
                original = page["original"] and Capture(
                    **page["original"], digest=page["digest"]
                )
                record = write_record(capture, page["payload"], date, original)
                record_type = "revisit" if original else "response"
                entries.append(
                    vars(capture)
                    | {
                        "record_type": record_type,
                        "offset": archive.tell(),
                        "length": len(record),
                    }
                )
                archive.write(record)
                content_hash.update(record)
                if archive.tell() >= file_bytes:
                    break
        # File names are content-addressed, so a retried task overwrites the previous attempt's file.
        name = f"{content_hash.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": name} for entry in entries], _INDEX_SCHEMA
        )


def _read_records(entries: DataFrame, folder: str) -> DataFrame:
    sorted_entries = entries.repartition("stretch").sortWithinPartitions(
        "file", "offset"
    )
    return sorted_entries.mapInArrow(
        partial(_read_ranges, folder=folder), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for entry, member in _read_gzip_members(batch.to_pylist(), folder):
            record = read_record(member)
            rows.append(
                entry
                | vars(record)
                | {"page_id": entry["page_id"], "stored_id": record.page_id}
            )
            buffered_bytes += len(member) + len(record.payload)
            if buffered_bytes >= _IO_BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _read_gzip_members(
    entries: list[dict], folder: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield each index entry with the gzip member it points to."""
    fs, path = _open_folder(folder)
    for name, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        with fs.open_input_file(f"{path}/{name}") as archive:
            for request in coalesce_ranges(file_entries):
                start = request[0]["offset"]
                data = archive.read_at(_end_offset(request[-1]) - start, start)
                yield from (
                    (entry, data[entry["offset"] - start : _end_offset(entry) - start])
                    for entry in request
                )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Hadoop paths are unescaped, but Arrow expects a percent-encoded URI."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]
