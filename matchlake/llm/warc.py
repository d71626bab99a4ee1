"""Spark source and sink for WARC files. Tasks stream files at any location ``resolve_task_folder`` supports."""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.lookups import with_lookup
from matchlake.llm.warc_records import format_record, read_records
from matchlake.sources.files import Folder
from matchlake.sources.task_files import TaskFolder, resolve_task_folder

SUFFIX = ".warc.gz"

_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 512
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` for each duplicate page. Originals are selected by digest to avoid shuffling payloads."""
    by_digest = pages.groupBy("digest", length("payload").alias("bytes"))
    candidates = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    is_revisited = when(col("pages") > 1, col("bytes") >= min_revisit_bytes)
    originals = candidates.where(
        is_revisited & col("original.page_id").isNotNull()
    ).select("digest", "original")
    joined = with_lookup(
        pages, "original", col("digest"), originals, spread=col("page_id")
    )
    is_other_page = ~col("page_id").eqNullSafe(col("original.page_id"))
    return joined.withColumn("original", when(is_other_page, col("original")))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored
    as a response record and the others as revisit records that refer to it. Each task writes one archive to a
    hidden file and renames it on completion, so task retries do not create duplicate archives.

    Null ``html`` becomes an empty payload, and payloads are never truncated. Null IDs and URLs are omitted from the
    headers; spaces and control characters in URLs are percent-encoded. A page without an ID is never a revisit
    target. Duplicate rows each get a record. Other columns are ignored, and empty input leaves an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    task_folder = resolve_task_folder(pages.sparkSession, target.uri)
    if target.list("", f"*{SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives.")
    target.create_folder("")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        records = (
            format_record(**page, date=date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        counter = count()
        counted_records = (
            record for record, _ in zip(chain([first_record], records), counter)
        )
        task_folder.connect().write(
            file_name, counted_records, attempt=uuid.uuid4().hex
        )
        yield pa.record_batch({"records": [next(counter)]})

    payloads = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    prepared_pages = _with_originals(
        payloads.withColumn("digest", unhex(sha1("payload"))), min_revisit_bytes
    )
    return (
        prepared_pages.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], task_folder: TaskFolder, root: str
) -> Iterator[pa.RecordBatch]:
    folder = task_folder.connect()
    records = []
    buffered_bytes = 0
    for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        with folder.open(unquote(uri).removeprefix(root)) as archive:
            for record in read_records(archive):
                records.append(record | {"file": uri})
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files into one row per record. Each file is read sequentially by one task.

    ``payload`` is the HTTP body, or the whole block of a non-HTTP record, and ``payload_digest`` is its Base32
    SHA-1. A revisit record has no payload, but reports the size and digest of the one it ``refers_to``.

    A record that fails validation has a null payload and ``problem`` set to ``damaged_gzip``, ``not_warc``,
    ``wrong_length``, ``wrong_block_digest`` or ``wrong_payload_digest``. Reading continues with the next record.
    Missing headers become nulls, and a folder without archives produces an empty DataFrame.
    """
    source = Folder(spark, folder)
    task_folder = resolve_task_folder(spark, source.uri)
    root = source.path("")
    listing = spark.read.load(
        source.uri, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = listing.select(col("_metadata.file_path").alias("file"))
    return files.mapInArrow(
        lambda batches: _read_files(batches, task_folder, root),
        from_arrow_schema(_RECORD_SCHEMA),
    )
