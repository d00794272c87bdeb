"""Read and write web archives (WARC 1.1) with one gzip member per record.

Spark treats gzip files as non-splittable. This module splits them into byte ranges instead: each
task scans its split for the first valid member and reads the records that start within the split.
No index is needed.

Tasks open the files with PyArrow, so they must be on a file system it supports: a shared mount,
HDFS, S3, GCS or Azure.
"""

import io
import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    when,
)

from scorehall.llm.batches import BATCH_BYTES, Batches, map_batches
from scorehall.llm.warc_members import compress_record, read_members_in_range
from scorehall.operators.joins import join_hot_keys
from scorehall.sources.files import Folder

_SUFFIX = ".warc.gz"
# Standard WARC profile URI for a record whose payload duplicates that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20

_RECORDS = "path string, offset bigint, headers map<string, string>, http_header string, payload binary"
_RECORD_TYPES = {
    "path": pa.string(),
    "offset": pa.int64(),
    "headers": pa.map_(pa.string(), pa.string()),
    "http_header": pa.string(),
    "payload": pa.binary(),
}


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id`
    is written as a response, and the rest as revisits that refer to it. Each task writes one
    temporary file and renames it on completion, so task retries are idempotent. The `_SUCCESS`
    marker is written last.

    Null `html` becomes an empty payload, a null URL becomes `about:blank`, and whitespace in URLs
    is percent-encoded. Pages with a null id, or tied for the largest id, are always responses.
    Extra columns are ignored, and empty input produces no archive. `folder` must contain no files.
    Pages are never split across records, so each must fit in task memory. Record ids are derived
    from the page id, URL and payload, so rows that match on all three share an id.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names() or target.has_file("_SUCCESS"):
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        records = (
            row for batch in batches for row in batch[0].to_numpy(zero_copy_only=False)
        )
        if first := next(records, None):
            members = (
                compress_record(record, compression_level)
                for record in chain([first], records)
            )
            yield pa.record_batch({"n": [_write_file(uri, members)]})

    records = _mark_revisits(pages, min_revisit_bytes).select(
        _record(date).alias("record")
    )
    n_written = (
        map_batches(records, write_partition, "n bigint").agg(F.sum("n")).first()[0]
    )
    target.create_text("_SUCCESS", "")
    return n_written or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the `.warc.gz` files under `path` in splits of `split_bytes`, one row per record.

    The output has the file `path`, the member `offset`, all `headers` keyed by lowercase name, the
    optional `http_header` and the `payload`, plus `record_type`, `url`, `payload_digest`, `page_id`
    and `refers_to` extracted from the headers. Missing fields are null.

    The result does not depend on `split_bytes`. Empty files and directories produce no rows. A
    corrupt or truncated file fails the job with an error that includes its path and the offset.
    """
    reader = spark.read.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    files = (
        reader.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / split_bytes), 2 * spark.sparkContext.defaultParallelism
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(split_offsets)).repartition(n_partitions)

    def read_splits(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_range(
                    split["path"], split["length"], split["start"], split_bytes
                )

    headers = col("headers")
    return map_batches(splits, read_splits, _RECORDS).withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "payload_digest": headers["warc-payload-digest"],
            "page_id": headers["warc-page-id"].try_cast("bigint"),
            "refers_to": headers["warc-refers-to-page-id"].try_cast("bigint"),
        }
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its `payload`, `digest` and, for revisits, the `original` page."""
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for char in "\t\n\r ":
        url = replace(url, lit(char), lit(quote(char)))
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    payloads = payloads.withColumn("digest", sha1("payload"))
    by_digest = payloads.filter(length("payload") >= min_bytes).groupBy("digest")
    latest_page = F.max(struct("page_id", "url"))
    originals = by_digest.agg(latest_page.alias("original"), F.count("*").alias("n"))
    joined = join_hot_keys(
        payloads, originals.filter("n > 1").drop("n"), ["digest"], "left"
    )
    is_revisit = col("page_id") < col("original.page_id")
    return joined.withColumn("original", when(is_revisit, col("original")))


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its original without a lookup."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), url, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record(date: str) -> Column:
    """Serialise a page as an uncompressed WARC record. Revisits omit the HTTP body."""
    original = col("original")
    is_revisit = col("original").isNotNull()
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        length("payload"),
        lit("\r\n\r\n"),
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["url"])
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Refers-To-Page-ID": original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return concat(header.cast("binary"), body, lit(b"\r\n\r\n"))


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which is not percent-encoded."""
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


def _write_file(folder_uri: str, members: Iterator[bytes]) -> int:
    task = TaskContext.get()
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.attempt-{task.taskAttemptId()}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in members:
            file.write(member)
            count += 1
    fs.move(temp_path, f"{folder}/part-{task.partitionId():06d}{_SUFFIX}")
    return count


def _read_range(uri: str, size: int, start: int, split_bytes: int) -> Batches:
    fs, path = _resolve_filesystem(uri)
    rows, n_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
        try:
            for member in read_members_in_range(
                file, size, start, min(start + split_bytes, size)
            ):
                for record in member.records:
                    rows.append(
                        (uri, member.start, record.headers, *record.split_http())
                    )
                    n_bytes += len(record.block) + sum(
                        map(len, record.headers.values())
                    )
                if n_bytes >= BATCH_BYTES:
                    yield _to_batch(rows)
                    rows, n_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{uri}: {error}") from error
    yield _to_batch(rows)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_TYPES)))
