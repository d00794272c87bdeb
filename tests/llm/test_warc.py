"""Test WARC round trips across split sizes, using synthetic pages and corruption."""

import gzip
import io
import random

import pyarrow as pa
import pytest

from scorehall.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from scorehall.llm.warc import read_warc, write_warc
from scorehall.llm.warc_members import compress_record, read_members_in_range
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns, write_table

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
HTML = [
    *EDGE_CASE_TEXTS * 2,
    *["é" * 500, "a" * 999] * 3,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    prose(0, 200_000),
]


def create_pages_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_gzip_member(block, level=6):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:\r\n {len(block)}\r\n\r\n"
    )
    return compress_record(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(data, step):
    ranges = (
        (start, min(start + step, len(data))) for start in range(0, len(data), step)
    )
    members_per_range = (
        read_members_in_range(io.BytesIO(data), len(data), *bounds) for bounds in ranges
    )
    return [
        record.block
        for members in members_per_range
        for member in members
        for record in member.records
    ]


@pytest.mark.parametrize("step", [1, 2, 97, 8192, 10**6])
def test_reads_each_record_once_without_parsing_nested_archives(step):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(9000)) for _ in range(9))
    gzip_like_blocks = [
        b"\x1f\x8b\x08" * 9,
        make_gzip_member(b"decoy"),
        gzip.compress(b"other"),
    ]
    blocks = [b"", *gzip_like_blocks, nested_archive, make_gzip_member(b"")]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), step
        )
        == blocks
    )


@pytest.mark.parametrize("step", [50, 40_000, 10**6])
@pytest.mark.parametrize("place", [0, 30_000, 100_000, -1])
def test_corrupt_archive_raises(step, place):
    data = b"".join(
        make_gzip_member(random.Random(n).randbytes(20_000)) for n in range(7)
    )
    with pytest.raises(ValueError, match="no intact"):
        read_in_ranges(data[:place] + data[place:][1:], step)


def test_edge_case_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(HTML)]
    rows += [(None, None, "é" * 500), (90, "a b\r\nWARC-Type: x", "b" * 1000)] * 2
    pages = spark.createDataFrame(create_pages_table(rows))
    warc_dir = tmp_path / "a b%20c"
    assert write_warc(with_clashing_columns(pages), str(warc_dir)) == len(rows)
    records = read_warc(spark, str(warc_dir), split_bytes=3001).collect()
    unsplit_df = read_warc(spark, str(warc_dir))
    assert collect_sorted_rows(unsplit_df, "path", "offset") == sorted(
        (row.path, row.offset) for row in records
    )

    records_by_id = {record.headers["warc-record-id"]: record for record in records}
    resolved = [
        records_by_id.get(record.headers.get("warc-refers-to"), record)
        for record in records
    ]
    actual = [
        (record.page_id, original.payload.decode())
        for record, original in zip(records, resolved)
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, html or "") for n, _, html in rows), key=str
    )
    assert collect_sorted_rows(
        unsplit_df.filter("page_id IS NULL OR page_id = 90"), "record_type", "url"
    ) == [
        *[("response", "a%20b%0D%0AWARC-Type:%20x")] * 2,
        *[("response", "about:blank")] * 2,
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in warc_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(pages, str(warc_dir))


@pytest.mark.parametrize("html", [HTML, []], ids=["odd", "empty"])
def test_revisit_records_match_sql(spark, tmp_path, html):
    pages = create_pages_table([(n, None, text) for n, text in enumerate(html)])
    data_dir = write_table(tmp_path, "pages", pages)
    assert_matches_sql(archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir)


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), ARCHIVED_PAGES_SQL, sample_dir
    )


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"cut off")[:-3]
    )
    with pytest.raises(Exception, match=r"cut\.warc\.gz: no intact"):
        read_warc(spark, str(tmp_path)).collect()
