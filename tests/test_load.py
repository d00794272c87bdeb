"""Tests for loading CSV exports. The edge-case payloads and corrupt records are synthetic."""

from datetime import datetime, timezone

import pytest

from scorehall.plans.load import (
    MALFORMED_IMPORTS,
    MALFORMED_RECORDS,
    import_tables,
    load_submission_export,
)
from scorehall.sources.exports import read_export
from scorehall.sources.locations import Location
from scorehall.sources.tables import CANDIDATES, PROVINCES, SUBJECTS, SUBMISSIONS
from tests.builders import create_df, new_store
from tests.comparison import collect_sorted_rows

TEXTS = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        '"""',
        ",",
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "null",
        "#",
        " padded ",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r\n",
        "\t",
        '","',
        '"\n"',
        "é😀\N{LINE SEPARATOR}",
        "a\0b",
    ),
    '[{"jawaban":"\\"A\\", B"}]',
    "x" * 3_000_000,
]
SAVED_AT = datetime(2026, 2, 3, 4, 5, 6, 789012, tzinfo=timezone.utc)
ROWS = [
    (n, n % 2 or None, n % 3 or None, 1, text, text, -1, None, 2, SAVED_AT)
    for n, text in enumerate(TEXTS)
]


def as_record(row):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, row))


def write_export(path, records, line_break="\n"):
    path.parent.mkdir(exist_ok=True)
    lines = [",".join(SUBMISSIONS.columns), *records]
    path.write_bytes("".join(line + line_break for line in lines).encode())


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_csv_round_trip_preserves_all_values(spark, tmp_path, line_break):
    write_export(tmp_path / "export/a.csv", map(as_record, ROWS), line_break)
    store = new_store(spark, tmp_path, {})
    load_submission_export(store, tmp_path / "export", line_break)
    assert collect_sorted_rows(store.read(SUBMISSIONS)) == collect_sorted_rows(
        create_df(spark, SUBMISSIONS, ROWS)
    )
    assert all("exam_bucket=2" in path for path in store.paths(SUBMISSIONS, [2]))
    assert (
        sum("/store/" in path for path in store.read(SUBMISSIONS, [2]).inputFiles())
        == 1
    )


def test_overlapping_and_repeated_loads_deduplicate_submissions(spark, tmp_path):
    malformed_records = [
        "x,1,1,1,[],,0,0,0,",
        "90,1,1",
        ",1,1,1,[],,0,0,0,",
        "91,1,1,1,[],,0,0,0,yesterday",
    ]
    write_export(
        tmp_path / "export/a.csv", [*map(as_record, ROWS[:6]), *malformed_records]
    )
    write_export(tmp_path / "export/b.csv", map(as_record, ROWS[3:9]))
    store = new_store(spark, tmp_path, {SUBMISSIONS: ROWS[8:10]})
    for _ in range(2):
        load_submission_export(store, tmp_path / "export")
        assert collect_sorted_rows(store.read(SUBMISSIONS), "submission_id") == [
            (n,) for n in range(10)
        ]
        quarantined_rows = store.read(MALFORMED_RECORDS).collect()
        assert [row.file.rpartition("/")[2] for row in quarantined_rows] == [
            "a.csv"
        ] * len(malformed_records)
        assert any("yesterday" in row.record for row in quarantined_rows)


def test_columns_are_resolved_by_name_from_each_file_header(spark, tmp_path):
    write_export(tmp_path / "export/a.csv", [])
    header = ",".join(SUBMISSIONS.columns[3:])
    (tmp_path / "export/a.csv").write_text(
        f"id,user_id,exam_id,{header}\n1,7,20,,,,,,,\n"
    )
    (tmp_path / "export/b.csv").write_text(
        f"exam_id,x,user_id,id,{header}\n20,,7,2,,,,,,,\n"
    )
    store = new_store(spark, tmp_path, {})
    with pytest.raises(ValueError, match="lacks.*submission_id"):
        load_submission_export(store, tmp_path / "export")
    load_submission_export(store, tmp_path / "export", columns={"submission_id": "id"})
    assert [row[:3] for row in collect_sorted_rows(store.read(SUBMISSIONS))] == [
        (1, 7, 20),
        (2, 7, 20),
    ]


@pytest.mark.parametrize("following", [[], ['11,1,1,1,"[{""no_soal"":1}]",,0,0,9,']])
def test_file_with_unterminated_quote_is_quarantined_until_fixed(
    spark, tmp_path, following
):
    write_export(
        tmp_path / "export/a.csv", ['10,1,1,1,"[{""no_soal"":1,""sta', *following]
    )
    write_export(tmp_path / "export/b.csv", map(as_record, ROWS[:2]))
    store = new_store(spark, tmp_path, {})
    load_submission_export(store, tmp_path / "export")
    assert collect_sorted_rows(store.read(SUBMISSIONS), "submission_id") == [(0,), (1,)]
    (quarantined_row,) = store.read(MALFORMED_RECORDS).collect()
    assert (
        quarantined_row.file.endswith("a.csv")
        and "quoting is broken" in quarantined_row.record
    )

    write_export(tmp_path / "export/a.csv", ["10,1,1,1,[],,0,0,0,", *following])
    load_submission_export(store, tmp_path / "export")
    assert store.read(SUBMISSIONS).count() == 3 + len(following)
    assert store.read(MALFORMED_RECORDS).isEmpty()


def test_import_keeps_duplicates_and_quarantines_lossy_casts(spark, tmp_path):
    (tmp_path / "subjects.csv").write_text('label,id\n"",1\n,2\n,2\nshort\nx,two\n')
    provinces_df = spark.sql("VALUES (1D, 'é'), (2.5D, 'half') AS t(id, province_name)")
    provinces_df.write.parquet(str(tmp_path / "provinces"))
    column_mapping = {"subject_id": "id", "subject_name": "label"}
    locations = {
        SUBJECTS: Location(str(tmp_path / "subjects.csv"), "csv", column_mapping),
        PROVINCES: Location(str(tmp_path / "provinces"), columns={"province_id": "id"}),
    }
    store = new_store(spark, tmp_path, {SUBJECTS: [(9, "replaced")]})
    for _ in range(2):
        report_df = import_tables(store, locations)
        assert collect_sorted_rows(store.read(SUBJECTS)) == [
            (1, ""),
            (2, None),
            (2, None),
        ]
        assert store.read(MALFORMED_IMPORTS).count() == 3
    assert collect_sorted_rows(report_df.filter("data_type = 'string'")) == [
        ("provinces", "province_name", "string", 1, 0, 2, 2, 2),
        ("subjects", "subject_name", "string", 3, 2, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="lacks.*province_id"):
        import_tables(store, {PROVINCES: Location(str(tmp_path / "provinces"))})


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_large_file_is_validated_and_parsed_across_partitions(
    spark, tmp_path, configure, line_break
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    texts = [*TEXTS[:-1], 'one,"1"\r\n\n' * 900, "\r\n" * 4000]
    rows = [
        (n, 1, 1, 1, texts[n % len(texts)], "a\nb" * (n % 2))
        for n in range(len(texts) * 2)
    ]
    write_export(tmp_path / "export/a.csv", map(as_record, rows), line_break)
    assert spark.read.text(str(tmp_path / "export")).rdd.getNumPartitions() > 10
    actual_df = read_export(
        spark, Location(str(tmp_path / "export"), "csv"), SUBMISSIONS, line_break
    )
    assert collect_sorted_rows(actual_df, *SUBMISSIONS.columns) == collect_sorted_rows(
        create_df(spark, SUBMISSIONS, rows)
    )

    valid_records = [as_record((n, *[None] * 9)) for n in range(2000)]
    write_export(
        tmp_path / "broken/a.csv",
        [*valid_records, '5,1,1,1,a"b"c,,,,,', *valid_records],
        line_break,
    )
    actual_df = read_export(
        spark, Location(str(tmp_path / "broken"), "csv"), SUBMISSIONS, line_break
    )
    assert actual_df.collect()[0].unfit_record.endswith("line 2002")


@pytest.mark.parametrize(
    ("records", "problem"),
    [
        ('1,"ani",\n2,"bu', "quoting is broken by line 3"),
        ("x,ani,\ny,budi,\n", "none of the 2"),
        ("", "without a header"),
    ],
)
def test_import_of_corrupt_source_leaves_all_tables_unchanged(
    spark, tmp_path, records, problem
):
    (tmp_path / "candidates.csv").write_text(
        records and f"user_id,username,image\n{records}"
    )
    (tmp_path / "subjects.csv").write_text("subject_id,subject_name\n1,new\n")
    locations = {
        t: Location(f"{tmp_path}/{t.name}.csv", "csv") for t in (SUBJECTS, CANDIDATES)
    }
    store = new_store(
        spark, tmp_path, {CANDIDATES: [(7, "old")], SUBJECTS: [(9, "old")]}
    )
    with pytest.raises(ValueError, match=problem):
        import_tables(store, locations)
    assert store.version == 0
    assert collect_sorted_rows(store.read(CANDIDATES)) == [(7, "old", None)]


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_import_distinguishes_missing_column_from_all_null_column(
    spark, tmp_path, kind
):
    store = new_store(spark, tmp_path, {})

    def import_with_extra_file(dir_name, extra_df):
        source_dir = str(tmp_path / dir_name)
        create_df(spark, SUBMISSIONS, ROWS[2:3]).coalesce(1).write.save(
            source_dir, kind
        )
        extra_df.coalesce(1).write.save(source_dir, kind, "append")
        import_tables(store, {SUBMISSIONS: Location(source_dir, kind)})

    nulls_df = create_df(spark, SUBMISSIONS, [(50,)])
    import_with_extra_file("nulls", nulls_df)
    for column in ("track", "n_wrong", "saved_at"):
        with pytest.raises(ValueError, match=f"part-.* lacks the column {column}"):
            import_with_extra_file(column, nulls_df.withColumnRenamed(column, "other"))
    assert collect_sorted_rows(store.read(SUBMISSIONS), "submission_id") == [
        (2,),
        (50,),
    ]
