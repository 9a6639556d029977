"""Test reading CSV files. All data is synthetic, and malformed records are intentional."""

import random

import pytest

from reviewmart.functions.csv_fields import NULL_MARKERS
from reviewmart.plans.load.ingest import open_csv_export
from reviewmart.sources.csv_files import archived_file_no, read_records, restore_files
from reviewmart.sources.csv_records import (
    CsvExport,
    get_accepted_rows,
    get_rejected_records,
)
from tests.comparing import collect_sorted_rows
from tests.rows import make_archive_rows, csv_record, write_csv

TEXT_FIELDS = {"a": "string", "b": "string", "c": "string"}
INVALID = object()


def random_rows(count: int) -> list[list[str]]:
    rng = random.Random(0)
    chars = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "x",
        "é",
        "\0",
        "'",
        "\U0001f3ae",
    ]
    return [
        ["".join(rng.choices(chars, k=rng.randint(0, 6))) for _ in TEXT_FIELDS]
        for _ in range(count)
    ]


def with_row_numbers(rows: list[list[str]]) -> list[tuple]:
    return [
        (row_no, *(text or None for text in row)) for row_no, row in enumerate(rows)
    ]


def make_csv_export(spark, files: dict[int, list[str]], fields) -> CsvExport:
    records = [
        tuple(record.values())
        for file_no, texts in files.items()
        for record in make_archive_rows(file_no, texts)
    ]
    return CsvExport(
        spark.createDataFrame(
            records, "file bigint, byte_offset bigint, raw_text string"
        ),
        fields,
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_text_round_trips_across_split_boundaries(spark, tmp_path, line_end):
    rows = [
        *random_rows(1500),
        ["spans", "several\n\nsplits\n" * 500, "x"],
        *random_rows(50),
    ]
    records = [
        "a,b,c",
        *(csv_record(row, quote_all=i % 3 == 0) for i, row in enumerate(rows)),
    ]
    write_csv(tmp_path / "rows.csv", records, line_end)

    export = open_csv_export(spark, str(tmp_path), TEXT_FIELDS)

    expected = make_archive_rows(0, [record + line_end[:-1] for record in records])
    assert collect_sorted_rows(export.records, "byte_offset", "raw_text") == [
        (r["byte_offset"], r["raw_text"]) for r in expected
    ]
    assert collect_sorted_rows(
        get_accepted_rows(export.judged_records(numbered=True))
    ) == with_row_numbers(rows)


def test_handles_bom_blank_lines_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes("﻿A,b,c\n\n1,2,3\n\r\n4,5,6".encode())
    validated_df = open_csv_export(spark, str(tmp_path), TEXT_FIELDS).judged_records(
        numbered=True
    )
    assert collect_sorted_rows(get_accepted_rows(validated_df)) == [
        (0, "1", "2", "3"),
        (1, "4", "5", "6"),
    ]


def test_rejects_only_the_record_with_unclosed_quote(spark, tmp_path):
    write_csv(tmp_path / "rows.csv", ["a,b,c", '1,"2\n2",3', '4,"cut short', "7,8,9"])
    validated_df = open_csv_export(spark, str(tmp_path), TEXT_FIELDS).judged_records(
        numbered=True
    )
    assert collect_sorted_rows(get_accepted_rows(validated_df)) == [
        (0, "1", "2\n2", "3"),
        (2, "7", "8", "9"),
    ]
    assert collect_sorted_rows(
        get_rejected_records(validated_df), "reason", "raw_text"
    ) == [("field_count", '4,"cut short')]


@pytest.mark.usefixtures("tiny_splits")
def test_unclosed_quote_does_not_affect_later_splits(spark, tmp_path):
    write_csv(tmp_path / "rows.csv", ["a,b,c", '4,"cut short', *["7,8,9"] * 2000])
    validated_df = open_csv_export(spark, str(tmp_path), TEXT_FIELDS).judged_records(
        numbered=True
    )
    assert collect_sorted_rows(get_accepted_rows(validated_df), "row_no") == [
        (row_no,) for row_no in range(1, 2001)
    ]


def test_rejects_out_of_range_timestamps(spark, tmp_path):
    fields = {"timestamp_created": "bigint", "author_last_played": "double"}
    write_csv(
        tmp_path / "rows.csv", [",".join(fields), "1,2.5", f"{-(2**63)},1", "1,1e300"]
    )
    validated_df = open_csv_export(spark, str(tmp_path), fields).judged_records()
    assert collect_sorted_rows(get_accepted_rows(validated_df)) == [(1, 2.5)]
    assert collect_sorted_rows(get_rejected_records(validated_df), "bad_column") == [
        ("author_last_played",),
        ("timestamp_created",),
    ]


def test_restored_volumes_preserve_archive_records_and_order(spark, tmp_path):
    rows = random_rows(400)
    rows_by_file = {-20: rows[:5], -3: rows[5:300], 9: [], 10: rows[300:]}
    archive = make_csv_export(
        spark,
        {
            file_no: ["a,b,c", *map(csv_record, file_rows)]
            for file_no, file_rows in rows_by_file.items()
        },
        TEXT_FIELDS,
    )

    restore_files(archive.records, f"{tmp_path}/files", volume_bytes=1000)

    volumes_df = read_records(spark, f"{tmp_path}/files").select("file").distinct()
    volumes_per_file = dict(
        collect_sorted_rows(volumes_df.groupBy(archived_file_no("file")).count())
    )
    assert set(volumes_per_file) == set(rows_by_file) and volumes_per_file[-3] > 3
    validated_df = open_csv_export(
        spark, f"{tmp_path}/files", TEXT_FIELDS
    ).judged_records(numbered=True)
    assert collect_sorted_rows(get_accepted_rows(validated_df)) == with_row_numbers(
        rows
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "bigint",
            {
                "+7": 7,
                "-007.0": -7,
                "9007199254740993.0": 2**53 + 1,
                str(-(2**63)): -(2**63),
            }
            | dict.fromkeys(
                [str(2**63), "2.5", "1.00", "1.", "1e3", " 1", "1\n", "1,000", "١"],
                INVALID,
            ),
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "2.": 2.0, "+1.5E-2": 0.015}
            | dict.fromkeys(
                ["1,5", "inf", "Infinity", "NAN", "1d", "0x1p3", ".", "1e", "1 "],
                INVALID,
            ),
        ),
        (
            "boolean",
            {"TRUE": True, "fAlSe": False}
            | dict.fromkeys(["1", "yes", "t", "true "], INVALID),
        ),
        ("string", {"Null": "Null", " NA": " NA", " ": " "}),
    ],
)
def test_parses_and_validates_values_by_data_type(spark, kind, values):
    values = values | dict.fromkeys(["", *NULL_MARKERS])
    records = ["other,value", *(csv_record(["x", text]) for text in values)]
    validated_df = make_csv_export(
        spark, {1: records}, {"value": kind, "other": "string"}
    ).judged_records()
    actual = [
        INVALID if row.bad_column == "value" else row.value
        for row in validated_df.orderBy("byte_offset").collect()
    ]
    assert dict(zip(values, actual)) == values


def test_rejected_records_consume_row_numbers_only_in_files_with_valid_headers(spark):
    files = {
        1: ["n", "1"],
        2: ["Is.Set,N", "maybe,x", "true", "true,1,", "true,4"],
        3: ["n,is set", "5,false"],
    }
    validated_df = make_csv_export(
        spark, files, {"n": "bigint", "is_set": "boolean"}
    ).judged_records(numbered=True)
    assert collect_sorted_rows(get_accepted_rows(validated_df)) == [
        (3, 4, True),
        (4, 5, False),
    ]
    assert collect_sorted_rows(get_rejected_records(validated_df)) == [
        (1, 2, "header", None, "1"),
        (2, 9, "bad_value", "is_set", "maybe,x"),
        (2, 17, "field_count", None, "true"),
        (2, 22, "field_count", None, "true,1,"),
    ]
