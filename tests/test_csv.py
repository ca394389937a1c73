"""Tests for reading and writing CSV, using synthetic edge cases."""

import csv
import gzip
import random

import pytest

from claimloom.schema import CLAIMS, PAYERS
from claimloom.sources import csv_files
from claimloom.sources.csv_files import DeliveryError
from tests.support import settings, shown

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}
SINGLE_LINE_CHARS = ["a", " ", '"', ",", "\\", "#", "\t", "é", "😀", "'"]


def random_rows(pieces, count=400):
    choices = random.Random(1).choices
    return [
        tuple(
            "".join(choices(pieces, k=length)) or None
            for length in choices(range(6), k=3)
        )
        for _ in range(count)
    ]


def write_file(path, header, rows, line_end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


def read_in_order(spark, path):
    numbered_df = csv_files.number_records(csv_files.read_raw_csv(spark, str(path)))
    rows = sorted(shown(numbered_df, "position", "x", "y", "z"))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


@pytest.mark.parametrize("splits", [{}, TINY_SPLITS_CONF], ids=["whole", "split"])
@pytest.mark.parametrize(
    ("pieces", "line_end"),
    [
        (SINGLE_LINE_CHARS, "\r\n"),
        ([*SINGLE_LINE_CHARS, "\n", "\r\n", "\r"], "\n"),
        ([*SINGLE_LINE_CHARS, "\n", "\r\n", "\r"], "\r\n"),
    ],
    ids=["no line breaks", "unix", "windows"],
)
def test_preserves_values_and_row_order_across_files_and_splits(
    spark, tmp_path, pieces, line_end, splits
):
    rows = random_rows(pieces)
    rows[7], rows[250] = (None, None, None), (
        "longer than a split",
        "".join(pieces) * 150,
        None,
    )
    header = [" X", "y ", "Z"]
    write_file(tmp_path / "1.csv", header, rows[:30], line_end, "utf-8-sig")
    write_file(tmp_path / "2.csv", header, [], line_end)
    write_file(tmp_path / "3.csv", header, rows[30:], line_end, "utf-8-sig")
    with settings(spark, splits):
        assert read_in_order(spark, tmp_path) == rows


def test_file_with_unescaped_quote_is_splittable(spark, tmp_path):
    (tmp_path / "one.csv").write_text("x,y,z\n" + '1,5" tube,"two\nlines"\n' * 301)
    with settings(spark, TINY_SPLITS_CONF):
        records = csv_files.read_raw_csv(spark, str(tmp_path)).collect()
    assert [row[:3] for row in records] == [("1", '5" tube', "two\nlines")] * 301
    assert len({row.row_no.split for row in records}) > 5


# Maps file content to expected records. Malformed records appear as (error type, raw text).
IRREGULAR_CSV_CASES = {
    'x,y,z\r\n1,"a\r\nb",c\r\n': [("1", "a\r\nb", "c")],
    "x,y,z\r\n1,2,3\n4,5,6\n7,8,9\n": [
        ("1", "2", "3"),
        ("4", "5", "6"),
        ("7", "8", "9"),
    ],
    "x,y,z\n1,2,3\r\n4,5,6\r\n": [("1", "2", "3"), ("4", "5", "6")],
    'x,y,z\n5" tube,"two\nlines",6" box\n': [('5" tube', "two\nlines", '6" box')],
    "x,y,z\n   \n\nx,y,z\n#\0,": [
        ("   ", None, None),
        ("x", "y", "z"),
        ("#\0", None, None),
    ],
    'x,y,z\n1,1,234.50,c\n2,",,",\n': [
        ("surplus_fields", "1,1,234.50,c"),
        ("2", ",,", None),
    ],
    'x,y,z\n1,"cut\n2,b,c\n': [("unclosed_quote", '1,"cut'), ("2", "b", "c")],
    'x,y,z\n"c\n2\n3,"a,b"\n': [
        ("unclosed_quote", '"c'),
        ("2", None, None),
        ("3", "a,b", None),
    ],
    f'x,y,z\n"{"long" * 30}\nend"\n': [
        ("unclosed_quote", '"' + "long" * 30),
        ('end"', None, None),
    ],
    '\nx,y,z\n\n\r\n1,"a\n\nb"\n\n2\n': [("1", "a\n\nb", None), ("2", None, None)],
}


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_irregular_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    for index, content in enumerate(IRREGULAR_CSV_CASES):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())

    def read_records(path):
        records = csv_files.parse_csv(spark, str(path), max_bytes=100).collect()
        sorted_records = sorted(records, key=lambda row: row.row_no)
        return [
            tuple(row[csv_files.MALFORMED_COLUMN] or row[:3]) for row in sorted_records
        ]

    expected = list(IRREGULAR_CSV_CASES.values())
    with settings(
        spark, TINY_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": split_bytes}
    ):
        assert read_records(tmp_path) == sum(expected, [])
        assert [
            read_records(tmp_path / f"{index}.csv") for index in (1, 2)
        ] == expected[1:3]
        with pytest.raises(DeliveryError, match="surplus_fields in 5.csv"):
            csv_files.read_raw_csv(spark, str(tmp_path / "5.csv"))


def test_multiline_header_or_record_is_validated_as_one_record(spark, tmp_path):
    (tmp_path / "one.csv").write_text('x,"y\n",z\n1,"a\n,,,,\nb",c\n2,"a\nb",c,d\n')
    records = csv_files.parse_csv(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [
        tuple(row[csv_files.MALFORMED_COLUMN] or (row.x, row.y, row.z))
        for row in records
    ] == [
        ("1", "a\n,,,,\nb", "c"),
        ("surplus_fields", '2,"a\nb",c,d'),
    ]


def test_rejects_header_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "one.csv").write_text('"x,y,z\n1,2,3\n')
    with pytest.raises(DeliveryError, match="header with an unclosed quote"):
        csv_files.parse_csv(spark, str(tmp_path))


@pytest.mark.parametrize("value", ["a", "a\nb"])
def test_rejects_part_files_with_different_column_orders(spark, tmp_path, value):
    write_file(tmp_path / "1.csv", ["x", "y", "z"], [(value, "b", "c")])
    write_file(tmp_path / "2.csv", ["z", "y", "x"], [("c", "b", value)])
    with pytest.raises(DeliveryError, match="different header"):
        read_in_order(spark, tmp_path)


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = [(None, None, None), *random_rows([*SINGLE_LINE_CHARS, "\n", "\r\n", "\r"])]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert read_in_order(spark, tmp_path / "out") == rows


def test_reads_compressed_part_files(spark, tmp_path):
    (tmp_path / "part.csv.gz").write_bytes(gzip.compress(b'x,y,z\nNA,"a\nb", NA\n'))
    assert read_in_order(spark, tmp_path) == [(None, "a\nb", " NA")]


def test_typed_read_matches_columns_by_name_and_keeps_rows_with_invalid_values(
    spark, tmp_path
):
    header = [
        "note",
        "enrollment_date",
        "insurance_type",
        "state",
        " AGE",
        "gender",
        "Patient_ID",
    ]
    rows = [
        ("?", "2024-02-30", "x", "NA", "60.7", "f", "007"),
        ("", " 2024-02-29", *[""] * 5),
    ]
    write_file(tmp_path / "patients.csv", header, rows)
    patients = csv_files.read_typed_csv(spark, str(tmp_path)).patients
    assert shown(patients.drop("row_no")) == [
        ("007", "f", 60, None, "x", None),
        (None, None, None, None, None, "2024-02-29"),
    ]


def test_error_names_missing_file_or_column(spark, tmp_path):
    write_file(tmp_path / "payers.csv", ["payer_id", "payer_name"], [])
    delivery = csv_files.read_delivery(spark, str(tmp_path))
    with pytest.raises(DeliveryError, match="payer_type"):
        delivery[PAYERS]
    with pytest.raises(DeliveryError, match="claims.csv"):
        delivery[CLAIMS]
