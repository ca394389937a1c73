"""Tests for parsing large CSV files with multiline fields. The data is synthetic."""

from claimloom.sources import csv_files, csv_records
from tests.support import settings, shown
from tests.volume.support import LOW_BROADCAST_THRESHOLD_CONF, spy


def test_finds_record_boundaries_without_shuffling_all_line_text(
    spark, tmp_path, monkeypatch
):
    rows = [(str(n), "a\n\nb" if n % 10 == 0 else "c,d") for n in range(2000)]
    lines = "".join(f'{x},"{y}"\r\n\n' for x, y in rows)
    (tmp_path / "one.csv").write_bytes(f'x,y\n{lines}"cut\nlast,one\n'.encode())
    window_calls = spy(monkeypatch, csv_records, "_composed")
    with settings(
        spark,
        LOW_BROADCAST_THRESHOLD_CONF | {"spark.sql.files.maxPartitionBytes": "5000"},
    ):
        parsed_df = csv_files.parse_csv(spark, str(tmp_path))
        ordered_rows = [row[1:] for row in sorted(shown(parsed_df, "row_no", "x", "y"))]
        malformed_rows = shown(
            csv_files.get_malformed_records(parsed_df), "problem", "text"
        )
    assert ordered_rows == [*rows, (None, None), ("last", "one")]
    assert malformed_rows == [("unclosed_quote", '"cut')]
    assert window_calls and not any(
        {"value", "text"} & {*args[0].columns} for args, _ in window_calls
    )
