"""Tests for how many times a load scans a CSV file's text. The malformed records are synthetic."""

import pytest

from claimloom.plans.load import MALFORMED_RECORDS, LoadPolicy, load_table
from claimloom.schema import DISPENSING_EVENTS as EVENTS
from claimloom.sources.csv_files import read_delivery
from tests.support import write_delivery, make_dict_rows, settings, shown
from tests.volume.support import (
    NOW,
    LOW_BROADCAST_THRESHOLD_CONF,
    make_populated_warehouse,
    make_scan_counter,
)


def load_events(warehouse, delivery_dir):
    with settings(warehouse.spark, LOW_BROADCAST_THRESHOLD_CONF):
        events_df = read_delivery(warehouse.spark, delivery_dir, keep_malformed=True)[
            EVENTS
        ]
        return load_table(
            warehouse, EVENTS, events_df, NOW, LoadPolicy(quarantine=True)
        )


def test_lines_are_scanned_once_each_to_locate_join_and_parse(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        ("E1", "C1", "a\n\nb"),
        ("E1", "C0", "copy"),
        ("E2", "C9", None),
        ("E3", None, None),
    ]
    edge_cases += [(None, "C1", "no id"), ("N/A", "C1", "no id either")]
    events = make_dict_rows("dispense_id claim_id pharmacist_notes", *edge_cases)
    events += [{"dispense_id": f"F{i}"} for i in range(200)]
    delivery_dir = write_delivery(tmp_path / "files", dispensing_events=events)
    with open(f"{delivery_dir}/dispensing_events.csv", "a") as file:
        file.write("," * 10 + '\n"cut\n')
    warehouse = make_populated_warehouse(spark, tmp_path, 2)
    count_scans = make_scan_counter(spark, monkeypatch)

    result = load_events(warehouse, delivery_dir)
    assert count_scans("/lines-") == 3
    assert (result.rows_read, result.rows_malformed, result.rows_repeated) == (
        208,
        2,
        2,
    )
    assert (result.rows_faulty, result.rows_stored) == (3, 201)
    first_event_df = warehouse.read(EVENTS.name).filter("dispense_id = 'E1'")
    assert shown(first_event_df, "claim_id", "pharmacist_notes") == [("C1", "a\n\nb")]
    assert sorted(shown(warehouse.read(MALFORMED_RECORDS), "text")) == [
        ('"cut',),
        ("," * 10,),
    ]


@pytest.mark.parametrize(("rest", "malformed"), [("", 0), ('"cut\n', 1)])
def test_file_without_valid_records_loads_no_rows(spark, tmp_path, rest, malformed):
    delivery_dir = write_delivery(tmp_path / "files", dispensing_events=[])
    with open(f"{delivery_dir}/dispensing_events.csv", "a") as file:
        file.write(rest)
    result = load_events(make_populated_warehouse(spark, tmp_path, 2), delivery_dir)
    assert (result.status, result.rows_stored) == ("loaded", 0)
    assert result.rows_read == result.rows_malformed == malformed
