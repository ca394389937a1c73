"""End-to-end CLI tests, from validating a delivery to querying the warehouse."""

from claimloom.cli import main
from claimloom.sources.warehouse import Warehouse, read_table
from tests.support import write_delivery

CLAIMS = [
    {
        "claim_id": f"CLM{number:06d}",
        "claim_status": "Approved" if number % 3 else "Pending",
    }
    for number in range(1, 301)
]
EVENTS = [
    {
        "dispense_id": f"E{number}",
        "claim_id": claim["claim_id"],
        "days_to_deliver": number % 10,
    }
    for number, claim in enumerate(CLAIMS)
    if claim["claim_status"] == "Approved"
]


def test_cli_workflow_end_to_end(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "out")
    input_dir = write_delivery(
        tmp_path / "files", claims=CLAIMS, dispensing_events=EVENTS
    )
    assert main(["init", warehouse_dir]) == 0
    assert main(["check", input_dir, warehouse_dir, output_dir]) == 0
    options = ["--at", "2025-01-01", "--by", "me", "--cold-chain-brands", "Alpha"]
    assert main(["load", input_dir, warehouse_dir, *options]) == 0

    tables = Warehouse(spark, warehouse_dir).tables()
    assert tables.audit_log.groupBy("changed_by").count().collect() == [("me", 300)]
    assert tables.drugs.filter("is_cold_chain").count() == 1

    assert main(["query", "executive_summary", warehouse_dir, "--out", output_dir]) == 0
    assert main(["query", "kpi_cards", input_dir, "--out", output_dir]) == 0
    summary, cards = (
        read_table(spark, output_dir, n).first()
        for n in ("executive_summary", "kpi_cards")
    )
    assert (summary.total_claims, summary.total_paid_usd) == (
        cards.total,
        cards.total_paid,
    )

    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        "claim_id\n" + "".join(f"CLM{number:06d}\n" for number in range(1, 301))
    )
    assert main(["delete", str(requests_path), warehouse_dir]) == 1
    assert main(["compact", warehouse_dir, "claims"]) == 0
    assert Warehouse(spark, warehouse_dir).count("claims") == summary.approved_claims

    assert main(["as-of", warehouse_dir, output_dir, "2025-01-02"]) == 0
    assert read_table(spark, output_dir, "claims_as_of").count() == 300

    feed_dir = str(tmp_path / "feed")
    alerts_dir = str(tmp_path / "alerts")
    tables.dispensing_events.write.parquet(feed_dir)
    assert (
        main(
            ["stream", feed_dir, warehouse_dir, alerts_dir, "--job", "late_deliveries"]
        )
        == 0
    )
    late_count = tables.dispensing_events.filter("days_to_deliver > 7").count()
    assert read_table(spark, alerts_dir, "late_deliveries").count() == late_count > 0

    capsys.readouterr()
    assert main(["show", warehouse_dir, "load_runs"]) == 0
    assert capsys.readouterr().out.count("|loaded|") == 6


def test_failed_load_exits_with_error(spark, tmp_path, capsys):
    assert (
        main(
            [
                "load",
                str(tmp_path / "nothing"),
                str(tmp_path / "warehouse"),
                "--rebuild",
            ]
        )
        == 1
    )
    assert "payers.csv" in capsys.readouterr().out
