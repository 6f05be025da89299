"""The command-line runner lists the entry points and writes a report."""

import os

from bourse.__main__ import main


def test_list_names_reports_and_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "station_features" in out and "run_hub_features" in out


def test_report_written_to_out(spark, data_root, tmp_folder):
    out = os.path.join(tmp_folder, "hubs")
    assert main(["trade_hubs", "--tables", os.path.join(data_root, "sf0.001"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["type_id", "hub", "hub_orders", "orders"]
