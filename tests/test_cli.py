"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from shop_data import data_dir

from shoplens.__main__ import jobs, main


def test_lists_every_job():
    names = jobs()
    for expected in ["order_status_revenue", "shop_integrity_audit", "listing_csv_cleaning",
                     "order_change_batches_apply", "order_change_stream_apply", "incoming_status_counts_stream"]:
        assert expected in names
    assert "apply_order_sends" not in names and "load_typed_tables" not in names


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "report")
    assert main(["run", "total_order_count", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).collect()[0][0] > 0
    assert main(["run", "no_such_job", data_dir("sf0.001")]) == 2


def test_sql_command(spark, capsys):
    assert main(["sql", data_dir("sf0.001"), "SELECT COUNT(*) AS n FROM orders", "--show", "1"]) == 0
    assert "n" in capsys.readouterr().out
