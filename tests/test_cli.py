"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from stallwise.cli import available_queries, main


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(available_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_prints_or_saves_result(spark, messy_dir, tmp_path, capsys):
    main(["run", "weekday_pattern", messy_dir])
    assert "Sunday" in capsys.readouterr().out

    main(
        [
            "run",
            "weekday_pattern",
            messy_dir,
            "--save",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    saved_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert saved_df.columns == ["day_of_week", "dow_num", "total_orders", "pct"]


def test_run_rejects_unsupported_query_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "weekday_pattern", "anywhere", "--output-dir", "elsewhere"])
    assert "takes no --output-dir" in capsys.readouterr().err


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["run", "load_orders", "anywhere"])
    assert "needs --output-dir" in capsys.readouterr().err


def test_loaded_csv_files_can_be_queried(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")

    def load_order(order_id, month, price):
        lines = {
            "customers": f"c{order_id},person,01000,city,SP",
            "orders": f"{order_id},c{order_id},delivered,2024-{month}-05 10:00:00,,,,",
            "order-items": f"{order_id},1,p,s,,{price},0",
            "order-payments": f"{order_id},1,voucher,1,{price}",
        }
        for name, line in lines.items():
            (tmp_path / f"{name}.csv").write_text(f"header\n{line}\n")
        file_args = [f"--{name}={tmp_path}/{name}.csv" for name in lines]
        main(["load", warehouse, "--database", "shop", *file_args])

    def capture_cli_output(*args):
        capsys.readouterr()
        main(args)
        return capsys.readouterr().out

    load_order("a", "01", "111.11")
    assert "111.11" in capture_cli_output("run", "monthly_revenue", warehouse)
    load_order("b", "02", "222.22")
    assert "333.33" in capture_cli_output(
        "sql", "SELECT sum(price) FROM order_items", warehouse
    )
    new_session = spark.newSession()
    assert new_session.table("shop.vw_monthly_kpi").count() == 2
    assert (
        new_session.table("shop.vw_customer_segments").first().customer_segment
        == "Loyal"
    )
