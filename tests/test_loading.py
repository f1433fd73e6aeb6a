"""Loads account for every input line and handle reruns, new files and crashes."""

from __future__ import annotations

from pathlib import Path

import pytest

from stallwise import Marketplace
from stallwise.plans.loading import TableLoader, Warehouse
from stallwise.queries import jobs
from stallwise.queries.plain_sql import read_sql
from stallwise.sources.extracts import read_extracts
from stallwise.sources.schemas import EXTRACT_LINES
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
    sql_rows,
)

# Synthetic customer extracts; some lines are intentionally invalid.
MONDAY_LINES = [
    "header",
    'a,p,01000,"x, ""y""",SP',
    'b,,"",, RJ',
    "a,q,1,z,MG",
    ",p,1,z,MG",
    "",
    'c,"p',
]
TUESDAY_LINES = ["header", "b,late,1,z,MG", "c,p,1,z,MG", "d,p"]
EXPECTED_LOADED = [
    ("a", "p", "01000", 'x, "y"', "SP"),
    ("b", None, "", None, " RJ"),
    ("c", "p", "1", "z", "MG"),
]
EXPECTED_REJECTED = [
    ("monday", 4, "bad_key", "customer_id is taken"),
    ("monday", 5, "bad_key", "customer_id is missing"),
    ("monday", 6, "malformed", "empty line"),
    ("monday", 7, "malformed", "broken quoting"),
    ("tuesday", 2, "bad_key", "customer_id is taken"),
    ("tuesday", 4, "malformed", "2 fields instead of 5"),
]


def write_extract(
    base_dir, file_name, lines, first_line_id, first_no=1, dataset="customers"
):
    rows = [
        (first_line_id + i, dataset, file_name, first_no + i, line)
        for i, line in enumerate(lines)
    ]
    return add_rows(base_dir / "in", extract_lines=rows)


def assert_both_days_loaded(spark, output_dir):
    loader = TableLoader(spark, output_dir, "customers")
    assert_rows(loader.rows(), EXPECTED_LOADED)
    assert_rows(
        loader.rejects().select("file_name", "line_no", "outcome", "reason"),
        EXPECTED_REJECTED,
    )
    counts = [
        ("customers", "monday", 6, 2, 0, 2, 2),
        ("customers", "tuesday", 3, 1, 0, 1, 1),
    ]
    assert_rows(loader.line_counts(), counts)


def test_incremental_runs_load_only_new_lines(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.load_customers(
        spark, write_extract(tmp_path, "monday", MONDAY_LINES[:3], 0), output_dir
    )
    write_extract(tmp_path, "monday", MONDAY_LINES[3:], 3, first_no=4)
    input_dir = write_extract(tmp_path, "tuesday", TUESDAY_LINES, 10)
    jobs.load_customers(spark, input_dir, output_dir)

    files_before = sorted(Path(output_dir).rglob("*"))
    jobs.load_customers(spark, input_dir, output_dir)
    assert sorted(Path(output_dir).rglob("*")) == files_before
    assert_both_days_loaded(spark, output_dir)


@pytest.mark.parametrize("step", ["/receipts/", "/load_log/", "/rejects/", "/tables/"])
def test_restart_completes_interrupted_load_after_new_files_arrive(
    spark, tmp_path, crash_before_writing, step
):
    output_dir = str(tmp_path / "out")
    crash_before_writing(step, 1)
    with pytest.raises(RuntimeError, match="simulated crash"):
        jobs.load_customers(
            spark, write_extract(tmp_path, "monday", MONDAY_LINES, 0), output_dir
        )
    assert TableLoader(spark, output_dir, "customers").line_counts().isEmpty()

    jobs.load_customers(
        spark, write_extract(tmp_path, "tuesday", TUESDAY_LINES, 10), output_dir
    )
    assert_both_days_loaded(spark, output_dir)


def test_loads_new_content_from_overwritten_file(spark, tmp_path):
    path = tmp_path / "customers.csv"
    loader = TableLoader(spark, f"{tmp_path}/out", "customers")
    for ids in ("ab", "cde", "cde", "ca"):
        path.write_text(
            "header\n" + "".join(f"{customer_id},p,1,z,MG\n" for customer_id in ids)
        )
        loader.load(read_extracts(spark, {"customers": str(path)}))
    assert_rows(loader.rows().select("customer_id"), "abcde")
    assert_rows(
        loader.rejects().select("line_no", "reason"), [(3, "customer_id is taken")]
    )
    assert_rows(loader.line_counts(), [("customers", "customers.csv", 6, 0, 0, 1, 5)])


def test_load_handles_out_of_order_and_overlapping_batches(spark, tmp_path):
    loader = TableLoader(spark, str(tmp_path), "order_payments")
    for line_numbers in ([1, 2, 5], [3, 4], [4, 5, 6], [2]):
        lines = [
            (n, "order_payments", "f", n, f"o,{n},voucher,1,1") for n in line_numbers
        ]
        loader.load(create_df(spark, lines, EXTRACT_LINES.schema.toDDL()))
    assert_rows(loader.rows().select("payment_sequential"), [(n,) for n in range(2, 7)])


def test_persistent_views_reflect_committed_loads_across_sessions(
    spark, messy_dir, tmp_path, crash_before_writing
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    warehouse.create(Marketplace.from_folder(spark, messy_dir))
    database = warehouse.register("followed")
    reader = spark.newSession()
    for view in ("monthly_kpi", "customer_segments"):
        view_df = reader.table(f"{database}.vw_{view}")
        assert_matches_sql(view_df, messy_dir, read_sql("reports", view))

    def read_2030_revenue():
        return reader.sql(
            "SELECT gross_revenue FROM followed.vw_monthly_kpi WHERE month > '2030'"
        )

    write_extract(
        tmp_path,
        "o",
        ["header", "new,c0,delivered,2030-01-01 10:00:00,,,,"],
        0,
        1,
        "orders",
    )
    input_dir = write_extract(
        tmp_path, "i", ["header", "new,1,p,s,,12.50,1"], 2, 1, "order_items"
    )
    crash_before_writing("/tables/order_items", 1)
    with pytest.raises(RuntimeError, match="simulated crash"):
        jobs.load_all_extracts(spark, input_dir, warehouse.path)
    assert_rows(read_2030_revenue(), [])
    for _ in range(2):
        jobs.load_all_extracts(spark, input_dir, warehouse.path)
        assert_rows(read_2030_revenue(), [(12.5,)])

    assert warehouse.register() == "followed"
    assert_rows(read_2030_revenue(), [(12.5,)])
    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, str(tmp_path / "other")).register("followed")


def test_rejected_row_reports_invalid_column_and_does_not_reserve_key(spark, tmp_path):
    lines = [
        "header",
        "o,c,x,,2023-02-30 10:00:00,,,",
        'o,c,x,,,,,""',
        "o,c,sound,,,,,",
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    warehouse.load(
        read_extracts(spark, write_extract(tmp_path, "f", lines, 0, dataset="orders"))
    )
    reasons = [
        ("invalid order_approved_at",),
        ("invalid order_estimated_delivery_date",),
    ]
    assert_rows(warehouse.rejects().select("reason"), reasons)
    assert_rows(warehouse.marketplace().orders.select("order_status"), [("sound",)])
    assert warehouse.marketplace().payments.isEmpty()


def test_append_is_idempotent(spark, messy_dir, tmp_path):
    jobs.append_order_extracts(spark, messy_dir, str(tmp_path))
    rerun = jobs.append_order_extracts(spark, messy_dir, str(tmp_path))
    assert_matches_sql(rerun, messy_dir, read_sql("plans", "append_order_extracts"))


def test_csv_load_matches_extract_lines_table(spark, sample_dir, tmp_path):
    lines_sql = "SELECT * EXCLUDE (line_id) FROM extract_lines ORDER BY dataset, file_name, line_no"
    lines = sql_rows(sample_dir, lines_sql)
    for dataset, file_name, line_no, text in lines:
        (tmp_path / dataset).mkdir(exist_ok=True)
        with open(
            tmp_path / dataset / file_name, "a", encoding="utf-8", newline=""
        ) as file:
            file.write(text + ("\r\n" if line_no % 2 else "\n"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        expected = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
        assert_rows(read_extracts(spark, str(tmp_path)), expected)
    load_log = jobs.load_all_extracts(spark, str(tmp_path))
    assert_matches_sql(load_log, sample_dir, read_sql("plans", "load_all_extracts"))


def test_read_extracts_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_payments"):
        read_extracts(spark, str(tmp_path))
