"""Tests for ad hoc SQL queries, using SQLite as the reference."""

from __future__ import annotations

import sqlite3
from contextlib import closing

from stallwise import Marketplace
from stallwise.cli import main
from stallwise.reports.adhoc import prepare_sql_session
from stallwise.sources.schemas import ORDERS
from tests.support import assert_rows, sql_rows

STATEMENT = """
    SELECT strftime('%Y-%m-%d %H:%M:%S, day %w', order_approved_at),
           count(*),
           round(min(julianday(order_approved_at)), 5),
           lag(count(*)) OVER (ORDER BY strftime('%Y-%m-%d %H:%M:%S, day %w', order_approved_at))
    FROM orders
    GROUP BY strftime('%Y-%m-%d %H:%M:%S, day %w', order_approved_at)
"""


def test_datetime_functions_match_sqlite(spark, messy_dir):
    orders = sql_rows(messy_dir, "SELECT COLUMNS(*)::VARCHAR FROM market_orders")
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(f"CREATE TABLE orders ({', '.join(ORDERS.columns)})")
        connection.executemany(
            "INSERT INTO orders VALUES (?, ?, ?, ?, ?, ?, ?, ?)", orders
        )
        expected = connection.execute(STATEMENT).fetchall()

    session = prepare_sql_session(
        Marketplace.from_folder(spark.newSession(), messy_dir)
    )
    assert_rows(session.sql(STATEMENT), expected)


def test_sql_command_registers_tables_and_views(spark, messy_dir, capsys):
    main(["sql", "SELECT max(customer_segment) FROM vw_customer_segments", messy_dir])
    assert "VIP" in capsys.readouterr().out
