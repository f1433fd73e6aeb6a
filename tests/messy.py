"""Generate a small synthetic marketplace dataset with frequent data quality issues.

Low cardinality makes ties and half-way rounding cases common. Keys are skewed: one order, customer,
person, seller and product each account for about a third of their table. Non-key columns are often
null.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import add_rows

NUM_ORDERS = 240
STATES = [
    "SP",
    "SP",
    "RJ",
    "MG",
    "sp",
    "RJ ",
    "",
    "BA",
    "AC",
    "PR",
    "RS",
    "GO",
    "DF",
    "Ça",
]
CITIES = [
    "São Paulo",
    "SAO  PAULO ",
    "sa\u0303o\tpaulo",
    "",
    " ",
    'vila, "nova"',
    *"abcdefghijkl",
]
STATUSES = [
    *["delivered"] * 9,
    "Delivered",
    "delivered ",
    "shipped",
    "canceled",
    "unavailable",
]
METHODS = ["credit_card", "credit_card", "CREDIT_CARD", "voucher", "bank_slip"]
AMOUNTS = [
    "0",
    "0.01",
    "0.02",
    "-7.77",
    "10",
    "10",
    "33.33",
    "50",
    "100",
    "150",
    "200",
    "10000",
]


def write_messy_tables(data_dir: Path, seed: int = 7, num_files: int = 2) -> str:
    """Write all six tables, each in random row order and split across `num_files` files."""
    rng = random.Random(seed)

    def skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(cardinality)}"

    def inject_nulls(*values: object) -> tuple:
        return tuple(None if rng.random() < 0.07 else value for value in values)

    def random_timestamp() -> datetime:
        offset = timedelta(days=rng.randrange(0, 480, 7), hours=rng.randrange(30))
        return datetime(2023, 10, 1) + offset

    def make_customer(customer_id: str) -> tuple:
        location = rng.choice(CITIES), rng.choice(STATES)
        return customer_id, *inject_nulls(skewed_key("person", 70), "01000", *location)

    def make_order(order_id: str) -> tuple:
        purchased_at = random_timestamp()
        event_times = (
            purchased_at + timedelta(minutes=72 * rng.randrange(-2, stop))
            for stop in (3, 9, 30, 30)
        )
        return order_id, *inject_nulls(
            skewed_key("c", NUM_ORDERS + 10),
            rng.choice(STATUSES),
            purchased_at,
            *event_times,
        )

    def make_item(order_id: str) -> tuple:
        ids = order_id, rng.randrange(1, 4), skewed_key("p", 40), skewed_key("s", 15)
        return inject_nulls(
            *ids, random_timestamp(), rng.choice(AMOUNTS), rng.choice(AMOUNTS[:7])
        )

    def make_payment(order_id: str) -> tuple:
        terms = (
            rng.choice([1, 1, 2]),
            rng.choice(METHODS),
            rng.choice([-1, 0, 1, 3, 7, 120, 121]),
        )
        return inject_nulls(order_id, *terms, rng.choice(AMOUNTS))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def to_csv_line(row: tuple) -> str:
        quote_all = rng.random() < 0.3
        fields = ["" if value is None else str(value) for value in row]
        line = ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if '"' in text or (quote_all and text)
                else text
            )
            for text in fields
        )
        # Deliberately corrupt some lines.
        pos = rng.randrange(len(line))
        with_extra_char = line[:pos] + rng.choice('",9 ') + line[pos:]
        corrupt_lines = [line[:pos], with_extra_char, line.replace(",", ";"), ""]
        return rng.choice(corrupt_lines) if rng.random() < 0.3 else line

    row_factories = dict(
        customers=make_customer,
        orders=make_order,
        order_items=make_item,
        order_payments=make_payment,
    )
    lines = [
        ("orders", "only_header.csv", 1, "order_id"),
        ("reviews", "0.csv", 2, "a,b,c,d,e"),
    ]
    for dataset, make_row in row_factories.items():
        for i in range(120):
            row = make_row(
                inject_nulls(skewed_key("o", 2 * NUM_ORDERS if i % 2 else 20))[0]
            )
            lines.append((dataset, f"{i // 40}.csv", i % 40 + 1, to_csv_line(row)))

    tables = {
        "customers": [make_customer(f"c{i}") for i in range(NUM_ORDERS)],
        "market_orders": [make_order(f"o{i}") for i in range(NUM_ORDERS)],
        "order_items": add_duplicates(
            [make_item(skewed_key("o", NUM_ORDERS + 10)) for _ in range(3 * NUM_ORDERS)]
        ),
        "order_payments": add_duplicates(
            [
                make_payment(skewed_key("o", NUM_ORDERS + 10))
                for _ in range(2 * NUM_ORDERS)
            ]
        ),
        "order_updates": add_duplicates(
            [
                (
                    2**33 + i,
                    random_timestamp().replace(day=1, hour=2),
                    *make_order(skewed_key("o", NUM_ORDERS + 10)),
                )
                for i in range(NUM_ORDERS)
            ]
        ),
        "extract_lines": [(2**33 + i, *line) for i, line in enumerate(lines)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    for part in range(num_files):
        add_rows(
            data_dir, **{name: rows[part::num_files] for name, rows in tables.items()}
        )
    return str(data_dir)
