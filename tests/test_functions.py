"""Test column expressions against pure Python reference implementations."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stallwise.functions import times
from stallwise.functions.csv_fields import (
    field_text,
    is_fully_parsed,
    split_raw_fields,
    parse_typed_value,
)
from stallwise.functions.money import rounded_ratio
from stallwise.functions.segments import CUSTOMER_TIERS, SELLER_TIERS, assign_segment
from stallwise.functions.text import normalize_name
from stallwise.sources.schemas import INTEGER, MONEY, TIME
from tests.support import create_df


def evaluate(spark, rows, schema, expression):
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randrange(-999, 999)) / 100, rng.randrange(-8, 9))
        for _ in range(500)
    ]
    cases += [(Decimal("49999.99"), 10**7), (Decimal("-49999.99"), 10**7)]
    cases += [(Decimal("123456789012345678901234.57"), 2)]

    def reference_ratio(numerator, denominator):
        scaled = Fraction(numerator) / denominator * 10**places
        magnitude = math.floor(abs(scaled) + Fraction(1, 2))
        return Fraction(magnitude if scaled > 0 else -magnitude, 10**places)

    ratio = rounded_ratio(F.col("n"), F.col("d"), places)
    actual = evaluate(spark, cases, "n decimal(38,2), d bigint", ratio)
    assert actual == [reference_ratio(n, d) if d else None for n, d in cases]


def test_time_functions_ignore_daylight_saving(spark):
    # In the session time zone, DST skips from 02:00 to 03:00 on this Sunday.
    row = datetime(2024, 3, 10, 2, 30, 0, 250), datetime(2024, 3, 11, 2, 30)
    parts = F.struct(
        times.hour_start("start"),
        times.seconds_between("start", "end"),
        times.weekday_number("start"),
        times.month_label("start"),
    )
    expected = (datetime(2024, 3, 10, 2), Decimal("86399.999750"), 0, "2024-03")
    assert evaluate(spark, [row], "start timestamp_ntz, end timestamp_ntz", parts) == [
        expected
    ]


@pytest.mark.parametrize(
    "tiers, cases",
    [
        (
            CUSTOMER_TIERS,
            {
                (3, "500"): "VIP",
                (3, "499.99"): "Loyal",
                (3, None): "Loyal",
                (1, "200"): "Loyal",
                (1, "199.99"): "Promising",
                (1, "100"): "Promising",
                (1, "99.99"): "One-Time Buyer",
                (1, None): "One-Time Buyer",
            },
        ),
        (
            SELLER_TIERS,
            {
                (100, "50000"): "Top Seller",
                (99, "50000"): "Growing Seller",
                (1, "10000"): "Growing Seller",
                (50, None): "Growing Seller",
                (49, "9999.99"): "Active Seller",
                (10, None): "Active Seller",
                (9, "9999.99"): "New / Inactive Seller",
            },
        ),
    ],
)
def test_assign_segment_at_tier_boundaries(spark, tiers, cases):
    rows = [(order_count, amount and Decimal(amount)) for order_count, amount in cases]
    label = assign_segment("orders", "amount", tiers)
    assert evaluate(spark, rows, "orders bigint, amount decimal(38,2)", label) == [
        *cases.values()
    ]


def test_normalize_name_handles_unicode(spark):
    names = [
        "São  PAULO\t",
        "sa\u0303o paulo",
        "İzmir",
        "한글",
        "ß\u00a0x",
        "\u0301 a",
        "ガ",
        "",
    ]

    def reference_normalize(name):
        unaccented = re.sub(
            "[\u0300-\u036f]", "", unicodedata.normalize("NFD", name.lower())
        )
        return re.sub("[ \t\r\n]+", " ", unaccented).strip(" ")

    actual = evaluate(
        spark,
        [(name,) for name in [*names, None]],
        "name string",
        normalize_name("name"),
    )
    assert actual == [*map(reference_normalize, names), None]


def reference_parse_csv(line):
    """Parse an RFC 4180 record with a state machine. Return None if its quoting is malformed."""
    fields, text, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            text, state = (text, "closed") if char == '"' else (text + char, state)
        elif char == ",":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif char == '"' and state != "bare":
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            text, state = text + char, "bare"
    return fields if state == "start" else None


def test_csv_fields_match_reference_parser(spark):
    # Randomly generated test lines, most of them malformed.
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('""",,aé😀 \\\r', k=rng.randrange(9))) for _ in range(4000)
    ]
    lines += ['"' + 'a""' * 100_000 + '",b', '"' + "a," * 100_000]
    fields = split_raw_fields(F.col("line"))
    record = F.when(
        is_fully_parsed(F.col("line"), fields), F.transform(fields, field_text)
    )
    actual = evaluate(spark, [(line,) for line in lines], "line string", record)
    assert actual == [reference_parse_csv(line) for line in lines]


@pytest.mark.parametrize(
    "data_type, fit, unfit",
    [
        (
            INTEGER,
            {"7": 7, "-007": -7},
            ["", " 7", "+7", "7.0", "1234567890", "7\n", "٧"],
        ),
        (
            MONEY,
            {
                "14.8": Decimal("14.80"),
                "-9999999999999999.99": Decimal("-9999999999999999.99"),
            },
            ["", "1.", ".5", "1.234", "1,5", "1e2", "NaN", "1" * 17],
        ),
        (
            TIME,
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-01-01T00:00:00",
                "2024-1-1 00:00:00",
                "0000-01-01 00:00:00",
                "2024-01-01",
            ],
        ),
    ],
)
def test_parse_typed_value_requires_full_format_match(spark, data_type, fit, unfit):
    rows = [(text,) for text in [*fit, *unfit]]
    actual = evaluate(
        spark, rows, "text string", parse_typed_value(F.col("text"), data_type)
    )
    assert actual == [*fit.values(), *[None] * len(unfit)]
