"""Column expression helpers for text tokenization and per-row array operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ScanStep = Callable[[Column, Column], Column]

# Number of values per block in `scan`. Each append copies the array, so blocks are kept short.
_SCAN_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    # Splitting on a single fixed character is faster than matching each word.
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in [0, `count`), which is empty if `count` is below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def scan(values: Column, initial: Column, step: ScanStep) -> Column:
    """Compute a prefix scan, such as a running sum, returning the accumulator after each value.

    `aggregate` returns only the final accumulator. To avoid copying a long array once per value,
    this computes the initial state of each block first and then scans the blocks separately.
    """

    def accumulate(items: Column, initial_state: Column, step_fn: ScanStep) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            return F.concat(states, F.array(step_fn(F.element_at(states, -1), item)))

        return F.aggregate(items, F.array(initial_state), append_state)

    def scan_in_blocks(array: Column) -> Column:
        def get_block(block_index: Column) -> Column:
            return F.slice(array, block_index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE)

        def scan_block(initial_state: Column, block_index: Column) -> Column:
            return F.slice(
                accumulate(get_block(block_index), initial_state, step),
                2,
                _SCAN_BLOCK_SIZE,
            )

        full_block_indices = indices((F.size(array) / _SCAN_BLOCK_SIZE).cast("int"))
        initial_states = accumulate(
            full_block_indices,
            initial,
            lambda acc, i: F.aggregate(get_block(i), acc, step),
        )
        return F.flatten(F.transform(initial_states, scan_block))

    return let(values, scan_in_blocks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
