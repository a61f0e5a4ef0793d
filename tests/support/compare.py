"""Compare results ignoring row order, with a tolerance for floating-point error."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def rows(
    table: DataFrame | pa.Table | Iterable[Iterable], *columns: str
) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first. ``columns`` projects DataFrames only."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    records = [tuple(row) for row in table]
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list[tuple]:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is None, row[i]) for i in column_order]

    return sorted(records, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _values_match(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
