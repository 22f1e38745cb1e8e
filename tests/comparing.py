"""Helpers for comparing results as multisets of rows, ignoring order."""

import pytest

from tests.plain.documents import decode, encode

# JSON string columns, whose exact formatting is unspecified.
JSON_COLUMNS = {
    "user_data",
    "team_data",
    "team_member_data",
    "goal_data",
    "document",
    "record",
}


def normalized_rows(table, without=()) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table, with JSON columns in canonical form."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    columns = [
        [encode(decode(value)) for value in values] if name in JSON_COLUMNS else values
        for name, values in table.to_pydict().items()
        if name not in without
    ]
    return list(zip(*columns))


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows), key=lambda row: [(x is not None, x) for x in row]
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
