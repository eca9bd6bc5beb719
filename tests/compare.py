"""Order-insensitive comparison of result rows."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as timezone-aware datetimes."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floating-point columns."""

    def sort_key(row: tuple) -> list:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in exact_values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-7 for floats."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-300)
    return got == wanted
