"""Test that every job handles empty input without failing."""

import pytest

from tunehouse.cli import discover_queries

# Queries that return a fixed number of rows. All others return no rows on empty input.
FIXED_ROW_COUNTS = {
    "warehouse_full_refresh": 7,
    "warehouse_load_and_insert": 7,
    "warehouse_apply_delivery": 7,
    "warehouse_erase_users": 7,
    "build_star_schema": 5,
    "not_null_violations": 19,
    "length_violations": 16,
    "fk_orphans": 4,
    "smallint_range": 5,
    "plays_calendar_rollup": 1,
    "traffic_forecast": 168,
}


@pytest.mark.parametrize(
    "query", discover_queries().values(), ids=lambda query: query.__name__
)
def test_row_count_on_empty_input(result_on, empty_extract, query):
    assert len(result_on(empty_extract).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )
