"""Test that duplicate event detection is exact and bounds the rows per task. All events are synthetic."""

from tests import made_up
from tests.compare import assert_rows_equal, count_shuffled_rows, get_shuffle_metrics
from tunehouse.audits.deliveries import duplicate_events
from tunehouse.session import configured


def numbered(spark, records):
    rows = [
        made_up.make_event(**record) | {"staging_event_id": event_id}
        for event_id, record in enumerate(records)
    ]
    return made_up.make_events_df(spark, rows)


def test_unique_events_skip_full_row_comparison(spark):
    duplicates_df = duplicate_events(
        numbered(spark, [{"ts": ts} for ts in [*range(200), 7, 7]])
    )
    assert_rows_equal(duplicates_df.select("ts", "copies"), [(7, 3)])
    assert count_shuffled_rows(duplicates_df, "user_agent") == 3


def test_task_count_scales_with_row_count_when_comparing_all_events(spark):
    with configured(
        spark, {"spark.tunehouse.broadcastBytes": 1, "spark.tunehouse.taskRows": 20}
    ):
        duplicates_df = duplicate_events(
            numbered(spark, [{"ts": ts} for ts in range(100)] * 2)
        )
    assert_rows_equal(
        duplicates_df.select("ts", "copies"), [(ts, 2) for ts in range(100)]
    )
    assert [shuffle.tasks for shuffle in get_shuffle_metrics(duplicates_df)] == [10]


def test_hash_collisions_are_not_reported_as_duplicates(spark, any_plans):
    # Spark's hash skips nulls, so these three distinct events hash to the same value.
    duplicates_df = duplicate_events(
        numbered(spark, [{"user_id": 5}, {"session_id": 5}, *[{"ts": 5}] * 30])
    )
    assert_rows_equal(duplicates_df.select("user_id", "ts", "copies"), [(None, 5, 30)])
