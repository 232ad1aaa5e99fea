"""Test that streaming jobs match their batch equivalents across failures and restarts. All events are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up, plain_json
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    count_scanned_files,
    read_input_rows,
    count_shuffled_rows,
)
from tunehouse.functions.epoch import DAY_MS, MINUTE_MS, midnight_ms
from tunehouse.plans.queries import song_catalog
from tunehouse.schema import EVENT_REJECTS, STAGING_EVENTS
from tunehouse.session import configured
from tunehouse.sources import extract, files
from tunehouse.streaming import definitions, ingest, queries, traffic, users
from tunehouse.streaming.job import Flow, StreamJob
from tunehouse.streaming.replay import split_by_log_date, replay
from tunehouse.warehouse import Warehouse
from tunehouse.writer import write_rows

JOBS = {
    ingest.PlayMatcher: definitions.STREAMED_PLAYS,
    ingest.EventDeduplicator: definitions.UNIQUE_EVENTS,
    traffic.HourlyTraffic: definitions.HOURLY_TRAFFIC,
    traffic.TrendingSongs: definitions.TRENDING_SONGS,
    users.Visits: definitions.VISITS,
    users.CurrentLevels: definitions.CURRENT_LEVELS,
    users.UpgradeAdverts: definitions.ADVERTS_BEFORE_UPGRADES,
}
QUERIES = {
    queries.stream_songplays: definitions.STREAMED_PLAYS,
    queries.stream_dedup_events: definitions.UNIQUE_EVENTS,
    queries.stream_hourly_traffic: definitions.HOURLY_TRAFFIC,
    queries.stream_trending_songs: definitions.TRENDING_SONGS,
    queries.stream_listening_sessions: definitions.VISITS,
    queries.stream_user_current_level: definitions.CURRENT_LEVELS,
    queries.stream_upgrade_after_advert: definitions.ADVERTS_BEFORE_UPGRADES,
}
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
SMALL_BATCH_CONF = {
    "spark.tunehouse.replayRows": len(made_up.make_edge_case_events()) // 5
}


@pytest.fixture(scope="module")
def tidy():
    """Make jobs compact their tables every two micro-batches for the rest of this module."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "tidy_every", 2)
        yield


def make_failing_job(job_class):
    """Return a job subclass that fails after writing its second micro-batch, before Spark checkpoints it."""

    class FailingJob(job_class):
        saves = 0

        def flows(self, stream):
            main_spec, *other_specs = super().flows(stream)

            def save_batch(batch_df, batch_id):
                main_spec.save(batch_df, batch_id)
                self.saves += 1
                if self.saves == 2:
                    raise OSError("lost the cluster")

            return [
                Flow(main_spec.name, main_spec.rows, save_batch, main_spec.output_mode),
                *other_specs,
            ]

        def catch_up(self, stream):
            if self.saves == 1:
                with pytest.raises(StreamingQueryException, match="lost the cluster"):
                    super().catch_up(stream)
            super().catch_up(stream)

    return FailingJob


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_batch_retry_causes_no_data_loss_or_duplicates(spark, odd_extract, job_class):
    extra_args = (
        [song_catalog(spark, odd_extract)] if job_class is ingest.PlayMatcher else []
    )
    job = make_failing_job(job_class)(Warehouse.scratch(spark), *extra_args)
    # Batch boundaries fall between the event date of some events and the date they, or their duplicates, arrive.
    day_expr = f"datediff(log_date, '{made_up.FIRST_DAY}') as day"
    events = extract.read_staged_events(spark, odd_extract).selectExpr("*", day_expr)
    result = replay(
        job,
        [
            events.filter(predicate)
            for predicate in ("day <= 1", "day between 2 and 36", "day > 36")
        ],
    )
    assert job.saves == 4
    assert_matches_sql(result, odd_extract, JOBS[job_class])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_extract_replay_matches_reference_sql(result_on, odd_extract, any_plans, query):
    assert_matches_sql(result_on(odd_extract), odd_extract, QUERIES[query])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("any_plans", [SMALL_BATCH_CONF], ids=["small-steps"])
def test_small_micro_batches_with_compaction_match_reference_sql(
    result_on, odd_extract, any_plans, query, tidy
):
    assert_matches_sql(result_on(odd_extract), odd_extract, QUERIES[query])


def test_micro_batch_is_bounded_and_writes_only_its_own_users(spark):
    rows = [
        made_up.make_event(
            user_id=user_id, level="free", ts=0, log_date=made_up.FIRST_DAY
        )
        for user_id in range(900)
    ]
    job = users.CurrentLevels(Warehouse.scratch(spark))
    job.tidy_every = 100
    with configured(spark, {"spark.tunehouse.replayRows": 300}):
        assert replay(job, [made_up.make_events_df(spark, rows)]).count() == 900
    batch_counts = (
        job.warehouse.read(users.CURRENT_LEVELS, with_batch=True)
        .groupBy("batch")
        .count()
        .collect()
    )
    assert [size for _, size in batch_counts] == pytest.approx([300] * 3, abs=50)


def test_duplicate_lookup_prunes_to_one_day_partition(spark):
    rows = [
        made_up.make_event(ts=midnight_ms(made_up.FIRST_DAY + timedelta(day)))
        for day in range(5)
    ]
    job = ingest.EventDeduplicator(Warehouse.scratch(spark))
    replay(job, [made_up.make_events_df(spark, rows)])
    assert (
        count_scanned_files(
            job.warehouse.read(ingest.UNIQUE_EVENTS).filter(
                f"filed_under = {rows[0]['ts'] // DAY_MS}"
            )
        )
        == 1
    )


def test_events_are_shuffled_once_before_write(spark, monkeypatch):
    def write_rows_spy(table, df, *args):
        shuffled_row_counts.append(count_shuffled_rows(df, "user_agent"))
        return write_rows(table, df, *args)

    shuffled_row_counts = []
    monkeypatch.setattr("tunehouse.warehouse.write_rows", write_rows_spy)
    rows = [made_up.make_event(ts=i * DAY_MS // 20, session_id=i) for i in range(100)]
    batches = [
        made_up.make_events_df(spark, batch_rows)
        for batch_rows in (rows[:50], rows[45:])
    ]
    job = ingest.EventDeduplicator(Warehouse.scratch(spark))
    job.tidy_every = 100
    assert replay(job, batches).count() == 100
    assert shuffled_row_counts == [50, 55 + 5]


def test_skewed_session_is_deduplicated_across_multiple_tasks(spark, cluster_plans):
    rows = [
        made_up.make_event(user_id=1, session_id=1, ts=min(i, 199)) for i in range(400)
    ]
    job = ingest.EventDeduplicator(Warehouse.scratch(spark))
    job.tidy_every = 100
    assert_rows_equal(
        replay(job, [made_up.make_events_df(spark, rows)] * 2).select("ts"),
        [(ts,) for ts in range(200)],
    )
    assert job.warehouse.files(ingest.UNIQUE_EVENTS).count() == 4


def test_empty_micro_batch_adds_no_events(spark, tmp_path):
    job = ingest.EventDeduplicator(Warehouse.scratch(spark))
    events = made_up.make_events_df(spark, [made_up.make_event()])
    for input_count, expected_count in [(0, 0), (1, 1), (0, 1)]:
        events.limit(input_count).write.parquet(str(tmp_path), mode="append")
        job.catch_up(spark.readStream.schema(events.schema).parquet(str(tmp_path)))
        assert job.result().count() == expected_count


def test_split_by_log_date_includes_each_event_exactly_once(spark, odd_extract):
    events = extract.read_staged_events(spark, odd_extract)
    assert_rows_equal(
        events,
        [row for batch in split_by_log_date(events, 5) for row in batch.collect()],
    )


def test_streamed_log_archive_is_staged_with_source_paths(spark, odd_extract):
    lines = read_input_rows(odd_extract, "log_lines")
    parsed_rows = [
        (row["path"], plain_json.load(row["line"], STAGING_EVENTS)) for row in lines
    ]
    expected = [
        (path, *row.values()) for path, row in parsed_rows if isinstance(row, dict)
    ]
    assert_rows_equal(queries.stream_load_events(spark, odd_extract), expected)


def test_log_files_are_loaded_once_as_they_arrive(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    for day in (1, 2):
        (tmp_path / f"day{day}").mkdir()
        (tmp_path / f"day{day}" / "events.json").write_text(
            "\n" * day + "{bad\n" + made_up.make_log_line(userId=day)
        )
        ingest.LogLoader(warehouse).catch_up(files.stream_logs(spark, str(tmp_path)))
    assert_rows_equal(warehouse.read(STAGING_EVENTS).select("user_id"), [(1,), (2,)])
    assert_rows_equal(
        warehouse.read(EVENT_REJECTS).select("line_no", "line"),
        [(2, "{bad"), (3, "{bad")],
    )


def test_every_event_is_counted_or_quarantined(spark, odd_extract):
    job = traffic.HourlyTraffic(Warehouse.scratch(spark))
    events = extract.read_staged_events(spark, odd_extract)
    aggregated_count = sum(row.events for row in replay(job, [events]).collect())
    assert (
        0
        < aggregated_count
        == events.count() - job.warehouse.read(traffic.UNTIMELY_EVENTS).count()
    )


def test_event_two_days_late_merges_two_visits(spark):
    def make_batch(day_offset, *minute_offsets):
        log_date = made_up.FIRST_DAY + timedelta(day_offset)
        rows = [
            made_up.make_event(
                user_id=1, ts=start_ms + minute * MINUTE_MS, log_date=log_date
            )
            for minute in minute_offsets
        ]
        return made_up.make_events_df(spark, rows)

    start_ms = midnight_ms(made_up.FIRST_DAY)
    last_minute = 3 * 24 * 60 - 1
    batches = [
        make_batch(0, 0, 60, 91),
        make_batch(2, last_minute),
        make_batch(2, last_minute),
        make_batch(2, 30),
    ]
    with configured(
        spark,
        {"spark.sql.streaming.stateStore.providerClass": HDFS_STATE_STORE_PROVIDER},
    ):
        visits = replay(users.Visits(Warehouse.scratch(spark)), batches)
        actual = visits.selectExpr(f"(start_ts - {start_ms}) / {MINUTE_MS}", "events")
        assert_rows_equal(actual, [(0, 3), (91, 1), (last_minute, 2)])
