"""Test that play matching and table diffs are exact and shuffle only the required rows. All events are synthetic."""

import pytest

from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal, count_shuffled_rows
from tunehouse.audits import inventory
from tunehouse.plans.star import SONG_JOIN_KEY, build_catalog_lookup, match_plays
from tunehouse.schema import STAGING_EVENTS
from tunehouse.session import configured
from tunehouse.streaming import definitions, queries
from tunehouse.warehouse import Warehouse


def broadcast_threshold(spark, max_bytes):
    return configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": 1,
            "spark.tunehouse.broadcastBytes": max_bytes,
        },
    )


def songs(spark, length_type="decimal(18,0)"):
    """Build a catalog of 400 songs with 300 distinct titles."""
    exprs = [
        "string(id) as song_id",
        "'a' as artist_id",
        "string(id % 300) as song",
        "'Ana' as artist",
    ]
    return spark.range(400).selectExpr(*exprs, f"cast(200 as {length_type}) as length")


def listens(spark):
    """Build skewed listens: 900 of three popular songs, 50 of rare songs, 49 unmatched and one with a null title."""
    song_expr = "string(if(id < 900, id % 3, nullif(id, 999) - 650)) as song"
    return spark.range(1000).selectExpr(
        song_expr, "'Ana' as artist", "cast(200 as decimal(18,0)) as length", "id"
    )


def test_shuffles_only_rare_songs_when_catalog_exceeds_broadcast_threshold(spark):
    with broadcast_threshold(spark, 2000):
        catalog_lookup = build_catalog_lookup(songs(spark))
        plays_df = match_plays(listens(spark), catalog_lookup)
        assert not catalog_lookup.fits
        assert (
            count_shuffled_rows(plays_df, "id")
            == count_shuffled_rows(plays_df, "song_id")
            == 50
        )


@pytest.mark.parametrize(
    "size, decimals", [(1, 0), (1000, 0), (2000, 0), (10_000, 0), (2000, 5)]
)
def test_matched_plays_are_independent_of_broadcast_threshold(spark, size, decimals):
    catalog_df = songs(spark, f"decimal({18 + decimals},{decimals})")
    expected = listens(spark).join(catalog_df, list(SONG_JOIN_KEY)).collect()
    with broadcast_threshold(spark, size):
        assert_rows_equal(
            match_plays(listens(spark), build_catalog_lookup(catalog_df)), expected
        )


def test_stream_joins_partially_broadcast_catalog(spark, odd_extract):
    with broadcast_threshold(spark, 2000):
        assert_matches_sql(
            queries.stream_songplays(spark, odd_extract),
            odd_extract,
            definitions.STREAMED_PLAYS,
        )


def test_count_changes_does_not_shuffle_appended_rows(spark):
    warehouse = Warehouse.scratch(spark)
    events_df = made_up.make_events_df(
        spark, [made_up.make_event(ts=ts) for ts in range(50)]
    )
    before = {STAGING_EVENTS: warehouse.store(STAGING_EVENTS, events_df)}
    warehouse.append(STAGING_EVENTS, events_df.filter("ts < 5"))
    report_df = inventory.count_changes(warehouse, before)
    assert_rows_equal(report_df, [("staging_events", 50, 5, 0, 0, 55)])
    assert count_shuffled_rows(report_df, "user_agent") == 0


def test_count_changes_diffs_only_rewritten_files(spark, any_plans):
    def make_page_events(*pages):
        return made_up.make_events_df(
            spark, [made_up.make_event(page=page) for page in pages]
        )

    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_EVENTS, make_page_events("a", *map(str, range(50))))
    warehouse.append(STAGING_EVENTS, make_page_events("a", "b", "b", "b", None))
    before = {STAGING_EVENTS: warehouse.read(STAGING_EVENTS)}
    warehouse.replace_rows(
        STAGING_EVENTS,
        make_page_events("b").select("page"),
        make_page_events("a", "b", "c", None),
    )
    report_df = inventory.count_changes(warehouse, before)
    assert_rows_equal(report_df, [("staging_events", 56, 3, 0, 2, 57)])
    assert 0 < count_shuffled_rows(report_df, "user_agent") <= 11
