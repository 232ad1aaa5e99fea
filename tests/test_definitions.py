"""Test that every job expressible in SQL returns the same rows as its reference SQL."""

import random
import re

import pytest

from tests import made_up
from tests.compare import assert_matches_sql, get_query_plan, query_duckdb_rows
from tunehouse.analytics import definitions as analytics_sql
from tunehouse.analytics import queries as analytics
from tunehouse.audits import definitions as audits_sql
from tunehouse.audits import queries as audits
from tunehouse.models import definitions as models_sql
from tunehouse.models import queries as models
from tunehouse.plans import definitions as plans_sql
from tunehouse.plans import queries as plans

REFERENCE_SQL = {
    plans.build_star_schema: plans_sql.STAR_KEY_COUNTS,
    plans.dim_users: plans_sql.USER_DIMENSION,
    plans.dim_songs: plans_sql.SONG_DIMENSION,
    plans.dim_artists: plans_sql.ARTIST_DIMENSION,
    plans.dim_time: plans_sql.TIME_DIMENSION,
    plans.dim_time_distinct: plans_sql.DISTINCT_TIME_DIMENSION,
    plans.song_catalog: plans_sql.SONG_CATALOG,
    plans.songplays_dense_ids: plans_sql.DENSE_PLAY_IDS,
    plans.songplays_time_colocated: plans_sql.PLAYS_BY_WEEKDAY_AND_HOUR,
    plans.songplays_sorted_range_read: plans_sql.PAID_PLAYS_OF_NEW_YEAR_WEEK,
    plans.songplays_wide: plans_sql.WIDE_PLAYS,
    plans.users_incremental_upsert: plans_sql.USERS_UPSERTED_MONTHLY,
    plans.songplays_incremental_append: plans_sql.DELIVERIES_BY_PLAY_DATE,
    plans.songplays_late_song_backfill: plans_sql.BACKFILLED_PLAYS,
    audits.not_null_violations: audits_sql.NULLS_IN_REQUIRED_COLUMNS,
    audits.length_violations: audits_sql.TEXT_OVER_LIMITS,
    audits.pk_duplicates: audits_sql.DUPLICATE_PRIMARY_KEYS,
    audits.fk_orphans: audits_sql.FOREIGN_KEY_ORPHANS,
    audits.dimension_conflicts: audits_sql.CONFLICTING_RECORDS,
    audits.duplicate_events: audits_sql.DUPLICATE_EVENTS,
    audits.late_arrival_profile: audits_sql.LATE_ARRIVALS,
    audits.daily_load_reconciliation: audits_sql.DAILY_RECONCILIATION,
    audits.unmatched_listens: audits_sql.UNMATCHED_LISTENS,
    audits.ambiguous_catalog_keys: audits_sql.AMBIGUOUS_KEYS,
    audits.fuzzy_catalog_match: audits_sql.NEAR_MATCHES,
    analytics.top_songs: analytics_sql.TOP_SONGS,
    analytics.top_artists: analytics_sql.TOP_ARTISTS,
    analytics.weekly_song_chart: analytics_sql.WEEKLY_SONG_CHART,
    analytics.top_artists_by_location: analytics_sql.TOP_ARTISTS_BY_LOCATION,
    analytics.traffic_by_hour: analytics_sql.PLAYS_BY_HOUR,
    analytics.plays_by_level: analytics_sql.PLAYS_BY_LEVEL,
    analytics.plays_calendar_rollup: analytics_sql.CALENDAR_ROLLUP,
    analytics.plays_by_song_type: analytics_sql.PLAYS_BY_SONG_TYPE,
    analytics.artist_catalog_reach: analytics_sql.ARTIST_REACH,
    analytics.plays_by_artist_region: analytics_sql.PLAYS_BY_ARTIST_REGION,
    analytics.user_listening_summary: analytics_sql.USER_SUMMARY,
    analytics.session_summary: analytics_sql.SESSION_SUMMARY,
    analytics.page_transitions: analytics_sql.PAGE_TRANSITIONS,
    analytics.song_skip_rates: analytics_sql.SKIP_RATES,
    analytics.rolling_active_users: analytics_sql.ROLLING_ACTIVE_USERS,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.upgrade_funnel: analytics_sql.UPGRADE_FUNNEL,
    analytics.user_level_history: analytics_sql.LEVEL_HISTORY,
    analytics.listens_by_platform: analytics_sql.LISTENS_BY_PLATFORM,
    analytics.peak_concurrent_listens: analytics_sql.PEAK_CONCURRENT_LISTENS,
    analytics.hourly_traffic_anomalies: analytics_sql.HOURLY_ANOMALIES,
    models.related_artists: models_sql.RELATED_ARTISTS,
    models.frequent_artist_sets: models_sql.FREQUENT_ARTIST_SETS,
    models.similar_listeners: models_sql.SIMILAR_LISTENERS,
    models.artist_identity_clusters: models_sql.IDENTITY_CLUSTERS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_reference_sql_returns_rows_on_edge_cases(odd_extract, query):
    assert query_duckdb_rows(odd_extract, REFERENCE_SQL[query])


@parametrize_queries
def test_query_matches_reference_sql_on_edge_cases(
    result_on, odd_extract, any_plans, query
):
    result_df = result_on(odd_extract)
    assert_matches_sql(result_df, odd_extract, REFERENCE_SQL[query])
    assert not re.search("Cartesian|NestedLoop|Python", get_query_plan(result_df))


def test_fact_table_matches_reference_sql_and_has_unique_ids(
    spark, odd_extract, any_plans
):
    fact_df = plans.fact_songplays(spark, odd_extract)
    assert_matches_sql(
        fact_df.drop("songplay_id"), odd_extract, plans_sql.SONGPLAYS_WITHOUT_IDS
    )
    ids = [row.songplay_id for row in fact_df.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 0


def test_fuzzy_match_finds_edits_at_any_title_position_for_single_artist(
    spark, tmp_path
):
    rng = random.Random(4)
    alphabet = ["a", "b", made_up.EMOJI]
    titles = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), 61, 600]
        for _ in range(3)
    ]
    songs = [
        made_up.song(
            song_id=f"S{i}",
            artist_id="A",
            artist_name="Ana",
            title=title,
            duration=rng.randrange(-4, 5),
        )
        for i, title in enumerate(titles)
    ]
    events = [
        made_up.make_event(
            artist=" ANA",
            song=title[:pos] + insertion + title[pos + delete_count :],
            length=rng.randrange(-6, 7),
        )
        for title in titles
        for pos in rng.sample(range(len(title) + 1), min(len(title) + 1, 20))
        for insertion, delete_count in [("", 1), ("b", 0), ("a", 1), ("ab", 2)]
    ]
    data_dir = made_up.write_extract(tmp_path, events, songs)
    assert_matches_sql(
        audits.fuzzy_catalog_match(spark, data_dir), data_dir, audits_sql.NEAR_MATCHES
    )
