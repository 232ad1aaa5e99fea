"""Tests for approximations and model predictions against exact results and held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests import made_up, plain_graphs
from tests.compare import assert_rows_equal, get_shuffle_metrics, query_duckdb_rows
from tunehouse.analytics import queries as analytics
from tunehouse.analytics import sketches
from tunehouse.functions.epoch import HOUR_MS, midnight_ms
from tunehouse.models import artist_graph, churn, forecast, queries, recommend, segments
from tunehouse.session import materialize
from tunehouse.sources.extract import read_staged_events

LISTENS_SQL = "(from staging_events where song is not null and artist is not null and user_id is not null)"
TRANSITIONS_SQL = f"""(
    select *, lead(artist) over w as next_artist, lead(song) over w as next_song, lead(log_date) over w as next_date
    from {LISTENS_SQL} where session_id is not null and ts is not null
    window w as (partition by user_id, session_id order by ts, staging_event_id)
)"""


@pytest.fixture(params=["odd_extract", "sample_extract"])
def any_extract(request):
    return request.getfixturevalue(request.param)


def artist_edges(data_dir):
    return query_duckdb_rows(
        data_dir,
        f"select artist, nullif(next_artist, artist), count(*) from {TRANSITIONS_SQL} group by all",
    )


def test_pagerank_matches_reference(spark, any_extract):
    scores = dict(queries.artist_pagerank(spark, any_extract).collect())
    assert scores == pytest.approx(
        plain_graphs.pagerank(artist_edges(any_extract)), abs=1e-8
    )


def test_communities_have_high_modularity_and_are_labeled_by_min_artist(
    spark, sample_extract
):
    rows = queries.artist_communities(spark, sample_extract).collect()
    edges = [edge for edge in artist_edges(sample_extract) if edge[1] is not None]
    labels = {row.artist: row.community for row in rows}
    assert sorted(row.artist for row in rows) == sorted(
        {artist for edge in edges for artist in edge[:2]}
    )
    assert plain_graphs.modularity(edges, labels) > 0.3
    for row in rows:
        members = [artist for artist, label in labels.items() if label == row.community]
        assert (row.community, row.community_size) == (min(members), len(members))


def test_recommendations_exclude_known_artists_and_beat_popularity_baseline(
    spark, sample_extract
):
    pairs_sql = f"select distinct user_id, artist from {LISTENS_SQL} where log_date"
    training, held_out = (
        set(query_duckdb_rows(sample_extract, f"{pairs_sql} {op} '2025-01-20'"))
        for op in ("<", ">=")
    )
    listener_counts = Counter(artist for _, artist in training)
    ranked_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    users = {user for user, _ in training}
    baseline = {
        (user, artist)
        for user in users
        for artist in [a for a in ranked_artists if (user, a) not in training][:10]
    }

    recommendations_by_user = defaultdict(list)
    for row in sorted(queries.artist_recommendations(spark, sample_extract).collect()):
        recommendations_by_user[row.user_id].append(row)
    recommended = {
        (row.user_id, row.artist)
        for rows in recommendations_by_user.values()
        for row in rows
    }
    assert (
        recommendations_by_user.keys() == users
        and len(recommended) == 10 * len(users)
        and not recommended & training
    )
    for rows in recommendations_by_user.values():
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_recommends_all_unplayed_artists_when_fewer_than_k(spark, any_plans):
    history = {1: "abcd", 2: "a", 3: "bc"}
    rows = [
        made_up.make_event(user_id=user, artist=artist, song="s")
        for user in history
        for artist in history[user]
    ]
    recommendations_df = recommend.recommend_new_artists(
        made_up.make_events_df(spark, [*rows, made_up.make_event(artist="z", song="s")])
    )
    assert_rows_equal(
        recommendations_df.select("user_id", "artist"),
        [(2, "b"), (2, "c"), (2, "d"), (3, "a"), (3, "d")],
    )


def test_candidates_are_shuffled_once_as_ids_and_ranking_matches_brute_force(
    spark, monkeypatch
):
    def materialize_with_metrics(df, label):
        shuffles.extend(get_shuffle_metrics(df))
        return materialize(df, label)

    history = {
        user: {f"{(user + step // 3) % 3}-{user * step % 11}" for step in range(4)}
        for user in range(40)
    }
    rows = [
        made_up.make_event(user_id=user, session_id=1, ts=step, artist=artist, song="s")
        for user in history
        for step, artist in enumerate(sorted(history[user]))
    ]
    events_df = made_up.make_events_df(spark, rows)
    shuffles = []
    community = dict(
        artist_graph.detect_communities(events_df)
        .select("artist", "community")
        .collect()
    )
    listener_counts = Counter(row["artist"] for row in rows)
    community_totals = Counter(community[row["artist"]] for row in rows)

    def score(user, artist):
        overlap = sum(community[other] == community[artist] for other in history[user])
        weight = overlap * (
            listener_counts[artist] / community_totals[community[artist]]
        ) + listener_counts[artist] / len(rows)
        return weight / (len(history[user]) + 1)

    def get_top_artists(user):
        candidates = sorted(
            listener_counts.keys() - history[user],
            key=lambda artist: (-score(user, artist), artist),
        )
        return [
            (user, rank, artist, score(user, artist))
            for rank, artist in enumerate(candidates[:3], 1)
        ]

    monkeypatch.setattr(recommend, "materialize", materialize_with_metrics)
    recommendations_df = recommend.recommend_new_artists(events_df, k=3)
    assert_rows_equal(
        recommendations_df, [row for user in history for row in get_top_artists(user)]
    )
    large_shuffle_columns = [
        shuffle.columns
        for shuffle in shuffles + get_shuffle_metrics(recommendations_df)
        if shuffle.rows > len(rows)
    ]
    assert large_shuffle_columns == [["user_id", "item", "score"]]


def test_recommends_neighbours_of_artist_with_300_equal_weight_edges(spark):
    sessions = (
        [["hub", f"near {i}"] for i in range(300)]
        + [["hit", "other hit"]] * 300
        + [["hub"]]
    )
    rows = [
        made_up.make_event(
            user_id=user,
            session_id=1,
            ts=step,
            item_in_session=step,
            artist=artist,
            song="s",
        )
        for user, artists in enumerate(sessions)
        for step, artist in enumerate(artists)
    ]
    recommendations_df = recommend.recommend_new_artists(
        made_up.make_events_df(spark, rows)
    ).filter("artist like 'near%'")
    scores = dict(recommendations_df.groupBy("user_id").max("score").collect())
    assert scores[600] > 3 * scores[300]


def test_next_song_prediction_beats_popularity_baseline(spark, sample_extract):
    base_sql = (
        f"select artist, song, next_artist, next_song from {TRANSITIONS_SQL} where"
    )
    training = query_duckdb_rows(
        sample_extract,
        f"{base_sql} log_date < '2025-01-20' and next_date < '2025-01-20'",
    )
    held_out = query_duckdb_rows(
        sample_extract,
        f"{base_sql} log_date >= '2025-01-20' and next_date >= '2025-01-20'",
    )
    rows = queries.next_song_prediction(spark, sample_extract).collect()
    predicted = {row[:4] for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        {transition[:2] for transition in training}
    )
    assert predicted <= set(training) and all(0 < row.confidence < 1 for row in rows)
    ((top_song, _),) = Counter(transition[2:] for transition in training).most_common(1)
    assert sum(transition in predicted for transition in held_out) > 4 * sum(
        transition[2:] == top_song for transition in held_out
    )


def test_churn_risk_meets_auc_threshold_without_data_leakage(spark, sample_extract):
    result_df = queries.churn_prediction(spark, sample_extract)
    labels_sql = """
        select user_id, not bool_or(log_date between '2025-01-06' and '2025-02-02') from staging_events
        where user_id is not null group by 1 having bool_or(log_date between '2024-12-09' and '2025-01-05')"""
    assert_rows_equal(
        result_df.select("user_id", "churned"),
        query_duckdb_rows(sample_extract, labels_sql),
    )
    rows = result_df.collect()
    churned_risks, retained_risks = (
        np.array([row.risk for row in rows if row.churned == label])
        for label in (True, False)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert (np.sign(churned_risks[:, None] - retained_risks).mean() + 1) / 2 > 0.68

    history_df = read_staged_events(spark, sample_extract).filter(
        "log_date < '2025-01-06'"
    )
    assert_rows_equal(
        churn.predict_churn_risk(history_df, date(2025, 1, 6)).drop("churned"),
        [row[:2] for row in rows],
    )


@pytest.mark.parametrize(
    "history", [[], [1, 9]], ids=["no-history", "featureless-history"]
)
def test_churn_risk_handles_empty_or_uninformative_training_data(spark, history):
    rows = [
        made_up.make_event(user_id=1, log_date=date(2025, 1, 5)),
        made_up.make_event(user_id=2, log_date=date(2024, 12, 9)),
    ]
    rows += [
        made_up.make_event(user_id=user, log_date=date(2024, 12, 8)) for user in history
    ]
    risks = dict(
        churn.predict_churn_risk(made_up.make_events_df(spark, rows), date(2025, 1, 6))
        .drop("churned")
        .collect()
    )
    assert risks.keys() == {1, 2} and 0 <= risks[1] <= risks[2] <= 1


def test_segments_converge_with_low_within_cluster_variance(spark, sample_extract):
    result_df = queries.listener_segments(spark, sample_extract)
    shares_sql = ", ".join(
        f"avg((hour(make_timestamp(ts // 1000 * 1000000)) // 6 = {daypart})::int)"
        for daypart in range(4)
    )
    listens_sql = "staging_events where song is not null and user_id is not null and ts is not null"
    assert_rows_equal(
        result_df.drop("segment"),
        query_duckdb_rows(
            sample_extract,
            f"select user_id, {shares_sql} from {listens_sql} group by 1",
        ),
    )
    rows = np.array(result_df.drop("user_id").collect())
    points = rows[:, :4]
    labels = rows[:, 4].astype(int)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.99
    assert ((points - centroids[labels]) ** 2).sum() < (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_all_segments_are_populated_without_night_listeners(spark):
    hours = {user: [13] * user + [20] * (8 - user) for user in range(9)}
    rows = [
        made_up.make_event(user_id=user, song="s", ts=hour * HOUR_MS)
        for user in hours
        for hour in hours[user]
    ]
    assignments = segments.segment_by_daypart(
        made_up.make_events_df(spark, rows)
    ).collect()
    assert {row.segment for row in assignments} == {0, 1, 2, 3}


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_extract
):
    start_ms = midnight_ms(date(2025, 1, 27))
    hourly_sql = f"select floor((ts - {start_ms}) / {HOUR_MS}), count(*) from staging_events group by 1"
    traffic = Counter(dict(query_duckdb_rows(sample_extract, hourly_sql)))
    rows = sorted(queries.traffic_forecast(spark, sample_extract).collect())
    assert [row.actual for row in rows] == [traffic[hour] for hour in range(168)]
    baseline_error = sum(
        abs(traffic[hour] - traffic[hour - 168]) for hour in range(168)
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < baseline_error

    history_df = read_staged_events(spark, sample_extract).filter(f"ts < {start_ms}")
    assert_rows_equal(
        forecast.forecast_next_week(history_df, date(2025, 1, 27)).drop("actual"),
        [row[:2] for row in rows],
    )


def test_listener_sketches_merge_to_near_exact_counts(spark, any_extract):
    exact_counts = query_duckdb_rows(
        any_extract,
        f"""select artist, date_trunc('month', log_date)::date as month, count(*), count(distinct user_id)
        from {LISTENS_SQL} group by grouping sets ((artist, month), (artist))""",
    )
    estimates = {
        row[:3]: row.listeners
        for row in analytics.approx_unique_listeners(spark, any_extract).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.03, abs=1
    )


def test_session_quantiles_are_observed_durations_within_rank_tolerance(
    spark, any_extract
):
    sessions = query_duckdb_rows(
        any_extract,
        f"""select bool_or(level is not distinct from 'paid'), least(max(ts)::hugeint - min(ts), {2**63 - 1})::bigint
        from staging_events where user_id is not null and session_id is not null and ts is not null
        group by user_id, session_id""",
    )
    rows = analytics.approx_session_quantiles(spark, any_extract).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (paid, p) for paid in dict(sessions) for p in (50, 90, 99)
    )
    for row in rows:
        durations = sorted(duration for paid, duration in sessions if paid == row.paid)
        min_rank = bisect_left(durations, row.duration_ms) + 1
        max_rank = bisect_right(durations, row.duration_ms)
        assert row.sessions == len(durations) and min_rank <= max_rank
        tolerance = 0.001 * row.sessions + 1
        assert (
            min_rank - tolerance
            <= row.percentile * row.sessions / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_preserve_artist_and_song_names(spark, odd_extract):
    exact_sql = """select artist, song, count(*), sum(count(*)) over ()::bigint from staging_events
        where song is not null and artist is not null group by artist, song"""
    expected = [
        row
        for row in query_duckdb_rows(odd_extract, exact_sql)
        if row[2] >= 0.0015 * row[3]
    ]
    assert_rows_equal(analytics.approx_heavy_songs(spark, odd_extract), expected)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = """case when id % 3 = 0 then 'hit' when id % 300 = 1 then 'heavy' when id % 1200 = 2 then 'light'
        else string(id) end"""
    events_df = spark.range(600_000, numPartitions=6).selectExpr(
        "'1:a' as artist", f"{title_expr} as song"
    )
    estimates = {
        row.song: row.listens
        for row in sketches.heavy_hitter_songs(events_df)
        .filter("artist = '1:a'")
        .collect()
    }
    assert estimates == pytest.approx({"hit": 200_000, "heavy": 2000}, abs=600)
