"""Recommendations based on listen transitions: new artists for each user, and next-song prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tunehouse.models.artist_graph import detect_communities
from tunehouse.operators.frames import filter_not_null, summarize, union_all
from tunehouse.operators.identity import with_ordinal, with_position
from tunehouse.operators.ranking import top_per_group, with_share
from tunehouse.operators.skew import (
    LookupTable,
    find_hot_keys,
    lookup,
    apply_per_key,
    estimate_task_count,
)
from tunehouse.session import materialize, materialize_with_metrics

# Smoothing pseudocount: each user is assumed to have heard this many extra artists, drawn by global popularity.
_PRIOR_ARTISTS = 1

# Added to the count of transitions to another song by the same artist, because albums are played in order.
_SAME_ARTIST_BONUS = 1.5

_RANKS_PER_ROW = 1024


def recommend_new_artists(events: DataFrame, k: int = 10) -> DataFrame:
    """Return up to `k` top-scoring unheard artists for each user with at least one listen.

    Artists are grouped into communities based on all listen transitions. An artist's score is the probability of being
    drawn by first sampling a community, weighted by how many of its artists the user has heard, and then an artist in
    it, weighted by listener count. A small global popularity prior backfills lists that would otherwise be short.

    Both score terms increase with listener count, so the best unheard artists are near the top of the popularity
    ranking, either globally or in one of the user's communities. Scoring only those candidates gives exact results.
    """
    user_artists = (
        filter_not_null(events, "user_id", "song", "artist")
        .select("user_id", "artist")
        .distinct()
    )
    user_artists, pair_metrics = materialize_with_metrics(
        user_artists, "heard", pairs="count(*)"
    )
    artists = summarize(user_artists, ["artist"], listeners="count(*)").join(
        detect_communities(events), "artist", "left"
    )
    artists = artists.selectExpr(
        "artist", "coalesce(community, artist) as community", "listeners"
    )
    # Integer ids assigned in name order keep the candidate rows small and preserve tie-breaking by name.
    artists = materialize(
        with_share(materialize(artists, "artists"), "listeners", ["community"]),
        "shares",
    )
    artists = with_ordinal(artists, ["artist"], "item")
    artist_lookup = LookupTable.of(artists.select("artist", "item", "community"))
    heard_artists = artist_lookup.join(user_artists, ["artist"])
    user_communities = summarize(
        heard_artists, ["user_id", "community"], known="count(*)"
    )
    user_communities, community_metrics = materialize_with_metrics(
        user_communities, "tastes", wanted="count(*)"
    )
    users = materialize(
        summarize(user_communities, ["user_id"], all_known="sum(known)"), "users"
    )

    def score_candidates(candidates: DataFrame, known_in_community: str) -> DataFrame:
        weight_expr = f"{known_in_community} * share + {_PRIOR_ARTISTS} * listeners / {pair_metrics['pairs']}"
        return candidates.selectExpr(
            "user_id",
            "item",
            f"({weight_expr}) / (all_known + {_PRIOR_ARTISTS}) as score",
        )

    def select_top_unheard(candidates: DataFrame) -> DataFrame:
        deduplicated = summarize(
            candidates,
            ["user_id", "item"],
            score="max(score)",
            heard="any(score is null)",
        )
        return top_per_group(
            deduplicated.filter("not heard").drop("heard"),
            ["user_id"],
            [desc("score"), "item"],
            k,
        )

    # Candidates from the global ranking are scored on the prior alone. An artist with a higher true score either gets
    # it from their community's ranking, or is outranked there by `k` better candidates.
    candidate_sets = [
        score_candidates(
            _popular_artist_candidates(
                lookup(user_communities, users, ["user_id"]), artists, "community", k
            ),
            "known",
        ),
        score_candidates(
            _popular_artist_candidates(
                users.selectExpr("*", "all_known as known"), artists, "0", k
            ),
            "0",
        ),
        heard_artists.selectExpr("user_id", "item", "double(null) as score"),
    ]
    num_tasks = estimate_task_count(
        events.sparkSession,
        3 * pair_metrics["pairs"] + 2 * k * community_metrics["wanted"],
    )
    recommendations = apply_per_key(
        union_all(candidate_sets),
        ["user_id"],
        num_tasks,
        select_top_unheard,
        find_hot_keys(user_artists, ["user_id"], num_tasks),
    )
    return artist_lookup.join(materialize(recommendations, "best"), ["item"]).select(
        "user_id", "rank", "artist", "score"
    )


def predict_next_songs(steps: DataFrame) -> DataFrame:
    """Predict each song's most likely successor from artist and song `listen_transitions`, with `confidence` < 1."""
    transition_counts = summarize(
        filter_not_null(steps, "next_song"),
        ["artist", "song", "next_artist", "next_song"],
        steps="count(*)",
    )
    weight_expr = f"steps + if(next_artist = artist and next_song != song, {_SAME_ARTIST_BONUS}D, 0)"
    predictions = summarize(
        transition_counts,
        ["artist", "song"],
        best=f"min(struct(-({weight_expr}), next_artist, next_song, steps))",
        total="sum(steps)",
    )
    confidence_expr = "best.steps / (total + 1) as confidence"
    return predictions.selectExpr(
        "artist", "song", "best.next_artist", "best.next_song", confidence_expr
    )


def _popular_artist_candidates(
    users: DataFrame, artists: DataFrame, group_expr: str, k: int
) -> DataFrame:
    """Return the `known` + `k` most popular artists in each user's `group_expr` group, to allow for `k` unheard."""
    grouped_artists = artists.selectExpr("*", f"{group_expr} as chart")
    ranked_artists = with_position(
        grouped_artists, ["chart", desc("listeners"), "artist"], "place"
    )
    rank_bounds = summarize(
        ranked_artists, ["chart"], top="min(place)", bottom="max(place)"
    )
    user_bounds = lookup(
        users.selectExpr("*", f"{group_expr} as chart"), rank_bounds, ["chart"]
    )
    # Explode in two stages so that no single row holds all ranks for a user who has heard nearly every artist.
    rank_chunks = user_bounds.selectExpr(
        "*", f"least(top + known + {k - 1}, bottom) as last"
    ).selectExpr("*", f"explode(sequence(top, last, {_RANKS_PER_ROW})) as first")
    chunk_expr = f"sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))"
    candidate_ranks = rank_chunks.selectExpr(
        "user_id", "known", "all_known", f"explode({chunk_expr}) as place"
    )
    return lookup(
        candidate_ranks,
        ranked_artists.select("place", "item", "share", "listeners"),
        ["place"],
    )
