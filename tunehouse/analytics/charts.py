"""Rankings of the most played songs and artists: overall, by week and by location. Ties are broken by lowest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.ranking import top, top_per_group, with_share
from tunehouse.plans.star import Star


def top_songs(star: Star, k: int = 10) -> DataFrame:
    """Return the top `k` songs by play count."""
    song_counts = summarize(
        star.play_counts(["song_id", "song", "artist"]),
        ["song_id", "song as title", "artist as artist_name"],
        plays="sum(plays)",
    )
    return top(song_counts, [desc("plays"), "song_id"], k).select(
        "rank", *song_counts.columns
    )


def top_artists(star: Star, k: int = 10) -> DataFrame:
    """Return the top `k` artists by play count, with their distinct listener counts."""
    artist_counts = summarize(
        star.play_counts(["artist_id", "artist"], ["user_id"]),
        ["artist_id", "artist as name"],
        plays="sum(plays)",
        listeners="count(distinct user_id)",
    )
    return top(artist_counts, [desc("plays"), "artist_id"], k).select(
        "rank", *artist_counts.columns
    )


def weekly_songs(star: Star, k: int = 20) -> DataFrame:
    """Return the top `k` songs per week by play count, with the previous week's rank (null if outside its top `k`)."""
    counts = filter_not_null(
        star.play_counts(["song_id"], [f"{epoch.week_start('ts')} as week_start"]),
        "week_start",
    )
    weekly_counts = summarize(counts, ["week_start", "song_id"], plays="sum(plays)")
    ranked_songs = top_per_group(
        weekly_counts, ["week_start"], [desc("plays"), "song_id"], k
    )
    window = "over (partition by song_id order by week_start)"
    previous_rank_expr = f"if(lag(week_start) {window} = week_start - 7, lag(rank) {window}, null) as previous_rank"
    return ranked_songs.selectExpr(
        "week_start", "rank", "song_id", "plays", previous_rank_expr
    )


def artists_by_location(star: Star, k: int = 3) -> DataFrame:
    """Return the top `k` artists per listener location by play count, with their share of that location's plays."""
    counts = filter_not_null(
        star.play_counts(["artist_id", "artist"], ["location"]), "location"
    )
    location_counts = summarize(
        counts, ["location", "artist_id", "artist as name"], plays="sum(plays)"
    )
    ranked_artists = top_per_group(
        location_counts, ["location"], [desc("plays"), "artist_id"], k
    )
    ranked_artists = ranked_artists.select(
        "location", "rank", "artist_id", "name", "plays"
    )
    return with_share(ranked_artists, "plays", ["location"], among=location_counts)
