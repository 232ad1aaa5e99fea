"""Play metrics aggregated by the time, user, song and artist dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.ranking import with_share
from tunehouse.plans.star import Star
from tunehouse.schema import ARTISTS, SONGS, USERS

SECONDS = "decimal(28,0)"
SHORT_SONG_SECONDS = 180
LONG_SONG_SECONDS = 300


def by_hour(star: Star) -> DataFrame:
    """Return the play count and share per UTC hour of day. Plays without a timestamp are grouped under a null hour."""
    counts = star.play_counts([], [f"{epoch.utc_hour('ts')} as hour"])
    return with_share(summarize(counts, ["hour"], plays="sum(plays)"), "plays")


def by_level(star: Star) -> DataFrame:
    """Count plays and listeners by the user dimension's subscription level and gender, excluding guests."""
    user_plays = summarize(
        star.play_counts([], ["user_id"]), ["user_id"], plays="sum(plays)"
    )
    enriched = user_plays.join(star.table(USERS), "user_id")
    return summarize(
        enriched, ["level", "gender"], plays="sum(plays)", listeners="count(*)"
    )


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up plays, distinct listeners and listening seconds by UTC day, month and year, with a grand total."""
    counts = filter_not_null(
        star.play_counts(
            ["length"], ["user_id", f"{epoch.utc_date('ts')} as played_on"]
        ),
        "played_on",
    )
    # Pre-aggregate to one row per listener and day, because the rollup duplicates each input row for every grain.
    daily = summarize(
        counts,
        ["played_on", "user_id"],
        plays="sum(plays)",
        seconds="sum(length * plays)",
    )
    # Add a zero-play placeholder row so that empty input still produces a grand total.
    daily = daily.unionByName(
        daily.sparkSession.sql("select 0L as plays"), allowMissingColumns=True
    )
    date_parts = ["year", "month", "day"]
    rollup = (
        daily.selectExpr(
            "*",
            *(f"cast({part}(played_on) as smallint) as {part}" for part in date_parts),
        )
        .rollup(*date_parts)
        .agg(
            expr(
                "decode(grouping_id(), 0, 'day', 1, 'month', 3, 'year', 'total') as grain"
            ),
            expr("sum(plays) as plays"),
            expr("count(distinct user_id) as listeners"),
            expr(f"cast(sum(seconds) as {SECONDS}) as seconds"),
        )
    )
    return rollup.filter("plays > 0 or grain = 'total'").select(
        "grain", *date_parts, "plays", "listeners", "seconds"
    )


def by_song_type(star: Star) -> DataFrame:
    """Count plays by subscription level at play time, release decade and length band, with shares within each level."""
    decade_expr = "if(year > 0, cast(year div 10 * 10 as smallint), null)"
    band_expr = f"if(length < {SHORT_SONG_SECONDS}, 'short', if(length < {LONG_SONG_SECONDS}, 'medium', 'long'))"
    counts = summarize(
        star.play_counts(["year", "length"], ["level"]),
        ["level", f"{decade_expr} as decade", f"{band_expr} as length_band"],
        plays="sum(plays)",
    )
    return with_share(counts, "plays", ["level"])


def artist_reach(star: Star) -> DataFrame:
    """Count songs, unplayed songs, plays and listeners per artist, including artists with no plays."""
    play_stats = summarize(
        star.play_counts(["artist_id", "song_id"], ["user_id"]),
        ["artist_id"],
        played_songs="count(distinct song_id)",
        plays="sum(plays)",
        listeners="count(distinct user_id)",
    )
    song_counts = summarize(star.table(SONGS), ["artist_id"], songs="count(*)")
    reach = (
        star.table(ARTISTS)
        .select("artist_id", "name")
        .join(song_counts, "artist_id", "left")
    )
    reach = reach.join(play_stats, "artist_id", "left").fillna(0)
    unplayed_expr = "songs - played_songs as unplayed_songs"
    return reach.selectExpr(
        "artist_id", "name", "songs", unplayed_expr, "plays", "listeners"
    )


def by_artist_region(star: Star, degrees: int = 10) -> DataFrame:
    """Count artists and plays per latitude/longitude grid cell. Artists missing either coordinate get a null cell."""
    artist_plays = summarize(
        star.play_counts(["artist_id"]), ["artist_id"], plays="sum(plays)"
    )
    has_coordinates = "latitude is not null and longitude is not null"
    cell_exprs = [
        f"if({has_coordinates}, bigint({axis}) - pmod(bigint({axis}), {degrees}), null) as cell_{axis}"
        for axis in ("latitude", "longitude")
    ]
    artists = star.table(ARTISTS).join(artist_plays, "artist_id", "left")
    return summarize(
        artists, cell_exprs, artists="count(*)", plays="coalesce(sum(plays), 0)"
    )


def user_summary(star: Star) -> DataFrame:
    """Return listening totals, top artist and last play timestamp per user, including users with no plays."""
    by_artist = summarize(
        filter_not_null(
            star.play_counts(["song_id", "artist_id", "length"], ["user_id"]), "user_id"
        ),
        ["user_id", "artist_id"],
        plays="sum(plays)",
        songs="count(distinct song_id)",
        seconds="sum(length * plays)",
        last_ts="max(last_ts)",
    )
    profiles = summarize(
        by_artist,
        ["user_id"],
        plays="sum(plays)",
        songs="sum(songs)",
        artists="count(*)",
        seconds=f"cast(sum(seconds) as {SECONDS})",
        top_artist_id="min_by(artist_id, struct(-plays, artist_id))",
        last_play_ts="max(last_ts)",
    )
    all_users = star.user_ids().join(profiles, "user_id", "left")
    return all_users.fillna(0, ["plays", "songs", "artists", "seconds"])
