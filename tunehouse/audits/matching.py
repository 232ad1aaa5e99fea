"""Audits of the song catalog join: unmatched listens, join fan-out, and listens recoverable by fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tunehouse.functions import text
from tunehouse.operators.frames import filter_not_null, summarize, union_all
from tunehouse.operators.skew import lookup, materialize_if_large
from tunehouse.plans import dimensions
from tunehouse.plans.star import SONG_JOIN_KEY, build_song_catalog
from tunehouse.session import materialize

# Title segment length in code points. Two titles share a blocking key only if they differ in at most one segment.
_PART_LENGTH = 2


def daily_reconciliation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile staged events with plays per log date, counting timestamped events, listens, matches and plays."""
    event_counts = summarize(
        events,
        ["log_date", *SONG_JOIN_KEY],
        events="count(*)",
        events_with_ts="count(ts)",
    )
    song_counts = summarize(
        filter_not_null(catalog, *SONG_JOIN_KEY), SONG_JOIN_KEY, songs="count(*)"
    )
    # Pre-aggregation leaves at most one row per key and day, so popular songs do not skew the join.
    return summarize(
        event_counts.join(song_counts, list(SONG_JOIN_KEY), "left"),
        ["log_date"],
        events="sum(events)",
        events_with_ts="sum(events_with_ts)",
        listens="sum(if(song is null, 0, events))",
        matched_events="sum(if(songs is null, 0, events))",
        plays="sum(events * coalesce(songs, 0))",
    )


def unmatched_listens(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count listens per unmatched join key (title, artist, length) and report the first key column that fails."""
    catalog = materialize_if_large(catalog.selectExpr(*SONG_JOIN_KEY), "catalog")
    titles = catalog.selectExpr("song", "true as has_title").distinct()
    title_artists = catalog.selectExpr(
        "song", "artist", "true as has_artist"
    ).distinct()
    unmatched_df = materialize_if_large(
        _count_unmatched_listens(filter_not_null(events, "song"), catalog), "missed"
    )
    return lookup(
        lookup(unmatched_df, titles, ["song"], "left"),
        title_artists,
        ["song", "artist"],
        "left",
    ).selectExpr(
        *SONG_JOIN_KEY,
        "listens",
        """case
            when artist is null or length is null then 'incomplete'
            when has_title is null then 'unknown_title'
            when has_artist is null then 'artist_differs'
            else 'length_differs'
        end as reason""",
    )


def ambiguous_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the join keys shared by multiple songs, with the song ids and the extra plays caused by the fan-out."""
    songs = summarize(
        filter_not_null(catalog, *SONG_JOIN_KEY),
        SONG_JOIN_KEY,
        song_ids="sort_array(collect_list(song_id))",
    )
    event_counts = summarize(events, SONG_JOIN_KEY, heard="count(*)")
    ambiguous_df = songs.filter("size(song_ids) > 1").join(
        event_counts, list(SONG_JOIN_KEY), "left"
    )
    return ambiguous_df.selectExpr(
        *SONG_JOIN_KEY,
        "song_ids",
        "coalesce(heard, 0) as events",
        "events * (size(song_ids) - 1) as surplus_plays",
    )


def near_matches(
    events: DataFrame, catalog: DataFrame, tolerance_seconds: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched join key (title, artist, length) to the closest catalog song.

    After normalizing case, spaces and Unicode form, the artist must be equal, the title within edit distance 1 and the
    length within `tolerance_seconds`. Blocking avoids comparing every pair of an artist's titles: both sides are joined
    on a hash of the artist, a length band and the title with one segment removed, and only those pairs are checked.
    """
    catalog = materialize_if_large(
        filter_not_null(catalog, *SONG_JOIN_KEY).selectExpr("song_id", *SONG_JOIN_KEY),
        "catalog",
    )
    normalized_columns = {
        "name": text.normalize_text("artist"),
        "title": text.normalize_text("song"),
    }
    unmatched_df = _count_unmatched_listens(
        filter_not_null(events, *SONG_JOIN_KEY), catalog
    ).withColumns(normalized_columns)
    songs = summarize(
        catalog.withColumns(normalized_columns),
        ["name", "title", "length"],
        song_id="min(song_id)",
    )

    def band_sql(length: str) -> str:
        return f"cast({length} as bigint) div {2 * tolerance_seconds + 1}"

    def add_blocking_keys(df: DataFrame, bands: str, title_lengths: str) -> DataFrame:
        """Explode each row into one row per blocking key.

        `title_lengths` gives the catalog title's possible lengths in code points, which set the segment boundaries.
        """
        df = df.selectExpr("*", f"explode({bands}) as band").selectExpr(
            "*", f"explode({title_lengths}) as size"
        )
        df = df.selectExpr(
            "*", f"explode(sequence(0, greatest(size - 1, 0), {_PART_LENGTH})) as part"
        )
        prefix = "left(title, part)"
        suffix = f"right(title, size - part - {_PART_LENGTH})"
        blocking_key = f"xxhash64(name, band, size, part, {prefix}, {suffix}) as block"
        return df.selectExpr("*", blocking_key).drop("band", "size", "part")

    band_range = f"sequence({band_sql(f'length - {tolerance_seconds}')}, {band_sql(f'length + {tolerance_seconds}')})"
    catalog_blocks = add_blocking_keys(
        songs, band_range, "array(char_length(title))"
    ).selectExpr(
        "block",
        "song_id",
        "name as song_name",
        "title as song_title",
        "length as duration",
    )
    listen_blocks = add_blocking_keys(
        unmatched_df,
        f"array({band_sql('length')})",
        "sequence(char_length(title) - 1, char_length(title) + 1)",
    )
    candidates = listen_blocks.join(catalog_blocks, "block").selectExpr(
        "*",
        "levenshtein(title, song_title, 1) as title_distance",
        "abs(length - duration) as gap",
    )
    matches = candidates.filter(
        f"name = song_name and title_distance >= 0 and gap <= {tolerance_seconds}"
    )
    best_matches = summarize(
        matches,
        [*SONG_JOIN_KEY, "listens"],
        best="min(struct(title_distance, gap, song_id))",
    )
    return best_matches.selectExpr(
        *SONG_JOIN_KEY, "best.song_id", "best.title_distance", "listens"
    )


def precision_effect(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Compare each song's play count when joining on whole-second lengths and on fractional lengths.

    The inputs must have been loaded with decimals. The songs dimension is rebuilt for each precision.
    """
    listen_counts = materialize(
        summarize(
            filter_not_null(events, *SONG_JOIN_KEY), SONG_JOIN_KEY, listens="count(*)"
        ),
        "heard",
    )
    song_records = materialize(song_records, "song-records")
    artists = dimensions.artists(song_records)

    def match_listens(
        listen_counts: DataFrame, song_records: DataFrame, precise: bool
    ) -> DataFrame:
        catalog = build_song_catalog(dimensions.songs(song_records), artists)
        return catalog.join(listen_counts, list(SONG_JOIN_KEY)).selectExpr(
            "song_id", "listens", f"{precise} as precise"
        )

    truncated_listens = summarize(
        listen_counts.withColumn("length", expr("length div 1")),
        SONG_JOIN_KEY,
        listens="sum(listens)",
    )
    truncated_records = song_records.withColumn("duration", expr("duration div 1"))
    return summarize(
        union_all(
            [
                match_listens(truncated_listens, truncated_records, precise=False),
                match_listens(listen_counts, song_records, precise=True),
            ]
        ),
        ["song_id"],
        plays_whole="sum(if(precise, 0, listens))",
        plays_precise="sum(if(precise, listens, 0))",
    )


def _count_unmatched_listens(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the `listens` for each join key that is missing from the catalog."""
    catalog_keys = catalog.selectExpr(*SONG_JOIN_KEY).distinct()
    return summarize(events, SONG_JOIN_KEY, listens="count(*)").join(
        catalog_keys, list(SONG_JOIN_KEY), "left_anti"
    )
