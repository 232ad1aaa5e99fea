"""What the audits return, stated plainly in DuckDB SQL over an extract's tables. The tests compare the two."""

from tunehouse.plans.definitions import STAR

# The NOT NULL columns of each table.
_REQUIRED_COLUMNS = {
    "staging_songs": [
        "num_songs",
        "artist_id",
        "artist_name",
        "song_id",
        "title",
        "duration",
        "year",
    ],
    "users": ["level"],
    "songs": ["title", "artist_id", "year", "duration"],
    "artists": ["name"],
    "time": ["hour", "day", "week", "month", "year", "weekday"],
}

# The text columns of each staging table under their limit in bytes.
_BYTE_LIMITS = {
    "staging_events": {
        1: ["gender"],
        10: ["level"],
        20: ["auth", "method"],
        256: ["song"],
        500: ["artist", "first_name", "last_name", "location", "page", "user_agent"],
    },
    "staging_songs": {
        20: ["artist_id", "song_id"],
        500: ["artist_location", "artist_name", "title"],
    },
}

NULLS_IN_REQUIRED_COLUMNS = STAR + " union all ".join(
    f"""select '{table}' as table_name, '{column}' as column_name, count(*) as total_rows,
        count(*) - count({column}) as null_rows from {table.replace("time", "times")}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

TEXT_OVER_LIMITS = " union all ".join(
    f"""select '{table}' as table_name, '{column}' as column_name, {limit} as byte_limit,
        count(*) filter (strlen({column}) > {limit}) as over_limit, max(strlen({column}))::int as max_bytes
        from {table}"""
    for table, limits in _BYTE_LIMITS.items()
    for limit, columns in limits.items()
    for column in columns
)

DUPLICATE_PRIMARY_KEYS = f"""{STAR}
select 'time' as table_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') as key_value, count(*) as copies
from times group by all having copies > 1
"""

FOREIGN_KEY_ORPHANS = (
    (f"""{STAR}, early_events as (from events where log_date < '2025-01-06'),
    early_songs as (from staging_songs where load_date < '2025-01-06') """)
    + " union all ".join(
        f"""select '{key}' as foreign_key, count(p.{column}) as checked_rows,
        count(p.{column}) filter (d.{column} is null) as orphan_rows,
        count(distinct p.{column}) filter (d.{column} is null) as orphan_keys
        from plays p left join (select distinct {column} from {source}) d on p.{column} = d.{column}"""
        for key, column, source in [
            ("user_id", "user_id", "early_events"),
            ("start_time", "moment", "early_events"),
            ("song_id", "song_id", "early_songs"),
            ("artist_id", "artist_id", "early_songs"),
        ]
    )
)

CONFLICTING_RECORDS = " union all ".join(
    f"""select '{dimension}' as dimension, {key}::varchar as key_value, count(*) as staged_rows,
        count(distinct ({", ".join(columns)})) as variants,
        concat_ws(',', {", ".join(f"case when count(distinct [{c}]) > 1 then '{c}' end" for c in columns)})
            as differing_columns
        from {source} where {key} is not null group by {key} having variants > 1"""
    for dimension, source, key, columns in [
        (
            "users",
            "staging_events",
            "user_id",
            ["first_name", "last_name", "gender", "level"],
        ),
        (
            "songs",
            "staging_songs",
            "song_id",
            ["title", "artist_id", "year", "duration"],
        ),
        (
            "artists",
            "staging_songs",
            "artist_id",
            ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
        ),
    ]
)

DUPLICATE_EVENTS = """
select first_event_id, copies, first_log_date, last_log_date, user_id, ts from (
    select * exclude (staging_event_id, log_date), min(staging_event_id) as first_event_id, count(*) as copies,
        min(log_date) as first_log_date, max(log_date) as last_log_date
    from staging_events group by all
) where copies > 1
"""

LATE_ARRIVALS = f"""{STAR}
select *, events / sum(events) over (partition by log_date) as share
from (select log_date, (log_date - moment::date)::int as lag_days, count(*) as events from events group by all)
"""

DAILY_RECONCILIATION = f"""{STAR}
select log_date, count(*) as events, count(ts) as events_with_ts, count(song) as listens,
    count(matches) as matched_events, coalesce(sum(matches), 0)::bigint as plays
from events
left join (select staging_event_id, count(*) as matches from plays group by all) using (staging_event_id)
group by all
"""

UNMATCHED_LISTENS = f"""{STAR}
select *, case
    when artist is null or length is null then 'incomplete'
    when not exists (from catalog c where c.song = m.song) then 'unknown_title'
    when not exists (from catalog c where c.song = m.song and c.artist = m.artist) then 'artist_differs'
    else 'length_differs' end as reason
from (
    select song, artist, length, count(*) as listens
    from events anti join catalog using (song, artist, length) where song is not null group by all
) m
"""

AMBIGUOUS_KEYS = f"""{STAR}
select song, artist, length, song_ids, coalesce(heard, 0) as events,
    coalesce(heard, 0) * (len(song_ids) - 1) as surplus_plays
from (
    select song, artist, length, list(song_id order by song_id) as song_ids from catalog
    where song is not null and artist is not null and length is not null group by all having count(*) > 1
) left join (select song, artist, length, count(*) as heard from events group by all) using (song, artist, length)
"""

NEAR_MATCHES = f"""{STAR}, missed as (
    select song, artist, length, count(*) as listens
    from events anti join catalog using (song, artist, length) group by all
), pairs as (
    select m.*, song_id, abs(m.length - c.length) as gap,
        nfc_normalize(lower(trim(m.song, ' '))) as a, nfc_normalize(lower(trim(c.song, ' '))) as b
    from missed m join catalog c
    on nfc_normalize(lower(trim(m.artist, ' '))) = nfc_normalize(lower(trim(c.artist, ' ')))
    where abs(m.length::hugeint - c.length::hugeint) <= 2
)
select song, artist, length, song_id, (a != b)::int as title_distance, listens from pairs
where a = b or list_bool_or([
    left(a, i) = left(b, i) and (
        substr(a, i + 2) in (substr(b, i + 2), substr(b, i + 1)) or substr(a, i + 1) = substr(b, i + 2)
    ) for i in range(len(a) + 1)
])
qualify row_number() over (partition by song, artist, length order by title_distance, gap, song_id) = 1
"""
