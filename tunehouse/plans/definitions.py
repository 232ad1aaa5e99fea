"""Reference DuckDB queries over an extract's tables. Tests compare the warehouse jobs' output against them."""

# The star schema as common table expressions. `events.moment` is the UTC timestamp, or null if `ts` is null or invalid.
STAR = """
with events as (
    select *, case when ts between -62135596800999 and 253402300799999
        then make_timestamp(ts // 1000 * 1000000) end as moment
    from staging_events
), users as (
    select distinct on (user_id) user_id, first_name, last_name, gender, level
    from staging_events where user_id is not null order by all
), songs as (
    select distinct on (song_id) song_id, title, artist_id, year, duration
    from staging_songs where song_id is not null order by all
), artists as (
    select distinct on (artist_id) artist_id, artist_name as name, artist_location as location,
        artist_latitude as latitude, artist_longitude as longitude
    from staging_songs where artist_id is not null order by all
), times as (
    select moment as start_time, hour(moment)::smallint as hour, day(moment)::smallint as day,
        week(moment)::smallint as week, month(moment)::smallint as month, year(moment)::smallint as year,
        dayofweek(moment)::smallint as weekday
    from events where moment is not null
), catalog as (
    select song_id, artist_id, title as song, name as artist, duration as length
    from songs join artists using (artist_id)
), plays as (
    select *, ts as start_time from events join catalog using (song, artist, length)
)
"""

USER_DIMENSION = f"{STAR} select * from users"
SONG_DIMENSION = f"{STAR} select * from songs"
ARTIST_DIMENSION = f"{STAR} select * from artists"
TIME_DIMENSION = f"{STAR} select * from times"
DISTINCT_TIME_DIMENSION = f"{STAR} select distinct * from times"
SONG_CATALOG = f"{STAR} select * from catalog"

SONGPLAYS_WITHOUT_IDS = f"""{STAR}
select start_time, user_id, level, song_id, artist_id, session_id, location, user_agent from plays
"""

PAID_PLAYS_OF_NEW_YEAR_WEEK = f"""{SONGPLAYS_WITHOUT_IDS}
where level = 'paid' and moment >= '2024-12-30' and moment < '2025-01-06'
"""

STAR_KEY_COUNTS = f"""{STAR}
select 'users' as table_name, count(*) as row_count, count(distinct user_id) as distinct_keys from users
union all select 'songs', count(*), count(distinct song_id) from songs
union all select 'artists', count(*), count(distinct artist_id) from artists
union all select 'time', count(*), count(distinct start_time) from times
union all select 'songplays', count(*), count(*) from plays
"""

PLAYS_BY_MONTH = f"""{STAR}
select year(moment)::smallint as year, month(moment)::smallint as month, level, count(*) as plays,
    count(distinct user_id) as listeners, count(distinct artist) as artist_names, sum(length) as seconds
from plays group by all
"""

DENSE_PLAY_IDS = f"""{STAR}
select row_number() over (order by ts, staging_event_id, song_id) - 1 as songplay_id,
    start_time, staging_event_id, song_id
from plays
"""

PLAYS_BY_WEEKDAY_AND_HOUR = f"""{STAR}
select dayofweek(moment)::smallint as weekday, hour(moment)::smallint as hour,
    count(*) as plays, count(distinct moment) as active_seconds
from plays where moment is not null group by all
"""

WIDE_PLAYS = f"""{STAR}
select staging_event_id, p.song_id, p.user_id, p.level as play_level, s.title, s.year as release_year,
    a.name as artist_name, a.location as artist_location, u.gender, u.level as user_level,
    t.start_time, t.hour, t.weekday
from plays p
join songs s on s.song_id = p.song_id
join artists a on a.artist_id = p.artist_id
left join users u on u.user_id = p.user_id
left join (select distinct * from times) t on t.start_time = p.moment
"""

USERS_UPSERTED_MONTHLY = f"""{STAR}, months as (
    select u.*, date_trunc('month', min(log_date))::date as inserted_month,
        date_trunc('month', min(log_date) filter (
            e.first_name is not distinct from u.first_name and e.last_name is not distinct from u.last_name
            and e.gender is not distinct from u.gender and e.level is not distinct from u.level
        ))::date as chosen_month
    from users u join events e using (user_id) group by all
)
select * exclude (chosen_month), nullif(chosen_month, inserted_month) as updated_month from months
"""

DELIVERIES_BY_PLAY_DATE = f"""{STAR}
select moment::date as play_date, count(*) as plays, count(distinct date_trunc('month', log_date)) as batches,
    count(*) filter (log_date > moment::date) as late_plays
from plays group by all
"""

BACKFILLED_PLAYS = f"""{STAR}, early as (
    select * from staging_songs where load_date < '2025-01-06'
), old_songs as (
    select distinct on (song_id) song_id, title as song, artist_id, year, duration as length
    from early where song_id is not null order by all
), old_plays as (
    select staging_event_id, song_id, artist_id
    from old_songs
    join (select artist_id, min(artist_name) as artist from early group by all) using (artist_id)
    join events using (song, artist, length)
), new_plays as (
    select staging_event_id, song_id, artist_id from plays
)
select *, 'added' as change from (from new_plays except from old_plays)
union all select *, 'removed' from (from old_plays except from new_plays)
"""
