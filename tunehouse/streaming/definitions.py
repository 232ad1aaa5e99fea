"""Reference DuckDB batch queries over an extract. Tests compare each streaming job's final output against them."""

from tunehouse.plans.definitions import STAR

_ON_TIME = (
    f"{STAR}, on_time as (from events where log_date - moment::date between 0 and 2)"
)

STREAMED_PLAYS = f"""{STAR}
select staging_event_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent from plays
"""

UNIQUE_EVENTS = (
    "select distinct * exclude (staging_event_id, log_date) from staging_events"
)

HOURLY_TRAFFIC = f"""{_ON_TIME}
select date_trunc('hour', moment) as hour_start, level, count(*) as events, count(song) as listens,
    count(*) filter (status >= 400) as errors
from on_time group by all
"""

TRENDING_SONGS = f"""{_ON_TIME}, counts as (
    select time_bucket(interval 6 hour, moment) - to_hours(back) as window_start, artist, song, count(*) as listens
    from (select *, unnest([0, 6, 12, 18]) as back from on_time)
    where song is not null and artist is not null group by all
)
select window_start, row_number() over (partition by window_start order by listens desc, artist, song)::int as rank,
    artist, song, listens
from counts qualify rank <= 5
"""

VISITS = f"""{_ON_TIME}, breaks as (
    select user_id, ts, song, coalesce(ts - lag(ts) over (partition by user_id order by ts) > 1800000, true) as is_new
    from on_time where user_id is not null
)
select user_id, min(ts) as start_ts, max(ts) as end_ts, count(*) as events, count(song) as listens
from (select *, sum(is_new::int) over (partition by user_id order by ts) as visit from breaks) group by user_id, visit
"""

CURRENT_LEVELS = f"""{STAR}
select user_id, level, ts as as_of_ts from events
where user_id is not null and level is not null and moment::date <= log_date
qualify row_number() over (partition by user_id order by ts desc, staging_event_id desc) = 1
"""

ADVERTS_BEFORE_UPGRADES = f"""{_ON_TIME}
select u.staging_event_id, u.user_id, u.ts, count(a.ts) as adverts, max(a.ts) as last_advert_ts
from (from on_time where page = 'ConfirmUpgrade' and user_id is not null) u
left join (from on_time where page = 'Advert') a on a.user_id = u.user_id and a.ts between u.ts - 3600000 and u.ts
group by all
"""
