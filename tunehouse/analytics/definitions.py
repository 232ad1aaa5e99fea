"""What the reports return, stated plainly in DuckDB SQL over an extract's tables. The tests compare the two."""

from tunehouse.plans.definitions import STAR

TOP_SONGS = f"""{STAR}
select row_number() over (order by plays desc, song_id)::int as rank, *
from (select song_id, song as title, artist as artist_name, count(*) as plays from plays group by all)
qualify rank <= 10
"""

TOP_ARTISTS = f"""{STAR}
select row_number() over (order by plays desc, artist_id)::int as rank, *
from (select artist_id, artist as name, count(*) as plays, count(distinct user_id) as listeners from plays group by all)
qualify rank <= 10
"""

WEEKLY_SONG_CHART = f"""{STAR}, chart as (
    select week_start, row_number() over (partition by week_start order by plays desc, song_id)::int as rank,
        song_id, plays
    from (
        select date_trunc('week', moment)::date as week_start, song_id, count(*) as plays
        from plays where moment is not null group by all
    ) qualify rank <= 20
)
select c.*, p.rank as previous_rank
from chart c left join chart p on p.song_id = c.song_id and p.week_start = c.week_start - 7
"""

TOP_ARTISTS_BY_LOCATION = f"""{STAR}
select location, row_number() over (partition by location order by plays desc, artist_id)::int as rank,
    artist_id, name, plays, plays / sum(plays) over (partition by location) as share
from (select location, artist_id, artist as name, count(*) as plays from plays where location is not null group by all)
qualify rank <= 3
"""

PLAYS_BY_HOUR = f"""{STAR}
select hour(moment)::smallint as hour, count(*) as plays, count(*) / (select count(*) from plays) as share
from plays group by 1
"""

PLAYS_BY_LEVEL = f"""{STAR}
select u.level, u.gender, count(*) as plays, count(distinct user_id) as listeners
from plays join users u using (user_id) group by all
"""

CALENDAR_ROLLUP = f"""{STAR}
select
    case grouping(year, month, day) when 0 then 'day' when 1 then 'month' when 3 then 'year' else 'total' end as grain,
    year, month, day, count(*) as plays, count(distinct user_id) as listeners, sum(length)::decimal(28, 0) as seconds
from (
    select year(moment)::smallint as year, month(moment)::smallint as month, day(moment)::smallint as day, *
    from plays where moment is not null
) group by rollup (year, month, day)
"""

PLAYS_BY_SONG_TYPE = f"""{STAR}
select *, plays / sum(plays) over (partition by level) as share from (
    select level, case when year > 0 then year - year % 10 end::smallint as decade,
        case when duration < 180 then 'short' when duration < 300 then 'medium' else 'long' end as length_band,
        count(*) as plays
    from plays join songs using (song_id) group by all
)
"""

ARTIST_REACH = f"""{STAR}
select a.artist_id, a.name, count(distinct s.song_id) as songs,
    count(s.song_id) filter (p.song_id is null) as unplayed_songs,
    count(p.song_id) as plays, count(distinct p.user_id) as listeners
from artists a left join songs s on s.artist_id = a.artist_id left join plays p on p.song_id = s.song_id
group by all
"""

PLAYS_BY_ARTIST_REGION = f"""{STAR}
select case when longitude is not null then latitude::bigint - (latitude::bigint % 10 + 10) % 10 end as cell_latitude,
    case when latitude is not null then longitude::bigint - (longitude::bigint % 10 + 10) % 10 end as cell_longitude,
    count(distinct artist_id) as artists, count(song_id) as plays
from artists left join plays using (artist_id) group by all
"""

USER_SUMMARY = f"""{STAR}, favourites as (
    select user_id, first(artist_id order by plays desc, artist_id) as top_artist_id
    from (select user_id, artist_id, count(*) as plays from plays group by all) group by all
)
select user_id, count(song_id) as plays, count(distinct song_id) as songs, count(distinct artist_id) as artists,
    coalesce(sum(length), 0)::decimal(28, 0) as seconds, top_artist_id, max(ts) as last_play_ts
from users left join plays using (user_id) left join favourites using (user_id) group by all
"""

SESSION_SUMMARY = """
select user_id, session_id, count(*) as events, count(song) as listens, min(ts) as start_ts, max(ts) as end_ts,
    first(page order by ts, staging_event_id) filter (ts is not null) as entry_page,
    last(page order by ts, staging_event_id) filter (ts is not null) as exit_page
from staging_events where user_id is not null and session_id is not null group by all
"""

PAGE_TRANSITIONS = """
select *, transitions / sum(transitions) over (partition by from_page) as probability from (
    select from_page, to_page, count(*) as transitions from (
        select page as from_page,
            lead(page) over (partition by user_id, session_id order by ts, item_in_session, staging_event_id) as to_page
        from staging_events
        where user_id is not null and session_id is not null and ts is not null and page is not null
    ) group by all
)
"""

SKIP_RATES = """
with listens as (
    from staging_events where song is not null and artist is not null and user_id is not null
        and session_id is not null and ts is not null and length > 0
), judged as (
    select a.staging_event_id, a.artist, a.song, min(b.ts::hugeint - a.ts) < 500 * a.length::hugeint as was_skipped
    from listens a join listens b on a.user_id = b.user_id and a.session_id = b.session_id and b.ts > a.ts
    group by a.staging_event_id, a.artist, a.song, a.length
)
select artist, song, count(*) as judged, count(*) filter (was_skipped) as skipped, avg(was_skipped::int) as skip_rate
from judged group by all
"""

ROLLING_ACTIVE_USERS = f"""{STAR}, active as (
    select distinct user_id, moment::date as day from events where user_id is not null and moment is not null
)
select activity_date, count(distinct user_id) filter (day = activity_date) as users_1d,
    count(distinct user_id) filter (day > activity_date - 7) as users_7d, count(distinct user_id) as users_28d
from (select distinct day as activity_date from active) join active on day between activity_date - 27 and activity_date
group by all
"""

COHORT_RETENTION = f"""{STAR}, members as (
    select user_id, date_trunc('week', make_timestamp(min(registration)::bigint // 1000 * 1000000))::date as cohort_week
    from events where user_id is not null and registration between -62135596800999 and 253402300799999 group by all
)
select cohort_week, ((date_trunc('week', moment)::date - cohort_week) // 7)::int as week_number,
    count(distinct user_id) as active_users, cohort_users, count(distinct user_id) / cohort_users as retention
from events join members using (user_id)
join (select cohort_week, count(*) as cohort_users from members group by all) using (cohort_week)
where moment >= cohort_week group by cohort_week, week_number, cohort_users
"""

UPGRADE_FUNNEL = f"""{STAR}, entries as (
    select user_id, min(ts) as entered_at, date_trunc('week', arg_min_null(moment, ts))::date as entry_week from events
    where user_id is not null and ts is not null and level = 'free' and song is not null group by all
), views as (
    select user_id, min(ts) as viewed_at from events join entries using (user_id)
    where page = 'Upgrade' and ts > entered_at group by all
), upgrades as (
    select user_id, min(ts) as upgraded_at from events join views using (user_id)
    where page = 'ConfirmUpgrade' and ts > viewed_at group by all
)
select entry_week, count(*) as entered, count(viewed_at) as viewed, count(upgraded_at) as upgraded,
    count(upgraded_at) / count(*) as conversion
from entries left join views using (user_id) left join upgrades using (user_id) group by all
"""

LEVEL_HISTORY = """
with changes as (
    select *, level is distinct from lag(level) over (partition by user_id order by ts, staging_event_id) as changed
    from staging_events where user_id is not null and ts is not null and level is not null
), runs as (
    select user_id, version, level, min(ts) as valid_from, count(*) as events from (
        select *, sum(changed::int) over (partition by user_id order by ts, staging_event_id)::int as version
        from changes
    ) group by all
)
select user_id, version, level, valid_from, lead(valid_from) over (partition by user_id order by version) as valid_to,
    events
from runs
"""

LISTENS_BY_PLATFORM = """
select *, listens / sum(listens) over () as share from (
    select coalesce(nullif(trim(regexp_extract(user_agent, '^[^(]*[(]([^;)]*)[;)]', 1), ' '), ''), 'unknown')
            as platform,
        level, count(*) as listens, count(distinct user_id) as listeners
    from staging_events where song is not null group by all
)
"""

PEAK_CONCURRENT_LISTENS = f"""{STAR}, listens as (
    from events where song is not null and moment is not null and length > 0
), loads as (
    select distinct instant, sum(change) over (order by instant)::bigint as running from (
        select ts::hugeint as instant, 1 as change from listens
        union all select ts + 1000 * length::hugeint, -1 from listens
    )
)
select moment::date as listen_date, count(*) as listens, max(running) as peak,
    first(ts order by running desc, ts) as peak_ts
from listens join loads on instant = ts group by all
"""

HOURLY_ANOMALIES = f"""{STAR}, hours as (
    select hour_start, count(moment) as events
    from (select unnest(range(min(log_date)::timestamp, max(log_date) + interval 1 day, interval 1 hour)) as hour_start
        from events)
    left join events on date_trunc('hour', moment) = hour_start group by all
)
select *, case when events > 3 * expected + 10 then 'spike' when expected > 3 * events + 10 then 'drop'
    else 'normal' end as flag
from (
    select h.hour_start, h.events, median(p.events)::double as expected
    from hours h join hours p on date_diff('hour', p.hour_start, h.hour_start) in (168, 336, 504, 672)
    group by all having count(*) = 4
)
"""
