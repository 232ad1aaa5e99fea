"""DuckDB reference queries over an extract's tables, which the tests compare with the output of the exact models."""

_BASKETS = """
with baskets as (
    select distinct user_id, session_id, artist from staging_events
    where song is not null and artist is not null and user_id is not null and session_id is not null
)
"""

RELATED_ARTISTS = f"""{_BASKETS}, sized as (
    select *, count(*) over (partition by artist) as sessions from baskets
), pairs as (
    select a.artist, b.artist as related_artist, count(*) as shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) as jaccard
    from sized a join sized b using (user_id, session_id) where a.artist != b.artist
    group by a.artist, b.artist, a.sessions, b.sessions having count(*) >= 3
)
select artist, row_number() over (partition by artist order by jaccard desc, related_artist)::int as rank,
    related_artist, shared_sessions, jaccard
from pairs qualify rank <= 5
"""

FREQUENT_ARTIST_SETS = (
    f"{_BASKETS}, sets_1 as (select user_id, session_id, [artist] as artists from baskets)"
    + "".join(f""", sets_{size} as (
            select user_id, session_id, list_append(s.artists, artist) as artists
            from sets_{size - 1} s join baskets using (user_id, session_id) where artist > s.artists[-1]
            qualify count(*) over (partition by s.artists, artist) >= 25
        )""" for size in (2, 3, 4))
    + """
    select artists, count(*) as sessions,
        count(*) / (select count(distinct (user_id, session_id)) from baskets) as support
    from (from sets_2 union all from sets_3 union all from sets_4) group by artists
    """
)

SIMILAR_LISTENERS = """
with sets as (
    select *, count(*) over (partition by user_id) as size from (
        select distinct user_id, artist from staging_events
        where user_id is not null and song is not null and artist is not null
    ) qualify size >= 10
)
select a.user_id as user_a, b.user_id as user_b, count(*) as shared_artists,
    count(*) / (a.size + b.size - count(*)) as jaccard
from sets a join sets b on a.artist = b.artist and a.user_id < b.user_id
group by a.user_id, b.user_id, a.size, b.size having 5 * count(*) >= 2 * (a.size + b.size - count(*))
"""

IDENTITY_CLUSTERS = """
with recursive names as (
    select distinct artist_id, nullif(lower(trim(artist_name, ' ')), '') as name
    from staging_songs where artist_id is not null
), reach as (
    select artist_id, artist_id as other from names
    union
    select r.artist_id, b.artist_id from reach r join names a on a.artist_id = r.other join names b on b.name = a.name
)
select artist_id, min(other) as cluster_id, count(*) as cluster_size from reach group by all
"""
