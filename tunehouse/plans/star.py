"""The star schema as DataFrames: the song catalog, the plays matched against it, and the dimensions.

Events identify a song by title, artist name and length, never by id. A *play* is an event joined to a catalog song on
exactly those three values, regardless of the event's page. One event can therefore produce zero, one or many plays.

Reports and audits accept any `Star`: staged rows (`StagedStarSchema`) or a warehouse (`StoredStarSchema`).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.identity import with_identity
from tunehouse.operators.skew import LookupTable, find_hot_keys, salted_join
from tunehouse.plans import dimensions
from tunehouse.schema import (
    ARTISTS,
    DIMENSION_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
)
from tunehouse.sources import extract
from tunehouse.warehouse import Warehouse

SONG_JOIN_KEY = ("song", "artist", "length")
CATALOG_COLUMNS = ("song_id", "artist_id", *SONG_JOIN_KEY)


def build_song_catalog(
    songs: DataFrame, artists: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join songs to artists, renaming columns to match the events and including `year` and `artist_location`.

    If `songs` is expensive to compute, pass a cheaper DataFrame with similar artist ids as `like` to detect hot keys.
    """
    return salted_join(
        filter_not_null(songs, "artist_id").selectExpr(
            "song_id", "artist_id", "title as song", "duration as length", "year"
        ),
        artists.selectExpr(
            "artist_id", "name as artist", "location as artist_location"
        ),
        find_hot_keys(songs if like is None else like, ["artist_id"]),
    )


def build_catalog_lookup(catalog: DataFrame) -> LookupTable:
    """Build a catalog lookup table, measuring its size once so that it can be reused across event batches."""
    return LookupTable.of(catalog.selectExpr(*CATALOG_COLUMNS))


def match_plays(events: DataFrame, catalog: LookupTable) -> DataFrame:
    """Join `events` to the catalog and rename `ts` to `start_time`, producing fact rows without surrogate keys."""
    return catalog.match(
        filter_not_null(events, *SONG_JOIN_KEY), SONG_JOIN_KEY
    ).withColumnRenamed("ts", "start_time")


class Star(ABC):
    """Interface to the seven tables and the views of plays that reports use."""

    # The join key between `activity` and the catalog.
    _song_key: tuple[str, ...]

    # The table that song rows can be read from directly, without any transformation.
    _song_source: Table

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return a staging or star schema table as a DataFrame."""

    @abstractmethod
    def activity(self) -> DataFrame:
        """Return the rows that produce plays when joined to the catalog."""

    @cached_property
    def catalog(self) -> DataFrame:
        return build_song_catalog(
            self.table(SONGS), self.table(ARTISTS), like=self.table(self._song_source)
        )

    def dimension_keys(self) -> list[DataFrame]:
        """Return DataFrames containing all key values of the four dimensions, possibly with duplicates and nulls."""
        return [self.table(table).select(*table.key) for table in DIMENSION_TABLES]

    def user_ids(self) -> DataFrame:
        return self.table(USERS).select("user_id")

    def plays(self, song_columns: Sequence[str]) -> DataFrame:
        """Return one row per play, with its event columns and the requested catalog columns."""
        return self._songs(song_columns).join(self.activity(), self._song_key)

    def play_counts(
        self, song_columns: Sequence[str], group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return partial aggregates (`plays`, `last_ts`) by catalog columns and SQL expressions over the events.

        A group can span multiple rows, so callers must do the final aggregation. If the catalog is too large to
        broadcast, events are pre-aggregated so that the join shuffles counts instead of events.
        """
        song_lookup = self._songs(song_columns)
        events = self.activity().selectExpr(*self._song_key, *group_by, "ts as last_ts")
        if song_lookup.fits:
            return song_lookup.join(
                events.selectExpr("*", "1L as plays"), self._song_key
            )
        counts = summarize(
            events, events.columns[:-1], plays="count(*)", last_ts="max(last_ts)"
        )
        return song_lookup.join(counts, self._song_key, like=events)

    def _songs(self, columns: Sequence[str]) -> LookupTable:
        return LookupTable.of(
            self.catalog.selectExpr(*dict.fromkeys([*self._song_key, *columns]))
        )


class StagedStarSchema(Star):
    """A star schema computed on demand from staged events and song records, without being written to storage."""

    _song_key = SONG_JOIN_KEY
    _song_source = STAGING_SONGS

    def __init__(self, events: DataFrame, song_records: DataFrame):
        self._builders = {
            STAGING_EVENTS: lambda: events,
            STAGING_SONGS: lambda: song_records,
            USERS: lambda: dimensions.users(events),
            SONGS: lambda: dimensions.songs(song_records),
            ARTISTS: lambda: dimensions.artists(song_records),
            TIME: lambda: dimensions.time(events),
            SONGPLAYS: self._songplays,
        }

    def table(self, table: Table) -> DataFrame:
        return self._builders[table]()

    def activity(self) -> DataFrame:
        return filter_not_null(self.table(STAGING_EVENTS), *SONG_JOIN_KEY)

    def user_ids(self) -> DataFrame:
        return (
            filter_not_null(self.table(STAGING_EVENTS), "user_id")
            .select("user_id")
            .distinct()
        )

    def dimension_keys(self) -> list[DataFrame]:
        event_keys = self.table(STAGING_EVENTS).selectExpr(
            "user_id", f"{epoch.utc_timestamp('ts')} as start_time"
        )
        return [event_keys, self.table(STAGING_SONGS).select("song_id", "artist_id")]

    def _songplays(self) -> DataFrame:
        plays = match_plays(
            self.table(STAGING_EVENTS), build_catalog_lookup(self.catalog)
        )
        return with_identity(plays, SONGPLAYS.identity).selectExpr(*SONGPLAYS.columns)


class StoredStarSchema(Star):
    """A star schema backed by a warehouse. `table_overrides` supplies DataFrames for tables stored outside it."""

    _song_key = ("song_id",)
    _song_source = SONGS

    def __init__(
        self,
        warehouse: Warehouse,
        table_overrides: Mapping[Table, DataFrame] | None = None,
    ):
        self._warehouse = warehouse
        self._elsewhere = table_overrides or {}

    def table(self, table: Table) -> DataFrame:
        return (
            self._elsewhere[table]
            if table in self._elsewhere
            else self._warehouse.read(table)
        )

    def activity(self) -> DataFrame:
        return (
            self.table(SONGPLAYS)
            .drop("artist_id")
            .withColumnRenamed("start_time", "ts")
        )


def build_staged_star(
    spark: SparkSession, data_dir: str, cutoff_date: date | None = None
) -> StagedStarSchema:
    """Build a star schema from an extract's staged rows, optionally only those delivered before `cutoff_date`."""
    events = extract.read_staged_events(spark, data_dir)
    song_records = extract.read_staged_songs(spark, data_dir)
    if cutoff_date:
        events = events.filter(f"log_date < date'{cutoff_date}'")
        song_records = song_records.filter(f"load_date < date'{cutoff_date}'")
    return StagedStarSchema(events, song_records)


def wide_plays(star: Star, play_id: str = SONGPLAYS.identity) -> DataFrame:
    """Return one denormalized row per play with attributes of all four dimensions. `play_id` names the id column.

    Guest plays are retained. Time attributes are derived from the play's timestamp, which is equivalent to joining the
    deduplicated time dimension but avoids the shuffle.
    """
    plays = star.plays(["song_id", "song", "year", "artist", "artist_location"]).drop(
        "gender"
    )
    user_lookup = LookupTable.of(
        star.table(USERS).selectExpr("user_id", "gender", "level as user_level")
    )
    calendar_exprs = epoch.calendar_fields(epoch.epoch_second("ts"))
    return user_lookup.join(
        plays, ["user_id"], "left", like=star.activity()
    ).selectExpr(
        play_id,
        "song_id",
        "user_id",
        "level as play_level",
        "song as title",
        "year as release_year",
        "artist as artist_name",
        "artist_location",
        "gender",
        "user_level",
        *(
            f"{calendar_exprs[name]} as {name}"
            for name in ("start_time", "hour", "weekday")
        ),
    )
