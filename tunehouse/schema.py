"""Warehouse table definitions: columns, constraints, keys and storage layout.

The loaders, the audits and the storage layer all use these definitions, so each rule is defined once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace

from tunehouse.functions import epoch

NUMERIC_PRECISION = 18
NUMERIC = f"decimal({NUMERIC_PRECISION},0)"


@dataclass(frozen=True)
class Field:
    """A column definition. `max_bytes` limits string length in UTF-8 bytes; `required` declares it NOT NULL.

    `generated` is a SQL expression over the other columns that computes this column on write.
    """

    name: str
    type: str
    max_bytes: int | None = None
    required: bool = False
    generated: str | None = None

    @property
    def decimals(self) -> int | None:
        """The scale of a decimal column, or None for any other type."""
        return (
            int(self.type.rstrip(")").rpartition(",")[2])
            if self.type.startswith("decimal")
            else None
        )


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    `key` is the primary key. It is not enforced on write; the audits check it. `identity` names a column whose IDs are
    assigned on write. The remaining options affect only the layout, never the data. Each file is sorted by the
    `sorted_by` columns, and a `ranged` table is also range-partitioned on them, which costs a shuffle.
    `partitioned_by` takes numeric and date columns. `bucketed_by` names the bucketing column, and the warehouse sets
    the number of `buckets`.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    identity: str | None = None
    sorted_by: tuple[str, ...] = ()
    ranged: bool = False
    partitioned_by: tuple[str, ...] = ()
    bucketed_by: str | None = None
    buckets: int = 0

    @classmethod
    def from_json(cls, text: str | bytes) -> Table:
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        return cls(
            **values | {"fields": tuple(Field(**field) for field in values["fields"])}
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def data_fields(self) -> list[Field]:
        """The fields that a writer supplies, excluding identity and generated columns."""
        return [
            field
            for field in self.fields
            if field.name != self.identity and not field.generated
        ]

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def bucket_order(self) -> list[str]:
        """The sort columns within each bucket file."""
        return [
            name
            for name in dict.fromkeys([*self.sorted_by, self.bucketed_by])
            if name not in self.partitioned_by
        ]

    def with_fields(self, new_fields: Iterable[Field]) -> Table:
        """Return a copy with `new_fields` appended, skipping names that already exist."""
        return self.variant(
            self.name,
            *(field for field in new_fields if field.name not in self.columns),
        )

    def variant(self, name: str, *extra: Field, **overrides) -> Table:
        """Return a copy named `name`, with `extra` columns appended and `overrides` applied."""
        return replace(self, name=name, fields=self.fields + extra, **overrides)

    def with_decimals(self, decimals: int) -> Table:
        """Return a copy with its `NUMERIC` columns widened to a scale of `decimals`."""
        widened_type = f"decimal({NUMERIC_PRECISION + decimals},{decimals})"
        return replace(
            self,
            fields=tuple(
                replace(f, type=widened_type) if f.type == NUMERIC else f
                for f in self.fields
            ),
        )


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from name=type arguments."""
    return tuple(Field(name, data_type) for name, data_type in types.items())


STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("staging_event_id", "bigint"),
        Field("artist", "string", 500),
        Field("auth", "string", 20),
        Field("first_name", "string", 500),
        Field("gender", "string", 1),
        Field("item_in_session", "smallint"),
        Field("last_name", "string", 500),
        Field("length", NUMERIC),
        Field("level", "string", 10),
        Field("location", "string", 500),
        Field("method", "string", 20),
        Field("page", "string", 500),
        Field("registration", NUMERIC),
        Field("session_id", "bigint"),
        Field("song", "string", 256),
        Field("status", "smallint"),
        Field("ts", "bigint"),
        Field("user_agent", "string", 500),
        Field("user_id", "bigint"),
    ),
    key=("staging_event_id",),
    identity="staging_event_id",
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("staging_song_id", "bigint"),
        Field("num_songs", "int", required=True),
        Field("artist_id", "string", 20, required=True),
        Field("artist_latitude", NUMERIC),
        Field("artist_longitude", NUMERIC),
        Field("artist_location", "string", 500),
        Field("artist_name", "string", 500, required=True),
        Field("song_id", "string", 20, required=True),
        Field("title", "string", 500, required=True),
        Field("duration", NUMERIC, required=True),
        Field("year", "smallint", required=True),
    ),
    key=("staging_song_id",),
    identity="staging_song_id",
)

USERS = Table(
    "users",
    (
        Field("user_id", "bigint"),
        Field("first_name", "string", 500),
        Field("last_name", "string", 500),
        Field("gender", "string", 1),
        Field("level", "string", 10, required=True),
    ),
    key=("user_id",),
    sorted_by=("level", "gender", "first_name", "last_name"),
)

SONGS = Table(
    "songs",
    (
        Field("song_id", "string", 20),
        Field("title", "string", 500, required=True),
        Field("artist_id", "string", 20, required=True),
        Field("year", "smallint", required=True),
        Field("duration", NUMERIC, required=True),
    ),
    key=("song_id",),
    sorted_by=("year", "title", "duration"),
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", "string", 20),
        Field("name", "string", 500, required=True),
        Field("location", "string", 500),
        Field("latitude", NUMERIC),
        Field("longitude", NUMERIC),
    ),
    key=("artist_id",),
    sorted_by=("name", "location"),
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz"),
        Field("hour", "smallint", required=True),
        Field("day", "smallint", required=True),
        Field("week", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("year", "smallint", required=True),
        Field("weekday", "smallint", required=True),
    ),
    key=("start_time",),
    sorted_by=("year", "month", "day"),
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "bigint"),
        Field("user_id", "bigint"),
        Field("level", "string", 10),
        Field("song_id", "string", 20),
        Field("artist_id", "string", 20),
        Field("session_id", "bigint"),
        Field("location", "string", 500),
        Field("user_agent", "string", 500),
    ),
    key=("songplay_id",),
    identity="songplay_id",
    sorted_by=("level", "start_time"),
)

# start_time is epoch milliseconds in the fact table but a timestamp in the dimension, so layouts use derived columns.
START_SECOND = Field(
    "start_second", "timestamp_ntz", generated=epoch.utc_timestamp("start_time")
)
PLAY_DATE = Field("play_date", "date", generated=epoch.utc_date("start_time"))
PLAY_MONTH = Field(
    "play_month", "date", generated=f"trunc({PLAY_DATE.generated}, 'month')"
)


def _with_distributed_layout(table: Table) -> Table:
    """Partition the fact table and the time dimension by month, and bucket both on the start time in whole seconds."""
    if table.name == TIME.name:
        return replace(
            table, partitioned_by=("year", "month"), bucketed_by="start_time"
        )
    if table.name == SONGPLAYS.name:
        table = table.with_fields([START_SECOND, PLAY_MONTH])
        return replace(
            table, partitioned_by=(PLAY_MONTH.name,), bucketed_by=START_SECOND.name
        )
    return table


# 'plain' only sorts within files, so writes need no shuffle. 'distributed' shuffles on write to avoid shuffles on read.
LAYOUTS: dict[str, Callable[[Table], Table]] = {
    "plain": lambda table: table,
    "distributed": _with_distributed_layout,
}

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSION_TABLES = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (*DIMENSION_TABLES, SONGPLAYS)

# The fact table references the dimensions, so it is created after them and dropped before them.
CREATE_ORDER = (*STAGING_TABLES, *DIMENSION_TABLES, SONGPLAYS)
DROP_ORDER = (*STAGING_TABLES, SONGPLAYS, *DIMENSION_TABLES)

EVENT_REJECTS = Table(
    "event_rejects",
    fields(path="string", line_no="bigint", reason="string", line="string"),
)
SONG_REJECTS = Table(
    "song_rejects", fields(path="string", reason="string", content="string")
)
QUARANTINE_TABLES = (EVENT_REJECTS, SONG_REJECTS)

# The songs whose catalog entries were changed by each applied delivery.
CHANGED_SONGS = Table("changed_songs", fields(song_id="string"))
