"""Load raw records into the staging tables. Every record read is either staged or quarantined."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tunehouse.functions.json_text import JsonPath
from tunehouse.operators.frames import summarize
from tunehouse.operators.skew import is_large, lookup
from tunehouse.schema import (
    EVENT_REJECTS,
    SONG_REJECTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Field,
    Table,
)
from tunehouse.session import (
    cached,
    configured,
    materialize,
    scratch_folder,
    short_lived_scratch,
)
from tunehouse.sources import records
from tunehouse.sources.files import with_line_numbers
from tunehouse.warehouse import Warehouse, generate_batch_label
from tunehouse.writer import WriteResult

# Event staging with each row's source file. Readers that use the base schema do not see the extra column.
EVENTS_WITH_LINEAGE = STAGING_EVENTS.variant(
    STAGING_EVENTS.name, Field("path", "string")
)

# Exceeds the number of `reason` values, so a task can write all partitions concurrently without sorting.
_OPEN_FILES = 8


class LoadAborted(Exception):
    """Raised when a strict load encounters a bad record. Nothing is written."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and validating a delivery.

    - `strict`: abort the whole load on a bad record instead of quarantining it. A null in a required column also
      prevents a star schema table from being overwritten.
    - `field_map`: a mapping from log keys to columns, used instead of matching by name.
    - `json_paths`: one JSON path per column, in schema order. Overrides both `field_map` and matching by name.
    - `wide_ids`: if False, user and session IDs beyond 16 bits are bad values, and a new table stores them as smallint.
    - `event_per_file`, `song_per_line`: override the default layout of one event per line and one song per file.
    """

    strict: bool = False
    field_map: Mapping[str, str] | None = None
    wide_ids: bool = True
    event_per_file: bool = False
    song_per_line: bool = False
    json_paths: Sequence[JsonPath] | None = None


PERMISSIVE_OPTIONS = LoadOptions()


def load_events(
    warehouse: Warehouse,
    lines: DataFrame,
    options: LoadOptions = PERMISSIVE_OPTIONS,
    batch: str | None = None,
    table: Table = STAGING_EVENTS,
) -> WriteResult | None:
    """Append log lines to event staging. If the `batch` label was already loaded, append nothing and return None."""
    table = table if options.wide_ids else records.with_narrow_ids(table)
    events_df = records.parse_events(
        lines,
        options.field_map,
        warehouse.decimals,
        options.wide_ids,
        options.json_paths,
    )
    with _persist_parsed(events_df) as parsed_df:
        rejected_df = with_line_numbers(records.filter_rejected(parsed_df), parsed_df)
        _quarantine_or_abort(warehouse, EVENT_REJECTS, rejected_df, options, batch)
        return warehouse.append(table, records.filter_accepted(parsed_df), batch)


def load_songs(
    warehouse: Warehouse,
    files: DataFrame,
    options: LoadOptions = PERMISSIVE_OPTIONS,
    batch: str | None = None,
) -> WriteResult | None:
    """Append song files to song staging. If the `batch` label was already loaded, append nothing and return None."""
    with _persist_parsed(records.parse_songs(files, warehouse.decimals)) as parsed_df:
        _quarantine_or_abort(
            warehouse, SONG_REJECTS, records.filter_rejected(parsed_df), options, batch
        )
        return warehouse.append(
            STAGING_SONGS, records.filter_accepted(parsed_df), batch
        )


def load_files_atomically(
    warehouse: Warehouse, lines: DataFrame, batch: str | None = None
) -> DataFrame:
    """Load each log file atomically, and return one row per file with its outcome.

    A single bad line aborts its whole file. Bad lines are quarantined so the file can be fixed and redelivered.
    """
    batch = batch or generate_batch_label()
    parsed_df = materialize(
        records.parse_events(lines, decimals=warehouse.decimals), "parsed-lines"
    )
    rejected_df = with_line_numbers(records.filter_rejected(parsed_df), parsed_df)
    aborted_files_df = summarize(
        rejected_df, ["path"], bad_lines="count(*)", first_bad_line="min(line_no)"
    )
    valid_df = lookup(
        records.filter_accepted(parsed_df),
        aborted_files_df.select("path"),
        ["path"],
        "left_anti",
    )
    warehouse.append(EVENT_REJECTS, rejected_df, batch)
    warehouse.append(EVENTS_WITH_LINEAGE, valid_df, batch)

    loaded_df = warehouse.read_batch(EVENTS_WITH_LINEAGE, batch)
    return (
        summarize(
            parsed_df,
            ["path"],
            records=f"count_if(reason is null or {records.IS_REJECTED})",
        )
        .join(aborted_files_df, "path", "left")
        .join(summarize(loaded_df, ["path"], rows_loaded="count(*)"), "path", "left")
        .selectExpr(
            "path",
            "records",
            "coalesce(bad_lines, 0) as bad_lines",
            "first_bad_line",
            "if(bad_lines is null, 'loaded', 'aborted') as outcome",
            "coalesce(rows_loaded, 0) as rows_loaded",
        )
    )


@contextmanager
def _persist_parsed(parsed_df: DataFrame) -> Iterator[DataFrame]:
    """Persist parsed records for reuse during a load: cache small inputs and write large ones to shared scratch."""
    if not is_large(parsed_df):
        with cached(parsed_df):
            yield parsed_df
        return
    spark = parsed_df.sparkSession
    with short_lived_scratch(spark):
        # Partition by reason so the staging and quarantine writes each scan only their own records.
        location = scratch_folder(spark, "parsed")
        with configured(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES}
        ):
            parsed_df.write.partitionBy("reason").parquet(location)
        yield spark.read.schema(parsed_df.schema).parquet(location)


def _quarantine_or_abort(
    warehouse: Warehouse,
    quarantine_table: Table,
    rejected_df: DataFrame,
    options: LoadOptions,
    batch: str | None,
) -> None:
    if not options.strict:
        warehouse.append(quarantine_table, rejected_df, batch)
    elif (
        bad_record := rejected_df.select(quarantine_table.columns)
        .drop("line", "content")
        .first()
    ):
        raise LoadAborted(f"bad record: {bad_record.asDict()}")
