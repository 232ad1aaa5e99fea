"""Versioned Parquet tables with declared schemas, stored under a single warehouse location.

Data is stored in `<location>/<table>/v<number>/write=<label>/`, with Spark's partition folders below that. The highest
version number is the current version. Spark writes to a hidden staging folder that is committed with a single rename,
so readers never see a partial write, a failed write changes nothing, and a table can be overwritten with rows derived
from itself. Concurrent writes to the same table are not supported.

A *part* is the output of one write in one partition. A rewrite is a write that also records the parts it replaces.

Data is never modified in place, and replaced data is retained temporarily so that in-flight reads can finish. A run
deletes only folders that it wrote itself. Replaced folders from earlier runs are excluded from the table but remain in
storage; `superseded` lists them for external retention cleanup.
"""

from __future__ import annotations

import io
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tunehouse import catalog
from tunehouse.folders import Folder
from tunehouse.functions.sql_text import literal
from tunehouse.operators.skew import HotKeys, LookupTable
from tunehouse.schema import LAYOUTS, Field, Table
from tunehouse.session import materialize, scratch_folder
from tunehouse.writer import (
    BATCH_COLUMN,
    WRITE_COLUMN,
    WriteResult,
    conform_to_schema,
    distributed,
    write_rows,
)

# Number of superseded versions to retain so that in-flight reads can finish.
RETAINED_VERSIONS = 3

_TABLE_DEFINITION_FILE = "_table.json"
_PENDING_PREFIX = "_pending-"
_REPLACED_PARTS_FILE = "_replaced.json"
_REWRITE_PREFIX = "rewrite-"

# URIs of the version and write folders published, and therefore owned, by this process.
_made_here: set[str] = set()

log = logging.getLogger(__name__)


class RequiredValueMissing(Exception):
    """Raised when a strict write has nulls in a required column. The write is not committed."""


class SettingsConflict(Exception):
    """Raised when a warehouse is opened with a `decimals` setting that differs from that of its existing data."""


class Warehouse:
    """Creates, reads and writes declared tables. Each write is a single Spark job that commits independently.

    All persistent state is stored in files, so any session can open a warehouse from its location, with or without a
    metastore. The following options are persisted and can be omitted when reopening it:

    - `decimals`: the decimal scale of lengths, durations and coordinates. It cannot be changed.
    - `layout` (one of `schema.LAYOUTS`) and `buckets` (default: one per core): applied when a table is overwritten.
    - `database`: the Spark catalog database in which each table is registered by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        decimals: int | None = None,
        layout: str | None = None,
        buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = Folder.at(spark, location)
        if layout not in (None, *LAYOUTS) or not re.fullmatch(r"\w*", database or ""):
            raise ValueError(
                f"layout must be one of {list(LAYOUTS)}, and database a plain name"
            )
        settings = self.root / "_settings"
        if (
            decimals is not None
            and decimals != int(settings.notes().get("decimals", 0))
            and self.tables()
        ):
            raise SettingsConflict(
                f"{self.root.uri} was not filled with {decimals} decimals"
            )
        for name, value in {
            "decimals": decimals,
            "layout": layout,
            "buckets": buckets,
            "database": database,
        }.items():
            if value is not None:
                settings.note(name, value)
        stored_settings = settings.notes()
        self.decimals = int(stored_settings.get("decimals", 0))
        self.buckets = int(
            stored_settings.get("buckets", spark.sparkContext.defaultParallelism)
        )
        self.layout = stored_settings.get("layout", "plain")
        self.database = stored_settings.get("database")

    @classmethod
    def scratch(cls, spark: SparkSession, **options: int | str) -> Warehouse:
        """Create an empty warehouse in the session's scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"), **options)

    def tables(self) -> list[Table]:
        """Return the definitions of all existing tables."""
        return [
            table
            for name in self.root.names()
            if (table := _read_table_definition(self._current(name)))
        ]

    def declaration(self, table: Table) -> Table:
        """Return the stored table definition, including its layout."""
        return self._open(table)[1]

    def exists(self, table: Table) -> bool:
        return (self._current(table.name) / _TABLE_DEFINITION_FILE).exists()

    def holds(self, table: Table, batch: str) -> bool:
        """Return whether `batch` was committed to the table, even if its rows have since been rewritten."""
        return _contains_batch(self._current(table.name), batch)

    def path(self, table: Table) -> str:
        """Return the URI of the current version's Parquet folder, which may also contain `superseded` parts."""
        return self._current(table.name).uri

    def superseded(self) -> list[str]:
        """Return the URIs of all replaced versions and parts that are still in storage."""
        folders = []
        for name in self.root.names():
            current_version = self._current(name)
            folders += [
                self._version(name, number)
                for number in self._version_numbers(name)[:-1]
            ]
            folders += [
                current_version / part
                for part in _read_last_rewrite(current_version)[1]
            ]
        return [folder.uri for folder in folders if folder.exists()]

    def unfinished(self) -> list[str]:
        """Return the staging folder URIs of writes that are in progress or were orphaned by a crashed run."""
        return [
            (self.root / folder).uri
            for folder in self.root.matches(f"*/{_PENDING_PREFIX}*")
        ]

    def read(self, table: Table, with_batch: bool = False) -> DataFrame:
        """Read the table's committed rows, optionally including the `batch` column."""
        return self._live_rows(table).selectExpr(
            *table.columns, *([BATCH_COLUMN] if with_batch else [])
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.exists(table) else self._no_rows(table)

    def read_batch(self, table: Table, batch: str) -> DataFrame:
        """Read the rows of one batch. Only that batch's folder is scanned, unless its rows have been rewritten."""
        version, stored_table = self._open(table)
        if (version / _format_write_folder_name(batch)).exists() and not (
            version / "_labels" / batch
        ).exists():
            return self._scan(
                table, stored_table, version, [_format_write_folder_name(batch)]
            ).selectExpr(*table.columns)
        return (
            self.read(table, with_batch=True)
            .where(col(BATCH_COLUMN) == batch)
            .drop(BATCH_COLUMN)
        )

    def read_bucketed(self, table: Table) -> DataFrame:
        """Like `read`, but through the Spark catalog, which is the planner's only source of bucketing metadata."""
        version, stored_table = self._open(table)
        name = catalog.unique_table_name(stored_table, version)
        catalog.register(
            self.spark,
            name,
            stored_table,
            version,
            _list_live_parts(version, stored_table),
        )
        return self.spark.table(name).selectExpr(*table.columns)

    def files(self, table: Table) -> DataFrame:
        """Return the `path`, `part` and `bytes` of each current data file, without opening the files."""
        version, _ = self._open(table)
        listing_df = self.spark.read.load(
            version.uri, "binaryFile", recursiveFileLookup=True
        )
        part_sql = f"regexp_extract(path, '/({WRITE_COLUMN}=[^/]*(?:/[^/]*=[^/]*)*)/[^/]*$', 1) as part"
        files_df = listing_df.selectExpr("path", part_sql, "length as bytes")
        return files_df.where(_not_in_sql("part", _read_last_rewrite(version)[1]))

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table's current rows as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def register(self, table: Table) -> None:
        """Sync the table's catalog entry if a `database` is configured. Every write does this automatically."""
        if not self.database:
            return
        qualified_name = f"{self.database}.{table.name}"
        version = self._current(table.name)
        catalog.create_database(self.spark, self.database, self.root / "_database")
        if stored_table := _read_table_definition(version):
            catalog.register(
                self.spark,
                qualified_name,
                stored_table,
                version,
                _list_live_parts(version, stored_table),
            )
        else:
            catalog.unregister(self.spark, qualified_name)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not already exist."""
        if self.exists(table):
            return
        table = self._new_declaration(table)
        with self._pending(table) as version:
            # A zero-row file exposes the schema to any Parquet reader. Partitioned and bucketed layouts have no valid path for it.
            if not (table.partitioned_by or table.bucketed_by):
                buffer = io.BytesIO()
                pq.write_table(
                    to_arrow_schema(self._no_rows(table).schema).empty_table(), buffer
                )
                (version / _format_write_folder_name("created")).write(
                    "columns.parquet", buffer.getvalue()
                )
            version.write(_TABLE_DEFINITION_FILE, table.to_json().encode())
            self._publish(table, version)

    def drop(self, table: Table) -> None:
        """Drop and `vacuum` the table if it exists."""
        if self.exists(table):
            with self._pending(table) as tombstone:
                tombstone.create()
                self._publish(table, tombstone)
            self.vacuum(table)

    def vacuum(self, table: Table) -> None:
        """Delete all replaced versions and parts written by this run, without waiting for in-flight reads."""
        for number in self._version_numbers(table.name)[:-1]:
            _remove_owned_version(self._version(table.name, number))
        if self.exists(table):
            _remove_owned_replaced_parts(*self._open(table))

    def overwrite(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        strict: bool = False,
        hot: HotKeys | None = None,
    ) -> WriteResult:
        """Overwrite the table with `rows`, matching columns by name. Earlier batch labels are discarded.

        Existing identity values are preserved; missing ones are generated starting at 0. Nulls in required columns are
        reported, or fail the write if `strict` is set. Pass the bucket column's hot keys as `hot` if they are known.
        """
        batch = batch or generate_batch_label()
        rows = _add_batch_label(table, rows, batch, keep_identity=True)
        table = self._new_declaration(table)
        with self._pending(table) as version:
            result = self._write(
                table, rows, version / _format_write_folder_name(batch), 0, hot
            )
            if strict and result.nulls:
                raise RequiredValueMissing(
                    f"{table.name} is left as it was, because of nulls in {result.nulls}"
                )
            version.write(_TABLE_DEFINITION_FILE, table.to_json().encode())
            _reserve_ids(version, result)
            self._publish(table, version)
        return result

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        redistribute: bool = True,
    ) -> WriteResult | None:
        """Append `rows` in the table's layout with new identity values, creating the table if needed.

        Idempotent per batch: if `batch` is already committed, write nothing and return None. The cost is independent of
        the number of earlier writes. If `redistribute` is False, each partition of `rows` is written by a single task.
        """
        if not redistribute:
            self.create(table)
        batch = batch or generate_batch_label()
        version = self._current(table.name)
        stored_table = _read_table_definition(version)
        if not stored_table:
            return self.overwrite(table, rows.selectExpr(*table.data_columns), batch)
        if _contains_batch(version, batch):
            log.info("%s: batch %s is already stored", table.name, batch)
            return None
        with self._pending(table) as staging_folder:
            merged_table = stored_table.with_fields(
                table.with_decimals(self.decimals).fields
            )
            rows = _add_batch_label(table, rows, batch)
            result = self._write(
                merged_table,
                rows,
                staging_folder,
                _next_id(version),
                None,
                redistribute,
            )
            if not result.rows:
                staging_folder.remove()
                (version / "_labels").write(batch)
                return result
            _commit(version, staging_folder, _format_write_folder_name(batch), result)
        qualified_name = f"{self.database}.{table.name}"
        if self.database and self.spark.catalog.tableExists(qualified_name):
            catalog.add_partitions(
                self.spark,
                qualified_name,
                _list_parts(version, stored_table, _format_write_folder_name(batch)),
            )
        else:
            self.register(table)
        return result

    def rewrite(
        self,
        table: Table,
        parts: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        redistribute: bool = True,
    ) -> WriteResult:
        """Apply `transform` to the rows in `parts` and replace those parts in a single commit, preserving all others.

        `transform` receives every stored column, including the identity and `batch` columns. If `redistribute` is
        False, each partition of its output is written by a single task.
        """
        version, stored_table = self._open(table)
        schema_df = self.spark.read.parquet(
            *((version / part).uri for part in parts), mergeSchema=True
        ).drop(BATCH_COLUMN)
        merged_table = stored_table.with_fields(
            Field(name, data_type) for name, data_type in schema_df.dtypes
        )
        rows = transform(
            self._scan(merged_table, stored_table, version, parts).drop(WRITE_COLUMN)
        )
        with self._pending(table) as staging_folder:
            result = self._write(
                merged_table,
                rows,
                staging_folder,
                _next_id(version),
                redistribute=redistribute,
            )
            for label in {
                part.split("/")[0].removeprefix(f"{WRITE_COLUMN}=") for part in parts
            }:
                (version / "_labels").write(label)
            _remove_owned_replaced_parts(version, stored_table)
            rewrite_number, previously_replaced = _read_last_rewrite(version)
            replaced_parts = [
                part for part in previously_replaced if (version / part).exists()
            ] + list(parts)
            staging_folder.write(
                _REPLACED_PARTS_FILE, json.dumps(replaced_parts).encode()
            )
            _commit(
                version,
                staging_folder,
                f"{WRITE_COLUMN}={_format_rewrite_label(rewrite_number + 1)}",
                result,
            )
        self.register(table)
        return result

    def replace_rows(
        self, table: Table, keys_df: DataFrame, rows: DataFrame | None = None
    ) -> WriteResult | None:
        """Delete the rows that match `keys_df` on all of its columns and insert `rows`, in a single commit.

        Only parts that contain a matching row are rewritten. Return None if there is nothing to write.
        """
        delete_keys = LookupTable.of(materialize(keys_df.distinct(), "keys"))
        stored_table = self.declaration(table)
        matched_df = delete_keys.join(
            self._live_rows(table), keys_df.columns, "left_semi"
        )
        parts = sorted(
            part
            for (part,) in matched_df.selectExpr(_part_path_sql(stored_table))
            .distinct()
            .collect()
        )
        if not parts:
            return None if rows is None else self.append(table, rows)

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            retained_df = delete_keys.join(existing_df, keys_df.columns, "left_anti")
            return (
                retained_df
                if rows is None
                else retained_df.unionByName(
                    _add_batch_label(table, rows, generate_batch_label()), True
                )
            )

        return self.rewrite(table, parts, delete_and_insert)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        self.overwrite(table, rows)
        return self.read(table)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        folder: Folder,
        first_id: int,
        hot: HotKeys | None = None,
        redistribute: bool = True,
    ) -> WriteResult:
        rows = conform_to_schema(table, rows)
        return write_rows(
            table,
            distributed(table, rows, hot) if redistribute else rows,
            folder,
            first_id,
        )

    def _new_declaration(self, table: Table) -> Table:
        table = LAYOUTS[self.layout](table.with_decimals(self.decimals))
        return replace(table, buckets=self.buckets) if table.bucketed_by else table

    def _no_rows(self, table: Table) -> DataFrame:
        null_columns_sql = ", ".join(
            f"cast(null as {f.type}) as {f.name}"
            for f in table.with_decimals(self.decimals).fields
        )
        return self.spark.sql(f"select {null_columns_sql} where false")

    def _scan(
        self,
        table: Table,
        stored_table: Table,
        version: Folder,
        folders: Sequence[str] = (),
    ) -> DataFrame:
        schema_ddl = (
            table.with_decimals(self.decimals).with_fields(stored_table.fields).ddl
        )
        reader = self.spark.read.schema(
            f"{schema_ddl}, {BATCH_COLUMN} string, {WRITE_COLUMN} string"
        ).option("basePath", version.uri)
        return reader.parquet(
            *[(version / folder).uri for folder in folders] or [version.uri]
        )

    def _live_rows(self, table: Table) -> DataFrame:
        version, stored_table = self._open(table)
        rewrite_number, replaced_parts = _read_last_rewrite(version)
        # Exclude rewrites committed during file listing, which would otherwise be read alongside the parts they replace.
        snapshot_filter = f"not (startswith({WRITE_COLUMN}, '{_REWRITE_PREFIX}') and {WRITE_COLUMN} > '{_format_rewrite_label(rewrite_number)}')"
        return self._scan(table, stored_table, version).where(
            f"{snapshot_filter} and {_not_in_sql(_part_path_sql(stored_table), replaced_parts)}"
        )

    def _version_numbers(self, table_name: str) -> list[int]:
        return sorted(
            int(name[1:])
            for name in (self.root / table_name).names()
            if re.fullmatch(r"v\d{6,}", name)
        )

    def _version(self, table_name: str, number: int) -> Folder:
        return self.root / f"{table_name}/v{number:06d}"

    def _current(self, table_name: str) -> Folder:
        return self._version(
            table_name, max(self._version_numbers(table_name), default=0)
        )

    def _open(self, table: Table) -> tuple[Folder, Table]:
        version = self._current(table.name)
        if stored_table := _read_table_definition(version):
            return version, stored_table
        raise FileNotFoundError(f"no table {table.name} in {self.root.uri}")

    @contextmanager
    def _pending(self, table: Table) -> Iterator[Folder]:
        """Yield a new hidden staging folder, and delete it if the write fails."""
        staging_folder = self.root / f"{table.name}/{_PENDING_PREFIX}{uuid.uuid4().hex}"
        try:
            yield staging_folder
        except Exception:
            staging_folder.remove()
            raise

    def _publish(self, table: Table, staging_folder: Folder) -> None:
        version_numbers = self._version_numbers(table.name)
        version = self._version(table.name, max(version_numbers, default=0) + 1)
        names = staging_folder.names()
        staging_folder.rename_to(version)
        _made_here.update(
            [
                version.uri,
                *(
                    f"{version.uri}/{name}"
                    for name in names
                    if name.startswith(WRITE_COLUMN)
                ),
            ]
        )
        self.register(table)
        for age, number in enumerate(
            reversed(version_numbers[-RETAINED_VERSIONS - 1 :])
        ):
            old_version = self._version(table.name, number)
            if (
                age == RETAINED_VERSIONS
                or not (old_version / _TABLE_DEFINITION_FILE).exists()
            ):
                _remove_owned_version(old_version)


def generate_batch_label() -> str:
    """Generate a unique batch label."""
    return f"w{uuid.uuid4().hex[:16]}"


def partition_path_sql(table: Table) -> str:
    """Return SQL for a row's partition path, e.g. '/year=2025/month=1'. Assumes numeric or date partition values."""
    segments = [
        f"'/{name}=', coalesce(string({name}), '{catalog.NULL_PARTITION}')"
        for name in table.partitioned_by
    ]
    return f"concat({', '.join(segments) or "''"})"


def _part_path_sql(table: Table) -> str:
    return f"concat('{WRITE_COLUMN}=', {WRITE_COLUMN}, {partition_path_sql(table)})"


def _not_in_sql(expression: str, values: Sequence[str]) -> str:
    return (
        f"{expression} not in ({', '.join(map(literal, values))})" if values else "true"
    )


def _add_batch_label(
    table: Table, rows: DataFrame, batch: str, keep_identity: bool = False
) -> DataFrame:
    identity_columns = (
        [table.identity] if keep_identity and table.identity in rows.columns else []
    )
    return rows.selectExpr(
        *identity_columns, *table.data_columns, f"{literal(batch)} as {BATCH_COLUMN}"
    )


def _format_write_folder_name(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label) or label.startswith(
        _REWRITE_PREFIX
    ):
        raise ValueError(
            f"a batch label holds only letters, digits and '_.-', and no leading '{_REWRITE_PREFIX}': {label!r}"
        )
    return f"{WRITE_COLUMN}={label}"


def _format_rewrite_label(number: int) -> str:
    return f"{_REWRITE_PREFIX}{number:09d}"


def _read_table_definition(version: Folder) -> Table | None:
    return (
        Table.from_json(version.read(_TABLE_DEFINITION_FILE))
        if (version / _TABLE_DEFINITION_FILE).exists()
        else None
    )


def _contains_batch(version: Folder, batch: str) -> bool:
    """Check for the batch's folder or marker file. Markers record empty batches and those whose folder may be deleted."""
    return (version / _format_write_folder_name(batch)).exists() or (
        version / "_labels" / batch
    ).exists()


def _next_id(version: Folder) -> int:
    return int((version / "_identity").notes().get("next", 0))


def _reserve_ids(version: Folder, result: WriteResult) -> None:
    if result.next_id and result.next_id > _next_id(version):
        (version / "_identity").note("next", result.next_id)


def _commit(
    version: Folder, staging_folder: Folder, folder_name: str, result: WriteResult
) -> None:
    # Reserve IDs before publishing, so a crash between the two steps leaves a gap rather than causing duplicate IDs.
    _reserve_ids(version, result)
    staging_folder.rename_to(version / folder_name)
    _made_here.add(f"{version.uri}/{folder_name}")


def _read_last_rewrite(version: Folder) -> tuple[int, list[str]]:
    """Return the latest rewrite's number and all parts replaced so far that were still in storage when it committed."""
    latest = max(version.matches(f"{WRITE_COLUMN}={_REWRITE_PREFIX}*"), default=None)
    return (
        (
            int(latest.rpartition("-")[2]),
            json.loads((version / latest).read(_REPLACED_PARTS_FILE)),
        )
        if latest
        else (0, [])
    )


def _list_parts(
    version: Folder, table: Table, write_glob: str = f"{WRITE_COLUMN}=*"
) -> list[str]:
    return version.matches(
        "/".join([write_glob, *(f"{name}=*" for name in table.partitioned_by)])
    )


def _list_live_parts(version: Folder, table: Table) -> list[str]:
    return sorted(
        set(_list_parts(version, table)) - set(_read_last_rewrite(version)[1])
    )


def _remove_owned_folder(folder: Folder) -> bool:
    if folder.uri not in _made_here:
        return False
    folder.remove()
    _made_here.remove(folder.uri)
    return True


def _remove_owned_version(version: Folder) -> None:
    removed = [
        _remove_owned_folder(version / write_folder)
        for write_folder in version.matches(f"{WRITE_COLUMN}=*")
    ]
    if all(removed):
        _remove_owned_folder(version)


def _remove_owned_replaced_parts(version: Folder, table: Table) -> None:
    replaced_parts = set(_read_last_rewrite(version)[1])
    for write_folder in {part.split("/")[0] for part in replaced_parts}:
        if f"{version.uri}/{write_folder}" not in _made_here:
            continue
        parts = set(_list_parts(version, table, write_folder))
        if parts <= replaced_parts:
            _remove_owned_folder(version / write_folder)
        else:
            for part in parts & replaced_parts:
                (version / part).remove()
