"""A warehouse of Parquet tables under one location, accessible as DataFrames and through Spark SQL."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from playmart.operators.codebook import EMPTY_CODEBOOK, Codebook
from playmart.operators.unions import union_all
from playmart.session import clone_session, get_shuffle_partitions
from playmart.storage import ManagedFolders, StoragePath, new_scratch_path
from playmart.warehouse import layout
from playmart.warehouse.catalog import Database
from playmart.warehouse.layout import OUTCOME_COLUMN, OUTCOMES, REJECTED, STORED
from playmart.warehouse.tables import Table
from playmart.warehouse.versions import Version, VersionStore

MIN_COMPACTED_BYTES = 2**20

_IGNORE_BUCKETS = {"spark.sql.sources.bucketing.enabled": "false"}


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class RejectedRowsError(ValueError):
    """Raised when a strict write encounters rows that fail validation."""

    def __init__(self, table: Table, columns: list[str]) -> None:
        super().__init__(
            f"{table.name} refuses rows because of {', '.join(columns) or 'malformed records'}"
        )
        self.table = table
        self.columns = columns


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write: a new version with metadata in ``notes``, or files to move ``into`` an existing one."""

    table_name: str
    folder: str
    notes: dict[str, Any] | None = None
    into: str | None = None


class Warehouse:
    """Manage the tables under ``location``. Supports one writer per table at a time.

    Table metadata is stored alongside the data, so no metastore is required. :meth:`create` and
    :meth:`register` register tables as external tables in the catalog database ``database``.

    ``buckets`` is the bucket count shared by co-bucketed tables. By default an existing table keeps
    its count, and a new one gets ``spark.sql.shuffle.partitions`` buckets.

    If ``former_copies`` is set, overwriting or dropping a table retains only that many previous
    versions, invalidating DataFrames that read from the deleted ones. Only versions written by this
    instance are ever deleted; :meth:`superseded_folders` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        former_copies: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location).qualified()
        default_database = (
            f"playmart_{hashlib.sha256(self.root.uri.encode()).hexdigest()[:16]}"
        )
        self.database = Database(
            spark, database or default_database, self.root / "_catalog"
        )
        self.former_copies = former_copies
        self._buckets = buckets
        self._appends = ManagedFolders()
        self._versions: dict[str, VersionStore] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse").uri)

    def holds(self, table: Table) -> bool:
        return self._versions_of(table.name).current() is not None

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Files are split by size, so a skewed bucket causes no straggler."""
        df = self._scan(
            table.schema, _get_outcome_path(self._current(table.name).folder, STORED)
        )
        return self.spark.sql(table.view, rows=df) if table.view else df

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read(table) if self.holds(table) else self.no_rows(table)

    def no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.sql_type}) AS `{field.name}`"
            for field in table.stored_fields
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def read_dates(self, table: Table, dates: Collection[str]) -> DataFrame:
        """Read the given date partitions without listing the files of other partitions."""
        if not self.holds(table):
            return self.no_rows(table)
        folder = _get_outcome_path(self._current(table.name).folder, STORED)
        partitions = sorted(
            {f"{table.partition_key}={date}" for date in dates}.intersection(
                folder.names()
            )
        )
        return (
            self._scan(table.schema, folder, [folder / name for name in partitions])
            if partitions
            else self.no_rows(table)
        )

    def read_bucketed(self, table: Table) -> DataFrame:
        """Read the table with one task per bucket, so operations on ``dist_key`` need no shuffle."""
        self.register(table.name)
        return self.database.table(table.name)

    def bucket_count(self, table: Table) -> int:
        return self._current(table.name).notes["buckets"]

    def refused(self, table: Table) -> DataFrame:
        """Read the rejected rows, with the rejection reason and the offending column."""
        return self._scan(
            layout.get_rejected_schema(table),
            _get_outcome_path(self._current(table.name).folder, REJECTED),
        )

    def offered(self, table: Table) -> DataFrame:
        """Return the union of stored and rejected rows, or an empty DataFrame if the table does not exist."""
        if not self.holds(table):
            return self.no_rows(table)
        stored_df = self.read(table)
        return stored_df.unionByName(self.refused(table).select(*stored_df.columns))

    def read_outcomes(self, table: Table) -> DataFrame:
        """Read the ``outcome`` column of all stored and rejected rows."""
        folder = self._current(table.name).folder
        partition_paths = [
            _get_outcome_path(folder, STORED),
            _get_outcome_path(folder, REJECTED),
        ]
        return self._scan(
            f"{table.schema}, {OUTCOME_COLUMN} string", folder, partition_paths
        ).select(OUTCOME_COLUMN)

    def read_all_copies(self, table: Table) -> DataFrame:
        """Read the stored rows of all retained versions."""
        folders = [
            *self._versions_of(table.name).superseded(),
            self._current(table.name).folder,
        ]
        return union_all(
            self._scan(table.schema, _get_outcome_path(folder, STORED))
            for folder in folders
        )

    def read_prepared(self, table: Table, pending: PendingWrite) -> DataFrame:
        """Read the valid rows of a pending write. For an append, they are readable only until the commit."""
        return self._scan(
            table.schema, _get_outcome_path(self._path(pending.folder), STORED)
        )

    def state(self, table: Table) -> str | None:
        """Return a token that changes on every overwrite or append."""
        version = self._versions_of(table.name).current()
        return (
            version
            and f"{version.folder.name}:{sum(_get_outcome_path(version.folder, outcome).size() for outcome in OUTCOMES)}"
        )

    def origin(self, table: Table) -> str:
        """Return a token that changes on a full reload, but not on an append or correction."""
        version = self._current(table.name)
        return version.notes.get("origin") or version.folder.name

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing one."""
        self.commit(self.prepare_empty(table), register=True)

    def ensure(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.holds(table):
            self.commit(self.prepare_empty(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        strict: bool = False,
        codebook: Codebook = EMPTY_CODEBOOK,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored rows.

        Rows that fail validation are quarantined. With ``strict`` they raise
        :class:`RejectedRowsError` instead, leaving the table unchanged. A ``codebook`` reduces the
        size of the write's shuffle without affecting the stored data.
        """
        pending = self.prepare_replace(table, df, strict=strict, codebook=codebook)
        self.commit(pending)
        return self.read_prepared(table, pending)

    def append(
        self, table: Table, df: DataFrame, *, codebook: Codebook = EMPTY_CODEBOOK
    ) -> None:
        """Append ``df`` as new files. Surrogate keys continue from the current maximum."""
        self.commit(self.prepare_append(table, df, codebook=codebook))

    def prepare_empty(self, table: Table) -> PendingWrite:
        buckets = self._buckets_for(table)
        metadata = {
            "schema": table.schema,
            "layout": layout.build_layout_clause(table, buckets),
            "buckets": buckets,
            "rules": layout.build_table_properties(table),
            "view": table.view,
        }
        return PendingWrite(
            table.name,
            _create_outcome_partitions(self._versions_of(table.name).start()).uri,
            metadata,
        )

    def prepare_replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        strict: bool = False,
        is_correction: bool = False,
        codebook: Codebook = EMPTY_CODEBOOK,
    ) -> PendingWrite:
        """Stage the write for :meth:`replace`. It takes effect only on :meth:`commit`."""
        pending = self.prepare_empty(table)
        folder = self._path(pending.folder)
        self._write(
            table, df, folder, pending.notes["buckets"], first_id=1, codebook=codebook
        )
        if strict and _get_outcome_path(folder, REJECTED).names():
            rejected_df = self._scan(
                layout.get_rejected_schema(table), _get_outcome_path(folder, REJECTED)
            )
            raise RejectedRowsError(
                table, sorted(rejected_df.agg(collect_set("column_name")).first()[0])
            )
        if is_correction:
            pending.notes["origin"] = self.origin(table)
        if table.view:
            pending.notes["compact_bytes"] = _get_outcome_path(folder, STORED).size()
        return pending

    def prepare_append(
        self,
        table: Table,
        df: DataFrame,
        last_id: int | None = None,
        *,
        codebook: Codebook = EMPTY_CODEBOOK,
    ) -> PendingWrite:
        """Stage the write for :meth:`append`. Pass ``last_id`` to avoid scanning for the maximum id."""
        version = self._versions_of(table.name).current()
        if version is None:
            return self.prepare_replace(table, df, codebook=codebook)
        if last_id is None:
            last_id = self.last_id(table) if table.identity else 0
        folder = _create_outcome_partitions(
            self._appends.make(version.folder / f"appending-{uuid.uuid4().hex}")
        )
        self._write(table, df, folder, version.notes["buckets"], last_id + 1, codebook)
        return PendingWrite(table.name, folder.uri, into=version.folder.uri)

    def commit(self, pending: PendingWrite, *, register: bool = False) -> None:
        """Make a pending write visible to readers. Retrying completes an interrupted commit."""
        versions = self._versions_of(pending.table_name)
        if pending.into:
            self._path(pending.folder).move_data_into(self._path(pending.into))
            self._appends.free(lambda folder: folder.uri == pending.folder)
        else:
            versions.publish(self._path(pending.folder), **pending.notes)
        if register or self.database.lists(pending.table_name):
            self.register(pending.table_name)
        if self.former_copies is not None:
            versions.free_superseded(self.former_copies)

    def sink_folder(self, table: Table) -> str:
        """Return the output path for a streaming file sink.

        The sink must be the table's only writer. Reads see the files it has committed.
        """
        self.ensure(table)
        return _get_outcome_path(self._current(table.name).folder, STORED).uri

    def compact(self, table: Table) -> None:
        """Compact the small files left by appends, preserving ids and rejected rows."""
        self.commit(self.prepare_compact(table))

    def prepare_compact(self, table: Table) -> PendingWrite:
        df = self.read(table).unionByName(self.refused(table), allowMissingColumns=True)
        return self.prepare_replace(table, df, is_correction=True)

    def compact_if_doubled(
        self, table: Table, min_bytes: int = MIN_COMPACTED_BYTES
    ) -> None:
        """Compact a merge-on-read table once changes have more than doubled its size, to bound write amplification."""
        version = self._current(table.name)
        if _get_outcome_path(version.folder, STORED).size() > max(
            2 * version.notes.get("compact_bytes", 0), min_bytes
        ):
            self.compact(table)
            self.free_superseded(table)

    def last_id(self, table: Table) -> int:
        """Return the maximum primary key, or 0 if the table is empty."""
        return self.read(table).agg(F.max(table.primary_key)).first()[0] or 0

    def free_superseded(self, table: Table) -> None:
        """Delete old versions written by this instance. Intended for jobs that overwrite a table repeatedly."""
        self._versions_of(table.name).free_superseded(
            keep=1 if self.former_copies is None else self.former_copies
        )

    def superseded_folders(self) -> list[str]:
        """List the superseded version folders of all tables, which the warehouse owner may delete."""
        return [
            folder.uri
            for name in self.table_names()
            for folder in self._versions_of(name).superseded()
        ]

    def table_names(self) -> list[str]:
        return [name for name in self.root.names() if self._versions_of(name).current()]

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement that refers to warehouse tables by their unqualified names.

        Bucketing avoids a shuffle in joins, but each bucket is read by one task. If skew makes a bucket
        oversized, the statement runs in a cloned session with bucketing disabled, so a shuffle can split the hot key.
        """
        names = self.table_names()
        for name in names:
            self.register(name)
        is_skewed = any(map(self._has_oversized_bucket, names))
        return self.database.sql(
            statement,
            clone_session(self.spark, _IGNORE_BUCKETS) if is_skewed else self.spark,
        )

    def register(self, table_name: str) -> None:
        """Register the table's current version in the catalog."""
        version = self._current(table_name)
        definition = {key: version.notes[key] for key in ("schema", "layout", "rules")}
        view = version.notes.get("view")
        base_table_name = f"{table_name}_changes" if view else table_name
        self.database.enter(
            base_table_name, _get_outcome_path(version.folder, STORED), **definition
        )
        if view:
            self.database.enter_view(table_name, view, base_table_name)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        folder: StoragePath,
        buckets: int,
        first_id: int,
        codebook: Codebook,
    ) -> None:
        output_df = layout.prepare_for_write(table, df, buckets, first_id, codebook)
        if table.bucketed:
            clauses = f"PARTITIONED BY ({OUTCOME_COLUMN}) {layout.build_layout_clause(table, buckets)}"
            self.database.insert(output_df, folder, clauses)
        else:
            output_df.write.mode("append").partitionBy(
                *layout.get_partition_columns(table)
            ).parquet(folder.uri)

    def _scan(
        self,
        schema: str,
        folder: StoragePath,
        partition_paths: Sequence[StoragePath] = (),
    ) -> DataFrame:
        """Read the files currently in ``folder``, or only those in the given partitions."""
        # Spark treats two scans of the same folder as identical and reuses one, even if an append happened
        # in between. A unique option value prevents that reuse.
        reader = self.spark.read.schema(schema).options(
            basePath=folder.uri, listing=uuid.uuid4().hex
        )
        return reader.parquet(*(path.uri for path in partition_paths or [folder]))

    def _has_oversized_bucket(self, table_name: str) -> bool:
        version = self._current(table_name)
        is_bucketed = version.notes["layout"].endswith("BUCKETS")
        return is_bucketed and layout.has_oversized_bucket(
            _get_outcome_path(version.folder, STORED), version.notes["buckets"]
        )

    def _buckets_for(self, table: Table) -> int:
        if self._buckets:
            return self._buckets
        return (
            self.bucket_count(table)
            if self.holds(table)
            else get_shuffle_partitions(self.spark)
        )

    def _current(self, table_name: str) -> Version:
        version = self._versions_of(table_name).current()
        if version is None:
            raise MissingTableError(f"{self.root.uri} holds no table {table_name}")
        return version

    def _versions_of(self, table_name: str) -> VersionStore:
        return self._versions.setdefault(
            table_name, VersionStore(self.root / table_name)
        )

    def _path(self, uri: str) -> StoragePath:
        return StoragePath(self.spark, uri, self.root)


def _create_outcome_partitions(folder: StoragePath) -> StoragePath:
    for outcome in OUTCOMES:
        _get_outcome_path(folder, outcome).make_folder()
    return folder


def _get_outcome_path(folder: StoragePath, outcome: str) -> StoragePath:
    return folder / f"{OUTCOME_COLUMN}={outcome}"
