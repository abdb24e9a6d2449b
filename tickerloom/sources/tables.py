"""Versioned Parquet tables with declared schemas and atomic commits.

A table is a list of data directories ("pieces"), each within one partition. Upserts are merge-on-read:
they write only the changed rows, which readers apply with a broadcast join. When the changes are too
large to broadcast, or a partition has too many directories, only the affected partitions are compacted.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.ordering import latest_per_key
from tickerloom.operators.skew import collect_distinct_if_small, fits_broadcast
from tickerloom.schemas import FILE_METADATA_SCHEMA, Schema, to_ddl
from tickerloom.sources.folders import HadoopPath, VersionedFolder
from tickerloom.sources.inputs import create_literal_df

Audit = Callable[[DataFrame], None]

MAX_PIECES = 16

_MAX_PUSHED_VALUES = 1_000
_ROWS_PER_CLUSTERED_PAGE = 500
_CHANGE_MARKS: Schema = {"_version": "int", "_deleted": "boolean"}
_EMPTY = {"rows": [], "changes": [], "last_write": [], "ledger": [], "properties": {}}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    Attributes:
        key: The unique, non-null primary key columns that upserts match on.
        partition: A SQL expression over the key columns that computes a row's partition number.
        is_clustered: Whether to sort each file by the first column, after rebalancing by partition if there
            is one, so that `read_near` can skip most of the data.
    """

    name: str
    schema: Schema
    key: Sequence[str] = ()
    partition: str | None = None
    is_clustered: bool = False

    def at(self, spark: SparkSession, database: str) -> "Table":
        """Return a handle to this table in the `database` directory, whether or not it exists yet."""
        return Table(self, VersionedFolder(spark, database, self.name))


class Table:
    """A stored table. Each write commits its rows, keyword `properties` and any `ledger` of ingested files together."""

    def __init__(self, spec: TableSpec, folder: VersionedFolder):
        # Pruning and compaction must use the partitioning that the data was written with.
        stored_spec = folder.manifest.get("table", asdict(spec))
        self.spec = replace(
            spec,
            partition=stored_spec.get("partition"),
            is_clustered=stored_spec.get("is_clustered", False),
        )
        self._folder = folder

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._folder.version

    @property
    def stamp(self) -> str | None:
        """The ID of the current contents. Every write generates a new one; compacting and restoring do not."""
        return self._manifest.get("stamp")

    @property
    def exists(self) -> bool:
        """Whether the table, even if empty, has been published and not dropped."""
        return "table" in self._manifest

    @property
    def properties(self) -> dict:
        """The table properties, such as a cutoff, recorded since the contents were last replaced."""
        return self._manifest["properties"]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table does not exist. Later writes do not affect it."""
        return self._merged(self._manifest, F.broadcast)

    def read_near(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows matching `lookup_keys` on partition and first column. Pruning may leave some extra rows."""
        manifest = self._manifest
        first_col = next(iter(self.spec.schema))
        if not self.exists:
            return self.read()
        if self.spec.partition:
            partitions = lookup_keys.selectExpr(self._partition).distinct().collect()
            manifest = _filter_manifest(
                manifest, {str(row.partition) for row in partitions}
            )
        values = collect_distinct_if_small(
            lookup_keys.select(first_col).distinct(), first_col, _MAX_PUSHED_VALUES
        )
        rows = self._merged(manifest, F.broadcast)
        return rows if values is None else rows.filter(F.col(first_col).isin(values))

    def read_last_write(self) -> DataFrame:
        """Read only the rows stored by the latest write, excluding tombstones."""
        written_rows = self._scan(
            self._manifest["last_write"], self.spec.schema | _CHANGE_MARKS
        )
        return written_rows.filter("_deleted IS NOT TRUE").drop(*_CHANGE_MARKS)

    def read_ledger(self) -> DataFrame:
        """Read the most recently recorded list of ingested source files."""
        return self._scan(self._manifest["ledger"], FILE_METADATA_SCHEMA)

    def replace(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        quarantine: "Table | None" = None,
        **properties,
    ) -> None:
        """Overwrite the table with `rows`, unless `audit` raises on the staged data read back from disk.

        If a `quarantine` table is given, rows with a non-null `reason` overwrite that table instead.
        """
        paths, quarantine_paths = (
            self._write_apart(rows, quarantine)
            if quarantine
            else (self._write(rows), [])
        )
        if audit:
            audit(self._scan(paths, self.spec.schema))
        if quarantine:
            quarantine._publish(_EMPTY, "rows", quarantine_paths)
        self._publish(_EMPTY, "rows", paths, **properties)

    def append(
        self, rows: DataFrame, *, by_position: bool = False, **properties
    ) -> None:
        """Append rows, resolving columns by name or by position."""
        if by_position:
            rows = rows.toDF(*self.spec.schema)
        compacted_manifest = self._rewritten(
            self._manifest, set(map(_parse_partition, self._manifest["changes"]))
        )
        self._publish(compacted_manifest, "rows", self._write(rows), **properties)

    def upsert(
        self, rows: DataFrame, *, delete_where: str = "false", **properties
    ) -> None:
        """Insert `rows`, replacing any existing rows with the same key.

        Rows matching `delete_where` are tombstones: they only delete the existing row with their key.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} declares no key to upsert by.")
        if not self.exists:
            self.append(rows.filter(f"({delete_where}) IS NOT TRUE"), **properties)
            return
        changes = rows.selectExpr(
            "*",
            f"{self.version + 1} AS _version",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        self._publish(
            self._manifest, "changes", self._write(changes, _CHANGE_MARKS), **properties
        )

    def truncate(self) -> None:
        """Remove all rows, creating the table if it does not exist."""
        self._publish(_EMPTY, "rows", [])

    def drop(self) -> None:
        """Drop the table, retaining its data files and earlier versions."""
        if self.exists:
            self._folder.publish({})

    def compact(self) -> None:
        """Compact each partition into a single data directory, so that reads need no join."""
        self._folder.publish(
            self._rewritten(self._manifest, _count_paths_by_partition(self._manifest))
        )

    def restore(self, version: int) -> None:
        """Restore the rows and properties of an earlier version."""
        self._folder.publish(self._folder.manifest_at(version))

    @property
    def _manifest(self) -> dict:
        return _EMPTY | self._folder.manifest

    @property
    def _partition(self) -> str:
        return f"coalesce(bigint({self.spec.partition}), 0) AS partition"

    def _merged(
        self,
        manifest: dict,
        join_hint: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        rows = self._scan(manifest["rows"], self.spec.schema)
        key_cols = list(self.spec.key)
        if not manifest["changes"]:
            return rows
        changes = self._scan(manifest["changes"], self.spec.schema | _CHANGE_MARKS)
        unchanged_rows = rows.join(
            join_hint(changes.select(key_cols)), key_cols, "left_anti"
        )
        if len(set(map(_parse_partition, manifest["changes"]))) < len(
            manifest["changes"]
        ):
            changes = latest_per_key(changes, key_cols, ["_version"])
        return unchanged_rows.select(rows.columns).union(
            changes.filter("NOT _deleted").select(rows.columns)
        )

    def _rewritten(self, manifest: dict, partitions: Collection[str]) -> dict:
        """Compact the given partitions, applying their pending changes, and return the updated manifest."""
        if not partitions:
            return manifest
        unaffected = _filter_manifest(
            manifest, _count_paths_by_partition(manifest).keys() - partitions
        )
        return unaffected | {
            "rows": unaffected["rows"]
            + self._write(self._merged(_filter_manifest(manifest, partitions)))
        }

    def _publish(
        self,
        base: dict,
        kind: str,
        pieces: list[str],
        ledger: DataFrame | None = None,
        **properties,
    ) -> None:
        manifest = base | {
            kind: base[kind] + pieces,
            "last_write": pieces,
            "stamp": uuid.uuid4().hex,
        }
        to_compact = {
            partition
            for partition, n_paths in _count_paths_by_partition(manifest).items()
            if n_paths > MAX_PIECES
        }
        if kind == "changes":
            changed_keys = self._scan(manifest["changes"], self.spec.schema).select(
                *self.spec.key
            )
            to_compact.update(
                ()
                if fits_broadcast(changed_keys)
                else map(_parse_partition, manifest["changes"])
            )
        manifest = self._rewritten(manifest, to_compact)
        if ledger is not None:
            manifest["ledger"] = [self._folder.new_part()]
            _cast_to_schema(ledger, FILE_METADATA_SCHEMA).write.parquet(
                self._folder.path(*manifest["ledger"])
            )
        self._folder.publish(
            manifest
            | {
                "properties": base["properties"] | properties,
                "table": asdict(self.spec),
            }
        )

    def _write(self, rows: DataFrame, extra_schema: Schema | None = None) -> list[str]:
        return self._pieces_in(
            self._write_part(
                _cast_to_schema(rows, self.spec.schema | (extra_schema or {}))
            )
        )

    def _write_apart(
        self, rows: DataFrame, quarantine: "Table"
    ) -> tuple[list[str], list[str]]:
        """Write valid and rejected rows to separate subdirectories in a single pass over the input."""
        typed_rows = _cast_to_schema(rows, self.spec.schema | quarantine.spec.schema)
        part = self._write_part(
            typed_rows.selectExpr("*", "reason IS NOT NULL AS rejected"), "rejected"
        )
        return self._pieces_in(f"{part}/rejected=false"), self._pieces_in(
            f"{part}/rejected=true"
        )

    def _write_part(self, rows: DataFrame, *partition_cols: str) -> str:
        part, options = self._folder.new_part(), {}
        if self.spec.partition:
            rows = rows.selectExpr("*", self._partition)
            partition_cols = (*partition_cols, "partition")
        if self.spec.is_clustered:
            rows = (
                rows.hint("rebalance", *partition_cols) if partition_cols else rows
            ).sortWithinPartitions(*partition_cols, rows.columns[0])
            options["parquet.page.row.count.limit"] = _ROWS_PER_CLUSTERED_PAGE
        rows.write.options(**options).parquet(
            self._folder.path(part), partitionBy=list(partition_cols)
        )
        return part

    def _pieces_in(self, part: str) -> list[str]:
        folder = HadoopPath(self._folder.spark, self._folder.path(part))
        if not folder.exists():
            return []
        if not self.spec.partition:
            return [part]
        return [
            f"{part}/{name}"
            for name in folder.child_names()
            if name.startswith("partition=")
        ]

    def _scan(self, pieces: list[str], schema: Schema) -> DataFrame:
        if not pieces:
            return create_literal_df(self._folder.spark, [], schema).limit(0)
        return self._folder.spark.read.schema(to_ddl(schema)).parquet(
            *map(self._folder.path, pieces)
        )


def store(rows: DataFrame, database: str, name: str, **properties) -> DataFrame:
    """Create or overwrite the table `name` using the DataFrame's schema, and return the rows read back from it."""
    table = TableSpec(name, dict(rows.dtypes)).at(rows.sparkSession, database)
    table.replace(rows, **properties)
    return table.read()


def open_table(spark: SparkSession, database: str, name: str) -> Table:
    """Open an existing table with its most recently published schema."""
    folder = VersionedFolder(spark, database, name)
    if "table" not in folder.manifest:
        raise FileNotFoundError(f"{database} has no table {name}.")
    return Table(TableSpec(**folder.manifest["table"]), folder)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the names of the tables in a database directory."""
    names = HadoopPath(spark, database).child_names()
    return [
        name
        for name in names
        if "table" in VersionedFolder(spark, database, name).manifest
    ]


def _parse_partition(piece: str) -> str:
    return piece.partition("/partition=")[2]


def _count_paths_by_partition(manifest: dict) -> Counter:
    return Counter(map(_parse_partition, manifest["rows"] + manifest["changes"]))


def _filter_manifest(manifest: dict, partitions: Collection[str]) -> dict:
    kinds = ("rows", "changes")
    return manifest | {
        kind: [p for p in manifest[kind] if _parse_partition(p) in partitions]
        for kind in kinds
    }


def _cast_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )
