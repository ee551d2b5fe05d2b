"""A Parquet table store with atomic multi-table commits.

Every write goes to a new directory, and a small versioned manifest lists the directories that make up
each table. A commit creates the next manifest, so readers never see a partial transaction and the files
left by a failed job are never read. A store supports only one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import TypedDict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType, StructType

from lowtide.files import HadoopFileSystem
from lowtide.operators.constraints import (
    ConstraintError,
    find_constraint_violations,
    conform_to_schema,
)
from lowtide.operators.latest import get_latest_per_day, get_latest_per_key
from lowtide.operators.spreading import (
    read_with_min_partitions,
    estimate_num_partitions,
)
from lowtide.tables import Table
from lowtide.workspace import create_empty_df

log = logging.getLogger(__name__)

# When a table has more parts than this, the newest ones are compacted into one.
MAX_PARTS = 12

# Above this many upserted rows, a daily table is merged month by month instead of by shuffling its rows.
MANY_UPSERTS = 500_000

# Column that holds a table's ``partitioned_by`` value, used in directory names and ``partitions`` filters.
PARTITION_COLUMN = "segment"


class Part(TypedDict):
    """Metadata for one write to a table. An upsert overrides the rows of earlier parts by key."""

    folder: str
    rows: int
    is_upsert: bool
    is_partitioned: bool


@dataclass
class Manifest:
    """Metadata for one committed version of a store.

    Attributes:
        tables: Each table's schema and key.
        parts: Each table's parts, oldest first.
        batches: The last micro-batch that each stream has applied.
        stream_tables: The tables that each stream has written.
        generation: Incremented when the streams must restart with new checkpoints.
        origins: Lineage of saved state, used to detect when it is stale.
        counts: Metrics reported by the job that committed this version.
    """

    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    stream_tables: dict[str, list[str]] = field(default_factory=dict)
    generation: int = 0
    origins: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, read back from its directory, and their count."""

    rows: DataFrame
    count: int


class Snapshot:
    """A view of a store's tables at one manifest version, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self.manifest.tables

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and is not empty."""
        return _rows(self._parts(table)) > 0

    def table(self, name: str) -> Table:
        """Look up an existing table by name, with the schema and key that it was written with."""
        if name not in self.manifest.tables:
            raise LookupError(f"{self.root} has no table {name}")
        metadata = self.manifest.tables[name]
        return Table(
            name,
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["key"]),
            newest_by=metadata["newest_by"],
        )

    def folders(self, table: Table) -> list[str]:
        """Return the table's Parquet directories, oldest first. There is only one right after ``replace``."""
        return [self._path(part) for part in self._parts(table)]

    def read(self, table: Table, partitions: Column | None = None) -> DataFrame:
        """Read the table with upserts merged. A table with a declared schema is empty until its first write.

        ``partitions`` is a predicate on ``PARTITION_COLUMN``, used for partition pruning.
        """
        return self._merge(table, self._parts(table), partitions)

    def read_by_key(self, table: Table, key: str) -> DataFrame:
        """Read the table repartitioned by ``key``, sized by row count. Each key's rows must fit in one task."""
        row_count = _rows(self._parts(table))
        df = read_with_min_partitions(
            self.spark,
            row_count,
            lambda spark: Snapshot(spark, self.root, self.manifest).read(table),
        )
        return df.repartition(estimate_num_partitions(self.spark, row_count), key)

    def read_unmerged(
        self, table: Table, partitions: Column | None = None
    ) -> DataFrame:
        """Read the table including rows superseded by upserts, for callers that filter before merging."""
        return self._scan(table, self._parts(table), partitions)

    def create_views(self) -> None:
        """Register every table as a temporary view under its name, for use in ``spark.sql``."""
        for name in self.manifest.tables:
            self.read(self.table(name)).createOrReplaceTempView(name)

    def _merge(
        self, table: Table, parts: list[Part], partitions: Column | None = None
    ) -> DataFrame:
        base_parts, delta_parts = parts[:1], parts[1:]
        scan = partial(self._scan, table, partitions=partitions)
        unmerged = scan(parts)
        if not any(part["is_upsert"] for part in delta_parts):
            return unmerged
        if table.newest_by:
            merged = get_latest_per_key(unmerged, table.key, by=[table.newest_by])
        elif _rows(delta_parts) > MANY_UPSERTS and [
            unmerged.schema[name].dataType for name in table.key[1:]
        ] == [DateType()]:
            merged = get_latest_per_day([scan([part]) for part in parts], *table.key)
        elif _rows(delta_parts) < _rows(base_parts):
            # While the upserts are small, Spark broadcasts their keys and the base is not shuffled.
            unchanged = scan(base_parts).join(
                scan(delta_parts), list(table.key), "left_anti"
            )
            merged = unchanged.unionByName(self._merge(table, delta_parts, partitions))
        else:
            indexed_scans = (
                scan([part]).withColumn("_part", lit(i)) for i, part in enumerate(parts)
            )
            merged = get_latest_per_key(
                reduce(DataFrame.union, indexed_scans), table.key, by=["_part"]
            )
        return merged.select(*unmerged.columns)

    def _scan(
        self, table: Table, parts: list[Part], partitions: Column | None = None
    ) -> DataFrame:
        schema = table.schema or self.table(table.name).schema
        unpartitioned_paths = [
            self._path(part) for part in parts if not part.get("is_partitioned")
        ]
        scans = (
            [self.spark.read.schema(schema).parquet(*unpartitioned_paths)]
            if unpartitioned_paths
            else []
        )
        for part in parts:
            if part.get("is_partitioned") and part["rows"]:
                df = self.spark.read.schema(schema).parquet(self._path(part))
                scans.append(
                    (df if partitions is None else df.where(partitions)).drop(
                        PARTITION_COLUMN
                    )
                )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, schema)
        )

    def _parts(self, table: Table) -> list[Part]:
        return self.manifest.parts.get(table.name, [])

    def _path(self, part: Part) -> str:
        return f"{self.root}/data/{part['folder']}"


class Transaction(Snapshot):
    """A set of uncommitted writes. Reads through the transaction see those writes."""

    def create(self, table: Table) -> None:
        """Create or reset the table, with its declared schema and no rows."""
        self._declare(table, table.schema)
        self.manifest.parts[table.name] = []

    def drop(self, table: Table) -> None:
        """Remove the table from the manifest, if it exists. Its files are left for the retention job."""
        self.manifest.tables.pop(table.name, None)
        self.manifest.parts.pop(table.name, None)

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the table with ``rows``."""
        part = self._write(table, rows, is_upsert=False)
        self.manifest.parts[table.name] = [part]
        return WriteResult(self._scan(table, [part]), part["rows"])

    def append(
        self,
        table: Table,
        rows: DataFrame,
        master: DataFrame | None = None,
        strict: bool = True,
    ) -> WriteResult:
        """Append ``rows``, validating the table's keys, string lengths and, if ``master`` is given, stock ids.

        A violation raises ``ConstraintError``, which aborts the transaction. If not ``strict``, it is logged and counted instead.
        """
        part = self._write(table, rows, is_upsert=False)
        has_constraints = (
            table.key or table.also_unique or table.max_lengths or master is not None
        )
        if has_constraints and (
            violations := find_constraint_violations(
                self._scan(table, [part]), self.read(table), table, master
            )
        ):
            message = f"{table.name}: {'; '.join(violations)}"
            if strict:
                raise ConstraintError(message)
            log.warning(message)
            self.report(**{f"{table.name}_rules_broken": len(violations)})
        return self._add(table, part)

    def upsert(
        self, table: Table, rows: DataFrame, rebalance: bool = True
    ) -> WriteResult:
        """Insert ``rows``, replacing stored rows with the same key. ``rows`` must have at most one row per key.

        Disable ``rebalance`` if each task already holds rows for only a few of the table's partitions.
        """
        return self._add(
            table, self._write(table, rows, is_upsert=True, rebalance=rebalance)
        )

    def report(self, **counts: int) -> None:
        """Record metrics to be logged and saved in the manifest on commit."""
        self.manifest.counts.update(counts)

    def _declare(self, table: Table, schema: StructType) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "key": table.key,
            "newest_by": table.newest_by,
        }
        self.manifest.tables[table.name] = metadata

    def _write(
        self, table: Table, rows: DataFrame, is_upsert: bool, rebalance: bool = True
    ) -> Part:
        if table.schema is not None:
            rows = conform_to_schema(rows, table)
        output_df = rows
        partition_cols = [PARTITION_COLUMN] if table.partitioned_by else []
        if partition_cols:
            output_df = rows.withColumn(PARTITION_COLUMN, expr(table.partitioned_by))
        if partition_cols and rebalance:
            # Rebalancing writes a few large files per partition, not a small one per task, and splits skewed partitions.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        if table.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, *table.sorted_by
            )
        part = Part(
            folder=f"{table.name}-{uuid.uuid4().hex}",
            rows=0,
            is_upsert=is_upsert,
            is_partitioned=any(partition_cols),
        )
        observation = Observation()
        output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._path(part), partitionBy=partition_cols
        )
        part["rows"] = observation.get["rows"]
        self._declare(table, table.schema or rows.schema)
        return part

    def _add(self, table: Table, part: Part) -> WriteResult:
        parts = self.manifest.parts.setdefault(table.name, [])
        if part["rows"]:
            parts.append(part)
        if len(parts) > MAX_PARTS:
            # Compact a part only once newer parts total at least as many rows, so small batches don't rewrite a large base.
            candidate_starts = (
                i
                for i, older_part in enumerate(parts)
                if older_part["rows"] <= _rows(parts[i + 1 :])
            )
            start = next(candidate_starts, len(parts) - 2)
            is_upsert = any(newer_part["is_upsert"] for newer_part in parts[start:])
            parts[start:] = [
                self._write(table, self._merge(table, parts[start:]), is_upsert)
            ]
        return WriteResult(self._scan(table, [part]), part["rows"])


def _rows(parts: list[Part]) -> int:
    return sum(part["rows"] for part in parts)


class Store:
    """A table store located at ``root``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self.spark, self.root, self._current_manifest())

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically when the block exits, unless it raises."""
        manifest = self._current_manifest()
        manifest.version += 1
        manifest.counts = {}
        yield Transaction(self.spark, self.root, manifest)

        temp_path = f"{self.root}/manifests/draft-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(asdict(manifest)))
        self._files.move(temp_path, self._manifest_path(manifest.version))
        log.info(
            "Published version %d of %s %s",
            manifest.version,
            self.root,
            manifest.counts or "",
        )

    def unused_folders(self) -> list[str]:
        """List directories that no current table references, for a retention job to delete while no other job runs."""
        snapshot = self.snapshot()
        data_path = f"{self.root}/data"
        referenced_paths = {
            folder
            for name in snapshot.manifest.tables
            for folder in snapshot.folders(Table(name))
        }
        existing_names = (
            self._files.names(data_path) if self._files.exists(data_path) else []
        )
        return sorted(
            {f"{data_path}/{name}" for name in existing_names} - referenced_paths
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _current_manifest(self) -> Manifest:
        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        # Versions are contiguous, so exponential search avoids listing a long-running stream's thousands of manifests.
        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(self._files.read_text(self._manifest_path(version)))
        )
