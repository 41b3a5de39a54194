"""Partitioned Parquet tables with atomic commits and snapshot isolation for readers.

Spark can't overwrite a folder that it is reading from, and an interrupted overwrite loses data.
Instead, each commit writes its rows to a new folder and then adds a small manifest that lists the
current folders of every partition. Readers see the previous version until the manifest appears.

    <path>/data/<commit id>/part=<value>/*.parquet
    <path>/manifests/<version>.json

Writes don't read existing rows. Compaction is size-tiered: only folders of similar size are merged,
so a row is rewritten a logarithmic number of times and small writes never touch a large folder.

A table supports one writer at a time. Files are never deleted; see ``superseded_folders``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rentmart.operators.duplicates import get_latest_per_key
from rentmart.operators.joins import fits_in_memory, join_null_safe
from rentmart.sources.filesystem import Folder

DEFAULT_BUCKETS = 8
FOLDERS_PER_MERGE = 4
MANIFEST_NAME = "{:012d}.json"
UNPARTITIONED = "nothing"
WRITE_VERSION_COLUMN = "written_in_version"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec. ``is_fine`` means too many partitions for each task to write them all."""

    name: str
    value: Column
    is_fine: bool = False


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Hash-partition by ``key`` into ``num_buckets`` buckets."""
    bucket = pmod(xxhash64(key), lit(num_buckets))
    return Partitioning(f"{key} in {num_buckets} buckets", bucket, is_fine=True)


def partition_by_value(column: str) -> Partitioning:
    """Partition by a low-cardinality string column, hex-encoded to be safe on any file system."""
    return Partitioning(column, concat(lit("x"), F.hex(column)))


@dataclass
class Manifest:
    """Metadata for a table version: the folders of each partition and of the last micro-batch."""

    partitioned_by: str
    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int | None = None
    batch_folders: list[str] = field(default_factory=list)


class VersionedTable:
    """A versioned table at ``path``, unpartitioned unless ``by`` gives a partition spec.

    Pass a ``batch_id`` to make streaming writes idempotent. A stream only replays its last
    micro-batch, so a commit with the same id as the previous one is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by or Partitioning(UNPARTITIONED, lit(UNPARTITIONED))
        self._manifests = Folder(spark, f"{path}/manifests")
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._known_version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        if (stored_spec := self._manifest().partitioned_by) != self.by.name:
            raise ValueError(
                f"{path} is partitioned by {stored_spec}, not by {self.by.name}"
            )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the result."""
        return self._read_parts(self._manifest().parts.values())

    def read_matching(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read the current rows that match ``rows`` on ``columns``, pruning other partitions.

        ``columns`` must determine the partition.
        """
        partition_folders = self._manifest().parts
        lookup_keys = rows.select(*columns)
        if not partition_folders:
            return self.read()
        parts = lookup_keys.select(self.by.value.cast("string")).distinct().collect()
        candidates = self._read_parts(
            [partition_folders[part] for (part,) in parts if part in partition_folders]
        )
        return join_null_safe(candidates, lookup_keys, columns, "left_semi")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._commit(rows, replaced=set(chain(*self._manifest().parts.values())))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows``, compact if needed, and return the appended rows as stored."""
        new_folders = self._commit(rows, batch_id=batch_id)
        if to_compact := list(
            filter(None, map(self._due_for_merge, self._manifest().parts.values()))
        ):
            self._commit(self._read_parts(to_compact), replaced=set(chain(*to_compact)))
        return self._read_folders(new_folders).drop(WRITE_VERSION_COLUMN)

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version doesn't reference.

        A retention job may delete them while no job is writing or reading an older version.
        """
        manifest = self._manifest()
        referenced_folders = set(
            chain(manifest.batch_folders, *manifest.parts.values())
        )
        return [
            f"{self.path}/{folder}"
            for commit_id in Folder(self.spark, f"{self.path}/data").names()
            for folder in self._written_parts(f"data/{commit_id}").values()
            if folder not in referenced_folders
        ]

    def _manifest(self) -> Manifest:
        while self._manifests.holds(MANIFEST_NAME.format(self._known_version + 1)):
            self._known_version += 1
        if self._known_version == 0:
            return Manifest(self.by.name)
        manifest_json = self._manifests.read_text(
            MANIFEST_NAME.format(self._known_version)
        )
        return Manifest(**json.loads(manifest_json))

    def _due_for_merge(self, folders: list[str]) -> list[str]:
        """Select the longest suffix whose first folder is no larger than the rest combined."""
        if len(folders) < FOLDERS_PER_MERGE:
            return []
        sizes = [
            Folder(self.spark, f"{self.path}/{folder}").size() for folder in folders
        ]
        start_indices = range(len(folders) - FOLDERS_PER_MERGE + 1)
        return next(
            (folders[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), []
        )

    def _read_parts(self, parts: Collection[list[str]]) -> DataFrame:
        return self._read_folders(list(chain(*parts))).drop(WRITE_VERSION_COLUMN)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(WRITE_VERSION_COLUMN, "long")
        )
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins on it.
        return df if folders else df.limit(0)

    def _written_parts(self, commit_dir: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.path}/{commit_dir}").names()
        return {
            n.removeprefix("part="): f"{commit_dir}/{n}"
            for n in names
            if n.startswith("part=")
        }

    def _commit(
        self,
        rows: DataFrame,
        replaced: Collection[str] = (),
        batch_id: int | None = None,
    ) -> list[str]:
        """Write ``rows``, commit a new version that includes them, and return their folders.

        Folders in ``replaced`` are dropped from the manifest only for partitions that receive rows.
        """
        manifest = self._manifest()
        commit_dir = f"data/{uuid.uuid4().hex}"
        if batch_id is not None and batch_id == manifest.batch_id:
            # A replayed batch must still be executed so that the stream commits its state.
            rows.write.save(format="noop", mode="append")
            return manifest.batch_folders
        manifest.version += 1
        metadata_cols = {
            WRITE_VERSION_COLUMN: lit(manifest.version).cast("long"),
            "part": self.by.value,
        }
        output = rows.to(self.schema).withColumns(metadata_cols)
        if self.by.is_fine:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output = output.hint("rebalance", "part")
        if self.by.name == UNPARTITIONED:
            output.drop("part").write.parquet(
                f"{self.path}/{commit_dir}/part={UNPARTITIONED}"
            )
        else:
            output.write.partitionBy("part").parquet(f"{self.path}/{commit_dir}")

        new_folders = self._written_parts(commit_dir)
        for part, folder in new_folders.items():
            retained = [
                existing
                for existing in manifest.parts.get(part, [])
                if existing not in replaced
            ]
            manifest.parts[part] = [*retained, folder]
        if batch_id is not None:
            manifest.batch_id, manifest.batch_folders = batch_id, list(
                new_folders.values()
            )
        manifest_json = json.dumps(asdict(manifest))
        self._manifests.add_text(MANIFEST_NAME.format(manifest.version), manifest_json)
        return list(new_folders.values())


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. ``keys`` must determine the partition.

    An upsert writes only the incoming rows. Rows that share a key across upserts are merged on read
    or during compaction. The last write wins unless ``resolve`` is given, in which case its result
    must not depend on how the rows are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        by: Partitioning | None = None,
    ):
        super().__init__(spark, path, schema, by)
        self.keys = keys
        self.resolve = resolve

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert rows and return them as stored. Keys must be unique unless ``resolve`` is set."""
        return self.append(self.resolve(rows) if self.resolve else rows, batch_id)

    def _read_parts(self, parts: Collection[list[str]]) -> DataFrame:
        base = self._read_folders([folders[0] for folders in parts]).drop(
            WRITE_VERSION_COLUMN
        )
        delta_folders = [folder for folders in parts for folder in folders[1:]]
        if not delta_folders:
            return base
        deltas = self._read_folders(delta_folders)
        if self.resolve is not None:
            return self._resolve_patched(base, deltas.drop(WRITE_VERSION_COLUMN))
        delta_keys = deltas.select(*self.keys)
        latest_deltas = get_latest_per_key(
            deltas, self.keys, WRITE_VERSION_COLUMN
        ).drop(WRITE_VERSION_COLUMN)
        return join_null_safe(base, delta_keys, self.keys, "left_anti").unionByName(
            latest_deltas
        )

    def _resolve_patched(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        """Merge deltas with base rows that match on the first key column; pass the rest through.

        The key prefix has much lower cardinality than the full key (e.g. listings vs. listing
        nights), so it can be broadcast for much larger deltas. ``resolve`` is a no-op for keys
        with a single row.
        """
        key_prefix = self.keys[:1]
        delta_prefixes = deltas.select(*key_prefix).distinct()
        if not fits_in_memory(delta_prefixes):
            # A join would shuffle the entire base just to find the rows that need merging.
            return self.resolve(base.unionByName(deltas))
        matched = join_null_safe(
            base, broadcast(delta_prefixes), key_prefix, "left_semi"
        )
        unmatched = join_null_safe(
            base, broadcast(delta_prefixes), key_prefix, "left_anti"
        )
        return unmatched.unionByName(self.resolve(matched.unionByName(deltas)))
