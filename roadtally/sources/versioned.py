"""Versioned Parquet tables with atomic commits.

A version is visible only once its commit marker exists, so an interrupted writer never exposes a partial write.
Committed versions are not rewritten, so replaying a batch is idempotent. Committed files are immutable.
Each table supports one writer at a time, which must number its versions consecutively from 0.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.errors import MissingInputError
from roadtally.sources import folders

TOMBSTONE_COLUMN = "is_removed"
COMPACTION_INTERVAL = 32
_COMMIT_MARKER = "_COMMITTED"


def month_partition(time_column: str) -> Column:
    """Return the monthly partition value (``yyyy-MM``) for ``time_column``."""
    return F.date_format(F.to_date(time_column), "yyyy-MM")


class Journal:
    """An append-only table containing the rows of all committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def next_version(self) -> int:
        """Return the first uncommitted version, starting from the ``_NEXT`` hint to avoid listing all versions."""
        version = int(folders.read_text_file(self.spark, f"{self.path}/_NEXT") or 0)
        while self._is_committed(version):
            version += 1
        return version

    def append(self, frame: DataFrame, version: int) -> DataFrame:
        """Commit ``frame`` as ``version`` unless it is already committed, and return that version's stored rows."""
        if not self._is_committed(version):
            if version != self.next_version():
                raise ValueError(f"Version {version} would leave a gap in {self.path}")
            self._write(frame, version)
            folders.write_text_file(
                self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
            )
            folders.write_text_file(self.spark, f"{self.path}/_NEXT", str(version + 1))
        return self._scan([self._folder(version)], frame.schema)

    def read(self) -> DataFrame:
        """Read all committed rows, each with its ``version``."""
        return self.spark.read.option("basePath", self.path).parquet(
            *self._all_folders()
        )

    def _write(self, frame: DataFrame, version: int) -> None:
        frame.write.parquet(self._folder(version), mode="overwrite")

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _all_folders(self) -> list[str]:
        return [self._folder(version) for version in range(self._last_version() + 1)]

    def _last_version(self) -> int:
        if not (next_version := self.next_version()):
            raise MissingInputError(f"Nothing has been committed to {self.path}")
        return next_version - 1

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _is_committed(self, version: int) -> bool:
        return folders.exists(self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}")


class PartitionedJournal(Journal):
    """A journal with partition pruning: selected partitions can be read without listing or opening the others.

    Each version stores a manifest of the folders in every partition. When an append brings a partition to
    ``compact_every`` folders, only that partition is passed through ``condense`` and compacted into one folder.
    Appended rows are shuffled by partition unless they are already ``clustered``, with few partitions per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None,
        order: Sequence[str] = (),
        condense: Callable[[DataFrame], DataFrame] = lambda frame: frame,
        compact_every: int = COMPACTION_INTERVAL,
        clustered: bool = False,
    ):
        super().__init__(spark, path)
        self.partition = partition
        self.order = order
        self.condense = condense
        self.compact_every = compact_every
        self.clustered = clustered

    def read(self) -> DataFrame:
        return self._scan(
            self._all_folders(),
            StructType.fromJson(self._contents(self._last_version())["schema"]),
        )

    def recall(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read ``partitions`` (default: all) as of ``version`` (default: latest), including each row's version."""
        manifest = self._contents(self._last_version() if version is None else version)
        partition_names = manifest["folders"] if partitions is None else partitions
        paths = [
            f"{self.path}/{folder}"
            for name in partition_names
            for folder in manifest["folders"].get(name, [])
        ]
        return self._scan(paths, StructType.fromJson(manifest["schema"]))

    def partitions(self, version: int | None = None) -> list[str]:
        return list(
            self._contents(self._last_version() if version is None else version)[
                "folders"
            ]
        )

    def partitions_of(self, version: int) -> list[str]:
        """List the partitions that ``version`` added rows to."""
        paths = folders.matching_paths(self.spark, f"{self._folder(version)}/part=*")
        return [path.rpartition("=")[2] for path in paths]

    def _write(self, frame: DataFrame, version: int) -> None:
        frame = frame.withColumn("version", F.lit(version))
        self._write_partitions(frame, self._folder(version), self.clustered)
        live_folders = self._contents(version - 1)["folders"] if version else {}
        for name in self.partitions_of(version):
            live_folders.setdefault(name, []).append(f"version={version}/part={name}")

        to_compact = [
            name
            for name, paths in live_folders.items()
            if len(paths) >= self.compact_every
        ]
        if to_compact:
            uncompacted = self._scan(
                [
                    f"{self.path}/{folder}"
                    for name in to_compact
                    for folder in live_folders[name]
                ],
                frame.schema,
            )
            self._write_partitions(
                self.condense(uncompacted), f"{self.path}/compacted={version}"
            )
            for name in to_compact:
                folder = f"compacted={version}/part={name}"
                live_folders[name] = (
                    [folder]
                    if folders.exists(self.spark, f"{self.path}/{folder}")
                    else []
                )
        manifest_json = json.dumps(
            {"schema": frame.schema.jsonValue(), "folders": live_folders}
        )
        folders.write_text_file(
            self.spark, f"{self._folder(version)}/_CONTENTS", manifest_json
        )

    def _write_partitions(
        self, frame: DataFrame, folder: str, clustered: bool = False
    ) -> None:
        if self.partition is None:
            frame = frame.withColumn("part", F.lit("all"))
        else:
            frame = frame.withColumn("part", self.partition)
            frame = (
                frame if clustered else frame.hint("rebalance", "part")
            ).sortWithinPartitions("part", *self.order)
        frame.write.parquet(folder, mode="overwrite", partitionBy="part")

    def _contents(self, version: int) -> dict:
        return json.loads(
            folders.read_text_file(self.spark, f"{self._folder(version)}/_CONTENTS")
        )


class KeyedTable:
    """A merge-on-read table with upserts: reads return the latest version of each key.

    An upsert writes only the changed rows. The ``partition`` expression must be derived from the keys; it lets
    reads and compaction skip unrelated partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: Column | None = None,
        compact_every: int = COMPACTION_INTERVAL,
        clustered: bool = False,
    ):
        self.keys = list(keys)
        self.changes = PartitionedJournal(
            spark,
            f"{path}/changes",
            partition,
            keys,
            self._standing,
            compact_every,
            clustered,
        )

    def next_version(self) -> int:
        return self.changes.next_version()

    def exists(self) -> bool:
        return self.next_version() > 0

    def upsert(self, updates: DataFrame, version: int | None = None) -> DataFrame:
        """Insert or replace rows by key, or delete them where the ``is_removed`` column is true."""
        if TOMBSTONE_COLUMN not in updates.columns:
            updates = updates.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        return self.changes.append(
            updates, self.next_version() if version is None else version
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda frame: frame,
    ) -> DataFrame:
        """Read the latest row per key, excluding deleted keys. ``key_filter`` runs before versions are ranked."""
        changes = key_filter(self.changes.recall(partitions))
        current_rows = (
            self._standing(changes)
            if self.next_version() > 1
            else changes.filter(~F.col(TOMBSTONE_COLUMN))
        )
        return current_rows.drop("version", TOMBSTONE_COLUMN)

    def _standing(self, changes: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        return (
            changes.withColumn("age", F.row_number().over(key_window))
            .filter(f"age = 1 AND NOT {TOMBSTONE_COLUMN}")
            .drop("age")
        )
