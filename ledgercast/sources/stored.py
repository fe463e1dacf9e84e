"""State storage for incremental jobs: versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, and an append can fail
partway through. Each write therefore goes to a new ``table_version=N`` directory and is committed
by a marker file containing its schema. An interrupted write leaves the table unchanged, and a job
can read a table while writing its next version. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgercast.columns import quoted
from ledgercast.operators.relational import get_latest_per_key
from ledgercast.runtime import resolve_hadoop_path, materialize

# Compact a keyed table when a read would otherwise have to merge more versions than this.
MAX_VERSIONS = 24

_VERSION_COLUMN = "table_version"
# Commit markers record whether a version is a full snapshot or a set of incremental changes.
_SNAPSHOT_COMMIT_MARKER = "_COMMITTED_WHOLE"
_INCREMENTAL_COMMIT_MARKER = "_COMMITTED_CHANGES"


class VersionedTable:
    """A versioned table stored at ``path``. Rows are upserted on ``keys``, which must be non-null,
    or appended if no keys are given. ``partition_by`` names a low-cardinality key column, so that
    filters on it benefit from partition pruning."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str = "",
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = partition_by

    def versions(self, before: int | None = None) -> list[int]:
        """Return the active versions, oldest first: the latest snapshot and all later commits."""
        markers = {
            v: kind
            for v, kind in self._markers().items()
            if before is None or v < before
        }
        start = max(
            (v for v, kind in markers.items() if kind == _SNAPSHOT_COMMIT_MARKER),
            default=0,
        )
        return sorted(v for v in markers if v >= start)

    def exists(self, before: int | None = None) -> bool:
        return bool(self.versions(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just ``before`` the given version."""
        versions = self.versions(before)
        if not versions:
            raise FileNotFoundError(f"No table is stored in {self.path}")
        if not self.keys or len(versions) == 1:
            return self._scan(versions).drop(_VERSION_COLUMN)
        changes_df = get_latest_per_key(
            self._scan(versions[1:]), self.keys, [_VERSION_COLUMN]
        )
        return self._merged(self._scan(versions[:1]), changes_df).drop(_VERSION_COLUMN)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows of a single commit, which holds either changes or a full snapshot."""
        return self._scan([version]).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the new version."""
        return self._commit(rows, None, _SNAPSHOT_COMMIT_MARKER)

    def add(self, rows: DataFrame, version: int | None = None) -> int:
        """Append or upsert ``rows`` incrementally and return the committed version.

        Pass a batch ID as ``version`` to make the write idempotent: a retry overwrites the earlier
        attempt instead of duplicating its rows. During the retry, readers see the table as it was
        before that batch.
        """
        if self.keys and len(self.versions(before=version)) >= MAX_VERSIONS:
            snapshot_df = self._merged(self.read(before=version), materialize(rows))
            return self._commit(snapshot_df, version, _SNAPSHOT_COMMIT_MARKER)
        return self._commit(rows, version, _INCREMENTAL_COMMIT_MARKER)

    def superseded(self) -> list[str]:
        """Return the directories of versions that are no longer active.

        They are retained because readers may still be using them; the table owner must expire them.
        """
        return [
            self._folder(v)
            for v in sorted(self._markers().keys() - set(self.versions()))
        ]

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        latest = versions[-1]
        fs, marker_path = resolve_hadoop_path(
            self.spark, self._marker(latest, self._markers()[latest])
        )
        with closing(fs.open(marker_path)) as stream:
            schema = StructType.fromJson(json.loads(stream.readAllBytes())).add(
                _VERSION_COLUMN, "long"
            )
        version_dirs = [self._folder(version) for version in versions]
        df = self.spark.read.load(version_dirs, "parquet", schema, basePath=self.path)
        return df.selectExpr(*map(quoted, schema.names))

    def _commit(self, rows: DataFrame, version: int | None, kind: str) -> int:
        if version is None:
            version = max(self._markers(), default=-1) + 1
        column = self.partition_by
        writer = (
            rows.hint("rebalance", column).write.partitionBy(column)
            if column
            else rows.write
        )
        writer.options(partitionOverwriteMode="static").parquet(
            self._folder(version), "overwrite"
        )
        fs, pending_path = resolve_hadoop_path(
            self.spark, self._marker(version, "_PENDING")
        )
        with closing(fs.create(pending_path)) as stream:
            stream.write(rows.schema.json().encode())
        if not fs.rename(
            pending_path,
            resolve_hadoop_path(self.spark, self._marker(version, kind))[1],
        ):
            raise OSError(f"Could not commit {self._folder(version)}")
        return version

    def _markers(self) -> dict[int, str]:
        fs, pattern = resolve_hadoop_path(self.spark, self._marker("*", "_COMMITTED_*"))
        paths = [status.getPath().toString() for status in fs.globStatus(pattern) or ()]
        commits = (
            path.rpartition(f"{_VERSION_COLUMN}=")[2].split("/") for path in paths
        )
        return {int(version): kind for version, kind in commits}

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def _marker(self, version: int | str, kind: str) -> str:
        return f"{self._folder(version)}/{kind}"
