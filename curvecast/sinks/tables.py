"""Versioned outputs with atomic commits.

Every write goes to a new folder and is then committed through a small numbered manifest. Readers use
the latest manifest, so an interrupted run leaves the previous result intact and can safely be restarted.
Superseded folders are retained because they may still have readers; :meth:`VersionedOutput.unused_folders` lists
them for cleanup. Each output supports only one writer at a time.
"""

import bisect
import json
import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curvecast.filesystem import HadoopPath
from curvecast.operators.versions import get_latest_records
from curvecast.session import checkpoint

# Compaction merges this many parts of one generation into one part of the next. After n writes a table has
# O(log n) parts, and each row has been rewritten O(log n) times.
PARTS_PER_MERGE = 8

# Target number of keys per bucket folder in each part. The bucket count is capped to keep listing feasible.
KEYS_PER_BUCKET = 256
MAX_BUCKETS = 2**20

# On-disk bytes combined per task. Narrow rows take about 20 times as much space in the task's hash table.
BYTES_PER_COMBINE = 8 * 2**20

# Tombstone column that marks a key as deleted.
_DELETED = "_deleted"

CommitMarker = int | str | dict | None


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class VersionedOutput:
    """An output path whose latest manifest lists the active folders.

    An instance sees a snapshot of the output from when it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = HadoopPath(spark, f"{path}/_manifests")
        latest = self._newest_version()
        self._manifest = (
            json.loads(self._log.read(_manifest_name(latest)))
            if latest
            else {"version": 0, "parts": []}
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest["version"]

    def exists(self) -> bool:
        return self.version > 0

    def folders(self) -> list[str]:
        """Return the active folders, oldest first."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return [self._folder(part) for part in self._manifest["parts"]]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and aborted writes, excluding any write in progress."""
        active_names = {part["name"] for part in self._manifest["parts"]}
        names = (
            set(HadoopPath(self.spark, self.path).matches("v[0-9]*-????????"))
            - active_names
        )
        return sorted(
            f"{self.path}/{name}" for name in names if int(name[1:-9]) <= self.version
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        upper = 1
        while self._log.has(_manifest_name(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect.bisect_left(
            candidates, True, key=lambda n: not self._log.has(_manifest_name(n))
        )

    def _folder(self, part: dict) -> str:
        return f"{self.path}/{part['name']}"

    def _new_part(self, generation: int = 0) -> dict:
        return {
            "name": f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}",
            "generation": generation,
        }

    def _commit(self, **changes) -> None:
        manifest = self._manifest | changes | {"version": self.version + 1}
        self._log.create(_manifest_name(manifest["version"]), json.dumps(manifest))
        self._manifest = manifest


class FileSet(VersionedOutput):
    """A folder of exported files that is replaced atomically on every run."""

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to populate a new folder, then commit the folder and return its path."""
        part = self._new_part()
        write_fn(self._folder(part))
        self._commit(parts=[part])
        return self.folder()

    def folder(self) -> str:
        return self.folders()[0]


class Table(VersionedOutput):
    """A Parquet table that can be overwritten or appended to in parts.

    The cost of an append depends only on the new rows. ``combine`` reduces the rows of several parts to one per
    key, for example by keeping the latest or by summing; it must be associative. With ``bucket_by``, each part
    is hash-partitioned on that column, with a bucket count based on its size. Looking up a few values reads only
    their buckets, so the cost scales with the number of values rather than the size of the table.

    Pass the ``keys`` that ``combine`` groups by to keep the work per task bounded as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        bucket_by: str | None = None,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._combine, self._keys = combine, keys
        self._bucket_by = self._manifest.get("bucket_by", bucket_by)

    @property
    def mark(self) -> CommitMarker:
        """Writer-defined metadata, such as an input offset, committed atomically with the rows."""
        return self._manifest.get("mark")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all rows, or those whose key columns match a row of ``only``."""
        if self._manifest.get("is_combined") and not self._combine:
            raise ValueError(
                f"{self.path} holds changes by key; open it with the class that wrote it"
            )
        return self._read(self._folders_for(only), only)

    def replace(self, df: DataFrame, mark: CommitMarker = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(df, [], mark=mark)

    def add(self, df: DataFrame, mark: CommitMarker = None) -> DataFrame:
        """Append ``df``, which must already be combined by key, and return the written rows."""
        written = self._write(
            df, self._manifest["parts"], mark=self.mark if mark is None else mark
        )
        self._merge_small_parts()
        return written

    def follow(
        self, journal: "Journal", aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate the journal's unprocessed rows and append the result, counting each row exactly once."""
        self.add(
            aggregate_fn(journal.read(after_version=self.mark or 0)),
            mark=journal.version,
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._bucket_by), F.lit(num_buckets))

    def _folders_for(self, only: DataFrame | None) -> list[str]:
        """Return the folders that may contain rows matching ``only``.

        Bucket counts are powers of two, so every part's bucket ids can be derived from those of the largest count.
        """
        counts = [part.get("buckets", 1) for part in self._manifest["parts"]]
        if (
            only is None
            or self._bucket_by not in only.columns
            or max(counts, default=1) == 1
        ):
            return self.folders()
        bucket_ids = only.agg(F.collect_set(self._bucket(max(counts)))).first()[0]
        paths = []
        for folder, num_buckets in zip(self.folders(), counts):
            names = sorted({f"_bucket={bucket % num_buckets}" for bucket in bucket_ids})
            bucket_paths = (
                f"{folder}/{name}"
                for name in filter(HadoopPath(self.spark, folder).has, names)
            )
            paths += [folder] if len(names) == num_buckets else bucket_paths
        return paths

    def _read(self, folders: list[str], only: DataFrame | None = None) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"])
        df = self.spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if self._combine and len(folders) > 1:
            df = self._combine(
                self._dealt_by_key(df, folders) if self._keys and only is None else df
            )
        return df.select(*schema.names)

    def _dealt_by_key(self, df: DataFrame, folders: list[str]) -> DataFrame:
        """Repartition by key to about ``BYTES_PER_COMBINE`` per task, if that needs more tasks than there are cores.

        Keys are unique within a part, so map-side aggregation would hold a whole input split in memory for
        no benefit, and no key can cause skew.
        """
        num_tasks = math.ceil(
            sum(HadoopPath(self.spark, folder).size() for folder in folders)
            / BYTES_PER_COMBINE
        )
        return (
            df.repartition(num_tasks, *self._keys)
            if num_tasks > self.spark.sparkContext.defaultParallelism
            else df
        )

    def _write(
        self, df: DataFrame, kept: list[dict], generation: int = 0, **metadata
    ) -> DataFrame:
        part = self._new_part(generation)
        if self._bucket_by:
            df = checkpoint(df)
            num_keys = df.agg(F.approx_count_distinct(self._bucket_by)).first()[0]
            part["buckets"] = min(
                2 ** (num_keys // KEYS_PER_BUCKET).bit_length(), MAX_BUCKETS
            )
        writer = df.write
        if part.get("buckets", 1) > 1:
            bucketed = df.withColumn("_bucket", self._bucket(part["buckets"])).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed.write.partitionBy("_bucket")
        writer.parquet(self._folder(part))
        layout = {
            "schema": df.schema.jsonValue(),
            "is_combined": bool(self._combine),
            "bucket_by": self._bucket_by,
        }
        self._commit(parts=[*kept, part], **layout, **metadata)
        return self._read([self._folder(part)])

    def _merge_small_parts(self) -> None:
        while len(parts := self._manifest["parts"]) >= PARTS_PER_MERGE:
            older_parts, parts_to_merge = (
                parts[:-PARTS_PER_MERGE],
                parts[-PARTS_PER_MERGE:],
            )
            if parts_to_merge[0]["generation"] != parts_to_merge[-1]["generation"]:
                return
            df = self._read([self._folder(part) for part in parts_to_merge])
            if not older_parts and _DELETED in df.columns:
                # Tombstones can be dropped because no older part remains that could contain the deleted keys.
                df = df.filter(~F.col(_DELETED))
            self._write(df, older_parts, parts_to_merge[0]["generation"] + 1)


def _with_next_version(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``_version`` column with the version of the table's next commit."""
    return df.withColumn("_version", F.lit(table.version + 1).cast("bigint"))


class KeyedTable:
    """A table with one row per key and last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ):
        self._parts = Table(
            spark,
            path,
            lambda df: get_latest_records(df, keys, "_version"),
            bucket_by,
            keys,
        )

    @property
    def version(self) -> int:
        return self._parts.version

    @property
    def mark(self) -> CommitMarker:
        return self._parts.mark

    def exists(self) -> bool:
        return self._parts.exists()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all rows, or those whose key columns match a row of ``only``."""
        return self._alive(self._parts.read(only))

    def upsert(
        self, df: DataFrame, delete: DataFrame | None = None, mark: CommitMarker = None
    ) -> DataFrame:
        """Upsert ``df``, delete the keys in ``delete`` (which must not be in ``df``), and return the written rows."""
        changes = df.withColumn(_DELETED, F.lit(False))
        if delete is not None:
            changes = changes.unionByName(
                delete.withColumn(_DELETED, F.lit(True)), allowMissingColumns=True
            )
        return self._alive(
            self._parts.add(_with_next_version(changes, self._parts), mark)
        )

    def replace(self, df: DataFrame, mark: CommitMarker = None) -> None:
        """Overwrite the table with ``df``."""
        self._parts.replace(
            _with_next_version(df.withColumn(_DELETED, F.lit(False)), self._parts), mark
        )

    @staticmethod
    def _alive(df: DataFrame) -> DataFrame:
        return df.filter(~F.col(_DELETED)).drop("_version", _DELETED)


class Journal:
    """An append-only table that stores each id once, even with duplicate or late deliveries."""

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        self._parts = Table(spark, path)
        self._id = id_column

    @property
    def version(self) -> int:
        return self._parts.version

    def exists(self) -> bool:
        return self._parts.exists()

    def read(self, after_version: int = 0) -> DataFrame:
        """Return the rows appended after the given version."""
        return (
            self._parts.read()
            .filter(F.col("_version") > after_version)
            .drop("_version")
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated rows whose id is not in the journal. Rows with the same id must be identical.

        Ids are sequence numbers, so Parquet statistics let the scan skip files outside the input's id range.
        """
        if not self.exists():
            return df.distinct()
        min_id, max_id = df.agg(F.min(self._id), F.max(self._id)).first()
        return df.distinct().join(
            self.read().filter(F.col(self._id).between(min_id, max_id)),
            self._id,
            "left_anti",
        )

    def append(self, df: DataFrame) -> None:
        """Append rows derived from the output of :meth:`unseen`."""
        self._parts.add(_with_next_version(df, self._parts))
