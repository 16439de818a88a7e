"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot read from the path it overwrites.
Instead, every write goes to a new ``edition=N`` version directory and is committed by writing a small manifest last.
Readers use the highest version that has a manifest. If a job fails midway, the previous version remains current,
and no job ever deletes data. Each output supports only one writer at a time.
"""

import json
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from yearloom.operators.partitioning import (
    prepare_lookup,
    broadcast_if_small,
    estimate_lookup_bytes,
)
from yearloom.session import (
    MAX_CONCURRENT_WRITERS,
    DEFAULT_SPARK_CONF,
    default_settings,
)
from yearloom.sources.files import Location

_VERSION_PREFIX = "edition="
_MANIFEST_FILE = "_published.json"
_DELETES_KEY = "deletes_earlier_rows"
_UPSERT_METADATA_KEYS = ("upsert_keys", "before_upserts", "replaced_bytes")

Validator = Callable[[DataFrame], object]


class VersionedDirectory:
    """A directory of versioned outputs in any file format."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.location = Location(spark, path)

    def marker(self) -> dict | None:
        """Return the manifest of the current version, or None if nothing has been published."""
        for version in self._numbers():
            manifest_file = (
                self.location / f"{_VERSION_PREFIX}{version}" / _MANIFEST_FILE
            )
            if manifest_file.exists():
                return json.loads(manifest_file.read_text())
        return None

    def exists(self) -> bool:
        return self.marker() is not None

    def current(self) -> Location:
        """Return the directory of the current version."""
        return self.location / self._required_marker()["edition"]

    def publish(self, write_fn: Callable[[Location], dict | None]) -> Location:
        """Write a new version with ``write_fn``, then commit a manifest with the metadata it returns."""
        version_name = f"{_VERSION_PREFIX}{max(self._numbers(), default=0) + 1}"
        version_dir = self.location / version_name
        metadata = write_fn(version_dir) or {}
        (version_dir / _MANIFEST_FILE).create_text(
            json.dumps({**metadata, "edition": version_name})
        )
        return version_dir

    def _required_marker(self) -> dict:
        manifest = self.marker()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return manifest

    def _numbers(self) -> list[int]:
        version_names = self.location.names(f"{_VERSION_PREFIX}*")
        return sorted(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in version_names),
            reverse=True,
        )


class Dataset(VersionedDirectory):
    """A versioned Parquet dataset.

    The manifest lists the dataset's data directories, so each version writes only new data and references the rest
    from earlier versions. Write methods return the updated dataset and store their ``metadata`` in the manifest.
    The optional ``check`` callback validates the newly written rows and raises to abort the commit.
    """

    def read(self) -> DataFrame:
        manifest = self._required_marker()
        schema = StructType.fromJson(manifest["schema"])
        keys = manifest.get("upsert_keys")
        if not keys:
            return self._scan(manifest["folders"], schema)
        scan_schema = (
            StructType(list(schema))
            .add("edition", "integer")
            .add(_DELETES_KEY, "boolean")
        )
        df = self._scan(manifest["folders"], scan_schema)
        tombstones = (
            df.filter(_DELETES_KEY)
            .groupBy(struct(*keys).alias("key"))
            .agg(F.max("edition").alias("before"))
        )
        is_deleted = (struct(*keys) == col("key")) & (col("edition") < col("before"))
        # A hash join holds only a task's tombstones in memory. A sort-merge join would sort all its rows, many per key.
        tombstones = broadcast_if_small(
            prepare_lookup(tombstones),
            _get_replaced_bytes(manifest),
            otherwise="shuffle_hash",
        )
        active_df = df.filter(col(_DELETES_KEY).isNull()).join(
            tombstones, is_deleted, "left_anti"
        )
        return active_df.select(schema.names)

    def write(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        check: Validator | None = None,
        **metadata: object,
    ) -> DataFrame:
        """Overwrite the entire dataset."""
        return self._commit(rows, partition_by, {**metadata, "folders": []}, check)

    def append(
        self, rows: DataFrame, partition_by: str | None = None, **metadata: object
    ) -> DataFrame:
        """Append ``rows`` to the dataset."""
        return self._commit(
            rows, partition_by, {"folders": [], **(self.marker() or {}), **metadata}
        )

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> DataFrame:
        """Overwrite the partitions listed in ``values``, keeping all others."""
        manifest = self.marker() or {}
        replaced_partitions = {f"{partition_by}={value}" for value in values}
        retained_dirs = [
            path
            for path in manifest.get("folders", [])
            if path.rpartition("/")[2] not in replaced_partitions
        ]
        return self._commit(rows, partition_by, {**manifest, "folders": retained_dirs})

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        partition_by: str | None = None,
        **metadata: object,
    ) -> DataFrame:
        """Delete existing rows that match ``keys_df`` on all its columns, and insert ``rows``.

        Upserts are merge-on-read: only the new rows and tombstones are written, and ``read`` filters out deleted rows
        until ``compact`` drops them permanently. All upserts to a dataset must use the same key columns. Upserts are
        idempotent, which makes this a safe sink for retried jobs.
        """
        manifest = self.marker()
        if manifest is None:
            return self.write(rows, partition_by, **metadata)
        if manifest.get("upsert_keys", keys_df.columns) != keys_df.columns:
            raise ValueError(
                f"{self.location} is keyed by {manifest['upsert_keys']}, not by {keys_df.columns}"
            )
        changes_df = rows.unionByName(
            keys_df.withColumn(_DELETES_KEY, lit(True)), allowMissingColumns=True
        )
        new_manifest = {
            "before_upserts": manifest,
            **manifest,
            "upsert_keys": keys_df.columns,
        }
        new_manifest["replaced_bytes"] = _get_replaced_bytes(
            manifest
        ) + estimate_lookup_bytes(keys_df)
        return self._commit(changes_df, partition_by, new_manifest | metadata)

    def undo_upserts(self) -> None:
        """Roll back all uncompacted upserts by republishing the manifest that preceded them. No data is copied."""
        if base_manifest := (self.marker() or {}).get("before_upserts"):
            self.publish(lambda version_dir: base_manifest)

    def compact(self) -> DataFrame:
        """Rewrite the dataset as a single version that is faster to read and works with any Parquet reader."""
        metadata = {
            key: value
            for key, value in self._required_marker().items()
            if key not in _UPSERT_METADATA_KEYS
        }
        return self.write(self.read(), **metadata)

    def folders(self) -> list[str] | None:
        """Return the Parquet data directories for external tools, or None if there are uncompacted upserts."""
        manifest = self._required_marker()
        return (
            None
            if "upsert_keys" in manifest
            else [str(self.location / path) for path in manifest["folders"]]
        )

    def superseded(self) -> list[str]:
        """Return the paths of older versions that are no longer referenced, for retention cleanup."""
        manifest = self._required_marker()
        referenced_versions = {path.split("/")[0] for path in manifest["folders"]}
        current_version = int(manifest["edition"].removeprefix(_VERSION_PREFIX))
        older_versions = [
            f"{_VERSION_PREFIX}{version}"
            for version in self._numbers()
            if version < current_version
        ]
        return [
            str(self.location / name)
            for name in older_versions
            if name not in referenced_versions
        ]

    def _commit(
        self,
        rows: DataFrame,
        partition_by: str | None,
        metadata: dict,
        check: Validator | None = None,
    ) -> DataFrame:
        """Commit a version containing ``rows`` and the existing directories in ``metadata["folders"]``."""
        schema = StructType(
            [field for field in rows.schema if field.name != _DELETES_KEY]
        )

        def write_version(version_dir: Location) -> dict:
            # An externally created session may lack this setting, so each task would first sort its rows by partition.
            with default_settings(
                rows.sparkSession,
                (
                    {MAX_CONCURRENT_WRITERS: DEFAULT_SPARK_CONF[MAX_CONCURRENT_WRITERS]}
                    if partition_by
                    else {}
                ),
            ):
                rows.write.parquet(str(version_dir), partitionBy=partition_by)
            new_dirs = [version_dir.name]
            if partition_by:
                new_dirs = [
                    f"{version_dir.name}/{name}"
                    for name in version_dir.names(f"{partition_by}=*")
                ]
            if check:
                check(self._scan(new_dirs, schema))
            layout = {
                "folders": metadata["folders"] + new_dirs,
                "schema": schema.jsonValue(),
                "partition_by": partition_by,
            }
            return metadata | layout

        self.publish(write_version)
        return self.read()

    def _scan(self, data_dirs: Sequence[str], schema: StructType) -> DataFrame:
        if not data_dirs:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self.location))
        return reader.parquet(
            *(str(self.location / path) for path in data_dirs)
        ).select(schema.names)


def _get_replaced_bytes(manifest: dict) -> int:
    """Return the estimated size in bytes of uncompacted tombstone keys, or ``sys.maxsize`` if unknown."""
    return manifest.get(
        "replaced_bytes", sys.maxsize if "upsert_keys" in manifest else 0
    )
