"""A table hash-partitioned by run key, so individual runs can be read without a full scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from yearloom.sources.datasets import Dataset
from yearloom.vocabulary import RUN_KEY

LEAST_PARTS, MOST_PARTS = 16, 1 << 16

_BUCKET_COLUMN = "run_part"


def write_run_lookup(
    dataset: Dataset, df: DataFrame, num_buckets: float, **metadata: object
) -> None:
    """Overwrite ``dataset`` with ``df`` in roughly ``num_buckets`` buckets. Skewed buckets are split across tasks."""
    num_buckets = min(max(math.ceil(num_buckets), LEAST_PARTS), MOST_PARTS)
    bucketed_df = (
        df.withColumn(_BUCKET_COLUMN, _run_bucket(num_buckets))
        .hint("rebalance", _BUCKET_COLUMN)
        .sortWithinPartitions(_BUCKET_COLUMN, *RUN_KEY)
    )
    dataset.write(bucketed_df, _BUCKET_COLUMN, parts=num_buckets, **metadata)


class RunLookup:
    """A snapshot of the latest version written by ``write_run_lookup``, unaffected by later writes."""

    def __init__(self, dataset: Dataset):
        manifest = dataset.marker()
        self._spark = dataset.spark
        self._parts = manifest["parts"]
        schema = StructType.fromJson(manifest["schema"])
        self._schema = StructType(
            [field for field in schema if field.name != _BUCKET_COLUMN]
        )
        self._folders = {
            int(path.rpartition("=")[2]): str(dataset.location / path)
            for path in manifest["folders"]
        }

    def around(self, runs: DataFrame) -> DataFrame:
        """Return all rows in the buckets that contain ``runs``. Other bucket directories are not listed or read."""
        buckets = runs.select(_run_bucket(self._parts)).distinct().collect()
        bucket_dirs = [
            self._folders[bucket] for (bucket,) in buckets if bucket in self._folders
        ]
        if not bucket_dirs:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*bucket_dirs)


def _run_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(*RUN_KEY), lit(num_buckets)).cast("int")
