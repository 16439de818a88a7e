"""Pack chunks of documents into one row each, for operators that compute corpus-wide counts and join them back.

A *block* stores its texts dictionary-encoded against its distinct keys. Only those keys are counted and looked up, so
even the most frequent key in the corpus costs one row per block, and no count table has to be broadcast.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearloom.llm.batches import to_list_array, iter_text_chunks
from yearloom.llm.frames import limit_batch_bytes
from yearloom.session import get_partition_count, release_unused_resources
from yearloom.sources.scratch import stage

Block = dict[str, Any]

_TASKS_PER_PARTITION = 8


def build_text_blocks(
    texts_df: DataFrame,
    build_block: Callable[[pa.RecordBatch], Block],
    schema: str,
    block_bytes: int,
    materialize: Callable = stage,
) -> DataFrame:
    """Use ``build_block`` to turn each chunk of about ``block_bytes`` of ``text`` into one row with a ``block`` id.

    Arrays become list columns. Block ids depend on the partitioning, so they are materialized immediately.
    """
    release_unused_resources(texts_df.sparkSession)
    limit_batch_bytes(texts_df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def batches_to_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, block_bytes):
            yield pa.record_batch(
                {
                    name: _to_arrow_cell(value)
                    for name, value in build_block(chunk).items()
                }
            ).cast(arrow_schema)

    blocks_df = texts_df.mapInArrow(batches_to_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    return materialize(blocks_df, large_rows=True)


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], dict[str, Any]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block to produce the output columns. List columns are passed to it as Arrow arrays."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(
                    func({name: _from_arrow_cell(cell) for name, cell in row.items()})
                ).cast(arrow_schema)
                pa.default_memory_pool().release_unused()

    return blocks_df.mapInArrow(map_batches, schema)


def repartition_by_heavy_key(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Repartition by a key with about ``num_keys`` values, each representing megabytes of data and a second of work.

    With only a few such values per session partition, hash skew would give some tasks three times the mean load.
    """
    return df.repartition(
        min(
            2 * num_keys + 1,
            _TASKS_PER_PARTITION * get_partition_count(df.sparkSession),
        ),
        key,
    )


def explode_entries(blocks_df: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into one row per entry, with its ``block``, its index as ``place``, and its fields."""
    return blocks_df.select("block", posexplode(column).alias("place", "entry")).select(
        "block", "place", "entry.*"
    )


def look_up(
    entries_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Join entries to a lookup table and collect the matches per ``block`` as a struct of ``place`` and value arrays."""
    matched_df = entries_df.select("block", "place", *join_keys).join(
        lookup_df, list(join_keys)
    )
    fields = ["place", *lookup_df.drop(*join_keys).columns]
    grouped_df = matched_df.groupBy("block").agg(
        collect_list(struct(*fields)).alias("found")
    )
    return grouped_df.select(
        "block",
        struct(*(col("found")[field].alias(field) for field in fields)).alias(
            output_column
        ),
    )


def to_dense_array(
    matches: pa.StructScalar | None, field: str, size: int
) -> np.ndarray:
    """Expand one field of a ``look_up`` struct to all ``size`` entries of the block, with 0 where unmatched."""
    values = np.zeros(size, np.int64)
    if matches is not None:
        values[matches["place"].values.to_numpy()] = matches[field].values.to_numpy(
            zero_copy_only=False
        )
    return values


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_cell(value: Any) -> pa.Array:
    return (
        to_list_array([0, len(value)], value)
        if isinstance(value, np.ndarray | pa.Array)
        else pa.array([value])
    )


def _from_arrow_cell(cell: pa.Scalar) -> Any:
    if isinstance(cell, pa.ListScalar):
        return cell.values
    return cell if isinstance(cell, pa.StructScalar) and cell.is_valid else cell.as_py()
