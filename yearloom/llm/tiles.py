"""Pairwise row comparison within groups, using tiles whose size is independent of the group size.

Each group is hash-partitioned into blocks by row id, and a tile pairs two blocks in one task. Row pairs exist only as
a mask inside that task and are never shuffled. *Passive* rows are compared with active rows but not with each other.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearloom.operators.partitioning import prepare_lookup, spread

TileComparator = Callable[[pa.RecordBatch, np.ndarray], pa.Table]


def compare_in_tiles(
    df: DataFrame,
    group_column: str,
    rows_per_block: int,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Call ``compare(tile, pairs)`` on every tile of ``df``, which must have ``id`` and ``passive`` columns.

    ``pairs[i, j]`` indicates whether to compare rows ``i`` and ``j`` in this tile. Within a group, each pair with at
    least one active row is marked in exactly one tile. The mask has rows only for the tile's first block.
    """
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(table: pa.Table) -> pa.Table:
        tile = to_single_batch(table.sort_by("block"))
        block_ids, (left_block, right_block) = (
            tile["block"].to_numpy(),
            tile["tile"][0].as_py(),
        )
        n_left_rows = np.count_nonzero(block_ids == left_block)
        row_indices = np.arange(len(tile))
        if not n_left_rows:
            return empty_result
        upper_triangle = row_indices > row_indices[:n_left_rows, None]
        return compare(
            tile,
            (
                upper_triangle
                if left_block == right_block
                else upper_triangle & (row_indices >= n_left_rows)
            ),
        )

    tiles_df = spread(
        _replicate_to_tiles(df, group_column, rows_per_block), [group_column, "tile"]
    )
    return tiles_df.groupBy(group_column, "tile").applyInArrow(compare_tile, schema)


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _replicate_to_tiles(
    df: DataFrame, group_column: str, rows_per_block: int
) -> DataFrame:
    """Replicate each row once for every tile it belongs to.

    Active blocks are numbered first. The first passive block is added to the diagonal tiles, which pair an active
    block with itself, so that a small group fits in a single tile.
    """
    block_counts_df = df.groupBy(group_column).agg(
        ceil(count_if(~col("passive")) / rows_per_block).alias("active_blocks"),
        ceil(count_if("passive") / rows_per_block).alias("passive_blocks"),
    )
    block_expr = "IF(passive, active_blocks + pmod(xxhash64(id), passive_blocks), pmod(xxhash64(id), active_blocks))"
    partners_expr = "sequence(0, active_blocks - 1 + IF(passive, 0, passive_blocks))"
    tile_expr = "IF(block = active_blocks, array(partner, partner), sort_array(array(block, partner)))"
    return (
        df.join(
            prepare_lookup(block_counts_df.where("active_blocks > 0")), group_column
        )
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner", explode(expr(f"array_remove({partners_expr}, active_blocks)"))
        )
        .select(*df.columns, "block", expr(tile_expr).alias("tile"))
    )
