"""Tests for interleaved sharding, compared with a global sort in pandas."""

import zlib
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from tests.llm.corpus import create_df, add_conflicting_columns
from tests.tables import load
from yearloom.llm.frames import seeded_uniform
from yearloom.llm.queries import interleaved_shards
from yearloom.llm.sharding import assign_shards, write_shards


def test_shards_follow_fractional_rank_order_and_preserve_source_mix(spark, output_dir):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE string(floor(log2(id))) END"
    df = spark.range(5003).selectExpr("id AS doc_id", f"{source_expr} AS source")
    sharded = assign_shards(
        df.withColumn("draw", seeded_uniform(4, "doc_id")).repartition(5), 7, seed=4
    )
    result = (
        sharded.toPandas().fillna("").sort_values(["shard", "slot"], ignore_index=True)
    )

    by_source = result.groupby("source")["draw"]
    ranked = result.assign(
        fraction=(by_source.rank() - 0.5) / by_source.transform("size")
    )
    assert list(result["doc_id"]) == list(
        ranked.sort_values(["fraction", "source"])["doc_id"]
    )
    assert list(result["slot"]) == list(result.groupby("shard").cumcount())
    assert sorted(result["shard"].value_counts()) == [714] * 2 + [715] * 5
    source_counts = pd.crosstab(result["shard"], result["source"])
    assert (source_counts - source_counts.mean()).abs().max(axis=None) <= 2

    write_shards(sharded, output_dir)
    files = sorted(Path(output_dir, "shard=3").glob("*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == list(result.query("shard == 3")["doc_id"])


def test_edge_case_rows_keep_columns_and_small_input_leaves_empty_shards(spark):
    rows = [
        (1, "a", "x" * 1_000_000),
        (1, "a", ""),
        (None, "a", None),
        (None, None, None),
    ]
    documents = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, source string, text string")
    )
    sharded = assign_shards(documents, 10)
    assert sharded.columns == [*documents.columns, "slot"]
    result = sharded.collect()
    assert sorted((row[:3] for row in result), key=repr) == sorted(rows, key=repr)
    assert sorted((row.shard, row.slot, row.rank) for row in result) == [
        (shard, 0, "mine") for shard in (0, 2, 5, 7)
    ]
    assert assign_shards(documents.limit(0), 10).isEmpty()


def test_report_has_size_and_checksum_for_every_document(spark, sample_dir):
    report = (
        interleaved_shards(spark, sample_dir)
        .toPandas()
        .merge(load(sample_dir, "documents"), how="outer")
    )
    assert list(report["size"]) == [len(text.encode()) + 16 for text in report["text"]]
    assert list(report["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in report["text"]
    ]
    counts = report["shard"].value_counts()
    assert sorted(counts.index) == list(range(40)) and counts.max() - counts.min() <= 1
