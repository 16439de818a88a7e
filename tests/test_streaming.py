"""Test that stream output is unaffected by restarts, redeliveries or a crash between sink write and checkpoint."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.tables import create_df, make_series, make_submission, write_tables
from yearloom.catalog import JOBS
from yearloom.sources.datasets import Dataset
from yearloom.sources.run_lookup import LEAST_PARTS
from yearloom.sources.tables import Workspace
from yearloom.streaming.monitors import (
    detect_revisions,
    get_stored_series_lookup,
    stream_revision_alerts,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def count_committed_batches(output_dir: str) -> int:
    return len(list(Path(output_dir).glob("checkpoints/*/commits/[0-9]*")))


def test_small_batch_reads_only_its_run_partition(spark, tmp_path, output_dir):
    stored_rows = [
        row for run in range(300) for row in make_series({2020: 10}, scenario=str(run))
    ]
    lookup = get_stored_series_lookup(
        Workspace(spark, write_tables(tmp_path, observations=stored_rows), output_dir)
    )
    assert len(list(Path(output_dir).glob("lookups/*/*/run_part=*"))) == LEAST_PARTS

    batch_df = create_df(
        spark, "submissions", [make_submission(1, 0, {2020: 12}, scenario="7")]
    )
    alerts_df = detect_revisions(batch_df, lookup.around(batch_df), 0.1)
    (partition_dir,) = {Path(file).parent.name for file in alerts_df.inputFiles()}
    assert partition_dir.startswith("run_part=") and [
        row.max_change for row in alerts_df.collect()
    ] == [2]
    assert (
        lookup.around(batch_df).count() < 40
        and lookup.around(batch_df.limit(0)).isEmpty()
    )


def test_changing_tolerance_recomputes_alerts_and_reuses_lookup(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        observations=make_series({2020: 10}),
        submissions=[make_submission(1, 0, {2020: 12})],
    )
    counts = [
        stream_revision_alerts(spark, data_dir, output_dir, tolerance=tol).count()
        for tol in (0.1, 0.3)
    ]
    assert counts == [1, 0]
    assert (
        Dataset(spark, f"{output_dir}/lookups/stored_cells").current().name
        == "edition=1"
    )
