"""Tests for building, resuming and refreshing the data products."""

import re
from dataclasses import replace

import pandas as pd
import pytest
from tests.tables import make_series, make_submission, write_table, write_tables
from yearloom.catalog import JOBS
from yearloom.sources.csv_files import read_csv
from yearloom.sources.datasets import VersionedDirectory
from yearloom.vocabulary import (
    CAPACITY_VARIABLES,
    ELECTRICITY,
    SCOPES,
    SUPPLY_VARIABLES,
    TRANSPORT_VARIABLES,
)


@pytest.fixture
def data_dir(tmp_path):
    observations = [
        row
        for name in ("source", "target", "idle", "leaver")
        for row in make_series({2020: 1, 2030: 2}, scenario=name)
    ]
    observations += make_series(
        {2020: 0.5}, scenario="idle", unit="PJ/yr"
    ) + make_series({2020: 9}, variable=SCOPES["ele"])
    return write_tables(
        tmp_path,
        observations=observations,
        run_corrections=[("m", "target", "source")],
        run_categories=[
            ("m", "source", "C1"),
            ("m", "new", "C2"),
            ("m", "leaver", "C8"),
        ],
        submissions=[
            make_submission(1, 0, {2030: 7}, scenario="source"),
            make_submission(2, 0, {2050: 1}, scenario="new"),
            make_submission(3, 0, {2020: 1, 2030: 2}, scenario="leaver"),
        ],
    )


def test_transport_audit_exposes_runs_as_sql_view(spark, awkward_dir):
    counts = dict(
        JOBS["transport_coverage_audit"](spark, awkward_dir)
        .select("variable", "runs")
        .collect()
    )
    assert (
        dict(
            spark.sql(
                "SELECT variable, count(*) FROM transport_reporters GROUP BY ALL"
            ).collect()
        )
        == counts
    )


def test_derived_run_lists_are_written(spark, sample_dir, output_dir):
    required_entries = (
        JOBS["run_list_audit"](spark, sample_dir, output_dir)
        .where("needed")
        .drop("needed", "listed")
    )
    for name in ("exclude", "fill", "wind"):
        expected = required_entries.where(required_entries.list_name == name).drop(
            "list_name"
        )
        version_dir = VersionedDirectory(
            spark, f"{output_dir}/derived_run_lists/{name}"
        ).current()
        assert (
            sorted(read_csv(spark, version_dir, expected.schema).collect())
            == sorted(expected.collect())
            != []
        )
