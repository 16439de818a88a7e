"""Helpers for building input tables from rows. All models, scenarios and values in the tests are synthetic."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from yearloom.sources.schemas import TABLE_SCHEMAS
from yearloom.vocabulary import ELECTRICITY

REGIONS = ["R10EAST", "R10NORTH", "R10WEST+"]
START_TIME = datetime(2024, 1, 1)

_SERIES_DEFAULTS = {
    "scale": "r10",
    "model": "m",
    "scenario": "s",
    "region": REGIONS[0],
    "variable": ELECTRICITY,
    "unit": "EJ/yr",
}
_DEFAULT_TABLES = {
    "region_list": [{"region": region} for region in REGIONS],
    "region_ratios": [
        {"region": region, "year": 2100, "ratio": 0.9} for region in REGIONS
    ],
}


def make_series(points: Mapping[int, float], **overrides: str | None) -> list[dict]:
    """Build the observation rows for one time series."""
    return [
        {
            "category": "C1",
            **_SERIES_DEFAULTS,
            **overrides,
            "year": year,
            "value": value,
        }
        for year, value in points.items()
    ]


def make_submission(
    submission_id: int,
    hour: float,
    points: Mapping[int, float],
    **overrides: str | None,
) -> dict:
    year_columns = {f"y{year}": value for year, value in points.items()}
    return {
        "submission_id": submission_id,
        "submitted_at": START_TIME + timedelta(hours=hour),
        **_SERIES_DEFAULTS,
        **overrides,
        **year_columns,
    }


def create_arrow_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in schema order."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLE_SCHEMAS[name].names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def create_df(spark: SparkSession, name: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(directory: Path | str, name: str, rows: list[dict | tuple]) -> None:
    pq.write_table(create_arrow_table(name, rows), Path(directory) / f"{name}.parquet")


def write_tables(directory: Path, **tables: list[dict | tuple]) -> str:
    """Write a complete input directory. Omitted tables are empty, except the two region tables, which have defaults."""
    for name in TABLE_SCHEMAS:
        write_table(directory, name, tables.get(name, _DEFAULT_TABLES.get(name, [])))
    return str(directory)


def load(directory: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(directory) / f"{name}.parquet")


def collect_by_year(df: DataFrame, column: str = "value") -> dict:
    return dict(df.select("year", column).collect())
