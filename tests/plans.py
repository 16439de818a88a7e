"""Helpers for inspecting physical plans, including those of a job's intermediate staged tables."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, DataFrameWriter

from yearloom.sources import scratch


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_keys(*plans: str) -> list[list[str]]:
    """Return the partitioning columns of each hash or range shuffle in the plans."""
    shuffles = re.findall(r"Exchange (?:hash|range)partitioning.*", "".join(plans))
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]


def record_staged_plans(monkeypatch) -> list[str]:
    """Return a list that captures the plan of every table staged after this call."""
    plans, original_staged = [], scratch.staged

    def recording_staged(spark, df, *args, **kwargs):
        plans.append(get_query_plan(df))
        return original_staged(spark, df, *args, **kwargs)

    monkeypatch.setattr(scratch, "staged", recording_staged)
    return plans


def record_files_read(monkeypatch) -> list[str]:
    """Return a list that captures the input file paths of each subsequent Parquet write, one string per write."""
    input_paths = []
    original_parquet = DataFrameWriter.parquet

    def recording_parquet(writer, *args, **kwargs):
        input_paths.append(" ".join(writer._df.inputFiles()))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_parquet)
    return input_paths
