"""Validate and load CSV uploads that arrive as raw lines, where each file has its own year columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    exists,
    forall,
    inline,
    lit,
    nullif,
    size,
    when,
)

from yearloom.functions.csv_text import parse_decimal, split_fields
from yearloom.operators.runs import with_category
from yearloom.session import alongside
from yearloom.sources.schemas import TABLE_SCHEMAS
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace
from yearloom.sources.wide_csv import ID_COLUMN_MAPPING, YEAR_PATTERN

LINE_KEYS = ["upload_id", "line_no"]

_NUM_NAME_FIELDS = len(ID_COLUMN_MAPPING)
_NUM_KEY_FIELDS = 4


def validate_lines(upload_lines: DataFrame) -> DataFrame:
    """Return each distinct data line with its ``fields``, its file's ``years`` and its rejection ``reason``, if any.

    The reason is the first check that fails: ``header``, ``shape``, ``key`` or ``number``. Lines are joined to their
    header, so a file of any length can be processed in parallel across tasks.
    """
    fields = col("fields")
    has_invalid_number = exists(
        _get_year_fields(fields),
        lambda cell: (cell != "") & parse_decimal(cell).isNull(),
    )
    reason = (
        when(col("years").isNull(), "header")
        .when(
            fields.isNull() | (size(fields) != size("years") + _NUM_NAME_FIELDS),
            "shape",
        )
        .when(array_contains(F.slice(fields, 1, _NUM_KEY_FIELDS), ""), "key")
        .when(has_invalid_number, "number")
    )
    return (
        upload_lines.filter((col("line_no") > 1) & (col("line") != ""))
        .distinct()
        .join(_parse_headers(upload_lines), "upload_id", "left")
        .filter(~col("line").eqNullSafe(col("header")))
        .withColumn("fields", split_fields(col("line")))
        .select(*LINE_KEYS, "scale", "line", "fields", "years", reason.alias("reason"))
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter(col("reason").isNotNull()).select(
        *LINE_KEYS, "reason", "line"
    )


def parse_valid_lines(
    validated_lines: DataFrame, run_categories: DataFrame
) -> DataFrame:
    """Unpivot the valid lines into one categorised observation per non-empty year cell."""
    fields = col("fields")
    id_columns = [
        nullif(fields[i], lit("")).alias(name)
        for i, name in enumerate(ID_COLUMN_MAPPING.values())
    ]
    year_cells = arrays_zip(
        col("years").alias("year"), _get_year_fields(fields).alias("cell")
    )
    long_df = (
        validated_lines.filter(col("reason").isNull())
        .select(*LINE_KEYS, "scale", *id_columns, inline(year_cells))
        .filter(col("cell") != "")
        .withColumn("value", col("cell").cast("double"))
    )
    return with_category(long_df, run_categories).select(
        *LINE_KEYS, *TABLE_SCHEMAS["observations"].names
    )


def _parse_headers(upload_lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header`` and its parsed ``years``, which are null for an invalid header."""
    fields = col("fields")
    years = _get_year_fields(fields)
    is_valid_header = (
        (F.slice(fields, 1, _NUM_NAME_FIELDS) == lit(list(ID_COLUMN_MAPPING)))
        & (size(years) > 0)
        & (array_distinct(years) == years)
        & forall(years, lambda year: year.rlike(rf"\A{YEAR_PATTERN}\z"))
    )
    return (
        upload_lines.filter(col("line_no") == 1)
        .select("upload_id", col("line").alias("header"))
        .distinct()
        .withColumn("fields", split_fields(col("header")))
        .select(
            "upload_id",
            "header",
            when(is_valid_header, years.try_cast("array<int>")).alias("years"),
        )
    )


def _get_year_fields(fields: Column) -> Column:
    return F.slice(fields, _NUM_NAME_FIELDS + 1, size(fields))


def _upsert_quarantine(workspace: Workspace, validated_lines: DataFrame) -> None:
    workspace.dataset("upload_quarantine").upsert(
        get_rejected_lines(validated_lines), _get_delivered_lines(workspace)
    )


def _get_delivered_lines(workspace: Workspace) -> DataFrame:
    """Return the line keys of the current batch. Any earlier result for them, accepted or rejected, is replaced."""
    return workspace.table("upload_lines").select(LINE_KEYS).distinct()


def load_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of raw CSV uploads as categorised observations, and quarantine the invalid ones.

    An invalid data line is rejected without failing the whole file. A redelivered line replaces its earlier rows.
    Only the rows of the current batch are returned; the datasets also retain those of earlier batches.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    run_categories = workspace.table("run_categories")
    validated_lines = stage(validate_lines(workspace.table("upload_lines")))
    observations = parse_valid_lines(validated_lines, run_categories)
    with alongside(spark, lambda: _upsert_quarantine(workspace, validated_lines)):
        workspace.dataset("uploaded_observations").upsert(
            observations, _get_delivered_lines(workspace), "scale"
        )
    return observations


def csv_upload_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of the CSV uploads, so submitters can see which were rejected and why.

    A redelivered line that now passes validation, e.g. because its header has arrived, is removed from quarantine.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    rejected_lines = stage(
        get_rejected_lines(validate_lines(workspace.table("upload_lines")))
    )
    _upsert_quarantine(workspace, rejected_lines)
    return rejected_lines
