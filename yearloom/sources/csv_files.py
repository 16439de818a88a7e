"""Read and write CSV files with a header so that strings and numbers round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearloom.errors import SchemaError
from yearloom.sources.datasets import VersionedDirectory
from yearloom.sources.files import Location
from yearloom.sources.schemas import TEXT, conform_to_schema, build_schema

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is null, and a quoted one is an empty string. Spark only distinguishes the two if
# nullValue is a string that cannot occur in any field.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\n",
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def read_csv_header(spark: SparkSession, path: object) -> list[str]:
    """Return the column names from the header of a file, or of the first file in a directory."""
    return spark.read.options(**_CSV_OPTIONS).csv(str(path)).columns


def read_csv(spark: SparkSession, path: object, schema: StructType) -> DataFrame:
    """Read CSV files whose header matches ``schema``. A header mismatch or malformed record fails the job."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(str(path))


def read_csv_columns(
    spark: SparkSession, path: object, schema: StructType
) -> DataFrame:
    """Read the columns in ``schema`` by name, ignoring column order and extra columns."""
    header = read_csv_header(spark, path)
    if missing := [name for name in schema.names if name not in header]:
        raise SchemaError(f"{path}: the header lacks {', '.join(missing)}")
    expected_types = {field.name: field.dataType for field in schema}
    file_schema = build_schema(
        **{name: expected_types.get(name, TEXT) for name in header}
    )
    return conform_to_schema(read_csv(spark, path, file_schema), schema, str(path))


def write_csv(df: DataFrame, path: object, partition_by: str | None = None) -> None:
    """Write ``df`` as CSV files to a new directory."""
    writer = df.write.options(**_CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(str(path))


def publish_csv(df: DataFrame, path: object) -> Location:
    """Publish ``df`` as a new CSV version, rebalanced to avoid small files, and return the version directory."""
    return VersionedDirectory(df.sparkSession, path).publish(
        lambda version_dir: write_csv(df.hint("rebalance"), version_dir)
    )
