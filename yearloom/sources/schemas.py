"""Schema definitions and schema validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from yearloom.errors import SchemaError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Maps each value column of a submission to its year.
SUBMISSION_YEAR_COLUMNS = {f"y{year}": year for year in range(1995, 2101, 5)}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "observations": build_schema(
        scale=TEXT,
        category=TEXT,
        model=TEXT,
        scenario=TEXT,
        region=TEXT,
        variable=TEXT,
        unit=TEXT,
        year=INT,
        value=DOUBLE,
    ),
    "submissions": build_schema(
        submission_id=LONG,
        submitted_at=TimestampNTZType(),
        scale=TEXT,
        model=TEXT,
        scenario=TEXT,
        region=TEXT,
        variable=TEXT,
        unit=TEXT,
        **dict.fromkeys(SUBMISSION_YEAR_COLUMNS, DOUBLE),
    ),
    "upload_lines": build_schema(upload_id=LONG, line_no=INT, scale=TEXT, line=TEXT),
    "run_categories": build_schema(model=TEXT, scenario=TEXT, category=TEXT),
    "run_families": build_schema(model=TEXT, scenario=TEXT, ssp=TEXT),
    "run_lists": build_schema(list_name=TEXT, model=TEXT, scenario=TEXT),
    "run_corrections": build_schema(
        model=TEXT, target_scenario=TEXT, source_scenario=TEXT
    ),
    "region_list": build_schema(region=TEXT),
    "region_ratios": build_schema(region=TEXT, year=INT, ratio=DOUBLE),
    "vehicle_stock": build_schema(
        model=TEXT, scenario=TEXT, region=TEXT, year=INT, vehicle=DOUBLE, unit=TEXT
    ),
    "element_demand": build_schema(
        dim=TEXT,
        subdim=TEXT,
        model=TEXT,
        scenario=TEXT,
        region=TEXT,
        element=TEXT,
        year=INT,
        value=DOUBLE,
    ),
}


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select exactly the columns in ``schema``, or raise ``SchemaError`` listing every mismatch.

    Extra columns are dropped and compatible numeric and timestamp types are cast. No other types are converted.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {field.name: field.dataType for field in schema}
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    errors = [
        f"{column} is {actual_types[column].simpleString() if column in actual_types else 'missing'}"
        f" but should be {expected_type.simpleString()}"
        for column, expected_type in expected_types.items()
        if not _is_castable(actual_types.get(column), expected_type)
    ]
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.select(
        [
            col(column).cast(expected_type)
            for column, expected_type in expected_types.items()
        ]
    )


def _is_castable(actual_type: DataType | None, expected_type: DataType) -> bool:
    if isinstance(expected_type, IntegralType):
        return isinstance(actual_type, IntegralType)
    if isinstance(expected_type, DoubleType):
        return isinstance(actual_type, NumericType)
    if isinstance(expected_type, TimestampNTZType):
        return isinstance(actual_type, TimestampNTZType | TimestampType)
    return actual_type == expected_type
