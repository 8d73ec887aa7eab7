"""Readers for the input tables, each a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leafcast.domain import normalize_crop_name
from leafcast.runtime import configure_session
from leafcast.sources.schemas import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def declared_schema(table_name: str) -> StructType:
    """Return the expected schema of an input table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table_name])


def validate_table_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise ``SchemaMismatchError`` if any declared column is missing or has a different type."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{table_name}.parquet").dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in declared_schema(table_name)
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, not {data_type}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Every job starts here, so this also configures caller-provided Spark sessions.
    """
    schema = declared_schema(table_name)
    df = (
        configure_session(spark)
        .read.schema(schema)
        .parquet(f"{data_dir}/{table_name}.parquet")
    )
    return df.select(schema.names)


def load_panel(spark: SparkSession, data_dir: str, crop: str) -> DataFrame:
    """Read the modelling panel, filtered to one crop."""
    return load_table(spark, data_dir, "crop_panel").filter(
        col("groda") == normalize_crop_name(crop)
    )


def load_stored_panel(spark: SparkSession, data_dir: str, crop: str) -> DataFrame:
    """Read one crop's panel rows with schema merging, including undeclared columns."""
    panel = configure_session(spark).read.parquet(
        f"{data_dir}/crop_panel.parquet", mergeSchema=True
    )
    return panel.filter(col("groda") == normalize_crop_name(crop))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = configure_session(spark).readStream.schema(declared_schema(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so use a glob to support single files too.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
