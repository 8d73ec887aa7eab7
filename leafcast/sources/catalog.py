"""Readers for reference data: weather parameters and stations, and the grading service's codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, inline, lit

from leafcast.sources.tables import declared_schema

# The JSON schemas use the service's field names, in the column order of the target tables.
_LINKS_DDL = "link: array<struct<rel: string, type: string, href: string>>"
CATALOG_SCHEMA = f"""resource array<struct<
    key: string, title: string, summary: string, unit: string,
    geoBox: struct<minLatitude: double, minLongitude: double,
                   maxLatitude: double, maxLongitude: double>, {_LINKS_DDL}>>"""
STATION_LIST_SCHEMA = f"""key string, station array<struct<
    id: bigint, title: string, summary: string, owner: string, ownerCategory: string,
    measuringStations: string, active: boolean, height: double, latitude: double,
    longitude: double, `from`: bigint, `to`: bigint, updated: bigint, {_LINKS_DDL}>>"""


def _cast_to_table_schema(table: str, columns: list[str]) -> list[Column]:
    fields = zip(columns, declared_schema(table), strict=True)
    return [
        col(column).cast(field.dataType).alias(field.name) for column, field in fields
    ]


def _read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON files at or under ``path``. Documents with an unrelated schema yield all-null rows."""
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return reader.json(path, multiLine=True, mode="FAILFAST")


def read_parameter_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the parameter catalogue into the ``weather_parameters`` schema."""
    parameters = _read_json_documents(spark, path, CATALOG_SCHEMA).select(
        inline("resource")
    )
    return parameters.select(
        _cast_to_table_schema("weather_parameters", parameters.columns)
    )


def read_station_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the station lists, one document per parameter, into the ``stations`` schema."""
    stations = _read_json_documents(spark, path, STATION_LIST_SCHEMA).select(
        "key", inline("station")
    )
    param_key, station_id, *other_columns = stations.columns
    return stations.select(
        _cast_to_table_schema("stations", [station_id, param_key, *other_columns])
    )


def read_code_lists(spark: SparkSession, directory: str) -> DataFrame:
    """Read the arrays in ``crops.json`` and ``pests.json`` as distinct (``kind``, ``code``) rows."""

    def read_codes(kind: str) -> DataFrame:
        codes = from_json("value", "array<string>", {"mode": "FAILFAST"})
        documents = spark.read.text(f"{directory}/{kind}s.json", wholetext=True)
        return documents.select(lit(kind).alias("kind"), explode(codes).alias("code"))

    return read_codes("crop").union(read_codes("pest")).dropna().distinct()
