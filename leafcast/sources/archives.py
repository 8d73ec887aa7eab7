"""Parsing of the weather service's station files: a preamble, a header, then semicolon-delimited rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    trim,
    when,
)

from leafcast.functions.parsing import parse_timestamp, parse_number
from leafcast.operators.frames import compute_once
from leafcast.sources.files import read_whole_files

# Header fields of a station file. The quality field identifies the header and follows the reading.
QUALITY_FIELD = "Kvalitet"
DAY_FIELD = "Datum"
CLOCK_FIELD = "Tid (UTC)"
INTERVAL_START_FIELD = "Från Datum Tid (UTC)"

FILE_KEY = ("station_id", "param_key")

_FILE_NAME_PATTERN = r"\A(.+)-([0-9]+)\.csv\z"


def archive_file_name(param_key: Column, station_id: Column) -> Column:
    """Build a station's file name in the download cache: ``PARAM-STATION.csv``."""
    return concat(param_key, lit("-"), station_id, lit(".csv"))


def read_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of ``PARAM-STATION.csv`` files into the ``station_archives`` schema."""
    file_name = col("file_name")
    files = read_whole_files(spark, directory, "*-*.csv")
    return files.filter(file_name.rlike(_FILE_NAME_PATTERN)).select(
        regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
        .try_cast("long")
        .alias("station_id"),
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1).alias("param_key"),
        col("saved_at").alias("fetched_at"),
        col("text").alias("csv_text"),
    )


def has_header(csv_text: Column) -> Column:
    """Check for a station file header; false for null text, empty files and error pages."""
    return coalesce(csv_text.contains(QUALITY_FIELD), lit(False))


def _with_layout(archives: DataFrame) -> DataFrame:
    """Return the lines, header line number and field indices of each file that has a header."""
    text = col("csv_text")
    preamble = substring_index(text, QUALITY_FIELD, 1)
    files = archives.filter(has_header(text)).select(
        *FILE_KEY,
        "fetched_at",
        split(text, r"\r?\n|\r\z").alias("lines"),
        (regexp_count(preamble, lit("\n")) + 1).alias("header_no"),
    )
    header_line = regexp_replace(element_at("lines", col("header_no")), r"\A\ufeff", "")
    header = col("header")

    def index_of(field: str) -> Column:
        return array_position(header, field).cast("int") - 1

    return (
        files.withColumn("header", split(header_line, ";"))
        .withColumns(
            {
                "quality_at": index_of(QUALITY_FIELD),
                "day_at": index_of(DAY_FIELD),
                "clock_at": index_of(CLOCK_FIELD),
                "start_at": index_of(INTERVAL_START_FIELD),
            }
        )
        .withColumn("parameter_title", get(header, col("quality_at") - 1))
    )


def parse_archive_lines(archives: DataFrame) -> DataFrame:
    """Parse each line after a file's header into a row; ``observed_at`` is null if missing or invalid.

    ``line_no`` is 1-based from the top of the file. A reading that is not a plain number is null.
    """
    data_lines = F.slice("lines", col("header_no") + 1, size("lines"))
    lines = _with_layout(archives).select(
        "*", posexplode(data_lines).alias("offset", "line")
    )
    split_lines = compute_once(lines, fields=split("line", ";"))

    def get_field(index: Column) -> Column:
        return get("fields", index)

    date_index = col("day_at")
    time_index = col("clock_at")
    quality_index = col("quality_at")
    raw_timestamp = when(
        (date_index >= 0) & (time_index >= 0),
        concat(get_field(date_index), lit(" "), get_field(time_index)),
    ).otherwise(get_field(col("start_at")))
    return split_lines.select(
        *FILE_KEY,
        (col("header_no") + col("offset") + 1).alias("line_no"),
        "parameter_title",
        parse_timestamp(raw_timestamp).alias("observed_at"),
        parse_number(trim(get_field(quality_index - 1))).alias("reading"),
        nullif(get_field(quality_index), lit("")).alias("quality"),
        "fetched_at",
        "line",
    )


def get_rejected_archive_text(archives: DataFrame, lines: DataFrame) -> DataFrame:
    """Return headerless files and non-blank lines without a valid timestamp, with a rejection reason."""
    rejected_files = archives.filter(~has_header(col("csv_text"))).select(
        *FILE_KEY,
        lit(None).cast("int").alias("line_no"),
        col("csv_text").alias("text"),
        lit("no header").alias("reason"),
    )
    rejected_lines = lines.filter(
        col("observed_at").isNull() & (trim("line") != "")
    ).select(
        *FILE_KEY,
        "line_no",
        col("line").alias("text"),
        lit("no valid time").alias("reason"),
    )
    return rejected_files.unionByName(rejected_lines)
