"""CSV reader and writer for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, directory: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(directory)


def read_csv(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files in the format written by ``write_csv``, failing on malformed records.

    Strings may contain line breaks, so files are not splittable and each is read by one task.
    """
    # Spark reads an empty field as ``nullValue`` and then converts every string equal to it to null.
    # A sentinel that occurs in no file keeps "" distinct from null.
    null_sentinel = uuid.uuid4().hex
    read_options = {
        "multiLine": True,
        "nullValue": null_sentinel,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, **read_options).csv(directory)
    )
