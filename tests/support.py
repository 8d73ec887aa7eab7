"""Test helpers for writing small tables, querying them with SQL and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from leafcast.domain import WEATHER_COLUMNS, WINTER_WHEAT, pest_columns
from leafcast.plans.common_sql import SAMPLES_CTE
from leafcast.sources import store
from leafcast.sources.schemas import TABLE_SCHEMAS
from leafcast.sources.tables import declared_schema

SMALL_FOREST_PARAMS = {"numTrees": 5, "maxDepth": 4}
SMALL_GBT_PARAMS = {"maxIter": 3, "maxDepth": 4}


def make_wheat_series(severities):
    """Build panel rows with one wheat series per blotch severity list; other measures are fixed."""
    defaults = dict.fromkeys([*pest_columns(WINTER_WHEAT), *WEATHER_COLUMNS], 1.0)
    return [
        {
            **defaults,
            "series_id": series_id,
            "graderingsdatum": date(2022, 5, 2) + timedelta(weeks=visit_index),
            "groda": WINTER_WHEAT,
            "iso_week": 18 + visit_index,
            "utvecklingsstadium": 31.0,
            "geometry_wkt": "POINT (13.4 55.9)",
            "svartpricksjuka": float(severity),
        }
        for series_id, series in enumerate(severities)
        for visit_index, severity in enumerate(series)
    ]


def append_parquet_file(data_dir, table, rows):
    """Append dict rows to a table as a new Parquet file. Missing fields are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(declared_schema(table))
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write each table as two files and return the data directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        rows = list(tables.get(name, []))
        append_parquet_file(data_dir, name, rows[::2])
        append_parquet_file(data_dir, name, rows[1::2])
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_report(output_dir, name):
    return json.loads((Path(output_dir) / f"{name}.json").read_text(encoding="utf-8"))


def read_csv_folder(csv_dir):
    return pd.concat(
        map(pd.read_csv, sorted(Path(csv_dir).glob("*.csv"))), ignore_index=True
    )


def run_sql(statement, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def run_sql_to_pandas(statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    return pd.DataFrame(rows, columns=columns)


def query_complete_samples(data_dir):
    """Return the complete wheat blotch samples from SQL, ordered by series and date."""
    return run_sql_to_pandas(
        f"WITH {SAMPLES_CTE} FROM samples ORDER BY series_id, graderingsdatum", data_dir
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark SQL configuration values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(after=0):
    """Allow ``after`` commits, fail the next once its files are written, and expect the error."""
    side_effects = [mock.DEFAULT] * after + [InterruptedError("stopped by the test")]
    with mock.patch.object(
        store, "publish_json", wraps=store.publish_json, side_effect=side_effects
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def to_pandas(df):
    return df.toArrow().to_pandas()


def r_squared(actual, predicted):
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    float_values = [value for value in row if value is None or isinstance(value, float)]
    exact_values = [
        value for value in row if not isinstance(value, (float, list, type(None)))
    ]
    null_mask = [value is None for value in row]
    return (
        repr(exact_values),
        null_mask,
        [round(value or 0.0, 4) for value in float_values],
    )


def _collect_columns_and_rows(result):
    return (
        (result.columns, result.collect()) if isinstance(result, DataFrame) else result
    )


def assert_same_rows(actual, expected):
    """Assert that two results (DataFrames or ``(columns, rows)``) match, ignoring row order."""
    (columns, rows), (expected_columns, expected_rows) = map(
        _collect_columns_and_rows, (actual, expected)
    )
    assert columns == expected_columns
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert _is_close(
            tuple(row), tuple(expected_row)
        ), f"{row} instead of {expected_row}"
