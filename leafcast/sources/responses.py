"""Read and parse raw JSON responses from the grading service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    posexplode,
    size,
    when,
    xxhash64,
)

from leafcast.operators.frames import compute_once
from leafcast.operators.gradings import explode_gradings
from leafcast.operators.sites import with_grid_coordinates
from leafcast.sources.files import read_whole_files
from leafcast.sources.schemas import TABLE_SCHEMAS, VISITS_FIELD, visit_list_ddl
from leafcast.sources.store import StoredTable

# Schema of one field season, using the service's original JSON keys.
RECORD_SCHEMA = f"""struct<
    groda: string, sort: string, skordear: int, latitud: string, longitud: string, lan: string,
    delomrade: string, jordart: string, forfrukt: string, forforfrukt: string, ekologisk: boolean,
    plojt: string, sadatum: string, broddbehandling: string, utplaceringsdatumFalla: string,
    graderingstillfalleList: {visit_list_ddl("graderingList")}>"""

QUARANTINE = StoredTable(
    "quarantined_responses",
    "response_id bigint, fetched_at timestamp_ntz, http_status int, body_text string, "
    "reason string",
)

_ENVELOPE_SCHEMA = f"entries map<string, array<{RECORD_SCHEMA}>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _sentinel_key(body: Column) -> Column:
    """Derive a sentinel key from the body's hash, so it cannot collide with a key in the body."""
    return xxhash64(body).cast("string")


def _parse_with_envelope(body: Column) -> Column:
    # Spark's parser accepts a single object as an array and ignores content after the first value.
    # Inside the envelope, the body is one complete array only if the sentinel is the very next key.
    sentinel_suffix = [lit(',"'), _sentinel_key(body), lit('":null}}')]
    return from_json(
        concat(lit('{"entries":{"body":'), body, *sentinel_suffix),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``records`` and ``verdict`` columns, and set ``body_text`` to null for valid responses.

    The verdict is 'refused' unless the status is 200, 'malformed' unless the body is one complete
    JSON array, 'empty' for an empty array and 'ok' otherwise.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    parsed_df = responses.withColumn(
        "parsed", _parse_with_envelope(when(is_http_ok, col("body_text")))
    )
    has_expected_keys = map_keys("parsed.entries") == array(
        lit("body"), _sentinel_key(col("body_text"))
    )
    is_well_formed = has_expected_keys & col("parsed.damage").isNull()
    records = col("records")
    parse_status = (
        when(~is_http_ok, "refused")
        .when(records.isNull(), "malformed")
        .when(size(records) == 0, "empty")
        .otherwise("ok")
    )
    records_df = compute_once(
        parsed_df, records=when(is_well_formed, col("parsed.entries")["body"])
    )
    rejected_body = when(records.isNull(), col("body_text"))
    return records_df.drop("parsed").withColumns(
        {"verdict": parse_status, "body_text": rejected_body}
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the 'refused' and 'malformed' responses in the quarantine table's schema."""
    return parsed_df.filter(col("verdict").isin("refused", "malformed")).select(
        "response_id",
        "fetched_at",
        "http_status",
        "body_text",
        col("verdict").alias("reason"),
    )


def explode_response_gradings(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into one typed row per grading, with its position in the body."""
    records_df = parsed_df.select(
        "response_id", "fetched_at", posexplode("records").alias("record_pos", "record")
    )
    seasons = records_df.select("response_id", "fetched_at", "record_pos", "record.*")
    renamed_df = seasons.withColumnsRenamed(
        {"sort": "sortnamn", "graderingstillfalleList": VISITS_FIELD}
    )
    return explode_gradings(
        with_grid_coordinates(renamed_df), gradings_key="graderingList"
    )


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``.json`` file in ``input_dir`` as one response with HTTP status 200."""
    return read_whole_files(spark, input_dir, "*.json").select(
        xxhash64("file_name").alias("response_id"),
        col("saved_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("text").alias("body_text"),
    )


def read_season_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read nested field seasons from JSON Lines files."""
    return spark.read.schema(TABLE_SCHEMAS["field_seasons"]).json(
        input_dir, mode="FAILFAST"
    )
