"""Input table schemas, declared as DDL strings."""

from __future__ import annotations

from collections.abc import Iterable

from leafcast.domain import PEST_COLUMNS, RATED_PESTS, WEATHER_COLUMNS, plain_name

VISITS_FIELD = "graderingstillfallelist"
GRADINGS_FIELD = "graderinglist"


def columns_of_type(names: Iterable[str], data_type: str) -> str:
    """Return the DDL for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def visit_list_ddl(gradings_key: str) -> str:
    """Return the DDL type of a series' visits, with the gradings array named ``gradings_key``."""
    return (
        "array<struct<graderingsdatum: string, graderingstyp: string, utvecklingsstadium: double, "
        f"{gradings_key}: array<struct<skadegorare: string, matmetod: string, varde: double>>>>"
    )


_LINKS_DDL = "links array<struct<rel: string, media_type: string, href: string>>"

TABLE_SCHEMAS = {
    "field_seasons": f"""
        series_id bigint, groda string, sortnamn string, skordear int, latitud string,
        longitud string, lan string, delomrade string, jordart string, forfrukt string,
        forforfrukt string, ekologisk boolean, plojt string, sadatum string,
        broddbehandling string, utplaceringsdatumfalla string, {VISITS_FIELD} {visit_list_ddl(GRADINGS_FIELD)}""",
    "grading_responses": """
        response_id bigint, fetched_at timestamp_ntz, asked_groda string, asked_from date,
        asked_to date, http_status int, body_text string""",
    "variety_ratings": f"variety string, {columns_of_type(map(plain_name, RATED_PESTS), 'int')}",
    "weather_parameters": f"""
        param_key string, title string, summary string, unit_name string,
        geo_box struct<min_latitude: double, min_longitude: double,
                       max_latitude: double, max_longitude: double>, {_LINKS_DDL}""",
    "stations": f"""
        station_id bigint, param_key string, title string, summary string, owner_name string,
        owner_category string, measuring_stations string, active boolean, height double,
        latitude double, longitude double, from_ms bigint, to_ms bigint, updated_ms bigint,
        {_LINKS_DDL}""",
    "station_readings": """
        station_id bigint, param_key string, observed_at timestamp_ntz, reading double,
        quality string, loaded_at timestamp_ntz""",
    "station_archives": """
        station_id bigint, param_key string, fetched_at timestamp_ntz, csv_text string""",
    "crop_panel": f"""
        series_id bigint, graderingsdatum date, groda string, iso_week int,
        utvecklingsstadium double, sortnamn string, skordear int, lan string, delomrade string,
        jordart string, forfrukt string, ekologisk boolean, plojt string, geometry_wkt string,
        {columns_of_type(PEST_COLUMNS + WEATHER_COLUMNS, "double")}""",
    "point_weather": """
        request_id bigint, latitude double, longitude double, weather_date date, avg_temp double,
        min_temp double, max_temp double, precipitation double""",
    "forecast_log": """
        series_id bigint, graderingsdatum date, groda string, skadegorare string,
        model_name string, fold_no int, actual double, predicted double""",
    "trend_scores": "sample_id bigint, trend_label int, activations array<double>",
}
